"""Tests for quality filtering. All low-quality documents are synthetic."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hopgraph.llm import signals
from hopgraph.llm.additive import fit_additive_model
from hopgraph.llm.quality_classifier import FEATURES, score_quality, train_quality_model
from hopgraph.llm.quality_rules import (
    RULES,
    Rule,
    CascadeStep,
    apply_quality_rules,
    order_rules,
    plan_cascade,
)
from hopgraph.llm.texts import Texts
from tests.llm.brute_force import base_quality_metrics
from tests.llm.corpora import (
    make_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT"
BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LOW_QUALITY_DOCS = {
    "word_length": generate_text(1, 40).replace(" ", "endlessendlessendless "),
    "symbols": generate_text(2, 40).replace(" ", "## "),
    "exclamations": generate_text(3, 40).replace(" ", "! "),
    "capitals": generate_text(4, 40).upper(),
    "digits": " ".join(f"n{n}" for n in range(1000, 1040)),
    "letterless_words": generate_text(5, 40).replace(" ", " -- "),
    "stutter": " ".join(f"{word} {word}" for word in generate_text(6, 40).split()),
    "duplicate_lines": "\nmore\nmore\nmore\n".join(
        generate_text(n, 30) for n in range(4)
    ),
    "ellipses": "".join(
        f"{generate_text(n, 10)}{('...', '…')[n % 2]}\n" for n in range(4)
    ),
}


def make_steps(rules):
    return [CascadeStep(rule, 0, 0) for rule in rules]


def test_base_metrics_match_brute_force(spark):
    texts = [
        "a b c d e " * 2,
        "a " * 6,
        "a " * 5,
        "x\n\nx\n \n \nx\r\n",
        "<é>\x0b&\x1c|",
    ]
    texts += [f"a b c d e {generate_text(1, n)} a b c d e" for n in (39, 40)]
    texts += [generate_text(n, 60, "ab").replace("aa ", "\n") for n in range(30)]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result = apply_quality_rules(
        with_conflicting_columns(make_df(spark, rows), "kept")
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        assert tuple(row[name] for name in BASE_METRIC_COLUMNS) == base_quality_metrics(
            row.text
        )
        assert row.kept == (row.rejected_by is None)
        assert row.base_failed == (row.rejected_by == "base")


@pytest.mark.parametrize("rules", [RULES, RULES[::-1]])
def test_each_rule_rejects_its_target_document_in_any_order(spark, rules):
    docs = make_df(
        spark,
        [*LOW_QUALITY_DOCS.items(), (None, generate_text(7, 40))],
        "reason STRING, text STRING",
    )
    rows = apply_quality_rules(docs, make_steps(rules)).collect()
    assert [row.rejected_by for row in rows] == [row.reason for row in rows]


def test_cascade_short_circuits_after_rejection(spark):
    def fail_on_symbols(texts):
        if signals.symbols(texts).any():
            raise RuntimeError("the cascade went on")
        return texts.lengths

    docs = make_df(
        spark, enumerate([LOW_QUALITY_DOCS["symbols"], "# short", generate_text(1, 40)])
    )
    cascade = make_steps([RULES[1], Rule("later", fail_on_symbols)])
    rows = apply_quality_rules(docs.coalesce(1), cascade).collect()
    assert [row.kept for row in rows] == [False, False, True]


def test_rules_are_ordered_by_rejections_per_cost_on_remaining_documents():
    rules = [Rule(name, len) for name in ("slow", "cheap", "redundant", "rare", "idle")]
    rejections = [
        [1, 1, 1, 0, 0],
        [1, 1, 0, 0, 0],
        [1, 1, 0, 0, 0],
        [0, 0, 0, 1, 0],
        [0] * 5,
    ]
    seconds = np.outer([10, 1, 1.5, 2, 1], np.ones(5))
    steps = order_rules(rules, np.array(rejections, bool), seconds)
    assert [step.rule.name for step in steps] == [
        "cheap",
        "rare",
        "slow",
        "idle",
        "redundant",
    ]
    assert [step.rejection_rate for step in steps] == [2 / 5, 1 / 3, 1 / 2, 0, 0]


def test_planning_measures_cost_and_selectivity(spark):
    def expensive_signal(texts):
        return [signals.symbols_per_word(texts) for _ in range(300)][-1]

    rules = [RULES[0], Rule("laborious", expensive_signal, high=0.2), RULES[1]]
    first_step = plan_cascade(
        make_df(
            spark, enumerate([LOW_QUALITY_DOCS["symbols"], generate_text(1, 40)] * 20)
        ),
        rules,
    )[0]
    assert (first_step.rule.name, first_step.rejection_rate) == ("symbols", 0.5)


@given(st.lists(st.text(" \n.!,#aA7é…", max_size=30), min_size=1, max_size=4))
def test_signals_are_independent_of_batching(texts):
    for signal in {*FEATURES, *(rule.signal for rule in RULES)}:
        assert signal(Texts.of(texts)).tolist() == [
            signal(Texts.of([text]))[0] for text in texts
        ]


def test_pairwise_terms_capture_feature_interactions():
    features = np.random.default_rng(0).normal(size=(6000, 5))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)) | (features[:, 0] > 1.5)
    main_effects_model, pairwise_model = (
        fit_additive_model(features[:4000], labels[:4000], n_pairs=n) for n in (0, 1)
    )

    def accuracy(model):
        return np.mean((model.probability(features[4000:]) >= 0.5) == labels[4000:])

    assert pairwise_model.terms[-1].features == (1, 3)
    assert accuracy(main_effects_model) < 0.65 and accuracy(pairwise_model) > 0.96


def test_classifier_scores_unseen_documents_and_edge_cases(spark):
    def make_text(n):
        return generate_text(n, 20 + n % 50).replace(" ", " | " if n % 3 == 0 else " ")

    docs = with_conflicting_columns(
        make_df(
            spark, [*((n, make_text(n)) for n in range(300)), *make_edge_case_rows()]
        ),
        "score",
    )
    labels = [(n, int(n % 3 > 0)) for n in range(200)] + [
        (1, 1),
        (200, None),
        (None, 0),
        (9000, 0),
    ]
    rows = score_quality(
        docs, train_quality_model(docs, make_df(spark, labels, LABELS_SCHEMA))
    ).collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows) == 310 and all(
        0 < row.score < 1 and row.label == "mine" for row in rows
    )
    assert all(rows_by_id[n].predicted == (n % 3 > 0) for n in range(200, 300))
    assert rows_by_id[9000].score == rows_by_id[9001].score


def test_empty_tables(spark):
    empty_df = make_df(spark, [])
    assert [step.rule for step in plan_cascade(empty_df)] == list(RULES)
    assert apply_quality_rules(empty_df).collect() == []
    model = train_quality_model(empty_df, make_df(spark, [], LABELS_SCHEMA))
    assert score_quality(empty_df, model).collect() == []
    assert score_quality(make_df(spark, [(1, "anything")]), model).first().score == 0.5
