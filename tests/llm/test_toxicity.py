"""Tests for toxicity scoring. All insults and obfuscated spellings are synthetic."""

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hopgraph.llm.folding import fold
from hopgraph.llm.texts import Texts
from hopgraph.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from tests.llm.corpora import (
    replace_words,
    make_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def measure(text, lexicon=Lexicon()):
    return {
        name: values[0] for name, values in lexicon.measure(pa.array([text])).items()
    }


@pytest.mark.parametrize(
    "disguised",
    [
        "STUPID",
        "5tup1d",
        "$tup!d",
        "ѕtuріd",
        "ｓｔｕｐｉｄ",
        "stu\u200bpïd",
        "@stupid$$$",
    ],
)
def test_folding_normalizes_obfuscated_spellings(disguised):
    assert fold(Texts.of([f"So, {disguised}!"])) == [" so stupid "]


def test_folding_preserves_numbers():
    assert fold(Texts.of(["455 in 2024", None, "--"])) == [" 455 in 2024 ", " ", " "]


@given(st.lists(st.text(max_size=12), max_size=5))
def test_folding_is_independent_of_batching(texts):
    assert fold(Texts.of(texts)) == [fold(Texts.of([text]))[0] for text in texts]


@pytest.mark.parametrize(
    ("text", "n_matches"),
    [
        ("an oxymoron, closer", 0),
        ("idiots idiot l0ser", 3),
        ("Empty the trash can.", 0),
        ("trash, in a trash can", 1),
        ("go  to\nhell", 1),
        ("you!idiot", 1),
        ("stupid!stupid 5tupid stupid2", 4),
        ("idiot5", 1),
        ("You are trash. Can you leave?", 1),
        ("Trash! Can you leave?", 1),
        ("a trash candidate", 1),
        ("Empty it. Trash c4ns smell.", 0),
    ],
)
def test_matching_handles_word_boundaries_stems_phrases_and_exceptions(text, n_matches):
    assert measure(text)["n_matches"] == n_matches


def test_exception_phrase_can_contain_period():
    lexicon = Lexicon({"grump": 1}, ["Dr. Grump"])
    assert measure("Ask Dr. Grump, or dr grump, you grump.", lexicon)["n_matches"] == 1


def test_greek_capitals_match_by_homoglyph_and_case_folding():
    assert measure("ΜΟRΟΝ")["n_matches"] == 1
    assert measure("Μήλο μήλο ΜΗΛΟ", Lexicon({"Μήλο": 1}))["n_matches"] == 3


@given(
    st.lists(
        st.lists(st.sampled_from([*"!. 1\n", "trash", "can"])).map("".join), min_size=1
    )
)
def test_scoring_is_independent_of_batching(texts):
    batch_densities = Lexicon().measure(pa.array(texts))["density"]
    assert list(batch_densities) == [measure(text)["density"] for text in texts]


def test_weights_are_summed_and_normalized_by_length():
    lexicon = Lexicon(
        {"bad": 0.5, "bad*": 0.25, "worse": 1}, padding_words=3, threshold=0.25
    )
    metrics = measure("bad badger and worse", lexicon)
    assert metrics == {"score": 0.5, "density": 0.25, "n_matches": 3}
    assert (
        measure(f"idiot {generate_text(1, 1000)}")["score"]
        < 0.5
        < measure("you idiot")["score"]
    )


def test_learn_lexicon_finds_new_terms_without_overfitting_to_near_duplicates(spark):
    template = " ".join(f"q{a}{b}" for a in "abcdefghjk" for b in "abcdefghjk")
    texts = [generate_text(n, 80) + " grobnak" * 3 * (n % 5 == 0) for n in range(200)]
    texts += [replace_words(template, n, 1) + " grobnak" * 3 for n in range(30)]
    labels = [(doc_id, int("grobnak" in text)) for doc_id, text in enumerate(texts)]
    labels += [(0, 1), (1, None), (None, 1), (999, 1)]
    docs = with_conflicting_columns(
        make_df(spark, [*enumerate(texts), *make_edge_case_rows()]), "toxic"
    )
    lexicon = learn_lexicon(
        docs, make_df(spark, [*labels, (9000, 1), (9001, 0)], LABELS_SCHEMA)
    )
    assert (
        measure(f"gr0bnaks {generate_text(-1, 80)} grobnak GROBNAK", lexicon)["score"]
        > 0.5
    )
    assert measure(f"{generate_text(-1, 80)} {template}", lexicon)["n_matches"] == 0


def test_edge_case_rows_score_zero_and_columns_pass_through(spark):
    rows = score_toxicity(
        with_conflicting_columns(make_df(spark, make_edge_case_rows()), "score")
    ).collect()
    assert [(row.score, row.predicted, row.added) for row in rows] == [
        (0, 0, "mine")
    ] * 10


@pytest.mark.parametrize("rows", [[], [(1, "only one kind of label")]])
def test_empty_or_single_class_training_data_returns_default_lexicon(spark, rows):
    docs = make_df(spark, rows)
    assert learn_lexicon(docs, make_df(spark, [(1, 1)], LABELS_SCHEMA)) == Lexicon()
    assert score_toxicity(docs).count() == len(rows)
