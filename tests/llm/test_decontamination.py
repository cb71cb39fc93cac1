"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import math
import random
import unicodedata

import numpy as np
import pytest

from hopgraph.llm.arrays import lengths_to_offsets
from hopgraph.llm.bm25 import BlockMaxIndex
from hopgraph.llm.decontamination import find_contamination
from tests.llm.corpora import (
    replace_words,
    make_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def normalized_bm25(corpus, doc, query):
    def term_score(term):
        doc_freq = sum(term in other for other in corpus)
        term_freq = doc.count(term)
        length_norm = 1.2 * (
            0.25 + 0.75 * len(doc) * len(corpus) / sum(map(len, corpus))
        )
        idf = math.log(1 + (len(corpus) - doc_freq + 0.5) / (doc_freq + 0.5))
        return idf * term_freq * 2.2 / (term_freq + length_norm)

    return sum(map(term_score, query & set(doc))) / sum(map(term_score, set(doc)))


@pytest.mark.parametrize(
    ("block_size", "threshold"), [(1, 0.5), (4, 0.2), (7, 0.6), (64, 1.0)]
)
def test_wand_matches_exhaustive_scoring(block_size, threshold):
    rng = random.Random(block_size)

    def sample_terms(min_terms, max_terms):
        return rng.choices(
            range(50),
            [1 / n for n in range(1, 51)],
            k=rng.randint(min_terms, max_terms),
        )

    corpus = [sample_terms(1, 10) for _ in range(45)]
    queries = [set(sample_terms(0, 40)) for _ in range(60)]
    lengths = np.array([*map(len, corpus)])
    index = BlockMaxIndex(np.concatenate(corpus), lengths, block_size=block_size)
    term_ids = [
        ids[ids >= 0]
        for ids in (index.terms_of(np.array([*query])) for query in queries)
    ]
    *pairs, scores = index.search(
        np.concatenate(term_ids), lengths_to_offsets([*map(len, term_ids)]), threshold
    )
    expected = {
        (query_idx, doc_idx): score
        for query_idx, query in enumerate(queries)
        for doc_idx, doc in enumerate(corpus)
        if (score := normalized_bm25(corpus, doc, query)) >= threshold - 1e-9
    }
    assert len(scores) == len(expected) > 0
    assert dict(zip(zip(*pairs), scores)) == pytest.approx(expected)


@pytest.mark.parametrize("shard_bytes", [8 << 20, 4_000])
def test_detects_contamination_at_any_offset_and_handles_edge_cases(spark, shard_bytes):
    items = {n: generate_text(f"item {n}", 12 + 3 * n) for n in range(20)} | {
        20: generate_text("essay", 600)
    }
    reordered_text = " ".join(sorted(items[9].split()))
    cases = [
        (f"{generate_text(i, i)} {items[i % 20]} {generate_text(-i, 50)}", [i % 20])
        for i in range(140)
    ]
    cases += [
        (f"{generate_text(1, 50_000)} {items[3]}", [3]),
        (f"{items[5].title().replace(' ', ',\n')} “{items[2]}”", [2, 5]),
        (replace_words(items[15], 1, 3), [15]),
        (" ".join(items[20].split()[100:170]), [20]),
        (" ".join(items[19].split()[:10]), []),
        (reordered_text, []),
        ("so why not", []),
    ]
    benchmark_df = make_df(
        spark,
        [*items.items(), (3, items[3]), (30, None), (31, "Why not?")],
        ITEMS_SCHEMA,
    )
    docs_df = make_df(
        spark, [*enumerate(text for text, _ in cases), *make_edge_case_rows()]
    )
    result_df = find_contamination(
        with_conflicting_columns(docs_df, "matches"),
        benchmark_df,
        shard_bytes=shard_bytes,
    )
    rows = result_df.collect()
    expected = [ids for _, ids in cases] + [[]] * 10
    assert [[match.item_id for match in row.matches] for row in rows] == expected
    assert all(
        row.contaminated == bool(row.matches) and row.added == "mine" for row in rows
    )


def test_detects_contamination_in_unsegmented_text_and_unicode_variants(spark):
    def generate_cjk_text(seed, length):
        alphabet = [*range(0x3041, 0x3094), *range(0x4E00, 0x4F00)]
        return "".join(map(chr, random.Random(seed).choices(alphabet, k=length)))

    items = {
        1: generate_cjk_text("item", 40),
        2: generate_text("item", 20, ("té", "ñu", "öl", "fi")),
    }
    cases = [
        (generate_cjk_text(1, 500) + items[1] + generate_cjk_text(2, 500), [1]),
        (items[1][:15], []),
        (items[1][15:30], []),
        (generate_cjk_text(3, 20_000), []),
        (unicodedata.normalize("NFD", items[2]), [2]),
        (
            items[2].replace("fi", "ﬁ").replace("é", "é\u00ad").replace("ñ", "\u200bñ"),
            [2],
        ),
        ("\u200b", []),
    ]
    docs_df = make_df(spark, enumerate(text for text, _ in cases))
    rows = find_contamination(
        docs_df, make_df(spark, items.items(), ITEMS_SCHEMA)
    ).collect()
    assert [[match.item_id for match in row.matches] for row in rows] == [
        ids for _, ids in cases
    ]
    assert {match.question_overlap for row in rows for match in row.matches} == {1}


def test_question_and_answer_overlap_are_computed_separately(spark):
    question = generate_text("question", 20)
    answer = "forty two"
    benchmark_df = make_df(
        spark, [(None, question, answer)], "item_id BIGINT, q STRING, a STRING"
    )
    docs_df = make_df(
        spark,
        enumerate([f"{question} {generate_text(1, 300)} {answer}", question, answer]),
    )
    rows = find_contamination(docs_df, benchmark_df, "q", "a").collect()
    overlaps = [
        [(m.question_overlap, m.answer_overlap) for m in row.matches] for row in rows
    ]
    assert overlaps == [[(1, 1)], [(1, 0)], []]


@pytest.mark.parametrize("items", [[], [(1, None), (2, "")]])
def test_empty_tables(spark, items):
    [row] = find_contamination(
        make_df(spark, [(1, "text")]), make_df(spark, items, ITEMS_SCHEMA)
    ).collect()
    assert (row.matches, row.contaminated) == ([], False)
    assert (
        find_contamination(
            make_df(spark, []), make_df(spark, [(1, "text")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
