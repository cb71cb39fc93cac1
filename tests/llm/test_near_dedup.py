from collections import Counter

import numpy as np
import pytest

from hopgraph.llm import tiles
from hopgraph.llm.components import connected_components
from hopgraph.llm.minhash import MinHash
from hopgraph.llm.near_dedup import drop_near_duplicates, near_duplicates
from hopgraph.llm.tasks import materialize_step
from hopgraph.llm.texts import Texts
from tests.llm.brute_force import min_component_ids, shingles
from tests.llm.corpora import (
    replace_words,
    make_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def numbered_words(prefix, start, end):
    return " ".join(f"{prefix}w{i}" for i in range(start, end))


def assert_matches_brute_force(result_df, rows, width):
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    expected = [
        (i, len(s), min_id, i == min_id)
        for (i, s), min_id in zip(shingle_sets, min_component_ids(shingle_sets))
    ]
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


def sample_set_pairs(minhash, n_common, n_unique):
    """Return MinHash signatures for 1,500 pairs of sets with the same overlap."""
    word_ranges = [(0, n_unique + n_common), (n_unique, 2 * n_unique + n_common)]
    texts = [
        Texts.of([numbered_words(pair, *bounds) for pair in range(1500)])
        for bounds in word_ranges
    ]
    return [minhash.sample(*minhash.shingles(batch)) for batch in texts]


def test_pairs_at_threshold_collide_and_pass_sketch_filter():
    minhash = MinHash(shingle_words=1)
    left, right = sample_set_pairs(minhash, 80, 10)
    collisions = minhash.band_keys(left) == minhash.band_keys(right)
    assert collisions.any(axis=1).all()
    assert collisions.mean() == pytest.approx(0.8**minhash.band_rows, abs=0.01)
    estimates = minhash.estimate(
        minhash.odd_sketches(left), minhash.odd_sketches(right)
    )
    assert estimates.mean() == pytest.approx(0.8, abs=0.005)
    assert estimates.min() > minhash.lowest_estimate


def test_odd_sketches_are_more_accurate_than_same_size_signatures():
    minhash = MinHash(shingle_words=1)
    left, right = sample_set_pairs(minhash, 190, 5)
    estimates = minhash.estimate(
        minhash.odd_sketches(left), minhash.odd_sketches(right)
    )
    baseline = (left == right)[:, : minhash.sketch_bits // 32].mean(axis=1)
    assert np.abs(estimates - 0.95).mean() < np.abs(baseline - 0.95).mean() / 2


def test_rejects_too_few_samples_for_threshold():
    with pytest.raises(ValueError, match="too few samples"):
        MinHash(threshold=0.1, samples=16)


def test_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    rows = [
        (1, numbered_words("at", 0, 43)),
        (2, numbered_words("at", 0, 53)),
        (3, numbered_words("below", 0, 43)),
        (4, numbered_words("below", 0, 54)),
        *(
            (30 - step, numbered_words("chain", 8 * step, 8 * step + 100))
            for step in range(15)
        ),
        (40, "Two\tWORDS"),
        (41, "two words\n"),
        (42, "words two"),
        (43, "ÉTÉ"),
        (44, "été"),
        (50, "two words"),
        (50, "other words"),
        *make_edge_case_rows(),
    ]
    result_df = near_duplicates(
        with_conflicting_columns(make_df(spark, rows), "kept", "item"), MinHash(4)
    )
    assert_matches_brute_force(result_df, rows, 4)
    components = {row.doc_id: row.component_id for row in result_df.collect()}
    assert [components[doc_id] for doc_id in (2, 4, 30, 41, 44)] == [1, 4, 16, 40, 44]


def test_large_buckets_with_outliers_are_split_into_blocks(spark, as_if_large):
    original = generate_text(1, 150)
    variant = replace_words(original, 0, 9)
    copies = [
        replace_words(base, n, n % 7)
        for base in (original, variant)
        for n in range(1, 150)
    ]
    rows = list(
        enumerate(
            [*copies, *[original] * 30, *(generate_text(n, 40) for n in range(2, 40))]
        )
    )
    assert_matches_brute_force(
        near_duplicates(make_df(spark, rows), block_bytes=10_000), rows, 5
    )


def test_hot_bucket_requires_linear_work(spark, monkeypatch):
    row_counts = []
    original_link_tiles = tiles.link_tiles

    def spy_link_tiles(df, *args):
        row_counts.append(df.count())
        return original_link_tiles(df, *args)

    monkeypatch.setattr(tiles, "link_tiles", spy_link_tiles)
    rows = [(n, replace_words(generate_text(1, 200), n, 1)) for n in range(2_000)]
    result_df = near_duplicates(make_df(spark, rows), block_bytes=50_000)
    assert [row.doc_id for row in result_df.where("kept").collect()] == [0]
    assert sum(row_counts) < 1.2 * len(rows)


def test_drop_near_duplicates_preserves_columns(spark):
    docs_df = with_conflicting_columns(
        make_df(spark, [(2, "a b"), (1, "A b"), (3, None), (None, "a b")])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert {row.doc_id for row in deduplicated_df.collect()} == {1, 3, None}


def test_empty_table_returns_no_rows(spark):
    assert near_duplicates(make_df(spark, [])).count() == 0


def test_connected_components_on_chain_and_star_graphs(spark, at_any_size):
    edges = [(n, n + 1) for n in range(60) if n != 29] + [
        (100, n) for n in range(101, 120)
    ]
    labels = connected_components(
        materialize_step(make_df(spark, edges, "src BIGINT, dst BIGINT"))
    ).df.collect()
    components = {
        frozenset(r.id for r in labels if r.label == row.label) for row in labels
    }
    assert components == {
        frozenset(range(*bounds)) for bounds in [(0, 30), (30, 61), (100, 120)]
    }
