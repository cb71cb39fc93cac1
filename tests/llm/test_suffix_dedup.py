import os.path
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hopgraph.llm.bwt import Interleave, BurrowsWheelerTransform
from hopgraph.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.brute_force import repeated_positions
from tests.llm.corpora import (
    replace_words,
    make_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

BYTE_STRINGS = st.lists(st.sampled_from(b"\0a\xff"), max_size=14).map(bytes)


def transform(strings):
    return BurrowsWheelerTransform.of(
        np.frombuffer(b"".join(strings), np.uint8), np.array([*map(len, strings)])
    )


def assert_matches_brute_force(result, rows, width):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = Counter(
        (
            doc_id,
            bytes(byte for pos, byte in enumerate(text) if pos not in removed),
            len(removed),
            tuple(sorted(pos for pos in removed if pos - 1 not in removed)),
        )
        for (doc_id, text), removed in zip(texts, repeated_positions(texts, width))
    )
    assert expected == Counter(
        (
            row.doc_id,
            row.kept_bytes,
            row.n_removed,
            tuple(span.start for span in row.spans),
        )
        for row in result.collect()
    )


def test_bwt_matches_known_example():
    bwt = transform([b"banana"])
    assert np.delete(bwt.last, bwt.heads).tobytes() == b"annbaa"
    assert bwt.heads.tolist() == [4]


@settings(deadline=None)
@given(st.lists(st.lists(BYTE_STRINGS, min_size=1, max_size=4), min_size=1, max_size=4))
def test_bwt_merge_matches_full_suffix_sort(shards):
    merged = Interleave([transform(shard) for shard in shards], depth=15)
    suffixes = {}
    for string_index, (string, row) in enumerate(zip(sum(shards, []), merged.heads)):
        for pos in range(len(string) + 1):
            suffixes[row], row = (string[pos:], string_index), merged.following[row]
    ordered = [suffixes[row] for row in merged.order]
    assert ordered == sorted(suffixes.values())
    expected = [
        len(os.path.commonprefix([a[0], b[0]])) for a, b in zip(ordered, ordered[1:])
    ]
    assert (
        merged.common_prefixes(merged.order[:-1], merged.order[1:]).tolist() == expected
    )


def test_handles_duplicate_documents_repeated_passages_and_edge_cases(
    spark, at_any_size
):
    original = generate_text(1, 200)
    passage = "é" * 10 + "0123456789" * 3
    rows = [
        (7, original),
        (-(2**62), replace_words(original, 1, 6)),
        (2**62 + 1, original),
        (10, f"<{passage}>"),
        (11, f"[{passage}]"),
        (12, f"({passage[:-1]})"),
        (13, passage[:20]),
        (14, passage[20:]),
        (15, generate_text(2, 30) * 2),
        (16, "x" * 70),
        (20, f"{generate_text(3, 20)} {passage}"),
        (20, f"{generate_text(4, 30)} {generate_text(3, 20)}"),
        *make_edge_case_rows(),
    ]
    result = remove_repeated_bytes(
        with_conflicting_columns(make_df(spark, rows), "spans", "starts")
    )
    assert_matches_brute_force(result, rows, 50)
    removed = {row.doc_id: (row.n_removed, row.starts) for row in result.collect()}
    assert (removed[11], removed[12]) == ((50, "mine"), (0, "mine"))


@pytest.mark.parametrize(("width", "hot_segments"), [(1, 2000), (12, 2000), (12, 3)])
def test_matches_brute_force_on_binary_alphabet(spark, width, hot_segments):
    rng = random.Random(width)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(60))))
        for doc_id in range(150)
    ]
    result = remove_repeated_bytes(
        make_df(spark, rows), width, hot_segments=hot_segments
    )
    assert_matches_brute_force(result, rows, width)


def test_empty_table(spark):
    assert remove_repeated_bytes(make_df(spark, [])).count() == 0
