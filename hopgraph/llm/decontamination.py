"""Detect benchmark items in training documents with BM25 retrieval and n-gram verification."""

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.llm.arrays import (
    distinct,
    find,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    window_hashes,
)
from hopgraph.llm.bm25 import BlockMaxIndex
from hopgraph.llm.tasks import add_computed_columns, unused_column_name, sanitize_utf8
from hopgraph.llm.texts import SPACE, CharacterMap, Texts, Tokens

MATCHES_TYPE = (
    "ARRAY<STRUCT<item_id: BIGINT, score: DOUBLE, "
    "question_overlap: DOUBLE, answer_overlap: DOUBLE>>"
)

_SLICE_BYTES = 1 << 20
_ITEM_OVERHEAD = 64
_INVISIBLE = 0
# Unicode name prefixes of Chinese and Japanese characters, which are written without spaces.
_UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA")


@dataclass(frozen=True)
class ContaminationCriteria:
    """Thresholds for deciding whether a document contains a benchmark item.

    Words are runs of letters and digits, lowercased, NFKC-normalized and stripped of invisible
    characters. Each Chinese or Japanese character is a word. Items are indexed in entries of up to
    ``entry_words`` words, and documents are queried in overlapping passages so that every run of
    that many words falls within one passage.

    Attributes:
        min_score: the minimum BM25 score for a passage to retrieve an entry, as a fraction of the
            entry's score for its own terms.
        ngram_words: the n-gram size. An item's word overlaps with a document if it is part of an
            n-gram, or of an entire shorter question or answer, that the document also contains.
        min_overlap: the minimum overlap ratio of the question, or of question and answer combined,
            for a retrieved item to match. ``entry_words`` overlapping words always suffice.
        min_words: the minimum number of overlapping words. Shorter items are indistinguishable
            from coincidental overlap and never match.
    """

    entry_words: int = 32
    min_score: float = 0.5
    ngram_words: int = 5
    min_overlap: float = 0.5
    min_words: int = 8


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    question: str = "text",
    answer: str | None = None,
    *,
    criteria: ContaminationCriteria = ContaminationCriteria(),
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Add ``matches``, all benchmark items found anywhere in ``text``, and a ``contaminated`` flag.

    A match has the ``item_id``, the best normalized BM25 ``score``, and the ``question_overlap``
    and ``answer_overlap``, which are null for a part without words. Matches are sorted by item ID.

    Rows are evaluated independently, and a null or empty text matches nothing. Benchmark items are
    deduplicated, and an empty benchmark matches nothing. Other columns pass through, unless they
    share a name with an added column.

    Args:
        benchmark: ``item_id``, the ``question`` column and, optionally, the ``answer`` column.
        shard_bytes: the approximate limit on benchmark text per broadcast index. A larger
            benchmark is sharded by measured size, and each document is checked against every shard.
    """
    temp_col = unused_column_name(docs)
    result_df = docs.withColumn(temp_col, F.array().cast(MATCHES_TYPE))
    for items in _iter_benchmark_shards(benchmark, question, answer, shard_bytes):
        broadcast_matcher = docs.sparkSession.sparkContext.broadcast(
            _BenchmarkMatcher(items, criteria)
        )
        result_df = add_computed_columns(
            result_df,
            sanitize_utf8(),
            lambda texts, matcher=broadcast_matcher: {
                "matches": matcher.value.match(texts)
            },
            f"matches {MATCHES_TYPE}",
            _SLICE_BYTES,
        ).withColumn(temp_col, F.concat(temp_col, "matches"))
    output_cols = {
        "matches": F.array_sort(temp_col),
        "contaminated": F.array_size(temp_col) > 0,
    }
    return result_df.withColumns(output_cols).drop(temp_col)


def _iter_benchmark_shards(
    benchmark: DataFrame, question: str, answer: str | None, shard_bytes: int
) -> Iterator[pa.Table]:
    items = benchmark.select(
        F.col("item_id").cast("bigint"),
        sanitize_utf8(question).alias("question"),
        (sanitize_utf8(answer) if answer else F.lit("")).alias("answer"),
    ).distinct()
    total_bytes = F.sum(
        F.octet_length(F.concat_ws("", "question", "answer")) + _ITEM_OVERHEAD
    )
    n_shards = math.ceil((items.agg(total_bytes).first()[0] or 0) / shard_bytes)
    for shard in range(n_shards):
        table = items.where(
            F.pmod(F.xxhash64(*items.columns), F.lit(n_shards)) == shard
        ).toArrow()
        yield table.sort_by([(name, "ascending") for name in items.columns])


def _normalize_word_character(character: str) -> int:
    """Return a character's normalized code point, negated if it is a standalone word."""
    if not character.isalnum():
        return _INVISIBLE if unicodedata.category(character) == "Cf" else SPACE
    code_point = ord(character.lower()[0])
    return (
        -code_point
        if unicodedata.name(character, "").startswith(_UNSPACED_SCRIPTS)
        else code_point
    )


_WORD_CHARACTERS = CharacterMap(_normalize_word_character)


def _tokenize_words(column: pa.Array | pa.ChunkedArray) -> Tokens:
    normalized = [
        unicodedata.normalize("NFKC", text or "") for text in column.to_pylist()
    ]
    code_points = _WORD_CHARACTERS(
        np.frombuffer("".join(normalized).encode("utf-32-le"), "<u4")
    )
    offsets = lengths_to_offsets([*map(len, normalized)])
    if len(invisible := np.flatnonzero(code_points == _INVISIBLE)):
        code_points = np.delete(code_points, invisible)
        offsets = offsets - invisible.searchsorted(offsets)
    if len(standalone := np.flatnonzero(code_points < 0)):
        code_points = np.insert(
            np.abs(code_points), np.append(standalone, standalone + 1), SPACE
        )
        offsets = offsets + 2 * standalone.searchsorted(offsets)
    return Texts.from_code_points(code_points, offsets).words


class _BenchmarkMatcher:
    """The BM25 index of one benchmark shard, plus its tokenized items for verification."""

    def __init__(self, items: pa.Table, criteria: ContaminationCriteria) -> None:
        self._criteria = criteria
        self._item_ids = items["item_id"].to_pylist()
        pairs = zip(items["question"].to_pylist(), items["answer"].to_pylist())
        words = _tokenize_words(
            pa.array([part for pair in pairs for part in pair], pa.string())
        )
        self._hashes = words.hashes
        self._part_offsets = words.offsets

        lengths = np.diff(words.offsets[::2])
        n_entries = -(-lengths // criteria.entry_words)
        self._entry_items = entry_items = list_parent_indices(n_entries)
        sizes = (lengths[entry_items] + concat_ranges(0, n_entries)) // n_entries[
            entry_items
        ]
        self._index = BlockMaxIndex(words.hashes, sizes) if len(sizes) else None

    def match(self, column: pa.Array) -> list[list[tuple]]:
        """Return the verified matches for each text."""
        words = _tokenize_words(column)
        matches = [[] for _ in range(len(column))]
        for row, scores in self._retrieve(words).items():
            doc_ngrams = _Grams(
                words.hashes[words.offsets[row] : words.offsets[row + 1]]
            )
            for item, score in scores.items():
                if overlaps := self._verify(item, doc_ngrams):
                    matches[row].append((self._item_ids[item], score, *overlaps))
        return matches

    def _retrieve(self, words: Tokens) -> dict[int, dict[int, float]]:
        """Return the best score across passages and entries, keyed by text and candidate item."""
        if self._index is None:
            return {}
        overlap = self._criteria.entry_words
        n_terms = self._index.n_terms
        stride = 2 * overlap
        n_passages = np.maximum(-(-(words.counts - overlap) // stride), 1)
        rows = list_parent_indices(n_passages)
        starts = words.offsets[rows] + stride * concat_ranges(0, n_passages)
        ends = np.minimum(starts + stride + overlap, words.offsets[rows + 1])

        terms = self._index.terms_of(words.hashes)
        in_vocab_offsets = lengths_to_offsets(terms >= 0)
        counts = in_vocab_offsets[ends] - in_vocab_offsets[starts]
        keys = (
            list_parent_indices(counts) * n_terms
            + terms[terms >= 0][concat_ranges(in_vocab_offsets[starts], counts)]
        )
        passages, terms = np.divmod(distinct(keys), n_terms)
        offsets = np.searchsorted(passages, np.arange(len(rows) + 1))
        passages, entries, scores = self._index.search(
            terms, offsets, self._criteria.min_score
        )

        best_scores: dict[int, dict[int, float]] = {}
        for hit in np.argsort(scores):
            best_scores.setdefault(rows[passages[hit]], {})[
                self._entry_items[entries[hit]]
            ] = scores[hit]
        return best_scores

    def _verify(
        self, item: int, doc_ngrams: "_Grams"
    ) -> tuple[float | None, ...] | None:
        """Return an item's question and answer overlap ratios, or None if it fails the criteria."""
        criteria = self._criteria
        bounds = self._part_offsets[2 * item : 2 * item + 3]
        parts = [self._hashes[start:end] for start, end in zip(bounds, bounds[1:])]
        covered = [doc_ngrams.covered(part, criteria.ngram_words) for part in parts]
        ratios = [
            n / len(part) if len(part) else None for n, part in zip(covered, parts)
        ]
        best_ratio = max(ratios[0] or 0, sum(covered) / (bounds[-1] - bounds[0]))
        meets_threshold = (
            best_ratio >= criteria.min_overlap or sum(covered) >= criteria.entry_words
        )
        return (
            tuple(ratios)
            if meets_threshold and sum(covered) >= criteria.min_words
            else None
        )


class _Grams:
    """The word n-gram hashes of one document, lazily sorted and cached per n-gram size."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._hashes, self._by_width = hashes, {}

    def covered(self, words: np.ndarray, width: int) -> int:
        """Count the words covered by an n-gram of size ``width`` that is also in the document."""
        width = min(width, len(words))
        if not width:
            return 0
        if width not in self._by_width:
            self._by_width[width] = np.sort(window_hashes(self._hashes, width))
        matched = find(self._by_width[width], window_hashes(words, width)) >= 0
        return int(np.count_nonzero(np.convolve(matched, np.ones(width))))
