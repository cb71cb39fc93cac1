"""Deduplicate paragraphs and passages across documents.

Candidate paragraphs are found with MinHash LSH tuned for high recall, verified by exact Jaccard
similarity and clustered into connected components. Each component's paragraphs are kept only in
the document with its smallest ``doc_id``.

Paragraph matching misses passages that are embedded in a longer paragraph or span several short
ones, so a second pass looks for exact matches of sliding word windows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.llm import spans as S
from hopgraph.llm.arrays import distinct, window_hashes
from hopgraph.llm.linking import find_later_duplicates
from hopgraph.llm.minhash import MinHash
from hopgraph.llm.parcels import PACKED_SCHEMA, RecordShuffle
from hopgraph.llm.tasks import Columns, map_batches
from hopgraph.llm.texts import Texts

PARAGRAPH_MINHASH = MinHash(samples=96, miss_rate=1e-3)
# Only used to size shuffles.
_BYTES_PER_WORD = 6


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    scheme: MinHash = PARAGRAPH_MINHASH,
    *,
    verbatim: bool = True,
) -> DataFrame:
    """Remove passages that also appear in a document with a smaller ``doc_id``.

    A paragraph is a line with at least ``min_words`` words, including its trailing newline. Shorter
    lines are skipped. All matching runs on the original input and ignores ASCII case.

    Every input row is returned, and null texts stay null. Duplicates within a document, or among
    rows with the same id, are kept. Rows with a null id are unchanged and cause no removals
    elsewhere. Task memory is proportional to the longest text.

    Args:
        verbatim: also remove every sequence of ``min_words`` words that appears verbatim in an
            earlier document, regardless of line breaks.

    Returns:
        The input with the deduplicated ``text``, plus ``n_removed`` (bytes) and ``spans`` (the
        removed byte ranges), which replace any existing columns with those names.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = S.docs_to_excerpts(docs)
    n_words = S.total_bytes(texts) / _BYTES_PER_WORD
    span_shuffle = RecordShuffle.sized(
        docs.sparkSession, S.TAGGED_SPAN_DTYPE, n_words / 4
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield S.pack_spans(
                span_shuffle,
                {name: batch[name].to_numpy() for name in S.SPAN_DTYPE.names},
            )

    duplicates = find_later_duplicates(
        texts, scheme, lambda batch: _split_paragraphs(batch, min_words)
    )
    packed_spans_df = map_batches(
        duplicates.df.toDF(*S.SPAN_DTYPE.names), pack_batches, PACKED_SCHEMA
    )
    if verbatim:
        packed_spans_df = packed_spans_df.union(
            _find_verbatim_passages(texts, min_words, n_words, span_shuffle)
        )
    deduped_df = S.remove_spans(docs, S.build_span_table(packed_spans_df, span_shuffle))
    deduped_text = F.when(F.col("text").isNotNull(), F.col("kept_bytes").cast("string"))
    return deduped_df.withColumn("text", deduped_text).drop("kept_bytes")


def _split_paragraphs(
    texts: Texts, min_words: int
) -> tuple[Texts, np.ndarray, np.ndarray]:
    line_starts = np.flatnonzero(texts.data == ord("\n")) + 1
    lines = Texts(texts.data, distinct(np.concatenate([texts.offsets, line_starts])))
    paragraph_indices = np.flatnonzero(lines.words.counts >= min_words)
    row_indices = (
        np.searchsorted(texts.offsets, lines.offsets[paragraph_indices], "right") - 1
    )
    return (
        lines.take(paragraph_indices),
        row_indices,
        lines.offsets[paragraph_indices] - texts.offsets[row_indices],
    )


def _find_verbatim_passages(
    texts: DataFrame, window_size: int, n_words: float, span_shuffle: RecordShuffle
) -> DataFrame:
    """Return packed spans of word windows whose 64-bit hash also occurs in an earlier document.

    An initial shuffle of a few anchors per window narrows the search to candidate spans.
    """
    anchor_size = max(1, 3 * window_size // 5)

    def extract_anchors(batch: Texts) -> S.KeyedRanges:
        words = batch.ascii_lower().words
        hashes = window_hashes(words.hashes, anchor_size)
        keys, start_indices, counts = S.group_windows_by_anchor(
            hashes, words.offsets, window_size, anchor_size
        )
        return (
            keys,
            words.starts[start_indices],
            words.ends[start_indices + counts + window_size - 2],
        )

    def extract_windows(batch: Texts) -> S.KeyedRanges:
        words = batch.ascii_lower().words
        start_indices, keys = words.windows(window_size)
        return (
            keys,
            words.starts[start_indices],
            words.ends[start_indices + window_size - 1],
        )

    n_anchors = 2 * n_words / (window_size - anchor_size + 2)
    candidate_spans = S.build_span_table(
        S.find_shared_spans(texts, extract_anchors, span_shuffle, n_anchors),
        span_shuffle,
    )
    n_windows = candidate_spans.metrics["covered"] / _BYTES_PER_WORD
    excerpts_df = S.read_spans(texts, candidate_spans)
    return S.find_shared_spans(
        excerpts_df, extract_windows, span_shuffle, n_windows, spare_first=True
    )
