"""Find, extract and remove byte ranges (spans) shared between documents.

A *span table* has one row per document with spans: ``(doc_id, version, tags, starts, ends)``.
Within a tag, the half-open ranges are sorted, disjoint and non-adjacent. ``version`` is a hash of
the text, which distinguishes different texts with the same id.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopgraph.llm.arrays import (
    run_start_mask,
    mix64,
    lengths_to_offsets,
    find_runs,
    concat_ranges,
    window_minima,
)
from hopgraph.llm.joins import join_as_struct
from hopgraph.llm.parcels import (
    PACKED_SCHEMA,
    RecordShuffle,
    keyed_record_dtype,
    records,
    find_shared_records,
)
from hopgraph.llm.tasks import (
    Columns,
    add_computed_columns,
    map_groups,
    materialize_step,
    iter_text_slices,
    unused_column_name,
)
from hopgraph.llm.texts import Texts
from hopgraph.plans.materialize import Materialized

# The (keys, starts, ends) of byte ranges in a batch of texts.
KeyedRanges = tuple[np.ndarray, np.ndarray, np.ndarray]

_LOCATION_FIELDS = [("version", "i4"), ("start", "i4"), ("length", "i4")]
SPAN_DTYPE = np.dtype([("owner", "i8"), *_LOCATION_FIELDS])
KEYED_SPAN_DTYPE = keyed_record_dtype(*_LOCATION_FIELDS)
TAGGED_SPAN_DTYPE = np.dtype([*SPAN_DTYPE.descr, ("tag", "i4")])
_SPAN_TABLE_SCHEMA = (
    "doc_id BIGINT, version INT, tags ARRAY<INT>, starts ARRAY<INT>, ends ARRAY<INT>"
)


def text_bytes() -> Column:
    """Cast the ``text`` column to binary, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def document_keys() -> dict[str, Column]:
    """Return the join keys that identify a text: ``doc_id`` and ``version``."""
    return {"doc_id": F.col("doc_id").cast("bigint"), "version": F.hash(text_bytes())}


def docs_to_excerpts(docs: DataFrame) -> DataFrame:
    """Convert each document to a ``(doc_id, version, offset, text)`` excerpt at offset 0."""
    columns = document_keys() | {"offset": F.lit(0), "text": text_bytes()}
    return docs.select(*(column.alias(name) for name, column in columns.items()))


def total_bytes(excerpts: DataFrame) -> int:
    """Return the total size of the excerpts in bytes."""
    return excerpts.agg(F.sum(F.length("text"))).first()[0] or 0


def read_spans(
    texts: DataFrame, spans: Materialized, *, rare: bool = True
) -> DataFrame:
    """Extract one excerpt per span, with its ``tag``, from the output of ``docs_to_excerpts``."""
    return (
        join_as_struct(texts.drop("offset"), spans, document_keys(), rare=rare)
        .select("found.*", "text")
        .selectExpr(
            "*", "inline(arrays_zip(tags, starts, ends)) AS (tag, offset, stop)"
        )
        .withColumn("text", F.expr("substring(text, offset + 1, stop - offset)"))
        .select("doc_id", "version", "offset", "text", "tag")
    )


def remove_spans(
    docs: DataFrame, spans: Materialized, *, rare: bool = True
) -> DataFrame:
    """Remove the spans from each document, adding ``spans``, ``n_removed`` and ``kept_bytes``."""
    temp_column = unused_column_name(docs)
    doc_spans, text = F.col(temp_column), text_bytes()
    untagged = spans.subset(spans.df.drop("tags"))
    joined = join_as_struct(
        docs, untagged, document_keys(), "left", temp_column, rare=rare
    )
    # Send only texts with spans to Python. Doing this in SQL would copy the full text per span.
    work = F.struct(
        F.when(doc_spans.isNotNull(), text).alias("text"),
        doc_spans.starts,
        doc_spans.ends,
    )
    cleaned = add_computed_columns(
        joined, work, _remove_spans_from_batch, "kept_bytes BINARY"
    )
    starts = F.coalesce(doc_spans.starts, F.array())
    ends = F.coalesce(doc_spans.ends, F.array())
    ranges = F.zip_with(
        starts, ends, lambda s, e: F.struct(s.alias("start"), e.alias("end"))
    )
    new_columns = {
        "n_removed": F.aggregate(
            ranges, F.lit(0).cast("bigint"), lambda acc, r: acc + r.end - r.start
        ),
        "spans": ranges,
        "kept_bytes": F.when(doc_spans.isNull(), text).otherwise(F.col("kept_bytes")),
    }
    return cleaned.withColumns(new_columns).drop(temp_column)


def _remove_spans_from_batch(work: pa.StructArray) -> Columns:
    column, starts, ends = work.flatten()
    texts = Texts.of(column)
    base_offsets = texts.offsets[pc.list_parent_indices(starts).to_numpy()]
    deltas = np.zeros(len(texts.data) + 1, np.int8)
    deltas[base_offsets + starts.flatten().to_numpy()] += 1
    deltas[base_offsets + ends.flatten().to_numpy()] -= 1
    keep_mask = np.cumsum(deltas[:-1], dtype=np.int8) == 0
    return {
        "kept_bytes": Texts(
            texts.data[keep_mask], lengths_to_offsets(texts.count(keep_mask))
        ).to_arrow()
    }


def group_windows_by_anchor(
    hashes: np.ndarray, offsets: np.ndarray, width: int, anchor_width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group consecutive windows of ``width`` symbols by anchor, the minimum hash in a window.

    Identical windows have the same anchor regardless of position, and adjacent windows usually
    share an anchor (winnowing; Schleimer, Wilkerson and Aiken, 2003).

    Args:
        hashes: the hash of every ``anchor_width``-gram, including those crossing text boundaries.
        offsets: the start offset of each text in the symbol sequence.

    Returns:
        The anchor, first window and window count of each run. The count is at most the number of
        hashes in a window. No window crosses a text boundary.
    """
    max_run = width - anchor_width + 1
    anchors = window_minima(hashes, max_run)
    is_run_start = run_start_mask(anchors)
    boundaries = np.concatenate([offsets, offsets - width + 1])
    is_run_start[boundaries[(boundaries >= 0) & (boundaries < len(is_run_start))]] = (
        True
    )
    starts = np.flatnonzero(is_run_start)
    counts = np.diff(starts, append=len(anchors))
    text_ends = np.repeat(offsets[1:], np.diff(np.searchsorted(starts, offsets)))
    in_bounds = starts + width <= text_ends
    starts = starts[in_bounds]
    counts = counts[in_bounds]
    n_chunks = -(-counts // max_run)
    chunk_offsets = max_run * concat_ranges(0, n_chunks)
    starts = np.repeat(starts, n_chunks) + chunk_offsets
    return (
        anchors[starts],
        starts,
        np.minimum(np.repeat(counts, n_chunks) - chunk_offsets, max_run),
    )


def ranges_to_span_fields(
    batch: pa.RecordBatch, texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> Columns:
    """Convert byte ranges in a batch of excerpts to ``SPAN_DTYPE`` fields."""
    rows = np.searchsorted(texts.offsets, starts, "right") - 1
    return {
        "owner": batch["doc_id"].to_numpy()[rows],
        "version": batch["version"].to_numpy()[rows],
        "start": starts + (batch["offset"].to_numpy() - texts.offsets[:-1])[rows],
        "length": ends - starts,
    }


def find_shared_spans(
    excerpts: DataFrame,
    extract_ranges: Callable[[Texts], KeyedRanges],
    doc_shuffle: RecordShuffle,
    n_ranges: float,
    *,
    spare_first: bool = False,
) -> DataFrame:
    """Find ranges whose key also occurs in another document, packed for ``build_span_table``.

    Args:
        n_ranges: the estimated total number of ranges across all excerpts.
        spare_first: exclude the ranges of the smallest ``doc_id`` for each key.
    """

    def extract_spans(batch: pa.RecordBatch) -> np.ndarray:
        texts = Texts.of(batch["text"])
        keys, starts, ends = extract_ranges(texts)
        return records(
            KEYED_SPAN_DTYPE,
            key=keys,
            **ranges_to_span_fields(batch, texts, starts, ends),
        )

    return find_shared_records(
        excerpts.where("doc_id IS NOT NULL"),
        lambda batches: map(extract_spans, iter_text_slices(batches)),
        RecordShuffle.sized(excerpts.sparkSession, KEYED_SPAN_DTYPE, n_ranges),
        lambda shared: pack_spans(
            doc_shuffle, {name: shared[name] for name in SPAN_DTYPE.names}
        ),
        PACKED_SCHEMA,
        spare_first=spare_first,
    )


def pack_spans(doc_shuffle: RecordShuffle, fields: Columns) -> Columns:
    """Pack spans for a shuffle that partitions them by document."""
    return doc_shuffle.pack(
        records(TAGGED_SPAN_DTYPE, **fields), mix64(fields["owner"])
    )


def build_span_table(
    packed_spans: DataFrame, doc_shuffle: RecordShuffle
) -> Materialized:
    """Merge overlapping or adjacent spans. The ``covered`` metric is their total length."""

    def merge_spans(bucket: pa.Table) -> Columns:
        spans = doc_shuffle.unpack(bucket["parcel"])
        order = np.lexsort(
            [spans[name] for name in ("start", "tag", "version", "owner")]
        )
        spans = spans.take(order)
        # A group id in the high bits prevents merging spans of different texts or tags.
        group_ids = np.cumsum(
            run_start_mask(spans["owner"], spans["version"], spans["tag"])
        )
        starts = (group_ids << 32) + spans["start"]
        max_ends = np.maximum.accumulate(starts + spans["length"])
        first_rows = np.flatnonzero(starts > np.append(-1, max_ends[:-1]))
        merged = spans.take(first_rows)
        ends = max_ends[np.append(first_rows[1:], len(starts)) - 1]
        doc_starts, counts = find_runs(merged["owner"], merged["version"])
        list_columns = {"tags": merged["tag"], "starts": merged["start"], "ends": ends}
        return {
            "doc_id": merged["owner"][doc_starts],
            "version": merged["version"][doc_starts],
        } | {
            name: pa.ListArray.from_arrays(
                lengths_to_offsets(counts), values.astype(np.int32)
            )
            for name, values in list_columns.items()
        }

    covered_expr = (
        "aggregate(zip_with(starts, ends, (s, e) -> e - s), 0L, (a, n) -> a + n)"
    )
    table = map_groups(packed_spans, "bucket", merge_spans, _SPAN_TABLE_SCHEMA)
    return materialize_step(table, covered=f"coalesce(sum({covered_expr}), 0)")
