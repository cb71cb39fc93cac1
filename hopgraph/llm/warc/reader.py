"""Read WARC files of any size in parallel byte-range splits.

A task that starts mid-file cannot tell whether the magic bytes it finds mark a record boundary or
occur inside a payload, which may even embed entire archives. Each task therefore emits candidate
offsets, each paired with the offset where its successor would start. The real records are exactly
those on the chain reachable from offset 0, which pointer jumping finds in a logarithmic number of
steps: first within each split, then across the splits of all files at once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.llm.arrays import chunks, find
from hopgraph.llm.tasks import Columns, map_batches, materialize_step
from hopgraph.llm.warc import records as R
from hopgraph.plans.materialize import Materialized
from hopgraph.plans.sizes import task_count
from hopgraph.plans.skew import skew_join

# Maps output columns to the WARC header fields they are copied from.
_HEADER_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "url": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
}
_RECORD_COLUMNS = {
    "path": "STRING",
    "offset": "BIGINT",
    **dict.fromkeys(_HEADER_FIELDS, "STRING"),
    "payload_bytes": "BIGINT",
    "payload_digest": "STRING",
    "payload": "BINARY",
}
_CANDIDATE_SCHEMA = (
    "path STRING, size BIGINT, start BIGINT, "
    "offsets ARRAY<BIGINT>, successors ARRAY<BIGINT>, exits ARRAY<BIGINT>"
)
_BATCH_BYTES = 2 << 20


def read_warc(
    spark: SparkSession,
    path: str,
    *,
    split_bytes: int = 8 << 20,
    payloads: bool = True,
    strict: bool = True,
) -> DataFrame:
    """Read the archives at ``path``, uncompressed or gzipped per record, as one row per record.

    Each row has the record's ``path`` and ``offset``; the header values ``record_type``,
    ``record_id``, ``date``, ``url``, ``refers_to`` and ``stated_digest`` (null if absent); and
    ``payload_bytes``, ``payload_digest`` and ``payload``, derived from the actual content without
    any HTTP header. Empty files and directories produce no rows.

    Args:
        payloads: if false, ``payload`` is null, which avoids transferring it to the JVM.
        strict: raise if a file's record chain breaks before the end of the file. Otherwise, return
            the records up to the break.
    """
    files = (
        spark.read.format("binaryFile").load(path).selectExpr("path", "length AS size")
    )
    split_starts_sql = f"explode(sequence(0L, size - 1, {split_bytes})) AS start"
    splits = materialize_step(
        files.where("size > 0").selectExpr("*", split_starts_sql),
        total="coalesce(sum(IF(start = 0, size, 0)), 0)",
        hops=f"coalesce(max(start DIV {split_bytes}), 0) + 1",
    )
    n_tasks = task_count(spark, splits.metrics["total"])
    repartitioned = splits.df.repartition(n_tasks)
    candidates = materialize_step(
        map_batches(
            repartitioned,
            lambda batches: _scan_splits(batches, split_bytes),
            _CANDIDATE_SCHEMA,
        )
    )

    reachable = _find_reachable_offsets(candidates.df, splits.metrics["hops"]).df.where(
        "reached"
    )
    if strict and (invalid_row := reachable.where("NOT sound").first()):
        raise ValueError(
            f"no whole record at offset {invalid_row.offset} of {invalid_row.path}"
        )
    entry_offsets = reachable.selectExpr(
        "path", f"offset - offset % {split_bytes} AS start", "offset"
    )
    splits_to_read = candidates.df.drop("exits").join(
        entry_offsets.hint("merge"), ["path", "start"]
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RECORD_COLUMNS.items()
    )
    return map_batches(
        splits_to_read.repartition(n_tasks),
        lambda batches: _read(batches, split_bytes, payloads),
        schema,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload size and digest from its original, and drop ``payload``.

    Takes the output of ``read_warc``. The original must match both the revisit's ``refers_to`` id
    and its stated digest. Unmatched revisits get null ``payload_bytes`` and ``payload_digest``.
    """
    metadata = materialize_step(records.drop("payload")).df
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    stated_digest = F.upper(F.substring_index("stated_digest", ":", -1))
    revisits = (
        metadata.where(is_revisit)
        .drop("payload_bytes")
        .withColumn("payload_digest", stated_digest)
    )
    originals = (
        metadata.where(~is_revisit)
        .groupBy(F.col("record_id").alias("refers_to"), "payload_digest")
        .agg(F.min("payload_bytes").alias("payload_bytes"))
    )
    resolved = skew_join(
        revisits, materialize_step(originals), ["refers_to", "payload_digest"], "left"
    )
    verified_digest = F.when(
        F.col("payload_bytes").isNotNull(), F.col("payload_digest")
    )
    return metadata.where(~is_revisit).unionByName(
        resolved.withColumn("payload_digest", verified_digest)
    )


def _scan_splits(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[Columns]:
    """Yield one row per split with its candidate offsets, successors and chain exit offsets."""
    for split in _iter_rows(batches):
        with R.open_split(
            split["path"], split["start"], split["start"] + split_bytes
        ) as reader:
            offsets, successors = (
                np.array([*reader.candidates()], np.int64).reshape(-1, 2).T
            )
        jumps = _successor_indices(offsets, successors)
        for _ in range(len(jumps).bit_length()):
            jumps = jumps[jumps]
        scan_result = {
            "offsets": offsets,
            "successors": successors,
            "exits": successors[jumps],
        }
        yield {name: [value] for name, value in (split | scan_result).items()}


def _successor_indices(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return each candidate's successor index, or its own if the successor is not in the split."""
    indices = find(offsets, successors)
    return np.where(indices < 0, np.arange(len(offsets)), indices)


def _find_reachable_offsets(candidates: DataFrame, max_hops: int) -> Materialized:
    """Return ``(path, offset, sound, reached)`` for each offset where a chain enters a split.

    An offset is ``sound`` if it has a candidate or is the end of its file. Each iteration marks the
    jump targets of reached offsets as reached, then doubles the length of every jump.
    """
    keys = ["path", "offset"]
    exits = candidates.selectExpr(
        "path", "inline(arrays_zip(offsets, exits)) AS (offset, jump)"
    )
    entry_offsets_sql = "explode(array_distinct(array_append(exits, 0L))) AS offset"
    state = materialize_step(
        candidates.selectExpr("path", "size", entry_offsets_sql)
        .distinct()
        .join(exits.hint("merge"), keys, "left")
        .selectExpr(
            *keys,
            "jump",
            "jump IS NOT NULL OR offset = size AS sound",
            "offset = 0 AS reached",
        )
    )
    for _ in range(max_hops.bit_length()):
        targets = state.df.selectExpr("path", "offset AS jump", "jump AS onward")
        doubled = state.df.where("jump IS NOT NULL").join(
            targets.hint("merge"), ["path", "jump"]
        )
        reached_jumps = state.df.where("reached AND jump IS NOT NULL")
        merged = (
            state.df.drop("jump")
            .unionByName(
                doubled.selectExpr(*keys, "onward AS jump"), allowMissingColumns=True
            )
            .unionByName(
                reached_jumps.selectExpr("path", "jump AS offset", "reached"), True
            )
            .groupBy(*keys)
            .agg(*(F.max(name).alias(name) for name in ("jump", "sound", "reached")))
        )
        previous, state = state, materialize_step(merged)
        previous.discard()
    return state


def _read(
    batches: Iterator[pa.RecordBatch], split_bytes: int, payloads: bool
) -> Iterator[Columns]:
    """Yield the records in each split that are reachable from its verified entry ``offset``."""
    for split in _iter_rows(batches):
        offsets, successors = np.array(
            [split["offsets"], split["successors"]], np.int64
        )
        jumps = _successor_indices(offsets, successors)
        reached = offsets == split["offset"]
        for _ in range(len(jumps).bit_length()):
            reached[jumps[reached]] = True
            jumps = jumps[jumps]
        offsets, successors = offsets[reached], successors[reached]
        with R.open_split(
            split["path"], split["start"], split["start"] + split_bytes
        ) as reader:
            for chunk in chunks(successors - offsets, _BATCH_BYTES):
                rows = [
                    (
                        split["path"],
                        offset,
                        *_record_to_row(reader.record(offset, successor), payloads),
                    )
                    for offset, successor in zip(
                        offsets[chunk].tolist(), successors[chunk].tolist()
                    )
                ]
                yield dict(zip(_RECORD_COLUMNS, map(list, zip(*rows))))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())


def _record_to_row(record: bytes, include_payload: bool) -> tuple:
    fields, payload = R.parse_record(record)
    header_values = (fields.get(name) for name in _HEADER_FIELDS.values())
    return (
        *header_values,
        len(payload),
        R.payload_digest(payload),
        payload if include_payload else None,
    )
