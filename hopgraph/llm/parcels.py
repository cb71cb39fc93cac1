"""Shuffle billions of small fixed-width records without creating a Spark row for each.

Each task packs the records for a bucket into a single compressed blob (the ``parcel`` column).
Spark shuffles the blobs, and each bucket is unpacked as a whole. The number of buckets scales with
the number of records, so bucket size does not grow with the input.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from hopgraph.llm.arrays import mix64, find_runs
from hopgraph.llm.tasks import Columns, map_batches, map_groups

PACKED_SCHEMA = "bucket BIGINT, parcel BINARY"

_BUCKET_BYTES = 16 << 20
_BUFFER_BYTES = 16 << 20
# Spark hash-partitions the buckets, so each partition needs several to avoid skew.
_BUCKETS_PER_PARTITION = 3
# Smaller buckets would produce blobs of only a few records, which cost more than plain rows.
_MIN_FILL_RATIO = 1 / 32


def bucket_count(
    spark: SparkSession, total_bytes: float, bucket_bytes: int = _BUCKET_BYTES
) -> int:
    """Return a bucket count that fits ``total_bytes``.

    The count is raised to use all shuffle partitions, as long as buckets do not get too small.
    """
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets_for_parallelism = min(
        _BUCKETS_PER_PARTITION * n_partitions,
        total_bytes / (_MIN_FILL_RATIO * bucket_bytes),
    )
    return math.ceil(max(1, buckets_for_parallelism, total_bytes / bucket_bytes))


def records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from columns. Omitted fields are zero-filled."""
    result = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        result[name] = values
    return result


def buffer_records(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small record arrays into batches large enough to combine and pack efficiently."""
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= _BUFFER_BYTES:
            yield np.concatenate(buffer)
            buffer, buffered_bytes = [], 0
    if buffered_bytes:
        yield np.concatenate(buffer)


@dataclass(frozen=True)
class RecordShuffle:
    """Packs and unpacks records of dtype ``layout`` for a shuffle into ``n_buckets`` buckets."""

    layout: np.dtype
    n_buckets: int

    @classmethod
    def sized(
        cls, spark: SparkSession, dtype: np.dtype, n_records: float
    ) -> RecordShuffle:
        """Create a shuffle with a bucket count suited to about ``n_records`` records."""
        return cls(dtype, bucket_count(spark, n_records * dtype.itemsize))

    def pack(self, items: np.ndarray, partition_keys: np.ndarray) -> Columns:
        """Pack records into ``PACKED_SCHEMA`` rows, bucketed by ``partition_keys % n_buckets``."""
        buckets = (partition_keys % np.uint64(self.n_buckets)).astype(
            np.min_scalar_type(self.n_buckets)
        )
        order = np.argsort(buckets, kind="stable")
        buckets = buckets[order]
        record_bytes = (
            items.take(order).view(np.uint8).reshape(-1, self.layout.itemsize)
        )
        starts, lengths = find_runs(buckets)
        compress = zstandard.ZstdCompressor(level=1).compress
        # Transpose so that each field's mostly constant high bytes are adjacent and compress well.
        blobs = [
            compress(record_bytes[start : start + n].T.tobytes())
            for start, n in zip(starts, lengths)
        ]
        return {"bucket": buckets[starts].astype(np.int64), "parcel": blobs}

    def unpack(self, blobs: pa.ChunkedArray) -> np.ndarray:
        """Decompress one or more blobs into a single record array, preserving order."""
        decompress = zstandard.ZstdDecompressor().decompress
        byte_planes = [
            np.frombuffer(decompress(blob), np.uint8).reshape(self.layout.itemsize, -1)
            for blob in blobs.to_pylist()
        ]
        record_bytes = np.empty(
            (sum(plane.shape[1] for plane in byte_planes), self.layout.itemsize),
            np.uint8,
        )
        np.concatenate([plane.T for plane in byte_planes], out=record_bytes)
        return record_bytes.view(self.layout).ravel()


def keyed_record_dtype(*payload: tuple[str, str]) -> np.dtype:
    """Build the record dtype for ``find_shared_records``, with optional ``payload`` fields."""
    return np.dtype([("key", "u8"), ("owner", "i8"), ("shared", "?"), *payload])


def find_shared_records(
    df: DataFrame,
    extract_records: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    shuffle: RecordShuffle,
    finalize: Callable[[np.ndarray], Columns],
    schema: str,
    *,
    spare_first: bool = False,
) -> DataFrame:
    """Find records whose key also occurs with another owner, and pass them to ``finalize``.

    Records are marked map-side first. Only those of a key's smallest owner within the task are
    shuffled to the key's bucket; the rest are known to be shared and are salted across all buckets.
    Even a hot key present in a third of all rows causes no more skew than a partial aggregate.

    Args:
        extract_records: converts one task's batches into records of a ``keyed_record_dtype``.
        spare_first: exclude the records of each key's smallest owner.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for items in buffer_records(extract_records(batches)):
            has_smaller_owner = _mark_shared(items, spare_first)
            yield shuffle.pack(
                items, mix64(items["key"] + mix64(items["owner"]) * has_smaller_owner)
            )

    def reduce_bucket(bucket: pa.Table) -> Columns:
        items = shuffle.unpack(bucket["parcel"])
        _mark_shared(items, spare_first)
        return finalize(items.compress(items["shared"]))

    return map_groups(
        map_batches(df, map_partition, PACKED_SCHEMA), "bucket", reduce_bucket, schema
    )


def find_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of duplicate keys, sorted by key, and each key's run start and length."""
    keys = np.ascontiguousarray(keys)
    order = np.argsort(keys)
    _, lengths = find_runs(keys[order])
    order = order[np.repeat(lengths > 1, lengths)]
    return order, *find_runs(keys[order])


def _mark_shared(items: np.ndarray, spare_first: bool) -> np.ndarray:
    """Set the ``shared`` flag in place, based only on the records in ``items``.

    Returns a mask of the records whose key also occurs with a smaller owner.
    """
    order, starts, lengths = find_duplicate_keys(items["key"])
    owners = items["owner"][order]
    min_owners = np.minimum.reduceat(owners, starts)
    max_owners = np.maximum.reduceat(owners, starts)
    has_smaller_owner = np.zeros(len(items), bool)
    has_smaller_owner[order] = owners > np.repeat(min_owners, lengths)
    items["shared"][order] |= (
        has_smaller_owner[order]
        if spare_first
        else np.repeat(min_owners < max_owners, lengths)
    )
    return has_smaller_owner
