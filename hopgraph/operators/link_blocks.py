"""Links partitioned into blocks, for algorithms that process each neighbor individually.

Each link (undirected edge) is stored twice, once per endpoint, and each copy has an integer value.
Any two blocks list their shared links in the same order, so a step can send values between the
copies without keys. Unlike in a ``BlockGraph``, messages are not aggregated.

A *hot* vertex has too many links for one block. It is replicated to every block, and each block
stores the links between the hot vertex and its own vertices.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hopgraph.functions.runs import (
    find_sorted_indices,
    sort_and_group_pairs,
    run_starts,
)
from hopgraph.plans.packed import (
    PACKED_SCHEMA,
    Inbox,
    Parcel,
    CompressedInts,
    pack,
    unpack,
)
from hopgraph.plans.shipping import ship_library
from hopgraph.plans.sizes import hot_key_rows, task_count

_LINK_BYTES = 24
_ROWS_PER_SEND_BATCH = 1 << 21
_MAX_HOT_PER_BLOCK = 4
# Expected number of sampled rows for a vertex whose degree is exactly at the hot threshold.
_SAMPLE_ROWS_PER_HOT_VERTEX = 200
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Maps link values to the columns that are summed per vertex.
Measure = Callable[[np.ndarray], Sequence[np.ndarray]]


class BlockPartitioner(NamedTuple):
    """Assigns vertices and links to blocks. ``hot`` holds the sorted ids of hot vertices."""

    n_blocks: int
    hot: np.ndarray

    def home(self, ids: np.ndarray) -> np.ndarray:
        """Return the block that owns each id under hash partitioning."""
        hashes = ids.view(np.uint64) * _HASH_MULTIPLIER
        hashes = (hashes ^ hashes >> 32) * _HASH_MULTIPLIER
        return ((hashes >> 32) * self.n_blocks >> 32).astype(
            np.min_scalar_type(self.n_blocks)
        )

    def is_hot(self, ids: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the ids that are hot vertices."""
        return np.isin(ids, self.hot, kind="sort")

    def holder(self, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
        """Return the block that stores the ``src`` endpoint's copy of each link."""
        return self.home(np.where(self.is_hot(src) & ~self.is_hot(dst), dst, src))

    def to_all(self, topic: str, payload: Any) -> Iterator[Parcel]:
        """Broadcast a small payload to every block."""
        return (Parcel(peer, topic, payload) for peer in range(self.n_blocks))

    def post_links(
        self,
        src: np.ndarray,
        dst: np.ndarray,
        values: np.ndarray,
        topic: str = "posted",
    ) -> Iterator[Parcel]:
        """Route links to their blocks, returning the messages used to build ``LinkBlocks``."""
        order = np.argsort(src)
        src, dst = src[order], dst[order]
        return route_rows(topic, self.holder(src, dst), src, dst, values[order])


def route_rows(
    topic: str, block_ids: np.ndarray, keys: np.ndarray, *value_columns: np.ndarray
) -> Iterator[Parcel]:
    """Route integer rows to their blocks, preserving order. Sorted ``keys`` compress best."""
    order = np.argsort(block_ids, kind="stable")
    for indices in np.split(order, run_starts(block_ids[order]))[1:]:
        columns = [
            CompressedInts(keys[indices], rising=True),
            *(CompressedInts(column[indices]) for column in value_columns),
        ]
        yield Parcel(int(block_ids[indices[0]]), topic, columns)


def concat_message_columns(
    payloads: Iterable[Sequence[np.ndarray]], n_columns: int
) -> list[np.ndarray]:
    """Concatenate the corresponding columns of several message payloads, in order."""
    return [*map(np.concatenate, zip(np.zeros((n_columns, 0), np.int64), *payloads))]


def hot_threshold(spark: SparkSession, n_links: int, n_blocks: int) -> int:
    """Return the degree above which a vertex is hot. Only a few per block can exceed it."""
    return max(hot_key_rows(spark), n_links // (_MAX_HOT_PER_BLOCK * n_blocks))


class LinkBlock:
    """Task-local view of one block. Vertices are indexed by position in the sorted ``ids``.

    Attributes:
        sums: for each measure column, the per-vertex sum over links in all blocks.
        near, far, values: each link's local vertex index, neighbor id and value, respectively.
            A self-loop is stored once.
    """

    def __init__(self, partitioner: BlockPartitioner, stored: Inbox) -> None:
        [(self.number, (self.ids, *self.sums))] = stored["members"].items()
        self.layout, self.hot = partitioner, find_sorted_indices(
            self.ids, partitioner.hot
        )
        for sums, partial_sums in zip(self.sums, zip(*stored["hot"].values())):
            sums[self.hot] = sum(partial_sums)
        if "links" in stored:
            self.near, dst, self.values, self._outward = stored["links"][self.number]
            self.far = np.empty_like(dst)
            self.far[self._outward] = dst

    @cached_property
    def _peers(self) -> np.ndarray:
        return self.layout.holder(self.far, self.ids[self.near])

    def keep(self, topic: str, *columns: np.ndarray, n_news: int = 0) -> Parcel:
        """Return a message that saves integer columns as state for this block's next step."""
        return Parcel(self.number, topic, [*map(CompressedInts, columns)], n_news)

    def kept(self, inbox: Inbox, topic: str) -> list[np.ndarray]:
        """Return the columns that an earlier step saved with ``keep``."""
        return inbox[topic][self.number]

    def send(self, link_mask: np.ndarray, *columns: np.ndarray) -> Iterator[Parcel]:
        """Send per-vertex ``columns`` along the links selected by ``link_mask``."""
        links = self._outward[link_mask[self._outward]]
        for peer_links in np.split(links, run_starts(self._peers[links]))[1:]:
            senders = self.near[peer_links]
            payload = [CompressedInts(column[senders]) for column in columns]
            yield Parcel(int(self._peers[peer_links[0]]), "across", payload)

    def receive(
        self, inbox: Inbox, link_mask: np.ndarray, n_columns: int
    ) -> np.ndarray:
        """Return the received columns, with one entry per selected link.

        ``link_mask`` must select exactly the links whose reverse copy was selected in ``send``.
        """
        order = np.argsort(self._peers[link_mask], kind="stable")
        columns = np.empty((n_columns, len(order)), np.int64)
        for column, received in zip(
            columns, concat_message_columns(inbox.pop("across", {}).values(), n_columns)
        ):
            column[order] = received
        return columns


class LinkBlocks:
    """The cached links of all blocks. Use as a context manager to release the cache on exit.

    Args:
        messages: packed messages from ``BlockPartitioner.post_links``, containing every link in
            both directions.
        combine: merges the values of duplicate links.

    Attributes:
        total: the sum of all link values.
    """

    def __init__(
        self,
        messages: DataFrame,
        partitioner: BlockPartitioner,
        combine: np.ufunc,
        measure: Measure,
    ) -> None:
        def build_block(table: pa.Table) -> pa.Table:
            block_id = table["block"][0].as_py()
            return pack(
                block_id,
                _build_link_block(
                    block_id, unpack(table), partitioner, combine, measure
                ),
            )

        self.layout = partitioner
        blocks = (
            self._placed(messages)
            .groupBy("block")
            .applyInArrow(build_block, PACKED_SCHEMA)
        )
        self._stored = self._placed(blocks).sortWithinPartitions("block").persist()
        # The planner sees a cached table's partitioning only after the cache is materialized.
        self.total = (
            self._stored.selectExpr("sum(IF(piece = 0, n_news, 0))").first()[0] or 0
        )

    @classmethod
    def of(cls, links: DataFrame, combine: np.ufunc, measure: Measure) -> LinkBlocks:
        """Build from ``BIGINT`` rows ``(src, dst, value)`` with every link in both directions."""
        spark, n_rows = links.sparkSession, links.count()
        ship_library(spark)
        n_blocks = task_count(spark, n_rows * _LINK_BYTES)
        threshold = hot_threshold(spark, n_rows, n_blocks)
        # The sampled degree estimate affects only partitioning, not results.
        fraction = min(1.0, _SAMPLE_ROWS_PER_HOT_VERTEX / threshold)
        counts = links.select("src").sample(fraction, seed=0).groupBy("src").count()
        hot_vertices = counts.where(f"count > {threshold * fraction!r}D").collect()
        partitioner = BlockPartitioner(
            n_blocks, np.array(sorted(row.src for row in hot_vertices), np.int64)
        )

        def partition_links(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch_id, columns in enumerate(_postings(batches)):
                messages = partitioner.post_links(*columns, topic=f"posted {batch_id}")
                yield from pack(TaskContext.get().partitionId(), messages).to_batches()

        packed_links = links.select("src", "dst", "value").mapInArrow(
            partition_links, PACKED_SCHEMA
        )
        return cls(packed_links, partitioner, combine, measure)

    def __enter__(self) -> LinkBlocks:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.close()

    def close(self) -> None:
        """Release the cache."""
        self._stored.unpersist()

    def step(
        self,
        messages: DataFrame | None,
        block_fn: Callable[[LinkBlock, Inbox], Iterable[Parcel]],
        links: bool = True,
    ) -> DataFrame:
        """Deliver any packed messages, run ``block_fn`` on each block and return its packed output.

        If ``links`` is false, only each block's vertex data is loaded.
        """
        return self._run(
            messages,
            lambda block, inbox: pack(block.number, block_fn(block, inbox)),
            PACKED_SCHEMA,
            links,
        )

    def unload(
        self,
        messages: DataFrame | None,
        block_fn: Callable[[LinkBlock, Inbox], Mapping[str, np.ndarray]],
        schema: str,
        links: bool = True,
    ) -> DataFrame:
        """Convert messages to rows with the DDL ``schema`` by running ``block_fn`` per block."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        return self._run(
            messages,
            lambda *args: pa.table(block_fn(*args), arrow_schema),
            schema,
            links,
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self.layout.n_blocks, "block")

    def _run(
        self,
        messages: DataFrame | None,
        block_fn: Callable[[LinkBlock, Inbox], pa.Table],
        schema: str,
        links: bool,
    ) -> DataFrame:
        partitioner = self.layout
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_block(block_table: pa.Table, message_table: pa.Table) -> pa.Table:
            if not block_table.num_rows:
                return arrow_schema.empty_table()
            return block_fn(
                _load_link_block(block_table, partitioner), unpack(message_table)
            )

        blocks = self._stored if links else self._stored.where("topic <> 'links'")
        # Re-alias the columns to avoid ambiguity when one cogroup side derives from the other.
        blocks = blocks.selectExpr(*(f"{name} AS {name}" for name in blocks.columns))
        if messages is None:
            messages = self._stored.where("topic = 'hot'")
        groups = blocks.groupBy("block").cogroup(
            self._placed(messages).groupBy("block")
        )
        return groups.applyInArrow(process_block, schema)


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Buffer batches and yield their concatenated columns, as larger messages compress better."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append([column.to_numpy() for column in batch.columns])
        if (n_rows := n_rows + batch.num_rows) >= _ROWS_PER_SEND_BATCH:
            yield concat_message_columns(buffer, 3)
            buffer, n_rows = [], 0
    yield concat_message_columns(buffer, 3)


def _build_link_block(
    block_id: int,
    inbox: Inbox,
    partitioner: BlockPartitioner,
    combine: np.ufunc,
    measure: Measure,
) -> Iterator[Parcel]:
    payloads = (
        payload for topic in list(inbox) for payload in inbox.pop(topic).values()
    )
    src, dst, values = concat_message_columns(payloads, 3)
    order, group_starts = sort_and_group_pairs(src, dst)
    src = src[order[group_starts]]
    dst = dst[order[group_starts]]
    values = combine.reduceat(values[order], group_starts)
    ids = np.union1d(src[run_starts(src)], partitioner.hot)
    src_idx = np.searchsorted(ids, src)
    send_order = np.argsort(dst, kind="stable")
    send_order = send_order[
        np.argsort(partitioner.holder(dst, src)[send_order], kind="stable")
    ]
    sums = [
        np.bincount(src_idx, column, len(ids)).astype(np.int64)
        for column in measure(values)
    ]
    endpoints = CompressedInts(src_idx, rising=True), CompressedInts(
        dst[send_order], rising=True
    )
    yield Parcel(
        block_id,
        "links",
        [*endpoints, CompressedInts(values), CompressedInts(send_order)],
        int(values.sum()),
    )
    yield Parcel(
        block_id,
        "members",
        [CompressedInts(ids, rising=True), *map(CompressedInts, sums)],
    )
    yield from partitioner.to_all(
        "hot", [column[find_sorted_indices(ids, partitioner.hot)] for column in sums]
    )


def _load_link_block(block_table: pa.Table, partitioner: BlockPartitioner) -> LinkBlock:
    """Load a block from its cached rows. A block with no links still contains the hot vertices."""
    stored = unpack(block_table)
    block_id = block_table["block"][0].as_py()
    if "members" not in stored:
        partial_sums = next(iter(stored["hot"].values()))
        stored["members"][block_id] = [
            partitioner.hot,
            *map(np.zeros_like, partial_sums),
        ]
        stored["links"][block_id] = concat_message_columns([], 4)
    return LinkBlock(partitioner, stored)
