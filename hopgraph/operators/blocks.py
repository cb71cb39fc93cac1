"""A block-partitioned graph for iterative algorithms that use most edges in each iteration.

Vertices are hash-partitioned into blocks, and each task holds one block's values as arrays. The
edges between each pair of blocks are assigned to numbered *slots* once, so an iteration shuffles
only values, without ids or edges, in one message per pair of blocks.

Edges between two blocks are grouped into slots by their higher-degree endpoint. A high-degree
sender's value is therefore sent once per block, and the values for a high-degree receiver are
combined before the shuffle. No single block holds all edges of a hot vertex.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hopgraph.functions.runs import run_starts
from hopgraph.plans.materialize import Materialized, materialize
from hopgraph.plans.packed import (
    HAS_UPDATES,
    PACKED_SCHEMA,
    Inbox,
    Parcel,
    pack,
    unpack,
)
from hopgraph.plans.scratch import releasing_shuffles
from hopgraph.plans.shipping import ship_library
from hopgraph.plans.sizes import task_count

_EDGE_BYTES = 64
_STEPS_PER_JOB = 7
_NOT_REVERSED = "topic <> 'turned'"
# Runs up to this length are reduced together in vectorized passes, longer ones individually.
_SHORT_RUN = 32


class RoutingTable(NamedTuple):
    """A mapping from source indices to target indices, sorted by target.

    Outbound tables map vertices to slots, and inbound tables map slots to vertices. The slots
    shared with block ``b`` range from ``bounds[b]`` to ``bounds[b + 1]``, exclusive.
    """

    sources: np.ndarray
    targets: np.ndarray
    bounds: np.ndarray

    def turned(self) -> RoutingTable:
        """Return the routing table for the reverse direction."""
        order = np.argsort(self.sources, kind="stable")
        return RoutingTable(self.targets[order], self.sources[order], self.bounds)

    def carry(
        self, indices: np.ndarray, values: np.ndarray, combine: np.ufunc
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the targets of the source ``indices`` and the combined values per target."""
        row_by_source = np.full(
            max(self.sources.max(initial=0), indices.max(initial=0)) + 1, -1, np.int32
        )
        row_by_source[indices] = np.arange(len(indices))
        rows = row_by_source[self.sources]
        rows, targets = rows[rows >= 0], self.targets[rows >= 0]
        starts = run_starts(targets)
        if values.ndim == 1:
            return targets[starts], combine.reduceat(values[rows], starts)
        lengths = np.diff(starts, append=len(rows))
        combined = values[rows[starts]]
        for run in np.flatnonzero(lengths > _SHORT_RUN):
            combined[run] = combine.reduce(
                values[rows[starts[run] : starts[run] + lengths[run]]]
            )
        runs = np.flatnonzero(lengths <= _SHORT_RUN)
        for offset in range(1, lengths[runs].max(initial=0)):
            runs = runs[lengths[runs] > offset]
            next_values = values[rows[starts[runs] + offset]]
            combined[runs] = combine(combined[runs], next_values, out=next_values)
        return targets[starts], combined

    def by_block(self, slots: np.ndarray) -> Iterator[tuple[int, slice]]:
        """Group the sorted ``slots`` by peer block into non-empty ``(peer, slice)`` pairs."""
        offsets = np.searchsorted(slots, self.bounds)
        return (
            (peer, slice(*offsets[peer : peer + 2]))
            for peer in np.flatnonzero(np.diff(offsets))
        )


class Block(NamedTuple):
    """One block's degrees and routing tables. Vertices are addressed by their local index."""

    number: int
    n_out: np.ndarray
    n_in: np.ndarray
    outward: RoutingTable
    inward: RoutingTable
    n_mutual: np.ndarray | None = None

    @property
    def size(self) -> int:
        """The number of vertices in the block."""
        return len(self.n_out)

    def turned(self) -> Block:
        """Return this block with every edge reversed."""
        routing_tables = self.inward.turned(), self.outward.turned()
        return Block(self.number, self.n_in, self.n_out, *routing_tables, self.n_mutual)

    def keep(self, topic: str, payload: Any, n_news: int = 0) -> Parcel:
        """Create a self-addressed message that saves state for this block's later steps."""
        return Parcel(self.number, topic, payload, n_news)

    def kept(self, inbox: Inbox, topic: str) -> Any:
        """Return the state that an earlier step saved with ``keep``."""
        return inbox[topic][self.number]

    def listen(self, indices: np.ndarray) -> Iterator[Parcel]:
        """Subscribe to the slots of each peer block that route to the vertices at ``indices``."""
        is_subscribed = np.zeros(self.inward.bounds[-1], bool)
        is_subscribed[self.inward.sources[np.isin(self.inward.targets, indices)]] = True
        for peer, peer_mask in enumerate(
            np.split(is_subscribed, self.inward.bounds[1:-1])
        ):
            if len(peer_mask):
                yield Parcel(peer, "wanted", peer_mask)

    def wanted_slots(self, inbox: Inbox) -> np.ndarray:
        """Return a packed bitmask of the outbound slots subscribed to with ``listen``."""
        return np.packbits(
            np.concatenate([np.zeros(0, bool), *inbox["wanted"].values()])
        )

    def towards(self, slot_mask: np.ndarray) -> Block:
        """Return this block with its outbound routes restricted to the slots in ``slot_mask``."""
        sources, slots, bounds = self.outward
        is_subscribed = np.unpackbits(slot_mask).view(bool)[slots]
        return self._replace(
            outward=RoutingTable(sources[is_subscribed], slots[is_subscribed], bounds)
        )

    def send(
        self,
        indices: np.ndarray,
        values: np.ndarray,
        combine: np.ufunc,
        topic: str = "sent",
    ) -> Iterator[Parcel]:
        """Send a value, or a row of values, along the out-edges of each vertex in ``indices``."""
        slots, combined = self.outward.carry(indices, values, combine)
        bounds = self.outward.bounds
        for peer, peer_slice in self.outward.by_block(slots):
            is_used = np.zeros(bounds[peer + 1] - bounds[peer], bool)
            is_used[slots[peer_slice] - bounds[peer]] = True
            yield Parcel(
                peer, topic, (np.packbits(is_used).tobytes(), combined[peer_slice])
            )

    def receive(
        self,
        inbox: Inbox,
        local_values: np.ndarray,
        combine: np.ufunc,
        topic: str = "sent",
    ) -> np.ndarray:
        """Combine each vertex's local value with all values sent to it."""
        if not (messages := inbox.pop(topic, None)):
            return local_values
        slots = [
            self.inward.bounds[peer]
            + np.flatnonzero(np.unpackbits(np.frombuffer(slot_mask, np.uint8)))
            for peer, (slot_mask, _) in messages.items()
        ]
        values = np.concatenate([messages.pop(peer)[1] for peer in list(messages)])
        indices, received = self.inward.carry(np.concatenate(slots), values, combine)
        result = local_values.copy()
        result[indices] = combine(local_values[indices], received, out=received)
        return result


class BlockGraph:
    """The cached routing tables of all blocks. Use as a context manager to unpersist them on exit.

    Edges are deduplicated. A self-loop or a row with a null endpoint adds a vertex but no edge.

    Args:
        value_bytes: bytes sent per vertex per iteration, used to choose the number of blocks.
        undirected: whether to send values in both directions along each edge.
        reversible: whether to also cache each block with reversed edges, for steps that need it.
        mutual: whether to also count each vertex's mutual follows.
    """

    def __init__(
        self,
        edges: DataFrame,
        value_bytes: int = 8,
        *,
        undirected: bool = False,
        reversible: bool = False,
        mutual: bool = False,
    ) -> None:
        spark = edges.sparkSession
        ship_library(spark)
        self._spark, self._n_rows = spark, edges.count()
        self.n_blocks = self._block_count(value_bytes)
        src_func, dst_func = (
            ("least", "greatest") if undirected else ("coalesce", "coalesce")
        )
        endpoints = edges.selectExpr(
            f"{src_func}(src, dst) AS src", f"{dst_func}(dst, src) AS dst"
        ).dropna()
        self.id_type = endpoints.schema["src"].dataType.simpleString()

        def assign_slots(diagonal_edges: pa.Table) -> pa.Table:
            return _assign_slots(diagonal_edges, mutual)

        def build_routing(slot_endpoints: pa.Table) -> pa.Table:
            ids, block = _build_block(slot_endpoints, n_blocks, undirected)
            if mutual:
                block = block._replace(n_mutual=_mutual_counts(slot_endpoints, ids))
            reversed_state = (
                [block.keep("turned", block.turned())] if reversible else []
            )
            return pack(
                block.number,
                [block.keep("ids", ids), block.keep("block", block), *reversed_state],
            )

        n_blocks = self.n_blocks
        # Partitioning by diagonal of the block-pair grid spreads each vertex's edges evenly.
        diagonal_expr = f"({self._block_of('src')} + {self._block_of('dst')}) % {n_blocks} AS diagonal"
        slot_endpoints = (
            endpoints.selectExpr("*", diagonal_expr)
            .repartitionById(n_blocks, "diagonal")
            .distinct()
            .selectExpr(
                "*",
                *(
                    f"{self._block_of(endpoint)} AS {endpoint}_block"
                    for endpoint in endpoints.columns
                ),
            )
            .groupBy("diagonal")
            .applyInArrow(
                assign_slots,
                f"block INT, peer INT, end STRING, ids ARRAY<{self.id_type}>, widths ARRAY<INT>",
            )
        )
        routing = (
            self._placed(slot_endpoints)
            .groupBy("block")
            .applyInArrow(build_routing, PACKED_SCHEMA)
        )
        self._wiring = self._placed(routing).sortWithinPartitions("block").persist()
        # Populate the cache now, as the planner only sees its partitioning once it is materialized.
        self._wiring.count()

    def __enter__(self) -> BlockGraph:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._wiring.unpersist()

    def has_room_for(self, value_bytes: int) -> bool:
        """Return whether blocks are small enough to send ``value_bytes`` per vertex per step."""
        return self._block_count(value_bytes) <= self.n_blocks

    def step(
        self,
        messages: DataFrame | None,
        func: Callable[[Block, Inbox], Iterable[Parcel]],
        turned: bool = False,
        named: bool = False,
    ) -> DataFrame:
        """Deliver any packed messages, apply ``func`` to each block and return the new messages.

        If ``turned`` is set, the inbox includes the reversed block under the ``turned`` topic. If
        ``named`` is set, it includes the block's vertex ids under ``ids``.
        """
        if messages is None:
            messages = self._wiring.where("topic = 'ids'")

        def process_block(block: Block, inbox: Inbox, rows: pa.Table) -> pa.Table:
            inbox.update(unpack(rows))
            return pack(block.number, func(block, inbox))

        topics = ["block", *["turned"] * turned, *["ids"] * named]
        routing = self._wiring.where(self._wiring["topic"].isin(topics))
        return self._beside(
            routing, self._placed(messages), process_block, PACKED_SCHEMA
        )

    def repeat(
        self,
        messages: DataFrame,
        func: Callable[[Block, Inbox], Iterable[Parcel]],
        max_steps: float = math.inf,
        turned: bool = False,
    ) -> Materialized:
        """Return the messages at convergence or ``max_steps``, materializing every few steps."""
        checkpoint = None
        with releasing_shuffles(messages.sparkSession):
            while checkpoint is None or (checkpoint.active.rows and max_steps > 0):
                for _ in range(min(_STEPS_PER_JOB, max_steps)):
                    messages = self.step(messages, func, turned)
                max_steps -= _STEPS_PER_JOB
                checkpoint, previous = (
                    materialize(messages, active=HAS_UPDATES),
                    checkpoint,
                )
                messages = checkpoint.df
                if previous is not None:
                    previous.discard()
        return checkpoint

    def load(
        self,
        df: DataFrame,
        func: Callable[[Block, np.ndarray, pa.Table], Iterable[Parcel]],
        *derived_exprs: str,
    ) -> DataFrame:
        """Convert rows to messages by applying ``func`` to each block.

        ``func`` receives the rows whose ``id`` matches a vertex, along with their local indices.
        The ``derived_exprs`` columns are computed only after the rows are shuffled to their block.
        """

        def process_block(block: Block, inbox: Inbox, rows: pa.Table) -> pa.Table:
            indices = (
                pc.index_in(rows["id"], block.kept(inbox, "ids"))
                .fill_null(-1)
                .to_numpy()
            )
            order = np.argsort(indices, kind="stable")[np.count_nonzero(indices < 0) :]
            return pack(
                block.number,
                func(block, indices[order].astype(np.int64), rows.take(order)),
            )

        typed = df.withColumn("id", df["id"].cast(self.id_type))
        partitioned = self._placed(
            typed.selectExpr(f"{self._block_of('id')} AS block", "*")
        )
        enriched = partitioned.sortWithinPartitions("block").selectExpr(
            "*", *derived_exprs
        )
        return self._beside(
            self._wiring.where(_NOT_REVERSED), enriched, process_block, PACKED_SCHEMA
        )

    def unload(
        self,
        messages: DataFrame,
        func: Callable[[Block, Inbox], Iterable[Mapping[str, Any]]],
        columns_ddl: str,
    ) -> DataFrame:
        """Convert messages to rows by applying ``func`` to each block.

        ``func`` yields the columns in ``columns_ddl``, plus local vertex indices as ``id``.
        """
        schema = f"id {self.id_type}, {columns_ddl}"
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_block(block: Block, inbox: Inbox, rows: pa.Table) -> pa.Table:
            ids = block.kept(inbox, "ids")
            batches = func(block, unpack(rows))
            with_ids = ({**batch, "id": ids.take(batch["id"])} for batch in batches)
            return pa.Table.from_batches(
                [pa.record_batch(b, schema=arrow_schema) for b in with_ids],
                arrow_schema,
            )

        return self._beside(
            self._wiring.where(_NOT_REVERSED),
            self._placed(messages),
            process_block,
            schema,
        )

    def degrees(self) -> DataFrame:
        """Return ``(id, n_followers, n_followed, n_mutual)`` for every vertex.

        ``n_mutual`` is null unless the graph was built with ``mutual=True``.
        """

        def emit_degree_rows(block: Block, _: Inbox) -> Iterator[dict[str, Any]]:
            n_mutual = (
                pa.nulls(block.size, pa.int64())
                if block.n_mutual is None
                else block.n_mutual
            )
            counts = {
                "n_followers": block.n_out,
                "n_followed": block.n_in,
                "n_mutual": n_mutual,
            }
            yield {"id": np.arange(block.size), **counts}

        columns_ddl = "n_followers BIGINT, n_followed BIGINT, n_mutual BIGINT"
        return self.unload(
            self._wiring.where("topic = 'ids'"), emit_degree_rows, columns_ddl
        )

    def _block_count(self, value_bytes: int) -> int:
        return task_count(self._spark, self._n_rows * (_EDGE_BYTES + value_bytes) // 2)

    def _block_of(self, vertex_col: str) -> str:
        return f"CAST(pmod(xxhash64('block', {vertex_col}), {self.n_blocks}) AS INT)"

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self.n_blocks, "block")

    @staticmethod
    def _beside(
        routing: DataFrame,
        df: DataFrame,
        process_block: Callable[[Block, Inbox, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_cogroup(routing_rows: pa.Table, input_rows: pa.Table) -> pa.Table:
            if not routing_rows.num_rows:
                return arrow_schema.empty_table()
            inbox = unpack(routing_rows)
            [block] = inbox["block"].values()
            return process_block(block, inbox, input_rows)

        # Alias the columns to avoid ambiguous references when one side derives from the other.
        aliased = routing.selectExpr(*(f"{name} AS {name}" for name in routing.columns))
        cogrouped = aliased.groupBy("block").cogroup(df.groupBy("block"))
        return cogrouped.applyInArrow(process_cogroup, schema)


def _assign_slots(edges: pa.Table, mutual: bool) -> pa.Table:
    """Assign edges to slots and return the slots' vertices, one row per block pair and ``end``.

    A slot has a single vertex on one side and any number on the other. Its width is its edge
    count, negated on the single-vertex side.
    """
    is_self_loop = pc.equal(edges["src"], edges["dst"]).to_numpy()
    tiles = 2 * edges["src_block"].to_numpy().astype(np.int64) + is_self_loop
    group_ids, degrees = [], []
    for endpoint in ("src", "dst"):
        ranks = np.unique(edges[endpoint].to_numpy(), return_inverse=True)[1]
        groups = np.unique(
            tiles * len(edges) + ranks, return_inverse=True, return_counts=True
        )
        group_ids.append(groups[1])
        degrees.append(groups[2][groups[1]])
    group_by_dst = degrees[1] > degrees[0]
    slots = 2 * np.where(group_by_dst, group_ids[1], group_ids[0]) + group_by_dst
    order = np.argsort(slots * len(edges) + np.where(group_by_dst, *group_ids))
    order = order[np.argsort(tiles[order], kind="stable")]
    edges, slots, tiles = edges.take(order), slots[order], tiles[order]

    slot_endpoints = []
    for start, stop in itertools.pairwise([*run_starts(tiles), len(tiles)]):
        slot_starts = run_starts(slots[start:stop])
        widths = np.diff(slot_starts, append=stop - start).astype(np.int32)
        for parity, (endpoint, opposite) in enumerate((("src", "dst"), ("dst", "src"))):
            is_included = slots[start:stop] % 2 != parity
            signed_widths = np.where(is_included[slot_starts], widths, -widths)
            is_included[slot_starts] = True
            ids = edges[endpoint][start:stop].to_numpy()[is_included]
            blocks = (
                edges[f"{name}_block"][start].as_py() for name in (endpoint, opposite)
            )
            slot_endpoints.append(
                (*blocks, "none" if tiles[start] % 2 else endpoint, ids, signed_widths)
            )
    if mutual:
        slot_endpoints += _mutual_sides(edges)
    int_type = pa.int32()
    list_fields = {"ids": pa.list_(edges["src"].type), "widths": pa.list_(int_type)}
    schema = pa.schema(
        {"block": int_type, "peer": int_type, "end": pa.string(), **list_fields}
    )
    return pa.table(list(zip(*slot_endpoints)), schema=schema)


def _mutual_sides(edges: pa.Table) -> Iterator[tuple]:
    """Yield the per-vertex mutual follow counts in one diagonal, grouped by block.

    Both edges of a mutual follow always belong to the same diagonal.
    """
    endpoint_ids = pa.chunked_array(
        [*edges["src"].chunks, *edges["dst"].chunks]
    ).combine_chunks()
    encoded = endpoint_ids.dictionary_encode()
    ids = encoded.dictionary
    endpoints = encoded.indices.to_numpy().astype(np.int64).reshape(2, -1)
    pair_keys = np.sort(endpoints.min(axis=0) * len(ids) + endpoints.max(axis=0))
    mutual_keys = pair_keys[1:][pair_keys[1:] == pair_keys[:-1]]
    counts = np.bincount(np.concatenate(np.divmod(mutual_keys, len(ids)))).astype(
        np.int32
    )
    blocks = np.zeros(len(ids), np.int32)
    indices = np.flatnonzero(counts)
    blocks[endpoints[0]] = edges["src_block"].to_numpy()
    indices = indices[np.argsort(blocks[indices])]
    for group in np.split(indices, run_starts(blocks[indices]))[1:]:
        vertex_ids = ids.take(group).to_numpy(zero_copy_only=False)
        yield blocks[group[0]], 0, "mutual", vertex_ids, counts[group]


def _mutual_counts(slot_endpoints: pa.Table, ids: pa.Array) -> np.ndarray:
    rows = slot_endpoints.filter(pc.field("end") == "mutual")
    indices = pc.index_in(pc.list_flatten(rows["ids"]), ids).to_numpy()
    return np.bincount(
        indices, pc.list_flatten(rows["widths"]).to_numpy(), len(ids)
    ).astype(np.int64)


def _build_block(
    slot_endpoints: pa.Table, n_blocks: int, undirected: bool
) -> tuple[pa.Array, Block]:
    """Build a block's sorted vertex ids and routing tables from its slot endpoints."""
    ids = pc.unique(pc.list_flatten(slot_endpoints["ids"])).sort()

    def build_routes(endpoint: str, sort_order: str) -> tuple[np.ndarray, RoutingTable]:
        predicate = (
            pc.field("end") != "none" if undirected else pc.field("end") == endpoint
        )
        rows = slot_endpoints.filter(predicate).sort_by(
            [("peer", "ascending"), ("end", sort_order)]
        )
        indices = pc.index_in(pc.list_flatten(rows["ids"]), ids).to_numpy()
        widths = pc.list_flatten(rows["widths"]).to_numpy()
        slots = np.repeat(np.arange(len(widths), dtype=np.int32), np.maximum(widths, 1))
        degrees = np.bincount(indices, np.maximum(-widths, 1)[slots], len(ids)).astype(
            np.int64
        )
        n_slots = pc.list_value_length(rows["widths"]).to_numpy()
        bounds = np.bincount(
            rows["peer"].to_numpy() + 1, n_slots, n_blocks + 1
        ).cumsum()
        return degrees, RoutingTable(indices, slots, bounds.astype(np.int64))

    (n_out, outward), (n_in, inward) = build_routes("src", "descending"), build_routes(
        "dst", "ascending"
    )
    return ids, Block(
        slot_endpoints["block"][0].as_py(), n_out, n_in, outward, inward.turned()
    )
