"""Block-based breadth-first search (BFS) for searches that visit most of a graph.

Each block stores a distance matrix with one row per search (*lane*) and one column per vertex.
Each round shuffles one bit per lane along the frontier's edges and requires no joins.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hopgraph.operators.blocks import Block, BlockGraph
from hopgraph.operators.edges import BACKWARD, FORWARD
from hopgraph.plans.packed import Inbox, Parcel

UNREACHED = -1

_LANES_PER_MASK = 64


def search_blocks(
    graph: BlockGraph, starts: DataFrame, n_lanes: Mapping[int, int]
) -> DataFrame:
    """Run BFS to completion on a reversible graph and return packed messages for ``hop_table``.

    Args:
        starts: ``(id, direction, lane)`` rows. A lane may have multiple start vertices; ids that
            are not in the graph are ignored.
        n_lanes: the number of lanes per direction. Lanes are numbered from 0.
    """
    return graph.repeat(
        graph.load(starts, partial(_start, n_lanes)), _advance_frontier, turned=True
    ).df


def hop_table(block: Block, inbox: Inbox, direction: int) -> np.ndarray:
    """Return one direction's hop counts by lane and vertex, with ``UNREACHED`` for no path."""
    return block.kept(inbox, "hops")[1][direction]


def hop_rows(graph: BlockGraph, search_state: DataFrame) -> DataFrame:
    """Return ``(id, hops_from, hops_to, n_followers, n_followed)`` for every vertex.

    ``hops_from`` holds the distance from each forward lane's start vertices, and ``hops_to`` the
    distance to each backward lane's start vertices. Entries with no path are ``UNREACHED``.
    """
    schema = "hops_from ARRAY<INT>, hops_to ARRAY<INT>, n_followers BIGINT, n_followed BIGINT"
    return graph.unload(search_state, _emit_hop_rows, schema)


def _start(
    n_lanes: Mapping[int, int], block: Block, at: np.ndarray, starts: pa.Table
) -> Iterator[Parcel]:
    tables = {
        direction: np.full((n, block.size), UNREACHED, np.int8)
        for direction, n in n_lanes.items()
    }
    for direction, table in tables.items():
        in_direction = starts["direction"].to_numpy() == direction
        table[starts["lane"].to_numpy()[in_direction], at[in_direction]] = 0
    yield block.keep("hops", (0, tables))


def _advance_frontier(block: Block, inbox: Inbox) -> Iterator[Parcel]:
    (hop, tables), n_senders = block.kept(inbox, "hops"), 0
    for direction in tables:
        directed_block = block if direction == FORWARD else block.kept(inbox, "turned")
        table = tables[direction] = tables[direction].astype(
            np.min_scalar_type(-hop - 1)
        )
        for first_lane in range(0, len(table), _LANES_PER_MASK):
            lane_hops = table[first_lane : first_lane + _LANES_PER_MASK]
            topic = f"{direction} {first_lane}"
            empty_masks = np.zeros(
                block.size, np.min_scalar_type(2 ** len(lane_hops) - 1)
            )
            bits = 1 << np.arange(len(lane_hops), dtype=empty_masks.dtype)[:, None]
            received = directed_block.receive(inbox, empty_masks, np.bitwise_or, topic)
            current = lane_hops[:, (indices := np.flatnonzero(received))]
            lane_hops[:, indices] = np.where(
                (received[indices] & bits > 0) & (current == UNREACHED), hop, current
            )
            senders = np.flatnonzero(
                (lane_hops == hop).any(axis=0) & (directed_block.n_out > 0)
            )
            if len(senders):
                masks = np.bitwise_or.reduce((lane_hops[:, senders] == hop) * bits)
                yield from directed_block.send(senders, masks, np.bitwise_or, topic)
            n_senders += len(senders)
    yield block.keep("hops", (hop + 1, tables), n_senders)


def _emit_hop_rows(block: Block, inbox: Inbox) -> Iterator[dict[str, Any]]:
    columns = {
        "id": np.arange(block.size),
        "n_followers": block.n_out,
        "n_followed": block.n_in,
    }
    for name, direction in (("hops_from", FORWARD), ("hops_to", BACKWARD)):
        table = hop_table(block, inbox, direction)
        offsets = pa.array(np.arange(block.size + 1) * len(table), pa.int32())
        columns[name] = pa.ListArray.from_arrays(
            offsets, table.T.ravel().astype(np.int32)
        )
    yield columns
