"""Non-mutual follows, with the degrees and common neighbor counts of their endpoints.

Common neighbors are found by triangle counting. Each link is oriented *upward*, toward its
higher-degree endpoint, which bounds out-degree by roughly the square root of the link count. For
each pair of upward links from a vertex (a *wedge*), the lower-ranked neighbor's block is queried
for a link between the two neighbors. This finds each triangle exactly once.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from hopgraph.functions.runs import (
    find_sorted_indices,
    sort_and_group_pairs,
    concat_ranges,
)
from hopgraph.operators import edges as E
from hopgraph.operators.link_blocks import (
    LinkBlock,
    LinkBlocks,
    concat_message_columns,
    route_rows,
)
from hopgraph.plans.materialize import Materialized, materialize
from hopgraph.plans.packed import Inbox, Parcel, CompressedInts
from hopgraph.plans.scratch import releasing_shuffles
from hopgraph.plans.whole_ids import IntegerIdEncoder

# Blocks with more wedges than this are processed in multiple passes.
WEDGES_PER_PASS = 4_000_000

_DEGREES = ("n_followers", "n_followed", "n_mutual")
# The low two bits of a link's value flag its edge directions; the next two flag the marked ones.
_BOTH_WAYS, _MARK = E.FORWARD | E.BACKWARD, 4


def one_way_follows(edges: DataFrame, marked: DataFrame) -> Materialized:
    """Return ``(src, dst, is_marked, n_common, ...)`` for each edge with no reverse edge.

    ``is_marked`` indicates whether the edge is in ``marked``, and ``n_common`` counts the common
    neighbors of its endpoints. The other columns are endpoint degrees, such as ``src_n_followers``.
    """
    edge_flags = E.to_bidirectional(E.drop_nulls_and_self_loops(edges)).selectExpr(
        "src", "dst", "1L * way AS value"
    )
    marked_flags = E.to_bidirectional(E.drop_nulls_and_self_loops(marked)).selectExpr(
        "src", "dst", f"{_MARK}L * way"
    )
    links = edge_flags.union(marked_flags)
    id_encoder = IntegerIdEncoder(E.users(links))
    degree_fields = ", ".join(
        f"{endpoint}_{name} BIGINT" for endpoint in ("src", "dst") for name in _DEGREES
    )
    schema = (
        f"src BIGINT, dst BIGINT, is_marked BOOLEAN, n_common BIGINT, {degree_fields}"
    )
    with (
        LinkBlocks.of(
            id_encoder.encode(links, "src", "dst"), np.bitwise_or, _get_direction_masks
        ) as blocks,
        releasing_shuffles(edges.sparkSession),
    ):
        oriented = blocks.step(blocks.step(None, _send_degrees), _orient_links)
        state = materialize(oriented, metrics={"n_wedges": "coalesce(max(n_news), 0)"})
        n_passes = math.ceil(state.metrics["n_wedges"] / WEDGES_PER_PASS)
        for pass_no in range(n_passes):
            link_slice, previous_state = slice(pass_no, None, n_passes), state
            queries = blocks.step(state.df, partial(_send_wedge_queries, link_slice))
            responses = blocks.step(queries.union(state.df), _answer_wedge_queries)
            state = materialize(
                blocks.step(responses, partial(_count_closed_wedges, link_slice))
            )
            previous_state.discard()
        one_way_edges = blocks.unload(state.df, _emit_one_way_rows, schema)
        result = materialize(id_encoder.decode(one_way_edges, "src", "dst"))
    state.discard()
    return result


class _OrientedLinks(NamedTuple):
    """A mask of a block's upward links, with their triangle counts and destination degrees."""

    chosen: np.ndarray
    n_common: np.ndarray
    n_followers: np.ndarray
    n_followed: np.ndarray
    n_mutual: np.ndarray


def _load_oriented_links(
    block: LinkBlock, inbox: Inbox
) -> tuple[_OrientedLinks, np.ndarray, np.ndarray]:
    """Return the saved state and the upward links' source indices and destination ids."""
    state = _OrientedLinks(*block.kept(inbox, "upward"))
    return state, block.near[state.chosen > 0], block.far[state.chosen > 0]


def _get_direction_masks(values: np.ndarray) -> list[np.ndarray]:
    return [values & flags == flags for flags in (E.FORWARD, E.BACKWARD, _BOTH_WAYS)]


def _compute_vertex_ranks(
    block: LinkBlock, ids: np.ndarray, degrees: list[np.ndarray]
) -> np.ndarray:
    """Rank vertices by undirected degree.

    Hot vertices rank highest, so every upward link is stored in the block that owns its source.
    """
    n_followers, n_followed, n_mutual = degrees
    return np.where(
        block.layout.is_hot(ids), 2**62, n_followers + n_followed - n_mutual
    )


def _send_degrees(block: LinkBlock, _: Inbox) -> Iterator[Parcel]:
    return block.send(block.values & _BOTH_WAYS > 0, *block.sums)


def _orient_links(block: LinkBlock, inbox: Inbox) -> Iterator[Parcel]:
    link_mask = block.values & _BOTH_WAYS > 0
    src_idx = block.near[link_mask]
    dst = block.far[link_mask]
    degrees = block.receive(inbox, link_mask, 3)
    rank_diff = (
        _compute_vertex_ranks(block, dst, degrees)
        - _compute_vertex_ranks(block, block.ids, block.sums)[src_idx]
    )
    is_upward = (rank_diff > 0) | (rank_diff == 0) & (dst > block.ids[src_idx])
    link_mask[np.flatnonzero(link_mask)] = is_upward
    out_degrees = np.bincount(src_idx[is_upward])
    state = _OrientedLinks(
        link_mask, np.zeros(out_degrees.sum(), np.int64), *degrees[:, is_upward]
    )
    yield block.keep(
        "upward", *state, n_news=int((out_degrees * (out_degrees - 1)).sum()) // 2
    )


def _enumerate_wedges(
    share: slice, block: LinkBlock, inbox: Inbox
) -> tuple[np.ndarray, ...]:
    """Enumerate the wedges whose first link is in the ``share`` slice.

    Returns the indices of the links to each wedge's lower- and higher-ranked neighbor, grouped by
    neighbor pair, and the start offset of each group.
    """
    state, src_idx, dst = _load_oriented_links(block, inbox)
    link_idx = np.arange(len(src_idx))[share]
    n_remaining = (
        np.searchsorted(src_idx, src_idx[link_idx], side="right") - link_idx - 1
    )
    first = np.repeat(link_idx, n_remaining)
    second = concat_ranges(link_idx + 1, n_remaining)
    ranks = _compute_vertex_ranks(block, dst, state[2:])
    lower, higher = np.where(
        ranks[first] <= ranks[second], [first, second], [second, first]
    )
    order, group_starts = sort_and_group_pairs(dst[lower], dst[higher])
    return lower[order], higher[order], group_starts


def _send_wedge_queries(
    share: slice, block: LinkBlock, inbox: Inbox
) -> Iterator[Parcel]:
    (_, _, dst), (lower, higher, group_starts) = _load_oriented_links(
        block, inbox
    ), _enumerate_wedges(share, block, inbox)
    endpoints = (dst[lower[group_starts]], dst[higher[group_starts]])
    n_wedges = np.diff(group_starts, append=len(lower))
    return route_rows("asked", block.layout.home(endpoints[0]), *endpoints, n_wedges)


def _answer_wedge_queries(block: LinkBlock, inbox: Inbox) -> Iterator[Parcel]:
    """Report which queried wedges are closed and update each closing link's triangle count."""
    state, src_idx, dst = _load_oriented_links(block, inbox)
    unique_dst, dst_idx = np.unique(dst, return_inverse=True)
    link_keys = src_idx * len(unique_dst) + dst_idx
    for peer, (lower, higher, n_wedges) in inbox["asked"].items():
        row = find_sorted_indices(block.ids, lower)
        column = find_sorted_indices(unique_dst, higher)
        link_idx = find_sorted_indices(
            link_keys, np.where(column < 0, -1, row * len(unique_dst) + column)
        )
        state.n_common[link_idx[link_idx >= 0]] += n_wedges[link_idx >= 0]
        yield Parcel(peer, "closed", [CompressedInts(link_idx >= 0)])
    yield block.keep("upward", *state)


def _count_closed_wedges(
    share: slice, block: LinkBlock, inbox: Inbox
) -> Iterator[Parcel]:
    """Increment the triangle counts of both links in each closed wedge."""
    (state, _, dst), (lower, higher, group_starts) = _load_oriented_links(
        block, inbox
    ), _enumerate_wedges(share, block, inbox)
    query_order = np.argsort(block.layout.home(dst[lower[group_starts]]), kind="stable")
    is_closed = np.zeros(len(group_starts), bool)
    [is_closed[query_order]] = concat_message_columns(inbox["closed"].values(), 1)
    is_closed = np.repeat(is_closed, np.diff(group_starts, append=len(lower)))
    n_new_triangles = np.bincount(
        np.append(lower[is_closed], higher[is_closed]), minlength=len(dst)
    )
    yield block.keep(
        "upward", *state._replace(n_common=state.n_common + n_new_triangles)
    )


def _emit_one_way_rows(block: LinkBlock, inbox: Inbox) -> dict[str, np.ndarray]:
    state, local_idx, neighbor_ids = _load_oriented_links(block, inbox)
    values = block.values[state.chosen > 0]
    direction = values & _BOTH_WAYS
    columns = {"is_marked": values & _MARK * direction > 0, "n_common": state.n_common}
    suffixes = ["", *(f"_{name}" for name in _DEGREES)]
    for suffix, local_col, neighbor_col in zip(
        suffixes, [block.ids, *block.sums], [neighbor_ids, *state[2:]]
    ):
        columns[f"src{suffix}"] = np.where(
            direction == E.FORWARD, local_col[local_idx], neighbor_col
        )
        columns[f"dst{suffix}"] = np.where(
            direction == E.FORWARD, neighbor_col, local_col[local_idx]
        )
    return {name: column[direction != _BOTH_WAYS] for name, column in columns.items()}
