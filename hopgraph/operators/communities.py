"""Community detection by modularity optimization, using a parallel Louvain algorithm."""

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.functions.draws import xxhash64
from hopgraph.functions.runs import (
    find_sorted_indices,
    sort_and_group_pairs,
    run_starts,
)
from hopgraph.operators import edges as E
from hopgraph.operators.components import compose_label_mappings, assign_group_ids
from hopgraph.operators.link_blocks import (
    BlockPartitioner,
    LinkBlock,
    LinkBlocks,
    concat_message_columns,
    hot_threshold,
    route_rows,
)
from hopgraph.plans.materialize import Materialized, materialize
from hopgraph.plans.packed import Inbox, Parcel, CompressedInts
from hopgraph.plans.scratch import releasing_shuffles
from hopgraph.plans.sizes import task_count
from hopgraph.plans.skew import HotKeys, skew_join
from hopgraph.plans.whole_ids import IntegerIdEncoder

_PAIR_BYTES = 32


def communities(edges: DataFrame, n_levels: int = 3, n_sweeps: int = 4) -> DataFrame:
    """Return ``(id, community, community_size)``, identifying each community by its smallest id.

    At each level, vertices move to the neighboring community with the highest modularity gain.
    The communities then become the vertices of the next level. Labels propagate only along
    edges, so no community spans two connected components.
    """
    spark = edges.sparkSession
    encoder = IntegerIdEncoder(E.vertices(edges))
    endpoints = edges.selectExpr(
        "coalesce(src, dst) AS src", "coalesce(dst, src) AS dst"
    ).dropna()
    bidirectional = E.to_bidirectional(encoder.encode(endpoints, "src", "dst"))
    weighted = bidirectional.selectExpr("src", "dst", "IF(src = dst, 0L, 1L) AS value")
    with ExitStack() as stack:
        links = stack.enter_context(
            LinkBlocks.of(weighted, np.maximum, _measure_weights)
        )
        stack.enter_context(releasing_shuffles(spark))
        state, members = _move_vertices(spark, links, n_sweeps, level=0)
        mappings = [members.select("id", "label")]
        for level in range(1, n_levels):
            prev_links, links = links, stack.enter_context(
                _contract_communities(links, state, members)
            )
            prev_links.close()
            state, members = _move_vertices(spark, links, n_sweeps, level)
            mappings.append(members.select("id", "label"))
    return encoder.decode(
        assign_group_ids(None, compose_label_mappings(mappings), "community"),
        "id",
        "community",
    )


def modularity(edges: DataFrame, membership: DataFrame) -> float:
    """Compute the modularity of an ``(id, community)`` assignment, ignoring edge direction."""
    labels = materialize(membership.selectExpr("id", "community AS label"))
    pairs = E.drop_nulls_and_self_loops(edges).selectExpr(
        "least(src, dst) AS id", "greatest(src, dst) AS other"
    )
    hot_keys = HotKeys(pairs, ["id"])
    join_keys = ["id", *hot_keys.shard_columns]
    # Deduplication and the join on the lower endpoint share a single shuffle.
    n_tasks = task_count(edges.sparkSession, _PAIR_BYTES * edges.count())
    links = hot_keys.scatter(pairs).repartition(n_tasks, *join_keys).distinct()
    src_labeled = links.join(
        labels.subset(hot_keys.replicate(labels.df)).hinted(), join_keys
    )
    dst_labels = labels.select("id AS other", "label AS dst")
    labeled_edges = skew_join(
        src_labeled.selectExpr("label AS src", "other"),
        dst_labels,
        ["other"],
        keys_like=pairs,
    )
    per_community = (
        E.to_bidirectional(labeled_edges)
        .groupBy("src")
        .agg(F.expr("count(1) AS volume"), F.expr("count_if(src = dst) AS inner"))
    )
    modularity_sql = (
        "sum(inner) / sum(volume) - sum(pow(volume, 2)) / pow(sum(volume), 2)"
    )
    return per_community.selectExpr(modularity_sql).first()[0] or 0.0


class _SweepSelection(NamedTuple):
    """Selects the half of the vertices that may move in a sweep."""

    seed: int
    is_first: bool
    is_early: bool

    def recoded(self, labels: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """XOR-encode or decode labels in early sweeps: most equal the sender's id and become 0."""
        return labels ^ ids if self.is_early else labels

    def moves(self, ids: np.ndarray) -> np.ndarray:
        return (xxhash64(ids, seed=self.seed) < 0) == self.is_first


class _Options(NamedTuple):
    """Candidate communities per vertex: edge weight to each, and volume excluding the vertex."""

    at: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    total: np.ndarray

    def where(self, selector: np.ndarray) -> "_Options":
        return _Options(*(column[selector] for column in self))

    def summed(self) -> "_Options":
        order, starts = sort_and_group_pairs(self.at, self.label)
        weight = np.add.reduceat(self.weight[order], starts)
        return self.where(order[starts])._replace(weight=weight)


def _measure_weights(values: np.ndarray) -> list[np.ndarray]:
    return [values]


def _move_vertices(
    spark: SparkSession, links: LinkBlocks, n_sweeps: int, level: int
) -> tuple[DataFrame | None, Materialized]:
    """Run the local moving phase and return the block state and ``(id, label, total)``.

    Each vertex starts in its own community. One sweep moves a random half of the vertices and the
    next moves the other half. If all moved at once, neighbors would keep swapping communities.
    """
    state, total_weight = None, max(links.total, 1)
    for first_sweep in range(0, n_sweeps, 2):
        [seed] = spark.sql(f"SELECT xxhash64({level}, {first_sweep // 2})").first()
        for sweep in range(first_sweep, min(first_sweep + 2, n_sweeps)):
            turn = _SweepSelection(
                seed, is_first=sweep == first_sweep, is_early=first_sweep == 0
            )
            state = links.step(state, partial(_send_community_volumes, turn))
            state = links.step(state, partial(_choose_communities, turn, total_weight))
            state = links.step(
                state, partial(_aggregate_volumes_and_moves, total_weight), links=False
            )
        state = materialize(state).df
    membership = links.unload(
        state,
        _emit_membership_rows,
        "id BIGINT, label BIGINT, total BIGINT",
        links=False,
    )
    is_hot = f"total > {hot_threshold(spark, links.total, links.layout.n_blocks)}"
    return state, materialize(membership, active=is_hot)


def _send_community_volumes(
    turn: _SweepSelection, block: LinkBlock, inbox: Inbox
) -> Iterator[Parcel]:
    labels, totals = _read_membership(block, inbox)
    yield block.keep("own", labels, totals[turn.moves(block.ids)])
    send_mask = turn.moves(block.far) & (block.far != block.ids[block.near])
    yield from block.send(send_mask, turn.recoded(labels, block.ids), totals)


def _choose_communities(
    turn: _SweepSelection, total_weight: int, block: LinkBlock, inbox: Inbox
) -> Iterator[Parcel]:
    """Move non-hot vertices, and route hot vertices' candidates by label for aggregation."""
    (labels, moving_totals), [volumes] = block.kept(inbox, "own"), block.sums
    can_move = turn.moves(block.ids)
    other_volumes = np.zeros_like(volumes)
    other_volumes[can_move] = moving_totals - volumes[can_move]
    receive_mask = can_move[block.near] & (block.far != block.ids[block.near])
    indices, (label, total) = block.near[receive_mask], block.receive(
        inbox, receive_mask, 2
    )
    label = turn.recoded(label, block.far[receive_mask])
    neighbor_candidates = (
        indices,
        label,
        block.values[receive_mask],
        np.where(label == labels[indices], other_volumes[indices], total),
    )
    is_hot = block.layout.is_hot(block.ids)
    stay_indices = np.flatnonzero(can_move | is_hot)
    stay_candidates = (
        stay_indices,
        labels[stay_indices],
        np.zeros_like(stay_indices),
        other_volumes[stay_indices],
    )
    candidates = _Options(
        *concat_message_columns([neighbor_candidates, stay_candidates], 4)
    ).summed()

    indices, label, _ = _find_best_moves(
        block, candidates.where(~is_hot[candidates.at]), total_weight
    )
    labels[indices] = label
    yield block.keep("labels", labels)
    hot_candidates = candidates.where(is_hot[candidates.at])
    home_block = block.layout.home
    yield from route_rows(
        "options",
        home_block(hot_candidates.label),
        hot_candidates.label,
        block.ids[hot_candidates.at],
        *hot_candidates[2:],
    )
    unique_labels = np.unique(labels[~is_hot])
    yield from route_rows(
        "volumes",
        home_block(unique_labels),
        unique_labels,
        _sum_volumes_by_label(labels[~is_hot], volumes[~is_hot], unique_labels),
    )


def _aggregate_volumes_and_moves(
    total_weight: int, block: LinkBlock, inbox: Inbox
) -> Iterator[Parcel]:
    """Reply with each label's non-hot volume, and broadcast the best moves for hot vertices."""
    yield block.keep("labels", *block.kept(inbox, "labels"))
    label, ids, weight, total = concat_message_columns(inbox["options"].values(), 4)
    candidates = _Options(
        find_sorted_indices(block.ids, ids), label, weight, total
    ).summed()
    indices, label, gain = _find_best_moves(block, candidates, total_weight)
    requested_labels, volumes = concat_message_columns(inbox["volumes"].values(), 2)
    offsets = np.cumsum(
        [len(peer_labels) for peer_labels, _ in inbox["volumes"].values()],
        dtype=np.int64,
    )
    *replies, total = np.split(
        _sum_volumes_by_label(
            requested_labels, volumes, np.append(requested_labels, label)
        ),
        offsets,
    )
    for peer, reply in zip(inbox["volumes"], replies):
        yield Parcel(peer, "totals", [CompressedInts(reply)])
    if len(indices):
        yield from block.layout.to_all("best", (block.ids[indices], label, total, gain))


def _read_membership(block: LinkBlock, inbox: Inbox) -> tuple[np.ndarray, np.ndarray]:
    """Return each vertex's label and its community's volume after the latest sweep, if any."""
    [volumes] = block.sums
    if "labels" not in inbox:
        return block.ids, volumes
    [labels], is_non_hot = block.kept(inbox, "labels"), ~block.layout.is_hot(block.ids)
    unique_labels, inverse = np.unique(labels[is_non_hot], return_inverse=True)
    request_order = np.argsort(block.layout.home(unique_labels), kind="stable")
    label_totals = np.zeros_like(unique_labels)
    totals = np.zeros_like(volumes)
    [label_totals[request_order]] = concat_message_columns(inbox["totals"].values(), 1)
    totals[is_non_hot] = label_totals[inverse]
    ids, label, total, gain = concat_message_columns(inbox["best"].values(), 4)
    order = np.lexsort((label, -gain, ids))
    best = order[run_starts(ids[order])]
    labels[block.hot], totals[block.hot] = label[best], total[best]
    return labels, totals + _sum_volumes_by_label(
        labels[block.hot], volumes[block.hot], labels
    )


def _find_best_moves(
    block: LinkBlock, candidates: _Options, total_weight: int
) -> tuple[np.ndarray, ...]:
    """Return each vertex's index, best label and modularity gain from aggregated candidates."""
    (indices, label, weight, total), [volumes] = candidates, block.sums
    # A tiny hash term breaks ties deterministically, regardless of row order.
    gain = (
        weight
        - volumes[indices] * (total / total_weight)
        + xxhash64(block.ids[indices], label) / 1e25
    )
    starts = run_starts(indices)
    max_gain = np.repeat(
        np.maximum.reduceat(gain, starts), np.diff(starts, append=len(indices))
    )
    best = np.flatnonzero(gain == max_gain)
    best = best[run_starts(indices[best])]
    return indices[best], label[best], gain[best]


def _sum_volumes_by_label(
    labels: np.ndarray, volumes: np.ndarray, requested_labels: np.ndarray
) -> np.ndarray:
    """Return the total volume for each of ``requested_labels``."""
    unique_labels, inverse = np.unique(
        np.append(labels, requested_labels), return_inverse=True
    )
    sums = np.bincount(inverse[: len(labels)], volumes, len(unique_labels)).astype(
        np.int64
    )
    return sums[inverse[len(labels) :]]


def _emit_membership_rows(block: LinkBlock, inbox: Inbox) -> dict[str, np.ndarray]:
    (labels, totals), is_owned = (
        _read_membership(block, inbox),
        block.layout.home(block.ids) == block.number,
    )
    return {
        "id": block.ids[is_owned],
        "label": labels[is_owned],
        "total": totals[is_owned],
    }


def _contract_communities(
    links: LinkBlocks, state: DataFrame | None, members: Materialized
) -> LinkBlocks:
    """Contract each community into one vertex, summing the weights of the merged edges."""
    hot_labels = sorted(
        row.label for row in members.active.df.select("label").distinct().collect()
    )
    layout = links.layout._replace(hot=np.array(hot_labels, np.int64))
    link_messages = links.step(
        links.step(state, _send_labels), partial(_merge_links, layout)
    )
    return LinkBlocks(link_messages, layout, np.add, _measure_weights)


def _send_labels(block: LinkBlock, inbox: Inbox) -> Iterator[Parcel]:
    labels, _ = _read_membership(block, inbox)
    yield block.keep("own", labels)
    yield from block.send(block.ids[block.near] <= block.far, labels)


def _merge_links(
    layout: BlockPartitioner, block: LinkBlock, inbox: Inbox
) -> Iterator[Parcel]:
    [labels], ids = block.kept(inbox, "own"), block.ids[block.near]
    receive_mask = ids >= block.far
    src, [dst] = labels[block.near[receive_mask]], block.receive(inbox, receive_mask, 1)
    weight = block.values[receive_mask]
    is_non_loop = (ids != block.far)[receive_mask]
    reversed_links = dst[is_non_loop], src[is_non_loop], weight[is_non_loop]
    src, dst, weight = concat_message_columns([(src, dst, weight), reversed_links], 3)
    order, starts = sort_and_group_pairs(src, dst)
    first_indices = order[starts]
    return layout.post_links(
        src[first_indices], dst[first_indices], np.add.reduceat(weight[order], starts)
    )
