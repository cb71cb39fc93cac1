"""Bit-parallel multi-source breadth-first search (Then et al., 2014).

Each search is a *lane*: one bit of a 64-bit mask. Each vertex stores a mask of the lanes that have
visited it, and an edge propagates all newly arrived lanes with a single ``bit_or``. Up to 64
searches share every edge scan and shuffled row, so they cost about as much as one. Additional
lanes are grouped into further *blocks* of 64.
"""

import itertools
from collections.abc import Iterator
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.operators import edges as E
from hopgraph.operators.graph import Graph
from hopgraph.plans.materialize import Materialized, UnionAccumulator, materialize
from hopgraph.plans.numbering import number_rows
from hopgraph.plans.sizes import task_count
from hopgraph.plans.skew import skew_join

LANES_PER_BLOCK = 64
ALL_LANES = "-1L"

_DENSE_FRONTIER_RATIO = 1 / 4
_EVEN_LANES = int("01" * (LANES_PER_BLOCK // 2), 2)
# Lane mask for ``to_bidirectional`` edges: even lanes search forward, and odd lanes backward.
ALTERNATING_DIRECTIONS = f"IF(way = {E.FORWARD}, {_EVEN_LANES}L, ~{_EVEN_LANES}L)"


def lanes_below_sql(lane: str) -> str:
    """Return SQL for the mask of lanes numbered below ``lane`` within the current ``block``."""
    n_bits = f"greatest({lane} - block * {LANES_PER_BLOCK}, 0)"
    return f"IF({n_bits} >= {LANES_PER_BLOCK}, -1L, ~shiftleft(-1L, CAST({n_bits} AS INT)))"


def search_lanes(
    graph: Graph,
    starts: DataFrame,
    *,
    open_lanes: str = ALL_LANES,
    barred: DataFrame | None = None,
    max_hops: int | None = None,
) -> DataFrame:
    """Return ``(lane, id, dist)`` for every vertex reached by each lane.

    Args:
        starts: ``(lane, id)`` rows, with lanes numbered from 0. A lane may have several starts.
        open_lanes: SQL for the mask of lanes allowed to traverse an edge. It may reference the
            edge's columns and ``block``.
        barred: ``(lane, id)`` rows for the vertices that a lane must neither enter nor start from.
    """
    initial_masks = _to_lane_masks(starts, "offered")
    if barred is not None:
        initial_masks = initial_masks.unionByName(_to_lane_masks(barred, "seen"))
    initial_state = _store(_merge_masks(initial_masks), moving=-1)
    n_bits = ((initial_state.metrics["moving"] or 1) % 2**LANES_PER_BLOCK).bit_length()
    round_states = itertools.islice(
        _iter_round_states(graph, initial_state, open_lanes), max_hops
    )
    visits = UnionAccumulator()
    for hop, state in enumerate([initial_state, *round_states]):
        visits.add(state.active.select("block", "id", "fresh", f"{hop}L AS dist"))
    return (
        visits.all.df.coalesce(
            task_count(starts.sparkSession, visits.all.size * n_bits)
        )
        .selectExpr("*", f"explode(sequence(0, {n_bits - 1})) AS bit")
        .where("getbit(fresh, bit) = 1")
        .selectExpr(f"block * {LANES_PER_BLOCK} + bit AS lane", "id", "dist")
    )


def search_from_each(
    graph: Graph,
    ids: DataFrame,
    *,
    bidirectional: bool = False,
    max_hops: int | None = None,
) -> DataFrame:
    """Return ``(source_id, id, dist)`` for every vertex reached from each of the distinct ``ids``.

    If ``bidirectional`` is set, the graph must contain ``to_bidirectional`` edges. Each search then
    runs in both directions, and the result includes a ``direction`` column.
    """
    numbered_sources = number_rows(ids.selectExpr("id AS source_id"), "lane")
    if bidirectional:
        lane = F.expr(f"2 * lane + IF(direction = {E.FORWARD}, 0, 1)")
        numbered_sources = numbered_sources.selectExpr(
            "*", E.IN_BOTH_DIRECTIONS
        ).withColumn("lane", lane)
    lanes = materialize(numbered_sources, few_rows=True)
    visits = search_lanes(
        graph,
        lanes.df.selectExpr("lane", "source_id AS id"),
        open_lanes=ALTERNATING_DIRECTIONS if bidirectional else ALL_LANES,
        max_hops=max_hops,
    )
    with_sources = skew_join(visits, lanes, ["lane"])
    return with_sources.selectExpr("source_id", "* EXCEPT (source_id, lane)")


def _iter_round_states(
    graph: Graph, state: Materialized, lane_mask_sql: str
) -> Iterator[Materialized]:
    """Yield each round's materialized state until the frontier is empty.

    All masks are rewritten only when the frontier is dense or the graph is pruned. Other rounds
    store just the changed masks, which keeps the stored rows proportional to the result size.
    """
    masks = UnionAccumulator([state])
    is_full_snapshot = True
    with ExitStack() as pruned_graphs:
        while (frontier := state.active).rows:
            active_lanes, stored = state.metrics["moving"], masks.all
            should_prune = is_full_snapshot and graph.is_mostly_spent(
                state.metrics["n_finished"], frontier.rows
            )
            if should_prune:
                finished = stored.where(_is_finished_sql(active_lanes))
                graph = pruned_graphs.enter_context(graph.beyond(finished))
                stored = stored.where(f"NOT ({_is_finished_sql(active_lanes)})")
            expanded = graph.expand(frontier.select("block", "id", "fresh"))
            updates = expanded.selectExpr(
                "block", "id", "0L AS seen", f"fresh & ({lane_mask_sql}) AS offered"
            )
            previous = stored.select("block", "id", "seen", "0L AS offered")
            if (
                is_full_snapshot := should_prune
                or frontier.rows >= _DENSE_FRONTIER_RATIO * stored.rows
            ):
                masks, state = UnionAccumulator(), _store(
                    _merge_masks(previous.df.union(updates)), active_lanes, like=state
                )
            else:
                state = _store(
                    _get_changed_masks(updates, previous, frontier),
                    active_lanes,
                    like=frontier,
                )
            masks.add(state)
            yield state


def _get_changed_masks(
    updates: DataFrame, previous: Materialized, frontier: Materialized
) -> DataFrame:
    """Return masks changed by sparse updates, prefiltering a large ``previous`` to shuffle less."""
    affected = previous.df
    if not previous.small:
        combined = updates.groupBy("block", "id", "seen").agg(
            F.bit_or("offered").alias("offered")
        )
        materialized = materialize(combined, like=frontier)
        updates = materialized.df
        affected = previous.df.join(materialized.hinted(), ["block", "id"], "semi")
    return _merge_masks(affected.union(updates)).where("fresh <> 0")


def _store(
    masks: DataFrame, moving: int, like: Materialized | None = None
) -> Materialized:
    """Materialize a round's masks. Count finished vertices only if all lanes fit in one block."""
    metrics = {
        "moving": "bit_or(fresh)",
        "n_finished": f"IF(max(block) = 0, count_if({_is_finished_sql(moving)}), 0)",
    }
    return materialize(masks, like=like, active="fresh <> 0", metrics=metrics)


def _is_finished_sql(moving: int) -> str:
    """Return a SQL predicate for vertices that have already propagated every active lane.

    ``moving`` is the mask of active lanes. Matching vertices will not send or receive new lanes.
    """
    return f"fresh = 0 AND {moving}L & ~seen = 0"


def _to_lane_masks(df: DataFrame, column: str) -> DataFrame:
    bit = f"shiftleft(1L, CAST(lane % {LANES_PER_BLOCK} AS INT))"
    masks = (
        f"{bit if name == column else '0L'} AS {name}" for name in ("seen", "offered")
    )
    return df.selectExpr(f"lane div {LANES_PER_BLOCK} AS block", "id", *masks)


def _merge_masks(masks: DataFrame) -> DataFrame:
    """Aggregate each vertex's masks into all visiting lanes (``seen``) and new ones (``fresh``)."""
    return (
        masks.where("seen | offered <> 0")
        .groupBy("block", "id")
        .agg(
            F.expr("bit_or(seen) | bit_or(offered) AS seen"),
            F.expr("bit_or(offered) & ~bit_or(seen) AS fresh"),
        )
    )
