"""BFS state as a table that can be stored, edited, advanced and resumed.

* A *state* is ``(id, dist, color, neighbors)``, one row per vertex. A null ``dist`` is infinite.
* Its *status* is the same rows without the adjacency lists. The lists never change, so rounds
  shuffle only the status.
* *Candidates* are proposed ``(id, dist, color)`` updates, any number per vertex.

In each round, every gray vertex sends ``dist + 1`` to its neighbors and turns black. Each vertex
then keeps its minimum distance and, independently, its darkest color. A black vertex's distance
can therefore still decrease, but the vertex is never expanded again.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.functions import colors
from hopgraph.functions.colors import BLACK, GRAY, IS_GRAY
from hopgraph.functions.lists import NEIGHBORS_TEXT, NON_EMPTY_NEIGHBORS
from hopgraph.operators.edges import VertexId
from hopgraph.operators.graph import Graph
from hopgraph.operators.traversal import Rule, traverse
from hopgraph.plans.materialize import materialize

STATUS_COLUMNS = ("id", "dist", "color")

# A distance that overflows 64 bits becomes null (infinite), and a null distance stays null.
_CANDIDATE_EXPRS = ("try_add(dist, 1L) AS dist", f"'{GRAY}' AS color")
_FIRST_CANDIDATE_ROUND = "array_min(offers.round_no)"
_IS_REACHED = f"color IN ('{GRAY}', '{BLACK}')"
# Aggregate over ``with_round_candidates`` rows: the first round that leaves no gray vertex,
# or 0 if no vertex is currently gray.
LAST_ACTIVE_ROUND = f"coalesce(max(IF({_IS_REACHED}, IF({IS_GRAY}, 1, 0), {_FIRST_CANDIDATE_ROUND} + 1)), 0)"


def init_state(adjacency_lists: DataFrame, source: VertexId | None) -> DataFrame:
    """Build the initial state from whole or split adjacency lists.

    Only the source is gray, with distance 0.
    """
    is_source = F.col("id") == F.lit(source).cast(adjacency_lists.schema["id"].dataType)
    with_dist = adjacency_lists.withColumn(
        "dist", F.when(is_source, F.lit(0).cast("bigint"))
    )
    color_sql = f"{colors.color_after_sql(0)} AS color"
    return with_dist.selectExpr("id", "dist", color_sql, "* EXCEPT (id, dist)")


def get_vertex_status(state: DataFrame) -> DataFrame:
    """Return ``(id, dist, color)``, normalizing unknown colors to white."""
    return state.selectExpr("id", "dist", f"{colors.NORMALIZED_COLOR} AS color")


def get_adjacency_lists(state: DataFrame) -> DataFrame:
    """Return ``(id, neighbors)`` with null and empty entries removed."""
    return state.selectExpr("id", f"{NON_EMPTY_NEIGHBORS} AS neighbors")


def explode_edges(state: DataFrame) -> DataFrame:
    """Return one ``(src, dst)`` row per adjacency list entry."""
    return state.selectExpr("id AS src", f"explode({NON_EMPTY_NEIGHBORS}) AS dst")


def with_adjacency_lists(status: DataFrame, adjacency_lists: DataFrame) -> DataFrame:
    """Join adjacency lists (arrays or text) to the status rows, defaulting to an empty list."""
    empty_list_sql = (
        "''" if dict(adjacency_lists.dtypes)["neighbors"] == "string" else "array()"
    )
    joined = status.join(adjacency_lists, "id", "left")
    return joined.selectExpr(
        *STATUS_COLUMNS, f"coalesce(neighbors, {empty_list_sql}) AS neighbors"
    )


def with_neighbors_as_text(state: DataFrame) -> DataFrame:
    """Format ``neighbors`` as sorted, comma-separated text."""
    return state.withColumn("neighbors", F.expr(NEIGHBORS_TEXT))


def frontier(state: DataFrame) -> DataFrame:
    """Return the gray rows, which the next round expands."""
    return state.where(IS_GRAY)


def expand_frontier(state: DataFrame) -> DataFrame:
    """Return one candidate per adjacency list entry of each gray vertex, including duplicates."""
    return frontier(state).selectExpr(
        f"explode({NON_EMPTY_NEIGHBORS}) AS id", *_CANDIDATE_EXPRS
    )


def settle_frontier(state: DataFrame) -> DataFrame:
    """Mark gray vertices as black."""
    return state.withColumn("color", F.expr(colors.SETTLED_COLOR))


def round_records(state: DataFrame) -> DataFrame:
    """Return a round's settled rows and candidates before the merge, tagged by ``kind``."""
    settled = settle_frontier(state).selectExpr(
        "'state' AS kind", *STATUS_COLUMNS, "neighbors"
    )
    candidates = expand_frontier(state).selectExpr(
        "'candidate' AS kind", *STATUS_COLUMNS
    )
    return settled.unionByName(candidates, allowMissingColumns=True)


def union_status_and_candidates(state: DataFrame, candidates: DataFrame) -> DataFrame:
    """Union the state's status rows with all candidates to form the merge input."""
    return get_vertex_status(state).unionByName(get_vertex_status(candidates))


def aggregate_status(records: DataFrame) -> DataFrame:
    """Return each vertex's minimum distance and darkest color. Both use map-side aggregation."""
    return records.groupBy("id").agg(
        F.expr("min(dist) AS dist"), F.expr(f"{colors.DARKEST_COLOR} AS color")
    )


def merge_candidates(state: DataFrame, candidates: DataFrame) -> DataFrame:
    """Upsert the candidates into the state. New ids get an empty adjacency list."""
    return with_adjacency_lists(
        aggregate_status(union_status_and_candidates(state, candidates)),
        get_adjacency_lists(state),
    )


def compute_next_status(state: DataFrame) -> DataFrame:
    """Return the status rows after one round."""
    return aggregate_status(
        union_status_and_candidates(settle_frontier(state), expand_frontier(state))
    )


def step(state: DataFrame) -> DataFrame:
    """Return the state after one round."""
    return with_adjacency_lists(compute_next_status(state), get_adjacency_lists(state))


def compute_candidates_by_round(
    state: DataFrame, max_rounds: int | None = None
) -> DataFrame:
    """Return ``(id, round_no, dist)``: each vertex's best candidate in each remaining round.

    A vertex is expanded once, in the round after it turns gray, using its distance at that point.
    The loop therefore stores only the vertices that turn gray. Candidates that only lower a black
    vertex's distance are derived from those in a final pass over the edges.
    """
    # The shuffle distributes long adjacency lists across all tasks.
    edges = (
        state.where(f"{colors.NORMALIZED_COLOR} <> '{BLACK}'")
        .selectExpr(
            "id AS src", f"explode({NON_EMPTY_NEIGHBORS}) AS dst", "dist AS own_dist"
        )
        .distinct()
    )
    aggregations = {
        "dist": "try_add(min(least(dist, own_dist)), 1L)",
        "round_no": "min(round_no) + 1",
    }
    start = frontier(state).selectExpr("id", "dist", "1 AS round_no")
    with Graph(edges) as graph:
        traversal_rounds = None if max_rounds is None else max_rounds - 1
        senders = traverse(
            graph, start, Rule(aggregations), max_rounds=traversal_rounds
        )
        grouped_candidates = graph.expand(senders).groupBy("id", "round_no")
        return materialize(
            grouped_candidates.agg(F.expr(f"{aggregations['dist']} AS dist")),
            like=senders,
        ).df


def run_to_fixpoint(state: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Run until convergence or ``max_rounds``. Multiple gray rows give a multi-source search."""
    if max_rounds == 0:
        return with_adjacency_lists(
            get_vertex_status(state), get_adjacency_lists(state)
        )
    in_last_round = "false" if max_rounds is None else f"round_no = {max_rounds}"
    color = F.expr(f"IF({in_last_round}, '{GRAY}', '{BLACK}')")
    candidates = compute_candidates_by_round(state, max_rounds).withColumn(
        "color", color
    )
    return merge_candidates(settle_frontier(state), candidates)


def with_round_candidates(state: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join ``compute_candidates_by_round`` output to a state, for ``get_state_after_round``."""
    candidate_lists = candidates.groupBy("id").agg(
        F.expr("collect_list(struct(round_no, dist)) AS offers")
    )
    return state.withColumn("color", F.expr(colors.NORMALIZED_COLOR)).join(
        candidate_lists, "id", "full"
    )


def get_state_after_round(timeline: DataFrame, round_no: int) -> DataFrame:
    """Return the state after ``round_no`` rounds (at least one), without a shuffle.

    ``timeline`` is the output of ``with_round_candidates``.
    """
    candidates_sql = f"filter(offers, offer -> offer.round_no <= {round_no})"
    color_sql = (
        f"CASE WHEN {_IS_REACHED} OR {_FIRST_CANDIDATE_ROUND} < {round_no} THEN '{BLACK}'"
        f" WHEN {_FIRST_CANDIDATE_ROUND} = {round_no} THEN '{GRAY}' ELSE color END"
    )
    status_updates = {
        "dist": F.expr(f"least(dist, array_min({candidates_sql}.dist))"),
        "color": F.expr(color_sql),
    }
    known_vertices = timeline.where(
        f"color IS NOT NULL OR {_FIRST_CANDIDATE_ROUND} <= {round_no}"
    )
    return known_vertices.withColumns(status_updates).drop("offers")
