"""Progress, convergence and consistency checks for a stored BFS state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.functions import colors
from hopgraph.functions.colors import BLACK, IS_GRAY, WHITE
from hopgraph.functions.lists import NON_EMPTY_NEIGHBORS
from hopgraph.operators.state import get_vertex_status
from hopgraph.plans.long_lists import concat_parts, collect_sorted_parts
from hopgraph.plans.materialize import materialize
from hopgraph.plans.skew import skew_join


def color_counts(state: DataFrame) -> DataFrame:
    """Return one row with ``n_white``, ``n_gray``, ``n_black`` and ``done`` (no gray vertices)."""
    return state.selectExpr(
        f"count_if({colors.color_rank_sql()} = 0) AS n_white",
        f"count_if({IS_GRAY}) AS n_gray",
        f"count_if(color = '{BLACK}') AS n_black",
        f"count_if({IS_GRAY}) = 0 AS done",
    )


def compare_states(state_a: DataFrame, state_b: DataFrame) -> DataFrame:
    """Return one row with each state's unmatched row count and ``converged`` (both are zero).

    Neighbor order is ignored. Adjacency lists are hashed with SHA-256 before the shuffle.
    """

    def normalize_state(state: DataFrame, side: str) -> DataFrame:
        digest_sql = f"sha2(to_json(sort_array({NON_EMPTY_NEIGHBORS})), 256) AS digest"
        color_sql = f"{colors.NORMALIZED_COLOR} AS color"
        return state.selectExpr(
            "id", "dist", color_sql, digest_sql, f"'{side}' AS side"
        )

    return (
        normalize_state(state_a, "a")
        .unionByName(normalize_state(state_b, "b"))
        .groupBy("id", "dist", "color", "digest")
        .agg(
            F.expr("count_if(side = 'a') AS in_a"),
            F.expr("count_if(side = 'b') AS in_b"),
        )
        .selectExpr(
            "coalesce(sum(in_a) FILTER (WHERE in_b = 0), 0) AS n_only_a",
            "coalesce(sum(in_b) FILTER (WHERE in_a = 0), 0) AS n_only_b",
        )
        .selectExpr("*", "n_only_a + n_only_b = 0 AS converged")
    )


def get_status_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``(id, dist, color, old_dist, old_color)`` for each new or changed vertex."""
    old_status = get_vertex_status(before).selectExpr(
        "id", "dist AS old_dist", "color AS old_color"
    )
    has_changed = "NOT (dist <=> old_dist AND color <=> old_color)"
    return get_vertex_status(after).join(old_status, "id", "left").where(has_changed)


def summarize_merge_records(records: DataFrame) -> DataFrame:
    """Summarize each vertex's merge input as ``(id, n_records, entries)``.

    Entries are sorted by distance, infinite last, and then by color from light to dark, for
    example ``2|BLACK 10|GRAY inf|GRAY``.
    """
    sort_key = (
        f"struct(dist IS NULL AS infinite, dist, {colors.color_rank_sql()} AS shade)"
    )
    label_sql = f"concat(coalesce(CAST(e.dist AS STRING), 'inf'), '|', {colors.color_from_rank_sql('e.shade')})"
    parts = collect_sorted_parts(records.selectExpr("id", f"{sort_key} AS entry"))
    formatted_parts = parts.withColumn(
        "entries", F.expr(f"transform(entries, e -> {label_sql})")
    )
    return concat_parts(formatted_parts, " ").selectExpr(
        "id", "n_entries AS n_records", "text AS entries"
    )


def audit(state: DataFrame) -> DataFrame:
    """Return ``(id, problem)`` for each BFS invariant that a row violates.

    * ``white_with_distance``, ``reached_without_distance``: color and distance are inconsistent.
    * ``no_parent``: reached and not a source, but has no black predecessor one hop closer.
    * ``unvisited_neighbor``: black, but has a neighbor that is white or missing from the state.
    * ``neighbor_too_far``: black, but has a neighbor whose distance exceeds ``dist + 1``.
    """
    status = materialize(get_vertex_status(state))
    expanded_edges = (
        state.where(f"color = '{BLACK}'")
        .selectExpr("id", "dist", f"explode({NON_EMPTY_NEIGHBORS}) AS neighbor")
        .distinct()
    )
    neighbor_status = status.select(
        "id AS neighbor", "dist AS its_dist", "color AS its_color"
    )
    child_distances = expanded_edges.selectExpr(
        "neighbor AS id", "try_add(dist, 1L) AS dist"
    ).distinct()

    with_parent_flag = status.df.join(
        child_distances.selectExpr("*", "true AS has_parent"), ["id", "dist"], "left"
    )
    vertex_violations = _explode_violations(
        with_parent_flag,
        white_with_distance=f"color = '{WHITE}' AND dist IS NOT NULL",
        reached_without_distance=f"color <> '{WHITE}' AND dist IS NULL",
        no_parent=f"color <> '{WHITE}' AND dist <> 0 AND has_parent IS NULL",
    )
    neighbor_violations = _explode_violations(
        skew_join(expanded_edges, neighbor_status, ["neighbor"], "left"),
        unvisited_neighbor=f"coalesce(its_color, '{WHITE}') = '{WHITE}'",
        neighbor_too_far="its_dist > try_add(dist, 1L)",
    )
    return vertex_violations.unionByName(neighbor_violations.distinct())


def _explode_violations(df: DataFrame, **conditions: str) -> DataFrame:
    checks_sql = ", ".join(
        f"IF({sql}, '{name}', NULL)" for name, sql in conditions.items()
    )
    return df.selectExpr("id", f"explode(array({checks_sql})) AS problem").where(
        "problem IS NOT NULL"
    )
