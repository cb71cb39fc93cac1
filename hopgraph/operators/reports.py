"""Single-source reachability reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.operators import edges as E
from hopgraph.operators import search
from hopgraph.operators.edges import VertexId
from hopgraph.operators.graph import Graph
from hopgraph.operators.lanes import ALTERNATING_DIRECTIONS, search_lanes


def reachability(edges: DataFrame, source: VertexId | None) -> DataFrame:
    """Return one summary row counting reached vertices, unreached users and hidden vertices.

    A hidden vertex is unreached and appears only as a follower, so search results omit it.
    """
    roles = edges.selectExpr("stack(2, src, true, dst, false) AS (id, is_user)")
    per_vertex = (
        roles.where("id IS NOT NULL")
        .unionByName(search.find_reachable(edges, source).df, allowMissingColumns=True)
        .groupBy("id")
        .agg(F.expr("bool_or(is_user) AS is_user"), F.expr("min(dist) AS dist"))
    )
    return per_vertex.selectExpr(
        "count(dist) AS n_reached",
        "count_if(dist IS NULL AND is_user) AS n_unreached",
        "count_if(dist IS NULL AND is_user) = 0 AS all_reached",
        "count_if(dist IS NULL AND NOT is_user) AS n_hidden",
        "max(dist) AS max_dist",
    )


def round_trace(edges: DataFrame, source: VertexId | None) -> DataFrame:
    """Return per-round search progress as ``(round_no, n_offers, n_gray, n_black)``.

    ``n_offers`` counts all outgoing edges of the expanded users, including duplicates and
    self-loops. A search that reaches nothing still reports one empty round.
    """
    out_degrees = edges.groupBy(F.col("src").alias("id")).agg(
        F.expr("count(dst) AS n_offers")
    )
    expanded = search.find_reachable(edges, source).df.join(out_degrees, "id", "left")
    first_round = edges.sparkSession.range(1, numPartitions=1).selectExpr("0L AS dist")
    per_round = (
        expanded.unionByName(first_round, allowMissingColumns=True)
        .groupBy(F.expr("CAST(dist + 1 AS INT) AS round_no"))
        .agg(
            F.expr("coalesce(sum(n_offers), 0) AS n_offers"),
            F.expr("count(id) AS n_expanded"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per round.
    return per_round.selectExpr(
        "round_no",
        "n_offers",
        "lead(n_expanded, 1, 0) OVER (ORDER BY round_no) AS n_gray",
        "sum(n_expanded) OVER (ORDER BY round_no) AS n_black",
    )


def reach_by_area(
    edges: DataFrame, accounts: DataFrame, source: VertexId | None
) -> DataFrame:
    """Return total and reached account counts and mean, median and max distance per ``home_area``.

    The exact median (the lower middle value) is computed from a distance histogram, which avoids
    sorting or collecting an area's accounts.
    """
    reached = search.find_reachable(edges, source).select("id AS account_id", "dist")
    histogram = (
        accounts.join(reached.hinted(), "account_id", "left")
        .groupBy("home_area", "dist")
        .agg(F.expr("count(1) AS n"), F.expr("count(dist) AS n_reached"))
        .selectExpr(
            "*",
            "sum(n_reached) OVER (PARTITION BY home_area ORDER BY dist) AS n_up_to",
            "sum(n_reached) OVER (PARTITION BY home_area) AS n_area",
        )
    )
    return histogram.groupBy("home_area").agg(
        F.expr("sum(n) AS n_accounts"),
        F.expr("sum(n_reached) AS n_reached"),
        F.expr("try_divide(sum(dist * n), sum(n_reached)) AS mean_dist"),
        F.expr("min(dist) FILTER (WHERE 2 * n_up_to >= n_area) AS median_dist"),
        F.expr("max(dist) AS max_dist"),
    )


def removal_impact(
    edges: DataFrame, removed: DataFrame, source: VertexId | None
) -> DataFrame:
    """Find vertices that are farther from ``source``, or unreachable, without the ``removed`` ids.

    Returns ``(id, dist_before, dist_after, is_removed)``. Both searches run in a single loop.
    """
    before_lane, after_lane = 0, 1
    excluded = removed.selectExpr("id", f"{after_lane} AS lane")
    lanes_sql = f"explode(array({before_lane}, {after_lane})) AS lane"
    starts = E.find_user(edges, source).selectExpr("id", lanes_sql)
    with Graph(E.drop_nulls_and_self_loops(edges)) as graph:
        visits = search_lanes(graph, starts, barred=excluded)
    return (
        visits.unionByName(excluded, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.expr(f"min(dist) FILTER (WHERE lane = {before_lane}) AS dist_before"),
            F.expr(f"min(dist) FILTER (WHERE lane = {after_lane}) AS dist_after"),
            F.expr("bool_or(dist IS NULL) AS is_removed"),
        )
        .where("dist_before IS NOT NULL AND NOT dist_after <=> dist_before")
    )


def bow_tie(edges: DataFrame, source: VertexId | None) -> DataFrame:
    """Return ``(id, zone)``, classifying every vertex by its connectivity to ``source``.

    The zones are ``core`` (strongly connected), ``downstream``, ``upstream``, ``attached`` (only
    weakly connected) and ``apart`` (disconnected). All three searches run in a single loop.
    """
    forward_lane = 0
    backward_lane = 1
    undirected_lane = 2
    lanes_sql = (
        f"explode(array({forward_lane}, {backward_lane}, {undirected_lane})) AS lane"
    )
    starts = E.find_vertex(edges, source).selectExpr("id", lanes_sql)
    with Graph(E.to_bidirectional(E.drop_nulls_and_self_loops(edges))) as graph:
        visits = search_lanes(
            graph,
            starts,
            open_lanes=f"{ALTERNATING_DIRECTIONS} | {1 << undirected_lane}",
        )
    zone_sql = f"""CASE WHEN bool_or(lane = {forward_lane}) AND bool_or(lane = {backward_lane}) THEN 'core'
                    WHEN bool_or(lane = {forward_lane}) THEN 'downstream'
                    WHEN bool_or(lane = {backward_lane}) THEN 'upstream'
                    WHEN bool_or(lane = {undirected_lane}) THEN 'attached'
                    ELSE 'apart' END"""
    all_vertices = E.vertices(edges).unionByName(visits, allowMissingColumns=True)
    return all_vertices.groupBy("id").agg(F.expr(f"{zone_sql} AS zone"))
