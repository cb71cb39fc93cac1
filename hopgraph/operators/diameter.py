"""Bounds on the graph diameter, computed from a small number of breadth-first searches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.operators import edges as E
from hopgraph.operators.components import weak_components
from hopgraph.operators.graph import Graph
from hopgraph.operators.lanes import LANES_PER_BLOCK, search_from_each
from hopgraph.operators.traversal import AT_START, traverse
from hopgraph.plans.materialize import Materialized, materialize
from hopgraph.plans.skew import skew_join

_INITIAL_PROBES = 4
# Upper bound on a vertex's distance to any vertex that is at least as close to the hub.
_PATH_UPPER_BOUND_SQL = "least(cap, 2 * depth)"


def diameter_bounds(edges: DataFrame, tolerance: float = 1.25) -> DataFrame:
    """Bound the diameter of the largest component, ignoring edge direction.

    Returns one row ``(n_vertices, lower_bound, upper_bound, id_a, id_b)``, or none if no edge
    joins two distinct vertices. The two ids are exactly ``lower_bound`` apart, and ``upper_bound``
    is at most ``tolerance`` times that, rounded up. A tolerance of 1 gives the exact diameter.

    A search from a probe vertex gives its eccentricity, a lower bound on the diameter. Adding a
    vertex's distance from the probe gives an upper bound on that vertex's eccentricity. Vertices
    near the hub need no such bound, since any two of them are connected through it. Probing
    continues until all other vertices are bounded within the tolerance.
    """
    if tolerance < 1:
        raise ValueError("the tolerance must be at least 1")
    id_type = edges.schema["src"].dataType.simpleString()
    schema = f"n_vertices BIGINT, lower_bound BIGINT, upper_bound BIGINT, id_a {id_type}, id_b {id_type}"
    with Graph(
        E.to_bidirectional(E.drop_nulls_and_self_loops(edges)).drop("way")
    ) as graph:
        component = _search_largest_component(graph)
        rows = (
            [(component.rows, *_tighten_bounds(graph, component, tolerance))]
            if component.rows
            else []
        )
    return edges.sparkSession.createDataFrame(rows, schema)


def _search_largest_component(graph: Graph) -> Materialized:
    """Return ``(id, dist)`` from the hub, the highest-degree vertex of the largest component."""
    degrees = materialize(graph.edges.groupBy(F.col("src").alias("id")).count())

    def search_from_hub(vertices: DataFrame) -> Materialized:
        hub = vertices.selectExpr("max(struct(count, id)).id AS id", AT_START).dropna()
        return traverse(graph, hub)

    reached = search_from_hub(degrees.df)
    if 2 * reached.rows > degrees.rows or not degrees.rows:
        return reached
    components = materialize(weak_components(graph.edges)).df
    largest_id = (
        components.orderBy(F.desc("component_size"), "component").first().component
    )
    members = components.where(F.col("component") == largest_id)
    return search_from_hub(degrees.df.join(members, "id", "semi"))


def _tighten_bounds(graph: Graph, component: Materialized, tolerance: float) -> tuple:
    """Probe until the bounds are within tolerance; return them and the farthest pair found."""
    bounds = component.df.selectExpr(
        "id", "dist AS depth", f"{2 * component.rows}L AS cap"
    )
    farthest_pairs = []
    target = 0
    n_probes = _INITIAL_PROBES
    while True:
        candidates = bounds.where(f"{_PATH_UPPER_BOUND_SQL} > {target}")
        probes = candidates.orderBy(
            F.desc("cap"), F.desc("depth"), F.xxhash64("id")
        ).limit(n_probes)
        visits = search_from_each(graph, probes)
        eccentricities = materialize(
            visits.groupBy("source_id").agg(
                F.expr("max(struct(dist, source_id, id)) AS far")
            )
        )
        farthest_pairs.append(eccentricities.df.selectExpr("max(far)").first()[0])
        lower, *endpoints = max(farthest_pairs)
        target = math.ceil(tolerance * lower)
        bounds = _update_eccentricity_bounds(
            bounds, skew_join(visits, eccentricities, ["source_id"])
        )
        upper = bounds.selectExpr(f"max({_PATH_UPPER_BOUND_SQL})").first()[0]
        if upper <= target:
            return lower, upper, *sorted(endpoints)
        n_probes = min(4 * n_probes, LANES_PER_BLOCK)


def _update_eccentricity_bounds(bounds: DataFrame, visits: DataFrame) -> DataFrame:
    candidate_bounds = visits.selectExpr("id", "dist + far.dist AS cap")
    updated_bounds = (
        bounds.unionByName(candidate_bounds, allowMissingColumns=True)
        .groupBy("id")
        .agg(F.expr("min(depth) AS depth"), F.expr("min(cap) AS cap"))
    )
    return materialize(updated_bounds).df
