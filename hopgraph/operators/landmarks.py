"""Distances to and from a few landmarks, used to bound the distance between any two vertices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.operators import edges as E
from hopgraph.operators.blocks import BlockGraph
from hopgraph.operators.hop_tables import UNREACHED, hop_rows, search_blocks
from hopgraph.operators.search import get_valid_sources
from hopgraph.plans.materialize import materialize
from hopgraph.plans.numbering import number_rows
from hopgraph.plans.skew import skew_join


def landmark_distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(id, landmark, from_landmark, to_landmark)``, with a null distance for no path.

    The landmarks are the ``source_id`` values that occur as ``src``. The forward and backward
    searches for all landmarks run in a single loop.
    """
    lanes = materialize(
        number_rows(get_valid_sources(edges, sources), "lane"), few_rows=True
    )
    starts = lanes.df.selectExpr("*", E.IN_BOTH_DIRECTIONS)
    with BlockGraph(edges, 2 * lanes.rows, reversible=True) as graph:
        search_state = search_blocks(
            graph, starts, {E.FORWARD: lanes.rows, E.BACKWARD: lanes.rows}
        )
        vertices = materialize(
            hop_rows(graph, search_state).select("id", "hops_from", "hops_to")
        )
    distances = (
        vertices.df.selectExpr("id", "hops_to", "posexplode(hops_from) AS (lane, hops)")
        .selectExpr(
            "id",
            "CAST(lane AS BIGINT) AS lane",
            f"CAST(nullif(hops, {UNREACHED}) AS BIGINT) AS from_landmark",
            f"CAST(nullif(hops_to[lane], {UNREACHED}) AS BIGINT) AS to_landmark",
        )
        .where("from_landmark IS NOT NULL OR to_landmark IS NOT NULL")
    )
    # The lane lookup is small enough to broadcast: each vertex row already has an entry per lane.
    with_landmarks = distances.join(
        F.broadcast(lanes.df.selectExpr("lane", "id AS landmark")), "lane"
    )
    return with_landmarks.select("id", "landmark", "from_landmark", "to_landmark")


def join_landmark_distances(table: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the four distances between each landmark and each request's two endpoints.

    For source ``a`` and target ``b``, these are ``a_out`` = d(a, landmark), ``a_in`` =
    d(landmark, a), ``b_out`` and ``b_in``. Only the ``table`` rows for requested ids are shuffled.
    """
    endpoints = requests.selectExpr(
        "request_id", "stack(2, from_id, 'a', to_id, 'b') AS (id, side)"
    )
    requested_ids = materialize(endpoints.select("id").distinct())
    endpoint_distances = skew_join(
        endpoints, table.join(requested_ids.hinted(), "id", "semi"), ["id"]
    )
    return endpoint_distances.groupBy("request_id", "landmark").agg(
        *(
            F.expr(
                f"min({distance_col}) FILTER (WHERE side = '{side}') AS {side}_{direction}"
            )
            for side in "ab"
            for direction, distance_col in (
                ("out", "to_landmark"),
                ("in", "from_landmark"),
            )
        )
    )


def distance_bounds(table: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute ``(request_id, lower_bound, upper_bound, via)`` using the triangle inequality.

    ``via`` is the smallest landmark id that attains the upper bound; both are null if no landmark
    lies on a path between the endpoints. Both bounds and ``via`` are null if an endpoint is null.
    """
    best_route_sql = "min(struct(a_out + b_in AS length, landmark)) FILTER (WHERE a_out + b_in IS NOT NULL)"
    bounds = (
        join_landmark_distances(table, requests)
        .groupBy("request_id")
        .agg(
            F.expr("max(greatest(b_in - a_in, a_out - b_out)) AS gap"),
            F.expr(f"{best_route_sql} AS best"),
        )
    )
    return requests.join(bounds, "request_id", "left").selectExpr(
        "request_id",
        "IF(from_id IS NULL OR to_id IS NULL, NULL, greatest(gap, 0L)) AS lower_bound",
        "best.length AS upper_bound",
        "best.landmark AS via",
    )
