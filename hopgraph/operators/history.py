"""Reachability from a single source over time, based on follow and unfollow events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.functions.calendar import utc_week_sql
from hopgraph.operators import edges as E
from hopgraph.operators.edges import VertexId
from hopgraph.operators.events import get_latest_events, valid_events
from hopgraph.operators.graph import Graph
from hopgraph.operators.lanes import lanes_below_sql, search_lanes
from hopgraph.operators.traversal import AT_START, Rule, traverse
from hopgraph.plans.materialize import materialize
from hopgraph.plans.skew import skew_join


def weekly_reach(
    edges: DataFrame, events: DataFrame, source: VertexId | None
) -> DataFrame:
    """Return ``(week_start, dist, n_vertices)`` as of the end of each UTC week with an event.

    The graph is not copied per week. Each edge carries its validity interval in weeks, and all
    weeks are searched in one traversal with a lane per week. In a week where the source has no
    outgoing edge, it reaches nothing, not even itself.
    """
    events_with_week = events.withColumn("week", F.expr(utc_week_sql("event_ts")))
    # Safe to collect: the number of weeks is bounded by the date range, not the event count.
    latest_events = materialize(
        get_latest_events(events_with_week, "week"),
        metrics={"weeks": "collect_set(week)"},
    )
    weeks = F.array(*map(F.lit, sorted(latest_events.metrics["weeks"]))).cast(
        "array<date>"
    )
    week_index = F.array_position(weeks, F.col("week")) - 1
    n_weeks = len(latest_events.metrics["weeks"])
    until_sql = f"lead(since, 1, {n_weeks}) OVER (PARTITION BY src, dst ORDER BY since) AS until"
    edge_intervals = (
        E.drop_null_endpoints(edges)
        .distinct()
        .selectExpr("*", "true AS present", "-1L AS since")
        .unionByName(
            latest_events.df.select("src", "dst", "present", week_index.alias("since"))
        )
        .selectExpr("src", "dst", "present", "greatest(since, 0) AS since", until_sql)
        .where("present AND since < until")
        .drop("present")
    )
    with Graph(edge_intervals) as graph:
        source_edges = graph.edges.where(F.col("src") == F.lit(source))
        starts = source_edges.selectExpr(
            "src AS id", "explode(sequence(since, until - 1)) AS lane"
        )
        interval_mask = f"{lanes_below_sql('until')} & ~{lanes_below_sql('since')}"
        visits = search_lanes(graph, starts, open_lanes=interval_mask)
    counts = visits.groupBy("lane", "dist").agg(F.expr("count(1) AS n_vertices"))
    week_start = F.get(weeks, F.col("lane").cast("int"))
    return counts.select(week_start.alias("week_start"), "dist", "n_vertices")


def first_reached(
    edges: DataFrame, events: DataFrame, source: VertexId | None
) -> DataFrame:
    """Return ``(id, reached_at)`` for vertices reachable from ``source`` only via new follows.

    Unfollows are ignored. A path exists from the timestamp of its latest edge, and ``reached_at``
    is the earliest such time over all paths. This minimax search uses only the edges into
    vertices that were initially unreachable.
    """
    follows = (
        valid_events(events).where("kind = 'follow'").select("src", "dst", "event_ts")
    )
    all_edges = E.drop_null_endpoints(edges).unionByName(
        follows, allowMissingColumns=True
    )
    start = E.find_user(all_edges, source).selectExpr("id", AT_START)
    initially_reached = traverse(E.drop_nulls_and_self_loops(edges), start)

    reached_dst = initially_reached.select("id AS dst")
    edges_to_unreached = materialize(
        skew_join(
            all_edges.distinct(), reached_dst, ["dst"], "anti", keys_like=all_edges
        )
    )
    boundary_edges = skew_join(
        edges_to_unreached.df, initially_reached.select("id AS src"), ["src"], "semi"
    )
    frontier = boundary_edges.groupBy(F.col("dst").alias("id")).agg(
        F.min("event_ts").alias("reached_at")
    )
    rule = Rule(
        {"reached_at": "min(greatest(reached_at, event_ts))"}, lowers="reached_at"
    )
    visits = traverse(edges_to_unreached.df, frontier, rule)
    return visits.df.groupBy("id").agg(F.min("reached_at").alias("reached_at"))
