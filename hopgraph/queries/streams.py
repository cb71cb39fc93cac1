"""Queries that backfill the streaming jobs from stored tables, restarting after each batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hopgraph.jobs.state_store import StateStore
from hopgraph.operators.search import find_reachable
from hopgraph.operators.state_checks import get_status_changes
from hopgraph.plans.scratch import scratch_path
from hopgraph.queries import sql
from hopgraph.queries.changes import APPLY_FOLLOW_EVENTS_SQL
from hopgraph.sources.tables import get_default_source, read_table, read_tables
from hopgraph.streaming.activity import ActivityByHop
from hopgraph.streaming.candidate_merge import start_candidate_merge
from hopgraph.streaming.edge_ingest import EdgeIngest
from hopgraph.streaming.follower_counts import FollowerCounts
from hopgraph.streaming.live_distances import LiveDistances
from hopgraph.streaming.replay import replay


def stream_edge_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all edge files and return the validated, deduplicated edge table."""
    job = EdgeIngest(spark, output_dir or scratch_path(spark, "ingest"))
    replay(
        read_table(spark, data_dir, "edge_lines"),
        job.start,
        arrival="line_no",
        as_text=True,
    )
    return job.read()


STREAM_EDGE_INGEST_SQL = """
SELECT fields[1] AS src, nullif(fields[2], '') AS dst, count(*) AS n_lines
FROM (SELECT string_split(line, chr(9)) AS fields FROM edge_lines)
WHERE len(fields) = 2 GROUP BY src, dst
"""


def stream_follower_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all follow events and return each user's follower count."""
    follows, events = read_tables(spark, data_dir, "follows", "follow_events")
    job = FollowerCounts(spark, output_dir or scratch_path(spark, "counts"))
    job.create(follows)
    replay(events, job.start, arrival="event_id")
    return job.read()


STREAM_FOLLOWER_COUNTS_SQL = f"""
SELECT src AS id, count(*) AS n_followers FROM ({APPLY_FOLLOW_EVENTS_SQL})
WHERE src <> dst GROUP BY src
"""


def stream_distances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all edges and return the stored distances from the source vertex."""
    output_path = output_dir or scratch_path(spark, "distances")
    job = LiveDistances(spark, output_path, get_default_source(spark, data_dir))
    replay(read_table(spark, data_dir, "follows"), job.start)
    return job.read()


STREAM_DISTANCES_SQL = (
    f"WITH RECURSIVE {sql.hops('reached')} SELECT id, dist FROM reached"
)


def stream_merge_candidates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream candidates into the stored state and return the inserted or updated vertices."""
    state, candidates = read_tables(spark, data_dir, "vertex_states", "candidates")
    output_path = output_dir or scratch_path(spark, "state")
    store = StateStore(spark, output_path)
    store.create(state)
    replay(candidates, partial(start_candidate_merge, spark, output_path))
    return get_status_changes(state, store.marks())


STREAM_MERGE_CANDIDATES_SQL = f"""
WITH {sql.STATE}, {sql.RECORDS},
merged AS (SELECT id, min(dist) AS dist, max(shade) AS shade FROM records GROUP BY id)
SELECT id, m.dist, {sql.color("m.shade")} AS color,
       s.dist AS old_dist, {sql.color("s.shade")} AS old_color
FROM merged m LEFT JOIN state s USING (id)
WHERE m.dist IS DISTINCT FROM s.dist OR m.shade IS DISTINCT FROM s.shade
"""


def stream_activity_by_hop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count hourly follows and unfollows by the followed user's distance from the source."""
    follows, events = read_tables(spark, data_dir, "follows", "follow_events")
    job = ActivityByHop(spark, output_dir or scratch_path(spark, "activity"))
    job.create(find_reachable(follows, get_default_source(spark, data_dir)).df)
    replay(events, job.start, arrival="event_id")
    return job.read()


STREAM_ACTIVITY_BY_HOP_SQL = f"""
WITH RECURSIVE {sql.VALID_EVENTS}, {sql.hops("reached")}
SELECT date_trunc('hour', make_timestamp(epoch_us(event_ts))) AS hour_start, dist,
       count(*) FILTER (kind = 'follow') AS n_follows,
       count(*) FILTER (kind = 'unfollow') AS n_unfollows
FROM valid_events LEFT JOIN reached ON id = src GROUP BY hour_start, dist
"""
