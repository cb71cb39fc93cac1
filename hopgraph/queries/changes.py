"""Queries that track changes to edges and distances as ``follow_events`` are applied."""

from pyspark.sql import DataFrame, SparkSession

from hopgraph.jobs.distance_tables import DistanceTable
from hopgraph.jobs.edge_store import EdgeStore
from hopgraph.operators import history
from hopgraph.operators.edges import drop_null_endpoints
from hopgraph.operators.events import apply_events_to_edges
from hopgraph.plans.scratch import scratch_path
from hopgraph.queries import sql
from hopgraph.sources.tables import get_default_source, read_tables
from hopgraph.streaming.replay import split_into_batches

_TABLES = ("follows", "follow_events")
_OLD_EDGES = """old_edges AS (
    SELECT DISTINCT src, dst FROM follows WHERE src IS NOT NULL AND dst IS NOT NULL)"""


def apply_follow_events(
    spark: SparkSession,
    data_dir: str,
    n_batches: int = 3,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge the events into the stored edge table in batches and return the resulting edges."""
    follows, events = read_tables(spark, data_dir, *_TABLES)
    store = EdgeStore(spark, output_dir or scratch_path(spark, "graph"))
    store.create(follows)
    for batch_id, batch in enumerate(split_into_batches(events, n_batches, "event_id")):
        store.apply(batch, batch_id)
    return store.edges()


APPLY_FOLLOW_EVENTS_SQL = f"""
WITH {_OLD_EDGES}, {sql.VALID_EVENTS},
decided AS (
    FROM valid_events
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY event_ts DESC, event_id DESC) = 1)
SELECT src, dst, make_timestamp(epoch_us(event_ts)) AS followed_at
FROM old_edges FULL JOIN decided USING (src, dst) WHERE kind IS DISTINCT FROM 'unfollow'
"""


def refresh_distances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh a stored distance table and return the accounts whose distance changed."""
    follows, events = read_tables(spark, data_dir, *_TABLES)
    source = get_default_source(spark, data_dir)
    table = DistanceTable(spark, output_dir or scratch_path(spark, "distances"))
    table.refresh(drop_null_endpoints(follows), source)
    return table.refresh(apply_events_to_edges(follows, events), source)


REFRESH_DISTANCES_SQL = f"""
WITH RECURSIVE {_OLD_EDGES}, new_edges AS ({APPLY_FOLLOW_EVENTS_SQL}),
{sql.hops("earlier", f"SELECT DISTINCT src FROM old_edges WHERE src = {sql.SOURCE}", "old_edges")},
{sql.hops("later", f"SELECT DISTINCT src FROM new_edges WHERE src = {sql.SOURCE}", "new_edges")}
SELECT id, earlier.dist AS old_dist, later.dist AS new_dist,
       CASE WHEN old_dist IS NULL THEN 'gained' WHEN new_dist IS NULL THEN 'lost'
            WHEN new_dist < old_dist THEN 'closer' ELSE 'farther' END AS effect
FROM earlier FULL JOIN later USING (id) WHERE old_dist IS DISTINCT FROM new_dist
"""


def weekly_reach_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts by distance from the source in each end-of-week graph snapshot."""
    follows, events = read_tables(spark, data_dir, *_TABLES)
    return history.weekly_reach(follows, events, get_default_source(spark, data_dir))


WEEKLY_REACH_HISTORY_SQL = f"""
WITH RECURSIVE {_OLD_EDGES}, {sql.VALID_EVENTS},
timeline AS (
    SELECT *, date_trunc('week', make_timestamp(epoch_us(event_ts)))::DATE AS week FROM valid_events
    UNION ALL BY NAME SELECT *, 'follow' AS kind, '-infinity'::DATE AS week FROM old_edges),
weeks AS (SELECT DISTINCT week AS week_start FROM timeline WHERE isfinite(week)),
graphs AS (
    SELECT week_start, src, dst FROM weeks JOIN timeline ON week <= week_start
    QUALIFY kind = 'follow' AND row_number() OVER (
        PARTITION BY week_start, src, dst ORDER BY event_ts DESC NULLS LAST, event_id DESC) = 1),
reached(week_start, id, dist) USING KEY (week_start, id) AS (
    SELECT DISTINCT week_start, src, 0::BIGINT FROM graphs WHERE src = {sql.SOURCE}
    UNION ALL
    SELECT f.week_start, dst, min(dist) + 1
    FROM reached f JOIN graphs g ON g.week_start = f.week_start AND src = id
    WHERE NOT EXISTS (FROM recurring.reached s WHERE s.week_start = f.week_start AND s.id = dst)
    GROUP BY f.week_start, dst)
SELECT week_start, dist, count(*) AS n_vertices FROM reached GROUP BY week_start, dist
"""


def first_reached_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when new follows first connected the source to each initially unreachable account."""
    follows, events = read_tables(spark, data_dir, *_TABLES)
    return history.first_reached(follows, events, get_default_source(spark, data_dir))


FIRST_REACHED_TIME_SQL = f"""
WITH RECURSIVE {_OLD_EDGES}, {sql.VALID_EVENTS},
timed AS (
    SELECT src, dst, '-infinity'::TIMESTAMP AS since FROM old_edges
    UNION ALL
    SELECT src, dst, make_timestamp(epoch_us(event_ts)) FROM valid_events WHERE kind = 'follow'),
earliest(id, reached_at) USING KEY (id) AS (
    SELECT {sql.SOURCE}, '-infinity'::TIMESTAMP
    UNION ALL
    SELECT dst, min(greatest(offer.reached_at, since))
    FROM earliest offer JOIN timed ON src = offer.id
    LEFT JOIN recurring.earliest held ON held.id = dst
    WHERE held.id IS NULL OR greatest(offer.reached_at, since) < held.reached_at GROUP BY dst)
SELECT id, reached_at FROM earliest WHERE isfinite(reached_at)
"""
