"""Queries on the paused search state in ``vertex_states`` and the updates in ``candidates``."""

from pyspark.sql import DataFrame, SparkSession

from hopgraph.functions.lists import NEIGHBORS_TEXT, NON_EMPTY_NEIGHBORS
from hopgraph.jobs.snapshots import SnapshotStore
from hopgraph.jobs.state_store import StateStore
from hopgraph.operators import state as S
from hopgraph.operators import state_checks
from hopgraph.plans.scratch import scratch_path
from hopgraph.queries import sql
from hopgraph.sources.tables import read_table

_HISTORY = f"WITH RECURSIVE {sql.STATE}, {sql.HISTORY}"


def _read_vertex_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vertex_states")


def _read_merge_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.union_status_and_candidates(
        _read_vertex_states(spark, data_dir), read_table(spark, data_dir, "candidates")
    )


def frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices to expand next, with their adjacency lists and list sizes."""
    return S.frontier(_read_vertex_states(spark, data_dir)).selectExpr(
        "id",
        "dist",
        f"{NEIGHBORS_TEXT} AS neighbors",
        f"CAST(size({NON_EMPTY_NEIGHBORS}) AS BIGINT) AS n_entries",
    )


FRONTIER_SQL = f"""
WITH {sql.STATE}
SELECT id, dist, {sql.list_text()} AS neighbors, len(state.neighbors) AS n_entries
FROM state WHERE shade = 2
"""


def frontier_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vertices by color and report whether the search is complete."""
    return state_checks.color_counts(_read_vertex_states(spark, data_dir))


FRONTIER_COUNT_SQL = f"""
WITH {sql.STATE}
SELECT count(*) FILTER (shade = 1) AS n_white, count(*) FILTER (shade = 2) AS n_gray,
       count(*) FILTER (shade = 3) AS n_black, n_gray = 0 AS done
FROM state
"""


def expand_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a candidate distance for each neighbor of each gray vertex."""
    return S.expand_frontier(_read_vertex_states(spark, data_dir))


EXPAND_FRONTIER_SQL = f"""
WITH {sql.STATE}
SELECT unnest(neighbors) AS id, dist + 1 AS dist, 'GRAY' AS color FROM state WHERE shade = 2
"""


def settle_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state with all gray vertices marked black."""
    return S.with_neighbors_as_text(
        S.settle_frontier(_read_vertex_states(spark, data_dir))
    )


SETTLE_FRONTIER_SQL = f"""
WITH {sql.STATE}
SELECT id, dist, if(shade = 1, 'WHITE', 'BLACK') AS color, {sql.list_text()} AS neighbors FROM state
"""


def round_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next round's state and candidate records before they are merged."""
    return S.with_neighbors_as_text(
        S.round_records(_read_vertex_states(spark, data_dir))
    )


ROUND_RECORDS_SQL = f"""
SELECT 'state' AS kind, * FROM ({SETTLE_FRONTIER_SQL})
UNION ALL SELECT 'candidate', *, NULL FROM ({EXPAND_FRONTIER_SQL})
"""


def gather_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each vertex's merge inputs to explain its resulting distance."""
    return state_checks.summarize_merge_records(_read_merge_records(spark, data_dir))


GATHER_CANDIDATES_SQL = f"""
WITH {sql.RECORDS}
SELECT id, count(*) AS n_records,
       string_agg(coalesce(dist::VARCHAR, 'inf') || '|' || {sql.color()}, ' '
                  ORDER BY dist NULLS LAST, shade) AS entries
FROM records GROUP BY id
"""


def min_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's minimum distance across its state row and candidates."""
    return S.aggregate_status(_read_merge_records(spark, data_dir)).select("id", "dist")


MIN_DISTANCE_SQL = (
    f"WITH {sql.RECORDS} SELECT id, min(dist) AS dist FROM records GROUP BY id"
)


def darkest_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's darkest color across its state row and candidates."""
    return S.aggregate_status(_read_merge_records(spark, data_dir)).select(
        "id", "color"
    )


DARKEST_COLOR_SQL = f"""
WITH {sql.RECORDS} SELECT id, {sql.color("max(shade)")} AS color FROM records GROUP BY id
"""


def merge_candidates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all candidates into a stored copy of the state and return the result."""
    store = StateStore(spark, output_dir or scratch_path(spark, "state"))
    store.create(_read_vertex_states(spark, data_dir))
    store.merge(read_table(spark, data_dir, "candidates"))
    return S.with_neighbors_as_text(store.state())


MERGE_CANDIDATES_SQL = f"""
WITH {sql.STATE}, {sql.RECORDS},
merged AS (SELECT id, min(dist) AS dist, max(shade) AS shade FROM records GROUP BY id)
SELECT id, merged.dist, {sql.color("merged.shade")} AS color, {sql.list_text()} AS neighbors
FROM merged LEFT JOIN state USING (id)
"""


def bfs_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one more BFS round and return the resulting state."""
    return S.with_neighbors_as_text(S.step(_read_vertex_states(spark, data_dir)))


BFS_STEP_SQL = f"{_HISTORY} {sql.state_after('1')}"


def bfs_fixpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run BFS to convergence and return the final state."""
    return S.with_neighbors_as_text(
        S.run_to_fixpoint(_read_vertex_states(spark, data_dir))
    )


BFS_FIXPOINT_SQL = f"{_HISTORY} {sql.state_after()}"


def round_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Snapshot distances and colors each round until convergence and return the stored history."""
    snapshots = SnapshotStore(spark, output_dir or scratch_path(spark, "snapshots"))
    snapshots.record(_read_vertex_states(spark, data_dir))
    return snapshots.history()


ROUND_SNAPSHOTS_SQL = (
    f"{_HISTORY} SELECT round_no, id, dist, {sql.color()} AS color FROM history"
)


def state_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for convergence by comparing the current state with the next round's state."""
    state = _read_vertex_states(spark, data_dir)
    return state_checks.compare_states(state, S.step(state))


STATE_CONVERGED_SQL = f"""
{_HISTORY}, a AS ({sql.state_after("0")}), b AS ({sql.state_after("1")})
SELECT *, n_only_a + n_only_b = 0 AS converged FROM (
    SELECT (SELECT count(*) FROM (FROM a EXCEPT FROM b)) AS n_only_a,
           (SELECT count(*) FROM (FROM b EXCEPT FROM a)) AS n_only_b)
"""


def state_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices that violate BFS invariants, with the type of each violation."""
    return state_checks.audit(_read_vertex_states(spark, data_dir))


STATE_AUDIT_SQL = f"""
WITH {sql.STATE},
listed AS (SELECT id, dist, unnest(neighbors) AS neighbor FROM state WHERE shade = 3)
SELECT id, 'white_with_distance' AS problem FROM state WHERE shade = 1 AND dist IS NOT NULL
UNION SELECT id, 'reached_without_distance' FROM state WHERE shade > 1 AND dist IS NULL
UNION SELECT id, 'no_parent' FROM state s WHERE shade > 1 AND dist <> 0
    AND NOT EXISTS (FROM listed l WHERE neighbor = s.id AND l.dist = s.dist - 1)
UNION SELECT id, 'unvisited_neighbor' FROM listed
    WHERE neighbor NOT IN (SELECT id FROM state WHERE shade > 1)
UNION SELECT l.id, 'neighbor_too_far' FROM listed l JOIN state s ON s.id = neighbor
    WHERE s.dist > l.dist + 1
"""
