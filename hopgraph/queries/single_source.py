"""Single-source queries over ``follows``, starting from the smallest id in ``search_sources``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.functions.lists import comma_joined_sql
from hopgraph.operators import paths, reports, search, subgraphs
from hopgraph.plans.materialize import materialize
from hopgraph.plans.scratch import scratch_path
from hopgraph.queries import sql
from hopgraph.sources.edge_text import write_edges
from hopgraph.sources.tables import get_default_source, read_table, read_tables


def bfs_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's hop distance from the source."""
    return search.bfs(
        read_table(spark, data_dir, "follows"), get_default_source(spark, data_dir)
    )


BFS_DISTANCES_SQL = f"""
WITH RECURSIVE {sql.hops("reached")}
SELECT id, dist, {sql.FINAL_COLOR} AS color
FROM (SELECT DISTINCT src AS id FROM follows WHERE src IS NOT NULL) FULL JOIN reached USING (id)
"""


def bfs_limited_rounds(
    spark: SparkSession, data_dir: str, max_rounds: int = 3
) -> DataFrame:
    """Run BFS for up to ``max_rounds`` and return every vertex, with the frontier marked gray."""
    follows = read_table(spark, data_dir, "follows")
    source = get_default_source(spark, data_dir)
    return search.bfs(follows, source, max_rounds=max_rounds, include_sinks=True)


BFS_LIMITED_ROUNDS_SQL = f"""
WITH RECURSIVE {sql.VERTICES}, {sql.hops("reached", f"FROM vertices WHERE id = {sql.SOURCE}")}
SELECT id, dist, CASE WHEN dist < 3 THEN 'BLACK' WHEN dist = 3 THEN 'GRAY' ELSE 'WHITE' END AS color
FROM vertices LEFT JOIN (FROM reached WHERE dist <= 3) USING (id)
"""


def reachability_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether all accounts are reachable from the source, and how many are not."""
    follows = read_table(spark, data_dir, "follows")
    return reports.reachability(follows, get_default_source(spark, data_dir))


REACHABILITY_SUMMARY_SQL = f"""
WITH RECURSIVE {sql.VERTICES}, {sql.hops("reached")},
roles AS (SELECT id, EXISTS (FROM follows WHERE src = id) AS is_user FROM vertices)
SELECT count(dist) AS n_reached,
       count(*) FILTER (dist IS NULL AND is_user) AS n_unreached,
       n_unreached = 0 AS all_reached,
       count(*) FILTER (dist IS NULL AND NOT is_user) AS n_hidden,
       max(dist) AS max_dist
FROM roles LEFT JOIN reached USING (id)
"""


def bfs_round_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-round BFS metrics: edges traversed, frontier size and finished vertices."""
    return reports.round_trace(
        read_table(spark, data_dir, "follows"), get_default_source(spark, data_dir)
    )


BFS_ROUND_TRACE_SQL = f"""
WITH RECURSIVE {sql.hops("reached")},
numbers AS (SELECT unnest(generate_series(1, coalesce(max(dist), 0) + 1)) AS k FROM reached)
SELECT k::INT AS round_no,
       (SELECT count(dst) FROM follows JOIN reached ON id = src WHERE dist = k - 1) AS n_offers,
       (SELECT count(*) FROM reached WHERE dist = k) AS n_gray,
       (SELECT count(*) FROM reached WHERE dist < k) AS n_black
FROM numbers
"""


def distances_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's hop distance to the source and its next hop on a shortest path."""
    return search.distances_to(
        read_table(spark, data_dir, "follows"), get_default_source(spark, data_dir)
    )


_TARGET = f"SELECT DISTINCT dst FROM follows WHERE dst = {sql.SOURCE}"
DISTANCES_TO_TARGET_SQL = f"""
WITH RECURSIVE {sql.hops("reached", _TARGET, sql.reverse_edges("follows"))},
steps AS (
    SELECT src AS id, dist + 1 AS dist, min(dst) AS next_hop
    FROM follows JOIN reached ON reached.id = dst GROUP BY 1, 2)
SELECT id, dist, next_hop FROM reached LEFT JOIN steps USING (id, dist)
"""


def degrees_of_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's distance from the source, treating follows as undirected edges."""
    follows = read_table(spark, data_dir, "follows")
    return search.degrees_of_separation(follows, get_default_source(spark, data_dir))


DEGREES_OF_SEPARATION_SQL = f"""
WITH RECURSIVE {sql.VERTICES},
{sql.hops("reached", f"FROM vertices WHERE id = {sql.SOURCE}", sql.undirected("follows"))}
SELECT id, dist FROM vertices LEFT JOIN reached USING (id)
"""


def mutual_follow_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distances from the source using only mutual follows."""
    follows = read_table(spark, data_dir, "follows")
    return search.friendship_distances(follows, get_default_source(spark, data_dir))


MUTUAL_FOLLOW_DISTANCES_SQL = f"""
WITH RECURSIVE {sql.EDGES}, friends AS (FROM edges INTERSECT SELECT dst, src FROM edges),
{sql.hops("reached", edges="friends")}
SELECT id, dist FROM reached
"""


def shortest_path_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reachable account's parent, full shortest path and descendant count."""
    follows = read_table(spark, data_dir, "follows")
    tree = paths.shortest_path_tree(follows, get_default_source(spark, data_dir))
    return tree.withColumn("path", F.expr(comma_joined_sql("path")))


SHORTEST_PATH_TREE_SQL = f"""
WITH RECURSIVE {sql.hops("reached")},
steps AS (
    SELECT dst AS id, dist + 1 AS dist, min(src) AS parent
    FROM follows JOIN reached ON reached.id = src GROUP BY 1, 2),
parents AS (SELECT id, parent FROM steps JOIN reached USING (id, dist)),
tree(id, dist, parent, path) AS (
    SELECT id, dist, NULL::BIGINT, [id] FROM reached WHERE dist = 0
    UNION ALL
    SELECT p.id, dist + 1, p.parent, list_append(path, p.id)
    FROM tree JOIN parents p ON p.parent = tree.id),
below AS (SELECT id, count(*) - 1 AS n FROM (SELECT unnest(path) AS id FROM tree) GROUP BY id)
SELECT id, dist, parent, array_to_string(path, ',') AS path, n AS n_descendants
FROM tree JOIN below USING (id)
"""


def shortest_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct shortest paths from the source to each account."""
    follows = read_table(spark, data_dir, "follows")
    return paths.shortest_path_counts(follows, get_default_source(spark, data_dir))


SHORTEST_PATH_COUNTS_SQL = f"""
WITH RECURSIVE {sql.EDGES}, {sql.hops_from_each("reached", sql.SOURCE_IF_USER)}
SELECT id, dist, n_paths FROM reached
"""


def gatekeepers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dominators: accounts that lie on every path from the source to some other account."""
    return paths.find_dominators(
        read_table(spark, data_dir, "follows"), get_default_source(spark, data_dir)
    )


def neighborhood_subgraph(
    spark: SparkSession, data_dir: str, max_hops: int = 3, export_dir: str | None = None
) -> DataFrame:
    """Return the edges within ``max_hops`` of the source, and export them for later runs."""
    follows = read_table(spark, data_dir, "follows")
    source = get_default_source(spark, data_dir)
    subgraph = materialize(
        subgraphs.neighborhood_subgraph(follows, source, max_hops)
    ).df
    write_edges(subgraph, export_dir or scratch_path(spark, "neighborhood"))
    return subgraph


NEIGHBORHOOD_SUBGRAPH_SQL = f"""
WITH RECURSIVE {sql.hops("reached")}
SELECT DISTINCT src, dst, a.dist AS src_dist, b.dist AS dst_dist
FROM follows JOIN reached a ON a.id = src JOIN reached b ON b.id = dst
WHERE a.dist <= 3 AND b.dist <= 3
"""


def reach_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reachable account counts and distances from the source by home area."""
    follows, accounts = read_tables(spark, data_dir, "follows", "accounts")
    return reports.reach_by_area(follows, accounts, get_default_source(spark, data_dir))


REACH_BY_AREA_SQL = f"""
WITH RECURSIVE {sql.hops("reached")}
SELECT home_area, count(*) AS n_accounts, count(dist) AS n_reached, avg(dist) AS mean_dist,
       quantile_disc(dist, 0.5) AS median_dist, max(dist) AS max_dist
FROM accounts LEFT JOIN reached ON id = account_id GROUP BY home_area
"""


def suspension_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that become more distant or unreachable when suspended accounts are removed."""
    follows, accounts = read_tables(spark, data_dir, "follows", "accounts")
    suspended = accounts.where("standing = 'suspended'").selectExpr("account_id AS id")
    return reports.removal_impact(
        follows, suspended, get_default_source(spark, data_dir)
    ).selectExpr(
        "id",
        "dist_before",
        "dist_after",
        "IF(is_removed, 'suspended', IF(dist_after IS NULL, 'cut_off', 'farther')) AS effect",
    )


SUSPENSION_IMPACT_SQL = f"""
WITH RECURSIVE suspended AS (SELECT account_id FROM accounts WHERE standing = 'suspended'),
open_edges AS (FROM follows WHERE dst NOT IN (FROM suspended)),
{sql.hops("earlier")},
{sql.hops("later", f"{sql.SOURCE_IF_USER} AND src NOT IN (FROM suspended)", "open_edges")}
SELECT id, earlier.dist AS dist_before, later.dist AS dist_after,
       CASE WHEN id IN (FROM suspended) THEN 'suspended'
            WHEN later.dist IS NULL THEN 'cut_off' ELSE 'farther' END AS effect
FROM earlier LEFT JOIN later USING (id) WHERE later.dist IS NULL OR later.dist > earlier.dist
"""


def bow_tie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify accounts relative to the source as core, downstream, upstream, attached or apart."""
    return reports.bow_tie(
        read_table(spark, data_dir, "follows"), get_default_source(spark, data_dir)
    )


BOW_TIE_SQL = f"""
WITH RECURSIVE {sql.VERTICES}, start AS (FROM vertices WHERE id = {sql.SOURCE}),
{sql.hops("down", "FROM start")},
{sql.hops("up", "FROM start", sql.reverse_edges("follows"))},
{sql.hops("joined", "FROM start", sql.undirected("follows"))}
SELECT id, CASE WHEN down.dist IS NOT NULL AND up.dist IS NOT NULL THEN 'core'
                WHEN down.dist IS NOT NULL THEN 'downstream'
                WHEN up.dist IS NOT NULL THEN 'upstream'
                WHEN joined.dist IS NOT NULL THEN 'attached' ELSE 'apart' END AS zone
FROM vertices LEFT JOIN down USING (id) LEFT JOIN up USING (id) LEFT JOIN joined USING (id)
"""
