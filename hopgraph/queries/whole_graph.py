"""Whole-graph analytics queries on the ``follows`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.functions.lists import comma_joined_sql
from hopgraph.jobs import full_reach
from hopgraph.jobs.graph_tables import store_adjacency, store_distance_index
from hopgraph.operators import (
    adjacency,
    centrality,
    cohesion,
    components,
    diameter,
    neighborhoods,
    profile,
    similarity,
    state,
    suggestions,
)
from hopgraph.plans.scratch import scratch_path
from hopgraph.queries import sql
from hopgraph.sources.tables import get_default_source, read_table


def _read_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "follows")


def adjacency_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each user's full follower list to an adjacency table and read it back."""
    output_path = output_dir or scratch_path(spark, "adjacency")
    stored_parts = store_adjacency(_read_follows(spark, data_dir), output_path)
    return adjacency.parts_as_text(stored_parts)


ADJACENCY_LIST_SQL = """
SELECT src AS id, count(dst) AS n_entries,
       coalesce(string_agg(dst::VARCHAR, ',' ORDER BY dst), '') AS neighbors
FROM follows WHERE src IS NOT NULL GROUP BY src
"""


def init_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial BFS state, using the smallest id in ``search_sources`` as the source.

    High-degree adjacency lists are split into rows of bounded length, ordered by ``part_no``.
    """
    parts = adjacency.adjacency_parts(_read_follows(spark, data_dir))
    adjacency_lists = parts.withColumn(
        "neighbors", F.expr(comma_joined_sql("neighbors"))
    )
    return state.init_state(
        adjacency_lists.fillna({"part_no": 0}), get_default_source(spark, data_dir)
    )


def graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the graph: data quality issues, sinks, mutual edges and the most-followed user."""
    return profile.graph_profile(_read_follows(spark, data_dir))


GRAPH_PROFILE_SQL = f"""
WITH {sql.VERTICES},
pairs AS (SELECT DISTINCT src, dst FROM follows WHERE src IS NOT NULL AND dst IS NOT NULL),
heaviest AS (SELECT src, count(*) AS n FROM pairs GROUP BY src ORDER BY n DESC, src LIMIT 1)
SELECT count(*) AS n_rows,
       count(*) FILTER (src IS NULL OR dst IS NULL) AS n_incomplete,
       (SELECT count(*) FROM pairs) AS n_edges,
       n_rows - n_incomplete - (SELECT count(*) FROM pairs) AS n_repeats,
       (SELECT count(*) FROM pairs WHERE src = dst) AS n_self_loops,
       (SELECT count(*) FROM pairs SEMI JOIN {sql.reverse_edges("pairs")} USING (src, dst)
        WHERE src <> dst) AS n_mutual,
       (SELECT count(*) FROM vertices) AS n_vertices,
       (SELECT count(*) FROM vertices) - count(DISTINCT src) AS n_sinks,
       (SELECT src FROM heaviest) AS top_user,
       coalesce((SELECT n FROM heaviest), 0) AS top_user_edges
FROM follows
"""


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's followers, followed accounts and mutual follows."""
    return profile.degrees(_read_follows(spark, data_dir))


VERTEX_DEGREES_SQL = f"""
WITH {sql.VERTICES}, {sql.EDGES}, friends AS (FROM edges INTERSECT SELECT dst, src FROM edges)
SELECT id, (SELECT count(*) FROM edges WHERE src = id) AS n_followers,
       (SELECT count(*) FROM edges WHERE dst = id) AS n_followed,
       (SELECT count(*) FROM friends WHERE src = id) AS n_mutual
FROM vertices
"""


def weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components, ignoring edge direction."""
    return components.weak_components(_read_follows(spark, data_dir))


WEAK_COMPONENTS_SQL = f"""
WITH RECURSIVE {sql.VERTICES}, {sql.EDGES},
lowest(id, component) USING KEY (id) AS (
    SELECT id, id FROM vertices
    UNION ALL
    SELECT dst, min(offer.component)
    FROM lowest offer JOIN {sql.undirected("edges")} ON src = offer.id
    JOIN recurring.lowest held ON held.id = dst WHERE offer.component < held.component GROUP BY dst)
SELECT id, component, count(*) OVER (PARTITION BY component) AS component_size FROM lowest
"""


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components (groups of mutually reachable accounts)."""
    return components.strong_components(_read_follows(spark, data_dir))


def search_until_all_reached(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute distances from a minimum set of source vertices that reaches every account."""
    output_path = output_dir or scratch_path(spark, "full-reach")
    return full_reach.search_until_all_reached(
        _read_follows(spark, data_dir), output_path
    )


def triangle_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's triangle count and local clustering coefficient."""
    return cohesion.triangle_clustering(_read_follows(spark, data_dir))


TRIANGLE_CLUSTERING_SQL = f"""
WITH {sql.VERTICES}, {sql.EDGES}, links AS {sql.undirected("edges")},
corners AS (
    SELECT unnest([a.src, b.src, b.dst]) AS corner
    FROM links a JOIN links b ON b.src = a.dst JOIN links c ON c.src = a.src AND c.dst = b.dst
    WHERE a.src < a.dst AND b.src < b.dst),
counted AS (
    SELECT id, (SELECT count(*) FROM links WHERE src = id) AS n_links,
           (SELECT count(*) FROM corners WHERE corner = id) AS n_triangles
    FROM vertices)
SELECT *, if(n_links < 2, 0, 2 * n_triangles / (n_links * (n_links - 1))) AS clustering FROM counted
"""


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's k-core number to distinguish the dense core from the periphery."""
    return cohesion.core_numbers(_read_follows(spark, data_dir))


def follower_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account's influence with 20 iterations of PageRank."""
    return centrality.pagerank(_read_follows(spark, data_dir))


FOLLOWER_RANK_SQL = f"""
WITH RECURSIVE {sql.VERTICES}, {sql.EDGES},
shares AS (
    SELECT dst AS id, src AS gains, 1 / count(*) OVER (PARTITION BY dst) AS share FROM edges),
ranks(step, id, score) AS (
    SELECT 0, id, 1 / count(*) OVER () FROM vertices
    UNION ALL
    SELECT step + 1, id,
           (0.15 + 0.85 * sum(if(id IN (SELECT id FROM shares), 0, score)) OVER ())
               / count(*) OVER () + 0.85 * coalesce(received, 0)
    FROM ranks LEFT JOIN (
        SELECT gains, sum(score * share) AS received FROM ranks JOIN shares USING (id) GROUP BY 1
    ) ON gains = id
    WHERE step < 20)
SELECT id, score FROM ranks WHERE step = 20
"""


def follow_suggestions(
    spark: SparkSession, data_dir: str, n_suggestions: int = 5
) -> DataFrame:
    """Recommend accounts to each user, ranked by how many of the user's followees follow them."""
    return suggestions.follow_suggestions(_read_follows(spark, data_dir), n_suggestions)


FOLLOW_SUGGESTIONS_SQL = f"""
WITH {sql.EDGES},
chains AS (
    SELECT a.dst AS id, b.src AS suggested_id, count(*) AS n_common
    FROM edges a JOIN edges b ON b.dst = a.src WHERE b.src <> a.dst GROUP BY 1, 2)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY n_common DESC, suggested_id))::INT AS place,
       suggested_id, n_common
FROM chains ANTI JOIN edges ON dst = id AND src = suggested_id QUALIFY place <= 5
"""


def similar_audiences(
    spark: SparkSession, data_dir: str, min_size: int = 10, min_jaccard: float = 0.5
) -> DataFrame:
    """Find user pairs whose follower sets have a Jaccard similarity of at least ``min_jaccard``."""
    return similarity.similar_audiences(
        _read_follows(spark, data_dir), min_size, min_jaccard
    )


SIMILAR_AUDIENCES_SQL = f"""
WITH {sql.EDGES},
sized AS (SELECT *, count(*) OVER (PARTITION BY src) AS size FROM edges QUALIFY size >= 10)
SELECT a.src AS id_a, b.src AS id_b, count(*) AS n_shared,
       n_shared / (a.size + b.size - n_shared) AS jaccard
FROM sized a JOIN sized b ON a.dst = b.dst AND a.src < b.src
GROUP BY a.src, a.size, b.src, b.size HAVING jaccard >= 0.5
"""


def exact_distance_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store a hub labeling index for exact pairwise distances without a traversal."""
    output_path = output_dir or scratch_path(spark, "distance-index")
    return store_distance_index(_read_follows(spark, data_dir), output_path)


def diameter_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bounds on the main component's diameter and the farthest pair of accounts found."""
    return diameter.diameter_bounds(_read_follows(spark, data_dir))


def approx_reach_per_vertex(
    spark: SparkSession, data_dir: str, max_hops: int = 3
) -> DataFrame:
    """Estimate how many other accounts each account can reach within ``max_hops``."""
    return neighborhoods.approx_reach(_read_follows(spark, data_dir), max_hops)


def approx_hop_distribution(
    spark: SparkSession, data_dir: str, n_hops: int = 15
) -> DataFrame:
    """Estimate the number of ordered account pairs within each hop count."""
    return neighborhoods.approx_hop_distribution(_read_follows(spark, data_dir), n_hops)


def approx_harmonic_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account's harmonic centrality to identify the best source vertices."""
    return neighborhoods.approx_harmonic(_read_follows(spark, data_dir))


def approx_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account's betweenness centrality."""
    return centrality.approx_betweenness(_read_follows(spark, data_dir))
