"""Audience metrics for a list of sources, computed from ``(source_id, id, dist)`` distances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.functions.fingerprints import set_fingerprint
from hopgraph.plans.materialize import Materialized, materialize, replace_materialized
from hopgraph.plans.sizes import task_count
from hopgraph.plans.skew import skew_join

# Side length of the square tiles that partition the self-join of the sources reaching a vertex.
_TILE_SIDE = 256


def audience_by_hop(distances: DataFrame, n_vertices: int) -> DataFrame:
    """Count the vertices at and within each hop as ``(source_id, hop, n_new, n_within, share)``."""
    running_total_sql = "sum(n) OVER (PARTITION BY source_id ORDER BY dist)"
    return _hop_histogram(distances).selectExpr(
        "source_id",
        "CAST(dist AS INT) AS hop",
        "n AS n_new",
        f"{running_total_sql} AS n_within",
        f"try_divide({running_total_sql}, {n_vertices}) AS share",
    )


def closeness(distances: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(source_id, n_reached, eccentricity, mean_dist, harmonic)`` for each source.

    The source itself is excluded from its metrics.
    """
    metrics = (
        _hop_histogram(distances.where("dist > 0"))
        .groupBy("source_id")
        .agg(
            F.expr("sum(n) AS n_reached"),
            F.expr("max(dist) AS eccentricity"),
            F.expr("sum(n * dist) / sum(n) AS mean_dist"),
            F.expr("sum(n / dist) AS harmonic"),
        )
    )
    source_ids = sources.select("source_id").distinct()
    return source_ids.join(metrics, "source_id", "left").fillna(
        {"n_reached": 0, "harmonic": 0.0}
    )


def audience_overlap(distances: DataFrame) -> DataFrame:
    """Return ``(source_a, source_b, n_a, n_b, n_shared, jaccard)`` for every pair of sources.

    Pairs are generated once per distinct combination of sources, not once per vertex. A placeholder
    combination with all sources and no vertices ensures that pairs with no overlap still get a row.
    The pairs of a large combination are partitioned across a grid of tasks.
    """
    sizes = materialize(distances.groupBy("source_id").count(), few_rows=True)
    placeholder = sizes.df.selectExpr(
        "source_id", f"{sizes.rows}L AS n_sources", "0L AS n"
    )
    members = _source_combinations(distances).df.unionByName(
        placeholder, allowMissingColumns=True
    )
    n_tiles = f"ceil(n_sources / {_TILE_SIDE})"
    left, right = (
        members.selectExpr(
            "struct(id) AS combination",
            f"pmod(xxhash64(source_id), {n_tiles}) AS tile_{side}",
            f"explode(sequence(0, {n_tiles} - 1)) AS tile_{other_side}",
            f"source_id AS source_{side}",
            f"n AS n_{side}",
        )
        for side, other_side in ("ab", "ba")
    )
    join_keys = ["combination", "tile_a", "tile_b"]
    # Base the task count on the number of output pairs, not on the much smaller input.
    spark = distances.sparkSession
    n_tasks = max(
        spark.sparkContext.defaultParallelism, task_count(spark, 32 * sizes.rows**2)
    )
    overlap = (
        left.repartition(n_tasks, *join_keys)
        .join(right.repartition(n_tasks, *join_keys).hint("merge"), join_keys)
        .where("source_a < source_b")
        .groupBy("source_a", "source_b")
        .agg(F.expr("sum(n_a) AS n_shared"))
    )
    for side in "ab":
        side_sizes = sizes.select(f"source_id AS source_{side}", f"count AS n_{side}")
        overlap = overlap.join(side_sizes.hinted(), f"source_{side}")
    jaccard = "n_shared / (n_a + n_b - n_shared) AS jaccard"
    return overlap.selectExpr("source_a", "source_b", "n_a", "n_b", "n_shared", jaccard)


def greedy_coverage(distances: DataFrame, n_picks: int) -> DataFrame:
    """Greedily pick the source that covers the most new vertices, up to ``n_picks`` times.

    Returns ``(pick_no, source_id, n_added, n_covered)``. Ties go to the smallest id, and selection
    stops early once no source adds coverage. Vertex counts are pre-aggregated per combination of
    sources, so each iteration reads only those counts.
    """
    uncovered = _source_combinations(distances)
    picks, n_covered = [], 0
    for pick_no in range(1, n_picks + 1):
        gains = uncovered.df.groupBy("source_id").agg(F.sum("n").alias("n"))
        best = gains.orderBy(F.desc("n"), "source_id").first()
        if best is None:
            break
        n_covered += best.n
        picks.append((pick_no, best.source_id, best.n, n_covered))
        covered_ids = uncovered.df.where(F.col("source_id") == best.source_id).select(
            "id"
        )
        remaining = skew_join(
            uncovered.df, uncovered.subset(covered_ids), ["id"], "anti"
        )
        uncovered = replace_materialized(uncovered, remaining)
    id_type = dict(distances.dtypes)["source_id"]
    schema = f"pick_no INT, source_id {id_type}, n_added BIGINT, n_covered BIGINT"
    return distances.sparkSession.createDataFrame(picks, schema)


def _hop_histogram(distances: DataFrame) -> DataFrame:
    return distances.groupBy("source_id", "dist").agg(F.expr("count(1) AS n"))


def _source_combinations(distances: DataFrame) -> Materialized:
    """Group vertices by the set of sources that reach them.

    Returns ``(id, source_id, n_sources, n)``, where ``id`` represents the group's ``n`` vertices.
    """
    fingerprints = distances.groupBy("id").agg(
        set_fingerprint("source_id").alias("sources"), F.expr("count(1) AS n_sources")
    )
    representatives = fingerprints.groupBy("sources", "n_sources").agg(
        F.expr("min(id) AS id"), F.expr("count(1) AS n")
    )
    members = skew_join(
        distances.select("id", "source_id"), representatives.drop("sources"), ["id"]
    )
    return materialize(members)
