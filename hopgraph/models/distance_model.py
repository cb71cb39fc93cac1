"""Estimate hop distances with a model instead of running a search for each pair."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.filesystem import exists, require_path_absent
from hopgraph.models.quality import held_out_sql, report
from hopgraph.operators import edges as E
from hopgraph.operators.blocks import BlockGraph
from hopgraph.operators.hop_tables import UNREACHED, hop_rows, search_blocks
from hopgraph.plans.materialize import materialize
from hopgraph.plans.numbering import number_rows
from hopgraph.plans.scratch import scratch_scope
from hopgraph.plans.skew import skew_join

_FEATURES = ["detour", "n_best_detours", "gap", "a_out", "b_in"]
_NO_PATH_SENTINEL = -1


@scratch_scope()
def train_distance_model(
    edges: DataFrame,
    sources: DataFrame,
    output_dir: str,
    n_landmarks: int = 6,
    n_random_starts: int = 8,
) -> dict[str, float | None]:
    """Train the distance model and return its held-out error.

    Everything ``estimate_distances`` needs is saved to ``output_dir``. The best-connected vertices
    serve as landmarks, and a pair's features are derived from its distances to and from them.
    Exact searches from the ``sources`` and a few random vertices supply the training pairs. A
    regression tree learns the residual between the shortest path through a landmark (``detour``)
    and the true distance.
    """
    require_path_absent(edges.sparkSession, output_dir)
    n_lanes = 2 * n_landmarks + n_random_starts + sources.count()
    with BlockGraph(edges, n_lanes, reversible=True) as graph:
        vertices = materialize(graph.degrees()).df
        degree_product = F.expr("(n_followers + 1D) * (n_followed + 1D)")
        landmarks = (
            vertices.orderBy(degree_product.desc(), "id")
            .limit(n_landmarks)
            .select("id")
        )
        sampled = (
            vertices.where("n_followers > 0")
            .orderBy(F.xxhash64("id"))
            .limit(n_random_starts)
        )
        # Exclude landmarks: their detour distances are exact, so they add no training signal.
        starts = (
            sampled.select("id").union(sources.select("source_id")).subtract(landmarks)
        )
        profiles, labeled_pairs = _search(graph, landmarks, starts, n_landmarks)
    materialize(profiles, path=f"{output_dir}/profiles")

    examples = materialize(
        _select_features(labeled_pairs, n_landmarks, "from_id", "to_id", "dist")
        .withColumn("held_out", F.expr(held_out_sql("xxhash64(from_id, to_id)")))
        .groupBy(*_FEATURES, "dist", "held_out")
        .agg(F.expr("count(1) AS n_pairs")),
        active="NOT held_out",
    )
    if examples.active.rows:
        _fit(examples.active.df).save(f"{output_dir}/model")
    predictions = _predict(output_dir, examples.df.where("held_out"))
    mae = predictions.selectExpr(
        "sum(n_pairs * abs(hops - dist)) / sum(n_pairs)"
    ).first()[0]
    return report(predictions, output_dir, held_out_mean_absolute_error=mae).quality


def estimate_distances(artifact_dir: str, requests: DataFrame) -> DataFrame:
    """Return ``(request_id, estimate)`` for each request.

    The estimate is null if either vertex id is null or not in the graph.
    """
    profiles = requests.sparkSession.read.parquet(f"{artifact_dir}/profiles")
    predictions = _predict(artifact_dir, _featurize_pairs(requests, profiles))
    estimates = predictions.selectExpr(
        "request_id", "IF(from_id = to_id, 0D, hops) AS estimate"
    )
    return requests.select("request_id").join(estimates, "request_id", "left")


def _search(
    graph: BlockGraph, landmarks: DataFrame, starts: DataFrame, n_landmarks: int
) -> tuple[DataFrame, DataFrame]:
    """Search in both directions from the landmarks and forward from ``starts``, in one loop.

    Returns each vertex's profile (its distance ``in_<k>`` from and ``out_<k>`` to each landmark),
    and the exact ``(from_id, to_id, dist)`` rows for ``starts`` with both endpoints' profiles.
    """
    landmark_lanes = landmarks.selectExpr(
        "id", "row_number() OVER (ORDER BY id) - 1L AS lane"
    )
    start_lanes = materialize(
        number_rows(starts, "number").selectExpr(
            "id", f"number + {n_landmarks} AS lane"
        )
    )
    lanes = landmark_lanes.selectExpr("*", E.IN_BOTH_DIRECTIONS).union(
        start_lanes.df.withColumn("direction", F.lit(E.FORWARD))
    )
    n_lanes = {E.FORWARD: n_landmarks + start_lanes.rows, E.BACKWARD: n_landmarks}
    distance_exprs = {
        f"{prefix}_{k}": f"nullif({hops_col}[{k}], {UNREACHED})"
        for k in range(n_landmarks)
        for prefix, hops_col in (("in", "hops_from"), ("out", "hops_to"))
    }
    distances = hop_rows(graph, search_blocks(graph, lanes, n_lanes))
    aliased_exprs = (f"{sql} AS {name}" for name, sql in distance_exprs.items())
    vertices = materialize(distances.selectExpr("id", "hops_from", *aliased_exprs)).df

    from_cols, to_cols = (
        [f"{name} AS {side}_{name}" for name in distance_exprs] for side in "ab"
    )
    origins = vertices.join(start_lanes.hinted(), "id").selectExpr(
        "lane", "id AS from_id", *from_cols
    )
    targets = vertices.selectExpr(
        "id AS to_id", *to_cols, "posexplode(hops_from) AS (lane, dist)"
    )
    reached = targets.where("dist > 0").withColumn("lane", F.col("lane").cast("bigint"))
    # Each vertex row already holds one entry per lane, so origins is small enough to broadcast.
    return vertices.select("id", *distance_exprs), reached.join(
        F.broadcast(materialize(origins).df), "lane"
    )


def _featurize_pairs(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the feature columns, keeping only pairs with both endpoints in the graph."""
    distance_cols = profiles.columns[1:]
    joined = pairs
    for join_key, side in (("to_id", "b"), ("from_id", "a")):
        endpoint_ids = materialize(pairs.select(join_key).distinct())
        renamed = profiles.selectExpr(
            f"id AS {join_key}", *(f"{name} AS {side}_{name}" for name in distance_cols)
        )
        endpoint_profiles = renamed.join(endpoint_ids.hinted(), join_key, "semi")
        joined = skew_join(joined, endpoint_profiles, [join_key], keys_like=pairs)
    return _select_features(joined, len(distance_cols) // 2, *pairs.columns)


def _select_features(
    joined: DataFrame, n_landmarks: int, *passthrough_cols: str
) -> DataFrame:
    """Select ``passthrough_cols`` and features from the endpoint profiles ``a_*`` and ``b_*``."""

    def expand_per_landmark(template: str, separator: str = ", ") -> str:
        return separator.join(template.format(k=k) for k in range(n_landmarks))

    return (
        joined.selectExpr(
            "*", f"least(NULL, {expand_per_landmark('a_out_{k} + b_in_{k}')}) AS detour"
        )
        .selectExpr(
            *passthrough_cols,
            "detour",
            f"{expand_per_landmark('IF(a_out_{k} + b_in_{k} = detour, 1, 0)', ' + ')} AS n_best_detours",
            f"greatest(0, {expand_per_landmark('b_in_{k} - a_in_{k}, a_out_{k} - b_out_{k}')}) AS gap",
            f"least(NULL, {expand_per_landmark('a_out_{k}')}) AS a_out",
            f"least(NULL, {expand_per_landmark('b_in_{k}')}) AS b_in",
        )
        .fillna(_NO_PATH_SENTINEL, _FEATURES)
    )


def _fit(examples: DataFrame) -> PipelineModel:
    """Fit on all training pairs, pre-aggregated by feature values and weighted by ``n_pairs``."""
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    tree = DecisionTreeRegressor(
        labelCol="saving", weightCol="n_pairs", maxDepth=6, seed=0
    )
    train_df = examples.selectExpr("*", "CAST(detour - dist AS DOUBLE) AS saving")
    return Pipeline(stages=[assembler, tree]).fit(train_df)


def _predict(artifact_dir: str, features_df: DataFrame) -> DataFrame:
    """Add ``hops``, a whole number of at least 1. Fall back to ``detour`` if no model was saved."""
    if exists(features_df.sparkSession, f"{artifact_dir}/model"):
        predictions = PipelineModel.load(f"{artifact_dir}/model").transform(features_df)
    else:
        predictions = features_df.withColumn("prediction", F.lit(0.0))
    return predictions.withColumn(
        "hops", F.expr("greatest(round(detour - prediction), 1D)")
    )
