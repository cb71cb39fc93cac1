"""Exact Jaccard similarity join on follower sets (audiences), without an all-pairs comparison.

Identical audiences are deduplicated first. The rest are matched by prefix filtering (Xiao, Wang,
Lin and Yu, 2008): with followers sorted by ascending frequency, two similar audiences must have
overlapping prefixes. An account that follows nearly everyone sorts last, so it generates no
candidate pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.functions.fingerprints import set_fingerprint
from hopgraph.operators import edges as E
from hopgraph.plans.materialize import Materialized, materialize
from hopgraph.plans.skew import many_to_many_skew_join, skew_join

# Keeps rounding errors from tightening a filter; the last step tests the exact similarity.
_EPSILON = 1e-9
# Number of hash buckets for breaking ties in follower frequency, which shortens prefixes.
_TIE_CLASSES = 16


def similar_audiences(edges: DataFrame, min_size: int, min_jaccard: float) -> DataFrame:
    """Return ``(id_a, id_b, n_shared, jaccard)`` for all user pairs that meet both thresholds."""
    if not 0 < min_jaccard <= 1:
        raise ValueError("min_jaccard must be above 0 and at most 1")
    follows = materialize(
        E.simple_edges(edges).selectExpr("src AS id", "dst AS follower")
    )
    audience_groups = _group_identical_audiences(follows.df, min_size)
    leaders = audience_groups.where("id = leader").select("id", "size")
    audiences = materialize(skew_join(follows.df, leaders, ["id"]))
    follows.discard()

    scored_pairs = _verify(
        _find_candidate_pairs(audiences, min_jaccard - _EPSILON), audiences
    )
    similar_pairs = scored_pairs.where(F.col("jaccard") >= min_jaccard)
    identical_pairs = audience_groups.df.where("id <> leader").selectExpr(
        "leader AS a", "leader AS b", "size AS n_shared", "1D AS jaccard"
    )
    pairs = similar_pairs.unionByName(identical_pairs.distinct())
    for side in "ab":
        members = audience_groups.df.selectExpr(
            f"leader AS {side}", f"id AS member_{side}"
        )
        pairs = many_to_many_skew_join(materialize(pairs).df, members, side)
    return pairs.where("a <> b OR member_a < member_b").selectExpr(
        "least(member_a, member_b) AS id_a",
        "greatest(member_a, member_b) AS id_b",
        "n_shared",
        "jaccard",
    )


def _group_identical_audiences(follows: DataFrame, min_size: int) -> Materialized:
    """Return ``(id, size, leader)`` for each user with at least ``min_size`` followers.

    ``leader`` is the smallest id among the users with an identical audience.
    """
    summary = follows.groupBy("id").agg(
        F.expr("count(1) AS size"), set_fingerprint("follower").alias("audience")
    )
    fingerprints = materialize(summary.where(f"size >= {min_size}"))
    leaders = fingerprints.df.groupBy("audience").agg(F.min("id").alias("leader"))
    return materialize(
        skew_join(fingerprints.df, leaders, ["audience"]).drop("audience"),
        like=fingerprints,
    )


def _find_candidate_pairs(audiences: Materialized, threshold: float) -> DataFrame:
    """Return ``(a, size_a, b, size_b)`` pairs whose prefixes overlap, with ``size_a <= size_b``."""
    tier_sql = (
        f"count(1) * {_TIE_CLASSES} + pmod(xxhash64(follower), {_TIE_CLASSES}) AS tier"
    )
    tiers = audiences.df.groupBy("follower").agg(F.expr(tier_sql))
    with_tiers = materialize(
        skew_join(audiences.df, tiers, ["follower"]), like=audiences
    )
    # The window runs over a user's tiers, not its followers, so a huge audience is never sorted.
    suffix_size_sql = "sum(count) OVER (PARTITION BY id ORDER BY tier DESC) AS n_left"
    prefix_tiers = (
        with_tiers.df.groupBy("id", "size", "tier")
        .count()
        .selectExpr("id", "size", "tier", suffix_size_sql)
        .where(f"n_left >= size * {threshold}D AND tier >= {2 * _TIE_CLASSES}")
    )
    prefixes = materialize(
        skew_join(with_tiers.df, prefix_tiers.drop("size"), ["id", "tier"])
    ).df

    min_overlap_ratio = threshold / (1 + threshold)
    smaller = prefixes.where(f"n_left >= 2 * size * {min_overlap_ratio}D").selectExpr(
        "follower", "id AS a", "size AS size_a", "n_left AS left_a"
    )
    larger = prefixes.selectExpr(
        "follower", "id AS b", "size AS size_b", "n_left AS left_b"
    )
    return (
        many_to_many_skew_join(smaller, larger, "follower")
        .where("size_a < size_b OR (size_a = size_b AND a < b)")
        .where(f"least(left_a, left_b) >= (size_a + size_b) * {min_overlap_ratio}D")
        .select("a", "size_a", "b", "size_b")
        .distinct()
    )


def _verify(candidates: DataFrame, audiences: Materialized) -> DataFrame:
    """Compute ``(a, b, n_shared, jaccard)`` by probing the larger audience with the smaller one."""
    probes = many_to_many_skew_join(
        materialize(candidates).df, audiences.df.selectExpr("id AS a", "follower"), "a"
    )
    matches = probes.join(
        audiences.select("id AS b", "follower").hinted(), ["b", "follower"], "semi"
    )
    overlap_counts = matches.groupBy("a", "size_a", "b", "size_b").agg(
        F.expr("count(1) AS n_shared")
    )
    jaccard_sql = "n_shared / (size_a + size_b - n_shared) AS jaccard"
    return overlap_counts.selectExpr("a", "b", "n_shared", jaccard_sql)
