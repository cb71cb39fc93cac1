"""Follow suggestions, ranked by how many of an account's followees follow each candidate.

Two-hop paths ``a -> b -> c`` far outnumber edges, so they are not expanded into rows. Accounts are
hash-partitioned into blocks, each block receives the adjacency list of every ``b`` it needs once,
and each task counts and ranks its accounts in batches (see ``chain_counts``).

The path count is quadratic for a *hub*, a ``b`` with both many followers and many followees. When
many accounts follow the same large hubs, or one account has too many followees for a block, paths
are counted with joins instead. This is still exact, but enumerates an account's paths only
through non-hubs:

* An account's *main* hub, the one with the most followees, is never fully expanded. Candidates
  from other paths are looked up in its list. Its remaining candidates all have a count of 1, so
  only the smallest ids can rank in the top N.
* Accounts that follow the same set of hubs form a *cohort*, whose counts through the remaining
  hubs are computed once. Candidates found through a non-hub are joined to those counts.
* Any other candidate can rank in the top N only if it is near the top of the cohort's ranking, so
  only those rows are joined to each member. A member that already follows most of them falls back
  to the full ranking.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.functions.fingerprints import set_fingerprint
from hopgraph.operators import edges as E
from hopgraph.operators.chain_counts import top_candidates_by_block
from hopgraph.plans.materialize import Materialized, materialize
from hopgraph.plans.numbering import number_rows
from hopgraph.plans.sizes import hot_key_rows
from hopgraph.plans.skew import many_to_many_skew_join, skew_join

_PAIR = ["id", "suggested_id"]
# Over-fetch factor: each cohort member gets this multiple of the requested number of suggestions.
_TOP_MARGIN = 4


def follow_suggestions(
    edges: DataFrame, n_suggestions: int, hub_degree: int = 64
) -> DataFrame:
    """Return ``(id, place, suggested_id, n_common)``, ranked by highest count, then smallest id.

    ``hub_degree`` only affects performance: an account is treated as a hub if both its follower
    count and its followee count exceed this threshold.
    """
    follows = materialize(E.simple_edges(edges).selectExpr("dst AS id", "src AS via"))
    endpoints = follows.df.selectExpr(
        "stack(2, id, true, via, false) AS (via, is_follower)"
    )
    degrees = materialize(
        endpoints.groupBy("via").agg(
            F.expr("count_if(is_follower) AS n_followed"),
            F.expr("count_if(NOT is_follower) AS n_followers"),
        ),
        active=f"least(n_followed, n_followers) > {hub_degree}",
    )
    hubs = degrees.active.select("via", "n_followed")
    join_accounts = materialize(
        _select_accounts_for_joins(follows, degrees.df, hubs, hub_degree)
    )
    if not join_accounts.rows:
        return top_candidates_by_block(
            follows.df, follows.df, degrees.df, n_suggestions
        )
    block_first_hops = skew_join(follows.df, join_accounts, ["id"], "anti")
    join_first_hops = materialize(skew_join(follows.df, join_accounts, ["id"], "semi"))
    return top_candidates_by_block(
        block_first_hops, follows.df, degrees.df, n_suggestions
    ).unionByName(_suggest_via_joins(join_first_hops, follows, hubs, n_suggestions))


def _select_accounts_for_joins(
    follows: Materialized, degrees: DataFrame, hubs: Materialized, hub_degree: int
) -> DataFrame:
    """Return each ``id`` that is a hot key or shares several large hubs with a large cohort."""
    hot_accounts = degrees.where(f"n_followed > {hot_key_rows(degrees.sparkSession)}")
    if not hubs.rows:
        return hot_accounts.selectExpr("via AS id")
    fingerprints = materialize(
        skew_join(follows.df, hubs, ["via"])
        .groupBy("id")
        .agg(
            set_fingerprint("via").alias("hubs"),
            F.expr("sum(n_followed) - max(n_followed) AS n"),
        )
        .where(f"n > {hub_degree**2}")
    )
    large_cohorts = (
        fingerprints.df.groupBy("hubs").count().where(f"count > {hub_degree}")
    )
    members = skew_join(fingerprints.df, large_cohorts, ["hubs"], "semi")
    return members.select("id").union(hot_accounts.select("via")).distinct()


def _suggest_via_joins(
    first_hops: Materialized,
    follows: Materialized,
    hubs: Materialized,
    n_suggestions: int,
) -> DataFrame:
    """Compute suggestions for the accounts whose ``(id, via)`` follows are in ``first_hops``."""
    second_hops = follows.select("id AS via", "via AS suggested_id")
    hub_follows = materialize(skew_join(first_hops.df, hubs, ["via"]))
    if not hub_follows.rows:
        return _top_n_per_account(
            _exclude_self_and_followed(
                _count_paths_per_pair(_join_two_hop_paths(first_hops.df, second_hops)),
                first_hops,
            ),
            n_suggestions,
        )
    non_hub_paths = _join_two_hop_paths(
        skew_join(first_hops.df, hubs, ["via"], "anti"), second_hops
    )
    followed_hubs = hub_follows.df.select("via").distinct()
    sorted_hub_edges = skew_join(
        second_hops.df, followed_hubs, ["via"], "semi"
    ).orderBy("via", "suggested_id")
    hub_lists = materialize(number_rows(sorted_hub_edges, "entry_no"))
    counts = _count_with_hubs(
        non_hub_paths, hub_follows, hub_lists, first_hops, n_suggestions
    )
    return _top_n_per_account(counts, n_suggestions)


def _join_two_hop_paths(first_hops: DataFrame, second_hops: Materialized) -> DataFrame:
    """Return one row per two-hop path from an ``(id, via)`` edge. Both sides may have hot keys."""
    return many_to_many_skew_join(first_hops, second_hops.df, "via").selectExpr(
        *_PAIR, "1 AS n"
    )


def _count_paths_per_pair(paths: DataFrame) -> DataFrame:
    return paths.groupBy(*_PAIR).agg(F.expr("sum(n) AS n_common"))


def _exclude_self_and_followed(
    candidates: DataFrame, follows: Materialized
) -> DataFrame:
    followed = follows.select("id", "via AS suggested_id")
    return candidates.where("id <> suggested_id").join(followed.hinted(), _PAIR, "anti")


def _top_n_per_account(counts: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` rows per ``id``. Each task applies the limit first, avoiding skew."""
    rank_sql = "row_number() OVER (PARTITION BY id ORDER BY n_common DESC, suggested_id) AS place"
    return counts.selectExpr("*", rank_sql).where(f"place <= {n}")


def _count_with_hubs(
    non_hub_paths: DataFrame,
    hub_follows: Materialized,
    hub_lists: Materialized,
    follows: Materialized,
    n_suggestions: int,
) -> DataFrame:
    """Return total counts for non-hub candidates and hub-only ones that could rank in the top N."""
    cohorts = _assign_cohorts(hub_follows.df)
    leaders = cohorts.where("id = cohort").select("id", "main")
    leader_first_hops = skew_join(hub_follows.df, leaders, ["id"]).where("via <> main")
    cohort_counts = materialize(
        _count_paths_per_pair(_join_two_hop_paths(leader_first_hops, hub_lists))
    )
    rankings = materialize(
        _add_main_hub_counts(skew_join(cohort_counts.df, leaders, ["id"]), hub_lists)
    )

    hub_candidates = _get_cohort_candidates(
        cohorts.df, rankings.df, follows, n_suggestions
    ).unionByName(
        _get_main_hub_candidates(cohorts.df, hub_lists, follows.df, n_suggestions)
    )
    paths = non_hub_paths.unionByName(hub_candidates.withColumn("n", F.lit(0)))
    candidates = _exclude_self_and_followed(_count_paths_per_pair(paths), follows)
    if not (cohorts.small and cohort_counts.small and hub_lists.small):
        candidates = materialize(candidates).df
    with_cohort = skew_join(candidates, cohorts, ["id"], "left")
    cohort_lookup = cohort_counts.select(
        "id AS cohort", "suggested_id", "n_common AS n_by_hubs"
    )
    with_hub_counts = skew_join(
        with_cohort, cohort_lookup, ["cohort", "suggested_id"], "left"
    )
    total_sql = "n_common + coalesce(n_by_hubs, 0) AS n_common"
    return _add_main_hub_counts(
        with_hub_counts.selectExpr(*_PAIR, "main", total_sql), hub_lists
    )


def _add_main_hub_counts(counts: DataFrame, hub_lists: Materialized) -> DataFrame:
    """Increment ``n_common`` for each candidate that the account's ``main`` hub follows."""
    main_hub_lookup = hub_lists.select("via AS main", "suggested_id", "1 AS by_main")
    joined = skew_join(counts, main_hub_lookup, ["main", "suggested_id"], "left")
    return joined.selectExpr(*_PAIR, "n_common + coalesce(by_main, 0) AS n_common")


def _get_main_hub_candidates(
    cohorts: DataFrame, hub_lists: Materialized, follows: DataFrame, n_suggestions: int
) -> DataFrame:
    """Pair each account with the smallest ids that its main hub follows.

    Over-fetches so that enough remain after excluding the account itself and its followees.
    """
    entry_ranges = hub_lists.df.groupBy(F.col("via").alias("main")).agg(
        F.min("entry_no").alias("first"), F.max("entry_no").alias("last")
    )
    members = materialize(cohorts.join(follows.groupBy("id").count(), "id")).df
    lookup_keys = skew_join(members, entry_ranges, ["main"]).selectExpr(
        "id",
        f"explode(sequence(first, least(last, first + count + {n_suggestions}))) AS entry_no",
    )
    return skew_join(lookup_keys, hub_lists, ["entry_no"]).select(*_PAIR)


def _get_cohort_candidates(
    cohorts: DataFrame, rankings: DataFrame, follows: Materialized, n_suggestions: int
) -> DataFrame:
    """Pair each member with its cohort's top candidates, or all of them if too few are eligible."""
    n_top = _TOP_MARGIN * n_suggestions
    top_candidates = _top_n_per_account(rankings, n_top).selectExpr(
        "id AS cohort", "suggested_id", "place"
    )
    member_candidates = materialize(skew_join(cohorts, top_candidates, ["cohort"])).df
    eligible_counts = (
        _exclude_self_and_followed(member_candidates, follows).groupBy("id").count()
    )
    fallback_members = materialize(
        member_candidates.where(f"place = {n_top}")
        .select("id", "cohort")
        .join(eligible_counts.where(f"count >= {n_suggestions}"), "id", "anti")
    )
    fallback_candidates = many_to_many_skew_join(
        fallback_members.df,
        rankings.selectExpr("id AS cohort", "suggested_id"),
        "cohort",
    )
    return member_candidates.select(*_PAIR).unionByName(
        fallback_candidates.select(*_PAIR)
    )


def _assign_cohorts(hub_follows: DataFrame) -> Materialized:
    """Return ``(id, cohort, main)``, where ``cohort`` is the smallest id with the same hub set."""
    main_hub = F.expr("max(struct(n_followed, via)).via AS main")
    fingerprints = materialize(
        hub_follows.groupBy("id").agg(set_fingerprint("via").alias("hubs"), main_hub)
    )
    leaders = fingerprints.df.groupBy("hubs").agg(F.min("id").alias("cohort"))
    return materialize(
        skew_join(fingerprints.df, leaders, ["hubs"]).select("id", "cohort", "main")
    )
