"""Tests for materialization, broadcast size checks and skew handling."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from hopgraph.operators.graph import Graph
from hopgraph.plans import skew
from hopgraph.plans.long_lists import concat_parts, collect_sorted_parts
from hopgraph.plans.materialize import (
    UnionAccumulator,
    materialize,
    replace_materialized,
)
from hopgraph.plans.numbering import number_rows
from hopgraph.plans.scratch import scratch_path, scratch_scope, shared_folder
from hopgraph.plans.sizes import HOT_KEY_SETTING, broadcast_limit
from tests.graphs import collect_by_id, make_df, collect_sorted


def get_plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def make_skewed_edges(spark, n_rows=3_000):
    """Return an edge DataFrame in which a third of the rows have src = 0."""
    return spark.range(n_rows).selectExpr("IF(id % 3 = 0, 0, id) AS src", "id AS dst")


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch_path(spark, "anything")


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    ("setting", "limit"), [("-1", -1), ("512b", 512), ("10MB", 10 << 20)]
)
def test_broadcast_limit_uses_session_config(spark, configure, setting, limit):
    configure("spark.sql.autoBroadcastJoinThreshold", setting)
    assert broadcast_limit(spark) == limit


def test_string_and_array_sizes_count_toward_broadcast_threshold(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "1000")
    assert materialize(make_df(spark, [("x",)], "id STRING")).small
    assert not materialize(make_df(spark, [("x" * 2_000,)], "id STRING")).small
    assert not materialize(make_df(spark, [([0] * 200,)], "path ARRAY<BIGINT>")).small


def test_discard_removes_scratch_tables_only(spark, tmp_path):
    temporary = materialize(spark.range(3))
    persistent = materialize(spark.range(3), path=str(tmp_path / "kept"))
    temporary.discard()
    persistent.discard()
    assert not Path(urlparse(temporary.scratch.path).path).exists()
    assert persistent.df.count() == 3


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outside = materialize(spark.range(3))
    with scratch_scope():
        inside = materialize(outside.df)
    assert not Path(urlparse(inside.scratch.path).path).exists()
    assert outside.df.count() == 3


def test_iterative_self_join_avoids_plan_explosion(spark):
    state = materialize(spark.range(2))
    for _ in range(20):
        state = replace_materialized(
            state, state.df.join(state.df, "id").join(state.df, "id")
        )
    assert state.rows == 2


def test_union_accumulator_preserves_rows_on_compaction(spark):
    base = materialize(spark.range(1, numPartitions=1))
    accumulator = UnionAccumulator([base.select(f"id + {i} AS id") for i in range(60)])
    assert accumulator.all.rows == 60
    assert collect_sorted(accumulator.all.df) == [(i,) for i in range(60)]


def test_hot_key_is_salted_evenly_across_shards(spark, configure):
    configure(HOT_KEY_SETTING, "100")
    edges = make_skewed_edges(spark)
    shard_sizes = (
        skew.HotKeys(edges, ["src"]).scatter(edges).groupBy("src", "shard").count()
    )
    assert shard_sizes.agg(F.sum("count")).first()[0] == 3_000
    assert shard_sizes.agg(F.max("count")).first()[0] < 150


def test_hot_key_count_is_bounded(spark, configure, monkeypatch):
    configure(HOT_KEY_SETTING, "1")
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 5)
    df = spark.range(300).selectExpr("IF(id < 100, -1, id % 50) AS key")
    hot_df, _ = skew.HotKeys(df, ["key"]).split(df)
    assert collect_sorted(hot_df.distinct()) == [(-1,)]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_matches_regular_join(spark, as_if_large, how):
    skewed_df = make_skewed_edges(spark, 90).selectExpr(
        "IF(dst % 10 = 1, NULL, src) AS src", "dst"
    )
    lookup_df = spark.range(0, 40, 2).selectExpr("id AS src", "-id AS value")
    expected = collect_sorted(skewed_df.join(lookup_df, "src", how))
    assert (
        collect_sorted(skew.skew_join(skewed_df, lookup_df, ["src"], how)) == expected
    )


def test_many_to_many_skew_join_matches_regular_join(spark, as_if_large):
    left = spark.range(40).selectExpr("IF(id < 30, id % 2, id) AS key", "id AS a")
    right = spark.range(40).selectExpr("IF(id < 20, id % 2 * 35, id) AS key", "id AS b")
    assert collect_sorted(
        skew.many_to_many_skew_join(left, right, "key")
    ) == collect_sorted(left.join(right, "key"))


def test_long_lists_split_into_bounded_parts_without_data_loss(spark, as_if_large):
    entries = [*range(30, 0, -1), *[7] * 20, None]
    rows = [*((1, entry) for entry in entries), *[(2, None)] * 5, (3, 10), (3, 9)]
    parts = collect_sorted_parts(make_df(spark, rows, "id INT, entry INT"))
    assert parts.agg(F.max(F.size("entries"))).first()[0] <= 6
    expected = ",".join(map(str, sorted(entries[:-1])))
    assert collect_by_id(concat_parts(parts, ",")) == {
        1: (50, expected),
        2: (0, ""),
        3: (2, "9,10"),
    }


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_rows_are_numbered_without_gaps(spark, n_partitions):
    df = spark.range(100, numPartitions=n_partitions).where("id < 20 OR id > 60")
    row_numbers = collect_by_id(number_rows(df, "number"))
    assert Counter(row_numbers.values()) == Counter(range(59))


def test_small_frontier_is_broadcast_without_shuffling_edges(spark, capsys):
    with Graph(make_skewed_edges(spark)) as graph:
        plan = get_plan(graph.expand(materialize(spark.range(5))), capsys)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_large_frontier_join_does_not_shuffle_cached_edges(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    with Graph(make_skewed_edges(spark, 300_000)) as graph:
        candidates = graph.expand(materialize(spark.range(3)))
        plan = get_plan(candidates, capsys)
        assert candidates.count() == 100_002
    edge_subplan = plan[plan.index("SortMergeJoin") : plan.index("InMemoryRelation")]
    assert "shard" in edge_subplan and "Exchange" not in edge_subplan


def test_expand_preserves_duplicate_edges_for_any_frontier_size(spark, at_any_size):
    edges = make_df(spark, [*[(1, 2)] * 30, (1, 3), (4, 5), (4, 5)], "follows")
    with Graph(edges) as graph:
        for frontier_size in (5, 50, 5):
            candidates = graph.expand(materialize(spark.range(frontier_size)))
            assert collect_sorted(candidates.select("src", "id")) == collect_sorted(
                edges
            )


def test_graph_unpersists_only_dataframes_it_cached(spark):
    graph_cached = make_skewed_edges(spark, 10)
    caller_cached = make_skewed_edges(spark, 20).persist()
    with Graph(graph_cached), Graph(caller_cached):
        assert graph_cached.storageLevel.useMemory
    assert (
        not graph_cached.storageLevel.useMemory and caller_cached.storageLevel.useMemory
    )
    caller_cached.unpersist()
