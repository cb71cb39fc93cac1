"""Test that the partition count of the initial search state scales with the number of edges."""

from hopgraph.plans import sizes
from hopgraph.queries.whole_graph import init_state
from tests.graphs import make_sources_df


def test_initial_state_is_evenly_partitioned(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(sizes, "_MAX_TASK_BYTES", 24_000)
    edges_df = spark.range(20_000).selectExpr("id div 4 AS src", "id AS dst")
    edges_df.write.parquet(f"{tmp_path}/follows.parquet")
    make_sources_df(spark, 1).write.parquet(f"{tmp_path}/search_sources.parquet")
    partition_ids_df = init_state(spark, str(tmp_path)).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [
        row[1] for row in partition_ids_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 5_000 and max(partition_sizes) < 325


def test_partition_size_leaves_memory_for_sorting(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(sizes, "_MAX_TASK_BYTES", 240_000)
    edges_df = spark.range(20_000).selectExpr("id AS src", "id AS dst")
    edges_df.write.parquet(f"{tmp_path}/follows.parquet")
    make_sources_df(spark, 1).write.parquet(f"{tmp_path}/search_sources.parquet")
    partition_ids_df = init_state(spark, str(tmp_path)).selectExpr(
        "spark_partition_id() AS task"
    )
    assert (
        240_000
        / max(row[1] for row in partition_ids_df.groupBy("task").count().collect())
        > 100
    )


def test_hot_key_adjacency_list_is_split_across_partitions(
    spark, monkeypatch, configure, tmp_path
):
    monkeypatch.setattr(sizes, "_MAX_TASK_BYTES", 120_000)
    configure(sizes.HOT_KEY_SETTING, "200")
    spark.range(20_000).selectExpr("1L AS src", "id AS dst").write.parquet(
        f"{tmp_path}/follows.parquet"
    )
    make_sources_df(spark, 1).write.parquet(f"{tmp_path}/search_sources.parquet")
    neighbor_counts_df = init_state(spark, str(tmp_path)).selectExpr(
        "spark_partition_id() AS task", "size(split(neighbors, ',')) AS n"
    )
    partition_sizes = [
        row[1] for row in neighbor_counts_df.groupBy("task").sum("n").collect()
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 4_000
