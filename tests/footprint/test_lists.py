"""Test that the partition count of adjacency lists scales with their size."""

import pytest

from hopgraph.operators.adjacency import adjacency_parts
from hopgraph.plans import sizes


@pytest.mark.parametrize("n_edges", [5_000, 20_000])
def test_partition_size_stays_bounded_as_input_grows(spark, monkeypatch, n_edges):
    monkeypatch.setattr(sizes, "_MAX_TASK_BYTES", 24_000)
    edges_df = spark.range(n_edges).selectExpr("id div 4 AS src", "id AS dst")
    adjacency_df = adjacency_parts(edges_df)
    neighbor_counts_df = adjacency_df.selectExpr(
        "spark_partition_id() AS task", "size(neighbors) AS n"
    )
    partition_sizes = [
        row[1] for row in neighbor_counts_df.groupBy("task").sum("n").collect()
    ]
    assert sum(partition_sizes) == n_edges and max(partition_sizes) < 1_300
