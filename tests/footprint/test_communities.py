"""Test that community labels are shuffled compactly and results do not depend on partitioning."""

from hopgraph.operators.communities import communities
from tests.graphs import (
    collect_by_id,
    make_dense_graph,
    make_edges_df,
    make_df,
    make_messy_graph,
)


def test_sweep_does_not_shuffle_one_row_per_edge(spark, all_shuffle_bytes):
    edges = make_dense_graph(2_000, 10)
    assert (
        len(
            collect_by_id(
                communities(make_edges_df(spark, edges), n_levels=2, n_sweeps=2)
            )
        )
        == 2_000
    )
    assert all_shuffle_bytes() / len(edges) < 80


def test_hot_vertices_match_single_block_result(spark, request):
    df = make_edges_df(
        spark, make_messy_graph(3) + [(7, follower) for follower in range(20, 45)]
    )
    single_block_result = collect_by_id(communities(df, n_levels=2, n_sweeps=3))
    request.getfixturevalue("in_several_blocks")
    assert collect_by_id(communities(df, n_levels=2, n_sweeps=3)) == single_block_result


def test_handles_string_ids_and_empty_graphs(spark):
    edges = [(n, (n * n + 1) % 12) for n in range(12)]
    numeric_result = collect_by_id(
        communities(make_edges_df(spark, edges), n_levels=1, n_sweeps=2)
    )
    string_edges_df = make_df(
        spark, [(f"u{a:02}", f"u{b:02}") for a, b in edges], "src STRING, dst STRING"
    )
    expected = {
        f"u{v:02}": (f"u{label:02}", size)
        for v, (label, size) in numeric_result.items()
    }
    assert (
        collect_by_id(communities(string_edges_df, n_levels=1, n_sweeps=2)) == expected
    )
    assert (
        communities(
            make_edges_df(spark, [(None, None)]), n_levels=2, n_sweeps=1
        ).collect()
        == []
    )
