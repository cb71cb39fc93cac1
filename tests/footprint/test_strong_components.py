"""Test that the giant strongly connected component is extracted using vertex blocks."""

from hopgraph.operators.components import strong_components
from tests.graphs import collect_by_id, make_dense_graph, make_edges_df


def test_giant_component_shuffle_size_is_bounded(spark, all_shuffle_bytes):
    core_edges = make_dense_graph(1_000, 20)
    min_id = min(src for src, _ in core_edges)
    edges = [*core_edges, (min_id, -1), (-1, -2), (-2, -1), (-3, min_id)]
    actual = collect_by_id(strong_components(make_edges_df(spark, edges)))
    assert all_shuffle_bytes() / len(edges) < 45
    giant_component = {src: (min_id, 1_000) for src, _ in core_edges}
    assert actual == {**giant_component, -1: (-2, 2), -2: (-2, 2), -3: (-3, 1)}


def test_empty_graph_returns_no_rows(spark):
    assert strong_components(make_edges_df(spark, [(None, None)])).collect() == []
