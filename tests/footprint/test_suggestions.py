"""Test that the shuffle size of follow suggestions scales with edges, not two-hop paths."""

from hopgraph.operators.suggestions import follow_suggestions
from tests import brute_force
from tests.graphs import make_dense_graph, make_edges_df, collect_sorted


def test_two_hop_paths_are_not_shuffled(spark, shuffle_bytes):
    edges = make_dense_graph(1_000, 40)
    suggestions_df = follow_suggestions(make_edges_df(spark, edges), 5)
    rows = collect_sorted(suggestions_df)
    assert shuffle_bytes() / len(edges) < 80
    assert rows == brute_force.suggestions(edges, 5)
