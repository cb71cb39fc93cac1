"""Test that k-core decomposition shuffles only updates from vertices whose estimate decreased."""

from hopgraph.operators.cohesion import core_numbers
from tests import brute_force
from tests.graphs import collect_by_id, make_dense_graph, make_edges_df


def test_histograms_are_not_shuffled_as_rows(spark, shuffle_bytes):
    edges = make_dense_graph(2_000, 7) + make_dense_graph(100, 20)
    actual = collect_by_id(core_numbers(make_edges_df(spark, edges)))
    assert shuffle_bytes() / len(edges) < 50
    adjacency, core, expected, k = (
        brute_force.undirected_adjacency(edges),
        brute_force.vertices(edges),
        {},
        0,
    )
    while core:
        expected |= dict.fromkeys(core, k)
        k += 1
        while low_degree := {
            vertex for vertex in core if len(adjacency[vertex] & core) < k
        }:
            core -= low_degree
    assert actual == expected
