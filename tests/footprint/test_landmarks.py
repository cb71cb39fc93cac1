"""Test that landmark distances are computed as one table per block, not shuffled row by row."""

from hopgraph.operators.landmarks import landmark_distances
from tests import brute_force
from tests.graphs import (
    make_dense_graph,
    make_edges_df,
    collect_sorted,
    make_sources_df,
)


def test_distances_are_not_shuffled_as_rows(
    spark, all_shuffle_bytes, in_several_blocks
):
    edges = make_dense_graph(1_000, 3)
    ids = brute_force.vertices(edges)
    sources = [src for src, _ in edges[:210:3]]
    actual = collect_sorted(
        landmark_distances(
            make_edges_df(spark, edges), make_sources_df(spark, *sources)
        )
    )
    assert all_shuffle_bytes() / len(actual) < 20
    adjacencies = brute_force.followers(edges), brute_force.followers(
        [edge[::-1] for edge in edges]
    )
    expected = []
    for source in sources:
        forward, backward = (
            brute_force.distances(adjacency, source) for adjacency in adjacencies
        )
        expected += [
            (v, source, forward.get(v), backward.get(v))
            for v in ids
            if v in forward or v in backward
        ]
    assert actual == sorted(expected)
