"""Test that all steps of a full-graph search reuse the same blocks."""

from hopgraph.jobs.full_reach import search_until_all_reached
from tests import brute_force
from tests.graphs import collect_by_id, make_dense_graph, make_edges_df


def test_edges_are_partitioned_once(
    spark, tmp_path, all_shuffle_bytes, in_several_blocks
):
    core_edges = make_dense_graph(1_000, 20)
    edges = [
        *core_edges,
        (-1, -2),
        (-2, -1),
        (-1, core_edges[0][0]),
        (-3, core_edges[-1][0]),
        (-4, None),
    ]
    actual = collect_by_id(
        search_until_all_reached(make_edges_df(spark, edges), f"{tmp_path}/out")
    )
    assert all_shuffle_bytes() / len(edges) < 80
    adjacency = brute_force.followers(edges)
    distances = {
        source: brute_force.distances(adjacency, source) for source in (-2, -3, -4)
    }
    assert actual == {
        vertex: min(
            (dist[vertex], source)
            for source, dist in distances.items()
            if vertex in dist
        )
        for vertex in brute_force.vertices(edges)
    }
