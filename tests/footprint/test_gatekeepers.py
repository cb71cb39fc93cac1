"""Test that dominator sets are intersected across blocks without shuffling one row per edge."""

from hopgraph.operators.paths import find_dominators
from tests import brute_force
from tests.graphs import collect_by_id, make_dense_graph, make_edges_df


def test_ancestors_are_not_shuffled_as_rows(
    spark, all_shuffle_bytes, in_several_blocks
):
    core_edges = make_dense_graph(400, 12)
    source = core_edges[0][0]
    dominator = core_edges[100][0]
    other = core_edges[200][0]
    edges = [
        *core_edges,
        (dominator, -1),
        (-1, -2),
        (-1, -3),
        (-2, -4),
        (-3, -4),
        (-4, -5),
        (-5, -1),
    ]
    edges += [(source, -6), (-6, -7), (-7, -8), (other, -9), (-9, -7)]
    actual = collect_by_id(find_dominators(make_edges_df(spark, edges), source))
    assert all_shuffle_bytes() / len(edges) < 60
    adjacency = brute_force.followers(edges)
    dist = brute_force.distances(adjacency, source)
    n_dominated = {
        v: len(dist) - 1 - len(brute_force.distances(adjacency, source, v))
        for v in dist
    }
    assert actual == {
        v: (dist[v], n) for v, n in n_dominated.items() if n > 0 and v != source
    }
