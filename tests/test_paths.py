"""Tests for shortest paths, dominators and betweenness centrality."""

import itertools
import random

import pytest

from hopgraph.operators import centrality, paths
from hopgraph.plans.sizes import HOT_KEY_SETTING
from tests import brute_force
from tests.graphs import collect_by_id, make_edges_df, make_messy_graph, make_sources_df

PAIRS_SCHEMA = "pair_id BIGINT, from_id BIGINT, to_id BIGINT"


def assert_shortest_paths(edges, requests, results):
    adjacency = brute_force.followers(edges)
    users = {src for src, _ in edges} - {None}
    assert len(results) == len(requests)
    for request_id, start, end in requests:
        dist, path = results[request_id]
        assert dist == (
            brute_force.distances(adjacency, start).get(end) if start in users else None
        )
        if dist is None:
            assert path is None
        else:
            assert (path[0], path[-1], len(path)) == (start, end, dist + 1)
            assert all(dst in adjacency[src] for src, dst in itertools.pairwise(path))


@pytest.mark.parametrize("seed", [3, 4])
def test_dominators_match_brute_force_vertex_removal(spark, at_any_size, seed):
    # A longer path reaches 51 and its descendants without 50, which shortest paths alone would miss.
    walks = ([1, 50, 51, 52, 53, 51], [1, 60, 61, 62, 53])
    bypass_edges = [edge for walk in walks for edge in itertools.pairwise(walk)]
    edges = make_messy_graph(seed, n_edges=35) + bypass_edges
    adjacency = brute_force.followers(edges)
    distances = brute_force.distances(adjacency, 1)
    n_dominated = {
        v: len(distances) - 1 - len(brute_force.distances(adjacency, 1, without=v))
        for v in distances
    }
    expected = {
        vertex: (distances[vertex], n) for vertex, n in n_dominated.items() if n > 0
    }
    assert (
        collect_by_id(paths.find_dominators(make_edges_df(spark, edges), 1)) == expected
    )
    assert 50 not in expected and expected[51] == (2, 1)


def test_path_counts_can_exceed_64_bits(spark):
    layers = [
        [0],
        *(range(100 * depth, 100 * depth + 90) for depth in range(1, 11)),
        [-1],
    ]
    edges = [
        edge for pair in itertools.pairwise(layers) for edge in itertools.product(*pair)
    ]
    counts = collect_by_id(paths.shortest_path_counts(make_edges_df(spark, edges), 0))
    assert counts[-1] == (11, pytest.approx(90**10))


def test_source_betweenness_matches_brute_force(spark):
    edges = make_messy_graph(5)
    sources = [1, 2, 7, 901, 905]
    expected = brute_force.betweenness(brute_force.followers(edges), sources)
    result = centrality.source_betweenness(
        make_edges_df(spark, edges), make_sources_df(spark, *sources)
    )
    assert collect_by_id(result) == pytest.approx(dict(expected))
