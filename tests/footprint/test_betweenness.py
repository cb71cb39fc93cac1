"""Test that source betweenness avoids shuffling one row per (source, edge) pair."""

import pytest

from hopgraph.operators.centrality import source_betweenness
from tests import brute_force
from tests.graphs import collect_by_id, make_dense_graph, make_edges_df, make_sources_df


def test_visits_are_not_shuffled_as_rows(spark, shuffle_bytes):
    edges = make_dense_graph(4_000, 12)
    sources = sorted({src for src, _ in edges})[:100]
    adjacency = brute_force.followers(edges)
    actual = collect_by_id(
        source_betweenness(
            make_edges_df(spark, edges), make_sources_df(spark, *sources)
        )
    )
    assert shuffle_bytes() / len(edges) < 60
    distances = (
        dist for s in sources for dist in brute_force.distances(adjacency, s).values()
    )
    assert sum(actual.values()) == pytest.approx(
        sum(dist - 1 for dist in distances if dist)
    )


def test_source_without_out_edges_returns_no_rows(spark):
    assert (
        source_betweenness(
            make_edges_df(spark, [(1, 2)]), make_sources_df(spark, 2)
        ).collect()
        == []
    )
