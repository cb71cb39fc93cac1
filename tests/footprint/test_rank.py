"""Test that PageRank shuffles rank contributions between blocks without their vertex ids."""

import pytest

from hopgraph.operators.centrality import pagerank
from tests import brute_force
from tests.graphs import (
    collect_by_id,
    make_dense_graph,
    make_edges_df,
    make_messy_graph,
)


def test_contributions_are_shuffled_without_vertex_ids(spark, shuffle_bytes):
    edges = make_dense_graph(10_000, 3) + make_messy_graph(1)
    actual = collect_by_id(pagerank(make_edges_df(spark, edges), n_rounds=8))
    assert shuffle_bytes() / len(edges) < 50
    ids = brute_force.vertices(edges)
    followees = brute_force.followers([(dst, src) for src, dst in edges])
    scores = dict.fromkeys(ids, 1 / len(ids))
    for _ in range(8):
        dangling_mass = sum(scores[vertex] for vertex in ids if not followees[vertex])
        prev_scores, scores = scores, dict.fromkeys(
            ids, (0.15 + 0.85 * dangling_mass) / len(ids)
        )
        for vertex in ids:
            for user in followees[vertex]:
                scores[user] += 0.85 * prev_scores[vertex] / len(followees[vertex])
    assert actual == pytest.approx(scores, rel=1e-9)


def test_empty_graph_returns_no_rows(spark):
    assert pagerank(make_edges_df(spark, [(None, None)])).collect() == []
