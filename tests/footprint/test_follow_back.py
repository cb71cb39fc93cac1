"""Test that common neighbors are counted without shuffling one row per (edge, neighbor) pair."""

from hopgraph.models.follow_back import follow_back_scores
from hopgraph.operators import one_way
from tests import brute_force
from tests.graphs import (
    make_dense_graph,
    make_edges_df,
    make_df,
    make_messy_graph,
    collect_sorted,
)


def test_neighbors_are_not_shuffled_as_rows(spark, tmp_path, all_shuffle_bytes):
    edges = make_dense_graph(1_000, 10)
    events_df = make_df(spark, [], "follow_events")
    assert follow_back_scores(
        make_edges_df(spark, edges), events_df, f"{tmp_path}/out"
    ).rows.count()
    assert all_shuffle_bytes() / len(edges) < 120


def test_counts_are_correct_with_hot_vertices_and_multiple_passes(
    spark, in_several_blocks, monkeypatch
):
    monkeypatch.setattr(one_way, "WEDGES_PER_PASS", 40)
    edges = make_messy_graph(2, n_edges=90) + [
        (hub, v) for hub in (6, 7, 8) for v in range(7, 60)
    ]
    flagged_edges = [
        *edges[::3],
        *((dst, src) for src, dst in edges[1::3]),
        (7_000, 7_001),
    ]
    outgoing, incoming = brute_force.followers(edges), brute_force.followers(
        [e[::-1] for e in edges]
    )
    ids = brute_force.vertices(edges)
    outgoing, incoming = (
        {v: set(adjacency[v]) for v in ids} for adjacency in (outgoing, incoming)
    )
    degrees = {
        v: (len(outgoing[v]), len(incoming[v]), len(outgoing[v] & incoming[v]))
        for v in ids
    }
    neighbors = {v: outgoing[v] | incoming[v] for v in ids}
    expected = sorted(
        (
            a,
            b,
            (a, b) in flagged_edges,
            len(neighbors[a] & neighbors[b]),
            *degrees[a],
            *degrees[b],
        )
        for a in ids
        for b in outgoing[a] - incoming[a]
    )
    result = one_way.one_way_follows(
        make_edges_df(spark, edges), make_edges_df(spark, flagged_edges)
    )
    assert collect_sorted(result.df) == expected


def test_graph_without_valid_edges_returns_no_rows(spark):
    invalid_edges_df = make_edges_df(spark, [(1, 1), (2, None)])
    assert one_way.one_way_follows(invalid_edges_df, invalid_edges_df).rows == 0
