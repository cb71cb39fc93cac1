"""Test that home area votes are exchanged per block and sent only to accounts that need them."""

from collections import Counter

from hopgraph.models.home_area import infer_home_areas
from tests import brute_force
from tests.graphs import collect_by_id, make_dense_graph, make_edges_df, make_df


def test_votes_are_not_shuffled_as_rows(
    spark, tmp_path, all_shuffle_bytes, in_several_blocks
):
    edges = make_dense_graph(3_000, 4)
    adjacency = brute_force.followers(edges + [(dst, src) for src, dst in edges])
    areas = {
        vertex: "abcdefg"[vertex % 7] if vertex % 3 else None
        for vertex in list(adjacency)
    }
    accounts_df = make_df(spark, areas.items(), "account_id BIGINT, home_area STRING")
    actual = collect_by_id(
        infer_home_areas(
            accounts_df, make_edges_df(spark, edges), f"{tmp_path}/out"
        ).rows
    )
    assert all_shuffle_bytes() / len(edges) < 150

    votes = {v: {areas[v]: len(adjacency[v]) ** -0.5} for v in areas if v not in actual}
    for _ in range(4):
        incoming_votes = {
            v: sum((Counter(votes.get(u)) for u in adjacency[v]), Counter())
            for v in actual
        }
        for vertex, area_totals in incoming_votes.items():
            scale = len(adjacency[vertex]) ** 0.5 * area_totals.total()
            votes[vertex] = {area: vote / scale for area, vote in area_totals.items()}
    for vertex, (_, area) in actual.items():
        assert area == min(
            votes[vertex], key=lambda a: (-round(votes[vertex][a], 12), a)
        )
