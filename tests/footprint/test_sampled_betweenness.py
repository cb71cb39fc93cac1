"""Test that sampled betweenness reuses one edge shuffle for components and all batches of pairs."""

import itertools

from hopgraph.operators import centrality, components
from tests.graphs import collect_by_id, make_dense_graph, make_edges_df


def test_additional_batches_do_not_reshuffle_graph(
    spark, all_shuffle_bytes, monkeypatch
):
    shuffle_totals = []

    def fake_shortfall(*_):
        shuffle_totals.append(all_shuffle_bytes())
        return 3 - len(shuffle_totals)

    monkeypatch.setattr(centrality, "_shortfall", fake_shortfall)
    edges = make_dense_graph(500, 100)
    assert (
        len(
            collect_by_id(
                centrality.approx_betweenness(make_edges_df(spark, edges), 10)
            )
        )
        == 500
    )
    after_first_batch, after_second_batch = (
        total / len(edges) for total in shuffle_totals
    )
    assert after_first_batch < 35 and after_second_batch - after_first_batch < 5


def test_weak_components_include_vertices_missed_by_initial_search(
    spark, in_several_blocks
):
    # The component's smallest id is at the far end of a chain whose edges alternate direction.
    chain = [(a, b) if a % 2 else (b, a) for a, b in itertools.pairwise(range(21))]
    star = [edge for leaf in range(30, 35) for edge in ((20, leaf), (leaf, 20))]
    edges = [
        *chain,
        *star,
        *star,
        (50, 51),
        (52, 51),
        (60, 60),
        (None, 61),
        (None, None),
    ]
    giant_component = dict.fromkeys([*range(21), *range(30, 35)], (0, 26))
    small_components = {50: (50, 3), 51: (50, 3), 52: (50, 3), 60: (60, 1), 61: (61, 1)}
    assert (
        collect_by_id(components.weak_components(make_edges_df(spark, edges)))
        == giant_component | small_components
    )


def test_empty_graph_returns_no_rows(spark):
    assert (
        centrality.approx_betweenness(make_edges_df(spark, [(None, None)])).collect()
        == []
    )
