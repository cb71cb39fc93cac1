"""Check approximate whole-graph metrics against exact all-pairs shortest paths."""

from collections import Counter

import pytest

from hopgraph.operators import centrality
from hopgraph.plans.sizes import HOT_KEY_SETTING
from hopgraph.queries import whole_graph
from tests import brute_force
from tests.graphs import collect_by_id, make_edges_df, collect_sorted, read_table_rows


@pytest.fixture(scope="module")
def hop_counts(small_dir):
    """Return, for each vertex, the number of other vertices at each distance."""
    distances = brute_force.all_pairs_distances(read_table_rows(small_dir, "follows"))
    return {
        vertex: Counter(filter(None, dist_by_target.values()))
        for vertex, dist_by_target in distances.items()
    }


def assert_mostly_close(estimates, expected):
    assert estimates.keys() == expected.keys()
    assert all(
        (estimates[vertex] == 0) == (value == 0) for vertex, value in expected.items()
    )
    is_close = [
        abs(estimates[vertex] / value - 1) <= 0.2
        for vertex, value in expected.items()
        if value
    ]
    assert sum(is_close) >= 0.95 * len(is_close)


def test_reach_within_three_hops(spark, small_dir, hop_counts):
    expected = {
        vertex: counts[1] + counts[2] + counts[3]
        for vertex, counts in hop_counts.items()
    }
    assert_mostly_close(
        collect_by_id(whole_graph.approx_reach_per_vertex(spark, small_dir)), expected
    )


def test_harmonic_centrality(spark, small_dir, hop_counts):
    expected = {
        v: sum(n / hop for hop, n in counts.items()) for v, counts in hop_counts.items()
    }
    assert_mostly_close(
        collect_by_id(whole_graph.approx_harmonic_centrality(spark, small_dir)),
        expected,
    )


def test_hop_distribution(spark, small_dir, hop_counts):
    pairs_by_hop = sum(hop_counts.values(), Counter())
    hops, n_pairs, fractions = zip(
        *collect_sorted(whole_graph.approx_hop_distribution(spark, small_dir))
    )
    cumulative_pairs = [
        sum(n for hop, n in pairs_by_hop.items() if hop <= limit)
        for limit in range(1, 16)
    ]
    assert hops == tuple(range(1, 16))
    assert list(n_pairs) == sorted(n_pairs) == pytest.approx(cumulative_pairs, rel=0.15)
    assert list(fractions) == pytest.approx(
        [n / pairs_by_hop.total() for n in cumulative_pairs], abs=0.05
    )


@pytest.mark.parametrize(
    "hot_key_rows", ["50000", "100"], ids=["no giant", "with a giant"]
)
def test_betweenness(spark, small_dir, configure, hot_key_rows):
    configure(HOT_KEY_SETTING, hot_key_rows)
    edges = read_table_rows(small_dir, "follows")
    ids = brute_force.vertices(edges)
    totals = brute_force.betweenness(brute_force.followers(edges), ids)
    expected = {vertex: totals[vertex] / (len(ids) * (len(ids) - 1)) for vertex in ids}
    estimates = collect_by_id(whole_graph.approx_betweenness(spark, small_dir))

    assert estimates == pytest.approx(expected, abs=0.05)
    assert not any(estimates[vertex] for vertex in ids if not expected[vertex])
    assert sum(estimates.values()) == pytest.approx(sum(expected.values()), rel=0.1)
    top_ten = sorted(ids, key=lambda vertex: (-estimates[vertex], vertex))[:10]
    assert sum(map(expected.get, top_ten)) >= 0.8 * sum(sorted(expected.values())[-10:])


def test_betweenness_samples_more_pairs_when_few_are_connected(spark):
    edges = [edge for v in range(0, 12, 3) for edge in ((v, v + 1), (v + 1, v + 2))]
    estimates = collect_by_id(
        centrality.approx_betweenness(make_edges_df(spark, edges))
    )
    assert sum(estimates.values()) == pytest.approx(4 / (12 * 11), rel=0.1)


def test_betweenness_on_many_disjoint_paths(spark):
    edges = [edge for v in range(0, 60_000, 3) for edge in ((v, v + 1), (v + 1, v + 2))]
    estimates = collect_by_id(
        centrality.approx_betweenness(make_edges_df(spark, edges))
    )
    expected = {
        vertex: (vertex % 3 == 1) / (60_000 * 59_999) for vertex in range(60_000)
    }
    assert estimates == pytest.approx(expected, rel=0.1, abs=0)


def test_betweenness_terminates_when_no_shortest_path_has_intermediate_vertices(spark):
    edges = make_edges_df(spark, [(1, 2), (2, 3), (1, 3)])
    assert collect_by_id(centrality.approx_betweenness(edges)) == {1: 0, 2: 0, 3: 0}
