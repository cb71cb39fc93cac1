"""Tests for graph structure operators, audience similarity, follow suggestions and sampling."""

import itertools
import math
import random
from collections import Counter

import pytest

from hopgraph.jobs.full_reach import search_until_all_reached
from hopgraph.operators import (
    cohesion,
    communities,
    components,
    diameter,
    sampling,
    similarity,
    suggestions,
)
from hopgraph.plans.materialize import materialize
from hopgraph.queries import whole_graph
from tests import brute_force
from tests.graphs import (
    collect_by_id,
    make_edges_df,
    make_messy_graph,
    collect_sorted,
    make_sources_df,
    read_table_rows,
)


def make_cycle(start_id, length):
    return [(start_id + i, start_id + (i + 1) % length) for i in range(length)]


def expected_strong_components(edges):
    distances = brute_force.all_pairs_distances(edges)
    scc_by_vertex = {
        v: [u for u in reachable if v in distances[u]]
        for v, reachable in distances.items()
    }
    return {vertex: (min(scc), len(scc)) for vertex, scc in scc_by_vertex.items()}


def test_weak_components_of_a_long_chain(spark):
    chain_df = make_edges_df(spark, [(i + 1, i) for i in range(2_000)] + [(-1, None)])
    result_df = components.weak_components(chain_df).drop("id").distinct()
    assert collect_sorted(result_df) == [(-1, 1), (0, 2_001)]


def test_strong_components_of_chained_cycles(spark, at_any_size):
    cycle_edges = [
        edge
        for start_id in range(100, 140, 10)
        for edge in [*make_cycle(start_id, 3), (start_id, start_id + 10)]
    ]
    edges = make_messy_graph(6, n_edges=30) + cycle_edges
    result_df = components.strong_components(make_edges_df(spark, edges))
    assert collect_by_id(result_df) == expected_strong_components(edges)


def test_strong_components_of_the_stored_graph(spark, small_dir):
    expected = expected_strong_components(read_table_rows(small_dir, "follows"))
    assert collect_by_id(whole_graph.strong_components(spark, small_dir)) == expected


@pytest.mark.parametrize(
    ("edges", "tolerance"),
    [
        pytest.param(make_messy_graph(7, n_edges=20), 1.25, id="messy"),
        pytest.param(make_cycle(1, 9), 1, id="exact on a ring"),
        pytest.param(
            [(1, 2), (2, 3), (3, 4), (9, 6), (9, 7), (9, 8)], 1.25, id="hub on the side"
        ),
    ],
)
def test_diameter_bounds_hold(spark, edges, tolerance):
    adjacency = brute_force.undirected_adjacency(edges)
    distances = {
        vertex: brute_force.distances(adjacency, vertex) for vertex in adjacency
    }
    largest_component = max(
        distances.values(), key=lambda members: (len(members), -min(members))
    )
    exact_diameter = max(
        max(distances[vertex].values()) for vertex in largest_component
    )
    bounds_df = diameter.diameter_bounds(make_edges_df(spark, edges), tolerance)
    [(size, lower, upper, a, b)] = bounds_df.collect()
    assert (
        size == len(largest_component)
        and a < b
        and a in largest_component
        and distances[a][b] == lower
    )
    assert lower <= exact_diameter <= upper <= math.ceil(tolerance * lower)


def test_diameter_bounds_are_empty_without_valid_edges(spark):
    assert (
        diameter.diameter_bounds(make_edges_df(spark, [(1, 1), (2, None)])).collect()
        == []
    )


def test_communities_recover_planted_cliques(spark, at_any_size):
    cliques = [range(start_id, start_id + 6) for start_id in (10, 20, 30)]
    edges = [edge for clique in cliques for edge in itertools.combinations(clique, 2)]
    edges_df = make_edges_df(spark, [*edges, (10, 20), (20, 10), (40, 40), (41, None)])
    result_df = communities.communities(edges_df)
    expected = {vertex: (clique[0], 6) for clique in cliques for vertex in clique}
    assert collect_by_id(result_df) == {**expected, 40: (40, 1), 41: (41, 1)}
    expected_modularity = 45 / 46 - 2 * (31 / 92) ** 2 - (30 / 92) ** 2
    assert communities.modularity(edges_df, result_df) == pytest.approx(
        expected_modularity
    )


@pytest.mark.parametrize(("min_size", "min_jaccard"), [(4, 0.5), (1, 0.3)])
def test_similar_audiences_match_brute_force(spark, at_any_size, min_size, min_jaccard):
    rng = random.Random(8)
    edges = [
        (user, f)
        for user in range(60)
        for f in rng.sample(range(14), rng.randint(1, 9))
    ]
    edges += [
        (user, follower)
        for user in range(70, 74)
        for follower in (1, 2, 3, 4, user, None)
    ]
    followers = {
        u: f for u, f in brute_force.followers(edges).items() if len(f) >= min_size
    }
    scored_pairs = (
        (
            a,
            b,
            len(followers[a] & followers[b]),
            len(followers[a] & followers[b]) / len(followers[a] | followers[b]),
        )
        for a, b in itertools.combinations(sorted(followers), 2)
    )
    result_df = similarity.similar_audiences(
        make_edges_df(spark, edges), min_size, min_jaccard
    )
    assert collect_sorted(result_df) == [
        pair for pair in scored_pairs if pair[3] >= min_jaccard
    ]


@pytest.mark.parametrize("hub_degree", [0, 4])
def test_suggestions_are_exact_regardless_of_hub_threshold(
    spark, at_any_size, hub_degree
):
    # Account 80 follows hub 3 and nearly all its followees, so its top candidates are filtered out.
    edges = make_messy_graph(9, n_edges=90) + [
        (3, follower) for follower in range(70, 81)
    ]
    edges += [(user, 3) for user in range(100, 115)]
    followees = brute_force.followers([(dst, src) for src, dst in edges])
    edges += [(user, 80) for user in sorted(followees[3])[:-2]]
    result_df = suggestions.follow_suggestions(
        make_edges_df(spark, edges), 2, hub_degree
    )
    assert collect_sorted(result_df) == brute_force.suggestions(edges, 2)


def test_suggestions_materialized_rows_scale_linearly_with_hub_degree(
    spark, monkeypatch
):
    def materialize_spy(*args, **kwargs):
        materialized_tables.append(materialize(*args, **kwargs))
        return materialized_tables[-1]

    monkeypatch.setattr(suggestions, "materialize", materialize_spy)
    row_counts = []
    for size in (200, 400):
        # Hub 0 has `size` followers and followees. Each follower also follows a unique hub pair.
        hub_pairs = itertools.combinations(range(1, 31), 2)
        edges = [
            (hub, 1_000 + n)
            for n, hub_pair in zip(range(size), hub_pairs)
            for hub in (0, *hub_pair)
        ]
        edges += [(2_000 + n, 0) for n in range(size)]
        edges += [(2_000 + 7 * hub + n, hub) for hub in range(1, 31) for n in range(4)]
        materialized_tables = []
        result_df = suggestions.follow_suggestions(
            make_edges_df(spark, edges), 10, hub_degree=3
        )
        assert collect_sorted(result_df) == brute_force.suggestions(edges, 10)
        row_counts.append(sum(table.rows for table in materialized_tables))
    assert row_counts[1] < 2.2 * row_counts[0]


def test_triangle_clustering_matches_brute_force(spark, at_any_size):
    edges = make_messy_graph(3, n_edges=90)
    adjacency = brute_force.undirected_adjacency(edges)
    expected = {}
    for vertex in brute_force.vertices(edges):
        is_triangle = [
            b in adjacency[a] for a, b in itertools.combinations(adjacency[vertex], 2)
        ]
        clustering_coefficient = pytest.approx(
            sum(is_triangle) / max(len(is_triangle), 1)
        )
        expected[vertex] = (
            len(adjacency[vertex]),
            sum(is_triangle),
            clustering_coefficient,
        )
    assert (
        collect_by_id(cohesion.triangle_clustering(make_edges_df(spark, edges)))
        == expected
    )


def test_core_numbers_match_peeling(spark, at_any_size):
    edges = make_messy_graph(4) + [
        *itertools.combinations(range(50, 57), 2),
        (50, 1),
        *make_cycle(60, 5),
    ]
    adjacency, core, expected = (
        brute_force.undirected_adjacency(edges),
        brute_force.vertices(edges),
        {},
    )
    for k in range(len(core)):
        while low_degree := {
            vertex for vertex in core if len(adjacency[vertex] & core) < k
        }:
            core -= low_degree
        expected |= dict.fromkeys(core, k)
    assert collect_by_id(cohesion.core_numbers(make_edges_df(spark, edges))) == expected


@pytest.mark.parametrize(
    "edges", [[], make_messy_graph(6, n_edges=25) + make_cycle(60, 4)]
)
def test_minimum_source_set_reaches_all_vertices(spark, tmp_path, edges):
    distances = brute_force.all_pairs_distances(edges)
    sources = [
        v
        for v in distances
        if all(u in distances[v] and u >= v for u in distances if v in distances[u])
    ]
    result_df = search_until_all_reached(make_edges_df(spark, edges), f"{tmp_path}/out")
    nearest_sources = {
        v: min((distances[s][v], s) for s in sources if v in distances[s])
        for v in distances
    }
    assert collect_by_id(result_df) == nearest_sources
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/out/starts")) == [
        (s,) for s in sorted(sources)
    ]


def test_snowball_sample_is_uniform_and_deterministic(spark):
    edges = [
        (user, follower) for user in range(100, 700) for follower in (1, 1, 1, 1, 2, 3)
    ]
    sources_df = make_sources_df(spark, *range(100, 700))

    def collect_sample(rows, seed):
        return collect_sorted(
            sampling.snowball_sample(make_edges_df(spark, rows), sources_df, 1, 1, seed)
        )

    sample = collect_sample(edges, seed=1)
    assert all(
        150 < count < 250 for count in Counter(dst for _, dst, _ in sample).values()
    )
    assert (
        sample == collect_sample(edges[::-1], seed=1) != collect_sample(edges, seed=2)
    )
