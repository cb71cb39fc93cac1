"""Tests for single-source and multi-source BFS hop distances."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hopgraph.operators import audience, reports, search
from hopgraph.operators import state as S
from hopgraph.operators.adjacency import adjacency
from hopgraph.operators.graph import Graph
from hopgraph.operators.lanes import lanes_below_sql, search_lanes
from hopgraph.operators.traversal import iter_frontiers
from hopgraph.plans.materialize import materialize
from tests import brute_force
from tests.graphs import (
    FIVE_USER_EDGES,
    EDGES_WITH_SINKS,
    collect_by_id,
    make_edges_df,
    make_df,
    make_messy_graph,
    collect_sorted,
    make_sources_df,
)

UNREACHED = dict.fromkeys([1, 2, 3, 7])


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        (1, [0, 1, 2, 1, 2]),
        (2, [3, 0, 1, 1, 2]),
        (3, [2, 3, 0, 3, 1]),
        (4, [2, 1, 1, 0, 1]),
        (5, [1, 2, 1, 2, 0]),
    ],
)
def test_bfs_from_each_source_on_five_user_graph(spark, source, expected):
    result = search.bfs(make_edges_df(spark, FIVE_USER_EDGES), source)
    assert collect_sorted(result) == [
        (i + 1, dist, "BLACK") for i, dist in enumerate(expected)
    ]


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        pytest.param(
            1, {1: 0, 2: 1, 3: 1, 4: 2, 7: None}, id="an unreached sink has no row"
        ),
        pytest.param(7, {7: 0, 1: 1, 8: 1, 2: 2, 3: 2, 4: 3}, id="everyone is reached"),
        pytest.param(4, UNREACHED, id="a sink reaches nothing"),
        pytest.param(99, UNREACHED, id="an unknown source reaches nothing"),
        pytest.param(None, UNREACHED, id="no source"),
    ],
)
def test_bfs_returns_all_vertices_except_unreached_sinks(spark, source, expected):
    assert (
        collect_by_id(
            search.bfs(make_edges_df(spark, EDGES_WITH_SINKS), source).drop("color")
        )
        == expected
    )


def test_include_sinks_treats_sinks_as_regular_vertices(spark):
    result = search.bfs(make_edges_df(spark, EDGES_WITH_SINKS), 4, include_sinks=True)
    assert collect_by_id(result.drop("color")) == {**UNREACHED, 4: 0, 8: None}


def test_string_ids_are_not_compared_as_numbers(spark):
    edges = make_df(
        spark, [("01", "a"), ("1", "b"), ("x", "y")], "src STRING, dst STRING"
    )
    assert collect_by_id(search.find_reachable(edges, 1).df) == {"1": 0, "b": 1}


def test_empty_graph_returns_empty_result_and_one_empty_round(spark):
    edges = make_edges_df(spark, [])
    assert collect_sorted(search.bfs(edges, 1)) == []
    assert collect_sorted(reports.round_trace(edges, 1)) == [(1, 0, 0, 0)]
    assert collect_sorted(reports.reachability(edges, 1)) == [(0, 0, True, 0, None)]


def test_round_trace_on_five_user_graph(spark):
    trace = reports.round_trace(make_edges_df(spark, FIVE_USER_EDGES), 1)
    assert collect_sorted(trace) == [(1, 2, 2, 1), (2, 5, 2, 3), (3, 3, 0, 5)]


def test_search_depth_is_unbounded(spark):
    chain = make_edges_df(spark, [(i, i + 1) for i in range(60)])
    assert collect_by_id(search.find_reachable(chain, 0).df) == {
        i: i for i in range(61)
    }


def test_bfs_on_large_star_graph(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    star_edges = (
        spark.range(1, 100_001).selectExpr("0L AS src", "id AS dst").checkpoint()
    )
    assert collect_by_id(search.bfs(star_edges, 0).groupBy("dist").count()) == {
        0: 1,
        1: 100_000,
    }


def test_search_recovers_from_cache_eviction(spark):
    initial_frontier = materialize(make_df(spark, [(3, 0)], "id BIGINT, dist BIGINT"))
    distances = {}
    with Graph(make_edges_df(spark, FIVE_USER_EDGES)) as graph:
        for frontier in iter_frontiers(graph, initial_frontier):
            spark.catalog.clearCache()
            distances |= collect_by_id(frontier.df)
    assert distances == {5: 1, 1: 2, 2: 3, 4: 3}


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 7), st.none() | st.integers(1, 8)), min_size=8)
)
def test_bfs_matches_brute_force_and_state_iteration(spark, edges):
    df = make_edges_df(spark, edges)
    source = edges[0][0]
    expected = {src: None for src, _ in edges}
    expected |= brute_force.distances(brute_force.followers(edges), source)
    assert collect_by_id(search.bfs(df, source).drop("color")) == expected
    state = S.run_to_fixpoint(S.init_state(adjacency(df), source), max_rounds=2)
    assert collect_sorted(state.drop("neighbors")) == collect_sorted(
        search.bfs(df, source, max_rounds=2)
    )


def test_search_supports_more_sources_than_bitmask_width(spark, at_any_size):
    edges = make_messy_graph(1, n_vertices=90, n_edges=400)
    users = {src for src, _ in edges if src is not None}
    expected = brute_force.all_pairs_distances(edges)
    result = search.distances_from_each(
        make_edges_df(spark, edges), make_sources_df(spark, *users, 999)
    )
    assert len(users) > 64
    assert collect_sorted(result) == sorted(
        (s, v, d) for s in users for v, d in expected[s].items()
    )


def test_sign_bit_lane_continues_after_other_lanes_finish(spark, at_any_size):
    # Lane 63 uses the sign bit. It continues past a fully visited star subgraph and then
    # encounters edges that point back into it.
    edges = [(1, leaf) for leaf in range(10, 30)] + [
        (10, 2),
        (2, 3),
        (3, 11),
        (3, 4),
        (4, 1),
    ]
    sources = make_df(spark, [(63, 1), (0, 29)], "lane BIGINT, id BIGINT")
    with Graph(make_edges_df(spark, edges)) as graph:
        result = collect_sorted(search_lanes(graph, sources))
    expected = brute_force.distances(brute_force.followers(edges), 1)
    assert result == [
        (0, 29, 0),
        *((63, *vertex_dist) for vertex_dist in sorted(expected.items())),
    ]


def test_edge_mask_restricts_traversal_to_lane_range(spark):
    sources = spark.range(140).selectExpr("id AS lane", "1L AS id")
    with Graph(make_edges_df(spark, [(1, 2)])) as graph:
        mask = f"{lanes_below_sql('129')} & ~{lanes_below_sql('63')}"
        result = (
            search_lanes(graph, sources, open_lanes=mask).where("id = 2").select("lane")
        )
    assert collect_sorted(result) == [(lane,) for lane in range(63, 129)]


def test_removing_source_makes_all_vertices_unreachable(spark):
    removed = make_df(spark, [(1,)], "id BIGINT")
    impact = reports.removal_impact(make_edges_df(spark, [(1, 2)]), removed, 1)
    assert collect_sorted(impact) == [(1, 0, None, True), (2, 1, None, False)]


def test_greedy_coverage_breaks_ties_by_id_and_stops_early(spark):
    coverage_by_source = {5: "abc", 3: "cde", 4: "ab", 9: "f", 8: "e"}
    rows = [
        (source, vertex, 1)
        for source, covered in coverage_by_source.items()
        for vertex in covered
    ]
    selected = audience.greedy_coverage(
        make_df(spark, rows, "source_id BIGINT, id STRING, dist INT"), 5
    )
    assert collect_sorted(selected) == [(1, 3, 3, 3), (2, 4, 2, 5), (3, 9, 1, 6)]


def test_audience_overlap_and_coverage_with_2000_sources(spark):
    # Each source reaches itself and a vertex shared by its id % 4 group; all but source 0 reach -9.
    distances = spark.range(2_000).selectExpr(
        "id AS source_id", "explode(array(id, -1 - id % 4, IF(id = 0, -8, -9))) AS id"
    )
    n_shared_sql = "int(source_a % 4 = source_b % 4) + int(source_a > 0)"
    overlap = audience.audience_overlap(distances).selectExpr(
        "count(1)",
        f"count_if(source_a < source_b AND n_a = 3 AND n_shared = {n_shared_sql})",
    )
    assert collect_sorted(overlap) == [(1_999_000, 1_999_000)]
    selected = audience.greedy_coverage(distances, 3)
    assert collect_sorted(selected) == [(1, 0, 3, 3), (2, 1, 3, 6), (3, 2, 2, 8)]
