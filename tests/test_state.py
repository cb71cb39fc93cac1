"""Tests for BFS rounds on a typed vertex state DataFrame."""

import random

import pytest

from hopgraph.jobs.snapshots import SnapshotStore
from hopgraph.operators import state as S
from hopgraph.operators import state_checks
from hopgraph.operators.adjacency import adjacency
from tests import brute_force
from tests.graphs import (
    FIVE_USER_EDGES,
    EDGES_WITH_SINKS,
    collect_by_id,
    make_edges_df,
    make_df,
    collect_sorted,
)

HAND_EDITED_STATE = {
    "a": (0, "GRAY", ["b"]),
    "b": (None, "WHITE", ["c"]),
    "c": (5, "GRAY", ["d"]),
    "d": (None, "WHITE", []),
    "e": (None, "GRAY", ["f", "f"]),
}


def make_state_df(spark, state):
    return make_df(
        spark, [(vertex, *row) for vertex, row in state.items()], "vertex_states"
    )


def test_adjacency_preserves_duplicates_and_self_loops(spark, at_any_size):
    edges = make_edges_df(spark, [*EDGES_WITH_SINKS, (1, 10), (9, None), (None, 5)])
    assert collect_by_id(adjacency(edges)) == {
        1: [2, 2, 3, 10],
        2: [2, 4],
        3: [1, 4],
        7: [1, 8],
        9: [],
    }


def test_state_after_each_round_on_five_user_graph(spark):
    state = S.init_state(adjacency(make_edges_df(spark, FIVE_USER_EDGES)), 1)
    expected = [
        (2, "0B 1G -W 1G -W"),
        (5, "0B 1B 2G 1B 2G"),
        (3, "0B 1B 2B 1B 2B"),
        (0, "0B 1B 2B 1B 2B"),
    ]
    for n_candidates, expected_labels in expected:
        assert S.expand_frontier(state).count() == n_candidates
        assert collect_sorted(state_checks.audit(state)) == []
        next_state = S.step(state).checkpoint()
        assert state_checks.compare_states(state, next_state).first().converged == (
            n_candidates == 0
        )
        state = next_state
        labels = (
            f"{'-' if d is None else d}{color[0]}"
            for _, d, color, _ in collect_sorted(state)
        )
        assert " ".join(labels) == expected_labels


def test_black_vertex_distance_decreases_without_reexpansion(spark, at_any_size):
    final_state = S.run_to_fixpoint(make_state_df(spark, HAND_EDITED_STATE))
    expected = {"a": 0, "b": 1, "c": 2, "d": 6, "e": None, "f": None}
    assert collect_by_id(final_state.select("id", "dist")) == expected
    assert collect_sorted(state_checks.color_counts(final_state)) == [(0, 0, 6, True)]
    assert collect_by_id(S.run_to_fixpoint(final_state)) == collect_by_id(final_state)


def test_only_candidates_are_stored_regardless_of_state_size(spark):
    unreachable = {f"idle {n}": (None, "WHITE", ["a"]) for n in range(100)}
    candidates = S.compute_candidates_by_round(
        make_state_df(spark, HAND_EDITED_STATE | unreachable)
    )
    assert collect_sorted(candidates) == [
        ("b", 1, 1),
        ("c", 2, 2),
        ("d", 1, 6),
        ("f", 1, None),
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_each_round_matches_brute_force_on_random_state(spark, seed):
    rng = random.Random(seed)
    ids = "abcdefghijklmnopqr"
    expected = {
        vertex: (
            rng.choice([None, *range(9)]),
            rng.choice(["GRAY", "BLACK", *["WHITE"] * 4]),
            rng.choices(ids + "xyz", k=2),
        )
        for vertex in ids
    }
    state = make_state_df(spark, expected)
    history = S.with_round_candidates(
        S.get_vertex_status(state), S.compute_candidates_by_round(state)
    )
    for round_no in range(1, 5):
        expected = brute_force.step(expected)
        assert collect_by_id(S.run_to_fixpoint(state, round_no)) == expected
        assert collect_by_id(S.get_state_after_round(history, round_no)) == {
            v: r[:2] for v, r in expected.items()
        }


def test_distance_overflow_becomes_null(spark):
    state = make_state_df(spark, {"a": (2**63 - 1, "GRAY", ["b"])})
    assert collect_by_id(S.step(state))["b"] == (None, "GRAY", [])


def test_compare_states_handles_arbitrary_states(spark):
    a = {
        "x": (None, "WHITE", ["p", "q"]),
        "y": (1, "GRAY", ["p,q"]),
        "z": (1, "GRAY", ["p"]),
    }
    b = {"x": (None, "odd", ["q", "", None, "p"]), "y": (1, "GRAY", ["p", "q"])}
    comparison = state_checks.compare_states(
        make_state_df(spark, a), make_state_df(spark, b)
    )
    assert collect_sorted(comparison) == [(2, 1, False)]


def test_empty_state_is_converged(spark):
    empty = make_state_df(spark, {})
    assert collect_sorted(state_checks.color_counts(empty)) == [(0, 0, 0, True)]
    assert collect_sorted(
        state_checks.compare_states(empty, S.run_to_fixpoint(empty))
    ) == [(0, 0, True)]


def test_every_snapshot_can_be_read_back_and_resumed(spark, tmp_path):
    root = str(tmp_path / "snapshots")
    assert (
        SnapshotStore(spark, root).record(make_state_df(spark, HAND_EDITED_STATE)) == 2
    )
    snapshots = SnapshotStore(spark, root)
    expected = HAND_EDITED_STATE
    for round_no in range(3):
        assert collect_by_id(snapshots.state_after(round_no)) == expected
        expected = brute_force.step(expected)
    assert collect_by_id(S.run_to_fixpoint(snapshots.state_after(1))) == expected
    with pytest.raises(LookupError):
        snapshots.state_after(3)
    with pytest.raises(FileExistsError):
        snapshots.record(make_state_df(spark, HAND_EDITED_STATE))
