"""Tests for the predefined queries on a tiny synthetic graph, using hand-computed results.

6 -> 1 <-> 2 -> 3 -> 4 <- 5        8 -> 9
"""

from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from hopgraph.plans.sizes import HOT_KEY_SETTING
from hopgraph.queries import (
    changes,
    whole_graph,
)
from tests import brute_force
from tests.graphs import collect_by_id, make_df, read_table_rows


def march_timestamp(day):
    return datetime(2024, 3, day, tzinfo=UTC)


TABLES = {
    "follows": [
        (6, 1),
        (1, 2),
        (1, 2),
        (2, 1),
        (2, 3),
        (3, 3),
        (3, 4),
        (5, 4),
        (8, 9),
        (1, None),
    ],
    "search_sources": [(1,), (3,), (3,), (4,)],
    "accounts": [
        (account, region, "active", None, None)
        for region, accounts in {
            "north": [1, 2],
            "south": [3, 4, 5],
            None: [70],
        }.items()
        for account in accounts
    ],
    "distance_requests": [(1, 6, 4), (2, 2, 4), (3, 4, 1), (4, None, 1), (5, 2, 2)],
    "follow_events": [
        (1, 5, 8, "follow", march_timestamp(5)),
        (2, 3, 4, "unfollow", march_timestamp(10)),
        (3, 1, 5, "follow", march_timestamp(11)),
        (4, 1, 6, "mute", march_timestamp(19)),
        (5, 4, 6, "follow", march_timestamp(26)),
    ],
    "vertex_states": [
        ("a", 0, "BLACK", ["c", "b", "d"]),
        ("b", 1, "GRAY", ["x", None, "c", "", "x"]),
        ("c", 7, "WHITE", []),
        ("d", None, "GRAY", ["it's"]),
        ("e", 10, "BLACK", []),
    ],
    "candidates": [
        ("e", 2, "GRAY"),
        ("e", None, "GRAY"),
        ("e", 10, "GRAY"),
        ("y", 3, "GRAY"),
    ],
    "edge_lines": [
        *(
            ("f", *row)
            for row in enumerate(["1\t2", "1 2", "", " 1\t2", "a\t2", "1\t"], 1)
        ),
        ("g", 1, "3\t4"),
    ],
}


@pytest.fixture(scope="module")
def tiny_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tiny")
    for table_name, rows in TABLES.items():
        pq.write_table(
            make_df(spark, rows, table_name).toArrow(),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def test_first_reached_time_is_latest_edge_timestamp_on_path(spark, tiny_dir):
    result_df = changes.first_reached_time(spark, tiny_dir).selectExpr(
        "id", "unix_seconds(reached_at)"
    )
    expected_days = {5: 11, 8: 11, 9: 11, 6: 26}
    assert collect_by_id(result_df) == {
        vertex: march_timestamp(day).timestamp()
        for vertex, day in expected_days.items()
    }


def test_follower_rank_matches_twenty_pagerank_iterations(spark, tiny_dir):
    ids = brute_force.vertices(TABLES["follows"])
    followees = brute_force.followers([(dst, src) for src, dst in TABLES["follows"]])
    scores = dict.fromkeys(ids, 1 / len(ids))
    for _ in range(20):
        outgoing = [
            (followees[vertex] or ids, score) for vertex, score in scores.items()
        ]
        incoming = {
            v: sum(score / len(targets) for targets, score in outgoing if v in targets)
            for v in ids
        }
        scores = {vertex: 0.15 / len(ids) + 0.85 * incoming[vertex] for vertex in ids}
    assert collect_by_id(whole_graph.follower_rank(spark, tiny_dir)) == pytest.approx(
        scores
    )


def test_init_state_splits_hot_key_adjacency_into_bounded_chunks(
    spark, small_dir, configure
):
    configure(HOT_KEY_SETTING, "100")
    adjacency, expected = {}, {}
    for row in (
        whole_graph.init_state(spark, small_dir).orderBy("id", "part_no").collect()
    ):
        chunk = [int(neighbor) for neighbor in row.neighbors.split(",") if neighbor]
        assert len(chunk) <= 200
        assert (row.dist, row.color) == (
            (0, "GRAY") if row.id == 1 else (None, "WHITE")
        )
        adjacency.setdefault(row.id, []).extend(chunk)
    for src, dst in read_table_rows(small_dir, "follows"):
        expected.setdefault(src, []).extend([] if dst is None else [dst])
    assert adjacency == {
        user: sorted(neighbors)
        for user, neighbors in expected.items()
        if user is not None
    }
    assert max(map(len, adjacency.values())) > 400
