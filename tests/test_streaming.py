"""Tests for streaming jobs across micro-batches, including restarts and failure recovery."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from hopgraph.jobs.state_store import StateStore
from hopgraph.plans.sizes import HOT_KEY_SETTING
from hopgraph.sources.keyed_table import KeyedTable
from hopgraph.sources.text import ValidationResult
from hopgraph.streaming.activity import ActivityByHop
from hopgraph.streaming.candidate_merge import start_candidate_merge
from hopgraph.streaming.edge_ingest import EdgeIngest
from hopgraph.streaming.follower_counts import FollowerCounts
from hopgraph.streaming.inbox import Inbox
from hopgraph.streaming.live_distances import LiveDistances
from hopgraph.streaming.replay import split_into_batches
from tests import brute_force
from tests.graphs import (
    collect_by_id,
    make_edges_df,
    make_event,
    make_df,
    make_messy_graph,
    collect_sorted,
    write_file,
)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def inbox(tmp_path):
    return Inbox(str(tmp_path / "inbox"), max_files_per_batch=1)


def write_to_inbox(spark, inbox, table, rows):
    make_df(spark, rows, table).coalesce(1).write.mode("append").parquet(inbox.path)


def crash_after_first_commit(monkeypatch, start_job):
    """Run a job and fail it after its first table commit, before Spark marks the batch complete."""
    original_commit = KeyedTable.commit

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise OSError("machine lost")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patched.setattr(KeyedTable, "commit", commit_then_fail)
        start_job().awaitTermination()


def test_batches_contain_each_row_exactly_once(spark):
    edges = make_edges_df(spark, make_messy_graph(0))
    batches = [collect_sorted(batch) for batch in split_into_batches(edges, 3)]
    assert len(batches) == 3 and all(batches)
    assert sorted(sum(batches, []), key=str) == sorted(collect_sorted(edges), key=str)


def test_ingest_counts_and_quarantines_each_line_once(spark, root, inbox, monkeypatch):
    # Synthetic edge files, each with one malformed line.
    write_file(Path(inbox.path), "a.tsv", ["1\t2", "1\t", "bad a"])
    write_file(Path(inbox.path), "b.tsv", ["1\t2", "bad b"])
    EdgeIngest(spark, root).start(inbox).awaitTermination()
    write_file(Path(inbox.path), "c.tsv", ["1\t2", "1\t", "\t1", "bad c"])
    crash_after_first_commit(monkeypatch, lambda: EdgeIngest(spark, root).start(inbox))
    EdgeIngest(spark, root).start(inbox).awaitTermination()

    assert collect_sorted(EdgeIngest(spark, root).read()) == [
        ("", "1", 1),
        ("1", "2", 3),
        ("1", None, 2),
    ]
    rejected = spark.read.parquet(f"{root}/rejected/*").select("line")
    assert collect_sorted(rejected) == [("bad a",), ("bad b",), ("bad c",)]


def test_crash_during_quarantine_does_not_duplicate_rejected_lines(
    spark, root, inbox, monkeypatch
):
    original_quarantine = ValidationResult.quarantine

    def quarantine_then_fail(*args):
        original_quarantine(*args)
        raise OSError("machine lost")

    # Synthetic edge file with one malformed line.
    write_file(Path(inbox.path), "a.tsv", ["1\t2", "bad"])
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patched.setattr(ValidationResult, "quarantine", quarantine_then_fail)
        EdgeIngest(spark, root).start(inbox).awaitTermination()
    EdgeIngest(spark, root).start(inbox).awaitTermination()
    assert collect_sorted(spark.read.parquet(f"{root}/rejected/*").select("line")) == [
        ("bad",)
    ]


def test_follower_counts_recover_from_crash_between_table_commits(
    spark, root, inbox, monkeypatch
):
    FollowerCounts(spark, root).create(
        make_edges_df(spark, [(1, 2), (1, 2), (5, 6), (7, 7)])
    )
    first_batch = [
        make_event(1, 1, 3, "follow", 5),
        make_event(2, 5, 6, "unfollow", 5),
        make_event(3, 1, 2, "follow", 5),
    ]
    write_to_inbox(spark, inbox, "follow_events", first_batch)
    crash_after_first_commit(
        monkeypatch, lambda: FollowerCounts(spark, root).start(inbox)
    )
    write_to_inbox(
        spark, inbox, "follow_events", [*first_batch, make_event(4, 5, 6, "follow", 1)]
    )
    FollowerCounts(spark, root).start(inbox).awaitTermination()
    assert collect_by_id(FollowerCounts(spark, root).read()) == {1: 2}


def test_distances_are_correct_after_each_batch(spark, root, inbox):
    for edges, expected in [
        ([(2, 3), (3, 4), (4, 5), (9, 1)], {}),
        ([(1, None)], {1: 0}),
        ([(1, 2), (1, 2)], {1: 0, 2: 1, 3: 2, 4: 3, 5: 4}),
        ([(1, 4), (5, 1), (None, 6)], {1: 0, 2: 1, 3: 2, 4: 1, 5: 2}),
    ]:
        write_to_inbox(spark, inbox, "follows", edges)
        job = LiveDistances(spark, root, 1)
        job.start(inbox).awaitTermination()
        assert collect_by_id(job.read()) == expected
    with pytest.raises(ValueError, match="source"):
        LiveDistances(spark, root, 2).start(inbox)


def test_distances_over_bucketed_edges(spark, root, configure):
    configure(HOT_KEY_SETTING, "1")
    edges = make_messy_graph(1, n_vertices=60, n_edges=120)
    job = LiveDistances(spark, root, 1)
    for batch_id, batch in enumerate([edges[8:], edges[:8]]):
        job.apply_batch(make_edges_df(spark, batch), batch_id)
    assert collect_by_id(job.read()) == brute_force.distances(
        brute_force.followers(edges), 1
    )


def test_candidate_merge_preserves_adjacency_lists(spark, root, inbox, monkeypatch):
    StateStore(spark, root).create(
        make_df(spark, [("a", None, "WHITE", ["b"])], "vertex_states")
    )
    write_to_inbox(spark, inbox, "candidates", [("a", 4, "GRAY"), ("b", 1, "GRAY")])
    crash_after_first_commit(
        monkeypatch, lambda: start_candidate_merge(spark, root, inbox)
    )
    write_to_inbox(spark, inbox, "candidates", [("a", 2, "GRAY"), ("b", 3, "GRAY")])
    start_candidate_merge(spark, root, inbox).awaitTermination()
    assert collect_by_id(StateStore(spark, root).state()) == {
        "a": (2, "GRAY", ["b"]),
        "b": (1, "GRAY", []),
    }


def test_late_events_update_earlier_hourly_windows(spark, root, inbox, monkeypatch):
    ActivityByHop(spark, root).create(
        make_df(spark, [(1, 0)], "id BIGINT, dist BIGINT")
    )
    first_batch = [
        make_event(1, 1, 2, "follow", 1),
        make_event(2, 8, 2, "follow", 1),
        make_event(3, 1, 2, "follow", 23),
    ]
    write_to_inbox(spark, inbox, "follow_events", first_batch)
    crash_after_first_commit(
        monkeypatch, lambda: ActivityByHop(spark, root).start(inbox)
    )
    write_to_inbox(
        spark,
        inbox,
        "follow_events",
        [first_batch[0], make_event(4, 9, 3, "unfollow", 1)],
    )
    job = ActivityByHop(spark, root)
    job.start(inbox).awaitTermination()
    hour_of_day = "unix_seconds(hour_start) % 86400 / 3600"
    hourly_counts = job.read().selectExpr(
        hour_of_day, "dist", "n_follows", "n_unfollows"
    )
    assert collect_sorted(hourly_counts) == [
        (1, 0, 1, 0),
        (1, None, 1, 1),
        (23, 0, 1, 0),
    ]
