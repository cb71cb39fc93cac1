"""Tests for incrementally updated tables and resumable jobs."""

import itertools
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hopgraph import filesystem
from hopgraph.jobs.distance_tables import DistanceTable, SourceDistanceTable
from hopgraph.jobs.edge_store import EdgeStore
from hopgraph.jobs.resumable_search import resumable_search
from hopgraph.jobs.state_store import StateStore
from hopgraph.plans.materialize import materialize
from hopgraph.plans.sizes import HOT_KEY_SETTING
from hopgraph.sources import keyed_table
from hopgraph.sources.keyed_table import KeyedTable
from hopgraph.sources.versions import VersionStore
from tests.graphs import (
    EDGES_WITH_SINKS,
    collect_by_id,
    make_edges_df,
    get_file_mtimes,
    make_df,
    collect_sorted,
    make_sources_df,
)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "table")


def counts(spark, *rows):
    return make_df(spark, rows, "id STRING, n BIGINT")


def test_upserts_and_deletes_with_nullable_keys(spark, root, at_any_size):
    table = KeyedTable(spark, root, ["id"])
    table.commit(counts(spark, ("a", 1), ("b", 2), (None, 3)))
    table.commit(counts(spark, ("a", 0), ("c", 4), (None, 5)), delete_where="n = 0")
    assert collect_by_id(table.read()) == {"b": 2, "c": 4, None: 5}
    table.commit(counts(spark, ("a", 6), ("c", 7)))
    assert collect_by_id(KeyedTable(spark, root, ["id"]).read()) == {
        "a": 6,
        "b": 2,
        "c": 7,
        None: 5,
    }


def test_batch_replay_is_idempotent_across_compaction(spark, root, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_SETS", 2)
    for batch_id in (0, 0, 1, 3, 3, 1, 2):
        deltas = counts(spark, ("a", 1), ("b", (-1) ** batch_id))
        KeyedTable(spark, root, ["id"]).add_counts(deltas, batch_id)
    current = KeyedTable(spark, root, ["id"]).read()
    assert collect_by_id(current) == {"a": 4}
    assert not any("version-00000" in file for file in current.inputFiles())


@pytest.fixture
def bucketed(spark, root, configure):
    """Return a table of 20,000 rows in ten buckets, with one small change set."""
    configure(HOT_KEY_SETTING, "50")
    KeyedTable(spark, root, ["id"]).commit(
        spark.range(20_000).withColumn("n", F.lit(0))
    )
    KeyedTable(spark, root, ["id"]).commit(spark.range(8).withColumn("n", F.lit(1)))
    return KeyedTable(spark, root, ["id"])


def get_snapshot_subplan(df, capsys):
    """Return the physical plan from the snapshot scan up to the join that consumes it."""
    capsys.readouterr()
    df.explain()
    plan = capsys.readouterr().out
    scan_end = plan.index("\n", plan.index("Bucketed: true"))
    return plan[plan.rindex("Join", 0, scan_end) : scan_end]


def test_small_batch_lookup_prunes_buckets(spark, bucketed, capsys):
    result = bucketed.lookup(materialize(make_df(spark, [(7,)], "id INT")))
    assert "SelectedBucketsCount: 1 out of 10" in get_snapshot_subplan(result, capsys)
    assert collect_by_id(result) == {7: 1}


def test_large_batch_does_not_shuffle_snapshot(spark, bucketed, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    matched_df = bucketed.lookup(materialize(spark.range(5_000)))
    for result, n_rows in [(matched_df, 5_000), (bucketed.read(), 20_000)]:
        assert "Exchange" not in get_snapshot_subplan(result, capsys)
        assert collect_sorted(result.selectExpr("count(1)", "sum(n)")) == [(n_rows, 8)]
    assert spark.catalog.listTables() == []


def test_small_change_sets_are_compacted_without_rewriting_snapshot(
    spark, bucketed, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_SETS", 2)
    for key in range(4):
        bucketed.commit(
            make_df(spark, [(key, 0)], "id BIGINT, n INT"), delete_where="true"
        )
    current = bucketed.read()
    assert collect_sorted(current.selectExpr("count(1)", "sum(n)")) == [(19_996, 4)]
    version_dirs = {Path(file).parent.name for file in current.inputFiles()}
    assert len(version_dirs) == 2 and "version-00000" in version_dirs


def test_restart_finds_latest_version_without_reading_all_markers(
    spark, root, monkeypatch
):
    writer = VersionStore(spark, root, "v")
    read_json = filesystem.read_json
    read_counter = itertools.count()
    for version in range(100):
        writer.seal(version, writer.free_path(version))
    monkeypatch.setattr(
        filesystem, "read_json", lambda *args: (next(read_counter), read_json(*args))[1]
    )
    assert VersionStore(spark, root, "v").latest().number == 99
    assert next(read_counter) < 15


def test_failed_commit_leaves_table_readable(spark, root):
    table = KeyedTable(spark, root, ["id"])
    table.commit(counts(spark, ("a", 1)))
    failing_df = spark.range(4).select(
        F.lit("a").alias("id"), F.expr("10 div (3 - id) AS n")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.commit(failing_df)
    assert collect_by_id(table.read()) == {"a": 1}
    table.commit(counts(spark, ("a", 2)))
    assert collect_by_id(table.read()) == {"a": 2}


def test_merge_is_atomic_and_idempotent(spark, root, monkeypatch):
    store = StateStore(spark, root)
    store.create(make_df(spark, [("a", 5, "BLACK", ["b"])], "vertex_states"))
    candidate_rows = [("a", 2, "GRAY"), ("a", None, "GRAY"), ("b", 7, "GRAY")]
    candidates = make_df(spark, candidate_rows, "candidates")
    with monkeypatch.context() as patched, pytest.raises(AttributeError):
        patched.delattr(VersionStore, "seal")
        store.merge(candidates)
    assert collect_by_id(store.state()) == {"a": (5, "BLACK", ["b"])}
    for _ in range(2):
        store.merge(candidates)
        assert collect_by_id(store.state()) == {
            "a": (2, "BLACK", ["b"]),
            "b": (7, "GRAY", []),
        }


def test_late_follow_event_does_not_restore_deleted_edge(spark, root):
    early, late = (datetime(2024, 3, day, tzinfo=UTC) for day in (4, 5))
    first_batch = make_df(
        spark, [(1, 1, 2, "unfollow", late), (2, 1, 3, "mute", late)], "follow_events"
    )
    second_batch = make_df(
        spark, [(3, 1, 2, "follow", early), (4, 1, 4, "follow", early)], "follow_events"
    )
    store = EdgeStore(spark, root)
    store.create(make_edges_df(spark, [(1, 2), (1, 3), (1, 3), (1, None)]))
    for batch_id, batch in [
        (0, first_batch),
        (0, first_batch),
        (1, second_batch),
        (2, second_batch),
    ]:
        store.apply(batch, batch_id)
    assert collect_by_id(store.edges().selectExpr("dst", "followed_at IS NULL")) == {
        3: True,
        4: False,
    }
    assert collect_sorted(
        spark.read.parquet(f"{root}/rejected/*").select("event_id")
    ) == [(2,)]


def test_refreshed_table_matches_full_recompute(spark, root):
    table = DistanceTable(spark, root)
    table.refresh(make_edges_df(spark, [(1, 2), (2, 3), (1, 4), (1, 6)]), 1)
    updated_edges = make_edges_df(spark, [(1, 3), (3, 2), (3, 5), (1, 6)])
    assert collect_by_id(table.refresh(updated_edges, 1)) == {
        2: (1, 2, "farther"),
        3: (2, 1, "closer"),
        4: (1, None, "lost"),
        5: (None, 2, "gained"),
    }
    assert collect_by_id(table.refresh(updated_edges, 1)) == {}
    assert collect_by_id(table.read()) == {1: 0, 2: 2, 3: 1, 5: 2, 6: 1}


def test_refreshing_source_overwrites_only_its_rows(spark, root):
    table = SourceDistanceTable(spark, root)
    table.refresh(
        make_edges_df(spark, [(1, 2), (2, 3), (5, 6)]), make_sources_df(spark, 1, 2, 5)
    )
    table.refresh(make_edges_df(spark, [(1, 3), (2, 9)]), make_sources_df(spark, 1, 5))
    assert collect_sorted(table.read()) == [(1, 1, 0), (1, 3, 1), (2, 2, 0), (2, 3, 1)]


@pytest.mark.parametrize("stop_after", [0, 2, 9])
def test_resumed_search_matches_uninterrupted_search(spark, root, stop_after):
    edges = make_edges_df(spark, EDGES_WITH_SINKS)
    assert (resumable_search(edges, 7, root, stop_after=stop_after) is None) == (
        stop_after < 4
    )
    committed_mtimes = get_file_mtimes(root)
    # Simulate a partial write: the next round's directory has a corrupt file and no commit marker.
    partial_dir = Path(root, f"round-{stop_after + 1:05d}")
    partial_dir.mkdir()
    (partial_dir / "part-0.parquet").write_text("garbage")

    expected = {7: 0, 1: 1, 8: 1, 2: 2, 3: 2, 4: 3}
    assert collect_by_id(resumable_search(edges, 7, root)) == {
        vertex: (dist, "BLACK", 1 if dist <= stop_after else 2)
        for vertex, dist in expected.items()
    }
    assert committed_mtimes.items() <= get_file_mtimes(root).items()
    with pytest.raises(ValueError, match="source"):
        resumable_search(edges, 1, root)
