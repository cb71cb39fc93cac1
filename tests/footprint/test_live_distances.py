"""Test that a large batch of new edges scans the stored edges once, not once per BFS level."""

from hopgraph.sources.keyed_table import KeyedTable
from hopgraph.streaming.live_distances import LiveDistances
from tests import brute_force
from tests.graphs import collect_by_id, make_edges_df, make_messy_graph


def test_large_batches_scan_each_table_once(spark, tmp_path, monkeypatch, as_if_large):
    edges = make_messy_graph(5, n_vertices=60, n_edges=120)
    job = LiveDistances(spark, str(tmp_path), 1)
    scan_calls = []
    original_scan = KeyedTable.scan
    applied_edges = []
    monkeypatch.setattr(
        KeyedTable,
        "scan",
        lambda *args: scan_calls.append(args) or original_scan(*args),
    )
    for batch_id, batch in enumerate(
        [[(1, None), *edges[:20]], edges[20::2], edges[11::2]]
    ):
        scan_calls.clear()
        job.apply_batch(make_edges_df(spark, batch), batch_id)
        applied_edges += batch
        assert collect_by_id(job.read()) == brute_force.distances(
            brute_force.followers(applied_edges), 1
        )
        assert len(scan_calls) <= 2
