"""Test that training pair features are computed in the partitions that store their distances."""

from hopgraph.models.distance_model import train_distance_model
from tests.graphs import make_dense_graph, make_edges_df, make_sources_df


def test_training_pairs_are_not_shuffled(spark, tmp_path, all_shuffle_bytes):
    edges = make_dense_graph(3_000, 6)
    sources_df = make_sources_df(spark, *(src for src, _ in edges[:240:6]))
    metrics = train_distance_model(
        make_edges_df(spark, edges), sources_df, f"{tmp_path}/model"
    )
    assert all_shuffle_bytes() / (3_000 * 40) < 15
    assert metrics["held_out_mean_absolute_error"] < 1
