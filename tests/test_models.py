"""Tests for model quality on held-out data and for leakage of that data into training."""

import json
import math
import random
import statistics

import numpy as np
import pytest

from hopgraph.models import distance_model, home_area, spam
from hopgraph.sources.tables import read_table, read_tables
from tests import brute_force
from tests.graphs import (
    collect_by_id,
    make_edges_df,
    make_df,
    make_sources_df,
    read_table_rows,
)


def test_spam_scores(spark, medium_dir, tmp_path):
    tables = read_tables(spark, medium_dir, "accounts", "follows", "search_sources")
    result = spam.spam_scores(*tables, str(tmp_path / "out"))
    scores = collect_by_id(result.rows)
    labels = {row[0]: row[-1] for row in read_table_rows(medium_dir, "accounts")}
    assert scores.keys() == labels.keys()
    assert all(
        is_held_out == (account_id % 5 == 0) and 0 <= score <= 1
        for account_id, (is_held_out, score) in scores.items()
    )
    held_out = [
        (score, labels[account_id])
        for account_id, (is_held_out, score) in scores.items()
        if is_held_out
    ]
    labeled_scores = [(score, label) for score, label in held_out if label is not None]
    auc = brute_force.area_under_roc(labeled_scores)
    assert auc >= 0.85
    assert (tmp_path / "out/model").is_dir()
    saved_metrics = json.loads((tmp_path / "out/quality.json").read_text())
    assert saved_metrics == result.quality == {"held_out_auc": pytest.approx(auc)}


def test_models_handle_no_usable_training_data(spark, tmp_path):
    edges = make_edges_df(spark, [(5, None), (6, 6)])
    sources = make_sources_df(spark)
    accounts = make_df(
        spark, [(5, "a", None, None, True), (6, None, None, None, None)], "accounts"
    )
    requests = make_df(
        spark, [(1, 5, 6), (2, 5, 5), (3, 7, 7), (4, None, 5)], "distance_requests"
    )
    scores = spam.spam_scores(accounts, edges, sources, str(tmp_path / "a"))
    areas = home_area.infer_home_areas(accounts, edges, str(tmp_path / "b"))
    metrics = distance_model.train_distance_model(edges, sources, str(tmp_path / "c"))
    distances = distance_model.estimate_distances(str(tmp_path / "c"), requests)
    assert metrics == {"held_out_mean_absolute_error": None}
    assert collect_by_id(scores.rows) == {5: (True, 0.5), 6: (False, 0.5)}
    assert collect_by_id(areas.rows) == {5: (True, None), 6: (False, None)}
    assert collect_by_id(distances) == {1: 1, 2: 0, 3: None, 4: None}
