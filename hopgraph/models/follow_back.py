"""Predict which one-way follows will be reciprocated."""

from pyspark.sql import DataFrame

from hopgraph.filesystem import require_path_absent
from hopgraph.models.classifier import fit_and_score
from hopgraph.models.features import degree_features_sql
from hopgraph.models.quality import Evaluated, held_out_sql
from hopgraph.operators import edges as E
from hopgraph.operators.events import valid_events
from hopgraph.operators.one_way import one_way_follows

_EDGE_KEY = ["src", "dst"]


def follow_back_scores(
    edges: DataFrame, events: DataFrame, output_dir: str
) -> Evaluated:
    """Return ``(src, dst, held_out, returned, score)`` for each edge with no reverse edge.

    ``returned`` is true if ``events`` contains a follow in the opposite direction. Features are
    derived only from ``edges``: both endpoints' degrees and follow-back rates, and their common
    neighbors.
    """
    require_path_absent(edges.sparkSession, output_dir)
    reversed_follows = E.reverse_edges(
        valid_events(events).where("kind = 'follow'").select(*_EDGE_KEY)
    )
    one_way = one_way_follows(edges, marked=reversed_follows)
    examples = one_way.df.selectExpr(
        *_EDGE_KEY,
        *degree_features_sql("src_"),
        *degree_features_sql("dst_"),
        "log1p(n_common) AS log_common",
        "IF(n_common > 0, 1D, 0D) AS has_common",
        "is_marked AS label",
        f"{held_out_sql('src')} AS held_out",
    )
    feature_cols = [
        name
        for name in examples.columns
        if name not in (*_EDGE_KEY, "label", "held_out")
    ]
    scored = fit_and_score(examples, feature_cols, output_dir)
    one_way.discard()
    scores = scored.rows.selectExpr(
        *_EDGE_KEY, "held_out", "label AS returned", "score"
    )
    return Evaluated(scores, scored.quality)
