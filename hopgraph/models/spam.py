"""Score accounts for spam using graph features."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hopgraph.filesystem import require_path_absent
from hopgraph.models.classifier import fit_and_score
from hopgraph.models.features import DEGREE_FEATURES, degree_features_sql
from hopgraph.models.quality import Evaluated, held_out_sql
from hopgraph.operators import edges as E
from hopgraph.operators.blocks import Block, BlockGraph
from hopgraph.operators.hop_tables import UNREACHED, hop_table, search_blocks
from hopgraph.plans.packed import Inbox, Parcel

_NEIGHBORS = ("followed", "followers")
_PROXIMITY_FEATURES = {"from_trusted": E.FORWARD, "to_trusted": E.BACKWARD}
_FEATURES = [
    *DEGREE_FEATURES,
    *(f"{name}_{feature}" for name in _NEIGHBORS for feature in DEGREE_FEATURES),
    *_PROXIMITY_FEATURES,
]


def spam_scores(
    accounts: DataFrame, edges: DataFrame, trusted: DataFrame, output_dir: str
) -> Evaluated:
    """Train on the ``is_spam`` labels and return ``(account_id, held_out, score)`` per account.

    The features are an account's own degrees, the mean degrees of its followers and of the accounts
    it follows, and its proximity to and from the ``trusted`` sources. A null label means unlabeled.
    """
    require_path_absent(edges.sparkSession, output_dir)
    labels = accounts.selectExpr(
        "account_id AS id",
        f"{held_out_sql('account_id')} AS held_out",
        "is_spam AS label",
    )
    starts = trusted.selectExpr("source_id AS id", "0 AS lane", E.IN_BOTH_DIRECTIONS)
    graph_edges = E.with_vertices(edges, starts)
    with BlockGraph(
        graph_edges, 8 * len(DEGREE_FEATURES), reversible=True, mutual=True
    ) as graph:
        search_results = search_blocks(
            graph, starts, dict.fromkeys(_PROXIMITY_FEATURES.values(), 1)
        )
        own_features = graph.load(
            graph.degrees(), _store_own_features, *degree_features_sql()
        )
        messages = graph.step(
            own_features, _send_features_to_neighbors, turned=True
        ).union(search_results)
        schema = ", ".join(f"{feature} DOUBLE" for feature in _FEATURES)
        features_df = graph.unload(messages, _feature_rows, schema).hint("merge")
        examples = labels.join(features_df, "id", "left").fillna(0.0, _FEATURES)
        scored = fit_and_score(examples, _FEATURES, output_dir)
    scores = scored.rows.selectExpr("id AS account_id", "held_out", "score")
    return Evaluated(scores, scored.quality)


def _store_own_features(
    block: Block, _: np.ndarray, vertices: pa.Table
) -> Iterator[Parcel]:
    yield block.keep(
        "own", {feature: vertices[feature].to_numpy() for feature in DEGREE_FEATURES}
    )


def _send_features_to_neighbors(block: Block, inbox: Inbox) -> Iterator[Parcel]:
    own_features = block.kept(inbox, "own")
    vertex_indices = np.arange(block.size)
    yield block.keep("own", own_features)
    for name, oriented_block in zip(_NEIGHBORS, (block, block.kept(inbox, "turned"))):
        for feature, values in own_features.items():
            yield from oriented_block.send(
                vertex_indices, values, np.add, f"{name}_{feature}"
            )


def _feature_rows(block: Block, inbox: Inbox) -> Iterator[dict[str, np.ndarray]]:
    """Yield the feature columns for the block's vertices.

    Proximity is ``1 / (1 + hops)``. A feature is 0 if the neighbors or path it needs do not exist.
    """
    columns = {"id": np.arange(block.size), **block.kept(inbox, "own")}
    for name, oriented_block in zip(_NEIGHBORS, (block, block.turned())):
        for feature in DEGREE_FEATURES:
            total = oriented_block.receive(
                inbox, np.zeros(block.size), np.add, f"{name}_{feature}"
            )
            columns[f"{name}_{feature}"] = total / np.maximum(oriented_block.n_in, 1)
    for name, direction in _PROXIMITY_FEATURES.items():
        [hops] = hop_table(block, inbox, direction)
        columns[name] = np.divide(
            1, 1.0 + hops, out=np.zeros(block.size), where=hops != UNREACHED
        )
    yield columns
