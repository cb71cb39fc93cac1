"""Block-based parallel edge relaxation for updating known distances."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hopgraph.operators import edges as E
from hopgraph.operators.blocks import Block, BlockGraph
from hopgraph.plans.materialize import Materialized, materialize
from hopgraph.plans.packed import Inbox, Parcel, CompressedInts

_INFINITE = np.iinfo(np.int32).max


def relax_distances(
    edges: DataFrame, known: DataFrame, candidates: DataFrame
) -> Materialized:
    """Return ``(id, dist)`` where ``candidates`` or edge relaxation improve on ``known``.

    Both inputs may have any number of ``(id, dist)`` rows per vertex; the minimum is used.
    """
    distances = known.selectExpr("id", "dist", "true AS is_known").union(
        candidates.selectExpr("id", "dist", "false")
    )
    with BlockGraph(E.with_vertices(edges, candidates)) as graph:
        converged = graph.repeat(graph.load(distances, _start), _relax)
        improved = materialize(
            graph.unload(converged.df, _emit_improved_rows, "dist BIGINT")
        )
    converged.discard()
    return improved


def _start(block: Block, at: np.ndarray, rows: pa.Table) -> Iterator[Parcel]:
    min_dists = np.full((2, block.size), _INFINITE, np.int32)
    is_known, hops = (
        rows[name].to_numpy().astype(np.int32) for name in ("is_known", "dist")
    )
    np.minimum.at(min_dists.ravel(), is_known * block.size + at, hops)
    (candidate_dist, known_dist), dist = min_dists, min_dists.min(axis=0)
    return _propagate_distances(
        block, dist, candidate_dist < known_dist, dist < _INFINITE
    )


def _relax(block: Block, inbox: Inbox) -> Iterator[Parcel]:
    previous_dist, is_improved = _load_distance_state(block, inbox)
    dist = block.receive(inbox, previous_dist, np.minimum)
    return _propagate_distances(
        block, dist, is_improved | (dist < previous_dist), dist < previous_dist
    )


def _propagate_distances(
    block: Block, dist: np.ndarray, is_improved: np.ndarray, is_active: np.ndarray
) -> Iterator[Parcel]:
    senders = np.flatnonzero(is_active & (block.n_out > 0))
    encoded = np.where(dist < _INFINITE, 2 * dist + 2 + is_improved, 0)
    yield block.keep("distances", CompressedInts(encoded), len(senders))
    if len(senders):
        yield from block.send(senders, dist[senders] + 1, np.minimum)


def _load_distance_state(block: Block, inbox: Inbox) -> tuple[np.ndarray, np.ndarray]:
    """Decode each vertex's distance and improved flag from one small integer (0 means infinite)."""
    encoded = block.kept(inbox, "distances").astype(np.int32)
    return np.where(encoded > 0, encoded // 2 - 1, _INFINITE), encoded % 2 > 0


def _emit_improved_rows(block: Block, inbox: Inbox) -> Iterator[dict[str, np.ndarray]]:
    dist, is_improved = _load_distance_state(block, inbox)
    yield {"id": np.flatnonzero(is_improved), "dist": dist[is_improved]}
