"""Verification of LSH candidate pairs within tiles, without materializing them as Spark rows.

A *profile* holds an item's band keys, odd sketch and full shingle set. A *tile* is either one
bounded group of profiles compared with each other, or two such groups compared across groups.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.llm.arrays import (
    distinct,
    list_sums,
    mix64,
    lengths_to_offsets,
    find_runs,
    concat_ranges,
)
from hopgraph.llm.minhash import MinHash
from hopgraph.llm.parcels import bucket_count
from hopgraph.llm.tasks import Columns, map_groups, materialize_step
from hopgraph.llm.texts import Texts
from hopgraph.plans.materialize import Materialized

PROFILE_SCHEMA = "bands BINARY, sketch BINARY, shingles BINARY"
# Tile sides: RIGHT rows are compared with LEFT rows, and BOTH rows with each other.
LEFT, BOTH, RIGHT = -1, 0, 1

_POOL_BYTES = 4 << 20


def compute_profiles(texts: Texts, scheme: MinHash) -> Columns:
    """Compute the ``PROFILE_SCHEMA`` columns for a batch of texts."""
    shingles, offsets = scheme.shingles(texts)
    signatures = scheme.sample(shingles, offsets)
    return {
        "bands": to_binary(scheme.band_keys(signatures)),
        "sketch": to_binary(scheme.odd_sketches(signatures)),
        "shingles": Texts(shingles.view(np.uint8), 8 * offsets).to_arrow(),
    }


def to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize a matrix of 64-bit words to a binary column with one value per row."""
    offsets = np.arange(len(matrix) + 1) * 8 * matrix.shape[1]
    return Texts(matrix.ravel().view(np.uint8), offsets).to_arrow()


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Deserialize a column produced by ``to_binary``. Requires at least one row."""
    return Texts.of(column).data.view(np.uint64).reshape(len(column), -1)


def link_tiles(seats: DataFrame, scheme: MinHash, size: int) -> Materialized:
    """Return enough verified ``(src, dst)`` edges to connect all similar items within each tile.

    Args:
        seats: tile assignments, with ``(tile, side, item, component, centrality)`` and the
            ``PROFILE_SCHEMA`` columns. Items already in the same component are not compared again.
        size: the size of ``seats`` in bytes, used to group small tiles into pools.
    """
    n_pools = bucket_count(seats.sparkSession, size, _POOL_BYTES)
    pooled = seats.select(
        F.pmod("tile", F.lit(n_pools)).alias("pool"),
        *(
            "tile",
            "side",
            "item",
            "component",
            "centrality",
            "bands",
            "sketch",
            "shingles",
        ),
    )
    return materialize_step(
        map_groups(
            pooled, "pool", lambda p: _link_pool(p, scheme), "src BIGINT, dst BIGINT"
        )
    )


def _link_pool(pool: pa.Table, scheme: MinHash) -> Columns:
    pool = pool.sort_by([("side", "ascending"), ("centrality", "descending")])
    sides = pool["side"].to_numpy()
    sketches = to_matrix(pool["sketch"])
    shingle_sets = _ShingleSets(pool)
    band_keys = to_matrix(pool["bands"]) ^ mix64(pool["tile"].to_numpy())[:, None]
    bucket_rows, starts, counts = _earlier_collisions(band_keys, sides)
    _, components = np.unique(pool["component"].to_numpy(), return_inverse=True)

    edges = []
    for row in np.flatnonzero(counts.any(axis=1)):
        candidates = bucket_rows[concat_ranges(starts[row], counts[row])]
        candidates = distinct(candidates[components[candidates] != components[row]])
        estimates = scheme.estimate(sketches[row], sketches[candidates])
        order = np.argsort(-estimates)
        candidates = candidates[order[estimates[order] >= scheme.lowest_estimate]]
        # Verify the top candidate first: a match lets us skip the rest of its component.
        for batch in (candidates[:1], candidates[1:]):
            batch = batch[components[batch] != components[row]]
            if not len(batch):
                continue
            for neighbor in batch[scheme.links(*shingle_sets.overlap(row, batch))]:
                if components[neighbor] != components[row]:
                    components[components == components[row]] = components[neighbor]
                    edges.append((row, neighbor))
    endpoints = pool["item"].to_numpy()[np.array(edges, np.int64).reshape(-1, 2)]
    return {"src": endpoints[:, 0].copy(), "dst": endpoints[:, 1].copy()}


def _earlier_collisions(
    band_keys: np.ndarray, sides: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices sorted by band key, and the candidate range for each row and band.

    Each range is a start and a count into the sorted indices. It covers the earlier rows in the
    same bucket that the row must be compared with.
    """
    order = np.argsort(band_keys.ravel(), kind="stable")
    bucket_rows = (order // band_keys.shape[1]).astype(np.int32)
    run_starts, run_lengths = find_runs(band_keys.ravel()[order])
    bucket_starts = np.repeat(run_starts, run_lengths)
    eligible_cumsum = lengths_to_offsets(sides[bucket_rows] != RIGHT)
    starts, counts = np.empty((2, band_keys.size), np.int64)
    starts[order] = bucket_starts
    counts[order] = (eligible_cumsum[:-1] - eligible_cumsum[bucket_starts]) * (
        sides[bucket_rows] != LEFT
    )
    return bucket_rows, starts.reshape(band_keys.shape), counts.reshape(band_keys.shape)


class _ShingleSets:
    """The shingle sets of a pool, dictionary-encoded for vectorized one-to-many comparison."""

    def __init__(self, pool: pa.Table) -> None:
        packed = Texts.of(pool["shingles"])
        shingles, self._elements = np.unique(
            packed.data.view(np.uint64), return_inverse=True
        )
        self._starts = packed.offsets // 8
        self._sizes = packed.lengths // 8
        self._marks = np.zeros(len(shingles), bool)

    def overlap(
        self, row: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of one row's set with each candidate's set."""
        shingle_ids = self._elements[self._starts[row] : self._starts[row + 1]]
        sizes = self._sizes[candidates]
        self._marks[shingle_ids] = True
        hits = self._marks.take(
            self._elements.take(concat_ranges(self._starts[candidates], sizes))
        )
        self._marks[shingle_ids] = False
        intersection_sizes = list_sums(hits, lengths_to_offsets(sizes))
        return intersection_sizes, len(shingle_ids) + sizes - intersection_sizes
