"""Block-based computation of dominators: the vertices on every path from a root to a vertex.

A vertex's strict dominators are the intersection of its reached predecessors' dominator sets,
each including the predecessor itself. A vertex propagates its set when first reached and whenever
the set shrinks (Allen and Cocke, 1972). Sets are intersected at every merge, so no set is larger
than its vertex's distance from the root.

Sets are stored as a ``Tally``. The root has key 0 and is in every set, so its weight is the number
of sets merged.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hopgraph.functions.runs import run_starts
from hopgraph.operators.blocks import Block, BlockGraph
from hopgraph.operators.tallies import Tally, chained, receive_tally, send_tally
from hopgraph.plans.materialize import materialize
from hopgraph.plans.packed import Inbox, Parcel

_SET_BYTES = 32


def compute_dominator_counts(edges: DataFrame, root: DataFrame) -> DataFrame:
    """Return ``(id, dist, n_guarded)`` per non-root dominator. ``root`` has at most one row."""
    with BlockGraph(edges, _SET_BYTES) as graph:
        converged = graph.repeat(
            graph.load(root, _start), partial(_refine_dominator_sets, graph.n_blocks)
        )
        counts = graph.step(converged.df, partial(_count_dominated, graph.n_blocks))
        dominators = materialize(
            graph.unload(counts, _emit_dominator_rows, "dist BIGINT, n_guarded BIGINT")
        )
    converged.discard()
    return dominators.df


def _start(block: Block, at: np.ndarray, _: pa.Table) -> Iterator[Parcel]:
    dominators = Tally(at, np.zeros_like(at), np.ones_like(at))
    yield block.keep("guards", (1, np.zeros(block.size, np.int32), dominators))
    yield from send_tally(block, dominators)


def _intersect_sets(sets: Tally) -> Tally:
    """Return the keys common to all sets that were summed at each vertex index."""
    starts = run_starts(sets.at)
    n_sets = np.repeat(sets.weight[starts], np.diff(starts, append=len(sets.at)))
    common = sets.where(sets.weight == n_sets)
    return common._replace(weight=np.ones_like(common.weight))


def _refine_dominator_sets(
    n_blocks: int, block: Block, inbox: Inbox
) -> Iterator[Parcel]:
    (hop, dist, previous), received = block.kept(inbox, "guards"), receive_tally(
        block, inbox
    )
    dominators = _intersect_sets(chained([previous, received]).summed())
    old_sizes, new_sizes = (
        np.bincount(sets.at, minlength=block.size) for sets in (previous, dominators)
    )
    dist = np.where(new_sizes > old_sizes, hop, dist)
    yield block.keep("guards", (hop + 1, dist, dominators))
    send_mask = (new_sizes != old_sizes) & (block.n_out > 0)
    senders = np.flatnonzero(send_mask)
    self_entries = Tally(
        senders, 1 + senders * n_blocks + block.number, np.ones_like(senders)
    )
    outgoing = chained(
        [dominators.where(send_mask[dominators.at]), self_entries]
    ).summed()
    yield from send_tally(block, outgoing, thin=_intersect_sets)


def _count_dominated(n_blocks: int, block: Block, inbox: Inbox) -> Iterator[Parcel]:
    _, dist, dominators = block.kept(inbox, "guards")
    yield block.keep("dist", dist)
    keys, counts = np.unique(dominators.key[dominators.key > 0] - 1, return_counts=True)
    indices, peers = np.divmod(keys, n_blocks)
    order = np.argsort(peers, kind="stable")
    for group in np.split(order, run_starts(peers[order]))[1:]:
        yield Parcel(peers[group[0]], "counts", (indices[group], counts[group]))


def _emit_dominator_rows(block: Block, inbox: Inbox) -> Iterator[dict[str, np.ndarray]]:
    n_dominated = np.zeros(block.size, np.int64)
    for indices, counts in inbox["counts"].values():
        n_dominated[indices] += counts
    indices = np.flatnonzero(n_dominated)
    yield {
        "id": indices,
        "dist": block.kept(inbox, "dist")[indices],
        "n_guarded": n_dominated[indices],
    }
