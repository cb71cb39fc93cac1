"""Build Burrows-Wheeler transforms of string collections and merge them without the source text.

Every string ends in a unique terminator, which sorts before all bytes and after the
terminators of earlier strings. A *row* is one suffix; the first rows contain only a terminator.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from hopgraph.llm.arrays import run_start_mask, lengths_to_offsets, find_runs

_SYMBOL_BITS = 9
_SEED_SYMBOLS = 4


@dataclass(frozen=True)
class BurrowsWheelerTransform:
    """The Burrows-Wheeler transform (BWT) of one shard.

    Attributes:
        last: for each row, the byte preceding its suffix.
        heads: for each string, the row of its full text. ``last`` is undefined at these rows.
    """

    last: np.ndarray
    heads: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, lengths: np.ndarray) -> BurrowsWheelerTransform:
        """Build the BWT of the strings concatenated in ``data``, using prefix doubling."""
        bounds = lengths_to_offsets(lengths + 1)
        positions = np.arange(bounds[-1])
        terminators = np.repeat(bounds[1:] - 1, lengths + 1)
        symbols = np.zeros(len(positions), np.int16)
        symbols[positions != terminators] = data.astype(np.int16) + 1

        keys = symbols.astype(np.int64)
        for offset in range(1, _SEED_SYMBOLS):
            keys <<= _SYMBOL_BITS
            keys |= symbols.take(np.minimum(positions + offset, terminators))
        order, keys = _stable_sort(keys)
        # Each round sorts only the rows that are still tied and have not reached their terminator.
        ranks = np.empty_like(positions)
        rows = positions
        suffixes = order
        depth = _SEED_SYMBOLS
        while True:
            starts, sizes = find_runs(keys)
            ranks[suffixes] = current_ranks = np.repeat(rows.take(starts), sizes)
            tied = np.repeat(sizes > 1, sizes) & (
                suffixes + depth <= terminators.take(suffixes)
            )
            if not len(tied := np.flatnonzero(tied)):
                break
            rows = rows.take(tied)
            suffixes = suffixes.take(tied)
            permutation, keys = _stable_sort(
                current_ranks.take(tied) * len(ranks) + ranks.take(suffixes + depth)
            )
            order[rows] = suffixes = suffixes.take(permutation)
            depth *= 2
        ranks[order] = positions
        return cls((symbols.take(order - 1) - 1).astype(np.uint8), ranks[bounds[:-1]])

    def first_and_next(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's first byte plus one (0 for a terminator) and its successor row.

        This inverts the last-to-first (LF) mapping with a single counting sort.
        """
        symbols = self.last.astype(np.uint16) + 1
        symbols[self.heads] = 0
        next_rows = np.argsort(symbols, kind="stable")
        first_symbols = symbols.take(next_rows)
        next_rows[: len(self.heads)] = np.arange(len(self.heads))
        return first_symbols, next_rows


class Interleave:
    """The order in which the rows of several BWTs interleave in their merged BWT.

    The interleave starts as the concatenation of the shards and is refined in passes, following
    Holt and McMillan (2014). Rows with equal prefixes so far form a block. Their method advances
    one symbol per pass; here each pass doubles the depth by pairing each row's block with the block
    of the row that many symbols ahead. Each shard is already sorted by these pairs, so a pass only
    merges sorted runs. The blocks of all passes yield the longest common prefix (LCP) lengths
    (Egidi and Manzini, 2017).

    Rows and strings are both numbered consecutively across shards.

    Attributes:
        order: all rows, sorted by at least their first ``depth`` symbols.
        heads: for each string, the row of its full text.
        following: for each row, the row of its suffix without the first symbol.
    """

    def __init__(self, shards: Sequence[BurrowsWheelerTransform], depth: int) -> None:
        bases = lengths_to_offsets([len(shard.last) for shard in shards])
        shard_symbols, shard_next_rows = zip(
            *(shard.first_and_next() for shard in shards)
        )
        self.depth = depth
        self.heads = np.concatenate(
            [shard.heads + base for shard, base in zip(shards, bases)]
        )
        self.following = np.concatenate(
            [rows + base for rows, base in zip(shard_next_rows, bases)]
        )

        first_symbols = np.concatenate(shard_symbols)
        blocks = first_symbols.astype(np.int32) + len(self.heads)
        blocks[first_symbols == 0] = np.arange(len(self.heads))
        self._passes, step, jump_table = [], 1, self.following
        while True:
            self._passes.append((step, blocks, jump_table))
            pairs = blocks.astype(np.int64) << 32 | blocks.take(jump_table)
            # For 64-bit keys the stable sort is a natural merge of the runs, one per shard.
            self.order = np.argsort(pairs, kind="stable")
            step *= 2
            if step > depth:
                break
            blocks = np.empty_like(blocks)
            blocks[self.order] = np.cumsum(
                run_start_mask(pairs.take(self.order)), dtype=np.int32
            )
            jump_table = jump_table.take(jump_table)

    def leading_rows(self, counts: np.ndarray) -> np.ndarray:
        """Return the rows of each string's first ``counts`` suffixes. Counts must be positive."""
        offsets = lengths_to_offsets(counts)
        rows = np.empty(offsets[-1], np.int64)
        positions = offsets[:-1]
        ends = offsets[1:]
        cursors = self.heads
        while len(positions):
            rows[positions] = cursors
            has_next = positions + 1 < ends
            positions = positions[has_next] + 1
            ends = ends[has_next]
            cursors = self.following[cursors[has_next]]
        return rows

    def common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length in bytes, capped at ``depth``, for each pair of distinct rows."""
        lengths = np.zeros(len(left), np.int64)
        for step, blocks, jump_table in reversed(self._passes):
            same_block = blocks.take(left) == blocks.take(right)
            lengths += step * same_block
            left = np.where(same_block, jump_table.take(left), left)
            right = np.where(same_block, jump_table.take(right), right)
        return np.minimum(lengths, self.depth)

    def intervals(self, rows: np.ndarray) -> np.ndarray:
        """Assign interval IDs so that rows sharing a ``depth``-byte prefix get the same ID."""
        input_indices = np.full(len(self.order), -1, np.int32)
        input_indices[rows] = np.arange(len(rows))
        sort_order = input_indices.take(self.order)
        sort_order = sort_order[sort_order >= 0]
        sorted_rows = rows.take(sort_order)
        # The last pass resolves most neighbors: they differ before ``depth`` or match beyond it.
        _, blocks, jump_table = self._passes[-1]
        is_start = run_start_mask(blocks.take(sorted_rows))
        unresolved = np.flatnonzero(
            ~is_start & run_start_mask(blocks.take(jump_table.take(sorted_rows)))
        )
        is_start[unresolved] = (
            self.common_prefixes(sorted_rows[unresolved - 1], sorted_rows[unresolved])
            < self.depth
        )
        interval_ids = np.empty(len(rows), np.int64)
        interval_ids[sort_order] = np.cumsum(is_start) - 1
        return interval_ids


def _stable_sort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort non-negative keys and return the sort indices and the sorted keys."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return order, keys[order]
    # Packing the index into the low bits allows a plain vectorized sort, several times faster.
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1), packed >> index_bits
