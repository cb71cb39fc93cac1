"""A BM25 inverted index that evaluates batches of threshold queries with block-max WAND."""

import numpy as np

from hopgraph.llm.arrays import (
    chunks,
    find,
    list_sums,
    lengths_to_offsets,
    list_parent_indices,
    find_runs,
    concat_ranges,
)

# Limits the size of the (query, block) table and the number of block maxima gathered per batch.
_MAX_CELLS_PER_BATCH = 1 << 20
# Guards against rounding errors that would push an upper bound below the actual score.
_SCORE_TOLERANCE = 1e-7


class BlockMaxIndex:
    """An inverted index over fixed entries, each a non-empty sequence of 64-bit term hashes.

    A score is the BM25 score of an entry for a query's distinct terms, normalized by the entry's
    score for its own terms, so that one threshold works for entries of any length.

    Consecutive entries form blocks. The index stores each term's maximum impact overall, to select
    the WAND pivot (Broder et al., 2003), and per block, to skip blocks that cannot reach the
    threshold (Ding and Suel, 2011; Dimopoulos, Nepomnyachiy and Suel, 2013). Blocks are small
    because queries are long: a passage's common words alone would prevent pruning a large block.
    """

    def __init__(
        self,
        hashes: np.ndarray,
        lengths: np.ndarray,
        *,
        k1: float = 1.2,
        b: float = 0.75,
        block_size: int = 4,
    ) -> None:
        self._n_entries = len(lengths)
        self._block_size = block_size
        self._n_blocks = -(-len(lengths) // block_size)
        self._vocabulary, terms = np.unique(hashes, return_inverse=True)
        keys = terms * len(lengths) + list_parent_indices(lengths)
        self._postings, term_freq = np.unique(keys, return_counts=True)
        terms, entries = np.divmod(self._postings, len(lengths))

        list_starts, doc_freq = find_runs(terms)
        idf = np.log1p((len(lengths) - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = k1 * (1 - b + b * lengths / lengths.mean())
        weights = idf[terms] * term_freq * (k1 + 1) / (term_freq + length_norm[entries])
        self._impacts = weights / np.bincount(entries, weights)[entries]
        self._list_ends = list_starts + doc_freq
        self._term_max = np.maximum.reduceat(self._impacts, list_starts)

        block_starts, _ = find_runs(terms, entries // block_size)
        self._blocks = entries[block_starts] // block_size
        self._block_max = np.maximum.reduceat(self._impacts, block_starts)
        self._block_counts = np.bincount(terms[block_starts])
        self._block_offsets = lengths_to_offsets(self._block_counts)

    @property
    def n_terms(self) -> int:
        """The size of the vocabulary."""
        return len(self._vocabulary)

    def terms_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term ID for each hash, or -1 if it is out of vocabulary."""
        return find(self._vocabulary, hashes)

    def search(
        self, terms: np.ndarray, offsets: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query, entry and score of every hit that reaches a positive ``threshold``.

        The queries are a ragged array of distinct term IDs. Each has a cursor per term and a
        minimum entry ID, below which all entries have been scored or pruned. All queries advance
        in lockstep.
        """
        candidate_blocks = self._live_blocks(
            terms, offsets, threshold - _SCORE_TOLERANCE
        )
        queries = list_parent_indices(np.diff(offsets))
        min_entries = np.zeros(len(offsets) - 1, np.int64)
        results = [(min_entries[:0], min_entries[:0], np.empty(0))]
        active = np.arange(len(min_entries))
        while len(active):
            min_entries[active] = self._next_live(
                candidate_blocks, active, min_entries[active]
            )
            has_next = min_entries[queries] < self._n_entries
            queries = queries[has_next]
            terms = terms[has_next]
            cursors = np.searchsorted(
                self._postings, terms * self._n_entries + min_entries[queries]
            )
            has_next = cursors < self._list_ends[terms]
            queries = queries[has_next]
            terms = terms[has_next]
            cursors = cursors[has_next]
            entries = self._postings[cursors] - terms * self._n_entries
            order = np.argsort(queries * self._n_entries + entries)
            queries = queries[order]
            terms = terms[order]
            cursors = cursors[order]
            entries = entries[order]

            # The pivot is the first cursor where the cumulative upper bound reaches the threshold.
            starts, counts = find_runs(queries)
            bounds = np.append(0, np.cumsum(self._term_max[terms]))
            pivot_idx = (
                np.searchsorted(bounds, bounds[starts] + threshold - _SCORE_TOLERANCE)
                - 1
            )
            has_pivot = pivot_idx < starts + counts
            pivots = np.where(
                has_pivot, entries.take(pivot_idx, mode="clip"), self._n_entries
            )

            # Score a pivot once no cursor is behind it; otherwise advance those cursors to it.
            aligned = entries[starts] == pivots
            impacts = self._impacts[cursors] * (entries == np.repeat(pivots, counts))
            scores = np.add.reduceat(impacts, starts)
            active = queries[starts]
            hits = aligned & (scores >= threshold - _SCORE_TOLERANCE / 2)
            results.append((active[hits], pivots[hits], scores[hits]))
            min_entries[active] = pivots + aligned
        return tuple(np.concatenate(column) for column in zip(*results))

    def _live_blocks(
        self, terms: np.ndarray, offsets: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return sorted ``query * n_blocks + block`` keys whose bound reaches the threshold."""
        counts = self._block_counts[terms]
        query_counts = list_sums(counts, offsets)
        candidate_blocks = []
        for batch in chunks(query_counts + self._n_blocks, _MAX_CELLS_PER_BATCH):
            term_slice = slice(offsets[batch.start], offsets[batch.stop])
            indices = concat_ranges(
                self._block_offsets[terms[term_slice]], counts[term_slice]
            )
            row_offsets = np.repeat(
                np.arange(batch.stop - batch.start) * self._n_blocks,
                query_counts[batch],
            )
            bounds = np.bincount(
                row_offsets + self._blocks.take(indices), self._block_max.take(indices)
            )
            candidate_blocks.append(
                np.flatnonzero(bounds >= threshold) + batch.start * self._n_blocks
            )
        return np.concatenate([*candidate_blocks, [len(offsets) * self._n_blocks]])

    def _next_live(
        self, candidate_blocks: np.ndarray, queries: np.ndarray, min_entries: np.ndarray
    ) -> np.ndarray:
        """Advance each minimum entry ID into the next candidate block, or past the last entry."""
        bases = queries * self._n_blocks
        blocks = (
            candidate_blocks[
                np.searchsorted(
                    candidate_blocks, bases + min_entries // self._block_size
                )
            ]
            - bases
        )
        return np.clip(blocks * self._block_size, min_entries, self._n_entries)
