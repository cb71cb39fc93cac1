"""Array helpers for runs of equal keys, for use inside tasks."""

import itertools
from collections.abc import Iterator

import numpy as np


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins."""
    is_first = np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_first)


def sort_and_group_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts rows by two keys, and where in it each run of equal pairs begins."""
    order, n_rows = np.argsort(second), len(first)
    ranks = np.unique(first, return_inverse=True)[1]
    order = order[np.sort(ranks[order] * n_rows + np.arange(n_rows)) % max(n_rows, 1)]
    is_first = np.zeros(n_rows, bool)
    for keys in (first, second):
        is_first[run_starts(keys[order])] = True
    return order, np.flatnonzero(is_first)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The positions in several ranges, one range after another."""
    return np.repeat(starts - (lengths.cumsum() - lengths), lengths) + np.arange(
        lengths.sum()
    )


def find_sorted_indices(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The position of each wanted value among the sorted ``keys``, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def split_by_cost(costs: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges that each cost less than ``limit``, apart from their last item."""
    return itertools.pairwise(
        [*run_starts((costs.cumsum() - costs) // limit), len(costs)]
    )
