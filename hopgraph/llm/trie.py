"""A double-array trie for vectorized prefix matching at many positions in a text."""

from collections import defaultdict, deque
from collections.abc import Mapping

import numpy as np

_ALPHABET = 256


class DoubleArrayTrie:
    """A double-array trie (Aoe, 1989) that maps byte strings to non-negative integers.

    The child of ``node`` for ``byte`` is ``base[node] + byte``, provided that
    ``check[child] == node``. The root is node 0.
    """

    def __init__(self, entries: Mapping[bytes, int]) -> None:
        occupied = bytearray(b"\1") + bytes(2 * _ALPHABET)
        nodes = []
        queue = deque([(0, -1, 0, list(entries))])
        first_free = 0
        while queue:
            node, parent, depth, keys = queue.popleft()
            children, value, base = defaultdict(list), -1, 0
            for key in keys:
                if len(key) == depth:
                    value = entries[key]
                else:
                    children[key[depth]].append(key)
            if children:
                first_free = occupied.find(0, max(first_free, _ALPHABET))
                base = _find_free_base(occupied, sorted(children), first_free)
            for byte, child_keys in children.items():
                occupied[base + byte] = 1
                queue.append((base + byte, node, depth + 1, child_keys))
            occupied.extend(bytes(max(0, base + 3 * _ALPHABET - len(occupied))))
            nodes.append((node, base, parent, value))

        slots, *columns = np.array(nodes).T
        self._base, self._check, self._values = tables = np.full((3, len(occupied)), -1)
        tables[:, slots] = columns

    def prefixes(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and value of each key that is a prefix of ``data[start:limit]``."""
        matches = [np.empty((3, 0), np.int64)]
        nodes = np.zeros(len(starts), np.int64)
        ends = starts
        while len(starts):
            children = self._base.take(nodes) + data.take(ends, mode="clip")
            active = np.flatnonzero(
                (self._check.take(children) == nodes) & (ends < limits)
            )
            nodes = children.take(active)
            starts = starts.take(active)
            limits = limits.take(active)
            ends = starts + len(matches)
            values = self._values.take(nodes)
            matches.append(
                np.stack([starts, ends, values]).compress(values >= 0, axis=1)
            )
        return tuple(np.hstack(matches))


def _find_free_base(occupied: bytearray, labels: list[int], slot: int) -> int:
    """Return the first base that maps every label to a free slot at or after ``slot``."""
    while any(occupied[slot + label - labels[0]] for label in labels):
        slot = occupied.find(0, slot + 1)
    return slot - labels[0]
