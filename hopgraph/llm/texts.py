"""Batches of texts represented as flat arrays of bytes, code points, words and lines."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from hopgraph.llm.arrays import (
    GOLDEN_GAMMA,
    list_sums,
    mix64,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    window_hashes,
)

SPACE = 0x20
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(blocks[starts] & _LOW_BYTES[np.minimum(lengths, 8)])
    long_rows = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_rows] - 1) // 8
    rows = np.repeat(long_rows, n_tail_blocks)
    byte_offsets = 8 * concat_ranges(1, n_tail_blocks)
    tail_blocks = (
        blocks[starts[rows] + byte_offsets]
        & _LOW_BYTES[np.minimum(lengths[rows] - byte_offsets, 8)]
    )
    tail_hashes = mix64(
        mix64(tail_blocks) + byte_offsets.astype(np.uint64) * GOLDEN_GAMMA
    )
    hashes[long_rows] += list_sums(
        tail_hashes, lengths_to_offsets(n_tail_blocks), np.uint64
    )
    return hashes + lengths.astype(np.uint64) * GOLDEN_GAMMA


class Texts:
    """A batch of texts stored as concatenated UTF-8 bytes. Nulls are treated as empty texts.

    Attributes:
        data: the concatenated bytes.
        offsets: the start offset of each text in ``data``, followed by the end of the last text.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.data, self.offsets = data, offsets

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray | list) -> Texts:
        """Create a batch from an Arrow column or a list of strings or byte strings."""
        if isinstance(column, list):
            column = pa.array(column, pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        array = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    @classmethod
    def from_code_points(cls, code_points: np.ndarray, offsets: np.ndarray) -> Texts:
        """Create a batch by encoding a ragged array of code points as UTF-8."""
        decoded = code_points.astype("<u4", copy=False).tobytes().decode("utf-32-le")
        bounds = offsets.tolist()
        return cls.of(
            [decoded[start:end].encode() for start, end in zip(bounds, bounds[1:])]
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_strings(self) -> pa.Array:
        """Convert the texts to an Arrow string array, replacing invalid UTF-8 with U+FFFD."""
        texts = self.to_arrow().to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def take(self, indices: np.ndarray) -> Texts:
        """Select the texts at the given indices."""
        return Texts.of(self.to_arrow().take(indices))

    def ascii_lower(self) -> Texts:
        """Return the texts with A-Z converted to lowercase."""
        return Texts(
            self.data | (self.between("A", "Z").view(np.uint8) << 5), self.offsets
        )

    def between(self, low: str, high: str) -> np.ndarray:
        """Return a mask of the bytes within an inclusive ASCII range."""
        return self.data - np.uint8(ord(low)) <= ord(high) - ord(low)

    def among(self, characters: bytes) -> np.ndarray:
        """Return a mask of the bytes that match any of ``characters``."""
        mask = np.zeros(len(self.data), bool)
        for character in characters:
            mask |= self.data == character
        return mask

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return list_sums(mask, self.offsets)

    def split(self, mask: np.ndarray) -> Tokens:
        """Tokenize each text into maximal runs of bytes selected by ``mask``."""
        is_boundary = np.ones(len(mask) + 1, bool)
        is_boundary[1:-1] = mask[1:] != mask[:-1]
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & mask)
        ends = np.flatnonzero(is_boundary[1:] & mask) + 1
        return Tokens(self.data, starts, ends, np.searchsorted(starts, self.offsets))

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each text."""
        return np.diff(self.offsets)

    @cached_property
    def in_word(self) -> np.ndarray:
        """A mask of the bytes that are not ASCII whitespace."""
        return (self.data != SPACE) & ~self.between("\t", "\r")

    @cached_property
    def starts_character(self) -> np.ndarray:
        """A mask of the bytes that start a code point."""
        return self.data & 0xC0 != 0x80

    @property
    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """The decoded code points and each text's offset into them. Requires valid UTF-8."""
        code_points = np.frombuffer(
            self.data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        return code_points, lengths_to_offsets(self.count(self.starts_character))

    @cached_property
    def words(self) -> Tokens:
        """The tokens delimited by ASCII whitespace."""
        return self.split(self.in_word)

    @cached_property
    def lines(self) -> Tokens:
        """The non-empty lines, delimited by line feeds."""
        return self.split(self.data != ord("\n"))


@dataclass
class Tokens:
    """Token byte ranges in a batch. The tokens of text ``i`` start at index ``offsets[i]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return list_parent_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each token."""
        return hash_ranges(self.data, self.starts, self.ends - self.starts)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the tokens selected by ``mask`` in each text."""
        return list_sums(mask, self.offsets)

    def contain(self, byte_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the tokens that contain a byte selected by ``byte_mask``.

        ``byte_mask`` must be false for all bytes between tokens.
        """
        return np.logical_or.reduceat(byte_mask, self.starts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first token index and hash of every ``width``-token window within a text."""
        window_starts = concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - width + 1, 0)
        )
        return window_starts, window_hashes(self.hashes, width)[window_starts]


class CharacterMap:
    """Applies a per-character function to code point arrays, caching results in a lookup table."""

    _UNSEEN = -(1 << 31)

    def __init__(self, function: Callable[[str], int]) -> None:
        self._function = function
        self._table = np.empty(0, np.int32)

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        n_missing = int(code_points.max(initial=0)) + 1 - len(self._table)
        if n_missing > 0:
            self._table = np.pad(
                self._table, (0, n_missing), constant_values=self._UNSEEN
            )
        mapped = self._table.take(code_points)
        if mapped.min(initial=0) != self._UNSEEN:
            return mapped
        for code_point in np.unique(code_points[mapped == self._UNSEEN]).tolist():
            self._table[code_point] = self._function(chr(code_point))
        return self._table.take(code_points)
