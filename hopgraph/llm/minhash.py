"""Word shingling, MinHash signatures, LSH band keys and odd sketches."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np

from hopgraph.llm.arrays import (
    GOLDEN_GAMMA,
    distinct_per_list,
    list_sums,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from hopgraph.llm.texts import Texts

_SKETCH_BITS_PER_SAMPLE = 4
# About one estimate in a million is this many standard deviations too low.
_SKETCH_MARGIN = 5.5


@dataclass(frozen=True)
class MinHash:
    """A MinHash LSH scheme for finding near-duplicate texts.

    Each text is represented by its set of ``shingle_words``-word shingles, with ASCII letters
    lowercased. A text with fewer words is a single shingle, and a text without words has none.

    Attributes:
        threshold: the minimum Jaccard similarity for linking two sets.
        samples: the number of hash functions, a multiple of 16.
        miss_rate: the maximum false negative rate of banding for a pair exactly at the threshold.
            The rate is far lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    samples: int = 256
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1 or self.samples % 16:
            raise ValueError(f"invalid settings: {self}")
        if not self.band_rows:
            raise ValueError(
                f"too few samples for this threshold and miss rate: {self}"
            )

    @cached_property
    def band_rows(self) -> int:
        """The maximum rows per band that satisfy ``miss_rate``, to minimize false positives."""
        row_counts = range(1, self.samples + 1)
        return max(
            (r for r in row_counts if self._suffice(r, self.samples // r)), default=0
        )

    @cached_property
    def bands(self) -> int:
        """The minimum number of bands that satisfies ``miss_rate``, given ``band_rows``."""
        return next(
            b for b in range(1, self.samples + 1) if self._suffice(self.band_rows, b)
        )

    @property
    def sketch_bits(self) -> int:
        """The length of an odd sketch in bits."""
        return _SKETCH_BITS_PER_SAMPLE * self.samples

    @cached_property
    def lowest_estimate(self) -> float:
        """The sketch estimate below which a pair is pruned without an exact comparison."""
        sampling_variance = self.threshold * (1 - self.threshold) / self.samples
        load = 8 * self.samples * (1 - self.threshold) / self.sketch_bits
        sketch_variance = (
            self.sketch_bits * (math.expm1(load) - load) / (4 * self.samples) ** 2
        )
        return (
            self.threshold
            - _SKETCH_MARGIN * math.sqrt(sampling_variance + sketch_variance)
            - 2 / self.samples
        )

    def shingles(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's shingle set as a ragged array of sorted 64-bit hashes."""
        words = texts.ascii_lower().words
        shingle_counts = np.maximum(words.counts - self.shingle_words + 1, 0)
        short_rows = np.flatnonzero((shingle_counts == 0) & (words.counts > 0))
        word_counts = words.counts[short_rows]
        positional_hashes = mix64(
            words.hashes[concat_ranges(words.offsets[short_rows], word_counts)]
            + mix64(concat_ranges(1, word_counts))
        )
        short_text_hashes = list_sums(
            positional_hashes, lengths_to_offsets(word_counts), np.uint64
        )
        hashes = np.insert(
            words.windows(self.shingle_words)[1],
            lengths_to_offsets(shingle_counts)[short_rows],
            short_text_hashes,
        )
        shingle_counts[short_rows] = 1
        return distinct_per_list(hashes, lengths_to_offsets(shingle_counts))

    def sample(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one MinHash signature row per set. Empty sets get all zeros."""
        non_empty = offsets[1:] > offsets[:-1]
        starts = offsets[:-1][non_empty]
        elements = (shingles >> 32).astype(np.uint32) | 1
        multipliers = mix64(np.arange(1, self.samples + 1)).astype(np.uint32) | 1
        minima = np.empty((self.samples, len(starts)), np.uint32)
        permuted = np.empty_like(elements)
        for multiplier, row in zip(multipliers, minima):
            np.minimum.reduceat(
                np.multiply(elements, multiplier, out=permuted), starts, out=row
            )
        signatures = np.zeros((len(non_empty), self.samples), np.uint32)
        signatures[non_empty] = minima.T
        return signatures

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute one 64-bit key per set and band. Sets that share a key are candidate pairs."""
        keys = np.tile(np.arange(self.bands, dtype=np.uint64), (len(signatures), 1))
        for row in range(self.band_rows):
            keys = (
                keys * GOLDEN_GAMMA
                + signatures[:, row * self.bands : (row + 1) * self.bands]
            )
        return mix64(keys)

    def odd_sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Build parity bitmaps, packed into 64-bit words, where each MinHash value flips one bit.

        Values shared by two signatures cancel in the XOR of their sketches, so every bit is used to
        measure the difference (Mitzenmacher, Pagh and Pham, 2014).
        """
        bit_positions = mix64(signatures + (np.arange(self.samples) << 32)) % np.uint64(
            self.sketch_bits
        )
        flat_indices = (
            bit_positions.astype(np.int64)
            + self.sketch_bits * np.arange(len(signatures))[:, None]
        )
        parity = (
            np.bincount(
                flat_indices.ravel(), minlength=len(signatures) * self.sketch_bits
            )
            & 1
        )
        return (
            np.packbits(parity.astype(bool))
            .view(np.uint64)
            .reshape(-1, self.sketch_bits // 64)
        )

    def estimate(self, sketches: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the popcount of the XOR of two sketches."""
        odd_fraction = (
            np.bitwise_count(sketches ^ other_sketches).sum(axis=-1) / self.sketch_bits
        )
        unsaturated = np.maximum(1 - 2 * odd_fraction, 1 / self.sketch_bits)
        return np.maximum(
            1 + self.sketch_bits / (4 * self.samples) * np.log(unsaturated), 0
        )

    def links(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        """Return which pairs meet the Jaccard threshold, using exact integer arithmetic."""
        return (
            self._ratio.denominator * intersection_sizes
            >= self._ratio.numerator * union_sizes
        )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _suffice(self, rows_per_band: int, n_bands: int) -> bool:
        return (1 - self.threshold**rows_per_band) ** n_bands <= self.miss_rate
