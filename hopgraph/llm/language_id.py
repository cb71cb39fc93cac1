"""Language identification by kernel ridge regression on a string kernel.

The kernel is the blended spectrum presence kernel (Ionescu, Popescu and Cahill, 2014): the number
of distinct character n-grams, up to a maximum length, that two texts share, normalized so that
self-similarity is 1. N-grams are hashed into a fixed number of features.

The regression uses a Nystrom approximation over a few landmark texts, with one column of
one-vs-rest coefficients per language. The normal equations are accumulated on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.llm.arrays import list_sums
from hopgraph.llm.tasks import (
    Columns,
    add_computed_columns,
    map_batches,
    materialize_step,
    iter_text_slices,
    sanitize_utf8,
)
from hopgraph.llm.texts import SPACE, CharacterMap, Texts
from hopgraph.plans.scratch import scratch_scope

UNDETERMINED = "und"

_BLOCK_ROWS = 32
_TRAINING_TASKS = 12
_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTERS = CharacterMap(lambda c: ord(c.lower()[0]) if c.isalpha() else SPACE)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes n-grams of 1 to ``max_length`` characters into ``2 ** bits`` features.

    Letters are lowercased, and all other characters are treated as spaces.
    """

    max_length: int = 3
    bits: int = 15

    def presence(self, texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each block's binary n-gram matrix and a mask of the texts containing a letter."""
        code_points, offsets = texts.code_points
        letters = _LETTERS(code_points).view(np.uint32)
        has_letters = list_sums(letters != SPACE, offsets) > 0
        # Pad with spaces before each text and after the last so that no n-gram spans two texts.
        pad_width = self.max_length
        padded = np.insert(letters, offsets.repeat(pad_width), SPACE)
        offsets = offsets + pad_width * np.arange(len(offsets))
        for start in range(0, len(texts), _BLOCK_ROWS):
            bounds = offsets[start : start + _BLOCK_ROWS + 1]
            matrix = np.zeros((len(bounds) - 1, 1 << self.bits), np.float32)
            row_offsets = np.repeat(
                np.arange(len(matrix)) << self.bits, np.diff(bounds)
            )
            hashes = np.zeros(len(row_offsets), np.uint32)
            for shift in range(self.max_length):
                hashes = (
                    hashes + padded[bounds[0] + shift : bounds[-1] + shift]
                ) * _MULTIPLIER
                matrix.ravel()[row_offsets + (hashes >> 32 - self.bits)] = 1
            yield matrix, has_letters[start : start + _BLOCK_ROWS]

    def project(
        self, texts: Texts, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the L2-normalized presence vectors times ``weights``, and the has-letters mask."""
        blocks = [
            (matrix @ weights / np.sqrt(matrix.sum(axis=1, keepdims=True)), has_letters)
            for matrix, has_letters in self.presence(texts)
        ]
        return tuple(np.concatenate(parts) for parts in zip(*blocks))


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    Attributes:
        weights: the landmark vectors times the regression coefficients. Multiplying by this matrix
            is equivalent to evaluating the kernel against every landmark first, but much cheaper.
    """

    languages: tuple[str, ...]
    spectrum: NgramHasher
    weights: np.ndarray


@scratch_scope()
def train_language_model(
    docs: DataFrame,
    *,
    max_rows: int = 20_000,
    n_landmarks: int = 256,
    ridge: float = 0.01,
    spectrum: NgramHasher = NgramHasher(),
) -> LanguageModel:
    """Train on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Args:
        max_rows: the approximate training sample size. Rows are sampled by the hash of ``doc_id``,
            in equal numbers per language where enough are available.
        n_landmarks: the number of landmarks, sampled the same way. Also the maximum number of
            languages.
    """
    labelled_df = docs.where(F.col("lang").isNotNull()).select("doc_id", "lang", "text")
    lang_counts = dict(
        map(tuple, labelled_df.groupBy("lang").count().limit(n_landmarks + 1).collect())
    )
    if len(lang_counts) > n_landmarks:
        raise ValueError("there are more languages than landmarks")
    languages = tuple(sorted(lang_counts))
    empty_model = LanguageModel(
        (), spectrum, np.zeros((1 << spectrum.bits, 0), np.float32)
    )
    if not languages:
        return empty_model

    label = F.array_position(F.lit(list(languages)), F.col("lang")).cast("int") - 1
    uniform_hash = F.xxhash64("doc_id") / 2.0**64 + 0.5
    rank = uniform_hash * F.get(
        F.lit([float(lang_counts[lang]) for lang in languages]), label
    )
    ranked_df = labelled_df.select(
        label.alias("label"), rank.alias("rank"), sanitize_utf8().alias("text")
    )
    sampled_df = ranked_df.where(F.col("rank") <= max_rows / len(languages))
    train_df = materialize_step(sampled_df.repartition(_TRAINING_TASKS)).df.coalesce(
        _TRAINING_TASKS
    )

    landmarks = _select_landmarks(train_df, n_landmarks, spectrum)
    if not len(landmarks):
        return empty_model
    gram, targets = _normal_equations(train_df, landmarks, len(languages), spectrum)
    penalty = ridge * (landmarks @ landmarks.T + 1e-3 * np.eye(len(landmarks)))
    coefficients = np.linalg.solve(gram + penalty, targets)
    return LanguageModel(
        languages, spectrum, (landmarks.T @ coefficients).astype(np.float32)
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, the regression output clipped to [0, 1].

    Each prediction depends only on the row's full ``text``. The result is ``und`` with score 0 if
    the text is null or has no letters, or if the model is untrained. Ties go to the language that
    sorts first. Existing columns with the output names are replaced; all others pass through.
    """
    lang_codes = np.array([*model.languages, UNDETERMINED], object)

    def predict(column: pa.Array) -> Columns:
        scores, has_letters = model.spectrum.project(Texts.of(column), model.weights)
        scores = np.column_stack([scores, np.full(len(scores), -np.inf)])
        return {
            "lang_pred": lang_codes[
                np.where(has_letters, scores.argmax(axis=1), -1)
            ].tolist(),
            "score": np.clip(scores.max(axis=1), 0, 1) * has_letters,
        }

    return add_computed_columns(
        docs, sanitize_utf8(), predict, "lang_pred STRING, score DOUBLE"
    )


def _select_landmarks(
    train_df: DataFrame, n_landmarks: int, spectrum: NgramHasher
) -> np.ndarray:
    """Return the L2-normalized presence vectors of each language's lowest-``rank`` texts."""

    def compute_bitmaps(column: pa.Array) -> Columns:
        blocks = spectrum.presence(Texts.of(column))
        return {
            "bitmap": [
                np.packbits(row > 0).tobytes() for matrix, _ in blocks for row in matrix
            ]
        }

    eligible_df = train_df.where(F.col("text").rlike(r"\p{L}"))
    landmarks_df = eligible_df.orderBy("rank", "text").limit(n_landmarks)
    rows = sorted(
        add_computed_columns(
            landmarks_df, F.col("text"), compute_bitmaps, "bitmap BINARY"
        )
        .select("bitmap")
        .collect()
    )
    bits = np.unpackbits(np.frombuffer(b"".join(row.bitmap for row in rows), np.uint8))
    vectors = bits.reshape(-1, 1 << spectrum.bits).astype(np.float32)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _normal_equations(
    train_df: DataFrame, landmarks: np.ndarray, n_languages: int, spectrum: NgramHasher
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``K'K`` and ``K'Y`` for the text-landmark kernel ``K`` and one-hot labels ``Y``."""
    active_features = np.flatnonzero(landmarks.any(axis=0))
    landmarks_bc = train_df.sparkSession.sparkContext.broadcast(
        landmarks[:, active_features].T.copy()
    )
    shape = (len(landmarks), len(landmarks) + n_languages)

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros(shape)
        for batch in iter_text_slices(batches):
            kernel = np.vstack(
                [
                    matrix[:, active_features]
                    @ landmarks_bc.value
                    * (has_letters / np.sqrt(matrix.sum(1)))[:, None]
                    for matrix, has_letters in spectrum.presence(
                        Texts.of(batch["text"])
                    )
                ],
                dtype=np.float64,
            )
            sums += kernel.T @ np.hstack(
                [kernel, np.eye(n_languages)[batch["label"].to_numpy()]]
            )
        yield {"sums": [sums.tobytes()]}

    partial_sums = map_batches(
        train_df.select("label", "text"), accumulate, "sums BINARY"
    ).collect()
    landmarks_bc.destroy()
    sums = sum(np.frombuffer(row.sums).reshape(shape) for row in partial_sums)
    return sums[:, : len(landmarks)], sums[:, len(landmarks) :]
