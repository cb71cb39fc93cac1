"""Read the vocabulary from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np

WHITESPACE_MARKER = "▁"

# Piece types, model types and field numbers from the SentencePiece protobuf schema.
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6
_UNIGRAM = 1
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _WHITESPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4


@dataclass(frozen=True)
class Vocabulary:
    """A model's pieces with their log scores and types, indexed by token id.

    Attributes:
        dummy_prefix: whether a space is prepended to the text before encoding.
        squeeze_spaces: whether leading, trailing and repeated spaces are removed before encoding.
    """

    pieces: tuple[str, ...]
    scores: np.ndarray
    kinds: np.ndarray
    dummy_prefix: bool = True
    squeeze_spaces: bool = False

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Load a ``.model`` file from the driver's local filesystem."""
        return cls.parse(Path(path).read_bytes())

    @classmethod
    def parse(cls, model_bytes: bytes) -> Vocabulary:
        """Parse a serialized model. Normalizers that rewrite characters, like NFKC, are rejected.

        Unigram scores are log probabilities and are used as is. BPE models only rank their pieces,
        so log probabilities are derived from the ranks using Zipf's law.
        """
        pieces = []
        specs = {_TRAINER: {}, _NORMALIZER: {}}
        for field_number, value in _iter_protobuf_fields(model_bytes):
            if field_number == _PIECES:
                pieces.append(dict(_iter_protobuf_fields(value)))
            elif field_number in specs:
                specs[field_number].update(_iter_protobuf_fields(value))
        trainer = specs[_TRAINER]
        normalizer = specs[_NORMALIZER]
        if normalizer.get(_CHARACTER_MAP) or trainer.get(_WHITESPACE_AS_SUFFIX):
            raise ValueError(
                "only identity normalization with leading markers is supported"
            )

        kinds = np.array([piece.get(_KIND, NORMAL) for piece in pieces])
        scores = np.array(
            [struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces]
        )
        if trainer.get(_MODEL_TYPE, _UNIGRAM) != _UNIGRAM:
            zipf_weights = 1 / np.arange(1, np.sum(kinds == NORMAL) + 1)
            scores[kinds == NORMAL] = np.log(zipf_weights / zipf_weights.sum()).astype(
                np.float32
            )
        return cls(
            tuple(piece[_TEXT].decode() for piece in pieces),
            scores,
            kinds,
            bool(normalizer.get(_DUMMY_PREFIX, True)),
            bool(normalizer.get(_SQUEEZE_SPACES, True)),
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield tag >> 3, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
