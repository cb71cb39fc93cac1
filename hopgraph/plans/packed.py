"""Serialize arrays into compressed rows, to shuffle a few large values rather than many small."""

import itertools
import pickle
from collections import defaultdict
from collections.abc import Iterable
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa

PACKED_SCHEMA = (
    "block INT, topic STRING, sender INT, piece INT, n_news BIGINT, data BINARY"
)
HAS_UPDATES = "n_news > 0"

_ARROW_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "topic": pa.string(),
        "sender": pa.int32(),
        "piece": pa.int32(),
        "n_news": pa.int64(),
        "data": pa.binary(),
    }
)
_CHUNK_BYTES = 1 << 20
_HEADER_BYTES = 8

# Message payloads for one block, keyed by topic and then by sender, in ascending sender order.
Inbox = dict[str, dict[int, Any]]


class Parcel(NamedTuple):
    """Arrays sent to one block. ``n_news`` lets a loop check convergence without deserializing."""

    block: int
    topic: str
    content: Any
    n_news: int = 0


class CompressedInts(NamedTuple):
    """An integer payload that is compressed when pickled and unpickles as a plain int64 array.

    Each byte plane is compressed separately, from the least significant to the highest in use.
    Set ``rising`` to delta-encode values that are mostly increasing.
    """

    values: np.ndarray
    rising: bool = False

    def __reduce__(self) -> tuple:
        words = (
            np.diff(self.values, prepend=0) if self.rising else self.values
        ).astype("<u8")
        n_planes = (int(words.max(initial=0)).bit_length() + 7) // 8
        planes = words.view(np.uint8).reshape(-1, 8).T[:n_planes]
        packed = [pa.compress(plane.copy(), "zstd", asbytes=True) for plane in planes]
        return _decompress_ints, (len(words), packed, self.rising)


def _decompress_ints(length: int, planes: list[bytes], rising: bool) -> np.ndarray:
    values = np.zeros(length, "<i8")
    for plane, packed in zip(values.view(np.uint8).reshape(-1, 8).T, planes):
        plane[:] = np.frombuffer(pa.decompress(packed, length, "zstd"), np.uint8)
    return values.cumsum() if rising else values


class SparseWords(NamedTuple):
    """A payload of 64-bit words with mostly zero bytes, which unpickles as a plain array.

    Serialized as a bitmap of nonzero words, a bitmap of their nonzero bytes, and those bytes.
    """

    words: np.ndarray

    def __reduce__(self) -> tuple:
        nonzero_mask = self.words != 0
        octets = self.words[nonzero_mask].view(np.uint8)
        parts = np.packbits(nonzero_mask), np.packbits(octets != 0), octets[octets != 0]
        packed = (
            (pa.compress(part, "zstd", asbytes=True), len(part)) for part in parts
        )
        return _decode_sparse_words, (self.words.shape, *packed)


def _decode_sparse_words(
    shape: tuple[int, ...], *packed: tuple[bytes, int]
) -> np.ndarray:
    parts = (pa.decompress(data, length, "zstd") for data, length in packed)
    word_bitmap, octet_bitmap, values = (
        np.frombuffer(part, np.uint8) for part in parts
    )
    words = np.zeros(shape, np.uint64)
    octets = np.zeros(8 * len(octet_bitmap), np.uint8)
    octets[np.unpackbits(octet_bitmap).view(bool)] = values
    words.ravel()[np.unpackbits(word_bitmap, count=words.size).view(bool)] = (
        octets.view(np.uint64)
    )
    return words


def pack(sender: int, messages: Iterable[Parcel]) -> pa.Table:
    """Serialize and compress messages, chunking them into ``PACKED_SCHEMA`` rows."""
    rows = []
    for block, topic, content, n_updates in messages:
        raw = pickle.dumps(content, pickle.HIGHEST_PROTOCOL)
        data = len(raw).to_bytes(_HEADER_BYTES) + pa.compress(raw, "zstd", asbytes=True)
        for chunk_id, pos in enumerate(range(0, len(data), _CHUNK_BYTES)):
            rows.append(
                (
                    block,
                    topic,
                    sender,
                    chunk_id,
                    n_updates,
                    data[pos : pos + _CHUNK_BYTES],
                )
            )
    return (
        pa.table(list(zip(*rows)), schema=_ARROW_SCHEMA)
        if rows
        else _ARROW_SCHEMA.empty_table()
    )


def unpack(table: pa.Table) -> Inbox:
    """Reassemble and deserialize one block's messages from ``pack`` rows in any order."""
    columns = (table[name].to_pylist() for name in ("topic", "sender", "piece", "data"))
    inbox = defaultdict(dict)
    for (topic, sender), chunks in itertools.groupby(
        sorted(zip(*columns)), lambda row: row[:2]
    ):
        data = memoryview(b"".join(chunk[-1] for chunk in chunks))
        raw = pa.decompress(
            data[_HEADER_BYTES:], int.from_bytes(data[:_HEADER_BYTES]), "zstd"
        )
        inbox[topic][sender] = pickle.loads(raw)
    return inbox
