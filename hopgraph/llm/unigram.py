"""SentencePiece unigram encoding (Viterbi search) and decoding."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.llm import pieces as P
from hopgraph.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    list_parent_indices,
    find_runs,
    concat_ranges,
)
from hopgraph.llm.tasks import add_computed_columns, sanitize_utf8
from hopgraph.llm.texts import SPACE, Texts
from hopgraph.llm.trie import DoubleArrayTrie

PIECE_MODEL = "piece_bpe_32k.model"
UNKNOWN_SURFACE = " ⁇ "

_UNKNOWN_PENALTY = 10.0
# Larger slices contain more repeated words, and each distinct word is segmented only once.
_SLICE_BYTES = 1 << 20
# Below this many elements, a plain loop is faster than the fixed overhead of a NumPy call.
_NARROW_STEP = 32


class UnigramTokenizer:
    """Segments texts into the pieces with the highest total log score.

    Out-of-vocabulary characters fall back to byte pieces if the model has them, and to the unknown
    piece otherwise. The same applies to a literal whitespace marker in the input, so it does not
    decode to a space. Ties between paths to the same position are broken in favour of the longer
    last piece.
    """

    def __init__(self, vocabulary: P.Vocabulary) -> None:
        kinds = vocabulary.kinds
        surfaces = [
            piece.replace(P.WHITESPACE_MARKER, " ").encode()
            for piece in vocabulary.pieces
        ]
        matchable_ids = np.flatnonzero(np.isin(kinds, [P.NORMAL, P.USER_DEFINED]))
        self._trie = DoubleArrayTrie(
            {surfaces[piece_id]: piece_id for piece_id in matchable_ids}
        )
        self._dummy_prefix = vocabulary.dummy_prefix
        self._squeeze = vocabulary.squeeze_spaces
        self._marked = np.array([surface.startswith(b" ") for surface in surfaces])

        # If a byte pair occurs in no piece, every segmentation has a boundary between those bytes.
        entries = Texts.of([surfaces[piece_id] for piece_id in matchable_ids])
        pair_starts = concat_ranges(entries.offsets[:-1], entries.lengths - 1)
        self._joins = np.zeros((256, 256), bool)
        self._joins[entries.data[pair_starts], entries.data[pair_starts + 1]] = True
        self._joins[:, 0x80:0xC0] = True

        [self._unknown] = np.flatnonzero(kinds == P.UNKNOWN)
        self._scores = np.where(kinds == P.USER_DEFINED, 0.0, vocabulary.scores)
        self._scores[self._unknown] = (
            self._scores[matchable_ids].min(initial=0) - _UNKNOWN_PENALTY
        )
        surfaces[self._unknown] = UNKNOWN_SURFACE.encode()
        self._byte_pieces = np.full(256, -1)
        for piece_id in np.flatnonzero(kinds == P.BYTE):
            surfaces[piece_id] = bytes.fromhex(vocabulary.pieces[piece_id][3:5])
            self._byte_pieces[surfaces[piece_id][0]] = piece_id
        self._surfaces = Texts.of(
            [s * int(k != P.CONTROL) for s, k in zip(surfaces, kinds)]
        )

    def encode(self, column: pa.Array) -> pa.Array:
        """Encode each string as a list of piece ids, preserving nulls."""
        if self._squeeze:
            column = pc.replace_substring_regex(pc.utf8_trim(column, " "), " +", " ")
        texts = Texts.of(column)
        if self._dummy_prefix:
            non_empty = texts.lengths > 0
            data = np.insert(texts.data, texts.offsets[:-1][non_empty], SPACE)
            texts = Texts(data, lengths_to_offsets(texts.lengths + non_empty))

        is_boundary = np.ones(len(texts.data) + 1, bool)
        is_boundary[1:-1] = ~self._joins.take(
            texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        )
        is_boundary[texts.offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = Texts(texts.data, chunk_offsets).to_arrow().dictionary_encode()
        encoded_chunks = self._search(Texts.of(chunks.dictionary)).take(chunks.indices)
        token_offsets = encoded_chunks.offsets.take(
            np.searchsorted(chunk_offsets, texts.offsets)
        )
        return pa.ListArray.from_arrays(
            token_offsets, encoded_chunks.values, mask=column.is_null()
        )

    def decode(self, column: pa.Array) -> pa.Array:
        """Decode each list of piece ids to a string, preserving nulls.

        Control pieces are dropped, null or out-of-range ids decode as the unknown piece, and
        invalid UTF-8 is replaced with U+FFFD.
        """
        ids = column.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        token_offsets = lengths_to_offsets(
            pc.list_value_length(column).fill_null(0).to_numpy()
        )
        surfaces = self._surfaces.take(ids)
        texts = Texts(surfaces.data, surfaces.offsets[token_offsets])
        if self._dummy_prefix and len(ids):
            first_non_empty = (
                np.searchsorted(surfaces.offsets[:-1], texts.offsets[:-1], "right") - 1
            )
            has_prefix = self._marked[ids[first_non_empty]] & (texts.lengths > 0)
            data = np.delete(texts.data, texts.offsets[:-1][has_prefix])
            texts = Texts(data, lengths_to_offsets(texts.lengths - has_prefix))
        return pc.if_else(column.is_null(), None, texts.to_strings())

    def _search(self, chunks: Texts) -> pa.ListArray:
        """Find the best segmentation of each chunk by Viterbi search, vectorized across chunks."""
        char_starts = np.flatnonzero(chunks.starts_character)
        chunk_indices = list_parent_indices(chunks.lengths)
        matches = self._trie.prefixes(
            chunks.data, char_starts, chunks.offsets[1:][chunk_indices[char_starts]]
        )
        char_ends = np.append(char_starts, len(chunks.data))[1:]
        unknown_ends = np.zeros(len(chunks.data), np.int64)
        unknown_ends[char_starts] = char_ends
        unknown_ends[matches[0][unknown_ends[matches[0]] == matches[1]]] = 0
        unknown_starts = np.flatnonzero(unknown_ends)
        fallbacks = (
            unknown_starts,
            unknown_ends[unknown_starts],
            np.full(len(unknown_starts), self._unknown),
        )
        starts, ends, pieces = map(np.concatenate, zip(matches, fallbacks))

        depths = starts - chunks.offsets[chunk_indices[starts]]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        starts = starts[order]
        ends = ends[order]
        pieces = pieces[order]
        backpointers = _best_last_edges(
            starts, ends, self._scores[pieces], depths[order]
        )
        on_path = _backtrack(starts, backpointers, chunks.offsets)
        path = backpointers[1:][on_path[1:]]
        token_offsets = lengths_to_offsets(chunks.count(on_path[1:]))
        return self._spell_unknown(
            chunks.data, starts[path], ends[path], pieces[path], token_offsets
        )

    def _spell_unknown(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        pieces: np.ndarray,
        token_offsets: np.ndarray,
    ) -> pa.ListArray:
        """Build the piece id lists, applying byte fallback to unknown characters if supported."""
        use_fallback = (pieces == self._unknown) & (self._byte_pieces.min() >= 0)
        counts = np.where(use_fallback, ends - starts, 1)
        ids = np.repeat(pieces, counts).astype(np.int32)
        raw_bytes = data[concat_ranges(starts[use_fallback], counts[use_fallback])]
        ids[np.repeat(use_fallback, counts)] = self._byte_pieces[raw_bytes]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(list_sums(counts, token_offsets)), ids
        )


def _best_last_edges(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, depths: np.ndarray
) -> np.ndarray:
    """Run the Viterbi forward pass and return the last edge of the best path to each position.

    Edges must be sorted by ``depths``, their offset from the start of the chunk. Once only a few
    long chunks remain, such as encoded data or horizontal rules, a scalar loop handles their edges.
    """
    best_scores = np.full(ends.max(initial=0) + 1, -np.inf)
    backpointers = np.zeros(len(best_scores), np.int64)
    run_starts, run_lengths = find_runs(depths)
    n_vectorized = np.flatnonzero(run_lengths >= _NARROW_STEP).max(initial=0) + 1
    for run_start, run_length in zip(run_starts[:n_vectorized], run_lengths):
        step = slice(run_start, run_start + run_length)
        path_scores = (
            scores[step] + best_scores[starts[step]] if run_start else scores[step]
        )
        improved = np.flatnonzero(path_scores > best_scores[ends[step]])
        targets = ends[run_start + improved]
        best_scores[targets], backpointers[targets] = (
            path_scores[improved],
            run_start + improved,
        )

    n_processed = int(run_lengths[:n_vectorized].sum())
    best_scores_view = best_scores.data
    backpointers_view = backpointers.data
    remaining = zip(
        starts[n_processed:].data, ends[n_processed:].data, scores[n_processed:].data
    )
    for edge, (start, end, score) in enumerate(remaining, n_processed):
        if (path_score := best_scores_view[start] + score) > best_scores_view[end]:
            best_scores_view[end], backpointers_view[end] = path_score, edge
    return backpointers


def _backtrack(
    starts: np.ndarray, backpointers: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a mask of the piece boundaries on each chunk's best path."""
    on_path = np.zeros(len(backpointers), bool)
    on_path[offsets] = True
    cursors = offsets[1:]
    while len(cursors) >= _NARROW_STEP:
        cursors = starts[backpointers[cursors]]
        cursors = cursors[~on_path[cursors]]
        on_path[cursors] = True
    starts_view = starts.data
    backpointers_view = backpointers.data
    on_path_view = on_path.data
    for cursor in cursors.tolist():
        while not on_path_view[cursor := starts_view[backpointers_view[cursor]]]:
            on_path_view[cursor] = True
    return on_path


def load_tokenizer(model_path: str | None = None) -> UnigramTokenizer:
    """Load a tokenizer from a model file, defaulting to ``PIECE_MODEL`` in ``$TOKENIZER_DIR``."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    return UnigramTokenizer(P.Vocabulary.load(path))


def encode_texts(docs: DataFrame, tokenizer: UnigramTokenizer) -> DataFrame:
    """Add ``token_ids`` for each full ``text``: null for null text, empty for empty text.

    Rows are encoded independently. An existing ``token_ids`` column is replaced; other columns
    pass through.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    return add_computed_columns(
        docs,
        sanitize_utf8(),
        lambda texts: {"token_ids": tokenizer_bc.value.encode(texts)},
        "token_ids ARRAY<INT>",
        _SLICE_BYTES,
    )


def decode_tokens(df: DataFrame, tokenizer: UnigramTokenizer) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column; see ``UnigramTokenizer.decode``."""
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)
    ids_col = F.col("token_ids")
    return add_computed_columns(
        df,
        ids_col,
        lambda ids: {"decoded": tokenizer_bc.value.decode(ids)},
        "decoded STRING",
    )
