import os
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from hopgraph.llm import pieces as P
from hopgraph.llm.trie import DoubleArrayTrie
from hopgraph.llm.unigram import (
    PIECE_MODEL,
    UnigramTokenizer,
    decode_tokens,
    encode_texts,
    load_tokenizer,
)
from tests.llm.corpora import (
    make_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


def serialize_sentencepiece_model(vocabulary):
    """Serialize the vocabulary as a SentencePiece unigram model with byte fallback."""
    pieces = map(str.encode, vocabulary.pieces)
    entries = (
        b"\x0a%c%b\x15%b\x18%c"
        % (len(piece), piece, struct.pack("<f", score), piece_type)
        for piece, score, piece_type in zip(pieces, vocabulary.scores, vocabulary.kinds)
    )
    trainer_spec = b"\x12\x05\x18\x01\x98\x02\x01"
    normalizer_spec = b"\x1a\x04\x18\x01\x20\x00"
    return (
        b"".join(b"\x0a%c%b" % (len(entry), entry) for entry in entries)
        + trainer_spec
        + normalizer_spec
    )


@given(
    st.sets(
        st.binary(min_size=1, max_size=3) | st.text("ab", min_size=1).map(str.encode)
    )
)
def test_trie_finds_all_prefix_matches_at_every_position(keys):
    key_to_id = {key: n for n, key in enumerate(keys)}
    text = b"".join(keys) + b"abba"
    starts = np.arange(len(text))
    matches = DoubleArrayTrie(key_to_id).prefixes(
        np.frombuffer(text, np.uint8), starts, np.full_like(starts, len(text))
    )
    assert sorted(zip(*matches)) == sorted(
        (pos, pos + len(key), key_to_id[key])
        for pos in starts
        for key in keys
        if text.startswith(key, pos)
    )


def test_encode_and_decode_match_sentencepiece():
    model = serialize_sentencepiece_model(
        P.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    )
    unigram = UnigramTokenizer(P.Vocabulary.parse(model))
    reference = SentencePieceProcessor(None, model)
    texts = [
        "",
        " ",
        "  Hello,   world!\n\tUnbelievable 猫 𓀀 ",
        *(generate_text(n, 30) for n in range(200)),
    ]
    assert unigram.encode(pa.array(texts)).to_pylist() == reference.encode(texts)
    ids = [[1, *reference.encode("two words"), 0, 2], [], [2], [35, 300], [258, 300]]
    assert unigram.decode(pa.array(ids)).to_pylist() == reference.decode(ids)


@settings(deadline=None)
@given(texts=st.lists(st.none() | st.text() | st.text(" ▁\nae<s>"), max_size=5))
def test_round_trip_is_lossless(tokenizer, texts):
    assert (
        tokenizer.decode(tokenizer.encode(pa.array(texts, pa.string()))).to_pylist()
        == texts
    )


def test_prefers_highest_scoring_segmentation_over_longest_match():
    scores = {"<unk>": 0, "a": -2, "b": -2, "c": -9, "ab": -4, "bc": -3, "▁": -1}
    piece_types = np.array([P.UNKNOWN] + [P.NORMAL] * 6)
    vocabulary = P.Vocabulary(
        tuple(scores), np.array([*scores.values()]), piece_types, False, True
    )
    encoded = (
        UnigramTokenizer(vocabulary).encode(pa.array(["abc", " ab  é "])).to_pylist()
    )
    segmentations = [
        [vocabulary.pieces[piece_id] for piece_id in ids] for ids in encoded
    ]
    assert segmentations == [["a", "bc"], ["ab", "▁", "<unk>"]]


@pytest.mark.parametrize("n_texts", [1, 60])
def test_long_texts_without_whitespace_are_segmented_optimally(n_texts):
    rng = random.Random(n_texts)
    pieces = {
        "a",
        "b",
        *("".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(25)),
    }
    scores = {"<unk>": 0} | {piece: -rng.randint(1, 9) for piece in sorted(pieces)}
    piece_types = np.array([P.UNKNOWN] + [P.NORMAL] * len(pieces))
    vocabulary = P.Vocabulary(
        tuple(scores), np.array([*scores.values()]), piece_types, False, False
    )
    texts = ["".join(rng.choices("ab", k=3_000 // (n + 1))) for n in range(n_texts)]
    for text, ids in zip(
        texts, UnigramTokenizer(vocabulary).encode(pa.array(texts)).to_pylist()
    ):
        best_scores = [0]
        for end in range(1, len(text) + 1):
            candidates = (piece for piece in pieces if text.endswith(piece, 0, end))
            best_scores.append(
                max(
                    best_scores[end - len(piece)] + scores[piece]
                    for piece in candidates
                )
            )
        assert "".join(vocabulary.pieces[piece_id] for piece_id in ids) == text
        assert vocabulary.scores[ids].sum() == best_scores[-1]


def test_invalid_ids_decode_as_unknown(tokenizer):
    assert (
        tokenizer.decode(pa.array([[None], [-1], [10**6]])).to_pylist() == [" ⁇ "] * 3
    )


def test_edge_case_rows_and_empty_table(spark, tokenizer):
    docs = with_conflicting_columns(
        make_df(spark, make_edge_case_rows()), "token_ids", "decoded"
    )
    rows = decode_tokens(encode_texts(docs, tokenizer), tokenizer).collect()
    assert [(row.doc_id, row.decoded) for row in rows] == make_edge_case_rows()
    assert [row.token_ids for row in rows[:2]] == [None, []]
    assert encode_texts(make_df(spark, []), tokenizer).collect() == []
