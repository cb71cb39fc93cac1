"""Normalize obfuscated spellings to a common skeleton form for lexicon matching."""

import unicodedata
from dataclasses import dataclass

import numpy as np

from hopgraph.llm.arrays import distinct, concat_ranges
from hopgraph.llm.texts import SPACE, CharacterMap, Texts

# Cyrillic, Greek and other letters that resemble a Latin one. A lowercase L and an uppercase I look
# alike too, and the digit 1 can replace either, so all three share one skeleton.
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβ",
    "c": "сϲ",
    "d": "ԁđ",
    "e": "еεє",
    "g": "ɡ",
    "h": "нһ",
    "i": "lіιıłӏ",
    "j": "ј",
    "k": "кκ",
    "m": "м",
    "n": "пη",
    "o": "оοø",
    "p": "рρ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υμ",
    "v": "ν",
    "w": "ωԝ",
    "x": "хχ",
    "y": "уγ",
}
# Greek capitals that resemble a different Latin letter than their lowercase forms do.
CAPITAL_HOMOGLYPHS = {"Ζ": "z", "Η": "h", "Μ": "m", "Ν": "n", "Υ": "y"}
# Leetspeak digits and symbols used in place of letters.
DIGIT_SUBSTITUTES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
SYMBOL_SUBSTITUTES = {"!": "i", "$": "s", "@": "a"}
SENTENCE_ENDS = ".!?;:…。"

_LATIN = {glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs}
_SUBSTITUTES = DIGIT_SUBSTITUTES | SYMBOL_SUBSTITUTES | CAPITAL_HOMOGLYPHS
_INVISIBLE, _BREAK, _STOP = 0, ord("\n"), ord(".")


@dataclass(frozen=True)
class FoldedTexts:
    """A batch of texts in skeleton form, one per line, in two variants of equal length.

    Attributes:
        disguised: digits and symbols within a word are decoded as letters, as in ``f00l``.
        literal: they separate words, as in ``you!fool``, and capitals fold like their lowercase.
        stops: the sorted positions of the spaces that mark sentence boundaries.
    """

    disguised: str
    literal: str
    stops: np.ndarray

    def lines(self) -> list[str]:
        """Return the deobfuscated variant of each text. A newline precedes each in the batch."""
        return self.disguised.split("\n")[1:-1]

    def stops_between(self, start: int, end: int) -> int:
        """Count the sentence boundaries strictly between two positions."""
        return int(
            self.stops.searchsorted(end) - self.stops.searchsorted(start, "right")
        )


def fold(texts: Texts) -> list[str]:
    """Return each text's words in skeleton form, separated and surrounded by single spaces."""
    return read(texts).lines()


def read(texts: Texts) -> FoldedTexts:
    """Normalize a batch of texts to skeleton form.

    Case, accents, character width and invisible characters are dropped, and homoglyphs become
    Latin letters. Digits may represent letters in words that contain a letter. A symbol may do so
    inside a word, and a dollar sign also at its start. Anything else separates words.
    """
    code_points, offsets = texts.code_points
    separators = np.tile([SPACE, _BREAK, SPACE], len(offsets))
    code_points = np.insert(_SKELETON(code_points), offsets.repeat(3), separators)
    code_points = code_points[code_points != _INVISIBLE]
    stream = Texts(code_points, np.array([0, len(code_points)]))
    sentence_ends = np.flatnonzero(stream.among(b".!"))
    code_points[sentence_ends[code_points[sentence_ends] == _STOP]] = SPACE

    symbols = stream.split(stream.among("".join(SYMBOL_SUBSTITUTES).encode()))
    valid_start = (code_points[symbols.starts - 1] != SPACE) | (
        code_points[symbols.starts] == ord("$")
    )
    in_word = valid_start & (code_points[symbols.ends] != SPACE)
    lengths = symbols.ends - symbols.starts
    code_points[concat_ranges(symbols.starts[~in_word], lengths[~in_word])] = SPACE

    words = stream.split(code_points > SPACE)
    is_numeric = ~words.contain(code_points >= ord("a"))
    digit_idx = concat_ranges(
        words.starts[is_numeric], (words.ends - words.starts)[is_numeric]
    )
    output_idx = (
        np.flatnonzero((code_points[1:] != SPACE) | (code_points[:-1] != SPACE)) + 1
    )

    def render_variant(char_map: CharacterMap) -> str:
        letters = char_map(code_points)
        letters[digit_idx] = code_points[digit_idx]
        return letters[output_idx].astype("<u4").tobytes().decode("utf-32-le")

    sentence_ends = (
        output_idx.searchsorted(
            sentence_ends[code_points[sentence_ends] == SPACE], "right"
        )
        - 1
    )
    return FoldedTexts(
        render_variant(_DEOBFUSCATED), render_variant(_LITERAL), distinct(sentence_ends)
    )


def _to_skeleton(character: str) -> int:
    """Apply the folding shared by both variants, preserving characters they treat differently."""
    if unicodedata.category(character) in ("Mn", "Me", "Cf"):
        return _INVISIBLE
    if character in CAPITAL_HOMOGLYPHS:
        return ord(character)
    decomposed = unicodedata.normalize("NFKD", character).lower()
    letters = [char for char in decomposed if not unicodedata.combining(char)]
    base = letters[0] if len(letters) == 1 else character.lower()[0]
    base = _LATIN.get(character, _LATIN.get(base, base))
    if (
        base.isalnum()
        or base in SYMBOL_SUBSTITUTES
        or unicodedata.category(base) == "Mc"
    ):
        return ord(base)
    return _STOP if base in SENTENCE_ENDS else SPACE


def _to_literal(character: str) -> int:
    if character in CAPITAL_HOMOGLYPHS:
        return _to_skeleton(character.lower())
    return (
        SPACE
        if "0" <= character <= "9" or character in SYMBOL_SUBSTITUTES
        else ord(character)
    )


_SKELETON = CharacterMap(_to_skeleton)
_DEOBFUSCATED = CharacterMap(
    lambda character: ord(_SUBSTITUTES.get(character, character))
)
_LITERAL = CharacterMap(_to_literal)
