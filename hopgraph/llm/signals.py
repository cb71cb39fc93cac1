"""Language-independent text quality signals, computed per batch.

Each signal maps ``Texts`` to one number per text. Ratios are 0 when the denominator is 0.
"""

import numpy as np

from hopgraph.llm.arrays import run_start_mask, distinct_per_list, list_sums, mix64
from hopgraph.llm.texts import Texts, Tokens

SYMBOLS = b"#*$%&|<>"
SENTENCE_ENDS = b".!?"
REPEAT_WINDOW = 5


def word_characters(texts: Texts) -> np.ndarray:
    """Count the code points in words."""
    return texts.count(texts.in_word & texts.starts_character)


def symbols(texts: Texts) -> np.ndarray:
    """Count the occurrences of ``SYMBOLS``."""
    return texts.count(texts.among(SYMBOLS))


def duplicate_lines(texts: Texts) -> np.ndarray:
    """Count the non-blank lines that duplicate an earlier line of the same text."""
    lines = texts.lines
    has_word = lines.contain(texts.in_word)
    counts = lines.count(has_word)
    _, offsets = distinct_per_list(
        lines.hashes[has_word], np.append(0, np.cumsum(counts))
    )
    return counts - np.diff(offsets)


def repeated_words(words: Tokens, width: int = REPEAT_WINDOW) -> np.ndarray:
    """Count the words covered by n-grams repeated within a text, including first occurrences."""
    window_starts, hashes = words.windows(width)
    keys = hashes + mix64(np.arange(len(words.counts)))[words.rows[window_starts]]
    order = np.argsort(keys)
    is_duplicate = ~run_start_mask(keys[order])
    repeat_starts = window_starts[order[is_duplicate | np.roll(is_duplicate, -1)]]
    covered = np.zeros(len(words.starts), bool)
    for offset in range(width):
        covered[repeat_starts + offset] = True
    return words.count(covered)


def word_count(texts: Texts) -> np.ndarray:
    """Count the words in each text."""
    return texts.words.counts


def mean_word_length(texts: Texts) -> np.ndarray:
    """Return the mean word length in code points."""
    return _safe_ratio(word_characters(texts), word_count(texts))


def symbols_per_word(texts: Texts) -> np.ndarray:
    """Return the number of ``SYMBOLS`` per word."""
    return _safe_ratio(symbols(texts), word_count(texts))


def exclamations_per_word(texts: Texts) -> np.ndarray:
    """Return the number of exclamation marks per word."""
    return _safe_ratio(texts.count(texts.among(b"!")), word_count(texts))


def periods_per_word(texts: Texts) -> np.ndarray:
    """Return the number of periods per word."""
    return _safe_ratio(texts.count(texts.among(b".")), word_count(texts))


def commas_per_word(texts: Texts) -> np.ndarray:
    """Return the number of commas per word."""
    return _safe_ratio(texts.count(texts.among(b",")), word_count(texts))


def capital_share(texts: Texts) -> np.ndarray:
    """Return the fraction of code points in words that are A-Z."""
    return _safe_ratio(texts.count(texts.between("A", "Z")), word_characters(texts))


def digit_share(texts: Texts) -> np.ndarray:
    """Return the fraction of code points in words that are 0-9."""
    return _safe_ratio(texts.count(texts.between("0", "9")), word_characters(texts))


def letterless_word_share(texts: Texts) -> np.ndarray:
    """Return the fraction of words that contain only ASCII digits and punctuation."""
    words = texts.words
    is_letter = texts.between("a", "z") | texts.between("A", "Z") | (texts.data >= 0x80)
    return _safe_ratio(words.count(~words.contain(is_letter)), words.counts)


def short_word_share(texts: Texts) -> np.ndarray:
    """Return the fraction of words of at most three bytes (mostly function words in prose)."""
    words = texts.words
    return _safe_ratio(words.count(words.ends - words.starts <= 3), words.counts)


def stutter_share(texts: Texts) -> np.ndarray:
    """Return the fraction of words that repeat the previous word."""
    words = texts.words
    return _safe_ratio(
        words.count(~run_start_mask(words.hashes, words.rows)), words.counts
    )


def distinct_word_share(texts: Texts) -> np.ndarray:
    """Return the ratio of distinct words to total words."""
    words = texts.words
    return _safe_ratio(
        np.diff(distinct_per_list(words.hashes, words.offsets)[1]), words.counts
    )


def repeated_word_share(texts: Texts) -> np.ndarray:
    """Return ``repeated_words`` as a fraction of all words."""
    words = texts.words
    return _safe_ratio(repeated_words(words), words.counts)


def misplaced_case_share(texts: Texts) -> np.ndarray:
    """Return the fraction of words in lowercase at a sentence start or capitalized mid-sentence."""
    words = texts.words
    starts_sentence = np.roll(
        texts.among(SENTENCE_ENDS)[words.ends - 1], 1
    ) | run_start_mask(words.rows)
    initials = Texts(texts.data[words.starts], words.offsets)
    is_miscased = np.where(
        starts_sentence, initials.between("a", "z"), initials.between("A", "Z")
    )
    return _safe_ratio(words.count(is_miscased), words.counts)


def words_per_line(texts: Texts) -> np.ndarray:
    """Return the number of words per non-empty line."""
    return _safe_ratio(word_count(texts), texts.lines.counts)


def duplicate_line_share(texts: Texts) -> np.ndarray:
    """Return ``duplicate_lines`` as a fraction of non-empty lines."""
    return _safe_ratio(duplicate_lines(texts), texts.lines.counts)


def unfinished_line_share(texts: Texts) -> np.ndarray:
    """Return the fraction of bytes in lines that do not end in terminal punctuation."""
    lines = texts.lines
    unterminated = ~texts.among(SENTENCE_ENDS)[lines.ends - 1]
    return _safe_ratio(
        list_sums(unterminated * (lines.ends - lines.starts), lines.offsets),
        texts.lengths,
    )


def ellipsis_line_share(texts: Texts) -> np.ndarray:
    """Return the fraction of non-empty lines ending in an ellipsis, typical of teaser text."""
    lines = texts.lines
    suffixes = texts.data[np.maximum(lines.ends[:, None] + np.arange(-3, 0), 0)]
    has_ellipsis = np.isin(suffixes.view("S3").ravel(), [b"...", "…".encode()])
    return _safe_ratio(
        lines.count(has_ellipsis & (lines.ends - lines.starts >= 3)), lines.counts
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
