"""Brute-force reference implementations of the corpus operators."""

import itertools
from collections import Counter

from tests.llm.corpora import split_words


def windows(items, width):
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


def shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    return frozenset(windows(words, min(width, len(words)))) if words else frozenset()


def min_component_ids(shingle_sets):
    """Return the smallest id in the component of each ``(doc_id, set)``, linked at Jaccard >= 0.8."""
    components = [{idx} for idx in range(len(shingle_sets))]
    for (i, (left_id, left)), (j, (right_id, right)) in itertools.combinations(
        enumerate(shingle_sets), 2
    ):
        n_common = len(left & right)
        is_similar = n_common and 100 * n_common >= 80 * (
            len(left) + len(right) - n_common
        )
        if (
            is_similar
            and None not in (left_id, right_id)
            and components[i] is not components[j]
        ):
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    return [min(shingle_sets[idx][0] for idx in component) for component in components]


def repeated_positions(sequences, width):
    """For each ``(doc_id, items)`` row, return positions in windows shared with a smaller doc_id."""
    min_doc_ids = {}
    for doc_id, items in sequences:
        for window in windows(items, width) if doc_id is not None else ():
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    return [
        {
            position
            for start, window in enumerate(windows(items, width))
            if doc_id is not None and min_doc_ids[window] < doc_id
            for position in range(start, start + width)
        }
        for doc_id, items in sequences
    ]


def base_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(windows(words, 5))
    repeated = {
        i + k
        for i, w in enumerate(windows(words, 5))
        if ngram_counts[w] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )
