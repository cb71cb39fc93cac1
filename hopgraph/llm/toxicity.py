"""Toxicity scoring with a weighted lexicon, using Aho-Corasick on folded (normalized) text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.llm.arrays import lengths_to_offsets
from hopgraph.llm.folding import SENTENCE_ENDS, FoldedTexts, fold, read
from hopgraph.llm.minhash import MinHash
from hopgraph.llm.tasks import (
    Columns,
    add_computed_columns,
    materialize_step,
    sanitize_utf8,
)
from hopgraph.llm.texts import Texts
from hopgraph.llm.training import labelled_sample

# English insults, weighted by how likely they are to be abusive. A trailing * matches any suffix.
INSULTS = {
    "asshole*": 1.0,
    "bastard*": 0.9,
    "bitch*": 0.9,
    "clown": 0.5,
    "cretin*": 1.0,
    "disgusting": 0.6,
    "dumb": 0.6,
    "fuck*": 0.9,
    "go to hell": 1.0,
    "idiot*": 1.0,
    "imbecile*": 1.0,
    "jerk": 0.6,
    "kill yourself": 1.0,
    "loser*": 0.8,
    "moron*": 1.0,
    "pathetic": 0.7,
    "scum*": 0.9,
    "shut up": 0.6,
    "stupid": 0.8,
    "trash": 0.5,
    "worthless": 0.7,
}
# Allowlist of harmless phrases that contain one of the terms above.
EXCEPTIONS = (
    "bastard sword*",
    "circus clown",
    "clean and jerk",
    "clown fish",
    "dumb luck",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "scumbl*",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin",
    "trash bins",
    "trash can",
    "trash cans",
    "trash collection",
)

_STEM_LENGTHS = (5, 9)
_MIN_WEIGHT = 0.5
# Minimum log-likelihood ratio. About one term in ten million reaches it by chance.
_MIN_EVIDENCE = 14.0
_PRIOR_CLEAN_USES = 2
_NEAR_DUPLICATE_MINHASH = MinHash(shingle_words=3)


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms and the parameters used to score their matches.

    Attributes:
        weights: the weight of each word or phrase. Terms match on word boundaries, and a trailing
            ``*`` matches any suffix.
        exceptions: allowlisted phrases in the same syntax; matches inside them are ignored. They
            cannot span a sentence boundary unless they contain sentence-ending punctuation.
        padding_words: smoothing added to the word count, so one word cannot dominate a short text.
        threshold: the weight per word that maps to a score of 0.5.
    """

    weights: Mapping[str, float] = field(default_factory=lambda: dict(INSULTS))
    exceptions: Sequence[str] = EXCEPTIONS
    padding_words: int = 100
    threshold: float = 0.007

    def measure(self, column: pa.Array) -> Columns:
        """Compute ``score``, ``density`` (weight per word) and ``n_matches`` for each text."""
        folded = read(Texts.of(column))
        lines = folded.lines()
        matches = self._match(folded)
        rows = (
            lengths_to_offsets([len(line) + 1 for line in lines]).searchsorted(
                [*matches], "right"
            )
            - 1
        )
        padded_lengths = (
            np.array([line.count(" ") - 1 for line in lines]) + self.padding_words
        )
        density = np.bincount(rows, [*matches.values()], len(lines)) / np.maximum(
            padded_lengths, 1
        )
        return {
            "score": 1 - 0.5 ** (density / self.threshold),
            "density": density,
            "n_matches": np.bincount(rows, minlength=len(lines)),
        }

    def _match(self, folded: FoldedTexts) -> dict[int, float]:
        """Return the highest term weight per start position, ignoring matches inside exceptions."""
        matches, excluded_positions = [], set()
        for text in {folded.disguised, folded.literal} if len(self._automaton) else ():
            for end, (length, weight, n_sentence_ends) in self._automaton.iter(text):
                start = end - length + 1
                if weight is not None:
                    matches.append((start, end, weight))
                elif folded.stops_between(start, end) <= n_sentence_ends:
                    excluded_positions.update(range(start, end + 1))
        max_weights: dict[int, float] = {}
        for start, end, weight in sorted(matches):
            if not excluded_positions.issuperset(range(start, end)):
                max_weights[start] = max(weight, max_weights.get(start, 0.0))
        return max_weights

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """The automaton, built lazily in the task. Spaces anchor patterns to word boundaries."""
        entries = sorted(self.weights.items(), key=lambda entry: entry[1])
        entries += [(phrase, None) for phrase in self.exceptions]
        patterns = fold(Texts.of([term.lower() for term, _ in entries]))
        automaton = ahocorasick.Automaton()
        for (term, weight), pattern in zip(entries, patterns):
            if pattern.strip():
                pattern = pattern.rstrip() if term.endswith("*") else pattern
                n_sentence_ends = sum(map(term.count, SENTENCE_ENDS))
                automaton.add_word(pattern, (len(pattern), weight, n_sentence_ends))
        automaton.make_automaton()
        return automaton


def score_toxicity(docs: DataFrame, lexicon: Lexicon | None = None) -> DataFrame:
    """Add ``score`` (0 to 1), ``density``, ``n_matches`` and ``predicted`` (score of 0.5 or more).

    Each row is scored independently on its full ``text``, so duplicates get the same score. Null
    or empty text scores 0. Existing columns with these names are replaced; others pass through.
    """
    lexicon = replace(lexicon) if lexicon else Lexicon()
    schema = "score DOUBLE, density DOUBLE, n_matches BIGINT"
    scored = add_computed_columns(docs, sanitize_utf8(), lexicon.measure, schema)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    *,
    base: Lexicon | None = None,
    max_rows: int = 30_000,
    max_terms: int = 20_000,
) -> Lexicon:
    """Extend a lexicon with words and stems learned from labelled documents and tune its threshold.

    This adapts the lexicon to any language. Near-duplicates count once; otherwise every rare word
    in a heavily duplicated toxic text would look toxic. The base lexicon is returned unchanged
    unless the sample contains both classes.

    Args:
        labels: ``doc_id`` and the 0/1 label named by ``column``.
        max_rows: maximum number of labelled documents to train on.
        max_terms: maximum number of terms to add, ranked by log-likelihood ratio.
    """
    base = base or Lexicon()
    sample = labelled_sample(docs, labels, column, max_rows)
    folded = add_computed_columns(
        sample, sanitize_utf8(), _fold_and_minhash, "text STRING, family BIGINT"
    )
    deduplicated = materialize_step(
        folded.groupBy("family", "label").agg(F.min("text").alias("text")),
        toxic="count_if(label = 1)",
        toxic_share="try_divide(sum(label * length(text)), sum(length(text)))",
    )
    lexicon = base
    if 0 < deduplicated.metrics["toxic"] < deduplicated.rows:
        learned_weights = _find_toxic_terms(
            deduplicated.df, deduplicated.metrics["toxic_share"], max_terms
        )
        lexicon = replace(base, weights={**base.weights, **learned_weights})
        scored = (
            score_toxicity(deduplicated.df, lexicon)
            .select("density", "label")
            .toArrow()
        )
        density = scored["density"].to_numpy()
        is_toxic = scored["label"].to_numpy() == 1
        lexicon = replace(
            lexicon, threshold=_best_threshold(density, is_toxic, base.threshold)
        )
    deduplicated.discard()
    return lexicon


def _fold_and_minhash(column: pa.Array) -> Columns:
    """Return each folded text and a single MinHash value, which near-duplicates usually share."""
    folded = fold(Texts.of(column))
    shingles, offsets = _NEAR_DUPLICATE_MINHASH.shingles(Texts.of(folded))
    min_hashes = np.append(shingles, np.uint64(0))[offsets[:-1]] * (
        np.diff(offsets) > 0
    )
    return {"text": folded, "family": min_hashes.view(np.int64)}


def _find_toxic_terms(
    folded: DataFrame, toxic_share: float, max_terms: int
) -> dict[str, float]:
    """Find terms that occur mostly in toxic texts, weighted by their toxic rate above chance."""
    words = folded.selectExpr(
        "label", "explode(array_distinct(split(trim(text), ' '))) AS word"
    )
    word_counts = words.groupBy("word").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("n")
    )
    stems_expr = (
        f"transform(filter(sequence{_STEM_LENGTHS}, k -> k <= length(word)),"
        " k -> concat(left(word, k), '*'))"
    )
    term_counts = (
        word_counts.selectExpr(
            f"explode(array_append({stems_expr}, word)) AS term", "toxic", "n"
        )
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    )
    n_toxic, n_total = F.col("toxic"), F.col("n")
    weight = (n_toxic / (n_total + _PRIOR_CLEAN_USES) - toxic_share) / (1 - toxic_share)
    log_likelihood_ratio = sum(
        F.coalesce(count * F.log(count / (n_total * share)), F.lit(0.0))
        for count, share in (
            (n_toxic, toxic_share),
            (n_total - n_toxic, 1 - toxic_share),
        )
    )
    toxic_terms = term_counts.where(
        (weight >= _MIN_WEIGHT) & (log_likelihood_ratio >= _MIN_EVIDENCE)
    )
    top_terms = toxic_terms.orderBy(log_likelihood_ratio.desc(), "term").limit(
        max_terms
    )
    return dict(map(tuple, top_terms.select("term", weight).collect()))


def _best_threshold(
    density: np.ndarray, is_toxic: np.ndarray, base_threshold: float
) -> float:
    """Grid-search thresholds and return the median of those with the fewest misclassifications."""
    thresholds = base_threshold * np.geomspace(1 / 16, 16, 161)
    error_counts = np.array(
        [np.sum((density >= threshold) != is_toxic) for threshold in thresholds]
    )
    best_thresholds = thresholds[error_counts == error_counts.min()]
    return float(best_thresholds[len(best_thresholds) // 2])
