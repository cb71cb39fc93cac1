"""Text quality rules, applied as a short-circuit cascade ordered by cost per rejection."""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hopgraph.llm import signals
from hopgraph.llm.tasks import Columns, add_computed_columns, map_texts, sanitize_utf8
from hopgraph.llm.texts import Texts

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

_RESULT_SCHEMA = (
    "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, "
    "n_repeat_words BIGINT, base_failed BOOLEAN, kept BOOLEAN, rejected_by STRING"
)


@dataclass(frozen=True)
class Rule:
    """A filter that rejects texts whose ``signal`` is outside ``[low, high]`` (inclusive)."""

    name: str
    signal: Callable[[Texts], np.ndarray]
    low: float = -np.inf
    high: float = np.inf

    def rejects(self, texts: Texts) -> np.ndarray:
        """Return a boolean mask of the texts this rule rejects."""
        values = self.signal(texts)
        return (values < self.low) | (values > self.high)


@dataclass(frozen=True)
class CascadeStep:
    """A rule in a cascade, with its cost and rejection rate on the sampled texts that reach it."""

    rule: Rule
    seconds_per_text: float
    rejection_rate: float


RULES = (
    Rule("word_length", signals.mean_word_length, low=2, high=14),
    Rule("symbols", signals.symbols_per_word, high=0.2),
    Rule("exclamations", signals.exclamations_per_word, high=0.3),
    Rule("capitals", signals.capital_share, high=0.4),
    Rule("digits", signals.digit_share, high=0.4),
    Rule("letterless_words", signals.letterless_word_share, high=0.3),
    Rule("stutter", signals.stutter_share, high=0.3),
    Rule("duplicate_lines", signals.duplicate_line_share, high=0.5),
    Rule("ellipses", signals.ellipsis_line_share, high=0.5),
)


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 4_000
) -> list[CascadeStep]:
    """Order the rules by rejections per second, profiled on the executors over a sample.

    Each rule is scored on the texts that pass the base check and all preceding rules, so a
    redundant rule is ranked later. Rules that reject nothing come last, cheapest first. Input
    order is preserved for ties and when the sample is empty. Rule order affects only the cost of
    the cascade, never which texts it keeps.
    """

    def profile_rules(batch: pa.RecordBatch) -> Columns:
        texts = Texts.of(batch["text"])
        rows = np.flatnonzero(~_compute_base_metrics(texts)["base_failed"])
        cost_weights = texts.lengths[rows] / max(texts.lengths[rows].sum(), 1)
        columns = {}
        for i, rule in enumerate(rules):
            start_time = time.process_time()
            columns[f"rejects_{i}"] = rule.rejects(texts.take(rows))
            columns[f"seconds_{i}"] = (time.process_time() - start_time) * cost_weights
        return columns

    if not rules:
        return []
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample = (
        docs.select("text")
        .sample(fraction, seed=0)
        .select(sanitize_utf8().alias("text"))
    )
    schema = ", ".join(
        f"rejects_{i} BOOLEAN, seconds_{i} DOUBLE" for i in range(len(rules))
    )
    profile = [
        column.to_numpy()
        for column in map_texts(sample, profile_rules, schema).toArrow()
    ]
    return order_rules(rules, np.array(profile[::2], bool), np.array(profile[1::2]))


def order_rules(
    rules: Sequence[Rule], rejected: np.ndarray, seconds: np.ndarray
) -> list[CascadeStep]:
    """Order the rules greedily, given rejection and cost matrices with one row per rule."""
    steps = []
    remaining = list(range(len(rules)))
    active = np.ones(rejected.shape[1], bool)
    while remaining:
        n_active = max(active.sum(), 1)
        costs, rates = (
            seconds[:, active].sum(1) / n_active,
            rejected[:, active].sum(1) / n_active,
        )
        best = max(
            remaining, key=lambda i: (rates[i] / max(costs[i], 1e-12), -costs[i])
        )
        steps.append(CascadeStep(rules[best], float(costs[best]), float(rates[best])))
        remaining.remove(best)
        active &= ~rejected[best]
    return steps


def apply_quality_rules(
    docs: DataFrame, cascade: Sequence[CascadeStep] | None = None
) -> DataFrame:
    """Add base metrics and the filter result. Each rule runs only on texts not yet rejected.

    Words are split on ASCII whitespace. These columns are added, replacing any of the same name:

    - ``n_words``, plus ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` as
      defined in ``signals``;
    - ``base_failed``: the text has fewer than 10 words, or more than 20% of them are repeated;
    - ``kept``: the text passes the base check and every rule;
    - ``rejected_by``: ``base``, the name of the first rule that rejects the text, or null.

    Each row is evaluated independently on its full ``text``. A null or empty text has no words
    and fails the base check.

    Args:
        cascade: defaults to ``RULES``, ordered by ``plan_cascade`` for these documents.
    """
    rules = [step.rule for step in (plan_cascade(docs) if cascade is None else cascade)]

    def evaluate_batch(column: pa.Array) -> Columns:
        texts = Texts.of(column)
        metrics = _compute_base_metrics(texts)
        keep_mask = ~metrics["base_failed"]
        reasons = np.where(keep_mask, None, "base")
        rows, active_texts = np.arange(len(texts)), texts
        for rule in rules:
            if not keep_mask[rows].all():
                rows = np.flatnonzero(keep_mask)
                active_texts = texts.take(rows)
            rejected_rows = rows[rule.rejects(active_texts)] if len(rows) else rows
            keep_mask[rejected_rows], reasons[rejected_rows] = False, rule.name
        return {**metrics, "kept": keep_mask, "rejected_by": reasons.tolist()}

    return add_computed_columns(docs, sanitize_utf8(), evaluate_batch, _RESULT_SCHEMA)


def _compute_base_metrics(texts: Texts) -> dict[str, np.ndarray]:
    words = texts.words
    n_words = words.counts
    n_repeated = signals.repeated_words(words)
    return {
        "n_words": n_words,
        "word_chars": signals.word_characters(texts),
        "n_symbols": signals.symbols(texts),
        "n_dup_lines": signals.duplicate_lines(texts),
        "n_repeat_words": n_repeated,
        "base_failed": (n_words < MIN_WORDS)
        | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words),
    }
