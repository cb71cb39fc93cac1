"""Document quality classifier: an additive model with pairwise interactions over text features."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.llm import signals
from hopgraph.llm.additive import AdditiveModel, fit_additive_model
from hopgraph.llm.tasks import Columns, add_computed_columns, sanitize_utf8
from hopgraph.llm.texts import Texts
from hopgraph.llm.training import labelled_sample

# Order matters: model terms reference features by their index in this tuple.
FEATURES = (
    signals.word_count,
    signals.mean_word_length,
    signals.symbols_per_word,
    signals.exclamations_per_word,
    signals.periods_per_word,
    signals.commas_per_word,
    signals.capital_share,
    signals.digit_share,
    signals.letterless_word_share,
    signals.short_word_share,
    signals.stutter_share,
    signals.distinct_word_share,
    signals.repeated_word_share,
    signals.misplaced_case_share,
    signals.words_per_line,
    signals.duplicate_line_share,
    signals.unfinished_line_share,
)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    max_rows: int = 40_000,
) -> AdditiveModel:
    """Train a binary quality classifier.

    Features are extracted on the executors; the texts are never collected to the driver. If there
    are no labelled documents, the model scores every text 0.5.

    Args:
        labels: a DataFrame with ``doc_id`` and the 0/1 column named by ``label_col``.
        max_rows: the maximum number of labelled documents to train on.
    """
    feature_names = [feature.__name__ for feature in FEATURES]
    features_df = add_computed_columns(
        labelled_sample(docs, labels, label_col, max_rows),
        sanitize_utf8(),
        lambda texts: dict(
            zip(feature_names, np.ascontiguousarray(_extract_features(texts).T))
        ),
        ", ".join(f"{name} DOUBLE" for name in feature_names),
    )
    deduped_df = features_df.groupBy("doc_id").agg(
        F.min(F.struct("label", *feature_names)).alias("row")
    )
    table = deduped_df.select("doc_id", "row.*").toArrow().sort_by("doc_id")
    feature_matrix = np.column_stack([table[name].to_numpy() for name in feature_names])
    return fit_additive_model(feature_matrix, table["label"].to_numpy())


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= 0.5``).

    Each score depends only on the row's full ``text``, so duplicate rows get the same score. Null
    texts are treated as empty, with all features 0. Existing columns with the output names are
    replaced; all others pass through.
    """

    def score_batch(texts: pa.Array) -> Columns:
        return {"score": model.probability(_extract_features(texts))}

    scored_df = add_computed_columns(docs, sanitize_utf8(), score_batch, "score DOUBLE")
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _extract_features(column: pa.Array) -> np.ndarray:
    texts = Texts.of(column)
    return np.column_stack([feature(texts) for feature in FEATURES]).astype(np.float64)
