"""Deterministic, size-limited sampling of labelled documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``(doc_id, label, text)`` for at most ``max_rows`` ids that have a 0/1 label.

    Ids are sampled by hash, so the result does not depend on partitioning or row order. Null
    labels are ignored, and conflicting labels resolve to 1. The sampled labels are bounded by
    ``max_rows`` and broadcast to avoid shuffling the texts.
    """
    sampled_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
