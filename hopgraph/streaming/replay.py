"""Backfill: run a streaming job over an existing table."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hopgraph.plans.scratch import scratch_path
from hopgraph.streaming.inbox import Inbox


def split_into_batches(
    df: DataFrame, n_batches: int, arrival: str | None = None
) -> list[DataFrame]:
    """Split a table into batches of roughly equal size, with each row in exactly one batch.

    If given, ``arrival`` names a numeric, non-null column that determines the batch order.
    """
    sort_key = (F.col(arrival) if arrival else F.hash(*df.columns)).cast("double")
    probabilities = [i / n_batches for i in range(1, n_batches)]
    quantiles = df.select(sort_key.alias("position")).approxQuantile(
        "position", probabilities, 0.01
    )
    bounds = [float("-inf"), *quantiles, float("inf")]
    return [
        df.where((sort_key > low) & (sort_key <= high))
        for low, high in pairwise(bounds)
    ]


def replay(
    df: DataFrame,
    start_job: Callable[[Inbox], StreamingQuery],
    *,
    n_batches: int = 3,
    arrival: str | None = None,
    as_text: bool = False,
) -> None:
    """Replay ``df`` in batches, running the job from its checkpoint to termination for each one.

    Batches are written as Parquet files or, with ``as_text``, as text files of the ``line`` column.
    """
    inbox = Inbox(scratch_path(df.sparkSession, "inbox"))
    for batch in split_into_batches(df, n_batches, arrival):
        if as_text:
            batch.select("line").write.mode("append").text(inbox.path)
        else:
            batch.write.mode("append").parquet(inbox.path)
        start_job(inbox).awaitTermination()
