"""Merge a stream of candidate distances into a stored search state."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from hopgraph.jobs.state_store import StateStore
from hopgraph.sources.tables import SCHEMAS
from hopgraph.streaming.inbox import Inbox


def start_candidate_merge(
    spark: SparkSession, root: str, inbox: Inbox
) -> StreamingQuery:
    """Merge each micro-batch into the ``StateStore`` at ``root``, resuming from any checkpoint."""
    candidates = inbox.rows(spark, SCHEMAS["candidates"])
    return inbox.start(candidates, StateStore(spark, root).merge, root)
