"""Follower counts from a stream of follow and unfollow events that may be late or duplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hopgraph.jobs.edge_store import EdgeStore
from hopgraph.sources.keyed_table import KeyedTable
from hopgraph.sources.tables import SCHEMAS
from hopgraph.streaming.inbox import Inbox


class FollowerCounts:
    """Updates each user's follower count from the net edge changes in each micro-batch.

    The edge store tracks the latest event for each edge, so no watermark is needed and events
    can arrive arbitrarily late.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        self._edges = EdgeStore(spark, root)
        self._counts = KeyedTable(spark, f"{root}/counts", ["id"])

    def create(self, edges: DataFrame) -> None:
        """Store the initial graph and its follower counts, leaving existing tables unchanged."""
        self._edges.create(edges)
        if not self._counts.exists():
            self._counts.commit(_sum_by_user(self._edges.edges(), "1"))

    def start(self, inbox: Inbox) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if one exists."""
        events = inbox.rows(self._spark, SCHEMAS["follow_events"])
        return inbox.start(events, self.apply_batch, self._root)

    def apply_batch(self, events: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Counts commit before edges, so a retry sees the same changes."""

        def update_counts(changes: DataFrame) -> None:
            deltas = _sum_by_user(changes, "IF(present, 1, -1)")
            self._counts.add_counts(deltas.where("n_followers <> 0"), batch_id)

        self._edges.apply(events, batch_id, before_commit=update_counts)

    def read(self) -> DataFrame:
        """Return the stored ``(id, n_followers)`` rows for users with at least one follower."""
        return self._counts.read()


def _sum_by_user(edges: DataFrame, delta_sql: str) -> DataFrame:
    edges_by_user = edges.where("src <> dst").groupBy(F.col("src").alias("id"))
    return edges_by_user.agg(F.expr(f"sum({delta_sql}) AS n_followers"))
