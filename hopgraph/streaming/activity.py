"""Hourly follow and unfollow counts, grouped by the followed user's distance from a source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hopgraph.functions.calendar import utc_hour_sql
from hopgraph.operators.events import valid_events
from hopgraph.plans.materialize import materialize
from hopgraph.sources.keyed_table import KeyedTable
from hopgraph.sources.tables import SCHEMAS
from hopgraph.streaming.inbox import Inbox


class ActivityByHop:
    """Counts each event exactly once in its event-time hour, however late it arrives.

    There is no watermark because no event may be dropped. For deduplication, processed event ids
    are stored in a bucketed table instead of executor memory; each batch looks up only its own ids.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        self._distances = KeyedTable(spark, f"{root}/distances", ["id"])
        self._counted = KeyedTable(spark, f"{root}/counted", ["event_id"])
        self._counts = KeyedTable(spark, f"{root}/counts", ["hour_start", "dist"])

    def create(self, distances: DataFrame) -> None:
        """Create the ``(id, dist)`` lookup table used to group events, if it does not exist."""
        if not self._distances.exists():
            self._distances.commit(distances)

    def start(self, inbox: Inbox) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if one exists."""
        events = valid_events(inbox.rows(self._spark, SCHEMAS["follow_events"]))
        return inbox.start(events, self._apply_batch, self._root)

    def read(self) -> DataFrame:
        """Return ``(hour_start, dist, n_follows, n_unfollows)``; null ``dist`` means unreached."""
        return self._counts.read()

    def _apply_batch(self, events: DataFrame, batch_id: int) -> None:
        """Count new events. Counts commit before event ids, so a retry sees the same new events."""
        if self._counted.has_batch(batch_id):
            return
        new_events = materialize(events.distinct())
        if self._counted.exists():
            duplicates = new_events.subset(self._counted.lookup(new_events))
            new_events = materialize(
                new_events.df.join(duplicates.hinted(), "event_id", "anti"),
                like=new_events,
            )
        # Pre-aggregate by user to reduce each hot key to one row per hour before the join.
        hour = F.expr(f"{utc_hour_sql('event_ts')} AS hour_start")
        user_counts = materialize(
            new_events.df.groupBy(hour, F.expr("src AS id")).agg(
                F.expr("count_if(kind = 'follow') AS n_follows"),
                F.expr("count_if(kind = 'unfollow') AS n_unfollows"),
            ),
            like=new_events,
        )
        hop_counts = (
            user_counts.df.join(self._distances.lookup(user_counts), "id", "left")
            .groupBy("hour_start", "dist")
            .agg(
                F.sum("n_follows").alias("n_follows"),
                F.sum("n_unfollows").alias("n_unfollows"),
            )
        )
        self._counts.add_counts(hop_counts, batch_id)
        self._counted.commit(new_events.select("event_id"), batch_id=batch_id)
