"""A persistent edge table updated from follow and unfollow events."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hopgraph.filesystem import write_dir_if_absent
from hopgraph.operators.edges import drop_null_endpoints
from hopgraph.operators.events import get_latest_events, get_invalid_events
from hopgraph.plans.materialize import Materialized, materialize
from hopgraph.plans.scratch import scratch_scope
from hopgraph.sources.keyed_table import KeyedTable


class EdgeStore:
    """Edge table that tracks the latest event applied to each edge.

    A removed edge is kept as a tombstone, so a late-arriving older follow event cannot restore it.
    Out-of-order and duplicate events are therefore safe.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = KeyedTable(spark, f"{root}/edges", ["src", "dst"])
        self._root = root

    def create(self, edges: DataFrame) -> None:
        """Write the initial edges. Does nothing if the table already exists."""
        if not self._table.exists():
            null_event_cols = [
                "CAST(NULL AS TIMESTAMP) AS event_ts",
                "CAST(NULL AS BIGINT) AS event_id",
            ]
            rows = (
                drop_null_endpoints(edges)
                .distinct()
                .selectExpr("*", *null_event_cols, "true AS present")
            )
            self._table.commit(rows)

    def edges(self) -> DataFrame:
        """Return ``(src, dst, followed_at)``. The timestamp is null for edges with no events."""
        active_edges = self._table.read().where("present")
        return active_edges.selectExpr("src", "dst", "event_ts AS followed_at")

    @scratch_scope()
    def apply(
        self,
        events: DataFrame,
        batch_id: int,
        before_commit: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Merge a batch of events and quarantine the invalid ones in ``rejected/batch-<id>``.

        Args:
            batch_id: identifies the batch. Batches that are already committed are skipped.
            before_commit: callback for updating a derived table. It receives the edges that the
                batch adds or removes, distinguished by ``present``. On retry after a failure, it
                is called again with the same rows.
        """
        if self._table.has_batch(batch_id):
            return
        quarantine_dir = f"{self._root}/rejected/batch-{batch_id:05d}"
        write_dir_if_absent(
            events.sparkSession,
            quarantine_dir,
            get_invalid_events(events).write.parquet,
        )
        changes = self._newly_decided(events)
        if before_commit is not None:
            previous = self._table.lookup(changes).selectExpr(
                "src", "dst", "present AS was_present"
            )
            joined = changes.df.join(previous, self._table.keys, "left")
            before_commit(joined.where("present <> coalesce(was_present, false)"))
        self._table.commit(changes, batch_id=batch_id)

    def _newly_decided(self, events: DataFrame) -> Materialized:
        """Return the latest event per edge, if it is newer than the stored event.

        The table scan skips edges that have no events.
        """
        latest_events = materialize(get_latest_events(events))
        stored = self._table.lookup(
            latest_events, among="event_ts IS NOT NULL"
        ).selectExpr("src", "dst", "struct(event_ts, event_id) AS stored_event")
        is_newer = "stored_event IS NULL OR struct(event_ts, event_id) > stored_event"
        newer_events = latest_events.df.join(stored, self._table.keys, "left").where(
            is_newer
        )
        return materialize(newer_events.drop("stored_event"), like=latest_events)
