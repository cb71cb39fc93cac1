"""Validate and apply follow and unfollow events ``(event_id, src, dst, kind, event_ts)``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.operators.edges import drop_null_endpoints
from hopgraph.plans.materialize import materialize

_IS_VALID = (
    "src IS NOT NULL AND dst IS NOT NULL AND event_ts IS NOT NULL"
    " AND kind IS NOT NULL AND kind IN ('follow', 'unfollow')"
)


def valid_events(events: DataFrame) -> DataFrame:
    """Return events with all required fields and a kind of exactly ``follow`` or ``unfollow``."""
    return events.where(_IS_VALID)


def get_invalid_events(events: DataFrame) -> DataFrame:
    """Return the events that fail validation."""
    return events.where(f"NOT ({_IS_VALID})")


def get_latest_events(events: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest valid event per edge, by timestamp then id; ``present`` marks a follow.

    ``group_cols`` names additional columns to group by, such as a week.
    """
    latest = F.expr(
        "max(struct(event_ts, event_id, kind = 'follow' AS present)) AS last"
    )
    keys = ["src", "dst", *group_cols]
    return valid_events(events).groupBy(*keys).agg(latest).select(*keys, "last.*")


def apply_events_to_edges(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Return the edges after applying all events. The result may contain duplicates.

    If there are few unfollows, they are broadcast to avoid shuffling the edges.
    """
    latest_events = materialize(get_latest_events(events), active="NOT present")
    unfollows = latest_events.active.select("src", "dst")
    base_edges = (
        drop_null_endpoints(edges)
        if unfollows.small
        else drop_null_endpoints(edges).distinct()
    )
    remaining_edges = base_edges.join(unfollows.hinted(), ["src", "dst"], "anti")
    return remaining_edges.unionByName(
        latest_events.df.where("present").select("src", "dst")
    )
