"""Truncate lineage in iterative jobs by materializing to shared storage, collecting size metrics.

Catalyst cannot estimate the size of a loop's intermediate results. Measuring them during the write
lets downstream joins choose between a broadcast and a shuffle based on actual sizes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hopgraph.plans.scratch import ScratchFolder, shared_folder
from hopgraph.plans.sizes import broadcast_limit, row_bytes_sql

_MAX_UNION_PARTS = 24
# A checkpoint inherits its plan's size estimate. Self-joining the loop state squares that estimate
# every iteration, until big-integer arithmetic dominates planning time. Writing a table resets it.
_MAX_CHECKPOINT_CHAIN = 6


@dataclass(frozen=True)
class Materialized:
    """A materialized DataFrame and its size statistics.

    Attributes:
        rows: row count, or an upper bound if filtered after materialization.
        size: in-memory size in bytes, or an upper bound as for ``rows``.
        metrics: aggregates observed during the write.
        active: a subset with its own statistics, such as a search frontier.
    """

    df: DataFrame
    rows: int
    size: int
    metrics: Mapping[str, Any] = field(default_factory=dict)
    active: Materialized | None = None
    scratch: ScratchFolder | None = None
    checkpoint_chain: int = 0

    @cached_property
    def small(self) -> bool:
        """Whether the size is within the session's broadcast threshold."""
        return self.size <= broadcast_limit(self.df.sparkSession)

    def hinted(self) -> DataFrame:
        """Return the DataFrame with a join hint: broadcast if small, sort-merge otherwise."""
        return F.broadcast(self.df) if self.small else self.df.hint("merge")

    def select(self, *expressions: str) -> Materialized:
        """Select SQL expressions, keeping the current statistics as upper bounds."""
        return self.subset(self.df.selectExpr(*expressions))

    def where(self, condition: str) -> Materialized:
        """Filter rows, keeping the current statistics as upper bounds."""
        return self.subset(self.df.where(condition))

    def subset(self, df: DataFrame) -> Materialized:
        """Wrap a subset of this result, keeping the current statistics as upper bounds."""
        return Materialized(
            df, self.rows, self.size, checkpoint_chain=self.checkpoint_chain
        )

    def discard(self) -> None:
        """Delete the backing scratch table, if any. Call only after its last read."""
        if self.scratch is not None:
            self.scratch.remove()


def materialize(
    df: DataFrame,
    *,
    like: Materialized | None = None,
    few_rows: bool = False,
    path: str | None = None,
    active: str | None = None,
    metrics: Mapping[str, str] | None = None,
) -> Materialized:
    """Compute ``df`` once and write it to storage that survives executor loss.

    Args:
        few_rows: hint that the result is likely to be small. Small results use a reliable
            checkpoint, which has less fixed overhead than the default Parquet table.
        like: an earlier result of similar size, from which ``few_rows`` is inferred.
        path: a new folder to write the table to instead of scratch space.
        active: a SQL predicate. Matching rows are measured separately and exposed as ``.active``.
        metrics: additional SQL aggregates to observe during the write, keyed by name.
    """
    spark = df.sparkSession
    row_bytes = row_bytes_sql(df.schema)
    aggs = {"n_rows": "count(1)", "n_bytes": f"sum({row_bytes})", **(metrics or {})}
    if active is not None:
        aggs["n_active_rows"] = f"count_if({active})"
        aggs["n_active_bytes"] = f"sum(IF({active}, {row_bytes}, 0))"
    observation = Observation()
    observed = df.observe(
        observation, *(F.expr(f"{sql} AS {name}") for name, sql in aggs.items())
    )

    scratch = None
    depth = 1 if like is None else like.checkpoint_chain + 1
    if (
        path is None
        and (few_rows or (like and like.small))
        and depth <= _MAX_CHECKPOINT_CHAIN
    ):
        shared_folder(spark)
        stored = observed.checkpoint()
    else:
        depth, writer = 0, observed.write
        if path is None:
            scratch = ScratchFolder(spark)
            # Loop state is mostly ids and scores, which do not benefit from dictionary encoding.
            path = scratch.path
            writer = writer.option("parquet.enable.dictionary", "false")
        writer.parquet(path)
        stored = spark.read.schema(df.schema).parquet(path)

    stats = observation.get
    result = Materialized(
        stored, stats["n_rows"], stats["n_bytes"] or 0, checkpoint_chain=depth
    )
    if active is not None:
        active_stats = {
            "rows": stats["n_active_rows"],
            "size": stats["n_active_bytes"] or 0,
        }
        result = replace(result, active=replace(result.where(active), **active_stats))
    return replace(result, metrics=stats, scratch=scratch)


def replace_materialized(
    previous: Materialized, df: DataFrame, **options: Any
) -> Materialized:
    """Materialize the next iteration's state, then discard the previous state."""
    next_state = materialize(df, like=previous, **options)
    previous.discard()
    return next_state


def union_materialized(parts: Sequence[Materialized]) -> Materialized:
    """Union one or more results with the same columns and sum their size statistics."""
    return Materialized(
        reduce(DataFrame.unionByName, (part.df for part in parts)),
        sum(part.rows for part in parts),
        sum(part.size for part in parts),
    )


class UnionAccumulator:
    """An incremental union that compacts its inputs to keep the query plan bounded."""

    def __init__(self, parts: Sequence[Materialized] = ()) -> None:
        self._parts: list[Materialized] = []
        self.all: Materialized | None = None
        for part in parts:
            self.add(part)

    def add(self, part: Materialized) -> None:
        """Append a result, compacting the smallest parts once ``_MAX_UNION_PARTS`` is exceeded."""
        if self.all is not None and not part.rows:
            return
        self._parts.append(part)
        self.all = part if self.all is None else union_materialized([self.all, part])
        if len(self._parts) > _MAX_UNION_PARTS:
            self._parts.sort(key=lambda p: p.size, reverse=True)
            n_largest = _MAX_UNION_PARTS // 4
            to_compact = union_materialized(self._parts[n_largest:])
            self._parts[n_largest:] = [materialize(to_compact.df, like=to_compact)]
            self.all = union_materialized(self._parts)
