"""Joins that mitigate data skew by salting hot keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.plans.materialize import Materialized, materialize
from hopgraph.plans.sizes import hot_key_rows

MAX_HOT_KEYS = 200_000
# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLE_ROWS_PER_SHARD = 200


class HotKeys:
    """Detect and salt keys that have too many rows for one task.

    Row counts per key are estimated from a sample to avoid a full shuffle. The estimates affect
    only partitioning: every row is still processed, and results do not depend on them.

    The threshold scales with the data, so fewer than ``MAX_HOT_KEYS`` keys can exceed it. Each is
    stored as a 64-bit hash, which limits the broadcast table to a few megabytes for any input. A
    hash collision only causes a key to be salted unnecessarily.

    Attributes:
        total_rows: estimated total row count of the hot keys; 0 if there are none.
        shard_rows: target row count per shard.
        shard_columns: the salt columns that ``scatter`` and ``replicate`` add to the join key.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], shard_column: str = "shard"
    ) -> None:
        self._hash = F.xxhash64(*keys)
        threshold = hot_key_rows(rows.sparkSession)
        fraction = min(1.0, _SAMPLE_ROWS_PER_SHARD / threshold)
        counts = (
            rows.select(*keys)
            .sample(fraction, seed=0)
            .groupBy(self._hash.alias("key_hash"))
            .agg(F.expr(f"ceil(count(1) / {fraction!r}D) AS n"))
        )
        candidates = materialize(
            counts.where(f"n > {threshold}"), few_rows=True, metrics={"total": "sum(n)"}
        )
        self.total_rows = candidates.metrics["total"] or 0
        self.shard_rows = max(threshold, math.ceil(self.total_rows / MAX_HOT_KEYS))
        self.shard_columns = [shard_column] if self.total_rows else []
        n_shards_sql = f"CAST(ceil(n / {self.shard_rows}) AS INT) AS n_shards"
        hot_keys = candidates.df.where(f"n > {self.shard_rows}")
        self._shard_counts = F.broadcast(hot_keys.selectExpr("key_hash", n_shards_sql))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows with hot keys and the remaining rows as separate DataFrames."""
        if not self.total_rows:
            return rows.where("false"), rows
        return self._match(rows, "semi"), self._match(rows, "anti")

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign each row to a shard of its key by content hash, so retries are deterministic."""
        return self._add_shard(
            rows, f"pmod(hash({', '.join(rows.columns)}), nvl(n_shards, 1))"
        )

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row to all of its key's shards."""
        return self._add_shard(rows, "explode(sequence(0, nvl(n_shards, 1) - 1))")

    def _add_shard(self, rows: DataFrame, shard_sql: str) -> DataFrame:
        if not self.total_rows:
            return rows
        [shard_column] = self.shard_columns
        return self._match(rows, "left").selectExpr(
            *rows.columns, f"{shard_sql} AS {shard_column}"
        )

    def _match(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(self._shard_counts, self._hash == F.col("key_hash"), how)


def skew_join(
    rows: DataFrame,
    lookup: DataFrame | Materialized,
    keys: Sequence[str],
    how: str = "inner",
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to ``lookup``, which is materialized first to get its size.

    A small lookup table is broadcast. Otherwise the hot keys of ``rows`` are salted into shards and
    the matching lookup rows are replicated to each. Duplicate rows hash to the same shard, so
    callers should aggregate them first.

    Args:
        how: ``inner``, ``left``, ``semi`` or ``anti``.
        keys_like: a DataFrame with the same hot keys as ``rows`` that is cheaper to scan.
    """
    if isinstance(lookup, DataFrame):
        lookup = materialize(lookup)
    if lookup.small:
        return rows.join(lookup.hinted(), list(keys), how)
    hot = HotKeys(rows if keys_like is None else keys_like, keys)
    replicated = hot.replicate(lookup.df).hint("merge")
    return (
        hot.scatter(rows)
        .join(replicated, [*keys, *hot.shard_columns], how)
        .drop(*hot.shard_columns)
    )


def join_endpoints(
    edges: DataFrame, vertices: Materialized, how: str = "inner"
) -> DataFrame:
    """Join vertex columns to both endpoints of each edge, as ``src_<name>`` and ``dst_<name>``."""
    attrs = [name for name in vertices.df.columns if name != "id"]
    joined = edges
    for end in ("src", "dst"):
        renamed = vertices.select(
            f"id AS {end}", *(f"{name} AS {end}_{name}" for name in attrs)
        )
        joined = skew_join(joined, renamed, [end], how, keys_like=edges)
    return joined


def many_to_many_skew_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Inner join two DataFrames whose join keys may be skewed on either or both sides.

    Each side is salted and replicated to the other side's shards, spreading a hot key's matches
    over all shard pairs. Both inputs are read twice and should be cheap to scan.
    """
    hot_left = HotKeys(left, keys, "left_shard")
    hot_right = HotKeys(right, keys, "right_shard")
    shard_columns = [*hot_left.shard_columns, *hot_right.shard_columns]
    salted_left = hot_right.replicate(hot_left.scatter(left))
    salted_right = hot_left.replicate(hot_right.scatter(right))
    return salted_left.join(salted_right.hint("merge"), [*keys, *shard_columns]).drop(
        *shard_columns
    )
