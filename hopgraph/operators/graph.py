"""An edge table optimized for repeated joins with traversal frontiers."""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.plans.materialize import Materialized, union_materialized
from hopgraph.plans.sizes import row_bytes_sql, task_count
from hopgraph.plans.skew import HotKeys, skew_join


class Graph:
    """Cached edges ``(src, dst, ...)`` that need not be reshuffled on each iteration.

    Small frontiers use a broadcast join. The first large frontier triggers a one-time
    repartition and sort of the edges by ``src``, with hot keys salted across shards; after that
    only frontiers are shuffled. Both strategies return the same rows, including duplicate edges.

    Use it as a context manager to release the cache on exit. A lost cache block is recomputed
    from the input.
    """

    def __init__(self, edges: DataFrame) -> None:
        spark = edges.sparkSession
        self._owned: DataFrame | None = None
        if edges.storageLevel == StorageLevel.NONE:
            self._owned = edges.persist()
        size_bytes, n_partitions, self._approx_users = (
            edges.selectExpr("*", "spark_partition_id() AS partition_no")
            .selectExpr(
                f"coalesce(sum({row_bytes_sql(edges.schema)}), 0)",
                "coalesce(max(partition_no), 0) + 1",
                "approx_count_distinct(src, 0.15)",
            )
            .first()
        )
        self._n_tasks = task_count(spark, size_bytes)
        self.edges = edges.coalesce(self._n_tasks)
        if 2 * n_partitions < min(self._n_tasks, spark.sparkContext.defaultParallelism):
            # Repartition, as a few highly compressed files would leave most cores idle each round.
            repartitioned = edges.repartition(
                self._n_tasks, "src", "dst", F.spark_partition_id()
            )
            self.edges = self._cache_instead(repartitioned)

    def __enter__(self) -> Graph:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.close()

    def close(self) -> None:
        """Release the cache, unless the caller had cached the edges already."""
        if self._owned is not None:
            self._owned.unpersist()
        self._owned = None

    def expand(self, frontier: Materialized) -> DataFrame:
        """Join each frontier row to its vertex's outgoing edges.

        The result has the columns of both. ``src`` is the sender and ``id`` the receiver.
        """
        return self._join(frontier, "inner").withColumnRenamed("dst", "id")

    def is_mostly_spent(self, n_expanded: int, frontier_size: int) -> bool:
        """Return whether enough is expanded to prune the graph for the many small final rounds."""
        return n_expanded >= max(self._approx_users / 2, 3 * frontier_size)

    def beyond(self, expanded: Materialized, *frontier: Materialized) -> Graph:
        """Return the graph without the edges into already visited vertices.

        ``expanded`` vertices no longer need their outgoing edges either; ``frontier`` vertices do.
        """
        visited = union_materialized(
            [part.select("id AS dst") for part in (expanded, *frontier)]
        )
        remaining = self.edges
        if not visited.small:
            # Most such edges start at an expanded vertex and can be dropped without a shuffle.
            remaining = self._join(expanded.select("id"), "anti").distinct()
        return Graph(
            skew_join(remaining, visited, ["dst"], "anti", keys_like=self.edges)
        )

    def _join(self, vertices: Materialized, how: str) -> DataFrame:
        if vertices.small:
            return self.edges.join(
                vertices.hinted().withColumnRenamed("id", "src"), "src", how
            )
        hot_keys, sharded = self._sharded
        replicated = hot_keys.replicate(
            vertices.df.withColumnRenamed("id", "src")
        ).hint("merge")
        shard_cols = hot_keys.shard_columns
        return sharded.join(replicated, ["src", *shard_cols], how).drop(*shard_cols)

    @cached_property
    def _sharded(self) -> tuple[HotKeys, DataFrame]:
        hot_keys = HotKeys(self.edges, ["src"])
        partition_keys = ["src", *hot_keys.shard_columns]
        # Salt by input partition too, so that duplicates of an edge stay spread across shards.
        with_partition_id = self.edges.withColumn("origin", F.spark_partition_id())
        salted = hot_keys.scatter(with_partition_id).drop("origin")
        partitioned = salted.repartition(
            self._n_tasks, *partition_keys
        ).sortWithinPartitions(*partition_keys)
        self.edges = self._cache_instead(partitioned).drop(*hot_keys.shard_columns)
        return hot_keys, partitioned

    def _cache_instead(self, edges: DataFrame) -> DataFrame:
        # The planner sees a cached table's partitioning only once the cache is materialized.
        edges.persist().count()
        self.close()
        self._owned = edges
        return edges
