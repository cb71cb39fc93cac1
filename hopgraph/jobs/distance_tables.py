"""Persistent hop distance tables, refreshed with incremental writes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.operators import search
from hopgraph.operators.edges import VertexId
from hopgraph.plans.materialize import Materialized, materialize
from hopgraph.plans.scratch import scratch_scope
from hopgraph.plans.skew import skew_join
from hopgraph.sources.keyed_table import KeyedTable
from hopgraph.sources.versions import VersionStore

_CHANGE_TYPE_SQL = """CASE WHEN old_dist IS NULL THEN 'gained' WHEN new_dist IS NULL THEN 'lost'
                  WHEN new_dist < old_dist THEN 'closer' ELSE 'farther' END"""


class DistanceTable:
    """Table of ``(id, dist)`` for the vertices reachable from a single source."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, ["id"])

    def read(self) -> DataFrame:
        """Return the stored distances."""
        return self._table.read()

    def refresh(self, edges: DataFrame, source: VertexId | None) -> DataFrame:
        """Sync the table with a search of ``edges``; return ``(id, old_dist, new_dist, effect)``.

        Distances are fully recomputed. An incremental repair after unfollows would scan the edges
        in at least as many rounds: first to invalidate distances, then to find new ones.
        """
        distances = search.find_reachable(edges, source).df
        if self._table.exists():
            changes = _sync_distances(self._table, self._table.read(), distances)
        else:
            self._table.commit(distances)
            changes = distances.selectExpr(
                "id", "CAST(NULL AS BIGINT) AS old_dist", "dist AS new_dist"
            )
        return changes.selectExpr(
            "id", "old_dist", "new_dist", f"{_CHANGE_TYPE_SQL} AS effect"
        )


class SourceDistanceTable:
    """Table of ``(source_id, id, dist)`` for multiple sources.

    Each run writes its own directory, including a small index that maps every source to its latest
    run. Refreshing a source therefore never reads or rewrites the distances of other sources.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._runs = VersionStore(spark, path, "run")

    def read(self) -> DataFrame:
        """Return the distances from the latest run of each source."""
        if (latest := self._runs.latest()) is None:
            raise FileNotFoundError(f"no table at {self._path}")
        live_runs = {latest.number, *latest.facts["live"]}
        distances = self._spark.read.parquet(
            *(f"{self._runs.find(run).path}/distances" for run in live_runs)
        )
        if len(live_runs) > 1:
            latest_runs = self._spark.read.parquet(f"{latest.path}/sources")
            source_index = Materialized(
                latest_runs, latest.facts["rows"], latest.facts["size"]
            )
            distances = skew_join(distances, source_index, ["source_id", "run"], "semi")
        return distances.select("source_id", "id", "dist")

    @scratch_scope()
    def refresh(self, edges: DataFrame, sources: DataFrame) -> None:
        """Recompute the distances for ``sources``, leaving all other sources unchanged."""
        latest = self._runs.latest()
        run = self._runs.next_number()
        path = self._runs.free_path(run)
        distances = search.distances_from_each(edges, sources)
        distances.withColumn("run", F.lit(run)).write.parquet(f"{path}/distances")
        source_runs = sources.select("source_id", F.lit(run).alias("run"))
        if latest is not None:
            source_runs = source_runs.unionByName(
                self._spark.read.parquet(f"{latest.path}/sources")
            )
        latest_runs = source_runs.groupBy("source_id").agg(F.max("run").alias("run"))
        source_index = materialize(latest_runs, path=f"{path}/sources")
        live_runs = (
            [row.run for row in source_index.df.select("run").distinct().collect()]
            if latest
            else []
        )
        self._runs.seal(
            run, path, live=live_runs, rows=source_index.rows, size=source_index.size
        )


def _sync_distances(
    table: KeyedTable, stored: DataFrame, recomputed: DataFrame
) -> DataFrame:
    """Upsert new and changed distances, delete unreachable vertices, and return the changes."""
    old = stored.withColumnRenamed("dist", "old_dist")
    new = recomputed.withColumnRenamed("dist", "new_dist")
    changes = materialize(
        old.join(new, table.keys, "full").where("NOT old_dist <=> new_dist")
    )
    if changes.rows:
        updates = changes.df.selectExpr(*table.keys, "new_dist AS dist")
        table.commit(updates, delete_where="dist IS NULL")
    return changes.df
