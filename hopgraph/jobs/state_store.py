"""Persistent BFS state, updated by merging candidate distances."""

from pyspark.sql import DataFrame, SparkSession

from hopgraph.operators import state as S
from hopgraph.operators.state_checks import get_status_changes
from hopgraph.plans.materialize import materialize
from hopgraph.plans.scratch import scratch_scope
from hopgraph.sources.keyed_table import KeyedTable
from hopgraph.sources.versions import VersionStore


class StateStore:
    """Stores vertex status in an updatable table, and writes the static adjacency lists once."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._lists = VersionStore(spark, root, "neighbors")
        self._marks = KeyedTable(spark, f"{root}/marks", ["id"])

    def create(self, state: DataFrame) -> None:
        """Write the initial state. Does nothing if the store is already initialized."""
        self._lists.once(S.get_adjacency_lists(state).write.parquet)
        if not self._marks.exists():
            self._marks.commit(S.get_vertex_status(state))

    @scratch_scope()
    def merge(self, candidates: DataFrame, batch_id: int | None = None) -> None:
        """Upsert vertices that are new or have a shorter distance or darker color."""
        if self._marks.has_batch(batch_id):
            return
        incoming = materialize(S.aggregate_status(candidates))
        current = materialize(self._marks.lookup(incoming), like=incoming)
        merged = S.aggregate_status(
            S.union_status_and_candidates(current.df, incoming.df)
        )
        self._marks.commit(
            get_status_changes(current.df, merged).select(*S.STATUS_COLUMNS),
            batch_id=batch_id,
        )

    def marks(self) -> DataFrame:
        """Return the current vertex status as ``(id, dist, color)``."""
        return self._marks.read()

    def state(self) -> DataFrame:
        """Return the current state, including adjacency lists."""
        return S.with_adjacency_lists(
            self.marks(), self._spark.read.parquet(self._lists.latest().path)
        )
