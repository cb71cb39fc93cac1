"""Per-round snapshots of the BFS state, for inspecting and resuming a search."""

import itertools

from pyspark.sql import DataFrame, SparkSession

from hopgraph.filesystem import require_path_absent
from hopgraph.functions.colors import IS_GRAY
from hopgraph.operators import state as S
from hopgraph.plans.materialize import Materialized, materialize
from hopgraph.plans.scratch import scratch_scope
from hopgraph.sources.versions import VersionStore


class SnapshotStore:
    """Stores vertex status per round in ``<root>/round-<k>``, and static adjacency lists once."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        self._lists_dir = f"{root}/neighbors"
        self._rounds = VersionStore(spark, root, "round")

    @scratch_scope()
    def record(self, state: DataFrame) -> int:
        """Save ``state`` as round 0, run until the frontier is empty, and return the last round."""
        require_path_absent(self._spark, self._root)
        S.get_adjacency_lists(state).write.parquet(self._lists_dir)
        initial = self._store(0, S.get_vertex_status(state))
        timeline = materialize(
            S.with_round_candidates(
                S.get_vertex_status(state), S.compute_candidates_by_round(state)
            ),
            like=initial,
        )
        for round_no in itertools.count(1):
            if not self._store(
                round_no, S.get_state_after_round(timeline.df, round_no)
            ).active.rows:
                return round_no

    def history(self) -> DataFrame:
        """Return ``(round_no, id, dist, color)`` for all complete rounds."""
        return self._spark.read.parquet(
            *(version.path for version in self._rounds.complete())
        )

    def state_after(self, round_no: int) -> DataFrame:
        """Return the full, resumable state after ``round_no``, including adjacency lists."""
        if (version := self._rounds.find(round_no)) is None:
            raise LookupError(f"{self._root} holds no complete round {round_no}")
        status = self._spark.read.parquet(version.path)
        return S.with_adjacency_lists(status, self._spark.read.parquet(self._lists_dir))

    def _store(self, round_no: int, status: DataFrame) -> Materialized:
        path = self._rounds.free_path(round_no)
        snapshot_df = status.selectExpr(f"{round_no} AS round_no", *S.STATUS_COLUMNS)
        snapshot = materialize(snapshot_df, path=path, active=IS_GRAY)
        self._rounds.seal(round_no, path)
        return snapshot
