"""Single-source hop distances, updated incrementally from a stream of crawled edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hopgraph.operators import edges as E
from hopgraph.operators.relaxation import relax_distances
from hopgraph.operators.search import find_reachable
from hopgraph.operators.traversal import AT_START
from hopgraph.plans.materialize import Materialized, UnionAccumulator, materialize
from hopgraph.plans.skew import skew_join
from hopgraph.sources.keyed_table import KeyedTable
from hopgraph.sources.tables import SCHEMAS
from hopgraph.sources.versions import VersionStore
from hopgraph.streaming.inbox import Inbox

# A large batch with at least this fraction of all edges changes distances throughout the graph.
_BULK_FRACTION = 1 / 16


class LiveDistances:
    """Adds each micro-batch to the stored edges and upserts only the distances that improve.

    Relaxation starts at the new edges and stops when no distance decreases. Edges are bucketed
    by ``src`` and distances by ``id``, so a small change reads only the affected buckets.
    For bulk updates, all edges are partitioned into blocks once instead of rescanned at each level.
    """

    def __init__(
        self, spark: SparkSession, root: str, source: E.VertexId | None
    ) -> None:
        self._spark = spark
        self._root = root
        self._source = source
        self._edges = KeyedTable(
            spark, f"{root}/edges", ["src", "dst"], found_by=["src"]
        )
        self._distances = KeyedTable(spark, f"{root}/distances", ["id"])

    def start(self, inbox: Inbox) -> StreamingQuery:
        """Start the streaming query. Resuming from a checkpoint requires the same source vertex."""
        VersionStore(self._spark, self._root, "settings").once(
            lambda _: None, source=self._source
        )
        edges = inbox.rows(self._spark, SCHEMAS["follows"])
        return inbox.start(edges, self.apply_batch, self._root)

    def apply_batch(self, edges: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of ``(src, dst)`` rows."""
        if self._distances.has_batch(batch_id):
            return
        new_edges = materialize(E.simple_edges(edges))
        if not self._edges.has_batch(batch_id):
            self._edges.commit(new_edges, batch_id=batch_id)
        source_df = E.find_user(edges, self._source).selectExpr("id", AT_START)
        if (
            not new_edges.small
            and new_edges.rows >= _BULK_FRACTION * self._edges.n_stored_rows()
        ):
            seed_df = materialize(source_df, few_rows=True).df
            known_df = (
                self._distances.scan() if self._distances.exists() else seed_df.limit(0)
            )
            updates = relax_distances(self._edges.scan(), known_df, seed_df)
        elif self._distances.exists():
            users = materialize(E.users(new_edges.df), like=new_edges)
            candidates = _get_candidate_distances(
                new_edges.df, materialize(self._distances.lookup(users), like=users)
            )
            updates = self._spread(candidates.unionByName(source_df))
        else:
            updates = find_reachable(edges, self._source)
        self._distances.commit(updates, batch_id=batch_id)

    def read(self) -> DataFrame:
        """Return the stored ``(id, dist)`` rows for all reached vertices."""
        return self._distances.read()

    def _spread(self, candidates: DataFrame) -> DataFrame:
        """Propagate ``candidates`` until convergence and return the improved ``(id, dist)`` rows."""
        updates, frontier = UnionAccumulator(), None
        while frontier is None or frontier.rows:
            best_candidates = materialize(_get_min_distances(candidates), like=frontier)
            # Distances only decrease, so stale rows in the scan do not affect the minimum.
            known_df = self._distances.scan(best_candidates)
            if updates.all is not None:
                known_df = known_df.unionByName(updates.all.df)
            matched_df = known_df.join(
                best_candidates.select("id").hinted(), "id", "semi"
            )
            combined_df = best_candidates.df.withColumn(
                "is_new", F.lit(True)
            ).unionByName(matched_df, True)
            min_distances = combined_df.groupBy("id").agg(
                F.expr("min(dist) FILTER (WHERE is_new) AS dist"),
                F.expr("min(dist) FILTER (WHERE is_new IS NULL) AS old"),
            )
            improved_df = min_distances.where("old IS NULL OR dist < old").drop("old")
            frontier = materialize(improved_df, like=best_candidates)
            updates.add(frontier)
            candidates = _get_candidate_distances(
                self._edges.scan(frontier.select("id AS src")), frontier
            )
        return _get_min_distances(updates.all.df)


def _get_candidate_distances(edges: DataFrame, frontier: Materialized) -> DataFrame:
    joined_df = skew_join(edges, frontier.select("id AS src", "dist"), ["src"])
    return joined_df.selectExpr("dst AS id", "dist + 1 AS dist")


def _get_min_distances(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("id").agg(F.min("dist").alias("dist"))
