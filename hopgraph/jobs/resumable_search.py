"""A checkpointed BFS that can be interrupted at any point and resumed by another process."""

import itertools
import logging

from pyspark.sql import DataFrame, SparkSession

from hopgraph.operators import edges as E
from hopgraph.operators import search
from hopgraph.operators.edges import VertexId
from hopgraph.operators.graph import Graph
from hopgraph.operators.traversal import AT_START, iter_frontiers
from hopgraph.plans.materialize import Materialized, materialize
from hopgraph.plans.scratch import scratch_scope
from hopgraph.sources.versions import Version, VersionStore

log = logging.getLogger(__name__)


@scratch_scope()
def resumable_search(
    edges: DataFrame,
    source: VertexId | None,
    work_dir: str,
    *,
    stop_after: int | None = None,
) -> DataFrame | None:
    """Start or resume the search checkpointed in ``work_dir``.

    Round ``k`` writes only the vertices at distance ``k`` to ``round-<k>`` and marks the directory
    complete. A run resumes after the last complete round and fails if the source has changed.

    Returns:
        ``(id, dist, color, found_in_run)`` from the table ``result-00000``, with runs numbered
        from 1, or ``None`` if the search is still unfinished after round ``stop_after``.
    """
    spark = edges.sparkSession
    rounds = VersionStore(spark, work_dir, "round")
    latest = rounds.latest()
    if latest is not None:
        latest.require(source=source)
    run_no = 1 if latest is None else latest.facts["run_no"] + 1
    round_numbers = itertools.count(0 if latest is None else latest.number + 1)

    def checkpoint_frontier(frontier: DataFrame) -> Materialized:
        round_no = next(round_numbers)
        path = rounds.free_path(round_no)
        level = materialize(
            frontier.selectExpr("*", f"{run_no} AS found_in_run"), path=path
        )
        rounds.seal(
            round_no,
            path,
            source=source,
            run_no=run_no,
            rows=level.rows,
            size=level.size,
        )
        log.info("run %d, round %d: %d on the frontier", run_no, round_no, level.rows)
        return level

    if latest is None:
        checkpoint_frontier(E.find_user(edges, source).selectExpr("id", AT_START))
    *earlier_rounds, latest = rounds.complete()
    n_rounds = None if stop_after is None else max(0, stop_after - latest.number)
    if latest.facts["rows"] and n_rounds != 0:
        visited = [_load(spark, earlier_rounds)] if earlier_rounds else []
        with Graph(E.drop_nulls_and_self_loops(edges)) as graph:
            frontiers = iter_frontiers(
                graph, _load(spark, [latest]), known=visited, store=checkpoint_frontier
            )
            list(itertools.islice(frontiers, n_rounds))
    if rounds.latest().facts["rows"]:
        return None

    def write_result(path: str) -> None:
        distances = E.users(edges).join(
            _load(spark, rounds.complete()).df, "id", "full"
        )
        search.with_colors(distances).select(
            "id", "dist", "color", "found_in_run"
        ).write.parquet(path)

    return spark.read.parquet(
        VersionStore(spark, work_dir, "result").once(write_result).path
    )


def _load(spark: SparkSession, rounds: list[Version]) -> Materialized:
    return Materialized(
        spark.read.parquet(*(version.path for version in rounds)),
        rows=sum(version.facts["rows"] for version in rounds),
        size=sum(version.facts["size"] for version in rounds),
    )
