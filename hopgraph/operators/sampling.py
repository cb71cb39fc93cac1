"""Graph sampling for small-scale trial runs."""

from pyspark.sql import DataFrame

from hopgraph.operators import edges as E
from hopgraph.operators.graph import Graph
from hopgraph.plans.materialize import UnionAccumulator, materialize


def snowball_sample(
    edges: DataFrame, sources: DataFrame, fan_out: int, n_waves: int, seed: int = 0
) -> DataFrame:
    """Return a breadth-first sample ``(src, dst, wave)`` with up to ``fan_out`` edges per vertex.

    The edges with the lowest seeded hash are selected, so sampling is uniform over distinct edges
    and independent of row order. Each task limits a high-degree vertex's edges in its partition to
    ``fan_out`` before the shuffle.
    """
    if fan_out < 1 or n_waves < 1:
        raise ValueError("fan_out and n_waves must be at least 1")
    rank_sql = f"row_number() OVER (PARTITION BY src ORDER BY xxhash64({seed}L, src, dst), dst)"
    frontier = materialize(sources.selectExpr("source_id AS id").distinct())
    visited = UnionAccumulator()
    sample = UnionAccumulator()
    with Graph(E.drop_nulls_and_self_loops(edges)) as graph:
        for wave in range(1, n_waves + 1):
            outgoing = graph.expand(frontier).selectExpr("src", "id AS dst").distinct()
            selected = outgoing.selectExpr("*", f"{rank_sql} AS place").where(
                f"place <= {fan_out}"
            )
            wave_edges = materialize(
                selected.selectExpr("src", "dst", f"{wave} AS wave"), like=frontier
            )
            sample.add(wave_edges)
            if wave == n_waves or not wave_edges.rows:
                break
            visited.add(frontier)
            reached = wave_edges.df.selectExpr("dst AS id").distinct()
            unvisited = reached.join(visited.all.hinted(), "id", "anti")
            frontier = materialize(unvisited, like=wave_edges)
    return sample.all.df
