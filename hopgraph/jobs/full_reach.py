"""Multi-source BFS from a minimum set of start vertices that reaches the entire graph."""

from pyspark.sql import DataFrame

from hopgraph.filesystem import require_path_absent
from hopgraph.operators.blocks import BlockGraph
from hopgraph.operators.components import find_minimum_source_set
from hopgraph.operators.search import nearest_start
from hopgraph.plans.materialize import materialize
from hopgraph.plans.scratch import scratch_scope


@scratch_scope()
def search_until_all_reached(edges: DataFrame, output_root: str) -> DataFrame:
    """Write the tables ``starts`` and ``distances``, and return ``(id, dist, start_id)``."""
    require_path_absent(edges.sparkSession, output_root)
    with BlockGraph(edges, reversible=True) as graph:
        starts = materialize(
            find_minimum_source_set(edges, graph), path=f"{output_root}/starts"
        )
        nearest = nearest_start(edges, starts.df, graph)
        distances = materialize(nearest, path=f"{output_root}/distances")
        n_unreached = graph.degrees().count() - distances.rows
    if n_unreached:
        raise RuntimeError(f"{n_unreached} vertices are still out of reach")
    return distances.df
