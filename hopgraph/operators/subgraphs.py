"""Extraction of the k-hop neighborhood subgraph of a source vertex."""

from pyspark.sql import DataFrame

from hopgraph.operators import edges as E
from hopgraph.operators import search
from hopgraph.operators.edges import VertexId
from hopgraph.plans.materialize import materialize
from hopgraph.plans.skew import join_endpoints


def neighborhood_subgraph(
    edges: DataFrame, source: VertexId | None, max_hops: int
) -> DataFrame:
    """Return the subgraph induced by the vertices within ``max_hops`` of ``source``.

    The result has one ``(src, dst, src_dist, dst_dist)`` row per distinct edge.
    """
    reachable = search.find_reachable(edges, source, max_hops)
    candidate_edges = E.drop_null_endpoints(edges)
    if reachable.small:
        candidate_edges = candidate_edges.join(
            reachable.select("id AS src").hinted(), "src", "semi"
        )
    induced_edges = join_endpoints(
        materialize(candidate_edges.distinct()).df, reachable
    )
    return induced_edges.select("src", "dst", "src_dist", "dst_dist")
