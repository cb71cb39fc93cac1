"""Single-source shortest path trees, shortest path counts and dominators."""

from pyspark.sql import DataFrame

from hopgraph.operators import edges as E
from hopgraph.operators.edges import VertexId
from hopgraph.operators.guards import compute_dominator_counts
from hopgraph.operators.traversal import AT_START, COUNT_PATHS, HOPS, Rule, traverse
from hopgraph.plans.materialize import Materialized


def shortest_path_tree(edges: DataFrame, source: VertexId | None) -> DataFrame:
    """Return ``(id, dist, parent, path, n_descendants)`` for each reachable vertex.

    A vertex's parent is the predecessor with the smallest id among those one hop closer to the
    source. ``path`` is the array of ids from the source to the vertex along these parents.
    """
    tree = _build_ancestor_tree(
        E.drop_nulls_and_self_loops(edges), E.find_user(edges, source)
    ).df
    descendant_counts = (
        tree.selectExpr("explode(ancestors) AS id").groupBy("id").count()
    )
    return tree.join(descendant_counts, "id", "left").selectExpr(
        "id",
        "dist",
        "try_element_at(ancestors, -1) AS parent",
        "array_append(ancestors, id) AS path",
        "coalesce(count, 0) AS n_descendants",
    )


def shortest_path_counts(edges: DataFrame, source: VertexId | None) -> DataFrame:
    """Return ``(id, dist, n_paths)`` for each reachable vertex.

    ``n_paths`` is a double because the count can overflow a 64-bit integer.
    """
    start = E.find_user(edges, source).selectExpr("id", AT_START, "1D AS n_paths")
    return traverse(E.simple_edges(edges), start, Rule(COUNT_PATHS)).df


def find_dominators(edges: DataFrame, source: VertexId | None) -> DataFrame:
    """Return ``(id, dist, n_guarded)`` for each vertex that dominates ``n_guarded`` others.

    A vertex dominates another if it lies on every path from ``source`` to that vertex.
    """
    return compute_dominator_counts(
        E.drop_nulls_and_self_loops(edges), E.find_user(edges, source)
    )


def _build_ancestor_tree(edges: DataFrame, root: DataFrame) -> Materialized:
    """Return ``(id, dist, ancestors)``, with ancestors ordered from the root to the parent."""
    start = root.selectExpr("id", AT_START, "slice(array(id), 1, 0) AS ancestors")
    rule = Rule({**HOPS, "ancestors": "array_append(min_by(ancestors, src), min(src))"})
    return traverse(edges, start, rule)
