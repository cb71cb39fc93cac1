"""Transformations of an edge table ``(src, dst)``, in which ``dst`` follows ``src``.

Edge tables may contain duplicates, self-loops and null endpoints. A row with a null endpoint
is not an edge, but its other endpoint still counts as a vertex.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VertexId = int | str

FORWARD, BACKWARD = 1, 2
# Emits one row per direction; each traverses only the matching edges from ``to_bidirectional``.
IN_BOTH_DIRECTIONS = f"explode(array({FORWARD}, {BACKWARD})) AS direction"
MATCHES_DIRECTION = "direction = way"


def drop_null_endpoints(edges: DataFrame) -> DataFrame:
    """Drop rows with a null endpoint, keeping duplicates and self-loops."""
    return edges.select("src", "dst").where("src IS NOT NULL AND dst IS NOT NULL")


def drop_nulls_and_self_loops(edges: DataFrame) -> DataFrame:
    """Drop self-loops and rows with a null endpoint. Keeps duplicates, so needs no shuffle."""
    return edges.select("src", "dst").where("src <> dst")


def simple_edges(edges: DataFrame) -> DataFrame:
    """Return deduplicated edges without null endpoints or self-loops."""
    return drop_nulls_and_self_loops(edges).distinct()


def with_vertices(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Append a self-loop for each ``id`` so that it counts as a vertex."""
    vertex = F.col("id").cast(edges.schema["src"].dataType)
    return edges.select("src", "dst").union(
        ids.select(vertex.alias("src"), vertex.alias("dst"))
    )


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst`` in every row."""
    return edges.selectExpr("dst AS src", "src AS dst", "* EXCEPT (src, dst)")


def to_bidirectional(edges: DataFrame) -> DataFrame:
    """Emit each row and its reverse in a single scan, with the direction in ``way``."""
    return edges.selectExpr(
        f"stack(2, src, dst, {FORWARD}, dst, src, {BACKWARD}) AS (src, dst, way)",
        "* EXCEPT (src, dst)",
    )


def links(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges, normalized to ``src < dst``."""
    ordered = drop_nulls_and_self_loops(edges).selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )
    return ordered.distinct()


def count_edges_per_pair(edges: DataFrame) -> DataFrame:
    """Count the rows for each unordered pair ``low <= high``, per direction and in total.

    An edge and its reverse share a grouping key, so mutual follows need no self-join. A row
    with one null endpoint is grouped under ``(id, id)`` and counts as a row but not an edge.
    """
    pair_keys = [F.expr("least(src, dst) AS low"), F.expr("greatest(src, dst) AS high")]
    return edges.groupBy(*pair_keys).agg(
        F.expr("count_if(src < dst) AS n_up"),
        F.expr("count_if(src > dst) AS n_down"),
        F.expr("count_if(src = dst) AS n_loops"),
        F.expr("count(1) AS n_rows"),
        F.expr("count(src) AS n_with_src"),
    )


def get_mutual_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct pairs of vertices that follow each other, with ``src < dst``."""
    mutual = count_edges_per_pair(drop_nulls_and_self_loops(edges)).where(
        "n_up > 0 AND n_down > 0"
    )
    return mutual.selectExpr("low AS src", "high AS dst")


def vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct non-null ids in either column."""
    return (
        edges.selectExpr("explode(array(src, dst)) AS id")
        .where("id IS NOT NULL")
        .distinct()
    )


def users(edges: DataFrame) -> DataFrame:
    """Return the distinct non-null ids in ``src``."""
    return edges.selectExpr("src AS id").where("id IS NOT NULL").distinct()


def find_user(edges: DataFrame, vertex: VertexId | None) -> DataFrame:
    """Return one row with ``vertex`` if it occurs as ``src``, otherwise no rows."""
    return users(edges.where(F.col("src") == _id_literal(edges, vertex)))


def find_vertex(edges: DataFrame, vertex: VertexId | None) -> DataFrame:
    """Return one row with ``vertex`` if it occurs in either column, otherwise no rows."""
    vertex_id = _id_literal(edges, vertex)
    incident_edges = edges.where(
        (F.col("src") == vertex_id) | (F.col("dst") == vertex_id)
    )
    return vertices(incident_edges).where(F.col("id") == vertex_id)


def _id_literal(edges: DataFrame, vertex: VertexId | None) -> Column:
    """Cast the id to the table's id type, so that string ids are never compared as numbers."""
    return F.lit(vertex).cast(edges.schema["src"].dataType)
