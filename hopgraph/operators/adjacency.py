"""Follower adjacency lists. Searches never need them, so they are built only for output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.plans.long_lists import concat_parts, collect_sorted_parts


def adjacency_parts(edges: DataFrame) -> DataFrame:
    """Return ``(id, part_no, neighbors)`` with each user's sorted followers.

    Duplicates and self-loops are preserved. Most users have one row with a null ``part_no``. A very
    high-degree user's list is split into parts of bounded length, ordered by ``part_no``, so no row
    is too large to store or shuffle.
    """
    entries = edges.where("src IS NOT NULL").selectExpr("src AS id", "dst AS entry")
    return collect_sorted_parts(entries).withColumnRenamed("entries", "neighbors")


def parts_as_text(parts: DataFrame) -> DataFrame:
    """Return ``(id, n_entries, neighbors)`` with each user's full list as comma-separated text."""
    concatenated = concat_parts(parts.withColumnRenamed("neighbors", "entries"), ",")
    return concatenated.withColumnRenamed("text", "neighbors")


def adjacency_text(edges: DataFrame) -> DataFrame:
    """Return ``(id, neighbors)`` with each user's sorted followers as comma-separated text."""
    return parts_as_text(adjacency_parts(edges)).drop("n_entries")


def adjacency(edges: DataFrame) -> DataFrame:
    """Return ``(id, neighbors)`` with one sorted follower array per user, as in a state table."""
    parts = adjacency_parts(edges)
    all_neighbors = F.expr(
        "flatten(sort_array(collect_list(struct(part_no, neighbors))).neighbors)"
    )
    merged = (
        parts.where("part_no IS NOT NULL")
        .groupBy("id")
        .agg(all_neighbors.alias("neighbors"))
    )
    return parts.where("part_no IS NULL").drop("part_no").unionByName(merged)
