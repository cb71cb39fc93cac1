"""Single-source, multi-source and per-source breadth-first search (BFS) distances."""

from collections.abc import Iterator
from contextlib import nullcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hopgraph.functions.colors import color_after_sql
from hopgraph.operators import edges as E
from hopgraph.operators.blocks import Block, BlockGraph
from hopgraph.operators.edges import VertexId
from hopgraph.operators.graph import Graph
from hopgraph.operators.lanes import search_from_each
from hopgraph.operators.traversal import AT_START, HOPS, Rule, traverse
from hopgraph.plans.materialize import Materialized, materialize
from hopgraph.plans.numbering import number_rows
from hopgraph.plans.packed import Inbox, Parcel, CompressedInts
from hopgraph.plans.skew import skew_join


def find_reachable(
    edges: DataFrame, source: VertexId | None, max_hops: int | None = None
) -> Materialized:
    """Return ``(id, dist)`` per reachable vertex, or no rows if ``source`` is not in ``src``."""
    return _traverse_from_start(
        E.drop_nulls_and_self_loops(edges), E.find_user(edges, source), max_hops
    )


def bfs(
    edges: DataFrame,
    source: VertexId | None,
    *,
    max_rounds: int | None = None,
    include_sinks: bool = False,
) -> DataFrame:
    """Run BFS from ``source`` and return ``(id, dist, color)``, with a null ``dist`` if unreached.

    Every user has a row. A sink (an id that appears only as a follower) is included only if it is
    reached, and cannot be the source. ``include_sinks`` treats sinks like any other vertex.
    ``max_rounds`` stops the search early and leaves the unexpanded frontier gray.
    """
    get_vertices, find_source = (
        (E.vertices, E.find_vertex) if include_sinks else (E.users, E.find_user)
    )
    reached = _traverse_from_start(
        E.drop_nulls_and_self_loops(edges), find_source(edges, source), max_rounds
    )
    return with_colors(with_unreached(reached.df, get_vertices(edges)), max_rounds)


def with_unreached(reached: DataFrame, ids: DataFrame) -> DataFrame:
    """Return ``(id, dist)`` for reached vertices, plus the other ``ids`` with a null ``dist``."""
    return ids.join(reached.select("id", "dist"), "id", "full")


def with_colors(distances: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Add each vertex's ``color`` after the search completes or stops at ``max_rounds``."""
    return distances.selectExpr("*", f"{color_after_sql(max_rounds)} AS color")


def degrees_of_separation(edges: DataFrame, source: VertexId | None) -> DataFrame:
    """Return ``(id, dist)`` for every vertex, treating the edges as undirected."""
    undirected = E.to_bidirectional(E.drop_nulls_and_self_loops(edges)).drop("way")
    reached = _traverse_from_start(undirected, E.find_vertex(edges, source))
    return with_unreached(reached.df, E.vertices(edges))


def friendship_distances(edges: DataFrame, source: VertexId | None) -> DataFrame:
    """Return ``(id, dist)`` for each vertex reachable from ``source`` through mutual follows."""
    undirected = E.to_bidirectional(E.get_mutual_edges(edges)).drop("way")
    return _traverse_from_start(undirected, E.find_user(edges, source)).df


def distances_to(edges: DataFrame, target: VertexId | None) -> DataFrame:
    """Return ``(id, dist, next_hop)`` for each vertex with a path to ``target``.

    ``next_hop`` is the smallest id among the followers one hop closer to the target.
    """
    reversed_edges = E.reverse_edges(edges.select("src", "dst"))
    start = E.find_user(reversed_edges, target).selectExpr(
        "id", AT_START, "nullif(id, id) AS next_hop"
    )
    return traverse(
        E.drop_nulls_and_self_loops(reversed_edges),
        start,
        Rule({**HOPS, "next_hop": "min(src)"}),
    ).df


def get_valid_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the distinct ``source_id`` values that appear in ``src``, as an ``id`` column."""
    source_ids = materialize(
        sources.selectExpr("source_id AS src").distinct(), few_rows=True
    )
    return E.users(skew_join(edges, source_ids, ["src"], "semi"))


def nearest_source(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable vertex's nearest source as ``(id, dist, source_id)``.

    Ties are broken by the smallest source id.
    """
    nearest = nearest_start(edges, get_valid_sources(edges, sources))
    return nearest.withColumnRenamed("start_id", "source_id")


def nearest_start(
    edges: DataFrame, start_ids: DataFrame, block_graph: BlockGraph | None = None
) -> DataFrame:
    """Return each reachable vertex's nearest start vertex as ``(id, dist, start_id)``.

    Args:
        start_ids: distinct start vertices, which may be isolated.
        block_graph: an optional prebuilt graph of the same edges that contains all start vertices.
    """
    sorted_ids = materialize(start_ids.select("id"), few_rows=True).df.orderBy(
        "id", ascending=False
    )
    # The smallest id gets the highest label (the claim column), and 0 means unlabeled.
    starts = materialize(
        number_rows(sorted_ids, "place").selectExpr("id", "place + 1 AS claim")
    )
    with (
        nullcontext(block_graph)
        if block_graph
        else BlockGraph(E.with_vertices(edges, starts.df))
    ) as graph:
        final_state = graph.repeat(
            graph.load(starts.df, _init_source_labels), _propagate_source_labels
        )
        reached = materialize(
            graph.unload(
                final_state.df, _emit_source_label_rows, "dist BIGINT, claim BIGINT"
            )
        )
    final_state.discard()
    return skew_join(
        reached.df, starts.select("id AS start_id", "claim"), ["claim"]
    ).drop("claim")


def distances_from_each(
    edges: DataFrame, sources: DataFrame, max_hops: int | None = None
) -> DataFrame:
    """Return ``(source_id, id, dist)`` per source and reachable vertex, in one shared traversal."""
    with Graph(E.drop_nulls_and_self_loops(edges)) as graph:
        return search_from_each(
            graph, get_valid_sources(edges, sources), max_hops=max_hops
        )


def _traverse_from_start(
    edges: DataFrame, start: DataFrame, max_hops: int | None = None
) -> Materialized:
    return traverse(edges, start.selectExpr("id", AT_START), max_rounds=max_hops)


def _init_source_labels(
    block: Block, at: np.ndarray, starts: pa.Table
) -> Iterator[Parcel]:
    dist, labels = np.zeros((2, block.size), np.int64)
    labels[at] = starts["claim"].to_numpy()
    yield block.keep("claims", (1, CompressedInts(dist), CompressedInts(labels)))
    yield from block.send(at, labels[at], np.maximum)


def _propagate_source_labels(block: Block, inbox: Inbox) -> Iterator[Parcel]:
    hop, dist, labels = block.kept(inbox, "claims")
    incoming_labels = block.receive(inbox, labels, np.maximum)
    indices = np.flatnonzero((labels == 0) & (incoming_labels > 0))
    dist[indices], labels[indices] = hop, incoming_labels[indices]
    yield block.keep(
        "claims", (hop + 1, CompressedInts(dist), CompressedInts(labels)), len(indices)
    )
    if len(indices):
        yield from block.send(indices, labels[indices], np.maximum)


def _emit_source_label_rows(
    block: Block, inbox: Inbox
) -> Iterator[dict[str, np.ndarray]]:
    _, dist, labels = block.kept(inbox, "claims")
    indices = np.flatnonzero(labels)
    yield {"id": indices, "dist": dist[indices], "claim": labels[indices]}
