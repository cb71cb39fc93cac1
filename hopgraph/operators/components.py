"""Weakly and strongly connected components."""

import itertools
from collections.abc import Iterator
from contextlib import nullcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.operators import edges as E
from hopgraph.operators.block_edges import receive_tags, send_tags
from hopgraph.operators.blocks import Block, BlockGraph
from hopgraph.operators.hop_tables import hop_rows, search_blocks
from hopgraph.operators.traversal import Rule, traverse
from hopgraph.plans.materialize import (
    Materialized,
    UnionAccumulator,
    materialize,
    replace_materialized,
)
from hopgraph.plans.packed import Inbox, Parcel
from hopgraph.plans.skew import join_endpoints, skew_join

_SINGLETON = -1
# After this many steps, contraction handles the unvisited vertices faster than further searching.
_MAX_FLOOD_FILL_STEPS = 14


def weak_components(edges: DataFrame, blocks: BlockGraph | None = None) -> DataFrame:
    """Return ``(id, component, component_size)`` for the weakly connected components.

    A bounded flood fill from the best-connected vertex merges all visited vertices into one,
    which eliminates most edges without a join. The remaining edges are then fully contracted.

    Args:
        blocks: an optional prebuilt reversible graph of the same edges.
    """
    metrics = {"first": "min(IF(is_near, id, NULL))", "n_near": "count_if(is_near)"}
    with nullcontext(blocks) if blocks else BlockGraph(edges, reversible=True) as graph:
        initial_state = graph.load(_find_max_degree_vertex(graph), _start_flood)
        flood_state = graph.repeat(
            initial_state, _flood, _MAX_FLOOD_FILL_STEPS, turned=True
        )
        visit_flags = materialize(
            graph.unload(flood_state.df, _near_rows, "is_near BOOLEAN"), metrics=metrics
        )
        representative = F.lit(visit_flags.metrics["first"]).cast(graph.id_type)
        messages = graph.step(
            flood_state.df.where("topic = 'near'"), _introduce_far, named=True
        )
        unvisited_links = graph.unload(
            messages, _outer_links, f"src {graph.id_type}, is_near BOOLEAN"
        )
        merged_id = F.when(F.col("is_near"), representative).otherwise(F.col("id"))
        links = materialize(E.links(unvisited_links.withColumn("dst", merged_id)))
    flood_state.discard()

    is_representative = F.col("id") == representative
    remaining = visit_flags.df.where(is_representative | ~F.col("is_near")).select("id")
    components = materialize(
        assign_group_ids(remaining, _contract_components(links), "component")
    ).df
    if not visit_flags.rows:
        return components
    main_component = components.where(is_representative).first()
    main_id = F.lit(main_component.component).cast(graph.id_type)
    main_size = F.lit(
        main_component.component_size + visit_flags.metrics["n_near"] - 1
    ).cast("bigint")
    sizes = F.when(F.col("component") == main_id, main_size).otherwise(
        F.col("component_size")
    )
    unvisited = components.where(~is_representative).withColumn("component_size", sizes)
    return unvisited.union(
        visit_flags.df.where("is_near").select("id", main_id, main_size)
    )


def strong_components(edges: DataFrame, blocks: BlockGraph | None = None) -> DataFrame:
    """Return ``(id, component, component_size)`` for the strongly connected components.

    Each pass propagates pivots forward and backward, and every vertex keeps the lowest-hash
    pivot per direction. A vertex with the same pivot in both directions is in that pivot's
    component. An edge whose endpoints have different labels lies on no cycle and is dropped,
    splitting the rest into independent subgraphs. The first pass uses the best-connected vertex
    as its only pivot, which removes the giant component at the cost of two plain searches.

    Args:
        blocks: an optional prebuilt reversible graph of the same edges.
    """
    with nullcontext(blocks) if blocks else BlockGraph(edges, reversible=True) as graph:
        first_pass = _label_from_single_pivot(graph)
    remaining = materialize(
        _filter_edges_with_equal_labels(
            E.drop_nulls_and_self_loops(edges), first_pass.active
        ).distinct()
    )
    assigned = UnionAccumulator(
        [Materialized(first_pass.df.selectExpr("id", "id AS label").limit(0), 0, 0)]
    )
    for pass_no in itertools.count(1):
        if not remaining.rows:
            break
        labels = _compute_pivot_labels(remaining, pass_no)
        assigned.add(labels.where("ahead = behind").select("id", "ahead AS label"))
        unassigned = labels.where("ahead = behind IS NOT TRUE")
        remaining = replace_materialized(
            remaining, _filter_edges_with_equal_labels(remaining.df, unassigned)
        )
    giant_component = first_pass.df.where("ahead AND behind").select(
        "id",
        F.lit(first_pass.metrics["component"])
        .cast(first_pass.df.schema["id"].dataType)
        .alias("component"),
        F.lit(first_pass.metrics["component_size"])
        .cast("bigint")
        .alias("component_size"),
    )
    other_vertices = first_pass.df.where("NOT (ahead AND behind)").select("id")
    return giant_component.union(
        assign_group_ids(other_vertices, assigned.all, "component")
    )


def find_minimum_source_set(
    edges: DataFrame, blocks: BlockGraph | None = None
) -> DataFrame:
    """Return the ``id`` of each vertex in a minimum set from which all others are reachable.

    These are the smallest ids of the strong components with no incoming edge from outside.

    Args:
        blocks: an optional prebuilt reversible graph of the same edges.
    """
    with nullcontext(blocks) if blocks else BlockGraph(edges, reversible=True) as graph:
        members = strong_components(edges, graph).where("component_size > 1")
        representatives = members.where("id = component").select("component")
        component_labels = materialize(
            representatives.withColumn("number", F.monotonically_increasing_id())
        )
        labeled_members = skew_join(members, component_labels, ["component"]).select(
            "id", "number"
        )
        messages = graph.load(labeled_members, _tell_components)
        flags = materialize(graph.unload(messages, _verdicts, "number BIGINT")).df
    source_components = component_labels.df.join(
        flags.select("number").distinct(), "number", "anti"
    )
    return (
        flags.where(f"number = {_SINGLETON}")
        .select("id")
        .union(source_components.select("component"))
    )


def relabel_edges(edges: DataFrame, labels: Materialized) -> DataFrame:
    """Replace both endpoints of each edge with their labels from ``(id, label)``."""
    return join_endpoints(edges, labels).selectExpr(
        "src_label AS src",
        "dst_label AS dst",
        "* EXCEPT (src, dst, src_label, dst_label)",
    )


def compose_label_mappings(mappings: list[Materialized]) -> Materialized:
    """Return each vertex's final label after applying a sequence of ``(id, label)`` mappings.

    Composing in reverse order joins the largest table only once.
    """
    composed = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        lookup = composed.select("label AS final_label", "id AS label")
        resolved = skew_join(mapping.df, lookup, ["label"], "left")
        plan = resolved.selectExpr("id", "coalesce(final_label, label) AS label")
        composed = materialize(plan, like=mapping)
    return composed


def assign_group_ids(
    vertices: DataFrame | None, labels: Materialized, name: str
) -> DataFrame:
    """Return ``(id, <name>, <name>_size)``, identifying each labeled group by its smallest id.

    Unlabeled vertices form singleton groups. ``vertices`` may be ``None`` if all are labeled.
    """
    groups = labels.df.groupBy("label").agg(
        F.expr("min(id) AS first"), F.expr("count(1) AS size")
    )
    members = skew_join(labels.df, materialize(groups, like=labels), ["label"])
    all_vertices = members if vertices is None else vertices.join(members, "id", "left")
    return all_vertices.selectExpr(
        "id", f"coalesce(first, id) AS {name}", f"coalesce(size, 1) AS {name}_size"
    )


def _find_max_degree_vertex(graph: BlockGraph) -> DataFrame:
    max_degree_sql = (
        "max(struct(n_followers * CAST(n_followed AS DOUBLE) AS weight, id)).id AS id"
    )
    return materialize(graph.degrees().selectExpr(max_degree_sql), few_rows=True).df


def _start_flood(block: Block, at: np.ndarray, _: pa.Table) -> Iterator[Parcel]:
    is_visited = np.isin(np.arange(block.size), at)
    yield block.keep("near", is_visited)
    yield block.keep("spent", np.zeros_like(is_visited))


def _flood(block: Block, inbox: Inbox) -> Iterator[Parcel]:
    blocks_by_topic = {"along": block, "against": block.kept(inbox, "turned")}
    is_visited = block.kept(inbox, "near")
    for topic, directed_block in blocks_by_topic.items():
        is_visited = directed_block.receive(inbox, is_visited, np.logical_or, topic)
    frontier = np.flatnonzero(is_visited & ~block.kept(inbox, "spent"))
    yield block.keep("near", is_visited, len(frontier))
    yield block.keep("spent", is_visited)
    if len(frontier):
        for topic, directed_block in blocks_by_topic.items():
            yield from directed_block.send(
                frontier, is_visited[frontier], np.logical_or, topic
            )


def _near_rows(block: Block, inbox: Inbox) -> Iterator[dict[str, np.ndarray]]:
    yield {"id": np.arange(block.size), "is_near": block.kept(inbox, "near")}


def _introduce_far(block: Block, inbox: Inbox) -> Iterator[Parcel]:
    is_visited = block.kept(inbox, "near")
    unvisited = np.flatnonzero(~is_visited)
    yield block.keep("near", is_visited)
    for direction in (E.FORWARD, E.BACKWARD):
        yield from send_tags(
            block,
            direction,
            unvisited,
            np.asarray(block.kept(inbox, "ids").take(unvisited)),
        )


def _outer_links(block: Block, inbox: Inbox) -> Iterator[dict[str, np.ndarray]]:
    """Yield the links whose ``src`` was not visited by the flood fill."""
    for direction in (E.FORWARD, E.BACKWARD):
        if received := receive_tags(block, inbox, direction):
            adjacency, [senders] = received
            rows, indices = adjacency.followed()
            yield {
                "id": indices,
                "src": senders[rows],
                "is_near": block.kept(inbox, "near")[indices],
            }


def _contract_components(links: Materialized) -> Materialized:
    """Return ``(id, label)`` with one label per connected component.

    Uses randomized contraction (Boegeholz, Brand and Todor, 2020). In each round every vertex
    merges into the member of its closed neighborhood with the lowest hash. The graph shrinks by a
    constant factor per round, so even a long chain takes a logarithmic number of rounds.
    """
    mappings = []
    while links.rows or not mappings:
        neighborhoods = links.df.selectExpr(
            "explode(array(src, dst)) AS id", "src", "dst"
        )
        src_hash, dst_hash = (
            f"xxhash64({len(mappings)}, {endpoint})" for endpoint in ("src", "dst")
        )
        label_sql = f"min_by(IF({src_hash} < {dst_hash}, src, dst), least({src_hash}, {dst_hash})) AS label"
        mappings.append(
            materialize(neighborhoods.groupBy("id").agg(F.expr(label_sql)), like=links)
        )
        links = replace_materialized(
            links, E.links(relabel_edges(links.df, mappings[-1]))
        )
    return compose_label_mappings(mappings)


def _tell_components(
    block: Block, at: np.ndarray, members: pa.Table
) -> Iterator[Parcel]:
    labels = np.full(block.size, _SINGLETON)
    labels[at] = members["number"].to_numpy()
    yield block.keep("numbers", labels)
    for reducer in (np.minimum, np.maximum):
        yield from block.send(np.arange(block.size), labels, reducer, reducer.__name__)


def _verdicts(block: Block, inbox: Inbox) -> Iterator[dict[str, np.ndarray]]:
    """Yield vertices with no in-edges, and one per multi-vertex component with an external one."""
    labels = block.kept(inbox, "numbers")
    has_external_in_edge = False
    for reducer in (np.minimum, np.maximum):
        has_external_in_edge |= (
            block.receive(inbox, labels, reducer, reducer.__name__) != labels
        )
    entry_indices = np.flatnonzero(has_external_in_edge & (labels != _SINGLETON))
    representatives = entry_indices[
        np.unique(labels[entry_indices], return_index=True)[1]
    ]
    indices = np.append(np.flatnonzero(block.n_in == 0), representatives)
    yield {"id": indices, "number": labels[indices]}


def _filter_edges_with_equal_labels(
    edges: DataFrame, labels: Materialized
) -> DataFrame:
    """Keep the edges whose endpoints both appear in ``labels`` with the same labels."""
    pivot_labels = labels.select("id", "ahead", "behind")
    labels_match = "src_ahead <=> dst_ahead AND src_behind <=> dst_behind"
    return join_endpoints(edges, pivot_labels).where(labels_match).select("src", "dst")


def _compute_pivot_labels(edges: Materialized, pass_no: int) -> Materialized:
    """Return ``(id, ahead, behind)`` for vertices with in- and out-edges, as a cycle requires."""
    bidirectional = E.to_bidirectional(edges.df)
    degree_product = (
        f"count_if(way = {E.FORWARD}) * CAST(count_if(way = {E.BACKWARD}) AS DOUBLE)"
    )
    weights = bidirectional.groupBy(F.col("src").alias("id")).agg(
        F.expr(f"{degree_product} AS weight")
    )
    candidates = materialize(weights.where("weight > 0"), like=edges)
    labels = _label_from_multiple_pivots(bidirectional, candidates.df, pass_no)
    return materialize(
        candidates.df.select("id").join(labels, "id", "left"), like=candidates
    )


def _label_from_single_pivot(graph: BlockGraph) -> Materialized:
    """Return ``(id, ahead, behind)``: whether each vertex reaches the pivot, and is reached by it.

    The metrics describe the pivot's component. Vertices that may lie on other cycles are active.
    """
    starts = _find_max_degree_vertex(graph).selectExpr(
        "id", "0 AS lane", E.IN_BOTH_DIRECTIONS
    )
    labels = hop_rows(
        graph, search_blocks(graph, starts, {E.FORWARD: 1, E.BACKWARD: 1})
    ).selectExpr(
        "id",
        "hops_to[0] >= 0 AS ahead",
        "hops_from[0] >= 0 AS behind",
        "least(n_followers, n_followed) > 0 AS passable",
    )
    metrics = {
        "component": "min(IF(ahead AND behind, id, NULL))",
        "component_size": "count_if(ahead AND behind)",
    }
    return materialize(
        labels, active="passable AND NOT (ahead AND behind)", metrics=metrics
    )


def _label_from_multiple_pivots(
    bidirectional: DataFrame, pivots: DataFrame, pass_no: int
) -> DataFrame:
    """Propagate all pivots both ways, keeping the lowest-hash pivot per vertex and direction."""
    rank = f"xxhash64({pass_no}, id) AS rank"
    start = pivots.selectExpr("id", "id AS pivot", rank, E.IN_BOTH_DIRECTIONS)
    aggregations = {"pivot": "min_by(pivot, rank)", "rank": "min(rank)"}
    rule = Rule(
        aggregations, lanes=["direction"], along=E.MATCHES_DIRECTION, lowers="rank"
    )
    visits = traverse(bidirectional, start, rule).df
    return visits.groupBy("id").agg(
        F.expr(f"min_by(pivot, rank) FILTER (WHERE direction = {E.BACKWARD}) AS ahead"),
        F.expr(f"min_by(pivot, rank) FILTER (WHERE direction = {E.FORWARD}) AS behind"),
    )
