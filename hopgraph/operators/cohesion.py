"""Triangle counts, local clustering coefficients and core numbers, ignoring edge direction."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.functions.runs import run_starts
from hopgraph.operators import edges as E
from hopgraph.operators.blocks import Block, BlockGraph
from hopgraph.operators.tallies import Tally, chained, receive_tally, send_tally
from hopgraph.plans.materialize import Materialized, materialize
from hopgraph.plans.packed import Inbox, Parcel
from hopgraph.plans.skew import join_endpoints, skew_join

# Each undirected edge carries two histogram deltas in each direction.
_CORRECTION_BYTES = 96


def triangle_clustering(edges: DataFrame) -> DataFrame:
    """Return the exact ``(id, n_links, n_triangles, clustering)`` for every vertex.

    Each edge is oriented toward its higher-degree endpoint. This bounds out-degree at roughly the
    square root of the edge count, even for hot vertices. Each triangle is found exactly once, by
    intersecting the adjacency lists of its two lowest-degree vertices.
    """
    links = materialize(E.links(edges))
    degrees = _compute_degrees(links)
    src_is_lower = (
        "struct(src_n_links AS n, src AS id) < struct(dst_n_links AS n, dst AS id)"
    )
    oriented_edges = join_endpoints(links.df, degrees).selectExpr(
        f"IF({src_is_lower}, src, dst) AS low",
        f"IF({src_is_lower}, dst, src) AS middle",
    )
    adjacency = materialize(
        oriented_edges.groupBy("low").agg(F.collect_list("middle").alias("above"))
    )
    probes = adjacency.df.selectExpr("*", "explode(above) AS middle")
    adjacency_pairs = skew_join(
        probes, adjacency.select("low AS middle", "above AS further"), ["middle"]
    )
    triangle_counts = (
        adjacency_pairs.selectExpr(
            "low", "middle", "explode(array_intersect(above, further)) AS high"
        )
        .selectExpr("explode(array(low, middle, high)) AS id")
        .groupBy("id")
        .agg(F.expr("count(1) AS n_triangles"))
    )
    vertex_stats = (
        E.vertices(edges)
        .join(degrees.hinted(), "id", "left")
        .join(triangle_counts, "id", "left")
    )
    return vertex_stats.fillna(0, ["n_links", "n_triangles"]).selectExpr(
        "*",
        "IF(n_links < 2, 0D, 2D * n_triangles / n_links / (n_links - 1)) AS clustering",
    )


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return ``(id, core_number)``, the largest ``k`` whose ``k``-core contains each vertex.

    Each vertex's estimate starts at its degree and is lowered to the h-index of its neighbors'
    estimates until convergence (Montresor, De Pellegrini and Miorandi, 2013). A vertex stores those
    estimates only as a histogram, clipped to its own estimate. When its estimate decreases, it
    sends histogram deltas to its neighbors, and only vertices that receive a delta are recomputed.
    """
    with BlockGraph(edges, _CORRECTION_BYTES, undirected=True) as graph:
        converged = graph.repeat(
            graph.step(None, _init_core_estimates), _update_core_estimates
        )
        cores = materialize(
            graph.unload(converged.df, _emit_core_rows, "core_number BIGINT")
        )
    converged.discard()
    return cores.df


def _compute_degrees(links: Materialized) -> Materialized:
    endpoints = links.df.selectExpr("explode(array(src, dst)) AS id")
    return materialize(
        endpoints.groupBy("id").agg(F.expr("count(1) AS n_links")), like=links
    )


def _init_core_estimates(block: Block, _: Inbox) -> Iterator[Parcel]:
    estimates = Tally(np.arange(block.size), block.n_out, np.ones(block.size, np.int64))
    yield from send_tally(block, estimates)
    yield block.keep("histograms", chained([]))


def _values(block: Block, histograms: Tally) -> np.ndarray:
    """Return each vertex's estimate: its largest histogram key, or its degree if it has none."""
    estimates = block.n_out.copy()
    last_indices = np.flatnonzero(np.diff(histograms.at, append=-1))
    estimates[histograms.at[last_indices]] = histograms.key[last_indices]
    return estimates


def _update_core_estimates(block: Block, inbox: Inbox) -> Iterator[Parcel]:
    histograms = block.kept(inbox, "histograms")
    deltas = receive_tally(block, inbox)
    old_estimates = _values(block, histograms)
    has_delta = np.bincount(deltas.at, minlength=block.size).astype(bool)[histograms.at]
    counts = _clip_histograms(
        old_estimates, chained([histograms.where(has_delta), deltas])
    )

    starts = run_starts(counts.at)
    prefix_sums = np.append(0, counts.weight.cumsum())
    lengths = np.diff(starts, append=len(counts.at))
    n_at_least = np.repeat(prefix_sums[starts + lengths], lengths) - prefix_sums[:-1]
    new_estimates = old_estimates.copy()
    new_estimates[counts.at[starts]] = np.maximum.reduceat(
        np.minimum(counts.key, n_at_least), starts
    )

    decreased = np.flatnonzero(new_estimates < old_estimates)
    delta_keys = np.column_stack(
        [new_estimates[decreased], old_estimates[decreased]]
    ).ravel()
    yield from send_tally(
        block, Tally(decreased.repeat(2), delta_keys, np.tile([1, -1], len(decreased)))
    )
    merged = chained(
        [histograms.where(~has_delta), _clip_histograms(new_estimates, counts)]
    )
    yield block.keep("histograms", merged.where(np.argsort(merged.at, kind="stable")))


def _clip_histograms(estimates: np.ndarray, counts: Tally) -> Tally:
    """Clip histogram keys to each vertex's estimate, merging counts and dropping empty bins."""
    summed = counts._replace(key=np.minimum(counts.key, estimates[counts.at])).summed()
    return summed.where(summed.weight != 0)


def _emit_core_rows(block: Block, inbox: Inbox) -> Iterator[dict[str, np.ndarray]]:
    estimates = _values(block, block.kept(inbox, "histograms"))
    yield {"id": np.arange(block.size), "core_number": estimates}
