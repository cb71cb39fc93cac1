"""Centrality measures: PageRank and betweenness."""

import itertools
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.functions.draws import uniform_sql
from hopgraph.operators import edges as E
from hopgraph.operators.blocks import Block, BlockGraph
from hopgraph.operators.components import weak_components
from hopgraph.operators.pairs import path_blocks, shortest_paths
from hopgraph.operators.path_flows import credit_totals
from hopgraph.operators.search import get_valid_sources
from hopgraph.plans.materialize import Materialized, materialize, union_materialized
from hopgraph.plans.numbering import number_rows
from hopgraph.plans.packed import Inbox, Parcel
from hopgraph.plans.skew import skew_join

# Path sampling continues until the total reaches this relative standard error and the top
# vertices reach this average hit count.
_TARGET_ERROR = 0.025
_N_TOP_VERTICES = 10
_HITS_PER_TOP_VERTEX = 100
# Minimum and maximum factor by which the sample grows between batches.
_SAMPLE_GROWTH_BOUNDS = (2, 16)
# Exhaustive passes have converged once the earlier batches' top vertices get at least this
# fraction of the top vertices' hit count in the latest batch.
_MIN_AGREEMENT = 0.97


def pagerank(edges: DataFrame, n_rounds: int = 20, damping: float = 0.85) -> DataFrame:
    """Return PageRank as ``(id, score)`` after exactly ``n_rounds`` iterations. Scores sum to 1.

    Each vertex splits its score evenly among the accounts it follows, or among all vertices if it
    follows none. Scores stay partitioned by block, so an iteration shuffles only the contributions.
    """
    with BlockGraph(E.reverse_edges(edges)) as graph:
        propagate = partial(_propagate_scores, damping, graph.n_blocks)
        messages = graph.repeat(
            graph.step(None, partial(_broadcast_block_totals, graph.n_blocks)),
            propagate,
            n_rounds,
        )
        scores = materialize(
            graph.unload(messages.df, partial(_score_rows, damping), "score DOUBLE")
        )
    messages.discard()
    return scores.df


def _broadcast_block_totals(
    n_blocks: int, block: Block, _: Inbox, unspent: float | None = None
) -> Iterator[Parcel]:
    """Send all blocks this block's size and, once iterating, its dangling mass (``unspent``)."""
    return (
        Parcel(peer, "totals", (block.size, unspent), 1) for peer in range(n_blocks)
    )


def _scores(damping: float, block: Block, inbox: Inbox) -> np.ndarray:
    sizes, dangling_mass = zip(*inbox["totals"].values())
    if None in dangling_mass:
        return np.full(block.size, 1 / sum(sizes))
    base_score = (1 - damping + damping * sum(dangling_mass)) / sum(sizes)
    return base_score + damping * block.receive(inbox, np.zeros(block.size), np.add)


def _propagate_scores(
    damping: float, n_blocks: int, block: Block, inbox: Inbox
) -> Iterator[Parcel]:
    scores = _scores(damping, block, inbox)
    senders = np.flatnonzero(block.n_out)
    yield from block.send(senders, scores[senders] / block.n_out[senders], np.add)
    yield from _broadcast_block_totals(
        n_blocks, block, inbox, float(scores[block.n_out == 0].sum())
    )


def _score_rows(
    damping: float, block: Block, inbox: Inbox
) -> Iterator[dict[str, np.ndarray]]:
    yield {"id": np.arange(block.size), "score": _scores(damping, block, inbox)}


def source_betweenness(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(id, betweenness)``, counting only shortest paths that start at ``sources``."""
    credits = credit_totals(edges, get_valid_sources(edges, sources))
    return credits.withColumnRenamed("credit", "betweenness")


def approx_betweenness(
    edges: DataFrame, n_samples: int = 2_000, seed: int = 0
) -> DataFrame:
    """Estimate ``(id, betweenness)`` for each vertex, normalized over all ordered pairs.

    Pairs are sampled uniformly from those within a weakly connected component, and one shortest
    path is sampled uniformly per pair (Riondato and Kornaropoulos, 2016). Each estimate's standard
    error is at most about ``0.5 / sqrt(n_samples)``, regardless of graph size. If few pairs are
    connected or no vertex dominates, the sample grows until the total and the top vertices are also
    reliable. If that requires as many samples as there are pairs, every pair is used equally often.
    """
    with path_blocks(edges) as graph:
        return _sampled_betweenness(edges, graph, n_samples, seed)


def _sampled_betweenness(
    edges: DataFrame, graph: BlockGraph, n_samples: int, seed: int
) -> DataFrame:
    """Estimate betweenness, reusing ``graph`` for degrees, components and every batch of pairs."""
    degrees = graph.degrees().drop("n_mutual")
    vertices = materialize(
        degrees.join(weak_components(edges, graph).hint("merge"), "id")
    )
    starts, ends = _path_endpoints(vertices.df)
    if not (n_pairs := starts.metrics["n_pairs"]):
        return vertices.df.selectExpr("id", "0D AS betweenness")

    batches = []
    n_sampled = 0
    exhaustive = False
    rate = n_samples / n_pairs
    for batch_index in itertools.count():
        if rate > 0.5 and not exhaustive:
            batches, n_sampled, exhaustive = [], 0, True
            rate = max(1.0, n_samples / n_pairs)
        rate = math.ceil(rate) if exhaustive else rate
        pairs = materialize(
            _sample_pairs(starts.df, ends, rate, f"{seed}, {batch_index}")
        )
        paths = shortest_paths(edges, pairs.df, graph).where("size(path) > 2")
        batches.append(
            materialize(paths.selectExpr("slice(path, 2, size(path) - 2) AS relays"))
        )
        n_sampled += pairs.rows
        required_growth = _shortfall(
            union_materialized(batches).df, n_sampled, exhaustive
        )
        if required_growth <= 1 or exhaustive and _top_vertices_are_stable(batches):
            break
        growth = (
            _SAMPLE_GROWTH_BOUNDS[0]
            if exhaustive
            else min(
                max(required_growth, _SAMPLE_GROWTH_BOUNDS[0]), _SAMPLE_GROWTH_BOUNDS[1]
            )
        )
        rate = (growth - 1) * max(n_sampled, n_samples) / n_pairs

    weight = n_pairs / (vertices.rows * (vertices.rows - 1)) / n_sampled
    estimate_expr = f"least(1D, coalesce(n_hits, 0) * {weight!r}D) AS betweenness"
    return vertices.df.join(
        _count_hits(union_materialized(batches).df), "id", "left"
    ).selectExpr("id", estimate_expr)


def _path_endpoints(vertices: DataFrame) -> tuple[Materialized, Materialized]:
    """Return the candidate start and end vertices of paths with an intermediate vertex.

    End vertices are numbered in component order, and each start row has its component's range.
    """
    sorted_ends = vertices.where("n_followed > 0").orderBy(
        "component", F.xxhash64("id")
    )
    ends = materialize(
        number_rows(sorted_ends.select("id", "component", "n_followers"), "end_no")
    )
    ranges = ends.df.groupBy("component").agg(
        F.expr("min(end_no) AS first_end"),
        F.expr("count(1) AS n_ends"),
        F.expr("max(n_followers) > 0 AS has_relay"),
    )
    candidate_starts = vertices.where("n_followers > 0 AND component_size > 2").select(
        "id", "component"
    )
    starts = skew_join(candidate_starts, ranges.where("has_relay"), ["component"])
    metrics = {"n_pairs": "sum(CAST(n_ends AS DOUBLE))"}
    return materialize(starts, metrics=metrics), ends.select("id AS to_id", "end_no")


def _sample_pairs(
    starts: DataFrame, ends: Materialized, rate: float, salt: str
) -> DataFrame:
    """Sample ``(pair_id, from_id, to_id)`` rows, drawing each pair ``rate`` times on average.

    Uses systematic sampling: each start vertex selects end vertices in its component at a fixed
    stride from a random offset. The count per pair is exact when ``rate`` is an integer.
    """
    samples = materialize(
        starts.selectExpr("*", f"{uniform_sql(f'{salt}, id')} AS phase")
        .selectExpr("*", f"ceil({rate!r}D * n_ends - phase) AS n_steps")
        .where("n_steps > 0")
        .selectExpr("*", "explode(sequence(0, n_steps - 1)) AS step")
        .selectExpr(
            f"xxhash64({salt}, id, step) AS pair_id",
            "id AS from_id",
            f"first_end + floor((step + phase) / {rate!r}D) AS end_no",
        )
    )
    if samples.small:
        return samples.hinted().join(ends.df, "end_no").drop("end_no")
    return skew_join(samples.df, ends, ["end_no"]).drop("end_no")


def _count_hits(path_interiors: DataFrame) -> DataFrame:
    intermediate_vertices = path_interiors.selectExpr("explode(relays) AS id")
    return intermediate_vertices.groupBy("id").agg(F.expr("count(1) AS n_hits"))


def _top_vertices(hits: DataFrame) -> dict[E.VertexId, int]:
    return dict(map(tuple, hits.orderBy(F.desc("n_hits"), "id").take(_N_TOP_VERTICES)))


def _shortfall(path_interiors: DataFrame, n_sampled: int, exhaustive: bool) -> float:
    """Return the sample growth factor needed to reliably estimate the total and the top vertices.

    Exhaustive passes give the exact total, since all shortest paths of a pair have the same length.
    """
    total, sum_squares = path_interiors.selectExpr(
        "sum(size(relays))", "sum(pow(size(relays), 2))"
    ).first()
    if not total:
        return 0.0 if exhaustive else math.inf
    growth_for_total = (
        0
        if exhaustive
        else (sum_squares - total**2 / n_sampled) / (_TARGET_ERROR * total) ** 2
    )
    top_hits = _top_vertices(_count_hits(path_interiors))
    return max(
        growth_for_total,
        _N_TOP_VERTICES * _HITS_PER_TOP_VERTEX / sum(top_hits.values()),
    )


def _top_vertices_are_stable(batches: list[Materialized]) -> bool:
    """Return whether the latest batch confirms the top vertices of the earlier batches.

    In exhaustive passes, tie-breaking between shortest paths is the only remaining randomness.
    """
    if len(batches) < 2:
        return False
    previous_top = _top_vertices(_count_hits(union_materialized(batches[:-1]).df))
    latest_hits = _count_hits(batches[-1].df)
    matched_hits = _top_vertices(
        latest_hits.where(F.col("id").isin(list(previous_top)))
    )
    return sum(matched_hits.values()) >= _MIN_AGREEMENT * sum(
        _top_vertices(latest_hits).values()
    )
