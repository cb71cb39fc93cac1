"""Infer missing home areas from the known areas of accounts a few hops away."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.filesystem import require_path_absent
from hopgraph.functions.runs import run_starts
from hopgraph.models.quality import Evaluated, held_out_sql, report
from hopgraph.operators.blocks import Block, BlockGraph
from hopgraph.operators.tallies import Tally, chained, receive_tally, send_tally
from hopgraph.plans.materialize import Materialized, materialize
from hopgraph.plans.numbering import number_rows
from hopgraph.plans.packed import Inbox, Parcel
from hopgraph.plans.skew import skew_join

_VOTE_BYTES = 8
# Block sizing assumes the average vertex has votes for at most this many distinct areas.
_AREAS_PER_VERTEX = 128


def infer_home_areas(
    accounts: DataFrame, edges: DataFrame, output_dir: str, n_rounds: int = 4
) -> Evaluated:
    """Return ``(account_id, held_out, predicted_area)`` for each account not in the training set.

    Uses label propagation with the known areas clamped. An account with no labeled account within
    ``n_rounds`` hops falls back to the most common area.
    """
    require_path_absent(edges.sparkSession, output_dir)
    is_training = f"home_area IS NOT NULL AND NOT {held_out_sql('account_id')}"
    labeled = accounts.where(is_training).selectExpr(
        "account_id AS id", "home_area AS area"
    )
    most_common = (
        labeled.groupBy("area").count().orderBy(F.desc("count"), "area").first()
    )

    areas = materialize(
        number_rows(labeled.select("area").distinct().orderBy("area"), "area_no")
    )
    seed_labels = skew_join(labeled, areas, ["area"]).select("id", "area_no")
    propagated = _propagate_labels(seed_labels, areas.rows, edges, n_rounds)
    inferred = skew_join(propagated.df, areas, ["area_no"]).selectExpr(
        "id AS account_id", "area"
    )
    predicted_area = F.coalesce("area", F.lit(most_common and most_common.area)).alias(
        "predicted_area"
    )
    result = materialize(
        accounts.where(f"NOT ({is_training})")
        .join(inferred, "account_id", "left")
        .select("account_id", "home_area", predicted_area),
        metrics={"accuracy": "avg(CAST(predicted_area = home_area AS DOUBLE))"},
    )
    propagated.discard()
    predictions = result.df.selectExpr(
        "account_id", "home_area IS NOT NULL AS held_out", "predicted_area"
    )
    return report(predictions, output_dir, held_out_accuracy=result.metrics["accuracy"])


def _propagate_labels(
    known: DataFrame, n_areas: int, edges: DataFrame, n_rounds: int
) -> Materialized:
    """Return ``(id, area_no)`` with the top-voted area of each unlabeled vertex a label reaches."""
    vote_bytes = _VOTE_BYTES * min(n_areas, _AREAS_PER_VERTEX)
    with BlockGraph(edges, vote_bytes, undirected=True) as graph:
        messages = graph.repeat(graph.load(known, _start), _send_votes, n_rounds)
        top_labels = materialize(
            graph.unload(messages.df, _top_vote_rows, "area_no BIGINT")
        )
    messages.discard()
    return top_labels


def _start(block: Block, at: np.ndarray, known: pa.Table) -> Iterator[Parcel]:
    is_unlabeled = np.ones(block.size, bool)
    is_unlabeled[at] = False
    yield block.keep("known", (is_unlabeled, known["area_no"].to_numpy()))
    yield from block.listen(np.flatnonzero(is_unlabeled))


def _send_votes(block: Block, inbox: Inbox) -> Iterator[Parcel]:
    """Send votes to unlabeled vertices. Seed votes never change, so they are sent only once."""
    if "known" in inbox:
        (is_unlabeled, areas), target_slots = block.kept(
            inbox, "known"
        ), block.wanted_slots(inbox)
        seed_votes = None
        votes = Tally(np.flatnonzero(~is_unlabeled), areas, np.ones(len(areas)))
    else:
        is_unlabeled, target_slots, _ = block.kept(inbox, "state")
        seed_votes, votes = _received_votes(block, inbox)
    yield block.keep("state", (is_unlabeled, target_slots, seed_votes), 1)
    yield from send_tally(block.towards(target_slots), _normalize_votes(block, votes))


def _received_votes(block: Block, inbox: Inbox) -> tuple[Tally, Tally]:
    """Return the seed votes and the total votes received by unlabeled vertices."""
    is_unlabeled, _, seed_votes = block.kept(inbox, "state")
    votes = receive_tally(block, inbox)
    votes = votes.where(is_unlabeled[votes.at])
    return (
        (votes, votes)
        if seed_votes is None
        else (seed_votes, chained([seed_votes, votes]).summed())
    )


def _normalize_votes(block: Block, votes: Tally) -> Tally:
    """Scale each vertex's votes to sum to ``1 / sqrt(degree)``, which down-weights hubs."""
    vertex_weight = np.maximum(block.n_out[votes.at], 1) ** -0.5
    totals = np.bincount(votes.at, votes.weight)
    return votes._replace(weight=vertex_weight * votes.weight / totals[votes.at])


def _top_vote_rows(block: Block, inbox: Inbox) -> Iterator[dict[str, np.ndarray]]:
    if "state" in inbox:
        vertex_indices, areas, weights = _normalize_votes(
            block, _received_votes(block, inbox)[1]
        )
        # Round so that floating-point summation order does not affect tie-breaking.
        order = np.lexsort((-weights.round(12), vertex_indices))
        best = order[run_starts(vertex_indices)]
        yield {"id": vertex_indices[best], "area_no": areas[best]}
