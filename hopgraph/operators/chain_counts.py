"""Count and rank two-hop paths ``a -> b -> c`` per block of accounts, without a row per path."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.functions.runs import (
    find_sorted_indices,
    split_by_cost,
    concat_ranges,
    run_starts,
)
from hopgraph.plans.shipping import ship_library
from hopgraph.plans.sizes import task_count
from hopgraph.plans.skew import HotKeys

_ENTRY_BYTES = 24
# Approximate number of two-hop paths that a task enumerates at a time.
_CHUNK_SIZE = 1_000_000


def top_candidates_by_block(
    first_hops: DataFrame, follows: DataFrame, degrees: DataFrame, top_k: int
) -> DataFrame:
    """Return each account's ``top_k`` candidates as ``(id, place, suggested_id, n_common)``.

    Args:
        first_hops: all rows of ``follows`` for the accounts that need candidates.
        follows: distinct ``(id, via)`` rows, where ``id`` follows ``via``.
        degrees: ``(via, n_followed, n_followers)`` for every account.
    """
    ship_library(first_hops.sparkSession)
    n_blocks = _block_count(degrees)
    id_type = follows.schema["id"].dataType.simpleString()
    block_hops = first_hops.selectExpr(
        f"CAST(pmod(xxhash64(id), {n_blocks}) AS INT) AS block", "id", "via"
    )
    hot_keys = HotKeys(follows, ["id"])
    adjacency = (
        hot_keys.scatter(follows)
        .groupBy("id", *hot_keys.shard_columns)
        .agg(F.expr("sort_array(collect_list(via)) AS onward"))
        .selectExpr("id AS via", "onward")
    )
    target_blocks = block_hops.groupBy("via").agg(
        F.expr("collect_set(block) AS blocks")
    )
    replicated = target_blocks.join(adjacency.hint("merge"), "via").selectExpr(
        "explode(blocks) AS block", "via AS owner", "onward"
    )
    hop_groups, adjacency_groups = (
        df.repartitionById(n_blocks, "block").groupBy("block")
        for df in (block_hops, replicated)
    )
    schema = f"id {id_type}, place INT, suggested_id {id_type}, n_common BIGINT"

    def rank_candidates(hop_rows: pa.Table, adjacency_rows: pa.Table) -> pa.Table:
        return _rank_block(hop_rows, adjacency_rows, top_k)

    return hop_groups.cogroup(adjacency_groups).applyInArrow(rank_candidates, schema)


def _block_count(degrees: DataFrame) -> int:
    """Return the block count needed for the adjacency lists, each sent at most once per block."""
    candidate_counts = [2**power for power in range(24)]
    size_exprs = (
        f"coalesce(sum(n_followed * (1 + least(n_followers, {n}))), 0)"
        for n in candidate_counts
    )
    totals = degrees.selectExpr(*size_exprs).first()
    required_counts = [
        task_count(degrees.sparkSession, total * _ENTRY_BYTES) for total in totals
    ]
    return next(
        (
            required
            for required, candidate in zip(required_counts, candidate_counts)
            if required <= candidate
        ),
        required_counts[-1],
    )


def _rank_block(first_hops: pa.Table, adjacency: pa.Table, top_k: int) -> pa.Table:
    """Return the ``top_k`` candidates for each account in one block.

    The longest adjacency list that an account reaches is only partially enumerated. Candidates from
    the other lists are looked up in it. Its remaining entries all have a count of 1, so only its
    smallest ids can rank in the top ``top_k``, and only those are enumerated.
    """
    columns = (
        first_hops["id"],
        first_hops["via"],
        adjacency["owner"],
        pc.list_flatten(adjacency["onward"]),
    )
    encoded = pa.concat_arrays(
        [column.combine_chunks() for column in columns]
    ).dictionary_encode()
    id_order = pc.sort_indices(encoded.dictionary).to_numpy()
    ids = encoded.dictionary.take(id_order)
    n_ids = len(id_order)
    codes = np.argsort(id_order)[encoded.indices.to_numpy()]
    accounts, vias, owners, neighbors = np.split(
        codes, np.cumsum([len(c) for c in columns[:-1]])
    )

    owners = np.repeat(owners, pc.list_value_length(adjacency["onward"]).to_numpy())
    edge_keys = np.sort(owners * n_ids + neighbors)
    sizes = np.bincount(owners, minlength=n_ids)
    neighbors = edge_keys % n_ids
    offsets = sizes.cumsum() - sizes
    order = np.lexsort((-sizes[vias], accounts))
    accounts, vias = accounts[order], vias[order]
    longest = run_starts(accounts)
    bounds = np.append(longest, len(vias))
    lengths = sizes[vias]
    lengths[longest] = np.minimum(lengths[longest], np.diff(bounds) + max(top_k, 0) + 1)
    # For each account, record the owner of its truncated list and the first entry skipped.
    truncated_via = np.zeros(n_ids, np.int64)
    first_skipped = np.full(n_ids, n_ids)
    truncated = longest[lengths[longest] < sizes[vias[longest]]]
    truncated_via[accounts[truncated]] = vias[truncated]
    first_skipped[accounts[truncated]] = neighbors[
        offsets[vias[truncated]] + lengths[truncated]
    ]

    results = [np.zeros((4, 0), np.int64)]
    for start, stop in split_by_cost(np.add.reduceat(lengths, longest), _CHUNK_SIZE):
        chunk = slice(bounds[start], bounds[stop])
        base_keys = accounts[chunk] * n_ids
        path_keys = (
            np.repeat(base_keys, lengths[chunk])
            + neighbors[concat_ranges(offsets[vias[chunk]], lengths[chunk])]
        )
        pair_keys, counts = np.unique(path_keys, return_counts=True)
        account, candidate = np.divmod(pair_keys, n_ids)
        probes = np.flatnonzero(candidate >= first_skipped[account])
        counts[probes] += (
            find_sorted_indices(
                edge_keys, truncated_via[account[probes]] * n_ids + candidate[probes]
            )
            >= 0
        )
        excluded = find_sorted_indices(
            pair_keys, np.append(base_keys + vias[chunk], base_keys + accounts[chunk])
        )
        counts[excluded[excluded >= 0]] = 0
        rank_order = np.argsort(
            account * (counts.max(initial=0) + 1) - counts, kind="stable"
        )
        ranks = concat_ranges(1, np.diff(run_starts(account), append=len(account)))
        is_top_k = (ranks <= top_k) & (counts[rank_order] > 0)
        selected = rank_order[is_top_k]
        results.append(
            np.array(
                [
                    account[selected],
                    ranks[is_top_k],
                    candidate[selected],
                    counts[selected],
                ]
            )
        )
    account, rank, candidate, count = np.hstack(results)
    return pa.table(
        {
            "id": ids.take(account),
            "place": rank.astype(np.int32),
            "suggested_id": ids.take(candidate),
            "n_common": count,
        }
    )
