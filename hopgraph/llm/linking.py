"""Cluster similar texts with LSH and connected components, without enumerating candidate pairs.

1. Texts with identical shingle sets are deduplicated into one ``item``.
2. Items that share a band key form a ``bucket``. Each item is assigned to a candidate group
   (``circle``) keyed by the smallest item in any of its buckets, so nearly every cluster of
   duplicates lands in a single group.
3. Each group is verified independently. Large groups are split into blocks, with the most central
   item (``hub``) replicated to every block, so linking a huge cluster takes linear work.
4. Items that share a bucket but are still in different components are verified across pairs of
   blocks. Candidates are never capped or skipped, except for pairs that are already connected.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.llm import tiles
from hopgraph.llm.arrays import list_sums, mix64
from hopgraph.llm.components import connected_components
from hopgraph.llm.joins import join_as_struct, hint_build_side
from hopgraph.llm.minhash import MinHash
from hopgraph.llm.parcels import (
    RecordShuffle,
    keyed_record_dtype,
    records,
    find_shared_records,
)
from hopgraph.llm.spans import document_keys
from hopgraph.llm.tasks import (
    Columns,
    map_texts,
    materialize_step,
    materialize_and_clean_up,
)
from hopgraph.llm.texts import Texts
from hopgraph.plans.materialize import Materialized, union_materialized
from hopgraph.plans.skew import skew_join

# Maps a batch of texts to (segments to compare, source row indices, offsets in the source texts).
Splitter = Callable[[Texts], tuple[Texts, np.ndarray, np.ndarray]]

_MIN_BLOCK_BYTES = 64 << 10
_MAX_BLOCK_BYTES = 2 << 20
# A group with more unlinked blocks than this is retried with a new hub.
_SMALL_BLOCK_COUNT = 16
_MIN_PROGRESS = 0.02
_BAND_KEY_DTYPE = keyed_record_dtype()
_SIGNATURE_SCHEMA = (
    "doc_id BIGINT, version INT, offset INT, length INT, n_shingles BIGINT, "
    "print_a BIGINT, print_b BIGINT, bands BINARY"
)
_FINGERPRINT_COLUMNS = ["print_a", "print_b"]
_MEMBER_COLUMNS = ["item", "circle", "centrality", "weight"]


def similarity_classes(
    texts: DataFrame,
    scheme: MinHash,
    split: Splitter | None = None,
    block_bytes: int | None = None,
) -> DataFrame:
    """Return ``(doc_id, version, offset, length, n_shingles, first_doc_id)`` per text or segment.

    ``first_doc_id`` is the smallest ``doc_id`` in the row's connected component.

    Args:
        texts: the output of ``spans.docs_to_excerpts``. Rows with a null id are never linked.
        block_bytes: the block size for splitting large groups. Defaults to half the average size
            of the profiles per shuffle partition, clamped to fixed bounds.
    """
    signatures = materialize_step(
        map_texts(
            texts,
            lambda batch: _compute_signatures(batch, scheme, split),
            _SIGNATURE_SCHEMA,
        )
    )
    items = materialize_step(
        signatures.df.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(*_FINGERPRINT_COLUMNS)
        .agg(
            F.expr(
                "min(struct(doc_id, version, offset, length, n_shingles, bands)) AS first"
            ),
            F.expr("count(1) AS copies"),
        )
        .select(
            *_FINGERPRINT_COLUMNS,
            "first.*",
            "copies",
            F.monotonically_increasing_id().alias("item"),
        )
    )
    memberships = _find_candidate_buckets(items, scheme)
    profiles = _build_member_profiles(texts, items, memberships, scheme)
    if block_bytes is None:
        partition_bytes = profiles.size // int(
            texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        block_bytes = min(max(partition_bytes // 2, _MIN_BLOCK_BYTES), _MAX_BLOCK_BYTES)
    links, components = _link_within_groups(profiles, scheme, block_bytes)
    cross_block_links = _link_across_blocks(
        profiles, memberships, components, scheme, block_bytes
    )
    if cross_block_links.rows:
        components = connected_components(
            union_materialized([links, cross_block_links])
        )

    labelled_df = items.df.join(
        components.select("id AS item", "label").hinted(), "item", "left"
    )
    clustered_items = materialize_step(
        labelled_df.where("copies > 1 OR label IS NOT NULL").selectExpr(
            *_FINGERPRINT_COLUMNS, "doc_id", "coalesce(label, item) AS label"
        )
    )
    min_doc_ids = materialize_step(
        clustered_items.df.groupBy("label").agg(F.min("doc_id").alias("first_doc_id"))
    )
    canonical_ids = materialize_step(
        skew_join(clustered_items.df, min_doc_ids, ["label"]).select(
            *_FINGERPRINT_COLUMNS, "first_doc_id"
        )
    )
    return skew_join(
        signatures.df.drop("bands"), canonical_ids, _FINGERPRINT_COLUMNS, "left"
    ).selectExpr(
        *("doc_id", "version", "offset", "length", "n_shingles"),
        "IF(first_doc_id < doc_id, first_doc_id, doc_id) AS first_doc_id",
    )


def find_later_duplicates(
    texts: DataFrame, scheme: MinHash, split: Splitter | None = None
) -> Materialized:
    """Return ``(doc_id, version, offset, length)`` per text or segment clustered with a smaller id."""

    def find_duplicates() -> DataFrame:
        duplicates_df = similarity_classes(texts, scheme, split).where(
            "first_doc_id < doc_id"
        )
        return duplicates_df.select("doc_id", "version", "offset", "length")

    return materialize_and_clean_up(texts.sparkSession, find_duplicates)


def _compute_signatures(
    batch: pa.RecordBatch, scheme: MinHash, split: Splitter | None
) -> Columns:
    texts = Texts.of(batch["text"])
    segments, row_indices, offsets = (
        split(texts) if split else (texts, np.arange(len(texts)), 0)
    )
    shingles, bounds = scheme.shingles(segments)
    return {
        "doc_id": batch["doc_id"].take(row_indices),
        "version": batch["version"].take(row_indices),
        "offset": batch["offset"].to_numpy()[row_indices] + offsets,
        "length": segments.lengths,
        "n_shingles": np.diff(bounds),
        "print_a": list_sums(shingles, bounds, np.uint64).view(np.int64),
        "print_b": list_sums(mix64(shingles), bounds, np.uint64).view(np.int64),
        "bands": tiles.to_binary(scheme.band_keys(scheme.sample(shingles, bounds))),
    }


def _find_candidate_buckets(items: Materialized, scheme: MinHash) -> Materialized:
    """Return ``(bucket, item)`` for band keys shared by more than one item."""

    def extract_band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            keys = tiles.to_matrix(batch["bands"]).ravel()
            yield records(
                _BAND_KEY_DTYPE,
                key=keys,
                owner=batch["item"].to_numpy().repeat(scheme.bands),
            )

    def to_columns(matches: np.ndarray) -> Columns:
        return {
            "bucket": matches["key"].astype(np.int64),
            "item": matches["owner"].copy(),
        }

    shuffle = RecordShuffle.sized(
        items.df.sparkSession, _BAND_KEY_DTYPE, items.rows * scheme.bands
    )
    bands_df = items.df.select("item", "bands")
    return materialize_step(
        find_shared_records(
            bands_df,
            extract_band_keys,
            shuffle,
            to_columns,
            "bucket BIGINT, item BIGINT",
        )
    )


def _build_member_profiles(
    texts: DataFrame, items: Materialized, memberships: Materialized, scheme: MinHash
) -> Materialized:
    """Compute the group, centrality, weight in bytes and profile of each item with candidates."""
    bucket_stats_df = memberships.df.groupBy("bucket").agg(
        F.min("item").alias("first"), F.count("*")
    )
    members = materialize_step(
        skew_join(
            memberships.df,
            materialize_step(bucket_stats_df.toDF("bucket", "first", "size")),
            ["bucket"],
        )
        .groupBy("item")
        .agg(F.min("first").alias("circle"), F.sum("size").alias("centrality"))
        .join(
            items.select("item", "doc_id", "version", "offset", "length").hinted(),
            "item",
        )
    )
    member_texts_df = join_as_struct(texts, members, document_keys()).select(
        "found.*", "text"
    )

    def add_profiles(batch: pa.RecordBatch) -> Columns:
        columns = tiles.compute_profiles(Texts.of(batch["text"]), scheme)
        profile_bytes = sum(Texts.of(column).lengths for column in columns.values())
        return {
            **dict(zip(batch.column_names, batch.columns)),
            **columns,
            "weight": profile_bytes,
        }

    segments_df = member_texts_df.selectExpr(
        *_MEMBER_COLUMNS[:3], "substring(text, offset + 1, length) AS text"
    )
    schema = ", ".join(
        [*(f"{name} BIGINT" for name in _MEMBER_COLUMNS), tiles.PROFILE_SCHEMA]
    )
    return materialize_step(map_texts(segments_df, add_profiles, schema))


def _link_within_groups(
    profiles: Materialized, scheme: MinHash, block_bytes: int
) -> tuple[Materialized, Materialized]:
    """Return the links within each candidate group's blocks, and their connected components."""
    pending_df = profiles.df
    link_batches = []
    prev_block_count = float("inf")
    oversized = _find_oversized_groups(pending_df, block_bytes)
    while True:
        block_expr = "array(pmod(xxhash64(item), coalesce(n_blocks, 1)))"
        tiled_df = (
            skew_join(pending_df, oversized, ["circle"], "left")
            .selectExpr(
                "*",
                f"explode(IF(item = hub, sequence(0, n_blocks - 1), {block_expr})) AS block",
            )
            .selectExpr("*", "xxhash64(circle, block) AS tile", f"{tiles.BOTH} AS side")
        )
        link_batches.append(
            tiles.link_tiles(
                tiled_df.withColumn("component", F.col("item")), scheme, profiles.size
            )
        )
        components = connected_components(union_materialized(link_batches))
        stalled = oversized.metrics["blocks"] > (1 - _MIN_PROGRESS) * prev_block_count
        if oversized.metrics["widest"] <= _SMALL_BLOCK_COUNT or stalled:
            return union_materialized(link_batches), components

        hubs_df = _with_components(
            oversized.df.selectExpr("circle", "hub AS item"), components
        )
        hub_components = materialize_step(
            hubs_df.selectExpr("circle", "component AS settled")
        )
        members_df = _with_components(pending_df.select(*_MEMBER_COLUMNS), components)
        oversized_members_df = skew_join(members_df, hub_components, ["circle"])
        unlinked_items = materialize_step(
            oversized_members_df.where("component <> settled").select("item")
        )
        pending_df = profiles.df.join(unlinked_items.hinted(), "item", "semi")
        prev_block_count = oversized.metrics["blocks"]
        oversized = _find_oversized_groups(pending_df, block_bytes)
        if oversized.metrics["widest"] <= _SMALL_BLOCK_COUNT:
            return union_materialized(link_batches), components


def _find_oversized_groups(members_df: DataFrame, block_bytes: int) -> Materialized:
    """Return ``(circle, n_blocks, hub)`` for candidate groups that need more than one block."""
    groups_df = members_df.groupBy("circle").agg(
        F.expr(f"ceil(sum(weight) / {block_bytes}) AS n_blocks"),
        F.expr("max(struct(centrality, item)).item AS hub"),
    )
    metric_exprs = {
        "widest": "coalesce(max(n_blocks), 0)",
        "blocks": "coalesce(sum(n_blocks), 0)",
    }
    return materialize_step(groups_df.where("n_blocks > 1"), **metric_exprs)


def _link_across_blocks(
    profiles: Materialized,
    memberships: Materialized,
    components: Materialized,
    scheme: MinHash,
    block_bytes: int,
) -> Materialized:
    """Find links between candidates that have not shared a block and are not yet connected.

    An item is replicated only to the blocks of comparison groups (``party``) that hold such
    candidates in one of its buckets. Candidate groups are keyed by their smallest neighbor, so even
    a huge bucket spans few comparison groups.
    """
    comparison_groups = _assign_comparison_groups(
        profiles.df.select(*_MEMBER_COLUMNS), components, block_bytes
    )
    bucket_members_df = memberships.df.join(comparison_groups.hinted(), "item")
    component_ranges_df = bucket_members_df.groupBy(
        "bucket", "party", "n_blocks", "was_cut"
    ).agg(F.min("component").alias("low"), F.max("component").alias("high"))
    comparison_predicate = (
        "other -> (other.party <> party OR was_cut)"
        " AND least(low, other.low) < greatest(high, other.high)"
    )
    comparison_targets = materialize_step(
        component_ranges_df.groupBy("bucket")
        .agg(
            F.expr(
                "collect_list(struct(party, n_blocks, was_cut, low, high)) AS present"
            )
        )
        .selectExpr("bucket", "present", "inline(present)")
        .selectExpr(
            "bucket",
            "party",
            f"transform(filter(present, {comparison_predicate}), o -> struct(o.party, o.n_blocks)) AS hosts",
        )
        .where("array_size(hosts) > 0")
    )
    tile_assignments = materialize_step(
        skew_join(bucket_members_df, comparison_targets, ["bucket", "party"])
        .groupBy("item", "component", "party", "n_blocks")
        .agg(F.expr("array_distinct(flatten(collect_list(hosts))) AS hosts"))
        .selectExpr(
            "*", "struct(party, pmod(xxhash64(item), n_blocks) AS block) AS own"
        )
        .selectExpr("item", "component", "own", "inline(hosts)")
        .selectExpr("*", "explode(sequence(0, n_blocks - 1)) AS block")
        .selectExpr("item", "component", "own", "struct(party, block) AS host")
        .selectExpr(
            "item",
            "component",
            "xxhash64(least(own, host), greatest(own, host)) AS tile",
            f"IF(own = host, {tiles.BOTH}, IF(own < host, {tiles.LEFT}, {tiles.RIGHT})) AS side",
        )
    )
    estimated_bytes = tile_assignments.rows * profiles.size // max(profiles.rows, 1)
    return tiles.link_tiles(
        profiles.df.join(hint_build_side(tile_assignments), "item"),
        scheme,
        estimated_bytes,
    )


def _assign_comparison_groups(
    members_df: DataFrame, components: Materialized, block_bytes: int
) -> Materialized:
    """Assign comparison groups, returning ``(item, component, party, n_blocks, was_cut)``.

    A component larger than one block becomes its own comparison group (``party``) and needs no
    internal comparisons. All other items stay in their candidate group, whose members have already
    been compared unless it was split into blocks (``was_cut``).
    """

    def with_block_counts(df: DataFrame, group_key: str, output_col: str) -> DataFrame:
        counts_df = df.groupBy(group_key).agg(
            F.ceil(F.sum("weight") / block_bytes).alias(output_col)
        )
        return skew_join(
            df,
            materialize_step(counts_df.where(f"{output_col} > 1")),
            [group_key],
            "left",
        )

    labelled_df = materialize_step(_with_components(members_df, components)).df
    block_counts_df = with_block_counts(
        with_block_counts(labelled_df, "component", "filled"), "circle", "cut"
    )
    assigned_df = block_counts_df.selectExpr(
        "item",
        "component",
        "weight",
        "IF(filled IS NULL, circle, ~component) AS party",
        "filled IS NULL AND cut IS NOT NULL AS was_cut",
    )
    return materialize_step(
        with_block_counts(assigned_df, "party", "n_blocks")
        .fillna({"n_blocks": 1})
        .drop("weight")
    )


def _with_components(members_df: DataFrame, components: Materialized) -> DataFrame:
    """Add a ``component`` column, defaulting to the item's own id if it has no links."""
    labels_df = components.select("id AS item", "label AS component").hinted()
    return members_df.join(labels_df, "item", "left").withColumn(
        "component", F.nvl("component", "item")
    )
