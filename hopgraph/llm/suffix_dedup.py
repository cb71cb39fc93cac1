"""Exact substring deduplication using merged Burrows-Wheeler transforms (BWTs).

A suffix array of the whole corpus does not fit on one machine, so the text is split into
independent *partitions* that co-locate all copies of any ``min_bytes`` window. Every window has an
*anchor* determined only by its content, and adjacent windows with the same anchor form a *segment*.

1. Shuffle the anchors without the text, and prune segments whose anchor occurs in one document
   only. Partition the other anchors by the location of their first occurrence, so that the
   segments of a duplicated passage share a partition and merge into longer *excerpts*.
2. Route each excerpt to a shard of its partition, and compute each shard's BWT independently.
3. Send each partition its shards' BWTs, not their texts, and merge them by refining their
   interleave. Adjacent suffixes with a common prefix of ``min_bytes`` form a repeated interval.
   Remove all windows in an interval except those of its smallest ``doc_id``.

Hashes are used only for routing and pruning; every match is an exact byte match.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.llm import spans as S
from hopgraph.llm.arrays import (
    find,
    mix64,
    lengths_to_offsets,
    list_parent_indices,
    find_runs,
    concat_ranges,
    window_hashes,
)
from hopgraph.llm.bwt import Interleave, BurrowsWheelerTransform
from hopgraph.llm.parcels import (
    PACKED_SCHEMA,
    RecordShuffle,
    bucket_count,
    buffer_records,
    records,
    find_duplicate_keys,
)
from hopgraph.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    map_texts,
    iter_text_slices,
)
from hopgraph.llm.texts import Texts, hash_ranges

SHARDS_PER_PART = 4
# Cap on the most frequent anchors sent to tasks, at 8 bytes each. Any anchor beyond the cap
# accounts for less than a millionth of all segments.
MAX_HOT_ANCHORS = 1 << 20

_PART_BYTES = 1 << 20
_EXCERPT_BYTES = 512
# Anchors with more segments than this are partitioned by their own hash to bound partition size.
_MAX_SUCCESSORS = 256
_SAMPLE_HITS_AT_THRESHOLD = 20
_MAX_CACHED_EXCERPTS = 200_000
_EXCERPT_SCHEMA = (
    "bucket BIGINT, owner BIGINT, version INT, start INT, length INT, text BINARY"
)
_SHARD_SCHEMA = "part BIGINT, last BINARY, heads BINARY, places BINARY"
_LOCATION_DTYPE = np.dtype([*S.SPAN_DTYPE.descr, ("string", "i4")])
_FOLDED = -1


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 50, *, hot_segments: int = 2_000
) -> DataFrame:
    """Remove all bytes covered by a ``min_bytes`` substring also found under a smaller ``doc_id``.

    Texts are compared as UTF-8 bytes, with null treated as empty. Matches never cross document
    boundaries, may overlap and are evaluated against the original input. Every input row is
    returned. Rows with the same id are not deduplicated against each other, and rows with a null
    id are excluded from matching. Task memory is proportional to the longest text.

    Args:
        hot_segments: the approximate segment count at which an anchor is treated as a hot key
            and spread over many tasks. This affects only load balancing.

    Returns:
        The input with ``n_removed``, ``spans`` (the maximal removed ranges, as ``start`` and
        ``end``) and ``kept_bytes``, replacing any columns of the same name. A span boundary may
        split a multi-byte character, so ``kept_bytes`` is binary.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    spark = docs.sparkSession
    texts = S.docs_to_excerpts(docs)
    segmenter = _with_hot_anchors(_Segmenter(min_bytes), texts, hot_segments)
    n_segments = S.total_bytes(texts) * segmenter.density
    anchor_shuffle = RecordShuffle.sized(spark, S.KEYED_SPAN_DTYPE, n_segments)
    doc_shuffle = RecordShuffle.sized(spark, S.TAGGED_SPAN_DTYPE, n_segments)
    candidates = S.build_span_table(
        _tag_segments(texts, segmenter, anchor_shuffle, doc_shuffle), doc_shuffle
    )

    n_partitions = bucket_count(spark, candidates.metrics["covered"], _PART_BYTES)
    excerpts = S.read_spans(texts, candidates, rare=False)
    shards = _transform_shards(_split_long_excerpts(excerpts, min_bytes), n_partitions)

    def merge_shards(partition: pa.Table) -> Columns:
        return S.pack_spans(doc_shuffle, _find_repeated_spans(partition, min_bytes))

    duplicates = S.build_span_table(
        map_groups(shards, "part", merge_shards, PACKED_SCHEMA), doc_shuffle
    )
    candidates.discard()
    return S.remove_spans(docs, duplicates, rare=False)


def _empty_anchors() -> np.ndarray:
    return np.empty(0, np.uint64)


@dataclass(frozen=True)
class _Segmenter:
    """Splits texts into keyed segments so that each window belongs to exactly one segment.

    Attributes:
        hot: anchors with a very high segment count.
        crowded: hot anchors with a very high distinct segment count. Each of their windows
            becomes its own segment, keyed by a hash of all its bytes.
    """

    width: int
    hot: np.ndarray = field(default_factory=_empty_anchors)
    crowded: np.ndarray = field(default_factory=_empty_anchors)

    @property
    def anchor_width(self) -> int:
        return max(1, 12 * self.width // 25)

    @property
    def density(self) -> float:
        """The expected number of segments per byte."""
        return 2 / (self.width - self.anchor_width + 2)

    def __call__(self, texts: Texts) -> S.KeyedRanges:
        hashes = window_hashes(texts.data, self.anchor_width)
        keys, starts, counts = S.group_windows_by_anchor(
            hashes, texts.offsets, self.width, self.anchor_width
        )
        should_split = find(self.crowded, keys) >= 0
        window_starts = concat_ranges(starts[should_split], counts[should_split])
        window_keys = hash_ranges(
            texts.data, window_starts, np.full(len(window_starts), self.width)
        )
        return (
            np.concatenate([keys[~should_split], window_keys]),
            np.concatenate([starts[~should_split], window_starts]),
            np.concatenate([(starts + counts - 1)[~should_split], window_starts])
            + self.width,
        )


def _with_hot_anchors(
    segmenter: _Segmenter, texts: DataFrame, threshold: int
) -> _Segmenter:
    """Return a copy of the segmenter with ``hot`` and ``crowded`` estimated from a sample."""

    def hash_segments(batch: pa.RecordBatch) -> Columns:
        batch_texts = Texts.of(batch["text"])
        keys, starts, ends = segmenter(batch_texts)
        content_hashes = hash_ranges(batch_texts.data, starts, ends - starts)
        return {"anchor": keys.view(np.int64), "content": content_hashes.view(np.int64)}

    fraction = min(1.0, _SAMPLE_HITS_AT_THRESHOLD / threshold)
    sample = texts.select("text").sample(fraction, seed=0)
    min_count = threshold * fraction
    top_anchors = (
        map_texts(sample, hash_segments, "anchor BIGINT, content BIGINT")
        .groupBy("anchor")
        .agg(
            F.count("*").alias("n"),
            (F.count_distinct("content") >= min_count).alias("crowded"),
        )
        .where(F.col("n") >= min_count)
        .orderBy(F.desc("n"))
        .limit(MAX_HOT_ANCHORS)
        .toArrow()
    )
    hot = top_anchors["anchor"].to_numpy().view(np.uint64)
    return replace(
        segmenter,
        hot=np.sort(hot),
        crowded=np.sort(hot[top_anchors["crowded"].to_numpy()]),
    )


def _tag_segments(
    texts: DataFrame,
    segmenter: _Segmenter,
    anchor_shuffle: RecordShuffle,
    doc_shuffle: RecordShuffle,
) -> DataFrame:
    """Return candidate duplicate segments as packed spans. An anchor's segments share one tag."""

    def extract_segments(batch: pa.RecordBatch) -> np.ndarray:
        batch_texts = Texts.of(batch["text"])
        keys, starts, ends = segmenter(batch_texts)
        is_hot = find(segmenter.hot, keys) >= 0
        return records(
            S.KEYED_SPAN_DTYPE,
            key=keys,
            shared=is_hot,
            **S.ranges_to_span_fields(batch, batch_texts, starts, ends),
        )

    def pack_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # Salt hot anchors: their segments are all kept and tagged by anchor, so need no co-location.
        for buffered in buffer_records(
            map(extract_segments, iter_text_slices(batches))
        ):
            yield anchor_shuffle.pack(
                buffered,
                mix64(buffered["key"] + mix64(buffered["owner"]) * buffered["shared"]),
            )

    def assign_tags(bucket: pa.Table) -> Columns:
        segments = anchor_shuffle.unpack(bucket["parcel"])
        keep_mask = segments["shared"].copy()
        tags = mix64(segments["key"])
        rows, starts, sizes = find_duplicate_keys(segments["key"])

        def min_per_anchor(values: np.ndarray) -> np.ndarray:
            return np.repeat(np.minimum.reduceat(values, starts), sizes)

        doc_ids = segments["owner"][rows]
        first_doc = min_per_anchor(doc_ids)
        first_offset = min_per_anchor(
            np.where(
                doc_ids == first_doc, segments["start"][rows], np.iinfo(np.int32).max
            )
        )
        use_location = np.repeat(sizes <= _MAX_SUCCESSORS, sizes) & ~keep_mask[rows]
        tags[rows[use_location]] = mix64(
            mix64(first_doc) + mix64(first_offset // _EXCERPT_BYTES)
        )[use_location]
        keep_mask[rows] |= ~min_per_anchor(doc_ids == first_doc)
        fields = {name: segments[name][keep_mask] for name in S.SPAN_DTYPE.names}
        return S.pack_spans(doc_shuffle, {**fields, "tag": tags[keep_mask] >> 33})

    packed_segments = map_batches(
        texts.where("doc_id IS NOT NULL"), pack_segments, PACKED_SCHEMA
    )
    return map_groups(packed_segments, "bucket", assign_tags, PACKED_SCHEMA)


def _split_long_excerpts(excerpts: DataFrame, width: int) -> DataFrame:
    """Split the long excerpts of periodic text into chunks that overlap by ``width - 1`` bytes."""
    stride = 2 * _EXCERPT_BYTES
    offsets_expr = f"explode(sequence(0, length(text) - {width}, {stride})) AS skip"
    chunk_expr = f"substring(text, skip + 1, {stride + width - 1}) AS text"
    return excerpts.selectExpr("*", offsets_expr).selectExpr(
        "doc_id", "version", "tag", "offset + skip AS offset", chunk_expr
    )


def _transform_shards(excerpts: DataFrame, n_partitions: int) -> DataFrame:
    """Return one row per shard with the BWT of its distinct excerpts and their source locations."""

    def deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # Map-side deduplication: if this task already emitted an excerpt for an earlier document,
        # shuffle the duplicate without its text, and to an arbitrary shard to avoid skew.
        min_doc_ids: dict[bytes, int] = {}
        for batch in batches:
            if len(min_doc_ids) > _MAX_CACHED_EXCERPTS:
                min_doc_ids.clear()
            batch = batch.sort_by("owner")
            is_duplicate = np.zeros(len(batch), bool)
            texts = batch["text"].to_numpy(zero_copy_only=False)
            for i, (text, doc_id) in enumerate(
                zip(texts, batch["owner"].to_numpy().tolist())
            ):
                if min_doc_ids.get(text, doc_id) < doc_id:
                    is_duplicate[i] = True
                else:
                    min_doc_ids[text] = doc_id
            yield dict(zip(batch.column_names, batch.columns)) | {
                "bucket": pc.if_else(is_duplicate, batch["anywhere"], batch["bucket"]),
                "text": pc.if_else(is_duplicate, None, batch["text"]),
            }

    def build_shard(bucket: pa.Table) -> Columns:
        encoded = bucket["text"].combine_chunks().dictionary_encode()
        fields = {name: bucket[name].to_numpy() for name in S.SPAN_DTYPE.names}
        locations = records(
            _LOCATION_DTYPE,
            string=encoded.indices.fill_null(_FOLDED).to_numpy(),
            **fields,
        )
        distinct_texts = Texts.of(encoded.dictionary)
        shard = BurrowsWheelerTransform.of(distinct_texts.data, distinct_texts.lengths)
        return {
            "part": [bucket["bucket"][0].as_py() // SHARDS_PER_PART],
            "last": [shard.last.tobytes()],
            "heads": [shard.heads.astype(np.int32).tobytes()],
            "places": [locations.tobytes()],
        }

    routed = excerpts.selectExpr(
        f"tag % {n_partitions}L * {SHARDS_PER_PART} + pmod(hash(text), {SHARDS_PER_PART}) AS bucket",
        f"pmod(xxhash64(doc_id, offset), {n_partitions * SHARDS_PER_PART}) AS anywhere",
        *(
            "doc_id AS owner",
            "version",
            "offset AS start",
            "length(text) AS length",
            "text",
        ),
    )
    return map_groups(
        map_batches(routed, deduplicate_locally, _EXCERPT_SCHEMA),
        "bucket",
        build_shard,
        _SHARD_SCHEMA,
    )


def _find_repeated_spans(shards: pa.Table, width: int) -> Columns:
    """Merge one partition's shards and return the spans that also occur in an earlier document."""
    transforms, shard_locations, n_strings = [], [], 0
    for shard in shards.to_pylist():
        heads = np.frombuffer(shard["heads"], np.int32)
        transforms.append(
            BurrowsWheelerTransform(np.frombuffer(shard["last"], np.uint8), heads)
        )
        shard_locations.append(np.frombuffer(shard["places"], _LOCATION_DTYPE).copy())
        shard_locations[-1]["string"][
            shard_locations[-1]["string"] != _FOLDED
        ] += n_strings
        n_strings += len(heads)
    all_locations = np.concatenate(shard_locations)
    known_duplicates = all_locations.compress(all_locations["string"] == _FOLDED)
    locations = all_locations.compress(all_locations["string"] != _FOLDED)

    n_windows = np.zeros(n_strings, np.int64)
    n_windows[locations["string"]] = locations["length"] - width + 1
    merged = Interleave(transforms, width)
    intervals = merged.intervals(merged.leading_rows(n_windows))
    doc_ids = np.repeat(
        _min_per_group(locations["string"], locations["owner"]), n_windows
    )
    min_doc_ids = _min_per_group(intervals, doc_ids)[intervals]

    counts = n_windows[locations["string"]]
    location_ids = list_parent_indices(counts)
    windows = concat_ranges(lengths_to_offsets(n_windows)[locations["string"]], counts)
    is_duplicate = min_doc_ids[windows] < np.repeat(locations["owner"], counts)
    starts, lengths = find_runs(location_ids, is_duplicate)
    starts, lengths = starts[is_duplicate[starts]], lengths[is_duplicate[starts]]
    matches = locations.take(location_ids[starts])
    matches["start"] += starts - lengths_to_offsets(counts)[location_ids[starts]]
    matches["length"] = lengths + width - 1
    return {
        name: np.concatenate([matches[name], known_duplicates[name]])
        for name in S.SPAN_DTYPE.names
    }


def _min_per_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value per group, given dense group ids."""
    minima = np.full(group_ids.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minima, group_ids.astype(np.intp), np.ascontiguousarray(values))
    return minima
