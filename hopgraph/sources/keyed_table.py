"""A Parquet table that supports upserts and deletes without a full rewrite on each commit."""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hopgraph.filesystem import qualify_path
from hopgraph.plans.materialize import Materialized, materialize
from hopgraph.plans.scratch import scratch_scope
from hopgraph.plans.sizes import hot_key_rows
from hopgraph.sources.buckets import SLOT_COLUMN, read_buckets, write_buckets
from hopgraph.sources.versions import VersionStore

# Once this many change sets have accumulated, the most recent ones are compacted into one.
MAX_CHANGE_SETS = 8
# Maximum number of lookup keys pushed down to the scan to prune buckets and row groups.
MAX_PUSHED_KEYS = 1_000
# Approximate bucket size, as a multiple of the row count of one hot-key shard.
_SHARDS_PER_BUCKET = 40


class _Layer(NamedTuple):
    number: int
    path: str
    rows: int
    size: int
    n_buckets: int


class KeyedTable:
    """A merge-on-read table of a snapshot and later change sets, with one row per nullable key.

    Commits are atomic and write only the changed rows, so a failed commit leaves the previous
    version readable. A commit can record a ``batch_id``, which lets a restarted job detect
    batches that it has already applied.

    Every layer is bucketed by a hash of ``found_by``, which is all or a subset of the key columns.
    Small lookups read only the matching buckets, and large ones shuffle only the lookup keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        found_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._path = path
        self.keys = list(keys)
        self._found_by = list(found_by or keys)
        self._versions = VersionStore(spark, qualify_path(spark, path), "version")
        self._loaded: dict[_Layer, DataFrame] = {}

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._versions.latest() is not None

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether ``batch_id`` has already been committed."""
        committed_ranges = () if batch_id is None else self._recorded("batches")
        return any(low <= batch_id <= high for low, high in committed_ranges)

    def read(self) -> DataFrame:
        """Return the current rows without shuffling the snapshot."""
        return self._visible(self._newest(self._layers()))

    def n_stored_rows(self) -> int:
        """Return the row count across all layers, including stale rows and tombstones."""
        return sum(layer.rows for layer in self._layers())

    def scan(self, lookup_keys: Materialized | None = None) -> DataFrame:
        """Return current and stale rows, optionally pruned to the buckets of ``lookup_keys``."""
        layer_dfs = (
            map(self._load, self._layers())
            if lookup_keys is None
            else self._pruned(lookup_keys)
        )
        return self._visible(reduce(DataFrame.unionByName, layer_dfs))

    def lookup(self, lookup_keys: Materialized, among: str = "true") -> DataFrame:
        """Return the current rows that match ``lookup_keys`` on the ``found_by`` columns.

        The ``among`` predicate is pushed down to the scan, so no update may turn it from true to false.
        """
        keys_df = (
            lookup_keys.subset(self._slotted(lookup_keys.df)).hinted().alias("other")
        )
        matched_dfs = (
            layer_df.where(among)
            .alias("mine")
            .join(keys_df, _null_safe_join_condition(self._found_by), "semi")
            for layer_df in self._pruned(lookup_keys)
        )
        latest_version_sql = (
            f"max(version_no) OVER (PARTITION BY {', '.join(self.keys)}) AS newest"
        )
        history_df = reduce(DataFrame.unionByName, matched_dfs).selectExpr(
            "*", latest_version_sql
        )
        return self._visible(history_df.where("version_no = newest").drop("newest"))

    @scratch_scope()
    def commit(
        self,
        changes: DataFrame | Materialized,
        *,
        delete_where: str = "false",
        batch_id: int | None = None,
    ) -> None:
        """Upsert ``changes`` (one row per key), treating rows matching ``delete_where`` as deletes.

        The first commit creates the table. A layer is compacted only once the newer layers have
        grown to its size, so each row is rewritten a logarithmic number of times.
        """
        materialized = (
            materialize(changes) if isinstance(changes, DataFrame) else changes
        )
        flagged_df = materialized.df.withColumns(
            {"is_deleted": F.expr(delete_where), SLOT_COLUMN: F.hash(*self._found_by)}
        )
        base_layers = [_Layer(*layer) for layer in self._recorded("layers")]
        self._write(
            flagged_df, materialized.rows, materialized.size, base_layers, batch_id
        )
        if len(layers := self._layers()) > MAX_CHANGE_SETS:
            first = len(layers) - 2
            while (
                first
                and sum(layer.rows for layer in layers[first:])
                >= layers[first - 1].rows
            ):
                first -= 1
            self.compact(first)

    @scratch_scope()
    def add_counts(self, deltas: DataFrame, batch_id: int | None = None) -> None:
        """Add ``deltas`` to the non-key columns and delete rows whose counters all reach 0."""
        if self.has_batch(batch_id):
            return
        counter_cols = [name for name in deltas.columns if name not in self.keys]
        if self.exists():
            batch = materialize(deltas)
            sums = (F.sum(name).alias(name) for name in counter_cols)
            deltas = (
                batch.df.unionByName(self.lookup(batch)).groupBy(*self.keys).agg(*sums)
            )
        all_zero = " AND ".join(f"{name} = 0" for name in counter_cols)
        self.commit(deltas, delete_where=all_zero, batch_id=batch_id)

    def compact(self, first: int = 0) -> None:
        """Merge the layers from index ``first`` onward. Their directories are not read again."""
        base_layers = self._layers()[:first]
        to_compact = self._layers()[first:]
        df = self._newest(to_compact).where("true" if base_layers else "NOT is_deleted")
        self._write(
            df,
            sum(x.rows for x in to_compact),
            sum(x.size for x in to_compact),
            base_layers,
            None,
        )

    def _write(
        self,
        rows: DataFrame,
        n_rows: int,
        size: int,
        base_layers: list[_Layer],
        batch_id: int | None,
    ) -> None:
        version_no = self._versions.next_number()
        path = self._versions.free_path(version_no)
        n_buckets = max(
            1, math.ceil(n_rows / (_SHARDS_PER_BUCKET * hot_key_rows(self._spark)))
        )
        write_buckets(rows, path, n_buckets)
        self._versions.seal(
            version_no,
            path,
            layers=[*base_layers, _Layer(version_no, path, n_rows, size, n_buckets)],
            batches=_add_batch_id(self._recorded("batches"), batch_id),
            schema=rows.schema.jsonValue(),
        )
        self._loaded = {
            layer: self._loaded[layer] for layer in base_layers if layer in self._loaded
        }

    def _recorded(self, metadata_key: str) -> list:
        latest = self._versions.latest()
        return [] if latest is None else latest.facts[metadata_key]

    def _layers(self) -> list[_Layer]:
        if not (layers := self._recorded("layers")):
            raise FileNotFoundError(f"no table at {self._path}")
        return [_Layer(*layer) for layer in layers]

    def _load(self, layer: _Layer) -> DataFrame:
        if layer not in self._loaded:
            schema = StructType.fromJson(self._recorded("schema"))
            df = read_buckets(self._spark, layer.path, schema, layer.n_buckets)
            self._loaded[layer] = df.withColumn("version_no", F.lit(layer.number))
        return self._loaded[layer]

    def _newest(self, layers: list[_Layer]) -> DataFrame:
        """Return the latest row for each key in ``layers``, including tombstones."""
        latest_dfs = [self._load(layers[-1])]
        for i, layer in enumerate(layers[:-1], start=1):
            newer_layers = layers[i:]
            keys_df = reduce(
                DataFrame.unionByName, map(self._load, newer_layers)
            ).select(SLOT_COLUMN, *self.keys)
            newer_keys = Materialized(
                keys_df,
                sum(x.rows for x in newer_layers),
                sum(x.size for x in newer_layers),
            )
            layer_df = self._load(layer).alias("mine")
            newer_keys_df = newer_keys.hinted().alias("other")
            latest_dfs.append(
                layer_df.join(
                    newer_keys_df, _null_safe_join_condition(self.keys), "anti"
                )
            )
        return reduce(DataFrame.unionByName, latest_dfs)

    def _pruned(self, lookup_keys: Materialized) -> list[DataFrame]:
        layers, condition = self._layers(), "true"
        if lookup_keys.rows <= MAX_PUSHED_KEYS and any(
            layer.n_buckets > 1 for layer in layers
        ):
            hashes = {
                row[SLOT_COLUMN]
                for row in self._slotted(lookup_keys.df).select(SLOT_COLUMN).collect()
            }
            condition = (
                f"{SLOT_COLUMN} IN ({', '.join(map(str, hashes))})"
                if hashes
                else "false"
            )
        return [self._load(layer).where(condition) for layer in layers]

    def _slotted(self, keys_df: DataFrame) -> DataFrame:
        """Select the ``found_by`` columns, cast to the table schema, and add their bucketing hash."""
        schema = StructType.fromJson(self._recorded("schema"))
        typed_df = keys_df.select(
            *(F.col(name).cast(schema[name].dataType) for name in self._found_by)
        )
        return typed_df.withColumn(SLOT_COLUMN, F.hash(*self._found_by))

    @staticmethod
    def _visible(rows: DataFrame) -> DataFrame:
        return rows.where("NOT is_deleted").drop(
            "is_deleted", "version_no", SLOT_COLUMN
        )


def _null_safe_join_condition(keys: Sequence[str]) -> Column:
    """Build a null-safe equality condition that partitions the join by ``SLOT_COLUMN`` only."""
    template = "coalesce(mine.{0} = other.{0}, mine.{0} IS NULL AND other.{0} IS NULL)"
    return F.expr(
        " AND ".join(
            [f"mine.{SLOT_COLUMN} = other.{SLOT_COLUMN}", *map(template.format, keys)]
        )
    )


def _add_batch_id(ranges: list[list[int]], batch_id: int | None) -> list[list[int]]:
    """Merge an id into sorted ``[low, high]`` ranges. A stream's consecutive ids form one range."""
    merged: list[list[int]] = []
    for low, high in sorted(
        ranges if batch_id is None else [*ranges, [batch_id, batch_id]]
    ):
        if merged and low <= merged[-1][1] + 1:
            merged[-1][1] = max(high, merged[-1][1])
        else:
            merged.append([low, high])
    return merged
