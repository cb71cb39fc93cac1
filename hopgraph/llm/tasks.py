"""Helpers for running vectorized code in Spark tasks and materializing intermediate results."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hopgraph.llm.arrays import chunks
from hopgraph.plans.materialize import Materialized, materialize
from hopgraph.plans.scratch import ScratchFolder, releasing_shuffles, scratch_scope
from hopgraph.plans.shipping import ship_library

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Vectorized code allocates several 8-byte temporaries per input byte; small slices keep them
# CPU cache friendly.
SLICE_BYTES = 256 << 10
_ROW_BYTES = 64
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_utf8(column: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.col(column).cast("string"))


def unused_column_name(rows: DataFrame) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    name = "added"
    while name in map(str.lower, rows.columns):
        name += "_"
    return name


def iter_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``limit`` text bytes or list elements, or one oversized row."""
    if pa.types.is_struct(column.type):
        column = column.field("text")
    length_fn = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    return chunks(length_fn(column).fill_null(0).to_numpy() + _ROW_BYTES, limit)


def add_computed_columns(
    rows: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that ``func`` computes from slices of ``input_col``, without a shuffle.

    Existing columns with the same names are replaced. All others pass through in the JVM.
    """
    ship_library_to_executors(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_slices(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            for row_slice in iter_slices(array, slice_bytes):
                yield _to_record_batch(
                    func(array[row_slice]), arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for a filter on a field.
    result_col = F.arrow_udf(compute_slices, spark_schema).asNondeterministic()(
        input_col
    )
    temp_name = unused_column_name(rows)
    fields = {name: F.col(temp_name)[name] for name in spark_schema.names}
    return rows.withColumn(temp_name, result_col).withColumns(fields).drop(temp_name)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to values."""
    ship_library_to_executors(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return rows.mapInArrow(
        lambda batches: (_to_record_batch(c, arrow_schema) for c in func(batches)),
        schema,
    )


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with about ``SLICE_BYTES`` of ``text`` each."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    )


def map_texts(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each slice of a DataFrame produced by ``iter_text_slices``."""
    return map_batches(
        rows, lambda batches: map(func, iter_text_slices(batches)), schema
    )


def map_groups(
    rows: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must bound the group size."""
    ship_library_to_executors(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    return rows.groupBy(key).applyInArrow(process_group, schema)


def materialize_step(
    rows: DataFrame, path: str | None = None, **metrics: str
) -> Materialized:
    """Write a step's result to the shared folder and release its shuffle files.

    This limits peak disk usage to that of the largest step instead of the sum of all steps.
    """
    with releasing_shuffles(rows.sparkSession):
        return materialize(rows, path=path, metrics=metrics)


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> Materialized:
    """Materialize the result of ``build_df`` and delete the intermediate tables it created."""
    folder = ScratchFolder(spark)
    with scratch_scope():
        return replace(materialize_step(build_df(), folder.path), scratch=folder)


def ship_library_to_executors(spark: SparkSession) -> None:
    """Make this library importable on executors via an archive in the shared folder.

    Also caps Arrow batches at a few megabytes, unless the session sets its own limit. With Spark's
    default, a batch of documents can reach tens of megabytes, and both the JVM and the Python
    worker hold several copies of it.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "4m")
    ship_library(spark)


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [columns[name] for name in arrow_schema.names], schema=arrow_schema
    )
