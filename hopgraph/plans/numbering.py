"""Assign consecutive row numbers without a global sort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.plans.materialize import materialize

# monotonically_increasing_id stores the position within a partition in its low 33 bits.
_POSITION_BITS = 33
POSITION_IN_PARTITION = f"monotonically_increasing_id() % {1 << _POSITION_BITS}"


def number_rows(df: DataFrame, column: str) -> DataFrame:
    """Add ``column`` with consecutive row numbers from 0 to n - 1, in input order.

    Positions within partitions are materialized before counting, so task retries cannot change
    them. The cumulative sum for the offsets processes only one row per partition.
    """
    with_position = df.withColumn("position", F.monotonically_increasing_id())
    stored = materialize(with_position, metrics={"last": "coalesce(max(position), -1)"})
    if stored.metrics["last"] == stored.rows - 1:
        return stored.df.withColumnRenamed("position", column)
    with_partition = stored.df.selectExpr(
        "*", f"shiftright(position, {_POSITION_BITS}) AS block"
    )
    offsets = (
        with_partition.groupBy("block")
        .count()
        .selectExpr("block", "sum(count) OVER (ORDER BY block) - count AS block_offset")
    )
    row_number = F.expr(f"block_offset + position - shiftleft(block, {_POSITION_BITS})")
    with_offsets = with_partition.join(
        materialize(offsets, like=stored).hinted(), "block"
    )
    return with_offsets.select(*df.columns, row_number.alias(column))
