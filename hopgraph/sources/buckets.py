"""Parquet directories that use Spark's native bucketing on the integer column ``slot``.

Spark reads bucketing metadata only from the catalog. An external table is registered just long
enough to plan each read or write, so no persistent metastore is required.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLOT_COLUMN = "slot"


def write_buckets(df: DataFrame, path: str, n_buckets: int) -> None:
    """Write a new directory, sorted by slot per bucket. Skewed buckets are split across tasks."""
    if n_buckets == 1:
        df.write.parquet(path)
        return
    bucket_id = F.pmod(F.hash(SLOT_COLUMN), F.lit(n_buckets))
    rebalanced = (
        df.withColumn("bucket_no", bucket_id)
        .hint("rebalance", "bucket_no")
        .drop("bucket_no")
    )
    with _temp_table_name(df.sparkSession) as table_name:
        writer = rebalanced.write.bucketBy(n_buckets, SLOT_COLUMN).sortBy(SLOT_COLUMN)
        writer.saveAsTable(table_name, format="parquet", path=path)


def read_buckets(
    spark: SparkSession, path: str, schema: StructType, n_buckets: int
) -> DataFrame:
    """Read a bucketed directory, enabling bucket pruning and shuffle-free joins on ``slot``."""
    if n_buckets == 1:
        return spark.read.schema(schema).parquet(path)
    with _temp_table_name(spark) as table_name:
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet"
            f" CLUSTERED BY ({SLOT_COLUMN}) INTO {n_buckets} BUCKETS LOCATION '{escaped_path}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"hopgraph_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
