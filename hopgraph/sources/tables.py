"""The Parquet tables of a follower network, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ARCHIVED_LINES_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"

SCHEMAS = {
    "follows": "src BIGINT, dst BIGINT",
    "follow_events": "event_id BIGINT, src BIGINT, dst BIGINT, kind STRING, event_ts TIMESTAMP",
    "accounts": (
        "account_id BIGINT, home_area STRING, standing STRING, joined_on DATE, is_spam BOOLEAN"
    ),
    "search_sources": "source_id BIGINT",
    "distance_requests": "request_id BIGINT, from_id BIGINT, to_id BIGINT",
    "vertex_states": "id STRING, dist BIGINT, color STRING, neighbors ARRAY<STRING>",
    "candidates": "id STRING, dist BIGINT, color STRING",
    "edge_lines": _ARCHIVED_LINES_SCHEMA,
    "spaced_lines": _ARCHIVED_LINES_SCHEMA,
    "state_lines": _ARCHIVED_LINES_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def get_default_source(spark: SparkSession, data_dir: str) -> int | None:
    """Return the source for single-source queries: the smallest id in ``search_sources``, if any."""
    return (
        read_table(spark, data_dir, "search_sources").agg(F.min("source_id")).first()[0]
    )
