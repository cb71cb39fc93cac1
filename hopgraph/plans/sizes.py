"""Size estimates and thresholds for choosing broadcast joins and task counts."""

import math
import re

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

HOT_KEY_SETTING = "spark.hopgraph.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

_MIN_TASK_BYTES = 512 << 10
_MAX_TASK_BYTES = 64 << 20
_UNIT_BITS = {"": 0, "k": 10, "m": 20, "g": 30, "t": 40, "p": 50}


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", setting.lower()).groups()
    return int(amount) << _UNIT_BITS[unit]


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot and split across tasks."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def task_count(spark: SparkSession, size: int) -> int:
    """Return a task count for ``size`` bytes that uses all cores, within per-task size limits."""
    parallelism = min(spark.sparkContext.defaultParallelism, size // _MIN_TASK_BYTES)
    return max(1, parallelism, math.ceil(size / _MAX_TASK_BYTES))


def row_bytes_sql(schema: StructType) -> str:
    """Build SQL that estimates a row's in-memory bytes, including variable-width values."""
    terms = [f"{8 * (len(schema) + 1)}L"]
    terms += filter(
        None,
        (
            _variable_width_bytes_sql(f"`{field.name}`", field.dataType)
            for field in schema
        ),
    )
    return " + ".join(terms)


def _variable_width_bytes_sql(value: str, kind: DataType) -> str | None:
    """Build SQL for a value's bytes beyond its 8-byte slot; ``None`` for fixed-width types."""
    if isinstance(kind, (StringType, BinaryType)):
        return f"coalesce(octet_length({value}), 0)"
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        return f"coalesce(16 + 8L * array_size({value}), 0)"
    if isinstance(kind, (ArrayType, MapType, StructType)):
        return f"coalesce(4L * octet_length(to_json({value})), 0)"
    return None
