"""Skew-aware collection of sorted lists per key, splitting hot keys across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.plans.sizes import row_bytes_sql, task_count
from hopgraph.plans.skew import HotKeys

# Memory overhead factor: grouping sorts the rows (a key and a pointer each), then the collected lists.
_MEMORY_PER_BYTE = 6


def collect_sorted_parts(df: DataFrame) -> DataFrame:
    """Group ``(id, entry)`` rows into ``(id, part_no, entries)`` lists of bounded length.

    A regular id gets one row, with a null ``part_no``. A hot id gets several, which form its
    sorted list when ordered by ``part_no``. Duplicates are preserved. Null entries are dropped,
    but their id still gets a row. The number of tasks scales with the measured input size, so
    per-task memory does not grow with the table.
    """
    hot_keys = HotKeys(df, ["id"])
    size_bytes = df.selectExpr(f"coalesce(sum({row_bytes_sql(df.schema)}), 0)").first()[
        0
    ]
    n_tasks = task_count(df.sparkSession, _MEMORY_PER_BYTE * size_bytes)
    if not hot_keys.total_rows:
        return _collect_whole_lists(df, n_tasks)
    hot_df, regular_df = hot_keys.split(df)
    return _collect_whole_lists(regular_df, n_tasks).unionByName(
        _collect_split_lists(hot_df, hot_keys, n_tasks)
    )


def concat_parts(parts: DataFrame, separator: str) -> DataFrame:
    """Concatenate ``collect_sorted_parts`` output into ``(id, n_entries, text)``, one row per id.

    Each part is sorted and formatted separately. Only a hot id's formatted strings are shuffled
    to one task, because the caller needs them as a single value.
    """
    text_parts = parts.select(
        "id",
        "part_no",
        F.size("entries").cast("bigint").alias("n_entries"),
        F.array_join(F.col("entries").cast("array<string>"), separator).alias("text"),
    )
    sorted_texts = F.expr("sort_array(collect_list(struct(part_no, text))).text")
    concatenated = (
        text_parts.where("part_no IS NOT NULL")
        .withColumn("text", F.expr("IF(n_entries > 0, text, NULL)"))
        .groupBy("id")
        .agg(
            F.sum("n_entries").alias("n_entries"),
            F.array_join(sorted_texts, separator).alias("text"),
        )
    )
    return text_parts.where("part_no IS NULL").drop("part_no").unionByName(concatenated)


def _collect_whole_lists(df: DataFrame, n_tasks: int) -> DataFrame:
    groups = df.repartition(n_tasks, "id").groupBy("id")
    lists = groups.agg(F.expr("sort_array(collect_list(entry)) AS entries"))
    return lists.selectExpr("id", "CAST(NULL AS BIGINT) AS part_no", "entries")


def _collect_split_lists(df: DataFrame, hot_keys: HotKeys, n_tasks: int) -> DataFrame:
    """Run-length encode and range-partition entries, then split each range into bounded parts."""
    part_size = hot_keys.shard_rows
    runs = (
        df.repartition(n_tasks, "id", "entry")
        .groupBy("id", "entry")
        .agg(F.expr("count(entry) AS n"))
        .selectExpr(
            "*", f"explode(sequence(0L, greatest(n - 1, 0), {part_size})) AS skipped"
        )
        .selectExpr(
            "id",
            "entry",
            "skipped",
            f"CAST(least(n - skipped, {part_size}) AS INT) AS n",
        )
    )
    running_count_sql = (
        "sum(n) OVER (PARTITION BY id, range_no ORDER BY entry, skipped)"
    )
    entries_sql = (
        "flatten(transform(sort_array(collect_list(struct(entry, n))),"
        " run -> array_repeat(run.entry, run.n)))"
    )
    return (
        runs.repartitionByRange(
            hot_keys.total_rows // part_size + 1, "id", "entry", "skipped"
        )
        .withColumn("range_no", F.spark_partition_id().cast("bigint"))
        .repartition(n_tasks, "id", "range_no")
        .withColumn(
            "cut_no", F.expr(f"coalesce({running_count_sql} div {part_size}, 0)")
        )
        .groupBy("id", "range_no", "cut_no")
        .agg(F.expr(f"{entries_sql} AS entries"))
        .selectExpr("id", "shiftleft(range_no, 32) + cut_no AS part_no", "entries")
    )
