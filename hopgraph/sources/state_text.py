"""Parsers and formatters for the two search state text formats.

* State lines, from which a search can be resumed: ``5<TAB>2|NEGRO|8,9``
* Tuple lines, for finished searches: ``('5', '2|NEGRO|8,9')``

The formatters take ``neighbors`` as a comma-separated string, which avoids parsing long adjacency
lists that a job only passes through.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopgraph.functions.colors import BLACK, GRAY, NORMALIZED_COLOR, WHITE
from hopgraph.sources.text import ValidationResult

# Color labels used in the file formats, and the two sentinel values for infinite distance.
COLOR_LABELS = {WHITE: "BLANCO", GRAY: "GRIS", BLACK: "NEGRO"}
INFINITY_32 = 2147483647
INFINITY_64 = 9223372036854775807

# Characters that are reserved by each format and cannot appear in an id.
STATE_RESERVED_CHARS = ",|"
TUPLE_RESERVED_CHARS = ",|'\\"

_STATE_LINE_PATTERN = (
    rf"\A[^\t,|]+\t[0-9]+\|({'|'.join(COLOR_LABELS.values())})\|[^\t|]*\z"
)


def parse_state_lines(lines: DataFrame) -> ValidationResult:
    """Parse valid lines into ``(id, dist, color, neighbors)``, with ``neighbors`` as a string."""
    validated_df = _check(lines)
    return ValidationResult(
        accepted=_decode_state(validated_df.where("reason IS NULL")),
        rejected=validated_df.where("reason IS NOT NULL").drop("id", "value"),
    )


def parse_state_lines_strict(lines: DataFrame) -> DataFrame:
    """Parse state lines written by a job. A malformed line raises an error at execution time."""
    error_sql = "raise_error(concat('damaged state file ', file, ': ', reason))"
    return _decode_state(
        _check(lines).where(f"IF(reason IS NULL, true, {error_sql} IS NULL)")
    )


def parse_tuple_lines(lines: DataFrame) -> DataFrame:
    """Parse the output of ``format_tuple_lines`` into ``(id, dist, color, neighbors, line)``."""
    tokens = F.split("line", "'")
    return _decode_state(
        lines.withColumns({"id": tokens[1], "value": tokens[3]}), "line"
    )


def with_neighbor_arrays(state: DataFrame) -> DataFrame:
    """Split comma-separated ``neighbors`` into an array, dropping empty entries."""
    return state.withColumn(
        "neighbors", F.expr("array_remove(split(neighbors, ','), '')")
    )


def state_lines(state: DataFrame, infinity: int = INFINITY_32) -> DataFrame:
    """Return ``(id, line)`` rows in the state format."""
    return state.selectExpr(
        "id", rf"concat(id, '\t', {_encode_state_sql(infinity)}) AS line"
    )


def format_tuple_lines(state: DataFrame, infinity: int = INFINITY_64) -> DataFrame:
    """Return ``(id, line)`` rows in the tuple format."""
    parts = [
        F.lit("('"),
        F.col("id"),
        F.lit("', '"),
        F.expr(_encode_state_sql(infinity)),
        F.lit("')"),
    ]
    return state.select("id", F.concat(*parts).alias("line"))


def validate_for_text_output(state: DataFrame, reserved_chars: str) -> ValidationResult:
    """Reject values that the text format cannot represent, and serialize sorted ``neighbors``.

    An unwritable id or a negative distance rejects the entire row. In the remaining rows,
    unwritable neighbors are rejected individually and null neighbors are dropped.
    """

    def is_writable(value: Column) -> Column:
        return value.rlike(rf"\A[^\t\r\n{re.escape(reserved_chars)}]+\z")

    typed_df = state.selectExpr(
        "CAST(id AS STRING) AS id",
        "dist",
        "color",
        "CAST(neighbors AS ARRAY<STRING>) AS neighbors",
    )
    reason = F.when(
        ~F.coalesce(is_writable(F.col("id")), F.lit(False)), "unwritable id"
    )
    validated_df = typed_df.withColumn(
        "reason", reason.when(F.col("dist") < 0, "negative distance")
    )
    valid_df = validated_df.where("reason IS NULL").drop("reason")
    invalid_entries_df = valid_df.select(
        "id",
        F.explode(F.filter("neighbors", lambda entry: ~is_writable(entry))).alias(
            "entry"
        ),
        F.lit("unwritable entry").alias("reason"),
    )
    neighbors_csv = F.array_join(F.sort_array(F.filter("neighbors", is_writable)), ",")
    invalid_rows_df = validated_df.where("reason IS NOT NULL")
    return ValidationResult(
        accepted=valid_df.withColumn("neighbors", neighbors_csv),
        rejected=invalid_rows_df.unionByName(
            invalid_entries_df, allowMissingColumns=True
        ),
    )


def _check(lines: DataFrame) -> DataFrame:
    split_df = lines.selectExpr(
        "*",
        r"substring_index(line, '\t', 1) AS id",
        r"substring_index(line, '\t', -1) AS value",
    )
    reason = F.when(
        ~F.col("line").rlike(_STATE_LINE_PATTERN), "not id<TAB>dist|color|list"
    ).when(
        F.expr("try_cast(substring_index(value, '|', 1) AS BIGINT) IS NULL"),
        "distance too large",
    )
    return split_df.withColumn("reason", reason)


def _encode_state_sql(infinity: int) -> str:
    cases = " ".join(
        f"WHEN '{color}' THEN '{label}'" for color, label in COLOR_LABELS.items()
    )
    label_sql = f"CASE {NORMALIZED_COLOR} {cases} END"
    return f"concat(coalesce(dist, {int(infinity)}L), '|', {label_sql}, '|', neighbors)"


def _decode_state(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    dist_sql = "try_cast(substring_index(value, '|', 1) AS BIGINT)"
    cases = " ".join(
        f"WHEN '{label}' THEN '{color}'" for color, label in COLOR_LABELS.items()
    )
    return df.selectExpr(
        "id",
        f"nullif(nullif({dist_sql}, {INFINITY_32}L), {INFINITY_64}L) AS dist",
        f"CASE substring_index(substring_index(value, '|', 2), '|', -1) {cases} END AS color",
        "substring_index(value, '|', -1) AS neighbors",
        *passthrough_cols,
    )
