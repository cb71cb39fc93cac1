"""Parse, validate and write edge files with one ``USER<separator>FOLLOWER`` per line.

The format has no headers, comments or quoting. Ids are strings, so ``01`` and ``1`` are distinct.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopgraph.sources.text import ValidationResult, write_lines

TAB = "\t"
FOUR_SPACES = "    "

# A token is a maximal sequence of characters other than space, tab and form feed.
_TOKEN_PATTERN = r"[^ \t\f]+"


def parse_fields(
    lines: DataFrame, separator: str = TAB, reserved: str = ""
) -> ValidationResult:
    """Parse edges from lines with exactly two untrimmed fields split by a literal ``separator``.

    An empty user is a valid id. An empty follower becomes null, recording the user without an
    edge. Lines with a ``reserved`` character in either field are rejected.
    """
    if not separator:
        raise ValueError("the separator must not be empty")
    parsed = lines.withColumn("ids", _split_fields(separator))
    return _validate_edges(parsed, "size(ids) <> 2", "not exactly two fields", reserved)


def parse_tokens(lines: DataFrame, reserved: str = "") -> ValidationResult:
    """Parse edges from the first two whitespace-separated tokens of each line, ignoring the rest.

    Lines with a ``reserved`` character in either of the first two tokens are rejected.
    """
    parsed = lines.withColumn("ids", _extract_tokens())
    return _validate_edges(parsed, "size(ids) < 2", "fewer than two tokens", reserved)


def write_edges(edges: DataFrame, path: str) -> None:
    """Write ``(src, dst)`` rows as tab-separated edge files to a new directory."""
    follower = F.coalesce(F.col("dst").cast("string"), F.lit(""))
    write_lines(edges.select(F.concat_ws(TAB, "src", follower).alias("line")), path)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Count data quality issues per file in ``(file_name, line_no, line)`` rows.

    Separate counts cover lines that the tab parser rejects, that the whitespace parser rejects,
    that the two parse differently, and that have non-numeric ids.
    """
    issue_conditions = {
        "n_bad_fields": "size(fields) <> 2",
        "n_bad_tokens": "size(tokens) < 2",
        "n_differing": "size(fields) = 2 AND size(tokens) >= 2 AND fields <> slice(tokens, 1, 2)",
        "n_not_numeric": r"size(fields) = 2 AND NOT line RLIKE r'\A[0-9]+\t[0-9]+\z'",
    }
    has_issue = " OR ".join(f"({sql})" for sql in issue_conditions.values())
    return (
        lines.withColumns({"fields": _split_fields(TAB), "tokens": _extract_tokens()})
        .groupBy("file_name")
        .agg(
            F.expr("count(1) AS n_lines"),
            *(
                F.expr(f"count_if({sql}) AS {name}")
                for name, sql in issue_conditions.items()
            ),
            F.expr(f"min(line_no) FILTER (WHERE {has_issue}) AS first_bad_line"),
        )
    )


def _split_fields(separator: str) -> Column:
    return F.split("line", re.escape(separator))


def _extract_tokens() -> Column:
    return F.regexp_extract_all("line", F.lit(_TOKEN_PATTERN), 0)


def _validate_edges(
    parsed: DataFrame, malformed_sql: str, malformed_reason: str, reserved: str
) -> ValidationResult:
    reason = F.when(F.expr(malformed_sql), malformed_reason)
    if reserved:
        has_reserved_char = F.expr("concat(get(ids, 0), get(ids, 1))").rlike(
            f"[{re.escape(reserved)}]"
        )
        reason = reason.when(has_reserved_char, "reserved character in an id")
    validated = parsed.withColumn("reason", reason)
    return ValidationResult(
        accepted=validated.where("reason IS NULL").selectExpr(
            "get(ids, 0) AS src", "nullif(get(ids, 1), '') AS dst"
        ),
        rejected=validated.where("reason IS NOT NULL").drop("ids"),
    )
