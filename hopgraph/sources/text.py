"""Plain text I/O and quarantine handling for malformed lines."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hopgraph import filesystem
from hopgraph.plans.numbering import POSITION_IN_PARTITION
from hopgraph.sources.single_file import write_single_file

log = logging.getLogger(__name__)

_BYTE_ORDER_MARK = "\ufeff"


class MalformedInputError(ValueError):
    """Raised when a job in strict mode encounters a malformed line."""


@dataclass(frozen=True)
class ValidationResult:
    """Input split into accepted and rejected rows. Rejected rows have a ``reason`` column."""

    accepted: DataFrame
    rejected: DataFrame

    def quarantine(self, path: str, strict: bool = False) -> DataFrame:
        """Write the rejected rows to a new Parquet directory and return the accepted rows.

        If ``path`` exists from an earlier attempt, write to ``<path>.retry-1`` and so on. With
        ``strict``, nothing is written and any rejected row fails the job.
        """
        if strict:
            return self.require_clean()
        path = filesystem.first_unused_path(self.rejected.sparkSession, path)
        observation = Observation()
        self.rejected.observe(observation, F.expr("count(1) AS n")).write.parquet(path)
        log.info("%d rejected rows written to %s", observation.get["n"], path)
        return self.accepted

    def require_clean(self) -> DataFrame:
        """Return the accepted rows, or raise ``MalformedInputError`` if any row was rejected."""
        example = self.rejected.first()
        if example is not None:
            raise MalformedInputError(f"rejected input, for example {example.asDict()}")
        return self.accepted


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines under ``path`` as ``(file, line)``, preserving empty lines and whitespace."""
    return with_file_names(spark.read.text(path))


def with_file_names(text_df: DataFrame) -> DataFrame:
    """Select ``(file, line)`` from a batch or streaming text source."""
    return text_df.selectExpr("_metadata.file_path AS file", "value AS line")


def write_lines(lines: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the ``line`` column as UTF-8 text to a new directory.

    Readers strip a leading U+FEFF from each file. If the first line starts with that character,
    a byte order mark (BOM) is prepended so that the line round-trips unchanged.
    """
    if single_file:
        write_single_file(lines.select("line"), path)
        return
    line = F.col("line")
    needs_bom = (F.expr(POSITION_IN_PARTITION) == 0) & line.startswith(_BYTE_ORDER_MARK)
    escaped_line = F.when(needs_bom, F.concat(F.lit(_BYTE_ORDER_MARK), line)).otherwise(
        line
    )
    lines.select(escaped_line.alias("line")).write.text(path)


def default_quarantine_dir(output_dir: str) -> str:
    """Return the default quarantine directory for a job that writes to ``output_dir``."""
    return f"{output_dir.rstrip('/')}-rejected"
