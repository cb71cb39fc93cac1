"""Extraction of raw text files archived as a table of lines."""

from pyspark.sql import SparkSession

from hopgraph.plans.scratch import scratch_path
from hopgraph.sources.tables import read_table
from hopgraph.sources.text import write_lines


def unpack_lines(spark: SparkSession, data_dir: str, table: str) -> str:
    """Write the archived lines unchanged to text files in a new directory and return its path.

    No job depends on line order or file boundaries, so the lines are not shuffled to restore them.
    """
    output_path = scratch_path(spark, table)
    write_lines(read_table(spark, data_dir, table), output_path)
    return output_path
