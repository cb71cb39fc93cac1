"""Streaming ingestion of edge files into a validated, deduplicated edge table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hopgraph.filesystem import write_dir_if_absent
from hopgraph.sources.edge_text import parse_fields
from hopgraph.sources.keyed_table import KeyedTable
from hopgraph.streaming.inbox import Inbox


class EdgeIngest:
    """Counts TSV lines per edge and quarantines each malformed line once in ``<root>/rejected``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        self._edges = KeyedTable(spark, f"{root}/edges", ["src", "dst"])

    def start(self, inbox: Inbox) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if one exists."""
        return inbox.start(inbox.lines(self._spark), self.apply_batch, self._root)

    def apply_batch(self, lines: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of ``(file, line)`` rows."""
        parsed = parse_fields(lines)
        write_dir_if_absent(
            self._spark,
            f"{self._root}/rejected/batch-{batch_id:05d}",
            parsed.quarantine,
        )
        counts = parsed.accepted.groupBy("src", "dst").agg(
            F.expr("count(1) AS n_lines")
        )
        self._edges.add_counts(counts, batch_id)

    def read(self) -> DataFrame:
        """Return the stored ``(src, dst, n_lines)`` rows."""
        return self._edges.read()
