"""A streaming file source backed by a watched directory."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from hopgraph.plans.scratch import scratch_scope
from hopgraph.sources.text import with_file_names


@dataclass(frozen=True)
class Inbox:
    """A streaming input directory with its rate limit and trigger settings.

    By default, a job processes all available files and stops. Pass, for example,
    ``trigger={"processingTime": "1 minute"}`` to keep it running.
    """

    path: str
    max_files_per_batch: int | None = None
    trigger: Mapping[str, Any] = field(default_factory=lambda: {"availableNow": True})

    def rows(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read incoming Parquet files as a stream."""
        return self._reader(spark).schema(schema).parquet(self.path)

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read incoming text files as a stream of ``(file, line)`` rows."""
        return with_file_names(self._reader(spark).text(self.path))

    def start(
        self,
        stream: DataFrame,
        apply_batch: Callable[[DataFrame, int], None],
        output_root: str,
    ) -> StreamingQuery:
        """Run ``apply_batch`` on each micro-batch, checkpointing to ``<output_root>/progress``.

        After a failure, Spark replays the last batch with the same batch id. The tables record
        that id with each commit, which provides exactly-once semantics.
        """
        return (
            stream.writeStream.foreachBatch(scratch_scope()(apply_batch))
            .outputMode("update")
            .trigger(**self.trigger)
            .option("checkpointLocation", f"{output_root}/progress")
            .start()
        )

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        if self.max_files_per_batch is None:
            return spark.readStream
        return spark.readStream.option("maxFilesPerTrigger", self.max_files_per_batch)
