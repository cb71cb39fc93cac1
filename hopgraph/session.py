"""Spark session configuration tuned for iterative graph jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs build thousands of expressions, so capturing each call site is expensive.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs run many small queries, each sending its plan to listeners after every stage.
    "spark.sql.ui.explainMode": "simple",
    # Let each round reuse the generated, JIT-compiled code from the previous round.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The library also works with externally created sessions."""
    options = {**_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("hopgraph").config(map=options).getOrCreate()
