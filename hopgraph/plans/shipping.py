"""Distribute this library to executors so that Python workers can import it."""

import io
import zipfile
from importlib import resources
from importlib.resources.abc import Traversable
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from hopgraph.filesystem import hadoop_path
from hopgraph.plans.scratch import scratch_path

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipping_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the sources into the shared folder and ship them to executors, once per SparkContext."""
    with _shipping_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_sources(archive, resources.files("hopgraph"), "hopgraph")
        path = scratch_path(spark, "hopgraph") + ".zip"
        fs, fs_path = hadoop_path(spark, path)
        stream = fs.create(fs_path, False)
        try:
            stream.write(buffer.getvalue())
        finally:
            stream.close()
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
