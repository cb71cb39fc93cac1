"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import itertools
import json
from collections.abc import Callable, Iterator
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the JVM ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = _path_class(spark)(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Fail fast if the output path already exists, to protect earlier results."""
    if exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")


def attempt_paths(path: str) -> Iterator[str]:
    """Yield ``path``, then ``path.retry-1``, ``path.retry-2`` and so on."""
    yield path
    yield from (f"{path}.retry-{retry}" for retry in itertools.count(1))


def first_unused_path(spark: SparkSession, path: str) -> str:
    """Return the first path from ``attempt_paths`` that does not exist yet."""
    return next(
        candidate
        for candidate in attempt_paths(path.rstrip("/"))
        if not exists(spark, candidate)
    )


def write_dir_if_absent(
    spark: SparkSession, path: str, write: Callable[[str], object]
) -> None:
    """Write the directory ``path`` atomically, unless it already exists.

    Each attempt is staged in a sibling of the parent directory, so readers of the parent never
    see partial output.
    """
    fs, jvm_path = hadoop_path(spark, path)
    if fs.exists(jvm_path):
        return
    staging_path = jvm_path.getParent().suffix(f"-drafts/{uuid4().hex}")
    write(staging_path.toString())
    if not (fs.mkdirs(jvm_path.getParent()) and fs.rename(staging_path, jvm_path)):
        raise OSError(f"could not create {path}")


def concat_files(spark: SparkSession, parts: list[str], target: str) -> None:
    """Concatenate ``parts`` into a new file. Requires native concat support, as in HDFS."""
    fs, jvm_path = hadoop_path(spark, target)
    fs.create(jvm_path, False).close()
    if parts:
        sources = spark.sparkContext._gateway.new_array(_path_class(spark), len(parts))
        for i, part in enumerate(parts):
            sources[i] = _path_class(spark)(part)
        fs.concat(jvm_path, sources)


def write_json(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Create a small JSON file atomically."""
    fs, jvm_path = hadoop_path(spark, path)
    staging_path = jvm_path.suffix(f".{uuid4().hex}")
    stream = fs.create(staging_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if fs.exists(jvm_path) or not fs.rename(staging_path, jvm_path):
        raise FileExistsError(f"could not create {path}")


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a small JSON file, or return ``None`` if it does not exist."""
    fs, jvm_path = hadoop_path(spark, path)
    if not fs.exists(jvm_path):
        return None
    stream = fs.open(jvm_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def _path_class(spark: SparkSession) -> Any:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")
