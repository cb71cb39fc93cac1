"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import SparkSession

from hopgraph.filesystem import hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """This application's own folder inside the one that ``spark.checkpoint.dir`` names."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or _get_local_fallback_folder(
            sc.master
        )
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{label}-{uuid4().hex}"


class ScratchFolder:
    """A temporary folder that generates its own unique path, so it is safe to delete."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self.path = scratch_path(spark, "scratch")
        _scoped_folders.get([]).append(self)

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, fs_path = hadoop_path(self._spark, self.path)
        fs.delete(fs_path, True)


_scoped_folders: ContextVar[list[ScratchFolder]] = ContextVar("scratch_folders")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in this context on exit. Also works as a decorator.

    An operator's result reads from its scratch tables, so write it out before the context exits.
    """
    folders: list[ScratchFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of each query's shuffle files as soon as its result is stored."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _get_local_fallback_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="hopgraph-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
