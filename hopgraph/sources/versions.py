"""Versioned output directories that become visible only once they have a commit marker."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from hopgraph import filesystem

COMMIT_MARKER = "_COMPLETE.json"


@dataclass(frozen=True)
class Version:
    """A committed directory and the metadata (``facts``) recorded by its writer."""

    number: int
    path: str
    facts: dict[str, Any]

    def require(self, **expected: Any) -> None:
        """Raise ``ValueError`` if the recorded metadata does not match the expected values."""
        for name, value in expected.items():
            if self.facts[name] != value:
                raise ValueError(
                    f"{self.path} has {name} {self.facts[name]!r}, not {value!r}"
                )


class VersionStore:
    """A single-writer store of versions ``<root>/<name>-00000``, ``<root>/<name>-00001`` and so on.

    The store is append-only. Output from a failed attempt is left in place and ignored; the next
    attempt writes to ``<name>-00001.retry-1``.
    """

    def __init__(
        self, spark: SparkSession, root: str, name: str, first: int = 0
    ) -> None:
        self._spark = spark
        self._stem = f"{root.rstrip('/')}/{name}"
        self._first = first
        self._latest: Version | None = None

    def find(self, number: int) -> Version | None:
        """Return the committed version with this number, if any."""
        for path in filesystem.attempt_paths(self._path(number)):
            if not filesystem.exists(self._spark, path):
                break
            metadata = filesystem.read_json(self._spark, f"{path}/{COMMIT_MARKER}")
            if metadata is not None:
                return Version(number, path, metadata)
        return None

    def complete(self) -> list[Version]:
        """Return all committed versions in ascending order."""
        return [self.find(number) for number in range(self._first, self.next_number())]

    def latest(self) -> Version | None:
        """Find the latest committed version by exponential search; version numbers have no gaps."""
        stride = 1
        while stride:
            last_known = (
                self._first - 1 if self._latest is None else self._latest.number
            )
            if version := self.find(last_known + stride):
                self._latest = version
            stride = 2 * stride if version else stride // 2
        return self._latest

    def next_number(self) -> int:
        """Return the version number for the next commit."""
        latest = self.latest()
        return self._first if latest is None else latest.number + 1

    def free_path(self, number: int) -> str:
        """Return an unused output path for version ``number``."""
        return filesystem.first_unused_path(self._spark, self._path(number))

    def seal(self, number: int, path: str, **metadata: Any) -> Version:
        """Commit a fully written directory by adding its commit marker."""
        filesystem.write_json(self._spark, f"{path}/{COMMIT_MARKER}", metadata)
        return Version(number, path, metadata)

    def once(self, write: Callable[[str], object], **metadata: Any) -> Version:
        """Create the first version with ``write``, or reuse it after checking its ``metadata``."""
        version = self.find(self._first)
        if version is not None:
            version.require(**metadata)
            return version
        path = self.free_path(self._first)
        write(path)
        return self.seal(self._first, path, **metadata)

    def _path(self, number: int) -> str:
        return f"{self._stem}-{number:05d}"
