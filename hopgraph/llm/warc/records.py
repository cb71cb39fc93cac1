"""Serialize, parse and locate individual WARC records, uncompressed or as gzip members."""

import base64
import hashlib
import re
import zlib
from collections import deque
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

WARC_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

_GZIP_WINDOW = 31
_READ_BYTES = 16 << 10
_VERSION_LINE = re.compile(rb"WARC/1\.\d\r\n")
_CONTENT_LENGTH = re.compile(
    rb"\r\nContent-Length:[ \t]*(\d{1,18})[ \t]*(?=\r\n)", re.IGNORECASE
)
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize header fields and a content block into a complete record."""
    lines = [f"{name}: {value}" for name, value in fields.items()]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])


def compress_record(record: bytes) -> bytes:
    """Compress a record as a separate gzip member, which keeps the file splittable."""
    return zlib.compress(record, level=1, wbits=_GZIP_WINDOW)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Return the header fields, keyed by lowercase name, and the payload without HTTP headers."""
    header, _, body = record.partition(BLANK_LINE)
    lines = _FOLDED_LINE.sub(" ", header.decode(errors="replace")).split("\r\n")[1:]
    fields = {
        name.lower(): value.strip()
        for name, _, value in (x.partition(":") for x in lines)
    }
    length = fields.get("content-length", "")
    if not length.isdecimal() or body[int(length) :] != BLANK_LINE:
        raise ValueError(
            f"record {fields.get('warc-record-id')} does not end where it says"
        )
    block = body[: int(length)]
    if fields.get("content-type", "").startswith("application/http"):
        block = block.partition(BLANK_LINE)[2]
    return fields, block


def file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and the path within it."""
    root, fs_path = re.fullmatch(r"(\w+:(?://[^/]*)?)(.*)", path, re.DOTALL).groups()
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", root) + quote(fs_path))


@contextmanager
def open_split(path: str, start: int, end: int) -> Iterator["Split"]:
    """Open the byte range from ``start`` to ``end`` of an archive."""
    fs, fs_path = file_system(path)
    with fs.open_input_file(fs_path) as file:
        yield Split(file, start, end)


class Split:
    """A byte range of an archive. Any record that starts in the range is read in full."""

    def __init__(self, file: pa.NativeFile, start: int, end: int) -> None:
        self._file = file
        self._size = file.size()
        self._start = start
        self._end = end
        self._bytes = file.read_at(min(end + _READ_BYTES, self._size) - start, start)
        self._compressed = self._read(0, len(GZIP_MAGIC)) == GZIP_MAGIC
        self._header_end, self._lengths = 0, deque()

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield each candidate record offset and the offset where its successor would start.

        This scan cannot distinguish a real record from one embedded in a payload.
        """
        magic = GZIP_MAGIC if self._compressed else WARC_MAGIC
        find_end = self._member_end if self._compressed else self._record_end
        pos = -1
        search_end = self._end - self._start + len(magic) - 1
        while (pos := self._bytes.find(magic, pos + 1, search_end)) >= 0:
            successor = find_end(self._start + pos)
            if successor is not None and successor <= self._size:
                yield self._start + pos, successor

    def record(self, offset: int, successor: int) -> bytes:
        """Return the uncompressed record between two record boundaries."""
        raw_bytes = self._read(offset, successor - offset)
        return (
            zlib.decompress(raw_bytes, _GZIP_WINDOW) if self._compressed else raw_bytes
        )

    def _record_end(self, offset: int) -> int | None:
        """Return the end offset of an uncompressed record, or None if its header is invalid.

        Call with ascending offsets: candidates before the same blank line share one cached scan.
        """
        if not _VERSION_LINE.match(self._read(offset, len(b"WARC/1.1\r\n"))):
            return None
        if offset >= self._header_end:
            self._header_end, self._lengths = self._header(offset)
        while self._lengths and self._lengths[0][0] < offset:
            self._lengths.popleft()
        if not self._lengths:
            return None
        return self._header_end + self._lengths[0][1] + 2 * len(BLANK_LINE)

    def _header(self, offset: int) -> tuple[int, deque[tuple[int, int]]]:
        """Find the next blank line, and the offset and value of each Content-Length before it."""
        read_size = 1 << 10
        while (end := (buffer := self._read(offset, read_size)).find(BLANK_LINE)) < 0:
            if len(buffer) < read_size:
                return self._size, deque()
            read_size *= 4
        matches = _CONTENT_LENGTH.finditer(buffer, 0, end + 2)
        return offset + end, deque(
            (offset + match.start(), int(match[1])) for match in matches
        )

    def _member_end(self, offset: int) -> int | None:
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        prefix = b""
        while not decompressor.eof and WARC_MAGIC.startswith(prefix):
            if not (chunk := self._read(offset, _READ_BYTES)):
                return None
            try:
                prefix = (prefix + decompressor.decompress(chunk))[: len(WARC_MAGIC)]
            except zlib.error:
                return None
            offset += len(chunk)
        return offset - len(decompressor.unused_data) if prefix == WARC_MAGIC else None

    def _read(self, offset: int, length: int) -> bytes:
        length = min(length, self._size - offset)
        pos = offset - self._start
        if 0 <= pos <= len(self._bytes) - length:
            return self._bytes[pos : pos + length]
        return self._file.read_at(length, offset)
