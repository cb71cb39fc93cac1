"""Write pages as WARC files, deduplicating identical payloads."""

from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopgraph.filesystem import hadoop_path, qualify_path, require_path_absent
from hopgraph.llm.joins import join_as_struct
from hopgraph.llm.tasks import Columns, map_batches, materialize_step
from hopgraph.llm.warc import records as R
from hopgraph.plans.scratch import scratch_scope
from hopgraph.plans.skew import skew_join

IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)


@scratch_scope()
def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    captured: datetime | None = None,
) -> int:
    """Write one record per ``(page_id, url, html)`` row to a new folder and return the count.

    The payload is ``html`` encoded as UTF-8, or unchanged if binary; null becomes an empty payload.
    Among identical payloads of at least ``min_revisit_bytes``, the smallest ``page_id`` is written
    as a ``response`` and the others as ``revisit`` records that refer to it. Rows that duplicate
    that id, and rows with a null id, are also responses. A null ``url`` is written as
    ``about:blank``, invalid URL characters are percent-encoded, and other columns are ignored.

    Each task writes one hidden temporary file and then renames it, so a retried task overwrites
    its output and readers never see a partial file.

    Args:
        compress: store each record as a gzip member.
        captured: the capture timestamp of the records; defaults to the current time.
    """
    spark = pages.sparkSession
    require_path_absent(spark, folder)
    fs, fs_path = hadoop_path(spark, folder)
    fs.mkdirs(fs_path)
    output_dir = qualify_path(spark, folder)
    date = f"{(captured or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    rows = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("binary"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("version", F.xxhash64("payload"))
    revisits = materialize_step(_find_revisits(rows, min_revisit_bytes))
    joined = join_as_struct(
        rows, revisits, {key: F.col(key) for key in ("page_id", "version")}, "left"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        values = (
            [cell.as_py() for cell in row] for b in batches for row in zip(*b.columns)
        )
        yield {
            "n": [
                _write_file(
                    (_build_record(*row, date) for row in values), output_dir, compress
                )
            ]
        }

    record_fields = joined.select("page_id", "url", "payload", "found.original")
    return (
        map_batches(record_fields, write_partition, "n BIGINT")
        .agg(F.sum("n"))
        .first()[0]
        or 0
    )


def page_id_of(record_id_col: str) -> Column:
    """Extract the page id from a column of ``write_warc`` record ids, or null if there is none."""
    return F.regexp_extract(record_id_col, r"^<urn:page:(-?\d+)>$", 1).try_cast(
        "bigint"
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``(page_id, version, original)`` for each duplicate. Only digests are shuffled."""
    eligible = pages.where(
        F.col("page_id").isNotNull() & (F.length("payload") >= min_bytes)
    )
    digests = materialize_step(
        eligible.selectExpr("page_id", "version", "unhex(sha2(payload, 256)) AS sha")
    )
    groups = digests.df.groupBy("sha").agg(
        F.min("page_id").alias("original"), F.max("page_id")
    )
    duplicate_groups = (
        groups.toDF("sha", "original", "last").where("original < last").drop("last")
    )
    duplicates = skew_join(
        digests.df, materialize_step(duplicate_groups), ["sha"]
    ).where("original < page_id")
    return duplicates.select("page_id", "version", "original").distinct()


def _build_record(
    page_id: int | None,
    url: bytes | None,
    payload: bytes,
    original_id: int | None,
    date: str,
) -> bytes:
    digest = R.payload_digest(payload)
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": (
            f"<urn:sha1:{digest}>" if page_id is None else f"<urn:page:{page_id}>"
        ),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or b"about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER % len(payload) + R.BLANK_LINE
    if original_id is None:
        return R.format_record(fields, http_header + payload)
    fields |= {
        "WARC-Profile": IDENTICAL_PAYLOAD,
        "WARC-Refers-To": f"<urn:page:{original_id}>",
    }
    return R.format_record(fields, http_header)


def _write_file(records: Iterator[bytes], folder: str, compress: bool) -> int:
    """Write this task's file and return the record count. Empty partitions produce no file."""
    if (first := next(records, None)) is None:
        return 0
    task, (fs, fs_path), count = TaskContext.get(), R.file_system(folder), 0
    temp_path = f"{fs_path}/_attempt-{task.taskAttemptId()}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        for record in chain([first], records):
            file.write(R.compress_record(record) if compress else record)
            count += 1
    fs.move(
        temp_path, f"{fs_path}/part-{task.partitionId():05d}.warc{'.gz' * compress}"
    )
    return count
