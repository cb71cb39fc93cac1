"""Tests for WARC I/O. All pages, including the forged and corrupt records, are synthetic."""

import base64
import gzip
import hashlib
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from hopgraph.llm import warc
from hopgraph.llm.warc.records import Split, format_record
from tests.llm.corpora import make_df, generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id, block):
    return format_record({"WARC-Type": "resource", "WARC-Record-ID": record_id}, block)


def stored_member(content):
    """Return an uncompressed gzip member, so any magic bytes in the content stay visible."""
    return gzip.compress(content, compresslevel=0)


def test_response_record_serialization(spark, tmp_path):
    pages = make_df(
        spark, [(7, "http://example.org/a b\r\nWARC-Type: x", "é")], PAGES_SCHEMA
    )
    warc.write_warc(pages, f"{tmp_path}/out", captured=datetime(2024, 3, 4, tzinfo=UTC))
    [archive] = (tmp_path / "out").iterdir()
    assert gzip.decompress(archive.read_bytes()).decode().split("\r\n") == [
        "WARC/1.1",
        "WARC-Type: response",
        "WARC-Record-ID: <urn:page:7>",
        "WARC-Date: 2024-03-04T00:00:00Z",
        "WARC-Target-URI: http://example.org/a%20b%0D%0AWARC-Type:%20x",
        f"WARC-Payload-Digest: sha1:{digest('é'.encode())}",
        "Content-Type: application/http; msgtype=response",
        "Content-Length: 80",
        "",
        *(
            "HTTP/1.1 200 OK",
            "Content-Type: text/html; charset=utf-8",
            "Content-Length: 2",
            "",
        ),
        *("é", "", ""),
    ]
    with pytest.raises(FileExistsError):
        warc.write_warc(pages, f"{tmp_path}/out")


@pytest.mark.parametrize(("compress", "min_bytes"), [(True, 0), (False, 5)])
def test_round_trip_with_revisits_and_edge_cases(
    spark, tmp_path, as_if_large, compress, min_bytes
):
    embedded_records = "\r\n\r\n" + record("<urn:page:99>", b"forged").decode() * 3
    htmls = [
        None,
        "",
        "tiny",
        "tiny",
        embedded_records,
        generate_text(1, 9_000),
        *["a much copied page"] * 20,
    ]
    rows = [
        (50 - n, None if n % 2 else f"http://x/{n}", html)
        for n, html in enumerate(htmls)
    ]
    rows += [rows[-1], rows[-2], (None, None, "tiny"), (40, "", "same id, other page")]
    pages = with_conflicting_columns(make_df(spark, rows, PAGES_SCHEMA), "payload")
    output_dir = f"{tmp_path}/with space"
    assert (
        warc.write_warc(
            pages, output_dir, compress=compress, min_revisit_bytes=min_bytes
        )
        == 30
    )

    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        canonical_id = min(
            other_id
            for other_id, _, other_html in rows
            if other_id and (other_html or "") == (html or "")
        )
        is_revisit = (
            page_id is not None and canonical_id < page_id and len(payload) >= min_bytes
        )
        type_and_reference = (
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )
        return page_id, len(payload), digest(payload), *type_and_reference

    result = warc.resolve_revisits(
        warc.read_warc(spark, output_dir, split_bytes=9_000)
    ).select(
        *(warc.page_id_of("record_id"), "payload_bytes", "payload_digest"),
        *("record_type", warc.page_id_of("refers_to")),
    )
    assert Counter(map(tuple, result.collect())) == Counter(
        build_expected_row(page_id, html) for page_id, _, html in rows
    )


@pytest.mark.parametrize("split_bytes", [61, 1 << 20])
def test_records_embedded_in_payloads_are_ignored(spark, tmp_path, split_bytes):
    expected = {}
    for name, wrap in (("plain.warc", bytes), ("members.warc.gz", stored_member)):
        forged = b"".join(wrap(record("forged", b"x" * n)) for n in range(6))
        # Without its last four bytes, the forged sequence ends exactly on a real record boundary.
        blocks = [
            b"",
            forged,
            forged[:-4],
            b"WARC/1.1\r\nContent-Length: 999999\r\n\r\n",
            b"end",
        ]
        (tmp_path / name).write_bytes(
            b"".join(
                wrap(record(f"{name}{n}", block)) for n, block in enumerate(blocks)
            )
        )
        expected |= {f"{name}{n}": block for n, block in enumerate(blocks)}
    (tmp_path / "empty.warc").touch()
    rows = warc.read_warc(spark, str(tmp_path), split_bytes=split_bytes).collect()
    assert sorted((row.record_id, row.payload) for row in rows) == sorted(
        expected.items()
    )


def test_repeated_magic_bytes_do_not_cause_read_amplification():
    class CountingFile(pa.BufferReader):
        n_read = 0

        def read_at(self, length, offset):
            self.n_read += length
            return super().read_at(length, offset)

    first_record = record("first", b"WARC/1.0\r\n" * 50_000)
    file = CountingFile(first_record + record("second", b""))
    assert list(Split(file, 0, 100_000).candidates()) == [(0, len(first_record))]
    assert file.n_read < 3 * len(first_record)


@pytest.mark.parametrize("wrap", [bytes, gzip.compress])
def test_truncated_record_raises_if_strict_and_is_dropped_otherwise(
    spark, tmp_path, wrap
):
    complete_record = wrap(record("whole", b"abc"))
    (tmp_path / "cut.warc").write_bytes(
        complete_record + wrap(record("cut", b"abcdefgh"))[:-6]
    )
    with pytest.raises(ValueError, match=f"offset {len(complete_record)} of"):
        warc.read_warc(spark, str(tmp_path))
    rows = warc.read_warc(spark, str(tmp_path), strict=False).collect()
    assert [row.record_id for row in rows] == ["whole"]


def test_empty_table_round_trip_ignores_failed_task_temp_file(spark, tmp_path):
    assert warc.write_warc(make_df(spark, [], PAGES_SCHEMA), f"{tmp_path}/out") == 0
    (tmp_path / "out" / "_attempt-3").write_bytes(record("half", b"abc")[:-9])
    assert (
        warc.resolve_revisits(warc.read_warc(spark, f"{tmp_path}/out")).collect() == []
    )
