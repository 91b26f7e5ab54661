"""Tests for ARC to WARC conversion. All crawls, addresses and file corruption are synthetic."""

import base64
import gzip
import hashlib
import zlib
from pathlib import Path

import pytest

from flowwarden.llm.archives import convert_archives, list_archives, read_warc
from flowwarden.runtime import create_local_df
from tests.llm.support import sort_rows, collect_sorted_rows, with_conflicting_columns

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
FAKE_HEADER_PAYLOAD = b"\nhttp://example.org/fake 192.0.2.1 20000101000000 text/html 3\n\r\n\r\nWARC/1.1\r\n\xff\x00"


def build_arc_record(
    version: int,
    url: str,
    block: bytes,
    date: str = "19990102030405",
    kind: str = "text/html",
) -> bytes:
    v2_fields = " 200 - - 0 crawl.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {kind}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def build_arc_file_header(version: int) -> bytes:
    return build_arc_record(
        version,
        "filedesc://crawl.arc",
        b"%d 0 test\nURL IP-address\n" % version,
        kind="text/plain",
    )


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.fixture
def crawl(spark, tmp_path):
    def write_archives(files: dict[str, bytes]):
        (tmp_path / "old crawl").mkdir()
        for name, content in files.items():
            (tmp_path / "old crawl" / name).write_bytes(content)
        return list_archives(spark, str(tmp_path / "old crawl"))

    return write_archives


def test_arc_v1_and_v2_round_trip_through_warc(spark, crawl, folder):
    large_payload = bytes(range(256)) * 20_000
    v1_records = [
        build_arc_record(
            1,
            "http://example.org/a b",
            HTTP_HEADER + FAKE_HEADER_PAYLOAD,
            kind="text/html; charset=utf-8",
        ),
        build_arc_record(
            1, "dns:example.org", b"192.0.2.1", "199901020304", "text/dns"
        ),
    ]
    v2_records = [
        build_arc_file_header(2),
        build_arc_record(2, "http://example.org/long", HTTP_HEADER + large_payload),
        build_arc_record(2, "http://example.org/", HTTP_HEADER),
    ]
    files = crawl(
        {
            "1%.arc": build_arc_file_header(1) + b"".join(v1_records),
            "2.arc.gz": b"".join(map(gzip.compress, v2_records)),
        }
    )
    files_with_duplicates_and_null = files.union(files).union(
        create_local_df(spark, [(None,)], "path string")
    )
    manifest = convert_archives(
        with_conflicting_columns(files_with_duplicates_and_null), folder
    )
    assert (
        collect_sorted_rows(
            manifest, "n_records", "n_revisits", "skipped_bytes", "error"
        )
        == [(3, 0, 0, None)] * 2
    )

    records = read_warc(manifest)
    captures = records.where("url IS NOT NULL")
    assert collect_sorted_rows(
        captures, "url", "record_type", "date", "payload", "payload_digest"
    ) == sort_rows(
        [
            (
                "http://example.org/a%20b",
                "response",
                "1999-01-02T03:04:05Z",
                FAKE_HEADER_PAYLOAD,
                digest(FAKE_HEADER_PAYLOAD),
            ),
            (
                "dns:example.org",
                "resource",
                "1999-01-02T03:04:00Z",
                b"192.0.2.1",
                digest(b"192.0.2.1"),
            ),
            (
                "http://example.org/long",
                "response",
                "1999-01-02T03:04:05Z",
                large_payload,
                digest(large_payload),
            ),
            (
                "http://example.org/",
                "response",
                "1999-01-02T03:04:05Z",
                b"",
                digest(b""),
            ),
        ]
    )
    assert records.where("is_intact").select("record_id").distinct().count() == 6

    output_files = {path.name: path.read_bytes() for path in Path(folder).iterdir()}
    for content in output_files.values():
        member = zlib.decompressobj(wbits=31).decompress(content)
        assert (
            member.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
            and member.count(b"WARC-Type") == 1
        )
    convert_archives(files, folder)
    assert {
        path.name: path.read_bytes() for path in Path(folder).iterdir()
    } == output_files


def test_duplicate_payloads_become_revisit_records_of_earliest_capture(crawl, folder):
    captures = [
        (name, b"same payload", year)
        for name, year in (("late", "2001"), ("early", "1998"), ("tied", "1998"))
    ]
    captures += [("small", b"tiny", "2001"), ("small", b"tiny", "2001")]
    records = [
        build_arc_record(
            1, f"http://example.org/{name}", HTTP_HEADER + body, f"{year}0101"
        )
        for name, body, year in captures
    ]
    files = crawl(
        {
            "a.arc": build_arc_file_header(1) + records[0],
            "b.arc": build_arc_file_header(1) + b"".join(records[1:]),
        }
    )
    warc_df = read_warc(convert_archives(files, folder, min_revisit_bytes=5))
    original = warc_df.where("url LIKE '%early'").first()
    assert collect_sorted_rows(
        warc_df.where("record_type = 'revisit'"),
        "url",
        "refers_to",
        "payload",
        "payload_digest",
    ) == [
        (f"http://example.org/{name}", original.record_id, b"", digest(b"same payload"))
        for name in ("late", "tied")
    ]
    assert warc_df.where("record_type = 'response' AND is_intact").count() == 3


def test_reports_corruption_and_converts_readable_records(crawl, folder):
    valid_record = build_arc_record(1, "http://example.org/", HTTP_HEADER + b"whole")
    other_record = build_arc_record(1, "http://example.org/2", HTTP_HEADER + b"other")
    files = {
        "gap.arc": build_arc_file_header(1) + b"garbage\n" + valid_record,
        "short.arc": build_arc_file_header(1) + other_record[:-4],
        "torn.arc.gz": gzip.compress(build_arc_file_header(1) + other_record)
        + gzip.compress(valid_record)[:12],
        "wrong.arc": b"<html>\n",
    }
    manifest = convert_archives(crawl(files), folder).orderBy("source").collect()
    assert [
        (row.n_records, row.skipped_bytes, bool(row.error)) for row in manifest
    ] == [
        (2, 8, False),
        (2, 0, False),
        (2, 0, True),
        (0, 0, True),
    ]
    assert b"WARC-Truncated: unspecified" in gzip.decompress(
        Path(manifest[1].path).read_bytes()
    )


def test_empty_directory_yields_no_records(crawl, folder):
    assert read_warc(convert_archives(crawl({}), folder)).isEmpty()
