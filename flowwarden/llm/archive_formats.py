"""Streaming readers and writers for ARC (versions 1 and 2) and WARC 1.1 records."""

import base64
import gzip
import hashlib
import io
import os
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem, LocalFileSystem

# ARC header fields: URL, address, date, content type and length. Version 2 adds result code,
# checksum, location, offset and file name before the length. Legacy crawlers left spaces in URLs
# and content types, so those two groups match any text not consumed by the other fields.
_ARC_FIELDS = rb"(?P<url>.+?) (?P<address>\S+) (?P<date>\d{8,17}) (?P<type>.*?)"
_ARC_HEADERS = {
    b"1": re.compile(_ARC_FIELDS + rb" (?P<length>\d+)\r?\n"),
    b"2": re.compile(_ARC_FIELDS + rb" \S+ \S+ \S+ \S+ \S+ (?P<length>\d+)\r?\n"),
}
_MAX_LINE_BYTES = 1 << 20
_HTTP_HEAD = re.compile(rb"HTTP/\d.*?\n\r?\n", re.DOTALL)
_GZIP_MAGIC = b"\x1f\x8b"


class ArchiveError(ValueError):
    """An archive is malformed or not in the expected format."""


@dataclass(frozen=True)
class ArcRecord:
    """An ARC record. ``offset`` is in uncompressed bytes; ``skipped`` counts corrupt bytes before it."""

    offset: int
    url: str
    address: str
    date: str
    content_type: str
    block: bytes
    is_truncated: bool
    skipped: int


def read_arc_records(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield ARC records, starting with the ``filedesc`` record; an empty file yields nothing.

    Blocks are read by declared length, so payloads may safely contain header-like lines. After
    corrupt data, parsing resumes at the next valid header.
    """
    line = stream.readline(_MAX_LINE_BYTES)
    if not line:
        return
    lookahead = stream.read(1)
    if (
        not line.startswith(b"filedesc://")
        or lookahead not in _ARC_HEADERS
        or not _ARC_HEADERS[lookahead].fullmatch(line)
    ):
        raise ArchiveError("no description of an ARC file of version 1 or 2")
    header_pattern = _ARC_HEADERS[lookahead]
    offset = 0
    skipped = 0
    while line:
        block = b""
        if fields := header_pattern.fullmatch(line):
            length = int(fields["length"])
            block = lookahead + _read_up_to(stream, length - len(lookahead))
            lookahead = b""
            url, address, date, mime_type = (
                _decode_field(fields[name])
                for name in ("url", "address", "date", "type")
            )
            yield ArcRecord(
                offset,
                url,
                address,
                _to_iso_date(date),
                mime_type,
                block,
                len(block) < length,
                skipped,
            )
            skipped = 0
        elif line.strip():
            skipped += len(line)
        offset = offset + len(line) + len(block)
        line = stream.readline(_MAX_LINE_BYTES)
    if skipped:
        raise ArchiveError(f"the last {skipped} bytes are no record")


def read_warc_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each WARC record's header fields, keyed by lowercase name, and its content block."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ArchiveError(f"expected a WARC record, found {line[:40]!r}")
        fields, name = {}, ""
        while line := _decode_field(stream.readline(_MAX_LINE_BYTES)).rstrip("\r\n"):
            name, _, value = (
                (name, "", fields[name] + line)
                if line[0] in " \t" and name
                else line.partition(":")
            )
            fields[name := name.lower()] = value.strip()
        length = fields.get("content-length", "")
        if not length.isdecimal() or len(
            block := _read_up_to(stream, int(length))
        ) < int(length):
            raise ArchiveError("a WARC record lacks its length or is cut short")
        yield fields, block


def build_warc_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty fields and adding the block digest and length."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": str(len(block)),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into its HTTP status line and headers (empty if not HTTP) and its payload."""
    header_match = _HTTP_HEAD.match(block)
    return (
        (header_match[0], block[header_match.end() :]) if header_match else (b"", block)
    )


def sha1_base32(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used by web archives."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


@contextmanager
def open_archive(uri: str) -> Iterator[BinaryIO]:
    """Open a plain or gzip-compressed file as an uncompressed byte stream."""
    fs, path = _resolve_uri(uri)
    with io.BufferedReader(
        fs.open_input_stream(path, compression=None), 1 << 20
    ) as stream:
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2).startswith(_GZIP_MAGIC)
            else stream
        )


def write_archive(uri: str, records: Iterable[bytes], gzip_level: int = 1) -> int:
    """Write each record as a separate gzip member and return the record count.

    A staging file is renamed on completion, so failed or retried tasks never publish partial output.
    """
    fs, path = _resolve_uri(uri)
    parent_dir, _, filename = path.rpartition("/")
    fs.create_dir(parent_dir)
    staging_path = f"{parent_dir}/_{filename}.{uuid.uuid4().hex}"
    n_records = 0
    with fs.open_output_stream(
        staging_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for n_records, record in enumerate(records, 1):
            stream.write(gzip.compress(record, gzip_level, mtime=0))
    fs.move(staging_path, path)
    return n_records


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI, which is not percent-encoded, to a filesystem and path."""
    scheme, authority, path = re.fullmatch(
        r"(?:(\w+):(?://([^/]*))?)?(.*)", uri, re.DOTALL
    ).groups()
    if scheme in (None, "file"):
        return LocalFileSystem(), os.path.abspath(path)
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}{quote(path)}"
    )


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot cause an oversized allocation."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, 1 << 24))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _decode_field(field: bytes) -> str:
    try:
        return field.decode()
    except UnicodeDecodeError:
        return field.decode("latin-1")


def _to_iso_date(arc_date: str) -> str:
    """Convert an ARC date to WARC format, zero-padding short dates and using the epoch if invalid."""
    arc_date = arc_date.ljust(14, "0")
    try:
        return (
            f"{datetime.fromisoformat(f'{arc_date[:8]}T{arc_date[8:14]}').isoformat()}Z"
        )
    except ValueError:
        return "1970-01-01T00:00:00Z"
