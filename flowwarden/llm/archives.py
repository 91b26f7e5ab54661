"""Convert legacy ARC crawls to WARC with payload deduplication, and read WARC files.

Tasks stream the files directly, one record at a time. A first pass indexes the captures, Spark
finds the duplicates in that index, and a second pass rewrites each file. Payloads are never shuffled.
"""

import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from gzip import BadGzipFile
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowwarden.llm import archive_formats as formats
from flowwarden.llm.archive_formats import ArchiveError, ArcRecord
from flowwarden.operators.joins import lookup_join
from flowwarden.runtime import materialize, n_tasks

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_CORRUPTION_ERRORS = (ArchiveError, BadGzipFile, EOFError, zlib.error)
_BATCH_BYTES = 8 << 20

_CAPTURE_SCHEMA = (
    "path string, offset bigint, record_id string, url string, date string, http_head string, "
    "payload_bytes bigint, payload_hash binary"
)
_MANIFEST_SCHEMA = "source string, path string, n_records bigint, n_revisits bigint, skipped_bytes bigint, error string"
_RECORD_SCHEMA = (
    "path string, record_id string, record_type string, url string, date string, refers_to string, "
    "payload_digest string, is_intact boolean, http_head string, payload_bytes bigint, payload binary"
)


def list_archives(
    spark: SparkSession, directory: str, pattern: str = "*.arc*"
) -> DataFrame:
    """Recursively list the ``path`` of each matching file in a directory without reading its content."""
    files_df = spark.read.load(
        directory, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files_df.select("path")


def convert_archives(
    files_df: DataFrame,
    output: str,
    min_revisit_bytes: int = 0,
    precedence: Column | str = "date",
    gzip_level: int = 1,
) -> DataFrame:
    """Convert the ARC file at each distinct, non-null ``path`` to a ``.warc.gz`` file in ``output``.

    The ARC file header becomes a warcinfo record, HTTP captures become response records, and other
    captures become resource records. HTTP payloads of at least ``min_revisit_bytes`` are deduplicated:
    the capture with the lowest ``precedence`` stays a response and its duplicates become revisit
    records. ``precedence`` is an expression over ``url``, ``date``, ``http_head`` and ``path``; nulls
    sort last, and path and offset break ties. Record IDs and file names are derived from the input,
    so reruns are idempotent.

    Returns a manifest with one row per file: ``source``, ``path``, ``n_records``, ``n_revisits``, the
    ``skipped_bytes`` between records, and the ``error`` that stopped reading, if any. All readable
    records before the error are converted, and incomplete captures are marked as truncated.
    """
    sources_df = materialize(files_df.select("path").dropna().distinct())
    captures_df = materialize(_flat_map_files(sources_df, _index_file, _CAPTURE_SCHEMA))
    eligible_df = captures_df.where(F.col("payload_bytes") >= min_revisit_bytes)
    sort_key = F.struct(F.isnull(precedence), precedence, "path", "offset")
    originals_df = materialize(
        eligible_df.groupBy("payload_hash")
        .agg(
            F.min_by(F.struct("record_id", "url", "date"), sort_key).alias("original"),
            F.count("*").alias("n"),
        )
        .where("n > 1")
    )
    revisits_df = (
        lookup_join(eligible_df, originals_df, ["payload_hash"], "record_id")
        .where("record_id != original.record_id")
        .groupBy("path")
        .agg(F.collect_list(F.struct("offset", "original")).alias("revisits"))
    )
    convert = partial(_convert_file, output=output, gzip_level=gzip_level)
    return materialize(
        _flat_map_files(
            sources_df.join(revisits_df, "path", "left"), convert, _MANIFEST_SCHEMA
        )
    )


def read_warc(files_df: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the WARC file at each non-null ``path`` into one row per record. A malformed file fails the job.

    ``payload_digest`` is the declared digest without its algorithm prefix. For a revisit record, it
    refers to the original payload and ``payload`` is empty. ``is_intact`` indicates whether the
    declared SHA-1 digests match the stored data.
    """
    return _flat_map_files(
        files_df.select("path").dropna(),
        partial(_read_file, with_payload=with_payload),
        _RECORD_SCHEMA,
    )


def _flat_map_files(
    files_df: DataFrame, process_file: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Repartition the files evenly, call ``process_file`` with each file's columns, and batch the output rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file in (file for batch in batches for file in batch.to_struct_array()):
            for row in process_file(**file.as_py()):
                rows.append(row)
                buffered_bytes += 1024 + (
                    len(row[-1]) if isinstance(row[-1], bytes) else 0
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), arrow_schema)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), arrow_schema)

    return files_df.repartition(n_tasks(files_df.sparkSession)).mapInArrow(
        process_partition, schema
    )


def _make_record_id(path: str, capture: ArcRecord) -> str:
    name = f"{path}#{capture.offset} {capture.url} {capture.date}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _target_uri(capture: ArcRecord) -> str:
    return quote(capture.url, _URL_SAFE_CHARACTERS)


def _read_valid_captures(path: str, errors: list[str]) -> Iterator[ArcRecord]:
    """Yield captures up to the first corruption error and append it to ``errors``. Storage errors still fail the task."""
    with formats.open_archive(path) as stream:
        try:
            yield from formats.read_arc_records(stream)
        except _CORRUPTION_ERRORS as error:
            errors.append(str(error))


def _index_file(path: str) -> Iterator[tuple]:
    """Yield an index row per complete HTTP capture. Payload hashes use SHA-256, as SHA-1 has known collisions."""
    for capture in _read_valid_captures(path, errors=[]):
        http_head, payload = formats.split_http(capture.block)
        if http_head and not capture.is_truncated:
            metadata = (
                path,
                capture.offset,
                _make_record_id(path, capture),
                _target_uri(capture),
                capture.date,
            )
            yield *metadata, http_head.decode("latin-1"), len(payload), hashlib.sha256(
                payload
            ).digest()


def _convert_file(
    path: str, revisits: list[dict] | None, output: str, gzip_level: int
) -> Iterator[tuple]:
    stem = path.rpartition("/")[2].removesuffix(".gz").removesuffix(".arc")
    filename = f"{stem}-{hashlib.sha256(path.encode()).hexdigest()[:16]}.warc.gz"
    originals = {revisit["offset"]: revisit["original"] for revisit in revisits or []}
    errors, skipped_bytes = [], 0

    def generate_records() -> Iterator[bytes]:
        nonlocal skipped_bytes
        for capture in _read_valid_captures(path, errors):
            skipped_bytes += capture.skipped
            fields = {
                "WARC-Record-ID": _make_record_id(path, capture),
                "WARC-Date": capture.date,
            }
            if capture.offset == 0:
                warcinfo_id = fields["WARC-Record-ID"]
                yield _build_warcinfo(capture, fields | {"WARC-Filename": filename})
            else:
                yield _convert_capture(
                    capture,
                    fields | {"WARC-Warcinfo-ID": warcinfo_id},
                    originals.get(capture.offset),
                )

    n_records = formats.write_archive(
        f"{output}/{filename}", generate_records(), gzip_level
    )
    yield path, f"{output}/{filename}", n_records, len(originals), skipped_bytes, (
        errors[0] if errors else None
    )


def _build_warcinfo(arc_header: ArcRecord, fields: dict) -> bytes:
    version_line = arc_header.block.splitlines()[0]
    block = b"format: WARC File Format 1.1\r\nconverted-from: %b\r\narc-version: %b\r\n"
    fields = {
        "WARC-Type": "warcinfo",
        **fields,
        "Content-Type": "application/warc-fields",
    }
    return formats.build_warc_record(
        fields, block % (_target_uri(arc_header).encode(), version_line)
    )


def _convert_capture(capture: ArcRecord, fields: dict, original: dict | None) -> bytes:
    http_head, payload = formats.split_http(capture.block)
    content_type = (
        "application/octet-stream"
        if capture.content_type == "no-type"
        else capture.content_type
    )
    fields = {
        "WARC-Type": "revisit" if original else "response" if http_head else "resource",
        **fields,
        "WARC-Target-URI": _target_uri(capture),
        "WARC-IP-Address": (
            None if capture.address in ("-", "0.0.0.0") else capture.address
        ),
        "WARC-Payload-Digest": f"sha1:{formats.sha1_base32(payload)}",
        "WARC-Truncated": "unspecified" if capture.is_truncated else None,
        "Content-Type": (
            "application/http;msgtype=response" if http_head else content_type
        ),
    }
    if not original:
        return formats.build_warc_record(fields, capture.block)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return formats.build_warc_record(fields | revisit_fields, http_head)


def _read_file(path: str, with_payload: bool) -> Iterator[tuple]:
    def verify_digest(declared: str | None, data: bytes) -> bool:
        return (
            not (declared or "").startswith("sha1:")
            or declared == f"sha1:{formats.sha1_base32(data)}"
        )

    with formats.open_archive(path) as stream:
        for fields, block in formats.read_warc_records(stream):
            is_http = fields.get("content-type", "").startswith("application/http")
            http_head, payload = formats.split_http(block) if is_http else (b"", block)
            digest = fields.get("warc-payload-digest")
            is_intact = verify_digest(fields.get("warc-block-digest"), block)
            is_intact &= fields.get("warc-type") == "revisit" or verify_digest(
                digest, payload
            )
            field_names = ("record-id", "type", "target-uri", "date", "refers-to")
            metadata = (
                path,
                *(fields.get(f"warc-{name}") for name in field_names),
                digest and digest.rpartition(":")[2],
            )
            yield *metadata, is_intact, http_head.decode("latin-1"), len(payload), (
                payload if with_payload else None
            )
