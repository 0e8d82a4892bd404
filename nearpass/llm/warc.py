"""Write pages to WARC archives and read them back, recovering valid records from corrupt files.

Writes go through Spark's output committer, so a retried task never leaves a partial or duplicate file.
Spark also lists the archives and distributes them to reader tasks, which stream them through Arrow filesystems.
If only Spark can access the storage, each file is loaded in full instead and must be under 2 GB.
"""

import hashlib
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, sha2, when

from nearpass.llm.batches import CHUNK_BYTES, Columns, iter_chunk_slices, map_partitions
from nearpass.llm.columns import text_or_empty
from nearpass.llm.warc_records import (
    Gap,
    Record,
    build_record,
    gzip_member,
    recover_records,
)
from nearpass.operators.lookups import prepare_lookup
from nearpass.operators.rows import named

REVISIT_BYTES = 100

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HTTP_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*([0-9]{1,18})\b")
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_ENTRY_OVERHEAD_BYTES = 1024
_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "fault": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = REVISIT_BYTES,
    records_per_file: int = 5000,
    compression_level: int = 3,
) -> None:
    """Write each row's ``page_id``, ``url`` and ``html`` to a new folder as a WARC record in its own gzip member.

    The payload is the full ``html`` in UTF-8, or empty if null. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the lowest id is written as a response and the others as revisit records. All
    rows with that id are responses, and null ids sort last. A null URL becomes ``about:blank``, and spaces and
    control characters in URLs are percent-encoded. Other columns are ignored. Empty input produces a folder with
    no records.

    Spark's writer names the files ``part-*.txt``, but they are in ``.warc.gz`` format.
    """
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        "page_id", "url", *named(payload=payload, digest=sha2(payload, 256))
    )
    by_digest = hashed_pages.filter(length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = by_digest.agg(
        *named(original=F.min("page_id"), copies=count("*"))
    ).filter(col("copies") > 1)
    refers_to = when(
        ~col("original").eqNullSafe(col("page_id")), col("original")
    ).alias("refers_to")
    pages_with_refs = hashed_pages.join(
        prepare_lookup(originals), "digest", "left"
    ).select(*hashed_pages.columns, refers_to)

    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    compress = partial(_build_gzip_members, date=date, level=compression_level)
    members = map_partitions(
        pages_with_refs, pa.schema({"member": pa.binary()}), compress
    )
    writer = members.select(col("member").cast("string")).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(folder, lineSep="\0", compression="none")


def scan_archives(
    spark: SparkSession,
    path: str,
    with_payloads: bool = True,
    max_record_bytes: int = 1 << 30,
) -> DataFrame:
    """Return one row per valid record or quarantined gap in the plain or gzipped archives under ``path``.

    Every row has the file ``path`` and a byte range from ``start`` to ``end`` (exclusive). Gaps add only a ``fault``.
    A record is valid if it passes the header, length and digest checks and does not exceed ``max_record_bytes``.
    ``payload_bytes`` and ``payload_digest`` (SHA-256) describe the full payload. For revisit records they come
    from the headers, when available.

    A gzip member may contain any number of records and gaps, all reported with the member's byte range. A truncated
    or corrupt member is logged as a gap and read as far as it decompresses. A corrupt member yields only records
    that have a digest (which does not cover their headers), and none if it contains just one record.
    """
    listing = spark.read.format("binaryFile").load(path)
    can_stream = all(
        _is_reachable(file.path) for file in listing.select("path").take(1)
    )
    files = listing.select("path") if can_stream else listing.select("path", "content")
    return map_partitions(
        files,
        _ENTRY_SCHEMA,
        partial(_read_entries, with_payloads=with_payloads, limit=max_record_bytes),
    )


def valid_records(entries: DataFrame) -> DataFrame:
    """Filter the output of :func:`scan_archives` to valid records."""
    return entries.filter(col("fault").isNull()).drop("fault")


def quarantined_gaps(entries: DataFrame) -> DataFrame:
    """Return the byte ranges that :func:`scan_archives` skipped, with the reason for each."""
    return entries.filter(col("fault").isNotNull()).select(
        "path", "start", "end", "fault"
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's ``payload`` from the record it references, leaving it null if that record is missing."""
    referenced_ids = prepare_lookup(
        records.select(col("refers_to_record").alias("record_id")).distinct()
    )
    originals = records.join(referenced_ids, "record_id").dropDuplicates(["record_id"])
    payloads = prepare_lookup(
        originals.select(
            *named(refers_to_record=col("record_id"), original=col("payload"))
        )
    )
    joined = records.join(payloads, "refers_to_record", "left")
    return joined.withColumn("payload", coalesce("payload", "original")).select(
        records.columns
    )


def _build_gzip_members(
    batches: Iterator[pa.RecordBatch], date: str, level: int
) -> Iterator[Columns]:
    """Yield gzip members without their trailing zero byte, which the text writer restores as the line separator.

    That is the high byte of the member's size field. When it is nonzero (records of 16 MiB or more), an empty
    member is appended to supply the trailing zero.
    """
    for batch in batches:
        for chunk in iter_chunk_slices(batch["payload"]):
            members = (
                gzip_member(_build_page_record(date, **page), level)
                for page in batch[chunk].to_pylist()
            )
            yield [
                [
                    (member + gzip_member(b"", level) if member[-1] else member)[:-1]
                    for member in members
                ]
            ]


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    refers_to: int | None,
) -> bytes:
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_URI.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if refers_to is None:
        return build_record(fields, _HTTP_HEAD % len(payload) + payload)
    reference_fields = {
        "WARC-Refers-To": _record_id(refers_to, digest),
        "Refers-To-Page-ID": refers_to,
    }
    return build_record(
        {**fields, "WARC-Profile": _REVISIT_PROFILE, **reference_fields},
        _HTTP_HEAD % len(payload),
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}:{digest}').urn}>"


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a path from Spark's file listing to an Arrow filesystem and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def _is_reachable(path: str) -> bool:
    try:
        fs, fs_path = _resolve_filesystem(path)
        return fs.get_file_info(fs_path).is_file
    except (OSError, pa.ArrowException):
        return False


def _open_streams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.NativeFile]]:
    for file in (file for batch in batches for file in batch.to_pylist()):
        if "content" in file:
            yield file["path"], pa.BufferReader(file["content"])
        else:
            fs, fs_path = _resolve_filesystem(file["path"])
            with fs.open_input_file(fs_path) as stream:
                yield file["path"], stream


def _read_entries(
    batches: Iterator[pa.RecordBatch], with_payloads: bool, limit: int
) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for path, stream in _open_streams(batches):
        for entry in recover_records(stream, limit):
            row = (
                entry._asdict()
                if isinstance(entry, Gap)
                else _row(entry, with_payloads)
            )
            rows.append({"path": path, **row})
            buffered_bytes += _ENTRY_OVERHEAD_BYTES + len(row.get("payload") or b"")
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA).columns
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA).columns


def _row(record: Record, with_payload: bool) -> dict:
    fields = record.fields
    if fields["warc-type"] == "revisit":
        length_match = _HTTP_LENGTH.search(record.http_head)
        digest_match = re.fullmatch(
            "sha256:([0-9a-f]{64})", fields.get("warc-payload-digest", "").lower()
        )
        payload = None
        size = length_match and int(length_match[1])
        digest = digest_match and digest_match[1]
    else:
        payload = record.payload
        size = len(record.payload)
        digest = hashlib.sha256(record.payload).hexdigest()
    return {
        "start": record.start,
        "end": record.end,
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_long(fields.get("page-id", "")),
        "refers_to": _parse_long(fields.get("refers-to-page-id", "")),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload if with_payload else None,
    }


def _parse_long(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch("-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
        else None
    )
