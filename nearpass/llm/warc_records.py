"""Build individual WARC records (ISO 28500) and recover valid records from possibly corrupt data."""

import base64
import hashlib
import re
import sys
import zlib
from collections.abc import Callable, Generator, Iterator, Mapping
from contextlib import suppress
from typing import BinaryIO, NamedTuple

RECORD_END = b"\r\n\r\n"

_GZIP_MAGIC, _GZIP_FORMAT = b"\x1f\x8b\x08", 31
_RECORD_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_FIELD_NAME = re.compile(r"[A-Za-z0-9!#$%&'*+.^_`|~-]+")
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_INFLATE_STEP = 16_384
_LONGEST_START = len(b"WARC/1.1\r\n")
_TOO_LARGE = "record is too large"


class Record(NamedTuple):
    """A valid record. ``start`` and ``end`` give its byte range in the file, or that of its enclosing gzip member."""

    start: int
    end: int
    fields: dict[str, str]
    http_head: bytes
    payload: bytes


class Gap(NamedTuple):
    """A byte range with no valid record (or its enclosing gzip member) and the first validation error."""

    start: int
    end: int
    fault: str


class CorruptDataError(Exception):
    """A gzip member or record failed validation."""


class TruncatedDataError(CorruptDataError):
    """The data ended unexpectedly. Validation may succeed after more bytes are read."""


def build_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting fields that are None and adding the block's digest and length."""
    digest = hashlib.sha256(block).hexdigest()
    all_fields = {
        **fields,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n"
        for name, value in all_fields.items()
        if value is not None
    )
    return b"".join([b"WARC/1.1\r\n", header.encode(), b"\r\n", block, RECORD_END])


def gzip_member(content: bytes, level: int) -> bytes:
    """Compress the content into a single gzip member with no timestamp."""
    return zlib.compress(content, level, _GZIP_FORMAT)


def recover_records(
    stream: BinaryIO, max_record_bytes: int, read_bytes: int = 4 << 20
) -> Iterator[Record | Gap]:
    """Yield the records and gaps of a seekable file in order, resynchronizing at the next start marker after an error.

    Resynchronization also applies inside gzip members. The file and the decompressed member each have one buffer,
    which grows beyond ``read_bytes`` only as needed for a single record or decompression step.
    """

    def read(offset: int, size: int) -> bytes:
        stream.seek(offset)
        return stream.read(size)

    pending_gap = None
    for entry in _scan(
        _ReadBuffer(read, read_bytes), max_record_bytes, has_members=True
    ):
        if pending_gap and isinstance(entry, Gap) and entry.start <= pending_gap.end:
            pending_gap = pending_gap._replace(end=entry.end)
            continue
        if pending_gap:
            yield pending_gap
        pending_gap = entry if isinstance(entry, Gap) else None
        if not pending_gap:
            yield entry
    if pending_gap:
        yield pending_gap


class _ReadBuffer:
    """A sliding buffer over a source's bytes from ``base`` up to ``end``. ``read`` takes an offset and a byte count."""

    def __init__(self, read: Callable[[int, int], bytes], read_bytes: int):
        self.content, self.base, self.end = b"", 0, 0
        self._read, self.read_bytes = read, read_bytes

    def extend(self, offset: int) -> bool:
        """Move the start of the buffer to ``offset`` and read more data. Return False at EOF."""
        retained = self.content[offset - self.base :] if offset >= self.base else b""
        chunk = self._read(offset + len(retained), max(self.read_bytes, len(retained)))
        self.content, self.base, self.end = (
            retained + chunk,
            offset,
            offset + len(retained) + len(chunk),
        )
        return bool(chunk)

    def piece(self, offset: int, min_bytes: int, max_bytes: int) -> bytes:
        """Return between ``min_bytes`` and ``max_bytes`` bytes at ``offset``, or fewer at EOF."""
        while not self.base <= offset <= self.end - min_bytes and self.extend(offset):
            pass
        return self.content[offset - self.base : offset - self.base + max_bytes]

    def next_start(self, offset: int) -> int:
        """Return the position of the first record or member start marker at or after ``offset``, or of EOF if none."""
        if not self.base <= offset <= self.end:
            self.extend(offset)
        while not (match := _RECORD_START.search(self.content, offset - self.base)):
            # The buffer may end with a partial start marker.
            offset = max(offset, self.end - _LONGEST_START)
            if not self.extend(offset):
                return self.end
        return self.base + match.start()


def _scan(
    source: _ReadBuffer, max_record_bytes: int, has_members: bool
) -> Iterator[Record | Gap]:
    offset = 0
    while prefix := source.piece(offset, len(_GZIP_MAGIC), len(_GZIP_MAGIC)):
        if has_members and prefix == _GZIP_MAGIC:
            offset = yield from _scan_member(source, offset, max_record_bytes)
            continue
        try:
            record = _read_record(
                source.content, offset - source.base, max_record_bytes
            )
            entry = record._replace(start=offset, end=source.base + record.end)
        except CorruptDataError as error:
            if isinstance(error, TruncatedDataError) and source.extend(offset):
                continue
            entry = Gap(offset, source.next_start(offset + 1), str(error))
        yield entry
        offset = entry.end


def _scan_member(
    file: _ReadBuffer, start: int, max_record_bytes: int
) -> Generator[Record | Gap, None, int]:
    """Yield the entries of the gzip member at ``start`` and return its end offset.

    The end offset and checksum are needed before the first record is yielded, so a member too large to buffer is
    decompressed twice.
    """
    buffered_parts, size, end = [], 0, start
    try:
        for part, end in _inflate(file, start):
            size += len(part)
            if part and size <= file.read_bytes:
                buffered_parts.append((part, end))
    except CorruptDataError as error:
        return (
            yield from _scan_corrupt_member(file, start, end, error, max_record_bytes)
        )
    inflated = _buffer_inflated_parts(
        iter(buffered_parts) if size <= file.read_bytes else _inflate(file, start),
        file.read_bytes,
    )
    for entry in _scan(inflated, max_record_bytes, has_members=False):
        if entry == Gap(0, size, _TOO_LARGE):
            entry = entry._replace(fault="gzip member is too large")
        yield entry._replace(start=start, end=end)
    return end


def _scan_corrupt_member(
    file: _ReadBuffer,
    start: int,
    error_offset: int,
    error: CorruptDataError,
    max_record_bytes: int,
) -> Generator[Record | Gap, None, int]:
    """Yield the recoverable records of a truncated or corrupt member, then its gap, and return its end offset."""

    def iter_parts() -> Iterator[tuple[bytes, int]]:
        with suppress(CorruptDataError):
            yield from _inflate(file, start, bytewise_from=error_offset)

    def iter_records() -> Iterator[Record]:
        inflated = _buffer_inflated_parts(iter_parts(), file.read_bytes)
        entries = _scan(inflated, max_record_bytes, has_members=False)
        offset = 0
        # A truncated uncompressed block reads the following members as data. Leave those to the file-level scan.
        while not _is_warc_member_start(
            inflated.piece(offset, _INFLATE_STEP, _INFLATE_STEP)
        ) and (entry := next(entries, None)):
            offset = entry.end
            if isinstance(entry, Record):
                # Corruption could be anywhere, so accept only digest-verified records, and never a member's sole record.
                is_only_record = entry.start == 0 and not inflated.piece(
                    entry.end, 1, 1
                )
                if isinstance(error, TruncatedDataError) or (
                    _has_digest(entry.fields) and not is_only_record
                ):
                    yield entry

    # Decompression may have overrun into the next member, so rewind the search, but only to the tail of the last
    # recovered record. Otherwise, records that gzip stored uncompressed would be read twice.
    recovered_end = max((record.end for record in iter_records()), default=0)
    end = file.next_start(
        max(start + 1, _file_offset(file, start, recovered_end - 1) - _LONGEST_START)
    )
    if recovered_end:
        yield from (record._replace(start=start, end=end) for record in iter_records())
    yield Gap(start, end, str(error))
    return end


def _is_warc_member_start(content: bytes) -> bool:
    """Return whether the bytes start a gzip member whose content begins with a WARC version line."""
    try:
        return bool(
            _VERSION_LINE.match(
                zlib.decompressobj(_GZIP_FORMAT).decompress(content, _LONGEST_START)
            )
        )
    except zlib.error:
        return False


def _inflate(
    file: _ReadBuffer, offset: int, bytewise_from: int = sys.maxsize
) -> Iterator[tuple[bytes, int]]:
    """Yield the decompressed parts of a member, each with the file offset reached.

    A failed step produces no output. Setting ``bytewise_from`` to that step's offset decompresses one byte at a
    time from there, which recovers everything before the corruption.
    """
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    while not decompressor.eof:
        if not (
            compressed := file.piece(
                offset, 1, max(1, min(_INFLATE_STEP, bytewise_from - offset))
            )
        ):
            raise TruncatedDataError("gzip member is cut off")
        try:
            part = decompressor.decompress(compressed)
        except zlib.error as error:
            raise CorruptDataError("gzip member is corrupt") from error
        offset += len(compressed) - len(decompressor.unused_data)
        yield part, offset


def _file_offset(file: _ReadBuffer, offset: int, inflated_bytes: int) -> int:
    """Return the file offset reached once the member at ``offset`` has produced ``inflated_bytes`` bytes of output."""
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    while inflated_bytes > 0 and (compressed := file.piece(offset, 1, _INFLATE_STEP)):
        inflated_bytes -= len(decompressor.decompress(compressed, inflated_bytes))
        offset += len(compressed) - len(decompressor.unconsumed_tail)
    return offset


def _buffer_inflated_parts(
    parts: Iterator[tuple[bytes, int]], read_bytes: int
) -> _ReadBuffer:
    """Wrap decompressed parts in a forward-only read buffer."""

    def read(offset: int, size: int) -> bytes:
        chunks = []
        for part, _ in parts:
            chunks.append(part)
            if (size := size - len(part)) <= 0:
                break
        return b"".join(chunks)

    return _ReadBuffer(read, read_bytes)


def _read_record(content: bytes, start: int, max_bytes: int) -> Record:
    if start + _LONGEST_START > len(content):
        raise TruncatedDataError("too few bytes for a record")
    if not (version := _VERSION_LINE.match(content, start)):
        raise CorruptDataError("no version line")
    if (header_end := content.find(RECORD_END, start, start + max_bytes)) < 0:
        raise (
            CorruptDataError(_TOO_LARGE)
            if len(content) - start > max_bytes
            else TruncatedDataError("header is cut off")
        )
    fields = _parse_fields(content[version.end() : header_end])
    block_start = header_end + len(RECORD_END)
    block_end = block_start + int(fields["content-length"])
    if block_end + len(RECORD_END) - start > max_bytes:
        raise CorruptDataError(_TOO_LARGE)
    if block_end + len(RECORD_END) > len(content):
        raise TruncatedDataError("block is cut off")
    if not content.startswith(RECORD_END, block_end):
        raise CorruptDataError("block does not end where its length says")
    block = content[block_start:block_end]
    if not _digest_matches(fields.get("warc-block-digest", ""), block):
        raise CorruptDataError("block digest differs")
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    http_head, _, payload = (
        block.partition(RECORD_END) if is_http else (b"", b"", block)
    )
    if _uses_payload_digest(fields) and not _digest_matches(
        fields.get("warc-payload-digest", ""), payload
    ):
        raise CorruptDataError("payload digest differs")
    return Record(start, block_end + len(RECORD_END), fields, http_head, payload)


def _parse_fields(header: bytes) -> dict[str, str]:
    """Parse header fields into a dict keyed by lowercase name.

    A duplicate mandatory field is rejected, since it indicates that a truncated header ran into the next one.
    """
    fields = {}
    for line in re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    ):
        name, colon, value = line.partition(":")
        name = name.lower()
        if (
            not colon
            or not _FIELD_NAME.fullmatch(name)
            or (name in fields and name in _MANDATORY_FIELDS)
        ):
            raise CorruptDataError("header is malformed")
        fields[name] = value.strip(" \t")
    if not all(map(fields.get, _MANDATORY_FIELDS)) or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise CorruptDataError("a mandatory field is missing or malformed")
    return fields


def _uses_payload_digest(fields: Mapping[str, str]) -> bool:
    return not (
        "warc-block-digest" in fields
        or fields["warc-type"] == "revisit"
        or "warc-truncated" in fields
    )


def _has_digest(fields: Mapping[str, str]) -> bool:
    """Return whether the record is validated against a digest with a supported algorithm."""
    digest_field = fields.get(
        "warc-payload-digest" if _uses_payload_digest(fields) else "warc-block-digest",
        "",
    )
    return digest_field.lower().partition(":")[0] in _DIGEST_ALGORITHMS


def _digest_matches(digest_field: str, content: bytes) -> bool:
    """Return whether a hex or Base32 digest matches the content. Unsupported algorithms always pass."""
    algorithm, _, expected = digest_field.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, content).digest()
    return expected == digest.hex() or expected.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
