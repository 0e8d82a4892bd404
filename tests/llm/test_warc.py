"""Test WARC round trips and record recovery from deliberately corrupted archives."""

import gzip
import random
import tracemalloc
import zlib
from io import BytesIO
from itertools import accumulate, pairwise

import pytest

from nearpass.llm import warc
from nearpass.llm.warc import (
    quarantined_gaps,
    resolve_revisits,
    scan_archives,
    valid_records,
    write_archives,
)
from nearpass.llm.warc_records import (
    Gap,
    Record,
    build_record,
    gzip_member,
    recover_records,
)
from tests.llm.corpora import SCHEMAS, random_text
from tests.tables import make_df, collect_sorted_tuples

LIMIT = 1 << 20


def record(number, block=None):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{number}>",
        "WARC-Date": "2026-01-01T00:00:00Z",
    }
    return build_record(fields, block or random_text(number, 40).encode())


def scan_entries(content, limit=LIMIT):
    """Return the archive's entries, asserting that they do not depend on the read buffer size."""
    entries, *other_scans = (
        list(recover_records(BytesIO(content), limit, size))
        for size in (len(content), 1, 97)
    )
    assert other_scans == [entries] * 2
    return entries


def numbers(entries):
    return [
        int(entry.fields["warc-record-id"][10:-1])
        for entry in entries
        if isinstance(entry, Record)
    ]


def test_round_trip_preserves_payloads(spark, tmp_path):
    nested_record = record(0).decode()
    large_text = "é" * 9_000_000
    texts = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        nested_record,
        "\0\r\n\r\n",
        large_text,
        large_text,
    ]
    pages_df = make_df(
        spark,
        SCHEMAS["pages"],
        [(n, "http://a.example/\r\nX: y", text) for n, text in enumerate(texts)],
    )
    write_archives(pages_df, str(tmp_path / "out"), records_per_file=3)
    result_df = resolve_revisits(
        valid_records(scan_archives(spark, str(tmp_path / "out")))
    )
    assert collect_sorted_tuples(result_df, "page_id", "payload") == [
        (n, (text or "").encode()) for n, text in enumerate(texts)
    ]
    assert collect_sorted_tuples(
        result_df.filter("record_type = 'revisit'"), "page_id", "refers_to"
    ) == [(5, 4), (9, 8)]
    assert collect_sorted_tuples(result_df.select("url").distinct()) == [
        ("http://a.example/%0D%0AX:%20y",)
    ]
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in (tmp_path / "out").glob("part-*")
    )
    assert [type(entry) for entry in scan_entries(decompressed, len(decompressed))] == [
        Record
    ] * len(texts)


@pytest.mark.parametrize("compressed", [False, True])
@pytest.mark.parametrize("seed", range(25))
def test_recovery_skips_only_corrupt_records(compressed, seed):
    rng = random.Random(seed)
    chunks = [gzip_member(record(n), 6) if compressed else record(n) for n in range(12)]
    corrupt_ids = sorted(
        rng.sample(range(0, 12, 2), 3) if seed % 2 else rng.sample(range(1, 12, 2), 3)
    )
    for record_id in corrupt_ids:
        chunk = chunks[record_id]
        offset = len(chunks[record_id]) - rng.randrange(12, 100)
        bit_flipped = (
            chunk[:offset] + bytes([chunk[offset] ^ 0x55]) + chunk[offset + 1 :]
        )
        truncated = chunk[: rng.randrange(1, offset)]
        missing_prefix = chunk[rng.randrange(1, offset) :]
        chunks[record_id] = rng.choice(
            [
                bit_flipped,
                truncated,
                missing_prefix,
                b"\x1f\x8b\x08 WARC/1.0\r\n" + rng.randbytes(99),
            ]
        )
    entries = scan_entries(b"".join(chunks))
    offsets = [0, *accumulate(map(len, chunks))]
    assert numbers(entries) == [
        record_id for record_id in range(12) if record_id not in corrupt_ids
    ]
    assert [entry[:2] for entry in entries] == list(pairwise(offsets))


def test_reads_third_party_records():
    # The digest is the Base32-encoded SHA-1 of "abc", and the date header is folded over two lines.
    header = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test:1>\r\nWARC-Date:\r\n 2020-01-01\r\n"
    digest = b"WARC-Payload-Digest: sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5\r\n"
    external_record = header + digest + b"Content-Length: 3\r\n\r\nabc\r\n\r\n"
    assert numbers(
        scan_entries(gzip.compress(external_record + record(2)) + record(3))
    ) == [1, 2, 3]
    assert scan_entries(external_record.replace(b"abc", b"abd")) == [
        Gap(0, len(external_record), "payload digest differs")
    ]


def test_gzip_bomb_is_quarantined():
    gzip_bomb = gzip_member(record(1, bytes(2 * LIMIT)), 6)
    gap, recovered = scan_entries(gzip_bomb + record(2))
    assert gap == Gap(0, len(gzip_bomb), "gzip member is too large") and numbers(
        [recovered]
    ) == [2]


@pytest.mark.parametrize("damaged", [0, 2, 4])
def test_corrupt_record_does_not_affect_others_in_same_member(damaged):
    # Inject an invalid digest into one record.
    chunks = [
        record(n).replace(b"sha256:", b"sha256:0") if n == damaged else record(n)
        for n in range(5)
    ]
    member = gzip_member(b"".join(chunks), 6)
    entries = scan_entries(member + record(5))
    assert numbers(entries) == [n for n in range(6) if n != damaged]
    assert len(entries) == 6 and entries[damaged] == Gap(
        0, len(member), "block digest differs"
    )


def test_size_limit_applies_per_record_not_per_member():
    chunks = [record(n) for n in range(50)]
    limit = max(map(len, chunks))
    assert [
        type(entry) for entry in scan_entries(gzip_member(b"".join(chunks), 6), limit)
    ] == [Record] * 50
    member = gzip_member(
        b"".join([*chunks[:20], record(99, bytes(limit)), *chunks[20:]]), 6
    )
    entries = scan_entries(member, limit)
    assert numbers(entries) == list(range(50)) and entries[20] == Gap(
        0, len(member), "record is too large"
    )


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize("into_next", [0, 70])
@pytest.mark.parametrize("is_followed", [False, True])
def test_truncated_member_yields_each_complete_record_once(
    level, into_next, is_followed
):
    # Simulate truncation by never finalizing the gzip member.
    compressor = zlib.compressobj(level, wbits=31)
    truncated = compressor.compress(
        b"".join(map(record, range(5))) + record(99)[:into_next]
    )
    truncated += compressor.flush(zlib.Z_SYNC_FLUSH)
    entries = scan_entries(truncated + gzip_member(record(5), 6) * is_followed)
    assert numbers(entries) == list(range(5 + is_followed))
    assert [entry[:2] for entry in entries if isinstance(entry, Gap)] == [
        (0, len(truncated))
    ]


def test_recovers_members_after_truncated_uncompressed_block():
    # Deliberately truncate the member inside an uncompressed block.
    truncated = gzip_member(record(0) + record(99, bytes(5000)), 0)[:-4000]
    assert numbers(scan_entries(truncated + gzip_member(record(1), 6) + record(2))) == [
        0,
        1,
        2,
    ]


def test_checksum_mismatch_keeps_only_digest_verified_records():
    def make_corrupt_member(content):
        # Zero out the gzip trailer to invalidate the checksum.
        return gzip_member(content, 6)[:-8] + bytes(8)

    member = make_corrupt_member(
        record(0) + record(1).replace(b"WARC-Block-Digest", b"Note") + record(2)
    )
    *recovered, gap = scan_entries(member)
    assert numbers(recovered) == [0, 2] and gap == Gap(
        0, len(member), "gzip member is corrupt"
    )
    assert numbers(scan_entries(make_corrupt_member(record(0)))) == []


def test_large_member_is_read_with_bounded_memory():
    stream = BytesIO(
        gzip_member(record(1, random.Random(0).randbytes(50_000)) * 200, 1)
    )
    tracemalloc.start()
    try:
        record_count = sum(
            isinstance(entry, Record)
            for entry in recover_records(stream, LIMIT, read_bytes=1 << 16)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert record_count == 200 and peak_bytes < 2 * LIMIT


def test_large_file_is_read_lazily():
    stream = BytesIO(gzip_member(record(1), 6) * 10_000)
    assert (
        numbers([next(recover_records(stream, LIMIT, read_bytes=1000))]) == [1]
        and stream.tell() == 1000
    )


@pytest.mark.parametrize("streamed", [True, False])
def test_gaps_are_reported_with_file_path_and_byte_range(
    spark, tmp_path, monkeypatch, streamed
):
    if not streamed:
        monkeypatch.setattr(warc, "_is_reachable", lambda path: False)
    first = gzip_member(record(1), 6)
    second = gzip_member(record(2), 6)
    (tmp_path / "a %20.warc.gz").write_bytes(first + b"junk" + second + first[:50])
    entries_df = scan_archives(spark, str(tmp_path))
    end_offset = len(first + second) + 4
    assert (
        "content" in entries_df._jdf.queryExecution().executedPlan().toString()
    ) != streamed
    assert collect_sorted_tuples(valid_records(entries_df), "record_id") == [
        ("<urn:test:1>",),
        ("<urn:test:2>",),
    ]
    assert collect_sorted_tuples(quarantined_gaps(entries_df)) == [
        (
            f"file:{tmp_path}/a %20.warc.gz",
            len(first),
            len(first) + 4,
            "no version line",
        ),
        (
            f"file:{tmp_path}/a %20.warc.gz",
            end_offset,
            end_offset + 50,
            "gzip member is cut off",
        ),
    ]
