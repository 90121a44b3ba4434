"""Test the binary format, index and round-trip behaviour of WARC bundles."""

import hashlib
import io
import re
import struct
from base64 import b32encode
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard
from pyspark.sql.functions import lit

from tests.comparing import open_duckdb
from tests.llm.corpus import to_multiset, prose
from zenithal.llm import queries, warc
from zenithal.llm.seekable import SeekableReader, SeekableWriter

SCHEMA = "page_id BIGINT, url STRING, html STRING"

# Synthetic pages, including one whose body and URL imitate WARC record headers.
PAGES = [
    *((n, f"http://example.org/{n}", prose(n % 25, 80)) for n in range(10, 70)),
    (1, None, None),
    (2, "", ""),
    (
        3,
        "http://example.org/é x\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0",
    ),
    (-4, "http://example.org/long", "😀" * 300_000),
    *[(5, "http://example.org/twice", "twice")] * 2,
    (6, "http://example.org/again", "twice"),
    (None, "http://example.org/unnamed", "twice"),
]


@pytest.fixture(scope="module")
def pages(spark):
    conflicting_columns = {
        name: lit(0) for name in ("payload", "content", "original", "refers_to")
    }
    return spark.createDataFrame(PAGES, SCHEMA).withColumns(conflicting_columns)


@pytest.fixture(scope="module")
def archive(pages, tmp_path_factory) -> str:
    archive_dir = str(tmp_path_factory.mktemp("warc"))
    warc.write_archive(pages, archive_dir, frame_bytes=3000, bundle_bytes=4000)
    return archive_dir


def expected_records(min_revisit_bytes: int = 0):
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        original_id = min(
            n
            for n, _, other in PAGES
            if n is not None and (other or "") == (html or "")
        )
        digest = b32encode(hashlib.sha1(payload).digest()).decode()
        if page_id in (None, original_id) or len(payload) < min_revisit_bytes:
            yield page_id, "response", payload, len(payload), digest, None
        else:
            yield page_id, "revisit", None, len(payload), digest, original_id


def collect_record_metadata(records) -> list:
    columns = (
        "page_id",
        "record_type",
        "payload",
        "payload_bytes",
        "payload_digest",
        "refers_to",
    )
    return records.select(*columns).collect()


def test_every_page_round_trips_as_response_or_revisit(spark, archive):
    records = warc.read_archive(spark, archive)
    assert to_multiset(collect_record_metadata(records)) == to_multiset(
        expected_records()
    )
    by_page = {row.page_id: row for row in records.collect()}
    assert by_page[6].refers_to_record == by_page[5].record_id
    assert by_page[1].url == warc.UNKNOWN_URL
    assert by_page[3].url == "http://example.org/%C3%A9%20x%0D%0AWARC-Type:%20revisit"


def test_deduplication_skips_small_payloads_and_works_without_broadcast_joins(
    spark, pages, tmp_path, nothing_fits_a_broadcast
):
    warc.write_archive(pages, str(tmp_path), least_revisit_bytes=6)
    assert to_multiset(
        collect_record_metadata(warc.read_archive(spark, str(tmp_path)))
    ) == to_multiset(expected_records(6))


def test_index_points_to_independent_frames_listed_in_seek_table(spark, archive):
    entries = warc.read_index(spark, archive).collect()
    assert (
        len({row.bundle for row in entries}) > 3
        and max(row.frame for row in entries) > 0
    )
    assert any(row.offset for row in entries)
    for entry in entries:
        content = Path(archive, "bundles", entry.bundle).read_bytes()
        n_frames, _, magic = struct.unpack("<IBI", content[-9:])
        seek_table = content[-17 - 8 * n_frames : -9]
        assert (magic, seek_table[:4]) == (0x8F92EAB1, bytes.fromhex("5e2a4d18"))
        sizes = list(struct.iter_unpack("<II", seek_table[8:]))
        start = sum(compressed_size for compressed_size, _ in sizes[: entry.frame])
        frame = zstandard.decompress(content[start : start + sizes[entry.frame][0]])
        assert len(frame) == sizes[entry.frame][1]
        header, body = frame[entry.offset : entry.offset + entry.length].split(
            b"\r\n\r\n", 1
        )
        assert header.startswith(b"WARC/1.1\r\n") and entry.record_id.encode() in header
        assert (
            body[int(re.search(rb"Content-Length: (\d+)", header)[1]) :] == b"\r\n\r\n"
        )
        stream = zstandard.ZstdDecompressor().stream_reader(
            content, read_across_frames=True
        )
        assert frame in io.BufferedReader(stream).read()


def test_fetches_individual_records_by_id(spark, archive):
    entries = warc.read_index(spark, archive).where("page_id IN (3, 20, 45)")
    fetched = warc.fetch_records(entries, archive)
    assert to_multiset(collect_record_metadata(fetched)) == to_multiset(
        r for r in expected_records() if r[0] in (3, 20, 45)
    )


def test_corruption_is_detected_and_isolated_to_its_frame():
    writer = SeekableWriter(frame_bytes=1)
    assert [writer.add(prose(n).encode()) for n in range(2)] == [(0, 0), (1, 0)]
    content = bytearray(writer.finish())
    # Deliberately corrupt a byte in the first frame.
    content[200] ^= 0xFF
    reader = SeekableReader(pa.BufferReader(content))
    assert reader.frame(1) == prose(1).encode()
    with pytest.raises(zstandard.ZstdError):
        reader.frame(0)
    with pytest.raises(ValueError, match="cut off"):
        SeekableReader(pa.BufferReader(content[:-1]))


def test_existing_archive_is_not_overwritten(pages, archive):
    with pytest.raises(FileExistsError):
        warc.write_archive(pages, archive)


def test_empty_input_writes_empty_archive(spark, pages, tmp_path):
    assert warc.write_archive(pages.limit(0), str(tmp_path)).isEmpty()
    assert warc.read_archive(spark, str(tmp_path)).isEmpty()


def test_query_matches_reference_sql(spark, pages, sample_dir, tmp_path):
    pages.where("page_id IS NOT NULL").toPandas().to_parquet(tmp_path / "pages.parquet")
    for data_dir in (sample_dir, str(tmp_path)):
        expected = open_duckdb(data_dir).sql(queries.ARCHIVED_PAGES_SQL)
        actual = queries.archive_pages(spark, data_dir)
        assert (actual.columns, to_multiset(actual.collect())) == (
            expected.columns,
            to_multiset(expected.fetchall()),
        )
