"""Store web pages as WARC 1.1 records in seekable Zstandard bundles, indexed by record id.

An archive is a folder containing `bundles/*.warc.zst` and the Parquet table `index`. The index is
committed last and references only complete bundles, so failed or retried tasks cannot corrupt it.
"""

import hashlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from zenithal.llm.blobs import BlobFolder, resolve_blob_folder, new_blob_folder
from zenithal.llm.seekable import SeekableReader, SeekableWriter
from zenithal.llm.tasks import limit_arrow_batch_bytes
from zenithal.operators.joins import LookupTable, repartition_evenly

FRAME_BYTES = 2**20
BUNDLE_BYTES = 64 * 2**20

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORDS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
    }
)

_BLANK_LINE = b"\r\n\r\n"


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    least_revisit_bytes: int = 0,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Write one record per row (`page_id`, `url`, `html`) to a new folder and return the index.

    Payloads of at least `least_revisit_bytes` are deduplicated: the page with the smallest id gets
    a response record and the others get revisit records. The index stores each record's bundle,
    frame, offset within the frame and length. Records are dated `captured_at` (default: now).

    Null html becomes an empty payload. A missing url is written as `UNKNOWN_URL`, and characters
    that are invalid in a header are percent-encoded. A page without an id is always a response.
    Duplicate rows produce duplicate records with the same id. Empty input produces an empty index.
    """
    spark = pages.sparkSession
    limit_arrow_batch_bytes(spark)
    bundles = new_blob_folder(spark, f"{folder}/bundles")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(_write_bundles, bundles, date, frame_bytes, bundle_bytes)
    index = _with_revisit_refs(pages, least_revisit_bytes).mapInArrow(
        write, from_arrow_schema(INDEX_SCHEMA)
    )
    index.write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive's index of record locations."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{folder}/index")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every record in an archive into a DataFrame with `RECORDS_SCHEMA`.

    Revisit records have a null `payload` and report the size and digest of the original payload.
    The read fails on a corrupt frame or a payload digest mismatch.
    """
    bundle_names = repartition_evenly(
        read_index(spark, folder).select("bundle").distinct(), "bundle"
    )
    read = partial(_read_bundles, resolve_blob_folder(spark, f"{folder}/bundles"))
    return bundle_names.mapInArrow(read, from_arrow_schema(RECORDS_SCHEMA))


def fetch_records(
    requested_ids: DataFrame, folder: str, key: str = "record_id"
) -> DataFrame:
    """Look up records by `record_id` (or `page_id`), reading only the frames that contain them."""
    spark = requested_ids.sparkSession
    locations = read_index(spark, folder).join(
        requested_ids.select(key), key, "left_semi"
    )
    sorted_locations = repartition_evenly(locations, "bundle").sortWithinPartitions(
        "bundle", "frame", "offset"
    )
    fetch = partial(
        _read_records_at_offsets, resolve_blob_folder(spark, f"{folder}/bundles")
    )
    return sorted_locations.mapInArrow(fetch, from_arrow_schema(RECORDS_SCHEMA))


def _with_revisit_refs(pages: DataFrame, least_revisit_bytes: int) -> DataFrame:
    """Add the `refers_to` column. Only digests are shuffled to find duplicate payloads."""
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    pages = pages.select(
        col("page_id").cast("long").alias("page_id"),
        col("url").cast("string").cast("binary").alias("url"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    duplicates = (
        pages.where(length("payload") >= least_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
        .where("original < last")
    )
    joined = LookupTable(duplicates.drop("last"), ["content"]).join(
        pages, "page_id", "left"
    )
    refers_to = "IF(page_id > original, original, NULL) AS refers_to"
    return joined.selectExpr("page_id", "url", "payload", refers_to)


def _write_bundles(
    bundles: BlobFolder,
    date: str,
    frame_bytes: int,
    bundle_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch.to_pylist())
    for first_page in pages:
        writer, index_rows = SeekableWriter(frame_bytes), []
        for page in chain([first_page], pages):
            record_id, record = _format_record(date=date, **page)
            frame, offset = writer.add(record)
            location = {"frame": frame, "offset": offset, "length": len(record)}
            index_rows.append(
                {"record_id": record_id, "page_id": page["page_id"], **location}
            )
            if len(writer.frames) >= bundle_bytes:
                break
        # Name the file by content hash so a retry with a different row order cannot overwrite it.
        content = writer.finish()
        checksum = hashlib.sha1(content).hexdigest()[:16]
        name = f"{TaskContext.get().partitionId():05}-{checksum}.warc.zst"
        bundles.write(name, content)
        yield pa.RecordBatch.from_pylist(
            [row | {"bundle": name} for row in index_rows], INDEX_SCHEMA
        )


def _format_record(
    page_id: int | None,
    url: bytes | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
) -> tuple[str, bytes]:
    digest = _digest(payload)
    is_revisit = refers_to is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    record_id = _record_id(date, page_id, digest)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=punctuation) if url else UNKNOWN_URL,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(date, refers_to, digest) if is_revisit else None,
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return record_id, _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _record_id(date: str, page_id: int | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{date}/{page_id}/{digest}').urn}>"


def _digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def _read_bundles(
    bundles: BlobFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for name in (name for batch in batches for name in batch["bundle"].to_pylist()):
        with bundles.open(name) as file:
            reader = SeekableReader(file)
            for frame_idx in range(reader.n_frames):
                frame, offset, records = reader.frame(frame_idx), 0, []
                while offset < len(frame):
                    record, offset = _parse_record(frame, offset)
                    records.append(record)
                yield pa.RecordBatch.from_pylist(records, RECORDS_SCHEMA)


def _read_records_at_offsets(
    bundles: BlobFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    locations = (location for batch in batches for location in batch.to_pylist())
    for name, bundle_locations in groupby(locations, itemgetter("bundle")):
        with bundles.open(name) as file:
            reader = SeekableReader(file)
            for frame_idx, frame_locations in groupby(
                bundle_locations, itemgetter("frame")
            ):
                frame = reader.frame(frame_idx)
                records = [
                    _parse_record(frame, location["offset"])[0]
                    for location in frame_locations
                ]
                yield pa.RecordBatch.from_pylist(records, RECORDS_SCHEMA)


def _parse_record(frame: bytes, offset: int) -> tuple[dict, int]:
    """Parse the record at `offset` and return it with the offset of the next record."""
    fields, block_offset = _parse_header(frame, offset)
    http_headers, payload_offset = _parse_header(frame, block_offset)
    end = block_offset + int(fields["Content-Length"])
    payload = frame[payload_offset:end] if fields["WARC-Type"] == "response" else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if payload is not None and _digest(payload) != digest:
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} does not match its digest."
        )
    page_ids = {
        name: int(value) for name, value in fields.items() if name.endswith("Page-ID")
    }
    record = {
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "page_id": page_ids.get("Page-ID"),
        "url": fields["WARC-Target-URI"],
        "payload": payload,
        "payload_bytes": (
            int(http_headers["Content-Length"]) if payload is None else len(payload)
        ),
        "payload_digest": digest,
        "refers_to": page_ids.get("Refers-To-Page-ID"),
        "refers_to_record": fields.get("WARC-Refers-To"),
    }
    return record, end + len(_BLANK_LINE)


def _parse_header(frame: bytes, offset: int) -> tuple[dict[str, str], int]:
    end = frame.index(_BLANK_LINE, offset)
    lines = frame[offset:end].decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines), end + len(_BLANK_LINE)
