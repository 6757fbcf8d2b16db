"""Read and write pages as WARC 1.1 records in seekable Zstandard bundles.

Each task groups its records into independent frames and ends every bundle with a seek table. A
Parquet index maps each record id to its bundle, frame and offset within the frame, so a lookup
reads a single frame. Payloads are deduplicated: duplicates are written as revisit records.

The index is the source of truth for an archive: every task attempt writes bundles under new names,
and Spark commits index rows only for successful attempts. A lost executor can leave an orphaned
bundle behind, but cannot corrupt the archive.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing
from datetime import UTC, datetime
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sievefold.functions.columns import column
from sievefold.llm.rows import text_as_bytes
from sievefold.llm.seekable import SeekableReader, SeekableWriter
from sievefold.session import broadcast_if_small, stored
from sievefold.sources.folders import qualify_path

MIN_REVISIT_BYTES = 100
FRAME_BYTES = 1 << 20
FRAMES_PER_BUNDLE = 4096
COMPRESSION_LEVEL = 3
READ_BYTES_PER_TASK = 512 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Non-alphanumeric characters that are allowed in a URI without percent-encoding.
URI_SAFE_CHARACTERS = "%:/?#[]@!$&'()*+,;="
BLANK_LINE = b"\r\n\r\n"

INDEX_SCHEMA = (
    "record_id string, url string, bundle string, frame int, offset long, length long"
)
RECORD_SCHEMA = """record_id string, record_type string, page_id string, url string, payload binary, payload_bytes long,
    payload_digest string, refers_to_record string, refers_to_page string"""


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    captured_at: datetime | None = None,
    frame_bytes: int = FRAME_BYTES,
    frames_per_bundle: int = FRAMES_PER_BUNDLE,
) -> DataFrame:
    """Write one record per page to a new archive and return its index. All executors must share `archive_dir`.

    The payload is the UTF-8 encoded HTML, or empty if null. Among pages with identical payloads of at
    least 100 bytes, the one with the smallest id (nulls last) is the response and the rest are revisits.
    Rows with the same id, URL and HTML produce the same record, written once per row. A null id or URL
    omits the corresponding header, and characters not allowed in a URI are percent-encoded. A record
    larger than `frame_bytes` is never split. Empty input produces an archive with no bundles.
    """
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    archive_dir, schema = qualify_path(
        pages.sparkSession, archive_dir
    ), to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = _build_frames(_iter_rows(batches), warc_date, frame_bytes)
        for first_frame in frames:
            bundle_name = f"{uuid.uuid4().hex}.warc.zst"
            with closing(
                SeekableWriter(
                    f"{archive_dir}/bundles/{bundle_name}", COMPRESSION_LEVEL
                )
            ) as writer:
                for content, entries in chain(
                    [first_frame], islice(frames, frames_per_bundle - 1)
                ):
                    location = {
                        "bundle": bundle_name,
                        "frame": writer.write_frame(content),
                    }
                    yield pa.RecordBatch.from_pylist(
                        [entry | location for entry in entries], schema
                    )

    _with_originals(pages, id_col, url_col, html_col).mapInArrow(
        write_partition, INDEX_SCHEMA
    ).write.parquet(f"{archive_dir}/index")
    return read_index(pages.sparkSession, archive_dir)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read an archive's index: each record's `bundle`, `frame`, and `offset` and `length` within the frame."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{archive_dir}/index")


def read_records(index: DataFrame, archive_dir: str) -> DataFrame:
    """Read the records for some or all rows of an archive's index, decompressing only the required frames.

    A response includes its `payload`, which is verified against its digest. A revisit has no payload,
    but includes the original's size and digest and the record and page it refers to. Page ids are strings.
    """
    archive_dir, schema = qualify_path(
        index.sparkSession, archive_dir
    ), to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle_name, bundle_entries in groupby(
            _iter_rows(batches), itemgetter("bundle")
        ):
            with closing(
                SeekableReader(f"{archive_dir}/bundles/{bundle_name}")
            ) as reader:
                for frame_index, entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    frame = reader.read_frame(frame_index)
                    records = [
                        _parse_record(
                            frame[entry["offset"] : entry["offset"] + entry["length"]]
                        )
                        for entry in entries
                    ]
                    yield pa.RecordBatch.from_pylist(records, schema)

    locations = index.select("bundle", "frame", "offset", "length")
    # Index rows are much smaller than their records, so size partitions by record bytes, not shuffle size.
    total_bytes = locations.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        index.sparkSession.sparkContext.defaultParallelism,
        total_bytes // READ_BYTES_PER_TASK,
    )
    sorted_locations = locations.repartition(
        num_partitions, "bundle", "frame"
    ).sortWithinPartitions(*locations.columns)
    return sorted_locations.mapInArrow(read_partition, RECORD_SCHEMA)


def _with_originals(
    pages: DataFrame, id_col: str, url_col: str, html_col: str
) -> DataFrame:
    """Add each page's record id and digest, plus the `original` record id for duplicated payloads."""
    records = (
        pages.select(
            column(id_col).alias("id"),
            column(url_col).cast("string").alias("url"),
            text_as_bytes(html_col),
        )
        .withColumn("digest", F.sha2("data", 256))
        .withColumn(
            "record_id", _name_based_uuid(F.to_json(F.struct("id", "url", "digest")))
        )
    )
    sort_key = F.struct(F.col("id").isNull().alias("unnamed"), "id", "record_id")
    originals = (
        records.where(F.length("data") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min(sort_key).alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
        .selectExpr(
            "digest",
            "string(original.id) AS original_page",
            "original.record_id AS original",
        )
    )
    joined = records.join(
        broadcast_if_small(stored(originals, "shared-payloads")), "digest", "left"
    )
    return joined.withColumn("id", F.col("id").cast("string"))


def _name_based_uuid(name: Column) -> Column:
    """Format the MD5 hash of `name` as a version 3 UUID."""
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _build_frames(
    pages: Iterable[dict], warc_date: str, frame_bytes: int
) -> Iterator[tuple[bytearray, list[dict]]]:
    """Yield the content of each frame with the index entries of its records."""
    content, entries = bytearray(), []
    for page in pages:
        record = _serialize_record(page, warc_date)
        entries.append(
            dict(
                record_id=page["record_id"],
                url=page["url"],
                offset=len(content),
                length=len(record),
            )
        )
        content += record
        if len(content) >= frame_bytes:
            yield content, entries
            content, entries = bytearray(), []
    if entries:
        yield content, entries


def _serialize_record(page: dict, warc_date: str) -> bytes:
    is_revisit = page["original"] not in (None, page["record_id"])
    block = _serialize_headers(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": len(page["data"]),
        },
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": page["url"] and quote(page["url"], URI_SAFE_CHARACTERS),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Source-Page-ID": page["id"] and quote(page["id"]),
    }
    if is_revisit:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = f"<{page['original']}>"
        headers["Refers-To-Page-ID"] = page["original_page"] and quote(
            page["original_page"]
        )
    else:
        block += page["data"]
    headers |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return b"".join([_serialize_headers("WARC/1.1", headers), block, BLANK_LINE])


def _serialize_headers(start_line: str, headers: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE


def _fields(raw_headers: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:])


def _parse_record(record: bytes) -> dict:
    raw_warc_headers, raw_http_headers, body = record.split(BLANK_LINE, 2)
    warc_headers = _fields(raw_warc_headers)
    http_headers = _fields(raw_http_headers)
    digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha256:")
    payload = None
    if warc_headers["WARC-Type"] == "response":
        payload = body[
            : int(warc_headers["Content-Length"])
            - len(raw_http_headers)
            - len(BLANK_LINE)
        ]
        if hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(
                f"the payload of record {warc_headers['WARC-Record-ID']} does not match its digest"
            )
    page_id, original_record_id, original_page_id = map(
        warc_headers.get, ("Source-Page-ID", "WARC-Refers-To", "Refers-To-Page-ID")
    )
    return {
        "record_id": warc_headers["WARC-Record-ID"].strip("<>"),
        "record_type": warc_headers["WARC-Type"],
        "page_id": page_id and unquote(page_id),
        "url": warc_headers.get("WARC-Target-URI"),
        "payload": payload,
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": digest,
        "refers_to_record": original_record_id and original_record_id.strip("<>"),
        "refers_to_page": original_page_id and unquote(original_page_id),
    }
