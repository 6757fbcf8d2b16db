import hashlib
import struct

import pytest
import zstandard
from pyspark.errors import PythonException

from sievefold.llm import queries
from sievefold.llm.warc import read_index, read_records, write_archive
from tests.llm.corpus import assert_same_rows, generate_text, read_sample_rows, table

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic test data, including a payload that mimics a WARC record and a URL that attempts header injection.
PAGES = [
    (10, "http://a.test/10", "é" * 50),
    (9, "http://a.test/9", "é" * 50),
    (None, None, "é" * 50),
    (3, "http://a.test/x y\r\nWARC-Type: revisit", "x" * 99),
    (4, "", "x" * 99),
    (5, None, None),
    (6, "http://a.test/6", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 9),
    (7, "http://a.test/7", generate_text(50_000, 7)),
    (7, "http://a.test/7", generate_text(50_000, 7)),
]


def reference_records(pages):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = min(
            i
            for i, _, other_html in pages
            if (other_html or "") == (html or "") and i is not None
        )
        type_and_ref = (
            ("revisit", canonical_id)
            if len(payload) >= 100 and page_id != canonical_id
            else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref


@pytest.fixture
def archive(spark, tmp_path):
    archive_dir = tmp_path / "an archive"
    write_archive(
        table(spark, PAGES, PAGE_SCHEMA).coalesce(1),
        f"file:{archive_dir}",
        frame_bytes=900,
        frames_per_bundle=2,
    )
    return archive_dir


def test_sample_and_edge_case_pages_round_trip(spark, medium_tables, tmp_path):
    pages = read_sample_rows(medium_tables, "pages", "page_id", "url", "html")
    assert_same_rows(
        queries.archived_pages(spark, medium_tables), reference_records(pages)
    )
    table(spark, PAGES, PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert_same_rows(
        queries.archived_pages(spark, str(tmp_path), f"{tmp_path}/archive"),
        reference_records(PAGES),
    )


def test_bundles_are_standard_warc_with_trailing_seek_table(spark, archive):
    index_rows = read_index(spark, str(archive)).collect()
    record_count = 0
    for bundle in (archive / "bundles").iterdir():
        data = bundle.read_bytes()
        frame_count, flags, magic = struct.unpack("<IBI", data[-9:])
        assert (flags, magic, frame_count <= 2) == (0, 0x8F92EAB1, True)
        frames, remaining = [], data
        for compressed_size, decompressed_size in struct.iter_unpack(
            "<II", data[-9 - 8 * frame_count : -9]
        ):
            frames.append(zstandard.decompress(remaining[:compressed_size]))
            remaining = remaining[compressed_size:]
            assert len(frames[-1]) == decompressed_size
        assert struct.unpack("<II", remaining[:8]) == (0x184D2A5E, len(remaining) - 8)
        for entry in (entry for entry in index_rows if entry.bundle == bundle.name):
            assert (
                f"WARC-Record-ID: <{entry.record_id}>".encode()
                in frames[entry.frame][entry.offset :][:120]
            )

        stream = (
            zstandard.ZstdDecompressor()
            .stream_reader(data, read_across_frames=True)
            .read()
        )
        while stream:
            header, _, stream = stream.partition(b"\r\n\r\n")
            content_length = int(header.rpartition(b"Content-Length: ")[2])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and header.count(b"\r\nWARC-Type") == 1
            )
            assert stream[content_length : content_length + 4] == b"\r\n\r\n"
            stream = stream[content_length + 4 :]
            record_count = record_count + 1
    assert record_count == len(PAGES)


def test_reads_single_record_despite_corrupt_frames_and_orphaned_bundles(
    spark, archive
):
    index_df = read_index(spark, str(archive))
    target_entry = index_df.filter("frame = 1").first()
    with (archive / "bundles" / target_entry.bundle).open("r+b") as bundle:
        bundle.write(bytes(30))
    (archive / "bundles" / "left-by-a-lost-executor.warc.zst").write_bytes(b"\x28\xb5")
    (record,) = read_records(
        index_df.filter(index_df.record_id == target_entry.record_id).filter(
            "frame = 1"
        ),
        str(archive),
    ).head(1)
    assert record.record_id == target_entry.record_id
    with pytest.raises(PythonException):
        read_records(index_df, str(archive)).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    index_df = write_archive(table(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert read_records(index_df, str(tmp_path)).collect() == []
