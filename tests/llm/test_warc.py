"""Tests that WARC archives are valid seekable Zstandard files and round-trip losslessly."""

import base64
import hashlib
import io
import struct

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cohortline.llm.queries import archive_pages
from cohortline.llm.seekable import SeekableReader, SeekableWriter
from cohortline.llm.warc import WarcArchive, resolve_revisits
from cohortline.operators.skew import HEAVY_ROWS_SETTING
from tests.llm.texts import make_arrow_table, make_random_text, read_parquet_rows
from tests.support.compare import assert_rows_equal

# Synthetic pages, including a payload that mimics a WARC record and a URL with an injected header.
PAGES = [
    (5, "http://example.com/a", "<p>é</p>"),
    (2, "http://example.com/b\r\nWARC-Type: revisit", "<p>é</p>"),
    (9, None, "<p>é</p>"),
    (4, "http://example.com/ü", None),
    (6, "", ""),
    (7, "http://example.com/c", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (8, "http://example.com/long", make_random_text("page", 200_000)),
    *[
        (page_id, "http://example.com/d", make_random_text(page_id, 100))
        for page_id in range(100, 200)
    ],
]


def make_pages_df(spark, rows):
    table = make_arrow_table(
        rows, page_id=pa.int64(), url=pa.string(), html=pa.string()
    )
    return spark.createDataFrame(table).withColumns(
        {"payload": F.lit(1), "original": F.lit(2)}
    )


def build_warc_archive(records):
    buffer = io.BytesIO()
    writer = SeekableWriter(buffer, frame_bytes=100, level=3)
    positions = [writer.add(record) for record in records]
    writer.finish()
    return buffer.getvalue(), positions


def test_bundle_follows_seekable_format():
    records = [bytes([i]) * 60 for i in range(5)]
    content, positions = build_warc_archive(records)
    assert positions == [(0, 0), (0, 60), (1, 0), (1, 60), (2, 0)]
    assert content[-9:] == bytes.fromhex("03000000 80 b1ea928f")
    assert content[-53:-45] == bytes.fromhex("5e2a4d18") + struct.pack("<I", 45)
    reader = zstandard.ZstdDecompressor().stream_reader(
        content, read_across_frames=True
    )
    assert reader.read() == b"".join(records)


def test_detects_corruption_and_reads_intact_frames():
    content, _ = build_warc_archive([b"a" * 100, b"b" * 100])
    # Deliberately corrupt the first frame.
    reader = SeekableReader(io.BytesIO(content.replace(b"a", b"c", 1)))
    assert (len(reader), reader.frame(1)) == (2, b"b" * 100)
    with pytest.raises(ValueError, match="frame 0"):
        reader.frame(0)
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(io.BytesIO(content[:-1]))


@pytest.mark.parametrize(
    "least, revisits", [(0, {5: 2, 9: 2, 6: 4}), (9, {5: 2, 9: 2}), (10, {})]
)
def test_round_trip(spark, tmp_path, least, revisits):
    archive = WarcArchive(str(tmp_path / "an archive"), frame_bytes=2_000)
    archive.write(
        make_pages_df(spark, [*PAGES, PAGES[0], (None, None, "no id")]),
        min_revisit_bytes=least,
    )
    records_df = resolve_revisits(archive.fetch(archive.index(spark)), "payload")
    expected = [
        (
            page_id,
            "revisit" if page_id in revisits else "response",
            revisits.get(page_id),
            html or "",
        )
        for page_id, _, html in PAGES
    ]
    html = F.col("payload").cast("string")
    assert_rows_equal(
        records_df.select("page_id", "record_type", "refers_to", html), expected
    )


def test_fetches_selected_records_ignoring_orphan_files(spark, tmp_path):
    archive = WarcArchive(tmp_path.as_uri())
    archive.write(make_pages_df(spark, PAGES))
    (tmp_path / "bundles" / "unfinished.warc.zst").write_bytes(b"half a frame")
    records_df = archive.fetch(archive.index(spark).filter("page_id IN (2, 4, 9)"))
    expected = [
        ("http://example.com/b%0D%0AWARC-Type:%20revisit", "<p>é</p>".encode()),
        ("http://example.com/%C3%BC", b""),
        ("urn:page:9", b""),
    ]
    assert_rows_equal(records_df.select("url", "payload"), expected)
    with pytest.raises(AnalysisException, match="already exists"):
        archive.write(make_pages_df(spark, PAGES[:1]))


def test_deduplicates_skewed_payload(spark, tmp_path, configure):
    configure(HEAVY_ROWS_SETTING, 20)
    archive = WarcArchive(str(tmp_path))
    archive.write(
        make_pages_df(
            spark, [(n, None, "Not found" if n else "Welcome") for n in range(300)]
        )
    )
    records_df = resolve_revisits(archive.fetch(archive.index(spark)), "payload")
    expected = [(None, b"Welcome", 1), (None, b"Not found", 1), (1, b"Not found", 298)]
    assert_rows_equal(records_df.groupBy("refers_to", "payload").count(), expected)


def test_empty_table(spark, tmp_path):
    archive = WarcArchive(str(tmp_path))
    archive.write(make_pages_df(spark, []))
    assert (
        resolve_revisits(archive.fetch(archive.index(spark)), "payload").collect() == []
    )


def test_query_returns_metadata_for_every_page(spark, small_dir):
    first_id_by_html, expected = {}, []
    for page_id, html in sorted(
        read_parquet_rows(small_dir, "pages", "page_id", "html")
    ):
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        first_id = first_id_by_html.setdefault(html, page_id)
        record_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append((page_id, len(html.encode()), digest, *record_fields))
    assert_rows_equal(archive_pages(spark, small_dir), expected)
