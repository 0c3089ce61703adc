"""WARC archives are valid, use per-record dictionary compression and round-trip their contents."""

import hashlib
import random
import struct
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from scoreloom.llm.definitions import ARCHIVE_ROUND_TRIP_SQL
from scoreloom.llm.queries import archive_round_trip
from scoreloom.llm.warc import summarise_payloads, read_archives, write_archives
from scoreloom.llm.warc_format import iter_archive_records
from scoreloom.operators import joins
from tests.llm.corpus import (
    assert_matches_duckdb,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows

# Synthetic payload that mimics a WARC record boundary.
FAKE_WARC_HEADER = b"\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\xff\x00"


def pages(spark, rows):
    return with_clashing_columns(
        table(spark, "page_id long, url string, payload binary", rows)
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [joins.BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_edge_case_pages_round_trip(spark, tmp_path, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    at_threshold = "é".encode() * 50
    below_threshold = b"x" * 99
    large_payload = (
        random.Random(0).randbytes(1 << 20)
        + bytes(1 << 20)
        + generate_text(0, 200_000).encode()
    )
    cases = [
        ((9, "http://a.example/9", at_threshold), ("http://a.example/9", 2)),
        ((2, None, at_threshold), (None, None)),
        ((2, None, at_threshold), (None, None)),
        ((5, "", at_threshold), (None, 2)),
        ((None, "http://a.example/ü", at_threshold), ("http://a.example/ü", None)),
        (
            (3, "http://a.example/\r\nPage-ID: 1", below_threshold),
            ("http://a.example/%0D%0APage-ID:%201", None),
        ),
        *(
            ((n, "u", payload), ("u", None))
            for n, payload in enumerate(
                [below_threshold, None, b"", FAKE_WARC_HEADER, large_payload], 10
            )
        ),
    ]
    write_archives(pages(spark, [page for page, _ in cases]), f"{tmp_path}/crawl")
    records_df = read_archives(spark, f"{tmp_path}/crawl")

    expected_contents, expected_summaries = [], []
    for (page_id, _, payload), (url, refers_to) in cases:
        payload, record_type = payload or b"", "revisit" if refers_to else "response"
        expected_contents.append((page_id, url, None if refers_to else payload))
        expected_summaries.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                record_type,
                refers_to,
            )
        )
    assert_same_rows(
        records_df.select("page_id", "url", "payload").collect(), expected_contents
    )
    assert_same_rows(summarise_payloads(records_df).collect(), expected_summaries)


def test_each_record_decompresses_independently_with_archive_dictionary(
    spark, sample_dir, tmp_path
):
    crawl_df = spark.read.parquet(f"{sample_dir}/pages.parquet").withColumn(
        "payload", col("html")
    )
    write_archives(
        crawl_df,
        f"{tmp_path}/crawl",
        fetched_at=datetime(2025, 7, 3, tzinfo=UTC),
        archive_bytes=50_000,
    )
    archives = {
        f"file:{path}": path.read_bytes()
        for path in (tmp_path / "crawl").glob("*.warc.zst")
    }
    html_by_id = {row.page_id: row.html for row in crawl_df.collect()}
    bytes_with_dict = bytes_without_dict = 0
    for row in read_archives(spark, f"{tmp_path}/crawl").collect():
        content = archives[row.archive]
        magic, size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + size])
        frame = content[row.offset :][: row.length]
        assert (
            magic == 0x184D2A5D
            and zstandard.get_frame_parameters(frame).dict_id
            == dictionary.dict_id()
            != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        header, _, block = record.removesuffix(b"\r\n\r\n").partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
            b"Content-Length: %d" % len(block)
        )
        assert b"WARC-Date: 2025-07-03T00:00:00Z" in header and block.endswith(
            html_by_id.pop(row.page_id).encode()
        )
        bytes_with_dict += len(frame)
        bytes_without_dict += len(zstandard.compress(record))
    assert (
        len(archives) > 2
        and not html_by_id
        and bytes_with_dict < 0.85 * bytes_without_dict
    )


def test_raises_on_truncated_or_corrupt_archive(spark, tmp_path):
    write_archives(
        pages(spark, [(1, "u", generate_text(1, 500).encode())]), f"{tmp_path}/crawl"
    )
    (content,) = (path.read_bytes() for path in (tmp_path / "crawl").glob("*.warc.zst"))
    with pytest.raises(ValueError, match="ends within a frame"):
        list(iter_archive_records(memoryview(content[:-50])))
    with pytest.raises(zstandard.ZstdError):
        list(
            iter_archive_records(
                memoryview(content[:-50] + bytes([content[-50] ^ 1]) + content[-49:])
            )
        )


def test_empty_input_writes_no_records_and_existing_path_raises(spark, tmp_path):
    write_archives(pages(spark, []), f"{tmp_path}/crawl")
    assert summarise_payloads(read_archives(spark, f"{tmp_path}/crawl")).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(pages(spark, []), f"{tmp_path}/crawl")


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_duckdb(
        archive_round_trip(spark, sample_dir),
        sample_dir,
        "pages",
        ARCHIVE_ROUND_TRIP_SQL,
    )
