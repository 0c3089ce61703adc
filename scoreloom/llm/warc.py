"""Read and write dictionary-compressed WARC archives."""

from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    sha2,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scoreloom.llm.batches import (
    SLICE_BYTES,
    buffer_batches,
    num_partitions_for,
    chunk_by_size,
)
from scoreloom.llm.warc_format import (
    DICTIONARY_MAGIC,
    iter_archive_records,
    parse_record,
    record_bytes,
    build_skippable_frame,
)
from scoreloom.operators.joins import broadcast_if_small, lookup
from scoreloom.sources.files import SharedPath, checkpoint_to_shared_storage

ARCHIVE_SUFFIX = ".warc.zst"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary,"
    " archive string, offset long, length long"
)

# Zstandard dictionary training needs a minimum number of samples and gains little from the tail of a long sample.
_MIN_SAMPLES = 16
_SAMPLE_BYTES = 16 << 10


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    fetched_at: datetime | None = None,
    content_type: str = "text/html; charset=utf-8",
    dictionary_bytes: int = 112_640,
    dictionary_records: int = 2000,
    archive_bytes: int = 64 << 20,
    level: int = 3,
) -> None:
    """Write one record per row (`page_id`, `url`, and a text or binary `payload`) to archives in a new directory.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest ID becomes a
    response record and the rest become revisit records that refer to it. A dictionary of up to `dictionary_bytes`
    is trained on about `dictionary_records` records and written at the start of every archive. Output rolls over
    to a new archive once the current one reaches `archive_bytes`.

    Null payloads are written as empty, and null or empty URLs as `PLACEHOLDER_URL`. Spaces and control characters
    in URLs are percent-encoded. Duplicate rows produce duplicate records of the same type. A page with a null ID
    is written as a response and is never referenced. Empty input produces a directory with no archives.
    """
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    encode_record = partial(record_bytes, date=date, content_type=content_type)
    payload = coalesce(col("payload").cast("binary"), lit(b""))
    typed = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
    )
    hashed_pages = typed.withColumn("digest", sha2("payload", 256))
    digests = checkpoint_to_shared_storage(
        hashed_pages.select("page_id", "digest", F.length("payload").alias("size"))
    )
    dictionary = _train_dictionary(
        hashed_pages,
        digests.count(),
        encode_record,
        dictionary_records,
        dictionary_bytes,
    )

    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(
            level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        rows = (row for batch in batches for row in batch.to_pylist())
        for frames in chunk_by_size(
            (compressor.compress(encode_record(row)) for row in rows),
            len,
            archive_bytes,
        ):
            yield pa.record_batch(
                {
                    "archive": [
                        b"".join(
                            [
                                build_skippable_frame(dictionary, DICTIONARY_MAGIC),
                                *frames,
                            ]
                        )
                    ]
                }
            )

    revisits = broadcast_if_small(
        _find_revisits(digests, min_revisit_bytes), row_bytes=128
    )
    archives = hashed_pages.join(revisits, ["page_id", "digest"], "left").mapInArrow(
        compress, "archive binary"
    )
    # The text sink writes bytes unchanged, works on every file system and discards output from failed task attempts.
    # It appends a separator to each row, so use an empty skippable frame as the separator to keep the archive valid.
    writer = archives.select(col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(
        output_dir, compression="none", lineSep=build_skippable_frame(b"").decode()
    )
    output_path = SharedPath(pages.sparkSession, output_dir)
    for name in output_path.names():
        if (output_path / name).stamp().length:
            (output_path / name).move_to(
                output_path / (name.removesuffix(".txt") + ARCHIVE_SUFFIX)
            )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of archives into a DataFrame with `RECORD_SCHEMA`.

    `archive`, `offset` and `length` locate each record's frame. Only response records have a `payload`. Tasks load
    entire archives into memory, so no archive may exceed 2 GB.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            parse_record(record) | {"archive": path, "offset": offset, "length": length}
            for batch in buffer_batches(batches)
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            )
            for offset, length, record in iter_archive_records(
                memoryview(content.as_buffer())
            )
        )
        for chunk in chunk_by_size(
            records, lambda record: 256 + len(record["payload"] or b""), SLICE_BYTES
        ):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{ARCHIVE_SUFFIX}")
        .load(input_dir)
    )
    return files.select("path", "content").mapInArrow(parse, RECORD_SCHEMA)


def summarise_payloads(records: DataFrame) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to` for each record.

    The length and digest are computed from the archived payload; revisits use that of the referenced response.
    Both are null if the response is missing or its payload does not match the record's declared digest.
    """
    payload_stats = checkpoint_to_shared_storage(
        records.select(
            "page_id",
            "record_type",
            "refers_to",
            coalesce("refers_to", "page_id", lit(0)).alias("holder"),
            col("payload_digest").alias("stated"),
            F.length("payload").cast("long").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
        )
    )
    stat_cols = ["payload_bytes", "payload_digest"]
    verified = payload_stats.where(col("stated") == col("payload_digest")).select(
        "holder", "stated", *stat_cols
    )
    resolved = lookup(
        payload_stats.drop(*stat_cols),
        verified.distinct(),
        ["holder", "stated"],
        "left",
    )
    return resolved.select("page_id", *stat_cols, "record_type", "refers_to")


def _find_revisits(digests: DataFrame, min_bytes: int) -> DataFrame:
    """Find pages that duplicate another's payload. They are joined back by ID to avoid skew from common payloads."""
    eligible = digests.where(col("size") >= min_bytes).drop("size")
    originals = (
        eligible.groupBy("digest")
        .agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
        .where(col("last") > col("refers_to"))
    )
    return (
        lookup(eligible, originals.drop("last"), ["digest"])
        .where(col("page_id") > col("refers_to"))
        .distinct()
    )


def _train_dictionary(
    pages: DataFrame,
    page_count: int,
    encode_record: Callable[[dict], bytes],
    num_samples: int,
    dictionary_bytes: int,
) -> bytes:
    sampled = pages.where(
        pmod(xxhash64("page_id", "url"), lit(max(1, page_count))) < num_samples
    ).select(
        "page_id",
        "digest",
        *(substring(name, 1, _SAMPLE_BYTES).alias(name) for name in ("url", "payload")),
    )
    empty_page = {
        "page_id": None,
        "digest": "",
        "url": None,
        "payload": b"",
        "refers_to": None,
    }
    samples = sorted(
        encode_record(empty_page | page)
        for page in sampled.limit(2 * num_samples).toArrow().to_pylist() or [{}]
    )
    samples *= num_partitions_for(_MIN_SAMPLES, len(samples))
    return zstandard.train_dictionary(dictionary_bytes, samples, k=256, d=8).as_bytes()
