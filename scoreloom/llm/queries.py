"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from scoreloom.llm.decontamination import find_contamination
from scoreloom.llm.language_model import compute_cross_entropy_differences
from scoreloom.llm.licenses import scan_licenses
from scoreloom.llm.line_dedup import remove_boilerplate
from scoreloom.llm.packing import pack_sequences, compute_sequence_costs
from scoreloom.llm.quality import compute_quality_scores
from scoreloom.llm.simhash import find_near_duplicate_groups
from scoreloom.llm.token_counts import build_length_histogram, build_length_profile
from scoreloom.llm.tokenization import compute_token_lengths
from scoreloom.llm.top_k import quantise, find_top_inner_products
from scoreloom.llm.warc import summarise_payloads, read_archives, write_archives
from scoreloom.sources.catalog import table_path
from scoreloom.sources.files import new_scratch_path

CONTEXT_LIMITS = (512, 1024, 2048, 4096, 8192, 16_384, 32_768, 65_536, 131_072)
LENGTH_QUANTILES = (0.0, 0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 0.999, 1.0)
SEQUENCE_COSTS = compute_sequence_costs((512, 1024, 2048, 4096, 8192))
MIN_QUALITY_SCORE = 0.3
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark`, `pages` or `embeddings` table."""
    return spark.read.parquet(table_path(sf_dir, name))


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate the quality classifier."""
    return crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def read_training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the quality labels, excluding the holdout set."""
    labels = read_table(spark, sf_dir, "labels")
    return labels.filter(~is_held_out(col("doc_id"))).select(
        "doc_id", col("quality").alias("label")
    )


def token_length_profile(
    spark: SparkSession, sf_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Build the token length histogram, with totals, quantiles and retention at each context limit."""
    lengths = compute_token_lengths(read_table(spark, sf_dir, "documents"), vocabulary)
    return build_length_profile(
        build_length_histogram(lengths), CONTEXT_LIMITS, LENGTH_QUANTILES
    )


def sequence_packing(
    spark: SparkSession, sf_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return the placement of each document's tokens in training sequences of 512 to 8,192 tokens."""
    lengths = compute_token_lengths(
        read_table(spark, sf_dir, "documents"), vocabulary, keyed=True
    )
    return pack_sequences(lengths, SEQUENCE_COSTS)


def boilerplate_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that appear in more than 5% of the documents from the same source."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    return remove_boilerplate(docs, col("source"), count_as="removed_lines")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find documents containing a full, partial or edited copy of a benchmark item, with the match locations."""
    return find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def archive_round_trip(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every page as a WARC record, then read the archives back and summarise each payload."""
    archive_dir = output_dir or str(new_scratch_path(spark, "archives"))
    write_archives(
        read_table(spark, sf_dir, "pages").select(
            "page_id", "url", col("html").alias("payload")
        ),
        archive_dir,
    )
    return summarise_payloads(read_archives(spark, archive_dir))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th embedding, quantising vectors to steps of 1/256."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(col("embedding"), 256).alias("vector")
    )
    queries = vectors.filter(col("vec_id") % 50 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return find_top_inner_products(queries, vectors, k=5, skip_own_id=True)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licenses(read_table(spark, sf_dir, "documents"))


def target_likeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's cross-entropy difference: high-quality, non-toxic model minus full-corpus model."""
    target_labels = read_table(spark, sf_dir, "labels").filter(
        (col("quality") == 1) & (col("toxic") == 0)
    )
    return compute_cross_entropy_differences(
        read_table(spark, sf_dir, "documents"), target_labels
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on the labels outside the holdout set."""
    return compute_quality_scores(
        read_table(spark, sf_dir, "documents"), read_training_labels(spark, sf_dir)
    ).select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
