"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the directory of the auxiliary tables. All stages
except the last preserve the input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from scoreloom.llm.decontamination import remove_contaminated
from scoreloom.llm.line_dedup import remove_boilerplate
from scoreloom.llm.packing import pack_sequences
from scoreloom.llm.quality import remove_low_quality
from scoreloom.llm.queries import (
    MAX_HAMMING_DISTANCE,
    MIN_QUALITY_SCORE,
    SEQUENCE_COSTS,
    SHINGLE_WORDS,
    read_table,
    read_training_labels,
)
from scoreloom.llm.simhash import remove_near_duplicates
from scoreloom.llm.tokenization import compute_token_lengths
from scoreloom.sources.files import new_scratch_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labelled subset of `docs`.

    Each row is scored on its own text regardless of id, and null text is treated as empty. If there are no
    labels, all rows are kept.
    """
    return remove_low_quality(
        docs, read_training_labels(spark, sf_dir), MIN_QUALITY_SCORE
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove per-source boilerplate lines from each document and recompute `n_chars`.

    Duplicates count as one document; otherwise a heavily duplicated text would be emptied before the next stage
    could deduplicate it. All rows are kept, including duplicates and rows whose text is null or becomes empty.
    Null sources are treated as a single source.
    """
    cleaned_docs = remove_boilerplate(docs, col("source"), copies_count_once=True)
    return cleaned_docs.withColumn("n_chars", length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each SimHash cluster.

    Null, empty and blank texts form one cluster. Duplicate rows are kept once, and null ids sort last.
    """
    return remove_near_duplicates(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts count as uncontaminated. Each row is checked on its own text regardless of id.
    """
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences. Null and empty texts take no space, and duplicate rows are packed once."""
    return pack_sequences(compute_token_lengths(docs, keyed=True), SEQUENCE_COSTS)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_boilerplate_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the packing result.

    Each stage writes Parquet to a subdirectory named after it, in `output_dir` or a new directory under
    `spark.checkpoint.dir`, and the next stage reads it back. The packing result refers to the texts written
    by the preceding stage.
    """
    base_path = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_path}/{name}")
        docs = spark.read.parquet(f"{base_path}/{name}")
    return docs
