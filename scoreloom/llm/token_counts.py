"""Token totals, length quantiles and context-limit truncation statistics from an exact length histogram.

The corpus is tokenized once. The histogram has one row per distinct length, at most about sqrt(2T) rows for T
tokens, and all statistics are derived from its suffix sums.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, greatest, lit

from scoreloom.functions.literals import complex_literal, create_literal_df
from scoreloom.operators.series import with_running_totals


def build_length_histogram(lengths: DataFrame) -> DataFrame:
    """Count `documents` by length in `tokens`. Every row is counted, and null lengths are treated as 0."""
    return lengths.groupBy(coalesce("tokens", lit(0)).cast("long").alias("tokens")).agg(
        count("*").alias("documents")
    )


def build_length_profile(
    histogram: DataFrame, limits: Sequence[int] = (), quantiles: Sequence[float] = ()
) -> DataFrame:
    """Compute truncation statistics with one row per observed length or requested context limit (`tokens`).

    - `documents` counts documents of exactly this length, and `longer_documents` those that would be truncated.
    - `truncated_tokens` is the number of tokens retained after truncating every document to this length. Until the
      next row it grows by `longer_documents` per extra token of context, so it can be derived for any limit at or
      above the first row.
    - `quantiles` lists the requested quantiles that fall on this row. Quantile q is the smallest length whose
      cumulative count covers at least a fraction q of the documents, and at least one document.
    - `total_documents` and `total_tokens` are corpus totals.

    The input may be a union of histograms from several corpora, or a previously computed profile. An empty corpus
    yields zeros for the requested limits and no quantiles.
    """
    if any(limit < 0 for limit in limits) or not all(
        0 <= share <= 1 for share in quantiles
    ):
        raise ValueError(
            "limits must not be negative, and quantiles must lie between 0 and 1"
        )
    limit_rows = [{"tokens": limit, "documents": 0} for limit in limits]
    bins = (
        histogram.select("tokens", "documents")
        .unionByName(
            create_literal_df(
                histogram.sparkSession, limit_rows, "tokens long, documents long"
            )
        )
        .groupBy("tokens")
        .agg(F.sum("documents").alias("documents"))
        .withColumn("mass", col("tokens") * col("documents"))
    )
    longer_documents = _suffix_sum("documents")
    longer_doc_tokens = _suffix_sum("mass")
    return with_running_totals(bins, [], "tokens", ["documents", "mass"]).select(
        "tokens",
        "documents",
        longer_documents.alias("longer_documents"),
        (
            col("mass_total") - longer_doc_tokens + col("tokens") * longer_documents
        ).alias("truncated_tokens"),
        F.filter(
            complex_literal(list(quantiles), "array<double>"), _contains_quantile
        ).alias("quantiles"),
        col("documents_total").alias("total_documents"),
        col("mass_total").alias("total_tokens"),
    )


def _suffix_sum(name: str) -> Column:
    return col(f"{name}_total") - col(f"{name}_before") - col(name)


def _contains_quantile(share: Column) -> Column:
    rank = greatest(ceil(share.cast("decimal(13,12)") * col("documents_total")), lit(1))
    return (rank - col("documents_before")).between(1, col("documents"))
