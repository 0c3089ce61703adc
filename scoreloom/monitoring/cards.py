"""Scorecard monitoring: input drift, weight of evidence and discriminatory power."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    log,
    map_from_entries,
    map_keys,
    min_by,
    size,
    sort_array,
    struct,
    try_divide,
)

from scoreloom.functions.numbers import zero_if_null
from scoreloom.operators.series import with_running_totals
from scoreloom.scoring.cards import Scorecards
from scoreloom.scoring.inputs import is_labelled, label_counts
from scoreloom.scoring.points import (
    explode_outcomes,
    score_with_known_cards,
    with_bin_details,
)

# Added to every bin count to avoid log(0) for empty bins.
SMOOTHING = 0.5


def compute_population_stability(features: DataFrame, cards: Scorecards) -> DataFrame:
    """Compute each variable's monthly population stability index (PSI) against its scorecard's first month."""
    counts = explode_outcomes(features, cards).groupBy("base_month", "outcome").count()
    monthly_histograms = (
        with_bin_details(counts, cards)
        .groupBy("card_group", "variable", "base_month")
        .agg(
            struct(
                col("base_month"),
                F.sum("count").alias("rows"),
                map_from_entries(collect_list(struct("outcome", "count"))).alias(
                    "cells"
                ),
            ).alias("month")
        )
    )
    variable_window = Window.partitionBy("card_group", "variable")
    bin_ids = sort_array(
        array_distinct(
            flatten(collect_list(map_keys("month.cells")).over(variable_window))
        )
    )

    def add_psi_term(acc: Column, bin_id: Column) -> Column:
        actual, expected = (
            _smoothed_share(
                zero_if_null(col(f"{name}.cells")[bin_id]),
                col(f"{name}.rows"),
                size("cells"),
            )
            for name in ("month", "baseline")
        )
        return acc + (actual - expected) * log(actual / expected)

    return (
        monthly_histograms.withColumns(
            {
                "cells": bin_ids,
                "baseline": min_by("month", "base_month").over(variable_window),
            }
        )
        .filter(col("base_month") > col("baseline.base_month"))
        .select(
            "card_group",
            "variable",
            "base_month",
            col("month.rows").alias("row_count"),
            aggregate("cells", lit(0.0), add_psi_term).alias("psi"),
        )
    )


def compute_weight_of_evidence(features: DataFrame, cards: Scorecards) -> DataFrame:
    """Compute WoE, log(bad share / good share), per non-empty bin and information value per variable.

    Rows that match no bin are reported as bin 0.
    """
    counts = (
        explode_outcomes(features.filter(is_labelled()), cards)
        .groupBy("outcome")
        .agg(*label_counts())
    )
    variable_window = Window.partitionBy("card_group", "variable")
    good_share, bad_share = (
        _smoothed_share(
            col(name),
            F.sum(name).over(variable_window),
            F.count("*").over(variable_window),
        )
        for name in ("good_count", "bad_count")
    )
    return (
        with_bin_details(counts, cards)
        .withColumns(
            {"woe": log(bad_share / good_share), "gap": bad_share - good_share}
        )
        .select(
            "card_group",
            "variable",
            zero_if_null("bin_no").alias("bin_no"),
            "good_count",
            "bad_count",
            "woe",
            F.sum(col("gap") * col("woe"))
            .over(variable_window)
            .alias("information_value"),
        )
    )


def labels_by_score(features: DataFrame, cards: Scorecards) -> DataFrame:
    """Count good and bad rows per scorecard and score."""
    scores = score_with_known_cards(features.filter(is_labelled()), cards)
    return scores.groupBy("card_group", "score").agg(*label_counts())


def backtest(features: DataFrame, cards: Scorecards) -> DataFrame:
    """Compute AUC and KS for each scorecard, and for all scores combined under the group 'all'."""
    counts = (
        labels_by_score(features, cards)
        .withColumn("card_group", explode(array("card_group", lit("all"))))
        .groupBy("card_group", "score")
        .agg(
            F.sum("good_count").alias("good_count"),
            F.sum("bad_count").alias("bad_count"),
        )
    )
    return compute_auc_and_ks(counts, ["card_group"])


def compute_auc_and_ks(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact AUC and Kolmogorov-Smirnov statistic per key, assuming higher scores mean lower risk.

    `counts` has `good_count` and `bad_count` per key and `score`. Good/bad pairs are counted from
    running totals rather than materialised.
    """
    good = col("good_count")
    bad = col("bad_count")

    def share_of_total(name: str, count: Column) -> Column:
        return try_divide(count, col(f"{name}_total"))

    def cumulative_share(name: str) -> Column:
        return share_of_total(name, col(f"{name}_before") + col(name))

    auc_term = share_of_total("good_count", good) * share_of_total(
        "bad_count", col("bad_count_before") + bad / 2
    )
    cdf_diff = cumulative_share("bad_count") - cumulative_share("good_count")
    return (
        with_running_totals(counts, keys, "score", ["good_count", "bad_count"])
        .groupBy(*keys)
        .agg(
            F.sum(good).alias("good_count"),
            F.sum(bad).alias("bad_count"),
            F.sum(auc_term).alias("auc"),
            F.max(F.abs(cdf_diff)).alias("ks"),
        )
    )


def _smoothed_share(count: Column, total_count: Column, num_bins: Column) -> Column:
    return (count + SMOOTHING) / (total_count + num_bins * SMOOTHING)
