"""Supervised binning: split each feature into bins that separate users who later default from good users.

Spark computes exact cumulative label counts per distinct value, regardless of cardinality. It then selects a
fixed number of candidate cuts per feature, always including the best single cut. The final cuts are chosen from
this small set by dynamic programming. No sampling is used, so the bins are deterministic.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    floor,
    get,
    isnotnull,
    least,
    log,
    struct,
    when,
)

from scoreloom.functions.literals import complex_literal
from scoreloom.functions.numbers import zero_if_null
from scoreloom.monitoring.cards import SMOOTHING
from scoreloom.operators.series import with_running_totals
from scoreloom.scoring.inputs import LABEL, unpivot_features, label_counts

MAX_BINS = 8
MIN_BIN_PERCENT = 5

# Number of equal-frequency prebins per feature from which candidate cuts are selected.
NUM_PREBINS = 40

# Minimum chi-square gain per additional bin, roughly what the best of many cuts achieves on pure noise.
BIN_PENALTY = 8.0

# Maximum information value (IV) that may be lost by leaving a feature unsplit instead of using its best single cut.
NEGLIGIBLE_IV = 0.005

_COUNT_COLUMNS = ("good_count", "bad_count")


@dataclass(frozen=True)
class CutCandidates:
    """Candidate cut points for one feature. Counts are (good, bad) pairs."""

    counts_below: Mapping[float, tuple[int, int]]
    present: tuple[int, int]
    missing: tuple[int, int]


def fit_cuts(labelled: DataFrame) -> dict[str, list[float]]:
    """Fit ascending cut points (inclusive lower bin edges) for each numeric feature with non-missing values."""
    return {
        feature: choose_cuts(candidates)
        for feature, candidates in _find_cut_candidates(labelled).items()
    }


def compute_bin_counts(
    labelled: DataFrame, cuts: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Return the edges and good/bad counts of each bin. Bins are numbered from 1, with missing values in bin 0."""
    value, bin_no = col("value"), col("bin_no")
    feature_cuts = complex_literal(dict(cuts), "map<string, array<double>>")[
        col("feature")
    ]
    edges = [
        get(feature_cuts, bin_no - 2).alias("lo"),
        get(feature_cuts, bin_no - 1).alias("hi"),
    ]
    cut_indicators = (
        when(get("cuts", n) <= value, 1).otherwise(0)
        for n in range(max(map(len, cuts.values()), default=0))
    )
    return (
        unpivot_features(labelled, LABEL)
        .withColumn("cuts", feature_cuts)
        .groupBy(
            "feature",
            sum(cut_indicators, value.isNotNull().cast("int")).alias("bin_no"),
        )
        .agg(*label_counts())
        .select("feature", bin_no, *edges, *_COUNT_COLUMNS)
    )


def get_frequent_levels(df: DataFrame, feature: str) -> list[str]:
    """Return up to `MAX_BINS` of the most frequent non-null values of a categorical feature."""
    level_counts = df.filter(isnotnull(feature)).groupBy(feature).count()
    return [
        row[feature]
        for row in level_counts.orderBy(desc("count"), feature).take(MAX_BINS)
    ]


def choose_cuts(candidates: CutCandidates) -> list[float]:
    """Choose the cuts with the highest IV after a per-bin penalty.

    Solutions whose IV is more than `NEGLIGIBLE_IV` below that of the best single cut are excluded.
    """
    solutions = [
        solution
        for num_bins in range(1, MAX_BINS + 1)
        if (solution := _find_best_cuts(candidates, num_bins))
    ]
    min_iv = max(iv for iv, _ in solutions[:2]) - NEGLIGIBLE_IV
    penalty = (
        BIN_PENALTY
        * (1 / np.maximum(np.add(candidates.present, candidates.missing), 1)).sum()
    )
    return max(
        (iv - penalty * len(cuts), cuts) for iv, cuts in solutions if iv >= min_iv
    )[1]


def _find_best_cuts(
    candidates: CutCandidates, num_bins: int
) -> tuple[float, list[float]] | None:
    """Return the highest IV and its cuts for exactly `num_bins` bins, or None if no such binning is feasible."""
    values = sorted(candidates.counts_below)
    below = np.array(
        [
            (0, 0),
            *(candidates.counts_below[value] for value in values),
            candidates.present,
        ]
    )
    has_missing = any(candidates.missing)
    totals = np.add(candidates.present, candidates.missing) + SMOOTHING * (
        num_bins + has_missing
    )

    def compute_iv(counts: np.ndarray) -> np.ndarray:
        good, bad = np.moveaxis((counts + SMOOTHING) / totals, -1, 0)
        return (bad - good) * np.log(bad / good)

    bin_counts = np.maximum(below[None, :] - below[:, None], 0)
    meets_min_size = 100 * bin_counts.sum(axis=-1) >= MIN_BIN_PERCENT * sum(
        candidates.present
    )
    gains = np.where(meets_min_size, compute_iv(bin_counts), -np.inf)
    best_iv, paths = gains[0], [[] for _ in below]
    for _ in range(num_bins - 1):
        path_iv = best_iv[:, None] + gains
        best_iv, paths = path_iv.max(axis=0), [
            [*paths[start], start] for start in path_iv.argmax(axis=0)
        ]
    if best_iv[-1] == -np.inf:
        return None
    return best_iv[-1] + has_missing * compute_iv(np.array(candidates.missing)), [
        values[start - 1] for start in paths[-1]
    ]


def _value_counts(labelled: DataFrame) -> DataFrame:
    return (
        unpivot_features(labelled, LABEL)
        .groupBy("feature", "value")
        .agg(*label_counts())
    )


def _find_cut_candidates(labelled: DataFrame) -> dict[str, CutCandidates]:
    """Collect candidate cuts for each feature: the minimum, maximum and best single cut of every prebin."""
    has_value = isnotnull("value")
    count_cols = {name: when(has_value, col(name)) for name in _COUNT_COLUMNS}
    count_cols |= {
        f"{name}_missing": when(~has_value, col(name)) for name in _COUNT_COLUMNS
    }
    running_totals = with_running_totals(
        _value_counts(labelled).withColumns(count_cols),
        ["feature"],
        "value",
        list(count_cols),
    )
    below, present, missing = (
        [zero_if_null(f"{name}_{suffix}") for name in _COUNT_COLUMNS]
        for suffix in ("before", "total", "missing_total")
    )
    cut = struct("value", array(*below).alias("below"))
    best_cut = F.max(struct(_single_cut_iv(below, present, missing), cut.alias("cut")))[
        "cut"
    ]
    prebins = (
        running_totals.filter(has_value)
        .groupBy("feature", floor(sum(below) * NUM_PREBINS / sum(present)))
        .agg(
            array(*map(F.max, present)).alias("present"),
            array(*map(F.max, missing)).alias("missing"),
            array(F.min(cut), F.max(cut), best_cut).alias("cuts"),
        )
        .collect()
    )

    def build_candidates(rows: list[Row]) -> CutCandidates:
        counts_below = {cut.value: tuple(cut.below) for row in rows for cut in row.cuts}
        return CutCandidates(
            counts_below, tuple(rows[0].present), tuple(rows[0].missing)
        )

    by_feature = groupby(
        sorted(prebins, key=lambda row: row.feature), key=lambda row: row.feature
    )
    return {feature: build_candidates(list(rows)) for feature, rows in by_feature}


def _single_cut_iv(
    below: list[Column], present: list[Column], missing: list[Column]
) -> Column:
    """Return the IV of a single cut at the current value, or null if either bin is below the minimum size."""
    above = [
        total - count_below for total, count_below in zip(present, below, strict=True)
    ]
    has_missing = (sum(missing) > 0).cast("int")

    def compute_iv(counts: list[Column]) -> Column:
        good, bad = (
            (count + SMOOTHING)
            / (present_count + missing_count + (has_missing + 2) * SMOOTHING)
            for count, present_count, missing_count in zip(
                counts, present, missing, strict=True
            )
        )
        return (bad - good) * log(bad / good)

    meets_min_size = (
        least(sum(below), sum(above)) * 100 >= sum(present) * MIN_BIN_PERCENT
    )
    return when(
        meets_min_size,
        compute_iv(below) + compute_iv(above) + has_missing * compute_iv(missing),
    )
