"""Test fitted bins and models against exhaustive search, likelihood equations and holdout months."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, size

from scoreloom.modelling import queries
from scoreloom.modelling.binning import compute_bin_counts, fit_cuts
from scoreloom.modelling.calibration import fit_calibration_curves
from scoreloom.modelling.challenger import FOREST_PARAMS, Challenger, train_challenger
from scoreloom.scoring.inputs import (
    LABEL,
    ROW_KEYS,
    load_history_and_scorecards,
    get_numeric_feature_names,
)
from scoreloom.scoring.points import scored
from scoreloom.sources.catalog import Sources
from tests.support import assert_same_rows, collect_by_key, make_df, sources

HOLDOUT_FILTER = f"base_month > {queries.DEFAULT_LAST_TRAINING_MONTH}"


@pytest.fixture(scope="module")
def large_dir(data_root):
    """Return the path to a dataset with enough defaults in the holdout months to compare models."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def held_out(spark, large_dir):
    holdout_df = scored(*load_history_and_scorecards(spark, large_dir)).where(
        HOLDOUT_FILTER
    )
    return holdout_df.select(
        *ROW_KEYS, LABEL, col("score").cast("double").alias("live_score")
    ).toPandas()


def join_labels(predictions_df, holdout_pdf):
    joined_pdf = predictions_df.toPandas().merge(
        holdout_pdf, on=list(ROW_KEYS), validate="one_to_one"
    )
    assert len(joined_pdf) == len(holdout_pdf)
    return joined_pdf[joined_pdf[LABEL].isin([0, 1])]


def auc(scores, labels):
    n_good = (labels == 0).sum()
    n_bad = (labels == 1).sum()
    return (
        scores.astype(float).rank()[labels == 0].sum() - n_good * (n_good + 1) / 2
    ) / (n_good * n_bad)


def count_labels(labels):
    return (labels == 0).sum(), (labels == 1).sum()


def information_value(counts):
    smoothed = np.array([pair for pair in counts if sum(pair)]) + 0.5
    good_share, bad_share = (smoothed / smoothed.sum(axis=0)).T
    return ((bad_share - good_share) * np.log(bad_share / good_share)).sum()


def best_binary_split_iv(values, labels):
    null_counts = count_labels(labels[np.isnan(values)])
    non_null_mask = ~np.isnan(values)
    splits = (
        [count_labels(labels[values < cut]), count_labels(labels[values >= cut])]
        for cut in np.unique(values[non_null_mask])
    )
    valid_splits = [
        split for split in splits if 20 * min(map(sum, split)) >= non_null_mask.sum()
    ]
    return max(
        information_value([*bin_counts, null_counts])
        for bin_counts in [[count_labels(labels[non_null_mask])], *valid_splits]
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_bins_are_valid_with_exact_counts_and_iv_comparable_to_best_binary_split(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    history_pdf = pd.read_parquet(f"{data_dir}/feature_history.parquet").query(
        f"{LABEL} in (0, 1)"
    )
    fitted_bins = (
        queries.propose_supervised_bins(spark, data_dir).orderBy("bin_no").collect()
    )
    for feature in get_numeric_feature_names(
        Sources.parquet(spark, data_dir)["feature_history"]
    ):
        values = history_pdf[feature].to_numpy(float)
        labels = history_pdf[LABEL].to_numpy()
        bins = [row for row in fitted_bins if row.feature == feature]
        range_bins = [row for row in bins if row.bin_no]
        assert [row.bin_no for row in range_bins] == list(
            range(1, len(range_bins) + 1)
        ) and 1 <= len(range_bins) <= 8
        assert [*(row.lo for row in range_bins), None] == [
            None,
            *(row.hi for row in range_bins),
        ]
        for row in bins:
            lo = -np.inf if row.lo is None else row.lo
            hi = np.inf if row.hi is None else row.hi
            bin_mask = (
                (values >= lo) & (values < hi) if row.bin_no else np.isnan(values)
            )
            assert (row.good_count, row.bad_count) == count_labels(labels[bin_mask])
            assert not row.bin_no or 20 * bin_mask.sum() >= (~np.isnan(values)).sum()
        counts = [(row.good_count, row.bad_count) for row in bins]
        assert np.sum(counts) == len(values)
        assert (
            information_value(counts) >= best_binary_split_iv(values, labels) - 0.0051
        )


def test_constant_and_all_null_features_get_one_bin(spark):
    rows = [{"user_id": user_id, "age": 30, LABEL: user_id % 2} for user_id in range(4)]
    labelled_df = sources(spark, feature_history=rows)["feature_history"].select(
        "age", "is_own_car", LABEL
    )
    bins_df = compute_bin_counts(labelled_df, fit_cuts(labelled_df))
    assert_same_rows(
        bins_df.collect(),
        [("age", 1, None, None, 2, 2), ("is_own_car", 0, None, None, 2, 2)],
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_calibration_solves_the_likelihood_equations(spark, request, tables):
    curves_pdf = queries.calibrate_scores(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    assert curves_pdf.default_probability.notna().any()
    for _, card_pdf in curves_pdf.groupby("card_group"):
        scores = card_pdf.score.astype(float)
        good_scores = scores[card_pdf.row_count > card_pdf.bad_count]
        bad_scores = scores[card_pdf.bad_count > 0]
        residuals = (
            card_pdf.bad_count - card_pdf.row_count * card_pdf.default_probability
        )
        if (
            bad_scores.max() > good_scores.min()
            and good_scores.max() > bad_scores.min()
        ):
            assert [sum(residuals), sum(residuals * scores)] == pytest.approx(
                [0, 0], abs=1e-5
            )
        else:
            assert card_pdf.default_probability.isna().all()


def test_calibration_fits_two_scores_exactly_and_skips_separable_scorecards(spark):
    rows = [
        ("fits", 400, 10, 10),
        ("fits", 500, 90, 10),
        ("apart", 400, 5, 5),
        ("apart", 500, 5, 0),
        ("good", 1, 5, 0),
    ]
    counts_df = make_df(
        spark,
        "card_group string, score decimal(12,4), good_count long, bad_count long",
        rows,
    )
    slope = -np.log(9) / 100
    assert collect_by_key(
        fit_calibration_curves(counts_df), "card_group", "a", "b"
    ) == {"fits": pytest.approx((-400 * slope, slope))}


def test_refitted_scorecards_maintain_holdout_auc(spark, large_dir, held_out, store):
    labelled_pdf = join_labels(
        queries.scorecard_refit(spark, large_dir, str(store.root)), held_out
    )
    assert (
        auc(labelled_pdf.new_score, labelled_pdf[LABEL])
        >= auc(labelled_pdf.live_score, labelled_pdf[LABEL]) - 0.01
    )
    assert store.read("refitted_scorecards").agg(F.max(size("bins"))).first()[0] <= 9


def test_challenger_is_accurate_calibrated_persisted_and_reported_correctly(
    spark, large_dir, held_out, store
):
    predictions_df = queries.challenger_default_model(spark, large_dir, str(store.root))
    pdf = join_labels(predictions_df, held_out)
    aucs = {
        "challenger": auc(-pdf.default_probability, pdf[LABEL]),
        "scorecards": auc(pdf.live_score, pdf[LABEL]),
    }
    assert aucs["challenger"] >= aucs["scorecards"] - 0.01
    assert pdf.default_probability.mean() == pytest.approx(pdf[LABEL].mean(), abs=0.02)

    report_df = store.read("challenger_report")
    assert collect_by_key(report_df, "model", "auc") == pytest.approx(aucs)
    holdout_df = Sources.parquet(spark, large_dir)["feature_history"].where(
        HOLDOUT_FILTER
    )
    rescored_df = Challenger.load(spark, report_df.first().model_path).transform(
        holdout_df
    )
    assert_same_rows(
        rescored_df.select(*ROW_KEYS, "default_probability").collect(),
        predictions_df.drop("score").collect(),
    )


@pytest.mark.parametrize(
    "query", [queries.scorecard_refit, queries.challenger_default_model]
)
def test_model_is_independent_of_holdout_labels_and_partitioning(
    spark, awkward_dir, tmp_path, query
):
    src = Sources.parquet(spark, awkward_dir)
    flipped_df = src["feature_history"].withColumn(
        LABEL, expr(f"IF({HOLDOUT_FILTER}, 1 - {LABEL}, {LABEL})")
    )
    flipped_df.repartition(3).write.parquet(f"{tmp_path}/feature_history.parquet")
    src["scorecards"].write.parquet(f"{tmp_path}/scorecards.parquet")
    predictions = query(spark, awkward_dir).collect()
    assert len(predictions) == flipped_df.where(HOLDOUT_FILTER).count() and all(
        row[-1] is not None for row in predictions
    )
    assert_same_rows(query(spark, str(tmp_path)).collect(), predictions)


@pytest.mark.parametrize(
    "query", [queries.scorecard_refit, queries.challenger_default_model]
)
def test_empty_training_set_gives_constant_prediction(spark, tiny_dir, query):
    (prediction,) = {
        row[-1] for row in query(spark, tiny_dir, train_until=200001).collect()
    }
    assert prediction is not None


def test_challenger_distinguishes_twelve_categories_and_null(spark, monkeypatch):
    # The other features are constant here, and a node is not split if its sampled subset contains only those.
    monkeypatch.setitem(FOREST_PARAMS, "featureSubsetStrategy", "all")
    train_df = spark.range(13_000).selectExpr(
        "id AS user_id",
        "202501 AS base_month",
        *(f"0 AS {name}" for name in ("mob", "model_od", "is_inactive_w_12m")),
        "IF(id % 13 = 12, NULL, concat('kind ', id % 13)) AS kind",
        f"int(id DIV 13 % 100 < 8 * (id * 5 % 13)) AS {LABEL}",
    )
    model = train_challenger(train_df)
    category_stats = (
        model.transform(train_df)
        .groupBy("kind")
        .agg(avg(LABEL), F.max("default_probability"))
        .collect()
    )
    predictions_by_risk = [
        prediction
        for _, _, prediction in sorted(category_stats, key=lambda row: row[1])
    ]
    assert len(predictions_by_risk) == 13 and predictions_by_risk == sorted(
        set(predictions_by_risk)
    )
    assert (
        0
        <= model.transform(train_df.withColumn("kind", lit("unseen")))
        .first()
        .default_probability
        <= 1
    )
