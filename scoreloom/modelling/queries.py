"""Named queries that fit models on the labelled feature history."""

import logging
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from scoreloom.modelling.binning import compute_bin_counts, fit_cuts
from scoreloom.modelling.calibration import (
    fit_calibration_curves,
    with_default_probability,
)
from scoreloom.modelling.challenger import compare_with_cards, train_challenger
from scoreloom.modelling.refit import fit_scorecards
from scoreloom.modelling.training import split_by_month
from scoreloom.monitoring.cards import labels_by_score
from scoreloom.scoring.cards import Scorecards
from scoreloom.scoring.inputs import (
    LABEL,
    ROW_KEYS,
    load_history_and_scorecards,
    is_labelled,
)
from scoreloom.scoring.points import scored
from scoreloom.sources.catalog import Sources
from scoreloom.sources.store import TableStore

logger = logging.getLogger(__name__)

# Default training cutoff (inclusive). Later months are held out for evaluation.
DEFAULT_LAST_TRAINING_MONTH = 202501


def propose_supervised_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose new bins for every numeric feature, with good and bad counts per bin."""
    labelled = Sources.parquet(spark, data_dir)["feature_history"].filter(is_labelled())
    return compute_bin_counts(labelled, fit_cuts(labelled))


def scorecard_refit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_until: int = DEFAULT_LAST_TRAINING_MONTH,
) -> DataFrame:
    """Fit and store new scorecards on the training months, then score the holdout months with the stored version."""
    training, holdout = split_by_month(
        Sources.parquet(spark, data_dir)["feature_history"], train_until
    )
    store = TableStore(spark, output_dir)
    store.replace("refitted_scorecards", fit_scorecards(training))
    rescored = scored(holdout, Scorecards.load(store.read("refitted_scorecards")))
    return rescored.select(
        "user_id", "base_month", "card_group", col("raw_score").alias("new_score")
    )


def calibrate_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and store a calibration curve per scorecard; return default probability and observed defaults per score."""
    store = TableStore(spark, output_dir)
    store.replace(
        "labels_by_score",
        labels_by_score(*load_history_and_scorecards(spark, data_dir)),
    )
    counts = store.read("labels_by_score")
    store.replace("calibration_curves", fit_calibration_curves(counts))
    row_count = col("good_count") + col("bad_count")
    observed = counts.select(
        "card_group", "score", row_count.alias("row_count"), "bad_count"
    )
    return with_default_probability(observed, store.read("calibration_curves"))


def challenger_default_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_until: int = DEFAULT_LAST_TRAINING_MONTH,
) -> DataFrame:
    """Fit and store a random forest on the training months, and compare it with the scorecards on the holdout months.

    The holdout AUC of both is logged, and stored in `challenger_report` with the model path.
    """
    history, cards = load_history_and_scorecards(spark, data_dir)
    training, holdout = split_by_month(history, train_until)
    store = TableStore(spark, output_dir)
    model = train_challenger(training)
    model_path = f"{store.root}/challenger_models/{uuid4().hex}"
    model.save(model_path)
    predictions = scored(model.transform(holdout), cards)
    store.replace(
        "challenger_scores",
        predictions.select(*ROW_KEYS, "score", "default_probability", LABEL),
    )
    report = compare_with_cards(store.read("challenger_scores"))
    store.replace("challenger_report", report.withColumn("model_path", lit(model_path)))
    for metrics in store.read("challenger_report").collect():
        logger.info("held-out AUC of the %s: %s", metrics.model, metrics.auc)
    return store.read("challenger_scores").drop(LABEL)
