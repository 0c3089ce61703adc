"""Named queries for the monitoring reports."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.as_of import DEFAULT_AS_OF, AsOf
from scoreloom.monitoring import data_quality, loan_book, payments, scores
from scoreloom.monitoring.cards import (
    backtest,
    compute_population_stability,
    compute_weight_of_evidence,
)
from scoreloom.monitoring.collinearity import compute_collinearity
from scoreloom.monitoring.outcomes import compute_score_outcomes
from scoreloom.scoring.inputs import load_history_and_scorecards
from scoreloom.scoring.points import scored, score_with_known_cards
from scoreloom.scoring.reasons import with_top_reasons
from scoreloom.sources.catalog import Sources
from scoreloom.sources.store import TableStore


def score_bin_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user counts and default rates per month and score bin, to check that the bins rank-order risk."""
    return scores.build_bin_report(
        scored(*load_history_and_scorecards(spark, data_dir))
    )


def score_bin_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure score stability by counting month-over-month transitions between bins."""
    return scores.compute_bin_migration(
        scored(*load_history_and_scorecards(spark, data_dir))
    )


def score_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each change in a user's score bin to the variable that contributed most."""
    history, cards = load_history_and_scorecards(spark, data_dir)
    return scores.attribute_bin_changes(scored(history, cards), cards)


def score_bin_projection(
    spark: SparkSession, data_dir: str, months: int = 12
) -> DataFrame:
    """Forecast the score bin distribution, assuming that historical transition rates hold."""
    return scores.project_bin_distribution(
        scored(*load_history_and_scorecards(spark, data_dir)), months
    )


def approx_score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly score deciles, to check whether the fixed bin boundaries still match them."""
    return scores.estimate_decile_boundaries(
        score_with_known_cards(*load_history_and_scorecards(spark, data_dir))
    )


def reason_frequency(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Rank the reason codes shown to customers most often, per month and scorecard."""
    history, cards = load_history_and_scorecards(spark, data_dir)
    return scores.get_most_frequent_reasons(
        with_top_reasons(scored(history, cards), cards), top_n
    )


def variable_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each scorecard variable's drift relative to the month in which the scorecard was first used."""
    return compute_population_stability(*load_history_and_scorecards(spark, data_dir))


def bin_weight_of_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weight of evidence for each bin of the live scorecards from subsequent defaults."""
    return compute_weight_of_evidence(*load_history_and_scorecards(spark, data_dir))


def score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each scorecard, and the overall score, separated defaulters from non-defaulters."""
    return backtest(*load_history_and_scorecards(spark, data_dir))


def score_outcome_tracking(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Match historical scores to the loan book to determine whether each person defaulted within twelve months."""
    past_scores = scored(*load_history_and_scorecards(spark, data_dir)).select(
        "user_id", "base_month", "score"
    )
    return compute_score_outcomes(Sources.parquet(spark, data_dir), past_scores, as_of)


def card_collinearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find variables whose points are collinear with others on the same scorecard, which double-counts risk."""
    return compute_collinearity(*load_history_and_scorecards(spark, data_dir))


def feature_monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric feature per month, to detect sources that changed or stopped delivering data."""
    return data_quality.profile_features(
        Sources.parquet(spark, data_dir)["feature_history"]
    )


def source_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source rows that joins would silently drop because of a null or orphaned foreign key."""
    return data_quality.audit_foreign_keys(Sources.parquet(spark, data_dir))


def delinquency_roll_rates(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the share of credit lines that improved, held or worsened in each of the last twelve months."""
    return loan_book.compute_roll_rates(Sources.parquet(spark, data_dir), as_of, 12)


def vintage_default_curves(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Compute defaults by month on book for each cohort of pay-later loans, to compare cohorts at equal age."""
    return loan_book.compute_vintage_curves(Sources.parquet(spark, data_dir), as_of)


def approx_category_payers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store payer sketches per merchant category and month, and estimate distinct payers per category."""
    store = TableStore(spark, output_dir)
    store.replace(
        "payer_sketches", payments.payer_sketches(Sources.parquet(spark, data_dir))
    )
    return payments.estimate_distinct_payers(store.read("payer_sketches"))


def approx_payment_quantiles(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate purchase amount quantiles per funding type and month."""
    return payments.estimate_amount_quantiles(
        Sources.parquet(spark, data_dir)["wallet_txns"], as_of
    )
