"""Loan amount, recency and frequency features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, to_date, when

from scoreloom.features.inputs import HISTORY_MONTHS, FeatureInputs
from scoreloom.functions.numbers import total
from scoreloom.identity.persons import PERSON_KEY
from scoreloom.lending.accounts import LENDING_PRODUCTS, is_granted
from scoreloom.operators.joins import lookup, filter_to_referenced_keys, union_all
from scoreloom.operators.series import with_streak

# Lookback window, in months, for each amount feature.
_AMOUNT_PERIODS = {
    "usage_amt_w_2y": HISTORY_MONTHS,
    "usage_amt_w_1y": 12,
    "usage_amt_w_3m": 3,
}


def product_usage(inputs: FeatureInputs) -> DataFrame:
    """Compute loan count, amount and recency per person and product."""
    return _aggregate_usage(inputs, PERSON_KEY, "product")


def usage_totals(inputs: FeatureInputs) -> DataFrame:
    """Compute the `product_usage` metrics across all products. Amounts are null, not 0, for windows with no loans."""
    column_mapping = {
        name: f"loan_{name}" for name in ("usage_cnt_w_2y", *_AMOUNT_PERIODS)
    }
    column_mapping["days_since_last_usage"] = "days_since_last_loan_usage"
    return _aggregate_usage(inputs, PERSON_KEY).withColumnsRenamed(column_mapping)


def streaks(inputs: FeatureInputs) -> DataFrame:
    """Find streaks of consecutive days with credit drawdowns or new leases, per person and product."""
    daily_account_usage = (
        _get_draws_and_leases(inputs)
        .groupBy("account_id", "product", "day")
        .agg(count("*").alias("uses"))
    )
    daily_person_usage = (
        inputs.with_account_person(daily_account_usage, "CREDIT", "LEASE")
        .groupBy(PERSON_KEY, "product", "day")
        .agg(F.sum("uses").alias("uses"))
    )
    return (
        with_streak(daily_person_usage, [PERSON_KEY, "product"], "day")
        .groupBy(PERSON_KEY, "product", "streak")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("day_count"),
            F.sum("uses").alias("use_count"),
        )
        .drop("streak")
    )


def _aggregate_usage(inputs: FeatureInputs, *group_keys: str) -> DataFrame:
    as_of = inputs.as_of
    amount_aggs = (
        total(
            when(col("day") >= as_of.month_start(-months), col("principal_amt"))
        ).alias(name)
        for name, months in _AMOUNT_PERIODS.items()
    )
    account_usage = (
        _get_draws_and_leases(inputs)
        .unionByName(_get_bnpl_purchases(inputs))
        .groupBy("account_id", "product")
        .agg(count("*").alias("uses"), *amount_aggs, F.max("day").alias("day"))
    )
    return (
        inputs.with_account_person(account_usage, *LENDING_PRODUCTS)
        .groupBy(*group_keys)
        .agg(
            F.sum("uses").alias("usage_cnt_w_2y"),
            *(total(name).alias(name) for name in _AMOUNT_PERIODS),
            datediff(lit(as_of.month_start()), F.max("day")).alias(
                "days_since_last_usage"
            ),
        )
    )


def _get_draws_and_leases(inputs: FeatureInputs) -> DataFrame:
    """Return candidate credit and lease usage events. Each counts only if its `product` matches the account's."""
    loans = inputs.src["loans"].filter(
        inputs.as_of.last_months(HISTORY_MONTHS).hold("created_date")
    )
    loans = loans.withColumn("day", to_date("created_date"))
    is_drawdown = (col("loan_type") == "PURCHASE") & (col("status") == "SUCCESS")
    return union_all(
        [
            _to_usage_events(loans.filter(is_drawdown), "CREDIT"),
            _to_usage_events(loans.filter(is_granted()), "LEASE"),
        ]
    )


def _get_bnpl_purchases(inputs: FeatureInputs) -> DataFrame:
    """Return BNPL usage events, dated by the wallet transaction that each loan financed."""
    loans = inputs.src["loans"].filter(col("status") != "CANCELLED")
    recent_txns = inputs.src["wallet_txns"].filter(
        inputs.as_of.last_months(HISTORY_MONTHS).hold("transaction_date")
    )
    txn_dates = (
        filter_to_referenced_keys(recent_txns, loans, "transaction_id")
        .groupBy("transaction_id")
        .agg(F.min(to_date("transaction_date")).alias("day"))
    )
    return _to_usage_events(lookup(loans, txn_dates, ["transaction_id"]), "BNPL")


def _to_usage_events(loans: DataFrame, product: str) -> DataFrame:
    return loans.select(
        "account_id", lit(product).alias("product"), "day", "principal_amt"
    )
