"""Credit limit request and utilisation features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    max_by,
    struct,
    to_date,
    when,
)

from scoreloom.features.inputs import HISTORY_MONTHS, FeatureInputs
from scoreloom.functions.numbers import rounded_ratio, total
from scoreloom.identity.persons import PERSON_KEY
from scoreloom.lending.accounts import LENDING_PRODUCTS, filter_account_log
from scoreloom.lending.leases import sum_limit_drawdowns
from scoreloom.operators.joins import repartition_unless_skewed, union_all
from scoreloom.operators.series import get_latest_per_key

_POSITION_COLUMNS = ("year_month", "credit_limit", "balance")


def limit_requests(inputs: FeatureInputs) -> DataFrame:
    """Count each person's days with a limit decision, counting a day once per product."""
    request_days = (
        filter_account_log(
            repartition_unless_skewed(inputs.src["account_log"], "account_id"),
            "REQUEST",
        )
        .filter(inputs.as_of.last_months(HISTORY_MONTHS).hold("created_date"))
        .select("account_id", to_date("created_date").alias("day"))
        .distinct()
    )
    return (
        inputs.by_person(inputs.with_account_person(request_days, *LENDING_PRODUCTS))
        .select(PERSON_KEY, "product", "day")
        .distinct()
        .groupBy(PERSON_KEY)
        .agg(
            count("*").alias("req_cnt_w_2y"),
            count_if(inputs.as_of.last_months(12).hold("day")).alias("req_cnt_w_1y"),
        )
    )


def limit_utilisation(inputs: FeatureInputs) -> DataFrame:
    """Summarise monthly utilisation (balance / limit) across all BNPL accounts and the latest credit line."""
    total_limit = F.sum("credit_limit")
    utilisation = col("used")
    balance_to_limit = when(
        total_limit > 0, rounded_ratio(F.sum("balance"), total_limit, 2)
    ).otherwise(0.0)
    return (
        inputs.by_person(
            _bnpl_positions(inputs, HISTORY_MONTHS).unionByName(
                _credit_positions(inputs, HISTORY_MONTHS)
            )
        )
        .groupBy(PERSON_KEY, "year_month")
        .agg(balance_to_limit.alias("used"))
        .groupBy(PERSON_KEY)
        .agg(
            F.max(when(inputs.in_last(3), utilisation)).alias("max_util_pct_w_3m"),
            F.max(utilisation).alias("max_util_pct_w_2y"),
            max_by(utilisation, "year_month").alias("latest_util_pct"),
            F.min(when(inputs.in_last(6), utilisation)).alias("min_util_pct_w_6m"),
        )
    )


def yearly_balances(inputs: FeatureInputs) -> DataFrame:
    """Sum twelve months of balances per person, by product and in total, as an indicator of borrowing activity."""
    lease_drawdowns = sum_limit_drawdowns(inputs.src, inputs.as_of.last_months(12))
    product_dfs = {
        "lease_balance": inputs.with_person(
            lease_drawdowns.groupBy("user_id").agg(total("loan_amt").alias("balance"))
        ),
        "credit_balance": _credit_positions(inputs, 12),
        "bnpl_balance": _bnpl_positions(inputs, 12),
    }
    return (
        union_all(
            df.select(PERSON_KEY, col("balance").alias(name))
            for name, df in product_dfs.items()
        )
        .groupBy(PERSON_KEY)
        .agg(
            *(total(name).alias(name) for name in product_dfs),
            total(coalesce(*product_dfs)).alias("total_balance")
        )
    )


def _bnpl_positions(inputs: FeatureInputs, months: int) -> DataFrame:
    return inputs.bnpl_months.filter(inputs.in_last(months)).select(
        PERSON_KEY, *_POSITION_COLUMNS
    )


def _credit_positions(inputs: FeatureInputs, months: int) -> DataFrame:
    """Return the monthly positions of each person's most recently updated credit line, which supersedes older ones.

    Each credit line is aggregated into one row with an array of at most `months` positions to avoid a self-join.
    """
    credit_lines = (
        inputs.by_person(inputs.credit_months.filter(inputs.in_last(months)))
        .groupBy(PERSON_KEY, "account_id")
        .agg(
            F.max("year_month").alias("last_month"),
            collect_list(struct(*_POSITION_COLUMNS)).alias("positions"),
        )
    )
    latest_credit_lines = get_latest_per_key(
        credit_lines, [PERSON_KEY], ["last_month", "account_id"]
    )
    return latest_credit_lines.select(PERSON_KEY, inline("positions"))
