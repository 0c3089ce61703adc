"""Limit and balance history for credit lines and BNPL accounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, to_date, when

from scoreloom.as_of import DateRange
from scoreloom.functions.dates import year_month
from scoreloom.functions.numbers import zero_if_null
from scoreloom.lending.accounts import (
    CHANGE_ORDER,
    get_accounts,
    get_dated_changes,
    get_accounts_with_holder,
    is_default_plan,
)
from scoreloom.operators.intervals import with_open_amounts
from scoreloom.operators.joins import repartition_unless_skewed
from scoreloom.operators.series import forward_fill_months, get_latest_per_key
from scoreloom.sources.catalog import Sources


def credit_months(src: Sources, date_range: DateRange) -> DataFrame:
    """Return each credit line's closing `credit_limit` and `balance` for every month with a change.

    If several changes tie on the latest timestamp, take the maximum of each column among them.
    """

    def closing_value(col_name: str) -> Column:
        return F.max(struct("created_date", col_name))[col_name]

    return (
        get_dated_changes(src["account_log"])
        .filter(date_range.hold("created_date"))
        .join(get_accounts(src, "CREDIT"), "account_id", "left_semi")
        .groupBy("account_id", year_month("created_date").alias("year_month"))
        .agg(
            closing_value("credit_limit").alias("credit_limit"),
            zero_if_null(closing_value("balance")).alias("balance"),
        )
        .join(get_accounts(src, "CREDIT"), "account_id")
        .select("account_id", "year_month", "user_id", "credit_limit", "balance")
    )


def bnpl_daily_balances(src: Sources) -> DataFrame:
    """Return each BNPL account's limit and its holder's outstanding balance for every day with a change.

    `balance` sums distinct open loan amounts, which is the definition the scorecards were fitted on.
    `full_balance` sums all open loans.
    """
    return _with_open_balance(
        _get_last_change_per_period(src, to_date("created_date")),
        _get_loan_intervals(src),
    )


def bnpl_months(src: Sources) -> DataFrame:
    """Return the monthly limit and balance per BNPL account, forward-filled from its first to its last change."""
    observed_months = _with_open_balance(
        _get_last_change_per_period(src, year_month("created_date")),
        _get_loan_intervals(src),
    ).select(
        "account_id",
        year_month("change_day").alias("year_month"),
        "user_id",
        "credit_limit",
        "balance",
    )
    return forward_fill_months(
        observed_months, ["account_id"], "year_month", ["credit_limit", "balance"]
    )


def bnpl_monthly_balances_by_rule(src: Sources) -> DataFrame:
    """Return `balance` and the legacy `former_balance` at each BNPL account's last change of each month.

    The legacy rule excludes loans with no repayments and treats all others as closed at their last payment.
    """
    legacy_balances = _with_open_balance(
        _get_last_change_per_period(src, year_month("created_date")),
        _get_legacy_loan_intervals(src),
    )
    legacy_balances = legacy_balances.select(
        "account_id", "change_day", "user_id", col("balance").alias("former_balance")
    )
    return _with_open_balance(legacy_balances, _get_loan_intervals(src)).select(
        "account_id",
        year_month("change_day").alias("year_month"),
        "user_id",
        "balance",
        "former_balance",
    )


def _get_last_change_per_period(src: Sources, period: Column) -> DataFrame:
    """Return the date and limit of the last default-plan change per period for each BNPL account with a holder."""
    changes = get_dated_changes(src["account_log"]).filter(is_default_plan())
    changes = changes.select(
        "account_id", period.alias("period"), *CHANGE_ORDER, "credit_limit"
    )
    return (
        get_latest_per_key(changes, ["account_id", "period"], CHANGE_ORDER)
        .join(get_accounts_with_holder(src, "BNPL"), "account_id")
        .select(
            "account_id",
            to_date("created_date").alias("change_day"),
            "user_id",
            "credit_limit",
        )
    )


def _with_open_balance(changes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add the holder's open loan count and balances as of each change date."""
    return with_open_amounts(changes, intervals, ["user_id"], "change_day").select(
        *changes.columns,
        col("open_count").alias("open_loans"),
        col("open_distinct_amount").alias("balance"),
        col("open_amount").alias("full_balance"),
    )


def _get_loan_intervals(src: Sources) -> DataFrame:
    """Return the interval each BNPL loan was open. Only CLOSED loans end, on the date their last invoice was paid."""
    paid_invoices = src["invoices"].filter(isnotnull("fully_paid_date"))
    last_paid = paid_invoices.groupBy("loan_id").agg(
        F.max("fully_paid_date").alias("last_paid")
    )
    loans = (
        src["loans"]
        .join(get_accounts_with_holder(src, "BNPL"), "account_id")
        .join(last_paid, "loan_id", "left")
    )
    intervals = _to_intervals(loans, when(col("status") == "CLOSED", col("last_paid")))
    return repartition_unless_skewed(
        intervals,
        "user_id",
        src["user_accounts"].select("user_id"),
        src["loans"].select("account_id"),
    )


def _get_legacy_loan_intervals(src: Sources) -> DataFrame:
    last_paid = (
        src["repayments"]
        .filter(col("payment_type") == "PAYMENT")
        .groupBy("invoice_id")
        .agg(F.max("created_date").alias("last_paid"))
        .join(src["invoices"], "invoice_id")
        .groupBy("loan_id")
        .agg(F.max("last_paid").alias("last_paid"))
    )
    loans = (
        src["loans"]
        .filter(col("status") != "CANCELLED")
        .join(get_accounts_with_holder(src, "BNPL"), "account_id")
    )
    return _to_intervals(loans.join(last_paid, "loan_id"), col("last_paid"))


def _to_intervals(loans: DataFrame, closed_at: Column) -> DataFrame:
    return loans.select(
        "user_id",
        col("principal_amt").alias("amount"),
        to_date("created_date").alias("opened_on"),
        to_date(closed_at).alias("closed_on"),
    )
