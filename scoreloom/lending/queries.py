"""Named queries on loans, invoices, limits and account states."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scoreloom.as_of import DEFAULT_AS_OF, AsOf
from scoreloom.lending import balances, bnpl_overdue, leases
from scoreloom.lending.accounts import get_dated_changes, get_latest_states
from scoreloom.operators.joins import upsert_rows
from scoreloom.sources.catalog import Sources
from scoreloom.sources.store import TableStore


def bnpl_invoice_payment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join BNPL loans to their instalments and repayments, keeping loans that have none."""
    return bnpl_overdue.join_invoices_and_payments(Sources.parquet(spark, data_dir))


def bnpl_overdue_days(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Compute overdue days for BNPL instalments due in the last 24 months and their repayments."""
    return bnpl_overdue.age_repayments(
        Sources.parquet(spark, data_dir), as_of, as_of.last_months(24)
    )


def credit_line_monthly(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Return each credit line's monthly closing limit and balance for the last 24 months."""
    return balances.credit_months(
        Sources.parquet(spark, data_dir), as_of.last_months(24)
    )


def bnpl_open_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the outstanding BNPL balance at each account change, since the account log does not record it."""
    return balances.bnpl_daily_balances(Sources.parquet(spark, data_dir))


def bnpl_monthly_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each BNPL account's monthly limit and balance, forward-filling months with no changes."""
    return balances.bnpl_months(Sources.parquet(spark, data_dir))


def bnpl_balance_rule_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the BNPL debt missed by the legacy balance rule, which ignored loans with no repayments."""
    return balances.bnpl_monthly_balances_by_rule(Sources.parquet(spark, data_dir))


def lease_limit_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each granted limit to the amounts leased in the following 24 hours."""
    return leases.match_limits_to_leases(Sources.parquet(spark, data_dir))


def lease_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each leased device by brand and category using the order JSON."""
    return leases.classify_leased_devices(Sources.parquet(spark, data_dir))


def account_state_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Snapshot each account's latest state before `since`, then atomically upsert the changes from that date on.

    `since` defaults to the start of the last full month. `outcome` records the merge result for each account.
    """
    changes = get_dated_changes(Sources.parquet(spark, data_dir)["account_log"])
    is_new = col("created_date") >= (since or DEFAULT_AS_OF.month_start(-1))
    store = TableStore(spark, output_dir)
    store.replace("account_states", get_latest_states(changes.filter(~is_new)))
    merged = upsert_rows(
        store.read("account_states"),
        get_latest_states(changes.filter(is_new)),
        ["account_id"],
    )
    store.replace("account_states", merged)
    return store.read("account_states")
