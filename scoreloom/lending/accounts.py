"""Shared helpers for accounts, the account log and status filters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from scoreloom.operators.series import get_latest_per_key
from scoreloom.sources.catalog import Sources

LENDING_PRODUCTS = ("BNPL", "CREDIT", "LEASE")
STATE_COLUMNS = ("status", "credit_limit", "balance")

# Sort key for an account's changes, regardless of arrival order.
CHANGE_ORDER = ("created_date", "log_id")


def get_accounts(src: Sources, *products: str) -> DataFrame:
    """Return `account_id`, `product` and `user_id` for all accounts of the given products."""
    return (
        src["user_accounts"]
        .filter(col("product").isin(*products))
        .select("account_id", "product", "user_id")
    )


def get_accounts_with_holder(src: Sources, product: str) -> DataFrame:
    """Return `account_id` and `user_id` for a product's accounts with a non-null `user_id`."""
    return get_accounts(src, product).filter(isnotnull("user_id")).drop("product")


def filter_account_log(account_log: DataFrame, kind: str) -> DataFrame:
    """Filter the account log to one kind: CHANGE, REQUEST or SNAPSHOT."""
    return account_log.filter(col("kind") == kind)


def get_dated_changes(account_log: DataFrame) -> DataFrame:
    """Return the CHANGE rows with a non-null `created_date`."""
    return filter_account_log(account_log, "CHANGE").filter(isnotnull("created_date"))


def get_latest_states(changes: DataFrame) -> DataFrame:
    """Return each account's state from its latest change, including null values."""
    states = changes.select("account_id", "log_id", "created_date", *STATE_COLUMNS)
    return get_latest_per_key(states, ["account_id"], CHANGE_ORDER)


def is_default_plan() -> Column:
    """Check whether a BNPL change belongs to the default plan rather than a promotion."""
    return col("plan_code") == "DEFAULT"


def is_granted() -> Column:
    """Check whether a loan is neither cancelled nor pending. A null status yields null, which filters treat as false."""
    return ~col("status").isin("CANCELLED", "PENDING")


def is_instalment() -> Column:
    """Check whether a BNPL invoice is for principal rather than a fee. A null invoice type yields null."""
    return col("invoice_type") != "EXTENSION_FEE"
