"""Service usage from wallet transactions and from feeds of services billed outside the wallet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, lower, to_date

from scoreloom.as_of import AsOf
from scoreloom.functions.numbers import MONEY_TOTAL_TYPE
from scoreloom.functions.parsing import text_amount
from scoreloom.operators.joins import broadcast_if_small, lookup, union_all
from scoreloom.sources.catalog import Sources
from scoreloom.sources.feed import filter_created_between, extract_records_in_date_range
from scoreloom.wallet.payments import compute_net_debits


def build_service_usage(
    sources: Sources, as_of: AsOf, payments: DataFrame, parking: DataFrame
) -> DataFrame:
    """Return one row per wallet payment, postpaid parking session, order or call charge in `as_of.recent_days`.

    `payments` is the output of `compute_net_spending`. `parking` is the output of `get_paid_parking` and must
    extend at least to the as-of date. Orders paid from the wallet are excluded because they are already in `payments`.
    """
    date_range = as_of.recent_days
    feed = sources["app_feed"]
    orders = extract_records_in_date_range(
        feed, "order", date_range, ["amount", "paymenttype", "status"]
    )
    orders = orders.filter(
        (lower("status") == "success") & (col("paymenttype") != "wallet")
    )
    calls = extract_records_in_date_range(feed, "call", date_range, ["amount"])
    net_amount = col("net_amount")
    parsed_amount = text_amount(col("amount"))
    usage_dfs = [
        _to_usage_records(
            payments, "wallet", "transaction_id", "transaction_date", net_amount
        ),
        _to_usage_records(
            _get_postpaid_parking(sources, as_of, parking),
            "postpay",
            "record_id",
            "transaction_date",
            net_amount,
        ),
        _to_usage_records(
            orders, "order", "record_id", "time", parsed_amount
        ).distinct(),
        _to_usage_records(calls, "call", "record_id", "time", parsed_amount).distinct(),
    ]
    return union_all(usage_dfs).filter(
        isnotnull("user_id") & (col("use_day") <= date_range.last)
    )


def _get_postpaid_parking(
    sources: Sources, as_of: AsOf, parking: DataFrame
) -> DataFrame:
    """Join paid, unrefunded postpaid parking sessions to their settling debits, which may be from another wallet."""
    parking_sessions = (
        filter_created_between(parking, as_of.recent_days.first, as_of.day)
        .filter(as_of.looks_back_on("time"))
        .filter((col("payment_type") == "post-pay") & (col("refund_amount") == "None"))
        .filter(isnotnull("user_id") & isnotnull("transaction_id"))
        .select("record_id", "user_id", "transaction_id")
        .distinct()
    )
    txn_ids = broadcast_if_small(
        parking_sessions.select("transaction_id").distinct(), row_bytes=16
    )
    parking_debits = compute_net_debits(
        sources,
        as_of,
        sources["wallet_txns"].join(txn_ids, "transaction_id", "left_semi"),
    )
    return lookup(parking_sessions, parking_debits.drop("user_id"), ["transaction_id"])


def _to_usage_records(
    df: DataFrame, source: str, id_col: str, time_col: str, amount: Column
) -> DataFrame:
    return df.select(
        lit(source).alias("source"),
        col(id_col).alias("source_id"),
        "user_id",
        "merchant_id",
        to_date(time_col).alias("use_day"),
        amount.cast(MONEY_TOTAL_TYPE).alias("amount"),
    )
