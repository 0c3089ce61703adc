"""Merchant payments, net of refunds and disputes, and spending over rolling periods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    lower,
    struct,
    to_date,
    when,
)

from scoreloom.as_of import AsOf
from scoreloom.functions.literals import complex_literal
from scoreloom.functions.numbers import MONEY_TOTAL_TYPE, zero_if_null, total
from scoreloom.operators.joins import repartition_unless_skewed
from scoreloom.sources.catalog import Sources

# Transfers between a user's own sub-accounts. These types contain "SUB" but are not subscriptions.
INTERNAL_TRANSFERS = ("SUBCHARGE", "SUB2MAIN", "SUB2SUB")

DEDUCTION_TYPES = ("REFUND", "DISPUTE")
DEDUCTION_COLUMNS = ("transaction_id", "original_id", "transaction_type", "amount")


def is_purchase() -> Column:
    """Return whether a transaction is a merchant payment through any channel."""
    return col("transaction_type").contains("P2M")


def is_spending() -> Column:
    """Return whether a transaction is a purchase or subscription charge with a non-null `user_id`."""
    txn_type = col("transaction_type")
    return (
        isnotnull("user_id")
        & (is_purchase() | txn_type.contains("SUB"))
        & ~txn_type.isin(*INTERNAL_TRANSFERS)
    )


def is_merchant_debit() -> Column:
    """Return whether a transaction is a wallet debit to a merchant."""
    return (col("a_type") == "DEBIT") & isnotnull("merchant_id")


def is_deduction() -> Column:
    """Return whether a transaction is a refund or dispute of another transaction."""
    return col("transaction_type").isin(*DEDUCTION_TYPES) & isnotnull("original_id")


def deduction_aggregates() -> list[Column]:
    """Return aggregate expressions for a payment's total refund amount and maximum dispute amount."""
    txn_type = col("transaction_type")
    amount = col("amount")
    return [
        total(when(txn_type == "REFUND", amount)).alias("ref_amount"),
        F.max(when(txn_type == "DISPUTE", amount)).alias("disp_amount"),
    ]


def net_amount() -> Column:
    """Return `amount` minus the refund and dispute amounts from `deduction_aggregates`."""
    return (
        col("amount") - zero_if_null("ref_amount") - zero_if_null("disp_amount")
    ).cast(MONEY_TOTAL_TYPE)


def get_merchants_in_group(merchants: DataFrame, group: str) -> DataFrame:
    """Return the IDs of merchants whose lowercased `merchant_group` equals `group`."""
    return merchants.filter(lower("merchant_group") == group).select("merchant_id")


def compute_net_debits(
    sources: Sources, as_of: AsOf, candidate_txns: DataFrame
) -> DataFrame:
    """Return debits to external merchants in the lookback window that have a positive `net_amount`.

    Debits are selected from `candidate_txns`. Duplicates are removed, and only refunds and disputes within
    the lookback window are deducted.
    """
    deductions = (
        sources["wallet_txns"]
        .filter(as_of.looks_back_on("transaction_date") & is_deduction())
        .select(*DEDUCTION_COLUMNS)
        .distinct()
        .groupBy(col("original_id").alias("transaction_id"))
        .agg(*deduction_aggregates())
    )
    columns = [
        "transaction_id",
        "user_id",
        "merchant_id",
        "transaction_type",
        "transaction_date",
        "amount",
    ]
    debits = (
        candidate_txns.filter(
            isnotnull("transaction_id")
            & as_of.looks_back_on("transaction_date")
            & is_merchant_debit()
        )
        .join(
            get_merchants_in_group(sources["merchants"], "internal"),
            "merchant_id",
            "left_anti",
        )
        .select(*columns)
    )
    return (
        repartition_unless_skewed(
            debits, "transaction_id", sources["wallet_txns"].select("transaction_id")
        )
        .distinct()
        .join(deductions, "transaction_id", "left")
        .withColumn("net_amount", net_amount())
        .filter(col("net_amount") > 0)
    )


def compute_net_spending(sources: Sources, as_of: AsOf) -> DataFrame:
    """Apply `compute_net_debits` to purchases and subscription charges."""
    return compute_net_debits(
        sources, as_of, sources["wallet_txns"].filter(is_spending())
    )


def compute_rolling_spend(
    wallet_txns: DataFrame, as_ofs: Sequence[AsOf], months_back: Sequence[int]
) -> DataFrame:
    """Aggregate each user's purchases for every as-of date and lookback length in `months_back`.

    Each period runs from 00:00 on its start date to 00:00 on the as-of date, inclusive.

    Purchases are pre-aggregated by user and day. This bounds the rows per user by the number of calendar days,
    so they fit in one partition and can be exploded into their periods without another shuffle.
    """
    txn_time = col("transaction_date")
    day = col("day")
    amount = col("amount")
    periods = [
        {"as_of": as_of.day, "months_back": months, "start_day": as_of.moved(-months)}
        for as_of in as_ofs
        for months in months_back
    ]
    in_any_period = txn_time.between(
        min(period["start_day"] for period in periods), max(as_ofs).day
    )

    def aggregate_spend(condition: Column) -> Column:
        return struct(
            count_if(condition).alias("payments"),
            total(when(condition, amount)).alias("amount"),
        )

    daily_spend = (
        wallet_txns.filter(is_purchase() & isnotnull("user_id") & in_any_period)
        .select("transaction_id", "user_id", txn_time, amount)
        .distinct()
        .withColumn("day", to_date(txn_time))
        .groupBy("user_id", day)
        .agg(
            aggregate_spend(lit(True)).alias("whole_day"),
            aggregate_spend(txn_time == day).alias("at_midnight"),
        )
    )
    return (
        daily_spend.repartition("user_id")
        .select(
            "*",
            inline(
                complex_literal(
                    periods,
                    "array<struct<as_of date, months_back int, start_day date>>",
                )
            ),
        )
        .filter(day.between(col("start_day"), col("as_of")))
        .withColumn(
            "spent",
            when(day < col("as_of"), col("whole_day")).otherwise(col("at_midnight")),
        )
        .filter(col("spent.payments") > 0)
        .groupBy("user_id", "as_of", "months_back", "start_day")
        .agg(
            F.sum("spent.payments").alias("payment_count"),
            zero_if_null(total("spent.amount")).alias("amount_sum"),
            count("*").alias("active_days"),
        )
    )
