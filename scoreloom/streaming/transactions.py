"""Streaming jobs for wallet transactions: ingestion, funding matching and net revenue aggregation."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from scoreloom.as_of import AsOf
from scoreloom.functions.dates import SECONDS_PER_DAY, seconds_between, year_month
from scoreloom.functions.numbers import zero_if_null, total
from scoreloom.operators.intervals import time_bucket
from scoreloom.operators.joins import union_all
from scoreloom.sources.store import TableStore
from scoreloom.streaming.batches import (
    cached_key_ranges,
    computed_once,
    deduplicate_stream,
)
from scoreloom.streaming.target import StreamTarget
from scoreloom.wallet import payments
from scoreloom.wallet.funding import FUNDING_WINDOW_SECONDS, is_funding


def land_transactions(txns: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Deduplicate transactions, however late they arrive, and append them to a table partitioned by month."""
    deduplicated = deduplicate_stream(txns, "transaction_id")
    return target.append(
        deduplicated.withColumn("year_month", year_month("transaction_date")),
        ["year_month"],
    )


def compute_daily_totals(txns: DataFrame) -> DataFrame:
    """Compute daily control totals. A transaction is late if it was loaded more than 24 hours after it occurred."""
    is_late = (
        seconds_between(col("transaction_date"), col("loaded_at")) > SECONDS_PER_DAY
    )
    return txns.groupBy(to_date("transaction_date").alias("txn_day")).agg(
        count("*").alias("txn_count"),
        count_distinct("user_id").alias("user_count"),
        zero_if_null(total("amount")).alias("amount_sum"),
        count_if(is_late).alias("late_count"),
    )


def pair_fundings(txns: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Join each purchase to fundings with the same user and amount in the preceding minute, and append the pairs.

    Either side may arrive first. The minute bucket is part of the join key, so an incoming row is compared with
    only two minutes of buffered rows, and a high-volume user's state is spread across all partitions.
    """
    joinable_txns = txns.filter(isnotnull("user_id") & isnotnull("amount"))
    minute_bucket = time_bucket(col("transaction_date"), FUNDING_WINDOW_SECONDS)
    columns = ["transaction_id", "user_id", "amount", "transaction_date"]
    purchases = joinable_txns.filter(payments.is_purchase()).select(*columns)
    purchases = deduplicate_stream(purchases, "transaction_id").withColumn(
        "minute", minute_bucket
    )
    fundings = joinable_txns.filter(is_funding()).select(*columns, "transaction_type")
    fundings = deduplicate_stream(fundings, "transaction_id").select(
        col("transaction_id").alias("funding_id"),
        "user_id",
        "amount",
        col("transaction_date").alias("funded_at"),
        col("transaction_type").alias("funding_type"),
        explode(array(minute_bucket, minute_bucket + 1)).alias("minute"),
    )
    gap_seconds = seconds_between(col("funded_at"), col("transaction_date"))
    pairs = (
        purchases.join(fundings, ["user_id", "amount", "minute"])
        .filter((gap_seconds > 0) & (gap_seconds < FUNDING_WINDOW_SECONDS))
        .withColumn("gap_seconds", gap_seconds.cast("double"))
        .select(
            "transaction_id",
            "funding_id",
            "user_id",
            "amount",
            "funding_type",
            "gap_seconds",
        )
    )
    return target.append(pairs)


def keep_net_takings(
    txns: DataFrame, target: StreamTarget, merchants: DataFrame, as_of: AsOf
) -> StreamingQuery:
    """Maintain each merchant's monthly net revenue over the lookback window.

    Each payment is aggregated in state with its refunds and disputes, regardless of arrival order. When a
    payment changes, its previous contribution is retracted from the totals and its new value is added.
    """
    recent_txns = txns.filter(as_of.looks_back_on("transaction_date"))
    spending = (
        recent_txns.filter(payments.is_spending() & payments.is_merchant_debit())
        .join(
            payments.get_merchants_in_group(merchants, "internal"),
            "merchant_id",
            "left_anti",
        )
        .withColumn("year_month", year_month("transaction_date"))
        .select(
            "transaction_id", "merchant_id", "year_month", col("amount").alias("paid")
        )
    )
    deductions = recent_txns.filter(payments.is_deduction()).select(
        *payments.DEDUCTION_COLUMNS
    )
    deductions = deduplicate_stream(deductions, "transaction_id").select(
        col("original_id").alias("transaction_id"), "transaction_type", "amount"
    )
    net_payments = (
        union_all([spending, deductions])
        .groupBy("transaction_id")
        .agg(
            *(F.max(name).alias(name) for name in ("merchant_id", "year_month")),
            F.max("paid").alias("amount"),
            *payments.deduction_aggregates(),
            count("*").alias("rows_seen"),
        )
        .withColumn("net_amount", payments.net_amount())
        .select(
            "transaction_id",
            "merchant_id",
            "year_month",
            "amount",
            "net_amount",
            "rows_seen",
        )
    )
    return target.on_change(
        net_payments, partial(correct_takings, target.store, target.table)
    )


def correct_takings(
    store: TableStore, table: str, changed: DataFrame, batch_id: int
) -> None:
    """Apply one batch of changed payments to the totals in `table`, and upsert them into `<table>_ledger`.

    The totals are committed first, stamped with the batch id. If the batch is retried after a crash, the
    stamp shows whether they already include it, and the ledger upsert is idempotent.
    """
    ledger_table = f"{table}_ledger"
    last_batch_id = store.stamp(table)
    with computed_once(changed) as changed, cached_key_ranges(
        changed, "transaction_id"
    ) as in_range:
        if last_batch_id is None or last_batch_id < batch_id:
            revenue_dfs = [_signed_merchant_revenue(changed, 1)]
            if last_batch_id is not None:
                superseded = store.read(
                    ledger_table, only=changed.filter(col("rows_seen") > 1)
                ).filter(in_range)
                revenue_dfs += [
                    store.read(table),
                    _signed_merchant_revenue(superseded, -1),
                ]
            totals = (
                union_all(revenue_dfs)
                .groupBy("merchant_id", "year_month")
                .agg(
                    F.sum("payment_count").alias("payment_count"),
                    total("net_amount").alias("net_amount"),
                    F.sum("reduced_count").alias("reduced_count"),
                )
            )
            store.replace(table, totals.filter(col("payment_count") > 0), batch_id)
        store.upsert(ledger_table, changed, ["transaction_id"], batch_id)


def _signed_merchant_revenue(net_payments: DataFrame, sign: int) -> DataFrame:
    net_amount = col("net_amount")
    return net_payments.filter(net_amount > 0).select(
        "merchant_id",
        "year_month",
        lit(sign).alias("payment_count"),
        (net_amount * sign).alias("net_amount"),
        when(net_amount < col("amount"), sign).otherwise(0).alias("reduced_count"),
    )
