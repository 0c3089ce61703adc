"""Streaming jobs that maintain one current row per user, account or invoice.

Each is an order-independent aggregation, so late data needs no special handling. Rows are partially
aggregated before the shuffle, and state per key does not grow with the number of rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    get,
    isnotnull,
    sort_array,
    struct,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from scoreloom.functions.dates import DAY_PARTS, in_day_part, year_month
from scoreloom.functions.numbers import MONEY_TOTAL_TYPE, total
from scoreloom.functions.parsing import named_month_day
from scoreloom.lending.accounts import CHANGE_ORDER, STATE_COLUMNS, get_dated_changes
from scoreloom.scoring.cards import Scorecards
from scoreloom.scoring.points import scored
from scoreloom.scoring.reasons import with_top_reasons
from scoreloom.sources.feed import extract_timestamped_records
from scoreloom.streaming.batches import cached_key_ranges, deduplicate_stream
from scoreloom.streaming.target import StreamTarget


def keep_usage_counts(app_feed: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain each user's monthly count of mini-program opens by time of day, ignoring duplicates."""
    events = (
        extract_timestamped_records(app_feed, "usage")
        .filter(isnotnull("user_id"))
        .select("record_id", "user_id", "time")
    )
    counts = (
        deduplicate_stream(events, "record_id")
        .groupBy("user_id", year_month("time").alias("year_month"))
        .agg(
            *(
                count_if(in_day_part("time", part)).alias(f"{part}_count")
                for part in DAY_PARTS
            )
        )
    )
    return target.upsert(counts, ["user_id", "year_month"])


def keep_account_states(account_log: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain the latest non-null status, limit and balance for each account."""

    def get_last_non_null(name: str) -> Column:
        return F.max(when(isnotnull(name), struct(*CHANGE_ORDER, name)))[name].alias(
            name
        )

    states = (
        get_dated_changes(account_log)
        .groupBy("account_id")
        .agg(
            F.max("created_date").alias("last_change"),
            count("*").alias("change_count"),
            *map(get_last_non_null, STATE_COLUMNS),
        )
    )
    return target.upsert(states, ["account_id"])


def keep_settlements(
    repayments: DataFrame, target: StreamTarget, invoices: DataFrame
) -> StreamingQuery:
    """Maintain the paid and outstanding amounts for each known invoice, ignoring duplicate repayments."""
    payment_date = coalesce(
        to_date("created_date"), named_month_day(col("created_text"))
    )
    payment_totals = (
        deduplicate_stream(
            repayments.filter(
                (col("payment_type") == "PAYMENT") & (col("principal_paid_amt") > 0)
            )
        )
        .groupBy("invoice_id")
        .agg(
            count("*").alias("payment_count"),
            total("principal_paid_amt").alias("paid_amt"),
            F.max(payment_date).alias("last_paid_day"),
        )
    )
    remaining_amt = col("invoice_amt") - col("paid_amt")
    open_amt = (
        when(remaining_amt < 0, 0)
        .otherwise(remaining_amt)
        .cast(MONEY_TOTAL_TYPE)
        .alias("open_amt")
    )

    def upsert_settlements(batch: DataFrame, batch_id: int) -> None:
        with cached_key_ranges(batch, "invoice_id") as in_range:
            matched_df = batch.join(invoices.filter(in_range), "invoice_id")
            settlements = matched_df.select(
                "invoice_id", "payment_count", "paid_amt", open_amt, "last_paid_day"
            )
            target.store.upsert(target.table, settlements, ["invoice_id"], batch_id)

    return target.on_change(payment_totals, upsert_settlements)


def keep_latest_scores(
    features: DataFrame, target: StreamTarget, cards: Scorecards
) -> StreamingQuery:
    """Maintain each user's latest score, its top reasons, and the previous score.

    A user's state holds one score per month, so that a late-arriving month can still supply the previous score.
    """
    latest_score = F.max(
        struct("base_month", "score", "score_bin", "reason_1", "reason_3")
    )
    history_desc = sort_array(collect_set(struct("base_month", "score")), asc=False)
    user_scores = (
        with_top_reasons(scored(features, cards), cards)
        .groupBy("user_id")
        .agg(
            latest_score.alias("newest"),
            get(history_desc, 1)["score"].alias("previous_score"),
        )
    )
    return target.upsert(
        user_scores.select("user_id", "newest.*", "previous_score"), ["user_id"]
    )
