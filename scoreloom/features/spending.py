"""Spending and wallet balance features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    count_if,
    isnotnull,
    lit,
    lower,
    size,
    substring,
    to_date,
    try_divide,
    when,
)

from scoreloom.features.inputs import FeatureInputs
from scoreloom.functions.dates import in_day_part, year_month
from scoreloom.functions.numbers import exact_stddev, zero_if_null, total
from scoreloom.functions.parsing import compact_day
from scoreloom.identity.persons import PERSON_KEY
from scoreloom.lending.accounts import get_accounts_with_holder, filter_account_log
from scoreloom.operators.joins import repartition_unless_skewed
from scoreloom.sources.feed import filter_created_between
from scoreloom.wallet.funding import CREDIT, SAVED_CARD, get_funded_purchases
from scoreloom.wallet.mobility import filter_to_active_lots
from scoreloom.wallet.services import build_service_usage


def transactions(inputs: FeatureInputs) -> DataFrame:
    """Compute monthly purchase statistics by funding source and time of day, excluding months with no purchases."""
    txn_time = col("transaction_date")
    amount = col("amount")
    on_credit = col("ptype") == CREDIT
    count_conditions = {
        "purchases": lit(True),
        "on_credit": on_credit,
        "at_night": in_day_part(txn_time, "night"),
        "in_morning": in_day_part(txn_time, "morning"),
    }
    amounts = {
        "spent": amount,
        "spent_on_credit": when(on_credit, amount),
        "spent_by_card": when(col("ptype") == SAVED_CARD, amount),
    }
    user_months = (
        get_funded_purchases(
            inputs.src["wallet_txns"].filter(isnotnull("user_id")), inputs.as_of
        )
        .filter(txn_time < inputs.as_of.month_start())
        .groupBy("user_id", "year_month")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            *(total(value).alias(name) for name, value in amounts.items()),
        )
    )
    person_months = (
        inputs.by_person(inputs.with_person(user_months))
        .groupBy(PERSON_KEY, "year_month")
        .agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            *(zero_if_null(total(name)).alias(name) for name in amounts),
        )
    )

    def last_month_or_zero(value: Column) -> Column:
        return when(inputs.in_last(1), value).otherwise(0)

    spent = col("spent")
    spent_on_credit = col("spent_on_credit")
    return person_months.groupBy(PERSON_KEY).agg(
        F.max("purchases").alias("max_trans_cnt_w_6m"),
        exact_stddev(spent, to_cents=True).alias("std_trans_amt_w_6m"),
        total(last_month_or_zero(spent)).alias("sum_trans_amt_w_1m"),
        F.max(spent_on_credit).alias("max_trans_amt_credit_w_6m"),
        exact_stddev(spent_on_credit, to_cents=True).alias("std_trans_amt_credit_w_6m"),
        total(last_month_or_zero(col("spent_by_card"))).alias(
            "sum_trans_amt_card_w_1m"
        ),
        exact_stddev(col("at_night"), to_cents=True).alias("std_trans_cnt_night_w_6m"),
        F.sum("in_morning").alias("sum_trans_cnt_morning_w_6m"),
        F.sum(last_month_or_zero(col("purchases") - col("on_credit"))).alias(
            "sum_trans_cnt_non_credit_w_1m"
        ),
        total(spent - spent_on_credit).alias("sum_trans_amt_non_credit_w_6m"),
        exact_stddev(
            when(inputs.in_last(3), spent - spent_on_credit), to_cents=True
        ).alias("std_trans_amt_non_credit_w_3m"),
        count("*").alias("distinct_transaction_months_w_6m"),
    )


def wallet_balances(inputs: FeatureInputs) -> DataFrame:
    """Compute end-of-day wallet balance features from each user's monthly mean, min and max, summed per person.

    `max_balance_w_6m` is the maximum monthly mean, not the maximum balance. Means stay decimal until they
    are summed, so that a person's total does not depend on row order.
    """
    date_range = inputs.as_of.recent_days
    decimal_type = "decimal(38,12)"
    account_months = (
        filter_account_log(
            repartition_unless_skewed(inputs.src["account_log"], "account_id"),
            "SNAPSHOT",
        )
        .filter(
            col("p_date").between(
                f"{date_range.first:%Y%m%d}", f"{date_range.last:%Y%m%d}"
            )
        )
        .filter(compact_day(col("p_date")).isNotNull())
        .groupBy(
            "account_id", substring("p_date", 1, 6).cast("int").alias("year_month")
        )
        .agg(
            total("balance").alias("summed"),
            count("balance").alias("counted"),
            F.min("balance").alias("least"),
            F.max("balance").alias("greatest"),
        )
    )
    user_months = (
        inputs.by_user(
            account_months.join(
                get_accounts_with_holder(inputs.src, "WALLET"), "account_id"
            ),
            "user_accounts",
        )
        .groupBy("user_id", "year_month")
        .agg(
            try_divide(F.sum("summed").cast(decimal_type), F.sum("counted")).alias(
                "mean"
            ),
            F.min("least").alias("least"),
            F.max("greatest").alias("greatest"),
        )
    )
    return (
        inputs.by_person(inputs.with_person(user_months))
        .groupBy(PERSON_KEY, "year_month")
        .agg(
            F.sum("mean").cast("double").alias("mean"),
            total("least").alias("least"),
            total("greatest").alias("greatest"),
        )
        .groupBy(PERSON_KEY)
        .agg(
            F.max("mean").alias("max_balance_w_6m"),
            try_divide(F.sum("least").cast("double"), count("least")).alias(
                "avg_min_balance_w_6m"
            ),
            F.max(when(inputs.in_last(3), col("greatest"))).alias(
                "max_max_balance_w_3m"
            ),
            F.max(when(inputs.in_last(1), col("mean"))).alias("avg_balance_w_1m"),
        )
    )


def services(inputs: FeatureInputs) -> DataFrame:
    """Count merchant categories used last month, and distinct (month, service) pairs for telecom and transport.

    The size of each `collect_set` is bounded by the merchant list, regardless of transaction volume.
    """
    merchant_group = lower("merchant_group")
    service_month = concat(col("year_month").cast("string"), "service_name")
    values_to_count = {
        "merchant_group_count_w_1m": when(inputs.in_last(1), col("category")),
        "data_payment_count_sum_w3m": when(
            (merchant_group == "telecom") & inputs.in_last(3), service_month
        ),
        "transport_count_sum_w6m": when(merchant_group == "transport", service_month),
    }
    usage = (
        build_service_usage(
            inputs.src.replacing(app_feed=inputs.minor_feeds),
            inputs.as_of,
            inputs.payments,
            inputs.parking,
        )
        .withColumn("year_month", year_month("use_day"))
        .join(inputs.src["merchants"], "merchant_id")
        .select(
            "user_id", *(value.alias(name) for name, value in values_to_count.items())
        )
    )
    person_usage = inputs.by_person(
        inputs.with_person(inputs.by_user(usage, "wallet_txns", "app_feed").distinct())
    )
    return person_usage.groupBy(PERSON_KEY).agg(
        *(size(collect_set(name)).cast("long").alias(name) for name in values_to_count)
    )


def parking(inputs: FeatureInputs) -> DataFrame:
    """Sum parking payments at active lots, deduplicating sessions resubmitted under a new record."""
    date_range = inputs.as_of.recent_days
    user_totals = (
        filter_to_active_lots(
            inputs.src,
            filter_created_between(inputs.parking, date_range.first, date_range.last),
        )
        .select(
            "user_id",
            "plate_number",
            "transaction_id",
            "amount",
            "payment_type",
            "merchant_id",
            to_date("time"),
        )
        .distinct()
        .groupBy("user_id")
        .agg(total("amount").alias("amount"))
    )
    return (
        inputs.with_person(user_totals)
        .groupBy(PERSON_KEY)
        .agg(total("amount").alias("sum_parking_amt_w_6m"))
    )
