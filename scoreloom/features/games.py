"""Gaming spend per person, from wallet payments and from purchases identified only by phone number."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lower, substring, to_date, when

from scoreloom.features.inputs import FeatureInputs
from scoreloom.functions.numbers import zero_if_null, total
from scoreloom.functions.parsing import text_amount
from scoreloom.identity.persons import PERSON_KEY
from scoreloom.operators.joins import lookup, union_all
from scoreloom.sources.feed import extract_records_in_date_range
from scoreloom.wallet.payments import is_purchase, get_merchants_in_group

# Keywords in `given_name` that identify test accounts.
TEST_NAME_KEYWORDS = ("test", "stress")


def gaming(inputs: FeatureInputs) -> DataFrame:
    """Sum six months of gaming spend per person; null if none of their users has a non-zero daily total.

    A phone number's purchases are attributed in full to every active, non-test user with that number. To avoid
    a fan-out to one row per user and day, each user is joined to the number's total and count of spending days.
    That count is then adjusted using the user's own daily wallet spend.
    """
    phone_amount = col("by_phone")
    wallet_amount = col("from_wallet")
    is_real_user = ~lower("given_name").rlike("|".join(TEST_NAME_KEYWORDS))
    active_users = inputs.src["wallet_users"].filter(
        (col("current_state") == "ACTIVE") & is_real_user
    )
    daily_phone_spend = _daily_phone_spending(inputs)
    phone_totals = daily_phone_spend.groupBy("device_no").agg(
        total(phone_amount).alias("amount"),
        F.sum(_spending_flag(phone_amount)).alias("spending_days"),
    )
    daily_wallet_spend = _daily_wallet_spending(inputs).join(
        active_users, "user_id", "left"
    )
    day_count_adjustment = _spending_flag(
        wallet_amount + zero_if_null(phone_amount)
    ) - _spending_flag(phone_amount)
    spend_dfs = [
        lookup(active_users, phone_totals, ["device_no"]).select(
            "user_id", "amount", "spending_days"
        ),
        lookup(
            daily_wallet_spend, daily_phone_spend, ["device_no", "day"], "left"
        ).select(
            "user_id",
            wallet_amount.alias("amount"),
            day_count_adjustment.alias("spending_days"),
        ),
    ]
    total_spend = when(F.sum("spending_days") > 0, total("amount"))
    return (
        inputs.with_person(union_all(spend_dfs))
        .groupBy(PERSON_KEY)
        .agg(total_spend.alias("sum_gaming_amt_w_6m"))
    )


def _spending_flag(daily_total: Column) -> Column:
    return when(daily_total != 0, 1).otherwise(0)


def _daily_wallet_spending(inputs: FeatureInputs) -> DataFrame:
    """Sum payments to gaming merchants per user and day, net of refunds and disputes."""
    return (
        inputs.payments.filter(
            is_purchase() & inputs.as_of.recent_days.hold("transaction_date")
        )
        .join(
            get_merchants_in_group(inputs.src["merchants"], "gaming"),
            "merchant_id",
            "left_semi",
        )
        .groupBy("user_id", to_date("transaction_date").alias("day"))
        .agg(total("net_amount").alias("from_wallet"))
    )


def _daily_phone_spending(inputs: FeatureInputs) -> DataFrame:
    """Sum game purchases per phone number and day, stripping the three-digit prefix that the feed adds to numbers."""
    fields = ["phone_no", "total_price", "item_name", "status_code"]
    return (
        extract_records_in_date_range(
            inputs.minor_feeds, "game", inputs.as_of.recent_days, fields
        )
        .filter((col("item_name") == "GAME") & (col("status_code") == "SUCCESS"))
        .select(
            "record_id",
            substring("phone_no", 4, 8).alias("device_no"),
            to_date("time").alias("day"),
            text_amount(col("total_price")).alias("amount"),
        )
        .filter(isnotnull("device_no") & isnotnull("day"))
        .distinct()
        .groupBy("device_no", "day")
        .agg(total("amount").alias("by_phone"))
    )
