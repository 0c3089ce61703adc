"""Resolve each person's primary phone number for a base month."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, to_date, when

from scoreloom.as_of import AsOf
from scoreloom.identity.persons import PERSON_KEY
from scoreloom.operators.series import get_latest_per_key
from scoreloom.sources.catalog import Sources
from scoreloom.sources.feed import extract_timestamped_records

# The profile command that records a change of phone number.
PHONE_CHANGE_TYPE = "CHANGEPHONENUMBER"


def resolve_phone_numbers(
    src: Sources, person_user_pairs: DataFrame, as_of: AsOf
) -> DataFrame:
    """Return one `user_id` and `device_no` per person.

    Prefer the person's most recently created user as of the end of the base month. If that user changed
    their number before the base month, use the old number from the latest such change, because the
    scorecards were fitted on it. Otherwise use their current number.
    """
    changes = (
        extract_timestamped_records(
            src["app_feed"], "command", ["a_type", "old_state", "new_state"]
        )
        .filter(
            (col("a_type") == PHONE_CHANGE_TYPE)
            & isnotnull("old_state")
            & isnotnull("new_state")
        )
        .select(
            "user_id",
            (col("time") < as_of.month_start()).alias("changed_earlier"),
            to_date("time").alias("change_day"),
            "record_id",
            "old_state",
        )
    )
    latest_changes = get_latest_per_key(
        changes, ["user_id"], ["changed_earlier", "change_day", "record_id"]
    )
    candidates = (
        src["wallet_users"]
        .join(latest_changes, "user_id", "left")
        .join(person_user_pairs, "user_id")
        .select(
            PERSON_KEY,
            coalesce(col("created_on") < as_of.month_start(1), lit(False)).alias(
                "existed"
            ),
            "created_on",
            "changed_earlier",
            "change_day",
            "user_id",
            when(col("changed_earlier"), col("old_state"))
            .otherwise(col("device_no"))
            .alias("device_no"),
        )
    )
    order_cols = ["existed", "created_on", "changed_earlier", "change_day", "user_id"]
    return get_latest_per_key(candidates, [PERSON_KEY], order_cols).select(
        PERSON_KEY, "user_id", "device_no"
    )
