"""Car ownership feature."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    to_date,
    when,
)

from scoreloom.features.inputs import FeatureInputs
from scoreloom.functions.numbers import total
from scoreloom.identity.persons import PERSON_KEY, national_id
from scoreloom.operators.joins import lookup
from scoreloom.sources.feed import extract_timestamped_records
from scoreloom.wallet.mobility import filter_to_active_lots, get_paid_fines

# A person who paid more than this in fines and parking for one plate is assumed to own the car.
OWNER_SPENDING_THRESHOLD = 50_000


def car_ownership(inputs: FeatureInputs) -> DataFrame:
    """Compute `is_own_car` for persons with a saved car.

    The flag is 1 if any saved car is registered to them or their spending on it exceeds the threshold.
    """
    cars = _get_looked_up_plates(inputs).join(
        _sum_spending_by_plate(inputs), ["user_id", "plate_number"], "left"
    )
    is_owned = bool_or("is_registered") | (F.sum("spent") > OWNER_SPENDING_THRESHOLD)
    return (
        inputs.with_person(cars)
        .groupBy(PERSON_KEY, "plate_number")
        .agg(when(is_owned, 1).otherwise(0).alias("is_own_car"))
        .groupBy(PERSON_KEY)
        .agg(F.max("is_own_car").alias("is_own_car"))
    )


def _get_looked_up_plates(inputs: FeatureInputs) -> DataFrame:
    """Return each user's saved plates that have a vehicle registry lookup on the same day.

    To avoid a many-to-many join between users and lookups, the registry is deduplicated by plate, day and
    owner, with an extra wildcard owner row. Each saved plate is joined on both the user's national ID and
    the wildcard.
    """
    feed = inputs.minor_feeds
    end_date = inputs.as_of.month_end()
    day = to_date("time").alias("day")
    wildcard_owner = "*"
    owner_keys = explode(
        array(lit(wildcard_owner), concat(lit("="), "national_id"))
    ).alias("owner")
    registry = (
        extract_timestamped_records(
            feed, "car_info", ["plate_number", "owner_regnum"], last=end_date
        )
        .select("plate_number", day, national_id("owner_regnum"))
        .select("plate_number", "day", owner_keys)
        .distinct()
    )
    plate = coalesce("plate_number", concat_ws("", "car_number", "car_string"))
    saved_plates = (
        extract_timestamped_records(
            feed,
            "saved_car",
            ["plate_number", "car_number", "car_string"],
            last=end_date,
        )
        .select("user_id", plate.alias("plate_number"), day)
        .distinct()
        .join(inputs.src["wallet_users"].select("user_id", national_id()), "user_id")
        .select("user_id", "plate_number", "day", owner_keys)
    )
    return (
        lookup(saved_plates, registry, ["plate_number", "day", "owner"])
        .groupBy("user_id", "plate_number")
        .agg(bool_or(col("owner") != wildcard_owner).alias("is_registered"))
    )


def _sum_spending_by_plate(inputs: FeatureInputs) -> DataFrame:
    """Sum fines and parking payments per user and plate through the end of the base month.

    A parking session resubmitted under a new record id is counted again.
    """
    end_date = inputs.as_of.month_end()
    columns = ["record_id", "user_id", "plate_number", "amount"]
    fines = (
        get_paid_fines(inputs.minor_feeds)
        .filter(col("paid_day") <= end_date)
        .select(*columns)
    )
    parking_sessions = (
        filter_to_active_lots(inputs.src, inputs.parking).select(*columns).distinct()
    )
    return (
        fines.unionByName(parking_sessions)
        .groupBy("user_id", "plate_number")
        .agg(total("amount").alias("spent"))
    )
