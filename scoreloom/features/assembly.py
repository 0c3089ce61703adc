"""Join the feature blocks to the scoring pool and flag inactive borrowers."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from scoreloom.features import (
    activity,
    borrowing,
    cars,
    games,
    limits,
    profile,
    repayment,
    spending,
)
from scoreloom.features.inputs import FeatureInputs
from scoreloom.functions.numbers import zero_if_null
from scoreloom.identity.persons import PERSON_KEY
from scoreloom.operators.joins import left_join_all, lookup

FeatureBlock = Callable[[FeatureInputs], DataFrame]

# The blocks that make up the feature set, ordered so that the most expensive ones start first.
FEATURE_BLOCKS: dict[str, FeatureBlock] = {
    "ageing": repayment.ageing_totals,
    "transactions": spending.transactions,
    "services": spending.services,
    "cars": cars.car_ownership,
    "borrowing": borrowing.usage_totals,
    "gaming": games.gaming,
    "utilisation": limits.limit_utilisation,
    "wallet_balances": spending.wallet_balances,
    "app_usage": activity.app_usage,
    "devices": activity.devices,
    "parking": spending.parking,
    "limit_requests": limits.limit_requests,
    "number_value": profile.number_value,
    "kyc": profile.kyc,
    "tenure": profile.tenure,
    "age": profile.age,
}

POOL_COLUMNS = (PERSON_KEY, "user_id", "base_month", "mob_group", "mob", "model_od")


def feature_set(pool: DataFrame, blocks: Iterable[DataFrame]) -> DataFrame:
    """Join person-level features to one month's pool. Features are null where a block has no matching row.

    The blocks are joined at person grain first, so skew from a person with many users affects only the final join.
    """
    person_features = left_join_all(
        pool.select(PERSON_KEY).distinct(), blocks, PERSON_KEY
    )
    features = lookup(pool.select(*POOL_COLUMNS), person_features, [PERSON_KEY])
    return features.withColumn("is_number_valued", zero_if_null("is_number_valued"))


def with_inactive_flag(features: DataFrame, balances: DataFrame) -> DataFrame:
    """Add `is_inactive_w_12m`: 1 if there was no loan, late repayment or balance in twelve months, else 0."""
    persons_with_balance = balances.filter(col("total_balance") != 0).select(
        PERSON_KEY, lit(True).alias("had_balance")
    )
    has_no_loan_activity = (zero_if_null("loan_usage_amt_w_1y") == 0) & (
        zero_if_null("loan_od_inv_amt_w_1y") == 0
    )
    is_inactive = (
        (has_no_loan_activity & isnull("had_balance"))
        .cast("int")
        .alias("is_inactive_w_12m")
    )
    return lookup(features, persons_with_balance, [PERSON_KEY], "left").select(
        *features.columns, is_inactive
    )
