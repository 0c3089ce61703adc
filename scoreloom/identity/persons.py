"""Map app users to persons by national id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lower

from scoreloom.sources.catalog import Sources

PERSON_KEY = "register_based_id"


def national_id(column: str = "ssn") -> Column:
    """Normalise a national id for use as a join key: lowercased but not trimmed."""
    return lower(column).alias("national_id")


def match_users_to_registry(src: Sources) -> DataFrame:
    """Left join users to the registry on national id: one row per match, with a null person key if unmatched."""
    registry = src["person_registry"].select(national_id(), PERSON_KEY).distinct()
    users = src["wallet_users"].select("user_id", national_id())
    return users.join(registry, "national_id", "left").select("user_id", PERSON_KEY)


def person_or_user_id() -> Column:
    """Return the person key, falling back to `user_id` for users not in the registry."""
    return coalesce(PERSON_KEY, "user_id").alias(PERSON_KEY)


def get_person_user_pairs(src: Sources) -> DataFrame:
    """Return distinct (person, user) pairs. A user who matches two persons is mapped to both."""
    return (
        match_users_to_registry(src).select(person_or_user_id(), "user_id").distinct()
    )
