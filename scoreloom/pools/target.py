"""Combine the product pools into the target pool for scoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from scoreloom.as_of import AsOf
from scoreloom.functions.numbers import zero_if_null
from scoreloom.identity.persons import (
    PERSON_KEY,
    person_or_user_id,
    match_users_to_registry,
)
from scoreloom.operators.joins import lookup, union_all
from scoreloom.pools import products
from scoreloom.pools.months_on_book import mob_group, with_corrected_mob
from scoreloom.sources.catalog import Sources

# First base month in which the pool includes BNPL borrowers.
FIRST_BNPL_MONTH = 202412

# Overdue days above this threshold count as a default.
DEFAULT_AFTER_DAYS = 90


def product_pools(src: Sources, as_ofs: Sequence[AsOf]) -> DataFrame:
    """Union all four pools, labelled by `product`, repeating each row per matched person (null if unmatched)."""
    if len({as_of.base_month for as_of in as_ofs}) != len(as_ofs) or not as_ofs:
        raise ValueError("give at least one as-of day, and no two in the same month")
    pools = {
        "bnpl": products.compute_bnpl_overdue(src, as_ofs).filter(
            col("base_month") >= FIRST_BNPL_MONTH
        ),
        "credit": products.compute_credit_overdue(src, as_ofs),
        "lease": products.compute_lease_overdue(src, as_ofs),
        "other": products.get_registered_users(src, as_ofs),
    }
    labelled_pools = {
        product: pool.select(
            "user_id", "base_month", lit(product).alias("product"), "mob", "model_od"
        )
        for product, pool in pools.items()
    }
    # Only the lease pool can contain duplicate users: one row per spelling of their national ID.
    labelled_pools["lease"] = labelled_pools["lease"].distinct()
    return union_all(labelled_pools.values()).join(
        match_users_to_registry(src), "user_id", "left"
    )


def target_pool(pools: DataFrame) -> DataFrame:
    """Return one row per person, user and base month in `product_pools`, with person-level metrics.

    Each person gets the maximum months on book and overdue days across their users and products. When the
    input spans several months, months on book are corrected to prevent downgrades to a lower band.
    """
    members = pools.select(
        person_or_user_id(), "user_id", "base_month", "mob", "model_od"
    )
    persons = members.groupBy(PERSON_KEY, "base_month").agg(
        F.max("mob").alias("mob"), F.max(zero_if_null("model_od")).alias("model_od")
    )
    mob = col("corrected_mob")
    eligible_persons = with_corrected_mob(persons, PERSON_KEY).filter(mob >= 0)
    return lookup(
        members.select(PERSON_KEY, "user_id", "base_month").distinct(),
        eligible_persons,
        [PERSON_KEY, "base_month"],
    ).select(
        PERSON_KEY,
        "user_id",
        "base_month",
        mob.alias("mob"),
        "model_od",
        mob_group(mob).alias("mob_group"),
        (col("model_od") > DEFAULT_AFTER_DAYS).cast("int").alias("model_event"),
    )
