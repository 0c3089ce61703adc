"""Cluster users linked directly or transitively by person, national id or phone number."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from scoreloom.identity.persons import (
    national_id,
    person_or_user_id,
    match_users_to_registry,
)
from scoreloom.identity.phones import PHONE_CHANGE_TYPE
from scoreloom.operators.components import find_connected_components
from scoreloom.operators.joins import lookup, union_all
from scoreloom.sources.catalog import Sources
from scoreloom.sources.feed import extract_feed_records


def cluster_users(src: Sources) -> DataFrame:
    """Return every user with their `cluster_id` (the cluster's minimum user id) and `cluster_size`."""
    components = find_connected_components(_build_edges(src)).toDF(
        "user_id", "cluster_id"
    )
    cluster_sizes = components.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    users = src["wallet_users"].select("user_id").join(components, "user_id", "left")
    users = users.withColumn("cluster_id", coalesce("cluster_id", "user_id"))
    return lookup(users, cluster_sizes, ["cluster_id"], "left").select(
        "user_id", "cluster_id", coalesce("cluster_size", lit(1)).alias("cluster_size")
    )


def _build_edges(src: Sources) -> DataFrame:
    """Link users who share an identifier to the minimum user id among them, so n users produce n edges, not n^2."""
    identifiers = _extract_identifiers(src)
    shared_identifiers = (
        identifiers.groupBy("kind", "value")
        .agg(F.min("node").alias("neighbour"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    return lookup(identifiers, shared_identifiers, ["kind", "value"]).select(
        "node", "neighbour"
    )


def _extract_identifiers(src: Sources) -> DataFrame:
    """Return each user's distinct identifiers by kind, excluding null and empty values."""

    def select_identifier(kind: str, df: DataFrame, value: Column) -> DataFrame:
        return df.select(
            col("user_id").alias("node"), lit(kind).alias("kind"), value.alias("value")
        )

    users = src["wallet_users"]
    previous_numbers = (
        extract_feed_records(src["app_feed"], "command", ["a_type", "old_state"])
        .filter(col("a_type") == PHONE_CHANGE_TYPE)
        .select("user_id", "old_state")
        .distinct()
        .join(users, "user_id", "left_semi")
    )
    identifiers = [
        select_identifier(
            "person", match_users_to_registry(src), person_or_user_id().cast("string")
        ),
        select_identifier("national_id", users, national_id()),
        select_identifier("phone", users, col("device_no")),
        select_identifier("phone", previous_numbers, col("old_state")),
    ]
    return (
        union_all(identifiers)
        .filter((col("value") != "") & isnotnull("node"))
        .distinct()
    )
