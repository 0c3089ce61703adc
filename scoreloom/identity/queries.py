"""Named queries for identity resolution."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.identity.clusters import cluster_users
from scoreloom.identity.persons import get_person_user_pairs
from scoreloom.sources.catalog import Sources
from scoreloom.sources.store import TableStore


def person_user_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the person-to-user mapping, so features can aggregate over all of a person's user ids."""
    store = TableStore(spark, output_dir)
    store.replace(
        "person_user_map", get_person_user_pairs(Sources.parquet(spark, data_dir))
    )
    return store.read("person_user_map")


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users transitively by shared person, national id, or current or previous phone number."""
    return cluster_users(Sources.parquet(spark, data_dir))
