"""Named queries on the borrower pools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scoreloom.as_of import DEFAULT_AS_OF, AsOf
from scoreloom.pools import products
from scoreloom.pools.months_on_book import mob_group, with_corrected_mob
from scoreloom.pools.target import product_pools
from scoreloom.sources.catalog import Sources


def bnpl_pool(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Return BNPL borrowers with their current limit, status and months on book."""
    return products.get_bnpl_borrowers(Sources.parquet(spark, data_dir), [as_of])


def bnpl_pool_overdue(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Return billed BNPL borrowers with their maximum overdue days over the previous six months."""
    return products.compute_bnpl_overdue(
        Sources.parquet(spark, data_dir), [as_of]
    ).drop("former_model_od")


def bnpl_overdue_rule_compare(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Flag users who are overdue only under the legacy rule, which also included invoices due in the base month."""
    newly_overdue = (col("model_od") == 0) & (col("former_model_od") > 0)
    pool = products.compute_bnpl_overdue(Sources.parquet(spark, data_dir), [as_of])
    return pool.select(
        "user_id", "model_od", "former_model_od", newly_overdue.alias("newly_overdue")
    )


def credit_pool_overdue(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Return on-book credit line borrowers with months on book and maximum recent overdue days."""
    return products.compute_credit_overdue(Sources.parquet(spark, data_dir), [as_of])


def lease_pool_overdue(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Return the app users of on-book lease holders with months on book and maximum recent overdue days."""
    return products.compute_lease_overdue(Sources.parquet(spark, data_dir), [as_of])


def product_pool_union(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Union all borrowers and active registered users, labelled by product and matched to persons."""
    return product_pools(Sources.parquet(spark, data_dir), [as_of])


def mob_non_downgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct stored months on book that dropped into a lower band, which would switch a user's scorecard."""
    history = Sources.parquet(spark, data_dir)["feature_history"].select(
        "user_id", "base_month", "mob"
    )
    return with_corrected_mob(history, "user_id").withColumn(
        "mob_group", mob_group(col("corrected_mob"))
    )
