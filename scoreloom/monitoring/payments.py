"""Approximate payment statistics from fixed-size sketches built in parallel."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
)

from scoreloom.as_of import AsOf
from scoreloom.functions.dates import year_month
from scoreloom.monitoring.scores import QUANTILE_ACCURACY
from scoreloom.sources.catalog import Sources
from scoreloom.wallet.funding import get_funded_purchases
from scoreloom.wallet.payments import is_purchase

# A sketch has 2**14 registers, which gives a standard error of about 0.8%.
SKETCH_BITS = 14
ALL_MONTHS = 0


def payer_sketches(src: Sources) -> DataFrame:
    """Build a HyperLogLog `sketch` of paying users per merchant category and month."""
    categories = src["merchants"].filter(isnotnull("category"))
    return (
        src["wallet_txns"]
        .filter(is_purchase() & isnotnull("user_id"))
        .join(categories, "merchant_id")
        .groupBy("category", year_month("transaction_date").alias("year_month"))
        .agg(hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch"))
    )


def estimate_distinct_payers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct payers per category and month by merging `payer_sketches`. Month 0 covers all months."""
    return (
        sketches.withColumn("year_month", explode(array("year_month", lit(ALL_MONTHS))))
        .groupBy("category", "year_month")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("payer_estimate"))
    )


def estimate_amount_quantiles(wallet_txns: DataFrame, as_of: AsOf) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of purchase amounts per funding type and month."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantile_cols = [
        col("amounts")[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return (
        get_funded_purchases(wallet_txns.filter(col("amount") > 0), as_of)
        .fillna({"ptype": "Unknown"})
        .groupBy("ptype", year_month("transaction_date").alias("year_month"))
        .agg(
            count("*").alias("payment_count"),
            percentile_approx(
                "amount", list(quantiles.values()), QUANTILE_ACCURACY
            ).alias("amounts"),
        )
        .select("ptype", "year_month", "payment_count", *quantile_cols)
    )
