"""Named queries on wallet payments and services."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scoreloom.as_of import DEFAULT_AS_OF, AsOf
from scoreloom.sources.catalog import Sources
from scoreloom.wallet.funding import get_funded_purchases
from scoreloom.wallet.mobility import get_paid_fines, get_paid_parking
from scoreloom.wallet.payments import compute_net_spending, compute_rolling_spend
from scoreloom.wallet.services import build_service_usage

# Default as-of dates for the rolling spend report.
DEFAULT_SPEND_DAYS = tuple(
    map(AsOf.parse, ("2025-04-30", "2025-05-30", "2025-06-30", "2025-07-03"))
)


def net_payments(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """List six months of merchant payments with their amounts net of refunds and disputes."""
    return compute_net_spending(Sources.parquet(spark, data_dir), as_of)


def payment_funding_match(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Classify each purchase by funding source: wallet balance, card, bank or credit."""
    return get_funded_purchases(
        Sources.parquet(spark, data_dir)["wallet_txns"], as_of
    ).drop("year_month")


def service_use_union(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Union wallet spending, postpaid parking, orders and calls into one service usage table."""
    sources = Sources.parquet(spark, data_dir)
    return build_service_usage(
        sources,
        as_of,
        compute_net_spending(sources, as_of),
        get_paid_parking(sources["app_feed"], as_of.day),
    )


def penalty_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode paid traffic penalty bills into individual fines."""
    return get_paid_fines(Sources.parquet(spark, data_dir)["app_feed"])


def rolling_spend_as_of(
    spark: SparkSession,
    data_dir: str,
    as_ofs: Sequence[AsOf] = DEFAULT_SPEND_DAYS,
    months_back: Sequence[int] = (1, 3, 6),
) -> DataFrame:
    """Count and sum each user's purchases for every combination of as-of date and lookback period."""
    return compute_rolling_spend(
        Sources.parquet(spark, data_dir)["wallet_txns"], as_ofs, months_back
    )
