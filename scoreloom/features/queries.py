"""Named queries for the feature blocks, computed for all persons without filtering to the pool."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scoreloom.as_of import DEFAULT_AS_OF, AsOf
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
from scoreloom.features.assembly import FeatureBlock
from scoreloom.features.inputs import FeatureInputs
from scoreloom.identity.persons import PERSON_KEY
from scoreloom.sources.catalog import Sources
from scoreloom.sources.store import TableStore


def transaction_features(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Compute monthly purchase features per person: volume, variability, funding source and time of day."""
    return _run_feature_block(spending.transactions, spark, data_dir, as_of)


def wallet_balance_features(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Compute wallet balance statistics per person over one, three and six months."""
    return _run_feature_block(spending.wallet_balances, spark, data_dir, as_of)


def service_features(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Count the merchant categories and the telecom and transport services each person used."""
    return _run_feature_block(spending.services, spark, data_dir, as_of)


def parking_features(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Sum each person's parking payments over six months."""
    return _run_feature_block(spending.parking, spark, data_dir, as_of)


def gaming_features(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Sum each person's gaming spend over six months, paid from the wallet or by phone number."""
    return _run_feature_block(games.gaming, spark, data_dir, as_of)


def app_usage_features(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Compute mini-program usage features per person: frequency, regularity and time of day."""
    return _run_feature_block(activity.app_usage, spark, data_dir, as_of)


def device_features(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Count the handset models that each person uses in a typical month."""
    return _run_feature_block(activity.devices, spark, data_dir, as_of)


def tenure_features(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Count the days since each person joined the app and since they signed their first contract."""
    return _run_feature_block(profile.tenure, spark, data_dir, as_of)


def age_features(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each person's age from a birth date entered in either of two formats."""
    return _run_feature_block(profile.age, spark, data_dir, as_of)


def kyc_features(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Return the type of KYC check each person passed before the base month."""
    return _run_feature_block(profile.kyc, spark, data_dir, as_of)


def phone_number_as_of(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Resolve each person's primary phone number for the base month."""
    return _run_feature_block(profile.phone_number, spark, data_dir, as_of)


def number_value_features(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Flag phone numbers with premium digit patterns, a proxy for the holder's wealth."""
    return _run_feature_block(profile.number_patterns, spark, data_dir, as_of)


def car_ownership_features(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Infer car ownership from the vehicle registry or from payments linked to a plate number."""
    return _run_feature_block(cars.car_ownership, spark, data_dir, as_of)


def limit_request_features(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Count the days with a limit decision per person, as a measure of credit demand."""
    return _run_feature_block(limits.limit_requests, spark, data_dir, as_of)


def limit_utilisation_features(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each person's credit and BNPL limit utilisation over two years."""
    return _run_feature_block(limits.limit_utilisation, spark, data_dir, as_of)


def balance_12m(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Sum each person's balances over twelve months to distinguish active from dormant borrowers."""
    return _run_feature_block(limits.yearly_balances, spark, data_dir, as_of)


def bnpl_repayment_features(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Bucket each person's BNPL repayments by days overdue, over 6, 12 and 24 months."""
    return _run_feature_block(repayment.bnpl_repayment, spark, data_dir, as_of)


def credit_repayment_features(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Bucket each person's credit-line invoices by days overdue, and sum paid INSTANT invoices."""
    return _run_feature_block(repayment.credit_repayment, spark, data_dir, as_of)


def lease_repayment_features(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Bucket each person's lease invoices by days overdue, and sum paid INSTANT invoices."""
    return _run_feature_block(repayment.lease_repayment, spark, data_dir, as_of)


def loan_ageing_totals(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Combine the overdue features of the three lending products into one row per person."""
    return _run_feature_block(repayment.ageing_totals, spark, data_dir, as_of)


def product_usage_features(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each person's loan count, total amount and recency per product."""
    return _run_feature_block(borrowing.product_usage, spark, data_dir, as_of)


def loan_usage_totals(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each person's loan count, total amount and recency across all products."""
    return _run_feature_block(borrowing.usage_totals, spark, data_dir, as_of)


def borrowing_streaks(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Find the runs of consecutive days on which a person drew credit or took leases."""
    return borrowing.streaks(FeatureInputs(Sources.parquet(spark, data_dir), as_of))


def contract_dates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each user's contract signing date, which is only recorded in their profile text."""
    store = TableStore(spark, output_dir)
    store.replace(
        "contracts", profile.contracts(Sources.parquet(spark, data_dir)["wallet_users"])
    )
    return store.read("contracts")


def _run_feature_block(
    block: FeatureBlock, spark: SparkSession, data_dir: str, as_of: AsOf
) -> DataFrame:
    features = block(FeatureInputs(Sources.parquet(spark, data_dir), as_of))
    return features.select(
        PERSON_KEY, lit(as_of.base_month).alias("base_month"), *features.columns[1:]
    )
