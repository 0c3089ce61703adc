"""Infer the funding source of wallet purchases.

The wallet does not record the funding source. However, a purchase paid by card, bank or credit is shortly
preceded by a deposit or payout of the same amount, which identifies the source.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from scoreloom.as_of import AsOf
from scoreloom.functions.dates import year_month
from scoreloom.functions.numbers import first_match
from scoreloom.operators.intervals import with_recent_events
from scoreloom.operators.joins import has_hot_key
from scoreloom.wallet.payments import is_purchase

FUNDING_WINDOW_SECONDS = 60

CREDIT = "Credit"
SAVED_CARD = "Saved card"
OWN_BALANCE = "Debit"

# Maps each partner bank's name prefix to its payment service.
BANK_SERVICES = {"Orvane": "Social pay", "Kelmarn": "QR pay"}


def is_funding() -> Column:
    """Return whether a transaction is a bank deposit or a credit payout."""
    return col("transaction_type").contains("BDPT") | _is_payout()


def get_funded_purchases(wallet_txns: DataFrame, as_of: AsOf) -> DataFrame:
    """Return deduplicated purchases in the lookback window with their `year_month` and funding type `ptype`.

    If several funding transactions match in the preceding minute, the alphabetically first label is used.
    `ptype` is 'Debit' if none match, and null if all matches have an unknown source.
    """
    recent_txns = wallet_txns.filter(as_of.looks_back_on("transaction_date"))
    purchases = recent_txns.filter(is_purchase()).select(
        "transaction_id", "user_id", "transaction_date", "amount"
    )
    funding_txns = recent_txns.filter(is_funding()).withColumn("label", _funding_type())
    labels = [*sorted([CREDIT, SAVED_CARD, *BANK_SERVICES.values()]), None]
    label_by_flag = {f"funded_{index}": label for index, label in enumerate(labels)}
    conditions = {
        flag: col("label").eqNullSafe(label) for flag, label in label_by_flag.items()
    }
    flagged = with_recent_events(
        purchases,
        funding_txns,
        "transaction_date",
        ["user_id", "amount"],
        conditions,
        FUNDING_WINDOW_SECONDS,
    )
    ptype = first_match(
        [(col(flag), label) for flag, label in label_by_flag.items()], OWN_BALANCE
    )
    month = year_month("transaction_date").alias("year_month")
    funded_purchases = flagged.select(*purchases.columns, month, ptype.alias("ptype"))
    if not has_hot_key(purchases.select("user_id", month)):
        # Deduplication and the downstream aggregation by user and month can then share one shuffle.
        funded_purchases = funded_purchases.repartition("user_id", "year_month")
    return funded_purchases.distinct()


def _is_payout() -> Column:
    return col("transaction_type").contains("M2P")


def _funding_type() -> Column:
    bank_cases = [
        (col("bank_name").startswith(bank), service)
        for bank, service in BANK_SERVICES.items()
    ]
    return first_match(
        [
            (_is_payout(), CREDIT),
            (col("request_type").contains("CARD"), SAVED_CARD),
            *bank_cases,
        ]
    )
