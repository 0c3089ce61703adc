"""Vehicle-related payments: parking and traffic fines."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    posexplode,
    schema_of_variant,
    substring,
)

from scoreloom.functions.numbers import MONEY_TYPE
from scoreloom.functions.parsing import iso_day, extract_python_list_field, text_amount
from scoreloom.sources.catalog import Sources
from scoreloom.sources.feed import (
    filter_created_between,
    extract_feed_records,
    extract_timestamped_records,
)

# Penalty bills itemise individual fines from this date onwards.
FIRST_ITEMISED_BILL_DATE = date(2024, 6, 1)


def get_paid_parking(app_feed: DataFrame, end_date: date) -> DataFrame:
    """Return paid parking records up to `end_date`, with a numeric `amount`. Duplicates are kept.

    `createdat` is retained so that later `filter_created_between` filters are pushed down to the scan,
    whether or not the result is materialised.
    """
    fields = ["plate_number", "amount", "payment_type", "refund_amount", "pay"]
    return (
        extract_feed_records(
            filter_created_between(app_feed, None, end_date),
            "parking",
            fields,
            raw=["createdat"],
        )
        .filter(isnotnull("time") & (col("pay") == "True"))
        .withColumn("amount", text_amount(col("amount")))
        .drop("pay")
    )


def filter_to_active_lots(sources: Sources, parking: DataFrame) -> DataFrame:
    """Filter parking records to lots that are in operation."""
    return parking.join(
        sources["merchants"].filter(col("status") == "working"),
        "merchant_id",
        "left_semi",
    )


def get_paid_fines(app_feed: DataFrame) -> DataFrame:
    """Explode paid penalty bills into one row per positive fine. Bills with a malformed fine list are dropped."""
    bills = (
        extract_timestamped_records(
            app_feed,
            "penalty",
            ["plate_number", "paid_date", "inv_data"],
            first=FIRST_ITEMISED_BILL_DATE,
        )
        .withColumn("paid_day", iso_day(substring("paid_date", 1, 10)))
        .filter(isnotnull("paid_day"))
        .select("record_id", "user_id", "plate_number", "paid_day", "inv_data")
        .distinct()
    )
    raw_amount = col("stated")
    is_numeric = schema_of_variant(raw_amount).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return (
        bills.select(
            "*",
            posexplode(extract_python_list_field(col("inv_data"), "amount")).alias(
                "index", "stated"
            ),
        )
        .withColumn("amount", raw_amount.try_cast(MONEY_TYPE))
        .filter(is_numeric & (raw_amount.try_cast("double") > 0) & isnotnull("amount"))
        .select(
            "record_id",
            (col("index") + 1).alias("fine_no"),
            "user_id",
            "plate_number",
            "paid_day",
            "amount",
        )
    )
