"""Loan book ageing reports: roll rates for credit lines and vintage curves for pay-later cohorts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    explode,
    isnull,
    lit,
    posexplode,
    sequence,
    to_date,
    when,
)

from scoreloom.as_of import AsOf
from scoreloom.functions.dates import calendar_months_between, month_index, year_month
from scoreloom.functions.numbers import bucketize, zero_if_null, total
from scoreloom.lending.accounts import get_accounts, is_granted, is_instalment
from scoreloom.pools.target import DEFAULT_AFTER_DAYS
from scoreloom.sources.catalog import Sources

# Delinquency bucket labels, and the lower bound in overdue days of each bucket after the first.
DELINQUENCY_BUCKETS = ("current", "1-15", "16-30", "31-60", "61-90", "91-180", "181+")
BUCKET_LOWER_BOUNDS = (1, 16, 31, 61, 91, 181)


def compute_roll_rates(src: Sources, as_of: AsOf, months: int) -> DataFrame:
    """Compute monthly delinquency bucket transitions for billed credit lines over the last `months` months.

    A single aggregation per account finds its oldest overdue invoice at every month end, so individual invoices
    are neither exploded per month nor shuffled.
    """
    due = to_date("due_date")
    paid = to_date("fully_paid_date")
    month_ends = [as_of.month_end(offset) for offset in range(-months - 1, 0)]
    overdue_days = (
        datediff(lit(end), F.min(when(paid.isNull() | (paid > end), due)))
        for end in month_ends
    )
    credit_lines = (
        src["invoices"]
        .filter((col("invoice_type") == "MONTHLY") & (col("invoice_amt") > 0))
        .filter(col("due_date") < as_of.month_start())
        .groupBy("account_id")
        .agg(F.min(due).alias("first_due"), array(*overdue_days).alias("overdue_days"))
        .join(get_accounts(src, "CREDIT"), "account_id")
    )

    def bucket_at(month_pos: Column) -> Column:
        return bucketize(
            zero_if_null(col("overdue_days")[month_pos]),
            BUCKET_LOWER_BOUNDS,
            DELINQUENCY_BUCKETS,
        )

    month_pos = col("place")
    from_bucket_window = Window.partitionBy("year_month", "from_bucket")
    return (
        credit_lines.select("*", posexplode(lit(month_ends[:-1])).alias("place", "eve"))
        .filter(col("first_due") <= col("eve"))
        .groupBy(
            year_month(date_add("eve", 1)).alias("year_month"),
            bucket_at(month_pos).alias("from_bucket"),
            bucket_at(month_pos + 1).alias("to_bucket"),
        )
        .agg(count("*").alias("account_count"))
        .withColumn(
            "roll_rate",
            col("account_count") / F.sum("account_count").over(from_bucket_window),
        )
    )


def compute_vintage_curves(src: Sources, as_of: AsOf) -> DataFrame:
    """Compute cumulative defaults of pay-later loans by monthly cohort and elapsed months on book."""
    default_day = date_add("due_date", DEFAULT_AFTER_DAYS + 1)
    defaults = (
        src["invoices"]
        .filter(is_instalment() & (default_day < as_of.month_start()))
        .filter(isnull("fully_paid_date") | (col("fully_paid_date") >= default_day))
        .groupBy("loan_id")
        .agg(F.min(default_day).alias("default_day"))
    )
    cohorts = (
        src["loans"]
        .filter(is_granted() & (col("created_date") < as_of.month_start()))
        .join(get_accounts(src, "BNPL"), "account_id")
        .join(defaults, "loan_id", "left")
        .groupBy(
            year_month("created_date").alias("cohort_month"),
            calendar_months_between("created_date", "default_day").alias("default_mob"),
        )
        .agg(count("*").alias("loans"), total("principal_amt").alias("principal"))
    )
    cohort_age = month_index(lit(as_of.month(-1))) - month_index(col("cohort_month"))
    has_defaulted = col("default_mob") <= col("mob")
    return (
        cohorts.withColumn("mob", explode(sequence(lit(0), cohort_age)))
        .groupBy("cohort_month", "mob")
        .agg(
            F.sum("loans").alias("loan_count"),
            zero_if_null(F.sum(when(has_defaulted, col("loans")))).alias(
                "default_count"
            ),
            zero_if_null(total(when(has_defaulted, col("principal")))).alias(
                "default_amt"
            ),
        )
        .withColumn("default_rate", col("default_count") / col("loan_count"))
    )
