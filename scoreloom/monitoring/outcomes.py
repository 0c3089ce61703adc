"""Join scores to the loan book to report repayment outcomes for past scores and exposure under current ones."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    datediff,
    greatest,
    isnotnull,
    isnull,
    last_day,
    least,
    lit,
    posexplode,
    struct,
    trunc,
    when,
)

from scoreloom.as_of import ONE_DAY, AsOf
from scoreloom.functions.dates import month_index, year_month
from scoreloom.functions.numbers import bucketize, first_match, zero_if_null, total
from scoreloom.identity.persons import PERSON_KEY, national_id, get_person_user_pairs
from scoreloom.lending.bills import bills
from scoreloom.monitoring.loan_book import BUCKET_LOWER_BOUNDS, DELINQUENCY_BUCKETS
from scoreloom.operators.joins import lookup
from scoreloom.pools.target import DEFAULT_AFTER_DAYS
from scoreloom.sources.catalog import Sources

OUTCOME_MONTHS = 12
UNSCORED = "unscored"


def compute_score_outcomes(src: Sources, scores: DataFrame, as_of: AsOf) -> DataFrame:
    """Compute each user's bill count and maximum overdue days in the 12-month window starting at each scored month.

    The `outcome` is 'bad' beyond 90 overdue days, else 'open' while the window is incomplete, else 'good' or
    'no_bills'. Bills of all users who share a person with the user are counted once each. To avoid a user-level
    self-join, users with the same set of persons are grouped and only overlapping groups are joined.
    """
    memberships = _group_users_by_person_set(src)
    user_groups = memberships.select("user_id", "circle").distinct()
    group_persons = memberships.select("circle", PERSON_KEY).distinct()
    overlapping_groups = (
        group_persons.join(
            group_persons.withColumnRenamed("circle", "other"), PERSON_KEY
        )
        .filter(col("circle") != col("other"))
        .select("circle", "other")
        .distinct()
    )

    def with_group_key(df: DataFrame) -> DataFrame:
        group_key = coalesce("circle", concat(lit("user "), "user_id"))
        return df.join(user_groups, "user_id", "left").withColumn("circle", group_key)

    def aggregate_by_group(df: DataFrame) -> DataFrame:
        measures = [
            F.sum("bill_count").alias("bill_count"),
            F.max("worst_od").alias("worst_od"),
        ]
        return df.groupBy("circle", "base_month").agg(*measures)

    group_stats = aggregate_by_group(
        with_group_key(_aggregate_bills_by_base_month(bills(src), as_of))
    )
    overlap_stats = (
        group_stats.join(overlapping_groups, "circle")
        .withColumn("circle", col("other"))
        .drop("other")
    )
    last_complete_month = month_index(
        lit(AsOf(as_of.day + ONE_DAY).month(-OUTCOME_MONTHS))
    )
    outcome = first_match(
        [
            (col("worst_od") > DEFAULT_AFTER_DAYS, "bad"),
            (month_index(col("base_month")) > last_complete_month, "open"),
            (col("bill_count") > 0, "good"),
        ],
        "no_bills",
    )
    joined = lookup(
        with_group_key(scores),
        aggregate_by_group(group_stats.unionByName(overlap_stats)),
        ["circle", "base_month"],
        "left",
    )
    labelled = joined.withColumns(
        {"bill_count": zero_if_null("bill_count"), "outcome": outcome}
    )
    return labelled.select(
        "user_id", "base_month", "score", "bill_count", "worst_od", "outcome"
    )


def compute_exposure(src: Sources, scores: DataFrame, as_of: AsOf) -> DataFrame:
    """Aggregate open bills by product, score bin and delinquency bucket, with their share of the product's balance.

    Loans count in full from origination; credit lines count only the amount billed by month end.
    Users with multiple scores are assigned to the bin of their lowest score.
    """
    day = lit(as_of.day)
    is_credit = col("product") == "CREDIT"
    is_incurred = when(is_credit, col("due_day") <= as_of.month_end()).otherwise(
        col("loan_day") <= day
    )
    open_balances = (
        bills(src)
        .filter(is_incurred & (isnull("paid_day") | (col("paid_day") > day)))
        .groupBy(
            "user_id",
            "product",
            bucketize(
                datediff(day, "due_day"), BUCKET_LOWER_BOUNDS, DELINQUENCY_BUCKETS
            ).alias("bucket"),
        )
        .agg(count("*").alias("bills"), total("invoice_amt").alias("amount"))
    )
    lowest_score_bin = F.min(struct(isnull("score"), "score", "score_bin"))["score_bin"]
    # Force a sort-merge join: scores compress so well that Spark would otherwise broadcast millions of rows.
    user_bins = (
        scores.groupBy("user_id").agg(lowest_score_bin.alias("score_bin")).hint("merge")
    )
    product_amount = F.sum("open_amt").over(Window.partitionBy("product"))
    return (
        open_balances.join(user_bins, "user_id", "left")
        .groupBy(
            "product", coalesce("score_bin", lit(UNSCORED)).alias("score_bin"), "bucket"
        )
        .agg(
            F.sum("bills").alias("bill_count"),
            count("user_id").alias("user_count"),
            total("amount").alias("open_amt"),
        )
        .withColumn(
            "amt_share", col("open_amt").cast("double") / product_amount.cast("double")
        )
    )


def _group_users_by_person_set(src: Sources) -> DataFrame:
    """Return person-user pairs with a group key (`circle`) shared only by users with the same set of persons.

    Most users map to one person and are keyed by that person. Multiple persons come from a national id, which is
    used as the key instead, unless the user id is the fallback key for one of them; then the user id is used.
    """
    person_users = get_person_user_pairs(src)
    group_key = first_match(
        [
            (col("persons") == 1, concat(lit("person "), "only_person")),
            (col("stands_in"), concat(lit("user "), "user_id")),
        ],
        concat(lit("id "), "national_id"),
    )
    user_groups = (
        person_users.groupBy("user_id")
        .agg(
            count("*").alias("persons"),
            F.min(PERSON_KEY).alias("only_person"),
            bool_or(col(PERSON_KEY) == col("user_id")).alias("stands_in"),
        )
        .join(src["wallet_users"].select("user_id", national_id()), "user_id")
        .select("user_id", group_key.alias("circle"))
    )
    return person_users.join(user_groups, "user_id")


def _aggregate_bills_by_base_month(bills_df: DataFrame, as_of: AsOf) -> DataFrame:
    """Compute `bill_count` and `worst_od` per user and due month, for each `base_month` whose window covers it."""
    due_month = trunc("due_day", "month")

    def overdue_days(months_before: int) -> Column:
        window_end = last_day(add_months(due_month, OUTCOME_MONTHS - 1 - months_before))
        return greatest(
            datediff(least("paid_day", window_end, lit(as_of.day)), "due_day"), lit(0)
        )

    return (
        bills_df.filter(isnotnull("user_id") & (col("due_day") <= as_of.day))
        .groupBy("user_id", due_month.alias("due_month"))
        .agg(
            count("*").alias("bill_count"),
            array(
                *(F.max(overdue_days(months)) for months in range(OUTCOME_MONTHS))
            ).alias("worst"),
        )
        .select("*", posexplode("worst").alias("months_before", "worst_od"))
        .withColumn(
            "base_month", year_month(add_months("due_month", -col("months_before")))
        )
        .select("user_id", "base_month", "bill_count", "worst_od")
    )
