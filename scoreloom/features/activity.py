"""App usage and device features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from scoreloom.features.inputs import FeatureInputs
from scoreloom.functions.dates import in_day_part, year_month
from scoreloom.functions.numbers import exact_stddev, rounded_ratio
from scoreloom.identity.persons import PERSON_KEY
from scoreloom.sources.feed import extract_records_in_date_range


def app_usage(inputs: FeatureInputs) -> DataFrame:
    """Compute mini-program usage frequency and time-of-day features. Months with no usage are excluded."""
    count_conditions = {
        "opened": lit(True),
        "at_night": in_day_part("time", "night"),
        "in_morning": in_day_part("time", "morning"),
    }
    monthly_usage = (
        inputs.by_user(
            extract_records_in_date_range(
                inputs.src["app_feed"], "usage", inputs.as_of.recent_days
            ),
            "app_feed",
        )
        .select("record_id", "user_id", "time")
        .distinct()
        .groupBy("user_id", year_month("time").alias("year_month"))
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    return (
        inputs.by_person(inputs.with_person(monthly_usage))
        .groupBy(PERSON_KEY, "year_month")
        .agg(*(F.sum(name).alias(name) for name in count_conditions))
        .groupBy(PERSON_KEY)
        .agg(
            exact_stddev(col("at_night")).alias("night_usage_count_std_w_6m"),
            F.sum(when(inputs.in_last(1), col("in_morning"))).alias(
                "morning_usage_count_sum_w_1m"
            ),
            rounded_ratio(F.sum("in_morning"), F.sum("opened"), 4).alias(
                "morning_usage_per_w_6m"
            ),
            count_if(col("at_night") > 0).alias("night_usage_month_w_6m"),
            F.sum("opened").alias("mp_usage_count_sum_w_6m"),
            exact_stddev(col("opened")).alias("mp_usage_count_std_w_6m"),
        )
    )


def devices(inputs: FeatureInputs) -> DataFrame:
    """Average the monthly count of distinct device models, using each month's maximum across a person's users."""
    monthly_model_counts = (
        inputs.by_user(
            extract_records_in_date_range(
                inputs.src["app_feed"], "device", inputs.as_of.recent_days, ["model"]
            ),
            "app_feed",
        )
        .groupBy("user_id", year_month("time").alias("year_month"))
        .agg(count_distinct("model").alias("models"))
    )
    return (
        inputs.by_person(inputs.with_person(monthly_model_counts))
        .groupBy(PERSON_KEY, "year_month")
        .agg(F.max("models").alias("models"))
        .groupBy(PERSON_KEY)
        .agg(
            rounded_ratio(F.sum("models"), count("*"), 2).alias(
                "avg_device_model_cnt_w_6m"
            )
        )
    )
