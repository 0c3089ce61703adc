"""Handset leases: invoice date parsing, credit limit matching and device classification."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull

from scoreloom.as_of import DateRange
from scoreloom.functions.dates import SECONDS_PER_DAY
from scoreloom.functions.numbers import first_match
from scoreloom.functions.parsing import parse_first_json_object, named_month_day
from scoreloom.lending.accounts import (
    get_accounts,
    get_accounts_with_holder,
    is_granted,
    filter_account_log,
)
from scoreloom.operators.intervals import (
    join_distinct_values_within,
    sum_distinct_within,
)
from scoreloom.sources.catalog import Sources

# Maps each device group (category and brand) to a model name regex. The first match wins.
DEVICE_GROUPS = {
    "phone_pomra": "pomphone",
    "watch_pomra": "pomra.*watch",
    "accessory_pomra": "pompod",
    "watch_sorvik": "(sorvik|nebrix).*(watch|band)",
    "accessory_sorvik": "nebrix.*buds|sorvik.*adapter",
    "phone_sorvik": "sorvik|nebrix",
    "watch_hanlu": "hanlu.*(watch|band|fit)",
    "accessory_hanlu": "hanlu.*buds",
    "phone_hanlu": "hanlu",
    "phone_zetu": "zetu",
    "accessory_adapter": "adapter",
}


def get_dated_invoices(src: Sources, due_range: DateRange | None = None) -> DataFrame:
    """Return invoices with a parseable `due_day`, optionally within `due_range`, and their latest `paid_day`."""
    last_paid = (
        src["repayments"]
        .filter(isnotnull("created_text"))
        .groupBy("invoice_id")
        .agg(F.max(named_month_day(col("created_text"))).alias("paid_day"))
    )
    return (
        src["invoices"]
        .filter(isnotnull("due_text"))
        .withColumn("due_day", named_month_day(col("due_text")))
        .filter(due_range.hold("due_day") if due_range else isnotnull("due_day"))
        .join(last_paid, "invoice_id", "left")
        .select(
            "invoice_id",
            "loan_id",
            "invoice_type",
            "invoice_amt",
            "due_day",
            "paid_day",
        )
    )


def match_limits_to_leases(src: Sources) -> DataFrame:
    """Join each granted limit to the distinct amounts the user leased in the 24 hours after the decision."""
    matches = join_distinct_values_within(
        _get_limit_decisions(src),
        "decided_at",
        _get_activated_leases(src),
        "created_date",
        ["user_id"],
        "loan_amt",
        SECONDS_PER_DAY,
    )
    return matches.select("user_id", "decided_at", "total_limit", "loan_amt")


def sum_limit_drawdowns(src: Sources, decision_range: DateRange) -> DataFrame:
    """Sum the `match_limits_to_leases` amounts per decision in `decision_range`, without materialising the pairs."""
    decisions = _get_limit_decisions(src).filter(decision_range.hold("decided_at"))
    activations = _get_activated_leases(src).filter(
        col("created_date") >= decision_range.first
    )
    return sum_distinct_within(
        decisions,
        "decided_at",
        activations,
        "created_date",
        ["user_id"],
        "loan_amt",
        SECONDS_PER_DAY,
    )


def classify_leased_devices(
    src: Sources, groups: Mapping[str, str] = DEVICE_GROUPS
) -> DataFrame:
    """Return the model, type and device group of the first product in each granted lease."""
    model = col("model_name")
    group = first_match(
        [(model.rlike(f"(?isu){pattern}"), name) for name, pattern in groups.items()],
        "other",
    )
    return (
        src["loans"]
        .filter(is_granted())
        .withColumn(
            "device",
            parse_first_json_object(
                col("products"), ["modelName", "type", "inventoryType"]
            ),
        )
        .select(
            "loan_id",
            "account_id",
            col("device.modelName").alias("model_name"),
            coalesce("device.type", "device.inventoryType").alias("product_type"),
        )
        .join(get_accounts(src, "LEASE"), "account_id")
        .select("loan_id", "model_name", "product_type", group.alias("device_group"))
    )


def _get_limit_decisions(src: Sources) -> DataFrame:
    return (
        filter_account_log(src["account_log"], "REQUEST")
        .filter(isnotnull("created_date") & (col("credit_limit") > 0))
        .join(get_accounts_with_holder(src, "LEASE"), "account_id")
        .select(
            "user_id",
            col("created_date").alias("decided_at"),
            col("credit_limit").alias("total_limit"),
        )
        .distinct()
    )


def _get_activated_leases(src: Sources) -> DataFrame:
    """Return activated leases, including those that were later cancelled."""
    return (
        src["loans"]
        .filter((col("status") != "PENDING") & isnotnull("created_date"))
        .join(get_accounts_with_holder(src, "LEASE"), "account_id")
        .select("user_id", "created_date", col("principal_amt").alias("loan_amt"))
    )
