"""Overdue repayment features, per lending product and across all three."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    isnotnull,
    lit,
    to_date,
    when,
)

from scoreloom.as_of import AsOf
from scoreloom.features.inputs import HISTORY_MONTHS, FeatureInputs
from scoreloom.functions.numbers import MONEY_TOTAL_TYPE, zero_if_null, total
from scoreloom.identity.persons import PERSON_KEY
from scoreloom.lending.accounts import LENDING_PRODUCTS
from scoreloom.lending.bnpl_overdue import age_daily_repayments
from scoreloom.lending.leases import get_dated_invoices
from scoreloom.operators.joins import repartition_unless_skewed, union_all


def bnpl_repayment(inputs: FeatureInputs) -> DataFrame:
    """Aggregate BNPL repayments into overdue buckets.

    Buckets are based on payments, so unpaid invoices are excluded and an invoice's amount is counted once per
    partial payment. The maximum and sum of days overdue also include unpaid invoices.
    """
    return _aggregate_by_person(inputs, _aggregate_bnpl_accounts(inputs), "BNPL")


def credit_repayment(inputs: FeatureInputs) -> DataFrame:
    """Aggregate monthly credit-line invoices into overdue buckets, and summarise paid INSTANT invoices."""
    return _aggregate_by_person(inputs, _aggregate_credit_accounts(inputs), "CREDIT")


def lease_repayment(inputs: FeatureInputs) -> DataFrame:
    """Aggregate scheduled lease invoices into overdue buckets, and summarise paid INSTANT invoices.

    Staff deals are excluded.
    """
    return _aggregate_by_person(inputs, _aggregate_lease_accounts(inputs), "LEASE")


def ageing_totals(inputs: FeatureInputs) -> DataFrame:
    """Combine the repayment features of all products into `loan_*` columns.

    A product's missing value is treated as 0 if any other product has a value, so the maximum days overdue
    can be negative only for a person who paid early in all three.
    """
    by_product = {
        "CREDIT": _aggregate_credit_accounts(inputs),
        "LEASE": _aggregate_lease_accounts(inputs),
        "BNPL": _aggregate_bnpl_accounts(inputs),
    }
    accounts = union_all(
        df.withColumn("product", lit(product)) for product, df in by_product.items()
    )

    def merge_across_products(name: str) -> Column:
        if not name.startswith("max_"):
            return _merge_measure(name)
        product_maxima = (
            zero_if_null(F.max(when(col("product") == product, col(name))))
            for product in by_product
        )
        return when(count(name) > 0, greatest(*product_maxima))

    measure_cols = accounts.drop("account_id", "product").columns
    by_person = inputs.with_account_person(accounts, *LENDING_PRODUCTS).groupBy(
        PERSON_KEY
    )
    return by_person.agg(
        *(merge_across_products(name).alias(f"loan_{name}") for name in measure_cols)
    )


def _aggregate_bnpl_accounts(inputs: FeatureInputs) -> DataFrame:
    as_of, weight = inputs.as_of, col("weight")
    repayments = age_daily_repayments(
        inputs.src, [as_of], as_of.last_months(HISTORY_MONTHS)
    )
    source_keys = inputs.src["loans"].select("account_id"), inputs.src[
        "invoices"
    ].select("loan_id")
    repayments = repartition_unless_skewed(
        repayments.filter(isnotnull("account_id")), "account_id", *source_keys
    )
    weighted = repayments.withColumn(
        "invoice_amt", (col("invoice_amt") * weight).cast(MONEY_TOTAL_TYPE)
    )
    measures = _overdue_measures(
        as_of, col("is_payment"), col("od") * weight, count_distinct
    )
    return weighted.groupBy("account_id").agg(*measures)


def _aggregate_credit_accounts(inputs: FeatureInputs) -> DataFrame:
    as_of = inputs.as_of
    invoices = (
        repartition_unless_skewed(
            inputs.src["invoices"].filter(isnotnull("account_id")), "account_id"
        )
        .filter(as_of.last_months(HISTORY_MONTHS).hold("due_date"))
        .withColumns(
            {"due_day": to_date("due_date"), "paid_day": to_date("fully_paid_date")}
        )
    )
    aged_invoices = _with_overdue_days(invoices, as_of).withColumn(
        "od", greatest("od", lit(0))
    )
    return aged_invoices.groupBy("account_id").agg(*_invoice_measures(as_of, "MONTHLY"))


def _aggregate_lease_accounts(inputs: FeatureInputs) -> DataFrame:
    as_of = inputs.as_of
    invoices = get_dated_invoices(inputs.src, as_of.last_months(HISTORY_MONTHS)).filter(
        isnotnull("loan_id")
    )
    aged_invoices = _with_overdue_days(
        repartition_unless_skewed(
            invoices, "loan_id", inputs.src["invoices"].select("loan_id")
        ),
        as_of,
    )
    loans = aged_invoices.groupBy("loan_id").agg(*_invoice_measures(as_of, "SCHEDULED"))
    customer_loans = (
        inputs.src["loans"]
        .filter(col("is_staff_deal") == 0)
        .select("loan_id", "account_id")
    )
    return _roll_up_measures(
        loans.join(customer_loans, "loan_id"), "account_id", loans.columns[1:]
    )


def _with_overdue_days(invoices: DataFrame, as_of: AsOf) -> DataFrame:
    """Filter to invoices with a positive amount and add `is_paid` and days overdue (`od`).

    Days are counted to the payment date, or to the start of the base month if still unpaid at month end.
    """
    is_paid = col("paid_day") <= as_of.month_end()
    end_date = when(is_paid, col("paid_day")).otherwise(as_of.month_start())
    billed_invoices = invoices.filter(col("invoice_amt") > 0)
    return billed_invoices.withColumns(
        {"is_paid": is_paid, "od": datediff(end_date, "due_day")}
    )


def _overdue_measures(
    as_of: AsOf,
    bucket_filter: Column,
    od_to_sum: Column,
    count_fn: Callable[[Column], Column],
) -> list[Column]:
    """Build the aggregates shared by all products. Buckets are named by upper bound: od_30 covers days 16 to 30."""
    od = col("od")
    buckets = {
        "od": od > 0,
        "od_15": od.between(1, 15),
        "od_30": od.between(16, 30),
        "od_60": od.between(31, 60),
        "od_90": od.between(61, 90),
        "od_180": od.between(91, 180),
    }
    periods = {
        "2y": lit(True),
        "1y": _due_in_last(as_of, 12),
        "6m": _due_in_last(as_of, 6),
    }

    def value_in_bucket(bucket: str, period: str, col_name: str) -> Column:
        return when(bucket_filter & buckets[bucket] & periods[period], col(col_name))

    def sum_amounts(period: str, *bucket_names: str) -> list[Column]:
        return [
            zero_if_null(total(value_in_bucket(name, period, "invoice_amt"))).alias(
                f"{name}_inv_amt_w_{period}"
            )
            for name in bucket_names
        ]

    return [
        *sum_amounts("2y", "od", "od_30", "od_60", "od_180"),
        F.max(od).alias("max_od_w_2y"),
        F.sum(od_to_sum).alias("sum_od_w_2y"),
        *sum_amounts("1y", "od", "od_30"),
        *sum_amounts("6m", "od", "od_15"),
        count_fn(value_in_bucket("od_30", "6m", "invoice_id")).alias(
            "od_30_inv_cnt_w_6m"
        ),
        *sum_amounts("6m", "od_30", "od_90"),
        F.max(when(periods["6m"], od)).alias("max_od_w_6m"),
    ]


def _invoice_measures(as_of: AsOf, regular_type: str) -> list[Column]:
    """Build the aggregates for a product with one row per invoice, of either `regular_type` or INSTANT type."""
    is_instant = (col("invoice_type") == "INSTANT") & col("is_paid")
    return [
        *_overdue_measures(
            as_of, col("invoice_type") == regular_type, col("od"), count
        ),
        zero_if_null(total(when(is_instant, col("invoice_amt")))).alias(
            "instant_inv_amt_w_2y"
        ),
        count_if(is_instant & _due_in_last(as_of, 6)).alias("instant_inv_cnt_w_6m"),
    ]


def _due_in_last(as_of: AsOf, months: int) -> Column:
    return col("due_day") >= as_of.month_start(-months)


def _merge_measure(name: str) -> Column:
    """Merge a measure's partial aggregates, using max for `max_*` columns and sum otherwise."""
    if name.startswith("max_"):
        return F.max(name)
    return total(name) if "_amt_" in name else F.sum(name)


def _roll_up_measures(
    df: DataFrame, key: str, measure_cols: Iterable[str]
) -> DataFrame:
    return df.groupBy(key).agg(
        *(_merge_measure(name).alias(name) for name in measure_cols)
    )


def _aggregate_by_person(
    inputs: FeatureInputs, accounts: DataFrame, product: str
) -> DataFrame:
    return _roll_up_measures(
        inputs.with_account_person(accounts, product), PERSON_KEY, accounts.columns[1:]
    )
