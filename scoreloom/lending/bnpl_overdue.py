"""Overdue days for buy-now-pay-later (BNPL) invoices, computed at the end of the as-of month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    isnotnull,
    last_day,
    lit,
    to_date,
    when,
)

from scoreloom.as_of import AsOf, DateRange, cross_join_as_of_dates
from scoreloom.functions.numbers import first_match, zero_if_null
from scoreloom.lending.accounts import get_accounts, is_granted, is_instalment
from scoreloom.operators.joins import repartition_unless_skewed, left_join_children
from scoreloom.sources.catalog import Sources

_PAYMENT_COLUMNS = ("payment_type", "paid_amt", "paid_day")


def join_invoices_and_payments(src: Sources) -> DataFrame:
    """Left join BNPL loans to their instalments and repayments.

    Loans that were not granted get null invoice and payment columns, even if they were invoiced.
    """
    loans = src["loans"].join(get_accounts(src, "BNPL"), "account_id")
    loans = loans.select(
        "user_id",
        "loan_id",
        "principal_amt",
        when(is_granted(), col("loan_id")).alias("billed"),
    )
    invoices = left_join_children(
        loans, _get_instalments(src).withColumnRenamed("loan_id", "billed"), "billed"
    )
    return left_join_children(
        invoices, _get_distinct_repayments(src["repayments"]), "invoice_id"
    ).select(
        "user_id",
        "loan_id",
        "principal_amt",
        "invoice_id",
        "invoice_type",
        "invoice_amt",
        "due_day",
        *_PAYMENT_COLUMNS
    )


def age_repayments(src: Sources, as_of: AsOf, due_range: DateRange) -> DataFrame:
    """Compute overdue days (`od`) per repayment of instalments due in `due_range`, keeping unpaid instalments."""
    cutoff = lit(as_of.month_end())
    paid_by_cutoff = when(col("paid_day") <= cutoff, col("paid_amt"))
    paid_aggs = {
        "paid_sum": (F.sum, paid_by_cutoff),
        "paid_max": (F.max, paid_by_cutoff),
    }
    instalments = _get_due_instalments(src, due_range).join(
        get_accounts(src, "BNPL"), "account_id"
    )
    overdue_days = _overdue_days(col("payment_type") == "PAYMENT", cutoff)
    return (
        left_join_children(
            instalments,
            _get_distinct_repayments(src["repayments"]),
            "invoice_id",
            **paid_aggs
        )
        .withColumn("is_covered", _is_covered(col("paid_sum"), col("paid_max")))
        .select(
            "user_id",
            "loan_id",
            "invoice_id",
            "invoice_amt",
            "due_day",
            *_PAYMENT_COLUMNS,
            overdue_days.alias("od")
        )
    )


def age_daily_repayments(
    src: Sources, as_ofs: Sequence[AsOf], due_range: DateRange
) -> DataFrame:
    """Return a pre-aggregated form of `age_repayments` for computing totals per `account_id` and `as_of`.

    Repayments with the same invoice, type and day have the same overdue days, so they collapse into one row
    with their count in `weight`. Rows per invoice are then bounded by the number of days, not of repayments.
    The caller is expected to filter to BNPL accounts after aggregating.
    """
    daily_repayments = (
        _get_distinct_repayments(
            repartition_unless_skewed(src["repayments"], "invoice_id")
        )
        .groupBy(
            "invoice_id",
            (col("payment_type") == "PAYMENT").alias("is_payment"),
            "paid_day",
        )
        .agg(
            count("*").alias("weight"),
            F.sum("paid_amt").alias("paid_sum"),
            F.max("paid_amt").alias("paid_max"),
        )
    )
    cutoff = last_day("as_of")
    invoice_window = Window.partitionBy("invoice_id", "as_of")
    is_paid_by_cutoff = col("paid_day") <= cutoff
    is_covered = _is_covered(
        F.sum(when(is_paid_by_cutoff, col("paid_sum"))).over(invoice_window),
        F.max(when(is_paid_by_cutoff, col("paid_max"))).over(invoice_window),
    )
    return (
        cross_join_as_of_dates(
            _get_due_instalments(src, due_range).join(
                daily_repayments, "invoice_id", "left"
            ),
            as_ofs,
        )
        .withColumn("is_covered", is_covered)
        .select(
            "account_id",
            "as_of",
            "invoice_id",
            "invoice_amt",
            "due_day",
            "is_payment",
            coalesce("weight", lit(1)).alias("weight"),
            _overdue_days(col("is_payment"), cutoff).alias("od"),
        )
    )


def _is_covered(paid_sum: Column, paid_max: Column) -> Column:
    """Check for full payment: cumulative for a whole-loan invoice, in a single repayment for a pay-in-four one."""
    covered_by_type = [
        (
            col("invoice_type") == "UNSTRICTED_1",
            zero_if_null(paid_sum) >= col("principal_amt"),
        ),
        (
            col("invoice_type") == "STRICTED_4",
            zero_if_null(paid_max) >= col("invoice_amt"),
        ),
    ]
    return coalesce(first_match(covered_by_type), lit(False))


def _overdue_days(is_payment: Column, cutoff: Column) -> Column:
    """Count days from the due date to the payment date if fully paid, or to the cutoff if unpaid or underpaid.

    `is_payment` is null for an invoice without repayments. Write-offs and undated payments return 0.
    """
    is_settled = is_payment & col("is_covered") & (col("paid_day") <= cutoff)
    is_owed = is_payment.isNull() | (
        is_payment & ~col("is_covered") & isnotnull("paid_day")
    )
    return first_match(
        [
            (is_settled, datediff("paid_day", "due_day")),
            (is_owed, datediff(cutoff, "due_day")),
        ],
        0,
    )


def _get_instalments(src: Sources, due_range: DateRange | None = None) -> DataFrame:
    invoices = src["invoices"].filter(is_instalment())
    if due_range:
        invoices = invoices.filter(due_range.hold("due_date"))
    due_day = to_date("due_date").alias("due_day")
    return invoices.select(
        "loan_id", "invoice_id", "invoice_type", "invoice_amt", due_day
    )


def _get_due_instalments(src: Sources, due_range: DateRange) -> DataFrame:
    loans = (
        src["loans"]
        .filter(is_granted())
        .select("loan_id", "account_id", "principal_amt")
    )
    return _get_instalments(src, due_range).join(loans, "loan_id")


def _get_distinct_repayments(repayments: DataFrame) -> DataFrame:
    """Drop refunds and payments without a positive amount, then deduplicate by invoice, type, amount and day."""
    payment_type = col("payment_type")
    amount = col("principal_paid_amt")
    return (
        repayments.filter(
            (payment_type != "REFUND") & ((payment_type != "PAYMENT") | (amount > 0))
        )
        .select(
            "invoice_id",
            payment_type,
            amount.alias("paid_amt"),
            to_date("created_date").alias("paid_day"),
        )
        .distinct()
    )
