"""Payable invoices from all three lending products in a common schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, to_date

from scoreloom.lending.accounts import get_accounts, is_granted, is_instalment
from scoreloom.lending.leases import get_dated_invoices
from scoreloom.operators.joins import union_all
from scoreloom.sources.catalog import Sources

_BILL_COLUMNS = ("invoice_id", "invoice_amt", "due_day", "paid_day")


def bills(src: Sources) -> DataFrame:
    """Union monthly credit invoices with the instalments of granted loans and leases.

    Return one row per invoice that has a positive amount and a due date, with its `product`, `user_id`,
    `due_day`, `paid_day` if any, and `loan_day` (the loan's origination date). A credit-line invoice is
    attributed to the credit line even if it also references a loan.
    """
    has_positive_amount = col("invoice_amt") > 0
    invoice_type = col("invoice_type")
    dated_invoices = (
        src["invoices"]
        .filter(has_positive_amount & isnotnull("due_date"))
        .withColumns(
            {"due_day": to_date("due_date"), "paid_day": to_date("fully_paid_date")}
        )
    )
    credit_invoices = dated_invoices.filter(invoice_type == "MONTHLY").join(
        get_accounts(src, "CREDIT"), "account_id"
    )
    instalments = {
        "BNPL": dated_invoices.filter(is_instalment()).join(
            credit_invoices.filter(isnotnull("loan_id")), "invoice_id", "left_anti"
        ),
        "LEASE": get_dated_invoices(src).filter(
            has_positive_amount & (invoice_type == "SCHEDULED")
        ),
    }
    loans = (
        src["loans"]
        .filter(is_granted())
        .join(get_accounts(src, *instalments), "account_id")
        .select(
            "loan_id", "product", "user_id", to_date("created_date").alias("loan_day")
        )
    )
    loan_invoices = union_all(
        df.select(*_BILL_COLUMNS, "loan_id", lit(product).alias("product"))
        for product, df in instalments.items()
    ).join(loans, ["loan_id", "product"])
    return union_all(
        [
            credit_invoices.select(*_BILL_COLUMNS, "product", "user_id"),
            loan_invoices.drop("loan_id"),
        ]
    )
