"""Borrower pools for each product on one or more as-of dates.

Every pool is aggregated per account before joining to users or national IDs, so high-volume accounts
do not skew the joins. A single scan of each table covers all as-of dates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    date_add,
    datediff,
    floor,
    greatest,
    isnotnull,
    last_day,
    least,
    lit,
    struct,
    to_date,
    trunc,
    when,
)

from scoreloom.as_of import LOOK_BACK_MONTHS, AsOf, DateRange, cross_join_as_of_dates
from scoreloom.functions.dates import (
    SECONDS_PER_DAY,
    add_months_preserving_month_end,
    calendar_months_between,
    year_month,
)
from scoreloom.functions.numbers import total
from scoreloom.functions.parsing import compact_day
from scoreloom.identity.persons import national_id
from scoreloom.lending.accounts import (
    CHANGE_ORDER,
    get_dated_changes,
    get_accounts_with_holder,
    is_default_plan,
    filter_account_log,
)
from scoreloom.lending.bnpl_overdue import age_daily_repayments
from scoreloom.lending.leases import get_dated_invoices
from scoreloom.operators.joins import union_all
from scoreloom.sources.catalog import Sources

# A borrower counts as billed if an invoice is due within this many months ahead.
BILLING_HORIZON_MONTHS = 12

# Account log actions that represent a credit line drawdown.
CREDIT_DRAW_ACTIONS = ("add_loan", "issued_loan")


def get_bnpl_borrowers(src: Sources, as_ofs: Sequence[AsOf]) -> DataFrame:
    """Return limit, status and `mob` for users with a default-plan BNPL account and a first loan by the base month."""
    aggregates = [
        total("current.credit_limit").alias("total_bnpl_limit"),
        F.min("current.status").alias("status"),
    ]
    borrowers = _aggregate_bnpl_users(src, _get_bnpl_accounts(src, as_ofs), aggregates)
    return borrowers.select(
        "user_id", _base_month(), "total_bnpl_limit", "status", "mob"
    )


def compute_bnpl_overdue(src: Sources, as_ofs: Sequence[AsOf]) -> DataFrame:
    """Return the billed users from `get_bnpl_borrowers` with their maximum overdue days, floored at 0.

    `model_od` covers invoices due in the six months before the base month. `former_model_od` follows the
    legacy rule, which also included invoices due in the base month itself.
    """
    as_of, due_day = col("as_of"), col("due_day")
    first_due = add_months(trunc(as_of, "month"), -LOOK_BACK_MONTHS)
    last_due = last_day(add_months(as_of, BILLING_HORIZON_MONTHS))
    due_date_range = DateRange(
        min(as_ofs).month_start(-LOOK_BACK_MONTHS),
        max(as_ofs).month_end(BILLING_HORIZON_MONTHS),
    )
    due_filters = {
        "model_od": due_day < trunc(as_of, "month"),
        "former_model_od": due_day <= last_day(as_of),
    }
    max_overdue = (
        age_daily_repayments(src, as_ofs, due_date_range)
        .filter(due_day.between(first_due, last_due))
        .groupBy("account_id", "as_of")
        .agg(
            *(
                F.max(when(condition, col("od"))).alias(name)
                for name, condition in due_filters.items()
            )
        )
        .withColumns({name: greatest(name, lit(0)) for name in due_filters})
    )
    account_rows = union_all(
        [_get_bnpl_accounts(src, as_ofs).drop("current"), max_overdue]
    )
    borrowers = _aggregate_bnpl_users(
        src, account_rows, [F.max(name).alias(name) for name in due_filters]
    )
    return borrowers.filter(isnotnull("model_od")).select(
        "user_id", _base_month(), "mob", *due_filters
    )


def compute_credit_overdue(src: Sources, as_ofs: Sequence[AsOf]) -> DataFrame:
    """Return `mob` and maximum overdue days for users with an on-book credit line who have ever drawn on one.

    Overdue days cover monthly invoices due in the last six months, measured in 24-hour periods and rounded
    half up. The value is floored at 0, and is null for users with no such invoices.
    """
    as_of = col("as_of")
    due_date = col("due_date")
    paid_date = col("fully_paid_date")
    draws = filter_account_log(src["account_log"], "CHANGE").filter(
        col("created_by_action").isin(*CREDIT_DRAW_ACTIONS)
    )
    draws = draws.select(
        "account_id",
        lit(True).alias("is_used"),
        col("created_date").alias("first_loan"),
    )
    due_date_range = DateRange(min(as_ofs).moved(-LOOK_BACK_MONTHS), max(as_ofs).day)
    invoices = src["invoices"].filter(
        (col("invoice_type") == "MONTHLY") & due_date_range.hold("due_date")
    )
    seconds_late = (least(paid_date, as_of.cast("timestamp_ntz")) - due_date).cast(
        "long"
    )
    days_late = greatest(floor(seconds_late / SECONDS_PER_DAY + 0.5), lit(0)).cast(
        "int"
    )
    invoice_overdue_days = (
        cross_join_as_of_dates(invoices, as_ofs)
        .filter(
            to_date(due_date).between(
                add_months_preserving_month_end(as_of, -LOOK_BACK_MONTHS), as_of
            )
        )
        .select("account_id", "as_of", days_late.alias("model_od"))
    )
    aggregates = [
        *_account_status_aggregates(),
        F.min("first_loan").alias("first_loan"),
    ]
    return (
        union_all(
            [
                _get_accounts_on_book(src, as_ofs),
                cross_join_as_of_dates(draws, as_ofs),
                invoice_overdue_days,
            ]
        )
        .groupBy("account_id", "as_of")
        .agg(*aggregates)
        .join(get_accounts_with_holder(src, "CREDIT"), "account_id")
        .groupBy("user_id", "as_of")
        .agg(*_account_status_aggregates(), _months_on_book("first_loan"))
        .filter(col("is_on_books") & col("is_used"))
        .select("user_id", _base_month(), "mob", "model_od")
    )


def compute_lease_overdue(src: Sources, as_ofs: Sequence[AsOf]) -> DataFrame:
    """Return `mob` and maximum overdue days for billed, on-book lease holders, repeated for each of their users.

    Sellers identify holders only by national ID, so accounts are grouped by the raw `ssn`. Overdue days
    cover scheduled invoices due in the last six months, and are negative if all were paid early.
    """
    as_of, due_day = col("as_of"), col("due_day")
    due_date_range = DateRange(
        min(as_ofs).moved(-LOOK_BACK_MONTHS), max(as_ofs).moved(BILLING_HORIZON_MONTHS)
    )
    is_in_billing_window = due_day.between(
        add_months_preserving_month_end(as_of, -LOOK_BACK_MONTHS),
        add_months_preserving_month_end(as_of, BILLING_HORIZON_MONTHS),
    )
    days_late = when(due_day <= as_of, datediff(least("paid_day", as_of), due_day))
    billed_loans = (
        cross_join_as_of_dates(
            get_dated_invoices(src, due_date_range).filter(
                col("invoice_type") == "SCHEDULED"
            ),
            as_ofs,
        )
        .filter(is_in_billing_window)
        .groupBy("loan_id", "as_of")
        .agg(F.max(days_late).alias("model_od"))
        # Force a sort-merge join: pruned to two columns, `loans` can look small enough to broadcast when it is not.
        .join(src["loans"].hint("merge"), "loan_id")
        .select("account_id", "as_of", lit(True).alias("is_used"), "model_od")
    )
    account_status = (
        union_all([_get_accounts_on_book(src, as_ofs), billed_loans])
        .groupBy("account_id", "as_of")
        .agg(*_account_status_aggregates())
    )
    lease_accounts = src["user_accounts"].filter(
        (col("product") == "LEASE") & isnotnull("ssn")
    )
    holders = (
        cross_join_as_of_dates(lease_accounts, as_ofs)
        .join(account_status, ["account_id", "as_of"], "left")
        .groupBy("ssn", "as_of")
        .agg(
            *_account_status_aggregates(),
            _months_on_book(compact_day(col("activated_date"))),
        )
        .filter(col("is_on_books") & col("is_used"))
        .select("*", national_id())
    )
    return (
        holders.join(
            src["wallet_users"].select("user_id", "created_on", national_id()),
            "national_id",
        )
        .filter(to_date("created_on") <= last_day(as_of))
        .select("ssn", "user_id", _base_month(), "mob", "model_od")
    )


def get_registered_users(src: Sources, as_ofs: Sequence[AsOf]) -> DataFrame:
    """Return all active registered users, who are scored as new customers unless a product pool has their history."""
    users = src["wallet_users"].filter(
        (col("customer_type") == "REGISTERED") & (col("current_state") == "ACTIVE")
    )
    new_customer_defaults = [lit(0).alias("mob"), lit(0).alias("model_od")]
    return cross_join_as_of_dates(users, as_ofs).select(
        "user_id", _base_month(), *new_customer_defaults
    )


def _get_bnpl_accounts(src: Sources, as_ofs: Sequence[AsOf]) -> DataFrame:
    """Return each account's default-plan flag (`is_known`), latest state on that plan (`current`) and `first_loan`."""
    is_loan = col("created_by_action") == "loan"
    is_known = is_default_plan() & (col("created_date") < date_add("as_of", 1))
    return (
        cross_join_as_of_dates(
            get_dated_changes(src["account_log"]).filter(is_default_plan() | is_loan),
            as_ofs,
        )
        .groupBy("account_id", "as_of")
        .agg(
            bool_or(is_known).alias("is_known"),
            F.max(
                when(is_known, struct(*CHANGE_ORDER, "credit_limit", "status"))
            ).alias("current"),
            F.min(when(is_loan, col("created_date"))).alias("first_loan"),
        )
    )


def _aggregate_bnpl_users(
    src: Sources, account_rows: DataFrame, aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate BNPL account rows per user with a single join, keeping only users who have borrowed."""
    return (
        account_rows.join(get_accounts_with_holder(src, "BNPL"), "account_id")
        .groupBy("user_id", "as_of")
        .agg(
            bool_or("is_known").alias("is_known"),
            _months_on_book("first_loan"),
            *aggregates,
        )
        .filter(col("is_known") & (col("mob") >= 0))
    )


def _get_accounts_on_book(src: Sources, as_ofs: Sequence[AsOf]) -> DataFrame:
    """Return the distinct accounts with a snapshot for each as-of date.

    Dropping nulls stops joins from inferring their own filters, so the credit and lease pools share one scan and shuffle.
    """
    return (
        filter_account_log(src["account_log"], "SNAPSHOT")
        .filter(col("p_date").isin([f"{as_of.day:%Y%m%d}" for as_of in as_ofs]))
        .select("account_id", compact_day(col("p_date")).alias("as_of"))
        .filter(isnotnull("account_id") & isnotnull("as_of"))
        .distinct()
        .withColumn("is_on_books", lit(True))
    )


def _account_status_aggregates() -> list[Column]:
    """Return aggregates that roll up status flags and overdue days, within an account or across accounts."""
    return [F.max(name).alias(name) for name in ("is_on_books", "is_used", "model_od")]


def _months_on_book(start: Column | str) -> Column:
    return calendar_months_between(F.min(start), "as_of").alias("mob")


def _base_month() -> Column:
    return year_month("as_of").alias("base_month")
