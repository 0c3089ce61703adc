"""Test each product's overdue rules with worked examples as of 3 July 2025. All IDs are synthetic."""

import pytest

from scoreloom.as_of import AsOf
from scoreloom.lending.bnpl_overdue import age_daily_repayments, age_repayments
from scoreloom.pools import products
from scoreloom.pools.months_on_book import with_corrected_mob
from scoreloom.pools.target import product_pools, target_pool
from tests.support import JULY_3, collect_by_key, make_df, collect_sorted_rows, sources


def make_account(number, product, **extra_fields):
    return {"account_id": number, "product": product, "user_id": number, **extra_fields}


def snapshot(number):
    return {"account_id": number, "kind": "SNAPSHOT", "p_date": "20250703"}


def test_bnpl_overdue_days_by_repayment_scenario(spark):
    pay_in_one = "UNSTRICTED_1"
    pay_in_four = "STRICTED_4"
    cases = [
        ("paid early", pay_in_one, [("PAYMENT", 100, "06-07")], [-3]),
        (
            "paid in two pieces",
            pay_in_one,
            [("PAYMENT", 60, "06-10"), ("PAYMENT", 40, "06-15")],
            [0, 5],
        ),
        (
            "a quarter in pieces",
            pay_in_four,
            [("PAYMENT", 60, "06-10"), ("PAYMENT", 40, "06-10")],
            [51, 51],
        ),
        ("paid short", pay_in_one, [("PAYMENT", 99, "06-10")], [51]),
        (
            "equal pieces of one day are one",
            pay_in_one,
            [("PAYMENT", 50, "06-10")] * 2,
            [51],
        ),
        ("never paid", pay_in_one, [], [51]),
        ("only refunded", pay_in_one, [("REFUND", 100, "06-10")], [51]),
        ("paid on the cut-off", pay_in_four, [("PAYMENT", 100, "07-31")], [51]),
        ("paid after the cut-off", pay_in_four, [("PAYMENT", 100, "08-09")], [51]),
        (
            "the rest written off",
            pay_in_one,
            [("PAYMENT", 1, "06-12"), ("WRITE_OFF", 99, "07-01")],
            [0, 2],
        ),
        ("other types are never covered", "LEGACY", [("PAYMENT", 100, "06-10")], [51]),
        ("fees do not age", "EXTENSION_FEE", [], []),
    ]
    src = sources(
        spark,
        user_accounts=[make_account(1, "BNPL")],
        loans=[{"loan_id": 1, "account_id": 1, "status": "OPEN", "principal_amt": 100}],
        invoices=[
            {
                "invoice_id": case_id,
                "loan_id": 1,
                "invoice_type": invoice_type,
                "invoice_amt": 100,
                "due_date": "2025-06-10",
            }
            for case_id, (_, invoice_type, _, _) in enumerate(cases)
        ],
        repayments=[
            {
                "invoice_id": case_id,
                "payment_type": payment_type,
                "principal_paid_amt": amount,
                "created_date": f"2025-{day}",
            }
            for case_id, (_, _, payments, _) in enumerate(cases)
            for payment_type, amount, day in payments
        ],
    )
    due_window = JULY_3.last_months(24)
    repayment_rows = collect_sorted_rows(
        age_repayments(src, JULY_3, due_window).select("invoice_id", "od")
    )
    daily_rows = collect_sorted_rows(
        age_daily_repayments(src, [JULY_3], due_window).select(
            "invoice_id", "od", "weight"
        )
    )
    for case_id, (name, _, _, expected) in enumerate(cases):
        assert [
            od for invoice_id, od in repayment_rows if invoice_id == case_id
        ] == expected, name
    assert [
        (invoice_id, od) for invoice_id, od, weight in daily_rows for _ in range(weight)
    ] == repayment_rows


def test_credit_overdue_days_round_to_nearest_24_hours(spark):
    overdue_days_by_dates = {
        ("2025-06-10 00:00:00", "2025-06-01 00:00:00"): 0,
        ("2025-06-10 00:00:00", "2025-06-12 11:59:59"): 2,
        ("2025-06-10 00:00:00", "2025-06-12 12:00:00"): 3,
        ("2025-06-10 00:00:00", None): 23,
        ("2025-06-10 00:00:00", "2025-07-20 00:00:00"): 23,
        ("2025-01-03 00:00:00", None): 181,
        ("2025-01-02 23:59:59", None): None,
        ("2025-07-03 18:00:00", None): 0,
        ("2025-07-04 00:00:00", None): None,
    }
    case_ids = range(len(overdue_days_by_dates))
    drawdown = {
        "kind": "CHANGE",
        "created_by_action": "add_loan",
        "created_date": "2024-12-31",
    }
    src = sources(
        spark,
        user_accounts=[make_account(case_id, "CREDIT") for case_id in case_ids],
        account_log=[
            *map(snapshot, case_ids),
            *(drawdown | {"account_id": case_id} for case_id in case_ids),
        ],
        invoices=[
            {
                "account_id": case_id,
                "invoice_type": "MONTHLY",
                "due_date": due_date,
                "fully_paid_date": paid_date,
            }
            for case_id, (due_date, paid_date) in enumerate(overdue_days_by_dates)
        ],
    )
    expected = {
        case_id: (7, days)
        for case_id, days in enumerate(overdue_days_by_dates.values())
    }
    assert (
        collect_by_key(
            products.compute_credit_overdue(src, [JULY_3]), "user_id", "mob", "model_od"
        )
        == expected
    )


def test_lease_overdue_days_use_latest_parseable_repayment_date_and_can_be_negative(
    spark,
):
    overdue_days_by_dates = {
        ("10-JUN-25", "01-JUN-25"): -9,
        ("10-JUN-25", "01-JUN-25", "15-jun-25", "31-JUN-25"): 5,
        ("10-JUN-25", "01-JUN-25", "04-JUL-25"): 23,
        ("10-JUN-25",): 23,
        ("03-JUL-26",): None,
    }
    cases = dict(enumerate([*overdue_days_by_dates, ("04-JUL-26",)]))
    src = sources(
        spark,
        wallet_users=[
            {"user_id": case_id, "ssn": f"өү{case_id}", "created_on": "2025-07-31"}
            for case_id in cases
        ],
        user_accounts=[
            make_account(
                case_id, "LEASE", ssn=f"ӨҮ{case_id}", activated_date="20250430"
            )
            for case_id in cases
        ],
        account_log=[snapshot(case_id) for case_id in cases],
        loans=[{"loan_id": case_id, "account_id": case_id} for case_id in cases],
        invoices=[
            {
                "invoice_id": case_id,
                "loan_id": case_id,
                "invoice_type": "SCHEDULED",
                "due_text": dates[0],
            }
            for case_id, dates in cases.items()
        ],
        repayments=[
            {"invoice_id": case_id, "created_text": paid_date}
            for case_id, dates in cases.items()
            for paid_date in dates[1:]
        ],
    )
    expected = {
        case_id: (3, days)
        for case_id, days in enumerate(overdue_days_by_dates.values())
    }
    assert (
        collect_by_key(
            products.compute_lease_overdue(src, [JULY_3]), "user_id", "mob", "model_od"
        )
        == expected
    )


def test_months_on_book_never_drop_into_a_lower_band(spark):
    mob_by_month = {
        202410: (6, 6),
        202411: (2, 2),
        202412: (12, 12),
        202503: (0, 15),
        202504: (12, 16),
        202505: (13, 13),
    }
    df = make_df(
        spark,
        "key int, base_month int, mob int",
        [(1, month, mob) for month, (mob, _) in mob_by_month.items()],
    )
    assert (
        collect_by_key(
            with_corrected_mob(df, "key"), "base_month", "mob", "corrected_mob"
        )
        == mob_by_month
    )


def test_target_pool_uses_max_mob_and_overdue_days_per_person(spark):
    rows = [
        (9, 1, 13, None),
        (9, 2, 0, 91),
        (None, 3, 7, 90),
        (None, 4, -1, 0),
        (None, 5, None, 0),
        (None, 6, 1, -4),
    ]
    pool_df = make_df(
        spark, "register_based_id long, user_id long, mob int, model_od int", rows
    )
    assert collect_sorted_rows(
        target_pool(pool_df.selectExpr("*", "202507 AS base_month")).drop("base_month")
    ) == [
        (3, 3, 7, 90, "7-12", 0),
        (6, 6, 1, -4, "1-6", 0),
        (9, 1, 13, 91, "12+", 1),
        (9, 2, 13, 91, "12+", 1),
    ]


def test_rejects_two_as_of_dates_in_same_month(spark):
    with pytest.raises(ValueError, match="same month"):
        product_pools(sources(spark), [JULY_3, AsOf.parse("2025-07-04")])
