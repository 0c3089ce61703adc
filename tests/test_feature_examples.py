"""Tests of the feature blocks against hand-computed values. All test data is synthetic."""

import json
from datetime import date
from decimal import Decimal

from scoreloom.as_of import AsOf
from scoreloom.features import activity, borrowing, limits, profile, repayment, spending
from scoreloom.identity.persons import PERSON_KEY
from scoreloom.lending.balances import bnpl_monthly_balances_by_rule
from scoreloom.lending.leases import classify_leased_devices
from scoreloom.pools.products import get_bnpl_borrowers
from scoreloom.wallet.payments import compute_rolling_spend
from scoreloom.wallet.services import build_service_usage
from tests.support import (
    JULY_3,
    assert_same_rows,
    collect_by_key,
    feature_inputs,
    make_feed_record,
    make_rows,
    collect_sorted_rows,
    sources,
)

ACCOUNTS = make_rows(
    "account_id product user_id",
    (11, "CREDIT", 1),
    (12, "CREDIT", 2),
    (13, "CREDIT", 3),
    (21, "BNPL", 1),
    (22, "BNPL", 1),
    (23, "BNPL", 3),
    (31, "LEASE", 1),
    (41, "WALLET", 1),
    (42, "WALLET", 2),
    (43, "WALLET", 3),
)
MERCHANTS = make_rows(
    "merchant_id service_name merchant_group category status",
    (1, "Calls", "Telecom", "phone", "working"),
    (2, "Bus", "transport", "travel", "working"),
    (3, None, "transport", None, "closed"),
)


def make_txns(*rows):
    column_names = "transaction_id user_id transaction_type transaction_date amount merchant_id original_id request_type"
    return make_rows(column_names, *rows, a_type="DEBIT")


def log(kind, column_names, *rows):
    return [
        row | {"log_id": log_id}
        for log_id, row in enumerate(
            make_rows(f"account_id {column_names}", *rows, kind=kind)
        )
    ]


def test_monthly_purchases_by_funding_and_time_of_day(spark):
    txns = make_txns(
        (1, 1, "P2M", "2025-01-02T23:59:59", 999),
        (2, 1, "P2M", "2025-01-03T00:00:00", 10),
        (3, 2, "M2P", "2025-04-01T05:59:30", 20),
        (4, 2, "QR_P2M", "2025-04-01T06:00:00", 20),
        (5, 1, "BDPT", "2025-06-30T23:59:00", 60, None, None, "CARD"),
        *[(6, 1, "P2M", "2025-06-30T23:59:59", 60)] * 2,
        (7, 2, "P2M", "2025-06-15T11:59:59", None),
        (8, 1, "P2M", "2025-07-01T00:00:00", 999),
        (9, 3, "P2M", "2025-03-31T12:00:00", None),
    )
    # Person 1 spends 10, 20 and 60 in January, April and June; only April's is on credit, only January's at night.
    assert_same_rows(
        spending.transactions(feature_inputs(spark, wallet_txns=txns)).collect(),
        [
            (1, 2, 26.46, 60, 20, 11.55, 60, 0.58, 2, 2, 70, 42.43, 3),
            (3, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, None, 1),
        ],
    )


def test_wallet_balances_sum_monthly_aggregates_across_users(spark):
    snapshots = log(
        "SNAPSHOT",
        "p_date balance",
        (41, "20250102", 9999),
        (41, "20250103", 500),
        (41, "20250230", 9999),
        (41, "20250601", 10),
        (41, "20250630", 30),
        (41, "20250630", None),
        (42, "20250615", -4),
        (43, "20250615", None),
    )
    result_df = spending.wallet_balances(
        feature_inputs(spark, user_accounts=ACCOUNTS, account_log=snapshots)
    )
    assert collect_sorted_rows(result_df) == [
        (1, 500, 253, 26, 16),
        (3, None, None, None, None),
    ]


def test_service_usage_combines_and_counts_four_sources(spark):
    txns = make_txns(
        (1, 1, "P2M", "2025-03-31T12:00:00", 50, 1),
        (2, 3, "REFUND", "2025-07-02T12:00:00", 20, None, 1),
        (3, 3, "POSTPAY", "2025-01-03T00:00:00", 7, 2),
        (4, 1, "P2M", "2025-07-01T00:00:00", 9, 2),
    )
    parking_fields = {
        "payment_type": "post-pay",
        "pay": "True",
        "refund_amount": "None",
    }
    feed = [
        make_feed_record(5, "parking", 2, "2025-07-02 10:00:00", **parking_fields)
        | {"transaction_id": 3},
        make_feed_record(
            6,
            "parking",
            2,
            "2025-02-02 10:00:00",
            **parking_fields | {"refund_amount": "7"},
        )
        | {"transaction_id": 3},
        make_feed_record(
            7, "order", 2, "2025-04-01 00:00:00", status="SUCCESS", paymenttype="card"
        )
        | {"merchant_id": 1},
        make_feed_record(
            8, "order", 2, "2025-05-01 00:00:00", status="success", paymenttype="wallet"
        )
        | {"merchant_id": 1},
        *[
            make_feed_record(9, "call", 1, "2025-06-30 23:59:59", amount="1.5")
            | {"merchant_id": 1}
        ]
        * 2,
        make_feed_record(10, "call", 3, "2025-06-01 00:00:00", amount="x")
        | {"merchant_id": 3},
    ]
    inputs = feature_inputs(spark, wallet_txns=txns, app_feed=feed, merchants=MERCHANTS)
    assert collect_sorted_rows(
        build_service_usage(inputs.src, JULY_3, inputs.payments, inputs.parking)
    ) == [
        ("call", 9, 1, 1, date(2025, 6, 30), Decimal("1.5")),
        ("call", 10, 3, 3, date(2025, 6, 1), None),
        ("order", 7, 2, 1, date(2025, 4, 1), None),
        ("postpay", 5, 2, 2, date(2025, 1, 3), 7),
        ("wallet", 1, 1, 1, date(2025, 3, 31), 30),
    ]
    assert collect_sorted_rows(spending.services(inputs)) == [
        (1, 1, 2, 1),
        (3, 0, 0, 0),
    ]


def test_parking_deduplicates_sessions_and_excludes_inactive_lots(spark):
    sessions = [
        (1, "2025-01-03 08:00:00", 1, "5", "True"),
        (1, "2025-01-03 19:00:00", 1, "5.00", "True"),
        (2, "2025-06-30 23:59:59", 2, "7", "True"),
        (1, "2025-01-02 23:59:59", 1, "100", "True"),
        (1, "2025-03-03 08:00:00", 3, "100", "True"),
        (1, "2025-03-04 08:00:00", 1, "100", "False"),
        (3, "2025-03-03 08:00:00", 1, "free", "True"),
    ]
    feed = [
        make_feed_record(
            record_id, "parking", user_id, timestamp, amount=amount, pay=pay
        )
        | {"merchant_id": lot_id}
        for record_id, (user_id, timestamp, lot_id, amount, pay) in enumerate(sessions)
    ]
    assert collect_sorted_rows(
        spending.parking(feature_inputs(spark, app_feed=feed, merchants=MERCHANTS))
    ) == [(1, 12), (3, None)]


def test_product_usage_totals_and_streaks(spark):
    loans = make_rows(
        "loan_id account_id status created_date principal_amt transaction_id",
        (1, 11, "SUCCESS", "2023-06-30T23:59:59", 999),
        (2, 11, "SUCCESS", "2023-07-01T00:00:00", 1),
        (3, 11, "SUCCESS", "2025-03-31T10:00:00", 20),
        (4, 12, "SUCCESS", "2025-04-01T10:00:00", 300),
        (5, 12, "SUCCESS", "2025-04-01T11:00:00", None),
        (6, 11, "FAILED", "2025-04-02T10:00:00", 999),
        (7, 21, "PENDING", "2025-06-30T10:00:00", 4000, 1),
        (8, 21, "OPEN", "2025-06-30T10:00:00", 999, 2),
        (9, 31, "OPEN", "2025-06-30T10:00:00", None),
        (10, 13, None, "2025-06-30T10:00:00", 999),
        loan_type="PURCHASE",
    )
    txns = make_txns(*[(1, 3, "BNPL_P2M", "2024-06-30T10:00:00", 1)] * 2)
    inputs = feature_inputs(
        spark, user_accounts=ACCOUNTS, loans=loans, wallet_txns=txns
    )
    assert collect_sorted_rows(borrowing.product_usage(inputs)) == [
        (1, "BNPL", 1, 4000, None, None, 366),
        (1, "CREDIT", 4, 321, 320, 300, 91),
        (1, "LEASE", 1, None, None, None, 1),
    ]
    assert collect_sorted_rows(borrowing.usage_totals(inputs)) == [
        (1, 6, 4321, 320, 300, 1)
    ]
    assert collect_sorted_rows(borrowing.streaks(inputs)) == [
        (1, "CREDIT", date(2023, 7, 1), date(2023, 7, 1), 1, 1),
        (1, "CREDIT", date(2025, 3, 31), date(2025, 4, 1), 2, 3),
        (1, "LEASE", date(2025, 6, 30), date(2025, 6, 30), 1, 1),
    ]


def test_app_usage_by_month_and_time_of_day(spark):
    times = [
        "01-02 23:59:59",
        "01-03 05:59:59",
        "06-01 06:00:00",
        "06-02 12:00:00",
        "06-30 23:59:59",
        "06-31 10:00:00",
    ]
    feed = [
        make_feed_record(record_id, "usage", 1 + record_id % 2, f"2025-{time}")
        for record_id, time in enumerate(times)
    ]
    feed += [feed[2], make_feed_record(9, "usage", 3, "2025-05-31T11:59:59Z")]
    result_df = activity.app_usage(feature_inputs(spark, app_feed=feed))
    assert_same_rows(
        result_df.collect(),
        [(1, 0.5**0.5, 1, 0.25, 1, 4, 2**0.5), (3, 0, None, 1, 0, 1, 0)],
    )


def test_contract_dates_and_tenure(spark):
    # In epoch milliseconds, 1748736000000 is the start of 1 June 2025 and 1751328000000 is the start of 1 July.
    users = make_rows(
        "user_id ssn created_on ims_account",
        (
            1,
            "a",
            "2025-06-21T23:00:00",
            "FILE_1751328000000 signedAt': '17487359999997",
        ),
        (2, "A", None, "signedat 1600000000000 FILE_123"),
        (3, None, "2025-07-02T00:00:00", "IDENTIFIER_1751328000000"),
    )
    inputs = feature_inputs(spark, wallet_users=users)
    expected_contracts = [
        (1, date(2025, 5, 31), "signedAt"),
        (2, None, None),
        (3, date(2025, 7, 1), "IDENTIFIER"),
    ]
    assert (
        collect_sorted_rows(profile.contracts(inputs.src["wallet_users"]))
        == expected_contracts
    )
    assert collect_sorted_rows(profile.tenure(inputs)) == [(1, 10, 30), (3, None, -1)]


def test_kyc_returns_max_type_approved_before_base_month(spark):
    approval_fields = {"isvisibletoadmin": "True", "adminaction": "ADMIN_APPROVED"}
    feed = [
        make_feed_record(
            1, "kyc", 1, "2020-01-01 00:00:00", kyctype="bank", **approval_fields
        ),
        make_feed_record(
            2, "kyc", 2, "2025-06-30 23:59:59", kyctype="VIDEO", **approval_fields
        ),
        make_feed_record(
            3, "kyc", 2, "2025-07-01 00:00:00", kyctype="zeal", **approval_fields
        ),
        make_feed_record(
            4,
            "kyc",
            3,
            "2025-01-01 00:00:00",
            kyctype="bank",
            **approval_fields | {"isvisibletoadmin": "true"},
        ),
    ]
    assert collect_sorted_rows(profile.kyc(feature_inputs(spark, app_feed=feed))) == [
        (1, "bank"),
        (3, None),
    ]


def test_phone_number_uses_last_number_replaced_before_base_month(spark):
    user_rows = [(1, "a", "11", "2024-01-01T00:00:00"), (2, "A", "22"), (3, None, "33")]
    users = make_rows("user_id ssn device_no created_on", *user_rows)
    changes = [
        (1, "01-01", "first"),
        (1, "06-30", "second"),
        (1, "07-01", "third"),
        (3, "07-01", "only"),
    ]
    change_fields = {"a_type": "CHANGEPHONENUMBER", "new_state": "9"}
    feed = [
        make_feed_record(
            record_id,
            "command",
            user_id,
            f"2025-{day} 00:00:00",
            old_state=old_number,
            **change_fields,
        )
        for record_id, (user_id, day, old_number) in enumerate(changes)
    ]
    result_df = profile.phone_number(
        feature_inputs(spark, wallet_users=users, app_feed=feed)
    )
    assert collect_sorted_rows(result_df) == [(1, 1, "second"), (3, 3, "33")]


def test_limit_requests_count_once_per_product_and_day(spark):
    requests = log(
        "REQUEST",
        "created_date",
        *((account_id, "2024-07-01T00:00:00") for account_id in (11, 12, 21, 41)),
        (11, "2024-06-30T23:59:59"),
        (11, "2025-07-01T00:00:00"),
        (13, "2023-07-01T00:00:00"),
        (13, "2023-06-30T23:59:59"),
        (13, None),
    )
    result_df = limits.limit_requests(
        feature_inputs(spark, user_accounts=ACCOUNTS, account_log=requests)
    )
    assert collect_sorted_rows(result_df) == [(1, 3, 2), (3, 1, 0)]


def test_yearly_balances_and_bnpl_monthly_balances_by_rule(spark):
    changes = log(
        "CHANGE",
        "created_date balance plan_code",
        (12, "2025-04-30T00:00:00", 999),
        (11, "2024-06-30T23:59:59", 999),
        (11, "2024-07-01T00:00:00", 1),
        (11, "2025-05-01T00:00:00", 999),
        (11, "2025-05-02T00:00:00", 2),
        (13, "2025-06-30T00:00:00", None),
        (21, "2025-04-10T00:00:00", None, "DEFAULT"),
        (21, "2025-07-01T00:00:00", None, "DEFAULT"),
    )
    granted_limits = [(31, "2025-06-30T12:00:00", 5), (31, "2025-07-01T00:00:00", 5)]
    decisions = log("REQUEST", "created_date credit_limit", *granted_limits)
    loans = make_rows(
        "loan_id account_id created_date principal_amt",
        (1, 21, "2025-04-09T00:00:00", 10),
        (2, 31, "2025-06-30T12:00:00", 100),
        (3, 31, "2025-07-01T11:00:00", 100),
        (4, 31, "2025-07-01T12:00:00", 200),
        (5, 31, "2025-07-01T12:00:01", 999),
        status="OPEN",
    )
    inputs = feature_inputs(
        spark, user_accounts=ACCOUNTS, account_log=changes + decisions, loans=loans
    )
    # Leases: 100 (counted once) + 200. Credit: most recently updated line only. BNPL: 10 in April, May and June.
    assert collect_sorted_rows(limits.yearly_balances(inputs)) == [
        (1, 300, 3, 30, 333),
        (3, None, 0, None, 0),
    ]
    assert collect_sorted_rows(bnpl_monthly_balances_by_rule(inputs.src)) == [
        (21, 202504, 1, 10, 0),
        (21, 202507, 1, 10, 0),
    ]


def test_overdue_buckets_by_lookback_window(spark):
    # Each amount is a power of two, so every sum identifies the invoices it includes.
    invoice_rows = [
        (11, "MONTHLY", 1, "2025-01-01", "2025-01-16"),
        (12, "MONTHLY", 2, "2025-06-15", None),
        (11, "MONTHLY", 4, "2024-12-31", "2025-01-30"),
        (11, "MONTHLY", 8, "2024-06-30", "2024-07-31"),
        (11, "MONTHLY", 16, "2025-04-02", "2025-08-01"),
        (11, "MONTHLY", 32, "2023-07-01", "2023-09-30"),
        (11, "MONTHLY", 64, "2025-05-10", "2025-05-01"),
        (11, "MONTHLY", 128, "2023-06-30", None),
        (11, "INSTANT", 256, "2025-02-01", "2025-02-03"),
        (11, "INSTANT", 512, "2025-06-30", None),
        (11, "MONTHLY", None, "2025-01-01", None),
        (13, None, 1, "2024-01-01", "2024-01-04"),
    ]
    invoices = make_rows(
        "invoice_id account_id invoice_type invoice_amt due_date fully_paid_date",
        *(
            (i, *row[:3], *(day and f"{day}T12:00:00" for day in row[3:]))
            for i, row in enumerate(invoice_rows)
        ),
    )
    result_df = repayment.credit_repayment(
        feature_inputs(spark, user_accounts=ACCOUNTS, invoices=invoices)
    )
    assert collect_by_key(
        result_df, PERSON_KEY, "od_inv_amt_w_2y", "max_od_w_2y", "max_od_w_6m"
    )[3] == (0, 3, None)
    assert result_df.filter(f"{PERSON_KEY} = 1").drop(PERSON_KEY).first().asDict() == {
        "od_inv_amt_w_2y": 63,
        "od_30_inv_amt_w_2y": 6,
        "od_60_inv_amt_w_2y": 8,
        "od_180_inv_amt_w_2y": 32,
        "max_od_w_2y": 91,
        "sum_od_w_2y": 15 + 16 + 30 + 31 + 90 + 91 + 2 + 1,
        "od_inv_amt_w_1y": 23,
        "od_30_inv_amt_w_1y": 6,
        "od_inv_amt_w_6m": 19,
        "od_15_inv_amt_w_6m": 1,
        "od_30_inv_cnt_w_6m": 1,
        "od_30_inv_amt_w_6m": 2,
        "od_90_inv_amt_w_6m": 16,
        "max_od_w_6m": 90,
        "instant_inv_amt_w_2y": 256,
        "instant_inv_cnt_w_6m": 1,
    }


def test_bnpl_borrowers_on_as_of_date(spark):
    changes = log(
        "CHANGE",
        "created_date created_by_action plan_code status credit_limit",
        (21, "2025-01-31T00:00:00", "loan", "PROMO", "ACTIVE", 999),
        (21, "2025-07-03T23:59:59", "limit_change", "DEFAULT", "ACTIVE", 999),
        (21, "2025-07-03T23:59:59", "status_change", "DEFAULT", "CLOSED", 70),
        (21, "2025-07-04T00:00:00", "limit_change", "DEFAULT", "ACTIVE", 999),
        (22, "2024-01-01T00:00:00", "create", "DEFAULT", "BLOCKED", None),
        (23, "2024-01-01T00:00:00", "create", "DEFAULT", None, None),
        (23, "2025-07-31T00:00:00", "loan", "DEFAULT", "ACTIVE", 999),
    )
    result_df = get_bnpl_borrowers(
        sources(spark, user_accounts=ACCOUNTS, account_log=changes), [JULY_3]
    )
    assert collect_sorted_rows(result_df) == [
        (1, 202507, 70, "BLOCKED", 6),
        (3, 202507, None, None, 0),
    ]


def test_rolling_spend_uses_midnight_bounds_and_preserves_month_end(spark):
    txns = make_txns(
        (1, 1, "P2M", "2025-05-30T23:59:59", 1),
        *[(2, 1, "P2M", "2025-05-31T00:00:00", 2)] * 2,
        (3, 1, "P2M", "2025-06-30T00:00:00", 4),
        (4, 1, "P2M", "2025-06-30T00:00:01", 8),
        (5, 2, "P2M", "2025-03-31T00:00:00", None),
    )
    result_df = compute_rolling_spend(
        sources(spark, wallet_txns=txns)["wallet_txns"],
        [AsOf.parse("2025-06-30")],
        [1, 3],
    )
    assert collect_sorted_rows(result_df.drop("as_of")) == [
        (1, 1, date(2025, 5, 31), 2, 6, 2),
        (1, 3, date(2025, 3, 31), 3, 7, 3),
        (2, 3, date(2025, 3, 31), 1, 0, 1),
    ]


def test_leased_devices_are_classified_by_first_product(spark):
    product_payloads = [
        json.dumps(
            [
                {"modelName": "NEBRIX smart band", "inventoryType": "B"},
                {"modelName": "PomPhone"},
            ]
        ),
        '[{"modelName": "Zetu adapter", "type": "A", "inventoryType": "B"}, {"a": 1, "a": 2}]',
        '[{"modelName": "Zetu"}, {"cut',
        None,
    ]
    loans = make_rows(
        "loan_id products", *enumerate(product_payloads), account_id=31, status="OPEN"
    )
    assert collect_sorted_rows(
        classify_leased_devices(sources(spark, user_accounts=ACCOUNTS, loans=loans))
    ) == [
        (0, "NEBRIX smart band", "B", "watch_sorvik"),
        (1, "Zetu adapter", "A", "phone_zetu"),
        (2, None, None, "other"),
        (3, None, None, "other"),
    ]
