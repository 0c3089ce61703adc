"""Tests for the most error-prone feature rules. All IDs and numbers are synthetic."""

from pyspark.sql import functions as F

from scoreloom.features import activity, cars, games, limits, profile, repayment
from scoreloom.features.assembly import FEATURE_BLOCKS, feature_set, with_inactive_flag
from scoreloom.identity.clusters import cluster_users
from scoreloom.identity.persons import PERSON_KEY, get_person_user_pairs
from scoreloom.lending.balances import bnpl_daily_balances
from scoreloom.scoring.inputs import feature_fields
from tests.support import (
    collect_by_key,
    feature_inputs,
    make_feed_record,
    make_df,
    collect_sorted_rows,
    sources,
)

POOL_SCHEMA = f"{PERSON_KEY} long, user_id long, base_month int, mob_group string, mob int, model_od int"


def make_account_change(account_id, created_date, credit_limit, balance=None):
    log_entry = {
        "account_id": account_id,
        "kind": "CHANGE",
        "plan_code": "DEFAULT",
        "created_date": created_date,
    }
    return log_entry | {"credit_limit": credit_limit, "balance": balance}


def test_users_map_to_all_national_id_matches_or_fall_back_to_user_id(spark):
    users = [
        {"user_id": user_id, "ssn": ssn}
        for user_id, ssn in enumerate(["ӨА1", "өа1 ", None, "b"], 1)
    ]
    registry = [
        {"ssn": ssn, PERSON_KEY: person_id}
        for ssn, person_id in [("өа1", 8), ("ӨА1", 8), ("Өа1", 9), ("B", None)]
    ]
    src = sources(spark, wallet_users=users, person_registry=registry)
    assert collect_sorted_rows(get_person_user_pairs(src)) == [
        (2, 2),
        (3, 3),
        (4, 4),
        (8, 1),
        (9, 1),
    ]


def test_clustering_is_transitive_and_ignores_empty_or_cross_type_matches(spark):
    identifiers = {
        1: ("a", "111"),
        2: ("A", "222"),
        3: ("c", "333"),
        4: ("111", ""),
        5: ("", ""),
        6: ("", None),
    }
    src = sources(
        spark,
        wallet_users=[
            {"user_id": user_id, "ssn": ssn, "device_no": phone}
            for user_id, (ssn, phone) in identifiers.items()
        ],
        app_feed=[
            make_feed_record(
                1, "command", 3, "unknown", a_type="CHANGEPHONENUMBER", old_state="222"
            )
        ],
    )
    assert collect_sorted_rows(cluster_users(src)) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
        (6, 6, 1),
    ]


def test_age_uses_earliest_valid_birth_date(spark):
    user_details = {
        1: ("a", "02/07/1990"),
        2: ("a", "2000-01-01"),
        3: ("c", "1990-07-01"),
        4: ("d", "31/02/1988"),
    }
    users = [
        {"user_id": user_id, "ssn": ssn, "dob": dob}
        for user_id, (ssn, dob) in user_details.items()
    ]
    assert collect_sorted_rows(
        profile.age(feature_inputs(spark, wallet_users=users))
    ) == [(1, 34), (3, 35), (4, None)]


def test_vanity_number_patterns(spark):
    patterns = {
        "12123456": {"same_double"},
        "12213456": {"valid_bronze"},
        "88113456": {"double_double", "premium_index"},
        "99103456": {"gold_pre"},
        "88091234": {"silver_pre"},
        "12345555": {"gold_e"},
        "1234555": set(),
        "12777777": {"gold_e", "cons_gold", "sub_super_end", "super_ended"},
        None: set(),
    }
    users = [
        {"user_id": user_id, "device_no": phone}
        for user_id, phone in enumerate(patterns)
    ]
    rows = profile.number_patterns(feature_inputs(spark, wallet_users=users)).collect()
    assert {
        row.device_no: {name for name in profile.VANITY_NUMBER_PATTERNS if row[name]}
        for row in rows
    } == patterns
    assert all(row.is_number_valued == bool(patterns[row.device_no]) for row in rows)


def test_devices_use_monthly_max_across_users(spark):
    device_events = [
        (1, "05", "A"),
        (1, "05", "a"),
        (2, "05", "B"),
        (2, "06", "B"),
        (2, "04", None),
        (2, "07", "C"),
    ]
    feed = [
        make_feed_record(
            record_id, "device", user_id, f"2025-{month}-01 00:00:00", model=model
        )
        for record_id, (user_id, month, model) in enumerate(device_events)
    ]
    assert collect_sorted_rows(
        activity.devices(feature_inputs(spark, app_feed=feed))
    ) == [(1, 1.0)]


def test_car_ownership_sums_spend_per_person_and_plate(spark):
    def make_car_and_fine_records(user_id, amount):
        fine_fields = {
            "paid_date": "2025-05-06",
            "inv_data": f"[{{'amount': {amount}}}]",
        }
        return [
            make_feed_record(
                user_id,
                "saved_car",
                user_id,
                "2025-05-05 08:00:00",
                plate_number="1234",
            ),
            make_feed_record(
                -user_id,
                "penalty",
                user_id,
                "2025-05-06 08:00:00",
                plate_number="1234",
                **fine_fields,
            ),
        ]

    car_info = make_feed_record(
        0,
        "car_info",
        None,
        "2025-05-05 23:00:00",
        plate_number="1234",
        owner_regnum="z",
    )
    feed = [
        car_info,
        *make_car_and_fine_records(1, 25_000),
        *make_car_and_fine_records(2, 25_001),
        *make_car_and_fine_records(3, 50_000),
    ]
    assert collect_sorted_rows(
        cars.car_ownership(feature_inputs(spark, app_feed=feed))
    ) == [(1, 1), (3, 0)]


def test_gaming_spend_applies_to_all_phone_holders_and_is_null_only_if_every_day_nets_to_zero(
    spark,
):
    def make_game_purchase(record_id, day, price):
        sale_fields = {
            "phone_no": "00012345678",
            "item_name": "GAME",
            "status_code": "SUCCESS",
            "total_price": price,
        }
        return make_feed_record(
            record_id, "game", None, f"2025-05-{day} 10:00:00", **sale_fields
        )

    def make_wallet_payment(user_id, day):
        debit_fields = {
            "merchant_id": 1,
            "transaction_type": "P2M",
            "a_type": "DEBIT",
            "amount": 5,
        }
        return debit_fields | {
            "transaction_id": user_id,
            "user_id": user_id,
            "transaction_date": f"2025-05-{day}",
        }

    user_fields = {"device_no": "12345678", "current_state": "ACTIVE"}
    inputs = feature_inputs(
        spark,
        wallet_users=[
            user_fields | {"user_id": user_id, "given_name": name}
            for user_id, name in enumerate([*"ABC", "Test"], 1)
        ],
        app_feed=[
            make_game_purchase(1, "01", "-5"),
            make_game_purchase(2, "02", "7"),
            make_game_purchase(3, "02", "-7"),
        ],
        wallet_txns=[make_wallet_payment(2, "01"), make_wallet_payment(3, "02")],
        merchants=[{"merchant_id": 1, "merchant_group": "Gaming"}],
    )
    assert collect_sorted_rows(games.gaming(inputs)) == [(1, -5), (2, None), (3, 0)]


def test_bnpl_balance_sums_distinct_open_loan_amounts(spark):
    loan = {"account_id": 1, "principal_amt": 40, "created_date": "2025-05-01"}
    src = sources(
        spark,
        user_accounts=[{"account_id": 1, "product": "BNPL", "user_id": 1}],
        account_log=[
            make_account_change(1, day, 100)
            for day in ("2025-04-30", "2025-05-01", "2025-05-09")
        ],
        loans=[
            loan | {"loan_id": 1, "status": "CLOSED"},
            loan | {"loan_id": 2, "status": "OPEN"},
        ],
        invoices=[
            {"loan_id": loan_id, "fully_paid_date": "2025-05-09 23:00:00"}
            for loan_id in (1, 2)
        ],
    )
    balances_df = bnpl_daily_balances(src).select(
        F.day("change_day"), "open_loans", "balance", "full_balance"
    )
    assert collect_sorted_rows(balances_df) == [
        (1, 2, 40, 80),
        (9, 1, 40, 40),
        (30, 0, 0, 0),
    ]


def test_utilisation_uses_only_most_recently_updated_credit_line(spark):
    inputs = feature_inputs(
        spark,
        user_accounts=[
            {"account_id": user_id, "product": "CREDIT", "user_id": user_id}
            for user_id in (1, 2)
        ],
        account_log=[
            make_account_change(2, "2025-01-10", 100, 900),
            make_account_change(1, "2024-01-10", 200, 1),
            make_account_change(1, "2025-02-10", 0, 5),
        ],
    )
    assert limits.limit_utilisation(inputs).first().asDict() == {
        PERSON_KEY: 1,
        "max_util_pct_w_3m": None,
        "max_util_pct_w_2y": 0.01,
        "latest_util_pct": 0,
        "min_util_pct_w_6m": 0,
    }


def test_missing_product_floors_max_overdue_days_at_zero(spark):
    inputs = feature_inputs(
        spark,
        user_accounts=[{"account_id": 1, "product": "LEASE", "user_id": 3}],
        loans=[{"loan_id": 1, "account_id": 1, "is_staff_deal": 0}],
        invoices=[
            {"invoice_id": 1, "loan_id": 1, "invoice_amt": 10, "due_text": "10-JUN-24"}
        ],
        repayments=[{"invoice_id": 1, "created_text": "07-JUN-24"}],
    )
    totals_df = repayment.ageing_totals(inputs).select(
        "loan_max_od_w_2y", "loan_sum_od_w_2y", "loan_max_od_w_6m"
    )
    assert collect_sorted_rows(totals_df) == [(0, -3, None)]


def test_feature_set_retains_pool_user_without_source_data(spark):
    inputs = feature_inputs(spark, wallet_users=[])
    pool_df = make_df(spark, POOL_SCHEMA, [(7, 7, 202507, "0", 0, 0)])
    features_df = feature_set(
        pool_df, (block(inputs) for block in FEATURE_BLOCKS.values())
    )
    (row,) = features_df.select(
        *(field.name for field in feature_fields(features_df))
    ).collect()
    assert len(row) == 61
    assert {
        name: value for name, value in row.asDict().items() if value is not None
    } == {"is_number_valued": 0}


def test_any_loan_late_repayment_or_balance_marks_person_active(spark):
    features = [(1, None, None), (2, 0, 0), (3, 5, 0), (4, None, 5), (5, 0, None)]
    flagged_df = with_inactive_flag(
        make_df(
            spark,
            f"{PERSON_KEY} long, loan_usage_amt_w_1y int, loan_od_inv_amt_w_1y int",
            features,
        ),
        make_df(spark, f"{PERSON_KEY} long, total_balance int", [(2, 0), (5, -1)]),
    )
    assert collect_by_key(flagged_df, PERSON_KEY, "is_inactive_w_12m") == {
        1: 1,
        2: 1,
        3: 0,
        4: 0,
        5: 0,
    }
