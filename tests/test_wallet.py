"""Example-based tests for net spending, purchase funding and paid fines."""

from decimal import Decimal

from scoreloom.wallet.funding import get_funded_purchases
from scoreloom.wallet.mobility import get_paid_fines
from scoreloom.wallet.payments import compute_net_spending
from tests.support import (
    JULY_3,
    collect_by_key,
    make_feed_record,
    collect_sorted_rows,
    sources,
)


def make_txn(txn_id, kind, amount=100, at="2025-05-05 12:00:00", **overrides):
    defaults = {"user_id": 1, "merchant_id": 1, "a_type": "DEBIT"}
    return (
        defaults
        | {
            "transaction_id": txn_id,
            "transaction_type": kind,
            "amount": amount,
            "transaction_date": at,
        }
        | overrides
    )


def test_net_spending_subtracts_total_refunds_and_max_dispute(spark):
    txns = [
        *[make_txn(1, "P2M"), make_txn(11, "REFUND", 10, original_id=1)] * 2,
        make_txn(12, "REFUND", 10, original_id=1),
        make_txn(13, "DISPUTE", 5, original_id=1),
        make_txn(14, "DISPUTE", 30, original_id=1),
        make_txn(2, "SUB"),
        make_txn(21, "REFUND", at="2025-07-03 00:00:01", original_id=2),
        make_txn(3, "P2M"),
        make_txn(31, "REFUND", original_id=3),
        make_txn(4, "SUB2MAIN"),
        make_txn(5, "P2M", merchant_id=2),
    ]
    src = sources(
        spark,
        wallet_txns=txns,
        merchants=[{"merchant_id": 2, "merchant_group": "Internal"}],
    )
    amounts_by_txn = collect_by_key(
        compute_net_spending(src, JULY_3),
        "transaction_id",
        "ref_amount",
        "disp_amount",
        "net_amount",
    )
    assert amounts_by_txn == {1: (20, 30, 50), 2: (None, None, 100)}


def test_purchase_funding_type_is_derived_from_matching_deposits(spark):
    def make_deposit(at="11:59:30", amount=100, **overrides):
        return make_txn(None, "BDPT", amount, f"2025-05-05 {at}", **overrides)

    card = {"request_type": "SAVED_CARD"}
    cases = [
        ([], "Debit"),
        (
            [
                make_deposit("11:59:00", **card),
                make_deposit("12:00:00", **card),
                make_deposit(amount=99, **card),
            ],
            "Debit",
        ),
        ([make_deposit("11:59:00.000001", **card)], "Saved card"),
        ([make_deposit(bank_name="Orvane Bank", **card)], "Saved card"),
        (
            [
                make_deposit(bank_name="Orvane Bank"),
                make_deposit(bank_name="Kelmarn Bank"),
                make_deposit(),
            ],
            "QR pay",
        ),
        ([make_deposit(**card), make_deposit(transaction_type="LOAN_M2P")], "Credit"),
        ([make_deposit(bank_name="Another Bank")], None),
    ]
    txns = [
        row | {"user_id": user_id}
        for user_id, (deposits, _) in enumerate(cases)
        for row in [make_txn(user_id, "P2M"), *deposits]
    ]
    funded_df = get_funded_purchases(
        sources(spark, wallet_txns=txns)["wallet_txns"], JULY_3
    )
    assert collect_by_key(funded_df, "user_id", "ptype") == {
        user_id: ptype for user_id, (_, ptype) in enumerate(cases)
    }


def test_paid_fines_preserve_original_position_in_bill(spark):
    def make_bill(record_id, fines, paid_date="2025-02-01 10:00"):
        return make_feed_record(
            record_id,
            "penalty",
            1,
            "2025-01-31 09:00:00",
            paid_date=paid_date,
            inv_data=fines,
        )

    # The truncated payload is a synthetic test case.
    payload = "[{'amount': 0}, {'amount': 2.005, 'camera': True}, {'amount': '9'}, {'amount': 2.005, 'cause': None}]"
    bills = [
        make_bill(1, payload),
        make_bill(1, payload),
        make_bill(2, payload[:-1]),
        make_bill(3, payload, paid_date="None"),
    ]
    fines_df = get_paid_fines(sources(spark, app_feed=bills)["app_feed"]).select(
        "record_id", "fine_no", "amount"
    )
    assert collect_sorted_rows(fines_df) == [
        (1, 2, Decimal("2.01")),
        (1, 4, Decimal("2.01")),
    ]
