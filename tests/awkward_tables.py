"""Generate small random source tables with skewed keys and timestamps clustered around period boundaries.

All names, IDs, phone numbers and deliberately malformed strings are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scoreloom.scoring.inputs import CARD_GROUPS, NON_FEATURES
from scoreloom.scoring.ranks import RANK_DIMENSIONS
from scoreloom.sources.schemas import SCHEMAS

USERS = 60
ACCOUNTS = 150
LOANS = 500
INVOICES = 1500
TRANSACTIONS = 4000
MERCHANTS = 12

OLD_BOUNDARY_DATES = [
    "2023-07-01",
    "2024-06-01",
    "2024-07-01",
    "2024-10-31",
    "2024-11-01",
    "2024-11-03",
    "2024-12-03",
]
RECENT_BOUNDARY_DATES = [
    "2024-12-31",
    "2025-01-01",
    "2025-01-03",
    "2025-03-09T02:30",
    "2025-04-01",
    "2025-04-30",
    "2025-05-03",
]
LATEST_BOUNDARY_DATES = [
    "2025-06-01",
    "2025-06-03",
    "2025-06-30",
    "2025-07-01",
    "2025-07-03",
    "2025-08-01",
]
FUTURE_BOUNDARY_DATES = [
    "2026-05-03",
    "2026-06-01",
    "2026-07-03",
    "2026-07-04",
    "2026-08-01",
]
OFFSET_SECONDS = [
    0,
    0,
    0,
    -1e-6,
    1e-6,
    -1,
    30,
    59.999999,
    60,
    61,
    -60,
    43_200,
    -43_200,
    86_400,
    86_400.000001,
]
AMOUNTS = ["100", "100", "100", "200", "50", "0.01", "25000", "25000.01", "0", "-100"]
PHONES = [
    "88881234",
    "12121234",
    "99101111",
    "88093333",
    "71222222",
    "1221-567",
    "777",
    "",
    "a11156789",
    "86110",
]
PLATES = ["1234АБВ", "77ГД", "1234", ""]
KYC_TYPES = ["BANK", "SELFIE", "manual", "it's", " ", ""]
DEVICE_MODELS = [
    "PomPhone 9",
    "pomra\nwatch",
    "watch pomra",
    "Nebrix Buds band",
    "SORVIK adapter",
    "Hanlu FIT",
    "adapter",
]
REASONS = [
    "Use is good",
    "Use is  poor",
    "Use is low",
    "Use is high",
    "use is poor",
    "good",
    "poor",
    "No active loan",
]
FINES = [
    "[{'amount': 25000, 'camera': True, 'cause': None}, {'amount': 25000, 'camera': False, 'cause': 'None'}]",
    "[{'amount': None}, {'cause': 'lane'}, {'amount': 0.125}, {'amount': '7'}, {'amount': -5}, {'amount': True}]",
    "[{'amount': 60000}, {'amount': 1",
    "[{'amount': 60000}] and more",
    "{'amount': 60000}",
    "[]",
]


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    """Write every source table as Parquet. The rows are deterministic for a given seed."""
    generator = _EdgeCaseGenerator(seed)
    for table_name in SCHEMAS:
        rows = getattr(generator, table_name)()
        generator.shuffle(rows)
        _write(output_dir, table_name, rows)
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    """Write an empty Parquet file for every source table."""
    for table_name in SCHEMAS:
        _write(output_dir, table_name, [])
    return str(output_dir)


def _write(output_dir: Path, table_name: str, rows: list[dict]) -> None:
    table = pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )
    pq.write_table(table, output_dir / f"{table_name}.parquet")


class _EdgeCaseGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.06 else value

    def one(self, *values):
        return self.maybe(self.choice(values))

    def key(self, max_id):
        """Return a random foreign key, skewed towards a few hot keys and occasionally orphaned."""
        return (
            self.randint(1, 3) if self.random() < 0.2 else self.randint(1, max_id + 2)
        )

    def money(self):
        return self.maybe(Decimal(self.choice(AMOUNTS)))

    def moment(
        self,
        boundary_dates=OLD_BOUNDARY_DATES
        + RECENT_BOUNDARY_DATES
        + LATEST_BOUNDARY_DATES,
    ):
        offset_days = self.choice(
            [0, 0, 0, 0, -15, -16, -30, -31, -90, -91, self.randint(-200, 30)]
        )
        return datetime.fromisoformat(self.choice(boundary_dates)) + timedelta(
            offset_days, self.choice(OFFSET_SECONDS)
        )

    def day_text(
        self,
        boundary_dates=OLD_BOUNDARY_DATES
        + RECENT_BOUNDARY_DATES
        + LATEST_BOUNDARY_DATES,
    ):
        valid_date = f"{self.moment(boundary_dates):%d-%b-%y}"
        return self.one(
            *[valid_date.upper()] * 6,
            valid_date.lower(),
            "31-FEB-25",
            f"{valid_date} ",
            valid_date[1:],
        )

    def ssn(self):
        valid_ssn = f"АӨ{self.randint(1, 45)}"
        return self.one(
            *[valid_ssn] * 8, valid_ssn.lower(), valid_ssn.lower(), f"{valid_ssn} ", ""
        )

    def phone(self):
        return self.one(self.choice(PHONES), *[str(self.randint(10**7, 10**8 - 1))] * 2)

    def with_copies(self, rows):
        return rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * 20

    def wallet_users(self):
        dobs = [
            "1990-07-01",
            "02/07/1990",
            "2025-07-02",
            "31/02/1988",
            "7/3/1979",
            "1985-05-01 ",
            "29/02/2000",
        ]
        profiles = [
            "FILE_1600000000000 signedAt: Int64(17513280000009)",
            "signedAt 12 signedAt\n1751327999999",
            "IDENTIFIER_1500000000000 FILE_160000 FILE_1751414400000",
            "signedat1600000000000 IDENTIFIER_0000000000000",
            "None",
        ]
        return [
            {
                "user_id": user_id,
                "ssn": self.ssn(),
                "customer_type": self.one("REGISTERED", "REGISTERED", "GUEST"),
                "current_state": self.one("ACTIVE", "ACTIVE", "ACTIVE", "CLOSED"),
                "created_on": self.one(
                    self.moment(), self.moment(), datetime(2024, 1, 1)
                ),
                "dob": self.one(*dobs),
                "device_no": self.phone(),
                "given_name": self.one("Ana", "Bo", "", "ConTESTant", "Stress 1"),
                "ims_account": self.one(*profiles),
            }
            for user_id in range(1, USERS + 1)
        ]

    def person_registry(self):
        rows = [
            {"ssn": self.ssn() or "X", "register_based_id": self.maybe(self.key(USERS))}
            for _ in range(30)
        ]
        return self.with_copies(rows)

    def user_accounts(self):
        return [
            {
                "account_id": account_id,
                "product": ["WALLET", "BNPL", "CREDIT", "LEASE"][account_id % 4],
                "user_id": self.maybe(self.key(USERS)),
                "ssn": self.ssn(),
                "activated_date": self.one(
                    *[f"{self.moment():%Y%m%d}"] * 4, "00000000", "2025071"
                ),
            }
            for account_id in range(1, ACCOUNTS + 1)
        ]

    def account_log(self):
        return [
            {
                "log_id": log_id,
                "account_id": self.key(ACCOUNTS),
                "kind": self.choice(
                    ["CHANGE", "CHANGE", "REQUEST", "SNAPSHOT", "SNAPSHOT"]
                ),
                "created_date": self.maybe(self.moment()),
                "p_date": self.one(
                    "20250503",
                    "20250603",
                    "20250703",
                    f"{self.moment():%Y%m%d}",
                    "20250230",
                ),
                "created_by_action": self.one(
                    "loan", "add_loan", "issued_loan", "repayment", "create"
                ),
                "plan_code": self.one("DEFAULT", "DEFAULT", "PROMO"),
                "status": self.one("ACTIVE", "BLOCKED", "active", None),
                "credit_limit": self.money(),
                "balance": self.money(),
            }
            for log_id in range(2500)
        ]

    def loans(self):
        def generate_products_json():
            device = {
                "modelName": self.one(*DEVICE_MODELS),
                self.choice(["type", "inventoryType"]): self.one("HANDSET"),
            }
            valid_json = json.dumps([device, {"modelName": "Zetu"}])
            return self.one(
                *[valid_json] * 6,
                valid_json[:-1],
                f"{valid_json}]",
                json.dumps(device),
                "[]",
                "",
            )

        return [
            {
                "loan_id": loan_id,
                "account_id": self.key(ACCOUNTS),
                "transaction_id": self.maybe(self.key(TRANSACTIONS)),
                "loan_type": self.one("PURCHASE", "PURCHASE", "CASH"),
                "status": self.one(
                    "OPEN",
                    "CLOSED",
                    "CLOSED",
                    "SUCCESS",
                    "SUCCESS",
                    "CANCELLED",
                    "PENDING",
                ),
                "principal_amt": self.money(),
                "created_date": self.maybe(self.moment()),
                "is_staff_deal": self.one(0, 0, 0, 1),
                "products": generate_products_json(),
            }
            for loan_id in range(1, LOANS + 1)
        ]

    def invoices(self):
        boundary_dates = (
            OLD_BOUNDARY_DATES
            + RECENT_BOUNDARY_DATES
            + LATEST_BOUNDARY_DATES
            + FUTURE_BOUNDARY_DATES
        )
        invoice_types = ["UNSTRICTED_1", "STRICTED_4", "MONTHLY", "SCHEDULED"] * 2 + [
            "EXTENSION_FEE",
            "INSTANT",
        ]
        return [
            {
                "invoice_id": invoice_id,
                "loan_id": self.maybe(self.key(LOANS)),
                "account_id": self.maybe(self.key(ACCOUNTS)),
                "invoice_type": self.one(*invoice_types),
                "invoice_amt": self.money(),
                "due_date": self.maybe(self.moment(boundary_dates)),
                "due_text": self.day_text(boundary_dates),
                "fully_paid_date": self.one(
                    self.moment(),
                    self.moment(LATEST_BOUNDARY_DATES),
                    self.moment(RECENT_BOUNDARY_DATES),
                ),
            }
            for invoice_id in range(1, INVOICES + 1)
        ]

    def repayments(self):
        rows = [
            {
                "payment_id": self.key(2000),
                "invoice_id": self.key(INVOICES),
                "payment_type": self.one(*["PAYMENT"] * 4, "REFUND", "WRITE_OFF"),
                "principal_paid_amt": self.money(),
                "created_date": self.maybe(self.moment()),
                "created_text": self.day_text(),
            }
            for _ in range(3500)
        ]
        return self.with_copies(rows)

    def wallet_txns(self):
        txn_types = [
            "P2M",
            "P2M",
            "QR_P2M",
            "SUB",
            "SUB2SUB",
            "POSTPAY",
            "BDPT",
            "BDPT",
            "LOAN_M2P",
            "P2M2P",
            "p2m",
        ]
        rows = [
            {
                "transaction_id": transaction_id,
                "user_id": self.maybe(self.choice([1, self.key(USERS)])),
                "merchant_id": self.maybe(self.key(MERCHANTS)),
                "transaction_type": self.one(*txn_types, "REFUND", "REFUND", "DISPUTE"),
                "a_type": self.one("DEBIT", "DEBIT", "DEBIT", "CREDIT"),
                "transaction_date": (
                    txn_time := self.moment(
                        RECENT_BOUNDARY_DATES
                        + LATEST_BOUNDARY_DATES
                        + OLD_BOUNDARY_DATES[:3]
                    )
                ),
                "amount": self.money(),
                "original_id": self.maybe(self.key(TRANSACTIONS // 5)),
                "request_type": self.one("SAVED_CARD", "card", "TRANSFER", "TRANSFER"),
                "bank_name": self.one("Orvane Bank", "Kelmarn Bank", "The Orvane"),
                "loaded_at": txn_time + timedelta(seconds=self.choice(OFFSET_SECONDS)),
            }
            for transaction_id in range(1, TRANSACTIONS + 1)
        ]
        return self.with_copies(rows)

    def doc(self):
        raw_amounts = [*AMOUNTS, "100.0", "1,5", "None", "1.234", "5\n"]
        fields = {
            "model": self.one("A", "a", "A ", ""),
            "kyctype": self.one(*KYC_TYPES),
            "isvisibletoadmin": self.one("True", "True", "true"),
            "adminaction": self.one("ADMIN_APPROVED", "ADMIN_REJECTED"),
            "a_type": self.one(
                "CHANGEPHONENUMBER", "CHANGEDEVICE", "CHANGEDEVICE", "CHANGEDEVICE"
            ),
            "old_state": self.phone(),
            "new_state": self.phone(),
            "amount": self.one(*raw_amounts),
            "total_price": self.one(*raw_amounts),
            "paymenttype": self.one("wallet", "Wallet", "card"),
            "status": self.one("success", "SUCCESS", "failed"),
            "phone_no": self.one(f"000{self.choice(PHONES)}"),
            "item_name": self.one("GAME", "GAME", "MUSIC"),
            "status_code": self.one("SUCCESS"),
            "plate_number": self.one(*PLATES),
            "car_number": self.one("1234"),
            "car_string": self.one("АБВ", None),
            "owner_regnum": self.ssn(),
            "payment_type": self.one("post-pay", "post-pay", "pre-pay"),
            "refund_amount": self.one("None", "None", "100"),
            "pay": self.one("True", "True", "True", "False"),
            "paid_date": self.one(*[str(self.moment())] * 4, "2025-02-30", "None"),
            "inv_data": self.one(*FINES),
        }
        valid_json = json.dumps(
            {name: value for name, value in fields.items() if value is not None},
            ensure_ascii=False,
        )
        return self.one(
            *[valid_json] * 30,
            valid_json[:-1],
            f"{valid_json}x",
            f"[{valid_json}]",
            "null",
            "{}",
            "",
        )

    def app_feed(self):
        def generate_timestamp_string():
            timestamp = self.moment(
                RECENT_BOUNDARY_DATES + LATEST_BOUNDARY_DATES + OLD_BOUNDARY_DATES[1:2]
            )
            valid_strings = [
                f"{timestamp:%Y-%m-%d %H:%M:%S}",
                f"{timestamp:%Y-%m-%dT%H:%M:%S.%f}+08:00",
            ]
            return self.one(
                *valid_strings * 10,
                f"{timestamp:%Y-%m-%d}",
                "2025-02-30 10:00:00",
                "2025-03-01 24:00:00",
            )

        feeds = "usage device kyc command order call game parking parking penalty saved_car car_info Usage".split()
        rows = [
            {
                "record_id": record_id,
                "feed": self.choice(feeds),
                "user_id": self.maybe(self.key(USERS)),
                "merchant_id": self.maybe(self.key(MERCHANTS)),
                "transaction_id": self.maybe(self.key(TRANSACTIONS // 5)),
                "createdat": generate_timestamp_string(),
                "doc": self.doc(),
            }
            for record_id in range(4000)
        ]
        duplicates_with_new_ids = [
            row | {"record_id": -1 - row["record_id"]} for row in rows[:400]
        ]
        return self.with_copies(rows + duplicates_with_new_ids)

    def merchants(self):
        groups = ["Gaming", "TELECOM", "transport", "Internal", "gaming", "telecom"]
        return [
            {
                "merchant_id": merchant_id,
                "service_name": self.one("Bus", "bus", "Net", ""),
                "merchant_group": self.maybe(groups[merchant_id % len(groups)]),
                "category": self.one("Bills", "bills", "Fun"),
                "status": self.one("working", "working", "Working"),
            }
            for merchant_id in range(1, MERCHANTS + 1)
        ]

    def feature_fields(self):
        return [
            field
            for field in StructType.fromDDL(SCHEMAS["feature_history"])
            if field.name not in NON_FEATURES
        ]

    def feature_history(self):
        values_by_type = {
            "int": [-1, 0, 1, 2, 126, 600],
            "double": [-0.0, 0.5, 1.0, 2.5, float("nan")],
            "string": KYC_TYPES,
        }
        feature_types = {
            field.name: field.dataType.simpleString() for field in self.feature_fields()
        }
        months = [
            202112,
            202201,
            202410,
            202411,
            202412,
            202501,
            202502,
            202503,
            202504,
        ]
        return [
            {
                **{
                    name: self.one(*values_by_type[data_type])
                    for name, data_type in feature_types.items()
                },
                "user_id": user_id,
                "base_month": month,
                "mob": self.choice([-1, 0, 0, 1, 6, 7, 12, 13, 127]),
                "model_od": self.choice([-3, 0, 0, 89, 90, 91]),
                "is_inactive_w_12m": self.choice([0, 0, 0, 1, 1, 2]),
                "is_number_valued": self.choice([0, 1]),
                "went_bad": self.one(0, 0, 0, 1, 2),
            }
            for user_id in range(1, USERS + 1)
            for month in self.sample(months, self.randint(1, len(months)))
        ]

    def scorecards(self):
        def generate_points():
            return self.maybe(
                Decimal(
                    self.choice(
                        [
                            "-40",
                            "-10",
                            "-0.0001",
                            "0",
                            "10",
                            "10.0001",
                            "20",
                            "30",
                            "40",
                        ]
                    )
                )
            )

        def generate_bin():
            bounds = [None, None, 0.0, 0.5, 1.0, 2.0, 126.0]
            return {
                "lo": self.one(*bounds),
                "hi": self.one(*bounds),
                "level": self.one(*KYC_TYPES),
                "is_missing": self.one(False, False, True),
                "points": generate_points(),
            }

        def generate_reason():
            return {
                "points": generate_points(),
                "customer_facing": self.one("True", " YES\t", "1", "1", "no"),
                "reason_code": self.one(*REASONS),
                "signal": self.one("positive", " Positive\n", "negative"),
            }

        def generate_row(group, variable, bins):
            return {
                "model_group": group,
                "variable": variable,
                "card_order": self.randint(1, 4),
                "dimension": self.one(*RANK_DIMENSIONS.values()),
                "bins": bins,
                "reasons": [generate_reason() for _ in range(self.randint(0, 6))],
            }

        variables = [field.name for field in self.feature_fields()] + [
            "went_bad",
            "no such feature",
        ]
        groups = [*self.sample(CARD_GROUPS, 5), "retired"]
        base_point_rows = [
            generate_row(
                group, "basepoints", [{"points": Decimal(self.randint(150, 650))}]
            )
            for group in groups[1:]
        ]
        return base_point_rows + [
            generate_row(
                group, variable, [generate_bin() for _ in range(self.randint(0, 6))]
            )
            for group in groups
            for variable in self.sample(variables, self.choice([0, 4, 12, 20, 20]))
        ]
