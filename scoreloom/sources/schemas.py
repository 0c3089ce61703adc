"""Schemas of all source tables. Timestamps are wall-clock times without a time zone."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

SCHEMAS = {
    "wallet_users": """
        user_id bigint, ssn string, customer_type string, current_state string, created_on timestamp_ntz,
        dob string, device_no string, given_name string, ims_account string
    """,
    "person_registry": "ssn string, register_based_id bigint",
    "user_accounts": "account_id bigint, product string, user_id bigint, ssn string, activated_date string",
    "account_log": """
        log_id bigint, account_id bigint, kind string, created_date timestamp_ntz, p_date string,
        created_by_action string, plan_code string, status string, credit_limit decimal(18,2),
        balance decimal(18,2)
    """,
    "loans": """
        loan_id bigint, account_id bigint, transaction_id bigint, loan_type string, status string,
        principal_amt decimal(18,2), created_date timestamp_ntz, is_staff_deal int, products string
    """,
    "invoices": """
        invoice_id bigint, loan_id bigint, account_id bigint, invoice_type string, invoice_amt decimal(18,2),
        due_date timestamp_ntz, due_text string, fully_paid_date timestamp_ntz
    """,
    "repayments": """
        payment_id bigint, invoice_id bigint, payment_type string, principal_paid_amt decimal(18,2),
        created_date timestamp_ntz, created_text string
    """,
    "wallet_txns": """
        transaction_id bigint, user_id bigint, merchant_id bigint, transaction_type string, a_type string,
        transaction_date timestamp_ntz, amount decimal(18,2), original_id bigint, request_type string,
        bank_name string, transaction_note string, loaded_at timestamp_ntz
    """,
    "app_feed": """
        record_id bigint, feed string, user_id bigint, merchant_id bigint, transaction_id bigint,
        createdat string, doc string
    """,
    "merchants": """
        merchant_id bigint, merchant_name string, service_name string, merchant_group string,
        category string, status string
    """,
    "feature_history": """
        user_id bigint, base_month int, mob int, model_od int, is_inactive_w_12m int, age int,
        dynamic_app_tenure int, dynamic_sign_tenure int, is_number_valued int, is_own_car int,
        req_cnt_w_1y int, distinct_transaction_months_w_6m int, merchant_group_count_w_1m int,
        loan_max_od_w_2y int, days_since_last_loan_usage int, loan_od_inv_amt_w_1y double,
        loan_usage_amt_w_1y double, latest_util_pct double, avg_balance_w_1m double,
        sum_trans_amt_w_1m double, sum_gaming_amt_w_6m double, morning_usage_per_w_6m double,
        last_kyctype_true string, went_bad int
    """,
    "scorecards": """
        model_group string, variable string, card_order int, dimension string,
        bins array<struct<lo: double, hi: double, level: string, is_missing: boolean, points: decimal(12,4)>>,
        reasons array<struct<points: decimal(12,4), customer_facing: string, reason_code: string, signal: string>>
    """,
}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select only the schema's columns, matching its column order, name casing and data types."""
    return df.select(
        *(col(field.name).cast(field.dataType).alias(field.name) for field in schema)
    )
