"""Tests that approximate aggregates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from scoreloom.monitoring import payments, queries
from scoreloom.scoring.points import SCORE_BIN_LOWER_BOUNDS
from scoreloom.sql_definitions import build_sql_statement
from tests.support import collect_by_key, run_sql, sources


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_sorted_groups(data_dir, statement):
    groups = defaultdict(list)
    for *key, value in run_sql(data_dir, statement)[1]:
        groups[tuple(key)].append(value)
    return {key: sorted(values) for key, values in groups.items()}


def assert_is_quantile(estimate, values, quantile, tolerance):
    low_rank = bisect_left(values, estimate)
    high_rank = bisect_right(values, estimate)
    assert low_rank < high_rank, "the estimate is none of the values"
    assert (
        low_rank <= (quantile + tolerance) * len(values) + 1
        and high_rank >= (quantile - tolerance) * len(values) - 1
    )


def test_approx_category_payers_within_tolerance(spark, data_dir):
    payers_sql = """
        SELECT DISTINCT category, unnest([0, strftime(transaction_date, '%Y%m')::INT]), user_id
        FROM wallet_txns JOIN merchants USING (merchant_id)
        WHERE transaction_type LIKE '%P2M%' AND user_id IS NOT NULL AND category IS NOT NULL
    """
    exact_counts = {
        key: len(users)
        for key, users in query_sorted_groups(data_dir, payers_sql).items()
    }
    estimates = {
        row[:2]: row.payer_estimate
        for row in queries.approx_category_payers(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_high_cardinality_monthly_sketches_merge_without_double_counting(spark):
    txns = spark.range(600_000).select(
        (col("id") % 400_000).alias("user_id"),
        lit(1).alias("merchant_id"),
        lit("P2M").alias("transaction_type"),
        when(col("id") < 300_000, "2025-01-01")
        .otherwise("2025-02-01")
        .cast("date")
        .alias("transaction_date"),
    )
    src = sources(spark, merchants=[{"merchant_id": 1, "category": "Food"}]).replacing(
        wallet_txns=txns
    )
    estimates = collect_by_key(
        payments.estimate_distinct_payers(payments.payer_sketches(src)),
        "year_month",
        "payer_estimate",
    )
    assert estimates == pytest.approx(
        {202501: 300_000, 202502: 300_000, 0: 400_000}, rel=0.05
    )


def test_approx_payment_quantiles_within_tolerance(spark, data_dir):
    payments_sql = f"""
        SELECT coalesce(ptype, 'Unknown'), strftime(transaction_date, '%Y%m')::INT, amount
        FROM ({build_sql_statement("payment_funding_match")}) WHERE amount > 0
    """
    amounts = query_sorted_groups(data_dir, payments_sql)
    rows = queries.approx_payment_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.payment_count for row in rows} == {
        key: len(values) for key, values in amounts.items()
    }
    for row in rows:
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert_is_quantile(estimate, amounts[row[:2]], quantile, 0.002)


def test_approx_score_deciles_within_tolerance(spark, data_dir):
    scores = query_sorted_groups(
        data_dir,
        f"SELECT base_month, score FROM ({build_sql_statement('final_scores')}) WHERE score > 0",
    )
    rows = queries.approx_score_deciles(spark, data_dir).collect()
    assert sorted(row[:4] for row in rows) == sorted(
        (month, decile, len(values), lower_bound)
        for (month,), values in scores.items()
        for decile, lower_bound in enumerate(SCORE_BIN_LOWER_BOUNDS, 1)
    )
    for row in rows:
        assert_is_quantile(
            row.estimated_cut, scores[(row.base_month,)], row.decile / 10, 0.005
        )
