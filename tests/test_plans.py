"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from scoreloom.features.queries import app_usage_features
from scoreloom.lending.queries import bnpl_overdue_days
from scoreloom.operators.joins import left_join_all, left_join_children, lookup
from scoreloom.pools.queries import bnpl_pool_overdue, product_pool_union
from scoreloom.scoring.inputs import load_history_and_scorecards
from scoreloom.scoring.ranks import RANK_DIMENSIONS
from scoreloom.scoring.results import build_score_results
from scoreloom.session import temporary_settings
from scoreloom.wallet.queries import payment_funding_match, service_use_union
from tests.support import get_query_plan


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Simulate large tables by disabling auto-broadcast and lowering the skew threshold to a few thousand rows."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "10000",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.shuffle.partitions": "64",
    }
    with temporary_settings(spark, settings):
        yield


def get_parquet_scans(df):
    return re.findall(r"FileScan parquet .*", get_query_plan(df, "simple"))


@pytest.mark.parametrize(
    "join",
    [
        lambda fact_df, dim_df: lookup(fact_df, dim_df, ["key"], "left"),
        lambda fact_df, dim_df: left_join_children(dim_df, fact_df, "key"),
    ],
    ids=["lookup", "left_join_children"],
)
def test_skewed_join_key_is_split_across_partitions(spark, join):
    fact_df = spark.range(0, 300_000, 1, 16).withColumn(
        "key", expr("IF(id % 3 = 0, 0, id % 5000)")
    )
    joined_df = join(fact_df, fact_df.groupBy("key").agg(F.max("id").alias("last")))
    partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
        count(col("id") + col("last"))
    )
    sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(sizes) == 300_000 and max(sizes) < 30_000


def test_transaction_scans_push_down_date_filter_and_prune_columns(spark, tiny_dir):
    purchase_scan, funding_scan = get_parquet_scans(
        payment_funding_match(spark, tiny_dir)
    )
    for scan in (purchase_scan, funding_scan):
        assert (
            "GreaterThanOrEqual(transaction_date,2025-01-03" in scan
            and "transaction_note" not in scan
        )


def test_app_feed_scan_pushes_down_filters_and_prunes_doc_column(spark, tiny_dir):
    (scan,) = [
        scan
        for scan in get_parquet_scans(app_usage_features(spark, tiny_dir))
        if "app_feed" in scan
    ]
    assert (
        "EqualTo(feed,usage)" in scan
        and "LessThan(createdat,2025-07-01)" in scan
        and "doc" not in scan
    )


def test_scoring_uses_one_scan_without_shuffles_or_duplicate_expressions(
    spark, tiny_dir
):
    results_df = build_score_results(*load_history_and_scorecards(spark, tiny_dir))
    plan = get_query_plan(results_df, "simple")
    assert (
        len(get_parquet_scans(results_df)) == 1
        and "Exchange" not in plan
        and "Python" not in plan
    )
    assert plan.count("= mob1-6) THEN array(") == 1
    assert plan.count("= mob1-6) THEN") == len(["outcomes", "score", *RANK_DIMENSIONS])


def test_score_filter_does_not_duplicate_bin_conditions(spark, tiny_dir):
    history_df, scorecards = load_history_and_scorecards(spark, tiny_dir)
    plan = get_query_plan(
        build_score_results(history_df, scorecards).filter(
            "score > 500 AND credit_history_rank > 2"
        ),
        "simple",
    )
    age_bins = [
        age_bin
        for variable in scorecards.variables
        if variable.name == "age"
        for age_bin in variable.bins
    ]
    upper_bound_checks = re.findall(r"\bage#\d+L?(?: as double\))? <=? ", plan)
    assert (
        0
        < len(upper_bound_checks)
        == sum(age_bin.hi is not None for age_bin in age_bins)
    )


def test_service_use_union_pushes_down_date_filter_and_deduplicates_without_sorting(
    spark, tiny_dir
):
    service_uses_df = service_use_union(spark, tiny_dir)
    feed_scans = [
        scan for scan in get_parquet_scans(service_uses_df) if "app_feed" in scan
    ]
    assert feed_scans and all(
        "GreaterThanOrEqual(createdat,2025-01-03)" in scan for scan in feed_scans
    )
    assert "SortAggregate" not in get_query_plan(service_uses_df)


@pytest.mark.parametrize(
    ("query", "table"),
    [(bnpl_overdue_days, "repayments"), (bnpl_pool_overdue, "user_accounts")],
)
def test_reused_table_is_scanned_once(spark, tiny_dir, query, table):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            len(
                [
                    scan
                    for scan in get_parquet_scans(query(spark, tiny_dir))
                    if f"{table}.parquet" in scan
                ]
            )
            == 1
        )


def test_credit_and_lease_pools_share_one_snapshot_scan(spark, tiny_dir):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            len(
                [
                    scan
                    for scan in get_parquet_scans(product_pool_union(spark, tiny_dir))
                    if "kind,SNAPSHOT" in scan
                ]
            )
            == 1
        )


def test_left_join_all_shuffles_each_input_once(spark):
    dfs = [
        spark.range(100).select((col("id") * n).alias("key"), lit(n).alias(f"f{n}"))
        for n in range(1, 17)
    ]
    assert get_query_plan(left_join_all(dfs[0], dfs[1:], "key"), "simple").count(
        "Exchange"
    ) == len(dfs)
