"""Tests that aggregations on the same key share one shuffle, unless that would send a hot key to a single task."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id

from scoreloom.features import activity, spending
from scoreloom.features.inputs import FeatureInputs
from scoreloom.identity.persons import PERSON_KEY
from scoreloom.lending.bnpl_overdue import age_daily_repayments
from scoreloom.operators.joins import (
    repartition_unless_skewed,
    filter_to_referenced_keys,
)
from scoreloom.session import STATIC_BROADCAST_SETTING, temporary_settings
from scoreloom.wallet.funding import get_funded_purchases
from tests.support import (
    JULY_3,
    collect_by_key,
    make_feed_record,
    make_df,
    make_rows,
    get_query_plan,
    collect_sorted_rows,
    sources,
)


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with temporary_settings(spark, {STATIC_BROADCAST_SETTING: "-1"}):
        yield


def get_shuffle_keys(df):
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", get_query_plan(df, "simple")
    )
    return [re.sub(r"#\d+L?", "", keys) for keys in shuffles]


def keyed(spark, key_expr):
    return spark.range(0, 30_000, 1, 8).withColumn("key", expr(key_expr))


def test_aggregations_after_repartition_need_no_extra_shuffle(spark):
    counts_df = (
        repartition_unless_skewed(keyed(spark, "id % 1000"), "key")
        .distinct()
        .groupBy("key")
        .count()
    )
    assert get_shuffle_keys(counts_df) == ["key"] and collect_by_key(
        counts_df, "key", "count"
    ) == dict.fromkeys(range(1000), 30)


@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_skips_repartition_when_key_is_skewed(spark, hot):
    assert (
        get_shuffle_keys(
            repartition_unless_skewed(keyed(spark, f"IF(id % 3 > 0, {hot}, id)"), "key")
        )
        == []
    )


def test_skips_repartition_when_any_source_is_skewed(spark):
    uniform_df = keyed(spark, "id")
    skewed_df = keyed(spark, "IF(id % 3 > 0, 0, id)")
    assert (
        get_shuffle_keys(
            repartition_unless_skewed(
                uniform_df, "key", uniform_df.select("key"), skewed_df.select("key")
            )
        )
        == []
    )


def test_filter_to_referenced_keys_splits_skewed_key_across_partitions(spark):
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "5k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "5k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    df = keyed(spark, "IF(id % 3 > 0, 0, id)")
    with temporary_settings(spark, settings):
        partition_counts_df = (
            filter_to_referenced_keys(df, df, "key")
            .groupBy(spark_partition_id())
            .agg(count("*"), F.max("id"))
        )
        sizes = [size for _, size, _ in partition_counts_df.collect()]
    assert sum(sizes) == 30_000 and max(sizes) < 10_000


def test_daily_repayments_need_no_extra_shuffle_by_paid_day(spark):
    common_fields = {
        "invoice_id": 1,
        "payment_type": "PAYMENT",
        "created_date": "2025-05-04 10:00:00",
    }
    src = sources(
        spark,
        loans=make_rows(
            "loan_id account_id status principal_amt", (1, 1, "CLOSED", 100)
        ),
        invoices=make_rows(
            "invoice_id loan_id invoice_type due_date",
            (1, 1, "UNSTRICTED_1", "2025-05-01 00:00:00"),
        ),
        repayments=make_rows(
            "principal_paid_amt", (40,), (40,), (60,), **common_fields
        ),
    )
    daily_df = age_daily_repayments(src, [JULY_3], JULY_3.last_months(6))
    assert not any("paid_day" in keys for keys in get_shuffle_keys(daily_df))
    assert collect_sorted_rows(daily_df.select("weight", "od")) == [(2, 3)]


def test_app_usage_is_shuffled_only_by_user_and_by_person(spark):
    events = [
        make_feed_record(record_id, "usage", user_id, "2025-05-05 08:00:00")
        for record_id, user_id in [(1, 1), (1, 1), (2, 2)]
    ]
    people_df = make_df(spark, f"{PERSON_KEY} long, user_id long", [(1, 1), (1, 2)])
    usage_df = activity.app_usage(
        FeatureInputs(sources(spark, app_feed=events), JULY_3, {"people": people_df})
    )
    assert get_shuffle_keys(usage_df) == [PERSON_KEY, "user_id", "user_id"]
    assert collect_by_key(usage_df, PERSON_KEY, "mp_usage_count_sum_w_6m") == {1: 2}


def test_by_person_skips_repartition_when_person_key_is_skewed(spark):
    people_df = keyed(spark, "IF(id % 3 > 0, 0, id)").toDF("user_id", PERSON_KEY)
    assert (
        get_shuffle_keys(
            FeatureInputs(sources(spark), JULY_3, {"people": people_df}).by_person(
                people_df
            )
        )
        == []
    )


@pytest.mark.parametrize("users", [1, 1000])
def test_purchases_are_deduplicated_with_and_without_user_skew(spark, users):
    purchase = make_rows(
        "transaction_type transaction_date amount", ("P2M", "2025-05-05 12:00:00", 10)
    )
    ids_df = spark.range(20_000).selectExpr(
        "id % 10000 AS transaction_id", f"id % {users} AS user_id"
    )
    txns_df = ids_df.crossJoin(
        sources(spark, wallet_txns=purchase)["wallet_txns"].drop(*ids_df.columns)
    )
    people_df = spark.range(users).selectExpr(f"id AS {PERSON_KEY}", "id AS user_id")
    spending_df = spending.transactions(
        FeatureInputs(
            sources(spark).replacing(wallet_txns=txns_df), JULY_3, {"people": people_df}
        )
    )
    assert (
        "user_id, year_month" in get_shuffle_keys(get_funded_purchases(txns_df, JULY_3))
    ) == (users > 1)
    assert collect_by_key(
        spending_df, PERSON_KEY, "max_trans_cnt_w_6m"
    ) == dict.fromkeys(range(users), 10_000 // users)
