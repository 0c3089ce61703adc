"""Tests for loading feed exports and scorecard sheets from files."""

import json
from datetime import datetime
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import Observation
from pyspark.sql.functions import broadcast, collect_set, size, spark_partition_id

from scoreloom.session import temporary_settings
from scoreloom.sources import ingest, sheets
from scoreloom.sources.catalog import Sources
from tests.support import make_feed_record, collect_sorted_rows, sources

NOON_TIMESTAMP = "2025-03-07 12:00:00"


def test_ingest_casts_valid_records_and_quarantines_others_with_first_error(
    spark, store, tmp_path
):
    # The invalid records and the malformed line are synthetic.
    valid_record = make_feed_record(1, "call", 5, NOON_TIMESTAMP, amount="12.5")
    records = [
        *[valid_record] * 3,
        make_feed_record(2, "Call", None, "never"),
        make_feed_record(3, "call", None, "never"),
        make_feed_record(4, "call", None, NOON_TIMESTAMP) | {"doc": '{"amount": "1"'},
        make_feed_record(5, "call", None, NOON_TIMESTAMP),
        make_feed_record(6, "game", None, NOON_TIMESTAMP, total_price="1,5"),
    ]
    (tmp_path / "export.json").write_text(
        "\n".join([*map(json.dumps, records), "{not a record"])
    )
    ingest.ingest(ingest.read_export(spark, str(tmp_path / "export.json")), store)

    assert collect_sorted_rows(store.read("feed_call")) == [
        (1, 5, None, None, datetime(2025, 3, 7, 12), Decimal("12.50"))
    ]
    assert store.read("feed_game").isEmpty()
    assert collect_sorted_rows(
        store.read(ingest.QUARANTINE_TABLE).select(
            "record_id", "outcome", "doc", "unreadable_line"
        )
    ) == [
        (1, "copy", valid_record["doc"], None),
        (1, "copy", valid_record["doc"], None),
        (2, "unknown_feed", "{}", None),
        (3, "bad_time", "{}", None),
        (4, "bad_doc", '{"amount": "1"', None),
        (5, "no_user", "{}", None),
        (6, "bad_amount", '{"total_price": "1,5"}', None),
        (None, "unknown_feed", None, "{not a record"),
    ]


def test_sheet_round_trip_preserves_order_whitespace_nulls_and_empty_lists(
    spark, awkward_dir, tmp_path
):
    scorecards_df = Sources.parquet(spark, awkward_dir)["scorecards"]
    sheets.export_sheets(scorecards_df, str(tmp_path))
    assert collect_sorted_rows(
        sheets.read_cards(spark, str(tmp_path))
    ) == collect_sorted_rows(scorecards_df)


@pytest.mark.parametrize(
    "lines",
    [
        [
            "model_group,variable,card_order,dimension,place,hi,lo,level,is_missing,points",
            "od,age,1,d,0,1,2,x,false,5",
        ],
        [
            "model_group,variable,card_order,dimension,place,lo,hi,level,is_missing,points",
            "od,age,1,d,0,1,2,x,false,?",
        ],
    ],
    ids=["swapped columns", "mistyped cell"],
)
def test_read_sheet_fails_on_malformed_input(spark, tmp_path, lines):
    (tmp_path / "bins").write_text("\n".join(lines))
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        sheets.read_sheet(spark, str(tmp_path), "bins").collect()


def test_large_export_is_validated_in_more_tasks_than_session_shuffle_partitions(
    spark, store, monkeypatch
):
    # Replicate one synthetic record with distinct IDs across three input partitions.
    record_df = sources(
        spark, app_feed=[make_feed_record(0, "usage", 1, NOON_TIMESTAMP)]
    )["app_feed"].drop("record_id")
    export_df = (
        spark.range(0, 600, 1, 3)
        .selectExpr("id * 2 AS record_id")
        .crossJoin(broadcast(record_df))
    )
    observation = Observation()
    original_with_outcome = ingest.with_outcome

    def with_observed_outcome(df):
        validated_df = original_with_outcome(df).withColumn(
            "task", spark_partition_id()
        )
        return validated_df.observe(
            observation, size(collect_set("task")).alias("tasks")
        )

    monkeypatch.setattr(ingest, "with_outcome", with_observed_outcome)
    single_partition_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, single_partition_conf):
        ingest.ingest(export_df, store)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1"
    assert observation.get["tasks"] == 12 and store.read("feed_usage").count() == 600
