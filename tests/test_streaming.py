"""Tests that streaming results are independent of arrival order, batching and restarts."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from scoreloom.sources.store import TableStore
from scoreloom.sql_definitions import build_sql_statement
from scoreloom.streaming import queries, transactions
from scoreloom.streaming.batches import cached_key_ranges, deduplicate_stream
from scoreloom.streaming.replay import Replay, SourceChangedError
from scoreloom.streaming.target import StreamTarget
from tests.support import (
    JULY_3,
    assert_matches_sql,
    make_df,
    make_rows,
    get_query_plan,
    collect_sorted_rows,
    sources,
)

SOURCES = {
    "stream_txn_ingest": "wallet_txns",
    "stream_funding_match": "wallet_txns",
    "stream_net_payments": "wallet_txns",
    "stream_usage_time_of_day": "app_feed",
    "stream_account_state": "account_log",
    "stream_invoice_settlement": "repayments",
    "stream_latest_score": "feature_history",
}


def delete_last_commit(store):
    """Simulate a crash between writing a micro-batch and committing it to the checkpoint."""
    last_commit = max(
        Path(str(store.root)).glob("*/progress/commits/[0-9]*"),
        key=lambda file: int(file.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


@pytest.mark.parametrize("name", SOURCES)
def test_stream_recovers_from_crash_and_processes_new_files(
    spark, awkward_dir, store, tmp_path, name
):
    query = getattr(queries, name)
    table = f"{SOURCES[name]}.parquet"
    data_dir = shutil.copytree(
        awkward_dir, tmp_path / "data", ignore=shutil.ignore_patterns(table)
    )
    (data_dir / table).mkdir()
    rows = pq.read_table(f"{awkward_dir}/{table}")

    pq.write_table(rows[len(rows) // 2 :], data_dir / table / "first.parquet")
    query(spark, str(data_dir), str(store.root))
    delete_last_commit(store)
    pq.write_table(rows[: len(rows) // 2], data_dir / table / "second.parquet")
    assert_matches_sql(
        query(spark, str(data_dir), str(store.root)),
        awkward_dir,
        build_sql_statement(name),
    )


@pytest.mark.parametrize("name", ["stream_account_state", "stream_txn_ingest"])
def test_overwritten_source_can_add_rows_but_not_remove_rows_or_change_layout(
    spark, awkward_dir, store, tmp_path, name
):
    query = getattr(queries, name)
    file = tmp_path / f"{SOURCES[name]}.parquet"
    rows = pq.read_table(f"{awkward_dir}/{file.name}")
    pq.write_table(rows[len(rows) // 2 :], file)
    query(spark, str(tmp_path), str(store.root))
    for _ in range(2):
        pq.write_table(rows, file)
        assert_matches_sql(
            query(spark, str(tmp_path), str(store.root)),
            awkward_dir,
            build_sql_statement(name),
        )

    pq.write_table(rows[1:], file)
    with pytest.raises(SourceChangedError, match="lost rows"):
        query(spark, str(tmp_path), str(store.root))
    spark.read.parquet(str(file)).write.parquet(f"{tmp_path}/moved/{file.name}")
    with pytest.raises(SourceChangedError, match="between a file and a folder"):
        query(spark, f"{tmp_path}/moved", str(store.root))


def test_net_payments_recover_from_crash_between_totals_and_ledger_writes(
    spark, awkward_dir, store, monkeypatch
):
    original_upsert = TableStore.upsert

    def crash_in_second_batch(self, name, batch, keys, stamp):
        if stamp == 1:
            raise OSError("storage is gone")
        original_upsert(self, name, batch, keys, stamp)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "upsert", crash_in_second_batch)
        queries.stream_net_payments(spark, awkward_dir, str(store.root))
    resumed_df = queries.stream_net_payments(spark, awkward_dir, str(store.root))
    assert_matches_sql(
        resumed_df, awkward_dir, build_sql_statement("stream_net_payments")
    )


def test_each_batch_updates_state_once_regardless_of_ledger_folder_count(
    spark, store, tmp_path
):
    columns = "transaction_id transaction_type amount original_id"
    num_batches = 4
    common_fields = {
        "user_id": 1,
        "merchant_id": 7,
        "a_type": "DEBIT",
        "transaction_date": "2025-06-01 12:00:00",
    }
    for n in range(num_batches):
        txns = make_rows(
            columns,
            (n, "P2M", 100),
            (num_batches + n, "REFUND", 30, (n - 1) % num_batches),
            **common_fields,
        )
        src = sources(spark, wallet_txns=txns)
        src["wallet_txns"].coalesce(1).write.mode("append").parquet(f"{tmp_path}/txns")
    reader = spark.readStream.schema(src["wallet_txns"].schema).option(
        "maxFilesPerTrigger", 1
    )
    target = StreamTarget(store, "takings")
    query = transactions.keep_net_takings(
        reader.parquet(f"{tmp_path}/txns"), target, src["merchants"], JULY_3
    )
    query.awaitTermination()
    state_operators = (
        op for progress in query.recentProgress for op in progress.stateOperators
    )
    assert [
        op.numRowsUpdated
        for op in state_operators
        if op.operatorName == "stateStoreSave"
    ] == [2] * num_batches
    assert collect_sorted_rows(store.read("takings")) == [(7, 202506, 4, 280, 4)]


def test_interrupted_ingest_writes_all_rows_once_partitioned_by_month(
    spark, tiny_dir, store
):
    source_df = spark.read.parquet(f"{tiny_dir}/wallet_txns.parquet").distinct()
    target = StreamTarget(store, "landed")
    replay = Replay.of(tiny_dir, "wallet_txns", target)
    replay.run_one_batch(transactions.land_transactions)
    assert 0 < spark.read.parquet(target.appended_path).count() < source_df.count() / 2
    replay.run(transactions.land_transactions)
    replay.run_one_batch(transactions.land_transactions)
    ingested_df = spark.read.parquet(target.appended_path)
    assert sorted(ingested_df.drop("year_month").collect()) == sorted(
        source_df.collect()
    )
    assert all("/year_month=20" in file for file in ingested_df.inputFiles())


def test_most_duplicates_are_dropped_before_state_store(spark, store, tmp_path):
    spark.range(0, 90_000, 1, 2).selectExpr(
        "IF(id % 3 = 0, 0, id) AS id"
    ).write.parquet(f"{tmp_path}/rows")
    target = StreamTarget(store, "distinct")
    query = target.append(
        deduplicate_stream(
            spark.readStream.schema("id long").parquet(f"{tmp_path}/rows"), "id"
        )
    )
    query.awaitTermination()
    assert spark.read.parquet(target.appended_path).count() == 60_001
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 100
    )


def test_join_broadcasts_small_batch_and_filters_large_table_by_key_range(
    spark, store, tmp_path
):
    large_df = spark.range(10**12).selectExpr("id * 2 AS key")
    plans = []

    def capture_join_plan(batch_df, _batch_id):
        with cached_key_ranges(batch_df, "key") as range_filter:
            plans.append(
                get_query_plan(
                    batch_df.join(large_df.filter(range_filter), "key"), "simple"
                )
            )

    spark.range(5, 10).toDF("key").write.parquet(f"{tmp_path}/rows")
    counts_df = (
        spark.readStream.schema("key long")
        .parquet(f"{tmp_path}/rows")
        .groupBy("key")
        .count()
    )
    StreamTarget(store, "counts").on_change(
        counts_df, capture_join_plan
    ).awaitTermination()
    (plan,) = plans
    assert "BroadcastHashJoin" in plan and ">= 5" in plan and "<= 9" in plan


def test_key_ranges_isolate_late_key_and_cover_all_sparse_keys(spark, tmp_path):
    spark.range(-100, 1_000_000).toDF("key").write.parquet(f"{tmp_path}/large")
    large_df = spark.read.parquet(f"{tmp_path}/large")

    def filter_by_key_ranges(keys):
        with cached_key_ranges(
            make_df(spark, "key long", zip(keys)), "key"
        ) as range_filter:
            return large_df.filter(range_filter)

    filtered_df = filter_by_key_ranges([-7, None, *range(999_000, 1_000_000)])
    assert filtered_df.count() == 1001 and "PushedFilters: [Or(" in get_query_plan(
        filtered_df
    )
    sparse_keys = {n * n - 100 for n in range(1000)}
    assert sparse_keys <= {
        row.key
        for row in filter_by_key_ranges(sparse_keys)
        .filter("sqrt(key + 100) % 1 = 0")
        .collect()
    }
    assert filter_by_key_ranges([]).isEmpty()
