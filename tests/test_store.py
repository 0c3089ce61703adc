"""Tests that table writes are atomic and never delete existing files."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, when

from scoreloom.session import run_concurrently, temporary_settings
from scoreloom.sources.catalog import MissingTableError, Sources
from scoreloom.sources.files import (
    CHECKPOINT_SETTING,
    ConcurrentWriteError,
    VersionedDocument,
    work_folder,
)
from scoreloom.sources.store import COMPACTION_FOLDER_THRESHOLD, TableStore
from tests.support import make_df, collect_sorted_rows


def months(spark, *rows):
    return make_df(spark, "month int, value string", rows)


def test_replace_partitions_overwrites_only_partitions_in_batch(spark, store):
    store.replace_partitions(
        "history", months(spark, (1, "a"), (2, "b"), (2, "c")), "month"
    )
    original_files = store.read("history", parts=[1]).inputFiles()
    for batch in [[(2, "d"), (3, "e")], [(2, "d"), (3, "e")], []]:
        store.replace_partitions("history", months(spark, *batch), "month")
        assert collect_sorted_rows(store.read("history")) == [
            (1, "a"),
            (2, "d"),
            (3, "e"),
        ]
    assert store.read("history", parts=[1]).inputFiles() == original_files


def test_cleared_partition_is_dropped_even_if_absent_from_batch(spark, store):
    store.replace_partitions("history", months(spark, (1, "a"), (2, "b")), "month")
    store.replace_partitions("history", months(spark), "month", cleared=[2])
    assert collect_sorted_rows(store.read("history")) == [(1, "a")]


@pytest.mark.parametrize(
    "write",
    [
        lambda store, df, stamp: store.replace("table", df, stamp),
        lambda store, df, stamp: store.replace_partitions("table", df, "month", stamp),
        lambda store, df, stamp: store.upsert("table", df, ["month"], stamp),
    ],
    ids=["replace", "replace_partitions", "upsert"],
)
def test_failed_write_leaves_table_unchanged(spark, store, write):
    write(store, months(spark, (1, "a")), "first")
    value = when(col("id") == 99, raise_error("lost")).otherwise("b")
    failing_df = spark.range(0, 100, 1, 4).select(
        col("id").cast("int").alias("month"), value.alias("value")
    )
    with pytest.raises(SparkRuntimeException):
        write(store, failing_df, "second")
    reopened_store = TableStore(spark, str(store.root))
    assert (
        collect_sorted_rows(reopened_store.read("table")),
        reopened_store.stamp("table"),
    ) == ([(1, "a")], "first")


def test_reader_keeps_snapshot_and_retired_folder_is_listed_but_not_deleted(
    spark, store
):
    store.replace("table", months(spark, (1, "old")))
    snapshot_df = store.read("table")
    assert store.retired_folders() == []
    store.replace("table", snapshot_df.withColumn("value", lit("new")))
    assert (
        collect_sorted_rows(snapshot_df),
        collect_sorted_rows(store.read("table")),
    ) == ([(1, "old")], [(1, "new")])
    assert [
        collect_sorted_rows(spark.read.parquet(folder))
        for folder in store.retired_folders()
    ] == [[(1, "old")]]


def test_upsert_keeps_latest_row_per_key_after_compaction(spark, store):
    expected = {}
    for batch_id in range(17):
        batch = {
            0: str(-batch_id),
            1 + batch_id % 5: None if batch_id % 2 else str(batch_id),
        }
        store.upsert("table", months(spark, *batch.items()), ["month"])
        expected |= batch
    assert dict(collect_sorted_rows(store.read("table"))) == expected
    assert collect_sorted_rows(store.read("table", only=months(spark, (0, "any")))) == [
        (0, expected[0])
    ]
    assert (
        len({Path(file).parent for file in store.read("table").inputFiles()})
        < COMPACTION_FOLDER_THRESHOLD
    )


def test_small_upserts_do_not_rewrite_large_base_files(spark, store):
    base_df = spark.range(200_000).selectExpr(
        "int(id) AS month", "md5(string(id)) AS value"
    )
    store.upsert("table", base_df, ["month"])
    base_files = set(store.read("table").inputFiles())
    for batch_id in range(50):
        store.upsert(
            "table",
            months(spark, (batch_id % 20, str(batch_id)), (-1 - batch_id, "new")),
            ["month"],
        )
    result_df = store.read("table")
    assert base_files < set(result_df.inputFiles())
    assert (
        len({Path(file).parent for file in result_df.inputFiles()})
        <= COMPACTION_FOLDER_THRESHOLD + 1
    )
    assert result_df.count() == 200_050
    assert collect_sorted_rows(result_df.filter("month BETWEEN 0 AND 19")) == sorted(
        (n % 20, str(n)) for n in range(30, 50)
    )


def test_schema_evolution_allows_new_columns_and_rejects_missing_columns(spark, store):
    store.replace_partitions("history", months(spark, (1, "a")), "month")
    store.replace_partitions(
        "history", months(spark, (2, "b")).withColumn("extra", lit(7)), "month"
    )
    assert collect_sorted_rows(store.read("history")) == [(1, "a", None), (2, "b", 7)]
    with pytest.raises(ValueError, match="extra"):
        store.replace_partitions("history", months(spark, (3, "c")), "month")


def test_replace_each_overwrites_only_matching_snapshot_tables(spark, store):
    assert store.replace_each(
        "snap", months(spark, (1, "a"), (2, "b"), (2, None)), "month"
    ) == ["snap_1", "snap_2"]
    store.replace_each("snap", months(spark, (2, "c")), "month")
    assert [collect_sorted_rows(store.read(name)) for name in ("snap_1", "snap_2")] == [
        [(1, "a")],
        [(2, "c")],
    ]


def test_stale_writer_raises_concurrent_write_error(store):
    first_writer, second_writer = (
        VersionedDocument(store.root / "note") for _ in range(2)
    )
    for version in range(7):
        first_writer.publish({"version": version})
    assert second_writer.read() == {"version": 6}
    first_writer.publish({"version": 7})
    with pytest.raises(ConcurrentWriteError):
        second_writer.publish({"version": 7})


def test_missing_table_error_includes_table_name(spark, store, tmp_path):
    with pytest.raises(MissingTableError, match="'scores' is missing"):
        store.read("scores")
    for src in (
        Sources.parquet(spark, str(tmp_path)),
        Sources.catalog(spark, "default"),
    ):
        with pytest.raises(MissingTableError, match="'loans' is missing"):
            src["loans"]


def test_catalog_tables_are_conformed_to_declared_schema(spark):
    raw_df = make_df(
        spark, "extra int, REGISTER_BASED_ID int, ssn string", [(0, 1, "a")]
    )
    raw_df.createOrReplaceGlobalTempView("person_registry")
    registry_df = Sources.catalog(spark, "global_temp")["person_registry"]
    assert (registry_df.dtypes, collect_sorted_rows(registry_df)) == (
        [("ssn", "string"), ("register_based_id", "bigint")],
        [("a", 1)],
    )


def test_work_folder_is_created_in_checkpoint_dir_and_removes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    original_paths = set(checkpoint_dir.iterdir())
    with pytest.raises(ZeroDivisionError), work_folder(spark, "work") as folder:
        (folder / "note").write_text("text")
        assert Path(str(folder)).parent == checkpoint_dir
        raise ZeroDivisionError
    assert set(checkpoint_dir.iterdir()) == original_paths


def test_temporary_settings_are_reverted_on_exit(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "spark.scoreloom.unset": "x"}
    with temporary_settings(spark, settings):
        assert [spark.conf.get(key) for key in settings] == ["3", "x"]
    assert [spark.conf.get(key, None) for key in settings] == ["8", None]


def test_run_concurrently_skips_pending_actions_after_failure(spark):
    started = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            [lambda: started.append(1), lambda: 1 / 0, lambda: started.append(3)],
            workers=1,
        )
    assert started == [1]
