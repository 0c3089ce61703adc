"""A line is removed as boilerplate only when it is frequent among pages from the same host."""

import pytest
from pyspark.sql.functions import col, count_if, spark_partition_id

from scoreloom.llm.definitions import BOILERPLATE_REMOVAL_SQL
from scoreloom.llm.line_dedup import remove_boilerplate
from scoreloom.llm.queries import boilerplate_removal
from scoreloom.operators import joins
from scoreloom.session import temporary_settings
from tests.llm.corpus import (
    CLASHING_NAMES,
    assert_matches_duckdb,
    table,
    with_clashing_columns,
)
from tests.support import (
    assert_same_rows,
    collect_by_key,
    get_query_plan,
    collect_sorted_rows,
)


def pages(spark, rows):
    return with_clashing_columns(
        table(spark, "doc_id long, host string, text string", rows)
    )


def test_max_share_is_per_host_and_must_be_exceeded(spark):
    small_host_texts = ["menu\none", "two\n\n menu\t\r\nmenu", "three\nmenu\n", "four"]
    large_host_texts = ["menu\na", "menu\nb", "menu\nc", "d\nd\nd\nd", "e", "f"]
    rows = [
        (n, "small" if text in small_host_texts else "large", text)
        for n, text in enumerate(small_host_texts + large_host_texts)
    ]
    cleaned_df = remove_boilerplate(
        pages(spark, rows), col("host"), max_share=0.5, count_as="removed"
    )
    expected = [
        ("one", 1),
        ("two\n", 2),
        ("three\n", 1),
        ("four", 0),
        *((text, 0) for text in large_host_texts),
    ]
    assert collect_by_key(cleaned_df, "doc_id", "text", "removed") == dict(
        enumerate(expected)
    )


def test_preserves_columns_for_edge_case_rows(spark):
    long_text = "\n".join(map(str, range(100_000)))
    rows = [
        (1, None, "ad"),
        (1, None, "ad"),
        (None, "", f"ad\n{long_text}"),
        (3, None, None),
        (4, None, ""),
        (5, "tiny", "ad"),
        (6, "tiny", "ad"),
    ]
    input_df = pages(spark, rows)
    cleaned_df = remove_boilerplate(input_df, col("host"))
    expected_texts = ["", "", long_text, None, "", "ad", "ad"]
    assert cleaned_df.dtypes == input_df.dtypes
    assert_same_rows(
        cleaned_df.collect(),
        [(*row[:2], text, *CLASHING_NAMES) for row, text in zip(rows, expected_texts)],
    )
    assert collect_sorted_rows(remove_boilerplate(pages(spark, []), col("host"))) == []


def test_copies_count_once_excludes_duplicate_pages_from_line_frequency(spark):
    bodies = [*["a much\ncopied story"] * 200, "one", "two", "three"]
    input_df = pages(
        spark,
        [
            (n, "host", f"{body}\nfooter" if n >= 200 else body)
            for n, body in enumerate(bodies)
        ],
    )
    cleaned_df = remove_boilerplate(input_df, col("host"), copies_count_once=True)
    assert collect_by_key(cleaned_df, "doc_id", "text") == dict(enumerate(bodies))
    assert remove_boilerplate(input_df, col("host")).where("text = ''").count() == 200


def test_removes_all_boilerplate_lines_regardless_of_list_size(spark):
    sizes = [1, 2, 3, 7, 8, 9, 100_000]
    rows = [
        (n, str(size), "\n".join([*map(str, range(size)), f"own {n}"]))
        for size in sizes
        for n in range(3)
    ]
    cleaned_df = remove_boilerplate(pages(spark, rows), col("host"))
    assert_same_rows(
        cleaned_df.select("doc_id", "host", "text").collect(),
        [(*row[:2], f"own {row[0]}") for row in rows],
    )


@pytest.mark.parametrize(
    "doc_id", ["id", "CAST(NULL AS long)"], ids=["own_ids", "no_ids"]
)
def test_skewed_host_is_spread_across_partitions_without_broadcast(
    spark, monkeypatch, doc_id
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    input_df = spark.range(0, 30_000, 1, 4).selectExpr(
        "id",
        f"{doc_id} AS doc_id",
        "IF(id % 3 = 0, 0, id % 1000) AS host",
        "concat('footer ', host, '\n', id) AS text",
    )
    with temporary_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        cleaned_df = remove_boilerplate(input_df, col("host"))
        is_correct = col("text") == col("id").cast("string")
        partition_sizes = [
            size
            for _, size in cleaned_df.groupBy(spark_partition_id())
            .agg(count_if(is_correct))
            .collect()
        ]
    assert (
        sum(partition_sizes) == 30_000
        and len(partition_sizes) == 32
        and max(partition_sizes) < 4000
    )


def test_query_matches_reference_sql_without_python_udfs(spark, sample_dir):
    cleaned_df = boilerplate_removal(spark, sample_dir)
    assert_matches_duckdb(cleaned_df, sample_dir, "documents", BOILERPLATE_REMOVAL_SQL)
    assert not cleaned_df.where("removed_lines > 0").isEmpty()
    assert not [
        keyword
        for keyword in ("Python", "Arrow", "Pandas")
        if keyword in get_query_plan(cleaned_df, "simple")
    ]
