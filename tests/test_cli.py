"""Tests for running named queries and data loads from the command line."""

import pytest

from scoreloom.as_of import AsOf
from scoreloom.cli import main
from scoreloom.named_queries import discover_queries
from scoreloom.pools.queries import bnpl_pool
from scoreloom.sources.catalog import Sources
from scoreloom.sources.sheets import export_sheets
from tests.support import collect_sorted_rows


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()


def test_query_saves_result_for_custom_as_of_date(spark, tiny_dir, tmp_path):
    main(
        [
            "query",
            "bnpl_pool",
            "--data",
            tiny_dir,
            "--as-of",
            "2025-03-31",
            "--save",
            str(tmp_path / "pool"),
        ]
    )
    saved_rows = collect_sorted_rows(spark.read.parquet(str(tmp_path / "pool")))
    assert saved_rows and saved_rows == collect_sorted_rows(
        bnpl_pool(spark, tiny_dir, AsOf.parse("2025-03-31"))
    )


def test_ingest_and_check_cards_load_files_and_print_reports(
    spark, tiny_dir, store, tmp_path, capsys
):
    src = Sources.parquet(spark, tiny_dir)
    src["app_feed"].write.json(f"{tmp_path}/export")
    export_sheets(src["scorecards"], f"{tmp_path}/cards")
    main(["ingest", "--export", f"{tmp_path}/export", "--store", str(store.root)])
    assert (
        "bad_time" in capsys.readouterr().out and not store.read("feed_usage").isEmpty()
    )
    main(["check-cards", "--cards", f"{tmp_path}/cards"])
    assert "mob12+" in capsys.readouterr().out


def test_user_errors_exit_with_clear_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="does not take --as-of"):
        main(
            ["query", "final_scores", "--data", str(tmp_path), "--as-of", "2025-03-31"]
        )
    with pytest.raises(SystemExit, match="'feature_history' is missing"):
        main(["query", "final_scores", "--data", str(tmp_path)])
