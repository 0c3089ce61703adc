"""Test the monthly run's output tables and its recovery from a deadline, a failure or a missing table."""

import json
import math
import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from scoreloom.as_of import AsOf
from scoreloom.cli import main
from scoreloom.features.assembly import FEATURE_BLOCKS
from scoreloom.features.inputs import FeatureInputs
from scoreloom.identity.persons import PERSON_KEY
from scoreloom.plans.monthly_run import (
    NOTHING_TO_RESUME,
    Deadline,
    run_monthly,
    run_step,
)
from scoreloom.plans.queries import (
    inactive_tag_build,
    monthly_score_run,
    target_pool_backfill,
)
from scoreloom.plans.revisions import rescore_month, restate_month
from scoreloom.plans.run_log import FAILED, PARTIAL, SUCCESS, RunLog
from scoreloom.plans.steps import (
    FEATURES_TABLE,
    HISTORY_TABLES,
    POOL_TABLE,
    SCORES_TABLE,
    SHARED_BASE_TABLES,
    STEPS,
    TAGGED_FEATURES_TABLE,
    WALLET_TABLES,
    snapshot_name,
)
from scoreloom.scoring.cards import Scorecards
from scoreloom.scoring.results import build_score_results
from scoreloom.sources.catalog import MissingTableError, Sources
from scoreloom.sources.sheets import export_sheets
from scoreloom.sources.store import TableStore
from scoreloom.sql_definitions import build_sql_statement
from tests.support import (
    JULY_3,
    assert_matches_sql,
    assert_same_rows,
    get_query_plan,
    collect_sorted_rows,
)

JUNE_3 = AsOf.parse("2025-06-03")
SCORE_TABLES = {SCORES_TABLE, "scores_202507", HISTORY_TABLES[SCORES_TABLE]}
TAG_TABLES = {
    TAGGED_FEATURES_TABLE,
    "tagged_features_202507",
    HISTORY_TABLES[TAGGED_FEATURES_TABLE],
}


@pytest.fixture(scope="module")
def src(spark, tiny_dir):
    return Sources.parquet(spark, tiny_dir)


@pytest.fixture(scope="module")
def failed_run(spark, src, tmp_path_factory):
    """Return the root of a store whose July run failed at the scoring step because the scorecards were missing."""

    def without_cards(table):
        if table == "scorecards":
            raise MissingTableError("no cards today")
        return src[table]

    root = tmp_path_factory.mktemp("failed")
    with pytest.raises(MissingTableError):
        run_monthly(Sources(without_cards), TableStore(spark, str(root)), JULY_3)
    return root


@pytest.fixture
def unfinished(failed_run, store):
    shutil.copytree(failed_run, str(store.root))
    return store


@pytest.fixture
def finished(src, unfinished):
    run_monthly(src, unfinished, JULY_3)
    return unfinished


def get_run_statuses(store):
    run_log = RunLog(store, JULY_3.base_month)
    latest_run = run_log.runs()[-1]
    return latest_run["status"], [
        run_log.entry(latest_run["run_id"], step.name).get("status") for step in STEPS
    ]


def list_data_folders(store):
    return set(Path(str(store.root)).glob("*/data/*"))


def tables_written_since(store, folders_before):
    return {
        folder.parent.parent.name
        for folder in list_data_folders(store) - folders_before
    }


def test_failure_is_logged_and_resume_reruns_only_the_failed_step(
    src, unfinished, tiny_dir
):
    assert get_run_statuses(unfinished) == (FAILED, [SUCCESS, SUCCESS, SUCCESS, FAILED])
    assert "no cards today" in RunLog(unfinished, 202507).runs()[0]["error"]
    assert "in without_cards" in RunLog(unfinished, 202507).runs()[0]["traceback"]
    assert not unfinished.exists(HISTORY_TABLES[SCORES_TABLE])

    folders_before = list_data_folders(unfinished)
    assert (
        run_monthly(src, unfinished, run_month=202507, resume_only=True).status
        == SUCCESS
    )
    assert tables_written_since(unfinished, folders_before) == SCORE_TABLES
    assert len(RunLog(unfinished, 202507).runs()) == 1
    assert_matches_sql(
        unfinished.read(SCORES_TABLE),
        tiny_dir,
        build_sql_statement("monthly_score_run"),
    )
    for table, history_table in HISTORY_TABLES.items():
        expected = collect_sorted_rows(unfinished.read(table).drop(PERSON_KEY))
        assert (
            collect_sorted_rows(unfinished.read(snapshot_name(table, 202507)))
            == collect_sorted_rows(unfinished.read(history_table))
            == expected
        )
    assert (
        run_monthly(src, unfinished, JULY_3, resume_only=True).status
        == NOTHING_TO_RESUME
    )


def test_deadline_stops_run_between_tasks_and_resume_skips_completed_tasks(src, store):
    def make_deadline_after(table):
        return Deadline(1, lambda: math.inf if store.exists(table) else 0)

    result = run_monthly(
        src, store, JULY_3, deadline=make_deadline_after(POOL_TABLE), workers=1
    )
    assert (result.exit_code, get_run_statuses(store)) == (
        2,
        (PARTIAL, [PARTIAL, None, None, None]),
    )
    assert tables_written_since(store, set()) == {POOL_TABLE}

    folders_before = list_data_folders(store)
    assert (
        run_monthly(
            src, store, JULY_3, deadline=make_deadline_after("person_user_map")
        ).run_id
        == result.run_id
    )
    assert get_run_statuses(store) == (PARTIAL, [SUCCESS, None, None, None])
    assert tables_written_since(store, folders_before) == {"person_user_map"}


def test_missing_table_is_rebuilt_only_if_still_needed(src, unfinished, tiny_dir):
    for table in (TAGGED_FEATURES_TABLE, POOL_TABLE):
        shutil.rmtree(f"{unfinished.root}/{table}/data")
    folders_before = list_data_folders(unfinished)
    run_monthly(src, unfinished, JULY_3)
    assert tables_written_since(unfinished, folders_before) == TAG_TABLES | SCORE_TABLES
    assert_matches_sql(
        unfinished.read(SCORES_TABLE),
        tiny_dir,
        build_sql_statement("monthly_score_run"),
    )


def test_rebuild_propagates_to_downstream_tables_after_interruption(src, unfinished):
    original_rows = collect_sorted_rows(
        unfinished.read(HISTORY_TABLES[TAGGED_FEATURES_TABLE])
    )
    for table in (TAGGED_FEATURES_TABLE, FEATURES_TABLE, "block_age"):
        shutil.rmtree(f"{unfinished.root}/{table}/data")
    corrected_src = src.replacing(
        wallet_users=src["wallet_users"].withColumn("dob", lit("1970-01-01"))
    )
    deadline_after_tagging = Deadline(
        1, lambda: math.inf if unfinished.exists(TAGGED_FEATURES_TABLE) else 0
    )
    assert (
        run_monthly(
            corrected_src, unfinished, JULY_3, deadline=deadline_after_tagging
        ).status
        == PARTIAL
    )
    assert run_monthly(corrected_src, unfinished, JULY_3).status == SUCCESS
    for published_table in (
        "tagged_features_202507",
        HISTORY_TABLES[TAGGED_FEATURES_TABLE],
    ):
        assert (
            collect_sorted_rows(unfinished.read(published_table))
            == collect_sorted_rows(
                unfinished.read(TAGGED_FEATURES_TABLE).drop(PERSON_KEY)
            )
            != original_rows
        )


def test_returns_only_requested_month_when_nothing_to_resume(spark, finished, tiny_dir):
    def resume_run(root, as_of):
        return monthly_score_run(spark, tiny_dir, root, as_of, resume_only=True)

    folders_before = list_data_folders(finished)
    stored_df = finished.read(SCORES_TABLE)
    new_store_df = resume_run(None, JULY_3)
    assert new_store_df.isEmpty() and new_store_df.dtypes == stored_df.dtypes
    assert resume_run(str(finished.root), AsOf.parse("2025-08-03")).isEmpty()
    assert (
        collect_sorted_rows(resume_run(str(finished.root), JULY_3))
        == collect_sorted_rows(stored_df)
        and list_data_folders(finished) == folders_before
    )


def test_rescore_month_uses_only_stored_features(src, finished):
    folders_before = list_data_folders(finished)
    original_rows = collect_sorted_rows(finished.read(HISTORY_TABLES[SCORES_TABLE]))
    revised_cards_df = src["scorecards"].filter("variable <> 'age'")
    comparison_df = rescore_month(finished, 202507, revised_cards_df)
    expected_df = build_score_results(
        finished.read(TAGGED_FEATURES_TABLE), Scorecards.load(revised_cards_df)
    )
    assert tables_written_since(finished, folders_before) == SCORE_TABLES
    assert collect_sorted_rows(
        comparison_df.drop("old_score", "old_score_bin")
    ) == collect_sorted_rows(expected_df)
    assert collect_sorted_rows(
        comparison_df.select("user_id", "base_month", "old_score", "old_score_bin")
    ) == [row[:4] for row in original_rows]
    assert (
        collect_sorted_rows(finished.read(HISTORY_TABLES[SCORES_TABLE]))
        == collect_sorted_rows(expected_df.drop(PERSON_KEY))
        != original_rows
    )

    rescore_month(finished, 202507, src["scorecards"])
    assert (
        collect_sorted_rows(finished.read(HISTORY_TABLES[SCORES_TABLE]))
        == original_rows
    )
    run_log = RunLog(finished, 202507)
    assert (
        len(run_log.runs()) == 1
        and run_log.entry(finished.stamp(SCORES_TABLE), "score")["status"] == SUCCESS
    )


def test_restatement_rebuilds_only_transaction_dependent_tables_and_matches_full_run(
    src, store, tiny_dir
):
    run_monthly(
        src.replacing(
            wallet_txns=src["wallet_txns"].filter("loaded_at < '2025-06-20'")
        ),
        store,
        JULY_3,
    )
    folders_before = list_data_folders(store)
    comparison_rows = restate_month(src, store, 202507).collect()
    assert (
        tables_written_since(store, folders_before)
        == {*WALLET_TABLES, FEATURES_TABLE} | TAG_TABLES | SCORE_TABLES
    )
    assert_matches_sql(
        store.read(TAGGED_FEATURES_TABLE),
        tiny_dir,
        build_sql_statement("inactive_tag_build"),
    )
    assert_matches_sql(
        store.read(SCORES_TABLE), tiny_dir, build_sql_statement("monthly_score_run")
    )
    assert any(row.score != row.old_score for row in comparison_rows) and not all(
        row.changed_features for row in comparison_rows
    )
    assert all(
        row.changed_features or row.score == row.old_score for row in comparison_rows
    )


def test_wallet_tables_lists_exactly_the_transaction_dependent_tables(src):
    inputs = FeatureInputs(src, JULY_3)
    tables = {name: getattr(inputs, name) for name in SHARED_BASE_TABLES}
    tables |= {
        f"block_{name}": build_block(inputs)
        for name, build_block in FEATURE_BLOCKS.items()
    }
    assert {
        name
        for name, df in tables.items()
        if "loaded_at" in get_query_plan(df, "extended")
    } == set(WALLET_TABLES)


def test_base_tables_contain_only_target_pool_and_feature_blocks_read_them_from_store(
    src, unfinished
):
    people_df = unfinished.read("people")
    assert people_df.join(
        unfinished.read(POOL_TABLE), PERSON_KEY, "left_anti"
    ).isEmpty()
    assert all(
        unfinished.read(table).join(people_df, "user_id", "left_anti").isEmpty()
        for table in SHARED_BASE_TABLES
    )
    inputs = FeatureInputs(
        src, JULY_3, {table: unfinished.read(table) for table in SHARED_BASE_TABLES}
    )
    for block, table in [
        ("services", "payments"),
        ("gaming", "payments"),
        ("utilisation", "credit_months"),
    ]:
        assert set(unfinished.read(table).inputFiles()) < set(
            FEATURE_BLOCKS[block](inputs).inputFiles()
        )
    for block in ("services", "parking", "cars"):
        block_df = FEATURE_BLOCKS[block](inputs)
        assert set(unfinished.read("parking").inputFiles()) < set(block_df.inputFiles())
        assert "EqualTo(feed,parking)" not in get_query_plan(block_df)


def test_single_step_runs_as_query_and_from_cli(
    spark, src, unfinished, tiny_dir, tmp_path
):
    folders_before = list_data_folders(unfinished)
    inactive_tag_build(spark, tiny_dir, str(unfinished.root))
    assert tables_written_since(unfinished, folders_before) == TAG_TABLES
    export_sheets(src["scorecards"], f"{tmp_path}/cards")
    main(
        [
            "step",
            "score",
            "--cards",
            f"{tmp_path}/cards",
            "--store",
            str(unfinished.root),
            "--run-month",
            "202507",
        ]
    )
    assert_matches_sql(
        unfinished.read(SCORES_TABLE),
        tiny_dir,
        build_sql_statement("monthly_score_run"),
    )
    for other_as_of in (JUNE_3, AsOf.parse("2025-07-04")):
        with pytest.raises(MissingTableError, match="another month or day"):
            run_step("score", src, unfinished, other_as_of)


def test_force_rerun_rebuilds_all_tables_without_duplicating_history(src, unfinished):
    july_tables = tables_written_since(unfinished, set())
    run_monthly(src, unfinished, JUNE_3)
    folders_before = list_data_folders(unfinished)
    run_monthly(src, unfinished, JULY_3, force_rerun=True)
    assert tables_written_since(unfinished, folders_before) > july_tables
    assert len(RunLog(unfinished, 202507).runs()) == 2
    for table, history_table in HISTORY_TABLES.items():
        june_rows, july_rows = (
            unfinished.read(snapshot_name(table, month)).collect()
            for month in (202506, 202507)
        )
        assert june_rows and july_rows
        assert_same_rows(
            unfinished.read(history_table).collect(), june_rows + july_rows
        )


def test_unfinished_run_rejects_different_as_of_date(src, unfinished):
    with pytest.raises(ValueError, match="unfinished as of 2025-07-03"):
        run_monthly(src, unfinished, AsOf.parse("2025-07-04"))


def test_missing_step_input_error_names_the_table(src, store):
    with pytest.raises(MissingTableError, match=TAGGED_FEATURES_TABLE):
        run_step("score", src, store, JULY_3)


def test_backfill_overwrites_only_requested_months(spark, store, tiny_dir):
    initial_rows = target_pool_backfill(
        spark, tiny_dir, str(store.root), [JUNE_3, JULY_3]
    ).collect()
    july_rows = target_pool_backfill(
        spark, tiny_dir, str(store.root), [AsOf.parse("2025-07-20")]
    ).collect()
    assert_same_rows(
        store.read("pool_history").collect(),
        [row for row in initial_rows if row.base_month == 202506] + july_rows,
    )


def test_cli_accepts_localised_reason_wording(unfinished, tiny_dir, tmp_path):
    wording = {
        "opposites": [],
        "fallback": ["Gesamtbild", "negative"],
        "by_card": {"mob0": ["Neukunde", "negative"]},
    }
    (tmp_path / "wording.json").write_text(json.dumps(wording))
    options = {
        "data": tiny_dir,
        "store": unfinished.root,
        "as-of": "2025-07-03",
        "wording": tmp_path / "wording.json",
    }
    main(["run", *(f"--{name}={value}" for name, value in options.items())])
    assert {row.reason_5 for row in unfinished.read(SCORES_TABLE).collect()} == {
        "Neukunde",
        None,
    }
