"""Tests that tables that scale with user count are not broadcast just because their files are small."""

import re

import pytest

from scoreloom.identity.persons import PERSON_KEY
from scoreloom.monitoring.outcomes import compute_exposure
from scoreloom.plans import monthly_run, revisions
from scoreloom.plans.steps import FEATURES_TABLE, POOL_TABLE, SCORES_TABLE, STEPS, Step
from scoreloom.session import (
    STATIC_BROADCAST_SETTING,
    BROADCAST_THRESHOLDS,
    temporary_settings,
)
from scoreloom.sources.catalog import Sources
from tests.support import JULY_3, get_query_plan, sources


@pytest.fixture
def as_first_step(spark, store, monkeypatch):
    """Run a function as the only task of a step."""

    def run(task):
        step = Step(STEPS[0].name, (), lambda _batch: iter([{POOL_TABLE: task}]))
        monkeypatch.setattr(monthly_run, "STEPS", (step, *STEPS[1:]))
        monthly_run.run_step(step.name, sources(spark), store, JULY_3)

    return run


@pytest.fixture
def published(spark, store, monkeypatch):
    """Return a store with synthetic scores and features, stubbing `run_step` so they stay unchanged."""
    keys_df = spark.range(3).selectExpr(
        f"id AS {PERSON_KEY}", "id AS user_id", "202507 AS base_month"
    )
    store.replace(
        SCORES_TABLE, keys_df.selectExpr("*", "500 AS score", "'5' AS score_bin")
    )
    store.replace(FEATURES_TABLE, keys_df.selectExpr("*", "30 AS age"))
    monkeypatch.setattr(revisions, "built_as_of", lambda *_: JULY_3)
    monkeypatch.setattr(revisions, "run_step", lambda *_, **__: None)
    return store


def test_step_broadcasts_small_table_but_not_large_highly_compressed_table(
    spark, store, as_first_step
):
    store.replace("many", spark.range(1_000_000))
    store.replace("few", spark.range(400))
    plans = {}

    def capture_join_plans():
        plans.update(
            {
                name: get_query_plan(spark.range(10**9).join(store.read(name), "id"))
                for name in ("many", "few")
            }
        )

    as_first_step(capture_join_plans)
    assert (
        "BroadcastHashJoin" not in plans["many"] and "BroadcastHashJoin" in plans["few"]
    )


def test_step_restores_config_on_failure_and_respects_disabled_broadcast(
    spark, as_first_step
):
    observed = []

    def get_thresholds():
        return [spark.conf.get(key, None) for key in BROADCAST_THRESHOLDS]

    def fail():
        observed.append(get_thresholds())
        raise OSError("storage is gone")

    with pytest.raises(OSError):
        as_first_step(fail)
    assert get_thresholds() == [None, None]
    with temporary_settings(spark, {STATIC_BROADCAST_SETTING: "-1"}):
        as_first_step(lambda: observed.append(get_thresholds()))
    assert observed == [["1m", "10m"], ["-1", None]]


@pytest.mark.parametrize("limit", ["10485760", "64MB", "1g"])
def test_high_cluster_threshold_is_capped_and_applies_only_to_adaptive_broadcasts(
    spark, store, as_first_step, limit
):
    store.replace("many", spark.range(1_000_000))
    adaptive_threshold = {"10485760": "10485760", "64MB": "10m", "1g": "10m"}[limit]
    observed = {}

    def capture_plan_and_thresholds():
        observed["plan"] = get_query_plan(
            spark.range(10**9).join(store.read("many"), "id")
        )
        observed["limits"] = [spark.conf.get(key) for key in BROADCAST_THRESHOLDS]

    with temporary_settings(spark, {STATIC_BROADCAST_SETTING: limit}):
        as_first_step(capture_plan_and_thresholds)
        assert [spark.conf.get(key, None) for key in BROADCAST_THRESHOLDS] == [
            limit,
            None,
        ]
    assert "BroadcastHashJoin" not in observed["plan"] and observed["limits"] == [
        "1m",
        adaptive_threshold,
    ]


@pytest.mark.parametrize("setting", BROADCAST_THRESHOLDS)
def test_step_does_not_broadcast_large_table_at_runtime_despite_high_threshold(
    spark, as_first_step, setting
):
    is_broadcast = {}

    def run_joins():
        for size in (200_000, 1_000_000):
            count_df = (
                spark.range(2_000_000)
                .join(spark.range(size), "id", "left_semi")
                .groupBy()
                .count()
            )
            assert count_df.collect() == [(size,)]
            is_broadcast[size] = "BroadcastHashJoin" in get_query_plan(count_df)

    with temporary_settings(spark, {setting: "64MB"}):
        as_first_step(run_joins)
        assert spark.conf.get(setting) == "64MB"
    assert is_broadcast == {200_000: True, 1_000_000: False}


@pytest.mark.parametrize(
    ("chosen", "applied"),
    [
        (["5m"], ["1m", "5m"]),
        (["64m", "-1"], ["1m", "-1"]),
        (["256k", "2m"], ["256k", "2m"]),
    ],
)
def test_step_never_increases_broadcast_thresholds(
    spark, as_first_step, chosen, applied
):
    observed = []
    with temporary_settings(
        spark, dict(zip(BROADCAST_THRESHOLDS, chosen, strict=False))
    ):
        as_first_step(
            lambda: observed.extend(spark.conf.get(key) for key in BROADCAST_THRESHOLDS)
        )
    assert observed == applied


def test_static_broadcast_threshold_is_capped_in_initial_and_resumed_runs(
    spark, store, monkeypatch
):
    store.replace("many", spark.range(1_000_000))
    plans = []

    def fail_once():
        plans.append(get_query_plan(spark.range(10**9).join(store.read("many"), "id")))
        if len(plans) == 1:
            raise OSError("storage is gone")

    monkeypatch.setattr(
        monthly_run,
        "STEPS",
        (Step(STEPS[0].name, (), lambda _batch: iter([{POOL_TABLE: fail_once}])),),
    )
    with temporary_settings(spark, {STATIC_BROADCAST_SETTING: "10m"}):
        with pytest.raises(OSError):
            monthly_run.run_monthly(sources(spark), store, JULY_3)
        assert (
            monthly_run.run_monthly(
                sources(spark), store, JULY_3, resume_only=True
            ).status
            == "success"
        )
    assert ["BroadcastHashJoin" in plan for plan in plans] == [False, False]


def test_rescore_joins_old_and_new_scores_without_broadcast(spark, published):
    comparison_df = revisions.rescore_month(
        published, 202507, sources(spark)["scorecards"]
    )
    assert (
        "Broadcast" not in get_query_plan(comparison_df) and comparison_df.count() == 3
    )


def test_restate_joins_old_and_new_features_without_broadcast(spark, published):
    comparison_df = revisions.restate_month(sources(spark), published, 202507)
    assert (
        "Broadcast" not in get_query_plan(comparison_df)
        and comparison_df.filter("changed_features = 0").count() == 3
    )


def test_exposure_joins_debts_to_scores_without_broadcast(spark, published, tiny_dir):
    plan = get_query_plan(
        compute_exposure(
            Sources.parquet(spark, tiny_dir), published.read(SCORES_TABLE), JULY_3
        ),
        "simple",
    )
    assert re.findall(r"(\w+Join) \[user_id", plan) == ["SortMergeJoin"]
