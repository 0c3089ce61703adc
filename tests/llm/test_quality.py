"""Tests for the quality classifier's components and its accuracy on held-out labels."""

import shutil

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from scoreloom.llm import quality
from scoreloom.llm.quality import (
    FourierFeatures,
    apply_quality_model,
    fit_quality_model,
    fit_isotonic_curve,
    compute_quality_scores,
    remove_low_quality,
)
from scoreloom.llm.queries import (
    document_quality,
    is_held_out,
    read_table,
    read_training_labels,
)
from scoreloom.llm.text_statistics import (
    STATISTICS,
    compute_text_statistics,
    compute_text_statistics_for_ids,
)
from tests.llm.corpus import (
    CLASHING_NAMES,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import (
    assert_same_rows,
    collect_by_key,
    get_query_plan,
    collect_sorted_rows,
)


def make_labels_df(spark, rows):
    return with_clashing_columns(table(spark, "doc_id long, label int", rows))


def generate_junk_text(seed):
    """Generate low-quality text by uppercasing synthetic prose and adding exclamation marks."""
    return generate_text(seed, 80).upper().replace(" ", "!! ")


def test_text_statistics_match_hand_computed_values(spark):
    docs_df = documents(spark, [(1, "Go go 7!\né$.\né$."), (2, None), (3, "")])
    actual = collect_by_key(compute_text_statistics(docs_df), "doc_id", "statistics")
    char_ratios = np.array([1, 5, 1, 2, 2, 2, 1, 2]) / 16
    word_ratios = np.array([2, 0, 2, 2]) / 5
    expected = [
        np.log(6),
        np.log1p(16 / 5),
        *np.sqrt([*char_ratios, *word_ratios, 3 / 16]),
    ]
    assert actual[1] == pytest.approx(expected) and actual[2] == actual[3] == [0] * len(
        STATISTICS
    )


def test_fourier_feature_inner_products_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(30, 3))
    bandwidths = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(np.ones(3), bandwidths, 5000, seed=1).of(points)[
        :, :-1
    ]
    kernel = np.exp(
        -0.5 * (((points[:, None] - points) / bandwidths) ** 2).sum(axis=-1)
    )
    assert np.abs(features @ features.T - kernel).max() < 0.04


def test_adjacent_violators_are_pooled_by_weight():
    scores, probs = fit_isotonic_curve(
        np.array([0, 1, 2, 3, 4]), np.array([2, 1, 1, 2, 4]), np.array([0, 1, 1, 0, 3])
    )
    assert (scores.tolist(), probs.tolist()) == ([0, 2.25, 4], [0, 0.5, 0.75])


def test_distributed_fit_matches_direct_solve_and_is_calibrated_on_nonlinear_data(
    spark, monkeypatch
):
    monkeypatch.setattr(quality, "_MIN_TASK_ROWS", 100)
    rng = np.random.default_rng(2)
    points = np.pad(
        rng.normal(size=(8000, 2)), ((0, 0), (0, len(STATISTICS) - 2))
    ).astype(np.float32)
    true_probs = np.where((points**2).sum(axis=1) < 1.4, 0.9, 0.2)
    labels = (rng.random(len(points)) < true_probs).astype(int)[:6000]
    stats_df = table(
        spark, "doc_id long, statistics array<float>", enumerate(points.tolist())
    )
    model = fit_quality_model(
        stats_df, make_labels_df(spark, enumerate(labels.tolist())), bandwidth=0.3
    )

    features = model.features.of(points[:6000])
    expected_weights = np.linalg.solve(
        features.T @ features + np.diag([0.1] * 256 + [0]), features.T @ labels
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-4)
    held_out_scores = np.array(
        [
            score
            for _, score in collect_sorted_rows(apply_quality_model(stats_df, model))
        ]
    )[6000:]
    assert np.median(np.abs(held_out_scores - true_probs[6000:])) < 0.04


def test_handles_edge_case_rows(spark):
    good_rows = [(n, generate_text(n, 60 + n)) for n in range(60)]
    junk_rows = [(n, generate_junk_text(n)) for n in range(60, 90)]
    edge_case_rows = [
        (90, None),
        (91, ""),
        (92, generate_text(1, 300_000)),
        good_rows[0],
        junk_rows[0],
        (None, generate_junk_text(0)),
    ]
    labels = [(n, int(n < 60)) for n in range(5, 85)] + [
        (0, None),
        (1, 7),
        (None, 0),
        (500, 0),
        (5, 1),
    ]
    docs_df = documents(spark, good_rows + junk_rows + edge_case_rows)
    labels = make_labels_df(spark, labels)
    scored_rows = compute_quality_scores(docs_df, labels).collect()
    scores = dict(scored_rows)
    assert (
        len(scored_rows) == 96
        and all(0 <= row.score <= 1 for row in scored_rows)
        and scores[90] == pytest.approx(scores[91])
    )
    assert {doc_id for doc_id in range(90) if scores[doc_id] < 0.3} == set(
        range(60, 90)
    ) and scores[None] < 0.3
    expected = [
        (*row, *CLASHING_NAMES)
        for row in good_rows + junk_rows + edge_case_rows
        if scores[row[0]] >= 0.3
    ]
    assert_same_rows(remove_low_quality(docs_df, labels, 0.3).collect(), expected)


def test_rows_with_duplicate_or_null_ids_are_scored_independently(spark):
    good_rows = [(n, generate_text(n, 60 + n)) for n in range(60)] + [
        (90, generate_text(90, 80)),
        (None, generate_text(91, 80)),
    ]
    junk_rows = [(n, generate_junk_text(n)) for n in range(60, 91)] + [
        (None, generate_junk_text(91))
    ]
    labels_df = make_labels_df(spark, [(n, int(n < 60)) for n in range(90)])
    filtered_df = remove_low_quality(
        documents(spark, good_rows + junk_rows), labels_df, 0.3
    )
    assert_same_rows(filtered_df.select("doc_id", "text").collect(), good_rows)


def test_filter_applies_score_threshold_without_join_or_shuffle(spark, sample_dir):
    filtered_df = remove_low_quality(
        read_table(spark, sample_dir, "documents"),
        read_training_labels(spark, sample_dir),
        0.3,
    )
    expected_df = document_quality(spark, sample_dir).filter("predicted = 1")
    assert collect_sorted_rows(filtered_df.select("doc_id")) == collect_sorted_rows(
        expected_df.select("doc_id")
    )
    assert not [
        node
        for node in ("Exchange", "Join", "BatchEvalPython")
        if node in get_query_plan(filtered_df, "simple")
    ]


def test_statistics_for_ids_skip_nearly_all_unrequested_rows(spark):
    docs_df = documents(spark, [(n, generate_text(n, 20)) for n in range(1000)])
    ids_df = table(spark, "doc_id int", [(n,) for n in range(0, 1000, 10)])
    subset_stats = collect_by_key(
        compute_text_statistics_for_ids(docs_df, ids_df), "doc_id", "statistics"
    )
    all_stats = collect_by_key(compute_text_statistics(docs_df), "doc_id", "statistics")
    assert (
        all(subset_stats[n] == all_stats[n] for n in range(0, 1000, 10))
        and len(subset_stats) < 110
    )


def test_duplicate_labels_do_not_cause_join_fanout(spark):
    stats_df = compute_text_statistics(
        documents(
            spark, [*[(1, generate_text(1, 50))] * 100, (2, generate_junk_text(2))]
        )
    )
    baseline_model, duplicate_label_model = (
        fit_quality_model(
            stats_df, make_labels_df(spark, [*[(1, 1)] * repeats, (2, 0)])
        )
        for repeats in (1, 100)
    )
    assert duplicate_label_model.features.centre == pytest.approx(
        baseline_model.features.centre
    )
    assert duplicate_label_model.weights == pytest.approx(
        baseline_model.weights, abs=1e-6
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0)]
)
def test_empty_or_single_class_labels_produce_constant_score(spark, labels, score):
    docs_df = documents(spark, [(1, generate_text(1, 50)), (2, generate_junk_text(2))])
    assert collect_sorted_rows(
        compute_quality_scores(docs_df, make_labels_df(spark, labels))
    ) == [(1, score), (2, score)]


def test_empty_corpus_returns_no_scores(spark):
    assert compute_quality_scores(
        documents(spark, []), make_labels_df(spark, [(1, 1)])
    ).isEmpty()


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    result_df = document_quality(spark, sample_dir)
    held_out_rows = result_df.filter("held_out").join(labels_df, "doc_id").collect()
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out_rows
                    if row.quality == label
                ]
            )
            > 0.9
        )

    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    flipped_label = when(is_held_out(col("doc_id")), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_same_rows(
        document_quality(spark, str(tmp_path)).collect(), result_df.collect()
    )
