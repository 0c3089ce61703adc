"""Test the monitoring reports against hand-computed values. All test data is synthetic."""

from math import log

import numpy as np
import pytest

from scoreloom.monitoring import cards, data_quality, loan_book, outcomes, scores
from scoreloom.monitoring.collinearity import compute_collinearity
from scoreloom.monitoring.queries import card_collinearity
from scoreloom.scoring.points import scored
from scoreloom.scoring.queries import scorecard_points
from scoreloom.scoring.reasons import with_top_reasons
from scoreloom.sources.sheets import find_coverage_gaps
from tests.small_cards import make_scorecards, line, reason, users
from tests.support import (
    JULY_3,
    assert_same_rows,
    collect_by_key,
    make_df,
    make_rows,
    get_query_plan,
    collect_sorted_rows,
    sources,
)


@pytest.fixture(scope="module")
def card(spark):
    """Return a scorecard giving 300 (bin 9) below age 30 and 500 (bin 5) from age 30, plus 5 for owning a car."""
    age_bins = [{"hi": 30, "points": 0}, {"lo": 30, "points": 200}]
    return make_scorecards(
        spark,
        line("basepoints", [{"points": 300}]),
        line("age", age_bins, [reason(0, "Young", "negative"), reason(200, "Settled")]),
        line("is_own_car", [{"lo": 1, "points": 5}]),
    )


@pytest.fixture(scope="module")
def history(spark):
    rows = make_rows(
        "user_id base_month age is_own_car went_bad",
        (1, 202412, 29, 0, 1),
        (2, 202412, 29, 0, 0),
        (3, 202412, 40, 0, 0),
        (1, 202501, 30, 1, None),
        (2, 202501, None, 0, 1),
        (3, 202502, 40, 0, None),
    )
    return users(spark, *rows)


def test_bin_report(history, card):
    assert_same_rows(
        scores.build_bin_report(scored(history, card))
        .where("base_month < 202502")
        .collect(),
        [
            (202412, "9", 2, 2 / 3, 300, 2, 1, 0.5),
            (202412, "5", 1, 1 / 3, 500, 1, 0, 0),
            (202501, "9", 1, 0.5, 300, 1, 1, 1),
            (202501, "5", 1, 0.5, 505, 0, 0, None),
        ],
    )


def test_bin_migration_spans_year_boundary_but_not_missing_months(history, card):
    scored_df = scored(history, card)
    assert collect_sorted_rows(scores.compute_bin_migration(scored_df)) == [
        (202501, "9", "5", 1, 0.5, 205),
        (202501, "9", "9", 1, 0.5, 0),
    ]
    assert collect_sorted_rows(scores.attribute_bin_changes(scored_df, card)) == [
        (1, 202501, "9", "5", 205, False, "age", 200)
    ]
    expected = [
        (0, "5", 1),
        (0, "9", 1),
        (1, "5", 1.5),
        (1, "9", 0.5),
        (2, "5", 1.75),
        (2, "9", 0.25),
    ]
    assert (
        collect_sorted_rows(
            scores.project_bin_distribution(scored_df.where("base_month < 202502"), 2)
        )
        == expected
    )


def test_bin_change_attribution_handles_scorecard_changes_and_ties_without_aggregation(
    spark,
):
    def make_single_bin_line(variable, points, group):
        return line(variable, [{"lo": 0, "points": points}], group=group)

    scorecards = make_scorecards(
        spark,
        *(
            make_single_bin_line(*entry, "mob1-6")
            for entry in [("basepoints", 300), ("age", 10)]
        ),
        *(
            make_single_bin_line(*entry, "mob7-12")
            for entry in [("basepoints", 300), ("req_cnt_w_1y", 90), ("is_own_car", 90)]
        ),
        make_single_bin_line("basepoints", 600, "mob12+"),
    )
    monthly_rows = (
        {"user_id": 1, "base_month": 202501 + n, "mob": mob}
        for n, mob in enumerate([3, 9, 3, 20])
    )
    attribution_df = scores.attribute_bin_changes(
        scored(users(spark, *monthly_rows), scorecards), scorecards
    )
    assert "Aggregate" not in get_query_plan(attribution_df, "simple")
    assert collect_sorted_rows(attribution_df) == [
        (1, 202502, "8", "5", 170, True, "is_own_car", 90),
        (1, 202503, "5", "8", -170, True, "is_own_car", -90),
        (1, 202504, "8", "2", 290, True, None, None),
    ]


def test_most_frequent_reason_breaks_ties_by_name(history, card):
    reasons_df = scores.get_most_frequent_reasons(
        with_top_reasons(scored(history, card), card), 1
    ).drop("card_group", "place")
    assert collect_sorted_rows(reasons_df) == [
        (202412, "Young", 2, 2 / 3),
        (202501, "Settled", 1, 0.5),
        (202502, "Settled", 1, 1),
    ]


def test_population_stability_weight_of_evidence_and_backtest(history, card):
    expected_psi = (1 / 8) * log(0.625 / 0.5) + (1 / 8) * log(0.5 / 0.375)
    psi_df = cards.compute_population_stability(history, card).where(
        "variable = 'age' AND base_month = 202501"
    )
    assert_same_rows(psi_df.collect(), [("mob1-6", "age", 202501, 2, expected_psi)])

    young_woe = log((2.5 / 3) / (1.5 / 3))
    older_woe = log((0.5 / 3) / (1.5 / 3))
    woe_df = (
        cards.compute_weight_of_evidence(history, card)
        .where("variable = 'age'")
        .drop("card_group", "variable")
    )
    assert_same_rows(
        woe_df.collect(),
        [
            (1, 1, 2, young_woe, (young_woe - older_woe) / 3),
            (2, 1, 0, older_woe, (young_woe - older_woe) / 3),
        ],
    )
    assert collect_sorted_rows(cards.backtest(history, card)) == [
        ("all", 2, 2, 0.75, 0.5),
        ("mob1-6", 2, 2, 0.75, 0.5),
    ]


def test_feature_profile(history):
    age_profile_df = (
        data_quality.profile_features(history)
        .where("feature = 'age' AND base_month < 202502")
        .drop("feature")
    )
    expected = [
        (202412, 3, 0, 0, 29, 40, 98 / 3, 11 / 3**0.5),
        (202501, 2, 1, 0, 30, 30, 30, 0),
    ]
    assert_same_rows(age_profile_df.collect(), expected)


def test_collinearity_of_dependent_correlated_constant_and_single_variables(spark):
    def make_threshold_line(variable, points, **kwargs):
        return line(variable, [{"lo": 1, "points": points}], **kwargs)

    lines = [
        make_threshold_line("age", 10),
        make_threshold_line("req_cnt_w_1y", -3),
        make_threshold_line("is_own_car", 7),
        make_threshold_line("is_number_valued", 1),
    ]
    rows = make_rows(
        "age req_cnt_w_1y is_own_car", (0, 0, 0), (0, 0, 0), (1, 1, 0), (1, 1, 1)
    )
    rows += make_rows("age", (0,), (1,), mob=9)
    assert_same_rows(
        compute_collinearity(
            users(spark, *rows),
            make_scorecards(
                spark, *lines, make_threshold_line("age", 1, group="mob7-12")
            ),
        ).collect(),
        [
            ("mob1-6", "age", 4, 1, None),
            ("mob1-6", "req_cnt_w_1y", 4, 1, None),
            ("mob1-6", "is_own_car", 4, 3**-0.5, 1.5),
            ("mob1-6", "is_number_valued", 4, None, None),
            ("mob7-12", "age", 2, None, 1),
        ],
    )


@pytest.mark.parametrize("tables", ["tiny_dir", "awkward_dir", "empty_dir"])
def test_collinearity_matches_least_squares_on_scorecard_points(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for group, group_pdf in (
        scorecard_points(spark, data_dir).toPandas().groupby("card_group")
    ):
        points = group_pdf.pivot(
            index=["user_id", "base_month"], columns="variable", values="points"
        ).astype(float)
        non_constant = points.loc[:, points.nunique() > 1]
        expected += [
            (group, name, len(points), None, None)
            for name in points
            if name not in non_constant
        ]
        for name, target in (non_constant - non_constant.mean()).items():
            predictors = (non_constant - non_constant.mean()).drop(columns=name)
            unexplained_ratio = (
                target - predictors @ np.linalg.lstsq(predictors, target)[0]
            ).var() / target.var()
            max_abs_corr = max(predictors.corrwith(target).abs(), default=None)
            expected.append(
                (
                    group,
                    name,
                    len(points),
                    max_abs_corr,
                    1 / unexplained_ratio if unexplained_ratio >= 1e-6 else None,
                )
            )
    assert_same_rows(card_collinearity(spark, data_dir).collect(), expected)


def test_finds_scorecard_coverage_gaps(spark):
    bins = [
        {"hi": 1, "points": 1},
        {"lo": 1, "points": 2},
        {"is_missing": True, "points": None},
    ]
    lines = [
        line("basepoints", [{"points": 300}]),
        line("whole", bins, [reason(1, "old"), reason(None, "none"), reason(1, "new")]),
        line(
            "torn",
            [{"hi": 1, "points": 1}, {"lo": 2, "points": 1}],
            [reason(1, "only")],
        ),
        line("bare", []),
    ]
    assert collect_sorted_rows(
        find_coverage_gaps(sources(spark, scorecards=lines)["scorecards"]).drop(
            "model_group"
        )
    ) == [
        ("bare", 0, False, None, 0, 0, 0),
        ("torn", 2, False, False, 1, 0, 0),
        ("whole", 3, True, True, 1, 1, 2),
    ]


def test_foreign_key_audit_counts_nulls_and_orphans(spark):
    src = sources(
        spark,
        loans=[{"loan_id": 1}],
        invoices=make_rows("loan_id", (1,), (7,), (7,), (8,), (None,)),
    )
    audit = collect_by_key(
        data_quality.audit_foreign_keys(src),
        "link",
        "row_count",
        "null_count",
        "orphan_count",
        "orphan_keys",
    )
    assert (audit["invoices.loan_id"], audit["wallet_txns.user_id"]) == (
        (5, 1, 3, 2),
        (0, 0, 0, 0),
    )


@pytest.fixture(scope="module")
def book(spark):
    """Users 1 and 2 map to the same two persons, and user 3 to one of them. User 4 is not in wallet_users; user 5 never borrowed."""
    at_noon = "{}T12:00:00".format
    return sources(
        spark,
        wallet_users=make_rows("user_id ssn", (1, "a"), (2, "A"), (3, "b"), (5, None)),
        person_registry=make_rows(
            "ssn register_based_id", ("a", 100), ("a", 200), ("b", 200)
        ),
        user_accounts=make_rows(
            "account_id product user_id",
            (1, "CREDIT", 1),
            (2, "BNPL", 4),
            (3, "LEASE", 3),
        ),
        loans=make_rows(
            "loan_id account_id status created_date principal_amt",
            (1, 2, "OPEN", at_noon("2025-03-01"), 40),
            (2, 2, "CLOSED", at_noon("2025-03-31"), None),
            (3, 3, "OPEN", at_noon("2025-07-03"), 9),
            (4, 2, "CANCELLED", at_noon("2025-03-01"), 9),
        ),
        invoices=make_rows(
            "invoice_id account_id loan_id invoice_type invoice_amt due_date fully_paid_date due_text",
            (1, 1, None, "MONTHLY", 1, at_noon("2025-04-15"), at_noon("2025-06-30")),
            (2, 1, None, "MONTHLY", 2, at_noon("2025-07-31")),
            (3, 1, None, "MONTHLY", 4, at_noon("2025-08-01")),
            (4, 1, None, "MONTHLY", 6, at_noon("2025-07-02"), at_noon("2025-07-04")),
            (5, None, 1, "STRICTED_4", 10, at_noon("2025-03-31")),
            (6, None, 2, "EXTENSION_FEE", 99, at_noon("2025-03-31")),
            (7, None, 4, "STRICTED_4", 99, at_noon("2025-03-31")),
            (8, None, 3, "SCHEDULED", 5, None, None, "03-AUG-25"),
        ),
    )


def test_roll_rates_and_vintages(book):
    assert collect_sorted_rows(loan_book.compute_roll_rates(book, JULY_3, 12)) == [
        (202505, "1-15", "31-60", 1, 1),
        (202506, "31-60", "current", 1, 1),
    ]
    # The unpaid instalment due on 31 March is 91 days overdue on 30 June, when the cohort is 3 months on book.
    expected_curve = [
        *((202503, mob, 2, 0, 0, 0) for mob in range(3)),
        (202503, 3, 2, 1, 40, 0.5),
    ]
    assert (
        collect_sorted_rows(loan_book.compute_vintage_curves(book, JULY_3))
        == expected_curve
    )


def test_outcomes_deduplicate_invoices_across_shared_persons(spark, book):
    expected = [
        (1, 202405, 1, 15, "good"),
        (2, 202404, 0, None, "no_bills"),
        (2, 202407, 1, 76, "good"),
        (3, 202408, 2, 76, "open"),
        (4, 202406, 1, 61, "good"),
        (4, 202407, 1, 91, "bad"),
        (4, 202503, 1, 94, "bad"),
        (5, 202504, 0, None, "open"),
    ]
    score_history_df = make_df(
        spark,
        "user_id long, base_month int, score int",
        [(*row[:2], None) for row in expected],
    )
    assert (
        collect_sorted_rows(
            outcomes.compute_score_outcomes(book, score_history_df, JULY_3).drop(
                "score"
            )
        )
        == expected
    )


def test_exposure_uses_lowest_score_and_includes_unscored_users(spark, book):
    scores_df = make_df(
        spark,
        "user_id long, score int, score_bin string",
        [(1, None, "nan"), (1, 500, "5"), (1, 300, "9")],
    )
    assert collect_sorted_rows(outcomes.compute_exposure(book, scores_df, JULY_3)) == [
        ("BNPL", "unscored", "91-180", 1, 1, 10, 1),
        ("CREDIT", "9", "1-15", 1, 1, 6, 0.75),
        ("CREDIT", "9", "current", 1, 1, 2, 0.25),
        ("LEASE", "unscored", "current", 1, 1, 5, 1),
    ]
