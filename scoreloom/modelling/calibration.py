"""Calibrate scores to default probabilities with a maximum-likelihood logistic curve per scorecard."""

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    greatest,
    lit,
    log,
    log1p,
    try_divide,
    when,
)

from scoreloom.functions.literals import complex_literal, create_literal_df

MAX_ITERATIONS = 200
TOLERANCE = 1e-9


@dataclass
class _NewtonSolver:
    """Newton's method solver for one scorecard. Scores are mean-centred for numerical stability."""

    centre: float
    accepted: np.ndarray
    step: np.ndarray = field(default_factory=lambda: np.zeros(2))
    likelihood: float = -math.inf
    is_done: bool = False

    @property
    def trial(self) -> np.ndarray:
        return self.accepted + self.step

    def advance(self, terms: Row) -> None:
        """Accept the trial step and compute the next one, or halve it if the log-likelihood decreased."""
        if terms.likelihood < self.likelihood - TOLERANCE * abs(self.likelihood):
            self.step = self.step / 2
            return
        self.accepted, self.likelihood = self.trial, terms.likelihood
        self.step = np.linalg.solve(
            [terms.curvature[:2], terms.curvature[1:]], terms.gradient
        )
        self.is_done = self.step @ terms.gradient < TOLERANCE


def fit_calibration_curves(counts: DataFrame) -> DataFrame:
    """Fit `a` and `b` in P(default) = 1 / (1 + exp(-(a + b * score))) for each `card_group`.

    `counts` holds the good and bad counts per scorecard and score. It is scanned once per iteration, so it
    should be materialised. Each scan covers all scorecards and returns six aggregates for each. Scorecards
    whose good and bad scores do not overlap have no finite fit and are omitted.
    """
    score = col("score").cast("double")
    good = col("good_count")
    bad = col("bad_count")
    good_score = when(good > 0, score)
    bad_score = when(bad > 0, score)
    initial_stats = counts.groupBy("card_group").agg(
        (
            (F.max(bad_score) > F.min(good_score))
            & (F.max(good_score) > F.min(bad_score))
        ).alias("overlaps"),
        (F.sum(score * (good + bad)) / F.sum(good + bad)).alias("centre"),
        log(try_divide(F.sum(bad), F.sum(good))).alias("log_odds"),
    )
    fittable = initial_stats.filter("overlaps").collect()
    solvers = {
        row.card_group: _NewtonSolver(row.centre, np.array([row.log_odds, 0]))
        for row in fittable
    }
    for _ in range(MAX_ITERATIONS):
        trial_params = {
            group: [solver.centre, *solver.trial]
            for group, solver in solvers.items()
            if not solver.is_done
        }
        if not trial_params:
            curves = [
                {
                    "card_group": group,
                    "a": solver.trial[0] - solver.trial[1] * solver.centre,
                    "b": solver.trial[1],
                }
                for group, solver in solvers.items()
            ]
            return create_literal_df(
                counts.sparkSession, curves, "card_group string, a double, b double"
            )
        for terms in _compute_newton_terms(counts, trial_params).collect():
            solvers[terms.card_group].advance(terms)
    raise ArithmeticError(f"calibration did not converge in {MAX_ITERATIONS} passes")


def with_default_probability(scores: DataFrame, curves: DataFrame) -> DataFrame:
    """Add `default_probability` by `card_group` and `score`; null if the scorecard has no calibration curve."""
    probability = _logistic(col("a") + col("b") * col("score"))
    return scores.join(curves, "card_group", "left").select(
        *scores.columns, probability.alias("default_probability")
    )


def _compute_newton_terms(
    counts: DataFrame, trial_params: dict[str, list[float]]
) -> DataFrame:
    """Compute each scorecard's log-likelihood, gradient and curvature at its trial (centre, intercept, slope)."""
    trial = col("trial")
    good = col("good_count")
    bad = col("bad_count")
    centred = col("shifted")
    log_odds = col("log_odds")
    p_bad = _logistic(log_odds)
    p_good = _logistic(-log_odds)
    residual = bad * p_good - good * p_bad
    weight = (good + bad) * p_bad * p_good
    log_partition = greatest(log_odds, lit(0.0)) + log1p(exp(-F.abs(log_odds)))
    return (
        counts.withColumn(
            "trial",
            complex_literal(trial_params, "map<string, array<double>>")[
                col("card_group")
            ],
        )
        .filter(trial.isNotNull())
        .withColumn("shifted", col("score") - trial[0])
        .withColumn("log_odds", trial[1] + trial[2] * centred)
        .groupBy("card_group")
        .agg(
            F.sum(bad * log_odds - (good + bad) * log_partition).alias("likelihood"),
            array(F.sum(residual), F.sum(residual * centred)).alias("gradient"),
            array(
                F.sum(weight),
                F.sum(weight * centred),
                F.sum(weight * centred * centred),
            ).alias("curvature"),
        )
    )


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
