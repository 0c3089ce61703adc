"""Helpers for building small scorecards and feature rows in tests."""

from scoreloom.scoring.cards import Scorecards
from tests.support import sources


def line(variable, bins, reasons=(), group="mob1-6", **overrides):
    return {
        "model_group": group,
        "variable": variable,
        "card_order": 1,
        "bins": bins,
        "reasons": reasons,
    } | overrides


def reason(points, code, signal="positive", customer_facing="True"):
    return {
        "points": points,
        "customer_facing": customer_facing,
        "reason_code": code,
        "signal": signal,
    }


def make_constant_variable(variable, points, code, **overrides):
    """Build a variable that assigns the same points to every row, with a reason of matching sign and severity."""
    reasons = [
        reason(points, code, "positive" if points > 0 else "negative"),
        reason(0, None),
    ]
    return line(
        variable, [{"is_missing": True, "points": points}], reasons, **overrides
    )


def make_scorecards(spark, *scorecard_rows):
    return Scorecards.load(sources(spark, scorecards=scorecard_rows)["scorecards"])


def users(spark, *rows):
    defaults = {"base_month": 202501, "mob": 3, "model_od": 0, "is_inactive_w_12m": 0}
    history = [
        defaults | {"user_id": user_id} | row
        for user_id, row in enumerate(rows or [{}])
    ]
    return sources(spark, feature_history=history)["feature_history"]
