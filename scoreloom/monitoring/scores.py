"""Score bin distributions and user migration between bins.

Window partitions stay small: each holds either one user's monthly rows or a few pre-aggregated counts.
"""

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_max,
    array_position,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    element_at,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    sign,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from scoreloom.functions.dates import month_index
from scoreloom.functions.literals import complex_literal
from scoreloom.functions.numbers import POINTS_TYPE
from scoreloom.scoring.cards import Scorecards
from scoreloom.scoring.inputs import ROW_KEYS, label_counts
from scoreloom.scoring.points import (
    SCORE_BIN_LOWER_BOUNDS,
    UNITS_PER_POINT,
    to_scaled_points,
    score_bin,
)
from scoreloom.scoring.reasons import REASON_COLUMNS

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def build_bin_report(scores: DataFrame) -> DataFrame:
    """Aggregate user counts, mean score and subsequent defaults per month and bin."""
    labelled_count = col("good_count") + col("bad_count")
    return (
        scores.groupBy("base_month", "score_bin")
        .agg(
            F.count("*").alias("user_count"),
            _unrounded_mean(col("score")).alias("mean_score"),
            *label_counts(),
        )
        .select(
            "base_month",
            "score_bin",
            "user_count",
            _share_within("base_month").alias("user_share"),
            "mean_score",
            labelled_count.alias("labelled_count"),
            "bad_count",
            try_divide("bad_count", labelled_count).alias("bad_rate"),
        )
    )


def compute_bin_migration(scores: DataFrame) -> DataFrame:
    """Count users per month and bin transition since the previous calendar month, including unchanged bins."""
    return (
        _count_bin_transitions(scores)
        .filter(isnotnull("from_bin"))
        .withColumn("move_share", _share_within("base_month", "from_bin"))
        .select(
            "base_month",
            "from_bin",
            "to_bin",
            "user_count",
            "move_share",
            "mean_change",
        )
    )


def attribute_bin_changes(scores: DataFrame, cards: Scorecards) -> DataFrame:
    """Attribute each month-over-month bin change to the variable that contributed most in that direction.

    A variable on only one of the two months' scorecards has 0 points in the other. Ties are broken by name,
    ascending. The variable is null if none contributed in that direction, which can only happen when the
    scorecard or its adjustment changed.

    Each transition row holds both months' outcomes, so the attribution needs no aggregation.
    """
    names = sorted({variable.name for variable in cards.variables})
    direction = sign("score_change").cast("long")
    max_delta = array_max("pushes")
    directional_deltas = zip_with(
        _scaled_points_by_variable(cards, names, col("card_group"), col("outcomes")),
        _scaled_points_by_variable(
            cards, names, col("before.card_group"), col("before.outcomes")
        ),
        lambda current, previous: (current - previous) * col("direction"),
    )
    change_cols = {
        "from_bin": score_bin(col("before.score")),
        "to_bin": score_bin(col("score")),
        "score_change": (col("score") - col("before.score")).cast(POINTS_TYPE),
        "card_changed": col("card_group") != col("before.card_group"),
    }
    cause_cols = {
        "variable": get(
            complex_literal(names, "array<string>"),
            array_position("pushes", max_delta).cast("int") - 1,
        ),
        "points_change": (
            max_delta * col("direction") * lit(Decimal(1) / UNITS_PER_POINT)
        ).cast(POINTS_TYPE),
    }
    return (
        _with_previous_month(scores, "card_group", "score", "outcomes")
        .withColumns(change_cols)
        .filter((col("from_bin") != col("to_bin")) & isnotnull("score_change"))
        .withColumn("direction", direction)
        .withColumn("pushes", directional_deltas)
        .select(
            *ROW_KEYS,
            *change_cols,
            *(
                when(max_delta > 0, value).alias(name)
                for name, value in cause_cols.items()
            ),
        )
    )


def project_bin_distribution(scores: DataFrame, months: int) -> DataFrame:
    """Project expected users per bin forward from the latest month, using historical transition rates.

    The Markov chain has at most eleven states, so it is aggregated into a single row and iterated there.
    """

    def count_users(predicate: Callable[[Column], Column]) -> Column:
        matching = F.filter("arrivals", predicate)
        return aggregate(matching, lit(0.0), lambda acc, x: acc + x.user_count)

    def get_transition_probabilities(from_bin: Column) -> Column:
        def get_probability(to_bin: Column) -> Column:
            transition_count = count_users(
                lambda x: (x.from_bin == from_bin) & (x.to_bin == to_bin)
            )
            observed_rate = try_divide(
                transition_count, count_users(lambda x: x.from_bin == from_bin)
            )
            return coalesce(observed_rate, (from_bin == to_bin).cast("double"))

        return transform("bins", get_probability)

    def count_latest_users(to_bin: Column) -> Column:
        return count_users(
            lambda x: (x.base_month == col("latest")) & (x.to_bin == to_bin)
        )

    def project_next_month(distributions: Column, _month: Column) -> Column:
        def compute_expected_users(_to_bin: Column, index: Column) -> Column:
            inflows = zip_with(
                element_at(distributions, -1),
                "chances",
                lambda count, probs: count * probs[index],
            )
            return aggregate(inflows, lit(0.0), lambda acc, x: acc + x)

        return array_append(distributions, transform("bins", compute_expected_users))

    chain_df = _count_bin_transitions(scores).agg(
        collect_list(struct("base_month", "from_bin", "to_bin", "user_count")).alias(
            "arrivals"
        ),
        sort_array(collect_set("to_bin")).alias("bins"),
        F.max("base_month").alias("latest"),
    )
    initial = array(transform("bins", count_latest_users)).cast("array<array<double>>")
    distributions = aggregate(array_repeat(lit(0), months), initial, project_next_month)
    return (
        chain_df.withColumn("chances", transform("bins", get_transition_probabilities))
        .select(
            col("bins").alias("score_bin"),
            posexplode(distributions).alias("months_ahead", "expected_users"),
        )
        .select("months_ahead", inline(arrays_zip("score_bin", "expected_users")))
    )


def estimate_decile_boundaries(scores: DataFrame) -> DataFrame:
    """Return approximate score decile boundaries per month, alongside the current bin boundaries."""
    percentiles = [decile / 10 for decile in range(1, 10)]
    return (
        scores.groupBy("base_month")
        .agg(
            F.count("*").alias("row_count"),
            percentile_approx("score", percentiles, QUANTILE_ACCURACY).alias("cuts"),
        )
        .select(
            "base_month",
            "row_count",
            posexplode("cuts").alias("place", "estimated_cut"),
        )
        .select(
            "base_month",
            (col("place") + 1).alias("decile"),
            "row_count",
            lit(list(SCORE_BIN_LOWER_BOUNDS))[col("place")]
            .cast(POINTS_TYPE)
            .alias("current_cut"),
            "estimated_cut",
        )
    )


def get_most_frequent_reasons(reasons_df: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` most frequent reason codes per month and scorecard, counting each once per user."""
    card_month_window = Window.partitionBy("base_month", "card_group")
    # Every row also emits exactly one null code, so the count for null is the total row count.
    codes = array_distinct(array(lit(None), *REASON_COLUMNS))
    total_users = F.max(when(isnull("reason_code"), col("user_count"))).over(
        card_month_window
    )
    return (
        reasons_df.select(
            "base_month", "card_group", explode(codes).alias("reason_code")
        )
        .groupBy("base_month", "card_group", "reason_code")
        .agg(F.count("*").alias("user_count"))
        .withColumn("user_share", col("user_count") / total_users)
        .filter(isnotnull("reason_code"))
        .withColumn(
            "place",
            row_number().over(
                card_month_window.orderBy(desc("user_count"), "reason_code")
            ),
        )
        .filter(col("place") <= top_n)
        .select(
            "base_month",
            "card_group",
            "place",
            "reason_code",
            "user_count",
            "user_share",
        )
    )


def _with_previous_month(scores: DataFrame, *columns: str) -> DataFrame:
    """Select the keys, `columns` and a `before` struct of their previous calendar month's values (null if unscored)."""
    user_window = Window.partitionBy("user_id").orderBy("base_month")
    index = month_index(col("base_month"))
    is_consecutive = index - lag(index).over(user_window) == 1
    previous = when(is_consecutive, lag(struct(*columns)).over(user_window))
    return scores.select(*ROW_KEYS, *columns, previous.alias("before"))


def _scaled_points_by_variable(
    cards: Scorecards, names: Sequence[str], card_group: Column, outcomes: Column
) -> Column:
    """Return an array of a row's scaled points for each named variable, with 0 for those not on its scorecard."""
    positions_by_card = {group: [[] for _ in names] for group in cards.base_points}
    for group, positions_by_variable in positions_by_card.items():
        for pos, variable in enumerate(cards.on_card(group)):
            positions_by_variable[names.index(variable.name)].append(pos)
    scaled_points = cards.per_outcome(
        lambda outcome: to_scaled_points(outcome.points), "long"
    )

    def sum_points(positions: Column) -> Column:
        return aggregate(
            positions,
            lit(0).cast("long"),
            lambda acc, pos: acc + scaled_points[outcomes[pos]],
        )

    return transform(
        complex_literal(positions_by_card, "map<string, array<array<int>>>")[
            card_group
        ],
        sum_points,
    )


def _count_bin_transitions(scores: DataFrame) -> DataFrame:
    """Count users per month, current bin and previous month's bin (null if they were not scored that month)."""
    score = col("score")
    previous_score = col("before.score")
    return (
        _with_previous_month(scores, "score")
        .groupBy(
            "base_month",
            when(isnotnull("before"), score_bin(previous_score)).alias("from_bin"),
            score_bin(score).alias("to_bin"),
        )
        .agg(
            F.count("*").alias("user_count"),
            _unrounded_mean(score - previous_score).alias("mean_change"),
        )
    )


def _unrounded_mean(points: Column) -> Column:
    """Compute the mean as a double, because `avg` would limit a decimal result to eight places."""
    return try_divide(F.sum(points).cast("double"), F.count(points))


def _share_within(*keys: str) -> Column:
    return col("user_count") / F.sum("user_count").over(Window.partitionBy(*keys))
