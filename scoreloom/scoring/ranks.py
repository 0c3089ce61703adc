"""Rate scored rows on a five-point scale in each of four dimensions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, rint, when

from scoreloom.scoring.cards import Scorecards
from scoreloom.scoring.points import to_scaled_points, sum_scaled_points

# Maps each rank column to its dimension. The spelling matches the reason library.
RANK_DIMENSIONS = {
    "identity_characteristic_rank": "Identity characteristic",
    "credit_history_rank": "Credit history",
    "fullfillment_capacity_rank": "Fullfillment capacity",
    "behavioral_preference_rank": "Behavioral preference",
}
LOWEST_RANK, RANK_SCALE = 1.0, 5


def with_ranks(scored_df: DataFrame, cards: Scorecards) -> DataFrame:
    """Add the four rank columns to scored rows."""
    return scored_df.withColumns(
        {
            name: _dimension_rank(cards, dimension)
            for name, dimension in RANK_DIMENSIONS.items()
        }
    )


def _dimension_rank(cards: Scorecards, dimension: str) -> Column:
    """Min-max scale a row's points for a dimension, using the bounds from the reason library.

    The bounds are summed over the variables of all scorecards. The rank is rounded half to even to one
    decimal place, and defaults to `LOWEST_RANK` if the row's scorecard has no variables in the dimension.
    """
    dimension_variables = {
        variable
        for variable in cards.lines
        if variable.dimension == dimension and variable.library
    }
    min_units = sum(
        to_scaled_points(min(variable.library)) for variable in dimension_variables
    )
    max_units = sum(
        to_scaled_points(max(variable.library)) for variable in dimension_variables
    )
    if min_units == max_units:
        return lit(LOWEST_RANK)
    scored_variables = [
        variable for variable in cards.variables if variable in dimension_variables
    ]
    rank_tenths = rint(
        (sum_scaled_points(cards, scored_variables) - min_units)
        * (10 * RANK_SCALE)
        / (max_units - min_units)
    )
    has_dimension = col("card_group").isin(
        sorted({variable.card_group for variable in scored_variables})
    )
    return greatest(when(has_dimension, rank_tenths / 10), lit(LOWEST_RANK))
