"""Read and write scorecards and their reason library as the two CSV sheets that analysts maintain."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_list,
    exists,
    forall,
    get,
    isnotnull,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from scoreloom.operators.joins import union_all
from scoreloom.scoring.cards import BASE_VARIABLE

_CARD_COLUMNS = {
    "model_group": "string",
    "variable": "string",
    "card_order": "int",
    "dimension": "string",
}
_SHEET_COLUMNS = {
    "bins": {
        "lo": "double",
        "hi": "double",
        "level": "string",
        "is_missing": "boolean",
        "points": "decimal(12,4)",
    },
    "reasons": {
        "points": "decimal(12,4)",
        "customer_facing": "string",
        "reason_code": "string",
        "signal": "string",
    },
}

# Use spreadsheet-style quoting, preserve whitespace and line breaks, and distinguish nulls from empty strings.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_sheets(scorecards: DataFrame, folder: str) -> None:
    """Write new `<folder>/bins` and `<folder>/reasons` sheets, with one row per entry and its index in `place`.

    A variable with an empty array gets one row with a null `place`, so that it is not dropped.
    """
    for sheet_name in _SHEET_COLUMNS:
        exploded = scorecards.select(
            *_CARD_COLUMNS, posexplode_outer(sheet_name).alias("place", "entry")
        )
        exploded.select(*_CARD_COLUMNS, "place", "entry.*").write.options(
            **_CSV_OPTIONS
        ).csv(f"{folder}/{sheet_name}")


def read_sheet(spark: SparkSession, folder: str, sheet_name: str) -> DataFrame:
    """The lines of the sheet 'bins' or 'reasons'. A wrong header or a mistyped cell is an error."""
    columns = _CARD_COLUMNS | {"place": "int"} | _SHEET_COLUMNS[sheet_name]
    schema = ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(f"{folder}/{sheet_name}", schema)


def read_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Read both sheets in a folder into a DataFrame with the `scorecards` schema."""
    return build_cards_from_sheets(
        read_sheet(spark, folder, "bins"), read_sheet(spark, folder, "reasons")
    )


def build_cards_from_sheets(bins: DataFrame, reasons: DataFrame) -> DataFrame:
    """Aggregate the rows of both sheets into a DataFrame with the `scorecards` schema."""
    entries = union_all(
        sheet_df.select(
            *_CARD_COLUMNS, "place", struct(*_SHEET_COLUMNS[name]).alias(name)
        )
        for name, sheet_df in {"bins": bins, "reasons": reasons}.items()
    )

    def collect_entries(name: str) -> Column:
        indexed_entry = when(
            isnotnull("place") & isnotnull(name), struct("place", name)
        )
        return sort_array(collect_list(indexed_entry))[name].alias(name)

    return entries.groupBy("model_group", "variable").agg(
        F.min("card_order").alias("card_order"),
        F.max("dimension").alias("dimension"),
        *map(collect_entries, _SHEET_COLUMNS),
    )


def find_coverage_gaps(scorecards: DataFrame) -> DataFrame:
    """Report whether each variable's bins cover every value, and how well the reason library matches them."""
    range_bins = F.filter(
        "bins", lambda entry: entry.lo.isNotNull() | entry.hi.isNotNull()
    )
    reason_points = array_compact(col("reasons.points"))
    last_index = size(range_bins) - 1

    def is_adjacent_to_next(entry: Column, index: Column) -> Column:
        return when(index == last_index, entry.hi.isNull()).otherwise(
            entry.hi == get(range_bins, index + 1).lo
        )

    has_no_gaps = forall(
        transform(range_bins, is_adjacent_to_next), lambda x: coalesce(x, lit(False))
    )
    unmatched = F.filter(
        "bins",
        lambda entry: entry.points.isNull()
        | ~array_contains(reason_points, entry.points),
    )
    return scorecards.filter(col("variable") != BASE_VARIABLE).select(
        "model_group",
        "variable",
        size("bins").alias("bin_count"),
        exists("bins", lambda entry: coalesce(entry.is_missing, lit(False))).alias(
            "has_missing_bin"
        ),
        when(last_index >= 0, get(range_bins, 0).lo.isNull() & has_no_gaps).alias(
            "is_contiguous"
        ),
        size(array_distinct(reason_points)).alias("reason_count"),
        (size(reason_points) - size(array_distinct(reason_points))).alias(
            "overruled_reasons"
        ),
        size(unmatched).alias("unmatched_bins"),
    )
