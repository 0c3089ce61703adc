"""Typed access to the records that the app's document stores export into `app_feed`."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline_outer, isnotnull

from scoreloom.as_of import ONE_DAY, DateRange
from scoreloom.functions.parsing import parse_json_object, leading_time


def extract_feed_records(
    app_feed_df: DataFrame,
    feed: str,
    fields: Sequence[str] = (),
    raw: Sequence[str] = (),
) -> DataFrame:
    """Extract one feed's records with their `time`, the requested `doc` fields as strings, and any `raw` columns.

    Duplicates are kept, since many consumers are unaffected by them. The fields are produced by a generator to
    block predicate pushdown, which would parse the JSON again for each downstream filter.
    """
    columns = [
        "record_id",
        "user_id",
        "merchant_id",
        "transaction_id",
        leading_time(col("createdat")).alias("time"),
    ]
    if fields:
        columns.append(inline_outer(array(parse_json_object(col("doc"), fields))))
    return app_feed_df.filter(col("feed") == feed).select(*columns, *raw)


def extract_timestamped_records(
    app_feed_df: DataFrame,
    feed: str,
    fields: Sequence[str] = (),
    *,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Extract feed records with a non-null `time`, optionally limited to the dates `first` to `last` inclusive."""
    return extract_feed_records(
        filter_created_between(app_feed_df, first, last), feed, fields
    ).filter(isnotnull("time"))


def filter_created_between(
    df: DataFrame, first: date | None, last: date | None
) -> DataFrame:
    """Filter on `createdat` by the optional inclusive dates `first` and `last`. Timestamps are not validated.

    A valid timestamp starts with its ISO date, so the filter compares raw strings and is pushed down to the scan.
    """
    if first:
        df = df.filter(col("createdat") >= first.isoformat())
    if last:
        df = df.filter(col("createdat") < (last + ONE_DAY).isoformat())
    return df


def extract_records_in_date_range(
    app_feed_df: DataFrame, feed: str, date_range: DateRange, fields: Sequence[str] = ()
) -> DataFrame:
    """Extract feed records whose `time` falls within `date_range`."""
    return extract_timestamped_records(
        app_feed_df, feed, fields, first=date_range.first, last=date_range.last
    )
