"""Strict parsers for date, timestamp, amount and JSON strings. Malformed input returns null and never raises."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    regexp_replace,
    replace,
    size,
    transform,
    try_to_date,
    when,
)

from scoreloom.functions.numbers import MONEY_TYPE

_YEAR_PATTERN = r"(?!0000)\d{4}"
_QUOTED_STRING_PATTERN = r"""(?s)'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+\""""
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PYTHON_LITERAL_OPTIONS = {
    "allowBackslashEscapingAnyCharacter": "true",
    "allowNonNumericNumbers": "false",
}

# Python constants mapped to their JSON equivalents.
_PYTHON_CONSTANTS = {"True": "true", "False": "false", "None": "null"}


def iso_day(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, e.g. 2025-03-07."""
    return when(text.rlike(rf"^{_YEAR_PATTERN}-\d\d-\d\d\z"), text.try_cast("date"))


def compact_day(text: Column) -> Column:
    """Parse a yyyyMMdd date, e.g. 20250307."""
    iso_text = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(rf"^{_YEAR_PATTERN}\d{{4}}\z"), iso_text.try_cast("date"))


def slashed_day(text: Column) -> Column:
    """Parse a dd/MM/yyyy date, e.g. 07/03/2025."""
    return when(
        text.rlike(rf"^\d\d/\d\d/{_YEAR_PATTERN}\z"), try_to_date(text, "dd/MM/yyyy")
    )


def named_month_day(text: Column) -> Column:
    """Parse a case-insensitive dd-MMM-yy date, e.g. 07-MAR-25. Years are read as 20yy."""
    return when(text.rlike(r"^\d\d-[A-Za-z]{3}-\d\d\z"), try_to_date(text, "dd-MMM-yy"))


def leading_time(text: Column) -> Column:
    """Parse only the first 19 characters as a timestamp, e.g. 2025-03-07 08:15:00, with a space or T separator."""
    has_timestamp = text.rlike(rf"^{_YEAR_PATTERN}-\d\d-\d\d[ T]\d\d:\d\d:\d\d")
    return when(has_timestamp, text.substr(1, 19).try_cast("timestamp_ntz"))


def text_amount(text: Column) -> Column:
    """Parse a monetary amount with an optional minus sign, up to 16 integer digits and up to two decimals."""
    return when(text.rlike(r"^-?\d{1,16}(\.\d\d?)?\z"), text.try_cast(MONEY_TYPE))


def parse_json_object(text: Column, fields: Iterable[str]) -> Column:
    """Parse the given JSON fields into a struct of strings; null unless the text is one complete object."""
    fields_ddl = ", ".join(f"`{field}`: string" for field in fields)
    return _parse_complete_json(text, f"struct<{fields_ddl}>", _STRICT_JSON_OPTIONS)


def parse_first_json_object(text: Column, fields: Iterable[str]) -> Column:
    """Apply `parse_json_object` to the first element of a JSON array.

    Return null unless the text is one complete array that starts with an object. Elements are first read
    as raw strings, so the contents of the other elements do not affect the result.
    """
    first_element = get(
        _parse_complete_json(text, "array<string>", _STRICT_JSON_OPTIONS), 0
    )
    return when(text.rlike(r"^\s*\[\s*\{"), parse_json_object(first_element, fields))


def extract_python_list_field(text: Column, field: str) -> Column:
    """Extract a field from each element of a Python list literal, as an array of variants.

    Return null unless the text is one complete list. As in Python, duplicate keys take the last value, and
    JSON's true, false and null are invalid. Intended for numeric fields, since True, False and None are
    also replaced inside strings.
    """
    is_python = ~regexp_replace(text, _QUOTED_STRING_PATTERN, "").rlike(
        "|".join(_PYTHON_CONSTANTS.values())
    )
    for python_token, json_token in _PYTHON_CONSTANTS.items():
        text = replace(text, lit(python_token), lit(json_token))
    elements = when(
        is_python, _parse_complete_json(text, "array<string>", _PYTHON_LITERAL_OPTIONS)
    )
    return transform(
        elements,
        lambda element: from_json(
            element, f"`{field}` variant", _PYTHON_LITERAL_OPTIONS
        )[field],
    )


def _parse_complete_json(
    text: Column, data_type: str, options: Mapping[str, str]
) -> Column:
    """Parse exactly one JSON value.

    `from_json` ignores anything after the first value, so the text is wrapped in an envelope ending in a
    sentinel field, which is reached only if the text is not truncated and has no trailing content.
    `transform` ensures each row is parsed only once.
    """
    envelope = concat(lit('{"values":['), text, lit('],"closed":true}'))
    parsed = from_json(
        envelope, f"values array<{data_type}>, closed boolean", dict(options)
    )
    return transform(
        array(parsed),
        lambda x: when(x.closed & (size(x["values"]) == 1), x["values"][0]),
    )[0]
