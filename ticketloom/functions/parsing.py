"""Parse user-entered text into typed values. These expressions never raise on malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketloom.functions.columns import ColumnOrName, as_column

# Validate with a regex first, because a cast alone would accept '2d', 'NaN' and '2014-2-8'.
_UNSIGNED_NUMBER_PATTERN = r"(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_SIGNED_NUMBER_PATTERN = rf"[+-]?{_UNSIGNED_NUMBER_PATTERN}(?:[eE][+-]?[0-9]+)?"
_DIGITS_PATTERN = r"[0-9]+"
_ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

_VERSION_PATTERN = r"(?s)(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)(.*)"
VERSION_PARTS = ("major", "minor", "point", "patch")


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return F.when(text.rlike(rf"\A *{pattern} *\z"), text.try_cast(data_type))


def plain_number(text: ColumnOrName) -> Column:
    """Parse an unsigned ASCII decimal as a double, or null if invalid. Surrounding spaces are allowed."""
    return _cast_if_matches(text, _UNSIGNED_NUMBER_PATTERN, "double")


def plain_integer(text: ColumnOrName) -> Column:
    """Parse ASCII digits as a 32-bit integer, or null if invalid or too large. Surrounding spaces are allowed."""
    return _cast_if_matches(text, _DIGITS_PATTERN, "int")


def iso_date(text: ColumnOrName) -> Column:
    """Parse a YYYY-MM-DD string as a date, or null if invalid. Surrounding spaces are allowed."""
    return _cast_if_matches(text, _ISO_DATE_PATTERN, "date")


def signed_number(text: ColumnOrName) -> Column:
    """Parse an ASCII decimal with an optional sign and exponent as a double, or null if invalid."""
    return _cast_if_matches(text, _SIGNED_NUMBER_PATTERN, "double")


def logged_number(text: ColumnOrName) -> Column:
    """Parse a numeric history value: an empty string becomes 0 and invalid text becomes null."""
    return F.when(as_column(text) == "", 0.0).otherwise(signed_number(text))


def format_logged_number(number: ColumnOrName) -> Column:
    """Format ``number`` as a string that round-trips exactly through :func:`logged_number`."""
    return F.replace(
        as_column(number).cast("string"), F.lit("Infinity"), F.lit("1e999")
    )


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(as_column(text), F.lit(""))


def version_parts(name: str) -> dict[str, Column]:
    """Split the first N.N.N in column ``name`` into ``<name>_major``, minor, point and patch string columns.

    The patch is the suffix after the third number. Missing parts are null.
    """
    return {
        f"{name}_{part}": null_if_empty(F.regexp_extract(name, _VERSION_PATTERN, group))
        for group, part in enumerate(VERSION_PARTS, start=1)
    }


def split_list(text: ColumnOrName) -> Column:
    """Split on commas and semicolons, dropping empty items and preserving order and whitespace."""
    return F.regexp_extract_all(text, F.lit("[^,;]+"), F.lit(0))


def distinct_list_items(text: ColumnOrName) -> Column:
    """Split on commas and semicolons, trim surrounding spaces and deduplicate the non-empty items."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit("[^,; ](?:[^,;]*[^,; ])?"), F.lit(0))
    )
