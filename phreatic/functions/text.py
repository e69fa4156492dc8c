"""Strict parsers and formatters for the string formats used in spreadsheets and exports.

Parsers return null for malformed input. Input is never evaluated as code.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from phreatic.functions.columns import ColumnOrName, column, is_true

DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"

# Possessive quantifiers let the JVM match a list of any length without recursion.
_QUOTED_ITEM_PATTERN = r"""(?:'[^'"\\]*+'|"[^'"\\]*+")"""
_LIST_PATTERN = rf"\A *+\[ *+(?:{_QUOTED_ITEM_PATTERN}(?: *+, *+{_QUOTED_ITEM_PATTERN})*+)? *+\] *+\z"

# Enough decimal places to format the smallest double without scientific notation.
_PLAIN_DOUBLE_FORMAT = "%.340f"


def has_text(text: ColumnOrName) -> Column:
    """Return whether ``text`` is neither null nor empty."""
    return is_true(column(text) != "")


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a plain decimal string such as ``-1.25`` to a double. ``1,25``, ``1e3`` and ``NaN`` return null."""
    text = column(text)
    return F.when(text.rlike(DECIMAL_PATTERN), text.cast("double"))


def parse_list(text: ColumnOrName) -> Column:
    """Parse a list literal such as ``['a', "b"]`` to an array. Items must not contain quotes or backslashes."""
    text = column(text)
    return F.when(
        text.rlike(_LIST_PATTERN),
        F.regexp_extract_all(text, F.lit("""['"]([^'"]*+)['"]"""), 1),
    )


def format_list(items: ColumnOrName) -> Column:
    """Format a string array as a list literal, skipping null items. Inverse of ``parse_list``."""
    quoted = F.transform(items, lambda item: F.concat(F.lit("'"), item, F.lit("'")))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def drop_last_chars(text: ColumnOrName, num_chars: int) -> Column:
    """Remove the last ``num_chars`` code points from ``text``."""
    return F.left(column(text), F.length(text) - num_chars)


def location_code(well_id: ColumnOrName, tube_number: ColumnOrName) -> Column:
    """Build a tube's series store code: the well id, a dash and the tube number zero-padded to three digits."""
    well_id = column(well_id)
    tube_number = column(tube_number)
    return F.when(
        well_id.isNotNull() & (tube_number >= 0),
        F.format_string("%s-%03d", well_id, tube_number),
    )


def format_decimal(number: ColumnOrName) -> Column:
    """Format a double as the shortest string with at least one decimal place and no exponent."""
    return F.regexp_replace(
        F.format_string(_PLAIN_DOUBLE_FORMAT, column(number)), r"(?<!\.)0++\z", ""
    )


def format_position(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Format coordinates as ``x y``, or as an empty string if either is null or 0 (missing, in spreadsheets)."""
    has_coordinates = (column(x) != 0) & (column(y) != 0)
    return F.when(
        has_coordinates, F.concat_ws(" ", format_decimal(x), format_decimal(y))
    ).otherwise("")
