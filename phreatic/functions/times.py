"""Timestamp and date helpers.

Jobs represent timestamps as Unix epoch seconds, which are cheap to shuffle and compare. Nothing in
this module depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from phreatic.functions.columns import ColumnOrName, column, first_match

REGISTRY_ZONE = "Europe/Amsterdam"
SECONDS_PER_DAY = 86_400

YEAR_PATTERN = "[0-9]{4}"
MONTH_PATTERN = "[0-9]{4}-[0-9]{2}"
DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_NONZERO_YEAR_PATTERN = "(?!0000)"
_DATETIME_PATTERN = _NONZERO_YEAR_PATTERN + DATE_PATTERN + "T[0-9]{2}:[0-9]{2}:[0-9]{2}"


def matches_pattern(text: ColumnOrName, pattern: str) -> Column:
    """Return whether ``text`` fully matches the regular expression ``pattern``."""
    return column(text).rlike(rf"\A{pattern}\z")


def parse_utc_seconds(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-ddTHH:mm:ssZ`` string to epoch seconds, or null if invalid."""
    timestamp = column(text).try_cast("timestamp_ltz")
    return F.when(
        matches_pattern(text, _DATETIME_PATTERN + "Z"), F.unix_seconds(timestamp)
    )


def parse_offset_time_seconds(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with a ``+HH:MM`` or ``-HH:MM`` offset to epoch seconds, or null if invalid."""
    text = column(text)
    local_seconds = F.unix_seconds(
        F.concat(text.substr(1, 19), F.lit("Z")).try_cast("timestamp_ltz")
    )
    offset = (
        text.substr(21, 2).try_cast("int") * 3600
        + text.substr(24, 2).try_cast("int") * 60
    )
    epoch_seconds = local_seconds + F.when(
        text.substr(20, 1) == "+", -offset
    ).otherwise(offset)
    return F.when(
        matches_pattern(text, _DATETIME_PATTERN + "[+-][0-9]{2}:[0-9]{2}"),
        epoch_seconds,
    )


def parse_full_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string to a date, or null if invalid."""
    return F.when(
        matches_pattern(text, _NONZERO_YEAR_PATTERN + DATE_PATTERN),
        column(text).try_cast("date"),
    )


def parse_partial_date(text: ColumnOrName) -> Column:
    """Like ``parse_full_date``, but also parse ``yyyy-MM`` and ``yyyy`` as the first day of that period."""
    return F.when(
        matches_pattern(
            text, _NONZERO_YEAR_PATTERN + YEAR_PATTERN + "(?:-[0-9]{2}){0,2}"
        ),
        column(text).try_cast("date"),
    )


def month_key(value: ColumnOrName) -> Column:
    """Extract the ``yyyy-MM`` prefix of a date, ``timestamp_ntz`` or string, falling back to ``undated``."""
    month = F.regexp_extract(
        column(value).cast("string"), rf"\A{YEAR_PATTERN}-(?:0[1-9]|1[0-2])", 0
    )
    return F.when(month != "", month).otherwise("undated")


def month_keys_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the ``month_key`` of every month from ``start`` to ``end``, inclusive."""
    start_month, end_month = (
        F.trunc(column(bound).cast("date"), "month") for bound in (start, end)
    )
    offsets = F.sequence(
        F.lit(0), F.round(F.months_between(end_month, start_month)).cast("int")
    )
    return F.transform(
        offsets, lambda offset: month_key(F.add_months(start_month, offset))
    )


def seconds_to_utc_timestamp(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "SECOND", column(seconds), F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def seconds_to_utc_date(seconds: ColumnOrName) -> Column:
    return F.date_from_unix_date(F.floor(column(seconds) / SECONDS_PER_DAY).cast("int"))


def format_utc_time(seconds: ColumnOrName) -> Column:
    """Format epoch seconds as ``yyyy-MM-ddTHH:mm:ssZ``. Inverse of ``parse_utc_seconds``."""
    return F.concat(_format_datetime(seconds), F.lit("Z"))


def utc_offset_minutes(seconds: ColumnOrName, zone: str = REGISTRY_ZONE) -> Column:
    """Return the UTC offset of ``zone``, in minutes, at the given epoch seconds."""
    local_seconds = F.unix_seconds(
        F.from_utc_timestamp(F.timestamp_seconds(seconds), zone)
    )
    return F.floor((local_seconds - column(seconds)) / 60)


def seconds_to_local_date(seconds: ColumnOrName, zone: str = REGISTRY_ZONE) -> Column:
    return seconds_to_utc_date(column(seconds) + utc_offset_minutes(seconds, zone) * 60)


def format_offset_time(seconds: ColumnOrName, minutes: ColumnOrName) -> Column:
    """Format epoch seconds as local time with a UTC offset of ``minutes``, e.g. ``2024-07-01T14:00:00+02:00``."""
    minutes = column(minutes)
    hours_and_minutes = F.format_string(
        "%02d:%02d", F.floor(F.abs(minutes) / 60), F.abs(minutes) % 60
    )
    formatted_offset = F.concat(
        F.when(minutes < 0, "-").otherwise("+"), hours_and_minutes
    )
    # String formatting dominates the cost, so use literals for the two common offsets.
    offset = first_match(
        [(minutes == 120, "+02:00"), (minutes == 60, "+01:00")], formatted_offset
    )
    return F.concat(_format_datetime(column(seconds) + minutes * 60), offset)


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a ``timestamp_ntz`` as ``yyyy-MM-ddTHH:mm:ss``, with six-digit microseconds if they are nonzero."""
    text = F.replace(column(timestamp).cast("string"), F.lit(" "), F.lit("T"))
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)


def _format_datetime(seconds: ColumnOrName) -> Column:
    return F.replace(
        seconds_to_utc_timestamp(seconds).cast("string"), F.lit(" "), F.lit("T")
    )
