"""Column expressions that encode readings as registry time-value pairs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from phreatic.functions.columns import ColumnOrName, column, first_match, is_true
from phreatic.functions.times import utc_offset_minutes, format_offset_time

APPROVED = "goedgekeurd"
NOT_ASSESSED = "nogNietBeoordeeld"
UNKNOWN = "onbekend"

# Registry quality status, keyed by the exclusive upper bound of the series store's flag range.
STATUS_BY_UPPER_BOUND = {
    2: APPROVED,
    5: "onbeslist",
    8: "afgekeurd",
    100: NOT_ASSESSED,
    200: UNKNOWN,
}
STATUS_OUT_OF_RANGE = "Invalid value"

# Registry censor reasons for values outside the instrument's range.
ABOVE_LIMIT = "groterDanLimietwaarde"
BELOW_LIMIT = "kleinerDanLimietwaarde"


def is_rejected(flag: ColumnOrName) -> Column:
    """Return whether ``flag`` marks a reading as rejected; false for a null flag."""
    return is_true(column(flag).between(5, 7))


def quality_status(flag: ColumnOrName) -> Column:
    flag = column(flag)
    cases = [(flag < bound, status) for bound, status in STATUS_BY_UPPER_BOUND.items()]
    return first_match([*cases, (flag.isNull(), NOT_ASSESSED)], STATUS_OUT_OF_RANGE)


def compact_reading() -> Column:
    """Pack the typed reading fields needed for a time-value pair into a struct that sorts in delivery order."""
    offset = utc_offset_minutes("second").alias("offset")
    return F.struct("second", "reading_id", offset, "level", "flag", "detection_limit")


def time_value_pair(
    reading: Column, upper_limit: ColumnOrName, lower_limit: ColumnOrName
) -> Column:
    """Build a time-value pair from a ``compact_reading`` struct.

    A reading with a null level is censored. The exceeded limit is reported only if the reading was
    rejected and its detection limit gives the direction (``>`` or ``<``).
    """
    is_censored = reading["level"].isNull()
    direction = F.when(
        is_censored & is_rejected(reading["flag"]), reading["detection_limit"]
    )
    is_above = direction == ">"
    is_below = direction == "<"
    reason = first_match(
        [(is_above, ABOVE_LIMIT), (is_below, BELOW_LIMIT), (is_censored, UNKNOWN)]
    )
    limit = first_match(
        [(is_above, column(upper_limit)), (is_below, column(lower_limit))]
    )
    return F.struct(
        format_offset_time(reading["second"], reading["offset"]).alias("time"),
        reading["level"].alias("value"),
        quality_status(reading["flag"]).alias("status_quality_control"),
        reason.alias("censor_reason"),
        limit.alias("censoring_limitvalue"),
    )
