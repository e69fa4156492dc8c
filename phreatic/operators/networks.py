"""Build monitoring network documents and tube membership history."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phreatic.functions.columns import is_true
from phreatic.functions.times import (
    DATE_PATTERN,
    MONTH_PATTERN,
    YEAR_PATTERN,
    parse_partial_date,
    matches_pattern,
    seconds_to_utc_date,
)
from phreatic.operators.assembly import nest_documents, with_document
from phreatic.operators.faults import ValidationResult, split_by_validity
from phreatic.operators.hydrographs import filter_valid_measurements
from phreatic.operators.ordering import MAX_ROWS_PER_TASK
from phreatic.operators.readings import is_marked_delivered
from phreatic.operators.relational import first_per_key, last_per_key, join_lookup
from phreatic.operators.series import is_level_series, location_limits
from phreatic.operators.well_events import filter_by_kind
from phreatic.schemas.documents import NETWORK_EVENTS, NETWORK_START
from phreatic.schemas.model import TaggedUnion

START = "GMN_Startregistration"
POINT_ADDED = "GMN_MeasuringPoint"
POINT_ENDED = "GMN_MeasuringPointEndDate"
POINT_TUBE_CHANGED = "GMN_TubeReference"
CLOSURE = "GMN_Closure"

NETWORK_EVENT = TaggedUnion("kind", NETWORK_EVENTS)
UNKNOWN_DATE = "onbekend"

_TUBE_KEY = ["gmw_bro_id", "tube_number"]


def network_starts(
    changes: DataFrame, task_rows: int = MAX_ROWS_PER_TASK
) -> ValidationResult:
    """Build one start registration ``document`` per network, with its measuring points sorted by code."""
    start_rows = filter_by_kind(changes, START)
    first_rows = first_per_key(
        start_rows.select("change_id", "bro_id", "event_date", "network.*"),
        ["bro_id"],
        "change_id",
    )
    headers = with_document(
        first_rows,
        NETWORK_START.without("measuring_points"),
        start_date_monitoring="event_date",
    )
    points = with_document(
        start_rows, NETWORK_START.item_of("measuring_points"), bro_id="gmw_bro_id"
    )
    common_cols = ["change_id", "bro_id", "document", "faults"]
    order = ["measuring_point_code", "change_id"]
    return nest_documents(
        headers.select(common_cols),
        points.select(*common_cols, order[0]),
        ["bro_id"],
        order,
        "measuring_points",
        task_rows,
    )


def build_network_events(changes: DataFrame) -> ValidationResult:
    """Build one ``document`` per network change after the start registration. End dates may be partial or unknown."""

    def date_if_matches(pattern: str) -> Column:
        return F.when(matches_pattern("event_date", pattern), F.col("event_date"))

    is_date_unknown = ~is_true(
        matches_pattern(
            "event_date", f"(?:{DATE_PATTERN}|{MONTH_PATTERN}|{YEAR_PATTERN})"
        )
    )
    documents = with_document(
        filter_by_kind(changes, *NETWORK_EVENT.kinds),
        NETWORK_EVENT,
        bro_id="gmw_bro_id",
        event_date=F.when(
            F.col("kind") == POINT_ENDED, date_if_matches(DATE_PATTERN)
        ).otherwise(F.col("event_date")),
        year_month=date_if_matches(MONTH_PATTERN),
        year=date_if_matches(YEAR_PATTERN),
        void_reason=F.when(is_date_unknown, UNKNOWN_DATE),
        end_date_monitoring="event_date",
    )
    return split_by_validity(
        documents.select("change_id", "bro_id", "kind", "document", "faults")
    )


def build_membership_periods(changes: DataFrame) -> DataFrame:
    """Build each measuring point's tube history as periods from ``valid_from`` to ``valid_to`` (exclusive)."""
    point_key = ["network_id", "measuring_point_code"]
    dated_changes = changes.select(
        "change_id",
        "kind",
        F.col("bro_id").alias("network_id"),
        "measuring_point_code",
        parse_partial_date("event_date").alias("valid_from"),
        *_TUBE_KEY,
    ).dropna(subset="valid_from")
    closures = (
        filter_by_kind(dated_changes, CLOSURE)
        .groupBy("network_id")
        .agg(F.min("valid_from").alias("closed_on"))
    )

    # Only a point's last event of the day can start a non-empty period. Dropping the others
    # limits each window partition to one row per day.
    events = filter_by_kind(
        dated_changes, START, POINT_ADDED, POINT_TUBE_CHANGED, POINT_ENDED
    ).dropna(subset=point_key)
    latest_per_day = last_per_key(events, [*point_key, "valid_from"], "change_id")
    periods = latest_per_day.withColumn(
        "next_on",
        F.lead("valid_from").over(Window.partitionBy(*point_key).orderBy("valid_from")),
    )
    return (
        join_lookup(
            periods.filter(F.col("kind") != POINT_ENDED), closures, "network_id", "left"
        )
        .select(
            *point_key,
            "valid_from",
            F.least("next_on", "closed_on").alias("valid_to"),
            *_TUBE_KEY,
        )
        .filter("valid_to IS NULL OR valid_to > valid_from")
    )


def get_measured_months(
    readings: DataFrame, series: DataFrame, locations: DataFrame, dossiers: DataFrame
) -> DataFrame:
    """Return the months in which each tube has level readings, and whether any of them was ``delivered``."""

    def aggregate_by_month(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys, "month_start").agg(
            F.bool_or("delivered").alias("delivered")
        )

    levels = filter_valid_measurements(readings).select(
        "series_id",
        F.trunc(seconds_to_utc_date("second"), "month").alias("month_start"),
        is_marked_delivered().alias("delivered"),
    )
    codes = series.filter(is_level_series()).select(
        "series_id", F.col("location_code").alias("code")
    )
    tubes = (
        join_lookup(location_limits(locations), dossiers, "bro_id")
        .select("code", *_TUBE_KEY)
        .distinct()
    )
    months_by_code = aggregate_by_month(
        join_lookup(aggregate_by_month(levels, "series_id"), codes, "series_id"), "code"
    )
    return aggregate_by_month(join_lookup(months_by_code, tubes, "code"), *_TUBE_KEY)


def compute_monthly_coverage(
    memberships: DataFrame,
    measured_months: DataFrame,
    first_month: datetime.date,
    last_month: datetime.date,
) -> DataFrame:
    """Count each network's tubes on the first day of each month, and how many appear in ``get_measured_months``."""
    start_month = F.greatest(
        F.add_months(F.trunc(F.date_sub("valid_from", 1), "month"), 1),
        F.lit(first_month),
    )
    end_month = F.least(F.trunc(F.date_sub("valid_to", 1), "month"), F.lit(last_month))
    month_offsets = F.when(
        start_month <= end_month,
        F.sequence(F.lit(0), F.months_between(end_month, start_month).cast("int")),
    )
    tubes = (
        memberships.dropna(subset=_TUBE_KEY)
        .withColumn("step", F.explode(month_offsets))
        .select(
            "network_id",
            F.add_months(start_month, "step").alias("month_start"),
            *_TUBE_KEY,
        )
        .distinct()
    )
    return (
        join_lookup(tubes, measured_months, [*_TUBE_KEY, "month_start"], "left")
        .groupBy("network_id", "month_start")
        .agg(
            F.count("*").alias("tube_count"),
            F.count("delivered").alias("measured_tubes"),
            F.count_if("delivered").alias("delivered_tubes"),
        )
    )
