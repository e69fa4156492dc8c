"""Parse and validate raw readings, and identify those pending delivery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phreatic.functions.columns import first_match
from phreatic.functions.pairs import compact_reading, time_value_pair
from phreatic.functions.text import parse_decimal
from phreatic.functions.times import (
    parse_utc_seconds,
    format_utc_time,
    seconds_to_utc_timestamp,
)
from phreatic.operators.faults import ValidationResult, make_error
from phreatic.operators.relational import (
    with_columns_evaluated_once,
    repartition_by_id_block,
)

DELIVERED_CODE = "V"
"""Validation code that the series store uses to mark a reading as delivered."""

CENSORED_VALUE = "None"
"""Sentinel that the series store uses for a value outside the instrument's range."""

REVISION_KEY = ["series_id", "time"]
TYPED_COLUMNS = [
    "reading_id",
    "series_id",
    "measured_at",
    "level",
    "flag",
    "marked",
    "verdict",
]


def is_marked_delivered() -> Column:
    return F.col("validation_code").eqNullSafe(DELIVERED_CODE)


def parse_readings(readings: DataFrame) -> DataFrame:
    """Parse ``time`` into ``second`` and ``value`` into a numeric ``level``. Malformed input yields null."""
    return with_columns_evaluated_once(
        readings, second=parse_utc_seconds("time")
    ).withColumn("level", parse_decimal("value"))


def filter_valid_timestamps(readings: DataFrame) -> DataFrame:
    """Parse readings and keep those with a valid timestamp."""
    return parse_readings(readings).dropna(subset="second")


def find_invalid_timestamps(readings: DataFrame) -> DataFrame:
    """Return raw readings with a missing or malformed timestamp, recording the error in ``faults``."""
    return readings.filter(parse_utc_seconds("time").isNull()).withColumn(
        "faults", make_error("time", "bad_time")
    )


def filter_undelivered(readings: DataFrame) -> DataFrame:
    """Return readings that have a value and are not marked as delivered."""
    return readings.filter(~is_marked_delivered() & F.col("value").isNotNull())


def filter_pending(readings: DataFrame) -> DataFrame:
    """Return parsed, undelivered readings that have a value and a valid timestamp."""
    return filter_valid_timestamps(filter_undelivered(readings))


def fill_nulls_as_censored(readings: DataFrame) -> DataFrame:
    """Mark null values as censored so that those readings can also be delivered."""
    return readings.fillna(CENSORED_VALUE, "value")


def filter_by_series_type(
    readings: DataFrame, series: DataFrame, *observation_types: int
) -> DataFrame:
    """Return readings whose series has one of the given observation types."""
    series_ids = series.filter(
        F.col("observation_type").isin(*observation_types)
    ).select("series_id")
    return readings.join(series_ids, "series_id", "left_semi")


def validate_readings(readings: DataFrame, series: DataFrame) -> ValidationResult:
    """Parse and deduplicate readings, and split them by ``verdict``. Rejected rows keep their raw columns."""
    known_series = series.select("series_id", F.lit(True).alias("known"))
    verdict = first_match(
        [
            (F.col("second").isNull(), "bad_time"),
            (F.col("level").isNull() & (F.col("value") != CENSORED_VALUE), "bad_value"),
            (F.col("known").isNull(), "unknown_series"),
        ],
        "loaded",
    )
    validated = (
        parse_readings(readings)
        .join(known_series, "series_id", "left")
        .withColumns(
            {
                "measured_at": seconds_to_utc_timestamp("second"),
                "marked": is_marked_delivered(),
                "verdict": verdict,
            }
        )
    )
    raw_columns = [name for name in readings.columns if name not in TYPED_COLUMNS]
    error_field = F.expr(
        "CASE verdict WHEN 'bad_time' THEN 'time' WHEN 'bad_value' THEN 'value' ELSE 'series_id' END"
    )
    errors = make_error(error_field, F.col("verdict"))
    row_count = readings.count()

    def deduplicate(df: DataFrame) -> DataFrame:
        # Duplicates are rare, so map-side deduplication would hold a task's entire input in memory for little gain.
        return (
            repartition_by_id_block(df, "reading_id", row_count)
            .distinct()
            .drop("id_block")
        )

    return ValidationResult(
        deduplicate(validated.filter("verdict = 'loaded'").select(*TYPED_COLUMNS)),
        deduplicate(
            validated.filter("verdict <> 'loaded'").select(
                *TYPED_COLUMNS, *raw_columns, errors.alias("faults")
            )
        ),
    )


def latest_revision_order() -> Column:
    """Return the sort order that puts the latest revision first among readings sharing a ``REVISION_KEY``."""
    return F.desc("reading_id")


def encode_pairs(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Encode readings with a valid timestamp as time-value pair columns. ``limits`` has one row per series."""
    joined = with_columns_evaluated_once(
        filter_valid_timestamps(readings), reading=compact_reading()
    ).join(limits, "series_id", "left")
    encoded = joined.withColumn(
        "pair", time_value_pair(F.col("reading"), "upper_limit", "lower_limit")
    )
    return encoded.select("reading_id", "series_id", "pair.*")


def summarize_backlog(readings: DataFrame, routes: DataFrame) -> DataFrame:
    """Count each series' readings by delivery state: delivered, due, or the reason they cannot be delivered."""
    reading_state = first_match(
        [
            (is_marked_delivered(), "delivered"),
            (F.col("second").isNull(), "bad_time"),
            (F.col("value").isNull(), "no_value"),
        ]
    )
    classified = parse_readings(readings).select(
        "series_id", "reading_id", "second", reading_state.alias("state")
    )
    intervals = routes.selectExpr(
        "series_id AS covered", "from_second", "to_second"
    ).distinct()
    join_condition = F.expr(
        "series_id = covered AND state IS NULL AND second BETWEEN from_second AND to_second"
    )
    counts = (
        classified.join(intervals, join_condition, "left")
        .groupBy("series_id", F.expr("if(covered IS NULL, state, 'due') AS state"))
        .agg(
            F.count_distinct("reading_id").alias("reading_count"),
            format_utc_time(F.min("second")).alias("first_time"),
            format_utc_time(F.max("second")).alias("last_time"),
        )
    )
    # Readings still without a state match no interval: either no procedure covers them or their series has no route.
    routed_series = routes.selectExpr("series_id", "'no_procedure' AS cause").distinct()
    final_state = F.coalesce("state", "cause", F.lit("series_skipped"))
    return (
        counts.join(routed_series, "series_id", "left")
        .withColumn("state", final_state)
        .drop("cause")
    )
