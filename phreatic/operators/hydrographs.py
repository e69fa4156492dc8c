"""Data quality checks and summary statistics for level series, computed before their readings are delivered."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phreatic.functions.columns import is_true
from phreatic.functions.pairs import is_rejected
from phreatic.functions.text import parse_decimal
from phreatic.functions.times import (
    SECONDS_PER_DAY,
    seconds_to_local_date,
    seconds_to_utc_date,
    format_utc_time,
    seconds_to_utc_timestamp,
)
from phreatic.operators.ordering import (
    MAX_ROWS_PER_TASK,
    SkewSplit,
    join_as_of,
    join_nearest,
    split_by_group_size,
)
from phreatic.operators.readings import filter_by_series_type, filter_valid_timestamps
from phreatic.operators.relational import (
    with_columns_evaluated_once,
    join_lookup,
    union_all,
)
from phreatic.operators.series import (
    HAND_SERIES,
    SENSOR_SERIES,
    is_level_series,
    procedure_intervals,
    get_series_limits,
)
from phreatic.sources.files import materialize

SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY
SECONDS_PER_YEAR = 365.25 * SECONDS_PER_DAY
FIT_ORIGIN_EPOCH_SECONDS = 1_546_300_800
"""2019-01-01T00:00:00Z, the time origin of the seasonal fit."""


def filter_valid_measurements(readings: DataFrame) -> DataFrame:
    """Return the readings that have both a valid timestamp and a numeric level."""
    return filter_valid_timestamps(readings).dropna(subset="level")


def procedure_gaps_and_overlaps(series: DataFrame, readings: DataFrame) -> DataFrame:
    """Find gaps and overlaps between procedure intervals, and count the readings in each."""
    # A series' procedures all come from a single metadata value, which bounds the size of the window and the join.
    preceding_window = (
        Window.partitionBy("series_id")
        .orderBy("from_second", "to_second", "procedure_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    findings = materialize(
        procedure_intervals(series)
        .filter("from_second <= to_second")
        .withColumn("reach", F.max("to_second").over(preceding_window))
        .filter("from_second <> reach + 1")
        .selectExpr(
            "series_id",
            "procedure_no",
            "if(from_second <= reach, 'overlap', 'gap') AS finding",
            "if(from_second <= reach, from_second, reach + 1) AS first_second",
            "if(from_second <= reach, least(reach, to_second), from_second - 1) AS last_second",
        )
    )
    counts = (
        filter_valid_timestamps(readings)
        .join(findings, "series_id")
        .filter("second BETWEEN first_second AND last_second")
        .groupBy("series_id", "procedure_no")
        .agg(F.count_distinct("reading_id").alias("reading_count"))
    )
    return findings.join(counts, ["series_id", "procedure_no"], "left").select(
        "series_id",
        "procedure_no",
        "finding",
        format_utc_time("first_second").alias("from_time"),
        format_utc_time("last_second").alias("to_time"),
        F.coalesce("reading_count", F.lit(0)).alias("reading_count"),
    )


def reading_gaps(readings: DataFrame, series: DataFrame, factor: int = 3) -> DataFrame:
    """Find gaps in sensor series longer than ``factor`` times the series' most frequent sampling interval.

    Distinct timestamps are sorted in weekly buckets of at most 604,800 values. The per-series window
    then only needs the first and last timestamp of each week.
    """
    week = F.floor(F.col("second") / SECONDS_PER_WEEK).alias("week")
    weeks = materialize(
        filter_valid_measurements(
            filter_by_series_type(readings, series, SENSOR_SERIES)
        )
        .groupBy("series_id", week)
        .agg(F.sort_array(F.collect_set("second")).alias("seconds"))
    )
    within_week = weeks.selectExpr(
        "series_id",
        "inline(arrays_zip(seconds, slice(seconds, 2, size(seconds)))) AS (opens, closes)",
    )
    across_weeks = weeks.selectExpr(
        "series_id", "seconds[0] AS earliest", "element_at(seconds, -1) AS opens"
    ).select(
        "series_id",
        "opens",
        F.lead("earliest").over(Window.partitionBy("series_id").orderBy("opens")),
    )
    intervals = (
        within_week.union(across_weeks)
        .withColumn("gap_seconds", F.expr("closes - opens"))
        .dropna(subset="closes")
    )
    modal_intervals = (
        intervals.groupBy("series_id", "gap_seconds")
        .count()
        .groupBy("series_id")
        .agg(
            F.expr("min_by(gap_seconds, struct(-count, gap_seconds)) AS usual_seconds")
        )
    )
    return (
        intervals.join(materialize(modal_intervals), "series_id")
        .filter(F.col("gap_seconds") > factor * F.col("usual_seconds"))
        .select(
            "series_id",
            seconds_to_utc_timestamp("opens").alias("gap_start"),
            seconds_to_utc_timestamp("closes").alias("gap_end"),
            "gap_seconds",
            "usual_seconds",
            F.expr("gap_seconds div usual_seconds - 1 AS missed"),
        )
    )


def control_versus_sensor(
    readings: DataFrame, series: DataFrame, tolerance_seconds: int = 12 * 3600
) -> DataFrame:
    """Match each manual reading to the nearest sensor reading at its location, if one is within the tolerance."""

    def get_measurements(observation_type: int) -> DataFrame:
        matching_series = series.filter(
            F.col("observation_type") == observation_type
        ).select("series_id", "location_code")
        return filter_valid_measurements(readings.join(matching_series, "series_id"))

    manual_readings = materialize(
        get_measurements(HAND_SERIES)
        .select("reading_id", "location_code", "time", "second", "level")
        .distinct()
    )
    # Manual readings are sparse, so most sensor readings can be filtered out before the shuffle.
    bucket = F.floor(F.col("second") / tolerance_seconds)
    nearby_buckets = manual_readings.select(
        "location_code", F.explode(F.sequence(bucket - 1, bucket + 1)).alias("stretch")
    )
    sensor_readings = (
        join_lookup(
            get_measurements(SENSOR_SERIES).withColumn("stretch", bucket),
            nearby_buckets.distinct(),
            nearby_buckets.columns,
            "left_semi",
        )
        .groupBy("location_code", "second")
        .agg(
            F.max("reading_id").alias("reading_id"),
            F.max_by("level", "reading_id").alias("level"),
        )
    )
    matches = join_nearest(
        manual_readings.dropna(subset="location_code"),
        sensor_readings,
        "location_code",
        tolerance_seconds,
    )
    return join_lookup(
        manual_readings, matches, ["location_code", "second"], "left"
    ).selectExpr(
        "reading_id",
        "location_code",
        "time",
        "level AS hand_level",
        "partner.reading_id AS sensor_reading_id",
        "partner.level AS sensor_level",
        "partner.second - second AS seconds_apart",
        "partner.level - level AS difference",
    )


def readings_outside_limits(
    readings: DataFrame,
    series: DataFrame,
    locations: DataFrame,
    dossiers: DataFrame,
    tube_tops: DataFrame,
) -> DataFrame:
    """Find levels above the tube top as of the reading date, or below the filter bottom.

    Readings are prefiltered using their tube's lowest historical top, so only the remaining
    candidates need the as-of join.
    """
    tube_key = ["gmw_bro_id", "tube_number"]
    changes = tube_tops.withColumnsRenamed(
        {"bro_id": "gmw_bro_id", "valid_from": "day"}
    )
    lowest_tops = changes.groupBy(tube_key).agg(
        F.min("tube_top_position").alias("lowest_top")
    )
    limits = join_lookup(
        get_series_limits(series.filter(is_level_series()), locations),
        dossiers,
        "bro_id",
        "left",
    )
    limits = join_lookup(
        limits.select("series_id", *tube_key, "upper_limit", "lower_limit"),
        lowest_tops,
        tube_key,
        "left",
    )

    levels = with_columns_evaluated_once(readings, level=parse_decimal("value")).join(
        materialize(limits), "series_id"
    )
    candidates = materialize(
        filter_valid_timestamps(
            levels.filter(
                "level > least(upper_limit, lowest_top) OR level < lower_limit"
            )
        )
        .select(
            "reading_id",
            "time",
            "level",
            seconds_to_utc_date("second").alias("day"),
            *limits.columns,
        )
        .distinct()
    )
    tops_as_of = join_as_of(
        candidates.dropna(subset=tube_key), changes, tube_key, "tube_top_position"
    )
    effective_top = F.coalesce("tube_top_position", "upper_limit")
    is_above = F.col("level") > effective_top
    is_below = F.col("level") < F.col("lower_limit")
    return (
        join_lookup(candidates, tops_as_of, [*tube_key, "day"], "left")
        .filter(is_above | is_below)
        .select(
            "reading_id",
            "series_id",
            "time",
            "level",
            F.when(is_above, "above").otherwise("below").alias("side"),
            F.when(is_above, effective_top)
            .otherwise(F.col("lower_limit"))
            .alias("limit_value"),
            is_true(is_above & F.col("tube_top_position").isNotNull()).alias(
                "from_history"
            ),
        )
    )


def aggregate_by_series(
    readings: DataFrame,
    prepare: Callable[[DataFrame], DataFrame],
    *aggregates: Column,
    task_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Apply ``prepare`` to the readings, deduplicate the result and aggregate it per series.

    A plain ``distinct`` spreads every series across all tasks, which makes the partial aggregates
    larger than the few rows they summarize. Only skewed series take that path. The others are shuffled
    once, by series.
    """

    def aggregate_split(split: SkewSplit) -> DataFrame:
        prepared = prepare(split.rows)
        partitioned = prepared if split.crowded else prepared.repartition("series_id")
        return partitioned.distinct().groupBy("series_id").agg(*aggregates)

    return union_all(
        map(aggregate_split, split_by_group_size(readings, ["series_id"], task_rows))
    )


def compute_level_percentiles(
    readings: DataFrame, series: DataFrame, accuracy: int = 500
) -> DataFrame:
    """Estimate the p05, p50 and p95 level per series with a mergeable sketch; the rank error is 1 / ``accuracy``."""

    def prepare_levels(df: DataFrame) -> DataFrame:
        usable = filter_by_series_type(df, series, HAND_SERIES, SENSOR_SERIES).filter(
            ~is_rejected("flag")
        )
        return (
            with_columns_evaluated_once(usable, level=parse_decimal("value"))
            .select("reading_id", "series_id", "level")
            .dropna()
        )

    quantiles = F.percentile_approx("level", [0.05, 0.5, 0.95], accuracy)
    return aggregate_by_series(
        readings,
        prepare_levels,
        F.count("*").alias("value_count"),
        F.min("level").alias("min_level"),
        F.max("level").alias("max_level"),
        *(quantiles[i].alias(name) for i, name in enumerate(["p05", "p50", "p95"])),
    )


def fit_seasonal_trend(
    readings: DataFrame, series: DataFrame, min_days: int = 100
) -> DataFrame:
    """Fit ``level = a + b*t + c*sin(2*pi*t) + d*cos(2*pi*t)`` to each sensor series spanning at least a year.

    Least squares needs only the covariances of the terms, which can be merged across tasks. The resulting
    three normal equations per series are solved with Cramer's rule.
    """

    def prepare_points(df: DataFrame) -> DataFrame:
        usable = filter_by_series_type(df, series, SENSOR_SERIES).filter(
            ~is_rejected("flag")
        )
        return filter_valid_measurements(usable).select(
            "reading_id", "series_id", "second", "level"
        )

    years = (F.col("second") - FIT_ORIGIN_EPOCH_SECONDS) / SECONDS_PER_YEAR
    x = [years, F.sin(math.tau * years), F.cos(math.tau * years)]
    indices = range(len(x))
    moments = aggregate_by_series(
        readings,
        prepare_points,
        F.count("*").alias("value_count"),
        # The set stays small: at most one entry per calendar day.
        F.array_size(F.collect_set(seconds_to_utc_date("second"))).alias("day_count"),
        (F.max("second") - F.min("second")).alias("span"),
        F.var_pop("level").alias("yy"),
        *(F.covar_pop(x[i], "level").alias(f"xy{i}") for i in indices),
        *(
            F.covar_pop(x[i], x[j]).alias(f"xx{i}{j}")
            for i in indices
            for j in indices
            if i <= j
        ),
    )
    matrix = [[F.col(f"xx{min(i, j)}{max(i, j)}") for j in indices] for i in indices]
    rhs = [F.col(f"xy{i}") for i in indices]
    coefficients = {
        f"b{k}": F.try_divide(
            _determinant([*matrix[:k], rhs, *matrix[k + 1 :]]), F.col("determinant")
        )
        for k in indices
    }
    return (
        moments.filter(
            (F.col("day_count") >= min_days) & (F.col("span") >= SECONDS_PER_YEAR)
        )
        .withColumn("determinant", _determinant(matrix))
        .withColumns(coefficients)
        .selectExpr(
            "series_id",
            "value_count",
            "b0 AS trend_per_year",
            "hypot(b1, b2) AS amplitude",
            "sqrt(abs(yy - b0 * xy0 - b1 * xy1 - b2 * xy2)) AS rmse",
        )
    )


def _determinant(matrix: list[list[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def prepare_daily_inputs(readings: DataFrame) -> DataFrame:
    """Select the input columns for ``aggregate_daily_levels`` from readings with a valid timestamp."""
    return filter_valid_timestamps(readings).select(
        "reading_id",
        "series_id",
        seconds_to_local_date("second").alias("local_day"),
        "level",
        is_rejected("flag").alias("rejected"),
    )


def aggregate_daily_levels(daily_inputs: DataFrame) -> DataFrame:
    """Aggregate counts and levels per series and local day from deduplicated ``prepare_daily_inputs`` rows."""
    usable_level = F.when(~F.col("rejected"), F.col("level"))
    return daily_inputs.groupBy("series_id", "local_day").agg(
        F.count("*").alias("reading_count"),
        F.count_if(F.col("level").isNull()).alias("missing_count"),
        F.count_if("rejected").alias("rejected_count"),
        F.min(usable_level).alias("min_level"),
        F.max(usable_level).alias("max_level"),
        F.avg(usable_level).alias("mean_level"),
    )
