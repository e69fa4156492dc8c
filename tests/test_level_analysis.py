"""Tests for reconciliation and analysis of groundwater level series."""

import bisect
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from phreatic.operators.hydrographs import aggregate_by_series
from phreatic.plans.levels import analysis, store
from tests.rows import (
    make_addition_task,
    timestamp_at,
    make_change,
    make_dossier,
    make_location,
    make_procedure,
    make_reading,
    make_series,
    utc_string_at,
)
from tests.support import index_by_key, records, table

HOUR, DAY = 3600, 86_400


def test_reconciliation_classifies_each_timestamp_once_using_latest_revision(
    given, run
):
    acknowledged = {"validation_code": "V"}
    given(
        locations=[make_location(), make_location("twin")],
        level_series=[make_series()],
        readings=[
            make_reading(1, 0, **acknowledged),
            make_reading(2, 1, **acknowledged),
            make_reading(3, 2, "None"),
            make_reading(4, 3),
            make_reading(5, 5, "1.5", **acknowledged),
            make_reading(6, 5, "1.6"),
        ],
        upload_tasks=[
            make_addition_task("a", (0, 9.0), (2, None), (4, 1.0), (5, 1.5)),
            make_addition_task("b", (0, "1.50")),
        ],
    )
    (counts,) = records(
        run(store.reconcile_readings_with_deliveries).drop("bro_id", "observation_type")
    )
    assert counts == dict(
        confirmed=1,
        marked_only=1,
        mark_missing=2,
        waiting=1,
        not_in_store=1,
        value_changed=1,
    )


def test_timestamp_counts_as_repeated_only_if_delivered_by_earlier_task(given, run):
    given(
        upload_tasks=[
            make_addition_task("z", (0, 1), (0, 1), (1, 1), created_at=timestamp_at(0)),
            make_addition_task("a", (1, 2), (2, 2), created_at=timestamp_at(1)),
            make_addition_task("b", (2, 3), created_at=timestamp_at(1)),
            make_addition_task(
                "elsewhere", (0, 1), created_at=timestamp_at(2), bro_id="GLD2"
            ),
        ]
    )
    repeats_df = run(store.repeated_deliveries)
    repeats = index_by_key(
        repeats_df, "uuid", "instant_count", "repeated_count", "redundant", "first_uuid"
    )
    assert repeats == {"a": (2, 1, False, "z"), "b": (1, 1, True, "a")}


def test_detects_gaps_and_overlaps_between_procedures(given, run):
    periods = [(0, 100), (10, 20), (100, 200), (201, 300), (310, 400), (500, 450)]
    given(
        level_series=[
            make_series(
                procedures=[
                    make_procedure(utc_string_at(start), utc_string_at(end))
                    for start, end in periods
                ]
            )
        ],
        readings=[
            make_reading(1, 100),
            make_reading(1, 100),
            make_reading(2, 301, None),
            make_reading(3, 309),
            make_reading(4, 310),
        ],
    )
    findings_df = run(analysis.procedure_gaps_and_overlaps)
    assert index_by_key(
        findings_df, "procedure_no", "finding", "from_time", "to_time", "reading_count"
    ) == {
        1: ("overlap", utc_string_at(10), utc_string_at(20), 0),
        2: ("overlap", utc_string_at(100), utc_string_at(100), 1),
        4: ("gap", utc_string_at(301), utc_string_at(309), 2),
    }


def test_gap_detection_uses_smallest_modal_interval(given, run):
    days = [0, 1, 2, 4, 6, 9, 13, 113]
    rows = [make_reading(n, day * DAY) for n, day in enumerate(days)]
    given(
        level_series=[make_series()],
        readings=[*rows, make_reading(50, 0), make_reading(51, 11 * DAY, "None")],
    )
    gaps = index_by_key(
        run(analysis.reading_gaps), "gap_start", "gap_end", "usual_seconds", "missed"
    )
    assert gaps == {
        timestamp_at(9 * DAY): (timestamp_at(13 * DAY), DAY, 3),
        timestamp_at(13 * DAY): (timestamp_at(113 * DAY), DAY, 99),
    }


def test_manual_reading_matches_nearest_sensor_reading_preferring_earlier_time_then_latest_revision(
    given, run
):
    manual_readings = [
        make_reading(n, seconds, "2.0", series_id=28)
        for n, seconds in [(1, 0), (2, 13 * HOUR), (3, 13 * HOUR + 1)]
    ]
    sensor_readings = [
        make_reading(10, -HOUR),
        make_reading(11, -HOUR, "2.5", series_id=2),
        make_reading(12, HOUR),
        make_reading(13, 0, "None"),
    ]
    given(
        level_series=[
            make_series(),
            make_series(2),
            make_series(28, kind=28),
            make_series(29, None, 28),
        ],
        readings=[*manual_readings, *sensor_readings, make_reading(4, series_id=29)],
    )
    comparison_df = run(analysis.control_versus_sensor)
    matches = index_by_key(
        comparison_df, "reading_id", "sensor_reading_id", "seconds_apart", "difference"
    )
    assert matches == {1: (11, -HOUR, 0.5), 2: (12, -12 * HOUR, -0.5)} | dict.fromkeys(
        [3, 4], (None, None, None)
    )


def test_tube_top_as_of_reading_date_overrides_upper_limit(given, run):
    given(
        locations=[make_location()],
        level_series=[make_series()],
        dossiers=[make_dossier("GLD1")],
        change_log=[
            make_change(
                1, "GMW_Lengthening", "2024-01-16", tube_number=1, tube_top_position=3.0
            )
        ],
        readings=[
            make_reading(1, 0, "2.5"),
            make_reading(2, DAY, "2.5"),
            make_reading(3, DAY, "3.1"),
            make_reading(4, DAY, "-8.1"),
        ]
        * 2,
    )
    violations = index_by_key(
        run(analysis.readings_outside_limits),
        "reading_id",
        "side",
        "limit_value",
        "from_history",
    )
    assert violations == {
        1: ("above", 2.0, False),
        3: ("above", 3.0, True),
        4: ("below", -8.0, False),
    }


def test_aggregation_deduplicates_skewed_and_non_skewed_series(spark):
    rows = [make_reading(n, series_id=1) for n in range(30)] * 2 + [
        make_reading(100, series_id=2)
    ] * 3
    summary_df = aggregate_by_series(
        table(spark, "readings", rows),
        lambda df: df,
        F.count("*").alias("n"),
        task_rows=10,
    )
    assert index_by_key(summary_df, "series_id", "n") == {1: 30, 2: 1}


def test_approx_percentile_rank_error_is_within_one_percent(given, run):
    rng = random.Random(3)
    levels = {
        1: [f"{rng.expovariate(1):.3f}" for _ in range(60_000)],
        2: ["4.0"],
        3: ["1", "1", "2"],
    }
    rows = [
        make_reading(n * 10 + key, None, raw_value, series_id=key)
        for key in levels
        for n, raw_value in enumerate(levels[key])
    ]
    excluded_rows = [
        *rows[:5] * 3000,
        make_reading(-1, value="99", flag=6),
        make_reading(-2, value="1,5"),
        make_reading(-3, series_id=4),
    ]
    given(
        level_series=[
            make_series(1),
            make_series(2),
            make_series(3, kind=28),
            make_series(4, kind=5),
        ],
        readings=rows + excluded_rows,
    )

    summaries = records(run(analysis.approx_level_percentiles), "series_id")
    for summary, raw_values in zip(summaries, levels.values(), strict=True):
        values, n = sorted(map(float, raw_values)), len(raw_values)
        assert (summary["value_count"], summary["min_level"], summary["max_level"]) == (
            n,
            values[0],
            values[-1],
        )
        for name, quantile in {"p05": 0.05, "p50": 0.5, "p95": 0.95}.items():
            assert summary[name] in values
            assert (
                bisect.bisect_right(values, summary[name]) >= (quantile - 0.01) * n - 1
            )
            assert (
                bisect.bisect_left(values, summary[name]) <= (quantile + 0.01) * n + 1
            )


def test_seasonal_fit_matches_numpy_least_squares(given, run):
    rng = random.Random(5)
    seconds = np.array([rng.randrange(500 * DAY) for _ in range(800)])
    years = (
        seconds
        + (timestamp_at(0) - timestamp_at(0).replace(2019, 1, 1, 0)).total_seconds()
    ) / (365.25 * DAY)
    design_matrix = np.column_stack(
        [np.ones_like(years), years, np.sin(math.tau * years), np.cos(math.tau * years)]
    )
    raw_values = [
        f"{level + rng.gauss(0, 0.02):.3f}"
        for level in design_matrix @ [310.0, -0.05, 0.3, 0.4]
    ]
    rows = [
        make_reading(n, int(offset), raw_value)
        for n, (offset, raw_value) in enumerate(zip(seconds, raw_values, strict=True))
    ]
    excluded_rows = [
        *rows[:90],
        make_reading(-1, value="0", flag=7),
        make_reading(-2, value="None"),
        make_reading(-3, "noon"),
    ]
    sparse_series_rows = [
        make_reading(1000 + n, n // 2 * 9 * DAY + n % 2, series_id=2)
        for n in range(198)
    ]
    short_series_rows = [
        make_reading(2000 + n, n * DAY, series_id=3) for n in range(366)
    ]
    given(
        level_series=[make_series(1), make_series(2), make_series(3)],
        readings=rows + excluded_rows + sparse_series_rows + short_series_rows,
    )

    (_, trend, sin_coef, cos_coef), (residual_sum_squares,), *_ = np.linalg.lstsq(
        design_matrix, np.array(raw_values, dtype=float)
    )
    (fit,) = records(run(analysis.fit_seasonal_levels))
    assert tuple(fit.values()) == pytest.approx(
        (
            1,
            800,
            trend,
            math.hypot(sin_coef, cos_coef),
            (residual_sum_squares / 800) ** 0.5,
        ),
        1e-9,
    )
