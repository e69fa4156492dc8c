"""Extract dossiers, limits and measurement procedures from the series store's free-form metadata."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phreatic.functions.columns import first_match, is_true
from phreatic.functions.json import get_json_double, get_json_string, get_json_value
from phreatic.functions.times import parse_utc_seconds
from phreatic.operators.relational import (
    with_columns_evaluated_once,
    first_per_key,
    join_lookup,
    with_parsed_json,
)

# The series store's two types of level series, and the registry's observation type for each.
HAND_SERIES, SENSOR_SERIES = 28, 911
CONTROL_MEASUREMENT = "controlemeting"
REGULAR_MEASUREMENT = "reguliereMeting"
OBSERVATION_TYPES = {
    HAND_SERIES: CONTROL_MEASUREMENT,
    SENSOR_SERIES: REGULAR_MEASUREMENT,
}

DOSSIER_KEY = "broid_gld_imbro"
"""Key under ``bro`` in a location's metadata that identifies the target dossier for its readings."""

OPEN_END_TIMESTAMP = "5000-01-01T00:00:00Z"

# Maps each document field to its procedure key in the series store.
METHOD_KEYS = {
    "observation_type": "observationtype",
    "process_reference": "processreference",
    "evaluation_procedure": "evaluationprocedure",
    "measurement_instrument_type": "measurementinstrumenttype",
    "air_pressure_compensation_type": "airpressurecompensationtype",
}


def is_level_series() -> Column:
    return F.col("observation_type").isin(*OBSERVATION_TYPES)


def location_limits(locations: DataFrame) -> DataFrame:
    """Return the locations that reference a dossier, with its ``bro_id`` and their tube limits."""
    parsed = with_parsed_json(locations, parsed="extra_metadata")
    return parsed.select(
        "uuid",
        "code",
        get_json_string("parsed", f"bro.{DOSSIER_KEY}").alias("bro_id"),
        get_json_double("parsed", "bro.temporal_data[0].referenceLevel").alias(
            "upper_limit"
        ),
        get_json_double("parsed", "bro.filterBottomDepth").alias("lower_limit"),
    ).dropna(subset="bro_id")


def get_series_limits(series: DataFrame, locations: DataFrame) -> DataFrame:
    """Look up each series' ``bro_id`` and limits from the first location that matches its code and has a dossier."""
    limits_by_code = first_per_key(location_limits(locations), ["code"], "uuid").drop(
        "uuid"
    )
    series_codes = series.select("series_id", F.col("location_code").alias("code"))
    return join_lookup(series_codes, limits_by_code, "code").drop("code")


def procedure_intervals(series: DataFrame) -> DataFrame:
    """Return one row per procedure with parseable bounds, adding them as ``from_second`` and ``to_second``.

    A procedure is identified by its position in the series' list. Overlapping and duplicate intervals are kept.
    """
    parsed = with_parsed_json(series, parsed="extra_metadata")
    procedures_json = get_json_value("parsed", "bro.procedure")
    procedures = parsed.select(
        "series_id",
        F.posexplode(
            F.coalesce(
                procedures_json.try_cast("array<variant>"), F.array(procedures_json)
            )
        ).alias("position", "item"),
    )
    end = get_json_value("item", "eind")
    is_open_ended = (
        end.isNull()
        | F.is_variant_null(end)
        | is_true(get_json_string("item", "eind") == "None")
    )
    intervals = procedures.select(
        "series_id",
        F.col("position").cast("bigint").alias("procedure_no"),
        get_json_string("item", "start").alias("valid_from"),
        F.when(is_open_ended, OPEN_END_TIMESTAMP)
        .otherwise(get_json_string("item", "eind"))
        .alias("valid_to"),
        is_open_ended.alias("open_ended"),
        *(
            get_json_string("item", key).alias(name)
            for name, key in METHOD_KEYS.items()
        ),
    )
    parsed_intervals = with_columns_evaluated_once(
        intervals,
        from_second=parse_utc_seconds("valid_from"),
        to_second=parse_utc_seconds("valid_to"),
    )
    return parsed_intervals.dropna(subset=["from_second", "to_second"])


def series_eligibility(locations: DataFrame, series: DataFrame) -> DataFrame:
    """Return a ``verdict`` for each location and level series type: deliverable, or the reason it is not."""
    location_series_types = with_parsed_json(locations, parsed="extra_metadata").select(
        F.col("uuid").alias("location_uuid"),
        "code",
        get_json_string("parsed", f"bro.{DOSSIER_KEY}").alias("bro_id"),
        F.explode(F.lit(list(OBSERVATION_TYPES)).cast("array<bigint>")).alias(
            "series_type"
        ),
    )
    procedure_counts = (
        procedure_intervals(series)
        .groupBy("series_id")
        .agg(F.count("*").alias("procedures"))
    )
    series_stats = _count_series_per_code(series).join(
        procedure_counts, "series_id", "left"
    )
    series_count = F.coalesce("series_count", F.lit(0))
    verdict = first_match(
        [
            (F.col("bro_id").isNull(), "no_dossier"),
            (series_count == 0, "no_series"),
            (series_count > 1, "ambiguous"),
            (F.col("procedures").isNull(), "no_procedure"),
        ],
        "deliverable",
    )
    return join_lookup(
        location_series_types, series_stats, ["code", "series_type"], "left"
    ).select(
        "location_uuid",
        "series_type",
        "bro_id",
        series_count.alias("series_count"),
        F.when(series_count == 1, F.col("series_id")).alias("series_id"),
        verdict.alias("verdict"),
    )


def build_delivery_routes(locations: DataFrame, series: DataFrame) -> DataFrame:
    """Build the routing table for readings, with one row per deliverable location, series and procedure.

    A series is deliverable only if it is the only one of its type at its location. Otherwise it is
    ambiguous which series belongs in the dossier.
    """
    unambiguous_series = (
        _count_series_per_code(series)
        .filter("series_count = 1")
        .select("code", "series_id")
    )
    procedures = unambiguous_series.join(procedure_intervals(series), "series_id")
    targets = location_limits(locations).withColumnRenamed("uuid", "location_uuid")
    return join_lookup(targets, procedures, "code").drop("code")


def _count_series_per_code(series: DataFrame) -> DataFrame:
    return (
        series.filter(is_level_series())
        .groupBy(
            F.col("location_code").alias("code"),
            F.col("observation_type").alias("series_type"),
        )
        .agg(F.count("*").alias("series_count"), F.min("series_id").alias("series_id"))
    )
