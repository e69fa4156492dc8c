"""Backfill, remap and audit the dossier ids stored in location metadata."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phreatic.functions.columns import first_match, is_true, array_size_or_zero
from phreatic.functions.json import get_json_string, get_json_bigint, patch_json
from phreatic.functions.text import has_text, location_code
from phreatic.operators.faults import make_error
from phreatic.operators.readings import filter_pending
from phreatic.operators.relational import (
    with_columns_evaluated_once,
    first_per_key,
    join_lookup,
    filter_records,
    with_parsed_json,
)
from phreatic.operators.series import DOSSIER_KEY, is_level_series
from phreatic.operators.task_log import task_creation_order
from phreatic.sources.files import materialize

# The keys under ``bro`` that hold a dossier id, and the expected quality regime for each.
IMBRO_KEY = "gldIdImbro"
IMBRO_A_KEY = "gldIdImbroA"
REGIME_BY_KEY = {DOSSIER_KEY: "IMBRO", IMBRO_KEY: "IMBRO", IMBRO_A_KEY: "IMBRO/A"}


class BackfillResult(NamedTuple):
    """The updated locations, and the input rows that reference an unknown location."""

    updated: DataFrame
    unmatched: DataFrame


def with_metadata_ids(locations: DataFrame, **keys: str) -> DataFrame:
    """Add one string column per ``name=key``, extracted from that key of the metadata's ``bro`` object."""
    parsed = with_parsed_json(locations, parsed="extra_metadata")
    return parsed.withColumns(
        {name: get_json_string("parsed", f"bro.{key}") for name, key in keys.items()}
    ).drop("parsed")


def backfill_by_code(sheet: DataFrame, locations: DataFrame) -> BackfillResult:
    """Write each ``bro_id`` in the sheet to the first location with its code, using the last row per code."""
    rows = sheet.dropna(subset="bro_id").select(
        "row_no", F.col("object_id_accountable_party").alias("code"), "bro_id"
    )
    latest_ids = rows.groupBy("code").agg(F.max_by("bro_id", "row_no").alias("bro_id"))
    targets = with_metadata_ids(
        _join_first_location(locations, latest_ids), previous_bro_id=DOSSIER_KEY
    )
    return BackfillResult(
        _set_metadata_id(targets, DOSSIER_KEY, F.col("bro_id")),
        _find_unmatched_rows(rows, locations),
    )


def report_backfill_outcomes(sheet: DataFrame, locations: DataFrame) -> DataFrame:
    """Report the ``backfill_by_code`` outcome for each ``row_no``, with its location's dossier id before and after."""
    rows = sheet.selectExpr(
        "row_no", "object_id_accountable_party AS code", "bro_id AS listed_id"
    )
    latest_rows = (
        rows.dropna()
        .groupBy("code")
        .agg(F.max(F.struct("row_no", "listed_id")).alias("winner"))
    )
    targets = with_metadata_ids(
        _join_first_location(locations, rows.select("code").distinct()),
        previous_bro_id=DOSSIER_KEY,
    )
    outcome = first_match(
        [
            (F.col("listed_id").isNull(), "no_id"),
            (F.col("uuid").isNull(), "no_location"),
            (F.col("row_no") < F.col("winner.row_no"), "overruled"),
        ],
        "noted",
    )
    return join_lookup(
        rows, targets.join(latest_rows, "code", "left"), "code", "left"
    ).select(
        "row_no",
        F.col("uuid").alias("location_uuid"),
        outcome.alias("outcome"),
        "previous_bro_id",
        F.coalesce("winner.listed_id", "previous_bro_id").alias("bro_id"),
    )


def backfill_by_regime(tasks: DataFrame, locations: DataFrame) -> BackfillResult:
    """Write the dossier id of the latest completed start registration per code and regime to that regime's key."""
    completed_tasks = filter_records(
        tasks, status="COMPLETED", registration_type="GLD_StartRegistration"
    )
    registrations = with_columns_evaluated_once(
        with_parsed_json(
            completed_tasks, document="sourcedocument_data", meta="metadata"
        ),
        code=location_code(
            get_json_string("document", "gmwBroId"),
            get_json_bigint("document", "tubeNumber"),
        ),
        key=F.when(
            get_json_string("meta", "qualityRegime") == "IMBRO", IMBRO_KEY
        ).otherwise(IMBRO_A_KEY),
    )
    registrations = materialize(
        registrations.select("uuid", "created_at", "bro_id", "code", "key").dropna(
            subset="code"
        )
    )
    keys = [IMBRO_KEY, IMBRO_A_KEY]
    # Wrapping the id in a struct distinguishes a task with a null id from a missing task.
    latest_ids = registrations.groupBy("code").agg(
        *(
            F.max_by(
                F.struct("bro_id"), F.when(F.col("key") == key, task_creation_order())
            ).alias(key)
            for key in keys
        )
    )
    updated = _join_first_location(locations, latest_ids)
    for key in keys:
        updated = _set_metadata_id(
            updated, key, F.col(f"{key}.bro_id"), only_if=F.col(key).isNotNull()
        )
    return BackfillResult(
        updated.drop(*keys), _find_unmatched_rows(registrations, locations)
    )


def remap_retired_dossiers(locations: DataFrame, chains: DataFrame) -> DataFrame:
    """Return locations referencing a retired dossier, ``repointed`` to its chain's final id unless there is a cycle."""
    locations_with_ids = with_metadata_ids(locations, previous_bro_id=DOSSIER_KEY)
    id_mapping = chains.selectExpr(
        "current_id AS previous_bro_id",
        "coalesce(final_target, current_id) AS bro_id",
        "NOT in_cycle AS repointed",
    )
    return _set_metadata_id(
        join_lookup(locations_with_ids, id_mapping, "previous_bro_id"),
        DOSSIER_KEY,
        F.col("bro_id"),
        only_if=F.col("repointed"),
    )


def audit_dossier_ids(locations: DataFrame, dossiers: DataFrame) -> DataFrame:
    """Validate each dossier id in location metadata, returning a ``verdict`` and how many locations reference it."""
    id_structs = [
        F.struct(
            F.lit(key).alias("metadata_key"),
            F.col(key).alias("bro_id"),
            F.lit(regime).alias("expected"),
        )
        for key, regime in REGIME_BY_KEY.items()
    ]
    references = (
        with_metadata_ids(locations, **{key: key for key in REGIME_BY_KEY})
        .select(
            F.col("uuid").alias("location_uuid"), "code", F.inline(F.array(*id_structs))
        )
        .filter(has_text("bro_id"))
    )
    location_counts = references.groupBy("bro_id").agg(
        F.count_distinct("location_uuid").alias("location_count")
    )
    dossier_lookup = location_counts.join(
        filter_records(dossiers, bro_domain="GLD"), "bro_id", "left"
    )
    registered_code = F.col("object_id_accountable_party")
    verdict = first_match(
        [
            (F.col("bro_domain").isNull(), "unknown"),
            (~is_true(F.col("quality_regime") == F.col("expected")), "wrong_regime"),
            (
                registered_code.isNotNull()
                & ~registered_code.eqNullSafe(F.col("code")),
                "other_object",
            ),
            (F.col("closed_on").isNotNull(), "closed"),
        ],
        "ok",
    )
    return join_lookup(references, dossier_lookup, "bro_id").select(
        "location_uuid",
        "metadata_key",
        "bro_id",
        verdict.alias("verdict"),
        "location_count",
    )


def propose_dossiers(
    locations: DataFrame, series: DataFrame, readings: DataFrame, dossiers: DataFrame
) -> DataFrame:
    """Propose an ``action`` for each code whose readings are pending because its first location has no dossier id.

    If the registry has open IMBRO dossiers for that code, the action is ``note`` and ``bro_id`` is the one
    with the most observations, with ties broken by lowest id. Otherwise the action is ``start``.
    """
    first_locations = with_metadata_ids(
        first_per_key(locations.dropna(subset="code"), ["code"], "uuid"),
        noted=DOSSIER_KEY,
    )
    without_dossier = first_locations.filter(~has_text("noted")).selectExpr(
        "uuid AS location_uuid", "code"
    )
    level_series = series.filter(is_level_series()).selectExpr(
        "series_id", "location_code AS code"
    )
    blocked_series = materialize(join_lookup(level_series, without_dossier, "code"))
    pending_counts = (
        filter_pending(readings.join(blocked_series, "series_id"))
        .groupBy("location_uuid", "code")
        .agg(F.count_distinct("reading_id").alias("waiting_readings"))
    )
    imbro_dossiers = filter_records(
        dossiers, bro_domain="GLD", quality_regime=REGIME_BY_KEY[DOSSIER_KEY]
    )
    preferred_id = F.min_by(
        "bro_id", F.struct(-array_size_or_zero("observations"), "bro_id")
    )
    candidates = (
        imbro_dossiers.filter("closed_on IS NULL")
        .groupBy(F.col("object_id_accountable_party").alias("code"))
        .agg(preferred_id.alias("bro_id"), F.count("*").alias("candidates"))
    )
    return pending_counts.join(candidates, "code", "left").select(
        *pending_counts.columns,
        F.when(F.col("bro_id").isNull(), "start").otherwise("note").alias("action"),
        "bro_id",
        F.zeroifnull("candidates").alias("candidate_count"),
    )


def _join_first_location(locations: DataFrame, rows_by_code: DataFrame) -> DataFrame:
    return first_per_key(locations.dropna(subset="code"), ["code"], "uuid").join(
        rows_by_code, "code"
    )


def _set_metadata_id(
    locations: DataFrame, key: str, bro_id: Column, only_if: Column | bool = True
) -> DataFrame:
    updated_metadata = F.when(
        F.lit(only_if), patch_json("extra_metadata", {"bro": {key: bro_id}})
    )
    patched = with_columns_evaluated_once(
        locations, patched=updated_metadata.otherwise(F.col("extra_metadata"))
    )
    return patched.withColumn("extra_metadata", F.col("patched")).drop("patched")


def _find_unmatched_rows(df: DataFrame, locations: DataFrame) -> DataFrame:
    unmatched = join_lookup(
        df, locations.select("code").distinct(), "code", "left_anti"
    )
    return unmatched.withColumn("faults", make_error("code", "unknown_location"))
