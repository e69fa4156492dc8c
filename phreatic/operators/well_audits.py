"""Consistency checks within and across the worksheet, the registered wells and their tubes."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phreatic.functions.columns import first_match, is_true, array_size_or_zero
from phreatic.functions.text import drop_last_chars
from phreatic.operators.constructions import deduplicate_tubes, extract_sheet_wells
from phreatic.operators.relational import first_per_key, join_lookup
from phreatic.operators.well_events import filter_by_kind
from phreatic.schemas.documents import ELECTRODE_ROLES
from phreatic.schemas.sheets import CONSTRUCTION, WELL_COLUMNS, get_field_mapping

TOLERANCE = 0.0005
"""Comparison tolerance in metres. Positions and lengths are registered to the millimetre."""

READY_STATUS = "gebruiksklaar"
TUBE_KEY = ["gmw_bro_id", "tube_number"]

_WELL_FIELDS = ["ground_level_position", "well_construction_date"]
_TUBE_FIELDS = ["plain_tube_part_length", "screen_length", "tube_top_position"]


def _collect_findings(checks: Mapping[str, Column]) -> Column:
    """Return an array with the name of each check whose condition is true."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )


def sheet_conflicts(sheet: DataFrame) -> DataFrame:
    """Count the rows that conflict with their well's first row or duplicate a tube number, per well and column."""
    compared_columns = [
        column.name for column in WELL_COLUMNS if column.name != "putnaam"
    ]
    well_rows = sheet.select("row_no", "putnaam", *compared_columns)
    first_rows = extract_sheet_wells(well_rows).select(
        "putnaam", F.struct(*compared_columns).alias("first")
    )
    conflicting_columns = _collect_findings(
        {
            name: ~F.col(name).eqNullSafe(F.col(f"first.{name}"))
            for name in compared_columns
        }
    )
    conflicts = join_lookup(well_rows, first_rows, "putnaam").select(
        "putnaam", "row_no", F.explode(conflicting_columns).alias("column_name")
    )

    sheet_tube_key = ["putnaam", "filternummer"]
    duplicates = (
        join_lookup(
            sheet,
            sheet.groupBy(*sheet_tube_key).agg(F.min("row_no").alias("first_use")),
            sheet_tube_key,
        )
        .filter("row_no > first_use")
        .select("putnaam", "row_no", F.lit("filternummer").alias("column_name"))
    )
    return (
        conflicts.union(duplicates)
        .groupBy("putnaam", "column_name")
        .agg(
            F.count("*").alias("differing_rows"), F.min("row_no").alias("first_row_no")
        )
    )


def match_sheet(sheet: DataFrame, wells: DataFrame, tubes: DataFrame) -> DataFrame:
    """Enrich each named sheet row with its well's ``gmw_bro_id``, its tube's ``uuid`` and their registered values."""
    keyed_rows = sheet.filter(F.length("putnaam") >= 2).withColumns(
        {
            "nitg_code": drop_last_chars("putnaam", 1),
            "tube_number": F.col("filternummer"),
        }
    )
    well_lookup = wells.dropna(subset=["bro_id", "nitg_code"])
    well_lookup = well_lookup.select(
        "uuid", "nitg_code", F.col("bro_id").alias("gmw_bro_id"), *_WELL_FIELDS
    )
    matched = join_lookup(
        keyed_rows,
        first_per_key(well_lookup, ["nitg_code"], "uuid").drop("uuid"),
        "nitg_code",
        "left",
    )
    return join_lookup(
        matched,
        deduplicate_tubes(tubes.select("uuid", *TUBE_KEY, *_TUBE_FIELDS)),
        TUBE_KEY,
        "left",
    )


def sheet_registry_differences(
    sheet: DataFrame, wells: DataFrame, tubes: DataFrame
) -> DataFrame:
    """Compare sheet rows with the registry and classify each as a new well, a new tube, changed or unchanged."""
    column_by_field = get_field_mapping(CONSTRUCTION.columns)

    def has_changed(field: str) -> Column:
        registered_value = F.col(field)
        sheet_value = F.col(column_by_field[field])
        if field == "well_construction_date":
            return ~registered_value.eqNullSafe(sheet_value)
        return ~registered_value.eqNullSafe(sheet_value) & ~is_true(
            F.abs(registered_value - sheet_value) <= TOLERANCE
        )

    tube_exists = F.col("uuid").isNotNull()
    changed_fields = _collect_findings(
        {
            field: tube_exists & has_changed(field)
            for field in sorted(_WELL_FIELDS + _TUBE_FIELDS)
        }
    )
    verdict = first_match(
        [
            (F.col("gmw_bro_id").isNull(), "new_well"),
            (~tube_exists, "new_tube"),
            (F.array_size(changed_fields) > 0, "changed"),
        ],
        "same",
    )
    return match_sheet(sheet, wells, tubes).select(
        "row_no",
        "putnaam",
        F.col("gmw_bro_id").alias("bro_id"),
        verdict.alias("verdict"),
        changed_fields.alias("changed_fields"),
    )


def audit_tubes(tubes: DataFrame, wells: DataFrame) -> DataFrame:
    """Run integrity checks on tubes and return one row per tube record and ``finding``."""
    known_wells = wells.select(
        F.col("bro_id").alias("gmw_bro_id"), F.lit(True).alias("known")
    ).distinct()
    first_uuids = tubes.groupBy(*TUBE_KEY).agg(F.min("uuid").alias("first_uuid"))
    checks = {
        "unknown_well": F.col("known").isNull(),
        "no_number": F.col("tube_number").isNull(),
        "repeated_number": F.col("uuid") != F.col("first_uuid"),
        "cable_count": F.zeroifnull("number_of_geo_ohm_cables")
        != array_size_or_zero("geo_ohm_cables"),
        "empty_cable": F.exists(
            "geo_ohm_cables", lambda cable: array_size_or_zero(cable.electrodes) == 0
        ),
    }
    joined = join_lookup(
        join_lookup(tubes, known_wells, "gmw_bro_id", "left"),
        first_uuids,
        TUBE_KEY,
        "left",
    )
    return joined.select(
        "uuid", F.explode(_collect_findings(checks)).alias("finding"), *TUBE_KEY
    )


def audit_electrode_references(
    changes: DataFrame, dossiers: DataFrame, tubes: DataFrame
) -> DataFrame:
    """Check that the electrode referenced by each role in a resistance configuration exists and is ready for use."""
    electrode_key = [*TUBE_KEY, "cable_number", "electrode_number"]
    roles = [
        F.struct(
            F.lit(role).alias("electrode_role"),
            F.col(f"configuration.{role}_cable_number").alias("cable_number"),
            F.col(f"configuration.{role}_electrode_number").alias("electrode_number"),
        )
        for role in ELECTRODE_ROLES
    ]
    references = filter_by_kind(changes, "FRD_GemConfiguration").select(
        "change_id", "bro_id", F.inline(F.array(*roles))
    )
    dossier_tubes = join_lookup(
        dossiers.select("bro_id", *TUBE_KEY),
        tubes.select(TUBE_KEY).distinct(),
        TUBE_KEY,
        "left_semi",
    )
    electrodes = (
        deduplicate_tubes(tubes.select("uuid", *TUBE_KEY, "geo_ohm_cables"))
        .select(*TUBE_KEY, F.posexplode("geo_ohm_cables").alias("cable_at", "cable"))
        .select(
            "*", F.posexplode("cable.electrodes").alias("electrode_at", "electrode")
        )
        .select(
            *TUBE_KEY,
            "cable.cable_number",
            "electrode.*",
            F.struct("cable_at", "electrode_at").alias("stored_at"),
        )
    )
    verdict = first_match(
        [
            (F.col("gmw_bro_id").isNull(), "no_tube"),
            (F.col("stored_at").isNull(), "no_electrode"),
            (F.col("electrode_status") == READY_STATUS, "ok"),
        ],
        "not_ready",
    )
    keyed_references = join_lookup(references, dossier_tubes, "bro_id", "left")
    return join_lookup(
        keyed_references,
        first_per_key(electrodes, electrode_key, "stored_at"),
        electrode_key,
        "left",
    ).select(
        "change_id",
        "electrode_role",
        "bro_id",
        "cable_number",
        "electrode_number",
        verdict.alias("verdict"),
        "electrode_position",
    )
