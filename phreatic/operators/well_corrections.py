"""Reconcile registered wells with other sources: the construction sheet, ad hoc exports and removals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phreatic.functions.columns import is_true
from phreatic.functions.json import get_key_variants, get_json_string, to_json
from phreatic.operators.additions import due_readings
from phreatic.operators.conformance import conform_table
from phreatic.operators.constructions import (
    MIN_LENGTH,
    rebuild_constructions,
    deduplicate_wells,
)
from phreatic.operators.faults import ValidationResult
from phreatic.operators.networks import POINT_ENDED
from phreatic.operators.relational import (
    first_per_key,
    join_lookup,
    filter_records,
    union_all,
)
from phreatic.operators.well_audits import TOLERANCE, match_sheet
from phreatic.schemas.model import Record
from phreatic.schemas.sheets import CONSTRUCTION, get_field_mapping
from phreatic.sources.files import materialize

DOSSIER_CLOSED = "GLD_Closure"

_LENGTH_FIELDS = ("plain_tube_part_length", "screen_length")


def build_sheet_corrections(
    sheet: DataFrame, wells: DataFrame, tubes: DataFrame
) -> ValidationResult:
    """Return the ``corrections`` for each well that the sheet changes, with the corrected ``document`` if it is valid.

    The ground level comes from a well's first matching row; the top position and lengths come from each tube's first.
    """
    matched = match_sheet(sheet, wells, tubes).dropna(subset="uuid")
    sheet_rows = materialize(
        matched.selectExpr(*CONSTRUCTION.names, "gmw_bro_id AS bro_id", "uuid")
    )
    wells = _apply_sheet_values(
        deduplicate_wells(wells), sheet_rows, "bro_id", ["ground_level_position"]
    )
    tubes = _apply_sheet_values(
        tubes, sheet_rows, "uuid", [*_LENGTH_FIELDS, "tube_top_position"]
    )
    changes = union_all(
        [
            tubes.select(
                F.col("gmw_bro_id").alias("bro_id"),
                "tube_number",
                F.inline("corrections"),
            ),
            wells.select("bro_id", F.inline("corrections")),
        ]
    )
    sorted_changes = F.sort_array(
        F.collect_list(F.struct(*changes.drop("bro_id").columns))
    )
    well_corrections = materialize(
        changes.groupBy("bro_id").agg(sorted_changes.alias("corrections"))
    )
    valid, rejected = rebuild_constructions(
        wells.join(well_corrections, "bro_id", "left_semi"), tubes
    )
    return ValidationResult(well_corrections.join(valid, "bro_id", "left"), rejected)


def _apply_sheet_values(
    records: DataFrame, sheet_rows: DataFrame, join_key: str, fields: Sequence[str]
) -> DataFrame:
    """Update ``fields`` from each record's first matching sheet row and list the changes in ``corrections``."""
    column_by_field = {
        field: get_field_mapping(CONSTRUCTION.columns)[field] for field in fields
    }
    first_rows = first_per_key(
        sheet_rows.select(join_key, "row_no", *column_by_field.values()),
        [join_key],
        "row_no",
    )
    updates, corrections = {}, []
    for field, sheet_column in column_by_field.items():
        new_value = (
            F.greatest(sheet_column, F.lit(MIN_LENGTH))
            if field in _LENGTH_FIELDS
            else F.col(sheet_column)
        )
        should_update = (F.abs(sheet_column) < float("inf")) & ~is_true(
            F.abs(F.col(field) - new_value) <= TOLERANCE
        )
        updates[field] = F.when(should_update, new_value).otherwise(F.col(field))
        change = F.struct(
            F.lit(field).alias("field_name"),
            F.col(field).alias("old_value"),
            new_value.alias("new_value"),
        )
        corrections.append(F.when(should_update, change))
    joined = records.join(first_rows, join_key, "left")
    return joined.withColumns(
        updates | {"corrections": F.array_compact(F.array(*corrections))}
    ).select(*records.columns, "corrections")


def conform_exports(
    exports: Sequence[DataFrame], schema: Record, well_id_column: str
) -> ValidationResult:
    """Apply ``conform_table`` to several exports of one table, whose column naming may differ, and union the results.

    Rejected rows contain the ``uuid``, the ``well_id_column``, the source ``record`` as JSON and the ``faults``.
    """

    def format_rejected(rejected: DataFrame) -> DataFrame:
        source_row = F.struct("*").dropFields("faults")
        serialized = rejected.select(
            F.to_variant_object(source_row).alias("parsed"),
            to_json(source_row).alias("record"),
            "faults",
        )
        return serialized.select(
            *(
                get_json_string("parsed", *get_key_variants(name)).alias(name)
                for name in ("uuid", well_id_column)
            ),
            "record",
            "faults",
        )

    results = [conform_table(export, schema) for export in exports]
    return ValidationResult(
        union_all(valid for valid, _ in results),
        union_all(format_rejected(rejected) for _, rejected in results),
    )


def plan_retirements(
    well_states: DataFrame,
    dossiers: DataFrame,
    periods: DataFrame,
    readings: DataFrame,
    routes: DataFrame,
) -> DataFrame:
    """Plan the closure of open groundwater level dossiers and measuring points for wells with a ``removed_on`` date.

    The end date is clamped so that it never precedes the start date. A dossier that still has ``due_readings``
    is marked ``held``, since a closed dossier would reject them.
    """
    removed_wells = well_states.selectExpr(
        "bro_id AS gmw_bro_id", "removed_on"
    ).dropna()
    tube_key = ["gmw_bro_id", "tube_number"]
    open_records = union_all(
        [
            periods.filter("valid_to IS NULL").selectExpr(
                f"'{POINT_ENDED}' AS registration_type",
                "network_id AS bro_id",
                "measuring_point_code",
                *tube_key,
                "valid_from",
            ),
            filter_records(dossiers, bro_domain="GLD")
            .filter("closed_on IS NULL")
            .selectExpr(
                f"'{DOSSIER_CLOSED}' AS registration_type",
                "bro_id",
                *tube_key,
                "date(registered_at) AS valid_from",
            ),
        ]
    )
    retirements = materialize(join_lookup(open_records, removed_wells, "gmw_bro_id"))
    dossier_closures = filter_records(
        retirements, registration_type=DOSSIER_CLOSED
    ).select("registration_type", "bro_id")
    due_counts = (
        due_readings(readings, join_lookup(routes, dossier_closures, "bro_id"))
        .groupBy("registration_type", "bro_id")
        .agg(F.count_distinct("reading_id").alias("due_readings"))
    )
    return join_lookup(
        retirements, due_counts, ["registration_type", "bro_id"], "left"
    ).selectExpr(
        "registration_type",
        "bro_id",
        "measuring_point_code",
        *tube_key,
        "removed_on",
        "string(greatest(removed_on, valid_from)) AS event_date",
        "zeroifnull(due_readings) AS due_readings",
        "if(due_readings > 0, 'held', 'ready') AS outcome",
    )
