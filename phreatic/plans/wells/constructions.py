"""Register new wells and correct registered ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.operators import constructions, well_corrections
from phreatic.operators.amendments import AMENDMENTS_SCHEMA
from phreatic.operators.envelopes import (
    DEFAULT_PARTY,
    DEFAULT_PROJECT,
    DEFAULT_REGIME,
    build_target_key,
    build_outbox_tasks,
)
from phreatic.operators.faults import make_error, has_errors, split_by_validity
from phreatic.operators.task_log import OWN_CORRECTION
from phreatic.operators.well_audits import match_sheet
from phreatic.plans.common import (
    construction_sheet,
    quarantine_rejected,
    publish_valid,
    read_worklist,
)
from phreatic.plans.wells.corrections import (
    CLEAR_CODE,
    CORRECT_MEASURES,
    MOVE_DATE,
    CorrectionQueue,
)
from phreatic.plans.wells.views import (
    component_array_columns,
    tube_array_columns,
    well_columns,
)
from phreatic.sources.files import materialize
from phreatic.workspace import Workspace

__all__ = [
    "clear_legacy_codes",
    "correct_wells_from_sheet",
    "move_construction_dates",
    "rebuild_well_constructions",
    "register_wells_from_sheet",
    "sheet_tubes",
]


def register_wells_from_sheet(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sheet: str | None = None,
    party: str = DEFAULT_PARTY,
    project_number: str = DEFAULT_PROJECT,
) -> DataFrame:
    """Queue one registration task per well from a worksheet with one row per tube, and return the wells.

    A well with a missing value is excluded entirely, and its invalid rows are quarantined.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    sheet_constructions = constructions.build_constructions_from_sheet(
        construction_sheet(workspace, sheet), party
    )
    wells = publish_valid(workspace, "sheet_constructions", sheet_constructions)
    tasks = build_outbox_tasks(
        wells,
        "GMW_Construction",
        source=["putnaam"],
        request_reference=F.col("putnaam"),
        party=party,
        project_number=project_number,
    )
    workspace.outbox().queue(tasks, "register well")
    return wells.select(
        "document.object_id_accountable_party",
        F.col("putnaam").alias("request_reference"),
        "document.nitg_code",
        *well_columns(),
        "document.number_of_monitoring_tubes",
        *tube_array_columns("cable_count", "screen_protection"),
    )


def sheet_tubes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sheet: str | None = None,
) -> DataFrame:
    """Preview the tube that each worksheet row would register, and flag whether it is complete."""
    tubes = constructions.sheet_tubes(
        construction_sheet(Workspace(spark, data_dir, out_dir), sheet)
    )
    preview = tubes.select(
        "row_no", "putnaam", "document.*", (~has_errors()).alias("valid")
    )
    return preview.drop("screen_protection", "geo_ohm_cables")


def rebuild_well_constructions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild each registered well's nested document, including electrodes, and write it to ``well_constructions``."""
    workspace = Workspace(spark, data_dir, out_dir)
    rebuilt = constructions.rebuild_constructions(
        workspace.table("wells"), workspace.table("tubes")
    )
    return publish_valid(workspace, "well_constructions", rebuilt).select(
        "bro_id",
        "document.object_id_accountable_party",
        "document.nitg_code",
        *well_columns(),
        "document.number_of_monitoring_tubes",
        *component_array_columns(),
    )


def move_construction_dates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sheet: str | None = None,
    request_reference: str = "Construction date correction",
    project_number: str = "5871",
    party: str | None = None,
) -> DataFrame:
    """Queue a move request to correct the construction date of each well in the worklist.

    Returns every listed well with its outcome; unknown and invalid wells are also quarantined. If
    ``party`` is omitted, the well's name in the sheet is used as the accountable party.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    worklist = read_worklist(workspace, "move", sheet)
    date_corrections = constructions.build_date_corrections(
        worklist, workspace.table("wells"), workspace.table("tubes")
    )
    date_corrections = workspace.publish("construction_moves", date_corrections)
    rejected = date_corrections.filter("outcome <> 'ready'").drop(
        "document", "amendments"
    )
    workspace.quarantine(
        "construction_moves",
        rejected.withColumn("faults", make_error("gmw", F.col("outcome"))),
    )

    accountable_party = F.col("well_name") if party is None else F.lit(party)
    request_options = {
        "project_number": project_number,
        "request_type": "move",
        "quality_regime": DEFAULT_REGIME,
        "correction_reason": OWN_CORRECTION,
    }
    tasks = _build_correction_tasks(
        date_corrections.filter("outcome = 'ready'"),
        "row_no",
        request_reference,
        accountable_party,
        request_options,
    )
    CorrectionQueue(workspace).add(tasks, MOVE_DATE)
    return date_corrections.select(
        "row_no",
        "bro_id",
        "outcome",
        F.col("well_name").alias("object_id_accountable_party"),
        accountable_party.alias("delivery_accountable_party"),
        F.col("new_date").alias("well_construction_date"),
        F.col("old_date").alias("date_to_be_corrected"),
        *(F.lit(value).alias(name) for name, value in request_options.items()),
        "document.nitg_code",
        "document.delivered_location",
        *component_array_columns(),
    )


def clear_legacy_codes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    party: str = DEFAULT_PARTY,
    request_reference: str = "Legacy code removal",
    project_number: str = "981",
) -> DataFrame:
    """Remove the legacy code from registered wells by queuing one replace request per well.

    Records with a legacy code whose well has no valid document are quarantined.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    validated = materialize(
        constructions.clear_legacy_codes(
            workspace.table("wells"), workspace.table("tubes")
        )
    )
    cleared_wells = quarantine_rejected(
        workspace, "legacy_codes", split_by_validity(validated)
    )
    request_options = {
        "project_number": project_number,
        "request_type": "replace",
        "quality_regime": "IMBRO/A",
        "correction_reason": "inOnderzoek",
    }
    tasks = _build_correction_tasks(
        cleared_wells, "uuid", request_reference, F.lit(party), request_options
    )
    CorrectionQueue(workspace).add(tasks, CLEAR_CODE, complete=True)
    return cleared_wells.select(
        "uuid",
        "bro_id",
        "document.object_id_accountable_party",
        "document.nitg_code",
        F.lit(party).alias("delivery_accountable_party"),
        *(F.lit(value).alias(name) for name, value in request_options.items()),
        "document.well_construction_date",
        "document.delivered_location",
        *component_array_columns(),
    )


def correct_wells_from_sheet(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sheet: str | None = None,
    party: str = DEFAULT_PARTY,
    project_number: str = DEFAULT_PROJECT,
    quality_regime: str = DEFAULT_REGIME,
    correction_reason: str = OWN_CORRECTION,
    request_reference: str = "Height and length correction",
) -> DataFrame:
    """Correct the heights and lengths of registered wells from the worksheet, with one replace request per well.

    Returns every well that the sheet corrects, with its old and new values. Records that block a correction
    from being sent are quarantined. A new request supersedes the previous one for the same well. The previous
    request is retracted if the well is still in the sheet but no longer needs a correction.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    inputs = (
        construction_sheet(workspace, sheet),
        workspace.table("wells"),
        workspace.table("tubes"),
    )
    wells = publish_valid(
        workspace,
        "sheet_corrections",
        well_corrections.build_sheet_corrections(*inputs),
    )
    request_options = {
        "project_number": project_number,
        "request_type": "replace",
        "quality_regime": quality_regime,
        "correction_reason": correction_reason,
    }
    ready_wells = wells.filter("document IS NOT NULL").withColumn(
        "amendments", F.col("corrections").cast(AMENDMENTS_SCHEMA)
    )
    tasks = _build_correction_tasks(
        ready_wells, "bro_id", request_reference, F.lit(party), request_options
    )
    sheet_targets = (
        match_sheet(*inputs)
        .selectExpr("gmw_bro_id AS bro_id")
        .select(build_target_key(["bro_id"]))
    )
    CorrectionQueue(workspace).add(tasks, CORRECT_MEASURES, reviewed=sheet_targets)
    return wells.select("*", *well_columns()).select(
        "bro_id",
        F.when(F.col("document").isNull(), "invalid_well")
        .otherwise("ready")
        .alias("outcome"),
        F.lit(request_options["request_type"]).alias("request_type"),
        "corrections",
        "document.nitg_code",
        F.when(F.col("document").isNotNull(), F.col("ground_level")).alias(
            "ground_level"
        ),
        *tube_array_columns("tube_ends"),
    )


def _build_correction_tasks(
    wells: DataFrame,
    source: str,
    request_reference: str,
    party: Column,
    request_options: dict[str, str],
) -> DataFrame:
    return build_outbox_tasks(
        wells,
        "GMW_Construction",
        source=[source],
        target=["bro_id"],
        request_reference=request_reference,
        party=party,
        bro_id=F.col("bro_id"),
        kept=["amendments"],
        **request_options,
    )
