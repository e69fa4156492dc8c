"""Jobs that open and close dossiers."""

from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.functions.text import format_list
from phreatic.operators import dossiers, locations, networks, task_log
from phreatic.operators.dossiers import OBJECT_ID
from phreatic.operators.envelopes import (
    DEFAULT_PARTY,
    DEFAULT_PROJECT,
    DEFAULT_REGIME,
    serialize_bare_documents,
    build_outbox_tasks,
)
from phreatic.operators.ordering import with_row_numbers
from phreatic.operators.relational import filter_records, union_all
from phreatic.plans.common import quarantine_rejected, publish_valid, read_worklist
from phreatic.schemas.documents import RESISTANCE_START
from phreatic.schemas.sheets import WORKLIST_SHEETS
from phreatic.sources.files import materialize
from phreatic.sources.sheets import read_sheet, read_sheet_headers
from phreatic.workspace import Workspace

__all__ = [
    "dossier_lifecycle_documents",
    "draft_start_worklist",
    "note_started_dossiers",
    "start_dossiers",
    "write_back_start_worklist",
]

DEFAULT_RUN_DATE = "2025-07-04"
"""Jobs never read the system clock, so reruns are deterministic. The CLI passes the current date."""


def start_dossiers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sheet: str | None = None,
    request_reference: str = "Level dossier start",
    skip_registered: bool = False,
) -> DataFrame:
    """Queue a start registration for each worklist row that lists its monitoring networks.

    A row whose object was already started is returned and queued once per earlier task, with that
    task's dossier; ``skip_registered`` excludes these rows. Malformed lists are quarantined.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    worklist = read_worklist(workspace, "start", sheet)
    tasks = workspace.table("upload_tasks")
    requests = publish_valid(
        workspace,
        "start_requests",
        dossiers.start_requests(worklist, tasks, skip_registered),
    )
    request_fields = {
        "registration_type": "GLD_StartRegistration",
        "request_type": "registration",
        "quality_regime": DEFAULT_REGIME,
    }
    outbox_tasks = build_outbox_tasks(
        requests,
        source=["row_no", "match_no"],
        target=["document.gmw_bro_id", "document.tube_number", f"document.{OBJECT_ID}"],
        request_reference=request_reference,
        party=F.col("delivery_accountable_party"),
        project_number=F.col("project_number"),
        **request_fields,
    )
    workspace.outbox().queue(outbox_tasks, "start dossier")
    return requests.select(
        "row_no",
        "match_no",
        "earlier_bro_id",
        f"document.{OBJECT_ID}",
        "document.gmw_bro_id",
        "document.tube_number",
        F.col("document.groundwater_monitoring_nets").alias("monitoring_nets"),
        "delivery_accountable_party",
        "project_number",
        *(F.lit(value).alias(name) for name, value in request_fields.items()),
    )


def write_back_start_worklist(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sheet: str | None = None,
) -> DataFrame:
    """Export the start worklist as ``<name>_v2``, with each row's assigned dossier id as ``broId``.

    If ``sheet`` is given, the export preserves all its rows, original headers and raw cell values.
    """
    assignments, _ = _export_assigned_dossiers(
        Workspace(spark, data_dir, out_dir), sheet
    )
    return assignments.select(
        "row_no", OBJECT_ID, "gmw_bro_id", "tube_number", "task_uuid", "assigned_bro_id"
    )


def note_started_dossiers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, sheet: str
) -> DataFrame:
    """Export a start sheet with the assigned dossier ids, and backfill those ids on their locations.

    Returns each row as reloaded from the exported sheet, with the owner's custom columns, its ``outcome``,
    and its location's dossier id before and after the update.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    _, export_path = _export_assigned_dossiers(workspace, sheet)
    worklist = read_worklist(workspace, "ids", export_path)
    store = workspace.working_copy("locations")
    original_locations = store.read()
    updated, unmatched = locations.backfill_by_code(worklist, original_locations)
    workspace.quarantine("dossier_ids", unmatched)
    store.update(updated)

    start_layout = WORKLIST_SHEETS["start"]
    known_columns = {
        "bro_id",
        *start_layout.names,
        *(column.header for column in start_layout.columns),
    }
    outcomes = locations.report_backfill_outcomes(worklist, original_locations)
    return outcomes.join(
        worklist.withColumnRenamed("bro_id", "assigned_bro_id"), "row_no"
    ).select(
        "row_no",
        F.lit(read_sheet_headers(spark, export_path)).alias("headers"),
        OBJECT_ID,
        *(f"`{name}`" for name in worklist.columns if name not in known_columns),
        *("assigned_bro_id", "location_uuid", "outcome", "previous_bro_id", "bro_id"),
    )


def draft_start_worklist(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: str = DEFAULT_RUN_DATE,
    project_number: int = int(DEFAULT_PROJECT),
) -> DataFrame:
    """Export a ``start`` sheet for the network tubes that have readings but no open level dossier.

    The sheet can be passed directly to ``start_dossiers``. Eligible tubes without a location are quarantined.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    periods = networks.build_membership_periods(workspace.table("change_log"))
    tubes = dossiers.unregistered_tubes(
        periods, workspace.table("dossiers"), workspace.table("locations"), run_date
    )
    tubes = publish_valid(workspace, "unregistered_tubes", tubes)
    drafts = materialize(
        dossiers.draft_start_requests(
            tubes, *map(workspace.table, ["wells", "level_series", "readings"])
        )
    )
    drafts = drafts.withColumn("project_number", F.lit(project_number).cast("bigint"))
    sheet_rows = drafts.withColumn(
        "groundwater_monitoring_nets", format_list("monitoring_nets")
    )
    sheet_rows = sheet_rows.select(
        *(
            F.col(column.name).alias(column.header)
            for column in WORKLIST_SHEETS["start"].columns
        )
    )
    workspace.export("start", with_row_numbers(sheet_rows, "gmwBroId", "tubeNumber"))
    return drafts.select(
        *(
            "gmw_bro_id",
            "tube_number",
            OBJECT_ID,
            "monitoring_nets",
            "delivery_accountable_party",
            "project_number",
        ),
        *("reading_count", "first_time", "last_time"),
    )


def dossier_lifecycle_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    party: str = DEFAULT_PARTY,
    project_number: str = DEFAULT_PROJECT,
) -> DataFrame:
    """Build a start document for every dossier and a closure document for every closed level dossier.

    Level documents are queued as tasks and resistance documents are written without an envelope.
    Start documents with a missing tube are quarantined.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    registered_dossiers = workspace.table("dossiers")
    starts = quarantine_rejected(
        workspace, "dossier_starts", dossiers.dossier_starts(registered_dossiers)
    )
    closures = dossiers.build_closure_documents(registered_dossiers)
    envelope = {
        "source": ["bro_id"],
        "request_reference": F.col("bro_id"),
        "party": party,
        "project_number": project_number,
        "quality_regime": F.coalesce("quality_regime", F.lit(DEFAULT_REGIME)),
    }
    outbox_tasks = build_outbox_tasks(
        filter_records(starts, bro_domain="GLD"), "GLD_StartRegistration", **envelope
    ).union(
        build_outbox_tasks(closures, "GLD_Closure", bro_id=F.col("bro_id"), **envelope)
    )
    workspace.outbox().queue(outbox_tasks, "dossier lifecycle")
    workspace.bare_documents().add(
        serialize_bare_documents(
            filter_records(starts, bro_domain="FRD"),
            "FRD_StartRegistration",
            RESISTANCE_START,
            ["bro_id"],
        )
    )
    return union_all(
        [
            starts.selectExpr(
                "bro_id",
                "bro_domain || '_StartRegistration' AS document_type",
                "document.*",
            ),
            closures.selectExpr(
                "bro_id", "'GLD_Closure' AS document_type", "document.*"
            ),
        ]
    )


def _export_assigned_dossiers(
    workspace: Workspace, sheet: str | None
) -> tuple[DataFrame, str]:
    """Export the sheet, and return its valid rows with their ``assigned_bro_id`` and the export directory."""
    spark = workspace.spark
    outcomes = task_log.task_outcomes(workspace.table("task_polls"))
    if sheet is None:
        worklist = read_worklist(workspace, "start", None)
        headers, rejected_dfs = worklist.columns, []
        worklist = worklist.withColumn("cells", F.struct("*"))
    else:
        validation = read_sheet(spark, sheet, WORKLIST_SHEETS["start"], keep_cells=True)
        headers, rejected_dfs = read_sheet_headers(spark, sheet), [validation.rejected]
        worklist = quarantine_rejected(workspace, "start_sheet", validation)
    assignments = materialize(
        dossiers.with_assigned_dossiers(
            worklist, workspace.table("upload_tasks"), outcomes
        )
    )
    all_rows = union_all(
        [assignments.select("row_no", "cells", "assigned_bro_id"), *rejected_dfs]
    ).orderBy("row_no")
    sheet_columns = [
        F.col("cells")[header].alias(header) for header in headers if header != "broId"
    ]
    export_name = f"{PurePosixPath(sheet or 'worklists').stem}_v2"
    return assignments, workspace.export(
        export_name,
        all_rows.select(*sheet_columns, F.col("assigned_bro_id").alias("broId")),
    )
