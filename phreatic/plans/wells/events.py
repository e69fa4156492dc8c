"""Jobs that build documents for post-construction well events and derive the resulting well state.

The registry only accepts a well's events in date order, so each event's task depends on the task for the well's
previous event, regardless of which job queued it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.functions.times import parse_partial_date
from phreatic.operators import networks, well_corrections, well_events, well_history
from phreatic.operators.assembly import build_struct
from phreatic.operators.envelopes import (
    DEFAULT_PARTY,
    DEFAULT_PROJECT,
    build_event_tasks,
    build_target_key,
)
from phreatic.operators.relational import union_all
from phreatic.operators.well_events import (
    ELECTRODE_EVENT,
    EVENT_KEY,
    TUBE_EVENT,
    WELL_EVENT,
)
from phreatic.plans.common import quarantine_rejected, publish_valid, run_concurrently
from phreatic.plans.levels.delivery import load_delivery_routes
from phreatic.plans.levels.queue import LevelQueue
from phreatic.plans.wells.views import tube_array_columns
from phreatic.schemas.documents import DOCUMENT_SCHEMAS
from phreatic.schemas.model import TaggedUnion
from phreatic.sources.files import materialize
from phreatic.workspace import Workspace

__all__ = [
    "apply_well_changes",
    "deliver_well_events_in_order",
    "electrode_status_documents",
    "precheck_well_events",
    "retire_removed_wells",
    "tube_event_documents",
    "tube_top_history",
    "well_event_documents",
]

_WORK_TYPE = "well event"


def well_event_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    party: str = DEFAULT_PARTY,
    project_number: str = DEFAULT_PROJECT,
) -> DataFrame:
    """Queue a task for each well-level change in the change log; incomplete changes are quarantined."""
    workspace = Workspace(spark, data_dir, out_dir)
    events = quarantine_rejected(
        workspace, "well_events", well_events.well_events(workspace.table("change_log"))
    )
    workspace.outbox().queue_in_order(
        _build_sequenced_tasks(events, WELL_EVENT, party, project_number), _WORK_TYPE
    )
    return events.select(
        "change_id", "bro_id", F.col("kind").alias("registration_type"), "document.*"
    )


def tube_event_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    party: str = DEFAULT_PARTY,
    project_number: str = DEFAULT_PROJECT,
) -> DataFrame:
    """Queue tube changes as one task per well, event type and date; undated and incomplete rows are quarantined."""
    workspace = Workspace(spark, data_dir, out_dir)
    events = publish_valid(
        workspace, "tube_events", well_events.tube_events(workspace.table("change_log"))
    )
    workspace.outbox().queue_in_order(
        _build_sequenced_tasks(events, TUBE_EVENT, party, project_number), _WORK_TYPE
    )
    return events.select(
        *EVENT_KEY,
        "document.well_head_protector",
        "document.well_stability",
        "document.ground_level_stable",
        "document.ground_level_position",
        "document.ground_level_positioning_method",
        *tube_array_columns(
            "tube_screens",
            "tube_ends",
            "tube_type",
            "number_of_geo_ohm_cables",
            "cable_count",
        ),
    )


def electrode_status_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    party: str = DEFAULT_PARTY,
    project_number: str = DEFAULT_PROJECT,
) -> DataFrame:
    """Queue electrode changes as one task per well and date; undated and incomplete rows are quarantined."""
    workspace = Workspace(spark, data_dir, out_dir)
    events = publish_valid(
        workspace,
        "electrode_events",
        well_events.electrode_events(workspace.table("change_log")),
    )
    workspace.outbox().queue_in_order(
        _build_sequenced_tasks(events, ELECTRODE_EVENT, party, project_number),
        _WORK_TYPE,
    )
    return events.select("bro_id", "event_date", "document.electrodes")


def deliver_well_events_in_order(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    party: str = DEFAULT_PARTY,
    project_number: str = DEFAULT_PROJECT,
) -> DataFrame:
    """Queue each well's unregistered events of all types sequentially, ordered by logged date and then change id.

    Event dates that the registry would reject are corrected first; incomplete and undated events are quarantined.
    Returns each event with its sequence number within the well and the preceding event it depends on.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    changes = workspace.table("change_log")
    registered_events = materialize(
        well_events.get_registered_events(workspace.table("upload_tasks"))
    )
    date_bounds = materialize(
        well_events.get_date_bounds(workspace.table("wells"), registered_events)
    )
    request_columns = {
        name: F.col(name) for name in ("request_type", "correction_reason")
    }

    task_dfs, rejected_dfs = [], []
    for document_type, (valid_events, incomplete) in [
        (WELL_EVENT, well_events.well_events(changes)),
        (TUBE_EVENT, well_events.tube_events(changes)),
        (ELECTRODE_EVENT, well_events.electrode_events(changes)),
    ]:
        events, undated = well_events.prepare_events_for_delivery(
            valid_events, date_bounds, registered_events
        )
        task_dfs.append(
            _build_sequenced_tasks(
                events, document_type, party, project_number, **request_columns
            )
        )
        rejected_dfs += [incomplete, undated]
    delivery_order, _ = run_concurrently(
        workspace,
        lambda: workspace.outbox().queue_in_order(
            union_all(task_dfs), _WORK_TYPE, whole_lines=True
        ),
        lambda: workspace.quarantine("ordered_events", union_all(rejected_dfs)),
    )

    payload_schema = "request_type string, metadata struct<correctionReason string>, sourcedocument_data struct<eventDate string>"
    outbox_tasks = (
        workspace.outbox()
        .read()
        .withColumn("sent", F.from_json("payload", payload_schema))
    )
    return delivery_order.join(outbox_tasks, "task_id").selectExpr(
        "serial AS change_id",
        "line AS bro_id",
        "registration_type AS kind",
        "sent.sourcedocument_data.eventDate AS event_date",
        "position AS send_no",
        "after_serial AS after_change_id",
        "sent.request_type",
        "sent.metadata.correctionReason AS correction_reason",
    )


def precheck_well_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find events whose dates the registry would reject, before they are sent."""
    workspace = Workspace(spark, data_dir, out_dir)
    return well_history.find_misdated_events(
        workspace.table("change_log"), workspace.table("wells")
    )


def apply_well_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the change log onto the registered wells, upsert the result into ``well_states`` and return that table."""
    workspace = Workspace(spark, data_dir, out_dir)
    snapshot = well_history.build_well_snapshot(
        workspace.table("wells"), workspace.table("change_log")
    )
    state_table = workspace.stored("well_states", ["bro_id"], snapshot.schema)
    state_table.upsert(
        snapshot.subtract(state_table.read()) if state_table.exists() else snapshot
    )
    return state_table.read()


def tube_top_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each tube's top positions with their validity periods."""
    return well_history.tube_top_history(
        Workspace(spark, data_dir, out_dir).table("change_log")
    )


def retire_removed_wells(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    party: str = DEFAULT_PARTY,
    project_number: str = DEFAULT_PROJECT,
) -> DataFrame:
    """Close the open level dossiers and end the measuring points of removed wells.

    Dossiers with readings pending delivery get no task yet and are listed in ``held_dossiers``. Any closure
    queued for them by an earlier run is retracted.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    changes = workspace.table("change_log")
    retirements = well_corrections.plan_retirements(
        well_history.build_well_snapshot(workspace.table("wells"), changes),
        workspace.table("dossiers"),
        networks.build_membership_periods(changes),
        LevelQueue(workspace).candidates(),
        load_delivery_routes(workspace),
    )
    retirements = workspace.publish("retirements", retirements)
    workspace.export(
        "held_dossiers",
        retirements.filter("outcome = 'held'").select(
            "bro_id", "gmw_bro_id", "due_readings"
        ),
    )

    schema = TaggedUnion(
        "kind",
        {
            kind: DOCUMENT_SCHEMAS[kind]
            for kind in (well_corrections.DOSSIER_CLOSED, networks.POINT_ENDED)
        },
    )
    ready = retirements.filter("outcome = 'ready'").withColumnRenamed(
        "registration_type", "kind"
    )
    document = build_struct(
        schema, bro_id="gmw_bro_id", year_month=None, year=None, void_reason=None
    )
    key_columns = ["bro_id", "measuring_point_code"]
    tasks = build_event_tasks(
        ready.withColumn("document", document),
        schema,
        key_columns,
        party,
        project_number,
    )
    workspace.outbox().queue(
        tasks, "retire well", reviewed=retirements.select(build_target_key(key_columns))
    )
    return retirements


def _build_sequenced_tasks(
    events: DataFrame,
    document_type: str | TaggedUnion,
    party: str,
    project_number: str,
    **request_columns: Column,
) -> DataFrame:
    """Build one task per event, including the columns that order the tasks within each well."""
    ordering_columns = {
        "line": F.col("bro_id"),
        "day": parse_partial_date("event_date"),
        "serial": F.col("change_id"),
    }
    key_columns = ["change_id"] if document_type is WELL_EVENT else EVENT_KEY
    return build_event_tasks(
        events.withColumns(ordering_columns),
        document_type,
        key_columns,
        party,
        project_number,
        kept=list(ordering_columns),
        **request_columns,
    )
