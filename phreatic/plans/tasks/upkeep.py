"""Maintenance jobs for the delivery log. Changes are applied to the workspace's copy of ``upload_tasks``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.functions.json import get_json_string
from phreatic.operators import deliveries, task_log, validation
from phreatic.operators.faults import split_by_validity
from phreatic.operators.relational import (
    with_columns_evaluated_once,
    filter_records,
    with_parsed_json,
)
from phreatic.plans.common import quarantine_rejected
from phreatic.plans.levels.queue import LevelQueue
from phreatic.schemas.documents import ENVELOPE, TASK_METADATA
from phreatic.schemas.model import to_camel_case
from phreatic.workspace import Workspace

__all__ = ["export_task_outbox", "purge_invalid_tasks", "repair_failed_tasks"]


def repair_failed_tasks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair failed tasks based on the registry's error message, and return each task's resulting state."""
    workspace = Workspace(spark, data_dir, out_dir)
    delivery_log = workspace.working_copy("upload_tasks")
    failed_tasks = filter_records(delivery_log.read(), status="FAILED")
    repairs = workspace.publish("task_repairs", task_log.repair_tasks(failed_tasks))
    delivery_log.update(repairs.filter(task_log.was_repaired()))
    return with_parsed_json(
        repairs, meta="metadata", document="sourcedocument_data"
    ).select(
        "uuid",
        "order_fixed",
        "date_fixed",
        "closed",
        "status",
        "progress",
        "log",
        "request_type",
        get_json_string("meta", "correctionReason").alias("correction_reason"),
        get_json_string("document", "eventDate").alias("event_date"),
        "metadata",
        "sourcedocument_data",
    )


def purge_invalid_tasks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete tasks that are stuck on an invalid document, and return the remaining tasks.

    Their UUIDs are first exported to ``purged_tasks`` as an audit trail. The deletes are then recorded as
    tombstones, so the log still picks up newer exports but excludes these tasks from each. No other tasks are
    written, so the cost scales with the number of deletes. The workspace's purged level tasks are marked as failed,
    so the next delivery requeues their readings.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    delivery_log = workspace.working_copy("upload_tasks")
    stuck_tasks = delivery_log.read().filter(task_log.is_stuck())
    workspace.export("purged_tasks", stuck_tasks.select("uuid"))
    LevelQueue(workspace).note_logged(
        deliveries.attempts(stuck_tasks).withColumn("status", F.lit("FAILED"))
    )
    delivery_log.remove(stuck_tasks)
    return delivery_log.read().select(
        "uuid", "registration_type", "status", "log", "bro_id", "updated_at"
    )


def export_task_outbox(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the logged tasks to the ``replay`` outbox as ready-to-send payloads, and return the active ones.

    Tasks with an invalid envelope are quarantined. The replay outbox is separate from the main outbox
    because most of its tasks have already been sent. A task repaired since an earlier run supersedes its
    old payload, and a task no longer in the log is retracted.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    validation_result = split_by_validity(
        validation.validate_envelopes(workspace.table("upload_tasks"))
    )
    outbox = workspace.outbox("replay")
    outbox.queue(
        validation.logged_tasks_to_outbox_rows(
            quarantine_rejected(workspace, "task_envelopes", validation_result)
        ),
        "replay",
        complete=True,
    )

    metadata_ddl = ", ".join(
        f"{to_camel_case(name)}: string" for name in TASK_METADATA.fields
    )
    envelope_ddl = ", ".join(f"{name} string" for name in ENVELOPE.fields)
    parsed_tasks = with_columns_evaluated_once(
        outbox.live(),
        task=F.from_json("payload", f"{envelope_ddl}, metadata struct<{metadata_ddl}>"),
    )
    return parsed_tasks.select(
        F.col("target").alias("uuid"),
        *(f"task.{name}" for name in ENVELOPE.fields),
        *(
            F.col(f"task.metadata.{to_camel_case(name)}").alias(name)
            for name in TASK_METADATA.fields
        ),
        "payload",
    )
