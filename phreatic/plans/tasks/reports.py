"""Reports on the delivery log."""

from pyspark.sql import DataFrame, SparkSession

from phreatic.operators import task_log, task_reports
from phreatic.workspace import Workspace

__all__ = [
    "approx_delivered_dossiers",
    "delivered_totals",
    "delivery_report",
    "reconcile_task_polls",
    "task_failure_causes",
    "task_outcomes",
    "track_event_deliveries",
]


def delivered_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the delivered readings, and the tasks and dossiers they belong to."""
    return task_reports.delivered_totals(
        Workspace(spark, data_dir, out_dir).table("upload_tasks")
    )


def delivery_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report progress per owner, registration type and month, with subtotals and a grand total."""
    return task_reports.delivery_report(
        Workspace(spark, data_dir, out_dir).table("upload_tasks")
    )


def task_failure_causes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group the registry's error messages by pattern to help prioritize new repair rules."""
    return task_reports.rank_failure_causes(
        Workspace(spark, data_dir, out_dir).table("upload_tasks")
    )


def task_outcomes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    wait_seconds: int = task_log.WAIT_SECONDS
) -> DataFrame:
    """Use the status history to determine each task's status when its sender stopped polling."""
    return task_log.task_outcomes(
        Workspace(spark, data_dir, out_dir).table("task_polls"), wait_seconds
    )


def reconcile_task_polls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find tasks that need polling again: still open, never polled, or with a final status the sender missed."""
    workspace = Workspace(spark, data_dir, out_dir)
    return task_reports.find_out_of_sync_tasks(
        workspace.table("upload_tasks"), workspace.table("task_polls")
    )


def track_event_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the status of each well event in the change log: delivered, in progress, failed or never sent."""
    workspace = Workspace(spark, data_dir, out_dir)
    return task_reports.report_event_deliveries(
        workspace.table("change_log"), workspace.table("upload_tasks")
    )


def approx_delivered_dossiers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct dossiers that received readings per owner and year, per owner, and overall.

    The sketches are saved to the ``dossier_sketches`` table, so ``merge_sketches`` can merge them with
    sketches from other runs without rescanning the log.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    sketches = task_reports.dossier_sketches(workspace.table("upload_tasks"))
    return task_reports.merge_sketches(workspace.publish("dossier_sketches", sketches))
