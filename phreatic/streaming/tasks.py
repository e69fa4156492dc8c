"""Streaming jobs for delivery tasks and their status poll responses."""

from pyspark.sql import DataFrame, SparkSession

from phreatic.operators import task_log, task_reports
from phreatic.plans.levels.queue import LevelQueue
from phreatic.sources.files import FORMAT_OPTIONS, materialize
from phreatic.streaming.polls import answer_writers, status_table, status_writer
from phreatic.streaming.runner import FILES_PER_BATCH, arrivals, run, upserting
from phreatic.workspace import Workspace

__all__ = ["stream_delivered_totals", "stream_task_status", "stream_task_triage"]


def stream_task_status(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str | None = None,
    *,
    tasks_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Update the ``task_status`` table from incoming polls, which may be duplicated or arrive late.

    A final response for one of the workspace's level tasks is also written to ``task_answers``, even if the poll was
    read before the task was known. If the task is accepted, its readings are recorded in ``reading_marks`` and are not
    delivered again. If polls use the service's own UUIDs, pass the task log's landing directory as ``tasks_dir``.
    """
    workspace = Workspace(spark, out_dir=out_dir)
    queue = LevelQueue(workspace)
    polls_df = arrivals(workspace, "task_polls", landing_dir, files_per_batch)
    writers = {"task_status": status_writer(workspace, polls_df)}
    if interval is not None or queue.tasks.runs():
        writers |= answer_writers(queue, polls_df, tasks_dir)
    run(workspace, writers, interval)
    return status_table(workspace).read()


def stream_delivered_totals(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Upsert totals of delivered readings into ``dossier_totals`` as incoming polls report completed tasks."""
    workspace = Workspace(spark, data_dir, out_dir)
    addition_sizes_df = materialize(
        task_reports.get_addition_sizes(workspace.table("upload_tasks"))
    )
    totals_df = task_reports.aggregate_confirmed_totals(
        arrivals(workspace, "task_polls", landing_dir, files_per_batch),
        addition_sizes_df,
    )
    table = workspace.stored("dossier_totals", ["bro_id"], totals_df.schema)
    run(workspace, {"dossier_totals": upserting(totals_df, table)}, interval)
    return table.read()


def stream_task_triage(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Repair incoming tasks where possible and write them to ``queues``, partitioned by queue.

    The queues are done, waiting, purge, repaired and manual. Spark's file sink commits each batch
    exactly once, so each task is in exactly one queue, even after a restart.
    """
    workspace = Workspace(spark, out_dir=out_dir)
    triaged_df = task_log.triage_tasks(
        arrivals(workspace, "upload_tasks", landing_dir, files_per_batch)
    )
    queues_path = workspace.path("queues")
    writer = triaged_df.writeStream.format("parquet").options(
        path=queues_path, **FORMAT_OPTIONS["parquet"]
    )
    run(workspace, {"queues": writer.partitionBy("queue")}, interval)
    return (
        spark.read.schema(triaged_df.schema)
        .parquet(queues_path)
        .select("uuid", "queue", "status", "request_type")
    )
