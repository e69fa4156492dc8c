"""Schedule outbox tasks in waves, and identify the folders that can be archived.

Both jobs read the ``outbox_entries`` table, or the workspace's outbox if ``own_outbox`` is set, and modify neither.
``answers`` is a Parquet table of responses (``task_id``, ``status``); if omitted, the delivery log is used instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.operators import sending, task_log
from phreatic.operators.relational import join_lookup, union_all
from phreatic.plans.common import read_responses, run_concurrently
from phreatic.plans.levels.queue import LevelQueue
from phreatic.sources.stored import AppendOnlyTable
from phreatic.workspace import Workspace

__all__ = ["expire_sent_tasks", "schedule_unsent_tasks"]

_LINK_COLUMNS = ["entry_id", "folder", "task_uuid", "supersedes", "after_task_uuid"]
_LINK_SCHEMA = """link_id string, entry_id bigint, folder string, task_uuid string, supersedes array<string>,
    after_task_uuid string"""


def expire_sent_tasks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    answers: str | None = None,
    own_outbox: bool = False,
) -> DataFrame:
    """List the outbox folders whose tasks are all accepted or superseded in the ``expired_folders`` export.

    Returns every folder with its counts. The ``supersedes`` links of entries in expired folders are saved first,
    so that archiving a folder does not make superseded tasks pending again.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    entries, states, _ = _read_outbox(workspace, answers, own_outbox)
    folders = workspace.publish(
        "outbox_folders", sending.summarize_folder_states(entries, states)
    )
    expired_folders = folders.filter("expired").select("folder")
    expired_entries = join_lookup(entries, expired_folders, "folder", "left_semi")
    _archived(workspace).add(
        expired_entries.select(
            F.concat_ws(":", "entry_id", "task_uuid").alias("link_id"), *_LINK_COLUMNS
        )
    )
    if own_outbox:
        workspace.outbox().prepare_archiving(
            expired_entries.selectExpr("task_uuid AS task_id")
        )
    workspace.export("expired_folders", expired_folders)
    return folders


def schedule_unsent_tasks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    answers: str | None = None,
    own_outbox: bool = False,
) -> DataFrame:
    """Schedule the unsent outbox tasks in waves, and return each with its verdict.

    Unblocked tasks are exported to ``send_list``: wave 0 can be sent now, and each later wave once the previous one is
    accepted. Tasks blocked by a failed or unknown task, or in a dependency cycle, are exported to ``stuck_tasks``.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    entries, states, responses = _read_outbox(workspace, answers, own_outbox)
    tasks_in_outbox = join_lookup(
        sending.schedule_tasks(states, responses),
        entries.select("task_uuid").distinct(),
        "task_uuid",
        "left_semi",
    )
    plan = workspace.publish("send_plan", tasks_in_outbox)
    run_concurrently(
        workspace,
        lambda: workspace.export(
            "send_list",
            plan.filter("verdict = 'clear'").select("wave", "task_uuid", "folder"),
        ),
        lambda: workspace.export(
            "stuck_tasks", plan.filter("verdict IN ('blocked', 'cycle')")
        ),
    )
    return plan


def _read_outbox(
    workspace: Workspace, answers: str | None, own_outbox: bool
) -> tuple[DataFrame, ...]:
    """Return the current outbox entries, the states of current and archived tasks, and one response per task."""
    if answers is None:
        response_dfs = [
            workspace.table("upload_tasks").selectExpr("uuid AS task_id", "status")
        ]
    else:
        response_dfs = [read_responses(workspace, answers)]
    if own_outbox:
        # Withdrawn tasks were previously accepted and must not be resent.
        response_dfs.append(
            LevelQueue(workspace)
            .answers.read()
            .replace(task_log.WITHDRAWN, task_log.ACCEPTED_STATUSES[0], "status")
        )
    resolved_responses = task_log.resolve_status_by_precedence(
        union_all(response_dfs).withColumnRenamed("task_id", "task_uuid"), ["task_uuid"]
    )
    entries = (
        workspace.outbox().entries()
        if own_outbox
        else workspace.table("outbox_entries")
    )
    all_entries = entries.select(_LINK_COLUMNS).union(
        _archived(workspace).read().select(_LINK_COLUMNS)
    )
    return (
        entries,
        sending.derive_task_states(all_entries, resolved_responses),
        resolved_responses,
    )


def _archived(workspace: Workspace) -> AppendOnlyTable:
    return workspace.growing("expired_entries", "link_id", _LINK_SCHEMA)
