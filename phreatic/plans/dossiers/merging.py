"""Jobs that find and merge duplicate level dossiers."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.functions.json import get_json_string
from phreatic.operators import duplicates
from phreatic.operators.dossiers import parse_list_column
from phreatic.operators.relational import with_parsed_json
from phreatic.plans.common import quarantine_rejected, run_concurrently, read_worklist
from phreatic.sources.files import materialize
from phreatic.workspace import Workspace

__all__ = [
    "duplicate_dossier_groups",
    "find_duplicate_dossiers",
    "merge_dossier_chains",
    "merge_duplicate_dossiers",
    "reassign_additions",
    "resolve_dossier_chains",
]

logger = logging.getLogger(__name__)


def merge_duplicate_dossiers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sheet: str | None = None
) -> DataFrame:
    """Merge each list of duplicates into its first dossier, and return the action for each of the others.

    Tasks that move observations are queued in the outbox, and the ids to retire are exported as
    ``retired_ids``. The table ``merge_summary`` counts the dossiers moved and those skipped as empty.
    Malformed lists are quarantined.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    worklist = read_worklist(workspace, "duplicates", sheet)
    workspace.quarantine(
        "duplicate_lists", parse_list_column(worklist, "bro_ids").rejected
    )
    return _merge(workspace, duplicates.parse_merges(worklist))


def merge_dossier_chains(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sheet: str | None = None
) -> DataFrame:
    """Like ``merge_duplicate_dossiers``, but merge each dossier once, into the final surviving dossier.

    Use this when lists overlap: it never moves observations into a dossier that is itself retired.
    Dossiers whose merges form a cycle are skipped and quarantined.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    worklist = read_worklist(workspace, "duplicates", sheet)
    workspace.quarantine(
        "duplicate_lists", parse_list_column(worklist, "bro_ids").rejected
    )
    return _merge(
        workspace,
        quarantine_rejected(
            workspace, "merge_cycles", duplicates.resolve_merges(worklist)
        ),
    )


def reassign_additions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sheet: str | None = None
) -> DataFrame:
    """Queue and return the two tasks that move each addition out of a retired dossier: delete, then register."""
    workspace = Workspace(spark, data_dir, out_dir)
    tasks = workspace.table("upload_tasks")
    requested_merges = duplicates.parse_merges(
        read_worklist(workspace, "duplicates", sheet)
    )
    merges = duplicates.plan_merges(
        requested_merges, workspace.table("dossiers"), tasks
    )
    replays = materialize(duplicates.build_replay_tasks(materialize(merges), tasks))
    _queue_replays(workspace, replays)
    return with_parsed_json(replays, parsed="metadata").select(
        *duplicates.REPLAY_KEY,
        "request_type",
        "status",
        "progress",
        "log",
        "bro_id",
        "bro_delivery_url",
        "project_number",
        get_json_string("parsed", "broId").alias("metadata_bro_id"),
        get_json_string("parsed", "correctionReason").alias("correction_reason"),
        get_json_string("parsed", "requestReference").alias("request_reference"),
        "metadata",
        "sourcedocument_data",
    )


def find_duplicate_dossiers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sheet: str | None = None
) -> DataFrame:
    """Find tubes with multiple level dossiers under one regime, and export a ``duplicates`` sheet for them."""
    workspace = Workspace(spark, data_dir, out_dir)
    duplicate_dossiers = duplicates.surplus_dossiers(
        workspace.table("dossiers"), read_worklist(workspace, "duplicates", sheet)
    )
    published = workspace.publish("surplus_dossiers", duplicate_dossiers)
    workspace.export("duplicates", duplicates.build_merge_worklist(published))
    return published


def resolve_dossier_chains(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sheet: str | None = None
) -> DataFrame:
    """Resolve each chain of requested merges to its final surviving dossier, and flag cycles."""
    return duplicates.resolve_merge_chains(
        read_worklist(Workspace(spark, data_dir, out_dir), "duplicates", sheet)
    )


def duplicate_dossier_groups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sheet: str | None = None
) -> DataFrame:
    """Cluster suspected duplicate level dossiers; a cluster that spans multiple tubes is unsafe to merge."""
    workspace = Workspace(spark, data_dir, out_dir)
    return duplicates.cluster_duplicate_candidates(
        workspace.table("dossiers"), read_worklist(workspace, "duplicates", sheet)
    )


def _queue_replays(workspace: Workspace, replays: DataFrame) -> None:
    workspace.outbox().queue(
        duplicates.build_replay_outbox_rows(replays), "reassign addition"
    )


def _merge(workspace: Workspace, wanted: DataFrame) -> DataFrame:
    tasks = workspace.table("upload_tasks")
    merges = workspace.publish(
        "merges", duplicates.plan_merges(wanted, workspace.table("dossiers"), tasks)
    )
    counts = merges.agg(
        *(
            F.count_if(F.col("action") == action).alias(action)
            for action in ("moved", "skipped")
        )
    )
    *_, summary = run_concurrently(
        workspace,
        lambda: _queue_replays(workspace, duplicates.build_replay_tasks(merges, tasks)),
        lambda: workspace.export(
            "retired_ids", merges.select(F.col("current_id").alias("broId"))
        ),
        lambda: workspace.publish("merge_summary", counts).first(),
    )
    logger.info(
        "Moving %d dossiers; skipped %d that have no observations.",
        summary.moved,
        summary.skipped,
    )
    return merges
