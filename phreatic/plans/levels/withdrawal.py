"""Job that reroutes delivered readings after their location is reassigned to another dossier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.operators import additions, deliveries, locations, withdrawals
from phreatic.operators.readings import is_marked_delivered
from phreatic.operators.relational import join_lookup, union_all
from phreatic.operators.task_log import WITHDRAWN
from phreatic.plans.common import read_worklist
from phreatic.plans.levels.delivery import load_delivery_routes
from phreatic.plans.levels.logged import LoggedAdditions
from phreatic.plans.levels.queue import LevelQueue
from phreatic.sources.files import materialize
from phreatic.workspace import Workspace

__all__ = ["withdraw_misdirected_additions"]


def withdraw_misdirected_additions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sheet: str | None = None
) -> DataFrame:
    """Backfill a sheet's dossier ids, queue deletes for additions to the old dossiers, and unmark their readings.

    Returns every accepted addition to an old dossier. Additions with no readings from the reassigned location are kept,
    as they may belong to another location. Old ids come from the workspace or the export, so the backfill may already
    have run. Each step persists the state that the next would overwrite, so a rerun completes an interrupted job.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    locations_table = workspace.working_copy("locations")
    dossier_ids = read_worklist(workspace, "ids", sheet)
    updated, unmatched = locations.backfill_by_code(dossier_ids, locations_table.read())
    workspace.quarantine("dossier_ids", unmatched)
    journal = workspace.stored(
        "abandoned_dossiers", schema="code string, bro_id string"
    )
    backfills = (
        updated,
        locations.backfill_by_code(dossier_ids, locations_table.exported()).updated,
    )
    old_dossiers = journal.replace(
        union_all(
            [journal.read(), *map(withdrawals.find_reassigned_locations, backfills)]
        ).distinct()
    )
    locations_table.update(updated)

    links = deliveries.build_dossier_links(old_dossiers)
    suspect_additions = materialize(
        withdrawals.find_suspect_additions(workspace.table("upload_tasks"), links)
    )
    misrouted_table = workspace.growing(
        "withdrawn_readings",
        "uuid",
        "uuid string, reading_id bigint, was_marked boolean",
    )
    misrouted_table.add(
        withdrawals.find_misrouted_readings(
            suspect_additions,
            *map(workspace.table, ["readings", "level_series"]),
            links
        )
    )
    misrouted_readings = misrouted_table.read()
    completed_table = LoggedAdditions(workspace).withdrawn
    to_withdraw = suspect_additions.join(
        misrouted_readings.select("uuid").distinct(), "uuid"
    ).join(completed_table.read(), "uuid", "left_anti")

    workspace.outbox().queue(
        withdrawals.build_deletion_tasks(to_withdraw), "withdraw addition"
    )
    _roll_back_acceptance(
        workspace,
        to_withdraw,
        misrouted_readings.join(to_withdraw, "uuid", "left_semi")
        .select("reading_id")
        .distinct(),
    )
    completed_table.add(to_withdraw.select("uuid"))
    journal.replace(old_dossiers.limit(0))
    candidates = join_lookup(
        LevelQueue(workspace).candidates(),
        misrouted_readings.select("reading_id"),
        "reading_id",
        "left_semi",
    )
    due_readings = additions.due_readings(candidates, load_delivery_routes(workspace))
    return withdrawals.summarize_withdrawals(
        suspect_additions, misrouted_readings, due_readings
    )


def _roll_back_acceptance(
    workspace: Workspace, withdrawn_additions: DataFrame, reading_ids: DataFrame
) -> None:
    """Record the additions' tasks as withdrawn and clear their readings' delivery marks across the workspace."""

    def filter_marked_readings(df: DataFrame) -> DataFrame:
        return join_lookup(
            df.filter(is_marked_delivered()), reading_ids, "reading_id", "left_semi"
        )

    def clear_marks(df: DataFrame) -> DataFrame:
        return filter_marked_readings(df).withColumn(
            "validation_code", F.lit(None).cast("string")
        )

    queue = LevelQueue(workspace)
    readings_table = workspace.working_copy("readings")
    queue.note_logged(
        deliveries.attempts(withdrawn_additions).withColumn("status", F.lit(WITHDRAWN))
    )
    if queue.landed.exists():
        queue.landed.upsert(clear_marks(queue.landed.read()))
    queue.streamed_marks.delete(filter_marked_readings(queue.streamed_marks.read()))
    readings_table.assign(
        filter_marked_readings(readings_table.read()).select("reading_id", "time"),
        "validation_code",
        None,
    )
