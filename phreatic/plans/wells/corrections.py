"""Coordinate outbox writes across the well correction jobs so that corrections do not overwrite each other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phreatic.functions.columns import deterministic_uuid
from phreatic.operators import amendments
from phreatic.operators.amendments import AMENDMENTS_SCHEMA
from phreatic.operators.constructions import rebuild_constructions
from phreatic.operators.envelopes import build_target_key
from phreatic.operators.relational import join_lookup
from phreatic.plans.common import run_concurrently
from phreatic.sources.files import materialize
from phreatic.workspace import Workspace

MOVE_DATE, CLEAR_CODE, CORRECT_MEASURES = WORKS = (
    "move construction date",
    "clear legacy code",
    "correct well",
)


class CorrectionQueue:
    """Queue a well's corrections in creation order, each including the changes from earlier corrections.

    A task is identified by its content before merging, so rerunning the jobs in any order is idempotent.
    If a correction is revised or retracted before it appears in the export, later ones are reissued without it.
    """

    def __init__(self, workspace: Workspace):
        self.workspace = workspace
        self.outbox = workspace.outbox()
        schema = f"record_id string, content_id string, amendments {AMENDMENTS_SCHEMA}"
        self.records = workspace.growing("well_amendments", "record_id", schema)

    def add(
        self,
        tasks: DataFrame,
        work_type: str,
        reviewed: DataFrame | None = None,
        complete: bool = False,
    ) -> None:
        """Queue construction tasks that have an ``amendments`` column, as ``Outbox.queue`` does.

        ``work_type`` must be one of ``WORKS``.
        """
        other_corrections = self._standing_beside(work_type)
        if other_corrections is None:
            enqueue = self.outbox.queue
            run_concurrently(
                self.workspace,
                lambda: self._record(tasks),
                lambda: enqueue(tasks, work_type, reviewed, complete),
            )
            return
        tasks = materialize(tasks)
        self._record(tasks)
        self._take_back(
            materialize(self.outbox.outgoing(tasks, work_type, reviewed, complete)),
            other_corrections,
        )
        merged_tasks = amendments.amend_tasks(
            tasks, amendments.merge_amendments(self._with_amendments(other_corrections))
        )
        self.outbox.queue_in_turn(merged_tasks, work_type, WORKS, reviewed, complete)

    def _standing_beside(self, work_type: str) -> DataFrame | None:
        """Return the active corrections of other work types, or ``None`` if no merging or ordering is needed."""
        if not self.outbox.exists():
            return None
        other_corrections = materialize(
            self.outbox.standing().filter(
                F.col("work").isin(*WORKS) & (F.col("work") != work_type)
            )
        )
        return (
            None
            if other_corrections.isEmpty() and not self.outbox.turns.exists()
            else other_corrections
        )

    def _record(self, tasks: DataFrame) -> None:
        record_id = deterministic_uuid("task_id", "amendments").alias("record_id")
        self.records.add(
            tasks.select(record_id, F.col("task_id").alias("content_id"), "amendments")
        )

    def _with_amendments(self, tasks: DataFrame) -> DataFrame:
        return tasks.join(self.records.read(), "content_id")

    def _take_back(
        self, obsolete_tasks: DataFrame, other_corrections: DataFrame
    ) -> None:
        """Revert changes from ``obsolete_tasks`` that are not in the registry by reissuing the affected corrections."""
        if obsolete_tasks.isEmpty():
            return
        wells = self.workspace.table("wells").select("*", build_target_key(["bro_id"]))
        wells = join_lookup(
            wells, obsolete_tasks.select("target").distinct(), "target", "left_semi"
        ).drop("target")
        registered_wells = rebuild_constructions(
            wells, self.workspace.table("tubes")
        ).valid
        revert_amendments = amendments.build_revert_amendments(
            self._with_amendments(obsolete_tasks),
            registered_wells.select("*", build_target_key(["bro_id"])),
        )
        revert_amendments = materialize(revert_amendments)
        affected_tasks = self.outbox.read().join(
            other_corrections.join(revert_amendments, "target", "left_semi"),
            "task_id",
            "left_semi",
        )
        self.outbox.reissue(
            materialize(
                amendments.amend_tasks(affected_tasks, revert_amendments).filter(
                    "is_amended"
                )
            )
        )
