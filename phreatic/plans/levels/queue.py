"""Level delivery state tables, shared across batch runs, restarts and streaming queries."""

from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phreatic.functions.times import month_key, format_utc_time
from phreatic.operators import additions, deliveries, ledger, readings, task_log
from phreatic.operators.additions import ROUTE_KEY, SenderConfig
from phreatic.operators.relational import join_lookup, with_size_hint, union_all
from phreatic.operators.task_log import ACCEPTED_STATUSES, WITHDRAWN
from phreatic.schemas.tables import READINGS
from phreatic.sources.files import materialize
from phreatic.workspace import Workspace

RESPONSE_SCHEMA = "task_id string, run string, status string"
MARK_SCHEMA = "reading_id bigint, series_id bigint, time string, validation_code string"

_BATCH_RUN = "level-run-"
_STREAM_RUN = "level-stream-"


class LevelQueue:
    """Tracks the level tasks in a workspace's outbox, their readings and their response statuses.

    Tasks, reading links and responses are partitioned by the ``run`` that queued them; each micro-batch counts as
    a run. The link table covers every reading ever sent, so reads are pruned to the runs of the relevant tasks.
    """

    def __init__(self, workspace: Workspace):
        self.workspace = workspace
        self.outbox = workspace.outbox()
        self.tasks = workspace.by_run("level_tasks", "task_id", ledger.TASK_SCHEMA)
        self.links = workspace.by_run("task_readings", "task_id", ledger.LINK_SCHEMA)
        self.answers = workspace.stored(
            "task_answers", ["task_id", "run"], RESPONSE_SCHEMA, F.col("run")
        )
        self.streamed_marks = workspace.stored(
            "reading_marks", ["reading_id"], MARK_SCHEMA, month_key("time")
        )
        self.landed = workspace.stored(
            "landed_readings", ["reading_id"], READINGS.schema, month_key("time")
        )
        self.streamed = workspace.by_run(
            "streamed_readings", "reading_id", READINGS.schema
        )
        self.stranded = workspace.growing(
            "stranded_readings", "reading_id", READINGS.schema
        )
        self._turn = (
            Lock()
        )  # Serializes writes to these tables from concurrent streams.

    def candidates(self, keep_censored: bool = False) -> DataFrame:
        """Return the delivery candidates: exported and ``stranded`` readings, excluding those marked by a stream."""
        df = self.workspace.table("readings")
        if self.stranded.exists():
            df = df.unionByName(_find_missing_from_export(self.stranded.read(), df))
        if self.streamed_marks.exists():
            df = df.join(
                with_size_hint(self.streamed_marks.read()), "reading_id", "left_anti"
            )
        return readings.fill_nulls_as_censored(df) if keep_censored else df

    def recover_stranded(self) -> None:
        """Append the unexported readings of failed streaming tasks to ``stranded`` so they are retried.

        Only reads the micro-batches of failed tasks that have not been superseded.
        """
        if not (self.streamed.runs() and self.answers.exists()):
            return
        failed_tasks = materialize(
            self.live().filter(
                (F.col("run_no") == 0) & ~F.col("status").isin(*ACCEPTED_STATUSES)
            )
        )
        if run_ids := _collect_run_ids(failed_tasks):
            failed_readings = self.streamed.read(run_ids).join(
                self.links_of(failed_tasks), ["run", "reading_id"], "left_semi"
            )
            self.stranded.add(
                _find_missing_from_export(
                    failed_readings.drop("run").distinct(),
                    self.workspace.table("readings"),
                )
            )

    def unmarked(self, landed_readings: DataFrame) -> DataFrame:
        """Exclude readings marked by any job or stream in the workspace, scanning only the matching month partitions."""
        marks = (
            self.workspace.working_copy("readings")
            .edited(near=landed_readings)
            .filter(readings.is_marked_delivered())
        )
        if self.streamed_marks.exists():
            marks = union_all([marks, self.streamed_marks.read(near=landed_readings)])
        return landed_readings.join(with_size_hint(marks), "reading_id", "left_anti")

    def queued(self) -> DataFrame:
        """Return the recorded tasks that reached the outbox, with the ids of the tasks each one ``supersedes``."""
        outbox_tasks = self.outbox.history().selectExpr(
            "task_id", "work AS run", "supersedes"
        )
        return self.tasks.read().join(outbox_tasks, ["task_id", "run"])

    def with_answers(self) -> DataFrame:
        """Return the ``queued`` tasks with their ``status``, which is null until a response is recorded."""
        return self.queued().join(self.answers.read(), ["task_id", "run"], "left")

    def live(self) -> DataFrame:
        """Return the tasks from ``with_answers`` that have not been superseded."""
        return self.with_answers().join(self.outbox.standing(), "task_id", "left_semi")

    def links_of(self, tasks: DataFrame) -> DataFrame:
        """Join ``tasks`` to their reading links. Eagerly collects the tasks' run ids for partition pruning."""
        return self.links.read(_collect_run_ids(tasks)).join(
            tasks.drop("series_id").hint("shuffle_hash"), ["task_id", "run"]
        )

    def held_near(self, tasks: DataFrame, batch_df: DataFrame) -> DataFrame | None:
        """Return the readings a stream must exclude: those of the ``tasks`` that overlap ``batch_df`` in time."""
        time_ranges = batch_df.groupBy("series_id").agg(
            F.min("time").alias("since"), F.max("time").alias("until")
        )
        series_tasks = join_lookup(
            tasks.filter(~F.col("status").eqNullSafe(WITHDRAWN)),
            time_ranges,
            "series_id",
        )
        return self._held(
            series_tasks.filter("first_time <= until AND last_time >= since")
        )

    def held_ahead(self) -> DataFrame | None:
        """Return the readings a batch run must exclude: those of pending streaming tasks with unexported readings.

        Superseding such a task would leave its unexported readings without a task.
        """
        if not any(run_id.startswith(_STREAM_RUN) for run_id in self.tasks.runs()):
            return None
        pending_tasks = materialize(self.live().filter("run_no = 0 AND status IS NULL"))
        unexported = self.links_of(pending_tasks).join(
            self.workspace.table("readings"), "reading_id", "left_anti"
        )
        return self._held(
            pending_tasks.join(unexported.select("task_id").distinct(), "task_id")
        )

    def note_answers(self, responses: DataFrame, mark_all: bool = False) -> None:
        """Idempotently upsert the highest-precedence ``status`` for each ``task_id``.

        If ``responses`` has no ``run`` column, it is looked up and unknown tasks are ignored. Readings of accepted
        streaming tasks are added to ``streamed_marks``, since they may not be in the export yet. The same applies to
        accepted ``stranded`` readings and, with ``mark_all``, to the readings of every accepted task.
        """
        if "run" not in responses.columns:
            responses = join_lookup(
                responses, self.queued().select("task_id", "run"), "task_id"
            )
        incoming = materialize(responses.select("task_id", "run", "status").dropna())
        with self._turn:
            existing = self.answers.read(near=incoming).join(
                incoming.select("task_id").distinct(), "task_id", "left_semi"
            )
            resolved = materialize(
                task_log.resolve_status_by_precedence(
                    incoming.unionByName(existing), ["task_id", "run"]
                )
            )
            # A streaming task's marks are written before its accepted status, so duplicate responses can skip marking.
            already_marked = existing.filter(
                F.col("status").isin(*ACCEPTED_STATUSES)
                & F.col("run").startswith(_STREAM_RUN)
            )
            accepted = resolved.filter(F.col("status").isin(*ACCEPTED_STATUSES)).join(
                already_marked, ["task_id", "run"], "left_anti"
            )
            self._mark(
                accepted
                if mark_all
                else accepted.filter(F.col("run").startswith(_STREAM_RUN))
            )
            if not mark_all and self.stranded.exists():
                self._mark(
                    accepted.filter(F.col("run").startswith(_BATCH_RUN)),
                    among=self.stranded.read(),
                )
            self.answers.upsert(resolved)

    def note_logged(self, attempts: DataFrame) -> None:
        """Record logged attempts via ``note_answers``, matching them to tasks by ``observation_id``."""
        if self.tasks.runs():
            responses = deliveries.get_logged_responses(attempts, self.queued())
            self.note_answers(
                responses.join(self.answers.read(), responses.columns, "left_anti")
            )

    def keep_landed(self, batch_df: DataFrame) -> None:
        """Insert new streamed readings into ``landed``. Duplicates are ignored, so they cannot clear a delivery mark."""
        with self._turn:
            self.landed.keep_first(batch_df)

    def keep_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Save a micro-batch's undelivered readings so they can be retried if one of its tasks fails."""
        self.streamed.add(
            readings.filter_undelivered(batch_df), f"{_STREAM_RUN}{batch_id}"
        )

    def add(self, chunks: DataFrame, sender: SenderConfig) -> DataFrame:
        """Queue the valid ``chunks`` that are not already pending, and return all chunks with their final ``task_id``."""
        last_run_no = (
            self.queued().agg(F.max("run_no")).first()[0] if self.tasks.runs() else None
        )
        new_chunks = chunks
        run_no = (last_run_no or 0) + 1
        if last_run_no is not None:
            chunks = ledger.assign_task_ids(
                chunks, materialize(self.live()), self.links_of
            )
            new_chunks = chunks.filter("is_new")
        if not new_chunks.isEmpty():
            self.outbox.add(
                self._recorded(new_chunks, sender, f"{_BATCH_RUN}{run_no}", run_no)
            )
        return chunks

    def add_batch(self, chunks: DataFrame, sender: SenderConfig, batch_id: int) -> None:
        """Queue the valid ``chunks`` of a micro-batch with run number 0."""
        self.outbox.add_batch(
            self._recorded(chunks, sender, f"{_STREAM_RUN}{batch_id}", 0), batch_id
        )

    def _recorded(
        self, chunks: DataFrame, sender: SenderConfig, run_id: str, run_no: int
    ) -> DataFrame:
        """Save links and task records, then return the outbox rows. Links go first so no task is visible without them."""
        self.links.add(ledger.build_reading_links(chunks), run_id)
        self.tasks.add(chunks.withColumn("run_no", F.lit(run_no)), run_id)
        return additions.build_addition_tasks(chunks, sender).withColumn(
            "work", F.lit(run_id)
        )

    def _held(self, tasks: DataFrame) -> DataFrame | None:
        tasks = materialize(tasks)
        return (
            None
            if tasks.isEmpty()
            else self.links_of(tasks).select(*ROUTE_KEY, "bro_id", "reading_id")
        )

    def _mark(self, tasks: DataFrame, among: DataFrame | None = None) -> None:
        if tasks.isEmpty():
            return
        links = self.links_of(tasks)
        if among is not None:
            links = links.join(among, "reading_id", "left_semi")
        delivered_code = F.lit(readings.DELIVERED_CODE)
        marks = links.select(
            "reading_id",
            "series_id",
            format_utc_time("second").alias("time"),
            delivered_code.alias("validation_code"),
        )
        marks = materialize(marks, compact=True)
        self.streamed_marks.keep_first(marks)
        if self.landed.exists():
            self.landed.amend(
                marks,
                delivered_code,
                {"validation_code": F.coalesce("change", "validation_code")},
            )


def _collect_run_ids(tasks: DataFrame) -> list[str]:
    return [row.run for row in tasks.select("run").distinct().collect()]


def _find_missing_from_export(df: DataFrame, export_df: DataFrame) -> DataFrame:
    """Return the rows missing from the export. Semi-joins its ids first to avoid shuffling it for a small ``df``."""
    df = materialize(df)
    exported_ids = (
        export_df.select("reading_id").join(df, "reading_id", "left_semi").distinct()
    )
    return materialize(df.join(exported_ids, "reading_id", "left_anti"))
