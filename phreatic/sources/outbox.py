"""Outbox for outgoing requests: stores every queued task and tracks which are still active."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from phreatic.functions.columns import deterministic_uuid
from phreatic.operators import versions
from phreatic.operators.relational import join_lookup, union_all
from phreatic.sources.files import materialize
from phreatic.sources.stored import AppendOnlyTable, VersionedTable

_CHAIN_COLUMNS = """task_id string, after_task_id string, supersedes array<string>, work string, target string,
    content_id string, revision bigint"""
_ORDER_SCHEMA = """task_id string, line string, day date, serial bigint, position bigint, after_task_id string,
    after_serial bigint"""
_SEQUENCE_SCHEMA = (
    "task_id string, after_task_id string, content_id string, serial bigint"
)


class Outbox(AppendOnlyTable):
    """An append-only task table. A task is active until another ``supersedes`` it or it is retracted.

    ``work`` is the type of work a task performs for its ``target``. Only the latest revision per work type and
    target is active. A task with an ``after_task_id`` may be sent only once that predecessor has been accepted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        partition_by: Sequence[str] = (),
    ):
        schema = StructType.fromDDL(f"{_CHAIN_COLUMNS}, {columns}")
        super().__init__(spark, path, "task_id", schema, partition_by, compact=True)
        self.retracted = AppendOnlyTable(
            spark, f"{path}_retracted", "task_id", "task_id string"
        )
        self.archived = AppendOnlyTable(
            spark, f"{path}_archived", "task_id", StructType.fromDDL(_CHAIN_COLUMNS)
        )
        self.order = VersionedTable(spark, f"{path}_order", schema=_ORDER_SCHEMA)
        self.turns = VersionedTable(spark, f"{path}_turns", schema=_SEQUENCE_SCHEMA)

    def live(self) -> DataFrame:
        """Return the active tasks, each with its current predecessor."""
        return self._in_line(self._counting(self.read()))

    def history(self) -> DataFrame:
        """Return revision and dependency metadata, without payloads, for all tasks including archived ones."""
        metadata_df = self.read().select(self.archived.schema.names)
        if not self.archived.exists():
            return metadata_df
        return metadata_df.union(
            self.archived.read().join(metadata_df, "task_id", "left_anti")
        )

    def standing(self) -> DataFrame:
        """Return the ``history`` rows that are neither superseded nor retracted."""
        return self._counting(self.history())

    def prepare_archiving(self, task_ids_df: DataFrame) -> None:
        """Persist these tasks' ``history`` so that archiving their folders does not requeue or reactivate any task."""
        self.archived.add(self.history().join(task_ids_df, "task_id", "left_semi"))

    def entries(self) -> DataFrame:
        """Return the outbox index in the ``outbox_entries`` schema, excluding retracted tasks."""
        folder = F.regexp_extract("_metadata.file_path", ".*/(version=[^/]+)/", 1)
        # Streaming batch folders have no numeric version. They supersede nothing, so they can sort first.
        return self._in_line(
            self._unretracted(self.read().withColumn("folder", folder))
        ).selectExpr(
            "zeroifnull(try_cast(substring_index(folder, '=', -1) AS bigint)) AS entry_id",
            "folder",
            "task_id AS task_uuid",
            "cast(NULL AS timestamp_ntz) AS queued_at",
            "supersedes",
            "after_task_id AS after_task_uuid",
        )

    def queue(
        self,
        tasks_df: DataFrame,
        work: str,
        reviewed: DataFrame | None = None,
        complete: bool = False,
    ) -> None:
        """Enqueue tasks with content-derived IDs as the active revision of ``work`` for their targets.

        Existing tasks for other targets stay active unless the job found them no longer needed: either their
        ``target`` is in ``reviewed``, or ``complete`` marks ``tasks_df`` as a full snapshot.
        """
        self._add_new(self._revised(tasks_df, work, reviewed, complete))

    def queue_in_order(
        self, tasks_df: DataFrame, work: str, whole_lines: bool = False
    ) -> DataFrame:
        """Enqueue tasks ordered by ``versions.SEQUENCE_COLUMNS``, each depending on the previous; return the order.

        The tasks are merged with the active tasks already sequenced, unless ``whole_lines`` marks them as complete
        sequences. The order is stored separately, so a late-arriving task is inserted without rewriting other tasks.
        """
        tasks_df = materialize(self._revised(tasks_df, work))
        sequence_keys = [tasks_df.select("task_id", *versions.SEQUENCE_COLUMNS)]
        if not whole_lines and self.order.exists():
            other_tasks_df = (
                self.standing()
                .filter(F.col("work") == work)
                .join(tasks_df, "target", "left_anti")
            )
            sequence_keys.append(
                self.order.read().join(other_tasks_df, "task_id", "left_semi")
            )
        order_df = self.order.replace(versions.sequence_tasks(union_all(sequence_keys)))
        self._add_new(
            tasks_df.drop("after_task_id").join(
                order_df.select("task_id", "after_task_id"), "task_id", "left"
            )
        )
        return order_df

    def queue_in_turn(
        self,
        tasks_df: DataFrame,
        work: str,
        work_types: Sequence[str],
        reviewed: DataFrame | None = None,
        complete: bool = False,
    ) -> None:
        """Enqueue tasks for ``work`` in a per-target FIFO sequence shared by all ``work_types``.

        New tasks are appended to the sequence, and reissued tasks keep their position.
        """
        tasks_df = materialize(self._revised(tasks_df, work, reviewed, complete))
        new_df = tasks_df.filter("is_new")
        retained_df = self.standing().filter(F.col("work").isin(*work_types))
        retained_df = retained_df.join(
            new_df.select(F.explode("supersedes").alias("task_id")),
            "task_id",
            "left_anti",
        )
        serials_df = self.turns.read().select("content_id", "serial")
        id_columns = ["task_id", "content_id", "target"]
        next_serial = serials_df.agg(F.zeroifnull(F.max("serial")) + 1).first()[0]
        sequence_keys = [
            retained_df.join(serials_df, "content_id", "left").select(
                *id_columns, F.zeroifnull("serial").alias("serial")
            ),
            new_df.select(
                *id_columns, F.lit(next_serial).cast("bigint").alias("serial")
            ),
        ]
        sequence_keys = materialize(union_all(sequence_keys))
        sequenced_df = versions.sequence_tasks(
            sequence_keys.selectExpr(
                "*", "target AS line", "date_from_unix_date(0) AS day"
            )
        )
        dependencies_df = sequenced_df.select("task_id", "after_task_id")
        order_df = self.turns.replace(
            dependencies_df.join(sequence_keys.drop("target"), "task_id")
        )
        self._add_new(
            tasks_df.drop("after_task_id").join(
                order_df.select(dependencies_df.columns), "task_id", "left"
            )
        )

    def outgoing(
        self,
        tasks_df: DataFrame,
        work: str,
        reviewed: DataFrame | None = None,
        complete: bool = False,
    ) -> DataFrame:
        """Return the ``standing`` tasks that ``queue`` would supersede or retract with these arguments."""
        active_df = self.standing().filter(F.col("work") == work)
        stale_df = active_df.join(
            tasks_df.selectExpr("task_id AS content_id"), "content_id", "left_anti"
        )
        return (
            stale_df
            if complete
            else _filter_to_evaluated_targets(stale_df, tasks_df, reviewed)
        )

    def reissue(self, tasks_df: DataFrame) -> None:
        """Supersede these active tasks with new revisions that have the given payloads and the same ``content_id``."""
        if tasks_df.isEmpty():
            return
        next_revisions_df = (
            self.history()
            .groupBy("work", "target")
            .agg((F.max("revision") + 1).alias("revision"))
        )
        reissued_df = join_lookup(
            tasks_df.drop("revision"), next_revisions_df, ["work", "target"]
        ).withColumns(
            {
                "supersedes": F.array("task_id"),
                "task_id": deterministic_uuid("content_id", "revision"),
            }
        )
        self.add(reissued_df.select(self.schema.names))

    def _revised(
        self,
        tasks_df: DataFrame,
        work: str,
        reviewed: DataFrame | None = None,
        complete: bool = False,
    ) -> DataFrame:
        """Assign final task IDs, retracting stale tasks first so that two revisions are never active at once."""
        missing_fields = (
            field for field in self.schema if field.name not in tasks_df.columns
        )
        null_columns = {
            field.name: F.lit(None).cast(field.dataType) for field in missing_fields
        }
        incoming_df = tasks_df.withColumns(
            null_columns | {"work": F.lit(work), "content_id": F.col("task_id")}
        )
        if not self.exists():
            return incoming_df.withColumns(
                {"revision": F.lit(0).cast("bigint"), "is_new": F.lit(True)}
            )
        incoming_df = materialize(incoming_df)
        is_same_work = F.col("work") == work
        versioned_df, stale_df = versions.resolve_task_versions(
            incoming_df,
            self.history().filter(is_same_work),
            self.standing().filter(is_same_work),
        )
        if not complete:
            stale_df = _filter_to_evaluated_targets(stale_df, incoming_df, reviewed)
        versioned_df = materialize(versioned_df)
        if not stale_df.isEmpty():
            self.retracted.add(stale_df.select("task_id"))
        predecessor_ids_df = versioned_df.selectExpr(
            "content_id AS after_task_id", "task_id AS awaited_id"
        )
        resolved_df = incoming_df.drop("task_id", "revision", "supersedes").join(
            versioned_df, "content_id"
        )
        resolved_df = join_lookup(
            resolved_df, predecessor_ids_df, "after_task_id", "left"
        )
        return resolved_df.withColumn(
            "after_task_id", F.coalesce("awaited_id", "after_task_id")
        ).drop("awaited_id")

    def _add_new(self, tasks_df: DataFrame) -> None:
        new_df = tasks_df.filter("is_new")
        if not self.exists() or not new_df.isEmpty():
            self.add(new_df.select(self.schema.names))

    def _counting(self, tasks_df: DataFrame) -> DataFrame:
        superseded_df = self.history().select(F.explode("supersedes").alias("task_id"))
        return self._unretracted(tasks_df).join(superseded_df, "task_id", "left_anti")

    def _unretracted(self, tasks_df: DataFrame) -> DataFrame:
        return (
            tasks_df.join(self.retracted.read(), "task_id", "left_anti")
            if self.retracted.exists()
            else tasks_df
        )

    def _in_line(self, tasks_df: DataFrame) -> DataFrame:
        order_dfs = [
            table.read() for table in (self.order, self.turns) if table.exists()
        ]
        if not order_dfs:
            return tasks_df
        dependencies_df = union_all(order_dfs).select(
            "task_id", F.struct("after_task_id").alias("in_line")
        )
        predecessor_id = F.coalesce("in_line", F.struct("after_task_id"))[
            "after_task_id"
        ]
        return (
            tasks_df.join(dependencies_df, "task_id", "left")
            .withColumn("after_task_id", predecessor_id)
            .drop("in_line")
        )


def _filter_to_evaluated_targets(
    tasks_df: DataFrame, incoming_df: DataFrame, reviewed: DataFrame | None
) -> DataFrame:
    targets_df = union_all(
        df.select("target") for df in (incoming_df, reviewed) if df is not None
    )
    return join_lookup(tasks_df, targets_df.distinct(), "target", "left_semi")
