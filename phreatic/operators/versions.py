"""Task versioning and delivery ordering.

The tasks for one ``target`` form a chain of revisions. Tasks are matched on ``content_id``, so resubmitting the
active task is a no-op, while reverting to earlier content creates a new revision with a new id.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phreatic.functions.columns import deterministic_uuid
from phreatic.operators.ordering import with_group_position
from phreatic.operators.relational import join_lookup
from phreatic.sources.files import materialize

SEQUENCE_COLUMNS = ["line", "day", "serial"]
"""Tasks are partitioned by ``line`` and sent in order of ``day``, then ``serial``."""


class RevisionResult(NamedTuple):
    """The result of resolving incoming tasks against existing revisions.

    ``offered`` has, per incoming ``content_id``, the resulting active ``task_id``, an ``is_new`` flag, its
    ``revision`` and the ids it ``supersedes``. ``stale`` has the ``task_id`` and ``target`` of each active task
    that was neither resubmitted nor superseded.
    """

    offered: DataFrame
    stale: DataFrame


def resolve_task_versions(
    incoming: DataFrame, history: DataFrame, active: DataFrame
) -> RevisionResult:
    """Assign ids and revisions to incoming tasks, matching ``active`` on ``content_id`` and ``history`` on ``target``."""
    incoming = incoming.select("content_id", "target")
    active = materialize(active.select("task_id", "content_id", "target"))
    next_revisions = history.groupBy("target").agg(
        (F.max("revision") + 1).alias("revision")
    )
    revision_id = F.when(
        F.col("revision") > 0, deterministic_uuid("content_id", "revision")
    )
    versioned = materialize(
        join_lookup(
            incoming.join(active.drop("target"), "content_id", "left"),
            next_revisions,
            "target",
            "left",
        ).select(
            "content_id",
            "target",
            F.col("task_id").isNull().alias("is_new"),
            F.zeroifnull("revision").alias("revision"),
            F.coalesce("task_id", revision_id, "content_id").alias("task_id"),
        )
    )
    outdated = active.join(incoming, "content_id", "left_anti")
    # A target nearly always has one task. If it has several, only one is superseded and the rest become stale.
    revision_links = outdated.groupBy("target").agg(
        F.min("task_id").alias("earlier_id")
    )
    revision_links = revision_links.join(
        versioned.filter("is_new")
        .groupBy("target")
        .agg(F.min("task_id").alias("task_id")),
        "target",
    )
    return RevisionResult(
        versioned.drop("target").join(
            revision_links.selectExpr("task_id", "array(earlier_id) AS supersedes"),
            "task_id",
            "left",
        ),
        outdated.join(
            revision_links.selectExpr("earlier_id AS task_id"), "task_id", "left_anti"
        ).select("task_id", "target"),
    )


def sequence_tasks(tasks: DataFrame) -> DataFrame:
    """Return each task's zero-based ``position`` within its ``line``, and its predecessor's id and serial.

    Tasks with a null in any of the ``SEQUENCE_COLUMNS`` are dropped.
    """
    sequence_keys = materialize(tasks.select("task_id", *SEQUENCE_COLUMNS).dropna())
    numbered = materialize(
        with_group_position(
            sequence_keys, SEQUENCE_COLUMNS[:1], [*SEQUENCE_COLUMNS[1:], "task_id"]
        )
    )
    predecessor_exprs = [
        "line",
        "position + 1 AS position",
        "task_id AS after_task_id",
        "serial AS after_serial",
    ]
    return numbered.join(
        numbered.selectExpr(*predecessor_exprs), ["line", "position"], "left"
    )
