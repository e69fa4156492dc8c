"""Reconcile an outbox index with task responses to derive task states and schedule unsent tasks.

``entries`` has a row for each time a task was written to a folder. ``responses`` has one ``status`` per ``task_uuid``
that was sent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phreatic.functions.columns import first_match
from phreatic.operators.graph import find_roots
from phreatic.operators.relational import join_lookup
from phreatic.operators.task_log import ACCEPTED_STATUSES, OPEN_STATUSES
from phreatic.sources.files import materialize

TASK_STATES = ("accepted", "superseded", "due")


def derive_task_states(entries: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each task's ``state``, ``was_sent`` and ``successor``, plus the folder and predecessor of its latest entry.

    A task is superseded when an entry newer than all of its own lists it in ``supersedes``. Rewriting a task therefore
    makes it due again, and a task cannot supersede itself. The accepted state takes precedence.
    """
    latest_entry = F.max(F.struct("entry_id", "folder", "after_task_uuid")).alias(
        "last"
    )
    superseding_entries = entries.select(
        F.struct("entry_id", "task_uuid").alias("by"),
        F.explode("supersedes").alias("task_uuid"),
    )
    state = first_match(
        [
            (F.col("status").isin(*ACCEPTED_STATUSES), "accepted"),
            (F.col("by.entry_id") > F.col("last.entry_id"), "superseded"),
        ],
        "due",
    )
    return (
        entries.groupBy("task_uuid")
        .agg(latest_entry)
        .join(
            superseding_entries.groupBy("task_uuid").agg(F.max("by").alias("by")),
            "task_uuid",
            "left",
        )
        .join(responses.withColumn("sent", F.lit(True)), "task_uuid", "left")
        .select(
            "task_uuid",
            "last.folder",
            "last.after_task_uuid",
            state.alias("state"),
            F.col("sent").isNotNull().alias("was_sent"),
            F.col("by.task_uuid").alias("successor"),
        )
    )


def summarize_folder_states(entries: DataFrame, states: DataFrame) -> DataFrame:
    """Count each folder's distinct tasks by state. A folder is ``expired`` when none of its tasks are due."""
    folder_tasks = entries.groupBy("folder", "task_uuid").agg(
        F.max("queued_at").alias("queued_at")
    )
    return (
        join_lookup(folder_tasks, states.select("task_uuid", "state"), "task_uuid")
        .groupBy("folder")
        .agg(
            F.count("*").alias("task_count"),
            *(
                F.count_if(F.col("state") == state).alias(f"{state}_count")
                for state in TASK_STATES
            ),
            F.max("queued_at").alias("last_queued_at"),
        )
        .withColumn("expired", F.col("due_count") == 0)
    )


def schedule_tasks(states: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the ``verdict``, blocking task (``waits_for``) and ``wave`` for each due task that was never sent.

    An unsent task points to its predecessor, and a superseded task to its successor. The root of that chain sets the
    verdict: ``clear`` if there is none or it is accepted, ``waiting`` if it is open, ``blocked`` if it is rejected or
    unknown, and ``cycle`` if the chain never terminates. The wave is the number of other unsent tasks in the chain.
    Chains are resolved by pointer doubling, so a chain of a million tasks takes twenty iterations.
    """
    states = materialize(states)
    is_unsent = F.expr("state = 'due' AND NOT was_sent")
    edges = states.filter(is_unsent | (F.col("state") == "superseded")).select(
        F.col("task_uuid").alias("node"),
        F.when(is_unsent, F.col("after_task_uuid"))
        .otherwise(F.col("successor"))
        .alias("target"),
        is_unsent.alias("unsent"),
    )
    roots = find_roots(edges, length="unsent").withColumnRenamed("node", "task_uuid")
    unsent_tasks = states.filter(is_unsent).join(roots, "task_uuid")
    verdict = first_match(
        [
            (F.col("hops").isNull(), "cycle"),
            (
                F.col("root").isNull() | F.col("status").isin(*ACCEPTED_STATUSES),
                "clear",
            ),
            (F.col("status").isin(*OPEN_STATUSES), "waiting"),
        ],
        "blocked",
    )
    return join_lookup(
        unsent_tasks, responses.withColumnRenamed("task_uuid", "root"), "root", "left"
    ).select(
        "task_uuid",
        "folder",
        "after_task_uuid",
        verdict.alias("verdict"),
        F.when(verdict != "clear", F.col("root")).alias("waits_for"),
        (F.col("hops") - 1).alias("wave"),
    )
