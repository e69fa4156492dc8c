"""Track which readings belong to each level task, and determine what later runs need to send.

A chunk that is still pending in the outbox is not queued again, even if its chunk number changes. Any other
chunk that shares readings with earlier tasks supersedes them, and its id is derived in part from theirs.
A failed chunk is therefore retried as a new task, while reruns produce the same ids and are idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phreatic.functions.columns import is_true, deterministic_uuid
from phreatic.operators.additions import ROUTE_KEY
from phreatic.operators.relational import join_lookup
from phreatic.operators.task_log import ACCEPTED_STATUSES
from phreatic.sources.files import materialize

TASK_SCHEMA = """task_id string, run_no bigint, location_uuid string, series_id bigint, procedure_no bigint,
    chunk_no bigint, bro_id string, content_id string, pair_count bigint, first_reading_id bigint,
    last_reading_id bigint, first_time string, last_time string"""
LINK_SCHEMA = (
    "task_id string, pair_no bigint, series_id bigint, reading_id bigint, second bigint"
)

_OVERLAP_BLOCK_SIZE = 1024


def build_reading_links(chunks: DataFrame) -> DataFrame:
    """Explode each chunk into one row per pair, keeping duplicate readings."""
    zipped = F.arrays_zip("reading_ids", "seconds")
    pairs = chunks.select(
        "task_id", "series_id", F.posexplode(zipped).alias("pair_no", "pair")
    )
    return pairs.selectExpr(
        "*", "pair.reading_ids AS reading_id", "pair.seconds AS second"
    ).drop("pair")


def assign_task_ids(
    chunks: DataFrame,
    active_tasks: DataFrame,
    get_links: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Assign each chunk its final ``task_id``, an ``is_new`` flag and the ids of the tasks it ``supersedes``.

    ``active_tasks`` holds the earlier tasks that have not been superseded, with a null ``status`` while pending.
    ``get_links`` joins tasks to their readings and is called only with tasks that may be superseded.
    Accepted tasks are never superseded or queued again.
    """
    is_accepted = is_true(F.col("status").isin(*ACCEPTED_STATUSES))
    reusable_tasks = _number_duplicates(
        active_tasks.filter(F.col("status").isNull() | is_accepted), "waiting_id"
    )
    chunk_matches = materialize(
        _number_duplicates(chunks, "task_id").join(
            reusable_tasks, ["content_id", "twin_no"], "left"
        )
    )
    reused_ids = chunk_matches.select(F.col("waiting_id").alias("task_id")).dropna()
    new_chunks = chunks.join(
        chunk_matches.filter("waiting_id IS NULL"), "task_id", "left_semi"
    )
    replaceable = (
        active_tasks.filter(~is_accepted)
        .join(reused_ids, "task_id", "left_anti")
        .select("task_id", "run", *ROUTE_KEY)
    )
    earlier_links = get_links(
        materialize(
            join_lookup(
                replaceable,
                new_chunks.select(ROUTE_KEY).distinct(),
                ROUTE_KEY,
                "left_semi",
            )
        )
    )
    overlaps = (
        join_lookup(
            _collect_ids_by_block(
                new_chunks.withColumn("reading_id", F.explode("reading_ids"))
            ),
            _collect_ids_by_block(earlier_links).withColumnsRenamed(
                {"task_id": "earlier_id", "ids": "earlier_ids"}
            ),
            [*ROUTE_KEY, "block"],
        )
        .filter(F.size(F.array_intersect("ids", "earlier_ids")) > 0)
        .groupBy("task_id")
        .agg(F.sort_array(F.collect_set("earlier_id")).alias("supersedes"))
    )
    superseding_id = F.when(
        F.col("supersedes").isNotNull(), deterministic_uuid("task_id", "supersedes")
    )
    id_mapping = chunk_matches.join(overlaps, "task_id", "left").select(
        "task_id",
        "supersedes",
        F.col("waiting_id").isNull().alias("is_new"),
        F.coalesce("waiting_id", superseding_id, "task_id").alias("final_id"),
    )
    chunks_with_ids = chunks.drop("supersedes").join(materialize(id_mapping), "task_id")
    return chunks_with_ids.withColumn("task_id", F.col("final_id")).drop("final_id")


def _collect_ids_by_block(links: DataFrame) -> DataFrame:
    """Collect each task's reading ``ids`` per ``block`` of consecutive ids, to avoid shuffling the route key per id."""
    block = F.expr(f"reading_id div {_OVERLAP_BLOCK_SIZE}").alias("block")
    return links.groupBy("task_id", *ROUTE_KEY, block).agg(
        F.collect_set("reading_id").alias("ids")
    )


def _number_duplicates(tasks: DataFrame, id_alias: str) -> DataFrame:
    """Number chunks with identical content as ``twin_no``; these occur when a reading is heavily duplicated."""
    duplicate_no = F.row_number().over(
        Window.partitionBy("content_id").orderBy("chunk_no", "task_id")
    )
    return tasks.select(
        F.col("task_id").alias(id_alias), "content_id", duplicate_no.alias("twin_no")
    )
