"""Summaries of the delivery log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phreatic.functions.columns import first_match
from phreatic.functions.json import get_key_variants, get_json_string
from phreatic.functions.text import has_text, parse_list
from phreatic.operators.relational import (
    with_columns_evaluated_once,
    join_lookup,
    union_all,
    with_parsed_json,
)
from phreatic.operators.task_log import (
    ACCEPTED_STATUSES,
    OPEN_STATUSES,
    filter_additions,
    get_latest_status,
    task_creation_order,
    with_pair_count,
)

HLL_LG_CONFIG_K = 14
"""A HyperLogLog sketch with 2**14 registers has a relative error of about one percent and takes 8 kB."""


def is_delivered_addition() -> Column:
    return (F.col("status") == "COMPLETED") & (
        F.col("registration_type") == "GLD_Addition"
    )


def delivered_totals(tasks: DataFrame) -> DataFrame:
    """Return one row counting completed additions, their readings and their dossiers. Null ids count as one dossier."""
    per_dossier = (
        with_pair_count(tasks.filter(is_delivered_addition()))
        .groupBy("bro_id")
        .agg(F.count("*").alias("tasks"), F.sum("pair_count").alias("pairs"))
    )
    return per_dossier.agg(
        F.coalesce(F.sum("tasks"), F.lit(0)).alias("task_count"),
        F.coalesce(F.sum("pairs"), F.lit(0)).alias("pair_total"),
        F.count("*").alias("dossier_count"),
    )


def get_addition_sizes(tasks: DataFrame) -> DataFrame:
    """Return the ``task_uuid``, ``bro_id`` and ``pair_count`` of each addition that has a dossier id."""
    additions = with_pair_count(filter_additions(tasks).filter(has_text("bro_id")))
    return additions.selectExpr("uuid AS task_uuid", "bro_id", "pair_count")


def aggregate_confirmed_totals(
    polls: DataFrame, addition_sizes: DataFrame
) -> DataFrame:
    """Aggregate the output of ``get_addition_sizes`` per dossier, for tasks that a poll confirmed as completed.

    Each task is counted once, but every confirmation can advance ``last_confirmed``. ``polls`` may be a
    streaming DataFrame.
    """
    confirmations = (
        polls.filter("status = 'COMPLETED'")
        .drop("bro_id")
        .join(addition_sizes, "task_uuid")
    )
    deduplicated = confirmations.dropDuplicates(["task_uuid"]).select(
        "bro_id", "pair_count"
    )
    return (
        deduplicated.unionByName(
            confirmations.select("bro_id", "observed_at"), allowMissingColumns=True
        )
        .groupBy("bro_id")
        .agg(
            F.count("pair_count").alias("task_count"),
            F.sum("pair_count").alias("pair_total"),
            F.max("observed_at").alias("last_confirmed"),
        )
    )


def delivery_report(tasks: DataFrame) -> DataFrame:
    """Roll up delivery progress by owner, type and month. ``depth`` is the number of columns a row is grouped by."""
    dimensions = ["data_owner", "registration_type", "created_month"]
    status = F.col("status")
    facts = with_pair_count(tasks, is_delivered_addition()).withColumns(
        {
            "created_month": F.col("created_at")
            .cast("date")
            .cast("string")
            .substr(1, 7),
            "delivered_to": F.when(
                (status == "COMPLETED") & has_text("bro_id"), F.col("bro_id")
            ),
        }
    )
    report = facts.rollup(*dimensions).agg(
        (len(dimensions) - F.bit_count(F.grouping_id())).cast("bigint").alias("depth"),
        F.count("*").alias("task_count"),
        *(
            F.count_if(status == name.upper()).alias(name)
            for name in ("completed", "unfinished", "failed")
        ),
        F.count_if(status.isin(*OPEN_STATUSES)).alias("in_progress"),
        F.sum("pair_count").alias("pair_total"),
        F.count_distinct("delivered_to").alias("object_count"),
    )
    return report.select("depth", *report.drop("depth").columns)


def rank_failure_causes(tasks: DataFrame) -> DataFrame:
    """Mask the numbers in failed tasks' error messages and rank the resulting patterns by affected task count."""
    failed = with_columns_evaluated_once(
        tasks.filter("status = 'FAILED'"), messages=parse_list("bro_errors")
    )
    messages = F.when(F.array_size("messages") > 0, F.col("messages")).otherwise(
        F.array(F.lit("(none)"))
    )
    patterns = F.array_distinct(
        F.transform(messages, lambda message: F.regexp_replace(message, "[0-9]+", "#"))
    )
    causes = (
        failed.select(
            "uuid",
            "registration_type",
            "created_at",
            F.explode(patterns).alias("pattern"),
        )
        .groupBy("pattern")
        .agg(
            F.count("*").alias("task_count"),
            F.count_distinct("registration_type").alias("type_count"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
            F.min("uuid").alias("example_uuid"),
        )
    )
    # Rank the distinct counts to keep the unpartitioned window small: n messages yield fewer than sqrt(2n) of them.
    higher_counts_window = Window.orderBy(F.desc("task_count")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = 1 + F.coalesce(F.sum("count").over(higher_counts_window), F.lit(0))
    ranks = (
        causes.groupBy("task_count")
        .count()
        .select("task_count", rank.alias("cause_rank"))
    )
    return join_lookup(causes, ranks, "task_count").select(
        *causes.columns, "cause_rank"
    )


def find_out_of_sync_tasks(tasks: DataFrame, polls: DataFrame) -> DataFrame:
    """Reconcile the latest polls with the log, returning tasks that are missing from either, still open or mismatched.

    ``outcome_missed`` is the finding that causes duplicate deliveries: the sender stopped polling while the
    task was open, so it never marked the task's data as delivered.
    """
    polled = get_latest_status(polls).selectExpr(
        "task_uuid AS uuid", "status AS polled_status", "is_open", "last_seen"
    )
    finding = first_match(
        [
            (F.col("status").isNull(), "not_in_log"),
            (F.col("polled_status").isNull(), "never_polled"),
            (F.col("is_open") & F.col("status").isin(*OPEN_STATUSES), "still_open"),
            (F.col("is_open"), "outcome_missed"),
            (F.col("status") != F.col("polled_status"), "outcome_changed"),
        ]
    )
    out_of_sync = (
        tasks.join(polled, "uuid", "full")
        .withColumn("finding", finding)
        .dropna(subset="finding")
    )
    return out_of_sync.select(
        "uuid", "registration_type", "finding", "status", "polled_status", "last_seen"
    )


def report_event_deliveries(changes: DataFrame, tasks: DataFrame) -> DataFrame:
    """Report the delivery state of each well event in the change log: delivered, in progress, failed or not sent.

    Events are keyed by well, kind and date. Tasks are joined on the well id in their metadata,
    because the log's own ``bro_id`` is often empty for a task that has not succeeded.
    """
    event_key = ["bro_id", "kind", "event_date"]
    events = changes.filter(F.col("kind").startswith("GMW_")).dropna(
        subset="event_date"
    )
    well_tasks = tasks.filter(
        F.col("registration_type").startswith("GMW_")
        & ~F.col("request_type").eqNullSafe("delete")
    )
    attempts = (
        with_parsed_json(well_tasks, meta="metadata", document="sourcedocument_data")
        .groupBy(
            get_json_string("meta", *get_key_variants("bro_id")).alias("bro_id"),
            F.col("registration_type").alias("kind"),
            get_json_string("document", *get_key_variants("event_date")).alias(
                "event_date"
            ),
        )
        .agg(
            F.count("*").alias("attempts"),
            F.bool_or(F.col("status").isin(*ACCEPTED_STATUSES)).alias("accepted"),
            F.bool_or(F.col("status").isin(*OPEN_STATUSES)).alias("open"),
            F.max(task_creation_order())["uuid"].alias("last_task_uuid"),
        )
    )
    state = first_match(
        [
            (F.col("attempts").isNull(), "not_sent"),
            (F.col("accepted"), "delivered"),
            (F.col("open"), "in_progress"),
        ],
        "failed",
    )
    return (
        events.groupBy(event_key)
        .agg(F.min("recorded_at").alias("recorded_at"))
        .join(attempts, event_key, "left")
        .select(
            *event_key,
            "recorded_at",
            state.alias("state"),
            F.zeroifnull("attempts").alias("attempts"),
            "last_task_uuid",
        )
    )


def dossier_sketches(tasks: DataFrame) -> DataFrame:
    """Count completed additions and build a mergeable HyperLogLog sketch of their dossier ids, per owner and year."""
    return (
        tasks.filter(
            is_delivered_addition()
            & F.col("data_owner").isNotNull()
            & has_text("bro_id")
        )
        .groupBy(
            "data_owner", F.year("created_at").cast("bigint").alias("created_year")
        )
        .agg(
            F.count("*").alias("task_count"),
            F.hll_sketch_agg("bro_id", HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches of any subsets of the log to estimate distinct dossiers per owner and year, per owner, and overall."""
    aggregations = [
        F.zeroifnull(F.sum("task_count")).alias("task_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("dossier_estimate"),
    ]
    # Unlike a rollup, a global aggregation returns a row even when the input is empty.
    return union_all(
        sketches.groupBy(["data_owner", "created_year"][:depth]).agg(*aggregations)
        for depth in (2, 1, 0)
    )
