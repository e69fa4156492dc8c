"""Withdraw additions that were delivered to a dossier their location no longer references."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phreatic.functions.columns import deterministic_uuid
from phreatic.functions.json import json_object_or_empty, patch_json
from phreatic.functions.text import has_text
from phreatic.operators import deliveries
from phreatic.operators.deliveries import MATCH_KEY
from phreatic.operators.envelopes import (
    select_outbox_columns,
    build_target_key,
    build_task_payload,
)
from phreatic.operators.readings import is_marked_delivered
from phreatic.operators.relational import join_lookup
from phreatic.operators.task_log import OWN_CORRECTION, filter_additions


def find_reassigned_locations(updated: DataFrame) -> DataFrame:
    """Return the ``code`` and previous ``bro_id`` of backfilled locations reassigned to another dossier."""
    reassigned = updated.filter(
        has_text("previous_bro_id") & has_text("bro_id")
    ).filter("previous_bro_id <> bro_id")
    return reassigned.selectExpr("code", "previous_bro_id AS bro_id")


def find_suspect_additions(tasks: DataFrame, links: DataFrame) -> DataFrame:
    """Return the accepted additions for the dossiers in ``links``."""
    accepted = filter_additions(tasks).filter(deliveries.is_accepted())
    return join_lookup(
        accepted, links.select("bro_id").distinct(), "bro_id", "left_semi"
    )


def find_misrouted_readings(
    additions: DataFrame, readings: DataFrame, series: DataFrame, links: DataFrame
) -> DataFrame:
    """Match each addition's ``uuid`` to the readings it sent via ``links``; ``was_marked`` flags those marked delivered."""
    unmarked_readings = readings.withColumns(
        {
            "was_marked": is_marked_delivered(),
            "validation_code": F.lit(None).cast("string"),
        }
    )
    join_keys = deliveries.build_series_join_keys(series, links)
    keyed_readings = deliveries.add_reading_match_keys(
        unmarked_readings, join_keys
    ).select("reading_id", "was_marked", *MATCH_KEY)
    keyed_pairs = deliveries.add_pair_match_keys(
        deliveries.unpack_pairs(additions), links
    )
    matched = join_lookup(keyed_readings.distinct(), keyed_pairs.distinct(), MATCH_KEY)
    return matched.select("uuid", "reading_id", "was_marked").distinct()


def build_deletion_tasks(additions: DataFrame) -> DataFrame:
    """Build an outbox delete task for each logged addition, reusing its document, project, party and regime."""
    metadata = patch_json(
        "metadata",
        {"broId": F.col("bro_id"), "correctionReason": F.lit(OWN_CORRECTION)},
    )
    tasks = additions.withColumns(
        {"request_type": F.lit("delete"), "bro_domain": F.lit("GLD")}
    )
    source_key = build_target_key(["source_uuid"])
    return select_outbox_columns(
        tasks.withColumnRenamed("uuid", "source_uuid"),
        task_id=deterministic_uuid("request_type", "source_uuid"),
        source=source_key,
        target=source_key,
        payload=build_task_payload(
            metadata, json_object_or_empty("sourcedocument_data")
        ),
    )


def summarize_withdrawals(
    additions: DataFrame, misrouted_readings: DataFrame, due_readings: DataFrame
) -> DataFrame:
    """Return each suspect addition's outcome, reading ids, and counts of readings unmarked and due for delivery."""
    due_flags = due_readings.select(
        "reading_id", F.lit(True).alias("is_due")
    ).distinct()
    reading_stats = (
        join_lookup(misrouted_readings, due_flags, "reading_id", "left")
        .groupBy("uuid")
        .agg(
            F.sort_array(F.collect_list("reading_id")).alias("reading_ids"),
            F.count_if("was_marked").alias("unmarked_count"),
            F.count("is_due").alias("due_count"),
        )
    )
    is_withdrawn = F.col("reading_ids").isNotNull()
    return additions.join(reading_stats, "uuid", "left").select(
        F.col("uuid").alias("source_uuid"),
        "bro_id",
        F.when(is_withdrawn, "withdrawn").otherwise("kept").alias("outcome"),
        F.when(is_withdrawn, "delete").alias("request_type"),
        F.when(is_withdrawn, OWN_CORRECTION).alias("correction_reason"),
        F.coalesce("reading_ids", F.array()).alias("reading_ids"),
        *(F.zeroifnull(name).alias(name) for name in ("unmarked_count", "due_count")),
    )
