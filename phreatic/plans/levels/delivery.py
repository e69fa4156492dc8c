"""Jobs that deliver level readings to their dossiers, plus standalone jobs for the individual steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.functions.columns import deterministic_uuid
from phreatic.functions.times import parse_utc_seconds, format_utc_time
from phreatic.operators import additions, deliveries, locations, readings, series
from phreatic.operators.additions import (
    CHUNK_KEY,
    DEFAULT_CHUNK_SIZE,
    ROUTE_KEY,
    SenderConfig,
)
from phreatic.operators.assembly import build_struct, to_camel_case_struct
from phreatic.operators.envelopes import DEFAULT_PARTY, DEFAULT_PROJECT, DEFAULT_REGIME
from phreatic.operators.faults import split_by_validity
from phreatic.operators.relational import join_lookup, join_by_id_block, filter_records
from phreatic.operators.series import METHOD_KEYS
from phreatic.operators.task_log import ACCEPTED_STATUSES
from phreatic.plans.common import (
    read_responses,
    quarantine_rejected,
    run_concurrently,
    read_worklist,
)
from phreatic.plans.levels.logged import LoggedAdditions
from phreatic.plans.levels.queue import LevelQueue
from phreatic.schemas.documents import LEVEL_BULK_DOCUMENT, OBJECT_BULK_METADATA
from phreatic.sources.bundles import write_manifest, write_bundle_rows
from phreatic.sources.files import materialize
from phreatic.workspace import Workspace

__all__ = [
    "acknowledge_delivered_readings",
    "assign_procedures",
    "backfill_then_deliver",
    "bundle_level_upload",
    "deliver_level_additions",
    "encode_level_pairs",
    "location_limits",
    "mark_sent_chunks",
    "procedure_intervals",
    "resend_failed_chunks",
    "resume_level_delivery",
    "series_eligibility",
]

DEFAULT_RUN_TIME = "2025-07-04T12:00:00Z"
"""Only used to label requests. Jobs never read the system clock, so reruns are deterministic."""


def deliver_level_additions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    party: str = DEFAULT_PARTY,
    project_number: str = DEFAULT_PROJECT,
    run_time: str = DEFAULT_RUN_TIME,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    code_prefix: str | None = None,
    keep_censored: bool = False,
) -> DataFrame:
    """Build quality-coded additions from undelivered readings and queue an outbox task for each.

    Returns one row per task with its pairs; the ``task_readings`` table maps each pair to its reading.
    Readings with a malformed timestamp and chunks whose procedure lacks a required method field are
    quarantined. All locations are included unless filtered by ``code_prefix``. Readings with no value
    are skipped unless ``keep_censored`` is set, in which case they are sent as censored.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    chosen_locations = (
        filter_records(workspace.table("locations"), {"code": code_prefix})
        if code_prefix
        else None
    )
    sender = SenderConfig(party, project_number, run_time)
    chunks = _queue_additions(
        workspace, sender, chunk_size, keep_censored, chosen_locations
    )
    return chunks.select(
        *CHUNK_KEY,
        "task_id",
        "bro_id",
        additions.build_addition_reference(run_time).alias("request_reference"),
        *METHOD_KEYS,
        "validation_status",
        "begin_position",
        "end_position",
        "result_time",
        "pair_count",
        "pairs",
    )


def acknowledge_delivered_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    keep_censored: bool = False,
) -> DataFrame:
    """Mark the readings of accepted tasks as delivered so they are not sent again.

    Updates the working copy of ``readings`` and returns one row per newly marked reading.
    Set ``keep_censored`` if it was set for the delivery. Subsequent runs only parse documents that are
    new or whose time range covers an unmarked reading.
    """
    marked_readings = _save_delivery_marks(
        Workspace(spark, data_dir, out_dir), keep_censored
    )
    leading_columns = [
        "reading_id",
        "series_id",
        "time",
        "value",
        "validation_code",
        "detection_limit",
    ]
    return marked_readings.select(
        *leading_columns, *marked_readings.drop(*leading_columns).columns
    )


def mark_sent_chunks(
    spark: SparkSession, data_dir: str, out_dir: str, *, answers: str
) -> DataFrame:
    """Mark as delivered only the readings linked to the workspace's accepted level tasks.

    ``answers`` is a Parquet table of ``task_id`` and ``status``. Returns one row per pair of every task, with
    the response status and the reading's resulting validation code in the working copy of ``readings``.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    queue = LevelQueue(workspace)
    readings_table = workspace.working_copy("readings")
    queue.note_answers(read_responses(workspace, answers))
    pairs = queue.links_of(materialize(queue.with_answers()))
    accepted_readings = pairs.filter(F.col("status").isin(*ACCEPTED_STATUSES)).select(
        "reading_id", format_utc_time("second").alias("time")
    )
    deliveries.mark_delivered(readings_table, accepted_readings)
    validation_codes = readings_table.read().select("reading_id", "validation_code")
    return join_by_id_block(
        pairs, validation_codes, "reading_id", keep_unmatched=True
    ).selectExpr(
        *CHUNK_KEY,
        "pair_no",
        "task_id",
        "bro_id",
        "reading_id",
        "status AS task_status",
        "validation_code",
    )


def resend_failed_chunks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    *,
    party: str = DEFAULT_PARTY,
    project_number: str = DEFAULT_PROJECT,
    run_time: str = DEFAULT_RUN_TIME,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Requeue the readings left unmarked by ``mark_sent_chunks`` as new tasks in the same outbox.

    Returns every level task in the outbox with the run that queued it, its response status (``PENDING`` if none)
    and the chunk numbers of the tasks it supersedes. A failed streaming chunk is resent in full, even if its
    readings are not in the export yet.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    _queue_additions(
        workspace, SenderConfig(party, project_number, run_time), chunk_size
    )
    tasks = materialize(LevelQueue(workspace).with_answers())
    superseded_chunks = (
        tasks.select("task_id", F.explode("supersedes").alias("earlier_id"))
        .join(tasks.selectExpr("task_id AS earlier_id", "chunk_no"), "earlier_id")
        .groupBy("task_id")
        .agg(F.sort_array(F.collect_set("chunk_no")).alias("chunk_numbers"))
    )
    return tasks.join(superseded_chunks, "task_id", "left").select(
        "run_no",
        *CHUNK_KEY,
        "task_id",
        "bro_id",
        F.coalesce("status", F.lit("PENDING")).alias("task_status"),
        "pair_count",
        "first_reading_id",
        "last_reading_id",
        F.coalesce("chunk_numbers", F.array()).alias("supersedes"),
    )


def resume_level_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    party: str = DEFAULT_PARTY,
    project_number: str = DEFAULT_PROJECT,
    run_time: str = DEFAULT_RUN_TIME,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    keep_censored: bool = False,
) -> DataFrame:
    """Resume a delivery interrupted between sending and marking, without resending accepted readings.

    First saves the delivery marks derived from the log, then returns one row per task for the remaining
    readings. Chunks still pending in the outbox are left unchanged, and failed chunks are requeued.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    _save_delivery_marks(workspace, keep_censored)
    sender = SenderConfig(party, project_number, run_time)
    return _queue_additions(workspace, sender, chunk_size, keep_censored).select(
        *CHUNK_KEY,
        "bro_id",
        "pair_count",
        "first_time",
        "last_time",
        "first_reading_id",
        "last_reading_id",
    )


def backfill_then_deliver(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sheet: str | None = None,
    party: str = DEFAULT_PARTY,
    project_number: str = DEFAULT_PROJECT,
    run_time: str = DEFAULT_RUN_TIME,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Backfill dossier ids on locations and deliver the readings that become eligible or are rerouted.

    Returns the queued task and pair counts per changed location. Changes cannot be detected once the
    locations are updated, so they are written to a journal first. A restart resumes from the journal,
    which is cleared once the tasks are in the outbox.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    locations_table = workspace.working_copy("locations")
    updated, unmatched = locations.backfill_by_code(
        read_worklist(workspace, "ids", sheet), locations_table.read()
    )
    workspace.quarantine("dossier_ids", unmatched)
    changed_locations = materialize(updated.filter("NOT bro_id <=> previous_bro_id"))
    journal = workspace.stored("redirected_locations", ["uuid"])
    journal.upsert(changed_locations.select("uuid", "previous_bro_id", "bro_id"))
    locations_table.update(changed_locations)

    redirected = journal.read()
    chosen_locations = locations_table.read().join(redirected, "uuid", "left_semi")
    chunks = _queue_additions(
        workspace,
        SenderConfig(party, project_number, run_time),
        chunk_size,
        chosen_locations=chosen_locations,
    )
    journal.replace(redirected.filter(F.lit(False)))
    location_stats = chunks.groupBy("location_uuid").agg(
        F.count("*").alias("task_count"),
        F.sum("pair_count").alias("pair_total"),
        F.min("begin_position").alias("begin_position"),
        F.max("end_position").alias("end_position"),
    )
    return (
        redirected.withColumnRenamed("uuid", "location_uuid")
        .join(location_stats, "location_uuid", "left")
        .fillna(0)
    )


def bundle_level_upload(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    party: str = DEFAULT_PARTY,
    request_reference: str = "Level bulk upload",
) -> DataFrame:
    """Write the due readings as bulk uploads: CSV rows and a manifest record per location and procedure."""
    workspace = Workspace(spark, data_dir, out_dir)
    checked_routes = load_delivery_routes(workspace).withColumn(
        "faults", additions.check_method_fields()
    )
    routes = quarantine_rejected(
        workspace, "level_bundles", split_by_validity(checked_routes)
    )
    routes = routes.withColumn("bundle_id", deterministic_uuid(*ROUTE_KEY, "bro_id"))

    candidates = LevelQueue(workspace).candidates()
    due_readings = additions.due_readings(candidates, routes).select(
        "bundle_id", *candidates.columns
    )
    bundle_file = write_bundle_rows(
        workspace,
        "level_bundles/readings",
        due_readings,
        parse_utc_seconds("time"),
        "reading_id",
    )
    bundle_stats = bundle_file.rows.groupBy("bundle_id").agg(
        F.count("*").alias("row_count"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    metadata = {
        "quality_regime": F.lit(DEFAULT_REGIME),
        "request_reference": F.lit(request_reference),
        "delivery_accountable_party": F.lit(party),
    }
    bundles = routes.join(bundle_stats, "bundle_id").withColumns(
        additions.derive_observation_period() | metadata
    )
    bundles = workspace.publish("level_bundles", bundles)

    document = build_struct(
        LEVEL_BULK_DOCUMENT, investigator_kvk="delivery_accountable_party"
    )
    write_manifest(
        workspace,
        "level_bundles/manifest",
        bundles.withColumns(
            {"meta": build_struct(OBJECT_BULK_METADATA), "document": document}
        ),
        {"measurement_tvp_file": bundle_file},
        metadata=to_camel_case_struct(OBJECT_BULK_METADATA, "meta"),
        sourcedocument_data=to_camel_case_struct(LEVEL_BULK_DOCUMENT, "document"),
    )
    period_columns = ["begin_position", "end_position", "result_time"]
    return bundles.select(
        *ROUTE_KEY,
        "bundle_id",
        "bro_id",
        "quality_regime",
        *METHOD_KEYS,
        *period_columns,
        "row_count",
    )


def location_limits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the locations that have a dossier id, with the limits used for censored readings."""
    return series.location_limits(
        Workspace(spark, data_dir, out_dir).table("locations")
    )


def series_eligibility(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report whether each location's manual and sensor series are eligible for delivery, and the reason if not."""
    workspace = Workspace(spark, data_dir, out_dir)
    return series.series_eligibility(
        workspace.table("locations"), workspace.table("level_series")
    )


def procedure_intervals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the validity intervals of each series' measurement procedures."""
    intervals = series.procedure_intervals(
        Workspace(spark, data_dir, out_dir).table("level_series")
    )
    return intervals.drop("from_second", "to_second")


def assign_procedures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join every undelivered reading to its dossier and to each procedure in effect at its timestamp."""
    workspace = Workspace(spark, data_dir, out_dir)
    due_readings = additions.due_readings(
        LevelQueue(workspace).candidates(), load_delivery_routes(workspace)
    )
    return due_readings.select(
        "location_uuid",
        "bro_id",
        "series_id",
        "procedure_no",
        "reading_id",
        "time",
        "value",
    )


def encode_level_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode every reading in the registry's format: local time, value, quality status and censoring."""
    workspace = Workspace(spark, data_dir, out_dir)
    limits = series.get_series_limits(
        workspace.table("level_series"), workspace.table("locations")
    )
    return readings.encode_pairs(workspace.table("readings"), materialize(limits))


def load_delivery_routes(
    workspace: Workspace, chosen_locations: DataFrame | None = None
) -> DataFrame:
    """Return the delivery routes for ``chosen_locations`` (default: all), materialized for reuse within the job."""
    if chosen_locations is None:
        chosen_locations = workspace.table("locations")
    return materialize(
        series.build_delivery_routes(chosen_locations, workspace.table("level_series"))
    )


def _queue_additions(
    workspace: Workspace,
    sender: SenderConfig,
    chunk_size: int,
    keep_censored: bool = False,
    chosen_locations: DataFrame | None = None,
) -> DataFrame:
    """Queue the due readings for ``chosen_locations`` (default: all) in the outbox and return the valid chunks."""
    queue = LevelQueue(workspace)
    queue.recover_stranded()
    candidates, invalid_readings = queue.candidates(
        keep_censored
    ), readings.find_invalid_timestamps(workspace.table("readings"))
    if chosen_locations is not None:
        location_codes = chosen_locations.selectExpr("code AS location_code").distinct()
        chosen_series = join_lookup(
            workspace.table("level_series"),
            location_codes,
            "location_code",
            "left_semi",
        )
        invalid_readings = invalid_readings.join(
            chosen_series, "series_id", "left_semi"
        ).select(invalid_readings.columns)

    def build_chunks() -> DataFrame:
        routes = load_delivery_routes(workspace, chosen_locations)
        return materialize(
            additions.level_chunks(
                candidates, routes, chunk_size, held=queue.held_ahead()
            ),
            compact=True,
        )

    chunks, _ = run_concurrently(
        workspace,
        build_chunks,
        lambda: workspace.quarantine("reading_times", invalid_readings),
    )
    valid_chunks, rejected_chunks = split_by_validity(chunks)
    queued_chunks, _ = run_concurrently(
        workspace,
        lambda: queue.add(valid_chunks, sender),
        lambda: workspace.quarantine("level_chunks", rejected_chunks.drop("pairs")),
    )
    return queued_chunks


def _save_delivery_marks(workspace: Workspace, keep_censored: bool) -> DataFrame:
    """Save the delivery marks and responses derived from the delivery log, and return the newly marked rows."""
    queue = LevelQueue(workspace)
    readings_table = workspace.working_copy("readings")
    delivery_log = LoggedAdditions(workspace)
    readings_df = readings_table.read()
    readings_df = readings_df.withColumn("has_value", F.col("value").isNotNull())
    readings_df = (
        readings.fill_nulls_as_censored(readings_df) if keep_censored else readings_df
    )
    accepted_readings = delivery_log.match(
        readings_df, deliveries.is_accepted()
    ).readings
    if queue.tasks.runs():
        queue.note_logged(delivery_log.attempts())
    updates = {
        "value": F.when(F.col("has_value"), F.col("value")),
        "validation_code": F.lit(readings.DELIVERED_CODE),
    }
    return readings_table.update(accepted_readings.withColumns(updates))
