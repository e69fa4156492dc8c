"""Jobs that load and upsert readings and reconcile them with deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.functions.columns import is_true
from phreatic.functions.times import month_key, seconds_to_utc_timestamp
from phreatic.operators import deliveries, readings, revisions
from phreatic.operators.envelopes import build_outbox_tasks
from phreatic.operators.faults import has_errors
from phreatic.operators.task_log import OWN_CORRECTION
from phreatic.plans.common import run_concurrently
from phreatic.plans.levels.delivery import load_delivery_routes
from phreatic.sources.files import materialize
from phreatic.sources.stored import VersionedTable
from phreatic.workspace import Workspace

__all__ = [
    "delivery_backlog",
    "load_readings",
    "reconcile_readings_with_deliveries",
    "reconcile_registry_observations",
    "repeated_deliveries",
    "replace_revised_additions",
    "replay_dossier_series",
    "unpack_delivered_pairs",
    "upsert_readings",
]


def load_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new raw readings to the ``typed_readings`` table and quarantine the invalid ones.

    Returns all loaded and quarantined readings with their validation result. No reading is inserted twice.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    valid_df, rejected_df = readings.validate_readings(
        workspace.table("readings"), workspace.table("level_series")
    )
    table = workspace.growing("typed_readings", "reading_id", valid_df.schema)
    run_concurrently(
        workspace,
        lambda: table.add(valid_df),
        lambda: workspace.quarantine("typed_readings", rejected_df, key="reading_id"),
    )
    return table.read().union(
        workspace.quarantined("typed_readings").select(valid_df.columns)
    )


def upsert_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    modified_since: str = "2023"
) -> DataFrame:
    """Upsert the latest reading per series and timestamp into ``current_readings`` and return the table.

    Loads the history first, then merges in the readings modified since ``modified_since``.
    The latest revision is kept regardless of which batch contains it.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    raw_df = workspace.table("readings")
    target_table = workspace.stored(
        "current_readings", readings.REVISION_KEY, raw_df.schema, month_key("time")
    )
    is_recent = is_true(F.col("last_modified") >= modified_since)
    for batch_df in (raw_df.filter(~is_recent), raw_df.filter(is_recent)):
        merge_readings(target_table, batch_df)
    return target_table.read().select(
        *readings.REVISION_KEY, *raw_df.drop(*readings.REVISION_KEY).columns
    )


def merge_readings(target_table: VersionedTable, batch_df: DataFrame) -> None:
    """Merge a batch of raw readings into ``target_table``, reading and writing only the affected month partitions."""
    target_table.keep_first(
        readings.filter_valid_timestamps(batch_df).select(batch_df.columns),
        readings.latest_revision_order(),
    )


def delivery_backlog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize all readings per series by delivery status: delivered, due, or excluded with a reason."""
    workspace = Workspace(spark, data_dir, out_dir)
    return readings.summarize_backlog(
        workspace.table("readings"), load_delivery_routes(workspace)
    )


def unpack_delivered_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the additions in the delivery log into one row per reading, with UTC timestamps."""
    return deliveries.unpack_pairs(
        Workspace(spark, data_dir, out_dir).table("upload_tasks")
    ).select(
        "uuid",
        F.col("pair_no").cast("bigint"),
        "bro_id",
        "accepted",
        "observation_type",
        seconds_to_utc_timestamp("second").alias("instant"),
        F.col("level").alias("value"),
    )


def replay_dossier_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild each dossier's current state in ``dossier_series`` from accepted additions, corrections and deletes."""
    workspace = Workspace(spark, data_dir, out_dir)
    return workspace.publish(
        "dossier_series",
        revisions.reconstruct_dossier_series(workspace.table("upload_tasks")),
    )


def reconcile_readings_with_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile the series store with the delivery log to find incorrect marks, missing marks and changed values."""
    workspace = Workspace(spark, data_dir, out_dir)
    return deliveries.reconcile_readings(
        *map(workspace.table, ["readings", "level_series", "locations", "upload_tasks"])
    )


def reconcile_registry_observations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find observations that are missing from either the log or the registry, or whose dates differ."""
    workspace = Workspace(spark, data_dir, out_dir)
    return deliveries.reconcile_observations(
        workspace.table("upload_tasks"), workspace.table("dossiers")
    )


def replace_revised_additions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Queue a replace request for each accepted addition whose readings were revised after delivery.

    A request inherits the ids, project, party and regime of its source. The ``replaced_pairs`` table links it to the
    replaced task and the revised readings. Additions that cannot be replaced are quarantined. A request supersedes
    the previous one for its observation, and is retracted if the readings revert to their delivered values.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    accepted_additions = materialize(
        revisions.parse_accepted_additions(workspace.table("upload_tasks"))
    )
    workspace.quarantine(
        "irreplaceable_additions",
        accepted_additions.filter(has_errors()).drop("document"),
    )
    current_additions = materialize(revisions.get_current_additions(accepted_additions))
    source_tables = map(workspace.table, ["readings", "level_series", "locations"])
    revised_pairs = materialize(
        revisions.find_revised_pairs(current_additions, *source_tables)
    )
    requests = materialize(
        revisions.build_replacements(
            current_additions, revised_pairs
        ).withColumnRenamed("uuid", "source_uuid")
    )

    lineage = revised_pairs.selectExpr("uuid AS source_uuid", "pair_no", "reading_id")
    lineage = requests.select("content_id", "source_uuid").join(lineage, "source_uuid")
    workspace.growing("replaced_pairs", "content_id", lineage.schema).add(lineage)
    request_fields = {"request_type": "replace", "correction_reason": OWN_CORRECTION}
    tasks = build_outbox_tasks(
        requests,
        "GLD_Addition",
        source=["source_uuid"],
        target=revisions.OBSERVATION_KEY,
        task_id=F.col("content_id"),
        request_reference=F.format_string(
            "%s: revision of %s", *revisions.OBSERVATION_KEY
        ),
        party=F.col("delivery_accountable_party"),
        project_number=F.col("project_number"),
        quality_regime=F.col("quality_regime"),
        bro_id=F.col("bro_id"),
        **request_fields,
    )
    workspace.outbox().queue(tasks, "revise addition", complete=True)
    return requests.select(
        *revisions.OBSERVATION_KEY,
        "source_uuid",
        *(F.lit(value).alias(name) for name, value in request_fields.items()),
        "document.observation_type",
        "document.begin_position",
        "document.end_position",
        "revised_count",
        F.col("document.time_value_pairs").alias("pairs"),
    )


def repeated_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find accepted additions containing readings already delivered to the same dossier."""
    return deliveries.repeated_deliveries(
        Workspace(spark, data_dir, out_dir).table("upload_tasks")
    )
