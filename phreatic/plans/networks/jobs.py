"""Jobs that register networks and their changes, and report network coverage."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.operators import networks
from phreatic.operators.assembly import build_struct, to_camel_case_struct
from phreatic.operators.envelopes import (
    DEFAULT_PARTY,
    DEFAULT_PROJECT,
    DEFAULT_REGIME,
    build_event_tasks,
    build_outbox_tasks,
)
from phreatic.operators.networks import (
    NETWORK_EVENT,
    POINT_ADDED,
    POINT_ENDED,
    POINT_TUBE_CHANGED,
)
from phreatic.operators.well_events import filter_by_kind
from phreatic.plans.common import quarantine_rejected, publish_valid
from phreatic.schemas.documents import OBJECT_BULK_METADATA
from phreatic.sources.bundles import write_manifest, write_bundle_rows
from phreatic.workspace import Workspace

__all__ = [
    "bundle_network_upload",
    "network_event_documents",
    "network_membership",
    "network_monthly_coverage",
    "network_registrations",
]


def network_registrations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    party: str = DEFAULT_PARTY,
    project_number: str = DEFAULT_PROJECT,
) -> DataFrame:
    """Queue a start registration per network, with all its measuring points.

    If any row is incomplete, its entire network is skipped and the invalid rows are quarantined.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    registrations = publish_valid(
        workspace,
        "network_starts",
        networks.network_starts(workspace.table("change_log")),
    )
    tasks = build_outbox_tasks(
        registrations,
        networks.START,
        source=["bro_id"],
        request_reference=F.col("document.name"),
        party=party,
        project_number=project_number,
    )
    workspace.outbox().queue(tasks, "start network")
    return registrations.select(F.col("bro_id").alias("network_id"), "document.*")


def network_event_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    party: str = DEFAULT_PARTY,
    project_number: str = DEFAULT_PROJECT,
) -> DataFrame:
    """Queue a task for each added point, tube change, ended point and network closure; quarantine incomplete events."""
    workspace = Workspace(spark, data_dir, out_dir)
    events = quarantine_rejected(
        workspace,
        "network_events",
        networks.build_network_events(workspace.table("change_log")),
    )
    workspace.outbox().queue(
        build_event_tasks(events, NETWORK_EVENT, ["change_id"], party, project_number),
        "network event",
    )
    return events.selectExpr(
        "change_id",
        "bro_id AS network_id",
        "kind AS registration_type",
        "document.event_date",
        "document.year_month",
        "document.year AS end_year",
        "document.void_reason",
        "document.measuring_point_code",
        "document.bro_id AS gmw_bro_id",
        "document.tube_number",
        "document.end_date_monitoring",
    )


def bundle_network_upload(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    party: str = DEFAULT_PARTY,
    request_reference: str = "Network bulk upload",
) -> DataFrame:
    """Write measuring point changes as bulk uploads: CSV rows and a manifest record per network."""
    workspace = Workspace(spark, data_dir, out_dir)
    event_kinds = {
        "added": POINT_ADDED,
        "ended": POINT_ENDED,
        "repointed": POINT_TUBE_CHANGED,
    }
    point_events = filter_by_kind(
        workspace.table("change_log"), *event_kinds.values()
    ).selectExpr(
        "bro_id AS bundle_id",
        "change_id",
        "kind",
        "event_date",
        "measuring_point_code",
        "gmw_bro_id",
        "tube_number",
    )
    bundle_file = write_bundle_rows(
        workspace, "network_bundles/points", point_events, "change_id"
    )
    bundle_stats = bundle_file.rows.groupBy("bundle_id").agg(
        *(
            F.count_if(F.col("kind") == kind).alias(name)
            for name, kind in event_kinds.items()
        ),
        F.count_distinct("measuring_point_code").alias("point_count"),
    )
    sender_columns = [
        F.lit(DEFAULT_REGIME).alias("quality_regime"),
        F.lit(party).alias("delivery_accountable_party"),
    ]
    bundles = workspace.publish(
        "network_bundles",
        bundle_stats.select(F.col("bundle_id").alias("bro_id"), *sender_columns, "*"),
    )
    write_manifest(
        workspace,
        "network_bundles/manifest",
        bundles.withColumn(
            "meta",
            build_struct(
                OBJECT_BULK_METADATA, request_reference=F.lit(request_reference)
            ),
        ),
        {"measurement_tvp_file": bundle_file},
        metadata=to_camel_case_struct(OBJECT_BULK_METADATA, "meta"),
    )
    return bundles.drop("bundle_id")


def network_membership(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each measuring point's tube assignments with their validity periods."""
    return networks.build_membership_periods(
        Workspace(spark, data_dir, out_dir).table("change_log")
    )


def network_monthly_coverage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_month: str = "2019-01",
    last_month: str = "2025-06",
) -> DataFrame:
    """Count the tubes with readings and the tubes with delivered readings, per network and month."""
    workspace = Workspace(spark, data_dir, out_dir)
    return networks.compute_monthly_coverage(
        networks.build_membership_periods(workspace.table("change_log")),
        networks.get_measured_months(
            *map(workspace.table, ["readings", "level_series", "locations", "dossiers"])
        ),
        datetime.date.fromisoformat(f"{first_month}-01"),
        datetime.date.fromisoformat(f"{last_month}-01"),
    )
