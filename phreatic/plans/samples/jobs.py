"""Deliver water samples as individual reports or bulk uploads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.operators import samples
from phreatic.operators.assembly import build_struct, to_camel_case_struct
from phreatic.operators.envelopes import (
    DEFAULT_PARTY,
    DEFAULT_PROJECT,
    DEFAULT_REGIME,
    build_outbox_tasks,
)
from phreatic.plans.common import publish_valid, run_concurrently
from phreatic.schemas.documents import SAMPLE_BULK_METADATA
from phreatic.sources.bundles import BundleFile, write_manifest, write_bundle_rows
from phreatic.sources.files import materialize
from phreatic.workspace import Workspace

__all__ = ["bundle_sample_upload", "sample_reports"]


def sample_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    party: str = DEFAULT_PARTY,
    project_number: str = DEFAULT_PROJECT,
) -> DataFrame:
    """Combine fieldwork and laboratory rows into one nested report per sample, and queue a task for each.

    Incomplete visits and results, and laboratory rows without a matching visit, are quarantined. The returned
    rows flatten the three nested levels of laboratory results into arrays with counts.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    reports = publish_valid(
        workspace,
        "sample_reports",
        samples.sample_reports(workspace.table("sample_rows")),
    )
    tasks = build_outbox_tasks(
        reports,
        "GAR",
        source=["sample_id"],
        request_reference=F.col("sample_id"),
        party=party,
        project_number=project_number,
    )
    workspace.outbox().queue(tasks, "report sample")
    return reports.select(
        "sample_id",
        "document.gmw_bro_id",
        "document.tube_number",
        "document.quality_control_method",
        "document.field_research.sampling_date_time",
        "document.field_research.sampling_operator",
        "document.field_research.pump_type",
        *_result_list_columns(),
    )


def bundle_sample_upload(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    party: str = DEFAULT_PARTY,
    request_reference: str = "Sample bulk upload",
) -> DataFrame:
    """Export samples as bulk uploads: fieldwork rows, laboratory rows and a manifest per operator and method.

    Orphan rows with no matching sample are quarantined.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    sample_rows = workspace.table("sample_rows")
    assignments = materialize(samples.assign_bundles(sample_rows))
    fieldwork_file, lab_file, _ = run_concurrently(
        workspace,
        lambda: write_bundle_rows(
            workspace,
            "sample_bundles/fieldwork",
            samples.fieldwork_file(sample_rows, assignments),
            "row_no",
        ),
        lambda: write_bundle_rows(
            workspace,
            "sample_bundles/laboratory",
            samples.build_laboratory_export(sample_rows, assignments),
            "row_no",
        ),
        lambda: workspace.quarantine(
            "sample_bundles", samples.find_orphan_rows(sample_rows)
        ),
    )

    def count_rows_per_bundle(file: BundleFile, alias: str) -> DataFrame:
        return file.rows.groupBy("bundle_id").agg(F.count("*").alias(alias))

    bundles = (
        samples.summarize_bundles(assignments)
        .join(count_rows_per_bundle(fieldwork_file, "field_rows"), "bundle_id")
        .join(count_rows_per_bundle(lab_file, "lab_rows"), "bundle_id", "left")
        .select(
            *samples.BUNDLE_KEY,
            "bundle_id",
            F.lit(DEFAULT_REGIME).alias("quality_regime"),
            "monitoring_nets",
            "sample_count",
            "field_rows",
            F.zeroifnull("lab_rows").alias("lab_rows"),
        )
    )
    bundles = workspace.publish("sample_bundles", bundles)
    metadata = build_struct(
        SAMPLE_BULK_METADATA,
        request_reference=F.lit(request_reference),
        delivery_accountable_party=F.lit(party),
        groundwater_monitoring_nets="monitoring_nets",
    )
    write_manifest(
        workspace,
        "sample_bundles/manifest",
        bundles.withColumn("meta", metadata),
        {"fieldwork_file": fieldwork_file, "lab_file": lab_file},
        metadata=to_camel_case_struct(SAMPLE_BULK_METADATA, "meta"),
    )
    return bundles


def _result_list_columns() -> list[Column]:
    lab_analyses = "document.laboratory_analyses"
    processes = f"flatten({lab_analyses}.analysis_processes)"
    analyses = f"flatten({processes}.analyses)"
    result_template = "x.parameter AS parameter_no, x.unit, x.{} AS measured_value, x.quality_control_status"
    column_specs = {
        "field_measurements": (
            "document.field_research.field_measurements",
            result_template.format("field_measurement_value"),
        ),
        "laboratory_analyses": (
            lab_analyses,
            "x.responsible_laboratory_kvk, bigint(size(x.analysis_processes)) AS process_count",
        ),
        "analysis_processes": (
            processes,
            """x.date AS analysis_date, x.analytical_technique, x.valuation_method,
            bigint(size(x.analyses)) AS analysis_count""",
        ),
        "analyses": (analyses, result_template.format("analysis_measurement_value")),
        "analysis_limits": (analyses, "x.limit_symbol, x.reporting_limit"),
    }
    return [
        F.expr(f"transform({array_expr}, x -> struct({fields})) AS {name}")
        for name, (array_expr, fields) in column_specs.items()
    ]
