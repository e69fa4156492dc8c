"""Build water sample reports from the fieldwork and laboratory files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phreatic.functions.columns import collect_sorted_list, deterministic_uuid
from phreatic.functions.text import format_list
from phreatic.functions.times import format_iso_timestamp
from phreatic.operators.assembly import build_struct, with_document
from phreatic.operators.faults import ValidationResult, make_error, split_by_validity
from phreatic.operators.relational import (
    first_per_key,
    join_lookup,
    filter_records,
    union_all,
)
from phreatic.schemas.documents import (
    ANALYSIS,
    ANALYSIS_PROCESS,
    FIELD_MEASUREMENT,
    FIELD_VISIT,
    LABORATORY,
    SAMPLE_REPORT,
)
from phreatic.schemas.model import Record

FIELD, LAB = "field", "lab"
BUNDLE_KEY = ["sampling_operator", "quality_control_method"]

_SAMPLE_COLUMNS = ["bundle_id", "row_no", "sample_id", "gmw_bro_id", "tube_number"]
_RESULT_COLUMNS = [
    "parameter_no",
    "unit",
    "measured_value",
    "limit_symbol",
    "reporting_limit",
    "quality_control_status",
]
_LABORATORY_COLUMN = "responsible_laboratory_kvk"
_PROCESS_COLUMNS = list(ANALYSIS_PROCESS.without("analyses").fields)
_LAB_ROW_SCHEMA = Record(
    **ANALYSIS_PROCESS.without("analyses").fields, **ANALYSIS.fields
)


def extract_visits(sample_rows: DataFrame) -> DataFrame:
    """Return the first fieldwork row of each sample, which describes the visit."""
    return first_per_key(
        filter_records(sample_rows, source_file=FIELD).dropna(subset="sample_id"),
        ["sample_id"],
        "row_no",
    )


def find_orphan_rows(sample_rows: DataFrame) -> DataFrame:
    """Return rows with no matching field visit, recording the error in ``faults``."""
    visited_sample_ids = (
        filter_records(sample_rows, source_file=FIELD).select("sample_id").distinct()
    )
    orphan_rows = join_lookup(
        sample_rows, visited_sample_ids, "sample_id", "left_anti"
    ).select(sample_rows.columns)
    return orphan_rows.withColumn("faults", make_error("sample_id", "no_field_visit"))


def sample_reports(sample_rows: DataFrame) -> ValidationResult:
    """Build one report ``document`` per sample.

    An incomplete visit causes the whole sample to be rejected. An incomplete result is rejected
    individually and omitted from the report.
    """
    headers = split_by_validity(_build_report_headers(sample_rows))
    field_rows = filter_records(sample_rows, source_file=FIELD)
    # A visit without measurements has a row with no result, which is not an error.
    field_rows = field_rows.dropna(how="all", subset=["parameter_no", "measured_value"])
    field_results = split_by_validity(
        with_document(
            field_rows,
            FIELD_MEASUREMENT,
            parameter="parameter_no",
            field_measurement_value="measured_value",
        )
    )
    lab_results = split_by_validity(
        with_document(
            filter_records(sample_rows, source_file=LAB),
            _LAB_ROW_SCHEMA,
            date=F.col("analysis_date").cast("string"),
            parameter="parameter_no",
            analysis_measurement_value="measured_value",
        )
    )

    def filter_to_valid_samples(results: DataFrame) -> DataFrame:
        return join_lookup(
            results, headers.valid.select("sample_id"), "sample_id", "left_semi"
        )

    measurement_list = collect_sorted_list("document", "row_no").alias("measured")
    measurements = (
        filter_to_valid_samples(field_results.valid)
        .groupBy("sample_id")
        .agg(measurement_list)
    )
    document = (
        F.col("document")
        .withField("field_research.field_measurements", F.col("measured"))
        .withField("laboratory_analyses", F.col("laboratories"))
    )
    reports = (
        headers.valid.join(measurements, "sample_id", "left")
        .join(
            _nest_lab_results(filter_to_valid_samples(lab_results.valid)),
            "sample_id",
            "left",
        )
        .select("sample_id", document.alias("document"))
    )
    rejected_dfs = [
        headers.rejected,
        field_results.rejected,
        lab_results.rejected,
        find_orphan_rows(sample_rows),
    ]
    return ValidationResult(
        reports,
        union_all(df.select(*sample_rows.columns, "faults") for df in rejected_dfs),
    )


def assign_bundles(sample_rows: DataFrame) -> DataFrame:
    """Return each sample with its networks and upload bundle, one bundle per operator and quality control method."""
    samples = extract_visits(sample_rows).select(
        "sample_id",
        "visit.sampling_operator",
        "quality_control_method",
        "groundwater_monitoring_nets",
    )
    return samples.withColumn("bundle_id", deterministic_uuid(*BUNDLE_KEY))


def summarize_bundles(assignments: DataFrame) -> DataFrame:
    """Return the sample count and distinct networks for each bundle from ``assign_bundles``."""
    exploded = assignments.select(
        "*",
        F.posexplode_outer("groundwater_monitoring_nets").alias("position", "network"),
    )
    return exploded.groupBy("bundle_id", *BUNDLE_KEY).agg(
        F.sort_array(F.collect_set("network")).alias("monitoring_nets"),
        F.count_if(F.zeroifnull("position") == 0).alias("sample_count"),
    )


def fieldwork_file(sample_rows: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return flattened fieldwork rows for the samples assigned to a bundle."""
    flattened = _join_bundle_ids(sample_rows, assignments, FIELD).select(
        *_SAMPLE_COLUMNS,
        "quality_control_method",
        "groundwater_monitoring_nets",
        "visit.*",
        *_RESULT_COLUMNS,
    )
    return flattened.withColumns(
        {
            "groundwater_monitoring_nets": format_list("groundwater_monitoring_nets"),
            "sampling_date_time": format_iso_timestamp("sampling_date_time"),
        }
    )


def build_laboratory_export(
    sample_rows: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return flattened laboratory rows for the samples assigned to a bundle."""
    process_columns = ["analysis_date", "analytical_technique", "valuation_method"]
    return _join_bundle_ids(sample_rows, assignments, LAB).select(
        *_SAMPLE_COLUMNS, _LABORATORY_COLUMN, *process_columns, *_RESULT_COLUMNS
    )


def _join_bundle_ids(
    sample_rows: DataFrame, assignments: DataFrame, source_file: str
) -> DataFrame:
    return join_lookup(
        filter_records(sample_rows, source_file=source_file),
        assignments.select("sample_id", "bundle_id"),
        "sample_id",
    )


def _build_report_headers(sample_rows: DataFrame) -> DataFrame:
    visit_fields = {name: f"visit.{name}" for name in FIELD_VISIT.fields}
    visit_fields |= {
        "sampling_date_time": format_iso_timestamp("visit.sampling_date_time"),
        "field_measurements": None,
    }
    return with_document(
        extract_visits(sample_rows),
        SAMPLE_REPORT,
        object_id_accountable_party="sample_id",
        field_research=build_struct(FIELD_VISIT, **visit_fields),
        laboratory_analyses=None,
    )


def _nest_lab_results(results: DataFrame) -> DataFrame:
    """Nest each sample's results bottom-up: analyses into processes, then processes into laboratories."""
    return (
        results.select("sample_id", _LABORATORY_COLUMN, "row_no", "document.*")
        .groupBy("sample_id", _LABORATORY_COLUMN, *_PROCESS_COLUMNS)
        .agg(collect_sorted_list(build_struct(ANALYSIS), "row_no").alias("analyses"))
        .groupBy("sample_id", _LABORATORY_COLUMN)
        .agg(
            collect_sorted_list(
                build_struct(ANALYSIS_PROCESS), *_PROCESS_COLUMNS
            ).alias("analysis_processes")
        )
        .groupBy("sample_id")
        .agg(
            collect_sorted_list(build_struct(LABORATORY), _LABORATORY_COLUMN).alias(
                "laboratories"
            )
        )
    )
