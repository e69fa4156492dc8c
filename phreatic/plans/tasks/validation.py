"""Validate the logged tasks against the registry's schemas, and write their documents to typed tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.operators import additions, validation
from phreatic.operators.faults import has_errors
from phreatic.operators.relational import filter_records
from phreatic.operators.series import METHOD_KEYS
from phreatic.plans.common import run_concurrently
from phreatic.plans.wells.views import component_array_columns, well_columns
from phreatic.schemas.documents import DOCUMENT_SCHEMAS
from phreatic.workspace import Workspace

__all__ = [
    "conform_addition_documents",
    "conform_construction_documents",
    "profile_document_keys",
    "validate_addition_documents",
    "validate_all_documents",
    "validate_construction_documents",
    "validate_task_envelopes",
]


def validate_task_envelopes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return envelope and metadata errors, and write the tasks to ``checked_envelopes`` partitioned by verdict."""
    workspace = Workspace(spark, data_dir, out_dir)
    validated = validation.validate_envelopes(workspace.table("upload_tasks"))
    return _publish_validation_results(
        workspace, "checked_envelopes", validated
    ).withColumnRenamed("path", "field")


def validate_addition_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the errors in level additions, including those in individual time-value pairs.

    The tasks are written to ``checked_additions``, partitioned by verdict.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    return _publish_validation_results(
        workspace, "checked_additions", _validate_tasks(workspace, "GLD_Addition")
    )


def validate_construction_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the errors in well constructions, including those in nested fields.

    The tasks are written to ``checked_constructions``, partitioned by verdict.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    return _publish_validation_results(
        workspace,
        "checked_constructions",
        _validate_tasks(workspace, "GMW_Construction"),
    )


def validate_all_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each document in the log against the schema for its type, and return the result for every task.

    Valid documents are written to the typed table ``documents/<registration type>``, and all other
    tasks are quarantined. The log is scanned only once: it is written partitioned by type, and each table
    is then built from its own partition.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    partition_column = F.when(has_errors(), "rejected").otherwise(
        F.col("registration_type")
    )
    validated = validation.validate_documents(
        workspace.table("upload_tasks")
    ).withColumn("folder", partition_column)
    validated = workspace.publish(
        "checked_documents", validated, partition_by=["folder"]
    )

    rejected = filter_records(validated, folder="rejected").drop("folder")
    publish_actions = [
        partial(
            _publish_typed_documents,
            workspace,
            filter_records(validated, folder=registration_type),
            registration_type,
        )
        for registration_type in DOCUMENT_SCHEMAS
    ]
    run_concurrently(
        workspace,
        partial(workspace.quarantine, "documents", rejected),
        *publish_actions,
    )
    return validated.select(
        "uuid", "registration_type", (~has_errors()).alias("valid"), "faults"
    )


def conform_addition_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the valid level additions to a typed table, with their IDs and validation status filled in."""
    workspace = Workspace(spark, data_dir, out_dir)
    valid_tasks = _validate_tasks(workspace, "GLD_Addition").filter(~has_errors())
    return (
        _publish_typed_documents(workspace, valid_tasks, "GLD_Addition")
        .select("*", "document.*")
        .select(
            "uuid",
            F.col("date").alias("document_date"),
            *additions.OBSERVATION_ID_FIELDS,
            "ids_generated",
            "validation_status",
            "investigator_kvk",
            *METHOD_KEYS,
            "begin_position",
            "end_position",
            "result_time",
            F.col("time_value_pairs").alias("pairs"),
        )
    )


def conform_construction_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the valid well constructions to a typed table, nested by well, tube, cable and electrode."""
    workspace = Workspace(spark, data_dir, out_dir)
    valid_tasks = _validate_tasks(workspace, "GMW_Construction").filter(~has_errors())
    return _publish_typed_documents(workspace, valid_tasks, "GMW_Construction").select(
        "uuid",
        "document.object_id_accountable_party",
        "document.nitg_code",
        *well_columns(),
        "document.date_to_be_corrected",
        "document.number_of_monitoring_tubes",
        *component_array_columns(),
    )


def profile_document_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile the keys and JSON value types of the untyped documents per registration type."""
    return validation.profile_keys(
        Workspace(spark, data_dir, out_dir).table("upload_tasks")
    )


def _validate_tasks(workspace: Workspace, registration_type: str) -> DataFrame:
    tasks = filter_records(
        workspace.table("upload_tasks"), registration_type=registration_type
    )
    return validation.validate_documents(tasks, DOCUMENT_SCHEMAS[registration_type])


def _publish_validation_results(
    workspace: Workspace, name: str, validated: DataFrame
) -> DataFrame:
    """Write valid and rejected tasks to separate partitions in a single pass, and return one row per error."""
    with_verdict = validated.withColumn(
        "verdict", F.when(has_errors(), "rejected").otherwise("valid")
    )
    published = workspace.publish(name, with_verdict, partition_by=["verdict"])
    return filter_records(published, verdict="rejected").select(
        "uuid", F.inline("faults")
    )


def _publish_typed_documents(
    workspace: Workspace, sound: DataFrame, registration_type: str
) -> DataFrame:
    return workspace.publish(
        f"documents/{registration_type}",
        validation.conform_documents(sound, registration_type),
    )
