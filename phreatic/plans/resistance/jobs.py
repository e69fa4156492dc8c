"""Build and validate resistance dossier documents as JSON without an envelope. Invalid documents are quarantined."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.operators import resistance
from phreatic.operators.envelopes import serialize_bare_documents
from phreatic.operators.faults import has_errors
from phreatic.operators.relational import filter_records, union_all
from phreatic.operators.resistance import (
    EMM_INSTRUMENT,
    EMM_MEASUREMENT,
    GEM_CONFIGURATION,
    GEM_MEASUREMENT,
)
from phreatic.plans.common import quarantine_rejected, publish_valid, run_concurrently
from phreatic.schemas.documents import (
    COIL_INSTRUMENT,
    COIL_MEASUREMENT,
    ELECTRODE_CONFIGURATIONS,
    ELECTRODE_MEASUREMENT,
    ELECTRODE_ROLES,
)
from phreatic.workspace import Workspace

__all__ = [
    "coil_measurement_documents",
    "electrode_measurement_documents",
    "resistance_setup_documents",
    "validate_resistance_documents",
]

_COIL_NAMES = ("transmitter_coil", "primary_receiver_coil", "secondary_receiver_coil")


def resistance_setup_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one document of electrode-pair configurations per dossier, and one document per instrument."""
    workspace = Workspace(spark, data_dir, out_dir)
    changes = workspace.table("change_log")
    configurations = publish_valid(
        workspace,
        "electrode_configurations",
        resistance.build_electrode_configurations(changes),
    )
    instruments = quarantine_rejected(
        workspace, "coil_instruments", resistance.coil_instruments(changes)
    )
    source_keys = ["change_id", "bro_id"]
    workspace.bare_documents().add(
        serialize_bare_documents(
            configurations, GEM_CONFIGURATION, ELECTRODE_CONFIGURATIONS, source_keys
        ).union(
            serialize_bare_documents(
                instruments, EMM_INSTRUMENT, COIL_INSTRUMENT, source_keys
            )
        )
    )

    configurations_path = "document.measurement_configurations"
    electrode_template = "struct(c.{0}_cable_number AS cable_number, c.{0}_electrode_number AS electrode_number)"
    configuration_summary = configurations.selectExpr(
        *source_keys,
        f"'{GEM_CONFIGURATION}' AS document_type",
        f"{configurations_path}.measurement_configuration_id AS measurement_configuration_ids",
        *(
            f"transform({configurations_path}, c -> {electrode_template.format(role)}) AS {role}"
            for role in ELECTRODE_ROLES
        ),
    )
    position_columns = [
        F.col(f"document.relative_position_{coil}").alias(coil) for coil in _COIL_NAMES
    ]
    instrument_summary = instruments.select(
        *source_keys,
        F.lit(EMM_INSTRUMENT).alias("document_type"),
        "document.instrument_configuration_id",
        F.struct(*position_columns).alias("relative_position"),
        "document.secondary_receiver_coil_available",
        "document.coil_frequency_known",
        "document.coil_frequency",
        "document.instrument_length",
    )
    return union_all([configuration_summary, instrument_summary])


def electrode_measurement_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the electrode resistance values for each dossier and date, including the calculation if present."""
    workspace = Workspace(spark, data_dir, out_dir)
    changes = workspace.table("change_log")
    documents = publish_valid(
        workspace, "electrode_measurements", resistance.electrode_measurements(changes)
    )
    source_keys = ["bro_id", "event_date"]
    workspace.bare_documents().add(
        serialize_bare_documents(
            documents, GEM_MEASUREMENT, ELECTRODE_MEASUREMENT, source_keys
        )
    )
    calculation_field = "related_calculated_apparent_formation_resistance"
    calculation = F.col(calculation_field).cast(changes.schema["calculation"].dataType)
    return (
        documents.select("bro_id", "document.*")
        .withColumn("calculation", calculation)
        .drop(calculation_field)
    )


def coil_measurement_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each electromagnetic measurement with its measured and calculated series."""
    workspace = Workspace(spark, data_dir, out_dir)
    documents = quarantine_rejected(
        workspace,
        "coil_measurements",
        resistance.coil_measurements(workspace.table("change_log")),
    )
    workspace.bare_documents().add(
        serialize_bare_documents(
            documents, EMM_MEASUREMENT, COIL_MEASUREMENT, ["change_id", "bro_id"]
        )
    )
    return documents.select("change_id", "bro_id", "document.*")


def validate_resistance_documents(
    spark: SparkSession, landing_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate incoming resistance documents in either key naming convention, and return each with its errors.

    ``landing_dir`` is a Parquet table with ``document_type`` and a JSON ``payload``; any other columns are
    passed through. Valid documents are written to the typed table ``documents/<type>``, and the rest are quarantined.
    """
    workspace = Workspace(spark, out_dir=out_dir)
    partition_column = F.when(has_errors(), "rejected").otherwise(
        F.col("document_type")
    )
    validated = resistance.validate_bare_documents(
        spark.read.parquet(landing_dir)
    ).withColumn("folder", partition_column)
    validated = workspace.publish(
        "checked_resistance_documents", validated, partition_by=["folder"]
    )

    def read_partition(name: str) -> DataFrame:
        return filter_records(validated, folder=name).drop("folder")

    def publish_typed_documents(document_type: str) -> None:
        workspace.publish(
            f"documents/{document_type}",
            resistance.conform_bare_documents(
                read_partition(document_type), document_type
            ),
        )

    publish_actions = [
        partial(publish_typed_documents, document_type)
        for document_type in resistance.BARE_DOCUMENT.kinds
    ]
    run_concurrently(
        workspace,
        partial(
            workspace.quarantine, "resistance_documents", read_partition("rejected")
        ),
        *publish_actions,
    )
    return validated.drop("payload", "folder")
