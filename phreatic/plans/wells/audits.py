"""Detect inconsistencies in the well records before they are submitted to the registry."""

from pyspark.sql import DataFrame, SparkSession

from phreatic.operators import well_audits
from phreatic.plans.common import construction_sheet
from phreatic.workspace import Workspace

__all__ = [
    "audit_electrode_references",
    "audit_tubes",
    "sheet_conflicts",
    "sheet_registry_differences",
]


def sheet_conflicts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sheet: str | None = None
) -> DataFrame:
    """Find wells with conflicting worksheet rows, for which registration would silently use the first row."""
    return well_audits.sheet_conflicts(
        construction_sheet(Workspace(spark, data_dir, out_dir), sheet)
    )


def sheet_registry_differences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sheet: str | None = None
) -> DataFrame:
    """Classify the worksheet's wells and tubes as new, corrected or unchanged relative to the registry."""
    workspace = Workspace(spark, data_dir, out_dir)
    return well_audits.sheet_registry_differences(
        construction_sheet(workspace, sheet),
        workspace.table("wells"),
        workspace.table("tubes"),
    )


def audit_tubes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check the registered tubes for unknown wells, duplicate numbers and inconsistent cables."""
    workspace = Workspace(spark, data_dir, out_dir)
    return well_audits.audit_tubes(workspace.table("tubes"), workspace.table("wells"))


def audit_electrode_references(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check that resistance configurations reference existing, usable electrodes in their dossier's tube."""
    workspace = Workspace(spark, data_dir, out_dir)
    return well_audits.audit_electrode_references(
        *map(workspace.table, ["change_log", "dossiers", "tubes"])
    )
