"""Helpers shared across jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from phreatic.operators.faults import ValidationResult
from phreatic.operators.relational import filter_records
from phreatic.schemas.sheets import CONSTRUCTION, WORKLIST_SHEETS
from phreatic.sources.files import create_reader
from phreatic.sources.sheets import read_sheet
from phreatic.workspace import Workspace

MAX_CONCURRENT_WRITES = 8


def run_concurrently(workspace: Workspace, *writes: Callable[[], object]) -> list:
    """Run independent writes concurrently, since sequential small writes underutilize the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_WRITES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(workspace.spark)(write))
            for write in writes
        ]
        return [future.result() for future in futures]


def quarantine_rejected(
    workspace: Workspace, name: str, validation: ValidationResult
) -> DataFrame:
    """Quarantine the rejected rows under ``name`` and return the valid rows."""
    workspace.quarantine(name, validation.rejected)
    return validation.valid


def publish_valid(
    workspace: Workspace, name: str, validation: ValidationResult
) -> DataFrame:
    """Like ``quarantine_rejected``, but also publish the valid rows as the table ``name``."""
    published, _ = run_concurrently(
        workspace,
        lambda: workspace.publish(name, validation.valid),
        lambda: workspace.quarantine(name, validation.rejected),
    )
    return published


def read_responses(workspace: Workspace, path: str) -> DataFrame:
    """Read a sender's responses for submitted tasks from a Parquet table of ``task_id`` and ``status``."""
    return (
        create_reader(workspace.spark, "task_id string, status string")
        .load(path)
        .select("task_id", "status")
    )


def construction_sheet(workspace: Workspace, export_path: str | None) -> DataFrame:
    """Read the construction sheet from ``export_path`` if given, otherwise from the workspace table."""
    if export_path is None:
        return workspace.table("construction_sheet")
    return quarantine_rejected(
        workspace,
        "construction_sheet",
        read_sheet(workspace.spark, export_path, CONSTRUCTION),
    )


def read_worklist(
    workspace: Workspace, name: str, export_path: str | None
) -> DataFrame:
    """Read the worklist ``name`` from ``export_path`` if given, otherwise from the ``worklists`` table."""
    layout = WORKLIST_SHEETS[name]
    if export_path is None:
        return filter_records(workspace.table("worklists"), sheet=name).select(
            layout.names
        )
    return quarantine_rejected(
        workspace, f"{name}_sheet", read_sheet(workspace.spark, export_path, layout)
    )
