"""Jobs that maintain the dossier ids on locations. Updates go to the workspace's copy of ``locations``."""

from pyspark.sql import DataFrame, SparkSession

from phreatic.operators import duplicates, locations
from phreatic.operators.locations import IMBRO_A_KEY, IMBRO_KEY
from phreatic.operators.ordering import with_row_numbers
from phreatic.plans.common import read_worklist
from phreatic.sources.files import materialize
from phreatic.workspace import Workspace

__all__ = [
    "audit_location_dossier_ids",
    "backfill_ids_by_code",
    "backfill_ids_by_regime",
    "propose_location_dossiers",
    "repoint_merged_locations",
]


def backfill_ids_by_regime(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill each completed start registration's dossier id on its location, under its regime's metadata key.

    Returns the updated locations. Tasks with no matching location are quarantined.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    updated, unmatched = locations.backfill_by_regime(
        workspace.table("upload_tasks"), workspace.table("locations")
    )
    workspace.quarantine("started_dossiers", unmatched)
    backfilled = locations.with_metadata_ids(
        _save_locations(workspace, updated),
        gld_id_imbro=IMBRO_KEY,
        gld_id_imbro_a=IMBRO_A_KEY,
    )
    return backfilled.select(
        "uuid", "code", "gld_id_imbro", "gld_id_imbro_a", "extra_metadata"
    )


def backfill_ids_by_code(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sheet: str | None = None
) -> DataFrame:
    """Backfill location dossier ids from a worksheet, so that the locations' readings can be delivered.

    Returns the updated locations. Rows with no matching location are quarantined.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    updated, unmatched = locations.backfill_by_code(
        read_worklist(workspace, "ids", sheet), workspace.table("locations")
    )
    workspace.quarantine("dossier_ids", unmatched)
    return _save_locations(workspace, updated).select(
        "uuid", "code", "previous_bro_id", "bro_id", "extra_metadata"
    )


def repoint_merged_locations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sheet: str | None = None
) -> DataFrame:
    """Remap every location that still references a retired dossier to the final surviving dossier."""
    workspace = Workspace(spark, data_dir, out_dir)
    chains = duplicates.resolve_merge_chains(
        read_worklist(workspace, "duplicates", sheet)
    )
    affected = _save_locations(
        workspace,
        locations.remap_retired_dossiers(workspace.table("locations"), chains),
    )
    return affected.select(
        "uuid", "code", "previous_bro_id", "bro_id", "repointed", "extra_metadata"
    )


def audit_location_dossier_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate location dossier ids against the registry before readings are delivered to those dossiers."""
    workspace = Workspace(spark, data_dir, out_dir)
    return locations.audit_dossier_ids(
        workspace.table("locations"), workspace.table("dossiers")
    )


def propose_location_dossiers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Propose a matching registered dossier for each location with pending readings but no dossier id.

    Matches are exported as the ``ids`` sheet, which can be passed to ``backfill_ids_by_code`` after
    manual review. The remaining locations need a new dossier.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    proposed = locations.propose_dossiers(
        *map(workspace.table, ["locations", "level_series", "readings", "dossiers"])
    )
    proposals = workspace.publish("dossier_proposals", proposed)
    ids = proposals.filter("action = 'note'").selectExpr(
        "code AS object_id_accountable_party", "bro_id"
    )
    workspace.export("ids", with_row_numbers(ids, *ids.columns))
    return proposals


def _save_locations(workspace: Workspace, updated: DataFrame) -> DataFrame:
    updated = materialize(updated)
    workspace.working_copy("locations").update(updated)
    return updated
