"""Jobs that analyze level time series for outages, drift, out-of-range values and trends."""

from pyspark.sql import DataFrame, SparkSession

from phreatic.operators import hydrographs, well_history
from phreatic.workspace import Workspace

__all__ = [
    "approx_level_percentiles",
    "control_versus_sensor",
    "fit_seasonal_levels",
    "procedure_gaps_and_overlaps",
    "reading_gaps",
    "readings_outside_limits",
]


def procedure_gaps_and_overlaps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find gaps and overlaps in procedure periods, where readings would be dropped or delivered twice."""
    workspace = Workspace(spark, data_dir, out_dir)
    return hydrographs.procedure_gaps_and_overlaps(
        workspace.table("level_series"), workspace.table("readings")
    )


def readings_outside_limits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find levels above the tube top as of the reading date, or below the filter bottom."""
    workspace = Workspace(spark, data_dir, out_dir)
    return hydrographs.readings_outside_limits(
        *map(workspace.table, ["readings", "level_series", "locations", "dossiers"]),
        tube_tops=well_history.tube_top_history(workspace.table("change_log")),
    )


def reading_gaps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, factor: int = 3
) -> DataFrame:
    """Find sensor outages: gaps longer than ``factor`` times the series' sampling interval."""
    workspace = Workspace(spark, data_dir, out_dir)
    return hydrographs.reading_gaps(
        workspace.table("readings"), workspace.table("level_series"), factor
    )


def control_versus_sensor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tolerance_hours: int = 12
) -> DataFrame:
    """Compare each manual measurement with the nearest sensor reading to detect sensor drift."""
    workspace = Workspace(spark, data_dir, out_dir)
    return hydrographs.control_versus_sensor(
        workspace.table("readings"),
        workspace.table("level_series"),
        tolerance_hours * 3600,
    )


def approx_level_percentiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute approximate low, median and high groundwater level percentiles for each series."""
    workspace = Workspace(spark, data_dir, out_dir)
    return hydrographs.compute_level_percentiles(
        workspace.table("readings"), workspace.table("level_series")
    )


def fit_seasonal_levels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a trend and annual seasonality to each sensor series to detect declining groundwater levels."""
    workspace = Workspace(spark, data_dir, out_dir)
    return hydrographs.fit_seasonal_trend(
        workspace.table("readings"), workspace.table("level_series")
    )
