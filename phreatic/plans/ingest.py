"""Jobs that ingest landing files into workspace tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.operators.constructions import normalize_cables
from phreatic.operators.faults import ValidationResult
from phreatic.operators.relational import union_all
from phreatic.operators.well_corrections import conform_exports
from phreatic.plans.common import construction_sheet, quarantine_rejected, publish_valid
from phreatic.plans.wells.views import cable_array_columns
from phreatic.schemas.documents import TUBE_RECORD, WELL_RECORD
from phreatic.schemas.tables import WELLS
from phreatic.sources.pages import read_reading_pages, read_task_pages
from phreatic.sources.records import read_json_records, align_to_schema
from phreatic.workspace import Workspace

__all__ = [
    "conform_well_tables",
    "ingest_construction_csv",
    "ingest_reading_pages",
    "ingest_task_pages",
    "ingest_well_records",
]


def ingest_task_pages(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str | None = None,
    *,
    multi_line: bool = False
) -> DataFrame:
    """Load the delivery service's pages into the ``upload_tasks`` table; malformed pages are quarantined."""
    workspace = Workspace(spark, out_dir=out_dir)
    return publish_valid(
        workspace, "upload_tasks", read_task_pages(spark, landing_dir, multi_line)
    )


def ingest_reading_pages(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str | None = None,
    *,
    multi_line: bool = False
) -> DataFrame:
    """Load the series store's pages into the ``readings`` table; malformed pages are quarantined.

    The returned rows hold numeric source values in ``level`` and string source values in ``value_text``.
    """
    workspace = Workspace(spark, out_dir=out_dir)
    readings = publish_valid(
        workspace, "readings", read_reading_pages(spark, landing_dir, multi_line)
    )
    leading_columns = ["reading_id", "series_id", "time", "level", "value_text"]
    return readings.select(
        *leading_columns, *readings.drop("value", *leading_columns).columns
    )


def ingest_construction_csv(
    spark: SparkSession, sheet: str, out_dir: str | None = None
) -> DataFrame:
    """Load a worksheet export into the ``construction_sheet`` table; rows with type errors are quarantined."""
    workspace = Workspace(spark, out_dir=out_dir)
    return workspace.publish("construction_sheet", construction_sheet(workspace, sheet))


def ingest_well_records(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str | None = None,
    *,
    overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Load schemaless JSON records into the ``wells`` table. The legacy NITG code is always read as a string.

    ``overrides`` maps additional columns to the Spark type to read them as. Malformed lines are
    quarantined.
    """
    workspace = Workspace(spark, out_dir=out_dir)
    records = read_json_records(
        spark,
        landing_dir,
        {"nitg_code": "string", "nitgCode": "string", **(overrides or {})},
    )
    return workspace.publish(
        "wells",
        align_to_schema(quarantine_rejected(workspace, "wells", records), WELLS.schema),
    )


def conform_well_tables(
    spark: SparkSession,
    out_dir: str | None = None,
    *,
    wells: Sequence[str],
    tubes: Sequence[str]
) -> DataFrame:
    """Load loosely typed Parquet exports in either naming convention into the ``wells`` and ``tubes`` tables.

    Records with a missing, null or wrongly typed field are quarantined. Returns every record, with error
    paths for rejected records and the main field values for valid ones.
    """
    workspace = Workspace(spark, out_dir=out_dir)
    valid, rejected = conform_exports(
        [spark.read.parquet(path) for path in wells], WELL_RECORD, "bro_id"
    )
    valid = valid.withColumnRenamed("offset", "datum_offset")
    typed_wells = publish_valid(workspace, "wells", ValidationResult(valid, rejected))
    valid, rejected = conform_exports(
        [spark.read.parquet(path) for path in tubes], TUBE_RECORD, "gmw_bro_id"
    )
    valid = valid.withColumn("geo_ohm_cables", normalize_cables()).fillna(
        0, "number_of_geo_ohm_cables"
    )
    typed_tubes = publish_valid(workspace, "tubes", ValidationResult(valid, rejected))

    def build_report(
        table_name: str,
        well_id_column: str,
        valid_df: DataFrame,
        *value_columns: Column | str
    ) -> DataFrame:
        id_columns = [
            F.lit(table_name).alias("source_table"),
            "uuid",
            F.col(well_id_column).alias("bro_id"),
        ]
        rejected_df = workspace.quarantined(table_name).select(
            *id_columns, F.sort_array("faults.path").alias("fault_paths")
        )
        return union_all(
            [
                valid_df.select(
                    *id_columns, F.array().alias("fault_paths"), *value_columns
                ),
                rejected_df,
            ]
        )

    well_columns = [
        "nitg_code",
        "owner",
        "well_construction_date",
        "delivered_location",
        "datum_offset",
    ]
    tube_columns = [
        "tube_number",
        "tube_status",
        "tube_top_diameter",
        "tube_top_position",
        "screen_length",
    ]
    cable_columns = cable_array_columns("coalesce(geo_ohm_cables, array())")
    return union_all(
        [
            build_report(
                "wells", "bro_id", typed_wells, *well_columns, "ground_level_position"
            ),
            build_report(
                "tubes",
                "gmw_bro_id",
                typed_tubes,
                *tube_columns,
                "number_of_geo_ohm_cables",
                *cable_columns
            ),
        ]
    )
