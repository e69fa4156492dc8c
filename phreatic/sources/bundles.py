"""Write bulk uploads as CSV rows, with one JSON manifest record per bundle.

Rows are sorted by ``bundle_id``, their first column, and split into evenly sized partitions. Large bundles are thus
written by many tasks, small ones share a file, and each manifest record lists the few files that contain its rows.
"""

import math
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phreatic.functions.columns import ColumnOrName, column, collect_sorted_list
from phreatic.operators.relational import join_lookup
from phreatic.sources.files import materialize
from phreatic.workspace import Workspace

ROWS_PER_PART_RANGE = range(1000, 2_000_000)
"""Partitions shrink below the maximum only to use all cores, and exceed it only if shuffle partitions are too few."""

_BUNDLE_SLOTS = 1 << 20
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary, part int"
)


class BundleFile(NamedTuple):
    """A completed CSV export: the ``rows`` written and the ``files`` that contain each ``bundle_id``."""

    rows: DataFrame
    files: DataFrame


def write_bundle_rows(
    workspace: Workspace,
    name: str,
    df: DataFrame,
    serial: ColumnOrName,
    *tiebreakers: str,
) -> BundleFile:
    """Write ``df`` clustered by bundle and sorted by ``serial``, which must be numeric and non-null.

    The rows are materialized once, shuffled once and written as CSV.
    """
    columns = ["bundle_id", *df.drop("bundle_id").columns]
    materialized_df = materialize(df.select(*columns, column(serial).alias("serial")))
    bucketed_df, num_partitions = _assign_parts(materialized_df)
    sorted_df = bucketed_df.repartitionById(
        num_partitions, "part"
    ).sortWithinPartitions("part", "bundle_id", "serial", *tiebreakers)
    export_dir = workspace.export(
        name, sorted_df.select(*columns, "part"), partition_by=["part"]
    )
    part_files = (
        workspace.spark.read.format("binaryFile")
        .schema(_FILE_LISTING_SCHEMA)
        .load(export_dir)
        .select("part", "path")
    )
    bundle_paths = join_lookup(
        bucketed_df.select("bundle_id", "part").distinct(), part_files, "part"
    )
    files_by_bundle = bundle_paths.groupBy("bundle_id").agg(
        collect_sorted_list("path", "part").alias("files")
    )
    return BundleFile(materialized_df.select(columns), files_by_bundle)


def write_manifest(
    workspace: Workspace,
    name: str,
    bundles: DataFrame,
    files_by_role: dict[str, BundleFile],
    **records: Column,
) -> None:
    """Write one JSON line per bundle with its id, its ``records`` and its file paths for each role.

    A ``BundleFile`` is only created after its rows are written, so the manifest is never written before the data.
    """
    manifest = bundles.select(
        "bundle_id", *(record.alias(key) for key, record in records.items())
    )
    for role, bundle_file in files_by_role.items():
        manifest = manifest.join(
            bundle_file.files.withColumnRenamed("files", role), "bundle_id", "left"
        )
    files_struct = F.struct(
        *(F.coalesce(role, F.array()).alias(role) for role in files_by_role)
    )
    workspace.export(
        name,
        manifest.select("bundle_id", *records, files_struct.alias("files")),
        "json",
    )


def _assign_parts(df: DataFrame) -> tuple[DataFrame, int]:
    """Return ``df`` with a range partition id in ``part``, and the number of partitions.

    Each row gets a numeric range key: the integer part is its bundle's hash, the fraction its normalized serial.
    Approximate quantiles split the keys evenly. The boundaries are then constants, so assignment is deterministic:
    task retries give the same result, and partition ids can be recomputed for the manifest instead of being stored.
    """
    spark = df.sparkSession
    row_count, min_serial, max_serial = df.agg(
        F.count("*"), F.zeroifnull(F.min("serial")), F.zeroifnull(F.max("serial"))
    ).first()
    target_partitions = max(
        min(
            row_count // ROWS_PER_PART_RANGE.start,
            spark.sparkContext.defaultParallelism,
        ),
        row_count // ROWS_PER_PART_RANGE.stop + 1,
    )
    num_partitions = min(
        target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    normalized_serial = (F.col("serial").cast("double") - min_serial) / float(
        max_serial - min_serial + 1
    )
    keyed_df = df.withColumn(
        "place",
        F.pmod(F.xxhash64("bundle_id"), F.lit(_BUNDLE_SLOTS)) + normalized_serial,
    )
    boundaries = keyed_df.approxQuantile(
        "place",
        [n / num_partitions for n in range(num_partitions)],
        0.1 / num_partitions,
    )[1:]
    splits = sorted({-math.inf, *boundaries, _BUNDLE_SLOTS, math.inf})
    bucketed_df = Bucketizer(
        splits=splits, inputCol="place", outputCol="part"
    ).transform(keyed_df)
    return bucketed_df.withColumn("part", F.col("part").cast("int")), len(splits) - 1
