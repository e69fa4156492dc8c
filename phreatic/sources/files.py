"""File formats, folder listings and scratch space on the cluster's shared storage."""

import hashlib
import logging
import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

logger = logging.getLogger(__name__)

FORMAT_OPTIONS = {
    # A document can reach a megabyte. Small row groups and frequent size checks bound the writer's buffer.
    "parquet": {
        "parquet.block.size": str(32 << 20),
        "parquet.page.size.row.check.max": "200",
    },
    # RFC 4180, preserving whitespace and line breaks inside cells.
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {"ignoreNullFields": "false"},
}

COMPACT_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}
"""Delta-encoded Parquet for large tables. Spark underestimates its size in joins: see ``relational.with_size_hint``."""

_scoped_scratch_paths: ContextVar[list | None] = ContextVar(
    "scratch_in_scope", default=None
)
_scratch_roots: dict[tuple[str, str], str] = {}


def write_folder(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    subfolders: Sequence[str] = (),
    compact: bool = False,
) -> None:
    """Write ``df`` to a new folder, adding a ``_SUCCESS`` marker on completion.

    The ``subfolders`` are created even if no rows are written to them.
    """
    writer = df.write.format(file_format).options(**FORMAT_OPTIONS[file_format])
    writer = writer.options(**COMPACT_OPTIONS) if compact else writer
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    for name in subfolders:
        make_folder(df.sparkSession, f"{path}/{name}")
    writer.mode("append" if subfolders else "errorifexists").partitionBy(
        *partition_by
    ).save(path)
    logger.info("Wrote %s", path)


def create_reader(
    spark: SparkSession,
    schema: StructType | str | None = None,
    file_format: str = "parquet",
) -> DataFrameReader:
    """Create a reader with the same format options as ``write_folder``."""
    reader = spark.read.format(file_format).options(**FORMAT_OPTIONS[file_format])
    return reader if schema is None else reader.schema(schema)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with a scheme. Unqualified paths resolve to the cluster's default file system, not local disk."""
    if ":/" in path:
        return path
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def compute_listing_digest(spark: SparkSession, path: str) -> str:
    """Return a digest that changes when the file or folder is rewritten, or an empty string if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    entries = [
        (entry.getLen(), entry.getModificationTime())
        for entry in file_system.listStatus(hadoop_path)
    ]
    size = file_system.getContentSummary(hadoop_path).getLength()
    return hashlib.sha256(repr([size, *sorted(entries)]).encode()).hexdigest()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors. Its contents are deleted when the application exits."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, partition_by: Sequence[str] = (), compact: bool = False
) -> DataFrame:
    """Write ``df`` to a scratch table on shared storage and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss. It also gives Spark the actual size,
    so a later join broadcasts the table only if it really is small. The table is deleted when the
    enclosing ``scratch_scope`` exits, or otherwise when the application does.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "scratch")
    write_folder(df, path, partition_by=partition_by, compact=compact)
    scratch_paths = _scoped_scratch_paths.get()
    if scratch_paths is not None:
        scratch_paths.append(_resolve_hadoop_path(spark, path))
    return create_reader(spark, df.schema).load(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch tables on exit, so they do not accumulate in a long-running stream."""
    scratch_paths = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for file_system, hadoop_path in scratch_paths:
            file_system.delete(hadoop_path, True)


def _get_scratch_root(spark: SparkSession) -> str:
    """This application's own new folder under ``spark.checkpoint.dir``.

    Only a session that runs in a single process may leave that setting out. It then uses the folder in the
    environment variable ``PHREATIC_SCRATCH_DIR``, or else its warehouse.
    """
    context = spark.sparkContext
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not base_dir:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that the whole cluster shares."
            )
        base_dir = os.environ.get("PHREATIC_SCRATCH_DIR") or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
    cache_key = (context.applicationId, base_dir)
    if cache_key not in _scratch_roots:
        file_system, root = _resolve_hadoop_path(
            spark, f"{base_dir.rstrip('/')}/phreatic-{uuid.uuid4().hex}"
        )
        file_system.mkdirs(root)
        file_system.deleteOnExit(root)
        _scratch_roots[cache_key] = file_system.makeQualified(root).toString()
    return _scratch_roots[cache_key]


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
