"""Input and output locations for jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from phreatic.schemas.tables import TABLES
from phreatic.session import apply_defaults
from phreatic.sources.copies import WorkingCopy
from phreatic.sources.files import new_scratch_path, write_folder
from phreatic.sources.outbox import Outbox
from phreatic.sources.stored import (
    AppendOnlyTable,
    RunPartitionedTable,
    VersionedTable,
    get_latest_version_path,
    get_next_version_path,
)

TASK_COLUMNS = (
    "source string, payload string, bro_domain string, registration_type string"
)
RAW_DOCUMENT_SCHEMA = (
    "document_id string, source string, payload string, document_type string"
)


class Workspace:
    """A read-only directory of exported tables and a directory for all job output.

    A job that modifies a table writes to a working copy under ``out_dir``, which all later jobs in the workspace
    read. This lets jobs be chained and reruns see completed work. The working copy picks up newer
    exports. Without ``out_dir``, the run uses a temporary directory that lasts until the application ends.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        out_dir: str | None = None,
    ):
        self.spark = apply_defaults(spark)
        self.data_dir = data_dir
        self.out_dir = out_dir or new_scratch_path(spark, "run")

    def path(self, name: str) -> str:
        """Return the path of ``name`` in the output directory."""
        return f"{self.out_dir}/{name}"

    def table(self, name: str) -> DataFrame:
        """Read an input table, including changes made by jobs in this workspace."""
        return self.working_copy(name).read()

    def working_copy(self, name: str) -> WorkingCopy:
        """Return a mutable view of an input table. A table loaded by a job under that name overrides the export."""
        loaded_path = get_latest_version_path(self.spark, self.stored(name).path)
        export_path = loaded_path or (
            self.data_dir and f"{self.data_dir}/{name}.parquet"
        )
        return WorkingCopy(
            self.spark, self.path(f"copies/{name}"), TABLES[name], export_path
        )

    def stored(
        self,
        name: str,
        key: Sequence[str] = (),
        schema: StructType | str | None = None,
        partition: Column | None = None,
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, self.path(f"tables/{name}"), key, schema, partition
        )

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as a new version of the table ``name`` and return the written rows."""
        return self.stored(name).replace(df, partition_by)

    def growing(self, name: str, key: str, schema: StructType | str) -> AppendOnlyTable:
        """Return the append-only table ``name``, whose appends are idempotent on ``key``."""
        return AppendOnlyTable(self.spark, self.path(f"tables/{name}"), key, schema)

    def by_run(self, name: str, key: str, columns: str) -> RunPartitionedTable:
        """Return the table ``name``, partitioned by run."""
        return RunPartitionedTable(
            self.spark, self.path(f"tables/{name}"), key, columns
        )

    def quarantine(
        self,
        name: str,
        df: DataFrame,
        key: str | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Quarantine rejected rows. Append by ``batch_id`` or ``key`` if given; otherwise replace the earlier rows."""
        path = self.path(f"quarantine/{name}")
        if batch_id is not None:
            AppendOnlyTable(self.spark, f"{path}/added").add_batch(df, batch_id)
        elif key is not None:
            AppendOnlyTable(self.spark, f"{path}/added", key, df.schema).add(df)
        else:
            write_folder(df, get_next_version_path(self.spark, path))

    def quarantined(self, name: str) -> DataFrame:
        """Read the rows quarantined under ``name``."""
        path = self.path(f"quarantine/{name}")
        append_table = AppendOnlyTable(self.spark, f"{path}/added")
        return (
            append_table.read()
            if append_table.exists()
            else VersionedTable(self.spark, path).read()
        )

    def export(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "csv",
        partition_by: Sequence[str] = (),
    ) -> str:
        """Export ``df`` for downstream consumers and return the output directory."""
        version_path = get_next_version_path(self.spark, self.path(f"exports/{name}"))
        write_folder(df, version_path, file_format, partition_by)
        return version_path

    def outbox(self, name: str = "outbox") -> Outbox:
        """Return the outbox of all tasks ever queued for the registry, partitioned by domain and registration type.

        ``payload`` is the JSON to post and ``source`` identifies the rows it was built from.
        """
        return Outbox(
            self.spark,
            self.path(name),
            TASK_COLUMNS,
            ["bro_domain", "registration_type"],
        )

    def live_tasks(self) -> DataFrame:
        """Return the outbox tasks that a sender should post, excluding superseded and retracted ones."""
        return self.outbox().live()

    def bare_documents(self) -> AppendOnlyTable:
        """Return the table of JSON documents whose type cannot be submitted as a task, partitioned by type."""
        path = self.path("documents")
        return AppendOnlyTable(
            self.spark, path, "document_id", RAW_DOCUMENT_SCHEMA, ["document_type"]
        )
