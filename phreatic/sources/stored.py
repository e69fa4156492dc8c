"""Job output tables, stored as versioned directories of plain Parquet.

Every write creates a new version, which becomes visible only once Spark has written its _SUCCESS marker.
Nothing is overwritten or deleted, so a job that fails midway leaves the previous state readable. A table
supports only one writer at a time.
"""

from collections.abc import Callable, Collection, Iterable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from phreatic.operators.relational import (
    BROADCAST_ROWS,
    first_per_window,
    repartition_by_id_block,
    join_lookup,
    spread,
    union_all,
)
from phreatic.sources.files import (
    list_child_names,
    exists,
    materialize,
    create_reader,
    write_folder,
)

_PARTITION_COLUMN = "part"
_IS_INCOMING_COLUMN = "is_offered"


def get_next_version_path(spark: SparkSession, path: str) -> str:
    """Return the next version directory under ``path``, numbered after all others, including incomplete ones."""
    last_version = max(_list_versions(spark, path), default="version=0")
    return f"{path}/version={int(last_version.rpartition('=')[2]) + 1:08d}"


def list_complete_versions(spark: SparkSession, path: str) -> list[str]:
    """List the complete version directories under ``path``, oldest first."""
    return [
        version_path
        for version_path in _list_versions(spark, path)
        if _is_complete(spark, version_path)
    ]


def get_latest_version_path(spark: SparkSession, path: str) -> str | None:
    """Return the latest complete version directory, or None if there is none."""
    return next(
        (
            version_path
            for version_path in reversed(_list_versions(spark, path))
            if _is_complete(spark, version_path)
        ),
        None,
    )


def _list_versions(spark: SparkSession, path: str) -> list[str]:
    return [
        f"{path}/{name}"
        for name in list_child_names(spark, path)
        if name.removeprefix("version=").isdecimal()
    ]


def _is_complete(spark: SparkSession, version_path: str) -> bool:
    return exists(spark, f"{version_path}/_SUCCESS")


class VersionedTable:
    """A table read from its latest version, resolved per partition if ``partition`` (such as the month) is set.

    An update by ``key`` rewrites only the affected partitions, and neither reads nor writes the others.
    Partition values must consist of letters, digits and dashes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        schema: StructType | str | None = None,
        partition: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.schema = schema
        self.partition = partition
        self._listings: dict[str, list[str]] = {}

    def exists(self) -> bool:
        return get_latest_version_path(self.spark, self.path) is not None

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the partitions that the rows of ``near`` belong to.

        Later writes do not affect the result. Before the first write, a table with a schema reads as empty.
        """
        if self.schema is None and not self.exists():
            raise FileNotFoundError(f"No table has been stored at {self.path}.")
        return self._read(None if near is None else self._parts_of(near))

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace the partitions present in ``df``, or the whole table if unpartitioned; return the written rows."""
        version_path = get_next_version_path(self.spark, self.path)
        self._write(df, version_path, partition_by)
        return (
            create_reader(self.spark, df.schema)
            .load(version_path)
            .select(*(f"`{name}`" for name in df.columns))
        )

    def upsert(self, df: DataFrame, moved_from: Column | None = None) -> DataFrame:
        """Upsert ``df``, replacing all existing rows with matching keys, and return the upserted rows.

        If a key can move between partitions, ``moved_from`` lists each row's possible previous partitions.
        """
        if not self.exists():
            return self.replace(df)
        df = materialize(df)
        if moved_from is None:
            self._merge(df, df.columns, self._unreplaced)
            return df
        target_partitions = self._parts_of(df)
        previous_partitions = (
            self._parts_of(df, F.explode(moved_from)) - target_partitions
        )
        if target_partitions:
            unmatched_df = self._without(df, target_partitions | previous_partitions)
            self._write(
                df.unionByName(unmatched_df),
                get_next_version_path(self.spark, self.path),
                may_be_empty=previous_partitions,
            )
        return df

    def keep_first(self, df: DataFrame, *order: Column) -> None:
        """Merge ``df`` and deduplicate by key, keeping the first row by ``order``. Existing rows win ties.

        ``df`` is evaluated more than once.
        """
        self._merge(
            df,
            df.columns,
            lambda combined_df, key_window: first_per_window(
                combined_df, key_window.orderBy(*order, _IS_INCOMING_COLUMN)
            ),
        )

    def amend(
        self,
        df: DataFrame,
        change: Column,
        columns: dict[str, Column],
        initial_df: DataFrame | None = None,
    ) -> None:
        """Recompute ``columns`` in the partitions of ``df``, which is evaluated more than once. Inserts no rows.

        The expressions can reference ``change``: its value in the row of ``df`` with the same key, or null if
        there is no match. If the table does not exist yet, it is initialized from all of ``initial_df``.
        """

        def apply_changes(combined_df: DataFrame, key_window: WindowSpec) -> DataFrame:
            with_change_df = combined_df.withColumn(
                "change", F.first("change", ignorenulls=True).over(key_window)
            )
            return (
                with_change_df.filter(~F.col(_IS_INCOMING_COLUMN))
                .withColumns(columns)
                .drop("change")
            )

        self._merge(df, [*self.key, change.alias("change")], apply_changes, initial_df)

    def amend_listed(
        self,
        df: DataFrame,
        columns: dict[str, Column],
        initial_df: DataFrame | None = None,
    ) -> None:
        """Apply ``amend`` on an integer key with ``change`` true. Small key sets are broadcast to avoid a shuffle."""
        row_count = df.count()
        if self.partition is None or row_count > BROADCAST_ROWS:
            self.amend(df, F.lit(True), columns, initial_df)
            return
        (key,) = self.key
        distinct_keys_df = repartition_by_id_block(
            df.select(key), key, row_count
        ).distinct()
        changes_df = materialize(
            distinct_keys_df.select(key, F.lit(True).alias("change"))
        )
        existing_df = self.read(near=df) if self.exists() else initial_df
        updated_df = existing_df.join(
            F.broadcast(changes_df), self.key, "left"
        ).withColumns(columns)
        partitioned_df = updated_df.select(
            *existing_df.columns, self.partition.alias(_PARTITION_COLUMN)
        )
        write_folder(
            partitioned_df,
            get_next_version_path(self.spark, self.path),
            partition_by=[_PARTITION_COLUMN],
            compact=True,
        )

    def delete(self, df: DataFrame) -> None:
        """Delete all rows whose key appears in ``df``."""
        if self.exists() and (partitions := self._parts_of(df)):
            self._write(
                self._without(df, partitions),
                get_next_version_path(self.spark, self.path),
                may_be_empty=partitions,
            )

    def _merge(
        self,
        df: DataFrame,
        columns: Sequence[Column | str],
        merge_fn: Callable[[DataFrame, WindowSpec], DataFrame],
        existing_df: DataFrame | None = None,
    ) -> None:
        """Merge the ``columns`` of ``df`` into the affected partitions by key, using ``merge_fn``, as a new version.

        A single range shuffle on partition and key both co-locates matching rows and determines the file layout.
        """
        partition_cols = [] if self.partition is None else [_PARTITION_COLUMN]
        partition_exprs = [self.partition.alias(name) for name in partition_cols]
        partition_sizes = {
            str(partition): size
            for partition, size in df.groupBy(F.lit(self.partition)).count().collect()
        }
        if self.exists():
            if not partition_sizes:
                return
            existing_df = self._read(partition_sizes)
        combined_df = df.select(
            *columns, *partition_exprs, F.lit(True).alias(_IS_INCOMING_COLUMN)
        )
        row_count = sum(partition_sizes.values())
        if existing_df is not None:
            combined_df = union_all(
                [
                    existing_df.select(
                        "*", *partition_exprs, F.lit(False).alias(_IS_INCOMING_COLUMN)
                    ),
                    combined_df,
                ]
            )
            row_count += existing_df.count()
        merge_key = [*partition_cols, *self.key]
        merged_df = merge_fn(
            spread(combined_df, merge_key, row_count, in_ranges=True),
            Window.partitionBy(*merge_key),
        ).drop(_IS_INCOMING_COLUMN)
        write_folder(
            merged_df,
            get_next_version_path(self.spark, self.path),
            partition_by=partition_cols,
            compact=bool(partition_cols),
        )

    def _unreplaced(self, combined_df: DataFrame, key_window: WindowSpec) -> DataFrame:
        """Return the incoming rows plus unmatched existing rows. As in a join, a null key matches nothing."""
        has_key = F.lit(True)
        for name in self.key:
            has_key &= F.col(name).isNotNull()
        is_replaced = (
            has_key
            & ~F.col(_IS_INCOMING_COLUMN)
            & F.max(_IS_INCOMING_COLUMN).over(key_window)
        )
        return (
            combined_df.withColumn("is_replaced", is_replaced)
            .filter("NOT is_replaced")
            .drop("is_replaced")
        )

    def _without(self, df: DataFrame, partitions: Collection[str]) -> DataFrame:
        existing_df = self._read(partitions)
        return join_lookup(
            existing_df, df.select(self.key).distinct(), self.key, "left_anti"
        ).select(existing_df.columns)

    def _parts_of(
        self, df: DataFrame, partition_expr: Column | None = None
    ) -> set[str]:
        partition_expr = self.partition if partition_expr is None else partition_expr
        return {
            str(row[0]) for row in df.select(F.lit(partition_expr)).distinct().collect()
        }

    def _write(
        self,
        df: DataFrame,
        version_path: str,
        partition_by: Sequence[str] = (),
        may_be_empty: Iterable[str] = (),
    ) -> None:
        if self.partition is None:
            write_folder(df, version_path, partition_by=partition_by)
        else:
            partitioned_df = df.withColumn(_PARTITION_COLUMN, self.partition).hint(
                "rebalance", _PARTITION_COLUMN
            )
            write_folder(
                partitioned_df,
                version_path,
                partition_by=[_PARTITION_COLUMN],
                subfolders=[
                    f"{_PARTITION_COLUMN}={partition}" for partition in may_be_empty
                ],
            )

    def _read(self, partitions: Collection[str] | None) -> DataFrame:
        if self.partition is None:
            paths = filter(None, [get_latest_version_path(self.spark, self.path)])
        else:
            paths = (
                path
                for partition, path in self._newest_parts().items()
                if partitions is None or partition in partitions
            )
        return create_reader(self.spark, self.schema).load(list(paths))

    def _newest_parts(self) -> dict[str, str]:
        for version_path in _list_versions(self.spark, self.path):
            if version_path not in self._listings and _is_complete(
                self.spark, version_path
            ):
                self._listings[version_path] = list_child_names(
                    self.spark, version_path
                )
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{version_path}/{name}"
            for version_path, names in sorted(self._listings.items())
            for name in names
            if name.startswith(f"{_PARTITION_COLUMN}=")
        }


class AppendOnlyTable:
    """An append-only table that skips keys it already contains, so reruns are idempotent."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str | None = None,
        schema: StructType | str | None = None,
        partition_by: Sequence[str] = (),
        compact: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.key = key
        self.schema = schema
        self.partition_by = partition_by
        self.compact = compact

    def exists(self) -> bool:
        return exists(self.spark, self.path)

    def folders(self) -> list[str]:
        names = (
            name
            for name in list_child_names(self.spark, self.path)
            if name.startswith("version=")
        )
        return [
            f"{self.path}/{name}"
            for name in names
            if _is_complete(self.spark, f"{self.path}/{name}")
        ]

    def read(self) -> DataFrame:
        return self._read(self.folders())

    def add(self, df: DataFrame) -> None:
        """Atomically append the rows of ``df`` whose key was not written by an earlier ``add``."""
        if existing_versions := list_complete_versions(self.spark, self.path):
            df = join_lookup(
                df,
                self._read(existing_versions).select(self.key).distinct(),
                self.key,
                "left_anti",
            )
        write_folder(
            df,
            get_next_version_path(self.spark, self.path),
            partition_by=self.partition_by,
            compact=self.compact,
        )

    def add_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch unless already committed. Assumes one stream per table; reads no earlier batches."""
        for version_path in (
            f"{self.path}/version=batch-{batch_id:08d}-{attempt}" for attempt in count()
        ):
            if not exists(self.spark, version_path):
                write_folder(
                    df,
                    version_path,
                    partition_by=self.partition_by,
                    compact=self.compact,
                )
            if _is_complete(self.spark, version_path):
                return

    def _read(self, version_paths: list[str]) -> DataFrame:
        read_options = {"basePath": self.path} if version_paths else {}
        return (
            create_reader(self.spark, self.schema)
            .options(**read_options)
            .load(version_paths)
            .drop("version")
        )


class RunPartitionedTable:
    """One ``AppendOnlyTable`` per run. Reads and writes list files only for the requested runs."""

    def __init__(self, spark: SparkSession, path: str, key: str, columns: str):
        self.spark = spark
        self.path = path
        self.key = key
        self.schema = StructType.fromDDL(f"{columns}, run string")

    def runs(self) -> list[str]:
        return list_child_names(self.spark, self.path)

    def read(self, runs: Iterable[str] | None = None) -> DataFrame:
        version_paths = [
            path
            for run in (self.runs() if runs is None else runs)
            for path in self._of(run).folders()
        ]
        return create_reader(self.spark, self.schema).load(version_paths)

    def add(self, df: DataFrame, run: str) -> None:
        self._of(run).add(df.withColumn("run", F.lit(run)).to(self.schema))

    def _of(self, run: str) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.spark, f"{self.path}/{run}", self.key, self.schema, compact=True
        )
