"""A workspace's view of an input table: the current export with job updates and deletes applied."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from phreatic.functions.times import month_key
from phreatic.operators.relational import join_lookup, join_by_id_block
from phreatic.schemas.tables import Table
from phreatic.sources.files import (
    list_child_names,
    compute_listing_digest,
    materialize,
    create_reader,
)
from phreatic.sources.stored import AppendOnlyTable, VersionedTable

_PREVIOUS_STATES = "earlier_states"
"""Column holding a hash of each previous state of an updated row: as exported, and after each earlier update."""


class WorkingCopy:
    """A mutable view of an input table whose export is read-only and may be refreshed at any time.

    Updates are written to a stored copy, one per export. An updated row is carried over to a refreshed export if
    the exported row matches one of its previous states, including an earlier update written back to the source;
    otherwise the export takes precedence. Deletes are stored separately as tombstones and apply to every export.
    """

    def __init__(
        self, spark: SparkSession, path: str, table: Table, export_path: str | None
    ):
        self.spark = spark
        self.path = path
        self.export = export_path
        self.key = table.key
        self.schema = StructType.fromDDL(table.schema)
        self.partition = month_key(table.dated_by) if table.dated_by else None
        self.tombstones = AppendOnlyTable(
            spark, f"{path}/tombstones", self.key, StructType([self.schema[self.key]])
        )

    def exported(self) -> DataFrame:
        """Read the unmodified source export."""
        if self.export is None:
            raise FileNotFoundError(
                f"There is no data folder to fill {self.path} from."
            )
        return (
            create_reader(self.spark, self.schema)
            .load(self.export)
            .select(self.schema.names)
        )

    def read(self) -> DataFrame:
        """Read the table with updates and deletes applied."""
        copy = self._current()
        df = self.exported() if copy is None else copy.read()
        if self.tombstones.exists():
            df = join_lookup(df, self.tombstones.read(), self.key, "left_anti")
        return df.select(self.schema.names)

    def edited(self, near: DataFrame | None = None) -> DataFrame:
        """Return the updated rows, limited to the month partitions of ``near`` if given."""
        copy = self._current()
        if copy is None:
            return create_reader(self.spark, self.schema).load([]).limit(0)
        return copy.read(near).dropna(subset=_PREVIOUS_STATES).drop(_PREVIOUS_STATES)

    def update(self, df: DataFrame) -> DataFrame:
        """Overwrite all rows that match a row of ``df`` by key, and return the deduplicated updates.

        An update must keep its row in the same month. Once a copy exists, only affected partitions are rewritten.
        """
        updates_df = materialize(df.select(self.schema.names).distinct())
        copy = self._current()
        if not updates_df.isEmpty():
            assignments = {
                name: F.col("change")[name]
                for name in self.schema.names
                if name != self.key
            }
            self._amend(
                copy,
                updates_df,
                assignments,
                F.col(self.key).isNotNull(),
                whole_rows=True,
            )
        return updates_df

    def assign(self, keys_df: DataFrame, column_name: str, value: object) -> None:
        """Set ``column_name`` to ``value`` in all rows that match the integer keys in ``keys_df``.

        Unlike the input to ``update``, ``keys_df`` needs only the key and the table's partition date column.
        """
        keys_df = materialize(keys_df, compact=True)
        copy = self._current()
        needs_update = ~F.col(column_name).eqNullSafe(value)
        if copy is not None:
            candidates_df = (
                copy.read(near=keys_df)
                .filter(needs_update)
                .select(self.key, column_name)
            )
            keys_df = materialize(
                join_by_id_block(keys_df.drop(column_name), candidates_df, self.key),
                compact=True,
            )
        if not keys_df.isEmpty():
            self._amend(copy, keys_df, {column_name: F.lit(value)}, needs_update)

    def remove(self, keys_df: DataFrame) -> None:
        """Write tombstones that exclude these keys from the current export and all later ones."""
        self.tombstones.add(keys_df.select(self.key).distinct())

    def _amend(
        self,
        copy: VersionedTable | None,
        updates_df: DataFrame,
        assignments: dict[str, Column],
        condition: Column,
        whole_rows: bool = False,
    ) -> None:
        """Apply ``assignments`` to rows that match ``updates_df`` by key and satisfy ``condition``.

        Each row's previous state is recorded. With ``whole_rows``, the assignments can reference the matching
        row of ``updates_df`` as ``change``.
        """
        is_changed = F.col("change").isNotNull() & condition
        assignments = assignments | {
            _PREVIOUS_STATES: F.array_union(
                F.coalesce(_PREVIOUS_STATES, F.array()), F.array(self._digest())
            )
        }
        columns = {
            name: F.when(is_changed, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
        initial_df = None
        if copy is None:
            copy = self._next_copy()
            initial_df = self.exported().withColumn(
                _PREVIOUS_STATES, F.lit(None).cast("array<bigint>")
            )
        if whole_rows:
            copy.amend(updates_df, self._row(), columns, initial_df)
        else:
            copy.amend_listed(updates_df, columns, initial_df)

    def _current(self) -> VersionedTable | None:
        """Return the latest stored copy, if any, rebuilding it first if the export has changed."""
        name = next(
            (
                name
                for name in reversed(self._copy_names())
                if self._copy(name).exists()
            ),
            None,
        )
        if name is None:
            return None
        if name.endswith(self._export_digest()):
            return self._copy(name)
        updates_df = (
            self._copy(name)
            .read()
            .dropna(subset=_PREVIOUS_STATES)
            .select(self.key, _PREVIOUS_STATES, self._row().alias("change"))
        )
        joined_df = join_lookup(
            self.exported(), updates_df.distinct(), self.key, "left"
        )
        update_applies = F.col(_PREVIOUS_STATES).isNotNull() & F.array_contains(
            _PREVIOUS_STATES, self._digest()
        )
        copy = self._next_copy()
        copy.replace(
            self._chosen(
                joined_df,
                F.when(update_applies, F.col("change")),
                F.when(update_applies, F.col(_PREVIOUS_STATES)),
            )
        )
        return copy

    def _chosen(
        self, df: DataFrame, updated_row: Column, previous_states: Column
    ) -> DataFrame:
        merged_df = df.select(
            F.coalesce(updated_row, self._row()).alias("row"),
            previous_states.alias(_PREVIOUS_STATES),
        )
        return merged_df.select("row.*", _PREVIOUS_STATES)

    def _row(self) -> Column:
        return F.struct(*self.schema.names)

    def _digest(self) -> Column:
        return F.xxhash64(F.to_json(self._row()))

    def _export_digest(self) -> str:
        return (
            compute_listing_digest(self.spark, self.export)[:16] if self.export else ""
        )

    def _copy_names(self) -> list[str]:
        return [
            name
            for name in list_child_names(self.spark, self.path)
            if name.startswith("export-")
        ]

    def _next_copy(self) -> VersionedTable:
        latest_name = max(self._copy_names(), default="export-0")
        return self._copy(
            f"export-{int(latest_name.split('-')[1]) + 1:08d}-{self._export_digest()}"
        )

    def _copy(self, name: str) -> VersionedTable:
        schema = StructType(list(self.schema)).add(
            _PREVIOUS_STATES, ArrayType(LongType())
        )
        return VersionedTable(
            self.spark, f"{self.path}/{name}", [self.key], schema, self.partition
        )
