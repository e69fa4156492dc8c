"""Readers for CSV and Parquet worksheet exports that match columns by header."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    LongType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from phreatic.operators.faults import ValidationResult, split_by_validity
from phreatic.operators.ordering import with_row_numbers
from phreatic.schemas.sheets import Sheet, SheetColumn
from phreatic.sources.csv_files import read_csv
from phreatic.sources.files import materialize, create_reader

_ROW_NO_COLUMN = SheetColumn("row_no", "row_no")
_RAGGED_ROW_COLUMN = "_ragged_row"
# Spark's built-in cast would also accept "5d" and hexadecimal strings as numbers.
_NUMERIC_CELL_PATTERN = r"\A\s*[+-]?(?:[0-9.]+(?:[eE][+-]?[0-9]+)?|NaN|Infinity)\s*\z"


def read_sheet(
    spark: SparkSession, path: str, sheet: Sheet, keep_cells: bool = False
) -> ValidationResult:
    """Load an export of ``sheet``: Parquet if ``path`` ends in ``.parquet``, else UTF-8 CSV with a header.

    Columns may appear in any order, and extra columns are passed through. A missing column gets its
    default value, or raises ``ValueError`` if it is required. A row with a cell that cannot be cast to
    its type is rejected with its raw ``cells``; ``keep_cells`` retains that column on valid rows too.
    Without a ``row_no`` column, rows are numbered by file name and then by position in the file.
    A large CSV file is read in parallel unless one of its cells contains a line break.
    """
    raw_df = _read_cells(spark, path)
    columns = (_ROW_NO_COLUMN, *sheet.columns)
    headers = {
        c.name: h for c in columns for h in (c.name, c.header) if h in raw_df.columns
    }
    missing_columns = [c.name for c in columns if c.required and c.name not in headers]
    if missing_columns:
        raise ValueError(
            f"The export at {path} lacks the required columns {', '.join(missing_columns)}."
        )

    schema = StructType.fromDDL(sheet.table.schema)
    typed_columns, error_checks = [], []
    for c in columns:
        target_type = schema[c.name].dataType
        if c.name not in headers:
            typed_columns.append(F.lit(c.default).cast(target_type).alias(c.name))
            continue
        cell = _quoted_col(headers[c.name])
        value = _cast_cell(cell, raw_df.schema[headers[c.name]].dataType, target_type)
        typed_columns.append(value.alias(c.name))
        error_checks.append(
            F.when(cell.isNotNull() & value.isNull(), _error_struct(c.name, "type"))
        )
    if _RAGGED_ROW_COLUMN in raw_df.columns:
        error_checks.append(
            F.when(
                F.col(_RAGGED_ROW_COLUMN).isNotNull(), _error_struct("", "cell_count")
            )
        )

    extra_columns = [
        _quoted_col(name)
        for name in raw_df.columns
        if name not in {*headers, *headers.values(), _RAGGED_ROW_COLUMN}
    ]
    errors = F.array_compact(F.array(*error_checks))
    validated_df = raw_df.select(
        *typed_columns,
        *extra_columns,
        F.struct("*").alias("cells"),
        errors.alias("faults"),
    )
    # The CSV reader detects ragged rows only when all columns are read, so materialize to prevent column pruning.
    valid_df, rejected_df = split_by_validity(materialize(validated_df))
    return ValidationResult(
        valid_df if keep_cells else valid_df.drop("cells"),
        rejected_df.select("row_no", "cells", "faults"),
    )


def read_sheet_headers(spark: SparkSession, path: str) -> list[str]:
    """Return the export's original column headers."""
    return _load_sheet_files(spark, path).columns


def _read_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read raw cells, as strings for CSV. CSV files with mismatched headers fail instead of being read by position."""
    source_dfs = [_load_sheet_files(spark, path)]
    if not _is_parquet(path):
        schema = source_dfs[0].schema.add(_RAGGED_ROW_COLUMN, "string")
        source_dfs = read_csv(
            spark,
            path,
            schema,
            columnNameOfCorruptRecord=_RAGGED_ROW_COLUMN,
            enforceSchema=False,
        )
    if _ROW_NO_COLUMN.name in source_dfs[0].columns:
        return reduce(DataFrame.union, source_dfs)
    position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    indexed_dfs = (
        df.select(position.alias("place"), F.struct("*").alias("cells"))
        for df in source_dfs
    )
    return with_row_numbers(reduce(DataFrame.union, indexed_dfs), "place").select(
        _ROW_NO_COLUMN.name, "cells.*"
    )


def _load_sheet_files(spark: SparkSession, path: str) -> DataFrame:
    return create_reader(
        spark, file_format="parquet" if _is_parquet(path) else "csv"
    ).load(path)


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _quoted_col(header: str) -> Column:
    return F.col("`" + header.replace("`", "``") + "`")


def _error_struct(path: str, code: str) -> Column:
    return F.struct(F.lit(path).alias("path"), F.lit(code).alias("code"))


def _cast_cell(cell: Column, source_type: DataType, target_type: DataType) -> Column:
    if source_type == target_type:
        return cell
    if isinstance(source_type, TimestampType | TimestampNTZType):
        cell = cell.cast("date")
    text = cell.cast("string")
    if target_type.typeName() == "string":
        return text
    numeric_text = F.when(text.rlike(_NUMERIC_CELL_PATTERN), text)
    if isinstance(target_type, LongType):
        # Spreadsheets write 2 as 2.0; a plain cast would either reject that or truncate 2.5.
        decimal_value = numeric_text.try_cast("decimal(38, 19)")
        return F.when(decimal_value % 1 == 0, decimal_value.try_cast(target_type))
    return numeric_text.try_cast(target_type)
