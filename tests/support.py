"""Shared test helpers for building small tables and comparing results against DuckDB."""

import csv
import json
import math
import os
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from phreatic import Workspace
from phreatic.schemas.tables import TABLES
from phreatic.sources.stored import list_complete_versions


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@contextmanager
def override_conf(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def corrupted_files(*folders: Path | str) -> Iterator[None]:
    """Temporarily corrupt the part files under ``folders`` so that any attempt to read them fails."""
    original_contents = {
        part_file: part_file.read_bytes()
        for folder in folders
        for part_file in Path(folder).rglob("part-*")
    }
    assert original_contents, "There is nothing to make unreadable."
    for part_file in original_contents:
        part_file.write_bytes(b"not Parquet")
    yield
    for part_file, content in original_contents.items():
        part_file.write_bytes(content)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def make_arrow_table(schema: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from ``rows`` and a DDL ``schema``, filling missing columns with null."""
    rows, spark_schema = list(rows), StructType.fromDDL(schema)
    unknown_columns = {name for row in rows for name in row} - set(spark_schema.names)
    assert not unknown_columns, f"Not in the schema: {unknown_columns}"
    return pa.Table.from_pylist(rows, to_arrow_schema(spark_schema))


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(TABLES[name].schema, rows), TABLES[name].schema
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every table to ``folder`` as Parquet and return its path. Tables not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, table_spec in TABLES.items():
        pq.write_table(
            make_arrow_table(table_spec.schema, tables.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_landing_files(
    folder: Path, table_name: str, *batches: Iterable[Mapping]
) -> str:
    """Append one file per batch, with increasing modification times, and return the table's landing directory."""
    landing_dir = folder / "landing" / table_name
    landing_dir.mkdir(parents=True, exist_ok=True)
    for file_index, rows in enumerate(batches, start=len(list(landing_dir.iterdir()))):
        pq.write_table(
            make_arrow_table(TABLES[table_name].schema, rows),
            landing_dir / f"{file_index}.parquet",
        )
        os.utime(
            landing_dir / f"{file_index}.parquet", (file_index + 1, file_index + 1)
        )
    return str(landing_dir)


def write_task_statuses(folder: Path, statuses: Mapping[str, str | None]) -> str:
    """Write a sender's status report (``task_id``, ``status``) as Parquet and return its path."""
    rows = [
        {"task_id": task_id, "status": status} for task_id, status in statuses.items()
    ]
    pq.write_table(
        make_arrow_table("task_id string, status string", rows),
        folder / "answers.parquet",
    )
    return str(folder / "answers.parquet")


@contextmanager
def interrupt_before_write(ending: str) -> Iterator[None]:
    """Inject and expect a failure just before the job writes a version to a directory with the suffix ``ending``."""
    original_save = DataFrameWriter.save

    def save_or_raise(writer: DataFrameWriter, path: str) -> None:
        if re.search(f"{ending}/version=[^/]+$", path):
            raise InterruptedError("stopped for the test")
        original_save(writer, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(DataFrameWriter, "save", save_or_raise)
        yield


def records(df: DataFrame, *order: str) -> list[dict]:
    """Collect all rows as dicts, sorted by the ``order`` columns."""
    rows = [row.asDict(recursive=True) for row in df.collect()]
    return sorted(
        rows, key=lambda row: [(row[name] is not None, row[name]) for name in order]
    )


def index_by_key(df: DataFrame, key_column: str, *value_columns: str) -> dict:
    """Map each key to its value, or to a tuple if there are several value columns. Keys must be unique."""
    rows = records(df.select(key_column, *value_columns))
    pairs = [
        (key, values[0] if len(values) == 1 else tuple(values))
        for key, *values in map(dict.values, rows)
    ]
    assert len(dict(pairs)) == len(pairs), f"{key_column} repeats"
    return dict(pairs)


def payloads(outbox_df: DataFrame) -> list[dict]:
    """Return the parsed outbox payloads, sorted by ``source``."""
    return [json.loads(row["payload"]) for row in records(outbox_df, "source")]


def fault_paths(rejected_df: DataFrame, key_column: str) -> set[tuple]:
    return {
        (row[key_column], error["path"])
        for row in records(rejected_df)
        for error in row["faults"]
    }


def read_exported_rows(workspace: Workspace, name: str) -> list[dict]:
    """Read the latest version of export ``name`` as an external consumer would, using ``csv`` and ``json``."""
    rows = []
    for part_file in sorted(
        Path(
            list_complete_versions(workspace.spark, workspace.path(f"exports/{name}"))[
                -1
            ]
        ).rglob("part-*")
    ):
        with part_file.open(encoding="utf-8", newline="") as file:
            rows += (
                csv.DictReader(file)
                if part_file.suffix == ".csv"
                else map(json.loads, file)
            )
    return rows


def run_sql(folder: str, query: str) -> tuple[list[str], list[dict]]:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        result = connection.execute(query)
        columns = [description[0] for description in result.description]
        return columns, [
            dict(zip(columns, row, strict=True)) for row in result.fetchall()
        ]


def assert_matches_sql(
    result_df: DataFrame,
    folder: str,
    query: str,
    ignored_columns: Sequence[str] = (),
    json_columns: Sequence[str] = (),
) -> None:
    """Assert that the result matches ``query``, ignoring row order, ``ignored_columns`` and ``json_columns`` formatting."""
    columns, expected = run_sql(folder, query)
    assert (
        expected
    ), "The statement returns nothing, so the comparison would prove nothing."
    actual_df = result_df.drop(*ignored_columns)
    assert actual_df.columns == columns
    assert_same_rows(
        *(
            [_parse_json_columns(row, json_columns) for row in rows]
            for rows in (records(actual_df), expected)
        )
    )


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected, strict=False):
        assert _is_close(got, wanted), f"got    {got!r:.3000}\nwanted {wanted!r:.3000}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _parse_json_columns(row: dict, json_columns: Sequence[str]) -> dict:
    def try_parse_json(text: str | None) -> object:
        try:
            return json.loads(
                text, object_pairs_hook=lambda pairs: dict(sorted(dict(pairs).items()))
            )
        except (TypeError, ValueError):
            return text

    return row | {name: try_parse_json(row[name]) for name in json_columns}


def _sort_key(value: object) -> str:
    if isinstance(value, dict | list | tuple):
        return (
            "("
            + ",".join(
                map(_sort_key, value.values() if isinstance(value, dict) else value)
            )
            + ")"
        )
    return f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)


def _is_close(got: object, wanted: object) -> bool:
    if got == wanted:
        return True
    if isinstance(got, dict) and isinstance(wanted, dict):
        return got.keys() == wanted.keys() and all(
            _is_close(got[key], wanted[key]) for key in got
        )
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    both_floats = isinstance(got, float) and isinstance(wanted, float)
    return both_floats and math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
