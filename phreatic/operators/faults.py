"""Helpers for the ``faults`` column, where every job records a row's validation errors.

The column is an array of ``(path, code)`` structs, empty for a valid row. A path is a dot-separated
sequence of field names and array indices, such as ``monitoring_tubes.0.glue``.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMPTY_ERRORS_SQL = "cast(array() AS array<struct<path: string, code: string>>)"


class ValidationResult(NamedTuple):
    """An operator's valid rows, and its rejected rows with their ``faults``."""

    valid: DataFrame
    rejected: DataFrame


def make_error(path: str | Column, code: str | Column) -> Column:
    """Build a ``faults`` array containing a single error."""
    return F.array(F.struct(F.lit(path).alias("path"), F.lit(code).alias("code")))


def has_errors() -> Column:
    return F.array_size("faults") > 0


def split_by_validity(df: DataFrame) -> ValidationResult:
    return ValidationResult(
        df.filter(~has_errors()).drop("faults"), df.filter(has_errors())
    )


def field_errors_sql(error_codes: Mapping[str, str]) -> str:
    """Build SQL for the errors in a record's top-level fields, given SQL for each field's error code or null."""
    entries = ", ".join(
        f"named_struct('path', '{name}', 'code', {code})"
        for name, code in error_codes.items()
    )
    return (
        f"filter(array({entries}), f -> f.code IS NOT NULL)"
        if error_codes
        else EMPTY_ERRORS_SQL
    )


def prefix_error_paths_sql(prefix: str, errors: str) -> str:
    """Build SQL that prepends ``prefix`` to each path in ``errors``."""
    return f"transform({errors}, f -> named_struct('path', concat_ws('.', {prefix}, f.path), 'code', f.code))"


def array_errors_sql(array_sql: str, item_var: str, item_errors: str) -> str:
    """Build SQL that collects an array's errors, given SQL for the errors of the element bound to ``item_var``."""
    indexed_errors = prefix_error_paths_sql(
        f"cast({item_var}_no AS string)", item_errors
    )
    return f"coalesce(flatten(transform({array_sql}, ({item_var}, {item_var}_no) -> {indexed_errors})), {EMPTY_ERRORS_SQL})"


def value_error_sql(code: str) -> str:
    """Build SQL for an error on the value itself. Its parent supplies the path."""
    return f"array(named_struct('path', cast(NULL AS string), 'code', '{code}'))"
