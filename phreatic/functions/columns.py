"""Small general-purpose column helpers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def first_match(
    cases: Sequence[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Return the value of the first ``(condition, value)`` case whose condition is true."""
    result = F.when(*cases[0])
    for condition, value in cases[1:]:
        result = result.when(condition, value)
    return result.otherwise(otherwise)


def is_true(condition: Column) -> Column:
    """Return ``condition``, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def array_size_or_zero(items: ColumnOrName) -> Column:
    """Return the array length as a bigint, or 0 for a null array."""
    return F.coalesce(F.array_size(items), F.lit(0)).cast("bigint")


def collect_sorted_list(item: ColumnOrName, *order: ColumnOrName) -> Column:
    """Collect each group's ``item`` values into an array sorted by ``order``, ascending with nulls first."""
    sort_keys = [column(key).alias(f"rank_{i}") for i, key in enumerate(order)]
    return F.sort_array(
        F.collect_list(F.struct(*sort_keys, column(item).alias("item")))
    )["item"]


def deterministic_uuid(*parts: ColumnOrName) -> Column:
    """Build a name-based (version 3) UUID from ``parts``, so task retries and reruns produce the same id."""
    parts_struct = F.struct(
        *(column(part).alias(str(i)) for i, part in enumerate(parts))
    )
    name = F.to_json(parts_struct, {"ignoreNullFields": "false"})
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
