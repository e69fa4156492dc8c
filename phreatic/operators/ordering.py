"""Skew-aware operations on ordered groups that avoid processing a large group in a single task."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from phreatic.functions.columns import ColumnOrName, collect_sorted_list
from phreatic.operators.relational import join_lookup, union_all
from phreatic.sources.files import materialize

MAX_ROWS_PER_TASK = 200_000
"""The maximum number of rows in a group that is sorted by a single task."""


class SkewSplit(NamedTuple):
    """A subset of complete groups: either those that each fit in one task, or the skewed (``crowded``) ones."""

    rows: DataFrame
    crowded: bool


def split_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    task_rows: int = MAX_ROWS_PER_TASK,
    among: DataFrame | None = None,
) -> list[SkewSplit]:
    """Separate any skewed groups (more than ``task_rows`` rows) from the rest.

    If ``among`` is given, only groups whose key appears in it can count as skewed.
    """
    keys = list(keys)
    oversized_keys = (
        df.groupBy(keys).count().filter(F.col("count") > task_rows).select(keys)
    )
    skewed_keys = materialize(
        oversized_keys
        if among is None
        else oversized_keys.join(among, keys, "left_semi")
    )
    if skewed_keys.isEmpty():
        return [SkewSplit(df, crowded=False)]
    return [
        SkewSplit(df.join(skewed_keys, keys, "left_anti"), crowded=False),
        SkewSplit(df.join(skewed_keys, keys, "left_semi"), crowded=True),
    ]


def with_group_position(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    task_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Add ``position``, the zero-based row number by ``order`` within each group of non-null ``keys``."""
    return union_all(
        _with_split_position(split, keys, order)
        for split in split_by_group_size(df, keys, task_rows)
    )


def with_row_numbers(df: DataFrame, *order: ColumnOrName) -> DataFrame:
    """Prepend ``row_no``, the zero-based global row number by ``order``."""
    packed = df.select(
        F.lit(0).alias("table"),
        F.struct(*order).alias("place"),
        F.struct("*").alias("row"),
    )
    return with_group_position(materialize(packed), ["table"], ["place"]).select(
        F.col("position").alias("row_no"), "row.*"
    )


def aggregate_chunks(
    split: SkewSplit,
    keys: Sequence[str],
    order: Sequence[str],
    chunk_size: int,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate each group in consecutive chunks of ``chunk_size`` rows, returning one row per key and ``chunk_no``.

    Non-skewed groups are numbered and aggregated in a single shuffle.
    """
    if chunk_size < 1:
        raise ValueError(f"A chunk must hold at least one row, not {chunk_size}.")
    chunk_no = F.expr(f"position div {chunk_size}").alias("chunk_no")
    return (
        _with_split_position(split, keys, order)
        .groupBy(*keys, chunk_no)
        .agg(*aggregates)
    )


def collect_ordered_lists(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    item_col: str,
    task_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Collect ``item_col`` into a ``members`` array per key, sorted by ``order``.

    Skewed groups are sorted and collected in chunks across many tasks. The final task only concatenates the chunks.
    """
    members_agg = collect_sorted_list(item_col, *order).alias("members")

    def collect_split(split: SkewSplit) -> DataFrame:
        if not split.crowded:
            return split.rows.groupBy(*keys).agg(members_agg)
        chunks = aggregate_chunks(split, keys, order, task_rows, members_agg)
        return chunks.groupBy(*keys).agg(
            F.flatten(collect_sorted_list("members", "chunk_no")).alias("members")
        )

    return union_all(map(collect_split, split_by_group_size(df, keys, task_rows)))


def _with_split_position(
    split: SkewSplit, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    if split.crowded:
        return number_skewed_groups(split.rows, keys, order)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return split.rows.withColumn("position", row_number.cast("bigint") - 1)


def number_skewed_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``position`` like ``with_group_position``, for groups that are known to grow with the data.

    Rows are range-partitioned, sorted and numbered per partition, then offset by the group's row count in
    earlier partitions. Range boundaries are sampled, so the sorted rows are materialized before use.
    The source partition id is the last range key, which spreads even exact duplicates across partitions.
    """
    partitioned = materialize(
        df.withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*keys, *order, "origin")
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {
                "range_no": F.spark_partition_id(),
                "serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = partitioned.groupBy(*keys, "range_no").agg(
        F.count("*").alias("size"), F.min("serial").alias("start")
    )
    rows_before = F.sum("size").over(
        Window.partitionBy(*keys).orderBy("range_no")
    ) - F.col("size")
    offsets = partition_stats.select(
        *keys, "range_no", (rows_before - F.col("start")).alias("shift")
    )
    return join_lookup(partitioned, materialize(offsets), [*keys, "range_no"]).select(
        *df.columns, (F.col("serial") + F.col("shift")).alias("position")
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the maximum ``value_col`` over the group's rows with a lower ``sequence_col``.

    ``sequence_col`` is a unique integer, so blocks of consecutive values bound the window partition size.
    A second window carries the running maximum across blocks.
    """
    blocks = df.withColumn("block", F.expr(f"{sequence_col} div {MAX_ROWS_PER_TASK}"))

    def preceding_max(partition_cols: Sequence[str], order: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max(value_col).over(window)

    block_maxima = blocks.groupBy(*keys, "block").agg(F.max(value_col).alias(value_col))
    preceding_maxima = block_maxima.select(
        *keys, "block", preceding_max(keys, "block").alias("carried")
    )
    return join_lookup(blocks, preceding_maxima, [*keys, "block"]).select(
        *df.columns,
        F.greatest("carried", preceding_max([*keys, "block"], sequence_col)).alias(
            output_col
        ),
    )


def window_block_id(order: str, block_size: int) -> Column:
    """Return a row's ``block`` for ``collect_neighbouring_values``. Partitioning by key and block avoids a reshuffle."""
    return F.floor(F.col(order) / block_size).alias("block")


def collect_neighbouring_values(
    df: DataFrame,
    key: str,
    order: str,
    value_col: str,
    radius: int,
    block_size: int,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Collect ``value_col`` from the ``radius`` rows on either side of each row into an ``around`` array.

    ``order`` must be an integer that is unique per ``key``. Rows are windowed in blocks of ``block_size``
    consecutive values. Rows near a block boundary get their neighbours from a second window over only the
    first and last few rows of each block. ``passthrough_cols`` are kept in the output, and ``df`` may
    already have a ``block`` column from ``window_block_id``.
    """

    def collect_neighbours(window: WindowSpec) -> Column:
        offsets = [offset for offset in range(-radius, radius + 1) if offset]
        return F.array_compact(
            F.array(*(F.lag(value_col, offset).over(window) for offset in offsets))
        )

    df = (
        df
        if "block" in df.columns
        else df.select("*", window_block_id(order, block_size))
    )
    block_window = Window.partitionBy(key, "block").orderBy(order)

    def is_near_boundary(offset: int) -> Column:
        return (
            F.lag(order, offset).over(block_window).isNull()
            | F.lead(order, offset).over(block_window).isNull()
        )

    windowed = materialize(
        df.withColumns(
            {
                "around": collect_neighbours(block_window),
                "at_border": is_near_boundary(radius),
                "near": is_near_boundary(2 * radius),
            }
        )
    )
    boundary_rows = windowed.filter("near").withColumn(
        "around", collect_neighbours(Window.partitionBy(key).orderBy(order))
    )
    return (
        windowed.filter("NOT at_border")
        .union(boundary_rows.filter("at_border"))
        .select(key, order, "around", *passthrough_cols)
    )


def join_as_of(
    days: DataFrame, changes: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the ``value_col`` of the latest change on or before each ``day`` in ``days``, per key.

    ``changes`` has one row per key and ``day``, so the number of calendar days bounds the window partition size.
    """
    probe_rows = days.select(*keys, "day", F.lit(True).alias("asked")).distinct()
    timeline = union_all(
        [
            probe_rows,
            changes.select(*keys, "day", value_col, F.lit(False).alias("asked")),
        ]
    )
    latest_value = F.last(value_col, ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy("day", "asked")
    )
    return timeline.withColumn(value_col, latest_value).filter("asked").drop("asked")


def join_nearest(
    probes: DataFrame, candidates: DataFrame, key: str, tolerance: int
) -> DataFrame:
    """Match each distinct ``key`` and ``second`` in ``probes`` to the candidate nearest in time.

    ``candidates`` has one row per key and ``second``. The match is returned as the ``partner`` struct.
    Probes with no match within ``tolerance`` seconds are dropped, and ties go to the earlier candidate.

    Time is bucketed into blocks of twice the tolerance, and each candidate is replicated to the two blocks
    it can match in. This bounds the time span of each window partition and avoids a cross join per key.
    """

    def block_id(offset: int) -> Column:
        return F.floor((F.col("second") + offset) / (2 * tolerance))

    probe_rows = probes.select(key, "second", block_id(0).alias("block")).distinct()
    candidate_rows = candidates.select(
        key,
        "second",
        F.struct(*candidates.drop(key).columns).alias("offer"),
        F.explode(F.array(block_id(-tolerance), block_id(tolerance))).alias("block"),
    )

    def last_candidate(order: Column) -> Column:
        return F.last("offer", ignorenulls=True).over(
            Window.partitionBy(key, "block").orderBy(order)
        )

    def distance(candidate_col: str) -> Column:
        return F.abs(F.col(f"{candidate_col}.second") - F.col("second"))

    neighbours = union_all([probe_rows, candidate_rows]).withColumns(
        {
            "earlier": last_candidate(F.asc("second")),
            "later": last_candidate(F.desc("second")),
        }
    )
    later_if_closer = F.when(distance("later") < distance("earlier"), F.col("later"))
    return (
        neighbours.filter(F.col("offer").isNull())
        .select(
            key,
            "second",
            F.coalesce(later_if_closer, "earlier", "later").alias("partner"),
        )
        .filter(distance("partner") <= tolerance)
    )
