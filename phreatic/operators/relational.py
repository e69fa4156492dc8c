"""Filtering, join and partitioning helpers that tolerate key skew."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from phreatic.functions.columns import ColumnOrName
from phreatic.functions.json import parse_json

ROWS_PER_PARTITION = 400_000
"""Target partition size when ``spread`` repartitions a large table: small enough to sort or group in memory."""

ID_BLOCK_SIZE = 16_384
"""Number of consecutive ids shuffled to the same partition. Does not affect results."""

BROADCAST_ROWS = 1_000_000


def filter_records(
    df: DataFrame, starts_with: Mapping[str, str] | None = None, **equals: object
) -> DataFrame:
    """Return rows whose columns equal all the given values and start with all the given prefixes."""
    conditions = [F.col(name) == value for name, value in equals.items()]
    conditions += [
        F.col(name).startswith(prefix) for name, prefix in (starts_with or {}).items()
    ]
    return reduce(lambda acc, condition: acc.filter(condition), conditions, df)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed JSON, so that each is evaluated once per row.

    With ``withColumn``, the optimizer inlines the expression into every filter that references it. A
    generator prevents this, while filters on other columns are still pushed down to the scan.
    """
    computed = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", F.inline(F.array(computed)))


def with_parsed_json(df: DataFrame, **json_columns: ColumnOrName) -> DataFrame:
    """Parse each of ``json_columns`` into a column named after its keyword, for use with the JSON accessors."""
    return with_columns_evaluated_once(
        df, **{name: parse_json(column) for name, column in json_columns.items()}
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order: ColumnOrName) -> DataFrame:
    """Return the full row with the lowest ``order`` per key, using map-side partial aggregation."""
    return (
        df.groupBy(*keys)
        .agg(F.min_by(F.struct(*df.columns), order).alias("row"))
        .select("row.*")
    )


def last_per_key(df: DataFrame, keys: Sequence[str], order: ColumnOrName) -> DataFrame:
    """Return the full row with the highest ``order`` per key, using map-side partial aggregation."""
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*df.columns), order).alias("row"))
        .select("row.*")
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to a ``lookup_df`` with few rows per key.

    Spark broadcasts ``lookup_df`` if it is small enough, and otherwise splits skewed partitions across
    tasks. Skew join optimization only applies when both sides come directly from a shuffle, which is not
    the case for a table just grouped by the join key. Wrapping its keys in ``greatest`` preserves their
    values but hides the existing partitioning from Spark.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return df.join(
        lookup_df.withColumns({key: F.expr(f"greatest({key}, {key})") for key in keys}),
        keys,
        how,
    )


def with_size_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join above ``BROADCAST_ROWS`` rows, so a large table with small files is not broadcast."""
    return df.hint("merge") if df.count() > BROADCAST_ROWS else df


def spread(
    df: DataFrame, keys: Sequence[str], row_count: int, in_ranges: bool = False
) -> DataFrame:
    """Repartition by ``keys``, so that aggregations and windows that include them need no further shuffle.

    Partitions scale with the estimated ``row_count`` to bound memory per task. Small tables use Spark's default.
    """
    spark = df.sparkSession
    repartition = df.repartitionByRange if in_ranges else df.repartition
    num_partitions = row_count // ROWS_PER_PARTITION + 1
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if num_partitions <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return repartition(*keys)
    return repartition(max(num_partitions, shuffle_partitions), *keys)


def repartition_by_id_block(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Derive an ``id_block`` column from the integer ``key`` and repartition by it using ``spread``.

    Rows with nearby ids tend to be similar, so they compress several times better co-located than hashed individually.
    """
    return spread(
        df.withColumn("id_block", F.expr(f"{key} div {ID_BLOCK_SIZE}")),
        ["id_block"],
        row_count,
    )


def join_by_id_block(
    df: DataFrame, lookup_df: DataFrame, key: str, keep_unmatched: bool = False
) -> DataFrame:
    """Join to a similarly sized ``lookup_df``, partitioning by id block. Lookup rows sharing a ``key`` must be identical."""
    entries = lookup_df.select(
        key, F.struct(*lookup_df.drop(key).columns).alias("entry")
    )
    combined = repartition_by_id_block(union_all([df, entries]), key, lookup_df.count())
    matched_entry = F.first("entry", ignorenulls=True).over(
        Window.partitionBy("id_block", key)
    )
    joined = combined.withColumn("found", matched_entry).filter("entry IS NULL")
    joined = joined if keep_unmatched else joined.filter("found IS NOT NULL")
    return joined.select(*df.columns, "id_block", "found.*")


def first_per_window(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Return the first row of each partition of an ordered ``window``."""
    return (
        df.withColumn("place", F.row_number().over(window))
        .filter("place = 1")
        .drop("place")
    )


def assign_join_keys(links: DataFrame, left: str, right: str) -> DataFrame:
    """Assign each distinct ``(left, right)`` link a join key, ``meeting_key``, for joining its two sides.

    Joining two tables through a many-to-many link table replicates each row once per link of its
    value. To limit this fan-out, each link is keyed by its higher-degree endpoint, so a value with a
    million links keeps a single copy of its rows and the linked rows are shuffled to them. A left and
    a right value share a join key if and only if they are linked.
    """
    with_degrees = links
    for side in (left, right):
        with_degrees = join_lookup(
            with_degrees,
            links.groupBy(side).agg(F.count("*").alias(f"{side}_links")),
            side,
        )
    use_left_key = F.col(f"{left}_links") > F.col(f"{right}_links")
    join_key = F.when(use_left_key, F.concat(F.lit("<"), left)).otherwise(
        F.concat(F.lit(">"), right)
    )
    return with_degrees.select(left, right, join_key.alias("meeting_key"))
