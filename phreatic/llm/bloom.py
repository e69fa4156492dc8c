"""A Bloom filter in built-in functions, to keep most rows of a large table out of a join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phreatic.llm.texts import unique_column_name

MAX_SLOTS = 1 << 21
"""The filter is broadcast as at most so many 64-bit slots. With over ten keys a slot it lets more rows through."""

_KEYS_PER_SLOT = 4


def split_by_bloom_filter(
    rows: DataFrame, key: Column, listed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` may be in the one column of ``listed``, and those whose key surely is not.

    The two must have the same type. Null counts as a key like any other.
    """
    slots = min(listed.count() // _KEYS_PER_SLOT + 1, MAX_SLOTS)
    slot = unique_column_name(rows, "slot")
    bits = unique_column_name(rows, "bits")

    def slot_of(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(slots))

    def bits_of(value: Column) -> Column:
        places = (
            F.shiftrightunsigned(F.xxhash64(value), shift).cast("int")
            for shift in (46, 52, 58)
        )
        first, second, third = (
            F.call_function("shiftleft", F.lit(1).cast("long"), place)
            for place in places
        )
        return first.bitwiseOR(second).bitwiseOR(third)

    entry = F.col("entry")
    bloom = (
        listed.toDF("entry")
        .groupBy(slot_of(entry).alias(slot))
        .agg(F.bit_or(bits_of(entry)).alias(bits))
    )
    probed = rows.join(F.broadcast(bloom), slot_of(key) == F.col(slot), "left")
    may_be_listed = F.col(bits).bitwiseAND(bits_of(key)).eqNullSafe(bits_of(key))
    return probed.filter(may_be_listed).drop(slot, bits), probed.filter(
        ~may_be_listed
    ).drop(slot, bits)
