"""Distributed quickselect: find the k-th smallest key in a DataFrame without a global sort."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phreatic.sources.files import materialize, scratch_scope

NUM_PIVOTS = 24
"""Expected number of random pivots per iteration. Each iteration retains about ``2 / NUM_PIVOTS`` of its rows."""


def find_kth_smallest_key(
    df: DataFrame, key_cols: Sequence[str], k: int, num_pivots: int = NUM_PIVOTS
) -> Column:
    """Return the ``k``-th smallest (1-based) ``struct(*key_cols)`` as a literal. Duplicate keys count separately.

    Each iteration counts the keys below and equal to a few random pivots, then either returns a pivot or
    narrows the search to the keys between two of them. Randomness affects only the running time, not the
    result. At most ``2 * num_pivots`` keys are collected to the driver per iteration.
    """
    keys_df = df.select(*key_cols)
    key = F.struct(*key_cols)
    fields = keys_df.schema.fields
    num_keys = keys_df.count()
    if not 1 <= k <= num_keys:
        raise ValueError(f"There is no key number {k} among {num_keys}.")

    def to_struct_literal(values: Sequence) -> Column:
        value_field_pairs = zip(values, fields, strict=True)
        return F.struct(
            *(
                F.lit(value).cast(field.dataType).alias(field.name)
                for value, field in value_field_pairs
            )
        )

    with scratch_scope():
        for attempt in count():
            sampled_rows = (
                keys_df.sample(min(num_pivots / num_keys, 1.0), seed=attempt)
                .orderBy(key)
                .limit(2 * num_pivots)
                .collect()
            )
            if not sampled_rows:
                continue
            pivots = list(map(to_struct_literal, sampled_rows))
            counts = keys_df.agg(
                *(
                    F.struct(F.count_if(key < pivot), F.count_if(key == pivot))
                    for pivot in pivots
                )
            ).first()
            above_lower_bound, below_upper_bound, num_skipped = (
                F.lit(True),
                F.lit(True),
                0,
            )
            for pivot, (num_below, num_equal) in zip(pivots, counts, strict=True):
                if k <= num_below:
                    below_upper_bound, num_keys = key < pivot, num_below
                    break
                if k <= num_below + num_equal:
                    return pivot
                above_lower_bound, num_skipped = key > pivot, num_below + num_equal
            keys_df, k, num_keys = (
                materialize(keys_df.filter(above_lower_bound & below_upper_bound)),
                k - num_skipped,
                num_keys - num_skipped,
            )
