"""Deterministic random numbers derived from a seed and an id, reproducible across task retries and clusters."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_numbers(seed: int, row_id: Column, count: int) -> list[Column]:
    """Return the first ``count`` (at most eight) uint32s of the SHA-256 of ``<seed>:<id>``. A null id is ``""``."""
    digest = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.coalesce(row_id.cast("string"), F.lit(""))), 256
    )
    return [
        F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
        for i in range(count)
    ]


def gumbel_noise(seed: int, row_id: Column) -> Column:
    """Return standard Gumbel noise. The top k by log weight plus noise are a weighted sample without replacement."""
    (random_int,) = seeded_numbers(seed, row_id, 1)
    return -F.log(-F.log((random_int + F.lit(0.5)) / F.lit(2.0**32)))
