"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_arrow_table, data_dir

TEXT_SCHEMA = "doc_id long, text string"


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    column_names = make_arrow_table(schema, []).column_names
    return spark.createDataFrame(
        make_arrow_table(
            schema, [dict(zip(column_names, row, strict=True)) for row in rows]
        ),
        schema,
    )


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return make_df(spark, TEXT_SCHEMA, enumerate(texts)).coalesce(2)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add unrelated columns whose names collide with an operator's own, plus one whose name needs quoting."""
    return df.withColumns(dict.fromkeys([*column_names, "a.b c"], F.lit("clash")))


def load_sample_table(name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{data_dir(scale)}/{name}.parquet").to_pylist()


def random_prose(
    random: Random, num_words: int, syllables: str = "ka lo mi ne ru sa te vo li an or"
) -> str:
    """Generate sentences of random pseudo-words."""
    syllable_list = syllables.split()
    words = [
        "".join(random.choices(syllable_list, k=random.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        word + random.choice(["", "", "", "", "", ",", "."]) for word in words
    ).capitalize()
