"""Readers for landed API responses: JSON pages of the form ``{"results": [...], "next": ...}``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.functions.text import format_decimal
from phreatic.operators.faults import ValidationResult, make_error
from phreatic.operators.relational import with_columns_evaluated_once, last_per_key
from phreatic.schemas.tables import UPLOAD_TASKS
from phreatic.sources.files import materialize

# A value can be a number, a string or null, and its JSON type must be preserved on load.
READING_RECORD_SCHEMA = """reading_id bigint, time string, value variant, flag bigint, detection_limit string,
    validation_code string, comment string, last_modified string"""


def read_pages(
    spark: SparkSession,
    path: str,
    record_schema: str,
    page_schema: str = "",
    multi_line: bool = False,
    transform: Callable[[DataFrame], DataFrame] = lambda records: records,
) -> ValidationResult:
    """Flatten valid pages into one row per record, including the page-level ``page_schema`` columns.

    A file contains one page per line, or a single page if ``multi_line`` is set. A page that is invalid JSON,
    has no ``results`` or does not match the schema is rejected entirely, with its file path and raw text.
    Files are parsed once for both valid and rejected rows, and ``transform`` is applied in the same pass.
    """
    columns = [page_schema, f"results array<struct<{record_schema}>>", "page string"]
    pages_df = spark.read.schema(", ".join(filter(None, columns))).json(
        path,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord="page",
        multiLine=multi_line,
        recursiveFileLookup=True,
    )
    page_columns = pages_df.drop("results", "page").columns
    is_valid = F.col("page").isNull() & F.col("results").isNotNull()
    corrupt_page = F.when(
        ~is_valid, F.struct(F.col("_metadata.file_path").alias("file"), "page")
    )
    record = F.explode_outer(F.when(is_valid, F.col("results")))
    exploded_df = pages_df.select(
        *page_columns, corrupt_page.alias("unreadable"), record.alias("record")
    )
    flattened_df = exploded_df.selectExpr(
        *page_columns, "record.*", "record IS NOT NULL AS is_record", "unreadable"
    )
    parsed_df = materialize(transform(flattened_df))
    return ValidationResult(
        parsed_df.filter("is_record").drop("is_record", "unreadable"),
        parsed_df.filter("unreadable IS NOT NULL").select(
            "unreadable.*", make_error("results", "unreadable").alias("faults")
        ),
    )


def read_task_pages(
    spark: SparkSession, path: str, multi_line: bool = False
) -> ValidationResult:
    """Read the delivery log, deduplicating to each task's latest state because pages can shift during a fetch."""
    tasks_df, rejected_df = read_pages(
        spark, path, UPLOAD_TASKS.schema, multi_line=multi_line
    )
    sort_key = F.struct("updated_at", F.xxhash64(*tasks_df.columns))
    return ValidationResult(last_per_key(tasks_df, ["uuid"], sort_key), rejected_df)


def read_reading_pages(
    spark: SparkSession, path: str, multi_line: bool = False
) -> ValidationResult:
    """Load readings with ``value`` as a string, also populating ``level`` or ``value_text`` based on its JSON type."""
    return read_pages(
        spark,
        path,
        READING_RECORD_SCHEMA,
        "series_id bigint",
        multi_line,
        _split_values_by_type,
    )


def _split_values_by_type(records: DataFrame) -> DataFrame:
    # Casting a variant or inspecting its type costs more than serializing it to JSON, so only strings are cast.
    json_value, text = F.col("printed"), F.col("text")
    is_string = json_value.startswith('"')
    unquoted = F.when(is_string, F.col("value").cast("string")).when(
        json_value != "null", json_value
    )
    level = F.when(~is_string, text.try_cast("double"))
    without_exponent = F.when(
        text.contains("E") & level.isNotNull(), format_decimal(level)
    ).otherwise(text)
    value_columns = {
        "level": level,
        "value_text": F.when(is_string, text),
        "value": without_exponent,
    }
    serialized_df = with_columns_evaluated_once(
        records, printed=F.to_json("value")
    ).withColumn("text", unquoted)
    return serialized_df.withColumns(value_columns).drop("printed", "text")
