"""Schema inference and alignment for JSON records with no declared schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from phreatic.functions.json import get_key_variants
from phreatic.operators.faults import ValidationResult, make_error
from phreatic.sources.files import materialize

_CORRUPT_RECORD_COLUMN = "_unreadable_line"


def read_json_records(
    spark: SparkSession, path: str, type_overrides: Mapping[str, str] | None = None
) -> ValidationResult:
    """Read JSON Lines, inferring the schema from all records.

    ``type_overrides`` sets column types before parsing, so a code that some records store as a number
    keeps its digits instead of being parsed as a double. A line that is invalid JSON or does not
    match an override is rejected with its raw text.
    """
    reader = spark.read.options(
        recursiveFileLookup=True, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )
    column_types = {
        field.name: field.dataType
        for field in reader.json(path, samplingRatio=1.0).schema
    }
    column_types |= {
        name: DataType.fromDDL(ddl)
        for name, ddl in {
            **(type_overrides or {}),
            _CORRUPT_RECORD_COLUMN: "string",
        }.items()
    }
    parsed_df = materialize(
        reader.json(
            path,
            schema=StructType(
                [StructField(*field_spec) for field_spec in column_types.items()]
            ),
        )
    )
    corrupt_record = F.col(_CORRUPT_RECORD_COLUMN)
    return ValidationResult(
        parsed_df.filter(corrupt_record.isNull()).drop(_CORRUPT_RECORD_COLUMN),
        parsed_df.filter(corrupt_record.isNotNull()).select(
            corrupt_record.alias("line"), make_error("", "unreadable").alias("faults")
        ),
    )


def align_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the ``schema`` columns, filling missing ones with null, followed by any extra columns.

    Input keys may be in camelCase or snake_case.
    """
    key_variants = {
        field: get_key_variants(field.name) for field in StructType.fromDDL(schema)
    }
    schema_columns = [
        F.coalesce(
            *(F.col(key).try_cast(field.dataType) for key in keys if key in df.columns),
            F.lit(None),
        )
        .cast(field.dataType)
        .alias(field.name)
        for field, keys in key_variants.items()
    ]
    extra_columns = df.drop(
        *(key for keys in key_variants.values() for key in keys)
    ).columns
    return df.select(*schema_columns, *(f"`{name}`" for name in extra_columns))
