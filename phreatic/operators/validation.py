"""Data quality checks for the delivery log's task envelopes and the untyped documents they contain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phreatic.functions.columns import first_match, deterministic_uuid
from phreatic.functions.json import json_object_or_empty, parse_json, to_json
from phreatic.operators.additions import fill_addition_defaults
from phreatic.operators.assembly import document_to_json
from phreatic.operators.conformance import cast_to_schema, validate_json
from phreatic.operators.envelopes import select_outbox_columns, build_task_payload
from phreatic.operators.faults import make_error
from phreatic.operators.relational import (
    with_columns_evaluated_once,
    join_lookup,
    with_parsed_json,
)
from phreatic.schemas.documents import DOCUMENT_SCHEMAS, ENVELOPE, TASK_METADATA
from phreatic.schemas.model import TaggedUnion, Record

ANY_DOCUMENT = TaggedUnion("registration_type", DOCUMENT_SCHEMAS)


def validate_envelopes(tasks: DataFrame) -> DataFrame:
    """Validate each task's envelope columns and metadata, adding errors as ``faults``. Nulls are reported as missing."""

    def normalize_errors(errors: Column, path_prefix: str) -> Column:
        return F.transform(
            errors,
            lambda error: F.struct(
                F.concat(F.lit(path_prefix), error.path).alias("path"),
                F.when(error.code == "null", "missing")
                .otherwise(error.code)
                .alias("code"),
            ),
        )

    parsed = with_columns_evaluated_once(
        tasks, envelope=F.to_variant_object(F.struct(*ENVELOPE.fields))
    )
    parsed = with_parsed_json(parsed, parsed="metadata")
    errors = F.concat(
        normalize_errors(validate_json(ENVELOPE, "envelope"), ""),
        normalize_errors(validate_json(TASK_METADATA, "parsed"), "metadata."),
    )
    return with_columns_evaluated_once(parsed, faults=errors).drop("envelope", "parsed")


def validate_documents(
    tasks: DataFrame, schema: Record | TaggedUnion = ANY_DOCUMENT
) -> DataFrame:
    """Validate each task's document, adding errors as ``faults``. A registration type without a schema is an error."""
    parsed = with_parsed_json(tasks, parsed="sourcedocument_data")
    errors = F.coalesce(
        validate_json(schema, "parsed"), make_error("registration_type", "enum")
    )
    return with_columns_evaluated_once(parsed, faults=errors).drop("parsed")


def conform_documents(tasks: DataFrame, registration_type: str) -> DataFrame:
    """Return each task's ``uuid`` and typed ``document``. Expects tasks of one type that passed ``validate_documents``."""
    parsed = with_parsed_json(tasks, parsed="sourcedocument_data")
    typed = with_columns_evaluated_once(
        parsed, document=cast_to_schema(DOCUMENT_SCHEMAS[registration_type], "parsed")
    )
    typed = typed.select("uuid", "document")
    return (
        fill_addition_defaults(typed, ["uuid"])
        if registration_type == "GLD_Addition"
        else typed
    )


def logged_tasks_to_outbox_rows(tasks: DataFrame) -> DataFrame:
    """Convert logged tasks to outbox rows keyed by their uuid, normalizing the metadata but not the document."""
    parsed = with_parsed_json(tasks, parsed="metadata")
    normalized = with_columns_evaluated_once(
        parsed, meta=cast_to_schema(TASK_METADATA, "parsed")
    )
    payload = build_task_payload(
        document_to_json(TASK_METADATA, "meta"),
        json_object_or_empty("sourcedocument_data"),
    )
    serialized = with_columns_evaluated_once(normalized, payload=payload)
    task_id = deterministic_uuid("uuid", F.xxhash64("payload"))
    return select_outbox_columns(
        serialized, task_id, to_json(F.struct("uuid")), F.col("uuid"), F.col("payload")
    )


def profile_keys(tasks: DataFrame) -> DataFrame:
    """Count occurrences of each top-level document key by registration type and JSON type."""
    tasks_with_type = tasks.dropna(subset="registration_type")
    fields = parse_json("sourcedocument_data").try_cast("map<string,variant>")
    value = F.col("value")
    scalar_type = F.schema_of_variant(value)
    json_type = first_match(
        [
            (value.try_cast("array<struct<>>").isNotNull(), "array"),
            (value.try_cast("struct<>").isNotNull(), "object"),
            (scalar_type == "STRING", "string"),
            (scalar_type == "VOID", "null"),
            (scalar_type == "BOOLEAN", "boolean"),
        ],
        "number",
    )
    counts = (
        tasks_with_type.select(
            "registration_type", F.explode(fields).alias("document_key", "value")
        )
        .groupBy("registration_type", "document_key", json_type.alias("json_type"))
        .agg(F.count("*").alias("task_count"))
    )
    totals = tasks_with_type.groupBy("registration_type").agg(
        F.count("*").alias("type_total")
    )
    return join_lookup(counts, totals, "registration_type")
