"""Wrap documents in task envelopes and build outbox rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phreatic.functions.columns import deterministic_uuid
from phreatic.functions.json import splice_json, to_json
from phreatic.operators.assembly import document_to_json
from phreatic.operators.relational import with_columns_evaluated_once
from phreatic.schemas.documents import DOCUMENT_SCHEMAS, ENVELOPE, TASK_METADATA
from phreatic.schemas.model import TaggedUnion, Record

DEFAULT_PARTY = "00000042"
"""A placeholder company number, for trial runs."""

DEFAULT_PROJECT = "1"
DEFAULT_REGIME = "IMBRO"


def build_outbox_tasks(
    documents: DataFrame,
    registration_type: str | TaggedUnion,
    *,
    source: Sequence[str],
    request_reference: str | Column,
    party: str | Column,
    project_number: str | Column,
    bro_id: Column | None = None,
    request_type: str | Column = "registration",
    quality_regime: str | Column = DEFAULT_REGIME,
    correction_reason: str | Column | None = None,
    task_id: Column | None = None,
    supersedes: Column | None = None,
    target: Sequence[str] | None = None,
    kept: Sequence[str] = (),
) -> DataFrame:
    """Build one outbox row per ``document``. Each envelope value is a literal or a column.

    ``source`` lists the columns that uniquely identify a document. Unless ``task_id`` is given, the id is
    derived from those columns, the document, its ``bro_id`` and the request type. Changing the request
    reference or project does not change the id. ``target`` lists the columns that identify the task's
    target object and defaults to ``source``. The ``kept`` columns are passed through.
    """
    is_union = isinstance(registration_type, TaggedUnion)
    schema = registration_type if is_union else DOCUMENT_SCHEMAS[registration_type]
    type_col = F.col(schema.column) if is_union else F.lit(registration_type)
    metadata = {
        "request_reference": request_reference,
        "delivery_accountable_party": party,
        "bro_id": bro_id,
        "quality_regime": quality_regime,
        "correction_reason": correction_reason,
    }
    tasks = with_columns_evaluated_once(
        documents, body=document_to_json(schema)
    ).select(
        F.lit(task_id).cast("string").alias("given_id"),
        F.lit(supersedes).cast("array<string>").alias("supersedes"),
        to_json(F.struct(*source)).alias("source"),
        build_target_key(target or source),
        F.struct(*kept).alias("kept"),
        F.substring_index(type_col, "_", 1).alias("bro_domain"),
        F.lit(project_number).alias("project_number"),
        type_col.alias("registration_type"),
        F.lit(request_type).alias("request_type"),
        F.struct(
            *(
                F.lit(value).cast("string").alias(name)
                for name, value in metadata.items()
            )
        ).alias("meta"),
        "body",
    )
    derived_id = deterministic_uuid(
        "registration_type", "request_type", "meta.bro_id", "source", F.xxhash64("body")
    )
    payload = build_task_payload(document_to_json(TASK_METADATA, "meta"), F.col("body"))
    resolved_id = F.coalesce("given_id", derived_id)
    source_and_target = F.col("source"), F.col("target")
    return select_outbox_columns(
        tasks,
        resolved_id,
        *source_and_target,
        payload,
        supersedes=F.col("supersedes"),
        kept=["kept.*"],
    )


def build_target_key(key_cols: Sequence[str]) -> Column:
    """Serialize the columns that identify a task's target object into the JSON ``target`` key."""
    return to_json(F.struct(*key_cols)).alias("target")


def build_event_tasks(
    events: DataFrame,
    registration_type: str | TaggedUnion,
    source: Sequence[str],
    party: str,
    project_number: str,
    **kwargs,
) -> DataFrame:
    """Call ``build_outbox_tasks`` for change log documents, addressing each to the object in ``bro_id``."""
    return build_outbox_tasks(
        events,
        registration_type,
        source=source,
        request_reference=F.concat_ws(": ", "bro_id", "kind"),
        party=party,
        project_number=project_number,
        bro_id=F.col("bro_id"),
        **kwargs,
    )


def build_task_payload(
    metadata: Column,
    document: Column,
    envelope_cols: Sequence[str] = tuple(ENVELOPE.fields),
) -> Column:
    """Build the delivery service's JSON payload from the envelope columns and the metadata and document JSON."""
    return splice_json(
        F.struct(*envelope_cols), sourcedocument_data=document, metadata=metadata
    )


def select_outbox_columns(
    tasks: DataFrame,
    task_id: Column,
    source: Column,
    target: Column,
    payload: Column,
    after_task_id: Column | None = None,
    supersedes: Column | None = None,
    kept: Sequence[str] = (),
) -> DataFrame:
    return tasks.select(
        task_id.alias("task_id"),
        F.lit(after_task_id).cast("string").alias("after_task_id"),
        F.lit(supersedes).cast("array<string>").alias("supersedes"),
        source.alias("source"),
        target.alias("target"),
        payload.alias("payload"),
        "bro_domain",
        "registration_type",
        *kept,
    )


def serialize_bare_documents(
    documents: DataFrame, document_type: str, schema: Record, source: Sequence[str]
) -> DataFrame:
    """Serialize each ``document`` to one row, for document types that are sent without an envelope."""
    serialized_df = documents.select(
        to_json(F.struct(*source)).alias("source"),
        document_to_json(schema).alias("payload"),
        F.lit(document_type).alias("document_type"),
    )
    return serialized_df.select(
        deterministic_uuid("document_type", "source", F.xxhash64("payload")).alias(
            "document_id"
        ),
        "*",
    )
