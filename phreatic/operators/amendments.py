"""Merge a well's corrections field by field.

Every correction sends the full construction document, so if two are based on the same export, the later one would
overwrite the earlier. Each therefore lists its ``amendments``: the changed fields with their old and new values. An
amendment applies to another document only if that still has the old value, so newer registry values take precedence.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phreatic.operators.assembly import document_to_json
from phreatic.operators.envelopes import build_task_payload
from phreatic.operators.relational import with_columns_evaluated_once, join_lookup
from phreatic.schemas.documents import CONSTRUCTION, ENVELOPE, TASK_METADATA, TUBE
from phreatic.schemas.model import Record, to_json_ddl

AMENDMENTS_SCHEMA = "array<struct<tube_number: bigint, field_name: string, old_value: string, new_value: string>>"
"""``tube_number`` is null for well-level fields. If several tubes share a number, it refers to the first."""

WELL_FIELDS = ("well_construction_date", "nitg_code", "ground_level_position")
TUBE_FIELDS = ("plain_tube_part_length", "screen_length", "tube_top_position")

_ORIGINAL_VALUE_COLUMNS = ["tube_number", "field_name", "old_value"]


def build_well_amendment(field: str, new_value: Column) -> Column:
    """Build the ``amendments`` that set one of the ``WELL_FIELDS`` in ``document`` to ``new_value``."""
    amendment = F.struct(F.lit(None), F.lit(field), F.col("document")[field], new_value)
    return F.array(amendment).cast(AMENDMENTS_SCHEMA).alias("amendments")


def merge_amendments(corrections: DataFrame) -> DataFrame:
    """Merge all ``amendments`` per ``target``, resolving conflicts on a field by taking the maximum value."""
    exploded = corrections.select("target", F.inline("amendments"))
    return _collect_amendments(
        exploded.groupBy("target", *_ORIGINAL_VALUE_COLUMNS).agg(
            F.max("new_value").alias("new_value")
        )
    )


def build_revert_amendments(corrections: DataFrame, registered: DataFrame) -> DataFrame:
    """Build ``amendments`` per ``target`` that revert those not yet reflected in its ``registered`` document."""

    def field_values(
        record: Column, fields: Sequence[str], tube_number: Column
    ) -> Column:
        rows = (
            [tube_number, F.lit(field), record[field].cast("string")]
            for field in fields
        )
        return F.array(
            *(
                F.struct(
                    *(
                        col.alias(name)
                        for col, name in zip(row, _ORIGINAL_VALUE_COLUMNS, strict=True)
                    )
                )
                for row in rows
            )
        )

    well_values = field_values(
        F.col("document"), WELL_FIELDS, F.lit(None).cast("bigint")
    )
    tube_values = F.transform(
        "document.monitoring_tubes",
        lambda tube: field_values(tube, TUBE_FIELDS, tube["tube_number"]),
    )
    current = registered.select(
        "target",
        F.explode(F.concat(well_values, F.flatten(tube_values))).alias("state"),
    )
    exploded = corrections.select("target", F.inline("amendments")).withColumn(
        "state", F.struct(*_ORIGINAL_VALUE_COLUMNS)
    )
    unapplied = join_lookup(
        exploded.distinct(), current, ["target", "state"], "left_semi"
    )
    return _collect_amendments(
        unapplied.withColumns(
            {"old_value": F.col("new_value"), "new_value": F.col("old_value")}
        )
    )


def amend_tasks(tasks: DataFrame, amendments: DataFrame) -> DataFrame:
    """Apply ``amendments`` to construction task payloads by ``target``, flagging changed tasks with ``is_amended``."""
    envelope_ddl = ", ".join(f"{name} string" for name in ENVELOPE.fields)
    schema = f"{envelope_ddl}, sourcedocument_data {to_json_ddl(CONSTRUCTION)}, metadata {to_json_ddl(TASK_METADATA)}"
    joined = join_lookup(
        tasks.select("target", F.struct("*").alias("task")),
        amendments,
        "target",
        "left",
    )
    parsed = with_columns_evaluated_once(
        joined, body=F.from_json("task.payload", schema)
    ).select("task", "amendments", "body.*")
    typed = with_columns_evaluated_once(
        parsed,
        before=F.col("sourcedocument_data").cast(CONSTRUCTION.ddl),
        meta=F.col("metadata").cast(TASK_METADATA.ddl),
    )
    amended = with_columns_evaluated_once(
        typed, document=_amend_document(F.col("before"))
    )
    is_amended = ~F.col("document").eqNullSafe(F.col("before"))
    payload = build_task_payload(
        document_to_json(TASK_METADATA, "meta"), document_to_json(CONSTRUCTION)
    )
    task = F.col("task").withField(
        "payload", F.when(is_amended, payload).otherwise(F.col("task.payload"))
    )
    return amended.select(task.alias("task"), is_amended.alias("is_amended")).select(
        "task.*", "is_amended"
    )


def _amend_document(document: Column) -> Column:
    tubes = document["monitoring_tubes"]

    def amend_tube(tube: Column, index: Column) -> Column:
        is_first = (
            F.array_position(tubes["tube_number"], tube["tube_number"]) == index + 1
        )
        return F.when(
            is_first, _amend_struct(tube, TUBE, TUBE_FIELDS, tube["tube_number"])
        ).otherwise(tube)

    well = _amend_struct(document, CONSTRUCTION, WELL_FIELDS, F.lit(None))
    return well.withField("monitoring_tubes", F.transform(tubes, amend_tube))


def _amend_struct(
    struct_col: Column, record: Record, fields: Sequence[str], tube_number: Column
) -> Column:
    def resolve_value(field: str) -> Column:
        matches = F.filter(
            "amendments",
            lambda amendment: amendment["tube_number"].eqNullSafe(tube_number)
            & (amendment["field_name"] == field)
            & amendment["old_value"].eqNullSafe(struct_col[field].cast("string")),
        )
        new_value = F.get(matches, 0)["new_value"].cast(record.fields[field].shape.ddl)
        return F.when(F.array_size(matches) > 0, new_value).otherwise(struct_col[field])

    amended = struct_col
    for field in fields:
        amended = amended.withField(field, resolve_value(field))
    return amended


def _collect_amendments(exploded: DataFrame) -> DataFrame:
    amendments = F.sort_array(
        F.collect_list(F.struct(*_ORIGINAL_VALUE_COLUMNS, "new_value"))
    )
    return exploded.groupBy("target").agg(amendments.alias("amendments"))
