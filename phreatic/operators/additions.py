"""Build addition documents from pending readings: assign them to routes, split them into chunks and encode them."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phreatic.functions.columns import ColumnOrName, first_match, deterministic_uuid
from phreatic.functions.pairs import APPROVED, UNKNOWN, compact_reading, time_value_pair
from phreatic.functions.text import has_text
from phreatic.functions.times import parse_offset_time_seconds, format_utc_time
from phreatic.operators.assembly import with_document
from phreatic.operators.envelopes import DEFAULT_REGIME, build_outbox_tasks
from phreatic.operators.faults import has_errors, field_errors_sql
from phreatic.operators.ordering import (
    MAX_ROWS_PER_TASK,
    SkewSplit,
    aggregate_chunks,
    split_by_group_size,
)
from phreatic.operators.readings import filter_pending, filter_undelivered
from phreatic.operators.relational import (
    with_columns_evaluated_once,
    join_lookup,
    filter_records,
    union_all,
)
from phreatic.operators.series import (
    CONTROL_MEASUREMENT,
    METHOD_KEYS,
    REGULAR_MEASUREMENT,
)
from phreatic.schemas.documents import LEVEL_ADDITION

DEFAULT_CHUNK_SIZE = 7000
"""Maximum number of readings per addition."""

PROVISIONAL_STATUS = "voorlopig"
ROUTE_KEY = ["location_uuid", "series_id", "procedure_no"]
CHUNK_KEY = [*ROUTE_KEY, "chunk_no"]
OBSERVATION_ID_FIELDS = [
    "observation_id",
    "observation_process_id",
    "measurement_timeseries_id",
]


class SenderConfig(NamedTuple):
    """The party delivering the additions, its project number, and the run time used in request references."""

    party: str
    project_number: str
    run_time: str


def due_readings(readings: DataFrame, routes: DataFrame) -> DataFrame:
    """Join each pending reading to every route whose period contains it (bounds inclusive)."""
    joined = join_lookup(filter_pending(readings), routes, "series_id")
    return joined.filter(
        F.col("second").between(F.col("from_second"), F.col("to_second"))
    )


def check_method_fields() -> Column:
    """Return a route's ``faults``: method fields required by an addition but missing from the procedure."""
    required_fields = [
        name for name in METHOD_KEYS if not LEVEL_ADDITION.fields[name].may_be_null
    ]
    return F.expr(
        field_errors_sql(
            {name: f"if({name} IS NULL, 'missing', NULL)" for name in required_fields}
        )
    )


def derive_observation_period() -> dict[str, Column]:
    """Return the document fields derived from ``observation_type``, ``first_time`` and ``last_time``."""
    return {
        "validation_status": F.when(
            F.col("observation_type") == REGULAR_MEASUREMENT, PROVISIONAL_STATUS
        ),
        "begin_position": F.substring_index("first_time", "T", 1),
        "end_position": F.substring_index("last_time", "T", 1),
        "result_time": F.col("last_time"),
    }


def level_chunks(
    readings: DataFrame,
    routes: DataFrame,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    task_rows: int = MAX_ROWS_PER_TASK,
    held: DataFrame | None = None,
) -> DataFrame:
    """Return one row per route and chunk of due readings, with its encoded ``pairs`` and its ``faults``.

    Readings are shuffled in a compact numeric form, once per procedure regardless of how many locations share
    the series. Strings, limits and method fields are added per chunk afterwards, and invalid chunks are not
    encoded. ``reading_ids`` and ``seconds`` are arrays parallel to ``pairs``, and chunks with identical content
    share a ``content_id``. ``held`` lists readings already covered by a task for a given route and dossier; they
    are excluded for that route and dossier only.
    """
    procedure_keys = (
        ["series_id", "procedure_no"] if held is None else [*ROUTE_KEY, "bro_id"]
    )
    periods = routes.select(*procedure_keys, "from_second", "to_second").distinct()

    def build_chunks(split: SkewSplit) -> DataFrame:
        due = (
            due_readings(split.rows, periods)
            .withColumn("reading", compact_reading())
            .select(*procedure_keys, "reading.*")
        )
        sorted_readings = F.sort_array(
            F.collect_list(F.struct(*due.drop(*procedure_keys).columns))
        ).alias("readings")
        if held is not None:
            due = join_lookup(
                due, held.distinct(), [*procedure_keys, "reading_id"], "left_anti"
            )
        chunks = aggregate_chunks(
            SkewSplit(due, split.crowded),
            procedure_keys,
            ["second", "reading_id"],
            chunk_size,
            sorted_readings,
        )
        routed = chunks.join(routes, procedure_keys)
        # A non-broadcast join puts a skewed procedure back in one partition, just before the expensive encoding.
        return (
            routed.repartition(*procedure_keys, "chunk_no") if split.crowded else routed
        )

    # Split by series size before parsing timestamps, so each split parses only its own readings.
    splits = split_by_group_size(
        filter_undelivered(readings), ["series_id"], task_rows, among=periods
    )
    chunks = union_all(map(build_chunks, splits))
    chunks = chunks.withColumns(
        {"digest": F.xxhash64("readings"), "faults": check_method_fields()}
    )
    first = F.element_at("readings", 1)
    last = F.element_at("readings", -1)
    pairs = F.transform(
        "readings",
        lambda reading: time_value_pair(reading, "upper_limit", "lower_limit"),
    )
    encoded_chunks = chunks.select(
        *routes.columns,
        "chunk_no",
        # Include the content digest in the id: once readings are marked, other readings reuse their chunk number.
        deterministic_uuid(*CHUNK_KEY, "bro_id", "digest").alias("task_id"),
        deterministic_uuid(*ROUTE_KEY, "bro_id", "digest").alias("content_id"),
        F.lit(None).cast("array<string>").alias("supersedes"),
        F.array_size("readings").cast("bigint").alias("pair_count"),
        format_utc_time(first["second"]).alias("first_time"),
        format_utc_time(last["second"]).alias("last_time"),
        first["reading_id"].alias("first_reading_id"),
        last["reading_id"].alias("last_reading_id"),
        F.col("readings.reading_id").alias("reading_ids"),
        F.col("readings.second").alias("seconds"),
        F.when(~has_errors(), pairs).alias("pairs"),
        "faults",
    )
    return encoded_chunks.withColumns(derive_observation_period())


def build_addition_reference(run_time: str) -> Column:
    """Build the human-readable reference used to find a chunk's task in the delivery portal."""
    end = F.when(F.col("open_ended"), "None").otherwise(F.col("valid_to"))
    parts = [
        "bro_id",
        F.lit(DEFAULT_REGIME),
        "observation_type",
        "valid_from",
        end,
        F.lit(run_time),
    ]
    return F.format_string("%s: %s %s %s-%s (%s)", *parts)


def build_addition_tasks(chunks: DataFrame, sender: SenderConfig) -> DataFrame:
    """Build an outbox row for each valid chunk."""
    documents = with_document(
        chunks,
        LEVEL_ADDITION,
        date="end_position",
        investigator_kvk=F.lit(sender.party),
        time_value_pairs="pairs",
        **{name: generate_xml_id(name, ["task_id"]) for name in OBSERVATION_ID_FIELDS},
    )
    return build_outbox_tasks(
        documents,
        "GLD_Addition",
        source=CHUNK_KEY,
        task_id=F.col("task_id"),
        supersedes=F.col("supersedes"),
        request_reference=build_addition_reference(sender.run_time),
        party=sender.party,
        project_number=sender.project_number,
        bro_id=F.col("bro_id"),
    )


def summarize_outbox(outbox: DataFrame) -> DataFrame:
    """Summarize the payloads of the queued tasks from ``build_addition_tasks``, per route."""
    pair_schema = (
        "struct<time: string, statusQualityControl: string, censorReason: string>"
    )
    payload_schema = f"metadata struct<broId: string>, sourcedocument_data struct<timeValuePairs: array<{pair_schema}>>"
    tasks = with_columns_evaluated_once(
        filter_records(outbox, registration_type="GLD_Addition"),
        route=F.from_json(
            "source", "location_uuid string, series_id bigint, procedure_no bigint"
        ),
        task=F.from_json("payload", payload_schema),
    ).selectExpr(
        "route.*",
        "task.metadata.broId AS bro_id",
        "task.sourcedocument_data.timeValuePairs AS pairs",
    )
    approved = F.filter("pairs.statusQualityControl", lambda status: status == APPROVED)
    return (
        tasks.dropna(subset=ROUTE_KEY)
        .groupBy(*ROUTE_KEY, "bro_id")
        .agg(
            F.sum(F.size("pairs")).alias("pair_total"),
            F.sum(F.size(F.array_compact("pairs.censorReason"))).alias(
                "censored_total"
            ),
            F.sum(F.size(approved)).alias("approved_total"),
            format_utc_time(
                F.min(parse_offset_time_seconds(F.element_at("pairs", 1)["time"]))
            ).alias("first_time"),
            format_utc_time(
                F.max(parse_offset_time_seconds(F.element_at("pairs", -1)["time"]))
            ).alias("last_time"),
            F.count("*").alias("task_count"),
            F.max(F.size("pairs")).cast("bigint").alias("largest_task"),
        )
    )


def generate_xml_id(field: str, key_cols: Sequence[ColumnOrName]) -> Column:
    """Generate a deterministic id for part of an addition. The underscore makes the UUID a valid XML name."""
    return F.concat(F.lit("_"), deterministic_uuid(F.lit(field), *key_cols))


def fill_addition_defaults(additions: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Fill in the optional fields of an addition ``document`` and count the generated ids in ``ids_generated``.

    Missing ids are derived from ``key_cols``. A regular measurement always has a validation
    status, and a control measurement never does.
    """
    document = F.col("document")
    observation_type = document["observation_type"]
    status = document["validation_status"]
    resolved_status = first_match(
        [
            (observation_type == CONTROL_MEASUREMENT, None),
            ((observation_type == REGULAR_MEASUREMENT) & ~has_text(status), UNKNOWN),
        ],
        status,
    )
    filled = document.withField("validation_status", resolved_status)
    for name in OBSERVATION_ID_FIELDS:
        existing_id = F.when(has_text(document[name]), document[name])
        filled = filled.withField(
            name, F.coalesce(existing_id, generate_xml_id(name, key_cols))
        )
    generated_count = sum(
        (~has_text(document[name])).cast("bigint") for name in OBSERVATION_ID_FIELDS
    )
    return additions.withColumns({"ids_generated": generated_count, "document": filled})
