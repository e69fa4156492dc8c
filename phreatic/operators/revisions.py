"""Additions after their acceptance: those that need replacing, and what all corrections so far add up to."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phreatic.functions.columns import collect_sorted_list, deterministic_uuid
from phreatic.functions.json import get_key_variants, get_json_string
from phreatic.functions.pairs import compact_reading, time_value_pair
from phreatic.functions.text import has_text
from phreatic.functions.times import (
    SECONDS_PER_DAY,
    parse_offset_time_seconds,
    parse_utc_seconds,
    seconds_to_utc_timestamp,
)
from phreatic.operators.additions import fill_addition_defaults
from phreatic.operators.conformance import cast_to_schema, validate_json
from phreatic.operators.deliveries import unpack_pairs
from phreatic.operators.faults import has_errors, field_errors_sql
from phreatic.operators.readings import filter_valid_timestamps
from phreatic.operators.relational import (
    with_columns_evaluated_once,
    last_per_key,
    join_lookup,
    spread,
    with_parsed_json,
)
from phreatic.operators.series import (
    OBSERVATION_TYPES,
    series_eligibility,
    get_series_limits,
)
from phreatic.operators.task_log import (
    ACCEPTED_STATUSES,
    filter_additions,
    task_creation_order,
)
from phreatic.schemas.documents import LEVEL_ADDITION, ENVELOPE
from phreatic.sources.files import materialize

OBSERVATION_KEY = ["bro_id", "observation_id"]
_INSTANT_KEY = ["bro_id", "observation_type", "second"]
_MAX_BUFFERED_COPIES = (
    4  # Grouping twice and sorting, a task holds each pair several times over.
)


def parse_accepted_additions(tasks: DataFrame) -> DataFrame:
    """Each accepted addition with its typed ``document``, or the ``faults`` that keep it from being replaced."""
    accepted = filter_additions(tasks).filter(F.col("status").isin(*ACCEPTED_STATUSES))
    named = with_parsed_json(
        accepted, parsed="sourcedocument_data", meta="metadata"
    ).withColumn(
        "observation_id", get_json_string("parsed", *get_key_variants("observation_id"))
    )
    unnamed = field_errors_sql(
        {name: f"if({name} <> '', NULL, 'missing')" for name in OBSERVATION_KEY}
    )
    faults = F.concat(F.expr(unnamed), validate_json(LEVEL_ADDITION, "parsed"))
    typed = fill_addition_defaults(
        with_columns_evaluated_once(
            named, faults=faults, document=cast_to_schema(LEVEL_ADDITION, "parsed")
        ),
        ["uuid"],
    )
    envelope = [
        get_json_string("meta", *get_key_variants(name)).alias(name)
        for name in ("delivery_accountable_party", "quality_regime")
    ]
    return typed.select(
        "uuid",
        "created_at",
        "request_type",
        "project_number",
        *envelope,
        *OBSERVATION_KEY,
        "document",
        "faults",
    )


def get_current_additions(accepted: DataFrame) -> DataFrame:
    """Those of ``accepted_additions`` that are sound, and are what the registry now holds of their observation."""
    latest = accepted.groupBy(*OBSERVATION_KEY).agg(
        F.max(task_creation_order())["uuid"].alias("uuid")
    )
    sound = accepted.filter(
        F.col("request_type").isin("registration", "replace") & ~has_errors()
    ).drop("faults")
    return sound.join(latest.select("uuid"), "uuid", "left_semi")


def find_revised_pairs(
    standing: DataFrame, readings: DataFrame, series: DataFrame, locations: DataFrame
) -> DataFrame:
    """Per ``uuid`` and ``pair_no``, the ``pair`` and ``reading_id`` of a later revision that says something else."""
    type_names = F.map_from_arrays(
        F.lit(list(OBSERVATION_TYPES)), F.lit(list(OBSERVATION_TYPES.values()))
    )
    feeds = (
        series_eligibility(locations, series)
        .filter("verdict = 'deliverable'")
        .select(
            "series_id",
            "bro_id",
            type_names[F.col("series_type").cast("int")].alias("observation_type"),
        )
        .distinct()
        .join(get_series_limits(series, locations).drop("bro_id"), "series_id")
    )
    feeds = materialize(
        join_lookup(feeds, standing.select("bro_id").distinct(), "bro_id", "left_semi")
    )
    offered = join_lookup(
        filter_valid_timestamps(readings.dropna(subset="value")), feeds, "series_id"
    ).select(
        *_INSTANT_KEY,
        "upper_limit",
        "lower_limit",
        compact_reading().alias("reading"),
        parse_utc_seconds("last_modified").alias("modified"),
    )
    sent = standing.select(
        "uuid",
        "created_at",
        "bro_id",
        "document.observation_type",
        F.posexplode("document.time_value_pairs").alias("pair_no", "sent"),
    )
    compared = join_lookup(
        with_columns_evaluated_once(
            sent, second=parse_offset_time_seconds("sent.time")
        ),
        last_per_key(offered, _INSTANT_KEY, "reading.reading_id"),
        _INSTANT_KEY,
    ).filter(seconds_to_utc_timestamp("modified") > F.col("created_at"))
    return (
        compared.withColumn(
            "pair", time_value_pair(F.col("reading"), "upper_limit", "lower_limit")
        )
        .filter(
            "NOT (pair.value <=> sent.value AND pair.status_quality_control <=> sent.status_quality_control)"
        )
        .select("uuid", "pair_no", "reading.reading_id", "pair")
    )


def build_replacements(standing: DataFrame, revised: DataFrame) -> DataFrame:
    """The additions that have ``revised_pairs``, with those in their ``document`` and a ``content_id`` for that."""
    touched = standing.join(revised.select("uuid").distinct(), "uuid", "left_semi")
    lists = (
        touched.select(
            "uuid", F.posexplode("document.time_value_pairs").alias("pair_no", "sent")
        )
        .join(revised, ["uuid", "pair_no"], "left")
        .groupBy("uuid")
        .agg(
            F.count("pair").alias("revised_count"),
            collect_sorted_list(F.coalesce("pair", "sent"), "pair_no").alias("pairs"),
            F.sort_array(F.collect_list("reading_id")).alias("reading_ids"),
        )
    )
    corrected = {
        "document": F.col("document").withField("time_value_pairs", F.col("pairs")),
        "content_id": deterministic_uuid(
            "uuid", F.xxhash64(F.to_json("pairs"), "reading_ids")
        ),
    }
    return touched.join(lists, "uuid").withColumns(corrected).drop("pairs")


def reconstruct_dossier_series(tasks: DataFrame) -> DataFrame:
    """The level that each dossier holds at each instant, once all accepted requests are applied in order.

    An observation's last request stands for all of it, and a delete leaves nothing. A task without an observation
    id is an observation of its own. Where several hold an instant, the last task's last pair gives the value.
    """
    requests = ENVELOPE.fields["request_type"].shape.choices
    applied = tasks.filter(
        F.col("status").isin(*ACCEPTED_STATUSES)
        & F.col("request_type").isin(*requests)
        & has_text("bro_id")
    )
    pairs = materialize(unpack_pairs(applied, "request_type", keep_empty=True))

    alone = F.when(~has_text("observation_id"), F.col("uuid")).alias("alone")
    documents = pairs.filter(F.zeroifnull("pair_no") == 0)
    last = documents.groupBy(*OBSERVATION_KEY, alone).agg(
        F.max(task_creation_order())["uuid"].alias("uuid")
    )
    held = pairs.filter("request_type <> 'delete'").dropna(subset=_INSTANT_KEY)
    held = held.join(last.hint("shuffle_hash"), "uuid", "left_semi")
    # Few instants repeat, so grouping before the shuffle would only hold a task's whole input in memory.
    held = held.withColumn("day", F.expr(f"second div {SECONDS_PER_DAY}"))
    winner = F.max_by(
        F.struct("value", F.col("uuid").alias("source_uuid"), "request_type"),
        task_creation_order(),
    )
    return (
        spread(held, ["bro_id", "day"], _MAX_BUFFERED_COPIES * pairs.count())
        .groupBy(*_INSTANT_KEY, "day", "created_at", "uuid", "request_type")
        .agg(F.max_by("level", "pair_no").alias("value"))
        .groupBy(*_INSTANT_KEY, "day")
        .agg(winner.alias("winner"), F.count("*").alias("observation_count"))
        .select(
            "bro_id",
            "observation_type",
            seconds_to_utc_timestamp("second").alias("instant"),
            "winner.*",
            "observation_count",
        )
    )
