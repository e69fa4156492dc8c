"""Reconcile the delivery log with the series store and the registry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phreatic.functions.columns import first_match, is_true
from phreatic.functions.json import (
    get_key_variants,
    get_json_double,
    get_json_string,
    get_json_value,
)
from phreatic.functions.text import has_text
from phreatic.functions.times import SECONDS_PER_DAY, parse_offset_time_seconds
from phreatic.operators.additions import generate_xml_id
from phreatic.operators.readings import (
    DELIVERED_CODE,
    is_marked_delivered,
    filter_pending,
    filter_valid_timestamps,
)
from phreatic.operators.relational import (
    with_columns_evaluated_once,
    first_per_key,
    last_per_key,
    join_lookup,
    assign_join_keys,
    with_parsed_json,
)
from phreatic.operators.series import (
    OBSERVATION_TYPES,
    is_level_series,
    location_limits,
)
from phreatic.operators.task_log import (
    ACCEPTED_STATUSES,
    filter_additions,
    task_creation_order,
)
from phreatic.sources.copies import WorkingCopy
from phreatic.sources.files import materialize

SERIES_JOIN_KEY = ["meeting_key", "observation_type"]
MATCH_KEY = [*SERIES_JOIN_KEY, "second", "level_key"]
"""A reading matches a time-value pair if and only if they are equal on these columns."""


def is_accepted() -> Column:
    """Return whether a task is a registration that the service accepted."""
    return is_true(
        (F.col("request_type") == "registration")
        & F.col("status").isin(*ACCEPTED_STATUSES)
    )


def unpack_pairs(tasks: DataFrame, *kept: str, keep_empty: bool = False) -> DataFrame:
    """Explode additions into one row per time-value pair, valid or not, with its timestamp ``second`` and ``level``.

    With ``keep_empty``, an addition without pairs yields one row in which those columns are null.
    """
    raw_pairs = get_json_value("parsed", *get_key_variants("time_value_pairs"))
    documents = with_parsed_json(
        filter_additions(tasks), parsed="sourcedocument_data"
    ).select(
        "uuid",
        "bro_id",
        "created_at",
        *kept,
        is_accepted().alias("accepted"),
        *(
            get_json_string("parsed", *get_key_variants(name)).alias(name)
            for name in ("observation_type", "observation_id")
        ),
        raw_pairs.try_cast("array<struct<time: variant, value: variant>>").alias(
            "pairs"
        ),
    )
    explode = F.posexplode_outer if keep_empty else F.posexplode
    pairs = documents.select("*", explode("pairs").alias("pair_no", "pair")).drop(
        "pairs"
    )
    parsed_pairs = with_columns_evaluated_once(
        pairs, time=get_json_string("pair.time"), level=get_json_double("pair.value")
    )
    return with_columns_evaluated_once(
        parsed_pairs, second=parse_offset_time_seconds("time")
    ).drop("pair", "time")


def build_dossier_links(source_locations: DataFrame) -> DataFrame:
    """Return each distinct location ``code`` and ``bro_id``, with the key that joins readings to pairs."""
    links = source_locations.select("code", "bro_id").dropna().distinct()
    return materialize(assign_join_keys(links, "code", "bro_id"))


def build_series_join_keys(series: DataFrame, links: DataFrame) -> DataFrame:
    """Map each level ``series_id`` to the ``SERIES_JOIN_KEY`` of every dossier that could have received its readings."""
    series_keys = join_lookup(
        _prepare_level_series(series),
        links.select("code", "meeting_key").distinct(),
        "code",
    )
    return materialize(series_keys.drop("code"))


def add_reading_match_keys(readings: DataFrame, series_keys: DataFrame) -> DataFrame:
    """Return pending readings with a ``MATCH_KEY`` for each of their keys from ``build_series_join_keys``."""
    return filter_pending(readings.join(series_keys, "series_id")).withColumn(
        "level_key", _level_join_key()
    )


def add_pair_match_keys(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Return the ``uuid`` and ``MATCH_KEY`` of the unpacked ``pairs`` whose dossier is linked to a location."""
    keyed_pairs = join_lookup(
        pairs, links.select("bro_id", "meeting_key").distinct(), "bro_id"
    )
    return keyed_pairs.withColumn("level_key", _level_join_key()).select(
        "uuid", *MATCH_KEY
    )


def filter_candidate_readings(
    readings: DataFrame, series_keys: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return the rows of ``add_reading_match_keys`` that share a ``SERIES_JOIN_KEY`` and week with a pair.

    ``pairs`` comes from ``add_pair_match_keys``. No other readings can match, so this prefilter keeps
    a series' backlog out of the shuffle on ``MATCH_KEY``.
    """
    week = F.floor(F.col("second") / (7 * SECONDS_PER_DAY)).cast("int")
    sent_weeks = pairs.groupBy(SERIES_JOIN_KEY).agg(F.collect_set(week).alias("weeks"))
    keyed_readings = add_reading_match_keys(
        readings, materialize(join_lookup(series_keys, sent_weeks, SERIES_JOIN_KEY))
    )
    return keyed_readings.filter(F.array_contains("weeks", week)).drop("weeks")


def carried_by(matchable: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the readings from ``add_reading_match_keys`` that match a pair from ``add_pair_match_keys``."""
    return join_lookup(
        matchable, pairs.select(MATCH_KEY).distinct(), MATCH_KEY, "left_semi"
    )


def attempts(tasks: DataFrame) -> DataFrame:
    """Return the ``uuid``, ``status`` and ``observation_id`` of each logged attempt to register an addition."""
    parsed_tasks = with_parsed_json(
        filter_additions(tasks).filter("request_type = 'registration'"),
        parsed="sourcedocument_data",
    )
    observation_id = get_json_string("parsed", *get_key_variants("observation_id"))
    return parsed_tasks.select("uuid", "status", observation_id.alias("observation_id"))


def get_logged_responses(
    logged_attempts: DataFrame, queued_tasks: DataFrame
) -> DataFrame:
    """Return the ``task_id``, ``run`` and ``status`` of the logged ``attempts`` that match a queued task."""
    queued_ids = queued_tasks.select(
        "task_id",
        "run",
        generate_xml_id("observation_id", ["task_id"]).alias("observation_id"),
    )
    return join_lookup(logged_attempts, queued_ids, "observation_id").select(
        "task_id", "run", "status"
    )


def mark_delivered(readings: WorkingCopy, listed: DataFrame) -> None:
    """Mark readings that match ``listed`` on ``reading_id`` and ``time`` as delivered, including duplicates."""
    readings.assign(listed, "validation_code", DELIVERED_CODE)


def reconcile_readings(
    readings: DataFrame, series: DataFrame, locations: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Count timestamps per dossier and observation type, by marked versus actual delivery status.

    Dossiers sourced from the same single location code share a ``feed``, whose timestamps are computed
    and counted once. Only delivered timestamps are then compared per dossier.
    """
    dossier_key = ["bro_id", "observation_type"]
    feed_key = ["feed", "observation_type"]
    links = location_limits(locations).select("code", "bro_id").dropna().distinct()
    feed_id = F.expr(
        "if(count(*) = 1, 'code ' || min(code), 'dossier ' || bro_id) AS feed"
    )
    links = materialize(
        join_lookup(links, links.groupBy("bro_id").agg(feed_id), "bro_id")
    )
    dossier_feeds = links.select("bro_id", "feed").distinct()

    series_feeds = materialize(
        join_lookup(
            _prepare_level_series(series),
            links.select("code", "feed").distinct(),
            "code",
        )
    )
    stored_readings = materialize(
        filter_valid_timestamps(readings)
        .join(series_feeds, "series_id")
        .groupBy(*feed_key, "second")
        .agg(
            F.max_by("level", "reading_id").alias("stored_level"),
            F.max_by(is_marked_delivered(), "reading_id").alias("marked"),
        )
    )
    feed_totals = stored_readings.groupBy(feed_key).agg(
        F.expr("count_if(marked) AS marks"), F.expr("count_if(NOT marked) AS blanks")
    )

    sent_pairs = unpack_pairs(tasks.filter(is_accepted())).dropna(
        subset=[*dossier_key, "second"]
    )
    delivered_counts = (
        join_lookup(
            join_lookup(sent_pairs, dossier_feeds, "bro_id", "left"),
            stored_readings,
            [*feed_key, "second"],
            "left",
        )
        .groupBy(*dossier_key, "second", "marked")
        .agg(F.expr("bool_or(level <=> stored_level) AS same_value"))
        .groupBy(dossier_key)
        .agg(
            F.expr("count_if(marked) AS confirmed"),
            F.expr("count_if(NOT marked) AS mark_missing"),
            F.expr("count_if(marked IS NULL) AS not_in_store"),
            F.expr("count_if(marked IS NOT NULL AND NOT same_value) AS value_changed"),
        )
    )
    counts = (
        join_lookup(dossier_feeds, feed_totals, "feed")
        .join(delivered_counts, dossier_key, "full")
        .fillna(0)
    )
    return counts.selectExpr(
        *dossier_key,
        "confirmed",
        "marks - confirmed AS marked_only",
        "mark_missing",
        "blanks - mark_missing AS waiting",
        "not_in_store",
        "value_changed",
    )


def reconcile_observations(tasks: DataFrame, dossiers: DataFrame) -> DataFrame:
    """Return the observations that differ between the delivery log and the registry."""
    join_key = ["bro_id", "observation_id"]
    has_ids = has_text("bro_id") & has_text("observation_id")
    log_observations = with_parsed_json(
        filter_additions(tasks).filter(is_accepted()), parsed="sourcedocument_data"
    ).select(
        "bro_id",
        "uuid",
        "created_at",
        get_json_string("parsed", *get_key_variants("observation_id")).alias(
            "observation_id"
        ),
        get_json_string("parsed", *get_key_variants("begin_position")).alias(
            "log_begin"
        ),
        get_json_string("parsed", *get_key_variants("end_position")).alias("log_end"),
    )
    registry_observations = dossiers.select(
        "bro_id", F.posexplode("observations").alias("position", "item")
    ).select(
        "bro_id",
        "position",
        "item.observation_id",
        F.col("item.start_date").cast("string").alias("registry_begin"),
        F.col("item.end_date").cast("string").alias("registry_end"),
    )
    finding = first_match(
        [
            (F.col("position").isNull(), "not_in_registry"),
            (F.col("uuid").isNull(), "not_in_log"),
            (
                F.expr(
                    "NOT (log_begin <=> registry_begin AND log_end <=> registry_end)"
                ),
                "dates_differ",
            ),
        ]
    )
    date_cols = ["log_begin", "log_end", "registry_begin", "registry_end"]
    return (
        last_per_key(log_observations.filter(has_ids), join_key, task_creation_order())
        .join(
            first_per_key(registry_observations.filter(has_ids), join_key, "position"),
            join_key,
            "full",
        )
        .select(
            *join_key,
            finding.alias("finding"),
            F.col("uuid").alias("task_uuid"),
            *date_cols,
        )
        .dropna(subset="finding")
    )


def repeated_deliveries(tasks: DataFrame) -> DataFrame:
    """Return accepted additions with timestamps that an earlier addition already delivered to the same dossier."""
    timestamp_key = ["bro_id", "observation_type", "second"]
    sent_pairs = unpack_pairs(tasks.filter(is_accepted() & has_text("bro_id"))).dropna(
        subset=timestamp_key
    )
    sent_pairs = materialize(
        sent_pairs.select(*timestamp_key, "created_at", "uuid").distinct()
    )
    first_deliveries = sent_pairs.groupBy(*timestamp_key).agg(
        F.min(task_creation_order()).alias("first")
    )
    is_repeat = F.col("first.uuid") != F.col("uuid")
    return (
        join_lookup(sent_pairs, first_deliveries, timestamp_key)
        .groupBy("uuid", "bro_id")
        .agg(
            F.count("*").alias("instant_count"),
            F.count_if(is_repeat).alias("repeated_count"),
            F.bool_and(is_repeat).alias("redundant"),
            F.min(F.when(is_repeat, F.col("first")))["uuid"].alias("first_uuid"),
        )
        .filter("repeated_count > 0")
    )


def _prepare_level_series(series: DataFrame) -> DataFrame:
    """Select level series with their location ``code`` and the registry's name for their observation type."""
    type_name = first_match(
        [
            (F.col("observation_type") == code, name)
            for code, name in OBSERVATION_TYPES.items()
        ]
    )
    return series.filter(is_level_series()).select(
        "series_id",
        F.col("location_code").alias("code"),
        type_name.alias("observation_type"),
    )


def _level_join_key() -> Column:
    """Return ``level`` as a null-safe join key. Null becomes NaN, which Spark treats as equal to itself."""
    return F.coalesce("level", F.lit(float("nan")))
