"""Build the HTTP requests that write a workspace's changes back to the series store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phreatic.functions.columns import collect_sorted_list, deterministic_uuid
from phreatic.functions.json import (
    get_json_double,
    get_json_string,
    get_json_value,
    json_object_or_empty,
    to_json_string,
    splice_json,
)
from phreatic.functions.text import DECIMAL_PATTERN
from phreatic.operators.envelopes import build_target_key
from phreatic.operators.locations import IMBRO_A_KEY, IMBRO_KEY, REGIME_BY_KEY
from phreatic.operators.ordering import (
    MAX_ROWS_PER_TASK,
    aggregate_chunks,
    split_by_group_size,
)
from phreatic.operators.readings import is_marked_delivered
from phreatic.operators.relational import (
    with_columns_evaluated_once,
    join_lookup,
    union_all,
    with_parsed_json,
)
from phreatic.operators.series import DOSSIER_KEY
from phreatic.sources.files import materialize

POST_BATCH_SIZE = 7000
"""Maximum number of readings per POST request."""

REQUEST_SCHEMA = "method string, url string, payload string"
PATCH_SCHEMA = f"{REQUEST_SCHEMA}, uuid string, code string, changed_keys array<string>, extra_metadata string"
POST_SCHEMA = f"{REQUEST_SCHEMA}, series_id bigint, post_no bigint, reading_ids array<bigint>, marks array<boolean>"

# Reading fields that the store accepts in addition to the value.
_EVENT_FIELD_TYPES = {
    "time": "string",
    "validation_code": "string",
    "detection_limit": "string",
    "flag": "bigint",
    "comment": "string",
    "last_modified": "string",
}


def location_patches(stored: DataFrame, updated: DataFrame) -> DataFrame:
    """Build a PATCH request for each ``updated`` location whose dossier ids differ from the ``stored`` ones.

    Ids are compared as JSON values, so a missing key, null and ``""`` are all distinct. The store overwrites
    the metadata, so each patch includes it in full.
    """
    joined = updated.join(
        stored.selectExpr("uuid", "extra_metadata AS earlier"), "uuid"
    )
    parsed = with_parsed_json(
        joined.filter("NOT extra_metadata <=> earlier"),
        old="earlier",
        new="extra_metadata",
    )

    def get_key_if_changed(key: str) -> Column:
        old, new = (
            F.to_json(get_json_value(side, f"bro.{key}")) for side in ("old", "new")
        )
        return F.when(~old.eqNullSafe(new), key)

    changed = with_columns_evaluated_once(
        parsed,
        changed_keys=F.array_compact(
            F.array(*map(get_key_if_changed, sorted(REGIME_BY_KEY)))
        ),
    )
    return changed.filter("size(changed_keys) > 0").select(
        deterministic_uuid("url", "uuid", "extra_metadata").alias("task_id"),
        build_target_key(["uuid"]),
        F.lit("PATCH").alias("method"),
        "url",
        F.concat(
            F.lit('{"extra_metadata":'),
            json_object_or_empty("extra_metadata"),
            F.lit("}"),
        ).alias("payload"),
        "uuid",
        "code",
        "changed_keys",
        "extra_metadata",
    )


def extract_patched_ids(patches: DataFrame) -> DataFrame:
    """Return each patch with the three dossier ids extracted from its payload."""
    key_by_column = {
        "bro_id": DOSSIER_KEY,
        "gld_id_imbro": IMBRO_KEY,
        "gld_id_imbro_a": IMBRO_A_KEY,
    }
    id_columns = (
        get_json_string("body", f"extra_metadata.bro.{key}").alias(name)
        for name, key in key_by_column.items()
    )
    return with_parsed_json(patches, body="payload").select(
        "uuid", "code", "url", "method", "changed_keys", *id_columns, "payload"
    )


def mark_posts(
    changed_readings: DataFrame,
    series: DataFrame,
    previous_posts: DataFrame,
    post_size: int = POST_BATCH_SIZE,
    task_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Batch readings whose delivery mark was set or cleared into POST requests, ordered by time.

    A reading is skipped if its latest entry in ``previous_posts`` has the same mark. ``post_no`` continues from
    the series' previous posts. ``reading_ids`` and ``marks`` are index-aligned with the payload array.
    """
    posted_marks = previous_posts.select(
        "post_no",
        F.inline(F.arrays_zip("reading_ids", "marks")).alias("reading_id", "mark"),
    )
    latest_marks = posted_marks.groupBy("reading_id").agg(
        F.max_by("mark", "post_no").alias("mark")
    )
    event = splice_json(F.struct(*_EVENT_FIELD_TYPES), value=_value_to_json()).alias(
        "event"
    )
    unposted = changed_readings.withColumn("mark", is_marked_delivered()).join(
        latest_marks, ["reading_id", "mark"], "left_anti"
    )
    events = materialize(
        unposted.dropDuplicates(["reading_id"]).select(
            "series_id", "time", "reading_id", "mark", event
        )
    )

    sort_columns = ["time", "reading_id"]
    sorted_events = collect_sorted_list(
        F.struct("reading_id", "mark", "event"), *sort_columns
    ).alias("events")
    splits = split_by_group_size(events, ["series_id"], task_rows)
    chunks = union_all(
        aggregate_chunks(split, ["series_id"], sort_columns, post_size, sorted_events)
        for split in splits
    )
    post_offsets = previous_posts.groupBy("series_id").agg(
        (F.max("post_no") + 1).alias("first_no")
    )
    post_no = F.zeroifnull("first_no") + F.col("chunk_no")
    return join_lookup(
        chunks,
        series.select("series_id", "url").join(post_offsets, "series_id", "left"),
        "series_id",
    ).select(
        deterministic_uuid("series_id", post_no, F.xxhash64("events")).alias("task_id"),
        F.lit("POST").alias("method"),
        F.concat("url", F.lit("events/")).alias("url"),
        F.concat(F.lit("["), F.array_join("events.event", ","), F.lit("]")).alias(
            "payload"
        ),
        "series_id",
        post_no.alias("post_no"),
        F.col("events.reading_id").alias("reading_ids"),
        F.col("events.mark").alias("marks"),
    )


def explode_post_events(posts: DataFrame) -> DataFrame:
    """Explode each POST payload into one row per event, with the id of its source reading."""
    fields_ddl = ", ".join(
        f"{name}: {data_type}" for name, data_type in _EVENT_FIELD_TYPES.items()
    )
    parsed = posts.withColumn(
        "event", F.from_json("payload", f"array<struct<{fields_ddl}, value: variant>>")
    )
    exploded = parsed.select(
        "series_id",
        "post_no",
        "url",
        F.posexplode(F.arrays_zip("reading_ids", "event")).alias("event_no", "item"),
    )
    time_field, *other_fields = (f"item.event.{name}" for name in _EVENT_FIELD_TYPES)
    return exploded.select(
        "series_id",
        "post_no",
        F.col("event_no").cast("bigint"),
        "url",
        F.col("item.reading_ids").alias("reading_id"),
        time_field,
        get_json_double("item.event.value").alias("level"),
        get_json_string("item.event.value").alias("value_text"),
        *other_fields,
    )


def _value_to_json() -> Column:
    """Serialize decimal text as a full-precision JSON number without leading zeros, and other text as a JSON string."""
    number = F.regexp_replace("value", r"\A(-?)0+(?=[0-9])", "$1")
    return F.when(F.col("value").rlike(DECIMAL_PATTERN), number).otherwise(
        to_json_string(F.col("value"))
    )
