"""Build the documents and requests that open and close dossiers."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phreatic.functions.columns import is_true
from phreatic.functions.json import get_json_string
from phreatic.functions.text import parse_list, location_code
from phreatic.functions.times import format_utc_time
from phreatic.operators.assembly import build_struct, with_document
from phreatic.operators.constructions import deduplicate_wells
from phreatic.operators.faults import ValidationResult, make_error, split_by_validity
from phreatic.operators.ordering import with_group_position
from phreatic.operators.readings import filter_valid_timestamps
from phreatic.operators.relational import (
    with_columns_evaluated_once,
    join_lookup,
    filter_records,
    with_parsed_json,
)
from phreatic.operators.series import is_level_series
from phreatic.operators.task_log import task_creation_order
from phreatic.schemas.documents import LEVEL_CLOSURE, LEVEL_START, RESISTANCE_START
from phreatic.schemas.model import TaggedUnion

OBJECT_ID = "object_id_accountable_party"
DOSSIER_START = TaggedUnion("bro_domain", {"GLD": LEVEL_START, "FRD": RESISTANCE_START})

_TUBE_KEY = ["gmw_bro_id", "tube_number"]


def dossier_starts(dossiers: DataFrame) -> ValidationResult:
    """Build the start ``document`` for each level and resistance dossier."""
    documents = with_document(
        dossiers.filter(F.col("bro_domain").isin(DOSSIER_START.kinds)), DOSSIER_START
    )
    return split_by_validity(
        documents.select("bro_id", "bro_domain", "quality_regime", "document", "faults")
    )


def build_closure_documents(dossiers: DataFrame) -> DataFrame:
    """Build the closure ``document`` for each closed level dossier."""
    closed_dossiers = filter_records(dossiers, bro_domain="GLD").dropna(
        subset="closed_on"
    )
    document = build_struct(LEVEL_CLOSURE, event_date=F.col("closed_on").cast("string"))
    return closed_dossiers.select(
        "bro_id", "quality_regime", document.alias("document")
    )


def parse_list_column(sheet: DataFrame, col_name: str) -> ValidationResult:
    """Parse the list string in ``col_name`` into ``items``. Rows with a null cell are dropped, not rejected."""
    parsed_df = with_columns_evaluated_once(
        sheet.dropna(subset=col_name), items=parse_list(col_name)
    )
    malformed_df = (
        parsed_df.filter("items IS NULL")
        .drop("items")
        .withColumn("faults", make_error(col_name, "malformed_list"))
    )
    return ValidationResult(parsed_df.filter("items IS NOT NULL"), malformed_df)


def start_requests(
    sheet: DataFrame, tasks: DataFrame, skip_registered: bool = False
) -> ValidationResult:
    """Build a start ``document`` for each worklist row, repeated for each previous start task of its object.

    ``match_no`` numbers those previous tasks and ``earlier_bro_id`` is the dossier each created. With
    ``skip_registered``, objects that already have a start task are excluded instead.
    """
    valid_df, malformed_df = parse_list_column(sheet, "groundwater_monitoring_nets")
    previous_tasks = join_lookup(
        _get_start_tasks(tasks),
        valid_df.select(OBJECT_ID).distinct(),
        OBJECT_ID,
        "left_semi",
    )
    ranked_tasks = with_group_position(
        previous_tasks, [OBJECT_ID], ["created_at", "uuid"]
    )
    joined_df = join_lookup(
        valid_df,
        ranked_tasks.selectExpr(OBJECT_ID, "position", "bro_id AS earlier_bro_id"),
        OBJECT_ID,
        "left",
    )
    if skip_registered:
        joined_df = joined_df.filter("position IS NULL")
    requests = joined_df.select(
        "row_no",
        F.zeroifnull("position").alias("match_no"),
        "earlier_bro_id",
        F.col("delivery_accountable_party").cast("string"),
        F.col("project_number").cast("string"),
        build_struct(LEVEL_START, groundwater_monitoring_nets="items").alias(
            "document"
        ),
    )
    return ValidationResult(requests, malformed_df)


def with_assigned_dossiers(
    sheet: DataFrame, tasks: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Add the latest ``task_uuid`` and its resulting ``assigned_bro_id`` to each row of the start worklist."""
    latest_tasks = (
        _get_start_tasks(tasks)
        .groupBy(OBJECT_ID)
        .agg(F.max(task_creation_order())["uuid"].alias("task_uuid"))
    )
    assignments = latest_tasks.join(
        outcomes.selectExpr("task_uuid", "bro_id AS assigned_bro_id"),
        "task_uuid",
        "left",
    )
    was_sent = parse_list("groundwater_monitoring_nets").isNotNull()
    return join_lookup(sheet, assignments, OBJECT_ID, "left").select(
        *(sheet[f"`{name}`"] for name in sheet.columns),
        *(
            F.when(was_sent, F.col(name)).alias(name)
            for name in ("task_uuid", "assigned_bro_id")
        ),
    )


def unregistered_tubes(
    periods: DataFrame, dossiers: DataFrame, locations: DataFrame, as_of: str
) -> ValidationResult:
    """Return tubes in a network on the ``as_of`` date that have no open level dossier, with their ``monitoring_nets``.

    Tubes whose code matches no location are rejected.
    """
    as_of_date = F.lit(datetime.date.fromisoformat(as_of))
    active_periods = periods.filter(
        (F.col("valid_from") <= as_of_date) & ~is_true(F.col("valid_to") <= as_of_date)
    )
    registered_tubes = (
        filter_records(dossiers, bro_domain="GLD")
        .filter("closed_on IS NULL")
        .select(_TUBE_KEY)
        .distinct()
    )
    tubes = (
        active_periods.groupBy(*_TUBE_KEY, location_code(*_TUBE_KEY).alias(OBJECT_ID))
        .agg(F.sort_array(F.collect_set("network_id")).alias("monitoring_nets"))
        .dropna(subset=OBJECT_ID)
        .join(registered_tubes, _TUBE_KEY, "left_anti")
    )
    location_codes = locations.select(F.col("code").alias(OBJECT_ID)).distinct()
    unmatched_tubes = tubes.join(location_codes, OBJECT_ID, "left_anti").withColumn(
        "faults", make_error(OBJECT_ID, "no_location")
    )
    return ValidationResult(
        tubes.join(location_codes, OBJECT_ID, "left_semi"), unmatched_tubes
    )


def draft_start_requests(
    tubes: DataFrame, wells: DataFrame, series: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return the tubes from ``unregistered_tubes`` that have readings.

    Each row includes reading statistics and the well's owner as the accountable party.
    """
    level_series = series.filter(is_level_series()).select(
        "series_id", F.col("location_code").alias(OBJECT_ID)
    )
    reading_stats = (
        filter_valid_timestamps(readings.dropna(subset="value"))
        .join(join_lookup(level_series, tubes, OBJECT_ID, "left_semi"), "series_id")
        .groupBy(OBJECT_ID)
        .agg(
            F.count_distinct("reading_id").alias("reading_count"),
            format_utc_time(F.min("second")).alias("first_time"),
            format_utc_time(F.max("second")).alias("last_time"),
        )
    )
    party = F.when(
        F.col("owner").rlike(r"\A[0-9]{1,18}\z"), F.col("owner").cast("bigint")
    )
    owners = deduplicate_wells(wells).select(
        F.col("bro_id").alias("gmw_bro_id"), party.alias("delivery_accountable_party")
    )
    return join_lookup(
        tubes.join(reading_stats, OBJECT_ID), owners, "gmw_bro_id", "left"
    )


def _get_start_tasks(tasks: DataFrame) -> DataFrame:
    start_tasks = filter_records(tasks, registration_type="GLD_StartRegistration")
    return with_parsed_json(start_tasks, parsed="sourcedocument_data").select(
        "uuid",
        "created_at",
        "bro_id",
        get_json_string("parsed", "objectIdAccountableParty").alias(OBJECT_ID),
    )
