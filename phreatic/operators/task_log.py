"""Delivery log maintenance: repair, purge and triage tasks, and track their status."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phreatic.functions.columns import first_match, is_true
from phreatic.functions.json import get_json_bigint, patch_json
from phreatic.functions.times import DATE_PATTERN
from phreatic.operators.relational import join_lookup, filter_records, with_parsed_json

OPEN_STATUSES = ("PENDING", "PROCESSING")
ACCEPTED_STATUSES = ("COMPLETED", "UNFINISHED")
OWN_CORRECTION = "eigenCorrectie"

WITHDRAWN = "WITHDRAWN"
"""Local status that marks a workspace's own task for deletion. The service never returns it."""

WAIT_SECONDS = 45
"""Polling timeout, after which a sender stops waiting for a task."""

# Messages from the delivery service and the registry that identify recoverable errors.
INVALID_DOCUMENT_LOG = "XML is not valid"
OUT_OF_ORDER_ERROR = "mag niet voor de laatst geregistreerde gebeurtenis"
BEFORE_CONSTRUCTION_ERROR = "moet liggen na of op de inrichtingsdatum"
ALREADY_DELIVERED_ERROR = (
    "Dit brondocument is al eerder via het bronhouderportaal aangeleverd aan de BRO"
)


def filter_additions(tasks: DataFrame) -> DataFrame:
    return filter_records(tasks, registration_type="GLD_Addition")


def task_creation_order() -> Column:
    """Return a sort key that orders tasks by creation time, with the uuid as tiebreaker."""
    return F.struct("created_at", "uuid")


def with_pair_count(tasks: DataFrame, condition: Column | bool = True) -> DataFrame:
    """Add ``pair_count`` as recorded in the document by the service, or 0 for rows not matching ``condition``."""
    parsed = with_parsed_json(
        tasks, parsed=F.when(F.lit(condition), F.col("sourcedocument_data"))
    )
    pair_count = F.coalesce(get_json_bigint("parsed", "timeValuePairsCount"), F.lit(0))
    return parsed.select(*tasks.columns, pair_count.alias("pair_count"))


def is_stuck() -> Column:
    """Return whether a task is stuck processing because the service could not convert its document to valid XML."""
    return is_true(
        (F.col("status") == "PROCESSING") & (F.col("log") == INVALID_DOCUMENT_LOG)
    )


def reset_tasks(tasks: DataFrame) -> DataFrame:
    """Clear the fields populated by the service so that logged tasks can be resubmitted."""
    blank_columns = dict.fromkeys(["log", "bro_id", "bro_delivery_url"], F.lit(""))
    pending = tasks.withColumns(
        {"status": F.lit("PENDING"), "progress": F.lit(0.0), **blank_columns}
    )
    return pending.drop("uuid", "created_at", "updated_at", "data_owner")


def repair_tasks(tasks: DataFrame) -> DataFrame:
    """Apply three independent fixes to failed tasks, and add a flag column for each.

    ``order_fixed``: an event that predates the last registered one becomes an insert request.
    ``date_fixed``: an event that predates its well is moved to the construction date, which is the
    second date in the error message.
    ``closed``: a task whose document was already delivered to the registry is marked completed.
    """

    def has_failed_with(message: str) -> Column:
        return is_true(
            (F.col("status") == "FAILED") & F.col("bro_errors").contains(message)
        )

    construction_date = F.get(
        F.regexp_extract_all("bro_errors", F.lit(DATE_PATTERN), 0), 1
    )
    flags = {
        "order_fixed": has_failed_with(OUT_OF_ORDER_ERROR),
        "date_fixed": has_failed_with(BEFORE_CONSTRUCTION_ERROR)
        & construction_date.isNotNull(),
        "closed": has_failed_with(ALREADY_DELIVERED_ERROR),
    }
    fixes = {
        "request_type": ("order_fixed", "insert"),
        "metadata": (
            "order_fixed",
            patch_json("metadata", {"correctionReason": F.lit(OWN_CORRECTION)}),
        ),
        "sourcedocument_data": (
            "date_fixed",
            patch_json("sourcedocument_data", {"eventDate": construction_date}),
        ),
        "status": ("closed", "COMPLETED"),
        "progress": ("closed", 100.0),
        "log": ("closed", ""),
    }
    return tasks.withColumns(flags).withColumns(
        {
            name: F.when(F.col(flag), value).otherwise(F.col(name))
            for name, (flag, value) in fixes.items()
        }
    )


def was_repaired() -> Column:
    return F.expr("order_fixed OR date_fixed OR closed")


def triage_tasks(tasks: DataFrame) -> DataFrame:
    """Repair tasks where a fix applies and assign each task to a follow-up ``queue``."""
    queue = first_match(
        [
            (was_repaired(), "repaired"),
            (F.col("status").isin(*ACCEPTED_STATUSES), "done"),
            (is_stuck(), "purge"),
            (F.col("status").isin(*OPEN_STATUSES), "waiting"),
        ],
        "manual",
    )
    return repair_tasks(tasks).select(*tasks.columns, queue.alias("queue"))


def task_outcomes(polls: DataFrame, wait_seconds: int = WAIT_SECONDS) -> DataFrame:
    """Return each task's outcome as of the polling timeout, ``wait_seconds`` after its first poll."""
    start_times = polls.groupBy("task_uuid").agg(
        F.min("observed_at").alias("first_seen")
    )
    deadline = F.timestamp_add("SECOND", F.lit(wait_seconds), "first_seen")
    completed_at = F.min(F.when(F.col("status") == "COMPLETED", F.col("observed_at")))
    return (
        join_lookup(polls, start_times, "task_uuid")
        .filter(F.col("observed_at") <= deadline)
        .groupBy("task_uuid", "first_seen")
        .agg(
            F.count_distinct("poll_id").alias("poll_count"),
            completed_at.isNotNull().alias("completed"),
            completed_at.alias("completed_at"),
            F.when(completed_at.isNotNull(), "COMPLETED")
            .otherwise(_last_status())
            .alias("final_status"),
            _first_bro_id().alias("bro_id"),
        )
    )


def get_latest_status(polls: DataFrame) -> DataFrame:
    """Return each task's latest status. Safe for streaming, as duplicates and arrival order do not affect the result."""
    status = _last_status()
    return polls.groupBy("task_uuid").agg(
        status.alias("status"),
        status.isin(*OPEN_STATUSES).alias("is_open"),
        status.isin(*ACCEPTED_STATUSES).alias("accepted"),
        _first_bro_id().alias("bro_id"),
        F.min("observed_at").alias("first_seen"),
        F.max("observed_at").alias("last_seen"),
    )


def status_precedence(column_name: str = "status") -> Column:
    """Return a sort key that ranks statuses regardless of arrival order: open < rejected < accepted < withdrawn."""
    status = F.col(column_name)
    return F.struct(
        status == WITHDRAWN,
        status.isin(*ACCEPTED_STATUSES),
        ~status.isin(*OPEN_STATUSES),
        status,
    )


def resolve_status_by_precedence(responses: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the highest ``status`` per ``key`` by ``status_precedence``, or null if all its statuses are null."""
    return responses.groupBy(*key).agg(
        F.max_by("status", status_precedence()).alias("status")
    )


def _non_null_poll_order(column_name: str) -> Column:
    """Return a chronological sort key, or null where ``column_name`` is null so ``min_by`` and ``max_by`` skip the poll."""
    return F.when(F.col(column_name).isNotNull(), F.struct("observed_at", "poll_id"))


def _last_status() -> Column:
    return F.coalesce(
        F.max_by("status", _non_null_poll_order("status")), F.lit("PENDING")
    )


def _first_bro_id() -> Column:
    return F.min_by("bro_id", _non_null_poll_order("bro_id"))
