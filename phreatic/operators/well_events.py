"""Build well event documents from the change log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phreatic.functions.columns import is_true
from phreatic.functions.json import get_key_variants, get_json_string
from phreatic.functions.times import parse_partial_date, parse_full_date
from phreatic.operators.assembly import nest_documents, with_document
from phreatic.operators.constructions import deduplicate_wells
from phreatic.operators.faults import ValidationResult, make_error, split_by_validity
from phreatic.operators.relational import first_per_key, join_lookup, with_parsed_json
from phreatic.operators.task_log import ACCEPTED_STATUSES, OWN_CORRECTION
from phreatic.schemas.documents import (
    ELECTRODE,
    ELECTRODE_STATUS,
    TUBE_EVENTS,
    WELL_EVENTS,
)
from phreatic.schemas.model import TaggedUnion

WELL_EVENT = TaggedUnion("kind", WELL_EVENTS)
TUBE_EVENT = TaggedUnion("kind", TUBE_EVENTS)
ELECTRODE_EVENT = "GMW_ElectrodeStatus"

EVENT_KEY = ["bro_id", "kind", "event_date"]
_OUTPUT_COLUMNS = ["change_id", *EVENT_KEY, "document", "faults"]


def filter_by_kind(changes: DataFrame, *kinds: str) -> DataFrame:
    return changes.filter(F.col("kind").isin(*kinds))


def well_events(changes: DataFrame) -> ValidationResult:
    """Build one ``document`` per change that applies to a well as a whole."""
    return split_by_validity(
        with_document(filter_by_kind(changes, *WELL_EVENT.kinds), WELL_EVENT).select(
            _OUTPUT_COLUMNS
        )
    )


def tube_events(changes: DataFrame) -> ValidationResult:
    """Build one ``document`` per well, kind and date, listing the tubes that changed."""
    tube_changes = filter_by_kind(changes, *TUBE_EVENT.kinds)
    events = with_document(
        first_per_key(tube_changes, EVENT_KEY, "change_id"),
        TUBE_EVENT.without("monitoring_tubes"),
    )
    tubes = with_document(tube_changes, TUBE_EVENT.item_of("monitoring_tubes")).select(
        *_OUTPUT_COLUMNS, "tube_number"
    )
    return nest_documents(
        events.select(_OUTPUT_COLUMNS),
        tubes,
        EVENT_KEY,
        ["tube_number", "change_id"],
        "monitoring_tubes",
    )


def electrode_events(changes: DataFrame) -> ValidationResult:
    """Build one ``document`` per well and date, listing the electrodes whose status changed."""
    electrode_changes = filter_by_kind(changes, ELECTRODE_EVENT).select(
        "change_id", *EVENT_KEY, "electrode.*"
    )
    parent_rows = electrode_changes.groupBy(EVENT_KEY).agg(
        F.min("change_id").alias("change_id")
    )
    events = with_document(parent_rows, ELECTRODE_STATUS.without("electrodes"))
    electrodes = with_document(electrode_changes, ELECTRODE).select(
        *_OUTPUT_COLUMNS, "electrode_number"
    )
    return nest_documents(
        events, electrodes, EVENT_KEY, ["electrode_number", "change_id"], "electrodes"
    )


def get_registered_events(tasks: DataFrame) -> DataFrame:
    """Return the distinct ``bro_id``, ``kind`` and ``due_on`` date of the dated well events accepted by the registry."""
    accepted = tasks.filter(
        F.col("status").isin(*ACCEPTED_STATUSES)
        & F.col("request_type").isin("registration", "insert")
        & F.col("registration_type").isin(
            *WELL_EVENT.kinds, *TUBE_EVENT.kinds, ELECTRODE_EVENT
        )
    )
    due_on = parse_partial_date(
        get_json_string("parsed", *get_key_variants("event_date"))
    ).alias("due_on")
    parsed = with_parsed_json(accepted, parsed="sourcedocument_data")
    return (
        parsed.select("bro_id", F.col("registration_type").alias("kind"), due_on)
        .dropna()
        .distinct()
    )


def get_date_bounds(wells: DataFrame, registered_events: DataFrame) -> DataFrame:
    """Return each well's construction date (``built``) and ``latest`` registered event date, null where unknown."""
    construction_dates = deduplicate_wells(
        wells.select(
            "uuid", "bro_id", parse_full_date("well_construction_date").alias("built")
        )
    )
    return construction_dates.drop("uuid").join(
        registered_events.groupBy("bro_id").agg(F.max("due_on").alias("latest")),
        "bro_id",
        "full",
    )


def prepare_events_for_delivery(
    events: DataFrame, date_bounds: DataFrame, registered_events: DataFrame
) -> ValidationResult:
    """Return unregistered events adjusted to the registry's date rules, rejecting events without a valid date.

    An event that predates its well is moved to the construction date. One that predates the well's latest
    registered event becomes an insert request. Only the document's date is updated; the ``event_date`` column
    keeps its logged value.
    """
    parsed = events.withColumn("day", parse_partial_date("event_date"))
    rejected = (
        parsed.filter("day IS NULL")
        .drop("day", "document")
        .withColumn("faults", make_error("event_date", "bad_date"))
    )
    redated_document = F.col("document").withField(
        "event_date", F.col("built").cast("string")
    )
    due_on = F.greatest("day", "built")
    is_out_of_order = is_true(due_on < F.col("latest"))
    repaired = join_lookup(
        parsed.dropna(subset="day"), date_bounds, "bro_id", "left"
    ).withColumns(
        {
            "due_on": due_on,
            "document": F.when(
                F.col("day") < F.col("built"), redated_document
            ).otherwise(F.col("document")),
            "request_type": F.when(is_out_of_order, "insert").otherwise("registration"),
            "correction_reason": F.when(is_out_of_order, OWN_CORRECTION),
        }
    )
    return ValidationResult(
        join_lookup(
            repaired, registered_events, ["bro_id", "kind", "due_on"], "left_anti"
        ),
        rejected,
    )
