"""Well history derived from the change log in event-date order, regardless of entry order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phreatic.functions.columns import is_true
from phreatic.functions.times import parse_full_date
from phreatic.operators.constructions import deduplicate_wells
from phreatic.operators.ordering import with_preceding_max
from phreatic.operators.relational import join_lookup

MUTABLE_FIELDS = [
    "owner",
    "maintenance_responsible_party",
    "well_head_protector",
    "ground_level_position",
]


def filter_dated_well_changes(changes: DataFrame) -> DataFrame:
    """Return well changes that have a full event date, parsed into a ``day`` column."""
    well_changes = changes.filter(F.col("kind").startswith("GMW_"))
    return well_changes.withColumn("day", parse_full_date("event_date")).dropna(
        subset="day"
    )


def find_misdated_events(changes: DataFrame, wells: DataFrame) -> DataFrame:
    """Return events dated before their well's construction or before a previously entered event."""
    events = filter_dated_well_changes(changes).select(
        "change_id", "bro_id", "kind", "event_date", "day"
    )
    construction_dates = deduplicate_wells(
        wells.select(
            "uuid", "bro_id", parse_full_date("well_construction_date").alias("built")
        )
    )
    return (
        join_lookup(
            with_preceding_max(events, ["bro_id"], "change_id", "day", "latest"),
            construction_dates,
            "bro_id",
            "left",
        )
        .select(
            "change_id",
            "bro_id",
            "kind",
            "event_date",
            F.col("built").cast("string").alias("construction_date"),
            F.col("latest").cast("string").alias("latest_earlier_date"),
            is_true(F.col("day") < F.col("built")).alias("before_construction"),
            is_true(F.col("day") < F.col("latest")).alias("out_of_order"),
        )
        .filter("before_construction OR out_of_order")
    )


def build_well_snapshot(wells: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each well with its mutable fields updated to the latest non-null values in the change log."""

    def latest_non_null(name: str) -> Column:
        return F.max_by(
            name, F.when(F.col(name).isNotNull(), F.struct("day", "change_id"))
        )

    latest_changes = (
        filter_dated_well_changes(changes)
        .groupBy("bro_id")
        .agg(
            *(latest_non_null(name).alias(f"new_{name}") for name in MUTABLE_FIELDS),
            F.min(F.when(F.col("kind") == "GMW_Removal", F.col("day"))).alias(
                "removed_on"
            ),
            F.max("day").alias("last_event_date"),
        )
    )
    return (
        deduplicate_wells(wells.select("uuid", "bro_id", *MUTABLE_FIELDS))
        .join(latest_changes, "bro_id", "left")
        .select(
            "bro_id",
            *(F.coalesce(f"new_{name}", name).alias(name) for name in MUTABLE_FIELDS),
            "removed_on",
            "last_event_date",
        )
    )


def tube_top_history(changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each tube's top position; ``valid_to`` is exclusive."""
    tube_key = ["bro_id", "tube_number"]
    position = F.col("tube_top_position")
    # Deduplicate to one row per tube and day to bound the size of the window partitions below.
    daily_positions = (
        filter_dated_well_changes(changes)
        .filter(F.col("tube_number").isNotNull() & position.isNotNull())
        .groupBy(*tube_key, "day")
        .agg(F.max_by(position, "change_id").alias("tube_top_position"))
    )
    tube_window = Window.partitionBy(*tube_key).orderBy("day")
    return (
        daily_positions.withColumn("before", F.lag(position).over(tube_window))
        .filter(~position.eqNullSafe(F.col("before")))
        .select(
            *tube_key,
            F.col("day").alias("valid_from"),
            F.lead("day").over(tube_window).alias("valid_to"),
            position,
            (position - F.col("before")).alias("shift"),
        )
    )
