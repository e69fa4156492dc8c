"""Column expressions that flatten nested well documents to make them easier to read and query.

Related fields are grouped into structs, and a well's tubes become parallel arrays in the same order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WELL_FIELD_GROUPS = {
    "construction": [
        "delivery_context",
        "construction_standard",
        "initial_function",
        "well_head_protector",
    ],
    "ground_level": [
        "ground_level_stable",
        "ground_level_position",
        "ground_level_positioning_method",
    ],
    "well_stability": None,
    "parties": ["owner", "maintenance_responsible_party"],
    "well_construction_date": None,
    "delivered_location": None,
    "horizontal_positioning_method": None,
    "datum": [
        "local_vertical_reference_point",
        "offset AS datum_offset",
        "vertical_datum",
    ],
}
TUBE_FIELD_GROUPS = {
    "monitoring_tubes": [
        "tube_number",
        "tube_type",
        "tube_status",
        "number_of_geo_ohm_cables",
        "cable_count",
    ],
    "tube_tops": [
        "tube_top_diameter",
        "tube_top_position",
        "tube_top_positioning_method",
    ],
    "tube_bodies": [
        "tube_material",
        "glue",
        "variable_diameter",
        "plain_tube_part_length",
    ],
    "tube_screens": [
        "screen_length",
        "screen_protection",
        "sock_material",
        "tube_packing_material",
    ],
    "tube_ends": [
        "artesian_well_cap_present",
        "sediment_sump_present",
        "sediment_sump_length",
    ],
}


def well_columns() -> list[Column]:
    """Return columns for the well-level fields of a construction ``document``."""

    def build_group_column(name: str, fields: list[str] | None) -> Column:
        if fields is None:
            return F.col(f"document.{name}")
        return F.expr(
            "struct(" + ", ".join(f"document.{field}" for field in fields) + ")"
        ).alias(name)

    return [
        build_group_column(name, fields) for name, fields in WELL_FIELD_GROUPS.items()
    ]


def tube_array_columns(*exclude: str) -> list[Column]:
    """Return one array column per field group for the tubes in ``document``, omitting excluded groups and fields."""

    def build_field_sql(field: str) -> str:
        return (
            "bigint(array_size(t.geo_ohm_cables))"
            if field == "cable_count"
            else f"t.{field}"
        )

    def build_array_column(fields: list[str]) -> Column:
        fields_sql = ", ".join(
            f"{build_field_sql(field)} AS {field}"
            for field in fields
            if field not in exclude
        )
        return F.expr(
            f"transform(document.monitoring_tubes, t -> struct({fields_sql}))"
        )

    return [
        build_array_column(fields).alias(name)
        for name, fields in TUBE_FIELD_GROUPS.items()
        if name not in exclude
    ]


def component_array_columns() -> list[Column]:
    """Return ``tube_array_columns``, followed by arrays of all the well's cables and electrodes in tube order."""
    return [
        *tube_array_columns(),
        *cable_array_columns(
            "flatten(array_compact(document.monitoring_tubes.geo_ohm_cables))"
        ),
    ]


def cable_array_columns(cables_sql: str) -> list[Column]:
    """Return per-cable electrode counts and a flattened electrode array, given a SQL expression for a cable array."""
    summary_sql = (
        "struct(c.cable_number, bigint(array_size(c.electrodes)) AS electrode_count)"
    )
    return [
        F.expr(f"transform({cables_sql}, c -> {summary_sql})").alias("geo_ohm_cables"),
        F.expr(f"flatten(array_compact({cables_sql}.electrodes))").alias("electrodes"),
    ]
