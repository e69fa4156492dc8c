"""Column names, header aliases and defaults for the manually maintained worksheets."""

from typing import NamedTuple

from phreatic.schemas.tables import CONSTRUCTION_SHEET, WORKLISTS, Table


class SheetColumn(NamedTuple):
    """A worksheet column, matched by ``name`` or ``header``; ``header`` takes precedence if an export has both.

    ``default`` applies only when the column is missing from the export. ``field`` is the document field
    that the column maps to without transformation.
    """

    name: str
    header: str
    field: str | None = None
    default: str | float | None = None
    required: bool = False


class Sheet(NamedTuple):
    """A worksheet definition that takes its column types from ``table``."""

    table: Table
    columns: tuple[SheetColumn, ...]

    @property
    def names(self) -> list[str]:
        return ["row_no", *(column.name for column in self.columns)]


# The construction sheet has one row per tube and repeats the well's columns on each.
WELL_COLUMNS = (
    SheetColumn("putnaam", "Putnaam", required=True),
    SheetColumn("x_coordinaat", "X-coordinaat(RD)"),
    SheetColumn("y_coordinaat", "Y-coordinaat(RD)"),
    SheetColumn("kader_aanlevering", "Kader aanlevering", "delivery_context", ""),
    SheetColumn(
        "kwaliteitsnorminrichting",
        "Kwaliteitsnorminrichting",
        "construction_standard",
        "",
    ),
    SheetColumn("initiele_functie", "Initiële functie", "initial_function", ""),
    SheetColumn("maaiveld_stabiel", "Maaiveld stabiel", "ground_level_stable", ""),
    SheetColumn("putstabiliteit", "Putstabiliteit", "well_stability"),
    SheetColumn(
        "beschermconstructie", "Beschermconstructie", "well_head_protector", ""
    ),
    SheetColumn("inrichtingsdatum", "Inrichtingsdatum", "well_construction_date"),
    SheetColumn(
        "method_coordinatenbepaling",
        "Method Coordinatenbepaling",
        "horizontal_positioning_method",
        "",
    ),
    SheetColumn("maaiveldpositie", "Maaiveldpositie (m+NAP)", "ground_level_position"),
    SheetColumn(
        "method_maaiveldpositiebepaling",
        "Method Maaiveldpositiebepaling",
        "ground_level_positioning_method",
        "",
    ),
)
TUBE_COLUMNS = (
    SheetColumn("filternummer", "Filternummer", "tube_number", required=True),
    SheetColumn("buistype", "BuisType", "tube_type", ""),
    SheetColumn("drukdop", "Drukdop", "artesian_well_cap_present", ""),
    SheetColumn(
        "voorzien_van_zandvang", "Voorzien van zandvang", "sediment_sump_present", ""
    ),
    SheetColumn(
        "diameter_bovenkantbuis", "Diameter bovenkantbuis (mm)", "tube_top_diameter"
    ),
    SheetColumn("variable_diameter", "Variable diameter", "variable_diameter"),
    SheetColumn("buis_status", "Buis status", "tube_status", ""),
    SheetColumn(
        "positie_bovenkantbuis",
        "Positie bovenkantbuis (m+NAP)",
        "tube_top_position",
        0.0,
    ),
    SheetColumn(
        "methode_bovenkantbuis",
        "MethodePositiebepalingBovenkantbuis",
        "tube_top_positioning_method",
        "",
    ),
    SheetColumn(
        "aanvulmaterial_buis", "Aanvulmaterial buis", "tube_packing_material", ""
    ),
    SheetColumn("materiaal_peilbuis", "Materiaal peilbuis", "tube_material", ""),
    SheetColumn("lijm", "Lijm", "glue", ""),
    SheetColumn("filterlengte", "Filterlengte (meters)", "screen_length", 0.5),
    SheetColumn("kousmateriaal", "Kousmateriaal", "sock_material", ""),
    SheetColumn(
        "lengte_stijgbuisdeel",
        "Lengte stijgbuisdeel (meters)",
        "plain_tube_part_length",
        0.5,
    ),
    SheetColumn("zandvanglengte", "Zandvanglengte (meters)", "sediment_sump_length"),
)
CONSTRUCTION = Sheet(CONSTRUCTION_SHEET, WELL_COLUMNS + TUBE_COLUMNS)

# Worklist definitions, keyed by their sheet name in the combined ``worklists`` table.
WORKLIST_SHEETS = {
    "move": Sheet(
        WORKLISTS,
        tuple(
            SheetColumn(name, name, required=True)
            for name in ("internal_id", "gmw", "old_date", "new_date")
        ),
    ),
    "duplicates": Sheet(WORKLISTS, (SheetColumn("bro_ids", "broId", required=True),)),
    "start": Sheet(
        WORKLISTS,
        (
            SheetColumn(
                "object_id_accountable_party", "objectIdAccountableParty", required=True
            ),
            SheetColumn("gmw_bro_id", "gmwBroId", required=True),
            SheetColumn("tube_number", "tubeNumber", required=True),
            SheetColumn(
                "delivery_accountable_party", "deliveryAccountableParty", required=True
            ),
            SheetColumn(
                "groundwater_monitoring_nets",
                "groundwaterMonitoringNets",
                required=True,
            ),
            SheetColumn("project_number", "projectNumber", required=True),
        ),
    ),
    "ids": Sheet(
        WORKLISTS,
        (
            SheetColumn(
                "object_id_accountable_party", "objectIdAccountableParty", required=True
            ),
            SheetColumn("bro_id", "broId", required=True),
        ),
    ),
}


def get_field_mapping(columns: tuple[SheetColumn, ...]) -> dict[str, str]:
    """Map each document field to the name of its source column in the sheet."""
    return {column.field: column.name for column in columns if column.field}
