"""Build well construction documents from worksheets or registered wells, and apply corrections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phreatic.functions.columns import first_match, array_size_or_zero
from phreatic.functions.text import drop_last_chars, format_position
from phreatic.operators.amendments import build_well_amendment
from phreatic.operators.assembly import nest_documents, with_document
from phreatic.operators.faults import ValidationResult, make_error
from phreatic.operators.relational import first_per_key, join_lookup
from phreatic.schemas.documents import CONSTRUCTION, TUBE
from phreatic.schemas.sheets import TUBE_COLUMNS, WELL_COLUMNS, get_field_mapping

MIN_LENGTH = 0.5
"""Minimum screen or riser length in metres. Shorter or missing lengths are registered as this value."""

NATIONAL_DATUM = "NAP"
FIRST_TUBE_SUFFIX = "-1"
CORRECTED_NAME_PREFIX = "Correctie_"

_WELL_SCHEMA = CONSTRUCTION.without("monitoring_tubes", "number_of_monitoring_tubes")


def deduplicate_wells(wells: DataFrame) -> DataFrame:
    """Deduplicate wells by ``bro_id``, keeping the lowest uuid if a well was imported more than once."""
    return first_per_key(wells.dropna(subset="bro_id"), ["bro_id"], "uuid")


def deduplicate_tubes(tubes: DataFrame) -> DataFrame:
    """Deduplicate tubes by well and tube number, keeping the lowest uuid."""
    key_cols = ["gmw_bro_id", "tube_number"]
    return first_per_key(tubes.dropna(subset=key_cols), key_cols, "uuid")


def extract_sheet_wells(sheet: DataFrame) -> DataFrame:
    """Return the first row of each named well in the construction sheet."""
    return first_per_key(sheet.dropna(subset="putnaam"), ["putnaam"], "row_no")


def sheet_tubes(sheet: DataFrame) -> DataFrame:
    """Convert each row of the construction sheet to a tube ``document`` with its ``faults``."""
    field_mapping = {
        **get_field_mapping(TUBE_COLUMNS),
        "screen_length": F.greatest("filterlengte", F.lit(MIN_LENGTH)),
        "plain_tube_part_length": F.greatest("lengte_stijgbuisdeel", F.lit(MIN_LENGTH)),
        "sediment_sump_length": F.nullifzero("zandvanglengte"),
        **dict.fromkeys(
            ["number_of_geo_ohm_cables", "geo_ohm_cables", "screen_protection"]
        ),
    }
    return with_document(sheet, TUBE, **field_mapping).select(
        "row_no", "putnaam", "document", "faults"
    )


def build_constructions_from_sheet(sheet: DataFrame, party: str) -> ValidationResult:
    """Build one construction ``document`` per ``putnaam``, owned by ``party``, with its tubes in sheet order."""
    field_mapping = {
        **get_field_mapping(WELL_COLUMNS),
        "object_id_accountable_party": "putnaam",
        "nitg_code": drop_last_chars("putnaam", 1),
        "well_construction_date": F.coalesce(
            F.col("inrichtingsdatum").cast("string"), F.lit("")
        ),
        "delivered_location": format_position("x_coordinaat", "y_coordinaat"),
        "owner": F.lit(party),
        "local_vertical_reference_point": F.lit(NATIONAL_DATUM),
        "vertical_datum": F.lit(NATIONAL_DATUM),
        "offset": F.lit(0.0),
        **dict.fromkeys(["maintenance_responsible_party", "date_to_be_corrected"]),
    }
    wells = with_document(
        extract_sheet_wells(sheet), _WELL_SCHEMA, **field_mapping
    ).select("row_no", "putnaam", "document", "faults")
    return _nest_tubes(wells, sheet_tubes(sheet), "putnaam", ["row_no"])


def rebuild_constructions(wells: DataFrame, tubes: DataFrame) -> ValidationResult:
    """Build one construction ``document`` per registered ``bro_id``, with its tubes ordered by number.

    Each rejected row identifies the invalid well or tube record by its ``uuid``.
    """
    unique_wells = deduplicate_wells(wells)
    well_documents = with_document(
        unique_wells,
        _WELL_SCHEMA,
        object_id_accountable_party="bro_id",
        offset="datum_offset",
        date_to_be_corrected=None,
    )
    keyed_tubes = tubes.withColumnRenamed("gmw_bro_id", "bro_id")
    tube_documents = with_document(keyed_tubes, TUBE, geo_ohm_cables=normalize_cables())
    valid_df, rejected_df = _nest_tubes(
        well_documents.select("bro_id", "uuid", "document", "faults"),
        tube_documents.select("bro_id", "uuid", "tube_number", "document", "faults"),
        "bro_id",
        ["tube_number", "uuid"],
    )
    return ValidationResult(
        valid_df.drop("uuid"),
        join_lookup(
            rejected_df, wells.select("bro_id").distinct(), "bro_id", "left_semi"
        ),
    )


def normalize_cables() -> Column:
    """Return a tube's cables in registry format: null if there are none, otherwise each with an electrode array."""
    cables = F.transform(
        "geo_ohm_cables",
        lambda cable: cable.withField(
            "electrodes", F.coalesce(cable.electrodes, F.array())
        ),
    )
    return F.when(F.array_size("geo_ohm_cables") > 0, cables)


def _nest_tubes(
    wells: DataFrame, tubes: DataFrame, join_key: str, order: list[str]
) -> ValidationResult:
    valid_df, rejected_df = nest_documents(
        wells, tubes, [join_key], order, "monitoring_tubes"
    )
    document_with_count = F.col("document").withField(
        "number_of_monitoring_tubes", array_size_or_zero("document.monitoring_tubes")
    )
    return ValidationResult(
        valid_df.withColumn("document", document_with_count), rejected_df
    )


def parse_move_requests(sheet: DataFrame) -> DataFrame:
    """Keep each well's first tube from the move sheet, which lists every tube, and derive ``well_name``."""
    is_request = F.col("gmw").startswith("GMW") & F.col("internal_id").endswith(
        FIRST_TUBE_SUFFIX
    )
    return sheet.filter(is_request).select(
        "row_no",
        F.col("gmw").alias("bro_id"),
        drop_last_chars("internal_id", len(FIRST_TUBE_SUFFIX)).alias("well_name"),
        "old_date",
        "new_date",
    )


def build_date_corrections(
    sheet: DataFrame, wells: DataFrame, tubes: DataFrame
) -> DataFrame:
    """Return each move request with its ``outcome`` and, if that is ``ready``, the corrected ``document``."""
    move_requests = parse_move_requests(sheet)
    requested_wells = join_lookup(
        wells, move_requests.select("bro_id").distinct(), "bro_id", "left_semi"
    )
    known_ids = requested_wells.select("bro_id", F.lit(True).alias("known")).distinct()
    constructions = known_ids.join(
        rebuild_constructions(requested_wells, tubes).valid, "bro_id", "left"
    )
    outcome = first_match(
        [
            (F.col("known").isNull(), "unknown_well"),
            (F.col("document").isNull(), "invalid_well"),
        ],
        "ready",
    )
    corrected_document = _update_document_fields(
        object_id_accountable_party=F.col("well_name"),
        well_construction_date=F.col("new_date"),
        date_to_be_corrected=F.col("old_date"),
    )
    return join_lookup(move_requests, constructions, "bro_id", "left").select(
        *move_requests.columns,
        outcome.alias("outcome"),
        build_well_amendment("well_construction_date", F.col("new_date")),
        corrected_document.alias("document"),
    )


def filter_wells_with_legacy_code(wells: DataFrame) -> DataFrame:
    return wells.filter(F.col("nitg_code").isNotNull()).select(
        "uuid", "bro_id", "nitg_code"
    )


def clear_legacy_codes(wells: DataFrame, tubes: DataFrame) -> DataFrame:
    """For each well record with a legacy code, return a ``document`` with the code cleared, or ``faults``.

    The code is a required field, so documents are validated before it is cleared. It is preserved
    in the well's name so the owner can still find it.
    """
    legacy_code = F.nullif(F.col("document.nitg_code"), F.lit(""))
    well_name = F.concat(
        F.lit(CORRECTED_NAME_PREFIX), F.coalesce(legacy_code, "bro_id")
    )
    corrected_document = _update_document_fields(
        object_id_accountable_party=well_name, nitg_code=F.lit(None).cast("string")
    )
    return join_lookup(
        filter_wells_with_legacy_code(wells),
        rebuild_constructions(wells, tubes).valid,
        "bro_id",
        "left",
    ).select(
        "uuid",
        "bro_id",
        build_well_amendment("nitg_code", F.lit(None)),
        corrected_document.alias("document"),
        F.when(F.col("document").isNull(), make_error("bro_id", "invalid_well"))
        .otherwise(F.array())
        .alias("faults"),
    )


def _update_document_fields(**fields: Column) -> Column:
    document = F.col("document")
    for name, value in fields.items():
        document = document.withField(name, value)
    return document
