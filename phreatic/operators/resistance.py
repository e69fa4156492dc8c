"""Build documents for formation resistance dossiers. Measured and calculated values pass through as recorded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phreatic.operators.assembly import nest_documents, with_document
from phreatic.operators.conformance import cast_to_schema, validate_json
from phreatic.operators.faults import ValidationResult, make_error, split_by_validity
from phreatic.operators.relational import (
    with_columns_evaluated_once,
    first_per_key,
    last_per_key,
    with_parsed_json,
)
from phreatic.operators.well_events import filter_by_kind
from phreatic.schemas.documents import (
    COIL_INSTRUMENT,
    COIL_MEASUREMENT,
    ELECTRODE_CONFIGURATIONS,
    ELECTRODE_MEASUREMENT,
    RESISTANCE_CALCULATION,
    RESISTANCE_START,
)
from phreatic.schemas.model import TaggedUnion

# Change log kinds: geo-electric (Gem) methods use electrodes and electromagnetic (Emm) methods use coils.
GEM_CONFIGURATION = "FRD_GemConfiguration"
GEM_MEASUREMENT = "FRD_GemMeasurement"
GEM_CALCULATION = "FRD_GemCalculation"
EMM_INSTRUMENT = "FRD_EmmInstrument"
EMM_MEASUREMENT = "FRD_EmmMeasurement"

START = "FRD_StartRegistration"
BARE_DOCUMENT = TaggedUnion(
    "document_type",
    {
        START: RESISTANCE_START,
        GEM_CONFIGURATION: ELECTRODE_CONFIGURATIONS,
        GEM_MEASUREMENT: ELECTRODE_MEASUREMENT,
        EMM_INSTRUMENT: COIL_INSTRUMENT,
        EMM_MEASUREMENT: COIL_MEASUREMENT,
    },
)

_OUTPUT_COLUMNS = ["change_id", "bro_id", "document", "faults"]


def validate_bare_documents(documents: DataFrame) -> DataFrame:
    """Validate each JSON ``payload`` and add ``faults``, sorted by path. An unknown ``document_type`` is an error."""
    errors = F.coalesce(
        F.sort_array(validate_json(BARE_DOCUMENT, "parsed")),
        make_error("document_type", "enum"),
    )
    return with_columns_evaluated_once(
        with_parsed_json(documents, parsed="payload"), faults=errors
    ).drop("parsed")


def conform_bare_documents(documents: DataFrame, document_type: str) -> DataFrame:
    """Replace ``payload`` with a typed ``document``. Expects documents of one type that passed ``validate_bare_documents``."""
    typed_document = cast_to_schema(BARE_DOCUMENT.records[document_type], "parsed")
    return with_columns_evaluated_once(
        with_parsed_json(documents, parsed="payload"), document=typed_document
    ).drop("parsed", "payload", "faults")


def build_electrode_configurations(changes: DataFrame) -> ValidationResult:
    """Build one ``document`` per dossier with all its electrode pairs, identified by its lowest ``change_id``."""
    array_field = "measurement_configurations"
    configurations = filter_by_kind(changes, GEM_CONFIGURATION).select(
        "change_id", "bro_id", "configuration.*"
    )
    dossiers = configurations.groupBy("bro_id").agg(
        F.min("change_id").alias("change_id")
    )
    headers = with_document(dossiers, ELECTRODE_CONFIGURATIONS.without(array_field))
    pairs = with_document(configurations, ELECTRODE_CONFIGURATIONS.item_of(array_field))
    sort_columns = ["measurement_configuration_id", "change_id"]
    return nest_documents(
        headers,
        pairs.select(*_OUTPUT_COLUMNS, sort_columns[0]),
        ["bro_id"],
        sort_columns,
        array_field,
    )


def coil_instruments(changes: DataFrame) -> ValidationResult:
    """Build one ``document`` per recorded instrument."""
    instruments = filter_by_kind(changes, EMM_INSTRUMENT).select(
        "change_id", "bro_id", "instrument.*"
    )
    return split_by_validity(
        with_document(instruments, COIL_INSTRUMENT).select(_OUTPUT_COLUMNS)
    )


def coil_measurements(changes: DataFrame) -> ValidationResult:
    """Build one ``document`` per electromagnetic measurement."""
    measurements = filter_by_kind(changes, EMM_MEASUREMENT).select(
        "change_id", "bro_id", "event_date", "emm.*"
    )
    return split_by_validity(
        with_document(
            measurements, COIL_MEASUREMENT, measurement_date="event_date"
        ).select(_OUTPUT_COLUMNS)
    )


def electrode_measurements(changes: DataFrame) -> ValidationResult:
    """Build one ``document`` per dossier and date, including the latest calculation for that date, if any."""
    keys = ["bro_id", "event_date"]
    measurements = filter_by_kind(changes, GEM_MEASUREMENT).select(
        "change_id", *keys, "gem.*"
    )
    calculations = filter_by_kind(changes, GEM_CALCULATION).select(
        "change_id", *keys, "calculation"
    )
    latest_calculations = last_per_key(calculations, keys, "change_id").drop(
        "change_id"
    )
    headers = with_document(
        first_per_key(measurements, keys, "change_id").join(
            latest_calculations, keys, "left"
        ),
        ELECTRODE_MEASUREMENT.without("measurements"),
        measurement_date="event_date",
        related_calculated_apparent_formation_resistance=F.col("calculation").cast(
            RESISTANCE_CALCULATION.ddl
        ),
    )
    items = with_document(measurements, ELECTRODE_MEASUREMENT.item_of("measurements"))
    columns = [*_OUTPUT_COLUMNS, "event_date"]
    return nest_documents(
        headers.select(columns),
        items.select(columns),
        keys,
        ["change_id"],
        "measurements",
    )
