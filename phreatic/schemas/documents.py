"""Schemas for the documents that the registry accepts and for their request envelope.

Field names, defaults and codes are fixed by the delivery service's format.
"""

from phreatic.schemas.model import (
    NUMBER,
    TEXT,
    TEXT_OR_NUMBER,
    TEXT_OR_INTEGER,
    INTEGER,
    ListOf,
    Record,
    with_default,
    nullable,
    one_of,
    optional,
)

# Monitoring wells (GMW): a well has tubes, a tube has cables, a cable has electrodes.

ELECTRODE = Record(
    electrode_number=INTEGER,
    electrode_packing_material=TEXT,
    electrode_status=TEXT,
    electrode_position=nullable(NUMBER),
)
CABLE = Record(cable_number=INTEGER, electrodes=nullable(ListOf(ELECTRODE)))
TUBE = Record(
    tube_number=INTEGER,
    tube_type=TEXT,
    artesian_well_cap_present=TEXT,
    sediment_sump_present=TEXT,
    number_of_geo_ohm_cables=with_default(INTEGER, 0),
    tube_top_diameter=optional(INTEGER),
    variable_diameter=optional(TEXT),
    tube_status=TEXT,
    tube_top_position=NUMBER,
    tube_top_positioning_method=TEXT,
    tube_packing_material=TEXT,
    tube_material=TEXT,
    glue=TEXT,
    screen_length=NUMBER,
    screen_protection=optional(TEXT),
    sock_material=TEXT,
    plain_tube_part_length=NUMBER,
    sediment_sump_length=optional(NUMBER),
    geo_ohm_cables=optional(ListOf(CABLE)),
)
CONSTRUCTION = Record(
    object_id_accountable_party=TEXT,
    delivery_context=TEXT,
    construction_standard=TEXT,
    initial_function=TEXT,
    nitg_code=TEXT,
    number_of_monitoring_tubes=INTEGER,
    ground_level_stable=TEXT,
    well_stability=optional(TEXT),
    owner=optional(TEXT),
    maintenance_responsible_party=optional(TEXT),
    well_head_protector=TEXT,
    well_construction_date=TEXT,
    delivered_location=TEXT,
    horizontal_positioning_method=TEXT,
    local_vertical_reference_point=TEXT,
    offset=NUMBER,
    vertical_datum=TEXT,
    ground_level_position=optional(NUMBER),
    ground_level_positioning_method=TEXT,
    monitoring_tubes=ListOf(TUBE),
    date_to_be_corrected=optional(TEXT),
)

# The delivery service's own well and tube records, as stored in plain tables.
WELL_RECORD = Record(
    uuid=TEXT,
    bro_id=optional(TEXT),
    **CONSTRUCTION.without(
        "object_id_accountable_party",
        "number_of_monitoring_tubes",
        "monitoring_tubes",
        "date_to_be_corrected",
    ).fields,
)
TUBE_RECORD = Record(
    uuid=TEXT,
    gmw_bro_id=optional(TEXT),
    **TUBE.fields | {"number_of_geo_ohm_cables": optional(INTEGER)},
)

_GROUND_LEVEL_FIELDS = {
    "ground_level_position": NUMBER,
    "ground_level_positioning_method": TEXT,
}
_TUBE_TOP_FIELDS = {"tube_top_position": NUMBER, "tube_top_positioning_method": TEXT}

# Well-level events.
WELL_EVENTS = {
    "GMW_GroundLevel": Record(
        event_date=TEXT,
        well_stability=with_default(TEXT, "stabielNAP"),
        ground_level_stable=with_default(TEXT, "nee"),
        **_GROUND_LEVEL_FIELDS,
    ),
    "GMW_GroundLevelMeasuring": Record(event_date=TEXT, **_GROUND_LEVEL_FIELDS),
    "GMW_Shift": Record(event_date=TEXT, **_GROUND_LEVEL_FIELDS),
    "GMW_Insertion": Record(
        event_date=TEXT,
        tube_number=INTEGER,
        **_TUBE_TOP_FIELDS,
        inserted_part_length=NUMBER,
        inserted_part_diameter=INTEGER,
        inserted_part_material=TEXT,
    ),
    "GMW_Maintainer": Record(event_date=TEXT, maintenance_responsible_party=TEXT),
    "GMW_Owner": Record(event_date=TEXT, owner=TEXT),
    "GMW_WellHeadProtector": Record(event_date=TEXT, well_head_protector=TEXT),
    "GMW_Removal": Record(event_date=TEXT),
}

# Tube-level events, each listing the affected tubes.
TUBE_EVENTS = {
    "GMW_Lengthening": Record(
        event_date=TEXT,
        well_head_protector=optional(TEXT),
        monitoring_tubes=ListOf(
            Record(
                tube_number=INTEGER,
                variable_diameter=with_default(TEXT, "ja"),
                tube_top_diameter=optional(INTEGER),
                **_TUBE_TOP_FIELDS,
                tube_material=optional(TEXT),
                glue=optional(TEXT),
                plain_tube_part_length=NUMBER,
            )
        ),
    ),
    "GMW_Shortening": Record(
        event_date=TEXT,
        well_head_protector=optional(TEXT),
        monitoring_tubes=ListOf(
            Record(
                tube_number=INTEGER, **_TUBE_TOP_FIELDS, plain_tube_part_length=NUMBER
            )
        ),
    ),
    "GMW_Positions": Record(
        event_date=TEXT,
        well_stability=with_default(TEXT, "nee"),
        ground_level_stable=with_default(TEXT, "instabiel"),
        **_GROUND_LEVEL_FIELDS,
        monitoring_tubes=ListOf(Record(tube_number=INTEGER, **_TUBE_TOP_FIELDS)),
    ),
    "GMW_PositionsMeasuring": Record(
        event_date=TEXT,
        monitoring_tubes=ListOf(Record(tube_number=INTEGER, **_TUBE_TOP_FIELDS)),
        ground_level_position=optional(NUMBER),
        ground_level_positioning_method=optional(TEXT),
    ),
    "GMW_TubeStatus": Record(
        event_date=TEXT,
        monitoring_tubes=ListOf(Record(tube_number=INTEGER, tube_status=TEXT)),
    ),
}

ELECTRODE_STATUS = Record(event_date=TEXT, electrodes=ListOf(ELECTRODE))

# Monitoring networks (GMN). In a measuring point, bro_id identifies the well.

_MEASURING_POINT_FIELDS = {
    "measuring_point_code": TEXT,
    "bro_id": TEXT,
    "tube_number": INTEGER,
}

NETWORK_START = Record(
    object_id_accountable_party=TEXT,
    name=TEXT,
    delivery_context=TEXT,
    monitoring_purpose=TEXT,
    groundwater_aspect=TEXT,
    start_date_monitoring=TEXT,
    measuring_points=ListOf(Record(**_MEASURING_POINT_FIELDS)),
)
NETWORK_EVENTS = {
    "GMN_MeasuringPoint": Record(event_date=TEXT, **_MEASURING_POINT_FIELDS),
    "GMN_MeasuringPointEndDate": Record(
        event_date=nullable(TEXT),
        year_month=nullable(TEXT),
        year=nullable(TEXT),
        void_reason=nullable(TEXT),
        **_MEASURING_POINT_FIELDS,
    ),
    "GMN_TubeReference": Record(event_date=TEXT, **_MEASURING_POINT_FIELDS),
    "GMN_Closure": Record(end_date_monitoring=TEXT),
}

# Water sample reports (GAR): one field visit, with results grouped by laboratory and analysis process.

FIELD_MEASUREMENT = Record(
    parameter=INTEGER,
    unit=TEXT,
    field_measurement_value=NUMBER,
    quality_control_status=TEXT,
)
FIELD_VISIT = Record(
    sampling_date_time=TEXT,
    sampling_operator=optional(TEXT),
    sampling_standard=TEXT,
    pump_type=TEXT,
    primary_colour=optional(TEXT),
    secondary_colour=optional(TEXT),
    colour_strength=optional(TEXT),
    abnormality_in_cooling=TEXT,
    abnormality_in_device=TEXT,
    polluted_by_engine=TEXT,
    filter_aerated=TEXT,
    ground_water_level_dropped_too_much=TEXT,
    abnormal_filter=TEXT,
    sample_aerated=TEXT,
    hose_reused=TEXT,
    temperature_difficult_to_measure=TEXT,
    field_measurements=optional(ListOf(FIELD_MEASUREMENT)),
)
ANALYSIS = Record(
    parameter=TEXT_OR_INTEGER,
    unit=TEXT,
    analysis_measurement_value=NUMBER,
    limit_symbol=optional(TEXT),
    reporting_limit=optional(TEXT_OR_NUMBER),
    quality_control_status=TEXT,
)
ANALYSIS_PROCESS = Record(
    date=TEXT,
    analytical_technique=TEXT,
    valuation_method=TEXT,
    analyses=ListOf(ANALYSIS),
)
LABORATORY = Record(
    responsible_laboratory_kvk=optional(TEXT),
    analysis_processes=with_default(ListOf(ANALYSIS_PROCESS), []),
)
SAMPLE_REPORT = Record(
    object_id_accountable_party=TEXT,
    quality_control_method=TEXT,
    groundwater_monitoring_nets=optional(ListOf(TEXT)),
    gmw_bro_id=TEXT,
    tube_number=TEXT_OR_INTEGER,
    field_research=FIELD_VISIT,
    laboratory_analyses=optional(ListOf(LABORATORY)),
)

# Level dossiers (GLD): the time series of one tube, appended to by addition documents.

LEVEL_START = Record(
    object_id_accountable_party=optional(TEXT),
    groundwater_monitoring_nets=optional(ListOf(TEXT)),
    gmw_bro_id=TEXT,
    tube_number=TEXT_OR_INTEGER,
)
TIME_VALUE_PAIR = Record(
    time=TEXT,
    value=optional(NUMBER),
    status_quality_control=with_default(TEXT, "onbekend"),
    censor_reason=optional(TEXT),
    censoring_limitvalue=optional(NUMBER),
)
LEVEL_ADDITION = Record(
    date=optional(TEXT),
    observation_id=optional(TEXT),
    observation_process_id=optional(TEXT),
    measurement_timeseries_id=optional(TEXT),
    validation_status=optional(TEXT),
    investigator_kvk=TEXT,
    observation_type=TEXT,
    evaluation_procedure=TEXT,
    measurement_instrument_type=TEXT,
    process_reference=TEXT,
    air_pressure_compensation_type=optional(TEXT),
    begin_position=TEXT,
    end_position=TEXT,
    result_time=optional(TEXT),
    time_value_pairs=ListOf(TIME_VALUE_PAIR),
)
LEVEL_CLOSURE = Record(event_date=TEXT)

# Formation resistance dossiers (FRD). These have no registration type, so they are not wrapped in an envelope.

ELECTRODE_ROLES = ("measurement_e1", "measurement_e2", "current_e1", "current_e2")

RESISTANCE_START = Record(**{**LEVEL_START.fields, "tube_number": INTEGER})
ELECTRODE_CONFIGURATIONS = Record(
    measurement_configurations=ListOf(
        Record(
            measurement_configuration_id=TEXT,
            **{
                f"{role}_{component}_number": INTEGER
                for role in ELECTRODE_ROLES
                for component in ("cable", "electrode")
            },
        )
    )
)
COIL_INSTRUMENT = Record(
    instrument_configuration_id=TEXT,
    relative_position_transmitter_coil=TEXT_OR_INTEGER,
    relative_position_primary_receiver_coil=TEXT_OR_INTEGER,
    secondary_receiver_coil_available=TEXT,
    relative_position_secondary_receiver_coil=optional(TEXT_OR_INTEGER),
    coil_frequency_known=TEXT,
    coil_frequency=optional(INTEGER),
    instrument_length=INTEGER,
)
COIL_MEASUREMENT = Record(
    measurement_date=TEXT,
    measurement_operator_kvk=TEXT,
    determination_procedure=TEXT,
    measurement_evaluation_procedure=TEXT,
    measurement_series_count=INTEGER,
    measurement_series_values=TEXT,
    related_instrument_configuration_id=TEXT,
    calculation_operator_kvk=TEXT,
    calculation_evaluation_procedure=TEXT,
    calculation_count=INTEGER,
    calculation_values=TEXT,
)
RESISTANCE_CALCULATION = Record(
    calculation_operator_kvk=TEXT,
    evaluation_procedure=TEXT,
    element_count=INTEGER,
    values=TEXT,
)
ELECTRODE_MEASUREMENT = Record(
    measurement_date=TEXT,
    measurement_operator_kvk=TEXT,
    determination_procedure=TEXT,
    evaluation_procedure=TEXT,
    measurements=ListOf(Record(value=NUMBER, unit=TEXT, configuration=TEXT)),
    related_calculated_apparent_formation_resistance=optional(RESISTANCE_CALCULATION),
)

# Request envelope: allowed codes, metadata, and the document schema for each registration type.

DOMAINS = ("GMW", "GMN", "GAR", "GLD", "FRD")
REQUEST_TYPES = ("registration", "replace", "insert", "move", "delete")
QUALITY_REGIMES = ("IMBRO", "IMBRO/A")
CORRECTION_REASONS = ("eigenCorrectie", "bronhouder", "kwaliteitsregime", "inOnderzoek")

DOCUMENT_SCHEMAS = {
    "GMW_Construction": CONSTRUCTION,
    **WELL_EVENTS,
    **TUBE_EVENTS,
    "GMW_ElectrodeStatus": ELECTRODE_STATUS,
    "GMN_Startregistration": NETWORK_START,
    **NETWORK_EVENTS,
    "GAR": SAMPLE_REPORT,
    "GLD_StartRegistration": LEVEL_START,
    "GLD_Addition": LEVEL_ADDITION,
    "GLD_Closure": LEVEL_CLOSURE,
}
ENVELOPE = Record(
    bro_domain=one_of(*DOMAINS),
    project_number=TEXT,
    registration_type=one_of(*DOCUMENT_SCHEMAS),
    request_type=one_of(*REQUEST_TYPES),
)
TASK_METADATA = Record(
    request_reference=TEXT,
    delivery_accountable_party=optional(TEXT),
    bro_id=optional(TEXT),
    quality_regime=one_of(*QUALITY_REGIMES),
    correction_reason=optional(one_of(*CORRECTION_REASONS)),
)

# Bulk uploads: the records that accompany a set of CSV rows.

_BULK_METADATA_FIELDS = {
    "request_reference": TEXT,
    "quality_regime": TEXT,
    "delivery_accountable_party": nullable(TEXT),
}

OBJECT_BULK_METADATA = Record(**_BULK_METADATA_FIELDS, bro_id=TEXT)
SAMPLE_BULK_METADATA = Record(
    **_BULK_METADATA_FIELDS,
    quality_control_method=nullable(TEXT),
    groundwater_monitoring_nets=nullable(ListOf(TEXT)),
    sampling_operator=nullable(TEXT_OR_INTEGER),
)
LEVEL_BULK_DOCUMENT = Record(
    validation_status=nullable(TEXT),
    investigator_kvk=TEXT,
    observation_type=TEXT,
    evaluation_procedure=TEXT,
    measurement_instrument_type=TEXT,
    process_reference=TEXT,
    air_pressure_compensation_type=nullable(TEXT),
    begin_position=nullable(TEXT),
    end_position=nullable(TEXT),
    result_time=nullable(TEXT),
)
