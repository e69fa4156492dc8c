"""Schemas and keys of the input tables. JSON is stored in string columns; timestamps are UTC."""

from typing import NamedTuple

from phreatic.schemas.documents import CABLE, ELECTRODE, ELECTRODE_CONFIGURATIONS


class Table(NamedTuple):
    """An input table definition. ``key`` is unique, except for exact duplicate rows in readings and polls.

    Tables that grow over time are partitioned by the month of ``dated_by``, an immutable column.
    """

    key: str
    schema: str
    dated_by: str | None = None


READINGS = Table(
    "reading_id",
    """reading_id bigint, series_id bigint, time string, value string, flag bigint,
    detection_limit string, validation_code string, comment string, last_modified string""",
    dated_by="time",
)

LOCATIONS = Table("uuid", "uuid string, code string, url string, extra_metadata string")

LEVEL_SERIES = Table(
    "series_id",
    """series_id bigint, code string, url string, location_code string, observation_type bigint,
    extra_metadata string""",
)

WELLS = Table(
    "uuid",
    """uuid string, bro_id string, nitg_code string, delivery_context string,
    construction_standard string, initial_function string, ground_level_stable string,
    well_stability string, owner string, maintenance_responsible_party string,
    well_head_protector string, well_construction_date string, delivered_location string,
    horizontal_positioning_method string, local_vertical_reference_point string, datum_offset double,
    vertical_datum string, ground_level_position double, ground_level_positioning_method string""",
)

TUBES = Table(
    "uuid",
    f"""uuid string, gmw_bro_id string, tube_number bigint, tube_type string,
    artesian_well_cap_present string, sediment_sump_present string, number_of_geo_ohm_cables bigint,
    tube_top_diameter bigint, variable_diameter string, tube_status string, tube_top_position double,
    tube_top_positioning_method string, tube_packing_material string, tube_material string,
    glue string, screen_length double, screen_protection string, sock_material string,
    plain_tube_part_length double, sediment_sump_length double, geo_ohm_cables array<{CABLE.ddl}>""",
)

DOSSIERS = Table(
    "bro_id",
    """bro_id string, bro_domain string, gmw_bro_id string, tube_number bigint, quality_regime string,
    object_id_accountable_party string, groundwater_monitoring_nets array<string>,
    registered_at timestamp_ntz, closed_on date,
    observations array<struct<
        observation_id: string, observation_type: string, start_date: date, end_date: date>>""",
)

CONSTRUCTION_SHEET = Table(
    "row_no",
    """row_no bigint, putnaam string, x_coordinaat double, y_coordinaat double,
    kader_aanlevering string, kwaliteitsnorminrichting string, initiele_functie string,
    maaiveld_stabiel string, putstabiliteit string, beschermconstructie string,
    inrichtingsdatum string, method_coordinatenbepaling string, maaiveldpositie double,
    method_maaiveldpositiebepaling string, filternummer bigint, buistype string, drukdop string,
    voorzien_van_zandvang string, diameter_bovenkantbuis bigint, variable_diameter string,
    buis_status string, positie_bovenkantbuis double, methode_bovenkantbuis string,
    aanvulmaterial_buis string, materiaal_peilbuis string, lijm string, filterlengte double,
    kousmateriaal string, lengte_stijgbuisdeel double, zandvanglengte double""",
)

WORKLISTS = Table(
    "row_no",
    """row_no bigint, sheet string, internal_id string, gmw string, old_date string, new_date string,
    bro_ids string, object_id_accountable_party string, gmw_bro_id string, tube_number bigint,
    delivery_accountable_party bigint, groundwater_monitoring_nets string, project_number bigint,
    bro_id string""",
)

CHANGE_LOG = Table(
    "change_id",
    f"""change_id bigint, bro_id string, kind string, event_date string, recorded_at timestamp_ntz,
    well_stability string, ground_level_stable string, ground_level_position double,
    ground_level_positioning_method string, well_head_protector string, owner string,
    maintenance_responsible_party string, tube_number bigint, tube_status string,
    tube_top_position double, tube_top_positioning_method string, tube_top_diameter bigint,
    variable_diameter string, tube_material string, glue string, plain_tube_part_length double,
    inserted_part_length double, inserted_part_diameter bigint, inserted_part_material string,
    electrode {ELECTRODE.ddl}, measuring_point_code string, gmw_bro_id string,
    network struct<
        object_id_accountable_party: string, name: string, delivery_context: string,
        monitoring_purpose: string, groundwater_aspect: string>,
    configuration {ELECTRODE_CONFIGURATIONS.item_of("measurement_configurations").ddl},
    instrument struct<
        instrument_configuration_id: string, relative_position_transmitter_coil: bigint,
        relative_position_primary_receiver_coil: bigint, secondary_receiver_coil_available: string,
        relative_position_secondary_receiver_coil: bigint, coil_frequency_known: string,
        coil_frequency: bigint, instrument_length: bigint>,
    gem struct<
        measurement_operator_kvk: string, determination_procedure: string,
        evaluation_procedure: string, value: double, unit: string, configuration: string>,
    calculation struct<
        calculation_operator_kvk: string, evaluation_procedure: string, element_count: bigint,
        calculated_values: string>,
    emm struct<
        measurement_operator_kvk: string, determination_procedure: string,
        measurement_evaluation_procedure: string, measurement_series_count: bigint,
        measurement_series_values: string, related_instrument_configuration_id: string,
        calculation_operator_kvk: string, calculation_evaluation_procedure: string,
        calculation_count: bigint, calculation_values: string>""",
)

SAMPLE_ROWS = Table(
    "row_no",
    """row_no bigint, source_file string, sample_id string, gmw_bro_id string, tube_number bigint,
    quality_control_method string, groundwater_monitoring_nets array<string>,
    visit struct<
        sampling_date_time: timestamp_ntz, sampling_operator: string, sampling_standard: string,
        pump_type: string, primary_colour: string, secondary_colour: string, colour_strength: string,
        abnormality_in_cooling: string, abnormality_in_device: string, polluted_by_engine: string,
        filter_aerated: string, ground_water_level_dropped_too_much: string, abnormal_filter: string,
        sample_aerated: string, hose_reused: string, temperature_difficult_to_measure: string>,
    responsible_laboratory_kvk string, analysis_date date, analytical_technique string,
    valuation_method string, parameter_no bigint, unit string, measured_value double,
    limit_symbol string, reporting_limit string, quality_control_status string""",
)

UPLOAD_TASKS = Table(
    "uuid",
    """uuid string, url string, data_owner string, bro_domain string, project_number string,
    registration_type string, request_type string, status string, log string, bro_errors string,
    bro_id string, bro_delivery_url string, progress double, created_at timestamp_ntz,
    updated_at timestamp_ntz, metadata string, sourcedocument_data string""",
    dated_by="created_at",
)

TASK_POLLS = Table(
    "poll_id",
    "poll_id bigint, task_uuid string, observed_at timestamp_ntz, status string, bro_id string",
)

OUTBOX_ENTRIES = Table(
    "entry_id",
    """entry_id bigint, folder string, task_uuid string, registration_type string, bro_id string,
    queued_at timestamp_ntz, supersedes array<string>, after_task_uuid string""",
)

TABLES = {
    "readings": READINGS,
    "locations": LOCATIONS,
    "level_series": LEVEL_SERIES,
    "wells": WELLS,
    "tubes": TUBES,
    "dossiers": DOSSIERS,
    "construction_sheet": CONSTRUCTION_SHEET,
    "worklists": WORKLISTS,
    "change_log": CHANGE_LOG,
    "sample_rows": SAMPLE_ROWS,
    "upload_tasks": UPLOAD_TASKS,
    "task_polls": TASK_POLLS,
    "outbox_entries": OUTBOX_ENTRIES,
}
