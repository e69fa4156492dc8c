"""Tests for validating untyped documents and conforming them to their schemas."""

import json
import uuid

from phreatic.operators.conformance import conform_table
from phreatic.plans.tasks import validation
from phreatic.schemas.documents import (
    LEVEL_ADDITION,
    CABLE,
    CONSTRUCTION,
    DOCUMENT_SCHEMAS,
    ELECTRODE,
    SAMPLE_REPORT,
    TUBE,
)
from tests.rows import make_camel_case_example, make_electrode, make_example, task
from tests.support import fault_paths, index_by_key, records


def make_construction_task(task_uuid: str, document: dict | str) -> dict:
    return task(task_uuid, document, registration_type="GMW_Construction")


def without(document: dict, *keys: str) -> dict:
    return {key: value for key, value in document.items() if key not in keys}


def collect_errors(df) -> set[tuple]:
    return set(map(tuple, df.collect()))


def test_envelope_validation_errors(given, run):
    given(
        upload_tasks=[
            task(
                "sound",
                "{",
                {"request_reference": "", "quality_regime": "IMBRO/A", "own": 1},
            ),
            task(
                "columns",
                bro_domain="GMX",
                project_number=None,
                registration_type="gld_addition",
            ),
            task(
                "metadata",
                metadata={
                    "requestReference": None,
                    "request_reference": "x",
                    "broId": 7,
                },
            ),
            task(
                "codes",
                metadata={
                    "requestReference": "x",
                    "qualityRegime": 12,
                    "correctionReason": "",
                },
            ),
        ]
    )
    assert collect_errors(run(validation.validate_task_envelopes)) == {
        ("columns", "bro_domain", "enum"),
        ("columns", "project_number", "missing"),
        ("columns", "registration_type", "enum"),
        ("metadata", "metadata.request_reference", "missing"),
        ("metadata", "metadata.bro_id", "type"),
        ("metadata", "metadata.quality_regime", "missing"),
        ("codes", "metadata.quality_regime", "type"),
        ("codes", "metadata.correction_reason", "enum"),
    }


def test_addition_validation_reports_errors_per_pair_and_stores_all_results(
    given, run, workspace
):
    pairs = [
        {"time": "", "value": "1.5"},
        None,
        {"value": "1,5", "statusQualityControl": None},
        [1],
    ]
    given(
        upload_tasks=[
            task(
                "sound",
                make_camel_case_example(LEVEL_ADDITION, timeValuePairs=[], own=1),
            ),
            task(
                "pairs", make_camel_case_example(LEVEL_ADDITION, timeValuePairs=pairs)
            ),
            task(
                "top",
                make_camel_case_example(
                    LEVEL_ADDITION,
                    timeValuePairs={"time": 1},
                    investigatorKvk=42,
                    endPosition=None,
                ),
            ),
        ]
    )
    assert collect_errors(run(validation.validate_addition_documents)) == {
        ("pairs", "time_value_pairs.1", "type"),
        ("pairs", "time_value_pairs.2.time", "missing"),
        ("pairs", "time_value_pairs.2.value", "type"),
        ("pairs", "time_value_pairs.2.status_quality_control", "null"),
        ("pairs", "time_value_pairs.3", "type"),
        ("top", "time_value_pairs", "type"),
        ("top", "investigator_kvk", "type"),
        ("top", "end_position", "null"),
    }
    results = index_by_key(
        workspace.stored("checked_additions").read(), "uuid", "verdict"
    )
    assert results == {"sound": "valid", "pairs": "rejected", "top": "rejected"}


def test_construction_validation_distinguishes_missing_from_null_in_nested_fields(
    given, run
):
    electrodes = [
        make_electrode(electrode_position=None),
        without(make_electrode(electrode_number="1.0"), "electrode_position"),
    ]
    cables = [{"cable_number": 1.5, "electrodes": None}, {"cableNumber": 2}]
    cables.append(make_camel_case_example(CABLE, electrodes=electrodes))
    tube = make_camel_case_example(
        TUBE, geoOhmCables=cables, numberOfGeoOhmCables=None, screenLength=True
    )
    given(
        upload_tasks=[
            make_construction_task(
                "deep",
                make_camel_case_example(
                    CONSTRUCTION, monitoringTubes=[tube], offset=""
                ),
            )
        ]
    )

    assert collect_errors(
        run(validation.validate_construction_documents).drop("uuid")
    ) == {
        ("offset", "type"),
        ("monitoring_tubes.0.number_of_geo_ohm_cables", "null"),
        ("monitoring_tubes.0.screen_length", "type"),
        ("monitoring_tubes.0.geo_ohm_cables.0.cable_number", "type"),
        ("monitoring_tubes.0.geo_ohm_cables.1.electrodes", "missing"),
        (
            "monitoring_tubes.0.geo_ohm_cables.2.electrodes.1.electrode_position",
            "missing",
        ),
    }


def test_conformed_additions_get_ids_and_a_validation_status(given, run):
    regular_addition = make_example(LEVEL_ADDITION) | {
        "observation_type": "reguliereMeting",
        "validation_status": "",
    }
    addition_without_ids = without(regular_addition, "observation_id") | {
        "observation_process_id": "",
        "measurementTimeseriesId": None,
    }
    given(
        upload_tasks=[
            task(
                "loose",
                addition_without_ids
                | {"time_value_pairs": [{"time": "b", "value": "1.50"}, {"time": "a"}]},
            ),
            task("twin", addition_without_ids),
            task(
                "control",
                make_camel_case_example(
                    LEVEL_ADDITION, observationType="controlemeting"
                ),
            ),
            task("other", make_camel_case_example(LEVEL_ADDITION, validationStatus="")),
            task("broken", "{"),
        ]
    )
    conformed_df = run(validation.conform_addition_documents)

    assert index_by_key(conformed_df, "uuid", "ids_generated", "validation_status") == {
        "loose": (3, "onbekend"),
        "twin": (3, "onbekend"),
        "control": (0, None),
        "other": (0, ""),
    }
    pairs = [
        tuple(pair.values())
        for pair in index_by_key(conformed_df, "uuid", "pairs")["loose"]
    ]
    assert pairs == [
        ("b", 1.5, "onbekend", None, None),
        ("a", None, "onbekend", None, None),
    ]
    id_columns = [
        "uuid",
        "observation_id",
        "observation_process_id",
        "measurement_timeseries_id",
    ]
    ids = index_by_key(conformed_df, *id_columns)
    assert (
        len(
            {
                uuid.UUID(value[1:])
                for value in ids["loose"] + ids["twin"]
                if value[0] == "_"
            }
        )
        == 6
    )
    assert index_by_key(run(validation.conform_addition_documents), *id_columns) == ids


def test_conforming_constructions_normalizes_key_case_and_types(given, run):
    cables = [
        make_camel_case_example(CABLE),
        {"cable_number": "2.0", "electrodes": None},
    ]
    tubes = [
        without(make_example(TUBE), "number_of_geo_ohm_cables")
        | {"tube_number": 3.0, "geo_ohm_cables": cables},
        make_camel_case_example(TUBE, geoOhmCables=[], screenLength="2.50"),
        make_camel_case_example(TUBE, geoOhmCables=None, geo_ohm_cables=cables),
    ]
    given(
        upload_tasks=[
            make_construction_task(
                "camel",
                make_camel_case_example(
                    CONSTRUCTION, monitoringTubes=tubes, offset="1.5", own=1
                ),
            ),
            make_construction_task(
                "snake", make_example(CONSTRUCTION) | {"monitoring_tubes": tubes}
            ),
            make_construction_task(
                "faulty", without(make_example(CONSTRUCTION), "nitg_code")
            ),
        ]
    )
    camel_case_row, snake_case_row = records(
        run(validation.conform_construction_documents), "uuid"
    )

    assert without(camel_case_row, "uuid") == without(snake_case_row, "uuid")
    cable_counts = [
        (t["tube_number"], t["number_of_geo_ohm_cables"], t["cable_count"])
        for t in camel_case_row["monitoring_tubes"]
    ]
    assert cable_counts == [(3, 0, 2), (1, 1, 0), (1, 1, None)]
    assert [screen["screen_length"] for screen in camel_case_row["tube_screens"]] == [
        1.5,
        2.5,
        1.5,
    ]
    assert [tuple(cable.values()) for cable in camel_case_row["geo_ohm_cables"]] == [
        (1, 1),
        (2, None),
    ]
    assert camel_case_row["electrodes"] == [make_electrode()]


def test_minimal_registry_documents_require_every_field(given, run):
    observation_fields = "abnormalityInCooling abnormalityInDevice pollutedByEngine filterAerated groundWaterLevelDroppedTooMuch"
    observation_fields += (
        " abnormalFilter sampleAerated hoseReused temperatureDifficultToMeasure"
    )
    visit = {
        "samplingDateTime": "2024-01-01T10:00:00",
        "samplingStandard": "NEN5744",
        "pumpType": "peristaltischePomp",
    }
    event = {"eventDate": "2024-01-01"}
    point = {"measuringPointCode": "P1", "broId": "GMW1", "tubeNumber": 1}
    ground_level = {"groundLevelPosition": 1.25, "groundLevelPositioningMethod": "AHN3"}
    tube_top = {
        "tubeNumber": 1,
        "tubeTopPosition": 2.0,
        "tubeTopPositioningMethod": "AHN3",
    }
    network = {
        "name": "Dunes",
        "deliveryContext": "waterwet",
        "monitoringPurpose": "beheer",
        "groundwaterAspect": "kwantiteit",
    }
    minimal_documents = {
        "GAR": {
            "objectIdAccountableParty": "sample 1",
            "qualityControlMethod": "onbekend",
            "gmwBroId": "GMW1",
            "tubeNumber": 1,
            "fieldResearch": visit | dict.fromkeys(observation_fields.split(), "nee"),
        },
        "GMN_Startregistration": network
        | {
            "objectIdAccountableParty": "net 1",
            "startDateMonitoring": "2024",
            "measuringPoints": [point],
        },
        "GMN_MeasuringPoint": event | point,
        "GMN_MeasuringPointEndDate": point
        | {"eventDate": None, "yearMonth": None, "year": "2024", "voidReason": None},
        "GMN_Closure": {"endDateMonitoring": "2024-01-01"},
        "GMW_GroundLevel": event | ground_level,
        "GMW_Owner": event | {"owner": "12345678"},
        "GMW_Positions": event | ground_level | {"monitoringTubes": [tube_top]},
        "GMW_Shortening": event
        | {"monitoringTubes": [tube_top | {"plainTubePartLength": 3.0}]},
        "GMW_Insertion": event
        | tube_top
        | {
            "insertedPartLength": 1.0,
            "insertedPartDiameter": 20,
            "insertedPartMaterial": "pvc",
        },
    }
    cases = {
        (doc_type, omitted_field): without(document, omitted_field)
        for doc_type, document in minimal_documents.items()
        for omitted_field in ["", *document]
    }
    given(
        upload_tasks=[
            task(str(case), json.dumps(document), registration_type=case[0])
            for case, document in cases.items()
        ]
    )

    assert index_by_key(run(validation.validate_all_documents), "uuid", "valid") == {
        str(case): not case[1] for case in cases
    }


def test_every_document_type_round_trips_through_its_typed_table(given, run, workspace):
    valid_tasks = [
        task(doc_type, make_camel_case_example(schema), registration_type=doc_type)
        for doc_type, schema in DOCUMENT_SCHEMAS.items()
    ]
    invalid_report = make_camel_case_example(
        SAMPLE_REPORT,
        groundwaterMonitoringNets=["a", 1],
        fieldResearch=[],
        tubeNumber=1.5,
    )
    invalid_tasks = [
        task("odd", invalid_report, registration_type="GAR"),
        task("typeless", registration_type=None),
    ]
    given(upload_tasks=valid_tasks + invalid_tasks)
    results = index_by_key(run(validation.validate_all_documents), "uuid", "valid")

    assert results == dict.fromkeys(DOCUMENT_SCHEMAS, True) | {
        "odd": False,
        "typeless": False,
    }
    for doc_type, schema in DOCUMENT_SCHEMAS.items():
        assert index_by_key(
            workspace.stored(f"documents/{doc_type}").read(), "uuid", "document"
        ) == {doc_type: make_example(schema)}
    assert fault_paths(workspace.quarantined("documents"), "uuid") == {
        ("odd", "groundwater_monitoring_nets.1"),
        ("odd", "field_research"),
        ("odd", "tube_number"),
        ("typeless", "registration_type"),
    }


def test_flat_table_is_conformed_by_column_name(spark):
    input_df = spark.createDataFrame(
        [("1.0", "x", "x", None, "extra"), ("1.5", None, "x", "2.5", "extra")],
        "electrodeNumber string, electrode_packing_material string, electrodeStatus string, "
        "electrodePosition string, own string",
    )
    valid_df, rejected_df = conform_table(input_df, ELECTRODE)

    assert records(valid_df) == [make_electrode(electrode_position=None)]
    assert fault_paths(rejected_df, "own") == {
        ("extra", "electrode_number"),
        ("extra", "electrode_packing_material"),
    }


def test_profiling_infers_types_from_json_syntax_only(given, run):
    values = ["1", 1, 1.5, True, None, [], {}]
    given(
        upload_tasks=[
            *(task(str(n), {"k": value}) for n, value in enumerate(values)),
            task("broken", '{"k": 1'),
        ]
    )
    profile = index_by_key(
        run(validation.profile_document_keys), "json_type", "task_count", "type_total"
    )
    assert profile == dict.fromkeys(
        ["string", "boolean", "null", "array", "object"], (1, 8)
    ) | {"number": (2, 8)}
