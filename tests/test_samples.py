"""Tests for water sample reports and their bulk uploads."""

from datetime import date

from phreatic.plans.samples import jobs
from phreatic.schemas.documents import FIELD_VISIT
from tests.rows import timestamp_at, make_camel_case_example, make_example
from tests.support import read_exported_rows, fault_paths, index_by_key, payloads

VISIT = make_example(FIELD_VISIT.without("field_measurements")) | {
    "sampling_date_time": timestamp_at(0.5)
}


def result(row_no: int, source_file: str, sample_id: str | None) -> dict:
    measurement = {
        "parameter_no": row_no,
        "unit": "mg/l",
        "measured_value": 1.0,
        "quality_control_status": "ok",
    }
    return measurement | {
        "row_no": row_no,
        "source_file": source_file,
        "sample_id": sample_id,
    }


def make_field_row(
    row_no: int, sample_id: str | None = "S", **overrides: object
) -> dict:
    location = {
        "gmw_bro_id": "GMW1",
        "tube_number": 2,
        "groundwater_monitoring_nets": ["GMN1"],
    }
    return (
        result(row_no, "field", sample_id)
        | location
        | {"quality_control_method": "m", "visit": VISIT}
        | overrides
    )


def make_lab_row(
    row_no: int,
    laboratory: str | None = "L",
    day: int = 1,
    sample_id: str = "S",
    **overrides: object
) -> dict:
    process = {
        "analysis_date": date(2024, 2, day),
        "analytical_technique": "t",
        "valuation_method": "v",
    }
    return (
        result(row_no, "lab", sample_id)
        | process
        | {"responsible_laboratory_kvk": laboratory}
        | overrides
    )


def test_results_are_nested_by_laboratory_and_process(given, run, workspace):
    given(
        sample_rows=[
            make_field_row(1),
            make_lab_row(2, day=9),
            make_lab_row(4),
            make_lab_row(3),
            make_lab_row(5, None),
        ]
    )
    run(jobs.sample_reports)

    (payload,) = payloads(workspace.outbox().read())
    report = payload["sourcedocument_data"]
    assert (
        payload["bro_domain"],
        report["tubeNumber"],
        report["groundwaterMonitoringNets"],
    ) == ("GAR", 2, ["GMN1"])
    measurement = {
        "parameter": 1,
        "unit": "mg/l",
        "fieldMeasurementValue": 1.0,
        "qualityControlStatus": "ok",
    }
    assert report["fieldResearch"] == make_camel_case_example(
        FIELD_VISIT,
        samplingDateTime="2024-01-15T12:00:00.500000",
        fieldMeasurements=[measurement],
    )
    analysis_groups = [
        (
            laboratory["responsibleLaboratoryKvk"],
            process["date"],
            [analysis["parameter"] for analysis in process["analyses"]],
        )
        for laboratory in report["laboratoryAnalyses"]
        for process in laboratory["analysisProcesses"]
    ]
    assert analysis_groups == [
        (None, "2024-02-01", [5]),
        ("L", "2024-02-01", [3, 4]),
        ("L", "2024-02-09", [2]),
    ]


def test_invalid_visit_rejects_sample_and_invalid_result_rejects_only_its_row(
    given, run, workspace
):
    given(
        sample_rows=[
            make_field_row(1, parameter_no=None, measured_value=None),
            make_field_row(2, unit=None, visit=None),
            make_lab_row(3, valuation_method=None),
            make_field_row(4, "bad", visit=VISIT | {"pump_type": None}),
            make_lab_row(5, sample_id="never visited"),
        ]
    )
    assert index_by_key(
        run(jobs.sample_reports), "sample_id", "field_measurements", "analyses"
    ) == {"S": (None, None)}
    assert fault_paths(workspace.quarantined("sample_reports"), "row_no") == {
        (2, "unit"),
        (3, "valuation_method"),
        (4, "field_research.pump_type"),
        (5, "sample_id"),
    }


def test_bundles_have_two_files_and_exclude_rows_without_a_sample(
    given, run, workspace
):
    given(
        sample_rows=[
            make_field_row(1, groundwater_monitoring_nets=["GMN2", None, "GMN1"]),
            make_field_row(2, "T"),
            make_field_row(3, "U", visit=None, groundwater_monitoring_nets=None),
            make_field_row(4, None),
            make_lab_row(5),
            make_lab_row(6, sample_id="never visited"),
        ]
    )
    bundles_df = run(jobs.bundle_sample_upload, party="12345678")

    assert index_by_key(
        bundles_df,
        "sampling_operator",
        "monitoring_nets",
        "sample_count",
        "field_rows",
        "lab_rows",
    ) == {
        "x": (["GMN1", "GMN2"], 2, 2, 1),
        None: ([], 1, 1, 0),
    }
    assert [
        row["row_no"]
        for row in read_exported_rows(workspace, "sample_bundles/laboratory")
    ] == ["5"]
    assert fault_paths(workspace.quarantined("sample_bundles"), "row_no") == {
        (4, "sample_id"),
        (6, "sample_id"),
    }
    manifests = read_exported_rows(workspace, "sample_bundles/manifest")
    assert [
        manifest["metadata"]["deliveryAccountableParty"] for manifest in manifests
    ] == ["12345678"] * 2
    assert list(manifests[0]["files"]) == ["fieldwork_file", "lab_file"]
