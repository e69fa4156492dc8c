"""Tests for monitoring network jobs."""

from datetime import date

from phreatic.operators.networks import network_starts
from phreatic.plans.networks import jobs
from tests.rows import (
    make_change,
    make_dossier,
    make_location,
    make_reading,
    make_series,
)
from tests.support import (
    read_exported_rows,
    fault_paths,
    index_by_key,
    payloads,
    records,
    table,
)

HEADER = dict.fromkeys(
    [
        "object_id_accountable_party",
        "name",
        "delivery_context",
        "monitoring_purpose",
        "groundwater_aspect",
    ],
    "x",
)


def make_measuring_point_change(
    change_id: int,
    event_type: str,
    event_date: str | None = "2024-01-01",
    code: str | None = "P",
    **overrides: object,
) -> dict:
    tube_fields = {"measuring_point_code": code, "gmw_bro_id": "GMW1", "tube_number": 1}
    return make_change(
        change_id, f"GMN_{event_type}", event_date, **tube_fields | overrides
    )


def test_sorting_large_network_in_slices_preserves_all_points_in_order(spark):
    codes = [f"P{n * 37 % 250:03d}" for n in range(500)]
    rows = [
        make_measuring_point_change(
            n, "Startregistration", code=code, tube_number=n, network=HEADER
        )
        for n, code in enumerate(codes)
    ]
    rows.append(
        make_measuring_point_change(
            500, "Startregistration", network=HEADER, bro_id="GMN2"
        )
    )
    starts_df = network_starts(table(spark, "change_log", rows), task_rows=60).valid

    tube_numbers_by_network = index_by_key(
        starts_df, "bro_id", "document.measuring_points.tube_number"
    )
    assert tube_numbers_by_network == {
        "GMN1": sorted(range(500), key=codes.__getitem__),
        "GMN2": [1],
    }


def test_registers_network_only_if_all_points_are_valid(given, run, workspace):
    given(
        change_log=[
            make_measuring_point_change(
                1, "Startregistration", code="b", network=HEADER
            ),
            make_measuring_point_change(2, "Startregistration", None, "a"),
            make_measuring_point_change(
                3, "Startregistration", network=HEADER, bro_id="GMN2"
            ),
            make_measuring_point_change(
                4, "Startregistration", network=HEADER, bro_id="GMN2", tube_number=None
            ),
        ]
    )
    run(jobs.network_registrations)

    (payload,) = payloads(workspace.outbox().read())
    assert payload["sourcedocument_data"]["measuringPoints"] == [
        {"measuringPointCode": code, "broId": "GMW1", "tubeNumber": 1} for code in "ab"
    ]
    assert fault_paths(workspace.quarantined("network_starts"), "change_id") == {
        (4, "tube_number")
    }


def test_end_date_populates_only_field_matching_its_format(given, run, workspace):
    end_dates = ["2024-13-45", "2024-02", "2024", "", None]
    given(
        change_log=[
            *(
                make_measuring_point_change(n, "MeasuringPointEndDate", end_date)
                for n, end_date in enumerate(end_dates)
            ),
            make_measuring_point_change(9, "Closure"),
        ]
    )
    run(jobs.network_event_documents)

    *end_documents, closure = (
        payload["sourcedocument_data"]
        for payload in payloads(workspace.outbox().read())
    )
    date_fields = ("eventDate", "yearMonth", "year", "voidReason")
    assert [
        [key for key in date_fields if document[key] is not None]
        for document in end_documents
    ] == [[key] for key in (*date_fields, date_fields[-1])]
    assert closure == {"endDateMonitoring": "2024-01-01"}


def test_membership_periods_end_at_next_event_or_network_closure(given, run):
    given(
        change_log=[
            make_measuring_point_change(1, "Startregistration", "2020"),
            make_measuring_point_change(2, "TubeReference", "2021-06", tube_number=2),
            make_measuring_point_change(
                3, "TubeReference", "2021-06-01", tube_number=3
            ),
            make_measuring_point_change(4, "MeasuringPointEndDate", "2022-01-01"),
            make_measuring_point_change(
                5, "MeasuringPoint", "2023-01-01", tube_number=4
            ),
            make_measuring_point_change(
                6, "MeasuringPoint", "2025-01-01", tube_number=5
            ),
            make_measuring_point_change(7, "Closure", "2024-01-01"),
        ]
    )
    assert index_by_key(
        run(jobs.network_membership), "tube_number", "valid_from", "valid_to"
    ) == {
        1: (date(2020, 1, 1), date(2021, 6, 1)),
        3: (date(2021, 6, 1), date(2022, 1, 1)),
        4: (date(2023, 1, 1), date(2024, 1, 1)),
    }


def test_monthly_coverage_counts_tubes_in_network_at_month_start(given, run):
    given(
        change_log=[
            make_measuring_point_change(1, "MeasuringPoint", "2023-12-02"),
            make_measuring_point_change(2, "MeasuringPointEndDate", "2024-04-01"),
        ],
        locations=[make_location()],
        level_series=[make_series()],
        dossiers=[make_dossier("GLD1")],
        readings=[
            make_reading(1, validation_code="V"),
            make_reading(2, "2024-02-29T23:30:00Z"),
        ],
    )
    coverage_df = run(jobs.network_monthly_coverage)
    coverage_by_month = index_by_key(
        coverage_df, "month_start", "tube_count", "measured_tubes", "delivered_tubes"
    )
    assert coverage_by_month == {
        date(2024, 1, 1): (1, 1, 1),
        date(2024, 2, 1): (1, 1, 0),
        date(2024, 3, 1): (1, 0, 0),
    }


def test_network_bundle_distinguishes_empty_code_from_null(given, run, workspace):
    given(
        change_log=[
            make_measuring_point_change(n, "MeasuringPoint", code=code)
            for n, code in enumerate(["P", "P", "", None])
        ]
    )
    (bundle,) = records(run(jobs.bundle_network_upload, request_reference="batch 1"))

    assert (bundle["added"], bundle["point_count"]) == (4, 2)
    assert [
        row["bundle_id"]
        for row in read_exported_rows(workspace, "network_bundles/points")
    ] == ["GMN1"] * 4
    (manifest,) = read_exported_rows(workspace, "network_bundles/manifest")
    assert (
        manifest["metadata"]["broId"],
        manifest["metadata"]["requestReference"],
    ) == ("GMN1", "batch 1")
