"""Tests for audits, reports and streaming jobs, using handwritten rows to cover every verdict, tie and null case."""

from datetime import date, datetime

import pytest

from phreatic.plans.dossiers import location_ids, merging
from phreatic.plans.levels import store
from phreatic.plans.tasks import reports
from phreatic.plans.wells import audits
from phreatic.streaming import tasks
from tests.rows import (
    make_addition_task,
    timestamp_at,
    make_change,
    make_dossier,
    make_duplicates_row,
    make_electrode,
    make_location,
    make_poll,
    make_procedure,
    make_reading,
    make_series,
    make_sheet_row,
    task,
    make_tube,
    utc_string_at,
    make_well,
)
from tests.support import assert_same_rows, index_by_key, records, write_landing_files


def assert_rows(result_df, *expected: tuple) -> None:
    assert_same_rows(
        [tuple(row.values()) for row in records(result_df)], list(expected)
    )


@pytest.fixture
def stream(spark, workspace, tmp_path):
    """Return a helper that runs a streaming job over the given micro-batches of a table's rows."""

    def run_stream(
        job, table_name: str, *batches: list[dict], static_inputs: tuple = ()
    ):
        return job(
            spark,
            write_landing_files(tmp_path, table_name, *batches),
            *static_inputs,
            workspace.out_dir,
            files_per_batch=1,
        )

    return run_stream


def test_delivery_backlog(given, run):
    overlapping_procedures = [
        make_procedure(utc_string_at(0), utc_string_at(20)),
        make_procedure(utc_string_at(10), utc_string_at(20)),
    ]
    rows = [
        make_reading(1, 0),
        make_reading(1, 0),
        make_reading(2, 20, validation_code="v"),
        make_reading(3, 21),
        make_reading(4, 5, None),
    ]
    rows += [
        make_reading(5, "noon", None),
        make_reading(6, None, validation_code="V"),
        make_reading(7, series_id=2),
        make_reading(8, series_id=9),
    ]
    given(
        locations=[make_location(), make_location("twin")],
        level_series=[
            make_series(procedures=overlapping_procedures),
            make_series(2, "nowhere"),
        ],
        readings=rows,
    )
    assert_rows(
        run(store.delivery_backlog),
        (1, "due", 2, utc_string_at(0), utc_string_at(20)),
        (1, "no_procedure", 1, utc_string_at(21), utc_string_at(21)),
        (1, "no_value", 1, utc_string_at(5), utc_string_at(5)),
        (1, "bad_time", 1, None, None),
        (1, "delivered", 1, None, None),
        (2, "series_skipped", 1, utc_string_at(0), utc_string_at(0)),
        (9, "series_skipped", 1, utc_string_at(0), utc_string_at(0)),
    )


def test_delivery_report(given, run):
    created_in_february = {"created_at": datetime(2024, 2, 1)}
    given(
        upload_tasks=[
            make_addition_task("a", (0, 1), (1, 1)),
            make_addition_task("b", (0, 1), **created_in_february),
            make_addition_task("c", (0, 1), bro_id="", **created_in_february),
            make_addition_task("d", (0, 1), status="UNFINISHED", bro_id="GLD2"),
            *(
                task(status, status=status, data_owner=None)
                for status in ("FAILED", "PENDING", "PROCESSING", "failed")
            ),
        ]
    )
    registration_type = "GLD_Addition"
    assert_rows(
        run(reports.delivery_report),
        (0, None, None, None, 8, 3, 1, 1, 2, 4, 1),
        (1, "org", None, None, 4, 3, 1, 0, 0, 4, 1),
        (2, "org", registration_type, None, 4, 3, 1, 0, 0, 4, 1),
        (3, "org", registration_type, "2024-01", 2, 1, 1, 0, 0, 2, 1),
        (3, "org", registration_type, "2024-02", 2, 2, 0, 0, 0, 2, 1),
        (1, None, None, None, 4, 0, 0, 1, 2, 0, 0),
        (2, None, registration_type, None, 4, 0, 0, 1, 2, 0, 0),
        (3, None, registration_type, "2024-01", 4, 0, 0, 1, 2, 0, 0),
    )


def test_approx_delivered_dossiers_returns_total_row_without_delivered_tasks(
    given, run
):
    given(upload_tasks=[task("a", status="FAILED")])
    assert_rows(run(reports.approx_delivered_dossiers), (None, None, 0, 0))


def test_reconcile_registry_observations(given, run):
    def make_logged_task(
        uuid: str,
        observation_id: str,
        end_date: str | None = "2024-01-02",
        **overrides: object,
    ) -> dict:
        return task(
            uuid,
            {
                "observation_id": observation_id,
                "beginPosition": "2024-01-01",
                "endPosition": end_date,
            },
            **overrides,
        )

    def make_observation(
        observation_id: str | None, end_date: date | None = date(2024, 1, 2)
    ) -> dict:
        return {
            "observation_id": observation_id,
            "start_date": date(2024, 1, 1),
            "end_date": end_date,
        }

    registry_observations = [
        make_observation("same"),
        make_observation("same", None),
        make_observation("open", None),
        make_observation("tie"),
        make_observation("unsent"),
        make_observation(""),
        make_observation(None),
    ]
    given(
        dossiers=[make_dossier("GLD1") | {"observations": registry_observations}],
        upload_tasks=[
            make_logged_task("a", "same", created_at=timestamp_at(1)),
            make_logged_task("b", "same", "2030-01-01"),
            make_logged_task("c", "open", None),
            make_logged_task("d", "tie"),
            make_logged_task("e", "tie", None),
            make_logged_task("f", "lost", status="UNFINISHED"),
            make_logged_task("g", "unsent", status="FAILED"),
            make_logged_task("h", "unsent", request_type="replace"),
            make_logged_task("i", "homeless", bro_id=""),
        ],
    )
    assert_rows(
        run(store.reconcile_registry_observations),
        (
            "GLD1",
            "tie",
            "dates_differ",
            "e",
            "2024-01-01",
            None,
            "2024-01-01",
            "2024-01-02",
        ),
        (
            "GLD1",
            "lost",
            "not_in_registry",
            "f",
            "2024-01-01",
            "2024-01-02",
            None,
            None,
        ),
        ("GLD1", "unsent", "not_in_log", None, None, None, "2024-01-01", "2024-01-02"),
    )


def test_audit_location_dossier_ids(given, run):
    given(
        locations=[
            make_location("a", bro_id="ok", gldIdImbro="ok", gldIdImbroA="ok"),
            make_location(
                "b", None, "ok", gldIdImbro="closed", gldIdImbroA="resistance"
            ),
            make_location("c", bro_id="no regime", gldIdImbro="", gldIdImbroA=5),
        ],
        dossiers=[
            make_dossier("ok", object_id_accountable_party="W-001"),
            make_dossier("closed", closed_on=date(2024, 1, 1)),
            make_dossier("resistance", bro_domain="FRD"),
            make_dossier("no regime", quality_regime=None, closed_on=date(2024, 1, 1)),
        ],
    )
    assert_rows(
        run(location_ids.audit_location_dossier_ids),
        ("a", "broid_gld_imbro", "ok", "ok", 2),
        ("a", "gldIdImbro", "ok", "ok", 2),
        ("a", "gldIdImbroA", "ok", "wrong_regime", 2),
        ("b", "broid_gld_imbro", "ok", "other_object", 2),
        ("b", "gldIdImbro", "closed", "closed", 1),
        ("b", "gldIdImbroA", "resistance", "unknown", 1),
        ("c", "broid_gld_imbro", "no regime", "wrong_regime", 1),
    )


def test_sheet_registry_differences(given, run):
    matching_fields = {
        "maaiveldpositie": 1.5004,
        "positie_bovenkantbuis": 1.5,
        "filterlengte": None,
        "lengte_stijgbuisdeel": 1.5,
    }
    matching_fields["inrichtingsdatum"] = "2020"
    given(
        wells=[
            make_well("a", None, nitg_code="B12C"),
            make_well("b", nitg_code="B12C", well_construction_date="2020"),
            make_well("c", "GMW2", nitg_code="B12C"),
        ],
        tubes=[make_tube("a", screen_length=None), make_tube("b", screen_length=9.0)],
        construction_sheet=[
            make_sheet_row(1, **matching_fields),
            make_sheet_row(
                2,
                **matching_fields
                | {
                    "maaiveldpositie": 1.501,
                    "filterlengte": 1.0,
                    "inrichtingsdatum": None,
                },
            ),
            make_sheet_row(3, filternummer=None),
            make_sheet_row(4, "b12c3"),
            make_sheet_row(5, "B"),
            make_sheet_row(6, None),
        ],
    )
    assert_rows(
        run(audits.sheet_registry_differences),
        (1, "B12C3", "GMW1", "same", []),
        (
            2,
            "B12C3",
            "GMW1",
            "changed",
            ["ground_level_position", "screen_length", "well_construction_date"],
        ),
        (3, "B12C3", "GMW1", "new_tube", []),
        (4, "b12c3", None, "new_well", []),
    )


def test_audit_tubes(given, run):
    given(
        wells=[make_well(), make_well("again"), make_well("nameless", None)],
        tubes=[
            make_tube("a"),
            make_tube("b", number_of_geo_ohm_cables=None),
            make_tube("c", None, number_of_geo_ohm_cables=None, geo_ohm_cables=None),
            make_tube("d", None, number_of_geo_ohm_cables=0, geo_ohm_cables=[]),
            make_tube("e", tube_number=None, geo_ohm_cables=[None]),
            make_tube(
                "f",
                tube_number=None,
                geo_ohm_cables=[{"cable_number": 1, "electrodes": []}],
            ),
        ],
    )
    assert_rows(
        run(audits.audit_tubes),
        ("b", "repeated_number", "GMW1", 1),
        ("b", "cable_count", "GMW1", 1),
        *((uuid, "unknown_well", None, 1) for uuid in "cd"),
        *(
            (uuid, finding, "GMW1", None)
            for uuid in "ef"
            for finding in ("no_number", "empty_cable")
        ),
    )


def test_audit_electrode_references(given, run):
    electrodes = [
        make_electrode(electrode_status="gebruiksklaar", electrode_position=-1.0),
        make_electrode(electrode_status="defect"),
        make_electrode(
            electrode_number=2, electrode_status=None, electrode_position=-2.0
        ),
        make_electrode(electrode_number=None),
    ]
    references_by_role = {
        "measurement_e1": (1, 1),
        "measurement_e2": (1, 2),
        "current_e1": (2, 1),
        "current_e2": (1, None),
    }
    configuration = {
        f"{role}_{part}_number": number
        for role, numbers in references_by_role.items()
        for part, number in zip(("cable", "electrode"), numbers, strict=True)
    }
    given(
        dossiers=[make_dossier("FRD1", bro_domain="FRD")],
        tubes=[
            make_tube(
                "a",
                geo_ohm_cables=[None, {"cable_number": 1, "electrodes": electrodes}],
            ),
            make_tube("b"),
        ],
        change_log=[
            make_change(1, "FRD_GemConfiguration", configuration=configuration),
            make_change(2, "FRD_GemConfiguration", bro_id="FRD9"),
        ],
    )
    assert_rows(
        run(audits.audit_electrode_references),
        (1, "measurement_e1", "FRD1", 1, 1, "ok", -1.0),
        (1, "measurement_e2", "FRD1", 1, 2, "not_ready", -2.0),
        (1, "current_e1", "FRD1", 2, 1, "no_electrode", None),
        (1, "current_e2", "FRD1", 1, None, "no_electrode", None),
        *(
            (2, role, "FRD9", None, None, "no_tube", None)
            for role in references_by_role
        ),
    )


def test_duplicate_dossier_groups(given, run):
    given(
        dossiers=[
            make_dossier("B"),
            make_dossier("C", object_id_accountable_party="name"),
            make_dossier("D", tube_number=2, object_id_accountable_party="name"),
            make_dossier("A", tube_number=None),
            make_dossier("E", quality_regime=None),
            make_dossier("F", quality_regime=None),
            make_dossier("R", bro_domain="FRD"),
        ],
        worklists=[
            make_duplicates_row(n, ids)
            for n, ids in enumerate([["D", "A"], ["R", "E"], ["R", "F"], "['E', 'F'"])
        ],
    )
    assert_rows(
        run(merging.duplicate_dossier_groups),
        *((bro_id, "A", 4, 2) for bro_id in "ABCD"),
        ("E", "E", 1, 1),
        ("F", "F", 1, 1),
    )


def test_task_status_uses_event_time_instead_of_arrival_order(stream):
    status_df = stream(
        tasks.stream_task_status,
        "task_polls",
        [
            make_poll(1, "a", 9, "COMPLETED", "GLD2"),
            make_poll(5, "b", 0, "FAILED"),
            make_poll(2, "c", 0, None),
        ],
        [make_poll(3, "a", 0, "PROCESSING", ""), make_poll(4, "b", 0, "UNFINISHED")],
        [make_poll(6, "a", 20, None), make_poll(1, "a", 9, "COMPLETED", "GLD2")],
    )
    assert_rows(
        status_df,
        ("a", "COMPLETED", False, True, "", timestamp_at(0), timestamp_at(20)),
        ("b", "FAILED", False, False, None, timestamp_at(0), timestamp_at(0)),
        ("c", "PENDING", True, False, None, timestamp_at(0), timestamp_at(0)),
    )


def test_delivered_totals_count_each_task_once(given, stream):
    task_log = [
        make_addition_task("a", (0, 1), (1, 1), status="FAILED"),
        task("b", {"timeValuePairsCount": 1.5}),
        make_addition_task("c", (0, 1)),
    ]
    task_log += [
        make_addition_task("d", (0, 1), bro_id=""),
        task("e", registration_type="GLD_Closure"),
    ]
    totals_df = stream(
        tasks.stream_delivered_totals,
        "task_polls",
        [make_poll(1, "a", 9, "COMPLETED"), make_poll(2, "c", 99, "UNFINISHED")],
        [make_poll(3, "a", 5, "COMPLETED"), make_poll(4, "b", 0, "COMPLETED")],
        [
            make_poll(n, uuid, 50, "COMPLETED")
            for n, uuid in enumerate(["d", "e", "unknown"], start=5)
        ],
        static_inputs=(given(upload_tasks=task_log),),
    )
    assert_rows(totals_df, ("GLD1", 2, 2, timestamp_at(9)))


def test_triage_routes_tasks_to_queues(stream):
    out_of_order_error = (
        "['De datum mag niet voor de laatst geregistreerde gebeurtenis liggen']"
    )
    already_delivered_error = "['Dit brondocument is al eerder via het bronhouderportaal aangeleverd aan de BRO']"
    triaged_df = stream(
        tasks.stream_task_triage,
        "upload_tasks",
        [
            task("a", status="UNFINISHED", bro_errors=out_of_order_error),
            task("b", status="PROCESSING", log="XML is not valid"),
        ],
        [
            task("c", status="PENDING", log="XML is not valid"),
            task("d", status="FAILED", bro_errors=out_of_order_error),
        ],
        [
            task("e", status="FAILED", bro_errors=already_delivered_error),
            task("f", status="FAILED"),
            task("g", status="odd", bro_errors=already_delivered_error),
        ],
    )
    assert index_by_key(triaged_df, "uuid", "queue", "status", "request_type") == {
        "a": ("done", "UNFINISHED", "registration"),
        "b": ("purge", "PROCESSING", "registration"),
        "c": ("waiting", "PENDING", "registration"),
        "d": ("repaired", "FAILED", "insert"),
        "e": ("repaired", "COMPLETED", "registration"),
        "f": ("manual", "FAILED", "registration"),
        "g": ("manual", "odd", "registration"),
    }
