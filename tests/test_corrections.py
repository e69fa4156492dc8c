"""Tests for jobs that reconcile the registry with sheets, exports and well removals."""

import math
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq

from phreatic.plans import ingest
from phreatic.plans.dossiers import lifecycle
from phreatic.plans.levels import delivery
from phreatic.plans.resistance import jobs as resistance
from phreatic.plans.wells import constructions, events
from phreatic.schemas.model import to_camel_case
from phreatic.schemas.sheets import WORKLIST_SHEETS
from phreatic.sources.sheets import read_sheet
from phreatic.sources.stored import list_complete_versions
from tests.rows import (
    make_change,
    make_dossier,
    make_location,
    make_poll,
    make_reading,
    make_series,
    make_sheet_row,
    make_start_task,
    make_tube,
    utc_string_at,
    make_well,
)
from tests.support import (
    read_exported_rows,
    fault_paths,
    index_by_key,
    payloads,
    records,
)


def make_measuring_point_change(
    change_id: int,
    tube_number: int | None,
    change_type: str = "GMN_MeasuringPoint",
    **overrides: object,
) -> dict:
    fields = {
        "measuring_point_code": f"P{tube_number}",
        "gmw_bro_id": "GMW1",
        "tube_number": tube_number,
    }
    return make_change(change_id, change_type, **fields | overrides)


def test_well_and_tube_corrections_use_first_matching_sheet_row(given, run, workspace):
    given(
        wells=[
            make_well(nitg_code="B12C"),
            make_well("b", "GMW2", nitg_code="B99Z", vertical_datum=None),
            make_well("c", "GMW3", nitg_code="OK"),
        ],
        tubes=[
            make_tube("a", tube_top_position=None),
            make_tube("b", tube_number=2),
            make_tube("c", "GMW2"),
            make_tube("d", "GMW3"),
        ],
        construction_sheet=[
            make_sheet_row(1, filternummer=9, maaiveldpositie=9.0),
            make_sheet_row(
                2, maaiveldpositie=3.0, filterlengte=0.1, lengte_stijgbuisdeel=math.nan
            ),
            make_sheet_row(3, maaiveldpositie=4.0, lengte_stijgbuisdeel=7.0),
            make_sheet_row(4, "B99Z1"),
            make_sheet_row(5, "OK1", positie_bovenkantbuis=1.5004),
        ],
    )
    for _ in range(2):
        ready_well, invalid_well = records(
            run(constructions.correct_wells_from_sheet), "bro_id"
        )

    assert [tuple(correction.values()) for correction in ready_well["corrections"]] == [
        (None, "ground_level_position", 1.5, 3.0),
        (1, "screen_length", 1.5, 0.5),
        (1, "tube_top_position", None, 2.5),
    ]
    assert [top["tube_top_position"] for top in ready_well["tube_tops"]] == [2.5, 1.5]
    assert [
        invalid_well[name]
        for name in ("bro_id", "outcome", "ground_level", "tube_tops")
    ] == ["GMW2", "invalid_well", None, None]
    (payload,) = payloads(workspace.outbox().read())
    assert (
        payload["request_type"],
        payload["sourcedocument_data"]["groundLevelPosition"],
    ) == ("replace", 3.0)
    assert fault_paths(workspace.quarantined("sheet_corrections"), "uuid") == {
        ("b", "vertical_datum")
    }


def test_well_removal_ends_measuring_points_and_closes_dossiers_without_pending_readings(
    given, run, workspace
):
    given(
        wells=[make_well(), make_well("b", "GMW2")],
        change_log=[
            make_change(1, "GMW_Removal", "2024-03-01"),
            make_measuring_point_change(2, 1, date="2024-05"),
            make_measuring_point_change(3, 2),
            make_measuring_point_change(
                4, 2, "GMN_MeasuringPointEndDate", date="2024-02-01"
            ),
        ],
        dossiers=[
            make_dossier("GLD1"),
            make_dossier(
                "GLD2", tube_number=None, registered_at=datetime(2024, 4, 1, 23, 30)
            ),
            make_dossier("GLD3", closed_on=date(2024, 1, 1)),
            make_dossier("GLD4", gmw_bro_id="GMW2"),
            make_dossier("FRD1", bro_domain="FRD"),
        ],
        locations=[make_location(), make_location("twin")],
        level_series=[make_series()],
        readings=[
            make_reading(1),
            make_reading(1),
            make_reading(2, validation_code="V"),
        ],
    )
    for _ in range(2):
        closures = index_by_key(
            run(events.retire_removed_wells),
            "bro_id",
            "event_date",
            "due_readings",
            "outcome",
        )

    assert closures == {
        "GLD1": ("2024-03-01", 1, "held"),
        "GLD2": ("2024-04-01", 0, "ready"),
        "GMN1": ("2024-05-01", 0, "ready"),
    }
    closure_doc, end_date_doc = (
        payload["sourcedocument_data"]
        for payload in payloads(workspace.outbox().read())
    )
    assert closure_doc == {"eventDate": "2024-04-01"}
    assert [
        end_date_doc[key]
        for key in ("eventDate", "measuringPointCode", "broId", "tubeNumber")
    ] == ["2024-05-01", "P1", "GMW1", 1]
    assert [
        row["bro_id"] for row in read_exported_rows(workspace, "held_dossiers")
    ] == ["GLD1"]


def test_drafted_worklist_is_valid_input_for_start_dossiers(
    spark, given, run, workspace
):
    end_date_change = make_measuring_point_change(
        8, 5, "GMN_MeasuringPointEndDate", date="2025-07-04"
    )
    given(
        change_log=[
            *(make_measuring_point_change(n, n) for n in range(1, 6)),
            make_measuring_point_change(6, 1, bro_id="GMN0", date="2025-07-04"),
            make_measuring_point_change(7, -1),
            end_date_change,
        ],
        dossiers=[
            make_dossier("closed", closed_on=date(2024, 1, 1)),
            make_dossier("open", tube_number=2, quality_regime=None),
        ],
        wells=[make_well(owner="00123"), make_well("well-2", owner="9")],
        locations=[
            make_location(f"{n}{suffix}", f"GMW1-00{n}")
            for n in (1, 2, 3, 5)
            for suffix in "ab"
        ],
        level_series=[
            *(make_series(n, f"GMW1-00{n}") for n in range(1, 6)),
            make_series(6, "GMW1-001"),
            make_series(7, "GMW1-003", kind=1),
        ],
        readings=[
            *(make_reading(n, n, series_id=n) for n in (1, 1, 2, 4, 5, 6, 7)),
            make_reading(8, "noon"),
            make_reading(9, value=None),
        ],
    )
    assert [
        tuple(row.values())
        for row in records(run(lifecycle.draft_start_worklist, project_number=7))
    ] == [
        (
            "GMW1",
            1,
            "GMW1-001",
            ["GMN0", "GMN1"],
            123,
            7,
            2,
            utc_string_at(1),
            utc_string_at(6),
        )
    ]
    assert index_by_key(
        workspace.quarantined("unregistered_tubes"), "tube_number", "monitoring_nets"
    ) == {4: ["GMN1"]}

    (sheet_path,) = list_complete_versions(spark, workspace.path("exports/start"))
    started_df = run(lifecycle.start_dossiers, sheet=sheet_path)
    assert index_by_key(started_df, "row_no", "monitoring_nets", "project_number") == {
        0: (["GMN0", "GMN1"], "7")
    }


def test_sheet_write_back_preserves_headers_and_propagates_ids_to_locations(
    given, run, workspace, tmp_path
):
    headers = "objectIdAccountableParty,gmwBroId,tubeNumber,deliveryAccountableParty,"
    headers += "groundwaterMonitoringNets,projectNumber,Nr."
    rows = [
        "W-001,W,1.0,01,[],1, 007",
        "W-001,W,1,1,[],1,",
        "W-001,W,1,1,,1,",
        "W-001,W,one,1,[],1,",
    ]
    sheet_path = tmp_path / "overview.csv"
    sheet_path.write_text("\n".join([headers, *rows]))
    given(
        locations=[make_location()],
        upload_tasks=[make_start_task("a", None)],
        task_polls=[make_poll(1, "a", 0, "COMPLETED", "GLD5")],
    )
    result_df = run(lifecycle.note_started_dossiers, sheet=str(sheet_path))

    exported_rows = read_exported_rows(workspace, "overview_v2")
    assert [
        ",".join(exported_rows[0]),
        *(",".join(row.values()) for row in exported_rows),
    ] == [
        f"{line},{id_cell}"
        for line, id_cell in zip(
            [headers, *rows], ["broId", "GLD5", "GLD5", "", ""], strict=True
        )
    ]
    assert index_by_key(
        result_df, "row_no", "`Nr.`", "outcome", "previous_bro_id", "bro_id"
    ) == {
        0: (" 007", "overruled", "GLD1", "GLD5"),
        1: (None, "noted", "GLD1", "GLD5"),
        2: (None, "no_id", "GLD1", "GLD5"),
        3: (None, "no_id", "GLD1", "GLD5"),
    }
    assert index_by_key(
        run(delivery.location_limits), "uuid", "bro_id", "lower_limit"
    ) == {"loc-1": ("GLD5", -8.0)}


def test_multi_file_sheet_rows_are_numbered_in_file_order(spark, tmp_path):
    (tmp_path / "part-0.csv").write_text("broId\nfirst\n")
    (tmp_path / "part-1.csv").write_text("broId\nsecond\nthird\n")
    sheet_df, _ = read_sheet(spark, str(tmp_path), WORKLIST_SHEETS["duplicates"])
    assert index_by_key(sheet_df, "row_no", "bro_ids") == {
        0: "first",
        1: "second",
        2: "third",
    }


def test_written_back_id_takes_precedence_over_older_alias_column(spark, tmp_path):
    (tmp_path / "ids.csv").write_text(
        "objectIdAccountableParty,bro_id,broId\nW-001,GLD1,GLD2\n"
    )
    sheet_df, _ = read_sheet(spark, str(tmp_path / "ids.csv"), WORKLIST_SHEETS["ids"])
    assert index_by_key(sheet_df, "row_no", "bro_id") == {0: "GLD2"}


def test_snake_case_and_camel_case_exports_yield_same_typed_records(
    spark, workspace, tmp_path
):
    def to_untyped_camel_case(value: object) -> object:
        if isinstance(value, dict):
            return {
                to_camel_case(key): to_untyped_camel_case(item)
                for key, item in value.items()
            }
        return (
            list(map(to_untyped_camel_case, value))
            if isinstance(value, list)
            else f"{value}.0" if isinstance(value, int) else value
        )

    def write_export(name: str, *rows: dict) -> str:
        pq.write_table(pa.Table.from_pylist(list(rows)), tmp_path / name)
        return str(tmp_path / name)

    wells = [make_well(uuid) | {"offset": 0.5} for uuid in "abc"]
    no_cables = {"number_of_geo_ohm_cables": None, "geo_ohm_cables": []}
    invalid_tube = to_untyped_camel_case(
        make_tube(
            "c", geo_ohm_cables=[None, {"cable_number": None, "electrodes": None}]
        )
    ) | {"tubeNumber": "1.5"}
    report_df = ingest.conform_well_tables(
        spark,
        workspace.out_dir,
        wells=[
            write_export("w1", wells[0]),
            write_export(
                "w2",
                to_untyped_camel_case(wells[1]) | {"nitg_code": "stale"},
                to_untyped_camel_case(wells[2]) | {"nitgCode": None},
            ),
        ],
        tubes=[
            write_export("t1", make_tube("a"), make_tube("d", **no_cables)),
            write_export("t2", to_untyped_camel_case(make_tube("b")), invalid_tube),
        ],
    )

    assert index_by_key(
        report_df.filter("uuid = 'c'"),
        "source_table",
        "bro_id",
        "fault_paths",
        "tube_status",
    ) == {
        "wells": ("GMW1", ["nitg_code"], None),
        "tubes": (
            "GMW1",
            ["geo_ohm_cables.0", "geo_ohm_cables.1.cable_number", "tube_number"],
            None,
        ),
    }
    assert index_by_key(
        report_df.filter("uuid = 'd'"), "uuid", "number_of_geo_ohm_cables", "electrodes"
    ) == {"d": (0, [])}
    assert records(workspace.table("wells"), "uuid") == [
        make_well(uuid, datum_offset=0.5) for uuid in "ab"
    ]
    assert records(workspace.table("tubes"), "uuid")[:2] == [
        make_tube("a"),
        make_tube("b"),
    ]


def test_incoming_resistance_documents_are_parsed_or_quarantined(
    spark, workspace, tmp_path
):
    start_doc_type = "FRD_StartRegistration"
    measurement_json = """{"measurementDate": "2024-01-01", "measurementOperatorKvk": "1", "determinationProcedure": null,
        "evaluationProcedure": "x", "measurements": [{"value": "1.5", "unit": "Ohm"}, 3]}"""
    raw_docs = [
        (start_doc_type, '{"gmwBroId": "GMW1", "tubeNumber": 2}'),
        (
            start_doc_type,
            '{"gmw_bro_id": "GMW1", "tube_number": "2", "groundwater_monitoring_nets": null}',
        ),
        (
            start_doc_type,
            '{"gmwBroId": "GMW1", "tubeNumber": 1.5, "groundwaterMonitoringNets": ["GMN1", null]}',
        ),
        (start_doc_type, '{"gmwBroId": "cut off for the test'),
        ("FRD_GemMeasurement", measurement_json),
        (None, "{}"),
    ]
    rows = [
        {"n": n, "document_type": doc_type, "payload": payload}
        for n, (doc_type, payload) in enumerate(raw_docs)
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "landed")
    errors_by_doc = index_by_key(
        resistance.validate_resistance_documents(
            spark, str(tmp_path / "landed"), workspace.out_dir
        ),
        "n",
        "faults",
    )

    assert [
        [tuple(error.values()) for error in errors_by_doc[n]]
        for n in range(len(raw_docs))
    ] == [
        [],
        [],
        [("groundwater_monitoring_nets.1", "type"), ("tube_number", "type")],
        [("gmw_bro_id", "missing"), ("tube_number", "missing")],
        [
            ("determination_procedure", "null"),
            ("measurements.0.configuration", "missing"),
            ("measurements.1", "type"),
        ],
        [("document_type", "enum")],
    ]
    parsed_docs = index_by_key(
        workspace.stored(f"documents/{start_doc_type}").read(), "n", "document"
    )
    assert (
        parsed_docs[0] == parsed_docs[1]
        and parsed_docs[0]["tube_number"] == 2
        and len(parsed_docs) == 2
    )
    assert index_by_key(
        workspace.quarantined("resistance_documents"), "n", "payload"
    ) == {n: raw_docs[n][1] for n in range(2, 6)}
