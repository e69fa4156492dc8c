"""Tests for well constructions, construction corrections and well events."""

from phreatic.plans.wells import audits, constructions, events
from phreatic.schemas.documents import CONSTRUCTION
from tests.rows import (
    make_camel_case_example,
    make_change,
    make_electrode,
    make_sheet_row,
    make_tube,
    make_well,
)
from tests.support import fault_paths, index_by_key, payloads, records


def queued_documents(workspace) -> list[dict]:
    return [
        payload["sourcedocument_data"]
        for payload in payloads(workspace.outbox().read())
    ]


def test_sheet_registration_creates_one_task_per_valid_well(given, run, workspace):
    given(
        construction_sheet=[
            make_sheet_row(
                9,
                filternummer=1,
                kader_aanlevering=None,
                filterlengte=2.0,
                zandvanglengte=0.3,
            ),
            make_sheet_row(2, filternummer=2, filterlengte=0.2, zandvanglengte=0.0),
            make_sheet_row(3, "bad tube"),
            make_sheet_row(4, "bad tube", lijm=None),
            make_sheet_row(5, "bad well", maaiveld_stabiel=None),
            make_sheet_row(6, None),
        ]
    )
    run(constructions.register_wells_from_sheet, party="12345678")
    run(constructions.register_wells_from_sheet, party="12345678")

    (payload,) = payloads(workspace.outbox().read())
    document = payload["sourcedocument_data"]
    assert [
        payload[key] for key in ("bro_domain", "project_number", "request_type")
    ] == ["GMW", "1", "registration"]
    assert payload["metadata"]["requestReference"] == "B12C3"
    assert list(document) == list(make_camel_case_example(CONSTRUCTION))
    derived_fields = (
        "nitgCode",
        "owner",
        "deliveredLocation",
        "wellConstructionDate",
        "offset",
        "numberOfMonitoringTubes",
    )
    assert [document[key] for key in derived_fields] == [
        "B12C",
        "12345678",
        "155000.0 463000.25",
        "",
        0.0,
        2,
    ]
    tube_fields = (
        "tubeNumber",
        "screenLength",
        "plainTubePartLength",
        "sedimentSumpLength",
        "geoOhmCables",
    )
    tubes = [[tube[key] for key in tube_fields] for tube in document["monitoringTubes"]]
    assert tubes == [[2, 0.5, 0.5, None, None], [1, 2.0, 0.5, 0.3, None]]
    error_paths = fault_paths(workspace.quarantined("sheet_constructions"), "row_no")
    assert error_paths == {(4, "glue"), (5, "ground_level_stable"), (6, "putnaam")}


def test_rebuild_distinguishes_null_from_empty_arrays(given, run, workspace):
    given(
        wells=[
            make_well("b", nitg_code="later"),
            make_well("a", nitg_code=""),
            make_well("c", "GMW2"),
            make_well("d", None),
        ],
        tubes=[
            make_tube(
                "y", tube_number=2, geo_ohm_cables=[], number_of_geo_ohm_cables=None
            ),
            make_tube(
                "z",
                geo_ohm_cables=[{"cable_number": 4, "electrodes": None}],
                number_of_geo_ohm_cables=9,
            ),
        ],
    )
    run(constructions.rebuild_well_constructions)

    documents = index_by_key(
        workspace.stored("well_constructions").read(), "bro_id", "document"
    )
    assert documents["GMW1"]["nitg_code"] == ""
    assert [
        (t["number_of_geo_ohm_cables"], t["geo_ohm_cables"])
        for t in documents["GMW1"]["monitoring_tubes"]
    ] == [
        (9, [{"cable_number": 4, "electrodes": []}]),
        (0, None),
    ]
    assert (
        documents["GMW2"]["monitoring_tubes"],
        documents["GMW2"]["number_of_monitoring_tubes"],
    ) == ([], 0)


def test_invalid_null_at_any_depth_rejects_well_with_error_path(given, run, workspace):
    cable = {
        "cable_number": 1,
        "electrodes": [
            make_electrode(electrode_position=None),
            make_electrode(electrode_status=None),
        ],
    }
    given(
        wells=[make_well("a"), make_well("b", "GMW2", nitg_code=None)],
        tubes=[
            make_tube("deep", geo_ohm_cables=[cable, None]),
            make_tube("sound"),
            make_tube("orphan", "GMW9", glue=None),
        ],
    )
    assert run(constructions.rebuild_well_constructions).count() == 0
    assert fault_paths(workspace.quarantined("well_constructions"), "uuid") == {
        ("b", "nitg_code"),
        ("deep", "geo_ohm_cables.0.electrodes.1.electrode_status"),
        ("deep", "geo_ohm_cables.1"),
    }


def test_move_request_includes_full_construction_with_old_and_new_dates(
    given, run, workspace
):
    well_ids = [
        ("W-1-1", "GMW1"),
        ("W-11", "GMW1"),
        ("W-1", "gmw1"),
        ("W-1", "GMW2"),
        ("W-1", "GMW9"),
    ]
    move_fields = {"sheet": "move", "old_date": "2001-01-01", "new_date": "2002-02-02"}
    given(
        worklists=[
            move_fields | {"row_no": n, "internal_id": internal_id, "gmw": gmw}
            for n, (internal_id, gmw) in enumerate(well_ids)
        ],
        wells=[make_well(), make_well("b", "GMW2", vertical_datum=None)],
        tubes=[make_tube("t")],
    )
    outcomes = index_by_key(
        run(constructions.move_construction_dates, request_reference="fix"),
        "row_no",
        "outcome",
    )

    assert outcomes == {0: "ready", 3: "invalid_well", 4: "unknown_well"}
    assert fault_paths(workspace.quarantined("construction_moves"), "row_no") == {
        (3, "gmw"),
        (4, "gmw"),
    }
    (payload,) = payloads(workspace.outbox().read())
    assert (payload["request_type"], payload["project_number"]) == ("move", "5871")
    assert list(payload["metadata"].values()) == [
        "fix",
        "W-1",
        "GMW1",
        "IMBRO",
        "eigenCorrectie",
    ]
    assert payload["sourcedocument_data"] == make_camel_case_example(
        CONSTRUCTION,
        objectIdAccountableParty="W-1",
        wellConstructionDate="2002-02-02",
        dateToBeCorrected="2001-01-01",
        offset=0.0,
    )


def test_cleared_legacy_code_is_written_as_explicit_null(given, run, workspace):
    wells_with_codes = [
        make_well("a", nitg_code="007"),
        make_well("b", "GMW2", nitg_code=""),
        make_well("c", None),
    ]
    given(wells=[*wells_with_codes, make_well("d", nitg_code=None)])
    run(constructions.clear_legacy_codes)

    cleared = [
        (document["objectIdAccountableParty"], document["nitgCode"])
        for document in queued_documents(workspace)
    ]
    assert cleared == [("Correctie_007", None), ("Correctie_GMW2", None)]
    assert fault_paths(workspace.quarantined("legacy_codes"), "uuid") == {
        ("c", "bro_id")
    }


def test_well_event_includes_only_fields_for_its_event_type(given, run, workspace):
    event_fields = {
        "owner": "1",
        "ground_level_position": 2.0,
        "ground_level_positioning_method": "m",
    }
    given(
        change_log=[
            make_change(1, "GMW_GroundLevel", **event_fields),
            make_change(2, "GMW_Owner", "2024", **event_fields),
            make_change(3, "GMW_Removal", None),
            make_change(4, "GMW_Maintainer", **event_fields),
        ]
    )
    run(events.well_event_documents)

    ground_level = {"groundLevelPosition": 2.0, "groundLevelPositioningMethod": "m"}
    assert queued_documents(workspace) == [
        {
            "eventDate": "2024-01-01",
            "wellStability": "stabielNAP",
            "groundLevelStable": "nee",
        }
        | ground_level,
        {"eventDate": "2024", "owner": "1"},
    ]
    error_paths = fault_paths(workspace.quarantined("well_events"), "change_id")
    assert error_paths == {(3, "event_date"), (4, "maintenance_responsible_party")}


def test_tube_events_group_tubes_and_are_rejected_if_any_tube_is_invalid(
    given, run, workspace
):
    tube_fields = {
        "tube_top_position": 1.0,
        "tube_top_positioning_method": "m",
        "tube_status": "ok",
    }
    given(
        change_log=[
            make_change(1, "GMW_TubeStatus", tube_number=2, **tube_fields),
            make_change(2, "GMW_TubeStatus", tube_number=1, **tube_fields),
            make_change(3, "GMW_TubeStatus", None, tube_number=1, **tube_fields),
            make_change(
                4,
                "GMW_Shortening",
                tube_number=1,
                plain_tube_part_length=3.0,
                **tube_fields
            ),
            make_change(5, "GMW_Shortening", tube_number=2, **tube_fields),
        ]
    )
    run(events.tube_event_documents)

    tubes = [
        {"tubeNumber": 1, "tubeStatus": "ok"},
        {"tubeNumber": 2, "tubeStatus": "ok"},
    ]
    assert queued_documents(workspace) == [
        {"eventDate": "2024-01-01", "monitoringTubes": tubes}
    ]
    error_paths = fault_paths(workspace.quarantined("tube_events"), "change_id")
    assert error_paths == {(3, "event_date"), (5, "plain_tube_part_length")}


def test_position_is_the_only_nullable_electrode_field(given, run, workspace):
    given(
        change_log=[
            make_change(
                1,
                "GMW_ElectrodeStatus",
                electrode=make_electrode(electrode_position=None),
            ),
            make_change(2, "GMW_ElectrodeStatus", "2024-02-02"),
        ]
    )
    run(events.electrode_status_documents)

    (document,) = queued_documents(workspace)
    assert document["electrodes"][0]["electrodePosition"] is None
    assert [
        row["change_id"] for row in records(workspace.quarantined("electrode_events"))
    ] == [2]


def test_late_arriving_event_is_flagged_and_does_not_overwrite_newer_values(given, run):
    change_log = [
        make_change(1, "GMW_Owner", "2024-05-01", owner="new"),
        make_change(
            2, "GMW_Owner", "2019-01-01", owner="old", well_head_protector="pot"
        ),
        make_change(3, "GMW_Owner", "2025", owner="undated"),
    ]
    given(wells=[make_well(well_construction_date="2020-01-01")], change_log=change_log)

    flagged_df = run(events.precheck_well_events)
    assert index_by_key(
        flagged_df, "change_id", "before_construction", "out_of_order"
    ) == {2: (True, True)}
    for _ in range(2):
        state = index_by_key(
            run(events.apply_well_changes),
            "bro_id",
            "owner",
            "well_head_protector",
            "ground_level_position",
        )
        assert state == {"GMW1": ("new", "pot", 1.5)}


def test_sheet_conflicts_are_detected_against_first_row_per_well(given, run):
    given(
        construction_sheet=[
            make_sheet_row(1),
            make_sheet_row(2, putstabiliteit=""),
            make_sheet_row(3, x_coordinaat=None),
        ]
    )
    conflicts = index_by_key(
        run(audits.sheet_conflicts), "column_name", "differing_rows", "first_row_no"
    )
    assert conflicts == {
        "putstabiliteit": (1, 2),
        "x_coordinaat": (1, 3),
        "filternummer": (2, 2),
    }
