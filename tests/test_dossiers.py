"""Tests for registering and merging dossiers and backfilling their IDs into location metadata."""

import json
from datetime import date

from phreatic.plans.dossiers import lifecycle, location_ids, merging
from phreatic.sources.stored import list_complete_versions
from tests.rows import (
    timestamp_at,
    make_dossier,
    make_duplicates_row,
    make_location,
    make_poll,
    make_reading,
    make_series,
    make_start_task,
    task,
)
from tests.support import (
    read_exported_rows,
    fault_paths,
    index_by_key,
    payloads,
    records,
)


def make_start_row(
    row_no: int, monitoring_nets: str | None = "['GMN1']", object_id: str = "W-001"
) -> dict:
    return {
        "row_no": row_no,
        "sheet": "start",
        "object_id_accountable_party": object_id,
        "gmw_bro_id": "W",
        "tube_number": 1,
        "delivery_accountable_party": 42,
        "groundwater_monitoring_nets": monitoring_nets,
        "project_number": 7,
    }


def read_location_metadata(workspace) -> dict:
    return {
        row["uuid"]: json.loads(row["extra_metadata"])
        for row in records(workspace.table("locations"))
    }


def test_start_dossiers_reports_existing_registrations_unless_skipped(
    given, run, workspace
):
    rows = [
        make_start_row(1),
        make_start_row(2, "[]", "new"),
        make_start_row(3, None),
        make_start_row(4, "GMN1; GMN2"),
    ]
    given(
        worklists=rows,
        upload_tasks=[
            make_start_task("a", "GLD2", created_at=timestamp_at(1)),
            make_start_task("b", "GLD1"),
        ],
    )

    assert index_by_key(
        run(lifecycle.start_dossiers, skip_registered=True), "row_no", "monitoring_nets"
    ) == {2: []}
    (payload,) = payloads(workspace.outbox().read())
    assert (
        payload["project_number"],
        payload["metadata"]["deliveryAccountableParty"],
    ) == ("7", "42")
    assert payload["sourcedocument_data"] == {
        "objectIdAccountableParty": "new",
        "groundwaterMonitoringNets": [],
        "gmwBroId": "W",
        "tubeNumber": 1,
    }
    assert fault_paths(workspace.quarantined("start_requests"), "row_no") == {
        (4, "groundwater_monitoring_nets")
    }
    matches = index_by_key(
        run(lifecycle.start_dossiers), "earlier_bro_id", "row_no", "match_no"
    )
    assert matches == {"GLD1": (1, 0), "GLD2": (1, 1), None: (2, 0)}


def test_worklist_write_back_exports_full_sheet_under_new_name(
    given, run, workspace, tmp_path
):
    header = "objectIdAccountableParty,gmwBroId,tubeNumber,deliveryAccountableParty,groundwaterMonitoringNets"
    csv_text = f"{header},projectNumber,own note\nW-001,W,1,42,[],7,urgent\nW-001,W,1,42,,7,later\n"
    sheet_path = tmp_path / "overview.csv"
    sheet_path.write_text(csv_text)
    polls = [make_poll(1, "a", 0, "PENDING"), make_poll(2, "a", 3, None, "GLD5")]
    given(upload_tasks=[make_start_task("a", "ignored")], task_polls=polls)
    run(lifecycle.write_back_start_worklist, sheet=str(sheet_path))

    rows = read_exported_rows(workspace, "overview_v2")
    assert [(row["own note"], row["broId"]) for row in rows] == [
        ("urgent", "GLD5"),
        ("later", ""),
    ]
    assert sheet_path.read_text() == csv_text


def test_level_documents_are_queued_as_tasks_and_resistance_documents_have_no_envelope(
    given, run, workspace
):
    closed_dossier = make_dossier("GLD2", tube_number=None, closed_on=date(2024, 5, 6))
    given(
        dossiers=[
            make_dossier("GLD1"),
            closed_dossier,
            make_dossier("FRD1", bro_domain="FRD", closed_on=date(2024, 5, 6)),
        ]
    )
    run(lifecycle.dossier_lifecycle_documents)

    start, closure = payloads(workspace.outbox().read())
    assert (start["registration_type"], start["metadata"]["broId"]) == (
        "GLD_StartRegistration",
        None,
    )
    assert (closure["sourcedocument_data"], closure["metadata"]["broId"]) == (
        {"eventDate": "2024-05-06"},
        "GLD2",
    )
    assert payloads(workspace.bare_documents().read()) == [start["sourcedocument_data"]]
    assert fault_paths(workspace.quarantined("dossier_starts"), "bro_id") == {
        ("GLD2", "tube_number")
    }


def test_merge_deletes_then_reregisters_each_addition(given, run, workspace):
    metadata = {
        "requestReference": "B: from B",
        "broId": "B",
        "correctionReason": "bronhouder",
        "own": {"n": 2.0},
    }
    given(
        worklists=[
            make_duplicates_row(1, ["A", "B", "C"]),
            make_duplicates_row(2, ["A", "C"]),
            make_duplicates_row(3, "['A', 'B'"),
        ],
        dossiers=[make_dossier("B", observations=1), make_dossier("C")],
        upload_tasks=[
            task("b", {"any": [1.50]}, metadata, bro_id="B", status="FAILED"),
            task("c", bro_id="C"),
        ],
    )
    run(merging.merge_duplicate_dossiers)
    run(merging.reassign_additions)

    delete_row, register_row = records(workspace.outbox().read(), "source")
    assert (delete_row["after_task_id"], register_row["after_task_id"]) == (
        None,
        delete_row["task_id"],
    )
    delete, register = payloads(workspace.outbox().read())
    assert (delete["request_type"], delete["metadata"]) == (
        "delete",
        metadata | {"correctionReason": "eigenCorrectie"},
    )
    assert register["metadata"] == {
        "requestReference": "A: from A",
        "broId": "A",
        "own": {"n": 2.0},
    }
    assert (
        register["status"],
        register["bro_id"],
        register["sourcedocument_data"],
    ) == ("PENDING", "", {"any": [1.5]})
    assert not {"uuid", "created_at", "updated_at", "data_owner"} & set(register)
    assert sorted(
        row["broId"] for row in read_exported_rows(workspace, "retired_ids")
    ) == ["B", "C", "C"]
    assert records(workspace.stored("merge_summary").read()) == [
        {"moved": 1, "skipped": 2}
    ]
    assert fault_paths(workspace.quarantined("duplicate_lists"), "row_no") == {
        (3, "bro_ids")
    }


def test_chained_merges_never_target_a_retired_dossier(given, run, workspace):
    duplicate_groups = [["B", "C"], ["A", "B", "C"], ["X", "Y"], ["Y", "X"]]
    given(
        worklists=[
            make_duplicates_row(n, ids) for n, ids in enumerate(duplicate_groups)
        ],
        dossiers=[make_dossier(bro_id, observations=1) for bro_id in "BCXY"],
        upload_tasks=[task(bro_id, bro_id=bro_id) for bro_id in "BCXY"],
    )
    assert index_by_key(
        run(merging.merge_dossier_chains), "current_id", "target_id"
    ) == {"B": "A", "C": "A"}

    registrations = [
        payload
        for payload in payloads(workspace.outbox().read())
        if payload["request_type"] == "registration"
    ]
    assert [payload["metadata"]["broId"] for payload in registrations] == ["A", "A"]
    assert fault_paths(workspace.quarantined("merge_cycles"), "current_id") == {
        ("X", "bro_ids"),
        ("Y", "bro_ids"),
    }


def test_duplicates_export_is_valid_merge_input(spark, given, run, workspace):
    given(
        dossiers=[
            make_dossier("A", observations=1),
            make_dossier("B", observations=1, registered_at=timestamp_at(5)),
            make_dossier("C", registered_at=timestamp_at(0)),
            make_dossier("D", quality_regime="IMBRO/A"),
        ]
    )
    assert index_by_key(
        run(merging.find_duplicate_dossiers), "bro_id", "target_id"
    ) == {"A": "B", "C": "B"}

    (sheet_path,) = list_complete_versions(spark, workspace.path("exports/duplicates"))
    assert index_by_key(
        run(merging.merge_duplicate_dossiers, sheet=sheet_path),
        "current_id",
        "target_id",
    ) == {"A": "B", "C": "B"}


def test_large_duplicate_group_is_exported_as_one_list_string(given, run, workspace):
    bro_ids = [f"GLD{n:04d}" for n in range(2000)]
    given(
        dossiers=[
            make_dossier(bro_id, observations=int(bro_id == "GLD0007"))
            for bro_id in bro_ids
        ]
    )
    run(merging.find_duplicate_dossiers)

    bro_ids.insert(0, bro_ids.pop(7))
    assert read_exported_rows(workspace, "duplicates") == [
        {"row_no": "0", "bro_ids": repr(bro_ids)}
    ]


def test_backfill_writes_registered_ids_under_quality_regime_key(given, run, workspace):
    lowercase_regime = {"qualityRegime": "imbro"}
    original = make_location("a", gldIdImbro="old", gldIdImbroA="old")
    given(
        locations=[
            original,
            make_location("b"),
            {"uuid": "c", "code": "W-002", "extra_metadata": '{"bro": 3, "own": 1}'},
        ],
        upload_tasks=[
            make_start_task("1", "superseded"),
            make_start_task("2", "GLD2", "1.0"),
            make_start_task("3", None, metadata=lowercase_regime),
            make_start_task("4", "GLD4", 2, metadata=lowercase_regime),
            make_start_task("5", "GLD5", 3),
            make_start_task("6", "GLD6", status="FAILED"),
        ],
    )
    original_bro_metadata = json.loads(original["extra_metadata"])["bro"]
    for _ in range(2):
        run(location_ids.backfill_ids_by_regime)
        assert read_location_metadata(workspace) == {
            "a": {
                "bro": original_bro_metadata
                | {"gldIdImbro": "GLD2", "gldIdImbroA": None}
            },
            "b": json.loads(make_location()["extra_metadata"]),
            "c": {"bro": {"gldIdImbroA": "GLD4"}, "own": 1},
        }
    assert fault_paths(workspace.quarantined("started_dossiers"), "uuid") == {
        ("5", "code")
    }


def test_backfill_uses_last_sheet_row_per_code(given, run, workspace):
    code_id_pairs = [
        ("W-001", "GLD7"),
        ("W-001", ""),
        ("W-001", None),
        ("w-001", "GLD8"),
    ]
    rows = [
        dict(row_no=n, sheet="ids", object_id_accountable_party=code, bro_id=bro_id)
        for n, (code, bro_id) in enumerate(code_id_pairs)
    ]
    given(locations=[make_location()], worklists=rows)

    assert index_by_key(
        run(location_ids.backfill_ids_by_code), "uuid", "previous_bro_id", "bro_id"
    ) == {"loc-1": ("GLD1", "")}
    assert read_location_metadata(workspace) == {
        "loc-1": json.loads(make_location(bro_id="")["extra_metadata"])
    }
    assert fault_paths(workspace.quarantined("dossier_ids"), "row_no") == {(3, "code")}


def test_proposed_ids_export_is_valid_backfill_input(spark, given, run, workspace):
    shared_fields = {"object_id_accountable_party": "W-001"}
    given(
        locations=[
            make_location(bro_id=""),
            make_location("new", "W-002", None),
            make_location("idle", "W-003", None),
        ],
        level_series=[make_series(), make_series(2, "W-002"), make_series(3, "W-003")],
        readings=[
            make_reading(1),
            make_reading(1),
            make_reading(2, series_id=2),
            make_reading(3, series_id=3, validation_code="V"),
        ],
        dossiers=[
            make_dossier("A", **shared_fields),
            make_dossier("B", 1, **shared_fields),
            make_dossier("C", 9, closed_on=date.min, **shared_fields),
        ],
    )
    proposals = index_by_key(
        run(location_ids.propose_location_dossiers),
        "code",
        "action",
        "bro_id",
        "waiting_readings",
    )
    assert proposals == {"W-001": ("note", "B", 1), "W-002": ("start", None, 1)}

    (sheet_path,) = list_complete_versions(spark, workspace.path("exports/ids"))
    run(location_ids.backfill_ids_by_code, sheet=sheet_path)
    assert index_by_key(
        run(location_ids.propose_location_dossiers), "code", "action"
    ) == {"W-002": "start"}


def test_repointing_resolves_merge_chains_idempotently_and_skips_cycles(given, run):
    duplicate_groups = [["B", "C"], ["A", "B"], ["Z", "C"], ["X", "Y"], ["Y", "X"]]
    given(
        worklists=[
            make_duplicates_row(n, ids) for n, ids in enumerate(duplicate_groups)
        ],
        locations=[
            make_location("chain", bro_id="C"),
            make_location("cycle", bro_id="X"),
            make_location("stays", bro_id="A"),
        ],
    )
    first_run = index_by_key(
        run(location_ids.repoint_merged_locations), "uuid", "bro_id", "repointed"
    )
    assert first_run == {"chain": ("A", True), "cycle": ("X", False)}
    assert index_by_key(
        run(location_ids.repoint_merged_locations), "uuid", "repointed"
    ) == {"cycle": False}
