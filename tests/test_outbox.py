"""Tests that the outbox keeps one live task per work item, in the order the registry requires."""

import json

import pytest
from pyspark.sql import functions as F

from phreatic.plans.dossiers import lifecycle, merging
from phreatic.plans.levels import store
from phreatic.plans.tasks import upkeep
from phreatic.plans.wells import constructions, events
from phreatic.sources.outbox import Outbox
from tests.levels import FIVE_READINGS, make_sent_task
from tests.rows import (
    make_change,
    make_dossier,
    make_duplicates_row,
    make_electrode,
    make_reading,
    make_sheet_row,
    task,
    make_tube,
    utc_string_at,
    make_well,
)
from tests.support import (
    fault_paths,
    index_by_key,
    payloads,
    records,
    interrupt_before_write,
)


@pytest.fixture
def outbox(spark, tmp_path):
    return Outbox(spark, str(tmp_path / "outbox"), "payload string")


@pytest.fixture
def offer(spark, outbox):
    """Return a helper that queues ``target:content`` tasks and returns the sorted payloads of all live tasks."""

    def queue_tasks(
        *tasks: str, work: str = "correct", **queue_options: object
    ) -> list[str]:
        payloads_df = spark.range(1).select(
            F.explode(F.lit(list(tasks)).cast("array<string>")).alias("payload")
        )
        tasks_df = payloads_df.selectExpr(
            "*", f"'{work}' || payload AS task_id", "left(payload, 1) AS target"
        )
        outbox.queue(tasks_df, work, **queue_options)
        return sorted(row["payload"] for row in records(outbox.live()))

    return queue_tasks


def make_owner_change(
    change_id: int, event_date: str | None, **overrides: object
) -> dict:
    return make_change(change_id, "GMW_Owner", event_date, owner="1") | overrides


def get_task_chain(workspace) -> list[tuple[str, str]]:
    """Return the event type and date of each live task, in dependency order."""
    tasks_by_predecessor = index_by_key(
        workspace.live_tasks(), "after_task_id", "task_id", "payload"
    )
    chain, task_id = [], None
    while tasks_by_predecessor:
        task_id, payload = tasks_by_predecessor.pop(task_id)
        body = json.loads(payload)
        chain.append(
            (
                body["registration_type"].removeprefix("GMW_"),
                body["sourcedocument_data"]["eventDate"],
            )
        )
    return chain


def test_only_latest_revision_is_live_and_reverted_content_is_requeued(outbox, offer):
    for content in "AABAA":
        assert offer(f"x:{content}", "y:A") == [f"x:{content}", "y:A"]

    first, second, third = records(outbox.read().filter("target = 'x'"), "revision")
    assert [row["supersedes"] for row in (first, second, third)] == [
        None,
        [first["task_id"]],
        [second["task_id"]],
    ]
    assert third["task_id"] != first["task_id"] and outbox.read().count() == 4


def test_retracts_task_only_if_target_was_reviewed(spark, offer):
    offer("x:A", "y:A", "z:A")
    assert offer("x:other", work="move") == ["x:A", "x:other", "y:A", "z:A"]
    assert offer("x:A", reviewed=spark.sql("SELECT 'y' AS target")) == [
        "x:A",
        "x:other",
        "z:A",
    ]
    assert offer("y:A", complete=True) == ["x:other", "y:A"]


def test_target_with_multiple_tasks_recovers_from_interrupted_revision(offer, outbox):
    offer("x:A", "x:B", "x:C", "x:D")
    with interrupt_before_write("outbox"):
        offer("x:D", "x:E")

    assert offer("x:D", "x:E") == ["x:D", "x:E"]
    assert offer("x:E") == ["x:E"] and outbox.read().count() == 5


def test_new_revision_supersedes_request_and_revert_retracts_it(given, run, workspace):
    for value, expected_values in [
        ("2.0", [2.0]),
        ("3.0", [3.0]),
        ("2.0", [2.0]),
        ("1.0", []),
    ]:
        revised_readings = [make_reading(1, 0, value, last_modified=utc_string_at(1))]
        given(
            **FIVE_READINGS | {"readings": revised_readings},
            upload_tasks=[make_sent_task("a", "_1", 1.0)],
        )
        run(store.replace_revised_additions)

        requests = payloads(workspace.live_tasks())
        assert [
            request["sourcedocument_data"]["timeValuePairs"][0]["value"]
            for request in requests
        ] == expected_values
    assert workspace.outbox().read().count() == 3


def test_keeps_one_live_correction_per_well_from_latest_matching_sheet(
    given, run, workspace
):
    tube_measurements = {
        "positie_bovenkantbuis": 1.5,
        "filterlengte": 1.5,
        "lengte_stijgbuisdeel": 1.5,
    }
    for name, ground_level, expected_levels in [
        ("B1a", 2.0, [2.0]),
        ("B1a", 3.0, [3.0]),
        ("other", 9.0, [3.0]),
        ("B1a", 1.5, []),
    ]:
        sheet_rows = [
            make_sheet_row(1, name, maaiveldpositie=ground_level, **tube_measurements)
        ]
        given(
            wells=[make_well(nitg_code="B1")],
            tubes=[make_tube("t")],
            construction_sheet=sheet_rows,
        )
        run(constructions.correct_wells_from_sheet)

        assert [
            body["sourcedocument_data"]["groundLevelPosition"]
            for body in payloads(workspace.live_tasks())
        ] == expected_levels


def test_changing_merge_target_keeps_one_delete_before_one_registration(
    given, run, workspace
):
    for target in ("GLD2", "GLD3", "GLD2"):
        merge_row = make_duplicates_row(1, [target, "GLD1"])
        given(
            worklists=[merge_row],
            dossiers=[make_dossier("GLD1", 1)],
            upload_tasks=[task("a")],
        )
        run(merging.reassign_additions)

    delete_task, registration_task = records(workspace.live_tasks(), "source")
    assert (delete_task["revision"], registration_task["after_task_id"]) == (
        2,
        delete_task["task_id"],
    )
    assert json.loads(registration_task["payload"])["metadata"]["broId"] == "GLD2"


def test_new_sheet_supersedes_start_registrations_only_for_listed_tubes(
    given, run, workspace
):
    for tube_number, networks in [(1, "['old']"), (2, "['other']"), (1, "['new']")]:
        start_fields = {
            "gmw_bro_id": "GMW1",
            "tube_number": tube_number,
            "groundwater_monitoring_nets": networks,
        }
        given(worklists=[{"row_no": 1, "sheet": "start"} | start_fields])
        run(lifecycle.start_dossiers)

    documents = [
        body["sourcedocument_data"] for body in payloads(workspace.live_tasks())
    ]
    assert sorted(document["groundwaterMonitoringNets"] for document in documents) == [
        ["new"],
        ["other"],
    ]


def test_replay_outbox_stays_in_sync_with_task_log(given, run):
    given(upload_tasks=[task("same"), task("repaired"), task("gone")])
    run(upkeep.export_task_outbox)
    given(upload_tasks=[task("same"), task("repaired", request_type="insert")])

    replayed = index_by_key(run(upkeep.export_task_outbox), "uuid", "request_type")
    assert replayed == {"same": "registration", "repaired": "insert"}


def test_event_dependencies_follow_date_order_across_jobs_and_late_arrivals(
    given, run, workspace
):
    changes = [
        make_owner_change(1, "2022"),
        make_owner_change(2, "2020-05"),
        make_change(3, "GMW_ElectrodeStatus", "2021", electrode=make_electrode()),
    ]
    given(change_log=changes)
    run(events.well_event_documents)
    run(events.electrode_status_documents)
    assert get_task_chain(workspace) == [
        ("Owner", "2020-05"),
        ("ElectrodeStatus", "2021"),
        ("Owner", "2022"),
    ]

    given(
        change_log=[
            make_owner_change(1, "2019"),
            *changes[1:],
            make_owner_change(4, "2020-06-01"),
        ]
    )
    run(events.well_event_documents)
    assert [event_date for _, event_date in get_task_chain(workspace)] == [
        "2019",
        "2020-05",
        "2020-06-01",
        "2021",
    ]
    run(events.deliver_well_events_in_order)
    assert (
        len(get_task_chain(workspace)) == 4 and workspace.outbox().read().count() == 5
    )


def test_corrects_event_dates_and_skips_registered_events(given, run, workspace):
    status_fields = {"tube_status": "gebruiksklaar"}
    changes = [
        make_owner_change(1, "2023-01-01"),
        make_owner_change(2, "2001"),
        make_change(4, "GMW_TubeStatus", "2000", tube_number=1, **status_fields),
        make_change(3, "GMW_TubeStatus", "2000", tube_number=2, **status_fields),
        make_owner_change(5, "2022"),
        make_owner_change(6, "2022-02-30"),
        make_owner_change(7, "2023-01-01", owner=None),
        make_owner_change(8, "2023-01"),
    ]
    owner_task_fields = {"registration_type": "GMW_Owner", "bro_id": "GMW1"}
    task_log = [
        task("a", {"event_date": "2022-01"}, **owner_task_fields),
        task("b", {"eventDate": "2030"}, status="FAILED", **owner_task_fields),
    ]
    given(
        change_log=changes,
        wells=[make_well(well_construction_date="2010-10-10")],
        upload_tasks=task_log,
    )
    with interrupt_before_write("outbox"):
        run(events.deliver_well_events_in_order)

    for _ in range(2):
        ordered_events_df = run(events.deliver_well_events_in_order, party="12345678")
        assert index_by_key(
            ordered_events_df,
            "change_id",
            "event_date",
            "send_no",
            "after_change_id",
            "correction_reason",
        ) == {
            3: ("2010-10-10", 0, None, "eigenCorrectie"),
            2: ("2010-10-10", 1, 3, "eigenCorrectie"),
            1: ("2023-01-01", 2, 2, None),
            8: ("2023-01", 3, 1, None),
        }
    assert [event_type for event_type, _ in get_task_chain(workspace)] == [
        "TubeStatus",
        "Owner",
        "Owner",
        "Owner",
    ]
    tube_status_payload, *_ = queued_payloads = payloads(workspace.outbox().read())
    assert (len(queued_payloads), tube_status_payload["request_type"]) == (4, "insert")
    assert len(tube_status_payload["sourcedocument_data"]["monitoringTubes"]) == 2
    assert fault_paths(workspace.quarantined("ordered_events"), "change_id") == {
        (6, "event_date"),
        (7, "owner"),
    }
