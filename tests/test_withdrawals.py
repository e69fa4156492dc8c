"""Tests for withdrawing additions from a dossier and replaying the log to rebuild each dossier's state."""

import json

import pytest

from phreatic.operators import additions
from phreatic.plans.dossiers import location_ids
from phreatic.plans.levels import delivery, store, withdrawal, write_back
from phreatic.plans.levels.queue import LevelQueue
from tests.levels import FIVE_READINGS, make_log_entry, make_sent_task
from tests.rows import (
    make_addition_task,
    timestamp_at,
    make_location,
    make_procedure,
    make_reading,
    make_series,
    utc_string_at,
)
from tests.support import index_by_key, payloads, records, interrupt_before_write


def make_redirect_worklist(bro_id: str) -> list[dict]:
    return [
        {
            "row_no": 1,
            "sheet": "ids",
            "object_id_accountable_party": "W-001",
            "bro_id": bro_id,
        }
    ]


OWN_ADDITION_TASK = make_addition_task("own", (0, 1.5), (10, 1.5), (20, None)) | {
    "metadata": json.dumps(
        {"quality_regime": "IMBRO/A", "deliveryAccountableParty": "87654321"}
    )
}
MISDIRECTED_TABLES = {
    "locations": [make_location(), make_location("neighbour", "X-001")],
    "level_series": [
        make_series(procedures=make_procedure(end=utc_string_at(10))),
        make_series(2, "X-001"),
    ],
    "readings": [
        *[make_reading(1, 0, validation_code="V")] * 2,
        make_reading(2, 10, validation_code="v"),
        make_reading(3, 20, "None", validation_code="V"),
        make_reading(4, 0, "9.9", validation_code="V"),
        make_reading(5, 50, series_id=2, validation_code="V"),
    ],
    "upload_tasks": [
        OWN_ADDITION_TASK,
        make_addition_task("theirs", (50, 1.5)),
        make_addition_task("failed", (0, 1.5), status="FAILED"),
    ],
    "worklists": make_redirect_worklist("GLD2"),
}


@pytest.mark.parametrize("stop", ["withdrawn_readings", "withdrawn_additions"])
def test_retry_after_interruption_withdraws_only_redirected_location_additions(
    given, run, workspace, stop
):
    given(**MISDIRECTED_TABLES)
    with interrupt_before_write(stop):
        run(withdrawal.withdraw_misdirected_additions)
    result_df = run(withdrawal.withdraw_misdirected_additions)

    assert index_by_key(
        result_df,
        "source_uuid",
        "outcome",
        "request_type",
        "reading_ids",
        "unmarked_count",
        "due_count",
    ) == {
        "own": ("withdrawn", "delete", [1, 2, 3], 2, 2),
        "theirs": ("kept", None, [], 0, 0),
    }
    validation_codes = [
        row["validation_code"]
        for row in records(workspace.table("readings"), "reading_id")
    ]
    assert validation_codes == [None, None, "v", None, "V", "V"]
    (delete_request,) = payloads(workspace.outbox().read())
    assert (delete_request["request_type"], delete_request["project_number"]) == (
        "delete",
        "7",
    )
    assert delete_request["sourcedocument_data"] == json.loads(
        OWN_ADDITION_TASK["sourcedocument_data"]
    )
    assert delete_request["metadata"] == json.loads(OWN_ADDITION_TASK["metadata"]) | {
        "broId": "GLD1",
        "correctionReason": "eigenCorrectie",
    }


def test_only_withdrawn_readings_are_matched_to_procedures(given, run, monkeypatch):
    original_due_readings = additions.due_readings
    matched_ids = set()

    def spy_due_readings(readings_df, routes_df):
        matched_ids.update(row["reading_id"] for row in records(readings_df))
        return original_due_readings(readings_df, routes_df)

    monkeypatch.setattr(additions, "due_readings", spy_due_readings)
    given(**MISDIRECTED_TABLES)

    assert index_by_key(
        run(withdrawal.withdraw_misdirected_additions), "source_uuid", "due_count"
    ) == {"own": 2, "theirs": 0}
    assert matched_ids == {1, 2, 3}


def test_rerun_preserves_delivery_marks_from_new_dossier(given, run, workspace):
    given(**MISDIRECTED_TABLES)
    run(location_ids.backfill_ids_by_code)
    run(withdrawal.withdraw_misdirected_additions)
    given(
        **MISDIRECTED_TABLES
        | {
            "upload_tasks": [
                OWN_ADDITION_TASK,
                make_addition_task("anew", (0, 1.5), bro_id="GLD2"),
            ]
        }
    )
    assert index_by_key(
        run(delivery.acknowledge_delivered_readings), "reading_id", "validation_code"
    ) == {1: "V"}

    assert index_by_key(
        run(withdrawal.withdraw_misdirected_additions), "source_uuid", "due_count"
    ) == {"own": 1}
    assert workspace.outbox().read().count() == 1


def test_cleared_delivery_mark_overrides_stale_store_value_and_is_written_back(
    given, run
):
    tables = FIVE_READINGS | {
        "upload_tasks": [OWN_ADDITION_TASK],
        "worklists": make_redirect_worklist("GLD2"),
    }
    given(**tables | {"readings": [make_reading(1)]})
    run(delivery.acknowledge_delivered_readings)
    run(write_back.export_mark_posts)
    run(withdrawal.withdraw_misdirected_additions)

    given(**tables | {"readings": [make_reading(1, validation_code="V")]})
    assert index_by_key(run(delivery.assign_procedures), "reading_id", "bro_id") == {
        1: "GLD2"
    }
    assert index_by_key(
        run(write_back.export_mark_posts), "post_no", "validation_code"
    ) == {0: "V", 1: None}


def test_withdrawn_chunk_is_redelivered_even_to_original_dossier(given, run, workspace):
    given(**FIVE_READINGS)
    first_delivery_df = run(delivery.deliver_level_additions)
    task_log = [make_log_entry(workspace, [0, 1, 2, 3, 4], "COMPLETED")]
    LevelQueue(workspace).note_answers(
        first_delivery_df.selectExpr("task_id", "'COMPLETED' AS status"), mark_all=True
    )
    for bro_id in ("GLD2", "GLD1"):
        given(
            **FIVE_READINGS,
            upload_tasks=task_log,
            worklists=make_redirect_worklist(bro_id)
        )
        run(withdrawal.withdraw_misdirected_additions)

    assert index_by_key(
        run(delivery.resume_level_delivery), "bro_id", "pair_count"
    ) == {"GLD1": 5}
    assert sorted(
        payload["request_type"] for payload in payloads(workspace.live_tasks())
    ) == ["delete", "registration"]
    assert workspace.live_tasks().join(first_delivery_df, "task_id").isEmpty()


def test_replay_keeps_latest_request_per_observation_and_applies_later_deletes(
    given, run
):
    task_log = [
        make_sent_task("a", "_1", 1.0, 1.0, 1.0),
        make_sent_task("b", "_1", 2.0, None, request_type="replace"),
        make_sent_task("c", "_1", 7.0, status="FAILED"),
        make_sent_task("d", "_1", 7.0, request_type="Replace"),
        make_sent_task("e", "_2", 3.0, created_at=timestamp_at(-1)),
        make_sent_task("f", "_2", 7.0, bro_id=""),
        make_addition_task("g", (5, 4.0), (5, 5.0)),
        make_addition_task("h", (6, 6.0)),
        make_sent_task("i", "", 7.0, request_type="delete"),
    ]
    expected = {
        timestamp_at(0): (2.0, "b", 2),
        timestamp_at(1): (None, "b", 1),
        timestamp_at(5): (5.0, "g", 1),
        timestamp_at(6): (6.0, "h", 1),
    }
    given(upload_tasks=task_log)
    assert (
        index_by_key(
            run(store.replay_dossier_series),
            "instant",
            "value",
            "source_uuid",
            "observation_count",
        )
        == expected
    )

    given(upload_tasks=[*task_log, make_sent_task("j", "_1", request_type="delete")])
    assert index_by_key(run(store.replay_dossier_series), "instant", "value") == {
        timestamp_at(0): 3.0,
        timestamp_at(5): 5.0,
        timestamp_at(6): 6.0,
    }
