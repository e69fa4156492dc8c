"""Tests that each due reading is in exactly one live task across deliveries, responses and restarts in a workspace."""

import pyarrow.parquet as pq
import pytest

from phreatic.plans.levels import delivery, store
from phreatic.plans.tasks import upkeep
from phreatic.sources.stored import AppendOnlyTable
from tests.levels import (
    FIVE_READINGS,
    live_reading_ids,
    make_log_entry,
    reading_ids_by_task,
    make_sent_task,
)
from tests.rows import make_reading, utc_string_at
from tests.support import make_arrow_table, fault_paths, index_by_key, payloads, records


@pytest.fixture
def answer(run, workspace, tmp_path):
    """Return a helper that records task statuses and marks accepted readings as delivered.

    Each task is identified by the ID of its first reading.
    """

    def apply_statuses(*statuses: tuple[int, str | None]):
        task_id_by_first_reading = {
            reading_ids[0]: task_id
            for task_id, reading_ids in reading_ids_by_task(workspace).items()
        }
        rows = [
            {"task_id": task_id_by_first_reading.get(reading_id), "status": status}
            for reading_id, status in statuses
        ]
        pq.write_table(
            make_arrow_table("task_id string, status string", rows),
            tmp_path / "answers.parquet",
        )
        return run(delivery.mark_sent_chunks, answers=str(tmp_path / "answers.parquet"))

    return apply_statuses


def test_links_each_pair_once_when_interrupted_before_outbox_write(
    given, run, workspace, monkeypatch
):
    given(
        **FIVE_READINGS
        | {
            "readings": [
                make_reading(9, 0),
                make_reading(9, 0),
                make_reading(9, 0),
                make_reading(2, 10),
            ]
        }
    )
    original_add = AppendOnlyTable.add

    def interrupt_outbox_write(table, df):
        if table.path.endswith("outbox"):
            raise InterruptedError
        original_add(table, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendOnlyTable, "add", interrupt_outbox_write)
        run(delivery.deliver_level_additions, chunk_size=2)
    for _ in range(2):
        task_id_by_chunk = index_by_key(
            run(delivery.deliver_level_additions, chunk_size=2), "chunk_no", "task_id"
        )
        assert reading_ids_by_task(workspace) == {
            task_id_by_chunk[0]: [9, 9],
            task_id_by_chunk[1]: [9, 2],
        }


def test_resume_keeps_pending_chunks_and_requeues_failed_chunk_once_per_failure(
    given, run, workspace
):
    given(**FIVE_READINGS)
    run(delivery.deliver_level_additions, chunk_size=2)
    task_log = [make_log_entry(workspace, [0, 1], "COMPLETED")]

    for has_new_failure, expected_task_count in [
        (False, 3),
        (True, 4),
        (False, 4),
        (True, 5),
    ]:
        task_log += (
            [make_log_entry(workspace, [2, 3], "FAILED")] if has_new_failure else []
        )
        given(**FIVE_READINGS, upload_tasks=task_log)
        remaining_df = run(delivery.resume_level_delivery, chunk_size=2)

        assert index_by_key(remaining_df, "chunk_no", "first_reading_id") == {
            0: 2,
            1: 4,
        }
        assert workspace.outbox().read().count() == expected_task_count
        assert live_reading_ids(workspace) == [[0, 1], [2, 3], [4]]


def test_chunks_shifted_by_late_reading_supersede_pending_chunks(given, run, workspace):
    given(**FIVE_READINGS)
    run(delivery.deliver_level_additions, chunk_size=2)
    given(
        **FIVE_READINGS
        | {"readings": [*FIVE_READINGS["readings"], make_reading(7, 2 * 3600 + 1)]}
    )
    run(delivery.deliver_level_additions, chunk_size=2)

    assert live_reading_ids(workspace) == [[0, 1], [2, 7], [3, 4]]


def test_marks_accepted_readings_and_resends_unaccepted_readings(
    given, run, workspace, answer
):
    duplicate_of_accepted = make_reading(5, 3600, "1.10", validation_code="v")
    given(
        **FIVE_READINGS
        | {"readings": [*FIVE_READINGS["readings"], duplicate_of_accepted]}
    )
    run(delivery.deliver_level_additions, chunk_size=2)
    answer(
        (0, "FAILED"), (0, "UNFINISHED"), (5, "FAILED"), (3, None), (99, "COMPLETED")
    )
    pairs_df = answer((0, "FAILED"), (3, "PROCESSING"))

    assert index_by_key(
        pairs_df, "reading_id", "chunk_no", "pair_no", "task_status", "validation_code"
    ) == {
        0: (0, 0, "UNFINISHED", "V"),
        1: (0, 1, "UNFINISHED", "V"),
        5: (1, 0, "FAILED", "v"),
        2: (1, 1, "FAILED", None),
        3: (2, 0, "PROCESSING", None),
        4: (2, 1, "PROCESSING", None),
    }
    for _ in range(2):
        tasks = records(
            run(delivery.resend_failed_chunks, chunk_size=3), "run_no", "chunk_no"
        )
        assert [
            (
                row["run_no"],
                row["task_status"],
                row["first_reading_id"],
                row["supersedes"],
            )
            for row in tasks
        ] == [
            (1, "UNFINISHED", 0, []),
            (1, "FAILED", 5, []),
            (1, "PROCESSING", 3, []),
            (2, "PENDING", 5, [1, 2]),
            (2, "PENDING", 4, [2]),
        ]


def test_requeues_readings_from_purged_task(given, run, workspace):
    given(**FIVE_READINGS)
    run(delivery.deliver_level_additions, chunk_size=3)
    given(
        **FIVE_READINGS,
        upload_tasks=[
            make_log_entry(workspace, [3, 4], "PROCESSING")
            | {"log": "XML is not valid"}
        ]
    )
    run(upkeep.purge_invalid_tasks)
    run(delivery.deliver_level_additions, chunk_size=3)

    assert (
        live_reading_ids(workspace) == [[0, 1, 2], [3, 4]]
        and workspace.outbox().read().count() == 3
    )


def test_replaces_addition_once_per_set_of_revised_readings(given, run, workspace):
    modified_later = {"last_modified": utc_string_at(1)}
    rows = [
        make_reading(1, 0, "9.0", **modified_later),
        make_reading(2, 0, "1.00", **modified_later),
        make_reading(3, 1, "2.5", validation_code="V", **modified_later),
        make_reading(4, 1, None, **modified_later),
        make_reading(5, 2, "3.5", last_modified=utc_string_at(0)),
        make_reading(6, 3, "None", flag=6, detection_limit=">", **modified_later),
    ]
    tasks = [
        make_sent_task("a", "_1", 7.0),
        make_sent_task("b", "_1", 1.0, 2.0, 3.0, None),
        make_sent_task("c", "_1", 7.0, status="FAILED"),
        make_sent_task("d", "_withdrawn", 7.0),
        make_sent_task("e", "_withdrawn", 7.0, request_type="delete"),
        make_sent_task("f", None, 7.0),
    ]
    tables = FIVE_READINGS | {"upload_tasks": tasks}
    given(**tables | {"readings": rows})
    for _ in range(2):
        (request,) = records(run(store.replace_revised_additions))

    assert (request["source_uuid"], request["revised_count"]) == ("b", 2)
    assert [
        (pair["value"], pair["censoring_limitvalue"]) for pair in request["pairs"]
    ] == [
        (1.0, None),
        (2.5, None),
        (3.0, None),
        (None, 2.0),
    ]
    (payload,) = payloads(workspace.outbox().read())
    assert (
        payload["request_type"],
        payload["sourcedocument_data"]["observationId"],
    ) == ("replace", "_1")
    assert [
        payload["metadata"][key]
        for key in ("deliveryAccountableParty", "qualityRegime")
    ] == ["87654321", "IMBRO/A"]
    replaced_pairs_df = workspace.growing("replaced_pairs", "content_id", None).read()
    assert index_by_key(replaced_pairs_df, "pair_no", "reading_id") == {1: 3, 3: 6}
    assert fault_paths(workspace.quarantined("irreplaceable_additions"), "uuid") == {
        ("f", "observation_id")
    }

    given(**tables | {"readings": [*rows, make_reading(7, 1, "2.6", **modified_later)]})
    run(store.replace_revised_additions)
    assert workspace.outbox().read().count() == 2
