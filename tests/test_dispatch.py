"""Tests for scheduling outbox tasks and identifying expired outbox folders."""

from pathlib import Path

from phreatic.plans.tasks import dispatch
from phreatic.plans.wells import constructions, events
from tests.rows import timestamp_at, make_change, make_sheet_row, task
from tests.support import read_exported_rows, index_by_key, records, write_task_statuses


def entries(*rows: tuple) -> list[dict]:
    """Build outbox entries in write order from (folder, task UUID, predecessor UUID, *superseded UUIDs) tuples."""
    return [
        {
            "entry_id": n,
            "folder": folder,
            "task_uuid": uuid,
            "after_task_uuid": predecessor_uuid,
            "supersedes": superseded_uuids,
        }
        | {"queued_at": timestamp_at(n)}
        for n, (folder, uuid, predecessor_uuid, *superseded_uuids) in enumerate(rows)
    ]


def make_task_log(**statuses: str) -> list[dict]:
    return [task(uuid, status=status) for uuid, status in statuses.items()]


def test_folder_expires_when_no_tasks_remain_to_send(given, run, workspace):
    outbox_entries = entries(
        ("één", "done", None),
        ("één", "done", None),
        ("één", "old", None),
        ("two", "revived", None),
        ("three", "new", None, "old", "old", "done", "revived", "new", None, "unknown"),
        ("three", "revived", None),
    )
    given(
        outbox_entries=outbox_entries,
        upload_tasks=make_task_log(done="UNFINISHED", old="FAILED"),
    )
    folders_df = run(dispatch.expire_sent_tasks)

    assert index_by_key(folders_df, *folders_df.columns) == {
        "één": (2, 1, 1, 0, timestamp_at(2), True),
        "two": (1, 0, 0, 1, timestamp_at(3), False),
        "three": (2, 0, 0, 2, timestamp_at(5), False),
    }
    assert read_exported_rows(workspace, "expired_folders") == [{"folder": "één"}]


def test_archiving_expired_folder_does_not_reactivate_superseded_tasks(given, run):
    outbox_entries = entries(
        ("kept", "a", None),
        ("kept", "next", "a"),
        ("gone", "b", None, "a"),
        ("gone", "c", None, "b"),
    )
    given(outbox_entries=outbox_entries, upload_tasks=make_task_log(c="COMPLETED"))
    assert index_by_key(run(dispatch.expire_sent_tasks), "folder", "due_count") == {
        "kept": 1,
        "gone": 0,
    }

    given(outbox_entries=outbox_entries[:2], upload_tasks=make_task_log(c="COMPLETED"))
    assert index_by_key(run(dispatch.expire_sent_tasks), "folder", "due_count") == {
        "kept": 1
    }
    assert index_by_key(
        run(dispatch.schedule_unsent_tasks), "task_uuid", "verdict", "wave"
    ) == {"next": ("clear", 0)}


def test_unsent_tasks_are_classified_by_dependency_chain_root(given, run, workspace):
    dependencies = [
        ("a", "done"),
        ("b", "open"),
        ("c", "b"),
        ("d", "refused"),
        ("e", ""),
        ("f", "f"),
        ("g", "f"),
    ]
    long_chain = [("long", f"t{n}", f"t{n - 1}" if n else None) for n in range(40)]
    superseded_chain = [
        ("x", "old", None),
        ("x", "behind old", "old"),
        ("x", "new", "a", "old"),
    ]
    task_log = make_task_log(
        done="COMPLETED", open="PENDING", refused="completed", old="FAILED"
    )
    given(
        outbox_entries=entries(
            *(("x", *dependency) for dependency in dependencies),
            *long_chain,
            *superseded_chain,
        ),
        upload_tasks=task_log,
    )

    assert index_by_key(
        run(dispatch.schedule_unsent_tasks), "task_uuid", "verdict", "waits_for", "wave"
    ) == {
        "a": ("clear", None, 0),
        "b": ("waiting", "open", 0),
        "c": ("waiting", "open", 1),
        "d": ("blocked", "refused", 0),
        "e": ("blocked", "", 0),
        "f": ("cycle", None, None),
        "g": ("cycle", None, None),
        "new": ("clear", None, 1),
        "behind old": ("clear", None, 2),
    } | {
        f"t{n}": ("clear", None, n) for n in range(40)
    }
    assert len(read_exported_rows(workspace, "send_list")) == 43
    assert {
        row["task_uuid"] for row in read_exported_rows(workspace, "stuck_tasks")
    } == set("defg")


def test_workspace_outbox_is_scheduled_in_dependency_order_and_sent_folders_expire(
    given, run, workspace, tmp_path
):
    changes = [make_change(n, "GMW_Removal", f"202{n}") for n in range(3)]
    for change_log in (changes[1:], changes):
        given(change_log=change_log)
        run(events.well_event_documents)
    first_id, second_id, third_id = (
        row["task_id"] for row in records(workspace.live_tasks(), "source")
    )

    statuses_path = write_task_statuses(tmp_path, {first_id: "COMPLETED"})
    schedule_df = run(
        dispatch.schedule_unsent_tasks, own_outbox=True, answers=statuses_path
    )
    assert index_by_key(schedule_df, "task_uuid", "after_task_uuid", "wave") == {
        second_id: (first_id, 0),
        third_id: (second_id, 1),
    }
    folders_df = run(dispatch.expire_sent_tasks, own_outbox=True, answers=statuses_path)
    assert index_by_key(folders_df, "folder", "expired") == {
        "version=00000001": False,
        "version=00000002": True,
    }


def test_archiving_workspace_outbox_folder_does_not_reactivate_or_requeue_tasks(
    given, run, workspace, tmp_path
):
    for ground_level in (1.0, 2.0):
        given(
            construction_sheet=[
                make_sheet_row(1, "corrected", maaiveldpositie=ground_level),
                make_sheet_row(2, "unsent"),
            ]
        )
        run(constructions.register_wells_from_sheet)
    corrected_id, unsent_id = (
        row["task_id"] for row in records(workspace.live_tasks(), "source")
    )
    run(
        dispatch.expire_sent_tasks,
        own_outbox=True,
        answers=write_task_statuses(tmp_path, {corrected_id: "COMPLETED"}),
    )

    (expired_row,) = read_exported_rows(workspace, "expired_folders")
    Path(workspace.outbox().path, expired_row["folder"]).rename(tmp_path / "archive")
    run(constructions.register_wells_from_sheet)
    assert [row["task_id"] for row in records(workspace.live_tasks())] == [unsent_id]
