"""Tests for delivery log maintenance and reporting."""

import json

import pytest

from phreatic.operators import task_reports
from phreatic.operators.task_log import (
    ALREADY_DELIVERED_ERROR,
    BEFORE_CONSTRUCTION_ERROR,
    OUT_OF_ORDER_ERROR,
)
from phreatic.plans.levels import delivery
from phreatic.plans.tasks import reports, upkeep
from tests.rows import (
    NOON,
    make_addition_task,
    timestamp_at,
    make_change,
    make_location,
    make_poll,
    make_reading,
    make_series,
    task,
)
from tests.support import (
    read_exported_rows,
    fault_paths,
    index_by_key,
    records,
    interrupt_before_write,
    table,
)


def make_failed_task(uuid: str, *errors: str, status: str = "FAILED") -> dict:
    return task(
        uuid,
        {"eventDate": "2001-01-01", "own": 1},
        status=status,
        bro_errors=repr(list(errors)),
        log="no",
    )


def test_repairs_are_independent_and_idempotent(given, run, workspace):
    date_error = f"2001-01-01 {BEFORE_CONSTRUCTION_ERROR} 2002-02-02 (2003-03-03)"
    tasks = [
        make_failed_task(
            "all", OUT_OF_ORDER_ERROR, date_error, ALREADY_DELIVERED_ERROR
        ),
        make_failed_task("order", OUT_OF_ORDER_ERROR),
        make_failed_task("x one date", f"{BEFORE_CONSTRUCTION_ERROR} 2002-02-02"),
        make_failed_task("y other case", OUT_OF_ORDER_ERROR.upper()),
        make_failed_task("z not failed", ALREADY_DELIVERED_ERROR, status="PENDING"),
    ]
    given(upload_tasks=tasks)
    run(upkeep.repair_failed_tasks)

    all_errors_task, out_of_order_task, *unchanged_tasks = first_run_tasks = records(
        workspace.table("upload_tasks"), "uuid"
    )
    repaired_columns = ("status", "progress", "log", "request_type")
    assert [all_errors_task[column] for column in repaired_columns] == [
        "COMPLETED",
        100,
        "",
        "insert",
    ]
    assert json.loads(all_errors_task["sourcedocument_data"]) == {
        "eventDate": "2002-02-02",
        "own": 1,
    }
    assert (
        out_of_order_task["status"],
        json.loads(out_of_order_task["metadata"])["correctionReason"],
    ) == ("FAILED", "eigenCorrectie")
    assert unchanged_tasks == records(
        table(workspace.spark, "upload_tasks", tasks[2:]), "uuid"
    )
    run(upkeep.repair_failed_tasks)
    assert records(workspace.table("upload_tasks"), "uuid") == first_run_tasks


def test_purge_requires_exact_status_and_log_match(given, run, workspace):
    logs = {"stuck": "XML is not valid", "dot": "XML is not valid.", "silent": None}
    given(
        upload_tasks=[
            *(task(uuid, status="PROCESSING", log=log) for uuid, log in logs.items()),
            task("failed", status="FAILED", log=logs["stuck"]),
        ]
    )
    run(upkeep.purge_invalid_tasks)
    assert read_exported_rows(workspace, "purged_tasks") == [{"uuid": "stuck"}]

    run(upkeep.purge_invalid_tasks)
    assert read_exported_rows(workspace, "purged_tasks") == []
    assert set(index_by_key(workspace.table("upload_tasks"), "uuid", "metadata")) == {
        "dot",
        "silent",
        "failed",
    }


def test_newer_exports_update_log_without_restoring_purged_tasks(given, run, workspace):
    tables = {
        "locations": [make_location()],
        "level_series": [make_series()],
        "readings": [make_reading(n, n) for n in range(3)],
    }
    stuck_task = make_addition_task(
        "stuck", (2, 1.5), status="PROCESSING", log="XML is not valid"
    )
    repairable_task = make_failed_task("mendable", ALREADY_DELIVERED_ERROR)
    given(**tables, upload_tasks=[stuck_task, repairable_task])
    run(upkeep.repair_failed_tasks)
    run(upkeep.purge_invalid_tasks)

    newer_export = [
        stuck_task | {"status": "COMPLETED"},
        stuck_task | {"uuid": "next"},
        repairable_task,
        make_addition_task("new", (0, 1.5), (1, 1.5)),
    ]
    given(**tables, upload_tasks=newer_export)
    assert set(
        index_by_key(
            run(delivery.acknowledge_delivered_readings), "reading_id", "value"
        )
    ) == {0, 1}
    assert index_by_key(run(upkeep.purge_invalid_tasks), "uuid", "status") == {
        "mendable": "COMPLETED",
        "new": "COMPLETED",
    }
    assert read_exported_rows(workspace, "purged_tasks") == [{"uuid": "next"}]


def test_interrupted_purge_does_not_lose_tasks(given, run, workspace):
    given(
        upload_tasks=[
            task("stuck", status="PROCESSING", log="XML is not valid"),
            task("sound"),
        ]
    )
    with interrupt_before_write("tombstones"):
        run(upkeep.purge_invalid_tasks)

    assert workspace.table("upload_tasks").count() == 2
    assert index_by_key(run(upkeep.purge_invalid_tasks), "uuid", "status") == {
        "sound": "COMPLETED"
    }


def test_exported_payloads_embed_document_and_normalize_metadata(given, run, workspace):
    metadata = {
        "request_reference": "één",
        "qualityRegime": "IMBRO",
        "broId": None,
        "bro_id": "loses",
        "own": 1,
    }
    given(
        upload_tasks=[
            task("a", '{\n"n": 1.50}', metadata),
            task("b", "[1]"),
            task("c", bro_domain="gld"),
        ]
    )
    run(upkeep.export_task_outbox)

    exported = index_by_key(run(upkeep.export_task_outbox), "uuid", "payload")
    assert '"n": 1.50' in exported["a"]
    assert list(json.loads(exported["a"])["metadata"].values()) == [
        "één",
        None,
        None,
        "IMBRO",
        None,
    ]
    assert json.loads(exported["b"])["sourcedocument_data"] == {}
    assert fault_paths(workspace.quarantined("task_envelopes"), "uuid") == {
        ("c", "bro_domain")
    }
    (file_path,) = workspace.outbox("replay").read().inputFiles()
    assert "bro_domain=GLD/registration_type=GLD_Addition" in file_path


def test_totals_count_null_dossier_ids_as_one_dossier(given, run):
    pair_counts = [
        ("GLD1", 5),
        ("GLD1", "2.0"),
        (None, 1.5),
        (None, None),
        ("", "many"),
    ]
    given(
        upload_tasks=[
            task(str(n), {"timeValuePairsCount": count}, bro_id=bro_id)
            for n, (bro_id, count) in enumerate(pair_counts)
        ]
    )
    assert records(run(reports.delivered_totals)) == [
        {"task_count": 5, "pair_total": 7, "dossier_count": 3}
    ]
    given()
    assert records(run(reports.delivered_totals)) == [
        {"task_count": 0, "pair_total": 0, "dossier_count": 0}
    ]


def test_task_outcomes_ignore_polls_after_timeout(given, run):
    on_time_polls = [
        make_poll(1, "a", 0, "PENDING"),
        make_poll(2, "a", 45, "COMPLETED", "GLD1"),
        make_poll(3, "a", 45, "FAILED", "GLD2"),
    ]
    timed_out_polls = [
        make_poll(6, "b", 0, "PROCESSING"),
        make_poll(5, "b", 9, None),
        make_poll(4, "b", 45.001, "COMPLETED", "GLD3"),
    ]
    given(
        task_polls=[
            *on_time_polls * 2,
            *timed_out_polls,
            make_poll(7, "c", 0, None, ""),
        ]
    )
    assert index_by_key(
        run(reports.task_outcomes),
        "task_uuid",
        "poll_count",
        "completed_at",
        "final_status",
        "bro_id",
    ) == {
        "a": (3, timestamp_at(45), "COMPLETED", "GLD1"),
        "b": (2, None, "PROCESSING", None),
        "c": (1, None, "PENDING", ""),
    }


def test_reconciliation_reports_mismatches_between_latest_poll_and_log(given, run):
    logged_statuses = {
        "agreed": "COMPLETED",
        "missed": "COMPLETED",
        "open": "PENDING",
        "changed": "FAILED",
        "unasked": "FAILED",
    }
    polled_statuses = {
        "agreed": "COMPLETED",
        "missed": "PROCESSING",
        "open": None,
        "changed": "COMPLETED",
        "deleted": "PENDING",
    }
    given(
        upload_tasks=[
            task(uuid, status=status) for uuid, status in logged_statuses.items()
        ],
        task_polls=[
            make_poll(n, uuid, 0, status)
            for n, (uuid, status) in enumerate(polled_statuses.items())
        ],
    )
    assert index_by_key(run(reports.reconcile_task_polls), "uuid", "finding") == {
        "missed": "outcome_missed",
        "open": "still_open",
        "changed": "outcome_changed",
        "unasked": "never_polled",
        "deleted": "not_in_log",
    }


def test_event_is_delivered_if_any_attempt_succeeds(given, run):
    def make_attempt(uuid: str, event_date: str, status: str) -> dict:
        return task(
            uuid,
            {"event_date": event_date},
            {"broId": "GMW1"},
            registration_type="GMW_Owner",
            status=status,
        )

    given(
        change_log=[
            make_change(n, "GMW_Owner", event_date)
            for n, event_date in enumerate(["2020", "2020", "2021", "2022"])
        ],
        upload_tasks=[
            make_attempt("a", "2020", "COMPLETED"),
            make_attempt("b", "2020", "FAILED"),
            make_attempt("c", "2021", "FAILED"),
            make_attempt("d", "2022", "COMPLETED") | {"request_type": "delete"},
        ],
    )
    states = index_by_key(
        run(reports.track_event_deliveries), "event_date", "state", "attempts"
    )
    assert states == {
        "2020": ("delivered", 2),
        "2021": ("failed", 1),
        "2022": ("not_sent", 0),
    }


def test_failure_patterns_share_a_rank_when_tied(given, run):
    tasks = [
        make_failed_task("a", "line 1", "line 22"),
        make_failed_task("b", "line 3", "late"),
        make_failed_task("c", "late"),
        make_failed_task("d"),
    ]
    given(upload_tasks=tasks)
    causes = index_by_key(
        run(reports.task_failure_causes), "pattern", "task_count", "cause_rank"
    )
    assert causes == {"line #": (2, 1), "late": (2, 1), "(none)": (1, 3)}


def test_stored_and_merged_sketches_estimate_distinct_counts_within_five_percent(
    spark, given, run, workspace
):
    def make_additions(
        owner: str | None, year: int, dossier_numbers: range
    ) -> list[dict]:
        created_at = NOON.replace(year)
        return [
            task(
                f"{owner}{year}-{n}",
                data_owner=owner,
                created_at=created_at,
                bro_id=f"GLD{n}",
            )
            for n in dossier_numbers
        ]

    initial_tasks = (
        make_additions("a", 2020, range(6000))
        + make_additions("a", 2021, range(3000, 9000))
        + make_additions("b", 2020, range(3))
    )
    given(
        upload_tasks=[
            *initial_tasks,
            *make_additions(None, 2020, range(-50, 0)),
            task("blank", data_owner="b", bro_id=""),
        ]
    )
    estimates = {
        tuple(row[:3]): row.dossier_estimate
        for row in run(reports.approx_delivered_dossiers).collect()
    }
    exact_counts = {
        ("a", 2020, 6000): 6000,
        ("a", 2021, 6000): 6000,
        ("a", None, 12_000): 9000,
        (None, None, 12_003): 9000,
    }
    assert estimates == pytest.approx(
        exact_counts | {("b", 2020, 3): 3, ("b", None, 3): 3}, rel=0.05
    )

    new_sketches_df = task_reports.dossier_sketches(
        table(spark, "upload_tasks", make_additions("a", 2021, range(8000, 12_000)))
    )
    merged_df = task_reports.merge_sketches(
        workspace.stored("dossier_sketches").read().union(new_sketches_df)
    )
    assert merged_df.filter(
        "data_owner IS NULL"
    ).first().dossier_estimate == pytest.approx(12_000, rel=0.05)
