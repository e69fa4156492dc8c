"""Tests that incremental runs process only new data and skip the link files and documents of finalized deliveries."""

from pathlib import Path

import pytest

from phreatic.operators import deliveries
from phreatic.plans.levels import delivery
from phreatic.plans.levels.queue import LevelQueue
from tests.levels import FIVE_READINGS, live_reading_ids, make_log_entry
from tests.rows import make_addition_task, make_reading, task
from tests.support import index_by_key, corrupted_files

SECONDS_PER_DAY = 86_400


@pytest.fixture
def acknowledge(run, monkeypatch):
    """Run the acknowledgement job and return the IDs of the readings it marked and the tasks whose documents it parsed."""
    original_unpack_pairs = deliveries.unpack_pairs
    parsed_task_ids = []

    def spy_unpack_pairs(tasks_df, *args, **kwargs):
        parsed_task_ids[:] = (row.uuid for row in tasks_df.select("uuid").collect())
        return original_unpack_pairs(tasks_df, *args, **kwargs)

    monkeypatch.setattr(deliveries, "unpack_pairs", spy_unpack_pairs)
    return lambda: (
        set(
            index_by_key(
                run(delivery.acknowledge_delivered_readings), "reading_id", "time"
            )
        ),
        set(parsed_task_ids),
    )


def test_incremental_run_skips_link_files_of_accepted_runs(given, run, workspace):
    rows = [make_reading(n, n * SECONDS_PER_DAY) for n in range(5)]
    task_log = []
    for n, status in enumerate(["COMPLETED", "UNFINISHED", "COMPLETED", "FAILED"]):
        given(**FIVE_READINGS | {"readings": rows[: n + 1]}, upload_tasks=task_log)
        run(delivery.resume_level_delivery)
        task_log.append(make_log_entry(workspace, [n], status))

    given(**FIVE_READINGS | {"readings": rows}, upload_tasks=task_log)
    with corrupted_files(*sorted(Path(LevelQueue(workspace).links.path).iterdir())[:3]):
        assert index_by_key(
            run(delivery.resume_level_delivery), "first_reading_id", "last_reading_id"
        ) == {3: 4}
    assert live_reading_ids(workspace) == [[0], [1], [2], [3, 4]]


def test_incremental_run_parses_only_new_documents_or_those_spanning_unacknowledged_readings(
    given, acknowledge
):
    rows = [make_reading(n, n * SECONDS_PER_DAY) for n in range(12)]
    task_log = [
        make_addition_task(
            task_id, *((n * SECONDS_PER_DAY, 1.5) for n in range(3 * k, 3 * k + 3))
        )
        for k, task_id in enumerate("abcd")
    ]
    other_tasks = [
        task("broken", "{"),
        make_addition_task("elsewhere", (4 * SECONDS_PER_DAY, 1.5), bro_id="GLD2"),
    ]
    processing_task = task_log[2] | {"status": "PROCESSING"}
    given(
        **FIVE_READINGS | {"readings": rows[:4] + rows[5:9]},
        upload_tasks=[*task_log[:2], processing_task, *other_tasks],
    )
    assert acknowledge() == ({0, 1, 2, 3, 5}, {"a", "b", "c", "broken", "elsewhere"})
    assert acknowledge() == (set(), set())

    given(**FIVE_READINGS | {"readings": rows}, upload_tasks=[*task_log, *other_tasks])
    assert acknowledge() == ({4, 6, 7, 8, 9, 10, 11}, {"b", "c", "d"})

    updated_task = make_addition_task("a", (20 * SECONDS_PER_DAY, 1.5))
    given(
        **FIVE_READINGS | {"readings": [*rows, make_reading(20, 20 * SECONDS_PER_DAY)]},
        upload_tasks=[updated_task, *task_log[1:]],
    )
    assert acknowledge() == ({20}, {"a"})
