"""A small synthetic series and helpers for inspecting the level tasks that jobs queue for it."""

import json

from phreatic.plans.levels.queue import LevelQueue
from tests.rows import timestamp_at, make_location, make_reading, make_series, task
from tests.support import records

FIVE_READINGS = {
    "locations": [make_location()],
    "level_series": [make_series()],
    "readings": [make_reading(n, n * 3600, f"{n}.10") for n in range(5)],
}


def reading_ids_by_task(workspace) -> dict[str, list[int]]:
    ids_by_task = {row["task_id"]: [] for row in records(workspace.outbox().read())}
    for link in records(LevelQueue(workspace).links.read(), "pair_no"):
        ids_by_task[link["task_id"]].append(link["reading_id"])
    return ids_by_task


def live_reading_ids(workspace) -> list[list[int]]:
    ids_by_task = reading_ids_by_task(workspace)
    return sorted(
        ids_by_task[row["task_id"]] for row in records(workspace.live_tasks())
    )


def make_log_entry(workspace, reading_ids: list[int], status: str) -> dict:
    """Build the log entry that sending the live task with these readings would produce."""
    ids_by_task = reading_ids_by_task(workspace)
    (sent_task,) = (
        row
        for row in records(workspace.live_tasks())
        if ids_by_task[row["task_id"]] == reading_ids
    )
    return task(
        f"log of {sent_task['task_id']}",
        json.loads(sent_task["payload"])["sourcedocument_data"],
        status=status,
    )


def make_sent_task(
    uuid: str, observation_id: str | None, *values: float | None, **overrides: object
) -> dict:
    document = {
        "observation_id": observation_id,
        "investigatorKvk": "12345678",
        "observationType": "reguliereMeting",
        "evaluationProcedure": "expert",
        "measurementInstrumentType": "druksensor",
        "processReference": "protocol",
        "beginPosition": "2024-01-15",
        "endPosition": "2024-01-16",
        "timeValuePairs": [
            {
                "time": f"{timestamp_at(n + 3600).isoformat()}+01:00",
                "value": value,
                "statusQualityControl": "goedgekeurd",
            }
            for n, value in enumerate(values)
        ],
    }
    return task(
        uuid,
        document,
        {"quality_regime": "IMBRO/A", "deliveryAccountableParty": "87654321"},
        **overrides,
    )
