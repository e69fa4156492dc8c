"""Check that different correction types for the same well are chained in order and never revert each other."""

import json

import pytest
from pyspark.sql import functions as F

from phreatic.operators.amendments import AMENDMENTS_SCHEMA, amend_tasks
from phreatic.plans.wells.constructions import (
    clear_legacy_codes,
    correct_wells_from_sheet,
    move_construction_dates,
)
from tests.rows import make_sheet_row, make_tube, make_well
from tests.support import index_by_key, payloads, records, interrupt_before_write

OLD, NEW = "2001-01-01", "2002-02-02"


@pytest.fixture
def export(given):
    """Return a function that writes the input tables for one well with a construction date change.

    The tube top position is ``registered`` in the registry and ``listed`` in the construction sheet.
    """

    def write_inputs(listed: float, registered: float = 1.5) -> None:
        measurements = {
            "filterlengte": 1.5,
            "lengte_stijgbuisdeel": 1.5,
            "maaiveldpositie": 1.5,
        }
        date_change_row = {
            "row_no": 1,
            "sheet": "move",
            "internal_id": "W-1",
            "gmw": "GMW1",
            "old_date": OLD,
            "new_date": NEW,
        }
        given(
            wells=[make_well(nitg_code="B1", well_construction_date=OLD)],
            tubes=[make_tube("t", tube_top_position=registered)],
            construction_sheet=[
                make_sheet_row(1, "B1a", positie_bovenkantbuis=listed, **measurements)
            ],
            worklists=[date_change_row],
        )

    return write_inputs


def get_task_chain(workspace) -> list[tuple]:
    """Return each live task's construction date, legacy code and tube top position, in dependency order."""
    live_tasks_df = workspace.live_tasks()
    tasks_by_predecessor = index_by_key(
        live_tasks_df, "after_task_id", "task_id", "payload"
    )
    chain, task_id = [], None
    for _ in range(live_tasks_df.count()):
        task_id, payload = tasks_by_predecessor.pop(task_id)
        document = json.loads(payload)["sourcedocument_data"]
        chain.append(
            (
                document["wellConstructionDate"],
                document["nitgCode"],
                document["monitoringTubes"][0]["tubeTopPosition"],
            )
        )
    return chain


def test_corrections_are_cumulative_and_reruns_are_idempotent(export, run, workspace):
    export(listed=2.25)
    run(move_construction_dates)
    run(correct_wells_from_sheet)
    with interrupt_before_write("outbox"):
        run(clear_legacy_codes)
    run(clear_legacy_codes)
    run(move_construction_dates)

    assert get_task_chain(workspace) == [
        (NEW, "B1", 1.5),
        (NEW, "B1", 2.25),
        (NEW, None, 2.25),
    ]
    assert workspace.outbox().read().count() == 3


def test_revised_or_retracted_correction_is_removed_from_dependent_tasks(
    export, run, workspace
):
    export(listed=2.25)
    run(correct_wells_from_sheet)
    run(clear_legacy_codes)
    export(listed=3.0)
    with interrupt_before_write("outbox_turns"):
        run(correct_wells_from_sheet)
    run(correct_wells_from_sheet)
    assert get_task_chain(workspace) == [(OLD, None, 1.5), (OLD, None, 3.0)]

    run(move_construction_dates)
    export(listed=1.5)
    run(correct_wells_from_sheet)
    assert (
        get_task_chain(workspace) == [(OLD, None, 1.5), (NEW, None, 1.5)]
        and workspace.outbox().read().count() == 6
    )


def test_correction_applied_by_registry_is_preserved_in_next_task(
    export, run, workspace
):
    export(listed=2.25)
    run(correct_wells_from_sheet)
    run(clear_legacy_codes)
    export(listed=2.25, registered=2.25)
    run(correct_wells_from_sheet)

    assert (
        get_task_chain(workspace) == [(OLD, None, 2.25)]
        and workspace.outbox().read().count() == 2
    )


def test_stale_correction_does_not_overwrite_newer_registry_value(
    export, run, workspace
):
    export(listed=2.25)
    run(correct_wells_from_sheet)
    export(listed=2.25, registered=4.0)
    run(clear_legacy_codes)

    assert get_task_chain(workspace)[-1] == (OLD, None, 4.0)


def test_amendments_change_only_target_fields_of_well_and_first_matching_tube(
    given, run, workspace
):
    wells = [
        make_well(ground_level_position=None, owner='"é"\n'),
        make_well("b", "GMW2"),
    ]
    given(
        wells=wells,
        tubes=[
            make_tube("a", geo_ohm_cables=None),
            make_tube("b"),
            make_tube("c", tube_number=2),
        ],
    )
    run(clear_legacy_codes)
    tasks_df = workspace.outbox().read()
    amendments_sql = "array((1, 'screen_length', '1.5', '1.0E-4'), (NULL, 'ground_level_position', NULL, '0.1'))"
    amendments_df = tasks_df.filter("target LIKE '%GMW1%'").select(
        "target", F.expr(amendments_sql).cast(AMENDMENTS_SCHEMA).alias("amendments")
    )

    amended_payload, unchanged_payload = (
        row["payload"] for row in records(tasks_df, "target")
    )
    amended_payload = amended_payload.replace(
        '"screenLength":1.5', '"screenLength":1.0E-4', 1
    )
    amended_payload = amended_payload.replace(
        '"groundLevelPosition":null', '"groundLevelPosition":0.1'
    )
    assert index_by_key(
        amend_tasks(tasks_df, amendments_df), "is_amended", "payload"
    ) == {True: amended_payload, False: unchanged_payload}
    assert payloads(amend_tasks(tasks_df, amendments_df.limit(0))) == payloads(tasks_df)
