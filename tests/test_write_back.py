"""Tests for the requests that write new dossier ids and marks back to the series store. All URLs are fictitious."""

import json

from phreatic.operators import store_requests
from phreatic.plans.dossiers import location_ids
from phreatic.plans.levels import delivery, write_back
from tests.rows import (
    make_addition_task,
    make_location,
    make_reading,
    make_series,
    make_start_task,
    utc_string_at,
)
from tests.support import (
    assert_same_rows,
    read_exported_rows,
    index_by_key,
    records,
    interrupt_before_write,
    table,
    write_task_statuses,
)

SERIES = make_series() | {"url": "https://store.invalid/series/1/"}


def make_ids_row(code: str, bro_id: str) -> dict:
    return {
        "row_no": len(code),
        "sheet": "ids",
        "object_id_accountable_party": code,
        "bro_id": bro_id,
    }


def test_merges_changes_into_one_patch_per_location_and_preserves_other_metadata(
    given, run, workspace
):
    changed_location = make_location(own={"één": [1.50, None]}) | {
        "url": "https://store.invalid/locations/1/"
    }
    locations = [
        changed_location,
        make_location("same", "S"),
        make_location("blank", "BB", None),
        {"uuid": "bare", "code": "W-002"},
    ]
    worklist_rows = [
        make_ids_row("W-001", "GLD2"),
        make_ids_row("S", "GLD1"),
        make_ids_row("BB", ""),
    ]
    given(
        locations=locations,
        worklists=worklist_rows,
        upload_tasks=[make_start_task("a", "GLD3"), make_start_task("b", None, 2)],
    )
    run(location_ids.backfill_ids_by_regime)
    run(location_ids.backfill_ids_by_code)
    patches = run(write_back.export_location_patches)

    assert index_by_key(patches, "uuid", "changed_keys", "bro_id", "gld_id_imbro") == {
        "loc-1": (["broid_gld_imbro", "gldIdImbro"], "GLD2", "GLD3"),
        "blank": (["broid_gld_imbro"], "", None),
        "bare": (["gldIdImbro"], None, None),
    }
    (request,) = (
        row
        for row in read_exported_rows(workspace, "location_patches")
        if row["url"] == changed_location["url"]
    )
    expected_bro = json.loads(changed_location["extra_metadata"])["bro"] | {
        "broid_gld_imbro": "GLD2",
        "gldIdImbro": "GLD3",
    }
    assert (request["method"], json.loads(request["payload"])) == (
        "PATCH",
        {"extra_metadata": {"bro": expected_bro}},
    )


def test_pending_patch_reflects_changes_not_yet_applied_to_store(
    spark, workspace, tmp_path
):
    def queue_and_get_pending(
        bro_id: str, confirmed: str | None = None
    ) -> dict[str, str]:
        exported_df, updated_df = (
            table(spark, "locations", [make_location(bro_id=dossier_id)])
            for dossier_id in ("GLD1", bro_id)
        )
        write_back.queue_location_patches(workspace, exported_df, updated_df, confirmed)
        payloads = {
            row["task_id"]: json.loads(row["payload"])
            for row in read_exported_rows(workspace, "location_patches")
        }
        return {
            task_id: payload["extra_metadata"]["bro"]["broid_gld_imbro"]
            for task_id, payload in payloads.items()
        }

    assert (
        queue_and_get_pending("GLD2")
        == queue_and_get_pending("GLD2")
        != {}
        == queue_and_get_pending("GLD1")
    )
    queue_and_get_pending("GLD2")
    latest_pending = queue_and_get_pending("GLD3")
    assert list(latest_pending.values()) == ["GLD3"]
    assert (
        queue_and_get_pending("GLD3", write_task_statuses(tmp_path, latest_pending))
        == {}
    )
    assert list(queue_and_get_pending("GLD1").values()) == ["GLD1"]


def test_posts_marks_once_in_time_order_with_numeric_values_as_json_numbers(
    given, run, workspace, tmp_path
):
    edge_case_fields = {"comment": 'één "dry"\n[]', "detection_limit": "", "flag": None}
    readings = [
        make_reading(1, 20, "-007.50", **edge_case_fields),
        make_reading(2, 10, "None"),
        make_reading(3, 0),
        make_reading(3, 0),
        make_reading(5, 30),
    ]
    readings.append(make_reading(4, 0, validation_code="V"))
    upload_tasks = [make_addition_task("a", (0, 1.5), (10, None), (20, -7.5))]
    given(
        locations=[make_location()],
        level_series=[SERIES],
        readings=readings,
        upload_tasks=upload_tasks,
    )
    run(delivery.acknowledge_delivered_readings)
    with interrupt_before_write("exports/mark_posts"):
        run(write_back.export_mark_posts, post_size=2)
    events = run(write_back.export_mark_posts, post_size=2)

    assert index_by_key(
        events, "reading_id", "post_no", "event_no", "level", "value_text"
    ) == {
        3: (0, 0, 1.5, None),
        2: (0, 1, None, "None"),
        1: (1, 0, -7.5, None),
    }
    last_post, first_post = sorted(
        read_exported_rows(workspace, "mark_posts"),
        key=lambda post: len(json.loads(post["payload"])),
    )
    assert (last_post["method"], last_post["url"]) == (
        "POST",
        "https://store.invalid/series/1/events/",
    )
    assert json.loads(last_post["payload"]) == [
        {
            "time": utc_string_at(20),
            "value": -7.5,
            "validation_code": "V",
            "last_modified": None,
        }
        | edge_case_fields
    ]

    given(
        locations=[make_location()],
        level_series=[SERIES],
        readings=readings,
        upload_tasks=[*upload_tasks, make_addition_task("b", (30, 1.5))],
    )
    run(delivery.acknowledge_delivered_readings)
    events = run(
        write_back.export_mark_posts,
        confirmed=write_task_statuses(tmp_path, {first_post["task_id"]: None}),
    )
    assert index_by_key(events, "reading_id", "post_no") == {3: 0, 2: 0, 1: 1, 5: 2}
    pending_task_ids = {
        post["task_id"] for post in read_exported_rows(workspace, "mark_posts")
    }
    assert len(pending_task_ids) == 2 and last_post["task_id"] in pending_task_ids


def test_splitting_skewed_series_across_tasks_produces_same_posts(spark, workspace):
    marked_df = table(
        spark, "readings", [make_reading(n, n * 37 % 100) for n in range(300)]
    ).repartition(4)
    inputs = (
        marked_df,
        table(spark, "level_series", [SERIES]),
        spark.createDataFrame([], store_requests.POST_SCHEMA),
    )
    partitioned_posts = records(
        store_requests.mark_posts(*inputs, post_size=64, task_rows=50)
    )

    assert_same_rows(
        partitioned_posts, records(store_requests.mark_posts(*inputs, post_size=64))
    )
    assert sorted(len(post["reading_ids"]) for post in partitioned_posts) == [
        44,
        64,
        64,
        64,
        64,
    ]
