"""Test that jobs minimise shuffles and preserve data locality when tables are too large to broadcast."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from phreatic.operators import deliveries, relational, screening
from phreatic.plans import ingest
from phreatic.plans.levels import delivery, store, write_back
from phreatic.plans.levels.queue import LevelQueue
from phreatic.sources.stored import VersionedTable
from tests.levels import FIVE_READINGS, reading_ids_by_task
from tests.rows import make_addition_task, make_reading
from tests.support import (
    index_by_key,
    get_physical_plan,
    override_conf,
    table,
    write_task_statuses,
)

READING_ID_SHUFFLE_PATTERN = re.compile(
    r"Exchange hashpartitioning\([^\n]*\breading_id#"
)
"""Matches a hash shuffle on reading_id, which sends adjacent readings to different partitions."""


@pytest.fixture
def writes(spark, monkeypatch):
    """Capture the physical plan of each write by output path, with automatic broadcast joins disabled."""
    original_save, plans = DataFrameWriter.save, {}

    def save_spy(writer, path):
        plans[path] = get_physical_plan(writer._df)
        original_save(writer, path)

    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield plans


def count_shuffles(plans_by_path: dict[str, str], folder: str) -> list[int]:
    return [
        plan.count("Exchange ")
        for path, plan in plans_by_path.items()
        if f"/{folder}/" in path
    ]


def test_landed_readings_are_deduplicated_with_one_shuffle_per_batch(
    spark, workspace, writes
):
    queue = LevelQueue(workspace)
    for batch in ([1, 1, 2], [2, 3, 3]):
        queue.keep_landed(table(spark, "readings", map(make_reading, batch)))

    assert set(index_by_key(queue.landed.read(), "reading_id", "time")) == {1, 2, 3}
    assert count_shuffles(writes, "landed_readings") == [1, 1]


def test_upsert_preserves_incoming_duplicates_and_existing_null_key_rows(
    spark, tmp_path
):
    target_table = VersionedTable(spark, str(tmp_path), ["k"])
    for rows in ([(1, "a"), (1, "b"), (None, "c")], [(1, "d"), (1, "d"), (None, "e")]):
        target_table.upsert(spark.createDataFrame(rows, "k int, v string").coalesce(1))

    assert sorted(row.v for row in target_table.read().collect()) == [
        "c",
        "d",
        "d",
        "e",
    ]


def test_partition_count_scales_with_row_count(spark):
    df = relational.spread(spark.range(10), ["id"], 500 * relational.ROWS_PER_PARTITION)
    assert re.search(r"hashpartitioning\(id#\d+L, 501\)", get_physical_plan(df))


@pytest.fixture
def answers(given, run, workspace, tmp_path):
    """Queue two chunks and write their task statuses: COMPLETED for readings 0 to 2, FAILED for the rest."""
    given(**FIVE_READINGS)
    run(delivery.deliver_level_additions, chunk_size=3)
    ids_by_task = reading_ids_by_task(workspace)
    return write_task_statuses(
        tmp_path,
        {
            task: "COMPLETED" if 0 in ids else "FAILED"
            for task, ids in ids_by_task.items()
        },
    )


def test_marking_and_resending_avoid_reading_id_shuffle(run, answers, writes):
    for _ in range(2):
        run(delivery.mark_sent_chunks, answers=answers)
    resent_df = run(delivery.resend_failed_chunks).filter("run_no = 2")

    assert index_by_key(
        resent_df, "first_reading_id", "last_reading_id", "supersedes"
    ) == {3: (4, [1])}
    assert count_shuffles(writes, "copies/readings") == [1]
    assert not any(map(READING_ID_SHUFFLE_PATTERN.search, writes.values()))


def test_validation_code_lookup_avoids_reading_id_shuffle(given, run, answers, writes):
    rows = FIVE_READINGS["readings"]
    given(
        **FIVE_READINGS
        | {
            "readings": [
                rows[0],
                rows[0],
                rows[2],
                rows[3],
                rows[4] | {"validation_code": "C"},
            ]
        }
    )
    pairs_df = run(delivery.mark_sent_chunks, answers=answers)

    assert not READING_ID_SHUFFLE_PATTERN.search(get_physical_plan(pairs_df))
    original_code = rows[3].get("validation_code")
    assert index_by_key(pairs_df, "reading_id", "validation_code") == {
        0: "V",
        1: None,
        2: "V",
        3: original_code,
        4: "C",
    }


def test_recovered_validation_codes_update_working_copy_in_one_shuffle(
    given, run, writes
):
    given(
        **FIVE_READINGS, upload_tasks=[make_addition_task("a", (0, 0.1), (3600, 1.1))]
    )

    assert index_by_key(
        run(delivery.resume_level_delivery), "first_reading_id", "pair_count"
    ) == {2: 3}
    assert count_shuffles(writes, "copies/readings") == [1]


def test_each_revision_batch_is_upserted_in_one_shuffle(given, run, writes):
    batches = {
        "2022": [make_reading(1, 0), make_reading(4, 60), make_reading(5, "noon")],
        "2024": [make_reading(2, 0), make_reading(3, 60)] * 2,
    }
    given(
        readings=[
            row | {"last_modified": year}
            for year, rows in batches.items()
            for row in rows
        ]
    )

    assert index_by_key(run(store.upsert_readings), "reading_id", "last_modified") == {
        2: "2024",
        4: "2022",
    }
    assert count_shuffles(writes, "current_readings") == [1, 1]
    assert len(writes) == 2


def test_readings_far_in_time_from_accepted_pairs_are_pruned_before_matching(
    given, run, monkeypatch
):
    original_carried_by = deliveries.carried_by
    candidate_ids = set()

    def carried_by_spy(candidates_df, pairs_df):
        candidate_ids.update(index_by_key(candidates_df, "reading_id", "time"))
        return original_carried_by(candidates_df, pairs_df)

    monkeypatch.setattr(deliveries, "carried_by", carried_by_spy)
    two_weeks_seconds = 14 * 86_400
    upload_tasks = [make_addition_task("a", (0, 1.5), (2 * two_weeks_seconds, 9.9))]
    given(
        **FIVE_READINGS
        | {"readings": [make_reading(n, n * two_weeks_seconds) for n in range(4)]},
        upload_tasks=upload_tasks,
    )

    assert index_by_key(
        run(delivery.acknowledge_delivered_readings), "reading_id", "validation_code"
    ) == {0: "V"}
    assert candidate_ids == {0, 2}


def test_export_mark_posts_avoids_broadcast_above_row_limit_despite_small_files(
    spark, given, run, workspace, writes
):
    given(**FIVE_READINGS, upload_tasks=[make_addition_task("a", (0, 0.1))])
    run(delivery.acknowledge_delivered_readings)
    code_updates_df = workspace.table("readings").selectExpr(
        "reading_id", "series_id", "time", "'V' AS validation_code"
    )
    LevelQueue(workspace).streamed_marks.upsert(
        code_updates_df.filter("reading_id > 2")
    )
    with pytest.MonkeyPatch.context() as patch, override_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}
    ):
        patch.setattr(relational, "BROADCAST_ROWS", 1)
        exported_df = run(write_back.export_mark_posts)

    assert index_by_key(exported_df, "reading_id", "event_no") == {0: 0, 3: 1, 4: 2}
    assert count_shuffles(writes, "copies/readings") == [1]
    assert not any(
        re.search(r"BroadcastHashJoin \[reading_id#\d+L\]", plan)
        for plan in writes.values()
    )


def test_page_ingestion_preserves_value_types_without_per_value_schema_inference(
    spark, tmp_path, writes
):
    values = ["1.50", "100", "1.0E-4", '"1.5"', '"null"', "null", '""', "true"]
    results_json = ", ".join(
        f'{{"reading_id": {n}, "value": {value}}}' for n, value in enumerate(values)
    )
    (tmp_path / "page.json").write_text(
        f'{{"series_id": 1, "results": [{results_json}]}}'
    )
    readings_df = ingest.ingest_reading_pages(spark, str(tmp_path / "page.json"))

    expected_numeric = {0: (1.5, None), 1: (100.0, None), 2: (0.0001, None)}
    expected_non_numeric = {
        3: (None, "1.5"),
        4: (None, "null"),
        5: (None, None),
        6: (None, ""),
        7: (None, None),
    }
    assert (
        index_by_key(readings_df, "reading_id", "level", "value_text")
        == expected_numeric | expected_non_numeric
    )
    assert not any(
        "schemaofvariant" in plan.lower().replace("_", "") for plan in writes.values()
    )


def test_reading_features_are_extracted_without_joins(spark, writes):
    rows = [
        make_reading(1, 0, "1.0"),
        make_reading(2, 60, "9.0"),
        make_reading(3, 60, "1.0"),
        make_reading(3, 60, "1.0"),
    ]
    series_df = table(spark, "level_series", FIVE_READINGS["level_series"])
    features_df = screening.extract_reading_features(
        table(spark, "readings", rows), series_df
    )

    assert "Join" not in get_physical_plan(features_df)
    assert len(writes) == 1
    excess_by_id = {
        reading_id: features[0]
        for reading_id, features in index_by_key(
            features_df, "reading_id", "traits"
        ).items()
    }
    assert excess_by_id == {1: "excess=0", 2: "excess=12", 3: "excess=0"}


def test_replayed_pairs_are_repartitioned_before_aggregation(given, run, writes):
    given(upload_tasks=[make_addition_task("a", (0, 1.0), (0, 2.0), (60, 3.0))])

    assert index_by_key(
        run(store.replay_dossier_series), "value", "observation_count"
    ) == {2.0: 1, 3.0: 1}
    (plan,) = (plan for path, plan in writes.items() if "/dossier_series/" in path)
    assert not re.search(r"Exchange hashpartitioning\([^\n]*\bsecond#", plan)
    assert "SortMergeJoin" not in plan


def test_loaded_readings_are_repartitioned_before_deduplication(given, run, writes):
    given(
        **FIVE_READINGS
        | {
            "readings": [
                make_reading(1),
                make_reading(2, "noon"),
                make_reading(-(2**40)),
            ]
            * 2
        }
    )

    assert index_by_key(run(store.load_readings), "reading_id", "verdict") == {
        1: "loaded",
        2: "bad_time",
        -(2**40): "loaded",
    }
    assert not any(map(READING_ID_SHUFFLE_PATTERN.search, writes.values()))


@pytest.mark.parametrize("broadcast_rows", [0, 10])
def test_clearing_validation_codes_gives_same_result_with_and_without_shuffle(
    given, workspace, writes, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("phreatic.sources.stored.BROADCAST_ROWS", broadcast_rows)
    codes = [(1, "V"), (1, "V"), (2, None), (3, "V")]
    given(
        readings=[
            make_reading(n, n * 40 * 86_400, validation_code=code) for n, code in codes
        ]
    )
    working_copy = workspace.working_copy("readings")
    working_copy.assign(
        working_copy.read().filter("reading_id < 3"), "validation_code", None
    )

    assert [
        row.validation_code for row in working_copy.read().sort("reading_id").collect()
    ] == [None, None, None, "V"]
    assert [row.reading_id for row in working_copy.edited().collect()] == [1, 1]
    assert any("rangepartitioning" in plan for plan in writes.values()) == (
        broadcast_rows == 0
    )
