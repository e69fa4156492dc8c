"""Tests for level delivery, from queuing readings in the outbox to marking them as delivered."""

import csv
import uuid
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from phreatic import Workspace
from phreatic.operators import additions
from phreatic.operators.series import build_delivery_routes
from phreatic.plans.levels import delivery, store
from phreatic.sources import bundles
from phreatic.sources.files import materialize
from phreatic.sources.stored import AppendOnlyTable
from tests.rows import (
    make_addition_task,
    make_location,
    make_procedure,
    make_reading,
    make_series,
    task,
    utc_string_at,
)
from tests.support import (
    assert_same_rows,
    read_exported_rows,
    fault_paths,
    index_by_key,
    payloads,
    records,
    override_conf,
    table,
)

ONE_SERIES = {"locations": [make_location()], "level_series": [make_series()]}


def read_bundle_rows(manifest: dict) -> list[dict]:
    """Read a bundle's rows from the CSV files in its manifest, as an uploader would."""
    rows = []
    for url in manifest["files"]["measurement_tvp_file"]:
        with open(unquote(urlparse(url).path), encoding="utf-8", newline="") as file:
            rows += [
                row
                for row in csv.DictReader(file)
                if row["bundle_id"] == manifest["bundle_id"]
            ]
    return rows


def test_builds_addition_payload(given, run, workspace):
    given(
        **ONE_SERIES,
        readings=[
            make_reading(
                1, "2024-07-01T23:30:00Z", "None", flag=6, detection_limit="<"
            ),
            make_reading(2, "2024-01-15T12:00:00Z", "-1.250"),
            make_reading(
                3, "2024-01-15T13:00:00Z", "None", flag=5, detection_limit=">"
            ),
            make_reading(
                4,
                "2024-01-15T14:00:00Z",
                "1,25",
                flag=None,
                detection_limit=">",
                validation_code="v",
            ),
            make_reading(5, "2024-01-15T15:00:00Z", validation_code="V"),
            make_reading(6, "2024-01-15T16:00:00Z", None),
            make_reading(7, "2024-01-15 17:00:00Z"),
        ],
    )
    run(
        delivery.deliver_level_additions,
        party="12345678",
        project_number="9",
        run_time="2025-01-01T00:00:00Z",
    )

    assert fault_paths(workspace.quarantined("reading_times"), "reading_id") == {
        (7, "time")
    }
    (payload,) = payloads(workspace.outbox().read())
    document = payload.pop("sourcedocument_data")
    assert payload == {
        "bro_domain": "GLD",
        "project_number": "9",
        "registration_type": "GLD_Addition",
        "request_type": "registration",
        "metadata": {
            "requestReference": "GLD1: IMBRO reguliereMeting 2000-01-01T00:00:00Z-None (2025-01-01T00:00:00Z)",
            "deliveryAccountableParty": "12345678",
            "broId": "GLD1",
            "qualityRegime": "IMBRO",
            "correctionReason": None,
        },
    }
    ids = {
        document.pop(key)
        for key in ("observationId", "observationProcessId", "measurementTimeseriesId")
    }
    assert (
        len(
            {
                uuid.UUID(value.removeprefix("_"))
                for value in ids
                if value.startswith("_")
            }
        )
        == 3
    )
    pairs = document.pop("timeValuePairs")
    assert list(pairs[0]) == [
        "time",
        "value",
        "statusQualityControl",
        "censorReason",
        "censoringLimitvalue",
    ]
    assert [tuple(pair.values()) for pair in pairs] == [
        ("2024-01-15T13:00:00+01:00", -1.25, "goedgekeurd", None, None),
        ("2024-01-15T14:00:00+01:00", None, "afgekeurd", "groterDanLimietwaarde", 2.0),
        ("2024-01-15T15:00:00+01:00", None, "nogNietBeoordeeld", "onbekend", None),
        (
            "2024-07-02T01:30:00+02:00",
            None,
            "afgekeurd",
            "kleinerDanLimietwaarde",
            -8.0,
        ),
    ]
    assert document == {
        "date": "2024-07-01",
        "validationStatus": "voorlopig",
        "investigatorKvk": "12345678",
        "observationType": "reguliereMeting",
        "evaluationProcedure": "expert",
        "measurementInstrumentType": "druksensor",
        "processReference": "protocol",
        "airPressureCompensationType": None,
        "beginPosition": "2024-01-15",
        "endPosition": "2024-07-01",
        "resultTime": "2024-07-01T23:30:00Z",
    }


def test_chunks_are_limited_to_7000_readings_and_rerun_is_idempotent(
    given, run, workspace
):
    duplicate_readings = [make_reading(1)] * 14_001
    full_chunk_readings = [make_reading(100 + n, n, series_id=2) for n in range(7000)]
    given(
        locations=[make_location()],
        level_series=[make_series(), make_series(2, kind=28)],
        readings=duplicate_readings + full_chunk_readings,
    )
    initial_chunks = index_by_key(
        run(delivery.deliver_level_additions),
        "task_id",
        "series_id",
        "chunk_no",
        "pair_count",
    )
    rerun_df = run(delivery.deliver_level_additions, run_time="2030-01-01T00:00:00Z")

    assert sorted(initial_chunks.values()) == [
        (1, 0, 7000),
        (1, 1, 7000),
        (1, 2, 1),
        (2, 0, 7000),
    ]
    assert (
        index_by_key(rerun_df, "task_id", "series_id", "chunk_no", "pair_count")
        == initial_chunks
    )
    assert index_by_key(
        workspace.outbox().read(), "task_id", "bro_domain"
    ) == dict.fromkeys(initial_chunks, "GLD")


def test_splitting_skewed_series_across_spark_tasks_preserves_chunks(spark):
    overlapping_procedures = [
        make_procedure(utc_string_at(0), utc_string_at(300)),
        make_procedure(utc_string_at(200)),
    ]
    routes_df = build_delivery_routes(
        table(
            spark, "locations", [make_location(), make_location("twin", bro_id="GLD2")]
        ),
        table(
            spark,
            "level_series",
            [make_series(procedures=overlapping_procedures), make_series(2, kind=28)],
        ),
    )
    skewed_rows = [make_reading(n, n * 37 % 500, str(n)) for n in range(900)]
    readings_df = table(
        spark,
        "readings",
        skewed_rows + skewed_rows[:50] + [make_reading(1000, series_id=2)],
    ).repartition(5)

    distributed_chunks = records(
        additions.level_chunks(readings_df, routes_df, chunk_size=64, task_rows=100)
    )
    assert_same_rows(
        distributed_chunks,
        records(additions.level_chunks(readings_df, routes_df, chunk_size=64)),
    )
    assert (
        len({chunk["task_id"] for chunk in distributed_chunks})
        == len(distributed_chunks)
        > 30
    )


def test_quarantines_chunks_with_incomplete_procedure(given, run, workspace):
    procedures = [
        make_procedure(end=utc_string_at(10), processreference=None),
        make_procedure(utc_string_at(10)),
    ]
    given(
        locations=[make_location()],
        level_series=[make_series(procedures=procedures)],
        readings=[make_reading(1), make_reading(2, 10)],
    )

    assert index_by_key(
        run(delivery.deliver_level_additions), "procedure_no", "pair_count"
    ) == {1: 1}
    assert fault_paths(workspace.quarantined("level_chunks"), "pair_count") == {
        (2, "process_reference")
    }


def test_code_prefix_filters_locations_and_keep_censored_includes_null_values(
    given, run, workspace
):
    given(
        locations=[make_location(), make_location("other", "X-001")],
        level_series=[make_series(), make_series(2, "X-001")],
        readings=[
            make_reading(1, value=None),
            make_reading(2, series_id=2),
            make_reading(3, "noon"),
            make_reading(4, "noon", series_id=2),
        ],
    )
    (chunk,) = records(
        run(delivery.deliver_level_additions, code_prefix="W-", keep_censored=True)
    )
    assert (chunk["series_id"], chunk["pairs"][0]["censor_reason"]) == (1, "onbekend")
    assert fault_paths(workspace.quarantined("reading_times"), "reading_id") == {
        (3, "time")
    }


def test_series_eligibility_reports_skip_reasons(given, run):
    codes = ["ok", "twins", "bare", "none"]
    given(
        locations=[
            *(make_location(code, code) for code in codes),
            make_location("no id", "ok", None),
        ],
        level_series=[
            make_series(1, "ok"),
            make_series(2, "twins"),
            make_series(3, "twins"),
            make_series(4, "bare", procedures=[{}]),
        ],
    )
    assert index_by_key(
        run(delivery.series_eligibility).filter("series_type = 911"),
        "location_uuid",
        "verdict",
    ) == {
        "ok": "deliverable",
        "twins": "ambiguous",
        "bare": "no_procedure",
        "none": "no_series",
        "no id": "no_dossier",
    }


def test_dropping_invalid_procedures_preserves_original_positions(given, run):
    procedures = [
        7,
        make_procedure("soon"),
        make_procedure(end=""),
        make_procedure(end=5),
        make_procedure(end=None),
        {"start": utc_string_at()},
    ]
    given(level_series=[make_series(procedures=procedures)])
    intervals = index_by_key(
        run(delivery.procedure_intervals), "procedure_no", "valid_to", "open_ended"
    )
    assert intervals == dict.fromkeys([4, 5], ("5000-01-01T00:00:00Z", True))


def test_marks_only_readings_in_accepted_tasks_as_delivered(given, run, workspace):
    sent = make_reading(1, 0, "1.50", comment='a "b"\nc')
    censored = make_reading(2, 10, "None")
    rows = [
        sent,
        sent,
        censored,
        make_reading(3, 0, "1.6"),
        make_reading(4, 20),
        make_reading(5, 30),
        make_reading(6, 10, None),
    ]
    tasks = [
        make_addition_task("a", (0, 1.5), (10, None), status="UNFINISHED"),
        make_addition_task("b", (20, 1.5), status="FAILED"),
        make_addition_task("c", (30, 1.5), bro_id="GLD2"),
    ]
    given(**ONE_SERIES, readings=rows, upload_tasks=tasks)

    assert index_by_key(
        run(delivery.acknowledge_delivered_readings), "reading_id", "validation_code"
    ) == {1: "V", 2: "V"}
    expected_rows = [
        row | {"validation_code": "V"} if row in (sent, censored) else row
        for row in rows
    ]
    assert_same_rows(
        records(workspace.table("readings")),
        records(table(workspace.spark, "readings", expected_rows)),
    )
    assert run(delivery.acknowledge_delivered_readings).count() == 0


def test_resume_after_partial_acceptance_queues_only_remaining_readings(
    spark, given, run, workspace
):
    tables = {
        **ONE_SERIES,
        "readings": [make_reading(n, n * 3600 * 24 * 60, f"{n}.10") for n in range(5)],
    }
    previous_workspace = Workspace(spark, given(**tables), workspace.path("earlier"))
    delivery.deliver_level_additions(
        spark, previous_workspace.data_dir, workspace.path("earlier"), chunk_size=2
    )
    first_document, second_document, _ = (
        payload["sourcedocument_data"]
        for payload in payloads(previous_workspace.outbox().read())
    )
    given(
        **tables,
        upload_tasks=[
            task("a", first_document),
            task("b", second_document, status="PROCESSING"),
        ],
    )

    for _ in range(2):
        remaining_df = run(delivery.resume_level_delivery, chunk_size=2)
        assert index_by_key(
            remaining_df, "chunk_no", "first_reading_id", "last_reading_id"
        ) == {0: (2, 3), 1: (4, 4)}
        assert workspace.outbox().read().count() == 2
        assert workspace.table("readings").filter("validation_code = 'V'").count() == 2


def test_recovers_from_interruption_between_backfill_and_delivery(
    given, run, workspace, monkeypatch
):
    id_rows = [
        {
            "row_no": 1,
            "sheet": "ids",
            "object_id_accountable_party": "W-001",
            "bro_id": "GLD9",
        }
    ]
    given(
        locations=[make_location(bro_id=None)],
        level_series=[make_series()],
        readings=[make_reading(1)],
        worklists=id_rows,
    )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendOnlyTable, "add", raise_interrupted)
        run(delivery.backfill_then_deliver)
    assert index_by_key(run(delivery.location_limits), "uuid", "bro_id") == {
        "loc-1": "GLD9"
    }

    resumed = index_by_key(
        run(delivery.backfill_then_deliver),
        "location_uuid",
        "previous_bro_id",
        "bro_id",
        "pair_total",
    )
    assert resumed == {"loc-1": (None, "GLD9", 1)}
    assert [
        payload["metadata"]["broId"] for payload in payloads(workspace.outbox().read())
    ] == ["GLD9"]


def test_backfill_returns_only_locations_from_current_run(given, run):
    for code in ("W-001", "X-001"):
        id_rows = [
            {
                "row_no": 1,
                "sheet": "ids",
                "object_id_accountable_party": code,
                "bro_id": "GLD9",
            }
        ]
        given(
            locations=[
                make_location("W-001", "W-001"),
                make_location("X-001", "X-001"),
            ],
            worklists=id_rows,
        )
        assert index_by_key(
            run(delivery.backfill_then_deliver), "location_uuid", "task_count"
        ) == {code: 0}


def test_writes_large_bundle_to_multiple_files_and_small_bundle_to_one(
    spark, given, run, workspace
):
    rows = [
        *(make_reading(n, -n) for n in range(4000)),
        make_reading(4000, series_id=2),
    ]
    given(
        locations=[make_location()],
        level_series=[make_series(), make_series(2, kind=28)],
        readings=rows,
    )
    with override_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        run(delivery.bundle_level_upload)

    small_manifest, large_manifest = sorted(
        read_exported_rows(workspace, "level_bundles/manifest"),
        key=lambda manifest: len(read_bundle_rows(manifest)),
    )
    assert (
        len(small_manifest["files"]["measurement_tvp_file"])
        == 1
        < len(large_manifest["files"]["measurement_tvp_file"])
    )
    assert [int(row["reading_id"]) for row in read_bundle_rows(large_manifest)] == list(
        range(4000)
    )[::-1]


def test_bundle_rows_are_materialized_once_and_split_evenly_across_files(
    spark, workspace, monkeypatch
):
    materialize_calls = []
    monkeypatch.setattr(
        bundles,
        "materialize",
        lambda df: materialize_calls.append(df) or materialize(df),
    )
    skewed_df = spark.range(24_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 1000)) AS bundle_id", "id AS row_no"
    )
    files_by_bundle = index_by_key(
        bundles.write_bundle_rows(workspace, "rows", skewed_df, "row_no").files,
        "bundle_id",
        "files",
    )

    lines_by_file = {
        f"file:{path}": path.read_text().splitlines()[1:]
        for path in Path(workspace.out_dir).rglob("*.csv")
    }
    bundle_file_pairs = {
        (line.partition(",")[0], path)
        for path, lines in lines_by_file.items()
        for line in lines
    }
    assert len(materialize_calls) == 1 and bundle_file_pairs == {
        (bundle_id, path)
        for bundle_id, paths in files_by_bundle.items()
        for path in paths
    }
    assert (
        sum(map(len, lines_by_file.values()))
        == 24_000
        > max(map(len, lines_by_file.values())) * len(lines_by_file) / 1.3
    )


def test_exports_level_bundle_as_standard_csv_with_manifest(given, run, workspace):
    comments = ['said "dry",\nthen\r\nwet', " padded ", "lone\rreturn", "back\\slash"]
    given(
        **ONE_SERIES,
        readings=[
            make_reading(n, n, comment=comment) for n, comment in enumerate(comments)
        ],
    )
    (bundle,) = records(
        run(delivery.bundle_level_upload, party="12345678", request_reference="batch 1")
    )

    (manifest,) = read_exported_rows(workspace, "level_bundles/manifest")
    rows = read_exported_rows(workspace, "level_bundles/readings")
    assert [(row["bundle_id"], row["comment"]) for row in rows] == [
        (bundle["bundle_id"], text) for text in comments
    ]
    assert bundle["row_count"] == 4
    assert rows == read_bundle_rows(manifest)
    assert manifest["sourcedocument_data"]["resultTime"] == utc_string_at(3)
    assert manifest["metadata"] == {
        "requestReference": "batch 1",
        "qualityRegime": "IMBRO",
        "deliveryAccountableParty": "12345678",
        "broId": "GLD1",
    }


def test_load_is_idempotent_and_preserves_raw_values_of_rejected_rows(
    given, run, workspace
):
    rows = [
        make_reading(1),
        make_reading(1),
        make_reading(2, "noon"),
        make_reading(3, value="NaN"),
        make_reading(4, series_id=9),
    ]
    given(
        level_series=[make_series()],
        readings=[*rows, make_reading(5, value="None"), make_reading(6, value=None)],
    )
    run(store.load_readings)

    expected_verdicts = {
        1: "loaded",
        2: "bad_time",
        3: "bad_value",
        4: "unknown_series",
        5: "loaded",
        6: "loaded",
    }
    assert (
        index_by_key(run(store.load_readings), "reading_id", "verdict")
        == expected_verdicts
    )
    rejected_df = workspace.quarantined("typed_readings")
    assert index_by_key(rejected_df, "reading_id", "time", "value") == {
        2: ("noon", "1.5"),
        3: (utc_string_at(), "NaN"),
        4: (utc_string_at(), "1.5"),
    }


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_merge_keeps_latest_revision_regardless_of_load_order(spark, workspace, order):
    batches = [
        [make_reading(1, 0, "old"), make_reading(4, 10, None), make_reading(5, "noon")],
        [
            make_reading(3, 0, "new"),
            make_reading(3, 0, "new"),
            make_reading(2, 10, "old"),
            make_reading(6, 20, "only"),
        ],
    ]
    target_table = workspace.stored("current", ["series_id", "time"])
    for n in order:
        store.merge_readings(target_table, table(spark, "readings", batches[n]))
    assert index_by_key(target_table.read(), "time", "value") == {
        utc_string_at(0): "new",
        utc_string_at(10): None,
        utc_string_at(20): "only",
    }
