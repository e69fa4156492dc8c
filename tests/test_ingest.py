"""Tests for ingesting landed API pages, records and worksheet exports. The malformed files are synthetic."""

import json
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from phreatic.plans import ingest
from phreatic.plans.wells import constructions
from tests.rows import timestamp_at, task
from tests.support import fault_paths, index_by_key, records, table


@pytest.fixture
def land(tmp_path):
    """Write files with the given lines to a landing directory and return its path."""

    def write_files(**files: list[object]) -> str:
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()
        for name, lines in files.items():
            serialized = [
                (
                    line
                    if isinstance(line, str)
                    else json.dumps(line, default=datetime.isoformat)
                )
                for line in lines
            ]
            (landing_dir / name).write_text(
                "\n".join(serialized), encoding="utf-8", newline=""
            )
        return str(landing_dir)

    return write_files


@pytest.fixture
def load(spark, tmp_path):
    return lambda job, source, **options: job(
        spark, source, str(tmp_path / "out"), **options
    )


def test_task_pages_load_losslessly_and_keep_latest_state_per_task(
    spark, land, load, workspace
):
    edge_case_task = task(
        "a", {"é": "\n"}, created_at=timestamp_at(0.000001), log="", progress=12.5
    )
    stale_task = task("b", status="PROCESSING")
    latest_task = task("b", updated_at=timestamp_at(5))
    landing_dir = land(
        first=[
            {"results": [edge_case_task, stale_task], "next": "?page=2"},
            {"results": [], "next": None},
        ],
        last=[{"results": [latest_task], "next": None}],
        cut=['{"results": [{"uuid": "cut'],
        refusal=[{"detail": "Too many requests"}],
        mistyped=[{"results": [task("c", progress="half")]}],
    )
    tasks_df = load(ingest.ingest_task_pages, landing_dir)

    assert records(tasks_df, "uuid") == records(
        table(spark, "upload_tasks", [edge_case_task, latest_task]), "uuid"
    )
    assert workspace.table("upload_tasks").count() == 2
    quarantined = {
        row["file"].rsplit("/", 1)[1]: row["page"]
        for row in records(workspace.quarantined("upload_tasks"))
    }
    assert set(quarantined) == {"cut", "refusal", "mistyped"}
    assert quarantined["cut"] == '{"results": [{"uuid": "cut'


def test_ingests_multiline_json_page(land, load):
    landing_dir = land(page=[json.dumps({"results": [{"uuid": "a"}]}, indent=2)])
    assert load(ingest.ingest_task_pages, landing_dir, multi_line=True).count() == 1


def test_reading_pages_distinguish_numbers_strings_and_nulls(land, load, workspace):
    values = [1.25, 3e-07, "1.25", "None", "", None]
    results = [
        {"reading_id": n, "value": value, "comment": ""}
        for n, value in enumerate(values)
    ]
    pages = [
        {"series_id": 7, "results": results, "next": "?page=2"},
        {"series_id": 8, "results": results[:1] * 2},
    ]
    rows = records(
        load(ingest.ingest_reading_pages, land(pages=pages)), "series_id", "reading_id"
    )

    assert [(row["series_id"], row["level"], row["value_text"]) for row in rows] == [
        (7, 1.25, None),
        (7, 3e-07, None),
        (7, None, "1.25"),
        (7, None, "None"),
        (7, None, ""),
        (7, None, None),
        (8, 1.25, None),
        (8, 1.25, None),
    ]
    assert {(row["comment"], row["time"]) for row in rows} == {("", None)}
    stored = index_by_key(
        workspace.table("readings").filter("series_id = 7"), "reading_id", "value"
    )
    assert stored == dict(enumerate(["1.25", "0.0000003", "1.25", "None", "", None]))


def test_well_records_load_codes_as_strings_and_preserve_unknown_fields(
    land, load, workspace
):
    landing_dir = land(
        records=[
            {
                "uuid": "a",
                "nitg_code": 123456789012345,
                "datum_offset": 0,
                "depth": 4,
                "owner": 7,
            },
            {
                "uuid": "b",
                "nitg_code": 1.5,
                "well_construction_date": "2020-01-01",
                "depth": 4.5,
            },
            {"uuid": "c", "nitgCode": 12, "datumOffset": 1, "broId": "GMW3"},
            '{"uuid": "cut',
        ]
    )
    wells_df = load(
        ingest.ingest_well_records, landing_dir, overrides={"owner": "string"}
    )
    assert index_by_key(
        wells_df,
        "uuid",
        "nitg_code",
        "well_construction_date",
        "datum_offset",
        "depth",
        "owner",
        "bro_id",
    ) == {
        "a": ("123456789012345", None, 0.0, 4.0, "7", None),
        "b": ("1.5", "2020-01-01", None, 4.5, None, None),
        "c": ("12", None, 1.0, None, None, "GMW3"),
    }
    assert [row["line"] for row in records(workspace.quarantined("wells"))] == [
        '{"uuid": "cut'
    ]


def test_csv_ingest_maps_headers_and_defaults_only_missing_columns(
    land, load, workspace
):
    lines = [
        "\ufeffFilternummer,Putnaam,X-coordinaat(RD),Initiële functie,lengte_stijgbuisdeel,row_no\r",
        '2.0," é, ""B""\n1 ",1.5e5,stand,,10\r',
        "2.5,B2,1,,1,11\r",
        '1,B3,"1,5",,1,12\r',
        "1,B4,1,,1,13,surplus\r",
    ]
    (row,) = records(load(ingest.ingest_construction_csv, land(sheet=lines)))

    present_columns = (
        "row_no",
        "filternummer",
        "putnaam",
        "x_coordinaat",
        "initiele_functie",
        "lengte_stijgbuisdeel",
    )
    assert [row[name] for name in present_columns] == [
        10,
        2,
        ' é, "B"\n1 ',
        150000.0,
        "stand",
        None,
    ]
    missing_columns = (
        "lijm",
        "putstabiliteit",
        "positie_bovenkantbuis",
        "filterlengte",
    )
    assert [row[name] for name in missing_columns] == ["", None, 0.0, 0.5]
    error_paths = fault_paths(workspace.quarantined("construction_sheet"), "row_no")
    assert error_paths == {(11, "filternummer"), (12, "x_coordinaat"), (13, "")}


def test_csv_ingest_raises_on_missing_required_column(land, load):
    with pytest.raises(ValueError, match="filternummer"):
        load(ingest.ingest_construction_csv, land(sheet=["Putnaam,Lijm", "B1,geen"]))


def test_parquet_export_without_row_numbers_is_registered_in_file_order(
    given, run, tmp_path
):
    columns = {
        "Putnaam": ["B1", "B1"],
        "Filternummer": [2.0, 1.0],
        "Inrichtingsdatum": [date(2020, 2, 3), None],
    }
    pq.write_table(pa.table(columns), tmp_path / "sheet.parquet")
    given()
    (well,) = records(
        run(
            constructions.register_wells_from_sheet,
            sheet=str(tmp_path / "sheet.parquet"),
        )
    )

    assert (well["well_construction_date"], well["delivered_location"]) == (
        "2020-02-03",
        "",
    )
    assert [tube["tube_number"] for tube in well["monitoring_tubes"]] == [2, 1]
