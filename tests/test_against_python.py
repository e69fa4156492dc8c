"""Check downstream jobs on fuzzed tables against Python reference implementations built on the upstream jobs' SQL."""

import json
import math
import re
from collections import defaultdict
from datetime import date, datetime

import pytest

from phreatic.catalog import JOBS
from phreatic.plans.statements import load_query
from tests.odd_tables import write_fuzzed_tables
from tests.support import assert_same_rows, data_dir, records, run_sql


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_fuzzed_tables(
        data_dir("sf0.01"), tmp_path_factory.mktemp("odd"), seed=4
    )


@pytest.fixture
def rows(folder):
    return lambda source: run_sql(
        folder, load_query(source) if source in JOBS else f"FROM {source}"
    )[1]


@pytest.fixture
def assert_job(spark, folder):
    def assert_job_output(job_name: str, columns: str, expected: list[tuple]) -> None:
        assert expected
        actual = records(JOBS[job_name](spark, folder).select(columns.split()))
        assert_same_rows([tuple(row.values()) for row in actual], expected)

    return assert_job_output


def parse_timestamp(text: str | None, timezone_pattern: str = "Z") -> datetime | None:
    try:
        return re.fullmatch(
            r"[0-9]{4}-..-..T..:..:.." + timezone_pattern, text or ""
        ) and datetime.fromisoformat(text)
    except ValueError:
        return None


def test_retire_removed_wells(rows, assert_job):
    removal_dates = {
        row["bro_id"]: row["removed_on"]
        for row in rows("apply_well_changes")
        if row["removed_on"]
    }
    due_reading_ids, expected = defaultdict(set), []
    for row in rows("assign_procedures"):
        due_reading_ids[row["bro_id"]].add(row["reading_id"])
    for row in rows("dossiers WHERE bro_domain = 'GLD' AND closed_on IS NULL"):
        if event_date := removal_dates.get(row["gmw_bro_id"]):
            event_date = max(event_date, (row["registered_at"] or datetime.min).date())
            expected.append(
                (
                    row["bro_id"],
                    None,
                    row["tube_number"],
                    event_date.isoformat(),
                    len(due_reading_ids[row["bro_id"]]),
                )
            )
    for row in rows("network_membership"):
        if row["gmw_bro_id"] in removal_dates and not row["valid_to"]:
            event_date = max(removal_dates[row["gmw_bro_id"]], row["valid_from"])
            expected.append(
                (
                    row["network_id"],
                    row["measuring_point_code"],
                    row["tube_number"],
                    event_date.isoformat(),
                    0,
                )
            )
    assert_job(
        "retire_removed_wells",
        "bro_id measuring_point_code tube_number event_date due_readings",
        expected,
    )


def test_draft_start_worklist(rows, assert_job):
    registered_tubes = {
        (row["gmw_bro_id"], row["tube_number"])
        for row in rows("dossiers WHERE bro_domain = 'GLD' AND closed_on IS NULL")
    }
    networks_by_tube = defaultdict(set)
    times_by_location = defaultdict(dict)
    today = date(2025, 7, 4)
    for row in rows("network_membership"):
        tube_key = row["gmw_bro_id"], row["tube_number"]
        if (
            None not in tube_key
            and tube_key[1] >= 0
            and row["valid_from"] <= today < (row["valid_to"] or date.max)
        ):
            networks_by_tube[tube_key].add(row["network_id"])
    level_readings_sql = """readings JOIN level_series USING (series_id)
        WHERE observation_type IN (28, 911) AND value IS NOT NULL AND location_code IN (SELECT code FROM locations)"""
    for row in rows(level_readings_sql):
        if parse_timestamp(row["time"]):
            times_by_location[row["location_code"]][row["reading_id"]] = row["time"]
    expected = [
        (
            *tube_key,
            sorted(network_ids),
            len(reading_times),
            min(reading_times.values()),
            max(reading_times.values()),
        )
        for tube_key, network_ids in networks_by_tube.items()
        if tube_key not in registered_tubes
        and (reading_times := times_by_location[f"{tube_key[0]}-{tube_key[1]:03d}"])
    ]
    assert_job(
        "draft_start_worklist",
        "gmw_bro_id tube_number monitoring_nets reading_count first_time last_time",
        expected,
    )


def test_correct_wells_from_sheet(rows, assert_job):
    sheet_rows = {row["row_no"]: row for row in rows("construction_sheet")}
    registry_rows = {
        (row["bro_id"], None): row for row in rows("wells ORDER BY uuid DESC")
    }
    tubes = rows("tubes WHERE tube_number IS NOT NULL ORDER BY uuid DESC")
    registry_rows |= {(row["gmw_bro_id"], row["tube_number"]): row for row in tubes}
    proposed_values = {}
    corrections = defaultdict(list)
    for match in sorted(
        rows("sheet_registry_differences"), key=lambda match: -match["row_no"]
    ):
        if match["verdict"] in ("changed", "same"):
            row = sheet_rows[match["row_no"]]
            proposed_values[match["bro_id"], None] = [
                ("ground_level_position", row["maaiveldpositie"], -math.inf)
            ]
            proposed_values[match["bro_id"], row["filternummer"]] = [
                ("plain_tube_part_length", row["lengte_stijgbuisdeel"], 0.5),
                ("screen_length", row["filterlengte"], 0.5),
                ("tube_top_position", row["positie_bovenkantbuis"], -math.inf),
            ]
    for bro_id, tube_number in sorted(
        proposed_values, key=lambda key: (key[1] is not None, key[1])
    ):
        for field, sheet_value, min_value in proposed_values[bro_id, tube_number]:
            old_value = registry_rows[bro_id, tube_number][field]
            if (
                sheet_value is not None
                and math.isfinite(sheet_value)
                and (
                    old_value is None
                    or not abs(old_value - max(sheet_value, min_value)) <= 0.0005
                )
            ):
                values = {
                    "old_value": old_value,
                    "new_value": max(sheet_value, min_value),
                }
                corrections[bro_id].append(
                    {"tube_number": tube_number, "field_name": field} | values
                )
    assert_job(
        "correct_wells_from_sheet", "bro_id corrections", list(corrections.items())
    )


def test_replace_revised_additions(rows, assert_job):
    conformed_documents = {
        row["uuid"]: row for row in rows("conform_addition_documents")
    }
    encoded_pairs = {
        row.pop("reading_id"): row
        for row in rows("encode_level_pairs")
        if row.pop("series_id") is not None
    }
    targets_by_series = defaultdict(set)
    latest_readings = {}
    latest_tasks = {}
    expected = []
    for row in rows("series_eligibility"):
        if row["verdict"] == "deliverable":
            targets_by_series[row["series_id"]].add(
                (
                    row["bro_id"],
                    "controlemeting" if row["series_type"] == 28 else "reguliereMeting",
                )
            )
    for row in rows("readings WHERE value IS NOT NULL ORDER BY reading_id"):
        if row["reading_id"] in encoded_pairs:
            latest_readings |= {
                (*target, parse_timestamp(row["time"])): row
                for target in targets_by_series[row["series_id"]]
            }
    accepted_filter = "registration_type = 'GLD_Addition' AND status IN ('COMPLETED', 'UNFINISHED') AND bro_id <> ''"
    for task in rows(
        f"upload_tasks WHERE {accepted_filter} AND try(json_type(sourcedocument_data)) = 'OBJECT' ORDER BY created_at, uuid"
    ):
        document = json.loads(task["sourcedocument_data"])
        if (
            isinstance(
                observation_id := document.get(
                    "observationId", document.get("observation_id")
                ),
                str,
            )
            and observation_id
        ):
            latest_tasks[task["bro_id"], observation_id] = task
    for key, task in latest_tasks.items():
        pairs, revised_count = [], 0
        for pair in (
            conformed_documents[task["uuid"]]["pairs"]
            if task["uuid"] in conformed_documents
            else []
        ):
            reading = latest_readings.get(
                (
                    key[0],
                    conformed_documents[task["uuid"]]["observation_type"],
                    parse_timestamp(pair["time"], "(Z|[+-]..:..)"),
                )
            )
            modified_at = reading and parse_timestamp(reading["last_modified"])
            new_pair = (
                encoded_pairs[reading["reading_id"]]
                if modified_at and modified_at.replace(tzinfo=None) > task["created_at"]
                else pair
            )
            is_revised = any(
                new_pair[field] != pair[field]
                for field in ("value", "status_quality_control")
            )
            pairs = [*pairs, new_pair if is_revised else pair]
            revised_count = revised_count + is_revised
        if revised_count and task["request_type"] in ("registration", "replace"):
            expected.append((*key, task["uuid"], revised_count, pairs))
    assert_job(
        "replace_revised_additions",
        "bro_id observation_id source_uuid revised_count pairs",
        expected,
    )
