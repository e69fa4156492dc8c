"""Table-driven tests for the column expressions."""

import datetime
import json
import random
import uuid

import pytest
from pyspark.sql import functions as F

from phreatic.functions import pairs, text, times
from phreatic.functions.columns import deterministic_uuid
from phreatic.functions.json import (
    REMOVE,
    get_json_double,
    get_json_string,
    get_json_bigint,
    json_object_or_empty,
    parse_json,
    patch_json,
)
from phreatic.schemas.model import to_camel_case
from tests.support import make_arrow_table, records


@pytest.fixture
def results(spark):
    """Evaluate an expression over the column ``x`` for each input, in order."""

    def evaluate(expression, inputs, data_type="string"):
        schema = f"n int, x {data_type}"
        df = spark.createDataFrame(
            make_arrow_table(schema, ({"n": n, "x": x} for n, x in enumerate(inputs))),
            schema,
        )
        if data_type == "string":
            df = df.withColumn("parsed", parse_json("x"))
        return [row["y"] for row in records(df.select("n", expression.alias("y")), "n")]

    return evaluate


@pytest.fixture
def check(results):
    def assert_cases(expression, cases, data_type="string"):
        assert (
            dict(zip(cases, results(expression, cases, data_type), strict=True))
            == cases
        )

    return assert_cases


def test_parse_decimal_accepts_only_plain_decimal_strings(check):
    malformed = dict.fromkeys(
        ["1,25", "NaN", "", "1e3", "+1", ".5", "5.", " 1", "1\n", "١", "None", None]
    )
    check(
        text.parse_decimal("x"), {"1": 1.0, "-0.250": -0.25, "007.5": 7.5} | malformed
    )


def test_list_strings_are_parsed_without_evaluation(check):
    well_formed = {
        "[]": [],
        " [ ] ": [],
        """ [ 'a' ,"b" ] """: ["a", "b"],
        "['', 'a, b]']": ["", "a, b]"],
    }
    malformed = [
        "['a',]",
        "['a', None]",
        "('a',)",
        "['a'",
        "['a\\'']",
        """["it's"]""",
        "[]\n",
        "[str(1)]",
        "",
        None,
    ]
    check(text.parse_list("x"), well_formed | dict.fromkeys(malformed))


def test_large_list_round_trips_through_format_and_parse(results):
    ids = [f"GLD{n}" for n in range(50_000)]
    assert results(
        text.parse_list(text.format_list("x")), [ids, [], None], "array<string>"
    ) == [ids, [], None]


def test_location_codes_are_zero_padded_without_truncation(check):
    check(
        text.location_code(F.lit("G"), "x"),
        {7: "G-007", 0: "G-000", 1234: "G-1234", -1: None, None: None},
        "bigint",
    )


def test_format_position_avoids_scientific_notation_and_treats_zero_as_missing(check):
    cases = {
        155000.0: "155000.0 2.5",
        1.234e7: "12340000.0 2.5",
        -1e-5: "-0.00001 2.5",
        0.0: "",
        None: "",
    }
    check(text.format_position("x", F.lit(2.5)), cases, "double")


def test_drop_last_chars_counts_unicode_code_points(check):
    check(
        text.drop_last_chars("x", 1),
        {"B12C3": "B12C", "é𝔁": "é", "a": "", "": "", None: None},
    )


def test_parse_utc_seconds_requires_exact_format_and_valid_timestamp(check):
    valid = [
        "1969-12-31T23:59:59Z",
        "2024-03-10T02:30:00Z",
        "2024-11-03T05:30:00Z",
        "5000-01-01T00:00:00Z",
    ]
    malformed = [
        "2023-02-29T00:00:00Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01T00:00:60Z",
        "2024-01-01 00:00:00Z",
    ]
    malformed += [
        "2024-01-01T00:00:00",
        "2024-01-01T00:00:00.5Z",
        "2024-1-01T00:00:00Z",
        "2024-01-01T00:00:00Z\n",
        "",
    ]
    check(
        times.format_utc_time(times.parse_utc_seconds("x")),
        {timestamp: timestamp for timestamp in valid} | dict.fromkeys(malformed),
    )


def test_local_times_round_trip_across_dst_transitions(check):
    cases = {
        "2024-03-31T00:59:59Z": "2024-03-31T01:59:59+01:00",
        "2024-03-31T01:00:00Z": "2024-03-31T03:00:00+02:00",
        "2024-10-27T00:30:00Z": "2024-10-27T02:30:00+02:00",
        "2024-10-27T01:30:00Z": "2024-10-27T02:30:00+01:00",
        "2024-03-10T01:30:00Z": "2024-03-10T02:30:00+01:00",
    }
    epoch_seconds = times.parse_utc_seconds("x")
    check(
        times.format_offset_time(
            epoch_seconds, times.utc_offset_minutes(epoch_seconds)
        ),
        cases,
    )
    check(
        times.format_utc_time(times.parse_offset_time_seconds("x")),
        {local: utc for utc, local in cases.items()},
    )


def test_offset_times_handle_negative_and_malformed_offsets(check):
    epoch_seconds = times.parse_utc_seconds("x")
    formatted = times.format_offset_time(
        epoch_seconds, times.utc_offset_minutes(epoch_seconds, "America/St_Johns")
    )
    check(formatted, {"2024-01-01T00:00:00Z": "2023-12-31T20:30:00-03:30"})
    cases = {
        "1969-12-31T20:30:00-03:30": 0,
        "1970-01-01T00:00:00Z": None,
        "1970-01-01T01:00:00+0100": None,
    }
    check(times.parse_offset_time_seconds("x"), cases)


def test_local_date_can_be_ahead_of_utc_date(check):
    epoch_seconds = times.parse_utc_seconds("x")
    check(
        times.seconds_to_local_date(epoch_seconds),
        {"2024-01-15T23:30:00Z": datetime.date(2024, 1, 16)},
    )
    check(
        times.seconds_to_utc_date(epoch_seconds),
        {"2024-01-15T23:30:00Z": datetime.date(2024, 1, 15)},
    )


def test_partial_dates_default_to_first_day_of_period(check):
    cases = {"2024": "2024-01-01", "2024-02": "2024-02-01", "2024-02-29": "2024-02-29"}
    check(
        times.parse_partial_date("x").cast("string"),
        cases | dict.fromkeys(["2024-13", "2023-02-29", "01-02-2024", "0000"]),
    )
    check(
        times.parse_full_date("x").cast("string"),
        {"2024": None, "2024-02": None, "2024-02-29": "2024-02-29"},
    )


def test_format_iso_timestamp_uses_six_fractional_digits_or_none(check):
    whole_second = datetime.datetime(2024, 3, 10, 2, 30)
    cases = {
        whole_second: "2024-03-10T02:30:00",
        whole_second.replace(microsecond=250_000): "2024-03-10T02:30:00.250000",
    }
    check(times.format_iso_timestamp("x"), cases, "timestamp_ntz")


def test_quality_bounds_are_exclusive(check):
    flags = {
        "goedgekeurd": [-1, 1],
        "onbeslist": [2, 4],
        "afgekeurd": [5, 7],
        "nogNietBeoordeeld": [8, 99, None],
        "onbekend": [100, 199],
        "Invalid value": [200],
    }
    check(
        pairs.quality_status("x"),
        {flag: status for status in flags for flag in flags[status]},
        "bigint",
    )


def test_json_getters_return_null_for_incompatible_types(results):
    values = [
        '"1.0"',
        "1.0",
        "1.5",
        '"1.5"',
        "1e2",
        '"1e2"',
        '""',
        "true",
        "null",
        "[1]",
        "9007199254740993",
    ]
    documents = [f'{{"k": {value}}}' for value in values]
    assert results(get_json_string("parsed", "k"), documents) == [
        "1.0",
        None,
        None,
        "1.5",
        None,
        "1e2",
        "",
        *[None] * 4,
    ]
    assert results(get_json_double("parsed", "k"), documents) == [
        1.0,
        1.0,
        1.5,
        1.5,
        100.0,
        *[None] * 5,
        2.0**53,
    ]
    assert results(get_json_bigint("parsed", "k"), documents) == [
        1,
        1,
        None,
        None,
        100,
        *[None] * 5,
        2**53 + 1,
    ]


def test_malformed_or_non_object_json_defaults_to_empty_object(check):
    invalid = [
        '{"k": 1',
        '{"k": 1}}',
        '{"k": 1}]',
        '{"k": 1},{"k": 2}',
        "{'k': 1}",
        "[{}]",
        '"{}"',
        "null",
        "",
        None,
    ]
    check(
        json_object_or_empty("x"),
        {'\n{"k": 1.50}': '\n{"k": 1.50}'} | dict.fromkeys(invalid, "{}"),
    )


def test_patch_json_preserves_other_values_and_their_representation(results):
    unchanged = {
        "two": 2.0,
        "text": "2",
        'a"b': None,
        "é": ["\n", {"deep": 1e-05}],
        "flag": "true",
        "huge": 10**25,
    }
    document = unchanged | {"bro": unchanged | {"id": "old", "gone": 1}}
    changes = {
        "bro": {
            "id": F.lit('n"ew'),
            "gone": REMOVE,
            "blank": F.lit(None).cast("string"),
        }
    }
    (patched,) = results(patch_json("x", changes), [json.dumps(document)])
    expected = unchanged | {"bro": unchanged | {"id": 'n"ew', "blank": None}}
    assert json.dumps(json.loads(patched), sort_keys=True) == json.dumps(
        expected, sort_keys=True
    )


def test_patch_json_preserves_numbers_not_representable_as_doubles(check):
    members = (
        '"a":12345678901234567.89,"b":[1e400,-0.10,{"c-1":1E-400}],"d":"1.50 \\" 2"'
    )
    patch = patch_json("x", {"bro": {"id": F.lit("3")}})
    check(
        patch,
        {
            f'{{{members},"bro":{{{members}}}}}': f'{{{members},"bro":{{{members},"id":"3"}}}}'
        },
    )


def test_patch_json_matches_python_reference_on_random_documents(results):
    rng = random.Random(4)
    strings = [
        "",
        "bro",
        "id",
        "1",
        "null",
        "[x]",
        "{}",
        '"',
        "\\",
        "a\n\t\x00",
        "é𝔁",
        " ",
    ]

    def make_random_value(depth: int) -> object:
        value_type = rng.choice(["scalar", "list", "object"] if depth else ["scalar"])
        if value_type == "scalar":
            return rng.choice(
                [*strings, None, True, 0, -7, 2**70, 3.0, rng.uniform(-1e9, 1e9), 1e-12]
            )
        items = [make_random_value(depth - 1) for _ in range(rng.randrange(4))]
        return (
            items
            if value_type == "list"
            else {rng.choice(strings): item for item in items}
        )

    documents = [
        {rng.choice(strings): make_random_value(3) for _ in range(6)}
        for _ in range(300)
    ]
    serialized = [
        json.dumps(document, ensure_ascii=n % 2, indent=n % 3 or None)
        for n, document in enumerate(documents)
    ]
    patched_documents = results(
        patch_json("x", {"bro": {"id": F.lit("G")}}), serialized
    )
    for document, patched in zip(documents, patched_documents, strict=True):
        bro_fields = document["bro"] if isinstance(document.get("bro"), dict) else {}
        expected = document | {"bro": bro_fields | {"id": "G"}}
        assert json.dumps(json.loads(patched), sort_keys=True) == json.dumps(
            expected, sort_keys=True
        )


def test_patch_json_creates_missing_parent_objects(check):
    inputs = [
        None,
        "{",
        "[1]",
        "{}",
        '{"bro": 3}',
        '{"bro": "{\\"a\\": 1}"}',
        '{"bro": "x", "bro": {"id": 1}}',
    ]
    check(
        patch_json("x", {"bro": {"id": F.lit("G")}}),
        dict.fromkeys(inputs, '{"bro":{"id":"G"}}'),
    )


def test_deterministic_uuid_is_stable_and_distinguishes_key_parts(results):
    key_parts = [
        ["a", "b"],
        ["a", "b"],
        ["ab", ""],
        ["a", None],
        [None, "a"],
        ["a", ""],
    ]
    ids = results(
        deterministic_uuid(F.col("x")[0], F.col("x")[1]), key_parts, "array<string>"
    )
    assert ids[0] == ids[1]
    assert len(set(ids)) == 5
    assert {uuid.UUID(value).version for value in ids} == {3}


def test_camel_case():
    names = ["owner", "censoring_limitvalue", "measurement_e1_cable_number"]
    assert list(map(to_camel_case, names)) == [
        "owner",
        "censoringLimitvalue",
        "measurementE1CableNumber",
    ]
