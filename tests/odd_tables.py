"""Generate a fuzzed, synthetic copy of the input tables for testing.

Only the invariants that jobs may rely on are preserved: keys are non-null, and unique except in exact duplicate rows.
All other data is fuzzed with nulls, duplicates, slightly malformed strings and JSON values of the wrong type.
"""

import json
import random
import re
from pathlib import Path

import pyarrow.parquet as pq

from phreatic.schemas.tables import TABLES
from tests.support import write_tables

NON_NULL_COLUMNS = {
    "readings": ["series_id"],
    "locations": ["url"],
    "level_series": ["url"],
    "dossiers": ["bro_domain"],
    "worklists": ["sheet"],
    "change_log": ["bro_id", "kind", "recorded_at"],
    "sample_rows": ["source_file"],
    "upload_tasks": ["created_at", "status", "updated_at", "url"],
    "task_polls": ["observed_at", "task_uuid"],
    "outbox_entries": ["folder", "task_uuid"],
}
JOIN_KEYS = {
    "bro_id",
    "code",
    "location_code",
    "gmw_bro_id",
    "tube_number",
    "putnaam",
    "nitg_code",
    "event_date",
}
JSON_COLUMNS = {"extra_metadata", "metadata", "sourcedocument_data"}
TABLES_WITH_DUPLICATES = {"readings", "task_polls"}
EDGE_CASE_JSON_VALUES = [
    None,
    "",
    "None",
    "1.0",
    "-2.50",
    "1,5",
    " 3",
    7,
    2.0,
    1.5,
    True,
    [],
    [None],
    {},
    {"é": [1.0]},
]


def write_fuzzed_tables(source_dir: str, output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    tables = {
        name: pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        for name in TABLES
    }
    return write_tables(
        output_dir,
        **{name: _fuzz_rows(name, rows, rng) for name, rows in tables.items()},
    )


def _fuzz_rows(table_name: str, rows: list[dict], rng: random.Random) -> list[dict]:
    def fuzz_cell(column: str, value: object) -> object:
        if column == TABLES[table_name].key:
            return value
        if rng.random() < (0.1 if column in JOIN_KEYS else 0.02):
            return rng.choice(rows)[column]
        if column in NON_NULL_COLUMNS.get(table_name, []):
            return value
        if column in JSON_COLUMNS and rng.random() < 0.35:
            return _fuzz_json(value, rng)
        return _fuzz_value(value, rng)

    unique_rows = {row[TABLES[table_name].key]: row for row in rows}.values()
    fuzzed_rows = [
        {column: fuzz_cell(column, value) for column, value in row.items()}
        for row in unique_rows
    ]
    if table_name in TABLES_WITH_DUPLICATES:
        fuzzed_rows += rng.choices(fuzzed_rows, k=len(fuzzed_rows) // 20)
    rng.shuffle(fuzzed_rows)
    return fuzzed_rows


def _fuzz_value(value: object, rng: random.Random) -> object:
    if rng.random() < 0.01:
        return None
    if isinstance(value, dict):
        return {
            key: _fuzz_value(field_value, rng) for key, field_value in value.items()
        }
    if isinstance(value, list):
        return [
            _fuzz_value(item, rng)
            for item in value * rng.choices([1, 0, 2], [18, 1, 1])[0]
        ]
    if isinstance(value, str) and rng.random() < 0.02:
        return rng.choice(
            [
                "",
                value + "\n",
                " " + value,
                value.lower(),
                value + "𝔁",
                value[:-1],
                'a,"b"\r\n\\',
            ]
        )
    return value


def _fuzz_json(text: str | None, rng: random.Random) -> str | None:
    try:
        root_wrapper = [json.loads(text)]
    except (TypeError, ValueError):
        return text
    parent, key = root_wrapper, 0
    while isinstance(parent[key], dict | list) and parent[key] and rng.random() < 0.9:
        parent = parent[key]
        keys = list(parent) if isinstance(parent, dict) else range(len(parent))
        (key,) = rng.choices(
            keys, [6 if isinstance(parent[k], dict | list) else 1 for k in keys]
        )
    mutation = (
        rng.choice(["replace", "remove", "add_spelling"])
        if isinstance(parent, dict)
        else "replace"
    )
    if mutation == "remove":
        del parent[key]
    elif mutation == "add_spelling":
        parent[re.sub("[A-Z]", lambda match: "_" + match[0].lower(), key)] = parent[key]
    if mutation != "remove":
        parent[key] = rng.choice(EDGE_CASE_JSON_VALUES)
    return json.dumps(
        root_wrapper[0], indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
