"""Factories for small, complete input rows with defaults that tests can override. All IDs and names are synthetic."""

import datetime
import json

from phreatic.schemas.documents import CONSTRUCTION, ELECTRODE, TUBE
from phreatic.schemas.model import ListOf, Record, Scalar, to_camel_case
from phreatic.schemas.sheets import CONSTRUCTION as CONSTRUCTION_SHEET

NOON = datetime.datetime(2024, 1, 15, 12)


def timestamp_at(seconds: float = 0) -> datetime.datetime:
    return NOON + datetime.timedelta(seconds=seconds)


def utc_string_at(seconds: int = 0) -> str:
    return timestamp_at(seconds).isoformat() + "Z"


def make_example(
    schema: Record | ListOf | Scalar, format_name=lambda name: name
) -> object:
    """Build a valid value for ``schema`` with every field populated."""
    if isinstance(schema, Record):
        return {
            format_name(name): make_example(field.shape, format_name)
            for name, field in schema.fields.items()
        }
    if isinstance(schema, ListOf):
        return [make_example(schema.item, format_name)]
    return (
        schema.choices[0]
        if schema.choices
        else {"string": "x", "double": 1.5, "bigint": 1}[schema.ddl]
    )


def make_camel_case_example(schema: Record, **changes: object) -> dict:
    return make_example(schema, to_camel_case) | changes


def make_reading(
    reading_id: int,
    time: str | int | None = 0,
    value: str | None = "1.5",
    **changes: object,
) -> dict:
    time_str = utc_string_at(time) if isinstance(time, int) else time
    return {
        "reading_id": reading_id,
        "series_id": 1,
        "time": time_str,
        "value": value,
        "flag": 0,
    } | changes


def make_location(
    uuid: str = "loc-1",
    code: str | None = "W-001",
    bro_id: str | None = "GLD1",
    **bro_overrides: object,
) -> dict:
    bro_metadata = {
        "broid_gld_imbro": bro_id,
        "filterBottomDepth": -8.0,
        "temporal_data": [{"referenceLevel": 2.0}],
    }
    return {
        "uuid": uuid,
        "code": code,
        "extra_metadata": json.dumps({"bro": bro_metadata | bro_overrides}),
    }


def make_procedure(
    start: object = "2000-01-01T00:00:00Z", end: object = "None", **changes: object
) -> dict:
    defaults = {
        "observationtype": "reguliereMeting",
        "processreference": "protocol",
        "evaluationprocedure": "expert",
        "measurementinstrumenttype": "druksensor",
    }
    return {"start": start, "eind": end} | defaults | changes


def make_series(
    series_id: int = 1,
    code: str | None = "W-001",
    kind: int = 911,
    procedures: object = None,
) -> dict:
    metadata = json.dumps(
        {"bro": {"procedure": make_procedure() if procedures is None else procedures}}
    )
    return {
        "series_id": series_id,
        "location_code": code,
        "observation_type": kind,
        "extra_metadata": metadata,
    }


def task(
    uuid: str, document: object = None, metadata: object = None, **changes: object
) -> dict:
    def serialize(value: object) -> str:
        return value if isinstance(value, str) else json.dumps(value)

    return {
        "uuid": uuid,
        "url": f"https://tasks.invalid/{uuid}",
        "data_owner": "org",
        "bro_domain": "GLD",
        "project_number": "7",
        "registration_type": "GLD_Addition",
        "request_type": "registration",
        "status": "COMPLETED",
        "bro_id": "GLD1",
        "created_at": NOON,
        "updated_at": NOON,
        "metadata": serialize(
            metadata or {"requestReference": "label", "qualityRegime": "IMBRO"}
        ),
        "sourcedocument_data": serialize(document or {}),
    } | changes


def make_addition_task(
    uuid: str, *pairs: tuple[int, object], **changes: object
) -> dict:
    """Build a GLD addition task from ``(seconds after NOON, value)`` pairs."""
    time_value_pairs = [
        {"time": timestamp_at(seconds + 3600).isoformat() + "+01:00", "value": value}
        for seconds, value in pairs
    ]
    document = {
        "observationType": "reguliereMeting",
        "timeValuePairs": time_value_pairs,
        "timeValuePairsCount": len(pairs),
    }
    return task(uuid, document, **changes)


def make_start_task(
    uuid: str, bro_id: str | None, tube_number: object = 1, **changes: object
) -> dict:
    document = {
        "gmwBroId": "W",
        "tubeNumber": tube_number,
        "objectIdAccountableParty": "W-001",
    }
    return task(
        uuid,
        document,
        registration_type="GLD_StartRegistration",
        bro_id=bro_id,
        **changes,
    )


def make_poll(
    poll_id: int,
    task_uuid: str,
    seconds: float,
    status: str | None,
    bro_id: str | None = None,
) -> dict:
    return {
        "poll_id": poll_id,
        "task_uuid": task_uuid,
        "observed_at": timestamp_at(seconds),
        "status": status,
        "bro_id": bro_id,
    }


def make_well(
    uuid: str = "well-1", bro_id: str | None = "GMW1", **changes: object
) -> dict:
    derived_fields = [
        "object_id_accountable_party",
        "number_of_monitoring_tubes",
        "monitoring_tubes",
        "date_to_be_corrected",
    ]
    defaults = make_example(CONSTRUCTION.without("offset", *derived_fields))
    return defaults | {"uuid": uuid, "bro_id": bro_id, "datum_offset": 0.0} | changes


def make_tube(uuid: str, well_id: str | None = "GMW1", **changes: object) -> dict:
    return make_example(TUBE) | {"uuid": uuid, "gmw_bro_id": well_id} | changes


def make_electrode(**changes: object) -> dict:
    return make_example(ELECTRODE) | changes


def make_sheet_row(row_no: int, name: str | None = "B12C3", **changes: object) -> dict:
    string_defaults = {
        column.name: "x"
        for column in CONSTRUCTION_SHEET.columns
        if column.default == ""
    }
    numeric_defaults = {
        "x_coordinaat": 155000.0,
        "y_coordinaat": 463000.25,
        "filternummer": 1,
        "positie_bovenkantbuis": 2.5,
    }
    return (
        string_defaults
        | numeric_defaults
        | {"row_no": row_no, "putnaam": name}
        | changes
    )


def make_change(
    change_id: int, kind: str, date: str | None = "2024-01-01", **changes: object
) -> dict:
    return {
        "change_id": change_id,
        "bro_id": kind[:3] + "1",
        "kind": kind,
        "event_date": date,
    } | changes


def make_dossier(bro_id: str, observations: int = 0, **changes: object) -> dict:
    return {
        "bro_id": bro_id,
        "bro_domain": "GLD",
        "gmw_bro_id": "GMW1",
        "tube_number": 1,
        "quality_regime": "IMBRO",
        "observations": [{"observation_id": f"_{n}"} for n in range(observations)],
    } | changes


def make_duplicates_row(row_no: int, bro_ids: list[str] | str | None) -> dict:
    return {
        "row_no": row_no,
        "sheet": "duplicates",
        "bro_ids": repr(bro_ids) if isinstance(bro_ids, list) else bro_ids,
    }
