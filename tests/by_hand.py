"""Pure-Python reference implementations of the JSON, record and envelope rules, used to verify the jobs."""

import json
import re
from datetime import UTC, datetime
from typing import NamedTuple

from feedmill.mappings import REQUEST_ID, Mapping

NOT_JSON = object()
JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
}


def parse_json(text: str | None):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return NOT_JSON


def kind(value) -> str:
    return JSON_TYPES.get(type(value), "null")


def as_integer(value, bits: int = 64) -> int | None:
    if type(value) is str and re.fullmatch(r"-?[0-9]+", value):
        value = int(value)
    return (
        value
        if type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def as_string(value) -> str | None:
    return value if type(value) is str else None


def extract_records(payload) -> list | None:
    return {list: payload, dict: [payload]}.get(type(payload))


def fits(value, value_type: str) -> bool:
    if value is None:
        return True
    if value_type in ("bigints", "draft"):
        element_type = "bigint" if value_type == "bigints" else "entry"
        return type(value) is list and all(
            fits(element, element_type) for element in value
        )
    if value_type == "entry":
        field_types = {"hero_id": "bigint", "team": "int", "is_pick": "boolean"}
        return type(value) is dict and all(
            fits(value.get(name), field_type)
            for name, field_type in field_types.items()
        )
    int_value = as_integer(value)
    return {
        "int": as_integer(value, 32) is not None,
        "bigint": int_value is not None,
        "epoch": int_value is not None and -62135596800 <= int_value <= 253402300799,
        "double": int_value is not None or kind(value) == "number",
        "number": kind(value) == "number",
        "string": kind(value) == "string",
        "boolean": kind(value) == "boolean",
    }[value_type]


def validate_record(
    record, mapping: Mapping, request_id: int | None
) -> tuple[str, list[str]] | None:
    """Return the rejection reason and the invalid fields, or ``None`` if the record is valid."""
    if type(record) is not dict:
        return "not_object", []
    values = record | {REQUEST_ID: request_id}
    if invalid_fields := sorted(
        f.source for f in mapping.fields if not fits(values.get(f.source), f.value_type)
    ):
        return "bad_value", invalid_fields
    if null_key_fields := sorted(
        f.source for f in mapping.fields if f.is_key and values.get(f.source) is None
    ):
        return "null_key", null_key_fields
    return None


def distinct(rows: list[dict], key: str) -> list[dict]:
    return list({row[key]: row for row in rows}.values())


def line_header(line: dict, jobs: list[dict]) -> dict:
    """Extract the header fields from a valid envelope line."""
    envelope = parse_json(line["envelope"])
    meta = envelope["meta"]
    job_ids = {job["uid"]: job["id"] for job in jobs}
    return {
        "line_id": line["line_id"],
        "job_id": job_ids.get((as_string(meta.get("job_uid")) or "").lower()),
        "table_name": as_string(meta.get("table_name")),
        "request_id": as_integer(meta.get("request_id")),
        "start_time": as_string(envelope.get("start_time")),
    }


def line_packages(line: dict, jobs: list[dict]) -> list[dict] | None:
    """Split an envelope line into packages, each with the line's header. Return ``None`` if the line is invalid."""
    envelope = parse_json(line["envelope"])
    if type(envelope) is not dict or type(envelope.get("meta")) is not dict:
        return None
    records = extract_records(envelope.get("data"))
    package_size = as_integer(envelope["meta"].get("data_package_size")) or 0
    if records is None or package_size < 1:
        return None
    header = line_header(line, jobs)
    offsets = range(0, len(records), package_size)
    return [
        header
        | {
            "package_number": package_number,
            "packages_total": len(offsets),
            "first_pos": offset,
        }
        | {
            "n_records": len(records[offset : offset + package_size]),
            "package": json.dumps(records[offset : offset + package_size]),
        }
        for package_number, offset in enumerate(offsets)
    ]


def select_columns(rows: list[dict], columns: list[str]) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]


class StagedRecord(NamedTuple):
    """A staged record. ``key`` and ``row`` are ``None`` if it was rejected."""

    package_id: int
    pos: int
    job_id: int | None
    key: str | None
    row: dict | None


def records_in_arrival_order(
    staged_packages: list[dict],
    mapping: Mapping,
    apply_corrections=lambda record, mapping: record,
) -> list[StagedRecord]:
    """Return the records of one feed in arrival order."""
    staged_records = []
    for package in sorted(
        staged_packages, key=lambda row: (row["load_date"] or datetime.min, row["id"])
    ):
        payload = (
            parse_json(package["package"])
            if package["table_name"] == mapping.feed
            else None
        )
        for pos, record in enumerate(
            apply_corrections(raw_record, mapping)
            for raw_record in (payload if type(payload) is list else [])
        ):
            row = None
            if not validate_record(record, mapping, package["request_id"]):
                values = record | {REQUEST_ID: package["request_id"]}
                row = {
                    field.target: cast_value(values.get(field.source), field.value_type)
                    for field in mapping.fields
                }
            staged_records.append(
                StagedRecord(
                    package["id"],
                    pos,
                    package["job_id"],
                    row and format_row_key(row, mapping),
                    row,
                )
            )
    return staged_records


def cast_value(value, value_type: str):
    if value is None or value_type in ("string", "boolean"):
        return value
    if value_type in ("bigints", "draft"):
        return [
            cast_value(element, "bigint" if value_type == "bigints" else "entry")
            for element in value
        ]
    if value_type == "entry":
        return {name: as_integer(value.get(name)) for name in ("hero_id", "team")} | {
            "is_pick": value.get("is_pick")
        }
    return float(value) if value_type == "double" else as_integer(value)


def format_row_key(row: dict, mapping: Mapping) -> str:
    return "/".join(str(row[key]) for key in mapping.keys)


def to_source_format(row: dict, mapping: Mapping) -> dict:
    """Select a feed's columns from a warehouse row, converting timestamps to epoch seconds."""
    values = {name: row.get(name) for name in mapping.columns}
    timestamps = {
        name: value.replace(tzinfo=UTC)
        for name, value in values.items()
        if type(value) is datetime
    }
    return values | {name: int(ts.timestamp() // 1) for name, ts in timestamps.items()}


class RequestOutcome(NamedTuple):
    taken: list[dict]
    last: dict | None
    payload: object
    records: list | None
    # Attempt count, outcome and record count.
    report: tuple[int, str, int | None]


def simulate_request(responses: list[dict], max_attempts: int = 3) -> RequestOutcome:
    """Simulate a request with retries, consuming ``responses`` in order."""
    statuses = [response["status_code"] for response in responses[:max_attempts]]
    attempts = responses[: statuses.index(200) + 1 if 200 in statuses else max_attempts]
    payload = parse_json(attempts[-1]["body"]) if 200 in statuses else NOT_JSON
    records = extract_records(payload)
    outcome = (
        "unanswered"
        if not attempts
        else (
            "failed" if 200 not in statuses else "bad_body" if records is None else "ok"
        )
    )
    report = len(attempts), outcome, None if records is None else len(records)
    return RequestOutcome(
        attempts, attempts[-1] if attempts else None, payload, records, report
    )
