"""Parse, build and update envelopes, the JSON objects that pass results between the stages of a load.

An envelope has ``stage``, ``start_time``, ``end_time``, ``data`` (the payload), ``logs`` and ``meta``.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions import json_values as js
from feedmill.functions.columns import typed_literal
from feedmill.functions.times import format_time
from feedmill.operators.packaging import split_into_packages

# Log keys and messages that envelope consumers depend on.
ATTEMPT_KEY_PREFIX = "Try: "
EXTRACTED_MESSAGE = "Data was extracted successfully"
BAD_STATUS_PREFIX = "Status code of response is "
PACKAGED_MESSAGE = "Data package created successfully"

# Default field values of an empty envelope, as JSON strings.
ENVELOPE_DEFAULTS = {
    "stage": "null",
    "start_time": "null",
    "end_time": "null",
    "data": "[]",
    "logs": "{}",
    "meta": "{}",
}


def parse_envelopes(lines: DataFrame) -> DataFrame:
    """Parse each ``envelope`` into a ``document`` column and extract its header fields.

    Missing or wrongly typed values become null. No rows are dropped.
    """
    return js.with_parsed_document(lines, "envelope").withColumns(_header_columns())


def packaging_errors() -> Column:
    """Return the validation errors that prevent packaging a parsed envelope, or an empty array if it is valid."""
    bad_data = F.when(F.isnull("n_records"), "bad_data")
    bad_size = F.when(F.zeroifnull("data_package_size") < 1, "bad_size")
    field_errors = F.array_compact(F.array(bad_data, bad_size))
    return F.when(F.col("readable"), field_errors).otherwise(
        F.array(F.lit("not_object"))
    )


def with_packages(parsed: DataFrame) -> DataFrame:
    """Add validation errors as ``reasons``. For valid rows, build ``packages`` and set ``envelope`` to null."""
    is_valid = F.array_size("reasons") == 0
    output_cols = {
        "packages": F.when(is_valid, _build_packages()),
        "envelope": F.when(~is_valid, F.col("envelope")),
    }
    return (
        parsed.withColumn("reasons", packaging_errors())
        .withColumns(output_cols)
        .drop("document", "n_records")
    )


def get_rejected_lines(packaged: DataFrame) -> DataFrame:
    """Return the original lines rejected by ``with_packages``, with their rejection reasons."""
    return packaged.filter(F.array_size("reasons") > 0).select(
        "line_id", "received_at", "envelope", "reasons"
    )


def log_messages(statuses: Column) -> Column:
    """Build one log message per attempt. A null status means the call failed to connect."""

    def format_message(status: Column) -> Column:
        failure_message = F.concat(
            F.lit(BAD_STATUS_PREFIX), F.coalesce(status.cast("string"), F.lit("none"))
        )
        return F.when(status == 200, EXTRACTED_MESSAGE).otherwise(failure_message)

    return F.transform(statuses, format_message)


def attempt_log(statuses: Column, first_try: Column | int = 0) -> Column:
    """Build a map of log messages for a request's attempts, with keys numbered from ``first_try``."""

    def build_entry(message: Column, index: Column) -> Column:
        return F.struct(
            F.concat(F.lit(ATTEMPT_KEY_PREFIX), (index + first_try).cast("string")),
            message,
        )

    return F.map_from_entries(F.transform(log_messages(statuses), build_entry))


def build_extract_envelope() -> Column:
    """Serialize a response as a single-line JSON envelope. ``data`` is null for a failed request."""
    meta = F.struct("job_uid", "table_name", "data_package_size", "request_id")
    data = F.when(F.col("is_json"), F.col("body"))
    return _serialize_envelope(
        "extract",
        "started_at",
        "ended_at",
        attempt_log(F.col("statuses"), F.col("first_try")),
        meta,
        data,
    )


def build_package_envelope(
    package: Column, uid: Column, number: Column, total: Column, loaded_at: Column
) -> Column:
    """Serialize a package of the row's feed as a single-line JSON envelope. ``package`` must be valid JSON or null."""
    meta = F.struct(
        "table_name",
        uid.alias("package_uid"),
        number.alias("package_number"),
        total.alias("packages_total"),
    )
    return _serialize_envelope(
        "package", loaded_at, loaded_at, F.lit(PACKAGED_MESSAGE), meta, package
    )


def update_envelopes(
    lines: DataFrame,
    stage: str,
    end_time: Column,
    start_time: Column | None = None,
    data: Column | None = None,
    logs: Column | None = None,
    **meta: Column,
) -> DataFrame:
    """Set each envelope's stage, end time and non-null ``meta`` values, preserving its other fields.

    If provided, also set ``start_time`` and ``data`` (a JSON string or null) and merge in the ``logs`` map.
    A line that is not a JSON object falls back to ``ENVELOPE_DEFAULTS``, and a plain string log is
    stored under the key ``message``. ``meta`` may reference the columns added by ``parse_envelopes``.
    The result contains the updated ``envelope``, plus its ``logs`` and ``meta`` as map columns.
    """
    document = F.col("document")
    empty_map = typed_literal({}, "map<string, string>")
    members = F.coalesce(
        js.member_texts(F.col("envelope"), document),
        typed_literal(ENVELOPE_DEFAULTS, "map<string, string>"),
    )
    parsed = parse_envelopes(lines).withColumn("_members", members)

    def get_nested_members(name: str) -> Column:
        return js.member_texts(F.col("_members")[name], js.at(document, f"$.{name}"))

    is_string_log = F.isnotnull(js.string(js.at(document, "$.logs")))
    wrapped_log = F.when(
        is_string_log, F.create_map(F.lit("message"), F.col("_members")["logs"])
    )
    parsed = parsed.withColumns(
        {
            "logs": F.coalesce(get_nested_members("logs"), wrapped_log, empty_map),
            "meta": F.coalesce(get_nested_members("meta"), empty_map),
        }
    )
    for key, value in meta.items():
        updated_meta = js.put(F.col("meta"), **{key: js.scalar_text(value)})
        parsed = parsed.withColumn(
            "meta", F.when(F.isnotnull(value), updated_meta).otherwise(F.col("meta"))
        )

    if logs is not None:
        messages = F.transform_values(logs, lambda _, message: js.scalar_text(message))
        parsed = parsed.withColumn("logs", js.merge_maps(F.col("logs"), messages))

    updates = {"stage": F.lit(stage), "end_time": end_time} | (
        {} if start_time is None else {"start_time": start_time}
    )
    json_updates = {name: js.scalar_text(value) for name, value in updates.items()}
    json_updates |= {name: js.object_text(F.col(name)) for name in ("logs", "meta")}
    if data is not None:
        json_updates["data"] = F.coalesce(js.to_single_line(data), F.lit("null"))
    updates["envelope"] = js.object_text(js.put(F.col("_members"), **json_updates))
    return parsed.withColumns(updates).drop("_members", "document")


@cache
def _header_columns() -> dict[str, Column]:
    document = F.col("document")
    return {
        "readable": js.is_object(document),
        "stage": js.string(js.at(document, "$.stage")),
        "start_time": js.string(js.at(document, "$.start_time")),
        "end_time": js.string(js.at(document, "$.end_time")),
        "table_name": js.string(js.at(document, "$.meta.table_name")),
        "job_uid": F.lower(js.string(js.at(document, "$.meta.job_uid"))),
        "request_id": js.integer(js.at(document, "$.meta.request_id")),
        "data_package_size": js.integer(js.at(document, "$.meta.data_package_size")),
        "n_records": js.record_count(document, "$.data"),
    }


@cache
def _build_packages() -> Column:
    document = F.col("document")
    # Common case: when the payload is an array of objects, extract the records directly from the raw JSON.
    raw_records = F.from_json(
        "envelope", "data array<string>", js.UNLIMITED_PARSER_OPTIONS
    )["data"]
    object_records = F.when(js.contains_only_objects(document, "$.data"), raw_records)
    fallback_records = js.record_texts(
        F.from_json("envelope", "data string", js.UNLIMITED_PARSER_OPTIONS)["data"],
        js.at(document, "$.data"),
    )
    return split_into_packages(
        F.coalesce(object_records, fallback_records), F.col("data_package_size")
    )


def _serialize_envelope(
    stage: str,
    start: Column | str,
    end: Column | str,
    logs: Column,
    meta: Column,
    data: Column,
) -> Column:
    header = F.struct(
        F.lit(stage).alias("stage"),
        format_time(start).alias("start_time"),
        format_time(end).alias("end_time"),
        logs.alias("logs"),
        meta.alias("meta"),
    )
    # Concatenate the raw payload to avoid parsing and reserializing it.
    json_prefix = F.regexp_replace(
        F.to_json(header, js.KEEP_NULLS_OPTIONS), r"\}\z", ',"data":'
    )
    return F.concat(
        json_prefix, F.coalesce(js.to_single_line(data), F.lit("null")), F.lit("}")
    )
