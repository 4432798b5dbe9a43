"""Tests for strict, standards-compliant JSON parsing. The malformed inputs are synthetic."""

import json
from datetime import date, datetime
from uuid import UUID

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedmill.functions import json_values as js
from feedmill.functions import times
from feedmill.functions.columns import stable_uid
from feedmill.functions.value_types import VALUE_TYPES
from feedmill.mappings import Field, Mapping
from feedmill.operators.records import mapped_records
from feedmill.schemas import TABLES
from tests import by_hand
from tests.awkward import MISTYPED_VALUES, MALFORMED_PAYLOADS, INVALID_RECORDS, SCALARS
from tests.helpers import create_df, collect_rows, collect_sorted_tuples

scalars = (
    st.none()
    | st.booleans()
    | st.integers(-(10**45), 10**45)
    | st.integers(-(2**31) - 2, 2**31 + 2)
    | st.integers(-(2**63) - 2, 2**63 + 2).map(str)
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(max_size=5)
)
names = st.sampled_from(["hero_id", "is_pick", "team", "Team", "", "a.b", "é"])
values = st.recursive(
    scalars,
    lambda children: st.lists(children, max_size=3) | st.dictionaries(names, children),
    max_leaves=8,
)
batch_settings = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)


def evaluate(spark, texts, /, **columns):
    input_df = create_df(spark, "place int, text string", list(enumerate(texts)))
    parsed_df = js.with_parsed_document(input_df, "text").select(
        "place", *[column.alias(name) for name, column in columns.items()]
    )
    return sorted(collect_rows(parsed_df), key=lambda row: row.pop("place"))


def test_parser_accepts_only_single_well_formed_json_value(spark):
    non_standard = [
        "[NaN]",
        "[Infinity]",
        "['a']",
        "[01]",
        "[1,]",
        "[+1]",
        "[.5]",
        '["a\tb"]',
        "{a: 1}",
        "[1] // note",
    ]
    malformed = [
        "1,2",
        "1]",
        "1],[2",
        '"a',
        "[",
        "]",
        "[1",
        "\ufeff[1]",
        "tru",
        "nullx",
    ]
    texts = [
        None,
        *MALFORMED_PAYLOADS,
        *SCALARS,
        *non_standard,
        *malformed,
        " [1]\r\n",
        "{}",
        '{"a": 1, "a": 2}',
        "-0",
        "1e2",
    ]
    texts += [
        '["\\x"]',
        '["\\u12"]',
        '[1],"other":[2]',
        '[1]},"pair":{"a":[2]',
        "[1]}}",
        "[]",
    ]
    array_col = js.parse_with_schema(F.col("text"), "array<string>")
    actual = evaluate(
        spark, texts, is_json=F.isnotnull("document"), is_list=F.isnotnull(array_col)
    )
    for text, row in zip(texts, actual, strict=True):
        value = by_hand.parse_json(text)
        assert row == {
            "is_json": value is not by_hand.NOT_JSON,
            "is_list": type(value) is list,
        }, text


def test_key_lookup_uses_last_duplicate_and_is_case_sensitive(spark):
    id_col = js.integer(js.at(F.col("document"), "$.id"))
    actual = evaluate(
        spark, ['{"id": "x", "id": 2}', '{"id": 2, "id": null}', '{"Id": 1}'], id=id_col
    )
    assert actual == [{"id": 2}, {"id": None}, {"id": None}]


@batch_settings
@given(st.lists(values, min_size=40, max_size=40))
@example(
    [
        *MISTYPED_VALUES,
        *INVALID_RECORDS,
        "007",
        "-0",
        "7\n",
        "٧",
        2**63 - 1,
        -(2**63),
        1e2,
        [None],
        [{"team": 2**31}],
    ]
)
def test_type_detection_and_validation_match_python_reference(spark, batch):
    document = F.col("document")
    checks = {
        name: value_type.fits(document) for name, value_type in VALUE_TYPES.items()
    }
    actual = evaluate(
        spark,
        map(json.dumps, batch),
        kind=js.kind(document),
        whole=js.integer(document),
        **checks,
    )
    assert actual == [
        {"kind": by_hand.kind(value), "whole": by_hand.as_integer(value)}
        | {name: by_hand.fits(value, name) for name in VALUE_TYPES}
        for value in batch
    ]


@batch_settings
@given(st.lists(values, min_size=40, max_size=40))
@example([MISTYPED_VALUES, INVALID_RECORDS, [{"wins": 7.0, "id": 10**44 + 1}]])
def test_record_texts_preserve_values_and_numeric_types(spark, batch):
    actual = evaluate(
        spark,
        map(json.dumps, batch),
        texts=js.record_texts(F.col("text"), F.col("document")),
    )
    decoded = [
        None if row["texts"] is None else [json.loads(text) for text in row["texts"]]
        for row in actual
    ]
    assert repr(decoded) == repr([by_hand.extract_records(value) for value in batch])


@batch_settings
@given(st.lists(values, min_size=30, max_size=30))
@example(
    [
        *MISTYPED_VALUES,
        *INVALID_RECORDS,
        "NaN",
        "Infinity",
        "1e5",
        '"quoted"',
        1e22,
        [1, 2],
        [1.0],
        [{"team": 1}],
        [[]],
    ]
)
@example(
    [
        times.MIN_EPOCH - 1,
        times.MIN_EPOCH,
        times.MAX_EPOCH,
        times.MAX_EPOCH + 1,
        [{"team": 2**31}],
    ]
)
def test_fast_path_parser_enforces_validation_rules(spark, batch):
    typed_fields = [Field(name, name, name) for name in VALUE_TYPES]
    mapping = Mapping(
        "feed", "table", "key", (Field("key", "key", "bigint", True), *typed_fields)
    )
    raw_values = [
        *map(json.dumps, batch),
        "1e400",
        "NaN",
        "'a'",
        '1, "key": null',
        '1}],"more":[{"key": 1',
    ]
    texts = [
        f'[{{"key": 1, "{name}": {text}}}]'
        for text in raw_values
        for name in VALUE_TYPES
    ]
    rows = [
        (package_id, None, text, None, None, "feed")
        for package_id, text in enumerate(texts)
    ]
    mapped_df = mapped_records(
        create_df(spark, TABLES["staged_packages"], rows), [mapping]
    )
    assert collect_sorted_tuples(
        mapped_df.select("package_id", "reason", "bad_fields")
    ) == [
        (
            package_id,
            *(
                by_hand.validate_record(json.loads(text)[0], mapping, None)
                or (None, None)
            ),
        )
        for package_id, text in enumerate(texts)
        if by_hand.parse_json(text) is not by_hand.NOT_JSON
    ]


def test_parse_time_requires_valid_timestamp_in_exact_format(spark):
    texts = [
        "2024-02-29 23:59:59",
        "2023-02-29 10:00:00",
        "2024-03-01 10:00:60",
        "2024-03-01",
        "0000-01-01 00:00:00",
    ]
    actual = evaluate(
        spark,
        [*texts, "2024-03-01 10:00:00\n", None],
        time=times.parse_time(F.col("text")),
    )
    assert [row["time"] for row in actual] == [datetime(2024, 2, 29, 23, 59, 59)] + [
        None
    ] * 6


def test_formats_epoch_seconds_as_utc_strings(spark):
    seconds = [
        0,
        -1,
        1_600_000_000,
        times.MIN_EPOCH,
        times.MAX_EPOCH,
        times.MAX_EPOCH + 1,
        None,
    ]
    formatted_col = times.format_time(times.from_epoch(js.epoch(F.col("document"))))
    assert [
        row["time"]
        for row in evaluate(spark, map(json.dumps, seconds), time=formatted_col)
    ] == [
        "1970-01-01 00:00:00",
        "1969-12-31 23:59:59",
        "2020-09-13 12:26:40",
        "0001-01-01 00:00:00",
        "9999-12-31 23:59:59",
        None,
        None,
    ]


def test_retention_counts_whole_days():
    assert times.retention_start(datetime(2024, 3, 15, 23, 59), 60) == date(2024, 1, 15)
    with pytest.raises(ValueError):
        times.retention_start(date(2024, 3, 15), -1)


def test_uids_are_deterministic_and_distinguish_null_from_strings(spark):
    uids = [
        row["uid"]
        for row in evaluate(spark, ["a", "a", "", None, "null"], uid=stable_uid("text"))
    ]
    assert uids[0] == uids[1] and len(set(uids)) == 4
    assert all(str(UUID(uid)) == uid and UUID(uid).version == 3 for uid in uids)
