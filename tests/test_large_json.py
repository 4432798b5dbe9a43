"""Tests that oversized JSON values do not affect other records or cause silent data loss.

The oversized and malformed values are synthetic.
"""

import json

import pytest
from pyspark.sql import functions as F

from feedmill.feeds import TEAMS
from feedmill.functions import json_values as js
from feedmill.plans.loading import QUARANTINE, load_teams
from feedmill.sources.tables import read_table
from tests.helpers import create_df, package, collect_rows, collect_sorted_tuples

LONG_STRING = "x" * 20_100_000
LONG_NUMBER = int("7" * 1100)


def test_loads_valid_and_quarantines_invalid_records_with_oversized_numbers(
    spark, tables, out_dir
):
    digits = "1" * 1100
    records = [
        {"team_id": 1, "name": digits, "other": LONG_NUMBER},
        {"team_id": 2, "wins": LONG_NUMBER},
    ]
    staged = [
        package(1, "teams", records),
        package(2, "teams", [], package=f'[{{"team_id": "3", "rating": 0.{digits}}}]'),
    ]
    loaded_df = load_teams(spark, tables(staged_packages=staged), out_dir).select(
        "team_id", "name", "rating"
    )
    assert collect_sorted_tuples(loaded_df) == [(1, digits, None), (3, None, 1 / 9)]
    [quarantined_row] = collect_rows(read_table(spark, out_dir, QUARANTINE))
    assert (
        quarantined_row["reason"],
        json.loads(quarantined_row["record"])["wins"],
    ) == ("bad_value", LONG_NUMBER)


@pytest.mark.parametrize(
    ("key", "field", "loaded"), [(1, "other", 2), ("1", "other", 2), (1, "name", 1)]
)
def test_oversized_string_is_rejected_only_in_mapped_field(
    spark, tables, out_dir, key, field, loaded
):
    staged = [
        package(1, "teams", [{"team_id": key, field: LONG_STRING}, {"team_id": 2}])
    ]
    assert load_teams(spark, tables(staged_packages=staged), out_dir).count() == loaded
    quarantine_df = read_table(spark, out_dir, QUARANTINE).select(
        "reason", "bad_fields", F.length("record") > len(LONG_STRING)
    )
    assert collect_sorted_tuples(quarantine_df) == [("too_large", ["name"], True)] * (
        2 - loaded
    )


def can_parse(spark, text):
    return (
        create_df(spark, "text string", [(text,)])
        .select(F.isnotnull(js.parse(F.col("text"))))
        .first()[0]
    )


@pytest.mark.parametrize(
    "text",
    ["[" * 1200 + "]" * 1200, json.dumps({"n" * 60_000: 1})],
    ids=["deep", "long name"],
)
def test_valid_json_over_parser_limits_raises_and_malformed_json_returns_null(
    spark, text
):
    with pytest.raises(Exception, match="too large or too deep"):
        can_parse(spark, text)
    assert not can_parse(spark, text[:-1]) and not can_parse(spark, f"[0{LONG_NUMBER}]")
