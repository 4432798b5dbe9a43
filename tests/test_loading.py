"""Tests for load validation, last-write-wins upserts, idempotency and recovery from interruption."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from feedmill.feeds import LEAGUES, MATCHES, PRO_MATCHES, PRO_PLAYERS, TEAMS
from feedmill.mappings import Field, Mapping
from feedmill.plans import loading
from feedmill.plans.records import quarantine_records, transform_fields
from feedmill.plans.refresh import refresh_from_service, refresh_warehouse
from feedmill.sources.stored import StoredTable
from feedmill.sources.tables import read_table
from tests import by_hand
from tests.awkward import MAPPINGS, catalog_row
from tests.helpers import (
    assert_same_rows,
    assert_same_warehouse,
    package,
    read_lines,
    read_rows,
    collect_rows,
    stopping_at,
    collect_sorted_tuples,
)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_quarantines_each_invalid_record_once(spark, request, folder, out_dir):
    data_dir = request.getfixturevalue(folder)
    expected = [
        {
            "package_id": row["id"],
            "pos": pos,
            "table_name": row["table_name"],
            "job_id": row["job_id"],
        }
        | {
            "reason": rejection[0],
            "bad_fields": rejection[1],
            "record": json.dumps(record),
        }
        for row in read_rows(data_dir, "staged_packages")
        if row["table_name"] in MAPPINGS
        and type(by_hand.parse_json(row["package"])) is list
        for pos, record in enumerate(json.loads(row["package"]))
        if (
            rejection := by_hand.validate_record(
                record, MAPPINGS[row["table_name"]], row["request_id"]
            )
        )
    ]
    loading.load_teams(spark, data_dir, out_dir)
    quarantine_df = read_table(spark, out_dir, loading.QUARANTINE).drop(
        "load_date", "request_id"
    )
    assert_same_rows(
        collect_rows(quarantine_df),
        [row for row in expected if row["table_name"] == "teams"],
        ("record",),
    )
    assert_same_rows(
        collect_rows(quarantine_records(spark, data_dir, out_dir)),
        expected,
        ("record",),
    )


def test_upsert_keeps_latest_record_with_nulls_and_duplicate_json_keys(spark, tables):
    existing = [{"league_id": key, "name": "old", "tier": "top"} for key in (1, 2, 4)]
    staged = [
        package(
            2,
            "leagues",
            [{"leagueid": 1, "name": "first"}, {"leagueid": "1", "name": "second"}],
        ),
        package(9, "leagues", [{"leagueid": 1, "name": "undated"}], load_date=None),
        package(
            3,
            "leagues",
            [],
            package='[{"leagueid": "x", "leagueid": 3}, {"leagueid": 2, "name": 5}]',
        ),
    ]
    loaded_df = loading.load_leagues(
        spark, tables(leagues_dict=existing, staged_packages=staged)
    )
    assert collect_sorted_tuples(loaded_df) == [
        (1, "second", None),
        (2, "old", "top"),
        (3, None, None),
        (4, "old", "top"),
    ]


def test_late_arriving_record_does_not_overwrite_newer_data(spark, tables, out_dir):
    newer = package(
        1, "leagues", [{"leagueid": 1, "name": "newer"}], load_date=datetime(2024, 3, 2)
    )
    older = package(
        2,
        "leagues",
        [{"leagueid": 1, "name": "older"}, {"leagueid": 2, "name": "older"}],
    )
    loading.load_leagues(spark, tables(staged_packages=[newer]), out_dir)
    loaded_df = loading.load_leagues(spark, tables(staged_packages=[older]), out_dir)
    assert collect_sorted_tuples(loaded_df) == [(1, "newer", None), (2, "older", None)]


def test_hero_feed_load_order_does_not_affect_result(spark, awkward_dir, tmp_path):
    loading.load_heroes(spark, awkward_dir, f"{tmp_path}/one")
    loading.load_hero_stats(spark, awkward_dir, f"{tmp_path}/other")
    assert_same_rows(
        collect_rows(loading.load_hero_stats(spark, awkward_dir, f"{tmp_path}/one")),
        collect_rows(loading.load_heroes(spark, awkward_dir, f"{tmp_path}/other")),
    )


@pytest.mark.parametrize("small_up_to", [0, 1 << 30], ids=["patched", "rewritten"])
def test_load_is_idempotent(spark, awkward_dir, out_dir, monkeypatch, small_up_to):
    monkeypatch.setattr(StoredTable, "rewrite_below_bytes", small_up_to)
    first_report = collect_rows(loading.load_all_feeds(spark, awkward_dir, out_dir))
    expected = [
        row | {"rows_before": row["rows_after"], "inserted": 0, "updated": 0}
        for row in first_report
    ]
    assert_same_rows(
        collect_rows(loading.load_all_feeds(spark, awkward_dir, out_dir)), expected
    )
    assert read_table(spark, out_dir, loading.QUARANTINE).count() == sum(
        row["rejected"] for row in first_report
    )


def test_new_feed_requires_only_catalog_row(spark, tables, out_dir):
    fields = (
        Field("town.name", "reason", "string", True),
        Field("seats", "pos", "bigint", False, "<value> * 2"),
    )
    venues = Mapping("venues", "venues_dict", "reason", fields)
    tags = Mapping(
        "tags",
        "teams_dict",
        "team_id",
        (TEAMS.fields[0], Field("tag", "table_name", "string")),
    )
    data_dir = tables(
        feed_catalog=[catalog_row(venues), catalog_row(tags)],
        teams_dict=[{"team_id": 1, "name": "kept"}],
        staged_packages=[
            package(
                1, "venues", [{"town.name": "Oslo", "seats": "21"}, {"town.name": 5}]
            ),
            package(2, "tags", [{"team_id": 1, "tag": "KPT"}]),
        ],
    )
    report_df = loading.load_all_feeds(spark, data_dir, out_dir)
    assert collect_sorted_tuples(report_df) == [
        ("teams_dict", 1, 0, 1, 1, 0),
        ("venues_dict", 0, 1, 0, 1, 1),
    ]
    assert collect_sorted_tuples(read_table(spark, out_dir, "venues_dict")) == [
        ("Oslo", 42)
    ]
    assert collect_sorted_tuples(read_table(spark, out_dir, "teams_dict")) == [
        (1, "kept", None, None, None, "KPT")
    ]


def test_upsert_key_is_configurable(spark, tables, out_dir):
    records = [{"hero_id": 1, "games": 5}, {"hero_id": 2, "games": 6}]
    data_dir = tables(
        staged_packages=[package(1, "pro_players_heroes", records, request_id=7)]
    )
    by_hero_df = loading.load_by_declared_keys(
        spark, data_dir, out_dir, keys={"pro_players_heroes": "hero_id"}
    )
    assert collect_sorted_tuples(
        by_hero_df.select("key_value", "games", "overwritten")
    ) == [(1, 5, 0), (2, 6, 0)]
    assert read_table(spark, out_dir, "pro_players_heroes_dim_by_hero_id").count() == 2


def test_transformations_can_be_sql_or_functions(spark, tables):
    mapping = LEAGUES.with_transformations(
        {"name": "upper(<value>) || '!'", "tier": F.length}
    )
    data_dir = tables(
        staged_packages=[
            package(
                1, "leagues", [{"leagueid": "x", "name": "cup", "tier": "top"}, 5, {}]
            )
        ]
    )
    assert collect_sorted_tuples(transform_fields(spark, data_dir, mapping)) == [
        (1, 0, None, "CUP!", 3),
        (1, 2, None, None, None),
    ]


def test_refresh_interrupted_at_each_stage_matches_uninterrupted_run(
    spark, awkward_dir, tmp_path
):
    baseline_dir = f"{tmp_path}/whole"
    resumed_dir = f"{tmp_path}/resumed"
    report = collect_rows(refresh_warehouse(spark, awkward_dir, baseline_dir))
    for table in ["responses", "extract_lines", "staged_packages", "heroes_dict"]:
        with stopping_at(table):
            refresh_warehouse(spark, awkward_dir, resumed_dir)
    assert_same_rows(
        collect_rows(refresh_warehouse(spark, awkward_dir, resumed_dir)), report
    )

    assert_same_warehouse(spark, baseline_dir, resumed_dir)
    assert len(read_lines(resumed_dir, "extract_lines")) == sum(
        row["requests"] for row in report
    )
    for table in [
        "load_jobs",
        "failed_requests",
        "staged_packages",
        loading.QUARANTINE,
    ]:
        assert (
            read_table(spark, resumed_dir, table).count()
            == read_table(spark, baseline_dir, table).count()
            > 0
        )


def test_refresh_keeps_last_logged_response(spark, tables, out_dir):
    def make_attempt(attempt_id, job_uid, hour, *names):
        body = json.dumps([{"account_id": 1, "name": name} for name in names])
        attempt = {
            "attempt_id": attempt_id,
            "job_uid": job_uid,
            "requested_at": datetime(2024, 3, 1, hour),
        }
        return attempt | {
            "table_name": "pro_players",
            "url": "",
            "status_code": 200,
            "body": body,
        }

    attempts = [
        make_attempt(1, "z", 9, "a", "b", "c", "d", "e"),
        make_attempt(3, "m", 1, "f", "g", "last"),
        make_attempt(2, "a", 5, "h"),
    ]
    refresh_warehouse(
        spark,
        tables(feed_catalog=[catalog_row(PRO_PLAYERS)], http_attempts=attempts),
        out_dir,
    )
    assert collect_sorted_tuples(
        read_table(spark, out_dir, "pro_players_dict").select("name")
    ) == [("last",)]
