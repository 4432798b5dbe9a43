"""Tests that reloads, rollbacks, backfills and key transformations match a pure-Python reference implementation."""

import hashlib
import json
from collections import Counter
from shutil import copytree
from unittest.mock import patch

import pytest

from feedmill.feeds import LEAGUES, PRO_PLAYERS, PRO_PLAYERS_HEROES
from feedmill.mappings import Field
from feedmill.plans import loading, repairs
from feedmill.schemas import WAREHOUSE_TABLES
from feedmill.sources.catalog import read_mappings
from feedmill.sources.tables import open_stored, read_table
from tests import by_hand
from tests.helpers import (
    assert_same_rows,
    assert_same_warehouse,
    package,
    read_rows,
    collect_rows,
    stopping_at,
    collect_sorted_tuples,
)


def corrected(record, mapping):
    def correct_value(value, value_type):
        if value == "n/a":
            return None
        if (
            value_type == "string"
            and type(value) is dict
            and type(value.get("text")) is str
        ):
            return value["text"]
        is_epoch_millis = (
            value_type == "epoch" and (by_hand.as_integer(value) or 0) > 253402300799
        )
        return by_hand.as_integer(value) // 1000 if is_epoch_millis else value

    if type(record) is not dict:
        return record
    return record | {
        field.source: correct_value(record.get(field.source), field.value_type)
        for field in mapping.fields
    }


def test_reload_recovers_records_in_arrival_order_and_resumes_after_failure(
    spark, sample_dir, out_dir
):
    staged = read_rows(sample_dir, "staged_packages")
    expected = []
    for mapping in read_mappings(spark, sample_dir):
        corrected_records = by_hand.records_in_arrival_order(staged, mapping, corrected)
        latest = {record.key: record for record in corrected_records}
        for original, record in zip(
            by_hand.records_in_arrival_order(staged, mapping), corrected_records
        ):
            if original.key is None:
                outcome = (
                    "rejected"
                    if record.key is None
                    else "loaded" if latest[record.key] is record else "superseded"
                )
                stored_row = record.key and json.dumps(latest[record.key].row)
                expected.append(
                    (
                        record.package_id,
                        record.pos,
                        mapping.feed,
                        outcome,
                        record.key,
                        stored_row,
                    )
                )
    assert {row[3] for row in expected} == {"rejected", "loaded", "superseded"}

    with stopping_at(loading.QUARANTINE, skip=1):
        repairs.reload_quarantined_records(spark, sample_dir, out_dir)
    report_df = repairs.reload_quarantine(spark, sample_dir, out_dir)
    assert_same_rows(
        collect_rows(report_df),
        [dict(zip(report_df.columns, row)) for row in expected],
        ("stored_row",),
    )
    quarantined_df = (
        read_table(spark, out_dir, loading.QUARANTINE)
        .filter("reason is not null")
        .select("package_id", "pos")
    )
    assert collect_sorted_tuples(quarantined_df) == sorted(
        row[:2] for row in expected if row[3] == "rejected"
    )


def test_unknown_corrections_and_duplicate_fields_are_rejected_before_reading_data(
    spark, tables, awkward
):
    data_dir = tables(feed_catalog=awkward["feed_catalog"])
    with pytest.raises(ValueError, match="unknown corrections"):
        repairs.reload_quarantined_records(spark, data_dir, corrections=["guess"])
    with pytest.raises(ValueError, match="more than once"):
        repairs.backfill_added_fields(
            spark, data_dir, added={"heroes": [Field("bans", "pro_ban", "bigint")]}
        )


def test_rollback_matches_full_load_without_the_job(
    spark, awkward, tables, out_dir, tmp_path
):
    extra_packages = [
        package(10**6, "teams", [{"team_id": 777}, {"team_id": 778}]),
        package(10**6 + 1, "heroes", [{"id": 777, "localized_name": "bad"}]),
        package(10**6 + 2, "hero_stats", [{"id": 777, "pro_ban": 1}], job_id=None),
    ]
    staged = awkward["staged_packages"] + extra_packages
    inputs = awkward | {
        "staged_packages": staged,
        "teams_dict": [*awkward["teams_dict"], {"team_id": 777, "wins": 3}],
    }
    data_dir, expected = tables(**inputs), []
    for mapping in read_mappings(spark, data_dir):
        valid_records = [
            record
            for record in by_hand.records_in_arrival_order(staged, mapping)
            if record.key
        ]
        latest_from_other_jobs = {
            record.key: record for record in valid_records if record.job_id != 1
        }
        initial_rows = {
            by_hand.format_row_key(row, mapping): by_hand.to_source_format(row, mapping)
            for row in inputs.get(mapping.table, [])
        }
        for key in [
            key
            for key, latest in {record.key: record for record in valid_records}.items()
            if latest.job_id == 1
        ]:
            if fallback := latest_from_other_jobs.get(key):
                expected.append(
                    (
                        mapping.feed,
                        key,
                        "replaced",
                        fallback.package_id,
                        fallback.pos,
                        json.dumps(fallback.row),
                    )
                )
            else:
                action, row = (
                    ("restored", json.dumps(initial_rows[key]))
                    if key in initial_rows
                    else ("removed", None)
                )
                expected.append((mapping.feed, key, action, None, None, row))
    assert len(Counter(row[2] for row in expected)) == 3

    with stopping_at("heroes_dict", skip=1):
        repairs.rollback_load_job(spark, data_dir, out_dir, job_id=1)
    report_df = repairs.undo_job(spark, data_dir, out_dir, 1)
    assert_same_rows(
        collect_rows(report_df),
        [dict(zip(report_df.columns, row)) for row in expected],
        ("stored_row",),
    )

    loading.load_teams(spark, str(copytree(data_dir, tmp_path / "again")), out_dir)
    without_job_dir = tables(
        **inputs | {"staged_packages": [row for row in staged if row["job_id"] != 1]}
    )
    loading.load_all_feeds(spark, without_job_dir, f"{tmp_path}/without")
    assert_same_warehouse(spark, out_dir, f"{tmp_path}/without")
    assert_same_rows(
        *[
            collect_rows(read_table(spark, f, loading.QUARANTINE))
            for f in (out_dir, f"{tmp_path}/without")
        ]
    )


def rewritten_tables(spark, warehouse_dir):
    return [
        name
        for name in WAREHOUSE_TABLES
        if len(open_stored(spark, warehouse_dir, name).commits()) > 1
    ]


def test_rollback_rewrites_only_affected_tables(spark, awkward, tables, out_dir):
    # Synthetic packages covering a null job ID, a duplicate ID and key, a null key, no records and unknown feeds.
    staged = [
        package(
            1,
            "leagues",
            [{"leagueid": 1, "name": "kept"}, {"leagueid": 3}],
            job_id=None,
        ),
        *[
            package(
                2,
                "leagues",
                [
                    {"leagueid": 1, "name": "bad"},
                    {"leagueid": 2},
                    {"leagueid": None},
                    7,
                ],
            )
        ]
        * 2,
        package(3, "leagues", []),
        package(4, "teams", [{"team_id": 1}, {"team_id": None}], job_id=2),
        *[
            package(10 + n, feed, [{}])
            for n, feed in enumerate([None, *(f"unknown_{n}" for n in range(60))])
        ],
    ]
    data_dir = tables(feed_catalog=awkward["feed_catalog"], staged_packages=staged)
    assert collect_sorted_tuples(
        repairs.rollback_load_job(spark, data_dir, out_dir)
    ) == [
        ("leagues", "1", "replaced", 1, 0, '{"league_id":1,"name":"kept","tier":null}'),
        ("leagues", "2", "removed", None, None, None),
    ]
    assert rewritten_tables(spark, out_dir) == ["leagues_dict"]
    assert collect_sorted_tuples(read_table(spark, out_dir, "leagues_dict")) == [
        (1, "kept", None),
        (3, None, None),
    ]
    assert collect_sorted_tuples(
        read_table(spark, out_dir, loading.QUARANTINE).select("package_id", "pos")
    ) == [(4, 1)]


@pytest.mark.parametrize("job_id", [None, 5])
def test_rollback_without_matching_job_is_noop(spark, awkward, tables, out_dir, job_id):
    staged = [package(1, "leagues", [{"leagueid": 1}, {"leagueid": None}], job_id=None)]
    data_dir = tables(feed_catalog=awkward["feed_catalog"], staged_packages=staged)
    report_df = repairs.rollback_load_job(spark, data_dir, out_dir, job_id)
    assert report_df.columns == [
        "table_name",
        "row_key",
        "action",
        "package_id",
        "pos",
        "stored_row",
    ]
    assert report_df.isEmpty() and not rewritten_tables(spark, out_dir)
    assert read_table(spark, out_dir, loading.QUARANTINE).count() == 1


def test_initial_load_and_rollback_parse_staging_once(spark, awkward, tables, out_dir):
    staged = [
        package(job, "leagues", [{"leagueid": 1}, {"leagueid": None}], job_id=job)
        for job in (1, 2, 3)
    ]
    data_dir = tables(feed_catalog=awkward["feed_catalog"], staged_packages=staged)

    def run_rollback(job_id):
        return collect_sorted_tuples(
            repairs.rollback_load_job(spark, data_dir, out_dir, job_id).select(
                "action", "package_id"
            )
        )

    with patch.object(
        loading, "mapped_records", wraps=loading.mapped_records
    ) as parse_spy:
        assert run_rollback(3) == [("replaced", 2)]
    assert parse_spy.call_count == 1
    # The next incremental load finds no new records, so the rollback cannot rely on its parsed output.
    assert run_rollback(2) == [("replaced", 1)]
    assert collect_sorted_tuples(
        read_table(spark, out_dir, loading.QUARANTINE).select("job_id")
    ) == [(1,)]


def test_backfill_populates_only_new_columns(spark, sample_dir, out_dir):
    staged = read_rows(sample_dir, "staged_packages")
    expected = []
    for mapping in read_mappings(spark, sample_dir):
        added_fields = repairs.ADDED_FIELDS.get(mapping.feed, ())
        latest = {
            record.key: record
            for record in by_hand.records_in_arrival_order(
                staged, mapping.with_fields(*added_fields)
            )
        }
        for field in added_fields:
            for key in [
                row[mapping.unique_field]
                for row in read_rows(sample_dir, mapping.table)
            ]:
                record = latest.get(str(key))
                value = record and record.row[field.target]
                serialized = (
                    value if value is None or type(value) is str else json.dumps(value)
                )
                expected.append(
                    (
                        mapping.table,
                        key,
                        field.target,
                        serialized,
                        record and record.package_id,
                    )
                )
    for _ in range(2):
        assert collect_sorted_tuples(
            repairs.backfill_added_fields(spark, sample_dir, out_dir)
        ) == sorted(expected)
    teams_df = read_table(spark, out_dir, "teams_dict")
    assert teams_df.dtypes[-2:] == [("tag", "string"), ("verified", "boolean")]
    assert_same_rows(
        collect_rows(teams_df.drop("tag", "verified")),
        read_rows(sample_dir, "teams_dict"),
    )


def test_player_feeds_join_on_pseudonymized_key(spark, awkward_dir, awkward):
    def get_latest_rows(mapping):
        return {
            r.key: r.row
            for r in by_hand.records_in_arrival_order(
                awkward["staged_packages"], mapping
            )
            if r.key
        }.values()

    team_by_player = {
        row["account_id"]: row["team_id"] for row in get_latest_rows(PRO_PLAYERS)
    }
    hero_rows = list(get_latest_rows(PRO_PLAYERS_HEROES))
    hero_rows += [
        {"account_id": player}
        for player in team_by_player.keys() - {row["account_id"] for row in hero_rows}
    ]
    expected = [
        {
            "player_key": hashlib.sha256(
                f"player:{row['account_id']}".encode()
            ).hexdigest()
        }
        | {name: row.get(name) for name in ("hero_id", "games", "wins")}
        | {"team_id": team_by_player.get(row["account_id"])}
        for row in hero_rows
    ]
    assert_same_rows(
        collect_rows(loading.load_transformed_keys(spark, awkward_dir)), expected
    )


def test_key_transformed_to_null_is_quarantined(spark, tables, out_dir):
    staged = [
        package(1, "leagues", [{"leagueid": 0}, {"leagueid": 1}]),
        package(2, "leagues", [{"leagueid": "0"}]),
    ]
    mapping = LEAGUES.with_transformations({"leagueid": "zero_to_null"})
    assert collect_sorted_tuples(
        loading.load_feed(spark, tables(staged_packages=staged), out_dir, mapping)
    ) == [(1, None, None)]
    quarantined = collect_sorted_tuples(
        read_table(spark, out_dir, loading.QUARANTINE).select(
            "reason", "bad_fields", "record"
        )
    )
    expected = [("null_key", ["leagueid"], {"leagueid": value}) for value in ("0", 0)]
    assert [
        (reason, fields, json.loads(record)) for reason, fields, record in quarantined
    ] == expected
