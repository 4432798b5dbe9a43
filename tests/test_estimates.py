"""Tests for the error bounds of approximate aggregations and for load anomaly detection."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime, timedelta
from random import Random

import pytest

from feedmill.analytics.leads import approx_lead_bands
from feedmill.feeds import LEAGUES, TEAMS
from feedmill.mappings import REQUEST_ID
from feedmill.monitoring.anomalies import detect_load_anomalies
from feedmill.monitoring.service import approx_latency_quantiles
from feedmill.monitoring.staging import approx_refreshed_keys
from feedmill.sources.tables import read_table
from tests import by_hand
from tests.awkward import MAPPINGS, catalog_row
from tests.helpers import package, read_rows, collect_rows, collect_sorted_tuples

parametrize_datasets = pytest.mark.parametrize(
    "folder", ["sample_dir", "awkward_dir", "empty_dir"]
)


def assert_quantiles(result_df, groups, quantiles, relative_error):
    actual = {
        row[: -len(quantiles) - 1]: row[-len(quantiles) - 1 :]
        for row in collect_sorted_tuples(result_df)
    }
    assert actual.keys() == groups.keys()
    for key, (count, *estimates) in actual.items():
        values = sorted(groups[key])
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip(quantiles, estimates):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(
                abs(rank - quantile * count) <= relative_error * count + 1
                for rank in ranks
            )


@parametrize_datasets
def test_latency_quantiles(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    groups = defaultdict(list)
    for attempt in by_hand.distinct(read_rows(data_dir, "http_attempts"), "attempt_id"):
        for feed in (
            (attempt["table_name"], None) if attempt["elapsed_ms"] is not None else ()
        ):
            groups[(feed,)].append(attempt["elapsed_ms"])
    assert_quantiles(
        approx_latency_quantiles(spark, data_dir), groups, [0.5, 0.95, 0.99], 0.002
    )


@parametrize_datasets
def test_lead_bands(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    groups = defaultdict(list)
    for match in read_rows(data_dir, "matches_dim"):
        for minute, gold in enumerate(match["radiant_gold_adv"] or []):
            if gold is not None:
                groups[match["patch"], minute].append(gold)
    assert_quantiles(approx_lead_bands(spark, data_dir), groups, [0.1, 0.5, 0.9], 0.01)


@parametrize_datasets
def test_refreshed_keys(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    daily_keys = defaultdict(list)
    for row in read_rows(data_dir, "staged_packages"):
        records = by_hand.parse_json(row["package"])
        if row["load_date"] and row["table_name"] in MAPPINGS and type(records) is list:
            key_sources = [
                field.source
                for field in MAPPINGS[row["table_name"]].fields
                if field.is_key
            ]
            for record in [
                record | {REQUEST_ID: row["request_id"]}
                for record in records
                if type(record) is dict
            ]:
                if None not in (
                    key := tuple(
                        by_hand.as_integer(record.get(source)) for source in key_sources
                    )
                ):
                    daily_keys[row["table_name"], row["load_date"].date()].append(key)

    estimates = collect_sorted_tuples(approx_refreshed_keys(spark, data_dir))
    assert {row[:2]: row[2] for row in estimates} == {
        feed_day: len(keys) for feed_day, keys in daily_keys.items()
    }
    for feed, day, _, daily_estimate, weekly_estimate in estimates:
        weekly_keys = {
            key
            for days_ago in range(7)
            for key in daily_keys.get((feed, day - timedelta(days_ago)), [])
        }
        assert daily_estimate == pytest.approx(
            len(set(daily_keys[feed, day])), rel=0.05, abs=2
        )
        assert weekly_estimate == pytest.approx(len(weekly_keys), rel=0.05, abs=2)


def test_weekly_key_counts_use_compact_sketches_after_staging_is_purged(
    spark, tables, out_dir
):
    for day, first_key in [(1, 0), (7, 20_000)]:
        records = [{"team_id": key} for key in range(first_key, first_key + 40_000)]
        staged = [package(1, "teams", records, load_date=datetime(2024, 3, day))]
        data_dir = tables(feed_catalog=[catalog_row(TEAMS)], staged_packages=staged)
        result_df = approx_refreshed_keys(spark, data_dir, out_dir)
    assert [row[-1] for row in collect_sorted_tuples(result_df)] == pytest.approx(
        [40_000, 60_000], rel=0.05
    )
    assert all(
        len(row["sketch"]) < 17_000
        for row in collect_rows(read_table(spark, out_dir, "key_sketches"))
    )


def test_late_package_adds_to_counts_for_purged_day(spark, tables, out_dir):
    for package_id, keys in [(1, range(50)), (2, range(45, 55)), (2, range(45, 55))]:
        staged = [package(package_id, "teams", [{"team_id": key} for key in keys])]
        data_dir = tables(feed_catalog=[catalog_row(TEAMS)], staged_packages=staged)
        result_df = approx_refreshed_keys(spark, data_dir, out_dir)
    assert collect_sorted_tuples(result_df.select("records", "day_keys")) == [(60, 55)]


def test_flags_only_injected_anomalies(spark, tables):
    rng = Random(1)

    def make_load(job_id, size, null_rate=0.05, invalid_rate=0.02):
        records = [
            {"leagueid": "x" if rng.random() < invalid_rate else key, "tier": "top"}
            | ({} if rng.random() < null_rate else {"name": "Cup"})
            for key in range(size)
        ]
        return package(job_id, "leagues", records, job_id=job_id)

    normal = [make_load(job_id, rng.randint(80, 120)) for job_id in range(60)]
    anomalous = [
        make_load(100, 5),
        make_load(101, 2000),
        make_load(102, 100, null_rate=1),
        make_load(103, 100, invalid_rate=0.4),
    ]
    anomalous += [
        make_load(104, 0),
        make_load(105, 100) | {"package": '[{"leagueid": 1}, {"lea'},
    ]
    data_dir = tables(
        feed_catalog=[catalog_row(LEAGUES)],
        load_jobs=[],
        staged_packages=normal + anomalous,
    )
    loads_df = detect_load_anomalies(spark, data_dir)
    assert loads_df.count() == 66
    assert collect_sorted_tuples(
        loads_df.filter("is_anomaly").select("job_id", "reasons")
    ) == [
        (100, ["low_volume"]),
        (101, ["high_volume"]),
        (102, ["many_nulls"]),
        (103, ["many_rejections"]),
        (104, ["no_records", "low_volume"]),
        (105, ["no_records", "unreadable_packages", "low_volume"]),
    ]


def test_load_counts_include_every_staged_record(spark, awkward_dir, awkward):
    expected_counts = defaultdict(int)
    for row in awkward["staged_packages"]:
        records = by_hand.parse_json(row["package"])
        if row["table_name"] in MAPPINGS:
            expected_counts[row["job_id"], row["table_name"]] += (
                len(records) if type(records) is list else 0
            )
    loads = collect_rows(detect_load_anomalies(spark, awkward_dir))
    assert {
        (load["job_id"], load["table_name"]): load["records"] for load in loads
    } == expected_counts
