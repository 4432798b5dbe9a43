"""Tests for partition-level overwrites of tables exported from the warehouse."""

from datetime import date, datetime
from pathlib import Path

import pytest

from feedmill.analytics.matches import match_star
from feedmill.plans.history import team_weekly_snapshots
from feedmill.sources.tables import open_stored, read_table
from tests.helpers import package, collect_sorted_tuples


def test_rebuilding_one_month_preserves_other_partitions(spark, tables, out_dir):
    def create_warehouse(duration):
        start_times = [datetime(2023, 4, 30, 23, 59), datetime(2023, 5, 1), None]
        matches = [
            {"match_id": n, "start_time": start, "duration": duration}
            for n, start in enumerate(start_times)
        ]
        return tables(
            pro_matches_fact=matches,
            matches_dim=[],
            leagues_dict=[],
            teams_dict=[],
            heroes_dict=[],
        )

    match_star(spark, create_warehouse(1), out_dir)
    rebuilt_df = match_star(spark, create_warehouse(2), out_dir, months=["2023-05"])
    assert collect_sorted_tuples(rebuilt_df.select("start_month", "duration")) == [
        (None, 1),
        ("2023-04", 1),
        ("2023-05", 2),
    ]
    replaced_paths = open_stored(spark, out_dir, "match_star").unused_folders()
    assert [Path(path).name for path in replaced_paths] == ["start_month=2023-05"]


def test_snapshots_overwrite_only_requested_dates(spark, tables, out_dir):
    def create_staging(rating):
        return tables(
            staged_packages=[package(1, "teams", [{"team_id": 1, "rating": rating}])]
        )

    team_weekly_snapshots(spark, create_staging(10), out_dir)
    rebuilt_df = team_weekly_snapshots(
        spark, create_staging(20), out_dir, date(2024, 3, 11), date(2024, 3, 11)
    )
    assert rebuilt_df.count() == 1
    stored_df = read_table(spark, out_dir, "team_snapshots").select(
        "snapshot_date", "rating"
    )
    assert collect_sorted_tuples(stored_df) == [
        (date(2024, 3, 4), 10),
        (date(2024, 3, 11), 20),
        (date(2024, 3, 18), 10),
    ]
    with pytest.raises(ValueError, match="Monday"):
        team_weekly_snapshots(
            spark, create_staging(10), out_dir, first=date(2024, 3, 12)
        )
