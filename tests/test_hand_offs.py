"""Tests for incremental processing across dependent jobs and successive daily runs.

Responses that do not come from the sample tables are synthetic.
"""

import json
from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path
from shutil import copy

import pytest

from feedmill.feeds import LEAGUES, MATCHES, PRO_MATCHES, TEAMS
from feedmill.plans import loading
from feedmill.plans.envelopes import restamp_envelopes
from feedmill.plans.planning import resume_extraction
from feedmill.plans.refresh import refresh_from_recording, refresh_warehouse
from feedmill.plans.work_lists import extract_work_list, fetch_work_list
from feedmill.sources import folders
from feedmill.sources.catalog import read_catalog
from feedmill.sources.tables import read_table
from tests import by_hand
from tests.awkward import catalog_row, build_url
from tests.helpers import (
    package,
    read_lines,
    read_rows,
    collect_sorted_tuples,
    write_file,
)

NEW_YEAR = datetime(2024, 1, 1)


def make_http_attempt(attempt_id, job_uid, status, body=None):
    request = {
        "job_uid": job_uid,
        "table_name": "teams",
        "url": build_url("teams", None),
        "requested_at": NEW_YEAR,
    }
    return request | {
        "attempt_id": attempt_id,
        "status_code": status,
        "body": json.dumps(body),
    }


def make_envelope_line(line_id, records, package_size):
    meta = {"job_uid": "job", "table_name": "teams", "data_package_size": package_size}
    return {
        "line_id": line_id,
        "received_at": NEW_YEAR,
        "envelope": json.dumps({"data": records, "meta": meta}),
    }


def group_by_url(rows, id_column):
    rows_by_url = defaultdict(list)
    for row in sorted(
        by_hand.distinct(rows, id_column), key=lambda row: row[id_column]
    ):
        rows_by_url[row["url"]].append(row)
    return rows_by_url


def test_purged_response_is_not_restaged_over_newer_data(spark, tables, out_dir):
    attempts = [
        make_http_attempt(n, name, 200, [{"team_id": 1, "name": name}])
        for n, name in enumerate(["old", "new"])
    ]
    initial_dir, updated_dir = (
        tables(feed_catalog=[catalog_row(TEAMS)], http_attempts=attempts[:count])
        for count in (1, 2)
    )
    for day, data_dir, n_staged in [
        (0, initial_dir, 1),
        (30, updated_dir, 2),
        (62, updated_dir, 1),
        (63, updated_dir, 1),
    ]:
        report_df = refresh_warehouse(
            spark, data_dir, out_dir, NEW_YEAR + timedelta(day)
        )
        assert read_table(spark, out_dir, "staged_packages").count() == n_staged
    assert collect_sorted_tuples(report_df) == [("teams", 2, 2, 2, 2, 0, 1, 1)]
    assert read_table(spark, out_dir, "teams_dict").first().name == "new"


def test_incremental_load_skips_processed_packages_and_cleans_up_scratch(
    spark, tmp_path, out_dir, monkeypatch
):
    calls, original_map_once = [], loading.map_once

    def spy_map_once(scratch, packages, mappings):
        calls.append((scratch.path, collect_sorted_tuples(packages.select("id"))))
        return original_map_once(scratch, packages, mappings)

    monkeypatch.setattr(loading, "map_once", spy_map_once)
    for package_id in (1, 2):
        path = Path(tmp_path, "staged_packages.parquet", f"{package_id}.parquet")
        write_file(
            path,
            "staged_packages",
            [package(package_id, "leagues", [{"leagueid": package_id, "name": "cup"}])],
        )
        loading.load_leagues(spark, str(tmp_path), out_dir)
    assert loading.load_leagues(spark, str(tmp_path), out_dir).count() == 2
    loading.load_feed(
        spark,
        str(tmp_path),
        out_dir,
        LEAGUES.with_transformations({"name": "upper(<value>)"}),
    )
    assert [ids for _, ids in calls] == [[(1,)], [(2,)], [], [(1,), (2,)]]
    assert not any(folders.exists(spark, path) for path, _ in calls)


def test_work_list_includes_open_failed_stale_and_missing_requests(
    spark, sample_dir, out_dir
):
    urls = {feed.name: feed.url for feed in read_catalog(spark, sample_dir)}
    attempts_by_url = group_by_url(
        [
            row
            for row in read_rows(sample_dir, "http_attempts")
            if row["table_name"] in urls
        ],
        "attempt_id",
    )
    summary_ids, detail_ids = (
        {row["match_id"] for row in read_rows(sample_dir, m.table)}
        for m in (PRO_MATCHES, MATCHES)
    )
    missing_detail_urls = {
        urls["matches"].replace("<id>", str(match_id))
        for match_id in summary_ids - detail_ids
    }
    pending = dict.fromkeys(missing_detail_urls - set(attempts_by_url), ("missing", 0))
    for url, attempts in attempts_by_url.items():
        latest_attempts = [
            row for row in attempts if row["job_uid"] == attempts[-1]["job_uid"]
        ]
        if all(row["status_code"] != 200 for row in latest_attempts):
            pending[url] = (
                ("open", len(latest_attempts))
                if len(latest_attempts) < 3
                else ("failed", 0)
            )
        elif all(
            row["requested_at"] < datetime(2024, 2, 14) for row in latest_attempts
        ):
            pending[url] = ("stale", 0)
    recorded_calls = group_by_url(read_rows(sample_dir, "service_recording"), "call_id")
    expected = [
        (
            url,
            reason,
            n_attempts,
            *by_hand.simulate_request(recorded_calls[url], 3 - n_attempts).report,
        )
        for url, (reason, n_attempts) in pending.items()
    ]
    for _ in range(2):
        assert collect_sorted_tuples(
            extract_work_list(spark, sample_dir, out_dir)
        ) == sorted(expected)
    assert len(read_lines(out_dir, "extract_lines")) == sum(
        row[3] > 0 for row in expected
    )


def test_second_daily_refresh_requests_only_new_and_unfetched_ids(
    spark, tables, out_dir
):
    def run_refresh(day, summary_ids, detail_ids):
        bodies = {
            build_url("pro_matches", None): [{"match_id": n} for n in summary_ids]
        }
        bodies |= {build_url("matches", n): {"match_id": n} for n in detail_ids}
        responses = [
            {"url": url, "status_code": 200, "body": json.dumps(body)}
            for url, body in bodies.items()
        ]
        rows = [
            response | {"call_id": call_id}
            for call_id, response in enumerate(responses)
        ]
        data_dir = tables(
            feed_catalog=[catalog_row(PRO_MATCHES, 0), catalog_row(MATCHES, 1)],
            service_recording=rows,
        )
        report_df = refresh_from_recording(
            spark, data_dir, out_dir, NEW_YEAR + timedelta(day)
        )
        return collect_sorted_tuples(
            report_df.filter("table_name = 'matches'").select(
                "requests", "answered", "table_rows"
            )
        )

    assert run_refresh(0, [1, 2, 3], [1, 2]) == [(3, 2, 2)]
    assert run_refresh(1, [4], [1, 2, 3, 4]) == [(2, 2, 4)]
