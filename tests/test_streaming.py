"""Tests that streaming results match batch results regardless of arrival order or failure point."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from shutil import copy
from types import SimpleNamespace

import pytest

from feedmill.plans.loading import QUARANTINE, load_all_feeds
from feedmill.registry import JOBS
from feedmill.sources.staging import StagingTable
from feedmill.sources.stored import StoredTable
from feedmill.sources.tables import read_table
from feedmill.streaming import runner
from feedmill.streaming.loading import stream_load_warehouse, stream_package_envelopes
from feedmill.streaming.matches import stream_match_freshness
from feedmill.streaming.source import IngestOptions
from feedmill.streaming.tracking import stream_request_health
from tests import by_hand
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    assert_same_warehouse,
    package,
    read_rows,
    collect_rows,
    run_sql,
    stopping_at,
    collect_sorted_tuples,
    write_file,
)


@pytest.fixture
def in_parts(spark, awkward, tables, out_dir, monkeypatch):
    """Return a runner that feeds a job two out-of-order files, crashes it on the second and restarts it."""
    # Set both thresholds to zero to force patch writes and compaction.
    monkeypatch.setattr(StoredTable, "rewrite_below_bytes", 0)
    monkeypatch.setattr(StoredTable, "max_appends", 0)

    def run_with_restart(job, source_table, crash_table, after_writing):
        data_dir = tables(
            **{name: rows for name, rows in awkward.items() if name != source_table}
        )
        write_file(
            Path(data_dir, f"{source_table}.parquet", "first.parquet"),
            source_table,
            awkward[source_table][::2],
        )
        job(spark, data_dir, out_dir)
        write_file(
            Path(data_dir, f"{source_table}.parquet", "second.parquet"),
            source_table,
            awkward[source_table][1::2],
        )
        with stopping_at(crash_table, after_writing):
            job(spark, data_dir, out_dir)
        return job(spark, data_dir, out_dir)

    return run_with_restart


@pytest.mark.parametrize(
    ("name", "source", "stop_in", "after_writing"),
    [
        ("stream_request_health", "http_attempts", "request_health", True),
        ("stream_match_freshness", "staged_packages", "match_freshness", False),
        ("stream_response_completion", "staged_packages", "packages_seen", True),
        ("stream_match_detail_join", "staged_packages", "match_sightings", True),
        ("stream_match_detail_join", "staged_packages", "match_detail_pairs", True),
        ("stream_league_totals", "staged_packages", "league_totals", True),
        ("stream_league_totals", "staged_packages", "totalled_matches", True),
    ],
)
def test_restart_does_not_lose_or_duplicate_rows(
    in_parts, awkward_dir, name, source, stop_in, after_writing
):
    result_df = in_parts(JOBS[name], source, stop_in, after_writing)
    assert_same_rows(collect_rows(result_df), run_sql(name, awkward_dir).to_pylist())


def test_streaming_load_matches_batch_load(
    spark, in_parts, awkward_dir, out_dir, tmp_path
):
    in_parts(stream_load_warehouse, "staged_packages", "heroes_dict", False)
    load_all_feeds(spark, awkward_dir, f"{tmp_path}/batch")
    assert_same_warehouse(spark, out_dir, f"{tmp_path}/batch")
    assert_same_rows(
        *[
            collect_rows(read_table(spark, folder, QUARANTINE))
            for folder in (out_dir, f"{tmp_path}/batch")
        ]
    )
    assert StoredTable(spark, f"{out_dir}/matches_dim").commits()[-1].kind == "patch"


def test_long_running_stream_ingests_new_files(
    spark, awkward_dir, awkward, tmp_path, out_dir
):
    def add_file_and_await_commit(file_index):
        write_file(
            tmp_path / "next.parquet",
            "http_attempts",
            awkward["http_attempts"][file_index::2],
        )
        (tmp_path / "next.parquet").rename(
            tmp_path / "http_attempts.parquet" / f"{file_index}.parquet"
        )
        deadline = time.monotonic() + 120
        while (
            len(StoredTable(spark, f"{out_dir}/request_health").commits()) <= file_index
        ):
            assert time.monotonic() < deadline
            time.sleep(0.2)

    (tmp_path / "http_attempts.parquet").mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_request_health,
            spark,
            str(tmp_path),
            out_dir,
            IngestOptions(every="200 milliseconds"),
        )
        try:
            add_file_and_await_commit(0)
            add_file_and_await_commit(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(
        collect_rows(future.result()),
        run_sql("stream_request_health", awkward_dir).to_pylist(),
    )


@pytest.fixture(scope="module")
def worn_staging(spark, awkward, awkward_dir, tmp_path_factory):
    """Return a folder whose staging table has a superseded version, an append, an uncommitted write and a purged partition."""
    data_dir = tmp_path_factory.mktemp("worn")
    for name in awkward.keys() - {"staged_packages"}:
        copy(f"{awkward_dir}/{name}.parquet", data_dir)
    packages_df = read_table(spark, awkward_dir, "staged_packages")
    staging = StagingTable(spark, f"{data_dir}/staged_packages")
    staging.replace(packages_df.filter("id < 500"))
    staging.replace(packages_df.filter("id between 200 and 999"))
    staging.append(packages_df.filter("id between 1000 and 1999").coalesce(1))
    with stopping_at("staged_packages"):
        staging.append(packages_df.filter("id >= 2000").coalesce(1))
    second_day = sorted(
        {
            row["load_date"].date()
            for row in awkward["staged_packages"]
            if row["load_date"]
        }
    )[1]
    Path(staging.path, f"_kept_from_{second_day}").touch()
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    ["stream_match_freshness", "stream_response_completion", "stream_load_warehouse"],
)
def test_streaming_read_of_stored_table_matches_batch_read(
    spark, worn_staging, awkward, tables, name
):
    snapshot_dir = tables(
        **awkward
        | {
            "staged_packages": collect_rows(
                read_table(spark, worn_staging, "staged_packages")
            )
        }
    )
    result_df = JOBS[name](spark, worn_staging, intake=IngestOptions(batches=1))
    assert_same_rows(collect_rows(result_df), run_sql(name, snapshot_dir).to_pylist())


def make_match_packages(*ids):
    return [
        package(match_id, "pro_matches", [{"match_id": match_id}]) for match_id in ids
    ]


def test_rows_are_processed_once_after_file_or_table_overwrite(spark, tables, out_dir):
    def run_and_get_match_counts():
        freshness_df = stream_match_freshness(
            spark, data_dir, out_dir, IngestOptions(batches=1)
        )
        return dict(collect_sorted_tuples(freshness_df.select("match_id", "sightings")))

    data_dir = tables(staged_packages=make_match_packages(1))
    assert run_and_get_match_counts() == {1: 1}
    write_file(
        Path(data_dir, "staged_packages.parquet"),
        "staged_packages",
        make_match_packages(1, 2),
    )
    assert run_and_get_match_counts() == {1: 1, 2: 1}
    staging = StagingTable(spark, f"{data_dir}/staged_packages")
    for write, ids in [
        (staging.replace, (1, 2, 3)),
        (staging.append, (4,)),
        (staging.replace, (2, 3, 4, 5)),
    ]:
        write(
            read_table(
                spark,
                tables(staged_packages=make_match_packages(*ids)),
                "staged_packages",
            )
        )
        assert run_and_get_match_counts() == dict.fromkeys(range(1, ids[-1] + 1), 1)


def test_long_running_stream_ingests_commit_only_after_success_marker(
    spark, tables, tmp_path, out_dir, monkeypatch
):
    staging = StagingTable(spark, f"{tmp_path}/staged_packages")
    for match_id in (1, 2):
        staging.append(
            read_table(
                spark,
                tables(staged_packages=make_match_packages(match_id)),
                "staged_packages",
            )
        )
    success_marker = Path(staging.commits()[-1].path, "_SUCCESS")
    polls = []
    success_marker.unlink()

    def fake_sleep(seconds):
        polls.append((seconds, read_table(spark, out_dir, "match_freshness").count()))
        if success_marker.exists():
            raise SimulatedCrash
        success_marker.touch()

    monkeypatch.setattr(runner, "time", SimpleNamespace(sleep=fake_sleep))
    with pytest.raises(SimulatedCrash):
        stream_match_freshness(
            spark, str(tmp_path), out_dir, IngestOptions(every="1 minute")
        )
    assert polls == [(60, 1), (60, 2)]


def read_distinct_packages(data_dir, columns):
    jobs = read_rows(data_dir, "load_jobs")
    lines = read_rows(data_dir, "extract_envelopes")
    rows = [
        row
        for line in by_hand.distinct(lines, "envelope")
        for row in by_hand.line_packages(line, jobs) or []
    ]
    return by_hand.select_columns(rows, columns)


def test_duplicate_envelope_is_staged_once(
    spark, in_parts, awkward_dir, awkward, out_dir
):
    staged_df = in_parts(
        stream_package_envelopes, "extract_envelopes", "staged_packages", True
    )
    assert_same_rows(
        collect_rows(staged_df),
        read_distinct_packages(awkward_dir, staged_df.columns),
        ("package",),
    )
    invalid_envelopes = {
        line["envelope"]
        for line in awkward["extract_envelopes"]
        if by_hand.line_packages(line, []) is None
    }
    quarantined_df = read_table(spark, out_dir, "quarantined_envelopes").select(
        "envelope"
    )
    assert_same_rows(
        collect_rows(quarantined_df),
        [{"envelope": envelope} for envelope in invalid_envelopes],
    )


def test_downstream_stream_consumes_upstream_staging_table(
    spark, sample_dir, out_dir, tmp_path
):
    staged_df = stream_package_envelopes(spark, sample_dir, out_dir)
    assert_same_rows(
        collect_rows(staged_df),
        read_distinct_packages(sample_dir, staged_df.columns),
        ("package",),
    )
    assert len(StoredTable(spark, f"{out_dir}/staged_packages").commits()) == 3

    copy(f"{sample_dir}/feed_catalog.parquet", out_dir)
    stream_load_warehouse(spark, out_dir, f"{tmp_path}/streamed")
    load_all_feeds(spark, out_dir, f"{tmp_path}/batch")
    assert_same_warehouse(spark, f"{tmp_path}/streamed", f"{tmp_path}/batch")
