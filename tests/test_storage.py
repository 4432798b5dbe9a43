"""Tests that stored tables commit atomically and only folders created by the current run are deleted."""

from datetime import date, datetime
from pathlib import Path
from shutil import copytree
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from feedmill.plans.retention import (
    archive_expired_packages,
    delete_repeated_packages,
    purge_staging,
)
from feedmill.sources import folders
from feedmill.sources.staging import StagingTable
from feedmill.sources.stored import StoredTable
from feedmill.sources.tables import read_table
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    create_df,
    package,
    collect_rows,
    stopping_at,
    collect_sorted_tuples,
)

PACKAGES_NEAR_CUTOFF = [
    package(1, "teams", [1], load_date=datetime(2023, 12, 1)),
    package(2, "teams", [1], load_date=datetime(2024, 1, 14, 23, 59, 59)),
    package(3, "teams", [1], load_date=datetime(2024, 1, 15)),
    package(4, "teams", [1], load_date=None),
]


def pairs(spark, *rows):
    return create_df(spark, "key int, value string", list(rows))


def ids_on_disk(spark, out_dir):
    raw_df = spark.read.option("recursiveFileLookup", True).parquet(
        f"{out_dir}/staged_packages"
    )
    return [package_id for (package_id,) in collect_sorted_tuples(raw_df.select("id"))]


def test_read_returns_latest_snapshot_and_subsequent_appends(spark, out_dir):
    table = StoredTable(spark, out_dir)
    table.append(pairs(spark, (0, "gone")))
    table.replace(pairs(spark, (1, "a")))
    snapshot_df = table.read()
    table.append(pairs(spark, (None, "b")), label="once")
    table.append(pairs(spark, (3, "c")), label="once")
    table.append_new(pairs(spark, (None, "again"), (4, "d")), ["key"])
    assert collect_sorted_tuples(StoredTable(spark, out_dir).read()) == [
        (None, "b"),
        (1, "a"),
        (4, "d"),
    ]
    assert collect_sorted_tuples(snapshot_df) == [(1, "a")]
    assert table.unused_folders() == [table.commits()[0].path]


def test_uncommitted_write_is_ignored(spark, out_dir):
    StoredTable(spark, out_dir).replace(pairs(spark, (1, "a")))
    with stopping_at("out"):
        StoredTable(spark, out_dir).replace(pairs(spark, (2, "b")), label="second")
    assert collect_sorted_tuples(StoredTable(spark, out_dir).read()) == [(1, "a")]
    StoredTable(spark, out_dir).replace(pairs(spark, (2, "b")), label="second")
    assert collect_sorted_tuples(StoredTable(spark, out_dir).read()) == [(2, "b")]


def test_write_interrupted_after_success_marker_is_committed(
    spark, out_dir, monkeypatch
):
    original_save = DataFrameWriter.save

    def save_and_crash(writer, path):
        original_save(writer, path)
        raise SimulatedCrash

    table = StoredTable(spark, out_dir)
    table.replace(pairs(spark, (1, "a")))
    monkeypatch.setattr(DataFrameWriter, "save", save_and_crash)
    with pytest.raises(SimulatedCrash):
        table.replace(pairs(spark, (2, "b")))
    assert collect_sorted_tuples(table.read()) == [(2, "b")]


def test_large_table_upserts_write_patches_and_merge_them_periodically(spark, out_dir):
    table = StoredTable(spark, out_dir)
    table.rewrite_below_bytes, table.max_patches, table.max_patched_share = 0, 2, 100
    expected = {}
    for batch_id, key in enumerate([1, None, 1, 2, None, 2, 3]):
        table.put(pairs(spark, (key, str(batch_id))), ["key"])
        expected[key] = str(batch_id)
        assert sorted(
            collect_sorted_tuples(StoredTable(spark, out_dir).read()), key=str
        ) == sorted(expected.items(), key=str)
    assert [commit[:2] for commit in table.live_commits()] == [
        (1, "full"),
        (10, "merged"),
        (11, "patch"),
    ]


def test_small_upserts_do_not_rewrite_large_base_snapshot(spark, out_dir):
    table = StoredTable(spark, out_dir)
    table.rewrite_below_bytes = 1 << 20
    table.replace(
        spark.range(50_000).selectExpr("id as key", "sha2(string(id), 256) as value")
    )
    for batch_id in range(40):
        table.put(
            spark.range(1, numPartitions=1).selectExpr(
                f"{1000 * batch_id}L as key", "'new' as value"
            ),
            ["key"],
        )
    assert (
        table.live_commits()[0].number == 1
        and len(table.live_commits()) <= 1 + table.max_patches
    )
    assert collect_sorted_tuples(
        table.read().selectExpr("count(*)", "count_if(value = 'new')")
    ) == [(50_000, 40)]


def test_small_table_retains_only_last_two_versions(spark, out_dir):
    table = StoredTable(spark, out_dir)
    for key in range(4):
        table.put(pairs(spark, (key, "a")), ["key"])
    assert [commit[:2] for commit in table.commits()] == [(3, "full"), (4, "full")]


def test_oversized_patches_trigger_full_compaction(spark, out_dir):
    table = StoredTable(spark, out_dir)
    table.rewrite_below_bytes = 0
    for key in range(3):
        table.put(pairs(spark, (key, "a")), ["key"])
    assert [commit.kind for commit in table.commits()] == ["full", "patch", "full"]


def test_batch_replay_is_idempotent_across_append_compaction(spark, out_dir):
    table = StoredTable(spark, out_dir)
    table.max_appends = 2
    for key in [0, 1, 2, 2, 3, 3, 4]:
        assert collect_sorted_tuples(
            table.remember(pairs(spark, (key, "a")), f"batch{key}", "key")
        ) == [(key, "a")]
    assert [commit.kind for commit in table.live_commits()] == [
        "full",
        "append",
        "append",
    ]
    assert collect_sorted_tuples(StoredTable(spark, out_dir).read()) == [
        (key, "a") for key in range(5)
    ]


def test_only_folders_owned_by_current_run_can_be_deleted(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    assert not folders.delete_if_owned(
        spark, str(tmp_path)
    ) and not folders.delete_if_owned(spark, str(tmp_path), "theirs")
    with pytest.raises(FileExistsError):
        folders.register_new_folder(spark, f"{tmp_path}/theirs")
    owned_dir = folders.register_new_folder(spark, f"{tmp_path}/ours")
    folders.touch(spark, f"{owned_dir}/file")
    assert not folders.delete_if_owned(
        spark, owned_dir, ".."
    ) and not folders.delete_if_owned(spark, owned_dir, "../theirs")
    assert folders.delete_if_owned(spark, owned_dir) and folders.children(
        spark, str(tmp_path)
    ) == ["theirs"]


def test_scratch_space_is_created_in_shared_folder_and_deleted_on_exit(spark):
    with folders.Scratch(spark) as scratch:
        assert collect_sorted_tuples(scratch.keep(pairs(spark, (1, "a")))) == [(1, "a")]
        assert scratch.path.startswith(folders.shared_folder(spark)) and folders.exists(
            spark, scratch.path
        )
    assert not folders.exists(spark, scratch.path)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert folders.shared_folder(configured_spark) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_purge_deletes_expired_partitions_from_storage(spark, tables, out_dir):
    data_dir = tables(staged_packages=PACKAGES_NEAR_CUTOFF)
    for _ in range(2):
        assert_same_rows(
            collect_rows(purge_staging(spark, data_dir, out_dir)),
            PACKAGES_NEAR_CUTOFF[2:],
        )
        assert ids_on_disk(spark, out_dir) == [3, 4]


def test_purge_soft_deletes_partitions_from_previous_runs_and_returns_paths(
    spark, tables, tmp_path
):
    purge_staging(
        spark,
        tables(staged_packages=PACKAGES_NEAR_CUTOFF),
        f"{tmp_path}/first",
        days=1000,
    )
    previous_run_dir = str(copytree(tmp_path / "first", tmp_path / "inherited"))
    staging = StagingTable(spark, f"{previous_run_dir}/staged_packages")
    undeleted_paths = staging.purge(date(2024, 3, 15))
    assert [Path(path).name for path in undeleted_paths] == [
        "load_day=2023-12-01",
        "load_day=2024-01-14",
    ]
    assert staging.unused_folders() == undeleted_paths and ids_on_disk(
        spark, previous_run_dir
    ) == [1, 2, 3, 4]
    assert collect_sorted_tuples(
        read_table(spark, previous_run_dir, "staged_packages").select("id")
    ) == [(3,), (4,)]


def test_purge_job_reports_undeleted_folders(spark, tables, tmp_path, caplog):
    purge_staging(
        spark,
        tables(staged_packages=PACKAGES_NEAR_CUTOFF),
        f"{tmp_path}/first",
        days=1000,
    )
    previous_run_dir = str(copytree(tmp_path / "first", tmp_path / "inherited"))
    purge_staging(spark, previous_run_dir, previous_run_dir)
    undeleted_paths = collect_sorted_tuples(
        read_table(spark, previous_run_dir, "folders_to_remove")
    )
    assert [Path(path).name for (path,) in undeleted_paths] == [
        "load_day=2023-12-01",
        "load_day=2024-01-14",
    ]
    assert "2 purged folders are still stored" in caplog.text


def test_staging_copy_ingests_new_source_rows_and_rejects_id_conflicts(
    spark, tables, out_dir
):
    purge_staging(spark, tables(staged_packages=PACKAGES_NEAR_CUTOFF), out_dir)
    updated_data_dir = tables(
        staged_packages=[*PACKAGES_NEAR_CUTOFF, package(5, "teams", [1])]
    )
    assert collect_sorted_tuples(
        purge_staging(spark, updated_data_dir, out_dir).select("id")
    ) == [(3,), (4,), (5,)]
    with pytest.raises(ValueError, match="new rows from id 5"):
        purge_staging(
            spark,
            tables(staged_packages=[package(5, "teams", [2], uid="other")]),
            out_dir,
        )


def test_archive_reads_only_expired_partitions(spark, tables, out_dir):
    purge_staging(
        spark, tables(staged_packages=PACKAGES_NEAR_CUTOFF), out_dir, days=1000
    )
    # Corrupt a retained partition so that the read fails unless the partition is pruned.
    for file in Path(out_dir).glob("staged_packages/*/load_day=2024-01-15/part-*"):
        file.write_text("not to be read")
    assert archive_expired_packages(spark, out_dir).count() == 2


def test_archive_deduplicates_and_retains_packages_removed_from_staging(
    spark, tables, out_dir
):
    late_package = package(9, None, [1, 2], load_date=datetime(2023, 12, 1, 5))
    archive_expired_packages(
        spark, tables(staged_packages=PACKAGES_NEAR_CUTOFF), out_dir
    )
    archive_expired_packages(
        spark,
        tables(staged_packages=[*PACKAGES_NEAR_CUTOFF[1:], late_package]),
        out_dir,
    )
    archive_df = read_table(spark, out_dir, "package_archive").drop(
        "load_day", "feed_folder"
    )
    assert_same_rows(
        collect_rows(archive_df), [*PACKAGES_NEAR_CUTOFF[:2], late_package]
    )
    assert list(
        Path(out_dir).glob("package_archive/*/load_day=2023-12-01/feed_folder=teams")
    )


def test_package_deduplication_is_idempotent(spark, awkward_dir, awkward, out_dir):
    retained_ids = {
        row["id"]
        for row in collect_rows(delete_repeated_packages(spark, awkward_dir, out_dir))
        if not row["deleted"]
    }
    expected_rows = [
        row for row in awkward["staged_packages"] if row["id"] in retained_ids
    ]
    assert_same_rows(
        collect_rows(read_table(spark, out_dir, "staged_packages")), expected_rows
    )
    rerun_df = delete_repeated_packages(spark, awkward_dir, out_dir)
    assert collect_sorted_tuples(rerun_df.groupBy("deleted").count()) == [
        (False, len(retained_ids))
    ]
