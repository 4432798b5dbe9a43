"""Tests for query plan scalability: scan pruning, partial aggregation and skew handling."""

import pytest
from pyspark.sql import functions as F

from feedmill.feeds import ALL_MAPPINGS, TEAMS
from feedmill.monitoring.service import approx_latency_quantiles
from feedmill.operators.envelopes import parse_envelopes
from feedmill.operators.keyed import (
    null_safe_join,
    latest_per_key,
    prune_by_range,
    top_n_per_key,
)
from feedmill.operators.records import mapped_records, rejected_records
from feedmill.sources.tables import read_table


@pytest.fixture
def plan_of(capsys, settings):
    settings(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    return spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id) as key", "id", "sha2(string(id), 512) as payload"
    )


def test_all_feeds_are_mapped_in_one_scan_without_shuffle_or_python_udfs(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        rejected_records(
            mapped_records(
                read_table(spark, sample_dir, "staged_packages"), ALL_MAPPINGS
            )
        )
    )
    assert plan.count("FileScan") == 1 and plan.count("parseJson") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_feed_filter_is_pushed_down_and_columns_are_pruned(spark, sample_dir, plan_of):
    plan = plan_of(
        mapped_records(read_table(spark, sample_dir, "staged_packages"), [TEAMS])
    )
    assert (
        "EqualTo(table_name,teams)" in plan
        and "uid" not in plan.partition("ReadSchema")[2]
    )


def test_envelope_filters_do_not_reparse_json(spark, sample_dir, plan_of):
    envelopes_df = parse_envelopes(read_table(spark, sample_dir, "extract_envelopes"))
    assert (
        plan_of(envelopes_df.filter("stage = 'extract' and n_records > 0")).count(
            "parseJson"
        )
        == 1
    )


def test_latency_report_prunes_body_column(spark, sample_dir, plan_of):
    assert "body" not in plan_of(approx_latency_quantiles(spark, sample_dir))


def test_groups_are_reduced_before_shuffle(lopsided, plan_of):
    assert (
        "partial_max_by"
        in plan_of(latest_per_key(lopsided, ["key"], "id")).partition("Exchange")[2]
    )
    assert (
        "WindowGroupLimit"
        in plan_of(top_n_per_key(lopsided, ["key"], ["id"], 3, "rank")).partition(
            "Exchange"
        )[2]
    )


def test_aqe_splits_skewed_partition_in_self_join_with_aggregate(
    lopsided, plan_of, settings
):
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )
    joined_df = null_safe_join(lopsided, lopsided.groupBy("key").count(), ["key"]).agg(
        F.max("payload"), F.max("count")
    )
    assert joined_df.collect()[0][1] == 20_000
    assert "skew=true" in plan_of(joined_df)


def test_prune_by_range_uses_separate_range_for_outlier(spark):
    incoming_df = spark.range(90_000, 90_100).union(spark.range(5, 6))
    assert (
        prune_by_range(spark.range(100_000), incoming_df, "id", margin=2).count()
        == 104 + 5
    )


def test_read_table_preserves_session_tuning_but_enforces_utc(
    spark, sample_dir, settings
):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "7.0",
            "spark.sql.session.timeZone": "CET",
        }
    )
    read_table(spark, sample_dir, "teams_dict")
    assert spark.conf.get("spark.sql.adaptive.skewJoin.skewedPartitionFactor") == "7.0"
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
