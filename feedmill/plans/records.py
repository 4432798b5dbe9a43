"""Dry runs that preview how staged records would be loaded, without modifying the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.feeds import HERO_STATS, HEROES, PRO_PLAYERS, TEAMS
from feedmill.mappings import Mapping
from feedmill.operators.records import (
    arrival_order,
    map_rows_leniently,
    mapped_records,
    row_key,
)
from feedmill.operators.upsert import (
    arrival_column,
    change_feed,
    latest_changes,
    drop_metadata_columns,
)
from feedmill.plans.loading import quarantine
from feedmill.sources.catalog import read_mappings
from feedmill.sources.staging import STAGING
from feedmill.sources.tables import Store, read_table

CLEANED_PLAYERS = PRO_PLAYERS.without("fh_unavailable").with_transformations(
    {
        "personaname": "trim_to_null",
        "team_id": "zero_to_null",
        "full_history_time": "iso_to_timestamp",
    }
)


def transform_fields(
    spark: SparkSession, data_dir: str, mapping: Mapping = CLEANED_PLAYERS
) -> DataFrame:
    """Map every staged object of a feed and apply the mapping's per-field transformations.

    Values of the wrong type become null instead of being rejected. The default mapping cleans player
    records: it trims nicknames, converts team id 0 to null and parses the history time as a timestamp.
    """
    return map_rows_leniently(
        read_table(spark, data_dir, STAGING, spread=True), mapping
    )


def quarantine_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine and return every invalid staged record, with its position, rejection reason and invalid fields."""
    store = Store(spark, data_dir, out_dir)
    mapped = mapped_records(
        store.source(STAGING, spread=True), read_mappings(spark, data_dir)
    )
    return quarantine(store, mapped).drop("load_date", "request_id")


def record_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source package, position and job of the latest valid record for each feed and key."""
    mappings = read_mappings(spark, data_dir)
    valid_records = mapped_records(
        read_table(spark, data_dir, STAGING, spread=True), mappings
    ).filter(F.isnull("reason"))
    lineage = valid_records.groupBy(
        "table_name", F.array_join(row_key(mappings), "/").alias("row_key")
    ).agg(
        F.max(arrival_order().withField("job_id", F.col("job_id"))).alias("last"),
        F.count("*").alias("arrivals"),
    )
    return lineage.select(
        "table_name",
        "row_key",
        "last.package_id",
        "last.pos",
        "last.job_id",
        "last.load_date",
        "arrivals",
    )


def merge_hero_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hero dimension from staging only, flagging which of its two feeds contain each hero."""
    mappings = [HEROES, HERO_STATS]
    heroes = latest_changes(
        mapped_records(read_table(spark, data_dir, STAGING), mappings), mappings
    )
    presence_flags = {
        f"in_{mapping.feed}": F.isnotnull(arrival_column(mapping))
        for mapping in mappings
    }
    return drop_metadata_columns(heroes.withColumns(presence_flags))


def team_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams that the next load would insert or update, with their before and after values."""
    changes = latest_changes(
        mapped_records(read_table(spark, data_dir, STAGING, spread=True), [TEAMS]),
        [TEAMS],
    )
    return change_feed(read_table(spark, data_dir, TEAMS.table), changes, TEAMS)
