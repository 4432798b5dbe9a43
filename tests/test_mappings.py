"""Tests that mapping and catalog configuration is validated before any data is read."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from feedmill.feeds import ALL_MAPPINGS, HERO_STATS, HEROES, LEAGUES, PRO_PLAYERS, TEAMS
from feedmill.mappings import Feed, Field, group_by_table
from feedmill.plans.loading import load_all_feeds
from feedmill.sources.catalog import (
    catalog_table,
    read_catalog,
    read_catalog_files,
    read_mappings,
)
from tests.awkward import catalog_row


@pytest.mark.parametrize(
    ("make", "complaint"),
    [
        (lambda: Field("a", "a", "decimal"), "unknown value type"),
        (lambda: Field("a", "a b", "string"), "must be a letter"),
        (lambda: Field("", "a", "string"), "no source field"),
        (lambda: Field("<id>", "a", "string"), "is a bigint"),
        (lambda: Field("a", "a", "bigints", is_key=True), "cannot be part of a key"),
        (lambda: replace(TEAMS, table="../elsewhere"), "must be a letter"),
        (lambda: replace(TEAMS, unique_field="nobody"), "has no columns"),
        (
            lambda: replace(
                TEAMS, fields=(*TEAMS.fields, Field("tag", "Name", "string"))
            ),
            "more than once",
        ),
        (lambda: TEAMS.keyed_by(), "no key field"),
        (
            lambda: PRO_PLAYERS.with_transformations({"nick": "trim_to_null"}),
            "has no source fields",
        ),
        (
            lambda: PRO_PLAYERS.with_transformations({"name": "shout"}),
            "unknown transformation",
        ),
        (
            lambda: PRO_PLAYERS.with_transformations({"team_id": "trim_to_null"}),
            "does not take a bigint",
        ),
        (
            lambda: PRO_PLAYERS.with_transformations({"account_id": "trim_to_null"}),
            "does not take a bigint",
        ),
        (
            lambda: Feed(TEAMS, 0, "https://service.invalid/teams", 0),
            "positive package size",
        ),
        (
            lambda: Feed(TEAMS, 0, "https://service.invalid/<id>", 5),
            "needs a table.column",
        ),
        (lambda: group_by_table([TEAMS, TEAMS]), "more than once"),
        (
            lambda: group_by_table([HEROES, replace(HEROES, feed="again")]),
            "more than once",
        ),
        (
            lambda: group_by_table([HEROES, HERO_STATS.keyed_by("pro_ban")]),
            "disagree on its key",
        ),
    ],
)
def test_rejects_invalid_configuration(make, complaint):
    with pytest.raises(ValueError, match=complaint):
        make()


def test_invalid_catalog_fails_load_before_accessing_staging(spark, tables):
    row = catalog_row(TEAMS)
    row["field_map"][1]["value_type"] = "text"
    with pytest.raises(ValueError, match="unknown value type"):
        load_all_feeds(spark, tables(feed_catalog=[row]))


def test_invalid_transformation_sql_fails_load_before_reading_staging(spark, tables):
    data_dir = tables(
        feed_catalog=[
            catalog_row(TEAMS.with_transformations({"name": "shout(<value>)"}))
        ]
    )
    # This file is deliberately corrupt: reading it would raise a different error.
    Path(data_dir, "staged_packages.parquet").write_text("not Parquet")
    with pytest.raises(AnalysisException, match="shout"):
        load_all_feeds(spark, data_dir)


def test_builtin_mappings_match_sample_catalog(spark, sample_dir):
    assert read_mappings(spark, sample_dir) == list(ALL_MAPPINGS)


def test_catalog_from_json_files_round_trips_through_parquet(spark, tmp_path):
    endpoints = [
        {"table_name": "leagues", "url": "https://service.invalid/leagues"},
        {
            "table_name": "venues",
            "url": "https://service.invalid/<id>",
            "id_source": "leagues_dict.league_id",
        },
    ]
    venues = {
        "table_name_source": "venues",
        "table_name_dwh": "venues_dict",
        "unique_field": "city",
        "key_fields": ["league_id", "city"],
        "fields": {"<id>": "league_id", "town": "city", "opened": "opened_at"},
        "types": {"<id>": "bigint", "town": "string", "opened": "epoch"},
        "transformations": {"town": None, "opened": "epoch_to_timestamp"},
    }
    (tmp_path / "endpoints.json").write_text(json.dumps(endpoints, indent=2))
    (tmp_path / "mappings.json").write_text(json.dumps([venues]))

    feeds = read_catalog_files(
        spark, f"{tmp_path}/endpoints.json", f"{tmp_path}/mappings.json"
    )
    summary = [(feed.name, feed.priority, feed.templated) for feed in feeds]
    assert summary == [("leagues", 0, False), ("venues", 1, True)]
    assert feeds[0].mapping == LEAGUES and feeds[1].mapping.keys == [
        "league_id",
        "city",
    ]
    catalog_table(spark, feeds).write.parquet(f"{tmp_path}/feed_catalog.parquet")
    assert read_catalog(spark, str(tmp_path)) == feeds
