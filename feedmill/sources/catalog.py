"""Read the feed catalog from a table or from configuration files."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from feedmill import feeds as standard
from feedmill.mappings import Feed, Field, Mapping, group_by_table
from feedmill.operators.keyed import literal_df
from feedmill.schemas import TABLES
from feedmill.sources.tables import read_table

# The catalog is configuration: it is held in driver memory and compiled into the query plans.
MAX_FEEDS = 1000
DEFAULT_PACKAGE_SIZE = 100


def read_catalog(spark: SparkSession, folder: str) -> list[Feed]:
    """Read and validate the feeds in the ``feed_catalog`` table, and return them in load order."""
    return _validate_and_sort(
        [
            _row_to_feed(row)
            for row in read_table(spark, folder, "feed_catalog").take(MAX_FEEDS + 1)
        ]
    )


def read_mappings(spark: SparkSession, folder: str) -> list[Mapping]:
    """Read and validate the mappings in the ``feed_catalog`` table, and return them in load order."""
    return [feed.mapping for feed in read_catalog(spark, folder)]


def read_catalog_files(
    spark: SparkSession, endpoints_path: str, mappings_path: str | None = None
) -> list[Feed]:
    """Read feeds from a JSON list of endpoints and an optional JSON list of mappings.

    An endpoint requires ``table_name`` and ``url``, and may set ``id_source`` and
    ``data_package_size``; its index in the list is its priority. A mapping requires
    ``table_name_source``, ``table_name_dwh``, ``fields`` (source field to column) and ``unique_field``,
    and may set ``key_fields`` (columns), ``types`` and ``transformations`` (both keyed by source field).
    Standard feeds default to their built-in mappings and field types.
    """
    mappings = {mapping.feed: mapping for mapping in standard.ALL_MAPPINGS}
    for entry in _read_json(spark, mappings_path) if mappings_path else []:
        mappings[entry["table_name_source"]] = _entry_to_mapping(
            entry, mappings.get(entry["table_name_source"])
        )
    feeds = []
    for priority, entry in enumerate(_read_json(spark, endpoints_path)):
        if entry["table_name"] not in mappings:
            raise ValueError(f"feed {entry['table_name']!r} has no mapping")
        package_size = entry.get("data_package_size", DEFAULT_PACKAGE_SIZE)
        feeds.append(
            Feed(
                mappings[entry["table_name"]],
                priority,
                entry["url"],
                package_size,
                entry.get("id_source"),
            )
        )
    return _validate_and_sort(feeds)


def catalog_table(spark: SparkSession, feeds: Sequence[Feed]) -> DataFrame:
    """Convert ``feeds`` to a DataFrame with the ``feed_catalog`` schema."""
    return literal_df(
        spark, [_feed_to_row(feed) for feed in feeds], TABLES["feed_catalog"]
    )


def _validate_and_sort(feeds: list[Feed]) -> list[Feed]:
    if not 1 <= len(feeds) <= MAX_FEEDS:
        raise ValueError(f"a catalog holds 1 to {MAX_FEEDS} feeds")
    group_by_table(feed.mapping for feed in feeds)
    return sorted(feeds, key=lambda feed: (feed.priority, feed.name))


def _row_to_feed(row: Row) -> Feed:
    if None in row.field_map:
        raise ValueError(f"feed {row.table_name!r} has a null in place of a field")
    fields = [
        Field(
            field.source_field,
            field.target_column,
            field.value_type,
            bool(field.is_key),
            field.transformation,
        )
        for field in row.field_map
    ]
    mapping = Mapping(
        row.table_name, row.table_name_dwh, row.unique_field, tuple(fields)
    )
    return Feed(mapping, row.priority, row.url, row.data_package_size, row.id_source)


def _feed_to_row(feed: Feed) -> dict:
    return {
        "table_name": feed.name,
        "priority": feed.priority,
        "url": feed.url,
        "id_source": feed.id_source,
        "data_package_size": feed.package_size,
        "table_name_dwh": feed.mapping.table,
        "unique_field": feed.mapping.unique_field,
        "field_map": [
            {
                "source_field": field.source,
                "target_column": field.target,
                "value_type": field.value_type,
                "is_key": field.is_key,
                "transformation": field.transformation,
            }
            for field in feed.mapping.fields
        ],
    }


def _entry_to_mapping(entry: dict, base_mapping: Mapping | None) -> Mapping:
    types = {
        field.source: field.value_type
        for field in (base_mapping.fields if base_mapping else ())
    } | entry.get("types", {})
    keys = entry.get("key_fields", [entry["unique_field"]])
    fields = [
        Field(source, target, types.get(source), target in keys)
        for source, target in entry["fields"].items()
    ]
    mapping = Mapping(
        entry["table_name_source"],
        entry["table_name_dwh"],
        entry["unique_field"],
        tuple(fields),
    )
    return mapping.keyed_by(*keys).with_transformations(
        entry.get("transformations", {})
    )


def _read_json(spark: SparkSession, path: str) -> list[dict]:
    return json.loads(spark.read.text(path, wholetext=True).first().value)
