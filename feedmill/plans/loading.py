"""Loading: map staged records and upsert them into the warehouse.

The latest valid record per feed and key is kept and overwrites only that feed's columns. Records
that are not objects, lack a key or contain a value of the wrong type go to
``quarantined_records``. Each table is written as a new version, so an interrupted load leaves it
either unchanged or fully loaded, and loads are idempotent. Each load records the staging commits
or files it has processed, and the next load with the same mapping skips them.
"""

import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill import feeds
from feedmill.functions.times import format_time
from feedmill.functions.transformations import Transformation
from feedmill.mappings import REQUEST_ID, Mapping, group_by_table
from feedmill.operators.keyed import literal_df, stack, sum_by_key
from feedmill.operators.records import (
    accepted_rows,
    check_transformations,
    mapped_records,
    lookup_by_feed,
    rejected_records,
)
from feedmill.operators.upsert import (
    CHANGE,
    latest_changes,
    upsert,
    drop_metadata_columns,
)
from feedmill.session import run_concurrently
from feedmill.sources.catalog import read_mappings
from feedmill.sources.folders import Scratch, materialize
from feedmill.sources.progress import ProgressTracker
from feedmill.sources.staging import STAGING
from feedmill.sources.tables import Store, list_table_parts, read_parts

QUARANTINE = "quarantined_records"
# Jobs that were rolled back. Their packages are excluded from all loads.
WITHDRAWN_JOBS = "withdrawn_jobs"
PSEUDONYM = "sha2(concat('player:', <value>), 256)"


def map_once(
    scratch: Scratch, packages: DataFrame, mappings: Sequence[Mapping]
) -> DataFrame:
    """Parse, validate and cast ``packages`` in one pass, and materialize the records in ``scratch``.

    With multiple mappings, the records are partitioned by feed so that each feed can be read separately.
    """
    check_transformations(scratch.spark, mappings)
    return scratch.keep(
        mapped_records(packages, mappings), ["table_name"] if len(mappings) > 1 else []
    )


@contextmanager
def unloaded_records(
    store: Store,
    mappings: Sequence[Mapping],
    folder: str | None = None,
    scratch: Scratch | None = None,
) -> Iterator[DataFrame]:
    """Yield the mapped records not yet loaded from staging in ``folder``, which defaults to the input folder.

    They are marked as loaded when the block exits without an error, and remain readable
    afterwards only if the caller supplies ``scratch``.
    """
    spark, folder = store.spark, folder or store.data_dir
    check_transformations(spark, mappings)
    parts = list_table_parts(spark, folder, STAGING)
    progress = ProgressTracker(spark, store.path("progress/loads"))
    task_ids, feeds_by_paths = [], defaultdict(list)
    for mapping in mappings:
        task_ids.append(uuid.uuid5(uuid.NAMESPACE_OID, repr(mapping)).hex)
        # Changes to a Python callable cannot be detected, so mappings that use one are reloaded in full.
        can_resume = store.table(mapping.table).exists() and not any(
            callable(f.transformation) for f in mapping.fields
        )
        paths = (
            progress.pending(task_ids[-1], parts)
            if can_resume
            else frozenset(parts.values())
        )
        feeds_by_paths[paths].append(mapping.feed)
    packages = stack(
        read_parts(spark, folder, STAGING, paths).filter(
            F.col("table_name").isin(feed_names)
        )
        for paths, feed_names in feeds_by_paths.items()
    )
    with nullcontext(scratch) if scratch else Scratch(spark) as active_scratch:
        yield map_once(
            active_scratch, exclude_withdrawn_jobs(store, packages), mappings
        )
    progress.record(task_ids, parts)


def exclude_withdrawn_jobs(store: Store, packages: DataFrame) -> DataFrame:
    """Filter out ``packages`` from jobs that were rolled back."""
    return store.table(WITHDRAWN_JOBS).unknown(packages, ["job_id"])


def quarantine(store: Store, mapped: DataFrame) -> DataFrame:
    """Append rejected ``mapped`` records to the quarantine table, skipping duplicates, and return the full table."""
    table = store.table(QUARANTINE)
    table.append_new(rejected_records(mapped), ["package_id", "pos", "load_date"])
    return table.read()


def load_table(
    store: Store,
    mapped: DataFrame,
    sharing: Sequence[Mapping],
    label: str | None = None,
) -> None:
    """Upsert the ``mapped`` records of feeds that share a target table, writing a new table version."""
    table_name = sharing[0].table
    keys = sharing[0].keys
    table = store.table(table_name)
    changes = latest_changes(mapped, sharing)
    if table.exists():
        table.update(
            changes.select(*keys),
            lambda target_df: upsert(target_df, changes, sharing),
            label,
        )
    else:
        table.replace(upsert(store.current(table_name), changes, sharing), label)


def tables_to_write(
    store: Store, mapped: DataFrame, mappings: Sequence[Mapping]
) -> dict[str, list[Mapping]]:
    """Group mappings by target table, skipping existing tables that have no records in ``mapped``."""
    mappings_by_table = group_by_table(mappings)
    if not (
        existing_tables := {
            name for name in mappings_by_table if store.table(name).exists()
        }
    ):
        return mappings_by_table
    incoming_feeds = {
        row.table_name
        for row in mapped.select("table_name").distinct().take(len(mappings))
    }
    skipped_tables = existing_tables - {
        mapping.table for mapping in mappings if mapping.feed in incoming_feeds
    }
    return {
        name: table_mappings
        for name, table_mappings in mappings_by_table.items()
        if name not in skipped_tables
    }


def load(store: Store, mapped: DataFrame, mappings: Sequence[Mapping]) -> list[str]:
    """Concurrently upsert valid ``mapped`` records and quarantine the rest. Return the names of the tables written."""
    mappings_by_table = tables_to_write(store, mapped, mappings)
    load_tasks = [
        partial(load_table, store, mapped, table_mappings)
        for table_mappings in mappings_by_table.values()
    ]
    run_concurrently(store.spark, [*load_tasks, partial(quarantine, store, mapped)])
    return list(mappings_by_table)


def load_staged(
    store: Store, mappings: Sequence[Mapping], scratch: Scratch | None = None
) -> tuple[list[str], DataFrame | None]:
    """Incrementally load records from the input staging table.

    Return the names of the tables written and, if ``scratch`` is supplied to hold them, the new mapped records.
    """
    with unloaded_records(store, mappings, scratch=scratch) as mapped:
        return load(store, mapped, mappings), mapped if scratch else None


def load_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None, mapping: Mapping
) -> DataFrame:
    """Load the staged records of one feed and return its target table."""
    store = Store(spark, data_dir, out_dir)
    load_staged(store, [mapping])
    return drop_metadata_columns(store.current(mapping.table))


def change_counts(version: DataFrame) -> DataFrame:
    """Return 0/1 ``inserted`` and ``updated`` flags for each row of a version or patch written by a load."""
    return version.selectExpr(
        f"int({CHANGE} = 'insert') as inserted", f"int({CHANGE} = 'update') as updated"
    )


def load_all_feeds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load every feed in the catalog and report the changes per table. A new feed needs only a catalog entry.

    ``rejected`` is the total number of quarantined records for the table's feeds after the load.
    """
    store = Store(spark, data_dir, out_dir)
    mappings = read_mappings(spark, data_dir)
    (written_tables, _), tables = load_staged(store, mappings), list(
        group_by_table(mappings)
    )

    changes = [
        change_counts(store.table(name).read_latest()).withColumn(
            "table_name_dwh", F.lit(name)
        )
        for name in written_tables
    ]
    rows = stack(
        store.current(name).selectExpr(f"'{name}' as table_name_dwh", "1 as rows_after")
        for name in tables
    )
    target_table = lookup_by_feed(
        {mapping.feed: mapping.table for mapping in mappings}, "string"
    ).alias("table_name_dwh")
    rejected = (
        store.current(QUARANTINE)
        .select(target_table, F.lit(1).alias("rejected"))
        .dropna()
    )
    all_tables = literal_df(
        spark, [{"table_name_dwh": name} for name in tables], "table_name_dwh string"
    )
    metrics = ["inserted", "updated", "rows_after", "rejected"]
    report = sum_by_key(
        [all_tables, *changes, rows, rejected], "table_name_dwh", metrics
    )
    return report.selectExpr(
        "table_name_dwh", "rows_after - inserted as rows_before", *metrics
    )


def load_teams(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert staged names, win/loss records and ratings into the team dimension."""
    return load_feed(spark, data_dir, out_dir, feeds.TEAMS)


def load_pro_players(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert into the player dimension, mapping the source field ``personaname`` to ``nick``."""
    return load_feed(spark, data_dir, out_dir, feeds.PRO_PLAYERS)


def load_leagues(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert into the league dimension, mapping the source field ``leagueid`` to the key ``league_id``."""
    return load_feed(spark, data_dir, out_dir, feeds.LEAGUES)


def load_heroes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert names and attributes into the hero dimension, leaving its counts unchanged."""
    return load_feed(spark, data_dir, out_dir, feeds.HEROES)


def load_hero_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert pick, ban and win counts into the hero dimension, leaving its names unchanged."""
    return load_feed(spark, data_dir, out_dir, feeds.HERO_STATS)


def load_pro_matches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert match summaries into the fact table.

    Start times arrive as epoch seconds, are stored as timestamps and are returned as UTC strings.
    """
    return load_feed(spark, data_dir, out_dir, feeds.PRO_MATCHES).withColumn(
        "start_time", format_time("start_time")
    )


def load_matches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert match details, validating each element of the draft and per-minute advantage arrays."""
    return load_feed(spark, data_dir, out_dir, feeds.MATCHES)


def load_pro_players_heroes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each player's games and wins per hero, using the request id as the player id."""
    return load_feed(spark, data_dir, out_dir, feeds.PRO_PLAYERS_HEROES)


def load_heroes_matchups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert matchup statistics for each requested hero and opponent, creating the table if needed."""
    return load_feed(spark, data_dir, out_dir, feeds.HEROES_MATCHUPS)


def load_by_declared_keys(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keys: dict[str, str] | None = None,
) -> DataFrame:
    """Load the two per-hero feeds with single-column keys to measure the data lost when a key is too coarse.

    The key defaults to the column that the mapping declares unique; ``keys`` overrides it per
    feed. Results are written to separate ``TABLE_by_KEY`` tables. ``overwritten`` counts the
    superseded records for each key.
    """
    store = Store(spark, data_dir, out_dir)
    games_columns = {}
    for mapping, games_column in [
        (feeds.PRO_PLAYERS_HEROES, "games"),
        (feeds.HEROES_MATCHUPS, "games_played"),
    ]:
        key = (keys or {}).get(mapping.feed, mapping.unique_field)
        games_columns[
            replace(mapping.keyed_by(key), table=f"{mapping.table}_by_{key}")
        ] = games_column
    mappings = list(games_columns)

    def build_overwrite_report(mapping: Mapping) -> DataFrame:
        [key] = mapping.keys
        overwrite_counts = (
            accepted_rows(mapped, mapping)
            .groupBy(key)
            .agg((F.count("*") - 1).alias("overwritten"))
        )
        id_columns = [
            F.lit(mapping.feed).alias("table_name"),
            F.col(key).alias("key_value"),
        ]
        games = F.col(games_columns[mapping]).alias("games")
        return (
            store.current(mapping.table)
            .join(overwrite_counts, key)
            .select(*id_columns, "hero_id", games, "wins", "overwritten")
        )

    with Scratch(spark) as scratch:
        mapped = map_once(
            scratch,
            exclude_withdrawn_jobs(store, store.source(STAGING, spread=True)),
            mappings,
        )
        load(store, mapped, mappings)
        return materialize(stack(map(build_overwrite_report, mappings)))


def load_transformed_keys(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    transformation: str = PSEUDONYM,
) -> DataFrame:
    """Load both player feeds keyed by a transformed account id (pseudonymized by default) and return their join.

    The id is a key field in one feed and the request id in the other. Both get the same
    transformation, so ``players_by_key`` and ``player_heroes_by_key`` still join on ``player_key``.
    A player without heroes has one row, and hero rows without a matching player have a null team.
    """
    store = Store(spark, data_dir, out_dir)
    players_mapping = _with_player_key(
        feeds.PRO_PLAYERS, "players_by_key", "account_id", transformation
    )
    heroes_mapping = _with_player_key(
        feeds.PRO_PLAYERS_HEROES, "player_heroes_by_key", REQUEST_ID, transformation
    )
    load_staged(store, [players_mapping, heroes_mapping])
    joined = store.current(heroes_mapping.table).join(
        store.current(players_mapping.table), "player_key", "full"
    )
    return joined.select("player_key", "hero_id", "games", "wins", "team_id")


def _with_player_key(
    mapping: Mapping, table: str, source: str, transformation: Transformation
) -> Mapping:
    fields = tuple(
        replace(field, target="player_key") if field.source == source else field
        for field in mapping.fields
    )
    return Mapping(mapping.feed, table, "player_key", fields).with_transformations(
        {source: transformation}
    )
