"""Streaming jobs for staged matches: freshness, summary-to-detail joins and incremental league totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.feeds import MATCH_ID, MATCHES, PRO_MATCHES
from feedmill.functions.columns import integer_divide
from feedmill.functions.times import epoch_micros, epoch_seconds
from feedmill.mappings import Field
from feedmill.operators.keyed import semi_join, prune_by_range, stack, sum_by_key
from feedmill.operators.records import (
    arrival_order,
    mapped_records,
    extract_staged_fields,
)
from feedmill.operators.upsert import latest_changes, upsert
from feedmill.sources.folders import Scratch
from feedmill.sources.staging import STAGING
from feedmill.sources.tables import Store
from feedmill.streaming.runner import upsert_stream_aggregate, run_stream
from feedmill.streaming.source import IngestOptions, StreamSource

PAIRS_SCHEMA = "match_id bigint, summary_package_id bigint, detail_package_id bigint, lag_seconds bigint"
MICROS_PER_HOUR = 3600 * 1_000_000

# SQL expressions for a match's contribution to each league total.
LEAGUE_TOTALS = {
    "matches": "1",
    "radiant_wins": "int(radiant_win)",
    "dire_wins": "int(not radiant_win)",
    "total_duration": "duration",
}
LEAGUE_TOTALS_MAPPING = PRO_MATCHES.without(
    "start_time",
    "series_type",
    "radiant_team_id",
    "dire_team_id",
    "radiant_score",
    "dire_score",
)


def stream_match_freshness(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    intake: IngestOptions = IngestOptions(),
) -> DataFrame:
    """Maintain ``match_freshness`` with each match's first staging time and its delay from the match start.

    Extracts overlap, so a match is staged many times. The earliest event is used, even if it arrives out of order.
    """
    source = StreamSource(
        Store(spark, data_dir, out_dir), "match_freshness", STAGING, intake
    )
    return upsert_stream_aggregate(source, _compute_freshness, ["match_id"])


def stream_match_detail_join(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    intake: IngestOptions = IngestOptions(),
    hours: int = 24,
) -> DataFrame:
    """Join match summaries and details staged at most ``hours`` apart and append them to ``match_detail_pairs``.

    Either side may arrive first or arbitrarily late. Both are buffered in the ``match_sightings`` table
    instead of streaming join state, so a skewed match key is split across tasks as in any batch join.
    """
    store = Store(spark, data_dir, out_dir)
    events_table = store.table("match_sightings")
    pairs_table = store.table("match_detail_pairs", schema=PAIRS_SCHEMA)
    max_lag_micros = hours * MICROS_PER_HOUR

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        new_events = events_table.remember(
            batch_df.distinct(), batch_label, searched_by="micros"
        )
        previous_commits = events_table.live_commits()[:-1]
        # To emit each pair once, join new details to earlier summaries only, and new summaries to all details.
        candidate_dfs = [new_events.filter("is_detail")]
        if previous_commits:
            candidate_dfs.append(
                prune_by_range(
                    events_table.read_commits(previous_commits),
                    new_events,
                    "micros",
                    max_lag_micros,
                )
            )
        pairs_table.append(
            _interval_join(new_events, stack(candidate_dfs), max_lag_micros),
            batch_label,
        )

    run_stream(
        StreamSource(store, "pairs", STAGING, intake),
        process_batch,
        _extract_match_events,
    )
    return pairs_table.read()


def stream_league_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    intake: IngestOptions = IngestOptions(),
) -> DataFrame:
    """Initialize ``league_totals`` from the fact table and maintain it as matches are inserted and updated.

    ``totalled_matches`` stores each match's contribution, so an update can retract it exactly,
    even if the match changes league, and the totals never need a full recomputation.
    """
    store = Store(spark, data_dir, out_dir)
    matches_table = store.table("totalled_matches")
    totals_table = store.table("league_totals")
    if not matches_table.exists():
        matches_table.replace(
            store.source(PRO_MATCHES.table)
            .select(*LEAGUE_TOTALS_MAPPING.columns)
            .sortWithinPartitions("match_id")
        )
    if not totals_table.exists():
        totals_table.replace(_sum_by_league(_contributions(matches_table.read(), 1)))

    def process_batch(packages: DataFrame, batch_label: str) -> None:
        with Scratch(spark) as scratch:
            latest = latest_changes(
                mapped_records(packages, [PRO_MATCHES]), [LEAGUE_TOTALS_MAPPING]
            )
            changes = scratch.keep(
                latest.drop(
                    *set(PRO_MATCHES.columns) - set(LEAGUE_TOTALS_MAPPING.columns)
                )
            )
            before = semi_join(
                prune_by_range(matches_table.read(), changes, "match_id"),
                changes,
                LEAGUE_TOTALS_MAPPING.keys,
            )
            after = upsert(before, changes, [LEAGUE_TOTALS_MAPPING])
            deltas = _sum_by_league(
                _contributions(before, -1), _contributions(after, 1)
            )
            # Write totals first: until they are committed, a retry of this batch needs the pre-update match rows.
            totals_table.update(
                deltas.select("league_id"),
                lambda df: _sum_by_league(df, deltas),
                batch_label,
            )
            matches_table.update(
                changes.select(*LEAGUE_TOTALS_MAPPING.keys),
                lambda df: upsert(df, changes, [LEAGUE_TOTALS_MAPPING]),
                batch_label,
            )

    run_stream(StreamSource(store, "totals", STAGING, intake), process_batch)
    return totals_table.read().filter("matches > 0")


def _compute_freshness(packages: DataFrame) -> DataFrame:
    dated_packages = packages.filter(F.isnotnull("load_date"))
    staged_matches = extract_staged_fields(
        dated_packages,
        [PRO_MATCHES.feed],
        [MATCH_ID, Field("start_time", "started", "epoch")],
    )
    events = staged_matches.select(
        "match_id",
        arrival_order().withField("started", F.col("started")).alias("sighting"),
    )
    match_stats = (
        events.filter(F.isnotnull("match_id"))
        .groupBy("match_id")
        .agg(F.count("*").alias("sightings"), F.min("sighting").alias("first"))
    )
    return match_stats.select(
        "match_id",
        "sightings",
        F.col("first.load_date").alias("first_seen"),
        F.col("first.package_id").alias("first_package_id"),
        (epoch_seconds("first.load_date") - F.col("first.started")).alias(
            "delay_seconds"
        ),
    )


def _extract_match_events(packages: DataFrame) -> DataFrame:
    dated_packages = packages.filter(F.isnotnull("load_date"))
    events = extract_staged_fields(
        dated_packages, [PRO_MATCHES.feed, MATCHES.feed], [MATCH_ID]
    ).select(
        "match_id",
        (F.col("table_name") == MATCHES.feed).alias("is_detail"),
        "package_id",
        epoch_micros("load_date").alias("micros"),
        epoch_seconds("load_date").alias("seconds"),
    )
    return events.filter(F.isnotnull("match_id"))


def _interval_join(
    new_events: DataFrame, candidate_events: DataFrame, max_lag_micros: int
) -> DataFrame:
    """Join on match ID and time bucket to avoid comparing events that are far apart in time."""
    time_bucket = integer_divide(F.col("micros"), max(max_lag_micros, 1))
    event = F.struct("package_id", "micros", "seconds")
    candidate_buckets = F.explode(F.sequence(time_bucket - 1, time_bucket + 1)).alias(
        "span"
    )
    left = new_events.select(
        "match_id", "is_detail", event.alias("one"), candidate_buckets
    )
    negated_is_detail = (~F.col("is_detail")).alias("is_detail")
    right = candidate_events.select(
        "match_id", negated_is_detail, event.alias("other"), time_bucket.alias("span")
    )
    pairs = left.join(right, ["match_id", "is_detail", "span"]).filter(
        f"abs(one.micros - other.micros) <= {max_lag_micros}"
    )
    return pairs.selectExpr(
        "match_id",
        "if(is_detail, other, one).package_id as summary_package_id",
        "if(is_detail, one, other).package_id as detail_package_id",
        "if(is_detail, 1, -1) * (one.seconds - other.seconds) as lag_seconds",
    )


def _contributions(matches: DataFrame, sign: int) -> DataFrame:
    return matches.selectExpr(
        "league_id",
        *[f"{sign} * {expr} as {name}" for name, expr in LEAGUE_TOTALS.items()],
    )


def _sum_by_league(*dfs: DataFrame) -> DataFrame:
    return sum_by_key(dfs, "league_id", list(LEAGUE_TOTALS))
