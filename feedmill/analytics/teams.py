"""Team analytics: standings, head-to-head records, form and series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.analytics.games import TEAM_PAIR_COLUMNS, read_games, explode_team_games
from feedmill.functions.columns import integer_divide
from feedmill.functions.times import epoch_micros
from feedmill.operators.keyed import null_safe_join
from feedmill.operators.ordered import OrderedGroups, with_rank
from feedmill.sources.folders import materialize
from feedmill.sources.tables import read_table

MICROS_PER_SECOND = 1_000_000
FORM_WINDOW_MICROS = 30 * 24 * 3600 * MICROS_PER_SECOND
FORM_WINDOW_GAMES = 10


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams in each league by most wins, then fewest losses, then kill difference; ties share a rank."""
    team_games = explode_team_games(
        read_games(spark, data_dir).filter(F.isnotnull("league_id"))
    )
    score_diff = F.expr(
        "if(is_radiant, radiant_score - dire_score, dire_score - radiant_score)"
    )
    team_stats = team_games.groupBy("league_id", "team_id").agg(
        F.count_if("won").alias("wins"),
        F.count_if(~F.col("won")).alias("losses"),
        F.zeroifnull(F.sum(score_diff)).alias("score_diff"),
    )
    ranked = with_rank(
        team_stats,
        ["league_id"],
        [-F.col("wins"), F.col("losses"), -F.col("score_diff")],
        "place",
    )
    team_names = read_table(spark, data_dir, "teams_dict").select(
        "team_id", F.col("name").alias("team_name")
    )
    return ranked.join(team_names, "team_id", "left").select(
        "league_id", "team_id", "team_name", "wins", "losses", "score_diff", "place"
    )


def team_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team pair's head-to-head record, with the latest winner and its current win streak.

    The streak is the number of games since the other team's last win, so it can be computed with
    two aggregations instead of sorting each pair's games.
    """
    sort_key = F.struct("start_time", "match_id").alias("game")
    games = read_games(spark, data_dir).select(*TEAM_PAIR_COLUMNS, "low_won", sort_key)
    last_wins = games.groupBy(*TEAM_PAIR_COLUMNS).agg(
        F.max(F.when(F.col("low_won"), F.col("game"))).alias("low_last"),
        F.max(F.when(~F.col("low_won"), F.col("game"))).alias("high_last"),
    )
    in_streak = F.expr(
        "low_last is null or high_last is null or game > least(low_last, high_last)"
    )
    return (
        null_safe_join(games, last_wins, TEAM_PAIR_COLUMNS)
        .groupBy(*TEAM_PAIR_COLUMNS)
        .agg(
            F.count("*").alias("games"),
            F.count_if("low_won").alias("low_wins"),
            F.count_if(~F.col("low_won")).alias("high_wins"),
            F.max("game")["match_id"].alias("last_match_id"),
            F.max_by(F.expr("if(low_won, team_low, team_high)"), "game").alias(
                "last_winner_id"
            ),
            F.count_if(in_streak).alias("streak"),
        )
    )


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time form features for each team and game, using only strictly earlier games.

    The features are prior games and wins, win rate over the last ten games, time since the previous
    game and the number of games in the past 30 days.
    """
    games = explode_team_games(
        read_games(spark, data_dir).filter(F.isnotnull("start_time"))
    )
    games = games.select(
        "match_id",
        "team_id",
        "opponent_id",
        "won",
        epoch_micros("start_time").alias("start"),
    )
    # Each game emits three events: read the team's running totals 30 days before the start, read them at
    # the start, then update them. Reads sort before updates, preventing leakage between simultaneous games.
    events = games.selectExpr(
        "*",
        f"stack(3, start - {FORM_WINDOW_MICROS}, 0, start, 1, start, 2) as (time, step)",
    )
    is_window_start, is_game_start, is_update = (
        F.col("step") == step for step in range(3)
    )
    timeline = OrderedGroups.of(
        events, ["team_id"], ["time", "step", "match_id"]
    ).look_back(
        totals={
            "games": is_update.cast("int"),
            "wins": (is_update & F.col("won")).cast("int"),
        },
        latest={"last_start": F.when(is_update, F.col("time"))},
    )
    snapshot_exprs = {
        "prior_games": F.when(is_game_start, F.col("games")),
        "prior_wins": F.when(is_game_start, F.col("wins")),
        "rest_seconds": F.when(
            is_game_start,
            integer_divide(F.col("start") - F.col("last_start"), MICROS_PER_SECOND),
        ),
        "older_games": F.when(is_window_start, F.col("games")),
        "number": F.when(is_update, F.col("games")),
        "wins_before": F.when(is_update, F.col("wins")),
    }
    form = materialize(
        timeline.rows.groupBy("match_id", "team_id", "opponent_id", "won").agg(
            *[F.max(expr).alias(name) for name, expr in snapshot_exprs.items()]
        )
    )
    # Wins in the last ten games are all prior wins minus the cumulative wins before that window.
    window_size = F.least("prior_games", F.lit(FORM_WINDOW_GAMES))
    wins_before_window = form.selectExpr(
        "team_id", "number as first_recent", "wins_before as older_wins"
    )
    with_window_start = form.withColumn(
        "first_recent", F.col("prior_games") - window_size
    )
    return with_window_start.join(
        wins_before_window, ["team_id", "first_recent"]
    ).select(
        "match_id",
        "team_id",
        "opponent_id",
        "won",
        "prior_games",
        "prior_wins",
        F.try_divide(F.col("prior_wins") - F.col("older_wins"), window_size).alias(
            "last10_win_rate"
        ),
        "rest_seconds",
        (F.col("prior_games") - F.col("older_games")).alias("games_30d"),
    )


def match_series(spark: SparkSession, data_dir: str, gap_hours: int = 3) -> DataFrame:
    """Sessionize games into series and compute each series' score.

    The service provides no series id. Games with the same team pair, league and series type form one
    series as long as each starts within ``gap_hours`` of the previous start. A tied series has a null winner.
    """
    group_cols = ["league_id", "series_type", *TEAM_PAIR_COLUMNS]
    games = read_games(spark, data_dir).filter(F.isnotnull("start_time"))
    games = games.select(*group_cols, "start_time", "match_id", "low_won")
    sessionized = OrderedGroups.of(games, group_cols, ["start_time", "match_id"]).runs(
        watched=F.col("start_time"),
        breaks=F.col("start_time")
        > F.timestamp_add("hour", F.lit(gap_hours), "previous.value"),
        label=F.col("match_id"),
    )
    series = sessionized.groupBy(F.col("run").alias("first_match_id"), *group_cols).agg(
        F.min("start_time").alias("started_at"),
        F.count("*").alias("games"),
        F.count_if("low_won").alias("low_wins"),
        F.count_if(~F.col("low_won")).alias("high_wins"),
    )
    winner = F.expr(
        "case when low_wins > high_wins then team_low when high_wins > low_wins then team_high end"
    )
    return series.withColumn("winner_id", winner)
