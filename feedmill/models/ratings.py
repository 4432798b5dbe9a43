"""Team comparisons from match results alone: Elo, Bradley-Terry strength, PageRank and connected components."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.analytics.games import TEAM_PAIR_COLUMNS, read_games
from feedmill.operators.graph import connected_components, page_rank
from feedmill.operators.keyed import null_safe_join, literal_df, stack
from feedmill.operators.paired_comparison import fit_skills
from feedmill.sources.folders import Scratch, materialize
from feedmill.sources.tables import read_table

# Elo parameters: the starting rating, and the rating difference that gives 10:1 odds of winning.
INITIAL_RATING = 1500.0
ELO_SCALE = 400.0
# With n games in a month, the K-factor (maximum rating change per game) is MONTHLY_SWING / (DAMPING_GAMES + n).
MONTHLY_SWING = 640.0
DAMPING_GAMES = 20


def team_monthly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's Elo rating at the end of every month in which it played.

    All games in a month use the start-of-month ratings, so each month takes one join and one
    aggregation, and only the months are processed sequentially.
    """
    games = read_games(spark, data_dir).filter(F.isnotnull("start_time"))
    matchups = games.groupBy(
        F.trunc("start_time", "month").alias("month_start"), *TEAM_PAIR_COLUMNS
    ).agg(F.count("*").alias("games"), F.count_if("low_won").alias("low_wins"))
    history = [
        literal_df(
            spark, [], "team_id bigint, month_start date, games bigint, rating double"
        )
    ]
    with Scratch(spark) as scratch:
        matchups = scratch.keep(matchups, ["month_start"])
        # This collects only one row per calendar month.
        for (month,) in sorted(matchups.select("month_start").distinct().collect()):
            history.append(
                materialize(
                    _update_monthly_ratings(
                        history[-1], matchups.filter(F.col("month_start") == month)
                    )
                )
            )
    return stack(history).filter(F.isnotnull("games"))


def team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's opponent-adjusted strength by fitting a Bradley-Terry model to all results.

    A team's win probability is its strength divided by the sum of both teams' strengths. Strengths are
    regularised toward 1, which keeps them finite even for unbeaten teams, and are accurate to 1%.
    """
    with Scratch(spark) as scratch:
        skills = fit_skills(scratch.keep(_count_head_to_head_wins(spark, data_dir)))
    return skills.select(
        F.col("player").alias("team_id"),
        "games",
        "wins",
        F.exp("skill").alias("strength"),
    )


def team_prestige(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute team prestige as PageRank over a graph with weighted edges from loser to winner.

    Prestige sums to 1 over all teams and is accurate to 0.1%.
    """
    win_counts = materialize(_count_head_to_head_wins(spark, data_dir))
    ranks = page_rank(win_counts.toDF("target", "source", "weight")).toDF(
        "team_id", "prestige"
    )
    teams_beaten = win_counts.groupBy(F.col("winner").alias("team_id")).agg(
        F.count("*").alias("teams_beaten")
    )
    return ranks.join(teams_beaten, "team_id", "left").fillna(0, ["teams_beaten"])


def team_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group teams into circuits, the connected components of the match graph.

    Ratings are only comparable within a circuit. A circuit's id is its lowest team id, and a team
    with no opponents forms its own circuit.
    """
    edges = read_table(spark, data_dir, "pro_matches_fact").selectExpr(
        "radiant_team_id as a", "dire_team_id as b"
    )
    match_teams = edges.select(F.explode(F.array("a", "b")).alias("node"))
    known_teams = read_table(spark, data_dir, "teams_dict").select(
        F.col("team_id").alias("node")
    )
    teams = (
        stack([connected_components(edges), match_teams, known_teams])
        .filter(F.isnotnull("node"))
        .groupBy("node")
        .agg(F.coalesce(F.max("component"), "node").alias("component"))
    )
    circuits = teams.groupBy("component").agg(
        F.min("node").alias("circuit_id"), F.count("*").alias("circuit_teams")
    )
    return null_safe_join(teams, circuits, ["component"]).select(
        F.col("node").alias("team_id"), "circuit_id", "circuit_teams"
    )


def _count_head_to_head_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the games for each (winner, loser) pair."""
    return (
        read_games(spark, data_dir)
        .groupBy("winner_id", "loser_id")
        .count()
        .toDF("winner", "loser", "games")
    )


def _update_monthly_ratings(
    previous_ratings: DataFrame, matchups: DataFrame
) -> DataFrame:
    """Return all ratings after applying one month's ``matchups``. ``games`` is null for teams that did not play."""
    ratings = previous_ratings.select("team_id", "rating")
    for side in ("low", "high"):
        matchups = matchups.join(
            ratings.toDF(f"team_{side}", side), f"team_{side}", "left"
        )
    rating_diff = F.coalesce("low", F.lit(INITIAL_RATING)) - F.coalesce(
        "high", F.lit(INITIAL_RATING)
    )
    wins_above_expected = F.col("low_wins") - F.col("games") / (
        1 + F.pow(10.0, -rating_diff / ELO_SCALE)
    )
    team_results = matchups.withColumn("surplus", wins_above_expected).selectExpr(
        "month_start",
        "games",
        "stack(2, team_low, surplus, team_high, -surplus) as (team_id, surplus)",
    )
    rating_change = F.zeroifnull(
        MONTHLY_SWING * F.sum("surplus") / (DAMPING_GAMES + F.sum("games"))
    )
    return (
        stack([ratings, team_results])
        .groupBy("team_id")
        .agg(
            F.max("month_start").alias("month_start"),
            F.sum("games").alias("games"),
            (F.coalesce(F.max("rating"), F.lit(INITIAL_RATING)) + rating_change).alias(
                "rating"
            ),
        )
    )
