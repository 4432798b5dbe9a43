"""Post-load data quality checks for the warehouse."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
)

from feedmill import feeds
from feedmill.analytics.games import read_games, explode_team_games
from feedmill.operators.keyed import stack
from feedmill.sources.tables import read_table, read_warehouse

# Maps each foreign key column to the table it references. The referenced key is that table's first column.
FOREIGN_KEYS = {
    "pro_matches_fact.league_id": "leagues_dict",
    "pro_matches_fact.radiant_team_id": "teams_dict",
    "pro_matches_fact.dire_team_id": "teams_dict",
    "pro_matches_fact.match_id": "matches_dim",
    "matches_dim.match_id": "pro_matches_fact",
    "matches_dim.league_id": "leagues_dict",
    "matches_dim.picks_bans": "heroes_dict",
    "pro_players_dict.team_id": "teams_dict",
    "pro_players_heroes_dim.account_id": "pro_players_dict",
    "pro_players_heroes_dim.hero_id": "heroes_dict",
}

# SQL conditions that identify invalid rows, per table. A condition that evaluates to null is not a violation.
QUALITY_RULES = {
    "teams_dict": {
        "negative_record": "wins < 0 or losses < 0",
        "blank_name": "trim(name) = ''",
    },
    "pro_players_dict": {"blank_name": "trim(name) = ''"},
    "leagues_dict": {
        "blank_name": "trim(name) = ''",
        "tier_not_lower_case": "tier != lower(tier)",
    },
    "heroes_dict": {"more_wins_than_picks": "pro_win > pro_pick"},
    "pro_matches_fact": {
        "one_team_on_both_sides": "radiant_team_id = dire_team_id",
        "implausible_duration": "duration <= 0 or duration > 3 * 3600",
        "negative_score": "radiant_score < 0 or dire_score < 0",
    },
    "matches_dim": {
        "leads_of_unequal_length": "array_size(radiant_gold_adv) != array_size(radiant_xp_adv)",
        "hero_drafted_twice": "array_distinct(array_compact(picks_bans.hero_id)) != array_compact(picks_bans.hero_id)",
    },
    "pro_players_heroes_dim": {"more_wins_than_games": "wins > games"},
    "heroes_matchups_dim": {"more_wins_than_games": "wins > games_played"},
}


def rule_violations(
    spark: SparkSession, data_dir: str, rules: dict[str, dict[str, str]] | None = None
) -> DataFrame:
    """List warehouse rows that have valid types but violate a data quality rule.

    Loads validate only types, so they do not catch these. Returns one row per table, key and
    violated rule. ``rules`` replaces the default rules with SQL conditions keyed by table and rule name.
    """
    tables = read_warehouse(spark, data_dir)
    keys_by_table = {mapping.table: mapping.keys for mapping in feeds.ALL_MAPPINGS}

    def find_violations(table: str, conditions: dict[str, str]) -> DataFrame:
        violated_rules = F.array_compact(
            F.array(*[F.when(F.expr(sql), rule) for rule, sql in conditions.items()])
        )
        id_cols = [
            F.lit(table).alias("table_name"),
            F.concat_ws("/", *keys_by_table[table]).alias("row_key"),
        ]
        return tables[table].select(*id_cols, F.explode(violated_rules).alias("rule"))

    rules = rules or {
        table: conditions
        for table, conditions in QUALITY_RULES.items()
        if table in tables
    }
    return stack(
        find_violations(table, conditions) for table, conditions in rules.items()
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List foreign key values that are missing from the referenced table.

    ``n_rows`` counts the rows that reference the id. A draft counts once even if it repeats a hero.
    """
    tables = read_warehouse(spark, data_dir)

    def select_references(foreign_key: str) -> DataFrame:
        table, column = foreign_key.split(".")
        ids = (
            F.explode(F.array_distinct(f"{column}.hero_id"))
            if column == "picks_bans"
            else F.col(column)
        )
        labels = [
            F.lit(foreign_key).alias("reference"),
            F.lit(FOREIGN_KEYS[foreign_key]).alias("target"),
        ]
        return tables[table].select(*labels, ids.alias("missing_id"))

    def select_target_keys(target: str) -> DataFrame:
        return tables[target].select(
            F.lit(target).alias("target"), tables[target][0].alias("missing_id")
        )

    references = stack(map(select_references, FOREIGN_KEYS)).filter(
        F.isnotnull("missing_id")
    )
    counts = references.groupBy("reference", "target", "missing_id").agg(
        F.count("*").alias("n_rows")
    )
    target_keys = stack(map(select_target_keys, sorted(set(FOREIGN_KEYS.values()))))
    return counts.join(target_keys, ["target", "missing_id"], "left_anti").select(
        "reference", "missing_id", "n_rows"
    )


def warehouse_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every warehouse column: row, null and exact distinct counts, integer range and maximum length.

    Each table is scanned once and unpivoted to one row per cell, so all columns share the same two aggregations.
    """
    cells = stack(
        _unpivot_table(name, df) for name, df in read_warehouse(spark, data_dir).items()
    )
    value_counts = cells.groupBy(
        *[name for name in cells.columns if name != "weight"]
    ).agg(F.sum("weight").alias("rows"))
    return value_counts.groupBy("table_name", "column_name").agg(
        F.sum("rows").alias("n_rows"),
        F.sum(F.when(F.col("is_null"), F.col("rows"))).alias("n_null"),
        F.when(~F.bool_or("is_list"), F.count_if(~F.col("is_null"))).alias(
            "n_distinct"
        ),
        F.min("integer").alias("min_integer"),
        F.max("integer").alias("max_integer"),
        F.max("length").alias("max_length"),
    )


def reconcile_team_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each team's wins and losses reported by the service with the games in the warehouse.

    ``short`` is expected, since the service reports all-time totals. ``excess`` means the warehouse has
    games the service does not report, and ``unknown_team`` means ``teams_dict`` is out of date.
    """
    reported = read_table(spark, data_dir, "teams_dict").selectExpr(
        "team_id", "true as known", "wins as reported_wins", "losses as reported_losses"
    )
    warehouse_counts = (
        explode_team_games(read_games(spark, data_dir))
        .groupBy("team_id")
        .agg(
            F.count_if("won").alias("counted_wins"),
            F.count_if(~F.col("won")).alias("counted_losses"),
        )
    )
    status = F.expr("""
        case when known is null then 'unknown_team'
             when reported_wins is null or reported_losses is null then 'unreported'
             when counted_wins > reported_wins or counted_losses > reported_losses then 'excess'
             when counted_wins < reported_wins or counted_losses < reported_losses then 'short'
             else 'equal' end
    """)
    joined = reported.join(warehouse_counts, "team_id", "full").fillna(
        0, ["counted_wins", "counted_losses"]
    )
    return joined.withColumn("status", status).drop("known")


def _unpivot_table(name: str, df: DataFrame) -> DataFrame:
    # Add a zero-weight row of nulls so the columns of an empty table still appear in the profile.
    placeholder = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("weight")
    )
    weighted = stack([df.withColumn("weight", F.lit(1)), placeholder])
    return weighted.select(
        F.lit(name).alias("table_name"),
        "weight",
        F.inline(F.array(*map(_cell_struct, df.schema))),
    )


def _cell_struct(column: StructField) -> Column:
    value = f"`{column.name}`"
    data_type = column.dataType
    integer, text, length = "null", "null", "null"
    if isinstance(data_type, IntegralType):
        integer = value
    elif isinstance(data_type, ArrayType):
        length = f"array_size({value})"
    elif isinstance(data_type, StringType):
        text, length = value, f"length({value})"
    else:
        # Adding zero normalizes -0.0 to 0.0 before the cast to string.
        text = f"{value} + 0" if isinstance(data_type, FractionalType) else value
    return F.expr(
        f"struct('{column.name}' as column_name, {isinstance(data_type, ArrayType)} as is_list, {value} is null as is_null, "
        f"bigint({integer}) as integer, string({text}) as text, bigint({length}) as length)"
    )
