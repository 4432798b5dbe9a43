"""Hero recommendations and embeddings, trained on player hero pools and drafts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.analytics.games import read_hero_pools, read_lineups
from feedmill.models.hero_space import (
    project_onto_principal_axes,
    count_co_occurrences,
    index_heroes,
)
from feedmill.operators.keyed import (
    null_safe_join,
    collect_ordered_list,
    stack,
    sum_by_key,
    top_n_per_key,
)
from feedmill.operators.neighbors import nearest_neighbors
from feedmill.sources.folders import Scratch
from feedmill.sources.tables import Store

HOLDOUT_MODULUS = 5
# Added to the expected count so that a few chance co-occurrences yield a low affinity.
SMOOTHING = 2.0


def recommend_heroes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, top: int = 5
) -> DataFrame:
    """Recommend ``top`` new heroes to each player using item-based collaborative filtering.

    A candidate's score sums, over the player's heroes, the fraction of each hero's players who also play
    the candidate. Popularity breaks ties and pads short lists. The model is saved as ``hero_affinities``
    and ``hero_popularity``. A fifth of the (player, hero) pairs are held out for evaluation; ``held_out``
    flags the recommendations that appear in the holdout set.
    """
    store = Store(spark, data_dir, out_dir)
    pools = read_hero_pools(spark, data_dir).select("account_id", "hero_id")
    is_holdout = F.expr(
        f"(account_id % {HOLDOUT_MODULUS} + hero_id % {HOLDOUT_MODULUS}) % {HOLDOUT_MODULUS} = 0"
    )
    train_df = pools.filter(~is_holdout)
    popularity = store.table("hero_popularity")
    affinities = store.table("hero_affinities")
    with Scratch(spark) as scratch:
        popularity.replace(index_heroes(train_df, scratch)[0])
    pair_counts = count_co_occurrences(_collect_hero_lists(train_df)).join(
        popularity.read(), "hero_id"
    )
    affinities.replace(
        pair_counts.selectExpr(
            "hero_id", "other_id", f"together / (mentions + {SMOOTHING}d) as weight"
        )
    )

    holdout_df = pools.filter(is_holdout).withColumn("held_out", F.lit(True))
    return (
        _recommend_unplayed_heroes(train_df, affinities.read(), popularity.read(), top)
        .join(holdout_df, ["account_id", "hero_id"], "left")
        .select("account_id", "hero_rank", "hero_id", "held_out")
        .fillna(False, ["held_out"])
    )


def hero_embeddings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dimensions: int = 16,
    top: int = 5,
) -> DataFrame:
    """Compute a unit-length embedding per hero such that interchangeable heroes are close together.

    Two heroes are similar if they are played by similar players and picked alongside the same
    teammates. The embeddings jointly factorise both affinity matrices and are written to
    ``hero_embeddings``, along with each hero's ``top`` nearest neighbours and its player and lineup counts.
    """
    store = Store(spark, data_dir, out_dir)
    pools = read_hero_pools(spark, data_dir).select(
        "account_id", "hero_id", F.lit(1).alias("players")
    )
    lineups = read_lineups(spark, data_dir).select(
        F.explode(F.array("radiant", "dire")).alias("heroes")
    )
    picks = lineups.select(
        F.explode("heroes").alias("hero_id"), F.lit(1).alias("lineups")
    )
    table = store.table("hero_embeddings")
    with Scratch(spark) as scratch:
        hero_index, n_heroes = index_heroes(stack([pools, picks]), scratch)
        sources = enumerate([_collect_hero_lists(pools), lineups])
        pair_counts = [
            count_co_occurrences(df).withColumn("source", F.lit(source_id))
            for source_id, df in sources
        ]
        profiles = _build_profiles(
            _with_log_lift(scratch.keep(stack(pair_counts))), hero_index
        )
        heroes = sum_by_key([picks, pools], "hero_id", ["lineups", "players"]).join(
            profiles, "hero_id", "left"
        )
        heroes = scratch.keep(
            heroes.withColumn("profile", F.coalesce("profile", F.array()))
        )
        embeddings = scratch.keep(
            project_onto_principal_axes(heroes, 2 * n_heroes, dimensions)
        )
        table.replace(_with_nearest_neighbors(embeddings, dimensions, top))
    return table.read()


def _collect_hero_lists(pools: DataFrame) -> DataFrame:
    return pools.groupBy("account_id").agg(F.collect_list("hero_id").alias("heroes"))


def _recommend_unplayed_heroes(
    pools: DataFrame, affinities: DataFrame, popularity: DataFrame, top: int
) -> DataFrame:
    """Return each player's ``top`` unplayed heroes, ranked by a saved model."""
    contributions = null_safe_join(pools, affinities, ["hero_id"]).selectExpr(
        "account_id", "other_id as hero_id", "weight"
    )
    # Take the (pool size + top) most popular heroes so that enough remain after excluding played ones.
    popular_slots = pools.groupBy("account_id").agg(
        F.sequence(F.lit(0), F.count("*") + (top - 1)).alias("slots")
    )
    popular = popular_slots.select("account_id", F.explode("slots").alias("slot")).join(
        popularity, "slot"
    )
    combined = stack(
        [
            contributions,
            popular.select("account_id", "hero_id"),
            pools.withColumn("own", F.lit(True)),
        ]
    )
    scores = combined.groupBy("account_id", "hero_id").agg(
        F.round(F.zeroifnull(F.sum("weight")), 10).alias("score"),
        F.count("own").alias("own"),
    )
    candidates = scores.filter("own = 0").join(popularity, "hero_id")
    return top_n_per_key(
        candidates, ["account_id"], [F.desc("score"), "slot"], top, "hero_rank"
    )


def _with_log_lift(pair_counts: DataFrame) -> DataFrame:
    """Add ``lift``: log1p of the smoothed ratio of observed to expected co-occurrences within each ``source``."""
    with_totals = pair_counts
    for keys, total_col in [
        (["hero_id"], "of_hero"),
        (["other_id"], "of_other"),
        ([], "of_all"),
    ]:
        totals = pair_counts.groupBy("source", *keys).agg(
            F.sum("together").cast("double").alias(total_col)
        )
        with_totals = null_safe_join(with_totals, totals, ["source", *keys])
    return with_totals.withColumn(
        "lift",
        F.expr(f"log1p(together / (of_hero * of_other / of_all + {SMOOTHING}d))"),
    )


def _build_profiles(lifts: DataFrame, hero_index: DataFrame) -> DataFrame:
    """Collect each hero's lifts into a sparse ``profile`` vector with one index per (other hero, source) pair."""
    indexed_lifts = lifts.join(
        hero_index.withColumnRenamed("hero_id", "other_id"), "other_id"
    )
    entry = F.struct(
        (2 * F.col("slot") + F.col("source")).alias("place"),
        F.col("lift").alias("value"),
    )
    return indexed_lifts.groupBy("hero_id").agg(
        F.sort_array(F.collect_list(entry)).alias("profile")
    )


def _with_nearest_neighbors(heroes: DataFrame, dimensions: int, top: int) -> DataFrame:
    heroes = heroes.withColumn("query", F.col("hero_id").cast("string").cast("binary"))
    indices_expr = f"sequence(1L, {dimensions}) as indices"
    vectors = heroes.selectExpr(
        "hero_id as id", indices_expr, "embedding as values", "query"
    )
    neighbors = nearest_neighbors(vectors, top + 1, recall=1.0)
    neighbor_lists = neighbors.groupBy("query").agg(
        collect_ordered_list(F.struct("id", "similarity"), "rank").alias("nearest")
    )
    top_neighbors = F.slice(
        F.filter(
            F.coalesce("nearest", F.array()), lambda x: x["id"] != F.col("hero_id")
        ),
        1,
        top,
    )
    neighbor_cols = {
        "nearest_heroes": top_neighbors["id"],
        "nearest_similarities": top_neighbors["similarity"],
    }
    return (
        heroes.join(neighbor_lists, "query", "left")
        .withColumns(neighbor_cols)
        .drop("query", "nearest")
    )
