"""Play style clustering and player similarity search based on hero pools.

Each player is represented as a vector of games per hero, L2-normalised so that total games played has no effect.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmill.analytics.games import read_hero_pools
from feedmill.functions.columns import fingerprint
from feedmill.models.hero_space import index_heroes
from feedmill.operators.keyed import null_safe_join, collect_ordered_list, top_n_per_key
from feedmill.operators.neighbors import nearest_neighbors
from feedmill.sources.folders import Scratch, materialize
from feedmill.sources.tables import Store


def build_player_vectors(pools: DataFrame) -> DataFrame:
    """Build a sparse unit vector per ``account_id``, with sorted hero ids in ``indices`` and weights in ``values``.

    A player has at most one row per hero, which bounds the array sizes.
    """
    players = pools.groupBy("account_id").agg(
        collect_ordered_list(F.struct("hero_id", "games"), "hero_id").alias("pool"),
        F.sqrt(F.sum(F.pow("games", 2))).alias("length"),
    )
    values = F.transform("pool.games", lambda games: games / F.col("length"))
    return players.select(
        "account_id", F.col("pool.hero_id").alias("indices"), values.alias("values")
    )


def cluster_players(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    styles: int = 6,
    seed: int = 1,
) -> DataFrame:
    """Cluster players into ``styles`` play styles with k-means and compute each player's distance to their centroid.

    Centroids are written to ``style_means`` as one weight per (style, hero), so the styles can be interpreted.
    """
    store = Store(spark, data_dir, out_dir)
    pools = read_hero_pools(spark, data_dir)
    with Scratch(spark) as scratch:
        hero_index, n_heroes = index_heroes(pools, scratch)
        indexed_pools = pools.join(hero_index, "hero_id").withColumn(
            "hero_id", F.col("slot")
        )
        assignments = _cluster_play_styles(
            scratch.keep(build_player_vectors(indexed_pools)), n_heroes, styles, seed
        )
        clustered = materialize(
            build_player_vectors(pools).join(assignments, "account_id")
        )

    entries = clustered.selectExpr(
        "account_id", "style", "inline(arrays_zip(indices, values)) as (hero_id, value)"
    )
    cluster_sums = entries.groupBy("style", "hero_id").agg(
        F.sum("value").alias("total")
    )
    cluster_sizes = clustered.groupBy("style").agg(F.count("*").alias("players"))
    centroids = store.table("style_means")
    centroids.replace(
        cluster_sums.join(cluster_sizes, "style").selectExpr(
            "style", "players", "hero_id", "total / players as weight"
        )
    )

    # For a unit vector x and a centroid m, the squared distance is 1 - 2 x.m + m.m.
    squared_norms = (
        centroids.read().groupBy("style").agg(F.sum(F.pow("weight", 2)).alias("square"))
    )
    dot_products = (
        entries.join(centroids.read(), ["style", "hero_id"])
        .groupBy("account_id", "style")
        .agg(
            F.count("*").alias("heroes"),
            F.sum(F.col("value") * F.col("weight")).alias("product"),
        )
    )
    return dot_products.join(squared_norms, "style").selectExpr(
        "account_id",
        "heroes",
        "style",
        "sqrt(greatest(1 - 2 * product + square, 0)) as distance",
    )


def similar_players(
    spark: SparkSession, data_dir: str, top: int = 5, recall: float = 0.95
) -> DataFrame:
    """Find each player's ``top`` nearest neighbours by cosine similarity, for scouting replacements.

    Similarities are exact, but the search is approximate: ``recall`` is the target fraction of true
    neighbours to find. Queries are deduplicated by vector, since very many players may have
    identical vectors.
    """
    players = materialize(
        build_player_vectors(read_hero_pools(spark, data_dir)).withColumn(
            "query", fingerprint(F.to_json(F.struct("indices", "values")))
        )
    )
    # Ties are broken by lowest id, so only the first top + 1 players with a given vector can be neighbours.
    candidates = top_n_per_key(players, ["query"], ["account_id"], top + 1, "twin")
    vectors = candidates.selectExpr(
        "account_id as id", "indices", "values", "if(twin = 1, query, null) as query"
    )
    with Scratch(spark) as scratch:
        neighbors = nearest_neighbors(scratch.keep(vectors), top + 1, recall)
    neighbor_lists = neighbors.groupBy("query").agg(
        collect_ordered_list(F.struct("id", "similarity"), "rank").alias("nearest")
    )

    top_neighbors = F.slice(
        F.filter("nearest", lambda x: x["id"] != F.col("account_id")), 1, top
    )
    ranked = null_safe_join(players, neighbor_lists, ["query"]).select(
        "account_id", F.posexplode(top_neighbors).alias("pos", "other")
    )
    return ranked.selectExpr(
        "account_id",
        "pos + 1 as neighbor_rank",
        "other.id as neighbor_id",
        "other.similarity",
    )


def _cluster_play_styles(
    players: DataFrame, n_heroes: int, styles: int, seed: int
) -> DataFrame:
    """Assign a ``style`` cluster to each ``account_id``. Vector indices must be ``slot`` values, not hero ids."""
    if not n_heroes:
        return players.select("account_id", F.lit(0).alias("style"))
    # Spark has no built-in function to construct a sparse vector, so round-trip through JSON.
    sparse_struct = F.struct(
        F.lit(0).alias("type"), F.lit(n_heroes).alias("size"), "indices", "values"
    )
    parsed = F.from_json(
        F.to_json(F.struct(sparse_struct.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )
    features_df = players.select("account_id", parsed["vector"].alias("features"))
    model = KMeans(
        k=styles, seed=seed, maxIter=30, tol=0.005, predictionCol="style"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
