"""Tests that models outperform simple baselines on held-out data without data leakage."""

from collections import Counter, defaultdict
from datetime import datetime
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from feedmill.analytics.games import read_hero_pools
from feedmill.models.heroes import hero_embeddings, recommend_heroes
from feedmill.models.players import (
    cluster_players,
    build_player_vectors,
    similar_players,
)
from feedmill.models.predictions import (
    predict_duration,
    predict_win_from_draft,
    predict_win_in_game,
)
from feedmill.operators.neighbors import nearest_neighbors
from feedmill.sources.tables import read_table
from tests.helpers import read_rows, collect_rows, collect_sorted_tuples

SCORED_FROM = datetime(2023, 10, 1)
PREDICTORS = [predict_win_from_draft, predict_win_in_game, predict_duration]


def is_scored(match):
    return match["start_time"] is not None and match["start_time"] >= SCORED_FROM


def picking_teams(draft):
    return {
        entry["team"]
        for entry in draft
        if entry and entry["is_pick"] and entry["hero_id"] is not None
    }


def read_played_heroes(data_dir):
    return [
        row
        for row in read_rows(data_dir, "pro_players_heroes_dim")
        if (row["games"] or 0) > 0
    ]


def unit_vectors(data_dir):
    rows = read_played_heroes(data_dir)
    players, row_index = np.unique(
        [row["account_id"] for row in rows], return_inverse=True
    )
    heroes, column_index = np.unique(
        [row["hero_id"] for row in rows], return_inverse=True
    )
    games = np.zeros((len(players), len(heroes)))
    games[row_index, column_index] = [row["games"] for row in rows]
    return players.tolist(), games / np.linalg.norm(games, axis=1, keepdims=True)


def test_draft_model_meets_auc_threshold_and_is_saved(spark, large_dir, out_dir):
    rows = collect_rows(predict_win_from_draft(spark, large_dir, out_dir))
    pos_scores, neg_scores = (
        [row["win_probability"] for row in rows if row["radiant_win"] is label]
        for label in (True, False)
    )
    assert np.greater.outer(pos_scores, neg_scores).mean() >= 0.64
    assert Path(out_dir, "models/win_from_draft/000001/metadata").is_dir()


def test_in_game_model_meets_brier_score_threshold(spark, sample_dir):
    rows = collect_rows(
        predict_win_in_game(spark, sample_dir).filter("radiant_win is not null")
    )
    assert (
        np.mean([(row["win_probability"] - row["radiant_win"]) ** 2 for row in rows])
        <= 0.2
    )


def test_duration_model_outperforms_median_baseline(spark, large_dir):
    matches = [
        match
        for match in read_rows(large_dir, "pro_matches_fact")
        if match["start_time"] and match["duration"]
    ]
    median = np.median([match["duration"] for match in matches if not is_scored(match)])
    _, actual, predicted = np.array(
        collect_sorted_tuples(predict_duration(spark, large_dir).filter("duration > 0"))
    ).T
    assert np.abs(predicted - actual).mean() <= 0.9 * np.abs(median - actual).mean()


@pytest.mark.parametrize("predict", PREDICTORS)
def test_predictions_cover_edge_cases_without_data_leakage(
    spark, awkward_dir, awkward, tables, predict
):
    def collect_predictions(data_dir):
        return {
            row[:-2]: row[-1] for row in collect_sorted_tuples(predict(spark, data_dir))
        }

    scored_ids = {
        match["match_id"] for match in awkward["pro_matches_fact"] if is_scored(match)
    }
    details = [
        match for match in awkward["matches_dim"] if match["match_id"] in scored_ids
    ]
    teams_by_match = {
        match["match_id"]: picking_teams(match["picks_bans"] or []) for match in details
    }
    expected_keys = {
        predict_duration: {(match_id,) for match_id in teams_by_match},
        predict_win_from_draft: {
            (match_id,) for match_id, teams in teams_by_match.items() if teams >= {0, 1}
        },
        predict_win_in_game: {
            (match["match_id"], minute)
            for match in details
            for minute, gold in enumerate(match["radiant_gold_adv"] or [])
            if gold is not None
        },
    }
    original = collect_predictions(awkward_dir)
    assert original.keys() == expected_keys[predict] and all(
        value > 0 for value in original.values()
    )

    def perturb_scored_rows(rows, get_overrides):
        return [
            row | get_overrides(row) if row["match_id"] in scored_ids else row
            for row in rows
        ]

    perturbed = collect_predictions(
        tables(
            pro_matches_fact=perturb_scored_rows(
                awkward["pro_matches_fact"],
                lambda _: {"radiant_win": False, "duration": 9999},
            ),
            matches_dim=perturb_scored_rows(
                awkward["matches_dim"],
                lambda match: {
                    column: (match[column] or [])[:3]
                    for column in ("radiant_gold_adv", "radiant_xp_adv")
                },
            ),
        )
    )
    assert perturbed and perturbed == pytest.approx(
        {key: original[key] for key in perturbed}, rel=1e-6
    )


@pytest.mark.parametrize(
    "job",
    [*PREDICTORS, recommend_heroes, hero_embeddings, cluster_players, similar_players],
)
def test_empty_warehouse_returns_empty_result(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


@pytest.mark.parametrize(
    ("folder", "lift"), [("large_dir", 1.3), ("sample_dir", 1.0), ("awkward_dir", 0.0)]
)
def test_recommends_unseen_heroes_with_lift_over_popularity_baseline(
    spark, request, folder, lift
):
    data_dir = request.getfixturevalue(folder)
    train_heroes = defaultdict(set)
    holdout_pairs = set()
    for player, hero in [
        (row["account_id"], row["hero_id"]) for row in read_played_heroes(data_dir)
    ]:
        if (player + hero) % 5:
            train_heroes[player].add(hero)
        else:
            holdout_pairs.add((player, hero))
    counts = Counter(hero for heroes in train_heroes.values() for hero in heroes)
    heroes_by_popularity = sorted(counts, key=lambda hero: (-counts[hero], hero))

    recommended = defaultdict(list)
    for player, rank, hero, held_out in collect_sorted_tuples(
        recommend_heroes(spark, data_dir)
    ):
        recommended[player].append(hero)
        assert rank == len(recommended[player]) and held_out == (
            (player, hero) in holdout_pairs
        )
    hits = baseline_hits = 0
    for player, seen_heroes in train_heroes.items():
        candidates = [hero for hero in heroes_by_popularity if hero not in seen_heroes]
        assert (
            len(set(recommended[player]) & set(candidates))
            == len(recommended[player])
            == min(5, len(candidates))
        )
        hits += sum((player, hero) in holdout_pairs for hero in recommended[player])
        baseline_hits += sum((player, hero) in holdout_pairs for hero in candidates[:5])
    assert recommended.keys() == train_heroes.keys() and hits >= lift * baseline_hits


@pytest.mark.parametrize("folder", ["large_dir", "sample_dir", "awkward_dir"])
def test_clusters_are_compact_with_exact_centroid_distances(
    spark, request, folder, out_dir
):
    data_dir = request.getfixturevalue(folder)
    players, vectors = unit_vectors(data_dir)
    ids, hero_counts, styles, distances = map(
        np.array, zip(*collect_sorted_tuples(cluster_players(spark, data_dir, out_dir)))
    )
    assert (
        list(ids) == players
        and list(hero_counts) == list((vectors > 0).sum(axis=1))
        and set(styles) == set(range(6))
    )

    centroids = np.array([vectors[styles == style].mean(axis=0) for style in range(6)])
    centroid_distances = np.linalg.norm(vectors[:, None] - centroids[None], axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(ids)), styles], abs=1e-6
    )
    assert (centroid_distances.argmin(axis=1) == styles).mean() >= 0.95
    assert (distances**2).sum() <= 0.92 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    stored_df = read_table(spark, out_dir, "style_means").select(
        "style", "hero_id", "weight"
    )
    assert [
        weight for _, _, weight in collect_sorted_tuples(stored_df)
    ] == pytest.approx(list(centroids[centroids > 0]))


@pytest.mark.parametrize("folder", ["large_dir", "sample_dir", "awkward_dir"])
def test_similar_players_meets_recall_threshold(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    players, vectors = unit_vectors(data_dir)
    cosines = vectors @ vectors.T
    index = {player: i for i, player in enumerate(players)}
    np.fill_diagonal(cosines, 0)
    exact_top_k = [row[row > 0] for row in -np.sort(-cosines, axis=1)[:, :5]]

    neighbors, hits = defaultdict(list), 0
    for player, rank, neighbor, similarity in collect_sorted_tuples(
        similar_players(spark, data_dir)
    ):
        neighbors[player].append((-similarity, neighbor))
        assert rank == len(neighbors[player]) <= 5 and neighbors[player] == sorted(
            set(neighbors[player])
        )
        assert (
            0
            < similarity
            == pytest.approx(cosines[index[player], index[neighbor]], abs=1e-9)
        )
        hits += similarity >= exact_top_k[index[player]][-1] - 1e-6
    assert hits >= 0.9 * sum(map(len, exact_top_k))


def test_similar_players_breaks_ties_by_lowest_id(spark, tables):
    tied_players = [
        {"account_id": player, "hero_id": 1, "games": player + 1}
        for player in range(300)
    ]
    outlier = {"account_id": 999, "hero_id": 2, "games": 1}
    actual = collect_sorted_tuples(
        similar_players(spark, tables(pro_players_heroes_dim=[*tied_players, outlier]))
    )
    lowest_ids = {
        player: [other for other in range(6) if other != player][:5]
        for player in range(300)
    }
    assert actual == [
        (player, i + 1, other, 1.0)
        for player in range(300)
        for i, other in enumerate(lowest_ids[player])
    ]


def test_nearest_neighbors_are_independent_of_block_size(spark, sample_dir):
    vectors_df = build_player_vectors(
        read_hero_pools(spark, sample_dir)
    ).withColumnRenamed("account_id", "id")
    vectors_df = vectors_df.withColumn(
        "query", F.col("id").cast("string").cast("binary")
    )
    assert collect_sorted_tuples(
        nearest_neighbors(vectors_df, 3, block_rows=5)
    ) == collect_sorted_tuples(nearest_neighbors(vectors_df, 3))


def test_heroes_with_same_role_are_nearest_neighbors(spark, tables):
    rng = Random(5)
    roles = [range(10 * role, 10 * role + 6) for role in range(5)]
    pools = [
        {"account_id": player, "hero_id": hero, "games": 1}
        for player in range(300)
        for hero in rng.sample(roles[player % 5], 3)
    ]
    drafts = [
        [
            {"hero_id": rng.choice(role), "is_pick": True, "team": team}
            for role in roles
            for team in (0, 1)
        ]
        + [None]
        for _ in range(300)
    ]
    details = [
        {"match_id": match_id, "picks_bans": draft}
        for match_id, draft in enumerate([*drafts, None])
    ]
    heroes = collect_rows(
        hero_embeddings(
            spark, tables(pro_players_heroes_dim=pools, matches_dim=details)
        )
    )
    assert len(heroes) == 30
    for hero in heroes:
        assert np.linalg.norm(hero["embedding"]) == pytest.approx(1)
        assert {hero["hero_id"], *hero["nearest_heroes"]} == set(
            roles[hero["hero_id"] // 10]
        )


def test_embeddings_and_neighbors_match_brute_force_for_many_heroes(spark, tables):
    rng, n_heroes = Random(6), 1100
    hero_lists = [
        rng.sample(range(player % 20, n_heroes, 20), 8) for player in range(3000)
    ]
    cooccurrence = np.zeros((n_heroes, n_heroes))
    for heroes in hero_lists:
        cooccurrence[np.ix_(heroes, heroes)] += 1 - np.eye(len(heroes))
    log_lifts = np.log1p(
        cooccurrence
        / (np.outer(cooccurrence.sum(1), cooccurrence.sum(0)) / cooccurrence.sum() + 2)
    )
    left_vectors, singular_values, _ = np.linalg.svd(log_lifts - log_lifts.mean(0))
    vectors = left_vectors[:, :16] * singular_values[:16]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = vectors @ vectors.T

    pools = [
        {"account_id": player, "hero_id": hero, "games": 1}
        for player, pool in enumerate(hero_lists)
        for hero in pool
    ]
    actual = collect_rows(
        hero_embeddings(
            spark, tables(pro_players_heroes_dim=pools, matches_dim=[])
        ).orderBy("hero_id")
    )
    embeddings, neighbors = (
        np.array([row[name] for row in actual])
        for name in ("embedding", "nearest_heroes")
    )
    max_error = np.abs(embeddings @ embeddings.T - cosines).max()
    np.fill_diagonal(cosines, -1)
    recall = np.mean(
        np.take_along_axis(cosines, neighbors, 1) >= np.sort(cosines)[:, [-5]] - 1e-10
    )
    assert (recall, max_error) == (1, pytest.approx(0, abs=1e-5))


def test_models_retain_rare_heroes_and_tokens(spark, tables, out_dir):
    pools = [
        {"account_id": 5 * (hero // 10), "hero_id": 5 * hero + 1, "games": 1}
        for hero in range(1100)
    ]
    picks = [
        {"hero_id": hero, "is_pick": True, "team": hero % 2} for hero in range(2100)
    ]
    drafts = [picks[start : start + 10] for start in range(0, len(picks), 10)]
    data_dir = tables(
        pro_players_heroes_dim=pools,
        matches_dim=[
            {"match_id": match_id, "picks_bans": draft}
            for match_id, draft in enumerate(drafts)
        ],
        pro_matches_fact=[
            {"match_id": n, "start_time": datetime(2023, 1, 1), "radiant_win": True}
            for n in range(210)
        ],
    )
    assert Counter(
        row[0] for row in collect_sorted_tuples(recommend_heroes(spark, data_dir))
    ) == dict.fromkeys(range(0, 550, 5), 5)
    vectors = [
        row["embedding"] for row in collect_rows(hero_embeddings(spark, data_dir))
    ]
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(
        np.ones(len({*range(2100), *range(1, 5500, 5)}))
    )
    predict_win_from_draft(spark, data_dir, out_dir)
    assert (
        PipelineModel.load(f"{out_dir}/models/win_from_draft/000001")
        .stages[1]
        .numFeatures
        >= 2 * 2100
    )
