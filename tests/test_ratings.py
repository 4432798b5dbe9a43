"""Tests that iterative team ratings match single-node reference implementations."""

from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest

from feedmill.models.ratings import (
    team_circuits,
    team_monthly_ratings,
    team_prestige,
    team_strength,
)
from feedmill.operators import iteration
from feedmill.operators.graph import page_rank
from feedmill.operators.paired_comparison import fit_skills
from tests.helpers import (
    assert_same_rows,
    create_df,
    read_rows,
    collect_rows,
    collect_sorted_tuples,
)

parametrize_datasets = pytest.mark.parametrize(
    "folder", ["sample_dir", "awkward_dir", "empty_dir"]
)

# Two teams that account for almost all games, an undefeated team and a disconnected pair.
SKEWED_RESULTS = Counter(
    {(1, 2): 60_000, (2, 1): 40_000, (3, 1): 2, (2, 4): 5, (5, 6): 1}
)


def read_games(data_dir):
    """Yield (start_time, winner, loser) for each match with two distinct teams and a known result."""
    for match in read_rows(data_dir, "pro_matches_fact"):
        teams = [match["radiant_team_id"], match["dire_team_id"]]
        if None not in (*teams, match["radiant_win"]) and teams[0] != teams[1]:
            yield match["start_time"], *(teams if match["radiant_win"] else teams[::-1])


def win_matrix(results: Counter) -> tuple[list[int], np.ndarray]:
    teams = sorted({team for pair in results for team in pair})
    return teams, np.array(
        [[results[winner, loser] for loser in teams] for winner in teams], float
    ).reshape(2 * [len(teams)])


def exact_skills(wins: np.ndarray) -> np.ndarray:
    skills, games = np.zeros(len(wins)), wins + wins.T
    for _ in range(30):
        win_prob = 1 / (1 + np.exp(skills[None, :] - skills[:, None]))
        hessian_weights = games * win_prob * (1 - win_prob)
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.diag(1 + hessian_weights.sum(axis=1)) - hessian_weights
        )
        skills -= eigenvectors @ (
            eigenvectors.T
            @ (skills + (games * win_prob - wins).sum(axis=1))
            / eigenvalues
        )
    return skills


def exact_prestige(wins: np.ndarray) -> np.ndarray:
    uniform = np.ones(len(wins)) / max(len(wins), 1)
    losses = wins.sum(axis=0)
    transition_matrix = np.where(losses > 0, wins / np.maximum(losses, 1), uniform)
    prestige = uniform
    for _ in range(300):
        prestige = 0.15 * uniform + 0.85 * transition_matrix @ prestige
    return prestige


@parametrize_datasets
def test_monthly_ratings_match_reference_elo(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    games = sorted(game for game in read_games(data_dir) if game[0])
    for month, monthly_games in groupby(
        games, key=lambda game: game[0].date().replace(day=1)
    ):
        residuals_by_team = defaultdict(list)
        for _, winner, loser in monthly_games:
            for team, opponent, score in [(winner, loser, 1), (loser, winner, 0)]:
                residuals_by_team[team].append(
                    score - 1 / (1 + 10 ** ((ratings[opponent] - ratings[team]) / 400))
                )
        for team, residuals in residuals_by_team.items():
            ratings[team] += 640 * sum(residuals) / (20 + len(residuals))
            expected.append(
                {
                    "team_id": team,
                    "month_start": month,
                    "games": len(residuals),
                    "rating": ratings[team],
                }
            )
    assert_same_rows(collect_rows(team_monthly_ratings(spark, data_dir)), expected)


@parametrize_datasets
def test_strength_matches_reference_bradley_terry(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    teams, wins = win_matrix(Counter(game[1:] for game in read_games(data_dir)))
    actual = collect_sorted_tuples(team_strength(spark, data_dir))
    assert [row[:3] for row in actual] == list(
        zip(teams, (wins + wins.T).sum(axis=1), wins.sum(axis=1))
    )
    assert [row[3] for row in actual] == pytest.approx(
        list(np.exp(exact_skills(wins))), rel=0.01
    )


@parametrize_datasets
def test_prestige_matches_reference_page_rank(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    teams, wins = win_matrix(Counter(game[1:] for game in read_games(data_dir)))
    actual = collect_sorted_tuples(team_prestige(spark, data_dir))
    assert [(team, n_beaten) for team, _, n_beaten in actual] == list(
        zip(teams, (wins > 0).sum(axis=1))
    )
    assert [row[1] for row in actual] == pytest.approx(
        list(exact_prestige(wins)), rel=0.001
    )


def test_skewed_results_converge_without_broadcasts(spark, monkeypatch, settings):
    monkeypatch.setattr(iteration, "MAX_BROADCAST_ROWS", 0)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "2",
        }
    )
    results_df = create_df(
        spark,
        "winner bigint, loser bigint, games bigint",
        [(*pair, n) for pair, n in SKEWED_RESULTS.items()],
    )
    _, wins = win_matrix(SKEWED_RESULTS)
    assert [
        row[-1] for row in collect_sorted_tuples(fit_skills(results_df))
    ] == pytest.approx(list(exact_skills(wins)), abs=0.008)
    ranks = collect_sorted_tuples(
        page_rank(results_df.toDF("target", "source", "weight"))
    )
    assert [rank for _, rank in ranks] == pytest.approx(
        list(exact_prestige(wins)), rel=0.001
    )


def test_iterations_do_not_broadcast_large_state(spark, monkeypatch, capsys):
    original_step = iteration.IterationCheckpointer.step

    def explain_and_step(self, state, **metrics):
        state.explain()
        return original_step(self, state, **metrics)

    monkeypatch.setattr(iteration.IterationCheckpointer, "step", explain_and_step)
    n_pairs = 10_000
    wins = np.array([[0.0, 1.0], [0.0, 0.0]])
    results_df = spark.range(n_pairs).selectExpr(
        "2 * id as winner", "2 * id + 1 as loser", "1L as games"
    )
    ranks = [
        rank
        for _, rank in collect_sorted_tuples(
            page_rank(results_df.toDF("target", "source", "weight"))
        )
    ]
    assert ranks == pytest.approx(
        n_pairs * list(exact_prestige(wins) / n_pairs), rel=0.001
    )
    skills = [row[-1] for row in collect_sorted_tuples(fit_skills(results_df))]
    assert skills == pytest.approx(n_pairs * list(exact_skills(wins)), abs=0.008)
    plans = capsys.readouterr().out
    assert plans.count("Join") > 0 and plans.count("Broadcast") == 0


@parametrize_datasets
def test_circuits_match_reference_connected_components(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    components = {
        team["team_id"]: {team["team_id"]} for team in read_rows(data_dir, "teams_dict")
    }
    for match in read_rows(data_dir, "pro_matches_fact"):
        teams = {match["radiant_team_id"], match["dire_team_id"]} - {None}
        merged = teams.union(*[components.get(team, ()) for team in teams])
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (team, min(component), len(component)) for team, component in components.items()
    )
    assert collect_sorted_tuples(team_circuits(spark, data_dir)) == expected


def test_long_chain_and_star_graphs_each_form_one_component(spark, tables):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(999, n) for n in range(500, 700)]
        + [(300, 300), (301, None)]
    )
    matches = [
        {"match_id": n, "radiant_team_id": a, "dire_team_id": b}
        for n, (a, b) in enumerate(edges)
    ]
    circuits_df = team_circuits(
        spark, tables(pro_matches_fact=matches, teams_dict=[{"team_id": -5}])
    )
    sizes = collect_sorted_tuples(
        circuits_df.groupBy("circuit_id", "circuit_teams").count()
    )
    assert sizes == [
        (-5, 1, 1),
        (0, 201, 201),
        (300, 1, 1),
        (301, 1, 1),
        (500, 201, 201),
    ]
