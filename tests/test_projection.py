"""Tests for the Monte Carlo simulation of a season's unplayed matches."""

from itertools import permutations

import numpy as np

from tests.support import assert_same_rows, planned_writes, rows
from touchline.analytics import divisions
from touchline.operators.combine import create_small_dataframe


def test_projects_multi_block_division_without_exploding_simulations(
    spark, monkeypatch
):
    num_simulations, clubs = 200, "ABCDE"
    matches = [(n, *pair) for n, pair in enumerate(permutations(clubs[:4], 2))]
    rank_scores = {
        club: np.full(num_simulations, 1000 * n) for n, club in enumerate(clubs)
    }
    for match_id, home, away in matches:
        sample_goals = np.random.default_rng(match_id).poisson
        margin = sample_goals(1.0, num_simulations) - sample_goals(1.0, num_simulations)
        for club, goal_diff in (home, margin), (away, -margin):
            rank_scores[club] += (
                3000 * (goal_diff > 0) + 1000 * (goal_diff == 0) + goal_diff
            )
    max_scores = np.max([*rank_scores.values()], axis=0)
    min_scores = np.min([*rank_scores.values()], axis=0)
    expected = [
        (
            club,
            2023,
            "A",
            n,
            6 * (club != "E"),
            np.mean(rank_scores[club] == max_scores),
            np.mean(rank_scores[club] == min_scores),
        )
        for n, club in enumerate(clubs)
    ]

    constant_columns = (
        "2023 AS season",
        "'A' AS division",
        "2L AS games_played",
        "2L AS goals_for",
        "2L AS goals_against",
    )
    standings_df = create_small_dataframe(
        spark, enumerate(clubs), "points long, club string"
    ).selectExpr("*", *constant_columns)
    fixture_df = create_small_dataframe(
        spark, matches, "match_id long, home_club string, away_club string"
    )
    fixture_df = fixture_df.selectExpr("*", "DATE'2024-02-01' AS date")
    monkeypatch.setattr(divisions, "CLUBS_PER_BLOCK", 2)
    with planned_writes() as plans:
        actual = rows(
            divisions.project_season(
                standings_df, fixture_df, fixture_df.limit(0), num_simulations
            )
        )
    assert_same_rows(actual, expected)
    assert not any("explode" in plan for plan in plans)
