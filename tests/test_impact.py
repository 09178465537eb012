import re

import numpy as np
import pytest

from tests.support import planned_writes, records, rows
from touchline.analytics import jobs
from touchline.operators import ridge
from touchline.operators.combine import create_small_dataframe
from touchline.operators.ridge import fit_ridge


def solve_normal_equations(entries, targets, penalty):
    """Solve the dense ridge normal equations and return the weights by feature and the intercept."""
    features = sorted({feature for _, feature, _ in entries})
    sample_indices = {sample: n for n, sample in enumerate(targets)}
    design_matrix = np.zeros((len(sample_indices), len(features) + 1))
    design_matrix[:, -1] = 1
    for sample, feature, value in entries:
        design_matrix[sample_indices[sample], features.index(feature)] = value
    penalty_matrix = np.diag([penalty] * len(features) + [0])
    *weights, intercept = np.linalg.solve(
        design_matrix.T @ design_matrix + penalty_matrix,
        design_matrix.T @ list(targets.values()),
    )
    return dict(zip(features, weights)), intercept


def test_ridge_matches_closed_form_solution_with_feature_and_sample_skew(spark):
    rng = np.random.default_rng(1)
    coordinates = {
        (sample, int(feature))
        for sample in range(60)
        for feature in (0, *rng.choice(30, 3))
    }
    entries = [
        (*coordinate, float(rng.uniform(0, 2)))
        for coordinate in sorted(coordinates | {(0, feature) for feature in range(40)})
    ]
    targets = {sample: float(rng.normal(100, 3)) for sample in range(62)}
    input_dfs = (
        create_small_dataframe(spark, entries, "sample int, feature int, value double"),
        create_small_dataframe(spark, targets.items(), "sample int, target double"),
    )
    weights_df, intercept = fit_ridge(*input_dfs, penalty=20, tolerance=1e-5)
    expected_weights, expected_intercept = solve_normal_equations(entries, targets, 20)
    assert dict(rows(weights_df)) == pytest.approx(expected_weights, abs=1e-5)
    assert intercept == pytest.approx(expected_intercept, abs=1e-5)
    with pytest.raises(ValueError, match="positive"):
        fit_ridge(*input_dfs, penalty=0, tolerance=1e-5)


def test_impact_ratings_for_two_opposing_players_home_and_away(spark, league):
    # A wins 3-0 at home and draws away: the home advantage is 1.5, and impacts of +-i minimise 2(1.5 - 2i)^2 + 2i^2.
    source = league.fill(
        club_member=[
            (n, "Name", None, None, club)
            for n, club in enumerate(["A", "B", None, "A"], 1)
        ],
        fixture=[
            (1, "2024-01-01", "A", "B"),
            (2, "2024-01-08", "B", "A"),
            (3, "2024-01-15", "A", "B"),
        ],
        club_stat=[
            (1, 1, "A", 3),
            (2, 1, "B", 0),
            (3, 2, "A", 1),
            (4, 2, "B", 1),
            (5, 3, "A", 9),
            (6, 3, "B", 0),
        ],
        player_stat=[
            *[
                (1, 1, 1, 5),
                (2, 1, 1, 90),
                (3, 1, 2, 120),
                (4, 2, 1, 90),
                (5, 2, 2, 90),
            ],
            *[(6, 1, 3, 90), (7, 1, 4, 0), (8, 3, 1, 90)],
        ],
    )
    actual = rows(
        jobs.player_impact_ratings(spark, source, penalty=1).orderBy("member_id")
    )
    assert actual == [
        pytest.approx(row, abs=5e-4)
        for row in [(1, 2, 180, 0.6, 1.5), (2, 2, 210, -0.6, 1.5)]
    ]


def test_league_impact_ratings_match_closed_form_solution(spark, tiny):
    appearances = [
        row
        for row in records(jobs.appearance_mart(spark, tiny))
        if row["club"] and (row["minutes"] or 0) > 0
    ]
    match_sides = {(row["match_id"], row["at_home"]) for row in appearances}
    results = (row for row in records(jobs.match_results(spark, tiny)))
    margins = {
        row["match_id"]: row["home_goals"] - row["away_goals"] for row in results
    }
    margins = {
        match_id: margin
        for match_id, margin in margins.items()
        if {(match_id, True), (match_id, False)} <= match_sides
    }
    entries = [
        (
            row["match_id"],
            row["member_id"],
            min(row["minutes"], 90) / (90 if row["at_home"] else -90),
        )
        for row in appearances
        if row["match_id"] in margins
    ]
    impacts, home_advantage = solve_normal_equations(entries, margins, 50)
    actual = records(jobs.player_impact_ratings(spark, tiny))
    assert len(actual) > 50 and {
        row["member_id"]: row["impact"] for row in actual
    } == pytest.approx(impacts, abs=5e-4)
    assert all(
        row["home_advantage"] == pytest.approx(home_advantage, abs=5e-4)
        for row in actual
    )


def test_ridge_iterations_do_not_shuffle_multi_block_design_matrix(spark, monkeypatch):
    entries = [
        (sample, (sample + offset) % 4, 1.0 - offset * 1.5)
        for sample in range(9)
        for offset in (0, 1)
    ]
    targets = {sample: float(sample**2 % 7) for sample in range(9)}
    input_dfs = (
        create_small_dataframe(
            spark, entries, "sample long, feature long, value double"
        ),
        create_small_dataframe(spark, targets.items(), "sample long, target double"),
    )
    monkeypatch.setattr(ridge, "BLOCK_SAMPLES", 2)
    with planned_writes() as plans:
        weights_df, _ = fit_ridge(*input_dfs, penalty=2, tolerance=1e-6)
    assert dict(rows(weights_df)) == pytest.approx(
        solve_normal_equations(entries, targets, 2)[0], abs=1e-6
    )
    design_subplan = re.search(
        r"FlatMapCoGroupsInArrow(.*?)InMemoryTableScan", plans[-1], re.DOTALL
    )
    assert design_subplan and "Exchange" not in design_subplan[1]
