import datetime
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest

from tests.by_hand.profiles import compute_player_profiles
from tests.support import assert_same_rows, rows, run_sql
from touchline.analytics import jobs
from touchline.analytics.players import BENCHMARK_MEASURES
from touchline.definitions import load_sql_definitions

HOME_SCORE = {"home": 1, "draw": 0.5, "away": 0}


def query_match_results(data_dir):
    return (
        run_sql(data_dir, load_sql_definitions()["match_results"])
        .sort_by("date")
        .to_pylist()
    )


def fill_with_results(league, *matches):
    """Populate fixture and club_stat from (date, home club, away club, home goals, away goals), with IDs from 1."""
    indexed_matches = list(enumerate(matches, 1))
    club_stats = [
        (n, match[side], match[side + 2])
        for n, match in indexed_matches
        for side in (1, 2)
    ]
    return league.fill(
        fixture=[(n, *match[:3]) for n, match in indexed_matches],
        club_stat=[(n, *stat) for n, stat in enumerate(club_stats)],
    )


def test_unbeaten_run_ties_resolve_to_earliest_run(spark, league):
    scores = [(1, 0), (0, 0), (0, 1), (2, 0), (2, 0)]
    source = fill_with_results(
        league,
        *(
            (f"2023-0{month}-01", "A", "B", *score)
            for month, score in enumerate(scores, 5)
        ),
    )
    first_date, second_date, third_date = (
        datetime.date(2023, month, 1) for month in (5, 6, 7)
    )
    assert_same_rows(
        jobs.unbeaten_runs(spark, source),
        [
            ("A", 2, 1, first_date, second_date, False),
            ("B", 2, 1, second_date, third_date, False),
        ],
    )
    form_df = (
        jobs.club_form(spark, source, form_games=2).where("club = 'A'").orderBy("date")
    )
    assert rows(form_df.select("season_points", "form_points", "rest_days")) == [
        (3, 3, None),
        (4, 4, 31),
        (0, 1, 30),
        (3, 3, 31),
        (6, 6, 31),
    ]


def test_first_half_added_time_sorts_before_second_half(spark, league):
    fill_with_results(league, *[("2023-01-01", "A", "B", 1, 1)] * 2)
    goals = [
        (1, "A", 46, 2),
        (1, "B", 48, 1),
        (1, "B", 48, 1),
        (1, "C", 1, None),
        (2, "A", 5, 1),
        (2, "B", None, 2),
    ]
    league.fill(
        goal=[
            dict(zip(("goal_id", "match_id", "club", "minute", "half"), (n, *goal)))
            for n, goal in enumerate(goals)
        ]
    )
    assert rows(jobs.comebacks(spark, league.path)) == [(1, "A", 1, 1, 1, 1)]


def test_wage_bill_includes_contracts_active_on_first_of_month(spark, league):
    contracts = [
        ("2023-01-01", "10.00", "2023-03-01"),
        ("2023-01-02", None, "2023-02-28"),
        ("2023-05-02", "5.00", "2023-05-31"),
    ]
    contracts += [
        ("2023-09-01", "7.00", "2023-01-01"),
        ("2023-12-31", "1.00", "2024-01-01"),
        (None, "9.00", "2030-01-01"),
    ]
    league.fill(
        club_member=[(n, "x", None, None, "A") for n in range(6)],
        contract=[(n, *contract) for n, contract in enumerate(contracts)],
    )
    expected_by_month = {
        (2023, 1): (1, 10, 0),
        (2023, 2): (2, 10, 1),
        (2023, 3): (1, 10, 1),
        (2024, 1): (1, 1, 1),
    }
    assert_same_rows(
        jobs.monthly_wage_bill(spark, league.path),
        [
            ("A", datetime.date(*month, 1), *bill)
            for month, bill in expected_by_month.items()
        ],
    )


def test_equal_rates_get_same_percentile(spark, league):
    season_totals = [
        (1, 450, "0.10"),
        (2, 1350, "0.30"),
        (3, 3150, "0.70"),
        (4, 450, "0.11"),
        (5, 449, "0.00"),
    ]
    league.fill(
        fixture=[(1, "2023-01-01")],
        player=[(member_id,) for member_id, _, _ in season_totals],
        player_stat=[
            {"stat_id": n, "match_id": 1, "member_id": n, "minutes": minutes, "xg": xg}
            for n, minutes, xg in season_totals
        ],
    )
    actual_df = jobs.player_season_rates(spark, league.path).select(
        "member_id", "xg_percentile"
    )
    assert_same_rows(actual_df, [(1, 0.75), (2, 0.75), (3, 0.75), (4, 1.0)])


def test_elo_ratings_match_sequential_monthly_updates(spark, sample):
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for month, matches in groupby(
        query_match_results(sample), lambda match: match["date"].replace(day=1)
    ):
        residuals_by_club = defaultdict(list)
        for match in matches:
            home = match["home_club"]
            away = match["away_club"]
            residual = HOME_SCORE[match["outcome"]] - 1 / (
                1 + 10 ** ((ratings[away] - ratings[home]) / 400)
            )
            residuals_by_club[home].append(residual)
            residuals_by_club[away].append(-residual)
        for club, residuals in residuals_by_club.items():
            ratings[club] += 20 * sum(residuals)
            expected.append((club, month, len(residuals), ratings[club]))
    assert_same_rows(jobs.elo_ratings(spark, sample), expected)


def test_assist_pagerank_matches_stationary_distribution(spark, sample):
    latest_goals_sql = """SELECT * FROM goal
        QUALIFY goal_id = max(goal_id) OVER (PARTITION BY match_id, club, scorer_id, minute, half)"""
    edges = np.array(
        rows(
            run_sql(
                sample,
                f"SELECT scorer_id, assist_id FROM ({latest_goals_sql}) WHERE scorer_id <> assist_id",
            )
        )
    )
    member_ids, node_indices = np.unique(edges, return_inverse=True)
    weights = np.zeros((len(member_ids), len(member_ids)))
    np.add.at(weights, tuple(node_indices.reshape(edges.shape).T), 1)
    transition_matrix = weights + (weights.sum(axis=1, keepdims=True) == 0)
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(member_ids)) - 0.85 * transition_matrix.T,
        np.full(len(member_ids), 0.15),
    )
    expected = zip(
        member_ids.tolist(), weights.sum(axis=0).astype(int).tolist(), scores.tolist()
    )
    assert_same_rows(jobs.assist_network_rank(spark, sample), expected, tolerance=2e-7)


def test_similar_players_match_brute_force_nearest_neighbours(spark, sample):
    member_ids, _, vectors = compute_player_profiles(sample)
    expected = []
    for index, vector in enumerate(vectors):
        distances = np.linalg.norm(vectors - vector, axis=1)
        distances[index] = np.inf
        nearest = distances.argsort(kind="stable")[:5]
        expected += [
            (
                member_ids[index],
                rank,
                member_ids[neighbour],
                float(distances[neighbour]),
            )
            for rank, neighbour in enumerate(nearest, 1)
        ]
    assert_same_rows(jobs.similar_players(spark, sample), expected)


def test_approx_distinct_counts_are_within_tolerance_and_row_counts_are_exact(
    spark, large
):
    exact = run_sql(
        large,
        """SELECT nationality, year(date) - (month(date) < 7)::INT AS season, count(*), count(DISTINCT member_id)
        FROM player_stat JOIN fixture USING (match_id) JOIN club_member USING (member_id)
        WHERE date IS NOT NULL GROUP BY nationality, ROLLUP (season)""",
    )
    estimates = rows(jobs.approx_active_players(spark, large))
    assert_same_rows([row[:3] for row in estimates], [row[:3] for row in rows(exact)])
    exact_distinct_counts = {row[:2]: row[3] for row in rows(exact)}
    assert {row[:2]: row[3] for row in estimates} == pytest.approx(
        exact_distinct_counts, rel=0.03, abs=1
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, large):
    stats = run_sql(
        large,
        f"SELECT position, COLUMNS({list(BENCHMARK_MEASURES)})::DOUBLE FROM player_stat JOIN player USING (member_id)",
    )
    grouped_values = (
        stats.to_pandas()
        .fillna({"position": "?"})
        .melt("position")
        .dropna()
        .groupby(["position", "variable"])["value"]
    )
    actual = rows(jobs.approx_stat_quantiles(spark, large))
    assert len(actual) == grouped_values.ngroups
    for position, measure, count, *quantiles in actual:
        group = grouped_values.get_group((position or "?", measure))
        assert count == len(group)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                (group == value).any()
                and (group < value).mean() <= probability + 0.001
                and (group <= value).mean() >= probability - 0.001
            )
