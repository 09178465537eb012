"""Small test cases with hand-calculated expected results."""

import datetime
import math
from decimal import Decimal
from itertools import combinations

import pytest

from tests.support import assert_same_rows, rows, stopped_before_writing
from touchline.analytics import jobs as analytics
from touchline.quality import jobs as quality
from touchline.quality.merging import MEMBER_ID_COLUMNS
from touchline.sources.tables import read_table


def fill_with_matches(league, *matches):
    """Populate the league from (home, away, home goals, away goals) tuples.

    Matches are numbered from 1 and scheduled a day apart. Omit the goals for an unplayed match.
    """
    club_stats = [
        (n, club, goals)
        for n, match in enumerate(matches, 1)
        for club, goals in zip(match[:2], match[2:])
    ]
    return league.fill(
        fixture=[
            (n, f"2024-01-{n:02d}", *match[:2]) for n, match in enumerate(matches, 1)
        ],
        club_stat=[(n, *stat) for n, stat in enumerate(club_stats, 1)],
    )


def test_flags_missing_goals_when_score_exceeds_own_goals(spark, league):
    fill_with_matches(
        league,
        ("A", "B", 0, 5),
        ("A", "B", 0, 0),
        ("A", "B", 1, 0),
        ("A", "B", 2, 0),
        ("A", "B", 1),
    )
    own_goals = [{"stat_id": n, "match_id": n, "own_goals": 1} for n in (3, 4)]
    result_df = quality.incomplete_matches(
        spark, league.fill(player_stat=own_goals, goal=[{"goal_id": 1, "match_id": 5}])
    )
    expected = [
        (1, False, True, True),
        (2, False, True, False),
        (4, False, False, True),
        (5, True, True, False),
    ]
    assert_same_rows(result_df, expected)


def test_duplicate_fixture_has_score_only_if_both_latest_club_stats_do(spark, league):
    scores = [
        (1, "A", 1),
        (1, "B", 0),
        (2, "A", 1),
        (3, "A", 1),
        (3, "B", 0),
        (3, "B", None),
    ]
    league.fill(fixture=[(n, "2024-01-01", "A", "B") for n in (1, 2, 3)])
    league.fill(club_stat=[(n, *score) for n, score in enumerate(scores)])
    result_df = quality.duplicate_fixtures(spark, league.path).select(
        "match_id", "main_id", "has_score"
    )
    assert_same_rows(result_df, [(1, 1, True), (2, 1, False), (3, 1, False)])


def test_cross_division_match_does_not_merge_divisions_or_earn_points(spark, league):
    round_robin = [
        (home, away, 1, 0)
        for clubs in ("ABC", "DEF", "XY")
        for home, away in combinations(clubs, 2)
    ]
    result_df = analytics.division_standings(
        spark,
        fill_with_matches(
            league, *round_robin, ("C", "D", 9, 0), ("F", "misspelt", 9, 0)
        ),
    )
    standings = [("A", "A", 6, 1), ("A", "B", 3, 2), ("A", "C", 0, 3)]
    standings += [("D", "D", 6, 1), ("D", "E", 3, 2), ("D", "F", 0, 3)]
    assert rows(result_df.select("division", "club", "points", "place")) == [
        *standings,
        ("X", "X", 3, 1),
        ("X", "Y", 0, 2),
    ]


def test_projection_matches_poisson_probabilities_for_unplayed_match(spark, league):
    def margin_probability(margins):
        """Return the probability that B beats A by one of ``margins``, given expected goals of 0.5 for B and 1 for A."""
        scores = ((a, b) for a in range(20) for b in range(20) if b - a in margins)
        return sum(
            math.exp(-1.5) * 0.5**b / math.factorial(a) / math.factorial(b)
            for a, b in scores
        )

    source = fill_with_matches(league, ("A", "B", 1, 0), ("B", "A"), ("X", "Y", 0, 2))
    actual = sorted(rows(analytics.season_projection(spark, source)))
    prob_b_last = 1 - margin_probability(range(2, 20))
    prob_b_first = margin_probability(range(1, 20))
    assert [row[:5] for row in actual[:2]] == [
        ("A", 2023, "A", 3, 1),
        ("B", 2023, "A", 0, 1),
    ]
    assert [*actual[0][5:], *actual[1][5:]] == pytest.approx(
        [prob_b_last, prob_b_first, prob_b_first, prob_b_last], abs=0.02
    )
    assert actual[2:] == [("X", 2023, "X", 0, 0, 0, 1), ("Y", 2023, "X", 3, 0, 1, 0)]


def test_tied_clubs_share_rank_and_head_to_head_sums_home_and_away(spark, league):
    source = fill_with_matches(
        league, ("A", "B", 2, 0), ("B", "A", 1, 1), ("D", "C", 0, 2), ("C", "D", 0, 0)
    )
    assert rows(analytics.season_standings(spark, source).drop("season")) == [
        ("A", 2, 1, 1, 0, 3, 1, 4, 3, 1, 1),
        ("C", 2, 1, 1, 0, 2, 0, 4, 1, 3, 1),
        ("B", 2, 0, 1, 1, 1, 3, 1, 1, 0, 3),
        ("D", 2, 0, 1, 1, 0, 2, 1, 0, 1, 3),
    ]
    head_to_head_rows = [row[:8] for row in rows(analytics.head_to_head(spark, source))]
    assert_same_rows(
        head_to_head_rows, [("A", "B", 2, 1, 1, 0, 3, 1), ("C", "D", 2, 1, 1, 0, 2, 0)]
    )


def test_appearance_is_assigned_to_most_frequent_club_in_member_matches(
    spark, league, target
):
    fill_with_matches(league, ("A", "B", 2, 1), ("C", "A"))
    stats = [
        (1, 1, 1, 45),
        (2, 1, 1, 90),
        (3, 2, 1, 80),
        (4, 1, 2, 70),
        (5, 1, 3, 60),
        (6, 1, 4, 50),
        (7, 9, 1, 40),
    ]
    members = [
        (n, f"M{n}", None, None, club)
        for n, club in enumerate(["B", "B", "Z", None], 1)
    ]
    for _ in range(2):
        result_df = analytics.appearance_mart(
            spark, league.fill(player_stat=stats, club_member=members), target
        )
    assert_same_rows(
        result_df.drop("season", "date", "name", "position", "goals", "xg"),
        [
            (1, 1, "A", "B", True, 2, 1, 90),
            (2, 1, "A", "C", False, None, None, 80),
            (1, 2, "B", "A", False, 1, 2, 70),
            (1, 3, None, None, None, None, None, 60),
            (1, 4, None, None, None, None, None, 50),
        ],
    )
    assert (
        len(spark.read.parquet(f"{target}/appearance_mart/season=2023").columns)
        == 10 + 40 + 3
    )


def test_appearance_mart_handles_null_keys_unknown_members_and_duplicate_ids(
    spark, league
):
    fixtures = [
        (1, "2024-02-01", "A", "B"),
        *[(2, "2024-02-08", "C", "A")] * 2,
        (3, "2024-08-01", "A", "B"),
        (4, None),
    ]
    stats = [
        (1, 1, 1),
        (1, 1, 1),
        (2, 2, 1),
        (3, 3, 1),
        (4, 4, 1),
        (5, None, 1),
        (6, 1, None),
        (7, 1, 2),
        (8, 1, 9),
    ]
    members = [
        (1, None, None, None, "B"),
        (2, "M", None, None, "A"),
        (2, "N", None, None, None),
    ]
    result_df = analytics.appearance_mart(
        spark, league.fill(fixture=fixtures, player_stat=stats, club_member=members)
    )
    first_member_rows = [(1, 1, None, "A"), *[(2, 1, None, "A")] * 4, (3, 1, None, "B")]
    other_member_rows = [(1, 2, "M", "A"), (1, 2, "N", None), (1, 9, None, None)]
    assert_same_rows(
        result_df.select("match_id", "member_id", "name", "club"),
        first_member_rows + other_member_rows,
    )


def test_in_place_member_merge_is_resumable_and_idempotent(spark, league):
    source = league.fill(
        club_member=[
            (n, name, "2000-01-01")
            for n, name in enumerate(["Zoë Li", "ZOE LI", "zoe  li", "Bo"], 1)
        ],
        player=[(3, "Forward"), (2, None)],
        contract=[(3, None, "10")],
        goal=[
            {"goal_id": 1, "scorer_id": 2, "assist_id": 3},
            {"goal_id": 2, "scorer_id": 4},
        ],
        player_stat=[(1, 1, 1), (2, 1, 3), (3, 1, 99)],
    )
    with stopped_before_writing("contract", "replace"):
        quality.member_merge(spark, source, source)
    expected = [
        (1, "Zoë Li", None, 2, None, 10, 2, 1, 1),
        (4, "Bo", None, 0, None, None, 0, 1, 0),
    ]
    assert_same_rows(quality.member_merge(spark, source, source), expected)
    merged_tables = {
        name: rows(read_table(spark, source, name)) for name in MEMBER_ID_COLUMNS
    }
    assert sorted(stat[:3] for stat in merged_tables["player_stat"]) == [
        (1, 1, 1),
        (2, 1, 1),
        (3, 1, 99),
    ]
    quality.member_merge(spark, source, source)
    for name, rows_before_rerun in merged_tables.items():
        assert_same_rows(read_table(spark, source, name), rows_before_rerun)
    assert_same_rows(
        spark.read.parquet(f"{source}/retired_members/0000000003-*"), [(2, 1), (3, 1)]
    )


def test_goal_breakdown_and_scorer_assister_pairs_deduplicate_goals(spark, league):
    columns = "goal_id minute xg yards_out body_part scorer_id assist_id".split()
    goals = [(1, 5, "0.9", 30, "Head", 1, 2), (2, 5, "0.1", 18, "Head", 1, 2)]
    goals += [(3, 6, "0.2", 19, None, 1, 2), (4, 7, None, 3, None, 2, 1)]
    common_fields = {"half": 1, "method": "Penalty", "match_id": 1, "club": "A"}
    source = league.fill(
        goal=[dict(zip(columns, goal)) | common_fields for goal in goals],
        club_member=[(1, "Ann"), (2, "Bo")],
    )
    assert_same_rows(
        analytics.goal_breakdown(spark, source)
        .filter("level IN (5, 7)")
        .drop("method", "half"),
        [
            (5, "Head", 1, 0, Decimal("0.1")),
            (5, None, 2, 1, Decimal("0.2")),
            (7, None, 3, 1, Decimal("0.3")),
        ],
    )
    expected_pairs = [("A", 1, 2, "Bo", 1, "Ann", 2), ("A", 2, 1, "Ann", 2, "Bo", 1)]
    assert_same_rows(analytics.scorer_assister_pairs(spark, source), expected_pairs)


def test_rolling_form_window_includes_previous_29_days(spark, league):
    dates = [datetime.date(2024, 1, day) for day in (1, 30, 31)]
    league.fill(fixture=list(enumerate(dates)))
    league.fill(
        player_stat=[(1, 0, 7, 10, 9), (2, 0, 7, 90, 1), (3, 1, 7, 45), (4, 2, 7, 5, 2)]
    )
    result_df = analytics.player_rolling_form(spark, league.path).select(
        "match_id", "appearances", "minutes", "goals"
    )
    assert_same_rows(result_df, [(0, 1, 90, 1), (1, 2, 135, 1), (2, 2, 50, 2)])


def test_club_overview_computes_wages_per_point(spark, league):
    fill_with_matches(league, ("A", "B", 1, 0))
    league.fill(
        venue=[("Park", None, 900)],
        club=[("A", None, "Park"), ("B",)],
        club_member=[(n, None, None, None, "A") for n in (1, 2)],
        player=[(1, None, None, "7")],
        manager=[(2, 4)],
        contract=[(1, None, "20"), (2, None, "10")],
    )
    expected = [("A", 900, 1, 7, 4, 30, 3, 10.0), ("B", None, 0, 0, 0, 0, 0, None)]
    assert_same_rows(analytics.club_overview(spark, league.path), expected)


def test_uniqueness_and_enum_checks_flag_violations_and_ignore_nulls(spark, league):
    league.fill(
        club=[
            ("A", None, "Park"),
            ("B", None, "Park"),
            ("C", None, "park"),
            ("D",),
            ("E",),
        ],
        player_stat=[(1, 1, 7), (2, 1, 7), (3, None, 7), (4, None, 7)],
        goal=[
            {"goal_id": 1, "body_part": "head", "method": ""},
            {"goal_id": 2, "body_part": "Head"},
        ],
    )
    expected_duplicates = [("club", None, "Park", 2), ("player_stat", 1, "7", 2)]
    assert_same_rows(
        quality.check_unique_values(spark, league.path), expected_duplicates
    )
    assert_same_rows(
        quality.check_goal_enums(spark, league.path),
        [(1, "body_part", "head"), (1, "method", "")],
    )


def test_reconciliation_flags_score_mismatch_with_goals_or_player_stats(spark, league):
    fill_with_matches(league, ("A", "B", 1, 2))
    goals = [
        {"goal_id": n, "match_id": 1, "club": club} for n, club in enumerate("AAB")
    ]
    league.fill(
        goal=goals,
        club_member=[(1, None, None, None, "A")],
        player_stat=[(1, 1, 1, 90, 3), (2, 1, 1, 90, 1)],
    )
    assert rows(quality.scoreline_reconciliation(spark, league.path)) == [
        (1, "B", 2, 1, 0)
    ]
