"""Plausibility checks for rows that satisfy the declared constraints but cannot be correct."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, expr, lit, when

from touchline.operators.combine import union_all
from touchline.operators.salting import add_group_stats
from touchline.plans.facts import club_scores
from touchline.plans.results import match_results
from touchline.schemas import FIXTURE_DEDUP_KEYS, primary_key

# Row-level SQL predicates, by table and rule name, that match values impossible in football.
PLAUSIBILITY_RULES = {
    "contract": {
        "ends_before_it_starts": "end_date < start_date",
        "negative_wage": "weekly_wage_pounds < 0",
    },
    "fixture": {"club_plays_itself": "home_club = away_club"},
    "club_stat": {
        "negative_score": "goals_scored < 0",
        "possession_out_of_range": "possession NOT BETWEEN 0 AND 100",
    },
    "goal": {
        "assisted_by_scorer": "assist_id = scorer_id",
        "probability_out_of_range": "xg NOT BETWEEN 0 AND 1 OR psxg NOT BETWEEN 0 AND 1",
        "minute_outside_half": "half NOT IN (1, 2) OR minute < 0 OR (half = 2 AND minute <= 45)",
    },
    "player_stat": {
        "more_passes_completed_than_attempted": "passes_completed > passes_attempted",
        "more_dribbles_completed_than_attempted": "dribbles_completed > dribbles_attempted",
        "more_shots_on_target_than_shots": "shots_on_target > shots_attempted",
        "more_penalties_scored_than_taken": "pens_made > pens_attempted",
        "more_saves_than_shots_faced": "saves > sot_against",
        "started_and_came_on": "started AND subbed_in",
    },
}


def find_implausible_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per record and violated rule in ``PLAUSIBILITY_RULES``. Nulls do not count as violations."""

    def check_table(name: str, rules: dict[str, str]) -> DataFrame:
        violated_rules = array_compact(
            array(*(when(expr(condition), rule) for rule, condition in rules.items()))
        )
        invalid_rows = tables[name].filter(" OR ".join(rules.values()))
        row_key = col(primary_key(name)).cast("string")
        return invalid_rows.select(
            lit(name).alias("table_name"),
            row_key.alias("row_key"),
            explode(violated_rules).alias("rule"),
        )

    return union_all(
        check_table(name, rules) for name, rules in PLAUSIBILITY_RULES.items()
    )


def duplicate_fixtures(fixture: DataFrame, club_stat: DataFrame) -> DataFrame:
    """Return fixtures that share a date and clubs, with the group's lowest ID and whether each counts as a result."""
    duplicates = add_group_stats(
        fixture.dropna(), FIXTURE_DEDUP_KEYS, "match_id", "copies"
    ).filter("copies.size > 1")
    results = match_results(fixture, club_stat).select("match_id", "outcome")
    return duplicates.join(results, "match_id", "left").selectExpr(
        *fixture.columns, "copies.lowest AS main_id", "outcome IS NOT NULL AS has_score"
    )


def incomplete_matches(
    club_stat: DataFrame, goal: DataFrame, player_stat: DataFrame
) -> DataFrame:
    """Return matches that appear in at least one fact table but are missing scores, player rows or goal rows.

    A complete match has player rows and scores for both clubs. Goal rows are also required if a player scored, or if
    the total score exceeds the recorded own goals, which the goal table excludes.
    """
    facts = [
        club_scores(club_stat).selectExpr("match_id", "goals_scored AS score"),
        player_stat.selectExpr("match_id", "stat_id", "goals", "own_goals"),
        goal.select("match_id", "goal_id"),
    ]
    expects_goal_rows = "count_if(goals > 0) > 0 OR sum(greatest(score, 0)) > sum(greatest(own_goals, 0))"
    checks = {
        "lacks_score": "count(score) < 2",
        "lacks_players": "count(stat_id) = 0",
        "lacks_goals": f"count(goal_id) = 0 AND ({expects_goal_rows})",
    }
    matches = union_all(facts).filter("match_id IS NOT NULL").groupBy("match_id")
    return matches.agg(
        *(expr(condition).alias(name) for name, condition in checks.items())
    ).filter(" OR ".join(checks))
