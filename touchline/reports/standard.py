"""The fifteen standard reports, computed from DataFrames of the stored tables.

Reports do not deduplicate their input: a match that was loaded twice counts twice. See ``touchline.analytics``
for metrics that are unaffected by duplicate loads.

Player reports aggregate ``player_stat`` per member before any join. Map-side partial aggregation then shrinks
the largest table during the scan, even if it is heavily skewed toward one member.

``by`` lists grouping columns present in all the tables, such as a league. Each report is computed independently
for every group, in a single query plan.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    row_number,
    try_divide,
    zeroifnull,
)

from touchline.functions.football import PENALTY_BOX_YARDS, SEASON_START, age
from touchline.plans.standings import aggregate_registered_club_records, score_margins
from touchline.schemas import PERCENT, TOTAL

Scope = Sequence[str]

NATIONALITY = "Spain"
MIN_XG = 5
MIN_SAVES = 50
DEFENSIVE_POSITIONS = ("Defender", "Midfielder")

# Measures summed to compute the defensive score.
DEFENSIVE_ACTIONS = (
    "tackles",
    "interceptions",
    "blocks",
    "clearances",
    "shots_blocked",
    "passes_blocked",
    "aeriel_duels_won",
)

# The only fact table columns that the reports read.
FACT_COLUMNS = {
    "player_stat": (
        *"match_id member_id goals assists xg subbed_in shot_creating_actions saves goals_against psxg_against".split(),
        *DEFENSIVE_ACTIONS,
    ),
    "goal": ("match_id", "yards_out"),
    "club_stat": ("match_id", "club", "goals_scored", "possession"),
}


def venues_by_age(venue: DataFrame, by: Scope = ()) -> DataFrame:
    """List venues from oldest to newest, with null opening years first."""
    return venue.select(*by, "name", "city", "year_opened").orderBy(
        *by, "year_opened", "name"
    )


def members_of_nationality(
    club_member: DataFrame, nationality: str = NATIONALITY, by: Scope = ()
) -> DataFrame:
    """Count the players and managers whose nationality exactly matches ``nationality``."""
    members = club_member.filter(col("nationality") == nationality)
    return members.groupBy(*by).agg(count("*").alias("spanish_members"))


def long_range_goals(
    goal: DataFrame, yards: int = PENALTY_BOX_YARDS, by: Scope = ()
) -> DataFrame:
    """Count the goals scored from a distance greater than ``yards``."""
    return (
        goal.filter(col("yards_out") > yards)
        .groupBy(*by)
        .agg(count("*").alias("goals_outside_box"))
    )


def biggest_score(club_stat: DataFrame, k: int = 1, by: Scope = ()) -> DataFrame:
    """Return the ``k`` highest scores by a club in a single match."""
    return _sort_by_measures(
        club_stat.select(*by, "club", "goals_scored"), by, "goals_scored", k=k
    )


def possession_ranking(club_stat: DataFrame, by: Scope = ()) -> DataFrame:
    """Rank clubs by average possession, rounded half up to two decimal places."""
    # avg would round to six decimal places first, and double rounding can change the last digit.
    avg_possession = try_divide(F.sum("possession"), count("possession")).cast(PERCENT)
    club_averages = club_stat.groupBy(*by, "club").agg(
        avg_possession.alias("avg_possession_percentage")
    )
    return _sort_by_measures(club_averages, by, "avg_possession_percentage")


def top_scorers(
    club_member: DataFrame, player: DataFrame, player_stat: DataFrame, by: Scope = ()
) -> DataFrame:
    """Rank all players with an appearance by goals. Players with the same name, club and position share a row."""
    totals = _aggregate_player_totals(
        player_stat, player, club_member, by, goals="goals"
    )
    scorers = totals.groupBy(*by, "name", "position", "club").agg(
        zeroifnull(F.sum("goals")).alias("total_goals")
    )
    return _sort_by_measures(scorers, by, "total_goals")


def highest_paid_player(
    club_member: DataFrame,
    contract: DataFrame,
    player: DataFrame,
    k: int = 1,
    by: Scope = (),
) -> DataFrame:
    """Return the ``k`` players with the highest weekly wage, excluding non-playing managers."""
    player_contracts = contract.join(player, [*by, "member_id"], "left_semi").join(
        club_member, [*by, "member_id"]
    )
    return _sort_by_measures(
        player_contracts.select(*by, "name", "weekly_wage_pounds"),
        by,
        "weekly_wage_pounds",
        k=k,
    )


def substitute_scorers(
    player_stat: DataFrame, club_member: DataFrame, player: DataFrame, by: Scope = ()
) -> DataFrame:
    """Rank all players with a substitute appearance by goals scored in those appearances."""
    totals = _aggregate_player_totals(
        player_stat.filter("subbed_in"), player, club_member, by, goals="goals"
    )
    grouped = totals.groupBy(*by, "name", "position", "market_value_euros", "club")
    return _sort_by_measures(
        grouped.agg(F.sum("goals").alias("goals_as_sub")), by, "goals_as_sub"
    )


def goal_contributions(
    club_member: DataFrame,
    player: DataFrame,
    player_stat: DataFrame,
    as_of: str = SEASON_START,
    by: Scope = (),
) -> DataFrame:
    """Rank players by goals plus assists, with their age on ``as_of``. Rows with either measure null add nothing."""
    totals = _aggregate_player_totals(
        player_stat, player, club_member, by, both=_sum_measures("goals", "assists")
    )
    player_age = age(col("date_of_birth"), lit(as_of)).alias("age_at_season_start")
    grouped = totals.groupBy(*by, "name", "position", "market_value_euros", player_age)
    return _sort_by_measures(
        grouped.agg(zeroifnull(F.sum("both")).alias("goal_contributions")),
        by,
        "goal_contributions",
    )


def league_table(club: DataFrame, club_stat: DataFrame, by: Scope = ()) -> DataFrame:
    """Rank registered clubs by points, then goal difference, over all given matches."""
    records = aggregate_registered_club_records(score_margins(club_stat, by), club, by)
    return _sort_by_measures(records, by, "points", "goal_difference")


def club_xg_shortfall(
    club_stat: DataFrame,
    player_stat: DataFrame,
    club_member: DataFrame,
    k: int = 1,
    by: Scope = (),
) -> DataFrame:
    """Return the ``k`` clubs whose goals fall furthest below their current members' expected goals (xG).

    Only matches for which a club has both a score and player rows are compared.
    """
    club_match_keys = [*by, "club", "match_id"]
    match_xg = (
        player_stat.join(club_member, [*by, "member_id"])
        .groupBy(*club_match_keys)
        .agg(F.sum("xg").alias("xg"))
    )
    scores = club_stat.groupBy(*club_match_keys).agg(
        F.sum("goals_scored").alias("goals")
    )
    shortfalls = (
        match_xg.join(scores, club_match_keys)
        .groupBy(*by, "club")
        .agg(
            F.sum("xg").cast(TOTAL).alias("total_xg"),
            F.sum("goals").alias("total_goals"),
            (F.sum("xg") - F.sum("goals")).cast(TOTAL).alias("xg_minus_goals"),
        )
    )
    return _sort_by_measures(shortfalls, by, "xg_minus_goals", k=k)


def finishing(
    player_stat: DataFrame,
    club_member: DataFrame,
    player: DataFrame,
    club: DataFrame,
    min_xg: float = MIN_XG,
    by: Scope = (),
) -> DataFrame:
    """Rank players at registered clubs by goals minus expected goals (xG), requiring at least ``min_xg`` xG."""
    eligible_players = (
        _aggregate_player_totals(
            player_stat, player, club_member, by, goals="goals", xg="xg"
        )
        .groupBy(*by, "name", "position", "club")
        .agg(
            F.sum("goals").alias("total_goals"),
            F.sum("xg").cast(TOTAL).alias("total_xg"),
        )
        .filter(col("total_xg") >= min_xg)
        .join(
            club.select(*by, col("name").alias("club"), "founding_year"), [*by, "club"]
        )
    )
    overperformance = (
        (col("total_goals") - col("total_xg")).cast(TOTAL).alias("overperformance")
    )
    report = eligible_players.select(
        *by,
        "name",
        "position",
        "club",
        "founding_year",
        "total_goals",
        "total_xg",
        overperformance,
    )
    return _sort_by_measures(report, by, "overperformance")


def shot_creators(
    player_stat: DataFrame, player: DataFrame, club_member: DataFrame, by: Scope = ()
) -> DataFrame:
    """Rank players by shot-creating actions. Players with the same name keep separate rows."""
    totals = _aggregate_player_totals(
        player_stat, player, club_member, by, total_sca="shot_creating_actions"
    )
    return _sort_by_measures(
        totals.select(*by, "name", "club", "position", "total_sca"), by, "total_sca"
    )


def defensive_ranking(
    player_stat: DataFrame,
    player: DataFrame,
    club_member: DataFrame,
    positions: Sequence[str] = DEFENSIVE_POSITIONS,
    by: Scope = (),
) -> DataFrame:
    """Rank players in ``positions`` by total defensive actions. Rows with any of those measures null add nothing."""
    eligible_players = player.filter(col("position").isin(list(positions)))
    totals = _aggregate_player_totals(
        player_stat,
        eligible_players,
        club_member,
        by,
        defensive_score=_sum_measures(*DEFENSIVE_ACTIONS),
    )
    return _sort_by_measures(
        totals.select(*by, "name", "club", "position", "defensive_score"),
        by,
        "defensive_score",
    )


def goalkeeping(
    player_stat: DataFrame,
    player: DataFrame,
    club_member: DataFrame,
    min_saves: int = MIN_SAVES,
    by: Scope = (),
) -> DataFrame:
    """Rank goalkeepers with at least ``min_saves`` saves by post-shot expected goals minus goals conceded."""
    measures = {
        "total_saves": "saves",
        "total_goals_against": "goals_against",
        "faced": "psxg_against",
    }
    goalkeepers = _aggregate_player_totals(
        player_stat,
        player.filter(col("position") == "Goalkeeper"),
        club_member,
        by,
        **measures,
    )
    report = goalkeepers.filter(col("total_saves") >= min_saves).select(
        *by,
        "name",
        "club",
        "position",
        "total_saves",
        "total_goals_against",
        col("faced").cast(TOTAL).alias("total_psxg_against"),
        (col("faced") - col("total_goals_against"))
        .cast(TOTAL)
        .alias("overperformance"),
    )
    return _sort_by_measures(report, by, "overperformance")


def _aggregate_player_totals(
    player_stat: DataFrame,
    player: DataFrame,
    club_member: DataFrame,
    by: Scope,
    **measures: Column | str
) -> DataFrame:
    """Sum ``measures`` per registered player and join the ``player`` and ``club_member`` columns."""
    member_keys = [*by, "member_id"]
    totals = player_stat.groupBy(*member_keys).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    return totals.join(player, member_keys).join(club_member, member_keys)


def _sum_measures(*measures: str) -> Column:
    """Return the row-wise sum of ``measures``, or null if any of them is null."""
    return reduce(add, (col(measure).cast("long") for measure in measures))


def _sort_by_measures(
    report: DataFrame, by: Scope, *measures: str, k: int | None = None
) -> DataFrame:
    """Sort by ``measures`` descending, nulls last, and keep the top ``k`` rows per group if ``k`` is given.

    The remaining columns break ties, so the order is deterministic.
    """
    tiebreakers = [
        column for column in report.columns if column not in (*by, *measures)
    ]
    sort_order = [*(desc(measure) for measure in measures), *tiebreakers]
    if k is None:
        return report.orderBy(*by, *sort_order)
    if not by:
        return report.orderBy(*sort_order).limit(k)
    ranked = report.withColumn(
        "place", row_number().over(Window.partitionBy(*by).orderBy(*sort_order))
    )
    return ranked.filter(col("place") <= k).orderBy(*by, "place").drop("place")
