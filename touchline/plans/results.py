"""Match results: played matches with a known score."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from touchline.functions.football import points, season
from touchline.plans.facts import club_scores

OUTCOMES = ("home", "draw", "away")


def get_scheduled_matches(fixture: DataFrame) -> DataFrame:
    """Return the fixtures that have a date and two different clubs."""
    return fixture.filter("date IS NOT NULL AND home_club <> away_club")


def match_results(fixture: DataFrame, club_stat: DataFrame) -> DataFrame:
    """Return one row per scheduled match where the latest rows of both clubs have a score."""
    scores = club_scores(club_stat).filter("goals_scored IS NOT NULL")
    results = get_scheduled_matches(fixture)
    for side in ("home", "away"):
        column_mapping = {
            "club": f"{side}_club",
            "goals_scored": f"{side}_goals",
            "possession": f"{side}_possession",
        }
        results = results.join(
            scores.withColumnsRenamed(column_mapping), ["match_id", f"{side}_club"]
        )
    home_goals = col("home_goals")
    away_goals = col("away_goals")
    return results.select(
        "match_id",
        season(col("date")).alias("season"),
        "date",
        "home_club",
        "away_club",
        "home_goals",
        "away_goals",
        "home_possession",
        "away_possession",
        when(home_goals > away_goals, "home")
        .when(home_goals == away_goals, "draw")
        .otherwise("away")
        .alias("outcome"),
    )


def unpivot_club_results(results: DataFrame, *paired_cols: str) -> DataFrame:
    """Unpivot each result into two rows, one per club.

    For each name in ``paired_cols``, the columns ``home_<name>`` and ``away_<name>`` become the club's ``<name>``.
    """

    def build_side_struct(side: str, opponent_side: str) -> Column:
        scored = col(f"{side}_goals")
        conceded = col(f"{opponent_side}_goals")
        return struct(
            col(f"{side}_club").alias("club"),
            col(f"{opponent_side}_club").alias("opponent"),
            lit(side == "home").alias("at_home"),
            scored.alias("goals_for"),
            conceded.alias("goals_against"),
            points(scored, conceded).alias("points"),
            *(col(f"{side}_{name}").alias(name) for name in paired_cols),
        )

    sides = array(build_side_struct("home", "away"), build_side_struct("away", "home"))
    return results.select("match_id", "season", "date", inline(sides))


def get_match_dates(fixture: DataFrame) -> DataFrame:
    """Return the date and season of each fixture with a non-null date."""
    return fixture.filter("date IS NOT NULL").select(
        "match_id", "date", season(col("date")).alias("season")
    )
