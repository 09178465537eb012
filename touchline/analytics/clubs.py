"""Standings, form and streaks, computed from ``games_df``, which has one row per club per match result."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_diff,
    desc,
    expr,
    lag,
    max_by,
    struct,
    when,
)

from touchline.analytics.divisions import filter_division_games, infer_divisions
from touchline.functions.football import POINTS_FOR_DRAW, POINTS_FOR_WIN
from touchline.operators.ordering import (
    with_lookback_columns,
    number_rows,
    running_total,
)
from touchline.workspace import materialize

FORM_GAMES = 5

_WON = f"points = {POINTS_FOR_WIN}"
_DRAWN = f"points = {POINTS_FOR_DRAW}"
_LOST = "points = 0"


def season_standings(games_df: DataFrame) -> DataFrame:
    """Return each club's record per season, ranked across all leagues."""
    return _rank_clubs(_aggregate_season_records(games_df), ["season"], "season_rank")


def division_standings(games_df: DataFrame, fixture_df: DataFrame) -> DataFrame:
    """Return each club's record per season from intra-division games, ranked within its division."""
    records_df = _aggregate_season_records(
        filter_division_games(games_df, infer_divisions(fixture_df)), "division"
    )
    return _rank_clubs(records_df, ["season", "division"], "place")


def club_form(games_df: DataFrame, form_games: int = FORM_GAMES) -> DataFrame:
    """Return cumulative season points, points over the last ``form_games`` games and rest days, per club and game."""

    def build_form_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "form_points": F.sum("points").over(window.rowsBetween(1 - form_games, 0)),
            "rest_days": date_diff("date", lag("date").over(window)),
        }

    cumulative_df = running_total(
        _add_game_number(games_df),
        "game_no",
        ["club", "season"],
        col("points"),
        "season_points",
    )
    form_df = with_lookback_columns(
        cumulative_df, "game_no", ["club"], form_games, build_form_columns
    )
    return form_df.select(
        "club",
        "match_id",
        "date",
        "season",
        "points",
        "season_points",
        "form_points",
        "rest_days",
    )


def unbeaten_runs(games_df: DataFrame) -> DataFrame:
    """Return each club's longest unbeaten streak and whether it is ongoing. Ties go to the earliest streak."""
    # Gaps and islands: the running defeat count identifies a streak. The defeat that starts each group is excluded.
    cumulative_df = running_total(
        _add_game_number(games_df),
        "game_no",
        ["club"],
        expr(f"int({_LOST})"),
        "defeats",
    )
    unbeaten_date = when(~expr(_LOST), col("date"))
    streaks_df = cumulative_df.groupBy("club", "defeats").agg(
        count(unbeaten_date).alias("matches"),
        _count_if(_WON).alias("wins"),
        F.min(unbeaten_date).alias("first_date"),
        F.max(unbeaten_date).alias("last_date"),
    )
    longest_df = streaks_df.groupBy("club").agg(
        max_by(struct(*streaks_df.columns), struct("matches", -col("defeats"))).alias(
            "run"
        ),
        F.max("defeats").alias("defeats"),
    )
    return longest_df.filter("run.matches > 0").selectExpr(
        "club",
        "run.matches",
        "run.wins",
        "run.first_date",
        "run.last_date",
        "run.defeats = defeats AS ongoing",
    )


def head_to_head(games_df: DataFrame) -> DataFrame:
    """Return the record for each pair of clubs that have played each other. ``club_a`` is the name that sorts first."""
    grouped = games_df.filter("club < opponent").groupBy(
        col("club").alias("club_a"), col("opponent").alias("club_b")
    )
    return grouped.agg(
        count("*").alias("matches"),
        _count_if(_WON).alias("wins_a"),
        _count_if(_DRAWN).alias("draws"),
        _count_if(_LOST).alias("wins_b"),
        F.sum("goals_for").alias("goals_a"),
        F.sum("goals_against").alias("goals_b"),
        F.max("date").alias("last_date"),
    )


def _aggregate_season_records(games_df: DataFrame, *extra_keys: str) -> DataFrame:
    return games_df.groupBy("season", "club", *extra_keys).agg(
        count("*").alias("games_played"),
        _count_if(_WON).alias("wins"),
        _count_if(_DRAWN).alias("draws"),
        _count_if(_LOST).alias("losses"),
        F.sum("goals_for").alias("goals_for"),
        F.sum("goals_against").alias("goals_against"),
        F.sum("points").alias("points"),
        expr("sum(if(at_home, points, 0))").alias("home_points"),
        expr("sum(if(at_home, 0, points))").alias("away_points"),
    )


def _rank_clubs(
    records_df: DataFrame, partition_cols: list[str], rank_col: str
) -> DataFrame:
    """Rank and sort clubs by points and goal difference, partitioned by ``partition_cols``; ties share a rank.

    One partition may contain most clubs but only a few distinct totals, so rank the totals and join back to avoid skew.
    """
    join_keys = [*partition_cols, "points", "difference"]
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        desc("points"), desc("difference")
    )
    clubs_df = materialize(
        records_df.withColumn("difference", col("goals_for") - col("goals_against"))
    )
    ranks_df = (
        clubs_df.groupBy(*join_keys)
        .count()
        .withColumn(rank_col, F.sum("count").over(rank_window) - col("count") + 1)
    )
    return (
        clubs_df.join(ranks_df, join_keys)
        .select(*records_df.columns, rank_col)
        .orderBy(*partition_cols, rank_col, "club")
    )


def _add_game_number(games_df: DataFrame) -> DataFrame:
    order_cols = ["club", "date", "match_id"]
    return number_rows(
        games_df.select(*order_cols, "season", "points"), order_cols, "game_no"
    )


def _count_if(condition: str) -> Column:
    return count_if(expr(condition))
