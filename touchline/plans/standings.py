"""League records: games, wins, draws, losses, points and goal difference."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from touchline.functions.football import POINTS_FOR_DRAW, POINTS_FOR_WIN
from touchline.operators.salting import build_skew_join_lookup


def score_margins(club_stat: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each club's goal ``margin`` against other clubs' rows for the same match, weighted by ``games``.

    A self-join would be quadratic for a match with many duplicate rows. Instead, each row is joined to two sets of
    counts per distinct score: those of the whole match are added, and those of its own club are subtracted.
    ``games`` is therefore a signed weight that is only meaningful once summed.
    """
    signed_scores = club_stat.dropna(subset=["match_id", "club"]).selectExpr(
        *by,
        "match_id",
        "club",
        "bigint(goals_scored) AS goals",
        "stack(2, 1, '', -1, club) AS (sign, scope)"
    )
    join_keys = [*by, "match_id", "sign", "scope"]
    score_counts = build_skew_join_lookup(
        signed_scores.withColumnRenamed("goals", "conceded"),
        [*join_keys, "conceded"],
        F.sum("sign").alias("games"),
    )
    return signed_scores.join(score_counts, join_keys).selectExpr(
        *by, "club", "goals - conceded AS margin", "games"
    )


def aggregate_league_records(margins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate (keys, margin, games) rows into one record per key with at least one game played.

    A null margin means the score is unknown: the game counts as played, but not as a win, draw or loss.
    """
    margin, games = col("margin"), col("games")
    wins, draws, losses = (
        F.sum(when(condition, games).otherwise(0))
        for condition in (margin > 0, margin == 0, margin < 0)
    )
    records = margins.groupBy(*keys).agg(
        F.sum(games).alias("games_played"),
        wins.alias("wins"),
        draws.alias("draws"),
        losses.alias("losses"),
        (wins * POINTS_FOR_WIN + draws * POINTS_FOR_DRAW).alias("points"),
        when(wins + draws + losses > 0, F.sum(margin * games)).alias("goal_difference"),
    )
    return records.filter(col("games_played") > 0)


def aggregate_registered_club_records(
    margins: DataFrame, club: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return league records for the clubs in the club table. Their opponents need not be in it."""
    records = aggregate_league_records(
        margins.withColumnRenamed("club", "club_name"), [*by, "club_name"]
    )
    return records.join(
        club.select(*by, col("name").alias("club_name")), [*by, "club_name"]
    )
