"""Goal and expected-goals (xG) analytics. The ``goals`` input must already be deduplicated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    expr,
    grouping_id,
    isnull,
    row_number,
)

from touchline.functions.football import (
    PENALTY_BOX_YARDS,
    POINTS_FOR_DRAW,
    POINTS_FOR_WIN,
)
from touchline.functions.poisson import outcome_probabilities
from touchline.plans.facts import get_latest_appearances
from touchline.plans.results import unpivot_club_results
from touchline.schemas import TOTAL

TOP_N_PAIRS = 3


def goal_breakdown(goals: DataFrame) -> DataFrame:
    """Aggregate goals by method, body part and half, including all subtotals.

    ``level`` is the grouping id, which distinguishes subtotal nulls from missing values. Its bits 4, 2 and 1
    are set when method, body part and half, respectively, are rolled up.
    """
    cube = goals.cube("method", "body_part", "half").agg(
        grouping_id().cast("int").alias("level"),
        count("*").alias("goals"),
        count_if(col("yards_out") > PENALTY_BOX_YARDS).alias("long_range_goals"),
        F.sum("xg").cast(TOTAL).alias("total_xg"),
    )
    return cube.select(
        "level", "method", "body_part", "half", "goals", "long_range_goals", "total_xg"
    )


def scorer_assister_pairs(
    goals: DataFrame, club_member: DataFrame, k: int = TOP_N_PAIRS
) -> DataFrame:
    """Return each club's top ``k`` assister-scorer pairs by goal count, considering only registered members."""
    pairs = (
        goals.filter("club IS NOT NULL AND scorer_id <> assist_id")
        .groupBy("club", "assist_id", "scorer_id")
        .agg(count("*").alias("goals"))
        .join(
            club_member.selectExpr("member_id AS assist_id", "name AS assister_name"),
            "assist_id",
        )
        .join(
            club_member.selectExpr("member_id AS scorer_id", "name AS scorer_name"),
            "scorer_id",
        )
    )
    rank = row_number().over(
        Window.partitionBy("club").orderBy(desc("goals"), "assist_id", "scorer_id")
    )
    ranked = pairs.select(
        "club",
        rank.alias("pair_rank"),
        "assist_id",
        "assister_name",
        "scorer_id",
        "scorer_name",
        "goals",
    )
    return ranked.filter(col("pair_rank") <= k)


def comebacks(results: DataFrame, goals: DataFrame) -> DataFrame:
    """Return the games that a club won or drew after trailing, with its largest deficit.

    A match is included only if its goal rows reconcile with the final score and all have a half and minute, so the
    score bounds the size of each window partition. First-half added time sorts before the second half.
    """
    side_keys = ["match_id", "club"]
    has_missing_time = bool_or(isnull("minute") | isnull("half")).alias("untimed")
    goal_counts = goals.groupBy(*side_keys).agg(
        count("*").alias("listed"), has_missing_time
    )
    valid_results = results.filter("home_goals > 0 AND away_goals > 0")
    for side in ("home", "away"):
        timed_counts = goal_counts.filter("NOT untimed").selectExpr(
            "match_id", f"club AS {side}_club", f"listed AS {side}_goals"
        )
        valid_results = valid_results.join(
            timed_counts, timed_counts.columns, "left_semi"
        )

    club_results = unpivot_club_results(valid_results).withColumn(
        "step", expr("if(at_home, 1, -1)")
    )
    match_window = Window.partitionBy("match_id").orderBy("half", "minute", "goal_id")
    # A club that avoids defeat must score while at its largest deficit, so checking before its own goals is enough.
    deficit_before = 1 - F.sum("step").over(match_window) * col("step")
    return (
        goals.join(club_results, side_keys)
        .withColumn("deficit", deficit_before)
        .filter("deficit > 0 AND points > 0")
        .groupBy(*side_keys, "goals_for", "goals_against", "points")
        .agg(F.max("deficit").cast("int").alias("largest_deficit"))
        .select(*side_keys, "largest_deficit", "goals_for", "goals_against", "points")
    )


def expected_points(
    results: DataFrame, player_stat: DataFrame, club_member: DataFrame
) -> DataFrame:
    """Compute actual points and xG-based expected points per season and club.

    A side's xG is summed over the club's current members and used as the mean of a Poisson distribution.
    Games in which either side has no recorded xG are excluded.
    """
    club_xg = (
        get_latest_appearances(player_stat, "xg")
        .join(club_member, "member_id")
        .groupBy("match_id", "club")
        .agg(F.sum("xg").cast("double").alias("xg"))
        .filter("xg >= 0")
    )
    for side in ("home", "away"):
        results = results.join(
            club_xg.toDF("match_id", f"{side}_club", f"{side}_xg"),
            ["match_id", f"{side}_club"],
        )
    p_win = col("home.win")
    p_draw = col("home.draw")
    expected = results.withColumn(
        "home", outcome_probabilities(col("home_xg"), col("away_xg"))
    ).withColumns(
        {
            "home_deserved": p_win * POINTS_FOR_WIN + p_draw * POINTS_FOR_DRAW,
            "away_deserved": (1 - p_win - p_draw) * POINTS_FOR_WIN
            + p_draw * POINTS_FOR_DRAW,
        }
    )
    return (
        unpivot_club_results(expected, "deserved")
        .groupBy("season", "club")
        .agg(
            count("*").alias("matches"),
            F.sum("points").alias("points"),
            F.sum("deserved").alias("expected_points"),
        )
    )
