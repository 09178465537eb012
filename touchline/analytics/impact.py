"""Adjusted plus-minus: each player's contribution to goal difference, controlling for teammates and opponents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from touchline.operators.ridge import fit_ridge
from touchline.workspace import materialize

RIDGE_PENALTY = 50.0
TOLERANCE = 4e-4
FULL_MATCH_MINUTES = 90


def impact_ratings(
    mart: DataFrame, results: DataFrame, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Estimate each member's ``impact`` in goals per 90 minutes, and the ``home_advantage``, to within ``TOLERANCE``.

    Ridge regression models the goal margin as home advantage plus the home players' impacts minus the away players',
    each weighted by the fraction of the match played. ``penalty`` shrinks impacts towards zero, most strongly for
    players with few minutes. Only matches with players from both clubs in the appearance mart are used.
    """
    appearances = mart.filter("club IS NOT NULL AND minutes > 0").select(
        "match_id", "member_id", "at_home", "minutes"
    )
    appearances = materialize(appearances)
    covered_matches = (
        appearances.groupBy("match_id")
        .agg(expr("min(at_home) < max(at_home) AS both"))
        .filter("both")
    )
    valid_results = results.join(covered_matches, "match_id")
    margins = valid_results.selectExpr(
        "match_id AS sample", "double(home_goals) - away_goals AS target"
    )
    margins = materialize(margins)
    share_expr = f"if(at_home, 1D, -1D) * least(minutes, {FULL_MATCH_MINUTES}) / {FULL_MATCH_MINUTES} AS value"
    features = appearances.selectExpr(
        "match_id AS sample", "member_id AS feature", share_expr, "minutes"
    )
    features = materialize(features.join(margins, "sample", "left_semi"))
    weights, home_advantage = fit_ridge(features, margins, penalty, TOLERANCE)
    totals = features.groupBy("feature").agg(
        count("*").alias("matches"), F.sum("minutes").alias("minutes")
    )
    ratings = totals.join(weights, "feature").withColumnsRenamed(
        {"feature": "member_id", "weight": "impact"}
    )
    return ratings.withColumn("home_advantage", lit(float(home_advantage)))
