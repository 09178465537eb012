"""Market value estimation: ridge regression of log value on wage, age, position and performance statistics."""

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, least, lit, log, log1p

from touchline.functions.football import SEASON_START, age, per_90
from touchline.models import training
from touchline.plans.facts import get_latest_appearances
from touchline.plans.profiles import MIN_MINUTES
from touchline.schemas import POSITIONS
from touchline.workspace import materialize

OUTPUT_MEASURES = ("goals", "assists", "xg", "xa", "shot_creating_actions", "touches")
PRIME_AGE = 26

# Predictions are clipped to the range that the market value column can hold.
_LOWEST, _HIGHEST = 0.01, 1e8


def estimate_values(
    player: DataFrame,
    club_member: DataFrame,
    contract: DataFrame,
    player_stat: DataFrame,
    as_of: str = SEASON_START,
) -> DataFrame:
    """Predict every player's market value out-of-fold, training only on positive values."""
    player_totals = (
        get_latest_appearances(player_stat, "minutes", *OUTPUT_MEASURES)
        .filter("minutes > 0")
        .groupBy("member_id")
        .agg(*(F.sum(name).alias(name) for name in ("minutes", *OUTPUT_MEASURES)))
    )
    log_wage = log("weekly_wage_pounds")
    years_past_prime = age(col("date_of_birth"), lit(as_of)) - PRIME_AGE
    features = [
        log_wage,
        log_wage.isNull(),
        years_past_prime,
        years_past_prime**2,
        years_past_prime.isNull(),
        *(col("position") == position for position in POSITIONS),
        log1p("minutes"),
        # Adding MIN_MINUTES to the denominator shrinks the rates of players with few minutes towards 0.
        *(per_90(col(name), col("minutes") + MIN_MINUTES) for name in OUTPUT_MEASURES),
    ]
    player_details = player.join(club_member, "member_id", "left").join(
        contract, "member_id", "left"
    )
    examples = materialize(
        player_details.join(player_totals, "member_id", "left").select(
            "member_id",
            training.fold_of("member_id").alias("fold"),
            "market_value_euros",
            training.feature_array(features).alias("features"),
            log("market_value_euros").alias("label"),
            lit(1.0).alias("weight"),
        )
    )
    predictions = training.cross_predict(
        LinearRegression(solver="normal", regParam=1e-3),
        examples.filter("label IS NOT NULL"),
        examples,
        prior=[([0.0] * len(features), 0.0, 1e-3)],
    )
    log_value = least(
        greatest("prediction", lit(math.log(_LOWEST))), lit(math.log(_HIGHEST))
    )
    return predictions.select(
        "member_id",
        "fold",
        "market_value_euros",
        exp(log_value).alias("predicted_value"),
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return one row with the out-of-fold RMSE of the log values and that of the best constant baseline."""
    return predictions.filter("market_value_euros > 0").selectExpr(
        "count(*) AS players",
        "sqrt(avg(pow(ln(predicted_value) - ln(market_value_euros), 2))) AS log_error",
        "stddev_pop(ln(market_value_euros)) AS baseline_log_error",
    )
