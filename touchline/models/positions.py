"""Position classification: naive Bayes on each player's per-90 action rates, trained in a single pass."""

from pyspark.ml.classification import NaiveBayes
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    expr,
    greatest,
    lit,
    when,
)

from touchline.models import training
from touchline.plans.profiles import MIN_MINUTES, STYLE_MEASURES, compute_per90_rates
from touchline.schemas import POSITIONS
from touchline.workspace import materialize

ACTION_MEASURES = (
    *STYLE_MEASURES,
    "blocks",
    "throw_ins",
    "corner_kicks",
    "offsides",
    "shot_creating_actions",
    "recoveries",
    "saves",
)


def infer_positions(
    player: DataFrame, player_stat: DataFrame, min_minutes: int = MIN_MINUTES
) -> DataFrame:
    """Predict one of the four positions, out-of-fold, for each player with at least ``min_minutes``.

    Only players whose position exactly matches one of ``POSITIONS`` are used for training.
    """
    positions = lit(list(POSITIONS))
    position_index = array_position(positions, col("position"))
    examples = materialize(
        compute_per90_rates(player_stat, player, ACTION_MEASURES, min_minutes).select(
            "member_id",
            training.fold_of("member_id").alias("fold"),
            "position",
            array(*(greatest(action, lit(0.0)) for action in ACTION_MEASURES)).alias(
                "features"
            ),
            when(position_index > 0, position_index - 1.0).alias("label"),
            lit(1.0).alias("weight"),
        )
    )
    prior = [
        ([0.0] * len(ACTION_MEASURES), float(label), 1.0)
        for label in range(len(POSITIONS))
    ]
    predictions = training.cross_predict(
        NaiveBayes(), examples.filter("label IS NOT NULL"), examples, prior
    )
    predicted_position = positions[col("prediction").cast("int")]
    return predictions.select(
        "member_id", "fold", "position", predicted_position.alias("predicted_position")
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return the player count and out-of-fold accuracy for each position."""
    labeled_df = predictions.filter(col("position").isin(*POSITIONS))
    return labeled_df.groupBy("position").agg(
        count("*").alias("players"),
        expr("avg(int(predicted_position = position))").alias("accuracy"),
    )
