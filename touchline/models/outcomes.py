"""Match outcome forecasts: multinomial logistic regression on the differences between clubs before a cutoff date.

Each club's features are its mean goal difference and mean possession share. Possession is the less noisy
measure of strength, since a season has far more passes than goals.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    lit,
    log,
    struct,
    when,
)

from touchline.models import training
from touchline.models.training import CERTAINTY_MARGIN
from touchline.plans.results import (
    OUTCOMES,
    unpivot_club_results,
    get_scheduled_matches,
)
from touchline.workspace import materialize

# Smooth each club's means with this many neutral pseudo-games, so that short histories shrink towards zero.
PRIOR_GAMES = 5

# The home side's advantage in one match. Both use exact numeric types, so their sums do not depend on task order.
_ADVANTAGE_EXPRS = {
    "goal_edge": "bigint(home_goals) - away_goals",
    "ball_edge": "coalesce(home_possession - 50, 50 - away_possession, 0) * 0.1",
}


def forecast(fixture: DataFrame, results: DataFrame, cutoff: str) -> DataFrame:
    """Return the outcome probabilities and any actual outcome for each match scheduled on or after ``cutoff``."""
    advantage_cols = {}
    for name, expr in _ADVANTAGE_EXPRS.items():
        advantage_cols |= {f"home_{name}": F.expr(expr), f"away_{name}": -F.expr(expr)}
    history = results.filter(col("date") < cutoff).withColumns(advantage_cols)
    club_totals = materialize(
        unpivot_club_results(history, *_ADVANTAGE_EXPRS)
        .groupBy("club")
        .agg(
            struct(
                count("*").alias("games"),
                *(F.sum(name).alias(name) for name in _ADVANTAGE_EXPRS),
            ).alias("record")
        )
    )
    # Use leave-one-out features for training, since including a match's own score would leak the label.
    train_df = _with_features(history, club_totals, own_games=1).withColumn(
        "label",
        (array_position(lit(list(OUTCOMES)), col("outcome")) - 1).cast("double"),
    )
    model = training.fit(
        LogisticRegression(family="multinomial", regParam=1e-3),
        materialize(training.distinct_examples(train_df)),
        prior=[
            ([0.0] * len(_ADVANTAGE_EXPRS), float(label), 1.0)
            for label in range(len(OUTCOMES))
        ],
    )
    upcoming_df = (
        get_scheduled_matches(fixture)
        .filter(col("date") >= cutoff)
        .withColumns(dict.fromkeys(advantage_cols, lit(0)))
    )
    predictions = training.predict(
        model, _with_features(upcoming_df, club_totals, own_games=0)
    )
    probabilities = vector_to_array(col("probability"))
    scale = 1 - len(OUTCOMES) * CERTAINTY_MARGIN
    return predictions.join(
        results.select("match_id", "outcome"), "match_id", "left"
    ).select(
        "match_id",
        "outcome",
        *(
            (probabilities[index] * scale + CERTAINTY_MARGIN).alias(f"p_{name}")
            for index, name in enumerate(OUTCOMES)
        ),
    )


def evaluate(forecasts: DataFrame, results: DataFrame, cutoff: str) -> DataFrame:
    """Return one row with the log loss on played matches and that of a baseline of pre-cutoff outcome frequencies."""
    likelihood = coalesce(
        *(when(col("outcome") == name, col(f"p_{name}")) for name in OUTCOMES)
    )
    played_df = forecasts.dropna(subset=["outcome"])
    test_stats = played_df.groupBy("outcome").agg(
        count("*").alias("n"), F.sum(log(likelihood)).alias("fit")
    )
    train_counts = (
        results.filter(col("date") < cutoff)
        .groupBy("outcome")
        .agg(count("*").alias("earlier"))
    )
    return test_stats.join(train_counts, "outcome", "full").selectExpr(
        "coalesce(sum(n), 0) AS matches",
        "-sum(fit) / sum(n) AS log_loss",
        "ln(sum(earlier)) - sum(n * coalesce(ln(earlier), double('-inf'))) / sum(n) AS baseline_log_loss",
    )


def _with_features(
    matches: DataFrame, club_totals: DataFrame, own_games: int
) -> DataFrame:
    """Add ``features``: home minus away smoothed means, excluding the match itself and rounded to two decimals."""
    for side in ("home", "away"):
        matches = matches.join(
            club_totals.toDF(f"{side}_club", side), f"{side}_club", "left"
        )

    def mean_sql(side: str, name: str) -> str:
        return f"coalesce(({side}.{name} - {side}_{name}) / ({side}.games + {PRIOR_GAMES - own_games}), 0)"

    diffs = (
        F.expr(f"round({mean_sql('home', name)} - {mean_sql('away', name)}, 2)")
        for name in _ADVANTAGE_EXPRS
    )
    return matches.withColumn("features", training.feature_array(diffs))
