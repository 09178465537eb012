"""Player profiles: per-90-minute rates of regular players, standardised so that measures are comparable."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, struct

from touchline.functions.football import per_90
from touchline.workspace import materialize

# Five full matches. Rates over fewer minutes are mostly noise.
MIN_MINUTES = 450

STYLE_MEASURES = (
    "shots_attempted",
    "passes_attempted",
    "dribbles_attempted",
    "crosses",
    "tackles",
    "interceptions",
    "clearances",
    "aeriel_duels_won",
)


def compute_per90_rates(
    player_stat: DataFrame,
    player: DataFrame,
    measures: Sequence[str],
    min_minutes: int = MIN_MINUTES,
) -> DataFrame:
    """Return the position, total minutes and per-90 rates of each player with at least ``min_minutes``.

    All rows with positive minutes are included, and null measures count as 0.
    """
    rates = (
        per_90(F.sum(measure), F.sum("minutes")).alias(measure) for measure in measures
    )
    totals = (
        player_stat.filter("minutes > 0")
        .groupBy("member_id")
        .agg(F.sum("minutes").alias("minutes"), *rates)
    )
    return totals.filter(col("minutes") >= min_minutes).join(
        player.select("member_id", "position"), "member_id"
    )


def build_style_profiles(
    player_stat: DataFrame, player: DataFrame, min_minutes: int = MIN_MINUTES
) -> DataFrame:
    """Return regular players' style rates with their z-scores as ``vector``. Zero-variance measures score 0."""
    rates = materialize(
        compute_per90_rates(player_stat, player, STYLE_MEASURES, min_minutes)
    )
    moments = rates.agg(
        *(struct(avg(measure), stddev_pop(measure)) for measure in STYLE_MEASURES)
    ).first()
    z_scores = (
        (col(measure) - mean) / stddev if stddev else lit(0.0)
        for measure, (mean, stddev) in zip(STYLE_MEASURES, moments)
    )
    return rates.withColumn("vector", array(*z_scores))
