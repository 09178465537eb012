"""Player performance, workload, partnership and similarity analytics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    struct,
    unix_date,
    zeroifnull,
)

from touchline.functions.football import per_90
from touchline.operators.neighbours import nearest_neighbours
from touchline.operators.ordering import number_rows
from touchline.operators.pairs import frequent_pairs
from touchline.operators.salting import add_group_stats
from touchline.plans.facts import get_latest_appearances
from touchline.plans.profiles import MIN_MINUTES, STYLE_MEASURES
from touchline.plans.results import get_match_dates
from touchline.schemas import TOTAL
from touchline.workspace import materialize

FORM_DAYS = 30
MIN_STARTS = 10
TOP_N_SIMILAR_PLAYERS = 5

BENCHMARK_MEASURES = (
    "minutes",
    "touches",
    "passes_completed",
    "tackles",
    "shot_creating_actions",
    "xg",
    "saves",
)
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# HyperLogLog distinct counts use 2**14 registers, for a standard error of 0.8%.
SKETCH_BITS = 14


def season_rates(
    player_stat: DataFrame,
    fixture: DataFrame,
    player: DataFrame,
    min_minutes: int = MIN_MINUTES,
) -> DataFrame:
    """Compute goals, assists, xG and xA per 90 minutes for each season in which a player reached ``min_minutes``.

    ``xg_percentile`` is the fraction of players in the same season and position with an equal or lower xG rate.
    """
    measures = ("goals", "assists", "xg", "xa")
    totals = (
        get_latest_appearances(player_stat, "minutes", *measures)
        .filter("minutes > 0")
        .join(get_match_dates(fixture), "match_id")
        .groupBy("season", "member_id")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in ("minutes", *measures)))
        .filter(col("minutes") >= min_minutes)
        .join(player.select("member_id", "position"), "member_id")
        # Use 24 decimal places so that two rates tie only if the exact fractions are equal.
        .withColumn("exact_rate", col("xg").cast("decimal(38, 24)") / col("minutes"))
    )
    peer_keys = ["season", "position"]
    ranked = number_rows(totals, [*peer_keys, "exact_rate", "member_id"], "place")
    ranked = add_group_stats(ranked, peer_keys, "place", "peers")
    ranked = add_group_stats(ranked, [*peer_keys, "exact_rate"], "place", "ties")
    return ranked.select(
        "season",
        "member_id",
        "position",
        "minutes",
        *(
            per_90(col(name), col("minutes")).alias(f"{name}_per90")
            for name in measures
        ),
        expr("(ties.highest - peers.lowest + 1) / peers.size").alias("xg_percentile"),
    )


def rolling_form(
    player_stat: DataFrame, fixture: DataFrame, days: int = FORM_DAYS
) -> DataFrame:
    """For each dated appearance, compute the member's totals over the trailing ``days`` days, including the match date.

    Rows are pre-aggregated per member and day, so the number of calendar days bounds each window partition.
    """
    measures = ("minutes", "goals", "xg")
    appearances = materialize(
        get_latest_appearances(player_stat, *measures).join(
            get_match_dates(fixture), "match_id"
        )
    )
    daily = appearances.groupBy("member_id", "date").agg(
        count("*").alias("appearances"),
        *(zeroifnull(F.sum(name)).alias(name) for name in measures),
    )
    rolling_window = (
        Window.partitionBy("member_id")
        .orderBy(unix_date("date"))
        .rangeBetween(1 - days, 0)
    )
    rolling = daily.withColumns(
        {name: F.sum(name).over(rolling_window) for name in ("appearances", *measures)}
    )
    joined = appearances.select("member_id", "match_id", "date").join(
        rolling, ["member_id", "date"]
    )
    return joined.select(
        "member_id",
        "match_id",
        "date",
        "appearances",
        "minutes",
        "goals",
        col("xg").cast(TOTAL),
    )


def starting_partnerships(
    games: DataFrame,
    player_stat: DataFrame,
    club_member: DataFrame,
    min_starts: int = MIN_STARTS,
) -> DataFrame:
    """Sum the club's points and goal difference over the games that each pair of its members started together."""
    member_clubs = club_member.select("member_id", "club")
    starts = (
        get_latest_appearances(player_stat, "started")
        .filter("started")
        .join(member_clubs, "member_id")
        .join(games, ["match_id", "club"])
        .selectExpr(
            "struct(match_id, at_home) AS team",
            "member_id AS member",
            "points",
            "bigint(goals_for) - goals_against AS goal_difference",
        )
    )
    pairs = frequent_pairs(starts, ["points", "goal_difference"], min_starts)
    return pairs.join(
        member_clubs.withColumnRenamed("member_id", "member_a"), "member_a"
    ).selectExpr(
        "member_a", "member_b", "club", "teams AS starts", "points", "goal_difference"
    )


def active_players(
    player_stat: DataFrame, fixture: DataFrame, club_member: DataFrame
) -> DataFrame:
    """Count rows and approximate distinct players per nationality and season. A null season marks the overall total."""
    season_counts = (
        player_stat.join(get_match_dates(fixture), "match_id")
        .groupBy("member_id", "season")
        .count()
    )
    grouped = season_counts.join(club_member, "member_id").groupingSets(
        [["nationality", "season"], ["nationality"]], "nationality", "season"
    )
    approx_distinct = hll_sketch_estimate(hll_sketch_agg("member_id", SKETCH_BITS))
    return grouped.agg(
        F.sum("count").alias("stat_rows"), approx_distinct.alias("players")
    )


def stat_quantiles(player_stat: DataFrame, player: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of single-match values per position and measure."""
    summaries = (
        struct(
            lit(measure).alias("measure"),
            count(measure).alias("value_count"),
            percentile_approx(
                col(measure).cast("double"), list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("at"),
        )
        for measure in BENCHMARK_MEASURES
    )
    by_position = (
        player_stat.join(player, "member_id")
        .groupBy("position")
        .agg(array(*summaries).alias("summaries"))
    )
    quantile_cols = (
        col("at")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    by_measure = by_position.select("position", inline("summaries")).filter(
        "value_count > 0"
    )
    return by_measure.select("position", "measure", "value_count", *quantile_cols)


def similar_players(profiles: DataFrame, k: int = TOP_N_SIMILAR_PLAYERS) -> DataFrame:
    """Return each profile's ``k`` nearest neighbours by Euclidean distance, excluding itself."""
    neighbours = nearest_neighbours(
        profiles.selectExpr("member_id AS id", "vector"), len(STYLE_MEASURES), k
    )
    return neighbours.toDF("member_id", "neighbour_rank", "neighbour_id", "distance")
