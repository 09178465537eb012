"""Infer each season's divisions from its fixtures and project final standings with Monte Carlo simulation."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    expr,
    pmod,
    struct,
    xxhash64,
)

from touchline.functions.football import POINTS_FOR_DRAW, POINTS_FOR_WIN, season
from touchline.operators.components import connected_components
from touchline.operators.salting import build_skew_join_lookup, add_group_stats
from touchline.plans.results import get_scheduled_matches
from touchline.workspace import materialize

# The standard error of each probability is at most 0.5 / sqrt(NUM_SIMULATIONS), here 0.009.
NUM_SIMULATIONS = 3000
CLUBS_PER_BLOCK = 64

_EXTREMES_SCHEMA = "division string, extremes binary"
_PROBABILITIES_SCHEMA = "club string, open_matches long, p_first double, p_last double"


def infer_divisions(fixture: DataFrame) -> DataFrame:
    """Return the ``division`` of each ``season`` and ``club``, labelled with its alphabetically first club.

    The source tables do not identify competitions. However, two clubs in the same division share other opponents,
    whereas the clubs in a cup tie or a misfiled match do not. Divisions are therefore the connected components of the
    fixture graph, using only edges that belong to a triangle, plus edges between clubs that are in no triangle at all
    (as in a two-club league).
    """
    season_col = season(col("date")).alias("season")
    endpoints = (
        struct(season_col, col(side).alias("club"))
        for side in ("home_club", "away_club")
    )
    matches = get_scheduled_matches(fixture).select(*endpoints).toDF("a", "b")
    edges = materialize(matches.selectExpr("stack(2, a, b, b, a) AS (a, b)").distinct())
    triangle_edges = materialize(_filter_triangle_edges(edges))
    triangle_nodes = triangle_edges.selectExpr("explode(array(a, b)) AS a").distinct()
    fallback_edges = edges.join(triangle_nodes, "a", "left_anti").join(
        triangle_nodes.toDF("b"), "b", "left_anti"
    )
    components = materialize(
        connected_components(triangle_edges.unionByName(fallback_edges))
    )
    grouped = add_group_stats(
        components.select("node.*", "component"), ["component"], "club", "clubs"
    )
    return materialize(grouped.selectExpr("season", "club", "clubs.lowest AS division"))


def filter_division_games(games: DataFrame, divisions: DataFrame) -> DataFrame:
    """Keep games between clubs in the same division and add the ``division`` column."""
    opponents = divisions.withColumnRenamed("club", "opponent")
    return games.join(divisions, ["season", "club"]).join(
        opponents, opponents.columns, "left_semi"
    )


def project_season(
    standings: DataFrame,
    fixture: DataFrame,
    results: DataFrame,
    runs: int = NUM_SIMULATIONS,
) -> DataFrame:
    """Estimate each club's probability of finishing first and last in its division (ties included) in the latest season.

    Unplayed matches are simulated ``runs`` times. Each side's goals are Poisson distributed, with a mean that averages
    its goals scored and the opponent's goals conceded per game, each smoothed by adding one game with one goal.

    Each match is seeded with its id, so results are reproducible and simulations need not be stored. A division's clubs
    are split into blocks and simulated in two passes: the first finds each run's best and worst record, and the second
    compares each club with the division-wide extremes. A division therefore never has to fit in a single task.
    """
    latest_season = standings.agg(F.max("season")).first()[0]
    rates = {"attack": "goals_for", "leak": "goals_against"}
    rates = {
        name: expr(f"(greatest({goals}, 0) + 1) / (games_played + 1)")
        for name, goals in rates.items()
    }
    clubs = materialize(
        standings.filter(col("season") == latest_season).withColumns(rates)
    )

    matches = get_scheduled_matches(fixture).filter(
        season(col("date")) == latest_season
    )
    for side in "home", "away":
        side_rates = clubs.selectExpr(
            f"club AS {side}_club", f"struct(division, attack, leak) AS {side}"
        )
        matches = matches.join(side_rates, f"{side}_club")
    unplayed = matches.filter("home.division = away.division").join(
        results, "match_id", "left_anti"
    )
    mean_exprs = (
        "(home.attack + away.leak) / 2 AS home_mean",
        "(away.attack + home.leak) / 2 AS away_mean",
    )
    unplayed = materialize(
        unplayed.selectExpr("match_id", "home_club", "away_club", *mean_exprs)
    )

    sides = unplayed.selectExpr(
        "*", "stack(2, home_club, 1, away_club, -1) AS (club, sign)"
    )
    schedules = sides.groupBy("club").agg(
        expr("collect_list(struct(match_id, home_mean, away_mean, sign)) AS matches")
    )
    block_counts = build_skew_join_lookup(
        clubs, ["division"], ceil(count("*") / CLUBS_PER_BLOCK).alias("blocks")
    )
    club_inputs = clubs.join(schedules, "club", "left").join(block_counts, "division")
    club_struct = struct(
        "club", "points", expr("goals_for - goals_against AS difference"), "matches"
    )
    block_id = pmod(xxhash64("club"), "blocks").alias("block")
    blocks = materialize(
        club_inputs.groupBy("division", block_id).agg(
            collect_list(club_struct).alias("clubs")
        )
    )

    # Blocks are tiny relative to their compute cost and output, so their size must not drive partitioning or join strategy.
    partitioned = blocks.repartition(
        blocks.sparkSession.sparkContext.defaultParallelism, "division", "block"
    )
    block_extremes = partitioned.mapInArrow(
        partial(_compute_block_extremes, runs), _EXTREMES_SCHEMA
    ).groupBy("division")
    extremes = block_extremes.applyInArrow(
        lambda table: _merge_division_extremes(runs, table), _EXTREMES_SCHEMA
    )
    joined = blocks.join(extremes.hint("merge"), "division")
    probabilities = materialize(
        joined.mapInArrow(
            partial(_compute_finish_probabilities, runs), _PROBABILITIES_SCHEMA
        )
    )
    return clubs.select("club", "season", "division", "points").join(
        probabilities, "club"
    )


def _filter_triangle_edges(links: DataFrame) -> DataFrame:
    """Keep the bidirectional edges that are in a triangle, expanding only the lower-degree endpoint to avoid hub skew."""
    degrees = build_skew_join_lookup(links, ["a"], count("*").alias("degree"))
    with_degrees = links.join(degrees.toDF("a", "own"), "a").join(
        degrees.toDF("b", "other"), "b"
    )
    wedges = with_degrees.filter("own < other OR own = other AND a < b").join(
        links.toDF("a", "third"), "a"
    )
    return (
        wedges.join(links.toDF("b", "third"), ["b", "third"], "left_semi")
        .select("a", "b")
        .distinct()
    )


def _simulate_final_records(runs: int, clubs: list[dict]) -> np.ndarray:
    """Simulate each club's final points and goal difference, returning an array of shape (clubs, 2, runs)."""
    records = np.empty((len(clubs), 2, runs), np.int64)
    for (points, goal_diff), club in zip(records, clubs):
        points[:], goal_diff[:] = club["points"], club["difference"]
        for match in club["matches"] or ():
            sample_goals = np.random.default_rng(match["match_id"] % 2**64).poisson
            margins = match["sign"] * (
                sample_goals(match["home_mean"], runs)
                - sample_goals(match["away_mean"], runs)
            )
            points += POINTS_FOR_WIN * (margins > 0) + POINTS_FOR_DRAW * (margins == 0)
            goal_diff += margins
    return records


def _pack_extremes(records: np.ndarray) -> bytes:
    """Serialize the best and worst record of each run, ranked by points and then goal difference."""

    def get_best_record(points: np.ndarray, goal_diff: np.ndarray) -> np.ndarray:
        max_points = points.max(axis=0)
        return np.array(
            [
                max_points,
                np.where(points == max_points, goal_diff, goal_diff.min()).max(axis=0),
            ]
        )

    return np.array(
        [sign * get_best_record(*(sign * records).swapaxes(0, 1)) for sign in (1, -1)]
    ).tobytes()


def _unpack_records(runs: int, packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.int64).reshape(-1, 2, runs)


def _compute_block_extremes(
    runs: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for division, clubs in zip(batch["division"].to_pylist(), batch["clubs"]):
            extremes = _pack_extremes(_simulate_final_records(runs, clubs.as_py()))
            yield pa.record_batch({"division": [division], "extremes": [extremes]})


def _merge_division_extremes(runs: int, block_extremes: pa.Table) -> pa.Table:
    records = _unpack_records(runs, b"".join(block_extremes["extremes"].to_pylist()))
    return pa.table(
        {
            "division": block_extremes["division"][:1],
            "extremes": [_pack_extremes(records)],
        }
    )


def _compute_finish_probabilities(
    runs: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, extremes in zip(batch["clubs"], batch["extremes"]):
            records = _simulate_final_records(runs, clubs := block.as_py())
            p_first, p_last = (
                (records == extreme).all(axis=1).mean(axis=1)
                for extreme in _unpack_records(runs, extremes.as_py())
            )
            names = [club["club"] for club in clubs]
            match_counts = [len(club["matches"] or ()) for club in clubs]
            yield pa.record_batch(
                {
                    "club": names,
                    "open_matches": match_counts,
                    "p_first": p_first,
                    "p_last": p_last,
                }
            )
