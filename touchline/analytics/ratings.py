"""Connected components, Elo and Colley ratings, and PageRank over the match and assist graphs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, trunc

from touchline.operators import linear
from touchline.operators.combine import create_small_dataframe, union_all
from touchline.operators.components import connected_components
from touchline.operators.salting import build_skew_join_lookup, add_group_stats
from touchline.workspace import materialize

ELO_INITIAL_RATING = 1500.0
ELO_SCALE = 400
ELO_K = 20.0

PAGERANK_DAMPING = 0.85

# A Colley rating's error is at most half its tolerance; a PageRank score's relative error is at most twice its tolerance.
COLLEY_TOLERANCE = 1e-6
PAGERANK_TOLERANCE = 1e-7


def connected_clubs(fixture: DataFrame) -> DataFrame:
    """Return each club's connected component in the fixture graph, labelled with its alphabetically first club."""
    components = materialize(
        connected_components(fixture.select("home_club", "away_club"))
    )
    groups = add_group_stats(components, ["component"], "node", "clubs")
    return groups.selectExpr(
        "node AS club", "clubs.lowest AS group_name", "clubs.size AS group_size"
    )


def elo_ratings(results: DataFrame, k: float = ELO_K) -> DataFrame:
    """Compute each club's Elo rating at the end of every month in which it played.

    All games in a month use the ratings from the start of that month, so each update is one pass over its games.
    Only the list of months is collected to the driver.
    """
    month_start = trunc("date", "month").alias("month_start")
    matchups = results.groupBy(month_start, "home_club", "away_club").agg(
        count("*").alias("games"),
        expr("count_if(outcome = 'home') + count_if(outcome = 'draw') / 2").alias(
            "home_score"
        ),
    )
    matchups = materialize(matchups, "month_start")
    months = sorted(
        row.month_start for row in matchups.select("month_start").distinct().collect()
    )
    snapshots = [
        create_small_dataframe(
            results.sparkSession,
            [],
            "club string, month_start date, matches bigint, rating double",
        )
    ]
    for month in months:
        snapshots.append(
            materialize(
                _update_monthly_elo(
                    snapshots[-1], matchups.filter(col("month_start") == month), k
                )
            )
        )
    return union_all(snapshots).filter("matches > 0")


def colley_ratings(games: DataFrame) -> DataFrame:
    """Compute win-loss ratings centred on 0.5 and adjusted for strength of schedule (Colley, 2002).

    Substituting ``value = (2 + matches) * (rating - 0.5)`` gives a linear system in which a club's value is
    ``(wins - losses) / 2`` plus, for every game, the opponent's ``value / (2 + matches)``.
    """
    pairs = games.groupBy(col("club").alias("node"), col("opponent").alias("target"))
    net_wins = expr(
        "count_if(goals_for > goals_against) - count_if(goals_for < goals_against)"
    )
    matchups = materialize(
        pairs.agg(count("*").alias("games"), net_wins.alias("net_wins"))
    )
    clubs = build_skew_join_lookup(
        matchups,
        ["node"],
        F.sum("games").alias("matches"),
        (F.sum("net_wins") / 2).alias("base"),
    )
    solution = linear.solve(
        nodes=clubs.selectExpr("node", "base", "2 + matches AS scale"),
        links=matchups.join(clubs, "node").selectExpr(
            "node", "target", "games / (2 + matches) AS weight"
        ),
        tolerance=COLLEY_TOLERANCE,
    )
    return clubs.join(solution, "node").selectExpr(
        "node AS club", "matches", "0.5 + value / (2 + matches) AS rating"
    )


def assist_network_rank(
    goals: DataFrame, damping: float = PAGERANK_DAMPING
) -> DataFrame:
    """Compute PageRank over the graph with an edge from each goal's scorer to its assister, normalized to a mean of 1.

    Dangling nodes (members with no assisted goals) distribute their score uniformly, like teleportation. That scales
    all scores by the same factor, so the linear system omits it and the result is normalized once at the end.
    """
    assisted_goals = goals.filter("scorer_id <> assist_id").selectExpr(
        "scorer_id AS node", "assist_id AS target"
    )
    edges = materialize(
        assisted_goals.groupBy("node", "target").agg(count("*").alias("weight"))
    )
    endpoints = edges.selectExpr(
        "stack(2, node, weight, 0L, target, 0L, weight) AS (node, scored, assists)"
    )
    members = build_skew_join_lookup(
        endpoints,
        ["node"],
        F.sum("scored").alias("scored"),
        F.sum("assists").alias("assists"),
    )
    transitions = edges.join(members, "node").withColumn(
        "weight", col("weight") / col("scored") * damping
    )
    solution = linear.solve(
        members.selectExpr("node", "1D AS base", "1 AS scale"),
        transitions,
        PAGERANK_TOLERANCE,
    )
    score = col("value") / solution.agg(avg("value")).first()[0]
    return members.join(solution, "node").select(
        col("node").alias("member_id"), "assists", score.alias("score")
    )


def _update_monthly_elo(ratings: DataFrame, matchups: DataFrame, k: float) -> DataFrame:
    """Apply one month of games and return all ratings. ``matches`` is null for clubs that did not play that month."""
    for side in ("home", "away"):
        side_ratings = ratings.selectExpr(
            f"club AS {side}_club", f"rating AS {side}_rating"
        )
        matchups = matchups.join(side_ratings, f"{side}_club", "left")
    rating_diff = f"coalesce(away_rating, {ELO_INITIAL_RATING}) - coalesce(home_rating, {ELO_INITIAL_RATING})"
    home_delta = (
        expr(f"home_score - games / (1 + pow(10, ({rating_diff}) / {ELO_SCALE}))") * k
    )
    deltas = matchups.withColumn("gain", home_delta).selectExpr(
        "stack(2, home_club, gain, away_club, -gain) AS (club, change)",
        "month_start",
        "games",
    )
    prior_deltas = ratings.selectExpr(
        "club", f"rating - {ELO_INITIAL_RATING} AS change"
    )
    by_club = union_all([deltas, prior_deltas]).groupBy("club")
    return by_club.agg(
        F.max("month_start").alias("month_start"),
        F.sum("games").alias("matches"),
        (F.sum("change") + ELO_INITIAL_RATING).alias("rating"),
    )
