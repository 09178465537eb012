"""Entry points for the analytics jobs. ``source`` is the path to a league folder.

Unless a job states otherwise, matches loaded more than once are deduplicated, keeping the latest load.
"""

from pyspark.sql import DataFrame, SparkSession

from touchline.analytics import (
    clubs,
    divisions,
    finances,
    goals,
    impact,
    mart,
    players,
    ratings,
)
from touchline.plans import results
from touchline.plans.facts import deduplicate_goals
from touchline.plans.profiles import MIN_MINUTES, build_style_profiles
from touchline.sources.tables import read_table, read_tables, write_output
from touchline.workspace import materialize, resolve_output_folder

__all__ = [
    "match_results",
    "season_standings",
    "division_standings",
    "season_projection",
    "club_form",
    "unbeaten_runs",
    "head_to_head",
    "expected_points",
    "comebacks",
    "goal_breakdown",
    "scorer_assister_pairs",
    "appearance_mart",
    "player_season_rates",
    "player_rolling_form",
    "starting_partnerships",
    "approx_active_players",
    "approx_stat_quantiles",
    "similar_players",
    "monthly_wage_bill",
    "club_overview",
    "connected_clubs",
    "elo_ratings",
    "schedule_adjusted_ratings",
    "assist_network_rank",
    "player_impact_ratings",
]


def match_results(spark: SparkSession, source: str) -> DataFrame:
    """Build one clean row per played match, with its season, score, possession and outcome."""
    return results.match_results(**read_tables(spark, source, "fixture", "club_stat"))


def season_standings(spark: SparkSession, source: str) -> DataFrame:
    """Rank clubs within each season, including their home and away points."""
    return clubs.season_standings(_load_club_results(spark, source))


def division_standings(spark: SparkSession, source: str) -> DataFrame:
    """Rank clubs within each season and division, inferring divisions from the fixtures."""
    return clubs.division_standings(
        _load_club_results(spark, source), read_table(spark, source, "fixture")
    )


def season_projection(
    spark: SparkSession, source: str, runs: int = divisions.NUM_SIMULATIONS
) -> DataFrame:
    """Estimate each club's probability of finishing first and last in its division in the latest season."""
    fixture = read_table(spark, source, "fixture")
    played_matches = materialize(match_results(spark, source))
    standings = clubs.division_standings(
        results.unpivot_club_results(played_matches), fixture
    )
    return divisions.project_season(standings, fixture, played_matches, runs)


def club_form(
    spark: SparkSession, source: str, form_games: int = clubs.FORM_GAMES
) -> DataFrame:
    """Compute cumulative season points, recent form and rest days for each club and game."""
    return clubs.club_form(_load_club_results(spark, source), form_games)


def unbeaten_runs(spark: SparkSession, source: str) -> DataFrame:
    """Find each club's longest unbeaten run across seasons."""
    return clubs.unbeaten_runs(_load_club_results(spark, source))


def head_to_head(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate the head-to-head record of each pair of clubs."""
    return clubs.head_to_head(_load_club_results(spark, source))


def expected_points(spark: SparkSession, source: str) -> DataFrame:
    """Compare each club's actual points with its xG-based expected points per season."""
    tables = read_tables(spark, source, "player_stat", "club_member")
    return goals.expected_points(match_results(spark, source), **tables)


def comebacks(spark: SparkSession, source: str) -> DataFrame:
    """Find the games in which a club fell behind and still won or drew."""
    return goals.comebacks(match_results(spark, source), _goals(spark, source))


def goal_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Count goals by every combination of method, body part and half."""
    return goals.goal_breakdown(_goals(spark, source))


def scorer_assister_pairs(
    spark: SparkSession, source: str, k: int = goals.TOP_N_PAIRS
) -> DataFrame:
    """Find each club's most frequent assister-scorer pairs."""
    return goals.scorer_assister_pairs(
        _goals(spark, source), read_table(spark, source, "club_member"), k
    )


def appearance_mart(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write a denormalized table with one row per appearance, including the player, their club at the time and the result.

    Overwrites ``<target>/appearance_mart`` with all measures and flags, partitioned by season. Only the main
    columns are returned.
    """
    written = write_output(
        _load_appearance_mart(spark, source),
        f"{resolve_output_folder(spark, target)}/appearance_mart",
        "season",
    )
    return written.select(*mart.CONTEXT_COLUMNS, "minutes", "goals", "xg")


def player_season_rates(
    spark: SparkSession, source: str, min_minutes: int = MIN_MINUTES
) -> DataFrame:
    """Compute per-90 rates and xG percentile by position for each season in which a player reached ``min_minutes``."""
    tables = read_tables(spark, source, "player_stat", "fixture", "player")
    return players.season_rates(**tables, min_minutes=min_minutes)


def player_rolling_form(
    spark: SparkSession, source: str, days: int = players.FORM_DAYS
) -> DataFrame:
    """Compute each player's rolling playing time and scoring totals as of every appearance."""
    return players.rolling_form(
        **read_tables(spark, source, "player_stat", "fixture"), days=days
    )


def starting_partnerships(
    spark: SparkSession, source: str, min_starts: int = players.MIN_STARTS
) -> DataFrame:
    """Aggregate each club's results for pairs of players who started together."""
    tables = read_tables(spark, source, "player_stat", "club_member")
    return players.starting_partnerships(
        _load_club_results(spark, source), **tables, min_starts=min_starts
    )


def approx_active_players(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct active players by nationality, per season and overall. Row counts include duplicates."""
    return players.active_players(
        **read_tables(spark, source, "player_stat", "fixture", "club_member")
    )


def approx_stat_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of single-match stats per position, without deduplicating rows."""
    return players.stat_quantiles(**read_tables(spark, source, "player_stat", "player"))


def similar_players(
    spark: SparkSession,
    source: str,
    k: int = players.TOP_N_SIMILAR_PLAYERS,
    min_minutes: int = MIN_MINUTES,
) -> DataFrame:
    """Find each regular player's nearest neighbours by playing style, for scouting. Rows are not deduplicated."""
    profiles = build_style_profiles(
        **read_tables(spark, source, "player_stat", "player"), min_minutes=min_minutes
    )
    return players.similar_players(profiles, k)


def monthly_wage_bill(spark: SparkSession, source: str) -> DataFrame:
    """Compute each club's past and future wage commitments and contract expiries by month."""
    return finances.monthly_wage_bill(
        **read_tables(spark, source, "contract", "club_member")
    )


def club_overview(spark: SparkSession, source: str) -> DataFrame:
    """Compare each club's assets and wages with its points in ``league_table``."""
    table_names = (
        "club",
        "venue",
        "club_member",
        "player",
        "manager",
        "contract",
        "club_stat",
    )
    return finances.club_overview(read_tables(spark, source, *table_names))


def connected_clubs(spark: SparkSession, source: str) -> DataFrame:
    """Group clubs into connected components of the fixture graph. Ratings are only comparable within a component."""
    return ratings.connected_clubs(read_table(spark, source, "fixture"))


def elo_ratings(
    spark: SparkSession, source: str, k: float = ratings.ELO_K
) -> DataFrame:
    """Compute each club's Elo rating history, updated at the end of every month."""
    return ratings.elo_ratings(match_results(spark, source), k)


def schedule_adjusted_ratings(spark: SparkSession, source: str) -> DataFrame:
    """Rate clubs by wins and losses, adjusted for strength of schedule."""
    return ratings.colley_ratings(_load_club_results(spark, source))


def assist_network_rank(
    spark: SparkSession, source: str, damping: float = ratings.PAGERANK_DAMPING
) -> DataFrame:
    """Score players by their PageRank centrality in the assist network."""
    return ratings.assist_network_rank(_goals(spark, source), damping)


def player_impact_ratings(
    spark: SparkSession, source: str, penalty: float = impact.RIDGE_PENALTY
) -> DataFrame:
    """Rate players by goal difference added per 90 minutes, controlling for teammates, opponents and home advantage."""
    return impact.impact_ratings(
        _load_appearance_mart(spark, source), match_results(spark, source), penalty
    )


def _load_appearance_mart(spark: SparkSession, source: str) -> DataFrame:
    table_names = "player_stat", "fixture", "club_member", "player", "club_stat"
    return mart.appearance_mart(**read_tables(spark, source, *table_names))


def _load_club_results(spark: SparkSession, source: str) -> DataFrame:
    return results.unpivot_club_results(match_results(spark, source))


def _goals(spark: SparkSession, source: str) -> DataFrame:
    return deduplicate_goals(read_table(spark, source, "goal"))
