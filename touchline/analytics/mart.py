"""Denormalized data mart with one row per appearance, which analysts can query without joins."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    monotonically_increasing_id,
    row_number,
    when,
)

from touchline.functions.football import season
from touchline.operators.combine import rebind_to_session, union_all
from touchline.operators.salting import build_skew_join_lookup
from touchline.plans.results import match_results, get_scheduled_matches
from touchline.schemas import TABLES
from touchline.session import create_memory_bounded_session
from touchline.workspace import materialize

CONTEXT_COLUMNS = "match_id member_id season date name position club opponent at_home goals_for goals_against".split()
# Rename the goalkeeper's goals_against to avoid colliding with the club-level column.
COLUMN_RENAMES = {"goals_against": "keeper_goals_against"}
MEASURE_COLUMNS = [
    COLUMN_RENAMES.get(name, name) for name in TABLES["player_stat"].names[3:]
]
# Members above this row count are hot keys. Only the top MAX_HOT_KEYS are collected; any other has under 0.1% of rows.
HOT_KEY_ROW_THRESHOLD = 8192
MAX_HOT_KEYS = 1000

_JOIN_KEYS = ["match_id", "member_id"]
# Let data partitioned by match_id join on (match_id, member_id) without another shuffle.
_SPARK_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def appearance_mart(
    player_stat: DataFrame,
    fixture: DataFrame,
    club_member: DataFrame,
    player: DataFrame,
    club_stat: DataFrame,
) -> DataFrame:
    """Build one row per appearance in a scheduled match, enriched with the player, their club and the result.

    ``club_member`` only stores the current club, so the club at match time is inferred as whichever of the two occurs
    in more of the member's matches that season, with the registered club as the tie-breaker. The club is null if the
    tie cannot be broken, and always for members without a registered club.

    The inference uses only id columns and shares its shuffle by member with the name lookup. The measure columns are
    shuffled once, by match.
    """
    spark = create_memory_bounded_session(player_stat.sparkSession, _SPARK_CONF)
    # Halve the partition size because the counting tasks hold each appearance twice, once per club.
    partition_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(_PARTITION_SIZE_CONF)
        )
    )
    spark.conf.set(_PARTITION_SIZE_CONF, max(partition_bytes // 2, 1))
    stats = rebind_to_session(spark, player_stat).dropna(subset=_JOIN_KEYS)
    scores = match_results(fixture, club_stat).select(
        "match_id", "home_goals", "away_goals"
    )
    matches = get_scheduled_matches(fixture).withColumn("season", season(col("date")))
    matches = materialize(matches.join(scores, "match_id", "left"))
    members = club_member.selectExpr("member_id", "name", "club AS registered")
    members = materialize(
        members.join(player.select("member_id", "position"), "member_id", "full")
    )

    appearance_keys = stats.select(*_JOIN_KEYS)
    appearances = _with_team_ids(appearance_keys, matches)
    is_hot = col("member_id").isin(_find_hot_member_ids(appearance_keys))
    # One shuffle by member serves both the windows and the join. Hot members shuffle on finer keys to avoid skew.
    splits = appearances.filter(~is_hot).repartition("member_id"), appearances.filter(
        is_hot
    )
    member_context = union_all(
        _infer_home_flag(split).join(members, "member_id", "left") for split in splits
    )
    member_context = member_context.selectExpr(
        *_JOIN_KEYS,
        "name",
        "position",
        "if(registered IS NULL, NULL, at_home) AS at_home",
        "if(at_home IS NULL, registered, NULL) AS tie_break",
    )
    dedup_window = Window.partitionBy(*_JOIN_KEYS).orderBy(desc("stat_id"))
    mart = stats.withColumnsRenamed(COLUMN_RENAMES).repartition("match_id")
    mart = mart.withColumn("load", row_number().over(dedup_window)).filter("load = 1")
    mart = mart.join(member_context.repartition("match_id"), _JOIN_KEYS).join(
        matches, "match_id"
    )
    at_home = expr(
        "coalesce(at_home, if(tie_break IN (home_club, away_club), tie_break = home_club, NULL))"
    )
    source_cols = {
        "club": ("home_club", "away_club"),
        "opponent": ("away_club", "home_club"),
        "goals_for": ("home_goals", "away_goals"),
        "goals_against": ("away_goals", "home_goals"),
    }
    side_cols = {
        name: when(at_home, col(home)).when(~at_home, col(away))
        for name, (home, away) in source_cols.items()
    }
    return mart.withColumns({"at_home": at_home, **side_cols}).select(
        *CONTEXT_COLUMNS, *MEASURE_COLUMNS
    )


def _find_hot_member_ids(appearance_keys: DataFrame) -> list[int]:
    """Return member ids with far more rows than any real career, such as a placeholder id for unknown players."""
    hot_keys = build_skew_join_lookup(
        appearance_keys, ["member_id"], count("*").alias("size")
    ).filter(col("size") > HOT_KEY_ROW_THRESHOLD)
    return [row.member_id for row in hot_keys.orderBy(desc("size")).take(MAX_HOT_KEYS)]


def _with_team_ids(appearance_keys: DataFrame, matches: DataFrame) -> DataFrame:
    """Add surrogate keys for the ``home`` and ``away`` teams to distinct appearances. A team is a (season, club) pair."""
    teams = matches.selectExpr(
        "season", "explode(array(home_club, away_club)) AS club"
    ).distinct()
    teams = materialize(teams.withColumn("team", monotonically_increasing_id()))
    for side in "home", "away":
        matches = matches.join(
            teams.toDF("season", f"{side}_club", side), ["season", f"{side}_club"]
        )
    return (
        appearance_keys.repartition("match_id")
        .distinct()
        .join(matches.select("match_id", "home", "away"), "match_id")
    )


def _infer_home_flag(appearances: DataFrame) -> DataFrame:
    """Infer ``at_home``: whether the home club occurs in more of the member's matches that season, or null on a tie."""
    sides = appearances.withColumn("team", explode(array("home", "away")))
    sides = sides.withColumn(
        "matches", count("*").over(Window.partitionBy("member_id", "team"))
    )
    # Put member_id first so that the output is already sorted for the downstream join on it.
    appearance_window = Window.partitionBy("member_id", "match_id", "home", "away")
    sides = sides.withColumn(
        "home_lead",
        expr("sum(if(team = home, matches, -matches))").over(appearance_window),
    )
    return sides.filter("team = home").selectExpr(
        *_JOIN_KEYS, "nullif(home_lead, 0) > 0 AS at_home"
    )
