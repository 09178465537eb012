"""Live league table and player totals, using the highest-ID row per natural key regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, zeroifnull
from pyspark.sql.types import StructType

from touchline.plans.standings import aggregate_registered_club_records, score_margins
from touchline.schemas import (
    COUNT,
    ID,
    NATURAL_KEYS,
    TABLES,
    TEXT,
    TOTAL,
    primary_key,
    build_schema,
)
from touchline.sources.tables import read_table
from touchline.sources.versioned import VersionedTable
from touchline.streaming.tables import IncrementalTotals, RetentionManager, UpsertTable

_PLAYER_MEASURES = {"minutes": COUNT, "goals": COUNT, "assists": COUNT, "xg": TOTAL}
_LEAGUE_RECORD_MEASURES = dict.fromkeys(
    ("games_played", "wins", "draws", "losses", "points", "goal_difference"), COUNT
)

# Read schemas for incoming club_stat and player_stat rows: primary key, natural key and measures.
SCORE_SCHEMA = StructType(
    [
        TABLES["club_stat"][name]
        for name in ("club_stat_id", "match_id", "club", "goals_scored")
    ]
)
APPEARANCE_SCHEMA = StructType(
    [
        TABLES["player_stat"][name]
        for name in ("stat_id", "match_id", "member_id", *_PLAYER_MEASURES)
    ]
)


def league_table(spark: SparkSession, target: str) -> VersionedTable:
    """Return the published league table. Each batch writes a new version."""
    return VersionedTable(
        spark,
        f"{target}/live_league_table",
        build_schema(club_name=TEXT, **_LEAGUE_RECORD_MEASURES),
    )


def get_player_totals_table(spark: SparkSession, target: str) -> VersionedTable:
    """Return the published player totals table. Each batch writes a new version."""
    schema = build_schema(
        member_id=ID, name=TEXT, position=TEXT, appearances=COUNT, **_PLAYER_MEASURES
    )
    return VersionedTable(spark, f"{target}/live_player_totals", schema)


def update_league_table(
    source: str,
    target: str,
    retention: RetentionManager,
    club_stat: DataFrame,
    batch_id: int,
) -> None:
    """Update the league table from a batch of ``club_stat`` rows. A match counts once both clubs' rows have arrived."""
    spark = club_stat.sparkSession
    margin_totals = IncrementalTotals(
        rows=_get_upsert_table(spark, target, "club_stat", SCORE_SCHEMA, retention),
        scope=["match_id"],
        contribution=score_margins,
        totals=VersionedTable(
            spark,
            f"{target}/state/club_margins",
            build_schema(club=TEXT, margin=COUNT, games=COUNT),
        ),
        keys=["club", "margin"],
    )
    standings_df = aggregate_registered_club_records(
        margin_totals.update(club_stat, batch_id), read_table(spark, source, "club")
    )
    retention.replace(league_table(spark, target), standings_df, batch_id + 1)


def update_player_totals(
    source: str,
    target: str,
    retention: RetentionManager,
    player_stat: DataFrame,
    batch_id: int,
) -> None:
    """Update player totals from a batch. State covers all member IDs, so late-registered players get full totals."""
    spark = player_stat.sparkSession
    schema = build_schema(member_id=ID, appearances=COUNT, **_PLAYER_MEASURES)
    member_totals = IncrementalTotals(
        rows=_get_upsert_table(
            spark, target, "player_stat", APPEARANCE_SCHEMA, retention
        ),
        scope=NATURAL_KEYS["player_stat"],
        contribution=_select_appearance_measures,
        totals=VersionedTable(spark, f"{target}/state/member_sums", schema),
        keys=["member_id"],
    )
    players_df = read_table(spark, source, "club_member").join(
        read_table(spark, source, "player"), "member_id"
    )
    player_totals_df = member_totals.update(player_stat, batch_id).join(
        players_df, "member_id"
    )
    retention.replace(
        get_player_totals_table(spark, target), player_totals_df, batch_id + 1
    )


def _get_upsert_table(
    spark: SparkSession,
    target: str,
    table_name: str,
    schema: StructType,
    retention: RetentionManager,
) -> UpsertTable:
    log_table = VersionedTable(spark, f"{target}/state/{table_name}", schema)
    return UpsertTable(
        log_table,
        NATURAL_KEYS[table_name],
        [primary_key(table_name)],
        retention=retention,
    )


def _select_appearance_measures(rows: DataFrame) -> DataFrame:
    measures = (zeroifnull(name).alias(name) for name in _PLAYER_MEASURES)
    return rows.select("member_id", lit(1).alias("appearances"), *measures)
