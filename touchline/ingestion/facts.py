"""Transform match reports into rows for the three fact tables, plus rejects that explain dropped data."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from touchline.extraction import match_reports
from touchline.extraction.layouts import FAMILY_MEASURES
from touchline.extraction.match_reports import PLAYER_KEY
from touchline.functions.values import parse_value
from touchline.operators.combine import union_all
from touchline.schemas import ID, MEASURES, TEXT, build_schema
from touchline.workspace import materialize

REJECTS_SCHEMA = build_schema(
    page_id=ID, reason=TEXT, side=TEXT, player_name=TEXT, match_id=ID
)


@dataclass(frozen=True)
class FactBatch:
    """Rows for ``table`` before ID assignment. ``place`` orders them within a match and side.

    Player ``measures`` are stored separately, so that ID assignment only has to sort narrow rows.
    """

    table: str
    rows: DataFrame
    rejects: DataFrame | None = None
    measures: DataFrame | None = None


def player_stats(reports: DataFrame, fielded: DataFrame) -> FactBatch:
    """Extract one row per registered player who played, along with their measures (``STATISTICS``).

    Each measure comes from the player's last row in its family, and is null if that row is missing or the
    cell cannot be parsed. Players who are not club members and unmatched statistics rows are rejected.
    """
    stats_df = match_reports.statistics_rows(reports)
    pivoted_df = stats_df.groupBy(*PLAYER_KEY).agg(
        *(
            expr(f"max_by(texts, if(family = '{family}', place, NULL)) AS {family}")
            for family in FAMILY_MEASURES
        )
    )
    measure_columns = {
        measure: parse_value(f"{family}[{index}]", MEASURES[measure])
        for family, names in FAMILY_MEASURES.items()
        for index, measure in enumerate(names)
    }
    measures_df = pivoted_df.withColumns(measure_columns).drop(*FAMILY_MEASURES)
    return FactBatch(
        "player_stat",
        _filter_matched_members(fielded),
        _find_player_rejects(fielded, stats_df),
        measures_df,
    )


def goals(reports: DataFrame, fielded: DataFrame) -> FactBatch:
    """Extract one row per goal by a registered player of the scoring side (``SHOTS``).

    All other goals, including own goals, are rejected. An unknown assister also produces a reject, but the
    goal is kept. Name resolution is materialized once and reused for the rows and the rejects.
    """
    members_df = _filter_matched_members(fielded)
    scorers_df = members_df.selectExpr(*PLAYER_KEY, "member_id AS scorer_id", "club")
    assisters_df = members_df.selectExpr(
        "match_id", "side", "player_name AS assister_name", "member_id AS assist_id"
    )
    goals_df = match_reports.shots(reports, "page_id").filter(col("outcome") == "Goal")
    resolved_df = goals_df.join(scorers_df, PLAYER_KEY, "left").join(
        assisters_df, ["match_id", "side", "assister_name"], "left"
    )
    resolved_df = materialize(resolved_df)
    has_scorer = isnotnull("scorer_id")
    reason = when(~has_scorer, "unknown_scorer").when(
        isnull("assist_id"), "unknown_assister"
    )
    rejected_name = when(has_scorer, col("assister_name")).otherwise(col("player_name"))
    rejects_df = _select_rejects(
        resolved_df.withColumn("player_name", rejected_name), reason
    )
    return FactBatch(
        "goal",
        resolved_df.filter(has_scorer).withColumnRenamed("shot_no", "place"),
        rejects_df,
    )


def extract_club_stats(reports: DataFrame) -> FactBatch:
    """Extract one home row and one away row per report (``SCOREBOARD``)."""
    return FactBatch(
        "club_stat", match_reports.club_scores(reports).withColumn("place", lit(1))
    )


def find_page_rejects(parsed_df: DataFrame, fixture_df: DataFrame) -> DataFrame:
    """Return rejects for report fetches that are incomplete or have no matching fixture."""
    known_matches_df = fixture_df.select("match_id", lit(True).alias("known"))
    reason = when(col("complete"), "unknown_match").otherwise("incomplete_page")
    null_string = lit(None).cast(TEXT)
    rejected_df = parsed_df.join(known_matches_df, "match_id", "left").filter(
        "NOT complete OR known IS NULL"
    )
    return rejected_df.withColumns(
        {"reason": reason, "side": null_string, "player_name": null_string}
    ).select(*REJECTS_SCHEMA.names)


def _filter_matched_members(fielded: DataFrame) -> DataFrame:
    return fielded.filter(isnotnull("member_id"))


def _find_player_rejects(fielded: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Return rejects for names that match no club member, one per source (team sheets, statistics tables)."""
    group_keys = ["page_id", *PLAYER_KEY]
    team_sheet_df = fielded.selectExpr(*group_keys, "member_id IS NOT NULL AS member")
    occurrences_df = union_all(
        [team_sheet_df, stats_df.selectExpr(*group_keys, "true AS measured")]
    )
    reasons = array(
        when(expr("count_if(NOT member) > 0"), "unknown_member"),
        when(
            expr("count_if(measured) > 0 AND count_if(member) = 0"),
            "unmatched_stat_row",
        ),
    )
    return _select_rejects(
        occurrences_df.groupBy(*group_keys).agg(reasons.alias("reasons")),
        explode("reasons"),
    )


def _select_rejects(df: DataFrame, reason: Column) -> DataFrame:
    return (
        df.withColumn("reason", reason)
        .filter("reason IS NOT NULL AND player_name <> ''")
        .select(*REJECTS_SCHEMA.names)
    )
