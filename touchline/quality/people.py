"""Consistency checks on the member registry: duplicates, and mismatches with lineups or fixtures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    expr,
    min_by,
    struct,
)

from touchline.functions.names import normalize_name
from touchline.operators.latest import earliest_per_key
from touchline.operators.salting import add_group_stats
from touchline.operators.spelling import find_fuzzy_matches
from touchline.workspace import materialize

MAX_EDIT_DISTANCE = 2


def duplicate_members(club_member: DataFrame) -> DataFrame:
    """Return members that share a normalized name and date of birth, with the lowest ID in each duplicate group."""
    complete_members = club_member.dropna(subset=["name", "date_of_birth"])
    normalized = materialize(
        complete_members.select(
            "member_id",
            "name",
            "date_of_birth",
            normalize_name(col("name")).alias("folded"),
        )
    )
    grouped = add_group_stats(
        normalized.filter("folded <> ''"),
        ["folded", "date_of_birth"],
        "member_id",
        "person",
    )
    return grouped.filter("person.size > 1").selectExpr(
        "member_id", "name", "person.lowest AS main_id", "person.size AS group_size"
    )


def suggest_name_matches(
    lineups: DataFrame, club_member: DataFrame, max_edits: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Fuzzy-match each unmatched lineup name to the member of the same club with the closest normalized name.

    Ties are broken by lowest ID. ``member_id`` and ``distance`` are null if no member is within ``max_edits``.
    """
    unmatched = lineups.filter(
        "member_id IS NULL AND club IS NOT NULL AND player_name <> ''"
    )
    names = unmatched.groupBy("club", "player_name").agg(
        count_distinct("match_id").alias("matches")
    )
    names = materialize(names.withColumn("text", normalize_name(col("player_name"))))
    member_names = (
        club_member.withColumn("spelling", normalize_name(col("name")))
        .groupBy("club", "spelling")
        .agg(F.min("member_id").alias("member_id"))
    )
    candidates = find_fuzzy_matches(
        names.select("club", "text").distinct(), member_names, ["club"], max_edits
    )
    best_matches = earliest_per_key(
        candidates, ["club", "text"], ["distance", "member_id"]
    )
    suggestions = names.join(best_matches, ["club", "text"], "left")
    return suggestions.select("club", "player_name", "matches", "member_id", "distance")


def former_clubs(
    player_stat: DataFrame, club_member: DataFrame, fixture: DataFrame
) -> DataFrame:
    """Infer former clubs for members who played in matches not involving their registered club.

    The registry stores only the current club, so transfers show up as these mismatches. The likely club is the one
    that appears most often in those matches, with ties broken alphabetically.
    """
    mismatched_appearances = (
        player_stat.select("member_id", "match_id")
        .distinct()
        .join(club_member.select("member_id", "club"), "member_id")
        .join(fixture.filter("home_club <> away_club"), "match_id")
        .filter("club <> home_club AND club <> away_club")
    )
    candidate_clubs = (
        mismatched_appearances.withColumn(
            "candidate", explode(array("home_club", "away_club"))
        )
        .groupBy("member_id", "club", "candidate")
        .agg(
            count("*").alias("matches"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    return candidate_clubs.groupBy("member_id", "club").agg(
        # Halve the sum because each match was counted once for each of its two clubs.
        expr("sum(matches) div 2").alias("foreign_matches"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        min_by("candidate", struct(-col("matches"), "candidate")).alias("likely_club"),
    )
