"""Merge newly extracted rows into existing tables. Existing rows keep their ids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from touchline.extraction.match_reports import home_first
from touchline.operators.merge import upsert
from touchline.operators.ordering import number_rows
from touchline.schemas import FIXTURE_DEDUP_KEYS


def get_new_fixtures(
    scheduled_fixtures: DataFrame, fixture: DataFrame, first_id: int
) -> DataFrame:
    """Return the distinct scheduled fixtures with non-null keys that are not in the table, with ids from ``first_id``.

    Schedules have no match id, so a match rescheduled to another date is treated as a new fixture.
    """
    candidates = scheduled_fixtures.select(*FIXTURE_DEDUP_KEYS).dropna().distinct()
    new_fixtures = candidates.join(
        fixture.select(*FIXTURE_DEDUP_KEYS).distinct(), FIXTURE_DEDUP_KEYS, "left_anti"
    )
    return number_rows(new_fixtures, FIXTURE_DEDUP_KEYS, "match_id", first_id)


def upsert_scores(scores: DataFrame, club_stat: DataFrame, first_id: int) -> DataFrame:
    """Upsert the reported goals and possession into the club statistics, recording each row's ``action``.

    Every existing row for a reported match and club is updated, including duplicates.
    Inserted rows get ids starting at ``first_id``.
    """
    existing, inserted = upsert(
        club_stat, scores, ["match_id", "club"], ["goals_scored", "possession"]
    )
    numbered = number_rows(
        inserted, ["match_id", home_first()], "club_stat_id", first_id
    )
    return existing.unionByName(numbered.select(*existing.columns))


def union_with_new_flag(existing_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Union the existing and new rows, adding an ``is_new`` flag."""
    return existing_rows.withColumn("is_new", lit(False)).unionByName(
        new_rows.withColumn("is_new", lit(True))
    )
