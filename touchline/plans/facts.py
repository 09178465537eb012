"""Deduplicated fact tables. Ids follow load order, so the row with the highest id is the latest."""

from pyspark.sql import DataFrame

from touchline.operators.latest import latest_per_key
from touchline.schemas import GOAL_DEDUP_KEYS, NATURAL_KEYS, primary_key


def get_latest_appearances(player_stat: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the latest row for each match and member."""
    return _deduplicate_by_load_order(player_stat, "player_stat", columns)


def club_scores(club_stat: DataFrame) -> DataFrame:
    """Return the goals and possession of the latest row for each match and club."""
    return _deduplicate_by_load_order(
        club_stat, "club_stat", ("goals_scored", "possession")
    )


def deduplicate_goals(goal: DataFrame) -> DataFrame:
    """Return the latest row for each goal."""
    return latest_per_key(goal, GOAL_DEDUP_KEYS, ["goal_id"])


def _deduplicate_by_load_order(
    df: DataFrame, table_name: str, columns: tuple[str, ...]
) -> DataFrame:
    keys = NATURAL_KEYS[table_name]
    id_col = primary_key(table_name)
    return latest_per_key(
        df.select(*keys, id_col, *columns).dropna(subset=keys), keys, [id_col]
    ).drop(id_col)
