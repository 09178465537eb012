"""Validate the stored tables against their declared constraints, which Parquet does not enforce."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from touchline.operators.combine import union_all
from touchline.operators.salting import build_skew_join_lookup
from touchline.plans.facts import get_latest_appearances, club_scores, deduplicate_goals
from touchline.schemas import (
    ALLOWED_VALUES,
    FOREIGN_KEYS,
    NATURAL_KEYS,
    ForeignKey,
    primary_key,
)


def find_duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the natural keys that occur in more than one row. Rows with a null key column are ignored."""

    def find_table_duplicates(table_name: str, keys: tuple[str, ...]) -> DataFrame:
        counts = (
            tables[table_name]
            .dropna(subset=keys)
            .groupBy(*keys)
            .count()
            .filter("count > 1")
        )
        return counts.withColumns(
            {"table_name": lit(table_name), "key_value": col(keys[-1]).cast("string")}
        )

    duplicates = union_all(
        find_table_duplicates(table_name, keys)
        for table_name, keys in NATURAL_KEYS.items()
    )
    return duplicates.select(
        "table_name", "match_id", "key_value", col("count").alias("row_count")
    )


def find_foreign_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per non-null foreign key value that is missing from its parent table."""

    def find_orphans(foreign_key: ForeignKey) -> DataFrame:
        children = tables[foreign_key.table].selectExpr(
            f"{primary_key(foreign_key.table)} AS row_key",
            f"{foreign_key.column} AS value",
        )
        parents = tables[foreign_key.parent].selectExpr(
            f"{primary_key(foreign_key.parent)} AS value"
        )
        return (
            children.filter("value IS NOT NULL")
            .join(parents, "value", "left_anti")
            .selectExpr(
                f"'{foreign_key.table}' AS table_name",
                f"'{foreign_key.column}' AS column_name",
                "string(row_key) AS row_key",
                "string(value) AS missing_value",
            )
        )

    return union_all(map(find_orphans, FOREIGN_KEYS))


def find_invalid_goal_values(goal: DataFrame) -> DataFrame:
    """Return one row per goal and column whose non-null value does not exactly match an allowed value."""
    invalid_value_cols = (
        when(~col(name).isin(*allowed), col(name)).alias(name)
        for name, allowed in ALLOWED_VALUES.items()
    )
    unpivoted = goal.select("goal_id", *invalid_value_cols).unpivot(
        "goal_id", list(ALLOWED_VALUES), "column_name", "bad_value"
    )
    return unpivoted.filter("bad_value IS NOT NULL")


def find_constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per value that violates a foreign key, allowed-values or unique-stadium constraint."""
    clubs_per_stadium = build_skew_join_lookup(
        tables["club"].dropna(subset=["stadium"]),
        ["stadium"],
        count("*").alias("clubs"),
    )
    clubs_sharing_stadium = tables["club"].join(
        clubs_per_stadium.filter("clubs > 1"), "stadium"
    )
    violations = [
        find_foreign_key_violations(tables).selectExpr(
            "'orphan'", "table_name", "column_name", "row_key", "missing_value"
        ),
        find_invalid_goal_values(tables["goal"]).selectExpr(
            "'not_allowed'", "'goal'", "column_name", "string(goal_id)", "bad_value"
        ),
        clubs_sharing_stadium.selectExpr(
            "'not_unique'", "'club'", "'stadium'", "name", "stadium"
        ),
    ]
    return union_all(
        df.toDF("rule", "table_name", "column_name", "row_key", "value")
        for df in violations
    )


def find_scoreline_mismatches(
    club_stat: DataFrame,
    goal: DataFrame,
    player_stat: DataFrame,
    club_member: DataFrame,
) -> DataFrame:
    """Return the scores that differ from the goal row count or from the total goals of the club's current members.

    The fact tables are deduplicated first. Own goals, transfers and matches without detail rows all cause mismatches.
    """
    join_keys = ["match_id", "club"]
    goal_counts = (
        deduplicate_goals(goal).groupBy(*join_keys).agg(count("*").alias("goal_count"))
    )
    player_goal_totals = (
        get_latest_appearances(player_stat, "goals")
        .filter("goals <> 0")
        .join(club_member, "member_id")
        .groupBy(*join_keys)
        .agg(F.sum("goals").alias("player_goals"))
    )
    return (
        club_scores(club_stat)
        .join(goal_counts, join_keys, "left")
        .join(player_goal_totals, join_keys, "left")
        .select(
            *join_keys,
            "goals_scored",
            *(zeroifnull(name).alias(name) for name in ("goal_count", "player_goals")),
        )
        .filter("goals_scored <> goal_count OR goals_scored <> player_goals")
    )
