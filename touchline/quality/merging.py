"""Merge duplicate member records into a single member."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count

from touchline.operators.latest import earliest_per_key
from touchline.schemas import FOREIGN_KEYS, primary_key

# Member id columns per table. The parent table, club_member, must come last.
MEMBER_ID_COLUMNS = {
    table_name: [
        foreign_key.column
        for foreign_key in FOREIGN_KEYS
        if (foreign_key.table, foreign_key.parent) == (table_name, "club_member")
    ]
    or ["member_id"]
    for table_name in (
        "player_stat",
        "goal",
        "player",
        "manager",
        "contract",
        "club_member",
    )
}


def remap_ids(df: DataFrame, column: str, id_mapping: DataFrame) -> DataFrame:
    """Replace each id in ``column`` that matches a ``retired_id`` in ``id_mapping`` with its ``main_id``."""
    joined = df.join(
        id_mapping.selectExpr(f"retired_id AS {column}", "main_id AS _main"),
        column,
        "left",
    )
    return joined.withColumn(column, coalesce("_main", column)).select(*df.columns)


def merge_members(table_name: str, df: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Remap a table's member ids to main ids. If ``member_id`` is the primary key, keep the lowest original id's row."""
    if primary_key(table_name) == "member_id":
        with_original_id = df.withColumn("original_id", col("member_id"))
        return earliest_per_key(
            remap_ids(with_original_id, "member_id", id_mapping),
            ["member_id"],
            ["original_id"],
        ).drop("original_id")
    for column in MEMBER_ID_COLUMNS[table_name]:
        df = remap_ids(df, column, id_mapping)
    return df


def summarize_members(tables: dict[str, DataFrame], id_mapping: DataFrame) -> DataFrame:
    """Return each member's merged id count, position, wage and counts of referencing fact rows."""
    references = {
        "merged_ids": id_mapping.select("main_id"),
        "stat_rows": tables["player_stat"].select("member_id"),
        "goal_rows": tables["goal"].select("scorer_id"),
        "assist_rows": tables["goal"].select("assist_id"),
    }
    members = tables["club_member"].join(tables["player"], "member_id", "left")
    members = members.join(tables["contract"], "member_id", "left")
    for count_col, ids in references.items():
        counts = (
            ids.toDF("member_id").groupBy("member_id").agg(count("*").alias(count_col))
        )
        members = members.join(counts, "member_id", "left").fillna({count_col: 0})
    merged_ids_col, *fact_count_cols = references
    return members.select(
        "member_id",
        "name",
        "club",
        merged_ids_col,
        "position",
        "weekly_wage_pounds",
        *fact_count_cols,
    )
