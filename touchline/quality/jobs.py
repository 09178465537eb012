"""Entry points that validate or repair the stored tables in the league folder ``source``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from touchline.extraction.jobs import read_fielded_players
from touchline.operators.combine import create_small_dataframe, union_all
from touchline.operators.sieve import prefilter_by_keys, exclude_keys
from touchline.quality import constraints, merging, people, plausibility, repairs
from touchline.quality.repairs import DEPENDENT, ORPHAN
from touchline.schemas import FACT_TABLES, ID, NATURAL_KEYS, primary_key, build_schema
from touchline.session import create_memory_bounded_session, run_concurrently
from touchline.sources.tables import (
    read_table,
    read_tables,
    get_versioned_table,
    write_output,
)
from touchline.sources.versioned import VersionedTable
from touchline.workspace import materialize, resolve_output_folder

__all__ = [
    "check_unique_values",
    "check_foreign_keys",
    "check_goal_enums",
    "check_impossible_values",
    "duplicate_fixtures",
    "incomplete_matches",
    "scoreline_reconciliation",
    "duplicate_members",
    "unmatched_name_candidates",
    "former_clubs",
    "rerun_cleanup",
    "quarantine_orphans",
    "member_merge",
]


def check_unique_values(spark: SparkSession, source: str) -> DataFrame:
    """Find stadiums shared by multiple clubs, and clubs or players with multiple rows for one match."""
    return constraints.find_duplicate_keys(read_tables(spark, source, *NATURAL_KEYS))


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find rows that reference a missing venue, club, member or match."""
    return constraints.find_foreign_key_violations(read_tables(spark, source))


def check_goal_enums(spark: SparkSession, source: str) -> DataFrame:
    """Find goals whose body part or method is not an allowed value."""
    return constraints.find_invalid_goal_values(read_table(spark, source, "goal"))


def check_impossible_values(spark: SparkSession, source: str) -> DataFrame:
    """Find rows that match the schema but have impossible values, such as more passes completed than attempted."""
    return plausibility.find_implausible_rows(
        read_tables(spark, source, *plausibility.PLAUSIBILITY_RULES)
    )


def duplicate_fixtures(spark: SparkSession, source: str) -> DataFrame:
    """Find matches stored under multiple ids. Standings double-count a match if more than one id has a score."""
    return plausibility.duplicate_fixtures(
        **read_tables(spark, source, "fixture", "club_stat")
    )


def incomplete_matches(spark: SparkSession, source: str) -> DataFrame:
    """Find partially loaded matches and report whether the score, players or goals are missing."""
    return plausibility.incomplete_matches(**read_tables(spark, source, *FACT_TABLES))


def scoreline_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Find scores that do not reconcile with the goal table or the per-player goal counts."""
    return constraints.find_scoreline_mismatches(
        **read_tables(spark, source, "club_stat", "goal", "player_stat", "club_member")
    )


def duplicate_members(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate members whose names differ only in case, accents or whitespace."""
    return people.duplicate_members(read_table(spark, source, "club_member"))


def unmatched_name_candidates(
    spark: SparkSession, source: str, max_edits: int = people.MAX_EDIT_DISTANCE
) -> DataFrame:
    """Suggest a member for each team sheet name that has no exact match."""
    members = read_table(spark, source, "club_member")
    return people.suggest_name_matches(
        read_fielded_players(spark, source), members, max_edits
    )


def former_clubs(spark: SparkSession, source: str) -> DataFrame:
    """Find members who played in matches not involving their current club, and their club at the time."""
    return people.former_clubs(
        **read_tables(spark, source, "player_stat", "club_member", "fixture")
    )


def rerun_cleanup(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the three fact tables to ``target`` without the duplicate rows created by repeated loads.

    Among rows that differ only by id, the lowest id is kept. Returns each removed id with the id kept in its place.
    """
    spark, target = create_memory_bounded_session(spark), resolve_output_folder(
        spark, target
    )

    def deduplicate_table(table_name: str) -> DataFrame:
        df = read_table(spark, source, table_name)
        id_col = primary_key(table_name)
        duplicates = materialize(repairs.find_duplicate_rows(df, id_col))
        deduplicated_df = exclude_keys(
            df, duplicates.withColumnRenamed("removed_id", id_col), id_col
        )
        get_versioned_table(spark, target, table_name).replace(deduplicated_df)
        return duplicates.select(lit(table_name).alias("table_name"), "*")

    return union_all(
        run_concurrently(
            spark,
            [partial(deduplicate_table, table_name) for table_name in FACT_TABLES],
        )
    )


def quarantine_orphans(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the ten tables to ``target`` with referential integrity, quarantining the rows that violate it.

    Removing an orphan cascades to its dependent rows. Quarantined rows are written to
    ``<target>/quarantine/<table>`` with the columns that failed. Returns row counts per table.
    """
    spark, target = create_memory_bounded_session(spark), resolve_output_folder(
        spark, target
    )
    tables = read_tables(spark, source)
    invalid_keys = repairs.trace_orphans(tables)

    def quarantine_invalid_rows(table_name: str) -> DataFrame:
        df = tables[table_name]
        key = primary_key(table_name)
        invalid_df = prefilter_by_keys(df, invalid_keys[table_name], key).join(
            invalid_keys[table_name], key
        )
        quarantined_df = write_output(invalid_df, f"{target}/quarantine/{table_name}")
        valid_df = get_versioned_table(spark, target, table_name).replace(
            exclude_keys(df, invalid_keys[table_name], key)
        )
        return (
            quarantined_df.select("fate")
            .union(valid_df.selectExpr("'kept'"))
            .withColumn("table_name", lit(table_name))
        )

    status_dfs = run_concurrently(
        spark,
        [
            partial(quarantine_invalid_rows, table_name)
            for table_name in reversed(tables)
        ],
    )
    table_names_df = create_small_dataframe(
        spark, [(table_name,) for table_name in tables], "table_name string"
    )
    status_counts = (
        count_if(col("fate") == status).alias(f"{status}_rows")
        for status in ("kept", ORPHAN, DEPENDENT)
    )
    return (
        union_all([table_names_df, *status_dfs])
        .groupBy("table_name")
        .agg(*status_counts)
    )


def member_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the members found by ``duplicate_members`` and write the six tables with member ids to ``target``.

    ``<target>/retired_members`` maps every id ever retired to its main id. ``club_member`` is written last, so
    rerunning an interrupted merge finds the same duplicates, and every referenced id stays valid in the meantime.
    Returns a summary row per remaining member.
    """
    target = resolve_output_folder(spark, target)
    tables = read_tables(spark, source, *merging.MEMBER_ID_COLUMNS)
    duplicates = people.duplicate_members(tables["club_member"]).filter(
        "member_id <> main_id"
    )
    id_mapping = materialize(
        duplicates.selectExpr("member_id AS retired_id", "main_id")
    )
    retired_members = VersionedTable(
        spark, f"{target}/retired_members", build_schema(retired_id=ID, main_id=ID)
    )
    retired_members.replace(
        merging.remap_ids(retired_members.read(), "main_id", id_mapping)
        .unionByName(id_mapping)
        .distinct()
    )

    def merge_table(table_name: str) -> DataFrame:
        return get_versioned_table(spark, target, table_name).replace(
            merging.merge_members(table_name, tables[table_name], id_mapping)
        )

    *child_tables, parent_table = tables
    merged_dfs = [
        *run_concurrently(
            spark, [partial(merge_table, table_name) for table_name in child_tables]
        ),
        merge_table(parent_table),
    ]
    return merging.summarize_members(dict(zip(tables, merged_dfs)), id_mapping)
