"""Streaming ingestion of match reports. Each match is loaded from its first complete page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, min_by, zeroifnull

from touchline.extraction.match_reports import with_clubs
from touchline.extraction.pages import parse_sections
from touchline.ingestion import loading
from touchline.ingestion.facts import FactBatch
from touchline.operators.latest import earliest_per_key
from touchline.operators.salting import build_skew_join_lookup
from touchline.schemas import FACT_TABLES
from touchline.session import run_concurrently
from touchline.sources.tables import (
    read_table,
    repartition_for_parsing,
    get_versioned_table,
    working_copy,
)
from touchline.streaming.tables import build_match_range_filter
from touchline.workspace import materialize


def parse_batch(pages: DataFrame) -> DataFrame:
    """Parse the match reports in ``pages``, extracting the sections required by the fact tables."""
    return parse_sections(
        repartition_for_parsing(pages, "page_id"), *loading.REPORT_SECTIONS
    )


def ingest_batch(source: str, target: str, parsed: DataFrame) -> None:
    """Append new matches from the materialized output of :func:`parse_batch` to the fact tables in ``target``.

    Every match has rows in ``club_stat``, which is written last and serves as the commit marker. A later page for
    a goalless match therefore adds no goals, and a retried batch completes the writes that had not finished.
    """
    spark = parsed.sparkSession
    match_range_filter = build_match_range_filter(parsed)
    fixture_df = read_table(spark, source, "fixture").filter(match_range_filter)
    tables = {name: working_copy(spark, target, target, name) for name in FACT_TABLES}
    existing_dfs = {
        name: table.read().filter(match_range_filter) for name, table in tables.items()
    }
    first_pages_df = earliest_per_key(
        parsed.filter("complete"), ["match_id"], ["page_id"]
    )
    loaded_matches_df = build_skew_join_lookup(
        existing_dfs["club_stat"], ["match_id"]
    ).withColumn("loaded", lit(True))
    reports_df = materialize(
        with_clubs(first_pages_df, fixture_df).join(
            loaded_matches_df, "match_id", "left"
        )
    )
    new_reports_df = reports_df.filter("loaded IS NULL")
    # New reports have no rows in club_stat, so there is nothing to deduplicate against.
    existing_dfs["club_stat"] = existing_dfs["club_stat"].limit(0)
    player_facts, goal_facts, club_facts = fact_batches = loading.extract_all_facts(
        new_reports_df, read_table(spark, source, "club_member")
    )

    def build_rows_to_append(facts: FactBatch) -> DataFrame | None:
        return loading.build_new_rows(
            facts, existing_dfs[facts.table], tables[facts.table].next_id()
        )

    def append_rows(table_name: str, df: DataFrame | None) -> None:
        """Append ``df``. Skip empty writes, except for the first version, which readers need to find the table."""
        if df is not None or not tables[table_name].version():
            tables[table_name].append(existing_dfs[table_name] if df is None else df)

    *_, new_club_stats_df = run_concurrently(
        spark,
        [
            lambda: append_rows("player_stat", build_rows_to_append(player_facts)),
            lambda: append_rows("goal", build_rows_to_append(goal_facts)),
            lambda: loading.record_rejects(
                loading.combine_rejects(parsed, reports_df, fact_batches),
                parsed,
                target,
            ),
            lambda: build_rows_to_append(club_facts),
        ],
    )
    append_rows("club_stat", new_club_stats_df)


def read_loaded_matches(spark: SparkSession, target: str) -> DataFrame:
    """Return each loaded match with its row count per fact table, total player touches and score."""
    fact_dfs = {
        name: get_versioned_table(spark, target, name).read() for name in FACT_TABLES
    }
    # The home row has a lower ID than the away row. Club names cannot distinguish them, as they may be null or equal.
    summary_df = loading.count_rows_per_match(
        fact_dfs,
        zeroifnull(F.sum("touches")).alias("touches"),
        min_by("goals_scored", "club_stat_id").alias("home_goals"),
        max_by("goals_scored", "club_stat_id").alias("away_goals"),
    )
    return summary_df.filter("match_id IS NOT NULL AND club_rows > 0")
