"""Entry points that load saved pages into stored tables.

``source`` contains the pages and the stored tables. A table that a job modifies is copied to ``target`` on
first use and updated there. Pass the same folder for both to update in place.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from touchline.extraction import layouts, match_reports, schedules
from touchline.extraction.jobs import read_sections
from touchline.extraction.layouts import PageSection
from touchline.extraction.pages import parse_sections
from touchline.ingestion import facts, incremental, loading, merges
from touchline.ingestion.facts import FactBatch
from touchline.operators.combine import union_all
from touchline.schemas import FACT_TABLES, TABLES
from touchline.session import create_memory_bounded_session
from touchline.sources.csv_table import CsvTable
from touchline.sources.pages import read_pages
from touchline.sources.tables import find_table, read_table, working_copy
from touchline.workspace import materialize, resolve_output_folder

__all__ = [
    "match_report_ingest",
    "pages_to_fact_files",
    "ingest_player_stats",
    "ingest_goals",
    "ingest_club_stats",
    "ingest_rejects",
    "fixture_merge",
    "corrected_score_merge",
]


def match_report_ingest(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Incrementally load saved match reports into ``player_stat``, ``goal`` and ``club_stat``.

    Returns one row per fetched match with appended row counts and a status: 'bad_page' if it has no complete
    fetch, 'unknown_match' if it has no fixture, 'skipped' if there was nothing to append, 'resumed' if it was
    already partially loaded, otherwise 'loaded'. Rejected records are written to ``<target>/rejects``.
    """
    spark, target = create_memory_bounded_session(spark), resolve_output_folder(
        spark, target
    )
    return incremental.load_reports(
        spark, source, target, partial(working_copy, spark, source, target)
    ).summary


def pages_to_fact_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append rows from new reports to the three fact tables, stored as CSV folders at ``<target>/<table>.csv``.

    Each folder is seeded from the stored table, if any, and is then the source of truth for loaded matches and used
    IDs. Rejected records are written to ``<target>/rejects``. Returns per-column control totals read back from the
    files. Existing files are immutable, so their subtotals are computed in the scan that collects their matches and IDs.
    """
    spark, target = create_memory_bounded_session(spark), resolve_output_folder(
        spark, target
    )
    tables = {
        name: CsvTable(spark, f"{target}/{name}.csv", TABLES[name])
        for name in FACT_TABLES
    }

    def open_table(name: str) -> CsvTable:
        return tables[name].open(find_table(spark, source, name))

    result = incremental.load_reports(
        spark, source, target, open_table, _subtotal_aggregates
    )
    appended_counts = result.summary.agg(
        *map(F.sum, loading.ROW_COUNT_COLUMNS.values())
    ).first()
    subtotal_dfs = [
        state.subtotals.unionByName(
            loading.aggregate_by_block(
                appended_df, *_subtotal_aggregates(appended_df.schema)
            )
        )
        for state, appended_df in zip(result.held, result.appended)
    ]
    return union_all(
        _compute_control_totals(name, df, count or 0)
        for name, df, count in zip(FACT_TABLES, subtotal_dfs, appended_counts)
    )


def ingest_player_stats(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append one statistics row per player appearance for matches not yet in ``player_stat``.

    Returns the appended rows. Unmatched names are written to ``<target>/rejects``.
    """
    return _ingest_by_player(
        spark, source, target, "player_stat", layouts.STATISTICS, facts.player_stats
    )


def ingest_goals(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append goals, with scorer and assister resolved, for matches not yet in ``goal``.

    Returns the appended rows. Unknown scorers and assisters are written to ``<target>/rejects``.
    """
    return _ingest_by_player(spark, source, target, "goal", layouts.SHOTS, facts.goals)


def ingest_club_stats(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append both sides' goals and possession for matches not yet in ``club_stat``, and return the new rows."""
    table = working_copy(
        spark, source, resolve_output_folder(spark, target), "club_stat"
    )
    table_state = loading.holdings(table)
    reports_df = _get_pending_reports(
        spark, source, table_state.matches, layouts.SCOREBOARD
    )
    return loading.append_new_matches(
        facts.extract_club_stats(reports_df), table, table_state
    )


def ingest_rejects(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """List the pages to refetch and the names to register for match ingestion to be complete.

    Loads no facts and also checks matches that are already loaded. Rejects are written to ``<target>/rejects``.
    """
    fixture_df = read_table(spark, source, "fixture")
    parsed_df = materialize(read_sections(spark, source, *loading.REPORT_SECTIONS))
    reports_df = materialize(
        match_reports.with_clubs(match_reports.current_reports(parsed_df), fixture_df)
    )
    batches = loading.extract_all_facts(
        reports_df, read_table(spark, source, "club_member")
    )
    rejects_df = materialize(loading.combine_rejects(parsed_df, fixture_df, batches))
    loading.record_rejects(rejects_df, parsed_df, resolve_output_folder(spark, target))
    return rejects_df


def fixture_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append newly scheduled fixtures to ``fixture``, preserving existing IDs.

    Returns the full table, with ``is_new`` flagging the rows added by this run.
    """
    table = working_copy(spark, source, resolve_output_folder(spark, target), "fixture")
    existing_df = table.read()
    scheduled_df = schedules.extract_fixtures(
        read_sections(spark, source, layouts.FIXTURE_ROWS)
    )
    return merges.union_with_new_flag(
        existing_df,
        table.append(
            merges.get_new_fixtures(scheduled_df, existing_df, table.next_id())
        ),
    )


def corrected_score_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert goals and possession from the latest match reports into ``club_stat``.

    Returns the full table, with the ``action`` this run applied to each row.
    """
    table = working_copy(
        spark, source, resolve_output_folder(spark, target), "club_stat"
    )
    fixture_df = read_table(spark, source, "fixture").filter("home_club <> away_club")
    reports_df = match_reports.current_reports(
        read_sections(spark, source, layouts.SCOREBOARD)
    )
    scores_df = materialize(
        match_reports.club_scores(match_reports.with_clubs(reports_df, fixture_df))
    )
    merged_df = merges.upsert_scores(scores_df, table.read(), table.next_id())
    table.replace(merged_df)
    return merged_df


def _subtotal_aggregates(schema: StructType) -> list[Column]:
    """Build a block's row count and per-column non-null counts and sums. Only bigints could overflow in a block."""
    value_templates = {
        "string": "length({})",
        "boolean": "int({})",
        "bigint": "CAST({} AS decimal(19, 0))",
    }
    aggregates = ["count(*) AS records"]
    for field in schema:
        value_expr = value_templates.get(field.dataType.simpleString(), "{}").format(
            field.name
        )
        aggregates += [
            f"count({field.name}) AS filled_{field.name}",
            f"sum({value_expr}) AS total_{field.name}",
        ]
    return list(map(expr, aggregates))


def _compute_control_totals(
    table_name: str, subtotals_df: DataFrame, appended_count: int
) -> DataFrame:
    """Return each column's row count, non-null count, and sum of numeric values, true flags or string lengths."""
    column_structs = ", ".join(
        f"struct('{column}', zeroifnull(sum(records)), {appended_count}L, zeroifnull(sum(filled_{column})),"
        f" CAST(zeroifnull(sum(CAST(total_{column} AS decimal(38, 2)))) AS decimal(38, 2)))"
        for column in TABLES[table_name].names
    )
    totals_df = subtotals_df.selectExpr(
        f"array({column_structs}) AS columns"
    ).selectExpr(f"'{table_name}'", "inline(columns)")
    return totals_df.toDF(
        "table_name",
        "column_name",
        "row_count",
        "appended_rows",
        "filled_count",
        "total",
    )


def _get_pending_reports(
    spark: SparkSession,
    source: str,
    loaded_matches_df: DataFrame,
    *sections: PageSection,
) -> DataFrame:
    """Return the latest reports for known matches that are not yet loaded. No other pages are parsed."""
    fixture_df = read_table(spark, source, "fixture")
    pages_df = read_pages(spark, source).join(
        loading.exclude_loaded_matches(fixture_df, loaded_matches_df),
        "match_id",
        "left_semi",
    )
    reports_df = match_reports.current_reports(parse_sections(pages_df, *sections))
    return materialize(match_reports.with_clubs(reports_df, fixture_df))


def _ingest_by_player(
    spark: SparkSession,
    source: str,
    target: str | None,
    table_name: str,
    section: PageSection,
    extract_facts: Callable[[DataFrame, DataFrame], FactBatch],
) -> DataFrame:
    target = resolve_output_folder(spark, target)
    table = working_copy(spark, source, target, table_name)
    table_state = loading.holdings(table)
    reports_df = _get_pending_reports(
        spark, source, table_state.matches, layouts.TEAM_SHEETS, section
    )
    fielded_df = materialize(
        match_reports.fielded_players(
            reports_df, read_table(spark, source, "club_member")
        )
    )
    batch = extract_facts(reports_df, fielded_df)
    # Write rejects first: once the matches are in the table, later runs skip their pages.
    loading.record_rejects(batch.rejects.distinct(), reports_df, target)
    return loading.append_new_matches(batch, table, table_state)
