"""Incremental loading of match reports, with cost proportional to new pages rather than the full history.

A ledger records every processed fetch and the ``basis`` of each page's last extraction: a hash of its fixture's
clubs, their squads, and which tables contain the match. A page is reparsed only if it is the latest page for its
match and that hash has changed, because only then could it produce different rows or rejects.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType, TimestampType

from touchline.extraction import match_reports
from touchline.extraction.layouts import REPORT
from touchline.extraction.pages import parse_sections
from touchline.ingestion import loading
from touchline.ingestion.facts import FactBatch
from touchline.ingestion.loading import ROW_COUNT_COLUMNS, FactTable, FactTableState
from touchline.operators.combine import union_all
from touchline.schemas import FACT_TABLES, FLAG, ID, TEXT, build_schema
from touchline.session import run_concurrently
from touchline.sources.pages import read_pages
from touchline.sources.tables import read_table
from touchline.sources.versioned import VersionedTable
from touchline.workspace import materialize

LEDGER_SCHEMA = build_schema(
    page_id=ID,
    kind=TEXT,
    match_id=ID,
    fetched_at=TimestampType(),
    complete=FLAG,
    basis=ID,
)
_FETCH_COLUMNS = LEDGER_SCHEMA.names[:-1]


class LoadResult(NamedTuple):
    """Status and row counts per fetched match, plus each fact table's prior state (``held``) and ``appended`` rows."""

    summary: DataFrame
    held: list[FactTableState]
    appended: list[DataFrame]


def open_ledger_table(spark: SparkSession, target: str) -> VersionedTable:
    """Open the ledger of report fetches already processed for ``target``."""
    return VersionedTable(spark, f"{target}/state/report_pages", LEDGER_SCHEMA)


def load_reports(
    spark: SparkSession,
    source: str,
    target: str,
    open_table: Callable[[str], FactTable],
    subtotals: Callable[[StructType], Sequence[Column]] = lambda schema: (),
) -> LoadResult:
    """Append missing matches to the fact tables and record rejects. ``subtotals`` are computed over existing rows.

    The ledger is written last, so the same pages are reprocessed after an interrupted load.
    """
    fixture = read_table(spark, source, "fixture")
    members_df = read_table(spark, source, "club_member")
    pages_df = read_pages(spark, source).filter(col("kind") == REPORT)
    ledger = open_ledger_table(spark, target)
    seen_fetches_df = ledger.read().filter("basis IS NULL")
    extractions_df = ledger.read().filter("basis IS NOT NULL")

    def open_tables() -> tuple[list[FactTable], list[FactTableState], DataFrame]:
        fact_tables = run_concurrently(
            spark, [partial(open_table, name) for name in FACT_TABLES]
        )
        states = run_concurrently(
            spark,
            [
                partial(loading.holdings, table, subtotals(table.schema))
                for table in fact_tables
            ],
        )
        return (
            fact_tables,
            states,
            materialize(
                _compute_match_states(
                    fixture, members_df, [state.matches for state in states]
                )
            ),
        )

    def extract_facts(
        selected_pages_df: DataFrame,
    ) -> tuple[DataFrame, list[FactBatch]]:
        parsed_df = materialize(
            parse_sections(selected_pages_df, *loading.REPORT_SECTIONS)
        )
        prior_fetches_df = seen_fetches_df.join(
            parsed_df, "page_id", "left_anti"
        ).withColumn("handled", lit(True))
        latest_df = match_reports.current_reports(
            union_all([parsed_df, prior_fetches_df])
        ).filter("handled IS NULL")
        return parsed_df, loading.extract_all_facts(
            materialize(match_reports.with_clubs(latest_df, fixture)), members_df
        )

    if not ledger.version():
        (tables, table_states, match_states_df), (parsed_df, batches) = (
            run_concurrently(spark, [open_tables, partial(extract_facts, pages_df)])
        )
    else:
        tables, table_states, match_states_df = open_tables()
        empty_dfs = [table.read().limit(0) for table in tables]
        prior_status_df = _build_match_status(
            seen_fetches_df, match_states_df, empty_dfs
        )
        stale_df = prior_status_df.filter("basis IS NOT NULL").join(
            extractions_df, ["page_id", "basis"], "left_anti"
        )
        pending_ids_df = materialize(
            pages_df.select("page_id")
            .subtract(seen_fetches_df.select("page_id"))
            .union(stale_df.select("page_id"))
        )
        if pending_ids_df.isEmpty():
            return LoadResult(_summarize_load(prior_status_df), table_states, empty_dfs)
        parsed_df, batches = extract_facts(
            _filter_pages_by_id(pages_df, pending_ids_df)
        )

    append_tasks = [
        partial(loading.append_new_matches, *args)
        for args in zip(batches, tables, table_states)
    ]
    rejects_task = partial(
        loading.record_rejects,
        loading.combine_rejects(parsed_df, fixture, batches),
        parsed_df,
        target,
    )
    *appended_dfs, _ = run_concurrently(spark, [*append_tasks, rejects_task])
    new_fetches_df = parsed_df.select(*_FETCH_COLUMNS).join(
        seen_fetches_df, "page_id", "left_anti"
    )
    status_df = materialize(
        _build_match_status(
            union_all([seen_fetches_df, new_fetches_df]), match_states_df, appended_dfs
        )
    )
    new_extractions_df = status_df.filter("basis IS NOT NULL").join(
        extractions_df, ["page_id", "basis"], "left_anti"
    )
    ledger.append(union_all([new_fetches_df, new_extractions_df]))
    return LoadResult(_summarize_load(status_df), table_states, appended_dfs)


def _filter_pages_by_id(pages_df: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter pages by ID. The ID range predicate is pushed down to the scan, which skips older pages' files."""
    min_id, max_id = ids.agg(F.min("page_id"), F.max("page_id")).first()
    return pages_df.filter(col("page_id").between(min_id, max_id)).join(
        ids, "page_id", "left_semi"
    )


def _compute_match_states(
    fixture: DataFrame, club_member: DataFrame, loaded_match_dfs: list[DataFrame]
) -> DataFrame:
    """Compute each fixture's checksum of clubs and squads (``sides``) and an ``in_<table>`` flag per fact table."""
    squad_hashes_df = club_member.groupBy("club").agg(
        bit_xor(xxhash64("member_id", "name"))
    )
    states_df = fixture.join(
        loading.count_rows_per_match(dict(zip(FACT_TABLES, loaded_match_dfs))),
        "match_id",
        "left",
    )
    for side in "home", "away":
        states_df = states_df.join(
            squad_hashes_df.toDF(f"{side}_club", f"{side}_squad"),
            f"{side}_club",
            "left",
        )
    checksum_expr = "xxhash64(to_json(struct(home_club, home_squad, away_club, away_squad))) AS sides"
    loaded_flags = (
        f"zeroifnull({count_column}) > 0 AS in_{name}"
        for name, count_column in ROW_COUNT_COLUMNS.items()
    )
    return states_df.selectExpr("match_id", checksum_expr, *loaded_flags)


def _build_match_status(
    fetches_df: DataFrame, match_states_df: DataFrame, appended_dfs: list[DataFrame]
) -> DataFrame:
    """Return each fetched match's latest complete page, state, appended row counts and, if loadable, ``basis``."""
    latest_page_id = max_by(
        "page_id", when(col("complete"), struct("fetched_at", "page_id"))
    )
    latest_df = (
        fetches_df.dropna(subset=["match_id"])
        .groupBy("match_id")
        .agg(latest_page_id.alias("page_id"))
    )
    counts_df = loading.count_rows_per_match(dict(zip(FACT_TABLES, appended_dfs)))
    matches_df = (
        latest_df.join(match_states_df, "match_id", "left")
        .join(counts_df, "match_id", "left")
        .fillna(0, counts_df.columns)
    )
    loaded_flags = (
        expr(f"in_{name} OR {count_column} > 0")
        for name, count_column in ROW_COUNT_COLUMNS.items()
    )
    is_loadable = isnotnull("page_id") & isnotnull("sides")
    return matches_df.withColumn(
        "basis", when(is_loadable, xxhash64("sides", *loaded_flags))
    )


def _summarize_load(status_df: DataFrame) -> DataFrame:
    status = (
        when(isnull("page_id"), "bad_page")
        .when(isnull("sides"), "unknown_match")
        .when(greatest(*ROW_COUNT_COLUMNS.values()) == 0, "skipped")
        .when(greatest(*(f"in_{name}" for name in FACT_TABLES)), "resumed")
        .otherwise("loaded")
    )
    return status_df.select(
        "match_id", "page_id", status.alias("status"), *ROW_COUNT_COLUMNS.values()
    )
