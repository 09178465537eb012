"""Idempotent, resumable appends of matches to the fact tables.

Each table is loaded independently: the matches it does not contain yet are written in one atomic append.
A rerun therefore adds nothing, and a run after an interruption loads only the tables that were not written.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, explode, expr, lit

from touchline.extraction import layouts, match_reports
from touchline.ingestion import facts
from touchline.ingestion.facts import REJECTS_SCHEMA, FactBatch
from touchline.operators.combine import union_all
from touchline.operators.ordering import BLOCK_ROWS, number_rows
from touchline.operators.salting import build_skew_join_lookup
from touchline.schemas import primary_key
from touchline.session import run_concurrently
from touchline.sources.csv_table import CsvTable
from touchline.sources.versioned import VersionedTable
from touchline.workspace import materialize

FactTable = VersionedTable | CsvTable

REPORT_SECTIONS = (
    layouts.SCOREBOARD,
    layouts.TEAM_SHEETS,
    layouts.STATISTICS,
    layouts.SHOTS,
)

ROW_COUNT_COLUMNS = {
    "player_stat": "player_rows",
    "goal": "goal_rows",
    "club_stat": "club_rows",
}


class FactTableState(NamedTuple):
    """The state of a fact table before a load: the ``matches`` already loaded and the next available row id.

    ``matches`` may contain duplicates. ``subtotals`` contains the aggregates requested from :func:`holdings`.
    """

    matches: DataFrame
    next_id: int
    subtotals: DataFrame


def holdings(table: FactTable, subtotals: Sequence[Column] = ()) -> FactTableState:
    """Compute a table's state in one scan, so the load joins on the stored match ids instead of the fact rows.

    Any ``subtotals`` are computed in the same scan with :func:`aggregate_by_block`, saving the caller a second scan.
    """
    last_id = F.max(table.schema.names[0]).alias("last_id")
    if subtotals:
        summary = materialize(
            aggregate_by_block(
                table.read(),
                last_id,
                collect_set("match_id").alias("match_id"),
                *subtotals,
            )
        )
        matches = summary.select(explode("match_id").alias("match_id"))
    else:
        summary = materialize(table.read().groupBy("match_id").agg(last_id))
        matches = summary.select("match_id")
    return FactTableState(
        matches,
        (summary.agg(F.max("last_id")).first()[0] or 0) + 1,
        summary.drop("match_id", "last_id"),
    )


def aggregate_by_block(rows: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate each block of ``BLOCK_ROWS`` consecutive rows, bounding group size regardless of file or match size."""
    block_id = expr(f"monotonically_increasing_id() div {BLOCK_ROWS}")
    return (
        rows.withColumn("_block", block_id)
        .groupBy("_block")
        .agg(*aggregates)
        .drop("_block")
    )


def extract_all_facts(reports: DataFrame, club_member: DataFrame) -> list[FactBatch]:
    """Extract player statistics, goals and club statistics. ``reports`` must include the clubs and all sections."""
    fielded_players = materialize(match_reports.fielded_players(reports, club_member))
    return [
        facts.player_stats(reports, fielded_players),
        facts.goals(reports, fielded_players),
        facts.extract_club_stats(reports),
    ]


def combine_rejects(
    parsed_pages: DataFrame, fixture: DataFrame, found: Iterable[FactBatch]
) -> DataFrame:
    """Union and deduplicate the rejected pages and the rejected names from the fact batches."""
    name_rejects = (batch.rejects for batch in found if batch.rejects is not None)
    return union_all(
        [facts.find_page_rejects(parsed_pages, fixture), *name_rejects]
    ).distinct()


def exclude_loaded_matches(rows: DataFrame, loaded_matches: DataFrame) -> DataFrame:
    """Return the rows whose ``match_id`` is not in ``loaded_matches``."""
    return rows.join(
        build_skew_join_lookup(loaded_matches, ["match_id"]), "match_id", "left_anti"
    )


def build_new_rows(
    found: FactBatch, loaded_matches: DataFrame, first_id: int
) -> DataFrame | None:
    """Return the rows of matches not yet loaded, with ids starting at ``first_id``, or None if there are none.

    Ids are consecutive, ordered by match, then home before away, then position on the page.
    """
    sort_keys = ["match_id", match_reports.home_first(), "place"]
    assign_ids = partial(
        number_rows,
        exclude_loaded_matches(found.rows, loaded_matches),
        sort_keys,
        primary_key(found.table),
        first_id,
    )
    if found.measures is None:
        rows = numbered = assign_ids()
    else:
        numbered, measures = run_concurrently(
            loaded_matches.sparkSession,
            [assign_ids, partial(materialize, found.measures)],
        )
        rows = numbered.join(measures, match_reports.PLAYER_KEY, "left")
    return None if numbered.isEmpty() else rows


def append_new_matches(
    found: FactBatch, table: FactTable, held: FactTableState
) -> DataFrame:
    """Append and return the rows of any matches not yet loaded, continuing the table's id sequence."""
    new_rows = build_new_rows(found, held.matches, held.next_id)
    return table.read().limit(0) if new_rows is None else table.append(new_rows)


def open_rejects_table(spark: SparkSession, target: str) -> VersionedTable:
    """Open the table of pages and names rejected by loads into ``target``."""
    return VersionedTable(spark, f"{target}/rejects", REJECTS_SCHEMA)


def record_rejects(rejects: DataFrame, pages: DataFrame, target: str) -> None:
    """Append the distinct rejects not yet recorded, reading only the ``page_id`` range that ``pages`` spans."""
    table = open_rejects_table(rejects.sparkSession, target)
    if not table.version():
        table.append(rejects)
        return
    in_page_range = col("page_id").between(
        *pages.agg(F.min("page_id"), F.max("page_id")).first()
    )
    if not (
        new_rejects := materialize(rejects.subtract(table.read().filter(in_page_range)))
    ).isEmpty():
        table.append(new_rejects)


def count_rows_per_match(
    tables: Mapping[str, DataFrame], *aggregates: Column
) -> DataFrame:
    """Count the rows in each of the three fact tables for every match that appears in any of them.

    Additional ``aggregates`` run over the union of the tables, where columns missing from a row's table are null.
    """
    rows = union_all(
        table.withColumn("table", lit(name)) for name, table in tables.items()
    )
    counts = (
        count_if(col("table") == name).alias(column)
        for name, column in ROW_COUNT_COLUMNS.items()
    )
    return rows.groupBy("match_id").agg(*counts, *aggregates)
