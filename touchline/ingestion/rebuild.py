"""Rebuild the venue, fixture and match fact tables from a crawl alone, joining pages by their link URLs."""

from functools import partial

from pyspark.sql import DataFrame

from touchline.extraction import crawl, layouts, schedules, stadiums
from touchline.extraction.pages import get_latest_pages, parse_sections
from touchline.ingestion import loading
from touchline.ingestion.facts import FactBatch
from touchline.operators.combine import create_small_dataframe, union_all
from touchline.operators.latest import earliest_per_key
from touchline.operators.ordering import number_rows
from touchline.schemas import TABLES
from touchline.session import run_concurrently
from touchline.sources.tables import conform_to_schema
from touchline.workspace import materialize

REJECT_COLUMNS = ["reason", "kind", "url", "page_id", "match_id", "side", "player_name"]

_SECTIONS = (
    layouts.FIXTURE_ROWS,
    layouts.CLUB_LINKS,
    layouts.STADIUM_FACTS,
    *loading.REPORT_SECTIONS,
)


def build_tables_from_pages(
    pages: DataFrame, club_member: DataFrame, stats_site: str, league_site: str
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return the five tables derived from pages, keyed by name, and the rejects. Each page is parsed once.

    A fixture's report is the latest page at the URL its schedule row links to, regardless of the match id the fetcher
    saved it under. A URL linked from several rows is assigned to the first, and venues with the same name are
    deduplicated by keeping the lowest URL. Rejects are incomplete fetches, links without a complete page, stadium
    pages without a name, and unmatched player names.
    """
    parsed_pages = materialize(
        parse_sections(pages.drop("match_id"), *_SECTIONS), "kind"
    )
    fixtures = number_rows(
        schedules.extract_fixtures(parsed_pages, stats_site),
        ["schedule_url", "match_no"],
        "match_id",
    )
    report_links = fixtures.select("url", "match_id", "home_club", "away_club").dropna(
        subset=["url"]
    )
    reports = materialize(
        get_latest_pages(parsed_pages, layouts.REPORT).join(
            earliest_per_key(report_links, ["url"], ["match_id"]), "url"
        )
    )
    batches = loading.extract_all_facts(reports, club_member)
    facts = run_concurrently(
        pages.sparkSession, [partial(_assign_fact_ids, batch) for batch in batches]
    )

    stadium_links = materialize(stadiums.stadium_links(parsed_pages, league_site))
    venues = materialize(stadiums.extract_venues(parsed_pages, stadium_links))
    tables = {
        "venue": earliest_per_key(venues.dropna(subset=["name"]), ["name"], ["url"]),
        "fixture": fixtures,
    }
    tables |= {batch.table: rows for batch, rows in zip(batches, facts)}

    name_rejects = union_all(
        batch.rejects for batch in batches if batch.rejects is not None
    )
    rejects = [
        parsed_pages.filter("NOT complete").selectExpr(
            "'incomplete_page' AS reason", "kind", "url", "page_id"
        ),
        crawl.build_crawl_backlog(parsed_pages, report_links, stadium_links).selectExpr(
            "'missing_page' AS reason", "kind", "url"
        ),
        venues.filter("name IS NULL").selectExpr(
            "'unnamed_venue' AS reason", f"'{layouts.STADIUM}' AS kind", "url"
        ),
        name_rejects.join(reports.select("match_id", "kind", "url"), "match_id"),
    ]
    conformed = {name: conform_to_schema(rows, name) for name, rows in tables.items()}
    return conformed, union_all(rejects).select(*REJECT_COLUMNS).distinct()


def _assign_fact_ids(found: FactBatch) -> DataFrame:
    """Return the batch's rows with ids starting at 1, as if loading into an empty fact table."""
    empty_table = create_small_dataframe(
        found.rows.sparkSession, [], TABLES[found.table].toDDL()
    )
    rows = loading.build_new_rows(found, empty_table, first_id=1)
    return empty_table if rows is None else rows
