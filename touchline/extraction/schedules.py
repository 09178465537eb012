"""Extract fixtures and report links from schedule pages parsed with ``FIXTURE_ROWS``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, get, lit, posexplode

from touchline.extraction.layouts import SCHEDULE
from touchline.extraction.pages import get_latest_pages
from touchline.functions.values import null_if_empty, parse_value
from touchline.operators.ordering import number_rows
from touchline.schemas import DATE, TABLES

STATS_BASE_URL = "https://stats.example"
REPORT_LINK_TEXT = "Match Report"


def extract_fixtures(parsed_df: DataFrame, base_url: str = STATS_BASE_URL) -> DataFrame:
    """Return every fixture in the latest schedules, with its position on the page and its report ``url``.

    The link is read from the fixture's own row, so a postponed match cannot misalign later links.
    """
    rows_df = get_latest_pages(parsed_df, SCHEDULE).select(
        "url", posexplode("fixture_rows").alias("index", "row")
    )
    cells = col("row.cells")
    matching_links = F.filter(
        "row.links",
        lambda link: (link["text"] == REPORT_LINK_TEXT) & link["href"].isNotNull(),
    )
    return rows_df.select(
        col("url").alias("schedule_url"),
        (col("index") + 1).alias("match_no"),
        parse_value("row.cells['date']", DATE).alias("date"),
        null_if_empty(cells["home_team"]).alias("home_club"),
        null_if_empty(cells["away_team"]).alias("away_club"),
        concat(lit(base_url), get(matching_links, 0)["href"]).alias("url"),
    )


def assign_fixture_ids(fixtures_df: DataFrame) -> DataFrame:
    """Build the fixture table, assigning sequential IDs ordered by schedule URL and position on the page."""
    numbered_df = number_rows(
        fixtures_df.drop("url"), ["schedule_url", "match_no"], "match_id"
    )
    return numbered_df.select(*TABLES["fixture"].names)


def report_links(fixtures_df: DataFrame) -> DataFrame:
    """Return the report URL of each fixture that has one."""
    return fixtures_df.select("schedule_url", "match_no", "url").dropna(subset=["url"])
