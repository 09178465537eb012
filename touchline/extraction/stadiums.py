"""Extract venues from league tables and their linked stadium pages (``CLUB_LINKS``, ``STADIUM_FACTS``)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    concat,
    count,
    isnull,
    lit,
    posexplode,
    replace,
    split_part,
    struct,
    translate,
    try_element_at,
    when,
    zeroifnull,
)

from touchline.extraction.layouts import STADIUM, STANDINGS
from touchline.extraction.pages import get_latest_pages
from touchline.functions.values import null_if_empty, parse_value, trim_whitespace
from touchline.operators.latest import earliest_per_key
from touchline.schemas import INT

LEAGUE_BASE_URL = "https://league.example"

# Labels that identify each attribute on a stadium page.
CAPACITY_LABELS = ("Capacity:",)
YEAR_LABELS = ("Year Opened", "Year Opened:", "Built:")


def stadium_links(parsed_df: DataFrame, base_url: str = LEAGUE_BASE_URL) -> DataFrame:
    """Return the stadium URL of each club in the latest league tables, derived from the club's overview URL."""
    hrefs = posexplode(array_compact("club_links")).alias("index", "href")
    return (
        get_latest_pages(parsed_df, STANDINGS)
        .select("url", hrefs)
        .select(
            col("url").alias("standings_url"),
            (col("index") + 1).alias("link_no"),
            concat(
                lit(base_url), replace("href", lit("overview"), lit("stadium"))
            ).alias("url"),
        )
    )


def extract_venues(parsed_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return one venue per linked stadium page with a complete fetch. Missing attributes are null."""
    pages_df = get_latest_pages(parsed_df, STADIUM).join(
        links_df.select("url").distinct(), "url"
    )
    venues_df = pages_df.select(
        "url",
        _heading_part(1).alias("name"),
        _heading_part(2).alias("city"),
        _labelled_value(CAPACITY_LABELS).alias("capacity"),
        _labelled_value(YEAR_LABELS).alias("year_opened"),
    )
    return venues_df.withColumns(
        {name: parse_value(name, INT) for name in ("capacity", "year_opened")}
    )


def diff_venues(
    extracted_df: DataFrame, venue_df: DataFrame, club_df: DataFrame
) -> DataFrame:
    """Compare the extracted venues with the stored table, returning one row per venue name.

    ``status`` is 'new', 'absent', 'changed' or 'same', and ``clubs`` counts the clubs that play there.
    Extracted venues are deduplicated by name, keeping the row with the lowest URL.
    """
    attributes = struct("city", "capacity", "year_opened")
    deduped_df = earliest_per_key(
        extracted_df.dropna(subset=["name"]), ["name"], ["url"]
    ).select("name", attributes.alias("page"))
    club_counts_df = club_df.groupBy(col("stadium").alias("name")).agg(
        count("*").alias("clubs")
    )
    status = (
        when(isnull("stored"), "new")
        .when(isnull("page"), "absent")
        .when(col("page") == col("stored"), "same")
        .otherwise("changed")
    )
    return (
        deduped_df.join(
            venue_df.select("name", attributes.alias("stored")), "name", "full"
        )
        .join(club_counts_df, "name", "left")
        .select(
            "name",
            status.alias("status"),
            col("stored.capacity").alias("stored_capacity"),
            col("page.capacity").alias("page_capacity"),
            zeroifnull("clubs").alias("clubs"),
        )
    )


def _heading_part(position: int) -> Column:
    """Return the part at a 1-based position in a heading such as "Mill Lane, Ashby, North Province"."""
    return null_if_empty(
        trim_whitespace(split_part("stadium.heading", lit(","), lit(position)))
    )


def _labelled_value(labels: Sequence[str]) -> Column:
    """Return the value of the last paragraph matching ``labels``, without quotes or thousands separators."""
    paragraph = try_element_at(
        F.filter("stadium.facts", lambda x: x["label"].isin(*labels)), lit(-1)
    )
    return translate(
        trim_whitespace(replace(paragraph["text"], paragraph["label"])), '",', ""
    )
