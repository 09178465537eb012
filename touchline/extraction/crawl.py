"""Follow links between saved pages to build the crawl backlog and derive results directly from the pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count_distinct, desc, lit, zeroifnull

from touchline.extraction.layouts import REPORT, STADIUM
from touchline.extraction.pages import get_latest_pages
from touchline.operators.ordering import number_rows
from touchline.plans.standings import aggregate_league_records


def build_crawl_backlog(
    parsed_pages: DataFrame, report_links: DataFrame, stadium_links: DataFrame
) -> DataFrame:
    """Return the linked pages that have no complete fetch yet, with the number of attempts so far."""
    linked_pages = (
        report_links.select(lit(REPORT).alias("kind"), "url")
        .unionByName(stadium_links.select(lit(STADIUM).alias("kind"), "url"))
        .distinct()
    )
    fetch_stats = parsed_pages.groupBy("kind", "url").agg(
        count_distinct("page_id").alias("attempts"),
        F.max("fetched_at").alias("last_attempt_at"),
        bool_or("complete").alias("done"),
    )
    return (
        linked_pages.join(fetch_stats, ["kind", "url"], "left")
        .filter("done IS NOT TRUE")
        .select(
            "kind", "url", zeroifnull("attempts").alias("attempts"), "last_attempt_at"
        )
    )


def join_fixtures_to_reports(fixtures: DataFrame, parsed_pages: DataFrame) -> DataFrame:
    """Join each fixture between two different clubs to the ``scoreboard`` of its linked report.

    Reports are joined on URL and match ids are generated, so no stored table is needed.
    """
    match_keys = ["schedule_url", "url", "home_club", "away_club"]
    matches = (
        fixtures.filter("home_club <> away_club")
        .groupBy(*match_keys)
        .agg(F.min("date").alias("date"))
    )
    reports = get_latest_pages(parsed_pages, REPORT).select("url", "scoreboard")
    return number_rows(matches.join(reports, "url"), match_keys, "match_id")


def standings_by_schedule(matches: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute one league table per schedule page from its matches and their home and away scores."""
    opponents = scores.selectExpr(
        "match_id", "side AS other_side", "goals_scored AS conceded"
    )
    games = scores.join(opponents, "match_id").filter("side <> other_side")
    margins = games.join(
        matches.select("match_id", "schedule_url"), "match_id"
    ).selectExpr(
        "schedule_url",
        "club AS club_name",
        "bigint(goals_scored) - conceded AS margin",
        "1 AS games",
    )
    standings = aggregate_league_records(margins, ["schedule_url", "club_name"])
    return standings.orderBy(
        "schedule_url", desc("points"), desc("goal_difference"), "club_name"
    )
