"""Tests for rebuilding the league database from a crawl and the manually maintained tables."""

from tests.by_hand.pages import Match, PageOracle
from tests.made_up import (
    ONE_NIL_REPORT,
    make_fetch_row,
    make_fixture_row_html,
    make_page_html,
    make_report_html,
    row,
    make_stadium_html,
    make_standings_html,
    table,
    fill_two_club_league,
)
from tests.support import (
    assert_same_rows,
    planned_writes,
    rows,
    stopped_before_writing,
    read_input_rows,
)
from tests.test_databases import summarize_first_rows
from touchline.reports import pack
from touchline.reports.jobs import crawl_to_database
from touchline.schemas import FACT_TABLES, TABLES
from touchline.sources.tables import read_table, read_tables

STATS = "https://stats.example"
GROUNDS = "https://league.example"


def build_expected_tables(folder):
    oracle = PageOracle(folder)
    tables = {
        name: [tuple(row.values()) for row in read_input_rows(folder, name)]
        for name in TABLES
    }
    venues_by_url_desc = sorted(oracle.stadium_pages_to_venues())[::-1]
    tables["venue"] = list(
        {venue[1]: venue[1:] for venue in venues_by_url_desc if venue[1]}.values()
    )
    tables["fixture"], reports, matches = (
        oracle.schedule_to_fixtures(),
        oracle.current("report"),
        [],
    )
    for match_id, (_, _, url, _, home, away) in enumerate(oracle.listed(), 1):
        if url in reports:
            clubs = {"home_club": home, "away_club": away}
            matches.append(
                Match(reports.pop(url) | {"match_id": match_id}, clubs, oracle.members)
            )
    for name in FACT_TABLES:
        facts = [
            {**fact, "match_id": match.id}
            for match in matches
            for fact in match.rows[name]
        ]
        tables[name] = [
            (fact_id, *map(fact.get, TABLES[name].names[1:]))
            for fact_id, fact in enumerate(facts, 1)
        ]
    return tables


def test_tables_and_summary_match_reference_implementation(spark, sample, target):
    summary = rows(crawl_to_database(spark, sample, target))
    expected = build_expected_tables(sample)
    output_tables = read_tables(spark, f"{target}/database")
    for name, expected_rows in expected.items():
        assert expected_rows and output_tables[name].schema == TABLES[name]
        assert_same_rows(output_tables[name], expected_rows)
    table_summaries = [
        ("table", name, len(expected_rows), None, None)
        for name, expected_rows in expected.items()
    ]
    assert_same_rows(
        summary,
        [
            *table_summaries,
            *(
                ("report", *entry)
                for entry in summarize_first_rows(pack.build_reports(output_tables))
            ),
        ],
    )


def test_rebuild_joins_on_url_logs_rejects_and_violations_and_is_atomic(
    spark, league, target
):
    links = ["/one", "/one", "/lost", None, "/odd"]
    schedule = make_page_html(
        table(
            "games",
            *(
                make_fixture_row_html("2024-02-01", "Ashby", "Brook", href)
                for href in links
            ),
        )
    )
    invalid_body_part_report = make_report_html(
        home=["Ann Lee"],
        home_shots=[row(player="Ann Lee", outcome="Goal", body_part="Knee")],
    )
    fill_two_club_league(
        league,
        make_fetch_row(1, "schedule", schedule),
        make_fetch_row(
            2,
            "report",
            make_report_html((5, 5)),
            f"{STATS}/one",
            at="2024-01-01T00:00:00Z",
        ),
        *[make_fetch_row(3, "report", ONE_NIL_REPORT, f"{STATS}/one", match_id=4)] * 2,
        make_fetch_row(4, "report", "<html>", f"{STATS}/lost"),
        make_fetch_row(5, "report", invalid_body_part_report, f"{STATS}/odd"),
        make_fetch_row(
            6,
            "standings",
            make_standings_html("/a/overview", "/b/overview", "/c/overview"),
        ),
        make_fetch_row(
            7, "stadium", make_stadium_html("Park, A"), f"{GROUNDS}/a/stadium"
        ),
        make_fetch_row(
            8, "stadium", make_stadium_html("Park, B"), f"{GROUNDS}/b/stadium"
        ),
        make_fetch_row(9, "stadium", make_stadium_html(", C"), f"{GROUNDS}/c/stadium"),
    )
    source = league.fill(
        club=[("Ashby", None, "Park"), ("Brook", None, "Park"), ("Crewe", None, "Gone")]
    )
    summary = rows(crawl_to_database(spark, source, target))
    assert len(summary) == 25
    assert {
        ("report", "league_table", 2, "Ashby", 6),
        ("table", "manager", 0, None, None),
    } < set(summary)
    assert rows(read_table(spark, f"{target}/database", "venue")) == [
        ("Park", "A", None, None)
    ]
    assert_same_rows(
        spark.read.parquet(f"{target}/rejects").select(
            "reason", "url", "match_id", "player_name"
        ),
        [
            ("incomplete_page", f"{STATS}/lost", None, None),
            ("missing_page", f"{STATS}/lost", None, None),
            ("unnamed_venue", f"{GROUNDS}/c/stadium", None, None),
            ("unknown_member", f"{STATS}/one", 1, "Stranger"),
        ],
    )
    assert_same_rows(
        spark.read.parquet(f"{target}/violations").select("rule", "row_key", "value"),
        [
            ("not_unique", "Ashby", "Park"),
            ("not_unique", "Brook", "Park"),
            ("orphan", "Crewe", "Gone"),
            ("not_allowed", "2", "Knee"),
        ],
    )

    with stopped_before_writing("published", "replace"):
        crawl_to_database(spark, league.fill(saved_page=[]), target)
    assert_same_rows(
        read_table(spark, f"{target}/database", "goal").select("goal_id", "match_id"),
        [(1, 1), (2, 5)],
    )


def test_no_broadcast_is_planned_without_runtime_statistics(spark, league):
    schedule = make_page_html(
        table("games", make_fixture_row_html("2024-02-01", "Ashby", "Brook", "/one"))
    )
    source = fill_two_club_league(
        league,
        make_fetch_row(1, "schedule", schedule),
        make_fetch_row(2, "report", ONE_NIL_REPORT, f"{STATS}/one"),
    )
    with planned_writes() as plans:
        assert ("table", "goal", 1, None, None) in rows(
            crawl_to_database(spark, source)
        )
    assert plans and not any("Broadcast" in plan for plan in plans)
