"""Tests for table and report visibility after a refresh and across Spark sessions."""

import datetime

import pytest

from tests.made_up import delivery
from tests.support import assert_same_rows, rows, stopped_before_writing
from touchline.deliveries.jobs import csv_full_refresh
from touchline.quality.jobs import rerun_cleanup
from touchline.reports import jobs as reports
from touchline.reports import pack
from touchline.schemas import TABLES
from touchline.sources.catalog import open_database
from touchline.sources.published import read_published
from touchline.sources.tables import read_table, read_tables


def reset_catalog(spark, database):
    """Drop the database to simulate a new session. The tables are external, so their data is preserved."""
    spark.sql(f"DROP DATABASE {database} CASCADE")


def summarize_first_rows(reports_by_name):
    for name, report_df in reports_by_name.items():
        report_rows = rows(report_df)
        first_row = dict(zip(report_df.columns, report_rows[0])) if report_rows else {}
        value = first_row.get("points", first_row.get(report_df.columns[-1]))
        yield name, len(report_rows), (
            None if name in pack.COUNT_REPORTS else first_row.get(report_df.columns[0])
        ), value


def test_refresh_replaces_plain_and_modified_tables_unless_rejected_or_interrupted(
    spark, league
):
    def refresh(delivery_id, goals_csv):
        league.fill(
            csv_file=delivery(delivery_id, goal=f"goal_id,match_id\n{goals_csv}")
        )
        csv_full_refresh(spark, league.path, league.path)

    def read_goal_ids():
        return sorted(row[0] for row in rows(read_table(spark, league.path, "goal")))

    league.fill(goal=[(99,)], manager=[(99,)])
    refresh(1, "x,1")
    assert read_goal_ids() == [99]
    refresh(2, "1,1\n2,1")
    assert read_goal_ids() == [1, 2]
    rerun_cleanup(spark, league.path, league.path)
    with stopped_before_writing("published", "replace"):
        refresh(3, "3,1\n4,1")
    assert read_goal_ids() == [1]
    refresh(3, "3,1\n4,1")
    assert read_goal_ids() == [3, 4]
    for name, table_df in read_tables(spark, league.path).items():
        assert_same_rows(
            table_df,
            read_published(spark, league.path, name).drop("league", "delivery"),
        )


def test_leagues_with_overlapping_ids_and_names_are_reported_separately(
    spark, league, target
):
    def make_league_files(league_name, first_id, goals):
        return delivery(
            first_id // 100,
            league_name,
            player="member_id,position\n7,Defender",
            club_stat=f"club_stat_id,match_id,club,goals_scored\n1,1,Ashby,{goals}\n2,1,Brook,2",
            player_stat=f"stat_id,match_id,member_id,goals,xg\n1,1,7,{goals},6",
        )

    league.fill(
        csv_file=make_league_files("North", 100, 3)
        + make_league_files("South", 200, 1)
        + delivery(3, "West", goal=None)
    )
    actual = rows(
        reports.csv_to_reports(spark, league.path, target, location=f"{target}-db")
    )
    assert {
        ("North", "league_table", 1, 2, "Ashby", 3),
        ("South", "top_scorers", 2, 1, "Ann Lee", 1),
    } <= set(actual)
    reset_catalog(spark, "delivered")
    open_database(spark, "delivered", f"{target}-db")
    south_tables = {
        name: spark.table(f"delivered.{name}").filter("league = 'South'")
        for name in TABLES
    }
    expected_south = [
        ("South", name, 2, *rest)
        for name, *rest in summarize_first_rows(pack.build_reports(south_tables))
    ]
    assert len(actual) == 30
    assert_same_rows([row for row in actual if row[0] == "South"], expected_south)


@pytest.fixture
def two_seasons(league):
    return league.fill(
        club=[("A",), ("B",)],
        club_member=[(1, "Ann", datetime.date(2000, 8, 12))],
        player=[(1, "Forward")],
        fixture=[
            (1, "2022-06-30", "A", "B"),
            (2, "2022-07-01", "A", "B"),
            (3, None, "A", "B"),
        ],
        club_stat=[
            (1, 1, "A", 2),
            (2, 1, "B", 0),
            (3, 2, "A", 0),
            (4, 2, "B", 1),
            (5, 3, "A", 9),
            (6, 3, "B", 0),
        ],
        player_stat=[(1, 1, 1, 90, 2, 0), (2, 3, 1, 90, 9, 0)],
    )


def test_reports_filter_by_season_only_when_specified(spark, two_seasons):
    assert rows(reports.biggest_score(spark, two_seasons)) == [("A", 9)]
    standings_df = reports.league_table(spark, two_seasons, season=2022)
    assert rows(standings_df) == [("B", 1, 1, 0, 0, 3, 1), ("A", 1, 0, 0, 1, 0, -1)]
    assert rows(reports.goal_contributions(spark, two_seasons, season=2021)) == [
        ("Ann", "Forward", None, 20, 2)
    ]


def test_single_season_run_preserves_other_season_partitions(
    spark, league, two_seasons, target
):
    actual = rows(reports.season_reports(spark, two_seasons, target))
    assert len(actual) == 30
    assert {
        (2021, "league_table", 2, "A", 3),
        (2022, "league_table", 2, "B", 3),
        (2021, "top_scorers", 1, "Ann", 2),
        (2022, "top_scorers", 0, None, None),
        (2022, "long_range_goals", 1, None, 0),
    } <= set(actual)
    assert (
        reports.season_reports(
            spark, league.fill(club=[]), target, seasons=[2022]
        ).count()
        == 15
    )
    assert [
        spark.read.parquet(f"{target}/season={year}/league_table").count()
        for year in (2021, 2022)
    ] == [2, 0]
