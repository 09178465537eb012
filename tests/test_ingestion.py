import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import udf

from tests.made_up import (
    ONE_NIL_REPORT,
    make_fetch_row,
    make_fixture_row_html,
    make_page_html,
    make_report_html,
    row,
    table,
    fill_two_club_league,
)
from tests.support import (
    assert_same_rows,
    read_csv_lines,
    records,
    rows,
    stopped_before_writing,
)
from touchline.extraction.pages import parse_sections
from touchline.ingestion import incremental, jobs, loading
from touchline.ingestion.loading import open_rejects_table
from touchline.schemas import FACT_TABLES, TABLES
from touchline.sources.csv import read_csv
from touchline.sources.csv_table import CsvTable
from touchline.sources.tables import read_table


def collect_fact_tables(spark, data_dir):
    return {
        name: sorted(rows(read_table(spark, data_dir, name))) for name in FACT_TABLES
    }


@pytest.fixture
def source(league):
    """Match 1 is new, 2 is partially loaded, 3 is fully loaded, 4 has a truncated page and 9 has no fixture row."""
    pages = [
        make_fetch_row(n, "report", ONE_NIL_REPORT, match_id=n) for n in (1, 2, 3, 9)
    ]
    fill_two_club_league(
        league,
        *pages,
        pages[0],
        make_fetch_row(4, "report", ONE_NIL_REPORT[:200], match_id=4),
        make_fetch_row(5, "report", ONE_NIL_REPORT),
    )
    return league.fill(
        player_stat=[(10, 2), (20, 3)],
        goal=[{"goal_id": 5, "match_id": 3}],
        club_stat=[(7, 3)],
    )


def test_ingest_loads_missing_matches_per_table_idempotently(spark, source, target):
    rejected_statuses = [
        (4, None, "bad_page", 0, 0, 0),
        (9, 9, "unknown_match", 0, 0, 0),
    ]
    first_run_statuses = [
        (1, 1, "loaded", 3, 1, 2),
        (2, 2, "resumed", 0, 1, 2),
        (3, 3, "skipped", 0, 0, 0),
    ]
    assert_same_rows(
        jobs.match_report_ingest(spark, source, target),
        first_run_statuses + rejected_statuses,
    )
    fact_tables = collect_fact_tables(spark, target)
    rejects = rows(open_rejects_table(spark, target).read())
    ids_by_table = {
        name: [row[0] for row in table_rows] for name, table_rows in fact_tables.items()
    }
    assert ids_by_table == {
        "player_stat": [10, 20, 21, 22, 23],
        "goal": [5, 6, 7],
        "club_stat": [7, 8, 9, 10, 11],
    }
    page_rejects = [
        (4, "incomplete_page", None, None, 4),
        (9, "unknown_match", None, None, 9),
        (5, "unknown_match", None, None, None),
    ]
    assert_same_rows(
        rejects,
        page_rejects
        + [(n, "unknown_member", "away", "Stranger", n) for n in (1, 2, 3)],
    )

    assert_same_rows(
        jobs.match_report_ingest(spark, source, target),
        [(n, n, "skipped", 0, 0, 0) for n in (1, 2, 3)] + rejected_statuses,
    )
    assert collect_fact_tables(spark, target) == fact_tables
    assert_same_rows(open_rejects_table(spark, target).read(), rejects)


def test_retry_after_failure_between_tables_matches_uninterrupted_load(
    spark, source, target
):
    jobs.match_report_ingest(spark, source, target)
    with stopped_before_writing("goal", "append"):
        jobs.match_report_ingest(spark, source, source)
    assert collect_fact_tables(spark, source) != collect_fact_tables(spark, target)
    jobs.match_report_ingest(spark, source, source)
    assert collect_fact_tables(spark, source) == collect_fact_tables(spark, target)


def test_resumes_match_missing_only_goals(spark, league):
    fill_two_club_league(
        league, make_fetch_row(1, "report", ONE_NIL_REPORT, match_id=1)
    )
    league.fill(player_stat=[(1, 1)], club_stat=[(1, 1)])
    assert rows(jobs.match_report_ingest(spark, league.path)) == [
        (1, 1, "resumed", 0, 1, 0)
    ]


def test_measure_uses_last_row_of_its_stat_category(spark, league, target):
    stat_tables = [
        table(
            "a_summary",
            row("Ann Lee", goals=1, tackles=2),
            row("Ann Lee", goals="x", sca=4, xg="0.5"),
            row("Cy Díaz", goals=9),
        ),
        table("a_defense", row("Ann Lee", tackles=8, blocked_shots="3.0")),
        table("b_summary"),
        table(
            "c_summary",
            row("Cy Díaz", goals=2),
            row("Cy Díaz", attrs='data-row="1" class="total"', goals=7),
        ),
    ]
    source = fill_two_club_league(
        league,
        make_fetch_row(
            1,
            "report",
            make_report_html(
                home=["Bo O'Neil", "Ann Lee"], away=["Cy Díaz"], tables=stat_tables
            ),
            match_id=1,
        ),
    )
    appended_df = (
        jobs.ingest_player_stats(spark, source, target)
        .orderBy("stat_id")
        .drop("match_id", "started")
    )
    assert [
        {name: value for name, value in stat.items() if value}
        for stat in records(appended_df)
    ] == [
        {"stat_id": 1, "member_id": 2},
        {
            "stat_id": 2,
            "member_id": 1,
            "xg": 0.5,
            "shot_creating_actions": 4,
            "shots_blocked": 3,
        },
        {"stat_id": 3, "member_id": 4, "goals": 2},
    ]
    assert rows(jobs.ingest_player_stats(spark, source, target)) == []
    assert rows(open_rejects_table(spark, target).read()) == [
        (1, "unmatched_stat_row", "home", "Cy Díaz", 1)
    ]


def test_goal_requires_known_scorer_but_allows_unknown_assister(spark, league, target):
    def make_goal_row(scorer, assister):
        return row(
            player=scorer,
            outcome="Goal",
            sca_1_player=assister,
            sca_1_type="Pass (Live)",
        )

    shots = [
        make_goal_row("Cy Díaz (OG)", "Unseen"),
        make_goal_row("Ann Lee (pen)", "Nobody"),
        make_goal_row("Bo O'Neil", "Ann Lee"),
        make_goal_row("", ""),
    ]
    html = make_report_html(
        home=["Ann Lee", "Bo O'Neil"],
        away=["Cy Díaz"],
        home_shots=shots,
        away_shots=[make_goal_row("Cy Díaz", "")],
    )
    source = fill_two_club_league(league, make_fetch_row(1, "report", html, match_id=1))
    assert_same_rows(
        jobs.ingest_goals(spark, source, target).select(
            "goal_id", "method", "scorer_id", "assist_id", "club"
        ),
        [
            (1, "Penalty", 1, None, "Ashby"),
            (2, "Open Play", 2, 1, "Ashby"),
            (3, "Open Play", 4, None, "Brook"),
        ],
    )
    assert rows(jobs.ingest_goals(spark, source, target)) == []
    expected = [
        (1, "unknown_scorer", "home", "Cy Díaz", 1),
        (1, "unknown_assister", "home", "Nobody", 1),
    ]
    assert_same_rows(open_rejects_table(spark, target).read(), expected)


def test_club_stats_use_fixture_clubs_even_when_null_or_unknown(spark, league, target):
    league.fill(
        fixture=[(1, None, None, "B")],
        saved_page=[
            make_fetch_row(
                1, "report", make_report_html(("P", 2), ("", "40.5%")), match_id=1
            )
        ],
    )
    assert_same_rows(
        jobs.ingest_club_stats(spark, league.path, target),
        [(1, 1, None, None, None), (2, 1, "B", 2, 40.5)],
    )
    assert rows(jobs.ingest_club_stats(spark, league.path, target)) == []


def test_fixture_merge_preserves_ids_and_inserts_rescheduled_matches(
    spark, league, target
):
    matches = [
        ("2024-02-09", "A", "B"),
        ("2024-02-01", "A", "B"),
        ("2024-02-05", "b", "A"),
        ("2024-02-05", "b", "A"),
        ("soon", "A", "B"),
    ]
    schedule_html = make_page_html(
        table("league", *(make_fixture_row_html(*match) for match in matches))
    )
    league.fill(
        fixture=[(4, "2024-02-01", "A", "B"), (2, None)],
        saved_page=[make_fetch_row(1, "schedule", schedule_html)],
    )
    existing = [(2, None, None, None), (4, datetime.date(2024, 2, 1), "A", "B")]
    inserted = [
        (5, datetime.date(2024, 2, 5), "b", "A"),
        (6, datetime.date(2024, 2, 9), "A", "B"),
    ]
    assert_same_rows(
        jobs.fixture_merge(spark, league.path, target),
        [(*match, match in inserted) for match in existing + inserted],
    )
    assert_same_rows(
        jobs.fixture_merge(spark, league.path, target),
        [(*match, False) for match in existing + inserted],
    )


def test_score_corrections_apply_atomically_to_all_duplicates(spark, league, target):
    fill_two_club_league(
        league,
        make_fetch_row(
            1, "report", make_report_html((2, ""), ("55%", "45%")), match_id=1
        ),
    )
    existing_rows = [
        (1, 1, "Ashby", 1, 55),
        (2, 1, "Ashby", 2, 55),
        (3, 1, "brook", 0, 45),
    ]
    league.fill(
        club_stat=[(*values, str(possession)) for *values, possession in existing_rows]
    )
    with stopped_before_writing("club_stat", "replace", after=1):
        jobs.corrected_score_merge(spark, league.path, target)
    assert_same_rows(read_table(spark, target, "club_stat"), existing_rows)

    merged_rows = [
        (1, 1, "Ashby", 2, 55),
        *existing_rows[1:],
        (4, 1, "Brook", None, 45),
    ]
    actions = ["updated", "unchanged", "unchanged", "inserted"]
    assert_same_rows(
        jobs.corrected_score_merge(spark, league.path, target),
        [(*values, action) for values, action in zip(merged_rows, actions)],
    )
    assert_same_rows(
        jobs.corrected_score_merge(spark, league.path, target),
        [(*values, "unchanged") for values in merged_rows],
    )


def test_rerun_parses_only_new_pages_and_pages_with_changed_dependencies(
    spark, league, target, monkeypatch
):
    def run_ingest():
        parsed_page_ids.clear()
        return {
            row[0]: row[2:]
            for row in rows(jobs.match_report_ingest(spark, league.path, target))
        }

    def spy_parse_sections(pages_df, *sections):
        parsed_page_ids.extend(
            page_id for (page_id,) in rows(pages_df.select("page_id"))
        )
        return parse_sections(pages_df, *sections)

    parsed_page_ids = []
    pages = [
        make_fetch_row(1, "report", make_report_html(home=["Stranger"]), match_id=1),
        make_fetch_row(2, "report", None, match_id=2),
    ]
    monkeypatch.setattr(incremental, "parse_sections", spy_parse_sections)
    fill_two_club_league(league, *pages)
    assert run_ingest()[1] == ("loaded", 0, 0, 2)
    written_paths = set(Path(target).rglob("*"))
    assert (
        run_ingest()[1] == ("skipped", 0, 0, 0)
        and parsed_page_ids == []
        and set(Path(target).rglob("*")) == written_paths
    )
    fill_two_club_league(
        league, *pages, make_fetch_row(3, "report", ONE_NIL_REPORT, match_id=2)
    )
    assert run_ingest()[2] == ("loaded", 3, 1, 2) and parsed_page_ids == [3]
    league.fill(club_member=[(9, "Stranger", None, None, "Ashby")])
    assert run_ingest() == {1: ("resumed", 1, 0, 0), 2: ("skipped", 0, 0, 0)}


def test_fact_files_match_fact_tables_after_failure_and_retry(
    spark, source, target, monkeypatch
):
    def inject_failure(csv_table, incoming):
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        patch.setattr(CsvTable, "_admit", inject_failure)
        jobs.pages_to_fact_files(spark, source, target)
    assert {
        row[3] for row in rows(jobs.pages_to_fact_files(spark, source, target))
    } == {0}
    jobs.match_report_ingest(spark, source, f"{target}/tables")
    for name in FACT_TABLES:
        csv_df = read_csv(spark, f"{target}/{name}.csv", TABLES[name])
        assert_same_rows(csv_df, read_table(spark, f"{target}/tables", name))
    header, *lines = read_csv_lines(f"{target}/player_stat.csv")
    assert header == ",".join(TABLES["player_stat"].names) and lines[-1].endswith(
        ",NULL,FALSE,FALSE,TRUE"
    )


def test_fact_files_start_at_id_one_and_have_control_totals(spark, league):
    totals = rows(
        jobs.pages_to_fact_files(
            spark,
            fill_two_club_league(
                league, make_fetch_row(1, "report", ONE_NIL_REPORT, match_id=1)
            ),
        )
    )
    assert len(totals) == 46 + 12 + 5
    assert {
        ("player_stat", "stat_id", 3, 3, 3, 6),
        ("player_stat", "touches", 3, 3, 2, 42),
        ("player_stat", "started", 3, 3, 3, 3),
        ("goal", "assist_id", 1, 1, 0, 0),
        ("club_stat", "club", 2, 2, 2, 10),
    } <= set(totals)


def test_load_parses_each_existing_fact_file_record_once(
    spark, source, target, monkeypatch
):
    parse_count = spark.sparkContext.accumulator(0)
    original_read = CsvTable.read
    counting_udf = udf(
        lambda _: parse_count.add(1) or True, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        CsvTable,
        "read",
        lambda csv_table: original_read(csv_table).filter(counting_udf("match_id")),
    )
    totals_df = jobs.pages_to_fact_files(spark, source, target)
    assert parse_count.value == 2 + 1 + 1
    assert ("goal", "goal_id", 3, 2, 3, 5 + 6 + 7) in rows(totals_df)


def test_control_totals_do_not_reparse_existing_records(
    spark, source, target, monkeypatch
):
    parse_count = spark.sparkContext.accumulator(0)
    original_read = CsvTable.read
    counting_udf = udf(
        lambda _: parse_count.add(1) or True, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        CsvTable,
        "read",
        lambda csv_table: original_read(csv_table).filter(counting_udf("match_id")),
    )
    assert ("goal", "goal_id", 3, 2, 3, 5 + 6 + 7) in rows(
        jobs.pages_to_fact_files(spark, source, target)
    )
    assert parse_count.value == 2 + 1 + 1


def test_control_totals_are_exact_across_blocks_with_nulls_duplicates_and_large_ids(
    spark, league, target, monkeypatch
):
    monkeypatch.setattr(loading, "BLOCK_ROWS", 2)
    max_long, max_int = 2**63 - 1, 2**31 - 1
    stats = [
        (1, 1, max_long, max_int),
        (1, 1, max_long, max_int),
        (2, None, None, None),
        (3, None, -1, 1),
        (4, 1),
    ]
    fill_two_club_league(
        league,
        make_fetch_row(1, "report", make_report_html(home=["Ann Lee"]), match_id=1),
    )
    source = league.fill(
        player_stat=stats, club_stat=[(7, None, ""), (7, None, "Díaz")]
    )
    for appended_count in 2, 0:
        assert {
            ("player_stat", "match_id", 5, 0, 3, 3),
            ("player_stat", "member_id", 5, 0, 3, 2 * max_long - 1),
            ("player_stat", "minutes", 5, 0, 3, 2 * max_int + 1),
            ("player_stat", "xg", 5, 0, 0, 0),
            ("goal", "goal_id", 0, 0, 0, 0),
            ("club_stat", "club_stat_id", 4, appended_count, 4, 7 + 7 + 8 + 9),
            ("club_stat", "club", 4, appended_count, 3, 14),
        } <= set(rows(jobs.pages_to_fact_files(spark, source, target)))


def test_rejects_are_deduplicated_by_name_and_reason_and_exclude_empty_names(
    spark, league
):
    stat_table = table(
        "a_summary",
        *(row(name, goals=1) for name in ("Ann Lee", "Nobody", "Nobody", "", None)),
    )
    shot = row(
        player="Nobody", outcome="Goal", sca_1_player="Unseen", sca_1_type="Pass (Live)"
    )
    html = make_report_html(
        home=["Ann Lee", "Nobody", ""], tables=[stat_table], home_shots=[shot, shot]
    )
    source = fill_two_club_league(
        league,
        *[
            make_fetch_row(1, "report", html, match_id=1),
            make_fetch_row(2, "report", None),
        ]
        * 2,
    )
    name_rejects = [
        (1, reason, "home", "Nobody", 1)
        for reason in ("unknown_member", "unmatched_stat_row", "unknown_scorer")
    ]
    assert_same_rows(
        jobs.ingest_rejects(spark, source),
        [*name_rejects, (2, "incomplete_page", None, None, None)],
    )
