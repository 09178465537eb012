import datetime
import random
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.by_hand.deliveries import DeliveryOracle
from tests.made_up import VALID_FILES, delivery, make_file_row
from tests.support import assert_same_rows, rows, stopped_before_writing
from tests.test_functions import EDGE_CASE_VALUES
from touchline.deliveries import jobs
from touchline.schemas import TABLES
from touchline.sources import files as paths
from touchline.sources.csv import read_delivered_files
from touchline.sources.published import read_published
from touchline.sources.tables import read_table

# File overrides that inject one violation per delivery, keyed by the validation rule violated.
FAULT_CASES = {
    "missing_table": {"manager": None},
    "ragged": {"manager": "member_id,titles\n7\n"},
    "unreadable": {"manager": "member_id,titles\n7,many\n"},
    "too_long": {"player": f"member_id,position\n7,{'é' * 51}\n"},
    "null_key": {"manager": "titles\n3\n"},
    "duplicate_key": {"manager": "member_id\n7\n7.0\n"},
    "orphan": {"manager": "member_id\n8\n"},
    "not_unique": {"club": "name,stadium\nAshby,Mill Lane\nBrook,Mill Lane\n"},
    "not_allowed": {"goal": "goal_id,method\n1,penalty\n"},
}


def test_csv_read_maps_columns_by_name_and_preserves_text(spark, league):
    content = "\N{BOM}height,name,note,member_id\r\n\r\n"
    content += '1.805," Lee, ""Ann""\nJr",x,7.0\r\n1,2\r\n10.00,"NA",,x\n1, NA,,8'
    league.fill(
        csv_file=[
            make_file_row(1, "club_member", content),
            make_file_row(2, "club_member", ""),
            make_file_row(3, "club", "name\nAshby"),
        ]
    )
    assert_same_rows(
        jobs.csv_read_members(spark, league.path),
        [
            (1, 1, 7, ' Lee, "Ann"\nJr', None, None, None, Decimal("1.81")),
            (1, 3, None, None, None, None, None, None),
            (1, 4, 8, " NA", None, None, None, 1),
        ],
    )
    counts_df = (
        jobs.csv_missing_values(spark, league.path)
        .filter("table_name = 'club_member'")
        .drop("league", "table_name")
    )
    assert_same_rows(
        counts_df,
        [
            ("height", 3, 0, 0),
            ("name", 3, 1, 0),
            ("note", 3, 2, 2),
            ("member_id", 3, 0, 0),
        ],
    )


def test_type_validation_matches_oracle_for_edge_case_values(spark, league, target):
    date_strings = [
        f"2023-{month:02d}-{day}"
        for month in range(14)
        for day in ("00", 28, 29, 30, 31, 32)
    ]
    raw_values = [
        *filter(None, EDGE_CASE_VALUES),
        *date_strings,
        "9" * 9,
        "9" * 10,
        "9.99",
        "10",
        "N/A",
        "null",
        "😀" * 50,
        "x" * 51,
        "x" * 101,
    ]
    files = []
    for index, (name, schema) in enumerate(TABLES.items()):
        header = (
            random.Random(index).sample(schema.names, len(schema))
            if index % 2
            else schema.names
        )
        lines = (
            ",".join(f'"{value}"' * (column == tested_column) for column in header)
            for tested_column in header[:12]
            for value in raw_values
        )
        files.append(make_file_row(index, name, "\n".join([",".join(header), *lines])))
    oracle = DeliveryOracle(league.fill(csv_file=files))
    assert_same_rows(
        jobs.check_cell_types(spark, league.path, target), oracle.check_cell_types()
    )
    assert spark.read.parquet(f"{target}/quarantine/faulty_records").count() == sum(
        bool(record.faults) for record in oracle.records
    )
    for name, schema in TABLES.items():
        valid_rows = [
            tuple(record.row.values())
            for record in oracle.well_formed(name)
            if not record.faults
        ]
        assert_same_rows(
            spark.read.parquet(f"{target}/typed/{name}").select(*schema.names),
            valid_rows,
        )


def test_primary_keys_are_checked_across_files_within_each_delivery(spark, league):
    league.fill(
        csv_file=[
            make_file_row(1, "player", "member_id\n7\nx\nNA\n8\n8,8"),
            make_file_row(2, "player", "member_id\n007.0"),
            make_file_row(3, "player", "member_id\n8", delivery=2),
            make_file_row(4, "club", "name\nA\na\nA \nA"),
            make_file_row(5, "notes", "id\n1\n1"),
        ]
    )
    expected = [
        ("player", "7", "duplicate_key", 2),
        ("player", None, "null_key", 2),
        ("club", "A", "duplicate_key", 2),
    ]
    assert_same_rows(
        jobs.check_primary_keys(spark, league.path),
        [("North", 1, *violation) for violation in expected],
    )


def test_each_violation_type_rejects_delivery(spark, league, target):
    invalid_files = [
        file_row
        for delivery_id, overrides in enumerate(FAULT_CASES.values(), 3)
        for file_row in delivery(delivery_id, **overrides)
    ]
    league.fill(
        csv_file=[
            *delivery(1),
            *delivery(2),
            make_file_row(1, "notes", "a\n1,2", delivery=2),
            *invalid_files,
        ]
    )
    summary_df = jobs.csv_full_refresh(spark, league.path, target).filter(
        "table_name = 'venue'"
    )
    rejected = [
        (delivery_id, "refused", 1, 0) for delivery_id, _ in enumerate(FAULT_CASES, 3)
    ]
    assert_same_rows(
        summary_df.drop("league", "table_name"),
        [(1, "superseded", 1, 0), (2, "published", 1, 1), *rejected],
    )
    assert_same_rows(
        spark.read.parquet(f"{target}/violations").select("delivery", "rule"),
        enumerate(FAULT_CASES, 3),
    )
    goals_df = read_published(spark, target, "goal")
    assert rows(goals_df.select("delivery", "body_part", "method", "assist_id")) == [
        (2, "Other", None, None)
    ]


def test_readers_see_previous_tables_until_refresh_commits(spark, league, target):
    def read_published_deliveries():
        tables = {
            name: read_published(spark, target, name) for name in ("venue", "goal")
        }
        return {
            name: sorted(rows(df.select("league", "delivery")))
            for name, df in tables.items()
        }

    assert read_published_deliveries() == {"venue": [], "goal": []}
    initial_files = [*delivery(1), *delivery(5, "South"), *delivery(7, "West")]
    jobs.csv_full_refresh(spark, league.fill(csv_file=initial_files), target)
    league.fill(
        csv_file=[
            *delivery(2),
            *delivery(4, "South"),
            *delivery(8, "West", **FAULT_CASES["orphan"]),
        ]
    )
    with stopped_before_writing("published", "replace"):
        jobs.csv_full_refresh(spark, league.path, target)
    assert read_published_deliveries() == dict.fromkeys(
        ("venue", "goal"), [("North", 1), ("South", 5), ("West", 7)]
    )
    statuses_df = (
        jobs.csv_full_refresh(spark, league.path, target)
        .select("league", "status")
        .distinct()
    )
    assert_same_rows(
        statuses_df,
        [("North", "published"), ("South", "superseded"), ("West", "refused")],
    )
    assert read_published_deliveries() == dict.fromkeys(
        ("venue", "goal"), [("North", 2), ("South", 5), ("West", 7)]
    )


def test_csv_directory_is_read_as_delivery(spark, tmp_path, target):
    source_dir = tmp_path / "files"
    (source_dir / "league=Far North/delivery=2/club_member").mkdir(parents=True)
    (source_dir / "league=Far North/delivery=2/club_member/part-1.csv").write_text(
        "name\nZoë", encoding="utf-8"
    )
    for name, content in VALID_FILES.items():
        (source_dir / f"{name}.csv").write_text(content)
    assert_same_rows(
        jobs.csv_read_members(spark, str(source_dir)).select("member_id", "name"),
        [(7, "Ann Lee"), (None, "Zoë")],
    )
    statuses_df = (
        jobs.csv_full_refresh(spark, str(source_dir), target)
        .select("league", "delivery", "status")
        .distinct()
    )
    assert_same_rows(
        statuses_df, [("default", 1, "published"), ("Far North", 2, "refused")]
    )
    assert rows(read_table(spark, target, "venue")) == [("Mill Lane", None, 900, None)]


def collect_goal_files(spark, data_dir):
    return sorted(
        rows(
            read_delivered_files(spark, data_dir).select(
                "league", "delivery", "table_name", "content"
            )
        )
    )


def test_backfill_is_idempotent(spark, league, target):
    legacy_csv = "minute,goal_id,club,xg\n45+2,1,NA,lots\n47,2, A ,0.5\n45+,x,B,\n90\n"
    league.fill(
        csv_file=[
            make_file_row(1, "goal", legacy_csv),
            make_file_row(
                2, "goal", "goal_id,minute,half,body_part\n4,47,1,Head\n5,47,?,\n"
            ),
        ]
    )
    expected = [
        (1, 1, 1, 47, 1),
        (1, 2, 2, 47, 2),
        (1, 3, None, None, None),
        (2, 1, 4, 47, 1),
        (2, 2, 5, 47, 2),
    ]
    assert_same_rows(
        jobs.goal_clock_backfill(spark, league.path, f"{target}/1"), expected
    )
    assert rows(
        spark.read.parquet(f"{target}/1/quarantine/ragged_goals").select(
            "record_no", "fields"
        )
    ) == [(4, ["90"])]
    output_files = collect_goal_files(spark, f"{target}/1")
    assert output_files == [
        ("North", 1, "goal", "goal_id,minute,half,body_part\n4,47,1,Head\n5,47,2,\n"),
        (
            "North",
            1,
            "goal",
            "minute,goal_id,club,xg,half\n47,1,NA,lots,1\n47,2, A ,0.5,2\nNULL,x,B,,NULL\n",
        ),
    ]

    rerun_df = jobs.goal_clock_backfill(spark, f"{target}/1", f"{target}/2")
    assert_same_rows(
        rerun_df.drop("file_id", "record_no"), [record[2:] for record in expected]
    )
    assert collect_goal_files(spark, f"{target}/2") == output_files


def test_backfill_preserves_columns_league_and_delivery_per_file(spark, league, target):
    csv_with_notes = (
        'note,minute\n"a, ""b""\nc",999+1\nd,1000\ne,1000+1\nf,2147483648\n'
    )
    league.fill(
        csv_file=[
            make_file_row(1, "goal", csv_with_notes, 7, "A/B + é 5%"),
            make_file_row(2, "goal", "goal_id"),
            make_file_row(3, "goal", ""),
        ]
    )
    jobs.goal_clock_backfill(spark, league.path, target)
    assert collect_goal_files(spark, target) == [
        (
            "A/B + é 5%",
            7,
            "goal",
            'note,minute,half\n"a, ""b""\nc",1000,2\nd,1000,2\ne,NULL,NULL\nf,NULL,NULL\n',
        ),
        ("North", 1, "goal", "goal_id,minute,half\n"),
    ]


def test_backfill_writes_once_and_preserves_previous_output_on_failure(
    spark, league, target, monkeypatch
):
    def inject_failure(*_):
        raise RuntimeError("stopped by the test")

    def spy_write_text(writer, path):
        written_paths.append(path)
        original_write_text(writer, path)

    jobs.goal_clock_backfill(
        spark, league.fill(csv_file=[make_file_row(1, "goal", "minute\n1")]), target
    )
    league.fill(
        csv_file=[
            make_file_row(2, "goal", "minute,a\n2,x", 2),
            make_file_row(3, "goal", "minute,a,b\n3,x,y", 3),
        ]
    )
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        patch.setattr(paths, "name_after_folders", inject_failure)
        jobs.goal_clock_backfill(spark, league.path, target)
    assert collect_goal_files(spark, target) == [
        ("North", 1, "goal", "minute,half\n1,1\n")
    ]

    written_paths = []
    original_write_text = DataFrameWriter.text
    monkeypatch.setattr(DataFrameWriter, "text", spy_write_text)
    jobs.goal_clock_backfill(spark, league.path, target)
    contents = [content for *_, content in collect_goal_files(spark, target)]
    assert contents == ["minute,a,half\n2,x,1\n", "minute,a,b,half\n3,x,y,1\n"]
    assert (
        len(written_paths) == 1
        and Path(target, "goal.csv/league=North/delivery=3/goal-3.csv").is_file()
    )


def test_backfill_raises_when_target_is_source(spark, league):
    with pytest.raises(ValueError, match="must not be the folder"):
        jobs.goal_clock_backfill(spark, league.path, league.path + "/")


def test_appends_goals_from_latest_delivery_once(spark, league, target):
    league.fill(
        goal=[{"goal_id": 40, "match_id": 1}],
        csv_file=[
            make_file_row(1, "goal", "match_id\n5"),
            make_file_row(
                3,
                "goal",
                "goal_id,match_id,minute\n1,2,45+1\n1,2,45+1\n2,1,3\n3,x,4\n4",
                delivery=2,
            ),
            make_file_row(2, "goal", "body_part,match_id\n,3", delivery=2),
            make_file_row(4, "club", "name", delivery=3),
        ],
    )
    appended_df = jobs.csv_append_goals(spark, league.path, target).select(
        "goal_id", "match_id", "minute", "half", "body_part"
    )
    assert_same_rows(
        appended_df,
        [(41, 3, None, None, None), (42, 2, 46, 1, "Other"), (43, 2, 46, 1, "Other")],
    )
    assert rows(jobs.csv_append_goals(spark, league.path, target)) == []
    assert read_table(spark, target, "goal").count() == 4


def test_append_creates_goal_table_if_missing(spark, tmp_path, target):
    (tmp_path / "goal.csv").write_text("goal_id,match_id\n9,5\n")
    jobs.csv_append_goals(spark, str(tmp_path), target)
    assert rows(read_table(spark, target, "goal").select("goal_id", "match_id")) == [
        (1, 5)
    ]


@pytest.mark.parametrize("runs", [1, 2])
def test_contract_upsert_applies_latest_valid_record(spark, league, target, runs):
    league.fill(
        contract=[(1, "2020-01-01", "10.00"), (2, None, "20.00"), (3, None, "30.00")],
        csv_file=[
            make_file_row(
                1,
                "contract",
                "member_id,weekly_wage_pounds\n1,11\n1,12\n2,20\n3,£3\n,1\n5",
                delivery=2,
            ),
            make_file_row(
                2,
                "contract",
                "member_id,end_date\n1,2030-01-01\n4,2031-01-01",
                delivery=1,
            ),
        ],
    )
    merged_rows = [
        (1, None, 12, None),
        (2, None, 20, None),
        (3, None, 30, None),
        (4, None, None, datetime.date(2031, 1, 1)),
    ]
    actions = (
        ["updated", "unchanged", "unchanged", "inserted"]
        if runs == 1
        else ["unchanged"] * 4
    )
    result_df = [jobs.contract_upsert(spark, league.path, target) for _ in range(runs)][
        -1
    ]
    assert_same_rows(
        result_df, [(*values, action) for values, action in zip(merged_rows, actions)]
    )
    assert_same_rows(read_table(spark, target, "contract"), merged_rows)
    quarantined_df = spark.read.parquet(f"{target}/quarantine/contract_records").select(
        "record_no", "reason"
    )
    assert_same_rows(
        quarantined_df, [(4, "unreadable"), (5, "null_key"), (6, "ragged")]
    )
