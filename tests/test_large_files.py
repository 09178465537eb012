"""Tests that reading a file by byte range matches reading it whole. The malformed CSV data here is synthetic."""

import csv
import io
import random
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col, length, spark_partition_id

from tests.made_up import VALID_FILES
from tests.support import (
    assert_same_rows,
    rows,
    settings_changed,
    stopped_before_writing,
    read_input_rows,
)
from touchline.deliveries import jobs
from touchline.deliveries.records import split_records
from touchline.functions.values import MISSING_TOKENS
from touchline.schemas import TABLES
from touchline.sources import csv as csv_source
from touchline.sources import csv_ranges
from touchline.sources.csv import read_folder
from touchline.sources.tables import read_table
from touchline.streaming.deliveries import get_rejected_records_table
from touchline.streaming.jobs import stream_csv_load


@pytest.fixture
def in_ranges(spark, monkeypatch):
    """Run a function with a large-file threshold of ``piece`` bytes and input partitions of ``task`` bytes."""

    def run(action, piece, task):
        overrides = {
            "spark.sql.files.maxPartitionBytes": str(task),
            "spark.sql.files.openCostInBytes": "0",
        }
        with monkeypatch.context() as patch, settings_changed(spark, overrides):
            patch.setattr(csv_source, "PIECE_BYTES", piece)
            return action()

    return run


def write_files(folder: Path, contents: dict) -> str:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def to_csv_text(records, **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue()


def collect_records(spark, folder):
    records_df = split_records(read_folder(spark, folder))
    binary_columns = (col(name).cast("array<binary>") for name in ("header", "fields"))
    return sorted(rows(records_df.select("table_name", "record_no", *binary_columns)))


def test_parallel_read_of_single_file_preserves_record_numbers(
    spark, tmp_path, in_ranges, monkeypatch
):
    rng = random.Random(1)
    texts = [
        "plain",
        "",
        'a "b"',
        "c,d",
        "two\nlines",
        "\r\n\r\n",
        "é😀",
        '"\n"',
        "long\n" * 900,
    ]
    header = ["id", "first\nname", "note"]
    body = [[str(n), *rng.choices(texts, [30] * 8 + [1], k=2)] for n in range(900)]
    content = (
        "\N{BOM}\r\n"
        + to_csv_text([header, *body[:400]])
        + "\n" * 700
        + to_csv_text(body[400:], lineterminator="\n")
    )
    folder = write_files(tmp_path, {"goal.csv": content.removesuffix("\n")})

    def count_partitions_and_split(lines_df, *args):
        partition_counts.append(
            lines_df.select(spark_partition_id()).distinct().count()
        )
        return csv_ranges.record_pieces(lines_df, *args)

    partition_counts = []
    monkeypatch.setattr(csv_source, "record_pieces", count_partitions_and_split)
    expected = [
        ("goal", n, [*map(str.encode, header)], [*map(str.encode, fields)])
        for n, fields in enumerate(body, 1)
    ]
    assert (
        in_ranges(lambda: collect_records(spark, folder), piece=500, task=3000)
        == expected
    )
    assert partition_counts[0] > 10


@pytest.mark.parametrize(("piece", "task"), [(1, 4000), (23, 700)])
def test_range_read_matches_whole_file_read_for_arbitrary_bytes(
    spark, tmp_path, in_ranges, piece, task
):
    rng = random.Random(piece)
    tokens = [
        b"a",
        b"bc",
        b",",
        b'"',
        b'""',
        b"\n",
        b"\r\n",
        b"\r",
        b',"',
        b'"\n',
        b"\xff",
    ]
    contents = {}
    for n in range(60):
        weights = [rng.choice([0.03, 1, 3]) for _ in tokens]
        contents[f"noise{n}.csv"] = b"".join(
            rng.choices(tokens, weights, k=rng.choice([5, 40, 120, 700]))
        )
    contents["never closed.csv"] = 'a,b\n1,"open\n' + '2,""\n' * 400
    contents["closed at last.csv"] = 'a,b\n1,"open\n' + '2,""\n' * 400 + '"\n3,4'
    contents["late header.csv"] = "\n" * 900 + '"a' + "\n" * 900 + '",b\n1,2\n3,4'
    folder = write_files(tmp_path, contents)
    expected = collect_records(spark, folder)
    assert (
        len(expected) > 1000
        and in_ranges(lambda: collect_records(spark, folder), piece, task) == expected
    )


def test_unclosed_quote_does_not_produce_oversized_chunk(spark, tmp_path, in_ranges):
    folder = write_files(
        tmp_path,
        {"club.csv": 'name\n"Ashby\n' + "Brook\n" * 2000, "goal.csv": "\n" * 900},
    )
    sizes = in_ranges(
        lambda: rows(
            read_folder(spark, folder).select("table_name", length("content"))
        ),
        400,
        2000,
    )
    assert max(size for _, size in sizes) < 420 and {name for name, _ in sizes} == {
        "club",
        "goal",
    }


def test_file_id_is_independent_of_other_files_and_folder_location(spark, tmp_path):
    def get_file_ids(folder):
        return dict(rows(read_folder(spark, folder).select("path", "file_id")))

    initial_paths = [f"league=b/goal{suffix}.csv" for suffix in ("", "-2", "-10")]
    before = get_file_ids(
        write_files(tmp_path / "in", dict.fromkeys(initial_paths, "goal_id\n1"))
    )
    all_files = dict.fromkeys(
        [
            *initial_paths,
            "league=a/goal.csv",
            "league=b/club.csv",
            "league=b/x y%/goal.csv",
        ],
        "goal_id\n1",
    )
    after = get_file_ids(write_files(tmp_path / "moved é+%20", all_files))
    assert (
        before.items() < after.items()
        and len(set(after.values())) == len(all_files)
        and after.keys() == all_files.keys()
    )
    assert sorted(before, key=before.get) == initial_paths


def test_values_round_trip_through_one_file_per_table(
    spark, tiny, tmp_path, target, in_ranges
):
    tables = {name: read_input_rows(tiny, name)[:3000] for name in TABLES}
    contents = {}
    expected = []
    edge_case_names = (' "A", é\r\nB ', "NULL", "x" * 200)
    tables["club"] += [
        dict(name=name, founding_year=None, stadium="NA") for name in edge_case_names
    ]
    for name, table_rows in tables.items():
        header = random.Random(name).sample(TABLES[name].names, len(TABLES[name]))
        body = (
            ["NULL" if row[column] is None else row[column] for column in header]
            for row in table_rows
        )
        contents[f"{name}.csv"] = to_csv_text([header, *body])
        table_rows[:] = [
            tuple(None if value in MISSING_TOKENS else value for value in row.values())
            for row in table_rows
        ]
        for record_no, row in enumerate(table_rows, 1):
            numeric_sum = sum(value for value in row if type(value) in (int, Decimal))
            text_length = sum(len(value) for value in row if isinstance(value, str))
            expected.append(
                (
                    name,
                    record_no,
                    None if row[0] is None else str(row[0]),
                    row.count(None),
                    numeric_sum,
                    text_length,
                )
            )
    folder = write_files(tmp_path / "in", contents)
    totals_df = in_ranges(
        lambda: jobs.large_csv_load(spark, folder, target), piece=20_000, task=100_000
    )
    assert_same_rows(totals_df, expected)
    assert [dtype for _, dtype in totals_df.dtypes] == [
        "string",
        "bigint",
        "string",
        "int",
        "decimal(38,2)",
        "bigint",
    ]
    for name, table_rows in tables.items():
        assert_same_rows(read_table(spark, target, name), table_rows)


def test_load_replaces_tables_atomically_and_reports_errors_by_file_and_record(
    spark, tmp_path, target
):
    first_folder = write_files(
        tmp_path / "1",
        {f"{name}.csv": content for name, content in VALID_FILES.items()},
    )
    second_folder = write_files(
        tmp_path / "2", {"venue.csv": 'capacity,name\n5,"Two\nLines"\n\n6\nmany,Park\n'}
    )
    jobs.large_csv_load(spark, first_folder, target)
    with stopped_before_writing("published", "replace"):
        jobs.large_csv_load(spark, second_folder, target)
    assert rows(read_table(spark, target, "venue").select("name")) == [("Mill Lane",)]

    totals_df = jobs.large_csv_load(spark, second_folder, target)
    assert_same_rows(
        totals_df, [("venue", 1, "Two\nLines", 2, 5, 9), ("venue", 3, "Park", 3, 0, 4)]
    )
    assert rows(read_table(spark, target, "club")) == []
    errors_df = spark.read.parquet(f"{target}/quarantine/faulty_records").selectExpr(
        "path", "record_no", "inline(faults)"
    )
    expected = [
        ("venue.csv", 2, None, "ragged", None),
        ("venue.csv", 3, "capacity", "unreadable", "many"),
    ]
    assert_same_rows(errors_df, expected)


def test_large_goal_file_backfill_preserves_record_order_across_part_files(
    spark, tmp_path, target, in_ranges
):
    content = "goal_id,minute\n" + "".join(f"{n},45+2\n" for n in range(1, 301))
    folder = write_files(tmp_path / "in", {"goal.csv": content})
    actual = in_ranges(
        lambda: rows(jobs.goal_clock_backfill(spark, folder, target).drop("file_id")),
        300,
        1000,
    )
    assert sorted(actual) == [(n, n, 47, 1) for n in range(1, 301)]
    parts = [
        part.read_text().splitlines()
        for part in sorted(Path(target, "goal.csv").rglob("goal-*.csv"))
    ]
    assert len(parts) > 5 and {part[0] for part in parts} == {"goal_id,minute,half"}
    assert [line for part in parts for line in part[1:]] == [
        f"{n},47,1" for n in range(1, 301)
    ]


def test_streaming_load_of_large_file_keeps_last_valid_record_per_key(
    spark, tmp_path, target, in_ranges
):
    content = (
        "stat_id,goals\n" + "".join(f"{n % 2},{n}\n" for n in range(1, 201)) + "1,x\n"
    )
    folder = write_files(tmp_path / "in", {"player_stat.csv": content})
    result_df = in_ranges(
        lambda: stream_csv_load(spark, folder, target), piece=100, task=1 << 20
    )
    assert_same_rows(result_df.select("stat_id", "goals"), [(0, 200), (1, 199)])
    assert rows(
        get_rejected_records_table(spark, target).read().select("record_no")
    ) == [(201,)]
