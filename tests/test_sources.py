import datetime
import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from tests.made_up import make_standings_html
from tests.support import assert_same_rows, rows
from touchline.schemas import ID, TABLES, build_schema
from touchline.session import run_concurrently
from touchline.sources import files
from touchline.sources.csv import read_csv, write_csv
from touchline.sources.tables import conform_to_schema, read_table
from touchline.sources.versioned import VersionedTable
from touchline.workspace import materialize, get_shared_folder, short_lived_stages

# Synthetic names that are easily corrupted in a round trip through a file or database.
EDGE_CASE_NAMES = [
    " a ",
    "a",
    "A",
    "a ",
    'say "hi"',
    '"',
    "a,b",
    "a\r\nb",
    "a\nb",
    "\r",
    "back\\",
    '\\"',
    "#1",
    "Ñ 손 😀",
    "null",
    "x" * 300,
]


def test_versioned_table_reads_only_committed_changes(spark, target):
    table = VersionedTable(spark, target, build_schema(id=ID))
    assert (table.version(), rows(table.read())) == (0, [])
    table.append(spark.range(2))
    snapshot_df = table.read()
    with pytest.raises(Exception, match="half written"):
        table.replace(
            spark.range(9).filter(assert_true(col("id") < 8, "half written").isNull())
        )
    table.append(spark.range(2, 3))
    assert_same_rows(table.read(), [(0,), (1,), (2,)])
    table.replace(table.read().filter("id > 1"))
    assert (table.version(), rows(table.read())) == (3, [(2,)])
    assert_same_rows(snapshot_df, table.read(version=1))
    assert rows(table.append(spark.range(50), version=2)) == [(2,)]


def test_next_id_follows_max_id_across_commits(spark, target):
    table = VersionedTable(spark, target, build_schema(id=ID))
    assert table.next_id() == 1
    for start, end, expected_next_id in [
        (0, 0, 1),
        (-9, -5, -5),
        (3, 8, 8),
        (0, 2, 8),
        (0, 0, 8),
    ]:
        table.append(spark.range(start, end))
        assert table.next_id() == expected_next_id


def test_missing_table_error_includes_table_name(spark, target):
    with pytest.raises(FileNotFoundError, match="no table goal"):
        read_table(spark, target, "goal")


def test_missing_columns_are_filled_with_null_or_default(spark, target):
    write_csv(
        conform_to_schema(spark.sql("SELECT 'A' AS club, 1 AS goal_id"), "goal"), target
    )
    write_csv(
        conform_to_schema(spark.sql("SELECT NULL AS body_part, 2 AS goal_id"), "goal"),
        target,
        mode="append",
    )
    goals_df = read_csv(spark, target, TABLES["goal"]).select(
        "goal_id", "body_part", "club"
    )
    assert_same_rows(goals_df, [(1, "Other", "A"), (2, None, None)])


def test_only_short_lived_stages_are_cleaned_up(spark):
    persistent_df = materialize(spark.range(1))
    with short_lived_stages(spark):
        [temporary_df] = run_concurrently(spark, [lambda: materialize(spark.range(1))])
    assert [
        files.exists(spark, df.inputFiles()[0]) for df in (persistent_df, temporary_df)
    ] == [True, False]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_read_csv_fails_when_header_does_not_match_schema(spark, target):
    write_csv(spark.range(2).selectExpr("id AS b", "id AS a"), target)
    with pytest.raises(Exception, match="header does not conform|FAILED_READ_FILE"):
        read_csv(spark, target, build_schema(a=ID, b=ID)).collect()
