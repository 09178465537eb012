"""Per-task input, memory and shuffle size must stay bounded as the tables grow."""

import re
from pathlib import Path

import pyarrow as pa
import pytest

from tests.made_up import delivery, make_fetch_row
from tests.support import assert_same_rows, planned_writes, rows
from touchline.operators import linear, sieve
from touchline.schemas import ID, build_schema
from touchline.sources import csv
from touchline.sources.csv_table import CsvTable
from touchline.sources.pages import read_pages
from touchline.sources.tables import read_table


def test_csv_table_limits_records_per_file(spark, target, monkeypatch):
    monkeypatch.setattr(csv, "FILE_RECORDS", 4)
    table = CsvTable(spark, f"{target}/ids.csv", build_schema(id=ID)).open(
        spark.range(0, 10, 1, 1)
    )
    table.append(spark.range(10, 15, 1, 1))
    assert sorted(
        len(file.read_text().split()) - 1 for file in Path(table.path).glob("*.csv")
    ) == [1, 2, 4, 4, 4]
    assert_same_rows(table.read(), zip(range(15)))


def test_solver_propagation_shuffles_one_value_per_node(spark):
    nodes_df = spark.range(3).selectExpr("id AS node", "1D AS base", "1 AS scale")
    edges_df = spark.range(2).selectExpr(
        "id AS node", "id + 1 AS target", "0.5D AS weight"
    )
    with planned_writes() as plans:
        assert_same_rows(
            linear.solve(nodes_df, edges_df, 1e-9), [(0, 1.0), (1, 1.5), (2, 1.75)]
        )
    partial_aggregates = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "partial_sum((weight" in line
    ]
    assert partial_aggregates and all(
        line.count("partial_") == 1 for line in partial_aggregates
    )


def test_prefilter_false_positives_do_not_drop_or_add_rows(spark, monkeypatch):
    monkeypatch.setattr(sieve, "WORDS", 2)
    ids_df = spark.range(500).selectExpr("nullif(id, 1) AS id")
    keys_df = spark.range(0, 500, 5)
    assert (
        set(rows(keys_df))
        < set(rows(sieve.prefilter_by_keys(ids_df, keys_df, "id")))
        < set(rows(ids_df))
    )
    assert_same_rows(
        sieve.exclude_keys(ids_df, keys_df, "id"),
        set(rows(ids_df)) - set(rows(keys_df)),
    )


def test_pages_are_read_in_bounded_arrow_batches(spark, league):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    source = league.fill(
        saved_page=[make_fetch_row(n, "report", "x" * 500_000) for n in range(60)]
    )
    batch_sizes = [
        size
        for [size] in rows(
            read_pages(spark, source).mapInArrow(get_batch_sizes, "size long")
        )
    ]
    assert sum(batch_sizes) > 30_000_000 and max(batch_sizes) < 6_000_000
