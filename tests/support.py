"""Test helpers for building small input datasets and comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from touchline.definitions import load_sql_definitions
from touchline.schemas import CSV_FILE_SCHEMA, SAVED_PAGE_SCHEMA, TABLES
from touchline.sources.versioned import VersionedTable

SCHEMAS = {**TABLES, "saved_page": SAVED_PAGE_SCHEMA, "csv_file": CSV_FILE_SCHEMA}


class LeagueFolder:
    """A league input directory with one Parquet file per table, each initially empty."""

    def __init__(self, path: Path):
        path.mkdir()
        self.path = str(path)
        self.fill(**dict.fromkeys(SCHEMAS, ()))

    def fill(self, **tables) -> str:
        """Overwrite tables with rows given as dicts or as tuples of the leading columns.

        Dates, timestamps and decimals may be passed as strings. Returns the directory path.
        """
        for name, input_rows in tables.items():
            schema = to_arrow_schema(SCHEMAS[name])
            row_dicts = [
                row if isinstance(row, dict) else dict(zip(schema.names, row))
                for row in input_rows
            ]
            columns = [
                pa.array([row.get(field.name) for row in row_dicts]).cast(field.type)
                for field in schema
            ]
            pq.write_table(pa.table(columns, schema), f"{self.path}/{name}.parquet")
        return self.path


def read_input_rows(input_dir: str, table_name: str) -> list[dict]:
    """Read an input table's rows without Spark."""
    return pq.read_table(f"{input_dir}/{table_name}.parquet").to_pylist()


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as tuples, preserving row order. Timestamps are in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match, counting duplicates and ignoring order. Floats are compared within ``tolerance``."""
    actual, expected = (
        rows(data) if isinstance(data, DataFrame | pa.Table) else list(data)
        for data in (actual, expected)
    )
    if not any(isinstance(value, float) for row in expected for value in row):
        unexpected = Counter(actual) - Counter(expected)
        missing = Counter(expected) - Counter(actual)
        assert (
            not unexpected and not missing
        ), f"surplus {list(unexpected)[:3]}, lacking {list(missing)[:3]}"
        return

    def sort_key(row):
        return repr(
            [None if isinstance(value, float | Decimal) else value for value in row]
        )

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        for a, b in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(a, float) and isinstance(b, float)
            assert (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
                if both_floats
                else a == b
            ), (actual_row, expected_row)


def run_sql(input_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a league directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{input_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_definition(actual: pa.Table, input_dir: str, job_name: str) -> None:
    """Assert that the result has the same column names, types and rows as the job's SQL definition."""
    expected = run_sql(input_dir, load_sql_definitions()[job_name])
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def read_csv_lines(csv_dir: str) -> list[str]:
    """Return the header of a CSV directory, followed by the sorted data lines from all its part files."""
    parts = [
        part.read_text(encoding="utf-8").splitlines()
        for part in Path(csv_dir).glob("*.csv")
    ]
    return [parts[0][0], *sorted(line for part in parts for line in part[1:])]


@contextmanager
def settings_changed(spark: SparkSession, settings: dict[str, str]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopped_before_writing(table: str, change: str, after: int = 0):
    """Inject a failure just before a write to ``table`` and assert that the block raises it.

    ``change`` names the ``VersionedTable`` method that appends to or replaces the table. The first ``after`` such
    writes are allowed through.
    """
    original_write = getattr(VersionedTable, change)
    write_counter = count()

    def failing_write(self, *args, **kwargs):
        if self.path.endswith(f"/{table}") and next(write_counter) >= after:
            raise RuntimeError("stopped by the test")
        return original_write(self, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(VersionedTable, change, failing_write)
        yield


@contextmanager
def planned_writes():
    """Capture the pre-execution physical plan of each DataFrame written to Parquet in the block."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        return original_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        yield plans
