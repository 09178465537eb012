"""Run a script of ad hoc SQL queries against the ten tables."""

import re
from collections.abc import Mapping
from functools import partial
from itertools import count
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from touchline.operators.combine import create_small_dataframe
from touchline.session import run_concurrently
from touchline.sources import files
from touchline.sources.tables import write_output

_LOG_SCHEMA = "question_no int, title string, status string, row_count bigint, error string, run int"

# A semicolon inside a comment or quoted text does not terminate a statement.
_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_QUOTED_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_STATEMENT_RE = re.compile(
    rf"(?:{_COMMENT_PATTERN}|{_QUOTED_PATTERN}|[^;])+", re.DOTALL
)
_PREAMBLE_RE = re.compile(rf"(?:\s|{_COMMENT_PATTERN})*", re.DOTALL)


class SqlStatement(NamedTuple):
    """A single statement in a SQL script. The title is taken from the last comment line above it."""

    number: int
    title: str | None
    sql: str


def split_statements(script: str) -> list[SqlStatement]:
    """Split a SQL script into its semicolon-separated statements."""
    statements = []
    for raw_statement in _STATEMENT_RE.findall(script):
        preamble = _PREAMBLE_RE.match(raw_statement).group()
        if sql := raw_statement.removeprefix(preamble).strip():
            titles = re.findall(r"--[ \t]*(.*\S)", preamble)
            statements.append(
                SqlStatement(len(statements) + 1, titles[-1] if titles else None, sql)
            )
    return statements


def run_sql_script(
    spark: SparkSession, tables: Mapping[str, DataFrame], script: str, target: str
) -> DataFrame:
    """Write each query result to ``<target>/run_<n>/question_<number>``, then write and return the run's ``log``.

    A query that fails, for example on a misspelled column or division by zero, is logged as 'failed' and the rest
    still run. Each run increments the run number, so stale results cannot be mistaken for current ones. Only queries
    are accepted, so a script cannot modify a table.
    """
    run_folder_matches = (
        re.search(r"/run_(\d+)$", folder)
        for folder in files.matching(spark, f"{target}/run_*")
    )
    run_number = (
        max((int(match[1]) for match in run_folder_matches if match), default=0) + 1
    )
    folder = f"{target}/run_{run_number:03d}"
    jobs = [
        partial(_run_statement, spark, tables, statement, folder)
        for statement in split_statements(script)
    ]
    log = create_small_dataframe(
        spark,
        [(*entry, run_number) for entry in run_concurrently(spark, jobs)],
        _LOG_SCHEMA,
    )
    return write_output(log.coalesce(1), f"{folder}/log")


def make_column_names_unique(names: list[str]) -> list[str]:
    """Suffix duplicate column names with _2, _3, etc. Parquet rejects duplicates even if they differ in case."""
    used_names = {name.lower() for name in names}
    unique_names = []
    for name in names:
        if name.lower() in map(str.lower, unique_names):
            name = next(
                f"{name}_{n}"
                for n in count(2)
                if f"{name}_{n}".lower() not in used_names
            )
            used_names.add(name.lower())
        unique_names.append(name)
    return unique_names


def _run_statement(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    question: SqlStatement,
    target: str,
) -> tuple:
    # Expose the tables as CTEs; registering them in the session could shadow existing views.
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    query = question.sql.replace("{", "{{").replace("}", "}}")
    try:
        result = spark.sql(f"WITH {ctes} (\n{query}\n)", **tables)
        result = result.toDF(*make_column_names_unique(result.columns))
        row_count = write_output(
            result, f"{target}/question_{question.number:02d}"
        ).count()
    except PySparkException as error:
        return (
            question.number,
            question.title,
            "failed",
            None,
            str(error).strip().splitlines()[0],
        )
    return question.number, question.title, "answered", row_count, None
