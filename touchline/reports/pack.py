"""Build, write and summarize all fifteen standard reports as a batch."""

import inspect
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, lit, min_by, struct

from touchline.operators.combine import union_all
from touchline.reports import standard
from touchline.schemas import TOTAL
from touchline.session import run_concurrently
from touchline.sources.tables import write_output

REPORTS = (
    standard.venues_by_age,
    standard.members_of_nationality,
    standard.long_range_goals,
    standard.biggest_score,
    standard.possession_ranking,
    standard.top_scorers,
    standard.highest_paid_player,
    standard.substitute_scorers,
    standard.goal_contributions,
    standard.league_table,
    standard.club_xg_shortfall,
    standard.finishing,
    standard.shot_creators,
    standard.defensive_ranking,
    standard.goalkeeping,
)
COUNT_REPORTS = ("members_of_nationality", "long_range_goals")


def build_reports(
    tables: Mapping[str, DataFrame], **options: object
) -> dict[str, DataFrame]:
    """Build all reports, keyed by name. Tables and options are passed to each report by matching parameter name."""
    available_args = {**tables, **options}
    return {
        report.__name__: report(
            **{
                name: available_args[name]
                for name in inspect.signature(report).parameters
                if name in available_args
            }
        )
        for report in REPORTS
    }


def build_league_reports(
    tables: Mapping[str, DataFrame], leagues: DataFrame
) -> dict[str, DataFrame]:
    """Build all reports grouped by ``league``. The two count reports also include leagues with a count of 0."""
    reports = build_reports(tables, by=["league"])
    for name in COUNT_REPORTS:
        reports[name] = (
            leagues.select("league")
            .join(reports[name], "league", "left")
            .fillna(0)
            .orderBy("league")
        )
    return reports


def write_reports(
    reports: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Overwrite each Parquet folder ``<folder>/<report>`` and read it back. File name order preserves row order."""
    spark = next(iter(reports.values())).sparkSession
    write_jobs = [
        partial(write_output, report, f"{folder}/{name}")
        for name, report in reports.items()
    ]
    return dict(zip(reports, run_concurrently(spark, write_jobs)))


def summarize_reports(written_reports: Mapping[str, DataFrame], *by: str) -> DataFrame:
    """Return ``row_count`` and the first row's name and value for each non-empty written report, grouped by ``by``."""

    def select_summary_columns(name: str, report: DataFrame) -> DataFrame:
        report_columns = [column for column in report.columns if column not in by]
        return report.select(
            *by,
            lit(name).alias("report"),
            struct("_metadata.file_name", "_metadata.row_index").alias("place"),
            (lit(None) if name in COUNT_REPORTS else col(report_columns[0]))
            .cast("string")
            .alias("leader"),
            col("points" if name == "league_table" else report_columns[-1])
            .cast(TOTAL)
            .alias("top_value"),
        )

    report_rows = union_all(
        select_summary_columns(name, report) for name, report in written_reports.items()
    )
    first_row_aggs = (
        min_by(column, "place").alias(column) for column in ("leader", "top_value")
    )
    return report_rows.groupBy(*by, "report").agg(
        count("*").alias("row_count"), *first_row_aggs
    )


def add_empty_report_rows(summary: DataFrame, groups: DataFrame) -> DataFrame:
    """Add a zero-count row to the :func:`summarize_reports` output for each missing report and group.

    The first column of ``groups`` identifies the group and is used as a join key.
    """
    expected = groups.withColumn(
        "report", explode(lit([report.__name__ for report in REPORTS]))
    )
    return expected.join(summary, [groups.columns[0], "report"], "left").fillna(
        {"row_count": 0}
    )
