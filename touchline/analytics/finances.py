"""Club wage bills and spending relative to performance."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    explode,
    lead,
    lit,
    month,
    sequence,
    try_divide,
    year,
    zeroifnull,
)

from touchline.plans.standings import aggregate_league_records, score_margins
from touchline.schemas import TOTAL


def monthly_wage_bill(contract: DataFrame, club_member: DataFrame) -> DataFrame:
    """Aggregate the contracts active on the first of each month per club: count, weekly wages and number expiring.

    Instead of exploding each contract into months, emit a positive delta at its start and a negative one after its end.
    A running sum, bounded by the number of calendar months, gives the club's totals, and only the intervals between
    deltas are exploded.
    """
    contract_periods = (
        contract.join(club_member.select("member_id", "club").dropna(), "member_id")
        .select(
            "club",
            zeroifnull("weekly_wage_pounds").alias("wage"),
            (_month_number(date_sub("start_date", 1)) + 1).alias("first"),
            _month_number(col("end_date")).alias("last"),
        )
        .filter("first <= last")
    )
    deltas = (
        contract_periods.selectExpr(
            "club",
            "stack(2, first, 1, wage, last + 1, -1, -wage) AS (month, step, wage)",
        )
        .groupBy("club", "month")
        .agg(
            F.sum("step").alias("step"),
            F.sum("wage").alias("wage"),
            count_if(col("step") < 0).alias("ended"),
        )
    )
    club_window = Window.partitionBy("club").orderBy("month")
    intervals = deltas.select(
        "club",
        col("month").alias("first"),
        (lead("month").over(club_window) - 1).alias("last"),
        F.sum("step").over(club_window).alias("contracts"),
        F.sum("wage").over(club_window).cast(TOTAL).alias("weekly_wages"),
        lead("ended").over(club_window).alias("ending"),
    )
    months = intervals.filter("contracts > 0").withColumn(
        "month", explode(sequence("first", "last"))
    )
    return months.selectExpr(
        "club",
        "make_date(month div 12, month % 12 + 1, 1) AS month_start",
        "contracts",
        "weekly_wages",
        "if(month = last, ending, 0) AS expiring",
    )


def club_overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize each registered club's stadium capacity, squad, manager titles, wages and all-time points."""
    member_totals = (
        tables["club_member"]
        .join(tables["player"].withColumn("plays", lit(True)), "member_id", "left")
        .join(tables["manager"], "member_id", "left")
        .join(tables["contract"], "member_id", "left")
        .groupBy("club")
        .agg(
            count("plays").alias("players"),
            F.sum("market_value_euros").alias("squad_value"),
            F.sum("titles").alias("manager_titles"),
            F.sum("weekly_wage_pounds").alias("weekly_wages"),
        )
    )
    overview = (
        tables["club"]
        .withColumnRenamed("name", "club")
        .join(tables["venue"].withColumnRenamed("name", "stadium"), "stadium", "left")
        .join(member_totals, "club", "left")
        .join(
            aggregate_league_records(score_margins(tables["club_stat"]), ["club"]),
            "club",
            "left",
        )
        .select(
            "club",
            "capacity",
            zeroifnull("players").alias("players"),
            zeroifnull("squad_value").cast(TOTAL).alias("squad_value"),
            zeroifnull("manager_titles").alias("manager_titles"),
            zeroifnull("weekly_wages").cast(TOTAL).alias("weekly_wages"),
            zeroifnull("points").alias("points"),
        )
    )
    return overview.withColumn(
        "wages_per_point", try_divide(col("weekly_wages").cast("double"), "points")
    )


def _month_number(date: Column) -> Column:
    return year(date) * 12 + month(date) - 1
