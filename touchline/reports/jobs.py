"""Job entry points for the standard reports. ``source`` is a league folder.

Reports cover all stored matches by default. Pass ``season`` to limit them to July of that year through the next June.
"""

from collections.abc import Sequence
from functools import partial
from importlib import resources
from itertools import count
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from touchline.deliveries.jobs import csv_full_refresh
from touchline.deliveries.refresh import publish_league
from touchline.extraction.schedules import STATS_BASE_URL
from touchline.extraction.stadiums import LEAGUE_BASE_URL
from touchline.functions.football import PENALTY_BOX_YARDS, season_start
from touchline.ingestion.rebuild import build_tables_from_pages
from touchline.operators.combine import create_small_dataframe, union_all
from touchline.plans.results import get_match_dates
from touchline.quality.constraints import find_constraint_violations
from touchline.reports import pack, standard
from touchline.reports.script import run_sql_script
from touchline.schemas import FACT_TABLES
from touchline.session import create_memory_bounded_session, run_concurrently
from touchline.sources import catalog, published
from touchline.sources.pages import read_pages
from touchline.sources.tables import read_table, read_tables, write_output
from touchline.workspace import materialize, resolve_output_folder

__all__ = [
    "venues_by_age",
    "members_of_nationality",
    "long_range_goals",
    "biggest_score",
    "possession_ranking",
    "top_scorers",
    "highest_paid_player",
    "substitute_scorers",
    "goal_contributions",
    "league_table",
    "club_xg_shortfall",
    "finishing",
    "shot_creators",
    "defensive_ranking",
    "goalkeeping",
    "report_pack",
    "season_reports",
    "csv_to_reports",
    "crawl_to_database",
    "sql_script_run",
]

_REPORTED_TABLES = ("venue", "club", "club_member", "player", "contract", *FACT_TABLES)


def venues_by_age(spark: SparkSession, source: str) -> DataFrame:
    """List venues from oldest to newest."""
    return standard.venues_by_age(**read_tables(spark, source, "venue"))


def members_of_nationality(
    spark: SparkSession, source: str, nationality: str = standard.NATIONALITY
) -> DataFrame:
    """Count the players and managers of the given nationality."""
    return standard.members_of_nationality(
        **read_tables(spark, source, "club_member"), nationality=nationality
    )


def long_range_goals(
    spark: SparkSession,
    source: str,
    yards: int = PENALTY_BOX_YARDS,
    season: int | None = None,
) -> DataFrame:
    """Count the goals scored from outside the penalty box."""
    return standard.long_range_goals(
        **_read_season_tables(spark, source, season, "goal"), yards=yards
    )


def biggest_score(
    spark: SparkSession, source: str, k: int = 1, season: int | None = None
) -> DataFrame:
    """Find the most goals scored by a club in a single match."""
    return standard.biggest_score(
        **_read_season_tables(spark, source, season, "club_stat"), k=k
    )


def possession_ranking(
    spark: SparkSession, source: str, season: int | None = None
) -> DataFrame:
    """Rank clubs by average possession."""
    return standard.possession_ranking(
        **_read_season_tables(spark, source, season, "club_stat")
    )


def top_scorers(
    spark: SparkSession, source: str, season: int | None = None
) -> DataFrame:
    """Rank players by goals."""
    return standard.top_scorers(**_read_player_tables(spark, source, season))


def highest_paid_player(spark: SparkSession, source: str, k: int = 1) -> DataFrame:
    """Find the player with the highest weekly wage."""
    return standard.highest_paid_player(
        **read_tables(spark, source, "club_member", "contract", "player"), k=k
    )


def substitute_scorers(
    spark: SparkSession, source: str, season: int | None = None
) -> DataFrame:
    """Rank players by goals scored as a substitute."""
    return standard.substitute_scorers(**_read_player_tables(spark, source, season))


def goal_contributions(
    spark: SparkSession,
    source: str,
    as_of: str | None = None,
    season: int | None = None,
) -> DataFrame:
    """Rank players by goals plus assists, including their market value and age."""
    return standard.goal_contributions(
        **_read_player_tables(spark, source, season),
        as_of=as_of or season_start(season),
    )


def league_table(
    spark: SparkSession, source: str, season: int | None = None
) -> DataFrame:
    """Rank clubs by points and goal difference."""
    return standard.league_table(
        **_read_season_tables(spark, source, season, "club", "club_stat")
    )


def club_xg_shortfall(
    spark: SparkSession, source: str, k: int = 1, season: int | None = None
) -> DataFrame:
    """Find the club that most underperformed its expected goals (xG)."""
    return standard.club_xg_shortfall(
        **_read_season_tables(
            spark, source, season, "club_stat", "player_stat", "club_member"
        ),
        k=k,
    )


def finishing(
    spark: SparkSession,
    source: str,
    min_xg: float = standard.MIN_XG,
    season: int | None = None,
) -> DataFrame:
    """Rank players by goals minus expected goals (xG)."""
    return standard.finishing(
        **_read_player_tables(spark, source, season, "club"), min_xg=min_xg
    )


def shot_creators(
    spark: SparkSession, source: str, season: int | None = None
) -> DataFrame:
    """Rank players by shot-creating actions."""
    return standard.shot_creators(**_read_player_tables(spark, source, season))


def defensive_ranking(
    spark: SparkSession,
    source: str,
    positions: Sequence[str] = standard.DEFENSIVE_POSITIONS,
    season: int | None = None,
) -> DataFrame:
    """Rank defenders and midfielders by total defensive actions."""
    return standard.defensive_ranking(
        **_read_player_tables(spark, source, season), positions=positions
    )


def goalkeeping(
    spark: SparkSession,
    source: str,
    min_saves: int = standard.MIN_SAVES,
    season: int | None = None,
) -> DataFrame:
    """Rank goalkeepers by goals prevented."""
    return standard.goalkeeping(
        **_read_player_tables(spark, source, season), min_saves=min_saves
    )


def report_pack(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    nationality: str = standard.NATIONALITY,
    yards: int = PENALTY_BOX_YARDS,
    k: int = 1,
    as_of: str | None = None,
    min_xg: float = standard.MIN_XG,
    positions: Sequence[str] = standard.DEFENSIVE_POSITIONS,
    min_saves: int = standard.MIN_SAVES,
    season: int | None = None,
) -> DataFrame:
    """Publish all fifteen reports and return their row counts.

    Each report overwrites the Parquet folder ``<target>/<report>``. Reading the files in name order preserves the
    report's row order.
    """
    options = {
        "nationality": nationality,
        "yards": yards,
        "k": k,
        "min_xg": min_xg,
        "min_saves": min_saves,
    }
    tables = _read_season_tables(spark, source, season, *_REPORTED_TABLES)
    reports = pack.build_reports(
        tables, as_of=as_of or season_start(season), positions=positions, **options
    )
    written_reports = pack.write_reports(reports, resolve_output_folder(spark, target))
    row_counts = run_concurrently(
        spark, [report.count for report in written_reports.values()]
    )
    return create_small_dataframe(
        spark,
        zip(written_reports, count(1), row_counts),
        "report string, report_no int, row_count bigint",
    )


def season_reports(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    seasons: Sequence[int] = (),
) -> DataFrame:
    """Publish all fifteen reports per season, defaulting to every season with a dated fixture.

    The fact tables are partitioned by season once, then the seasons are published concurrently. Each season overwrites
    only its own ``<target>/season=<year>/<report>`` folders. Returns each report's row count and the name and value
    from its first row.
    """
    spark = create_memory_bounded_session(spark)
    target, tables = resolve_output_folder(spark, target), read_tables(
        spark, source, *_REPORTED_TABLES
    )
    matches = get_match_dates(read_table(spark, source, "fixture")).drop("date")
    seasons = sorted(
        set(seasons)
        or {row.season for row in matches.select("season").distinct().collect()}
    )
    matches = matches.filter(col("season").isin(seasons))
    projected_facts = (
        tables[name].select(*standard.FACT_COLUMNS[name]) for name in FACT_TABLES
    )
    partition_jobs = [
        partial(
            materialize, df.join(matches.hint("shuffle_hash"), "match_id"), "season"
        )
        for df in projected_facts
    ]
    facts = dict(zip(FACT_TABLES, run_concurrently(spark, partition_jobs)))

    def publish_season(season: int) -> DataFrame:
        season_facts = {
            name: df.filter(col("season") == season).drop("season")
            for name, df in facts.items()
        }
        reports = pack.build_reports(tables | season_facts, as_of=season_start(season))
        written_reports = pack.write_reports(reports, f"{target}/season={season}")
        return pack.summarize_reports(written_reports).withColumn("season", lit(season))

    empty_summary = create_small_dataframe(
        spark,
        [],
        "season int, report string, row_count long, leader string, top_value decimal(24, 2)",
    )
    summary = union_all(
        [
            empty_summary,
            *run_concurrently(
                spark, [partial(publish_season, season) for season in seasons]
            ),
        ]
    )
    return pack.add_empty_report_rows(
        summary, create_small_dataframe(spark, zip(seasons), "season int")
    )


def csv_to_reports(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    database: str = "delivered",
    location: str | None = None,
) -> DataFrame:
    """Load each league's latest valid CSV delivery into a persistent database and publish its fifteen reports.

    ``csv_full_refresh`` stores the tables and violations in ``location`` (default ``<target>/database``). The tables
    include a league column and can be queried in SQL as, for example, ``delivered.club``; other sessions must call
    ``catalog.open_database`` first. Reports overwrite ``<target>/<report>``. Returns, per league, each report's row
    count and the name and value from its first row.
    """
    target = resolve_output_folder(spark, target)
    location = location or f"{target}/database"
    csv_full_refresh(spark, source, location)
    catalog.create_published_views(spark, database, location)
    spark = create_memory_bounded_session(spark)
    tables = {
        name: spark.table(catalog.get_qualified_name(database, name)).drop("delivery")
        for name in _REPORTED_TABLES
    }
    leagues = published.get_delivery_registry(spark, location).read().drop("load")
    written_reports = pack.write_reports(
        pack.build_league_reports(tables, leagues), target
    )
    return pack.add_empty_report_rows(
        pack.summarize_reports(written_reports, "league"), leagues
    )


def crawl_to_database(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tables: str | None = None,
    stats_site: str = STATS_BASE_URL,
    league_site: str = LEAGUE_BASE_URL,
) -> DataFrame:
    """Build all ten tables from saved pages and five manually maintained tables, then publish the fifteen reports.

    Clubs, members, players, managers and contracts are read from the league folder ``tables`` (default ``source``).
    All ten tables in the league folder ``<target>/database`` are replaced together. Rejected input is written to
    ``<target>/rejects``. Rows that violate a constraint are retained and listed in ``<target>/violations``. Reports
    overwrite ``<target>/<report>``. Returns the row count of each table and report, and the name and value from each
    report's first row.
    """
    spark, target = create_memory_bounded_session(spark), resolve_output_folder(
        spark, target
    )
    reference_tables = read_tables(
        spark, tables or source, "club", "club_member", "player", "manager", "contract"
    )
    crawled_tables, rejects = build_tables_from_pages(
        read_pages(spark, source),
        reference_tables["club_member"],
        stats_site,
        league_site,
    )
    stored_tables = publish_league(
        reference_tables | crawled_tables,
        f"{target}/database",
        partial(write_output, rejects, f"{target}/rejects"),
    )
    written_reports, _ = run_concurrently(
        spark,
        [
            lambda: pack.write_reports(pack.build_reports(stored_tables), target),
            lambda: write_output(
                find_constraint_violations(stored_tables), f"{target}/violations"
            ),
        ],
    )
    outputs = [
        *(("table", name) for name in stored_tables),
        *(("report", name) for name in written_reports),
    ]
    table_rows = union_all(
        table.select(lit(name).alias("name")) for name, table in stored_tables.items()
    )
    table_counts = table_rows.groupBy("name").agg(F.count("*").alias("row_count"))
    output_stats = union_all(
        [
            pack.summarize_reports(written_reports).withColumnRenamed("report", "name"),
            table_counts,
        ]
    )
    summary = create_small_dataframe(spark, outputs, "kind string, name string").join(
        output_stats, "name", "left"
    )
    return summary.fillna({"row_count": 0}).select(
        "kind", "name", "row_count", "leader", "top_value"
    )


def sql_script_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    script: str | None = None,
) -> DataFrame:
    """Run a SQL script against the ten tables and write the result of each query.

    ``script`` is a local file path and defaults to the bundled season review.
    Each run writes to a new folder ``<target>/run_<n>``. Returns the run log, with each query's title, status and
    row count.
    """
    script_path = (
        Path(script) if script else resources.files(__package__) / "season_review.sql"
    )
    script_text = script_path.read_text(encoding="utf-8-sig")
    return run_sql_script(
        spark,
        read_tables(spark, source),
        script_text,
        resolve_output_folder(spark, target),
    )


def _read_season_tables(
    spark: SparkSession, source: str, season: int | None, *names: str
) -> dict[str, DataFrame]:
    """Read the named tables, filtering fact tables to matches dated in ``season`` if one is given."""
    tables = read_tables(spark, source, *names)
    if season is None:
        return tables
    matches = get_match_dates(read_table(spark, source, "fixture")).filter(
        col("season") == season
    )
    return tables | {
        name: tables[name].join(matches, "match_id", "left_semi")
        for name in names
        if name in FACT_TABLES
    }


def _read_player_tables(
    spark: SparkSession, source: str, season: int | None, *extra_tables: str
) -> dict[str, DataFrame]:
    return _read_season_tables(
        spark, source, season, "club_member", "player", "player_stat", *extra_tables
    )
