"""Entry points for the streaming jobs.

Each job streams Parquet files from ``inbox``, resuming from its checkpoint in ``target``, and returns the resulting
table. It stops once it has caught up, unless given a trigger ``interval`` such as "1 minute". Without an inbox it
runs a backfill: the table in ``source`` is replayed in at least ``batches`` batches of up to about ``batch_rows``
rows each, skipping rows covered by an earlier backfill.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from touchline.schemas import CSV_SPLIT_SCHEMA, SAVED_PAGE_SCHEMA
from touchline.sources.csv import read_delivered_files
from touchline.sources.pages import read_pages
from touchline.sources.tables import read_table
from touchline.streaming import crawl, deliveries, matches, totals
from touchline.streaming.feeds import (
    FACT_ROWS_PER_BATCH,
    MAX_ROWS_PER_FILE,
    REPLAY_BATCHES,
    StreamingJob,
    foreach_batch_sink,
    foreach_id_range_sink,
)
from touchline.streaming.tables import RetentionManager
from touchline.workspace import resolve_output_folder

__all__ = [
    "stream_match_ingest",
    "stream_csv_load",
    "stream_league_table",
    "stream_player_totals",
    "stream_crawl_health",
]


def stream_match_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
    interval: str | None = None,
    batches: int = REPLAY_BATCHES,
    batch_rows: int = MAX_ROWS_PER_FILE,
) -> DataFrame:
    """Load each match into the three fact tables exactly once, when its first complete report arrives.

    Invalid pages and unmatched names are written to ``<target>/rejects``. Returns one summary row per loaded match.
    """
    target = resolve_output_folder(spark, target)
    sink = foreach_id_range_sink(
        matches.parse_batch, partial(matches.ingest_batch, source, target), batch_rows
    )
    job = StreamingJob(
        spark,
        SAVED_PAGE_SCHEMA,
        sink,
        f"{target}/feeds/match_ingest",
        batch_rows,
        batch_bytes=None,
    )
    job.run(inbox, interval, partial(read_pages, spark, source), batches)
    return matches.read_loaded_matches(spark, target)


def stream_csv_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
    interval: str | None = None,
    batches: int = REPLAY_BATCHES,
    batch_rows: int = MAX_ROWS_PER_FILE,
) -> DataFrame:
    """Upsert player statistics from the leagues' CSV deliveries, handling late and out-of-order files.

    Stores all typed columns and returns the main ones.
    """
    target = resolve_output_folder(spark, target)
    sink = foreach_batch_sink(
        partial(deliveries.load_batch, target, RetentionManager())
    )
    job = StreamingJob(
        spark, CSV_SPLIT_SCHEMA, sink, f"{target}/feeds/csv_load", batch_rows
    )
    job.run(
        inbox,
        interval,
        partial(read_delivered_files, spark, source, "player_stat"),
        batches,
    )
    player_stats_df = deliveries.get_delivered_player_stats_table(spark, target).read()
    return player_stats_df.select(
        "league",
        "stat_id",
        "delivery",
        "match_id",
        "member_id",
        "minutes",
        "goals",
        "xg",
        "started",
    )


def stream_league_table(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
    interval: str | None = None,
    batches: int = REPLAY_BATCHES,
    batch_rows: int = FACT_ROWS_PER_BATCH,
) -> DataFrame:
    """Publish the league table after each batch of ``club_stat`` rows. Corrected scores replace earlier ones."""
    target = resolve_output_folder(spark, target)
    sink = foreach_batch_sink(
        partial(totals.update_league_table, source, target, RetentionManager())
    )
    job = StreamingJob(
        spark, totals.SCORE_SCHEMA, sink, f"{target}/feeds/league_table", batch_rows
    )
    job.run(inbox, interval, partial(read_table, spark, source, "club_stat"), batches)
    return totals.league_table(spark, target).read()


def stream_player_totals(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
    interval: str | None = None,
    batches: int = REPLAY_BATCHES,
    batch_rows: int = FACT_ROWS_PER_BATCH,
) -> DataFrame:
    """Publish per-player totals after each batch of appearances. Rows from reruns replace earlier ones."""
    target = resolve_output_folder(spark, target)
    sink = foreach_batch_sink(
        partial(totals.update_player_totals, source, target, RetentionManager())
    )
    job = StreamingJob(
        spark,
        totals.APPEARANCE_SCHEMA,
        sink,
        f"{target}/feeds/player_totals",
        batch_rows,
    )
    job.run(inbox, interval, partial(read_table, spark, source, "player_stat"), batches)
    return totals.get_player_totals_table(spark, target).read()


def stream_crawl_health(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
    interval: str | None = None,
    batches: int = REPLAY_BATCHES,
    batch_rows: int = MAX_ROWS_PER_FILE,
) -> DataFrame:
    """Count failed, incomplete and complete fetches per hour to detect when a site blocks the crawler."""
    target = resolve_output_folder(spark, target)
    health_table = crawl.get_crawl_health_table(spark, target)

    def sink(pages_df: DataFrame) -> DataStreamWriter:
        return (
            crawl.count_hourly_fetches(pages_df)
            .writeStream.outputMode("update")
            .foreachBatch(health_table.upsert)
        )

    job = StreamingJob(
        spark,
        SAVED_PAGE_SCHEMA,
        sink,
        f"{target}/feeds/crawl_health",
        batch_rows,
        settings=crawl.ROCKSDB_STATE_SETTINGS,
    )
    job.run(inbox, interval, partial(read_pages, spark, source), batches)
    return health_table.read()
