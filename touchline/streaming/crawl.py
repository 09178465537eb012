"""Hourly crawl health metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull, window
from pyspark.sql.types import TimestampType

from touchline.extraction.pages import parse_pages
from touchline.schemas import COUNT, TEXT, build_schema
from touchline.sources.versioned import VersionedTable
from touchline.streaming.tables import UpsertTable

# Deduplication state for every page seen would outgrow the heap, so keep it on disk and checkpoint only the changelog.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Share one memory limit across an executor's state stores. Otherwise each partition has its own off-heap buffers.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "128",
}


def count_hourly_fetches(pages_df: DataFrame) -> DataFrame:
    """Count failed, incomplete and complete fetches per kind and UTC hour, deduplicated by ``page_id``.

    Late pages must always be counted, so there is no watermark. The state holds one ID per page and one row
    per hour; pages are parsed before the shuffle, so it never holds HTML.
    """
    deduplicated_df = parse_pages(
        pages_df.withColumn("failed", isnull("html"))
    ).dropDuplicates(["page_id"])
    hourly_df = deduplicated_df.groupBy(window("fetched_at", "1 hour"), "kind").agg(
        count("*").alias("pages"),
        count_if("failed").alias("failed"),
        count_if("complete").alias("complete"),
    )
    return hourly_df.selectExpr(
        "window.start AS hour_start",
        "kind",
        "pages",
        "failed",
        "pages - failed - complete AS incomplete",
        "complete",
    )


def get_crawl_health_table(spark: SparkSession, target: str) -> UpsertTable:
    """Return the table of hourly counts. Counts only increase, so the row with the most pages is the latest."""
    count_fields = dict.fromkeys(("pages", "failed", "incomplete", "complete"), COUNT)
    schema = build_schema(hour_start=TimestampType(), kind=TEXT, **count_fields)
    return UpsertTable(
        VersionedTable(spark, f"{target}/crawl_health", schema),
        ["hour_start", "kind"],
        ["pages"],
    )
