"""Reader for the corpus of saved web pages. Pages are fetched by an external system."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from touchline.schemas import SAVED_PAGE_SCHEMA
from touchline.session import PAGE_SCAN_SETTINGS, create_memory_bounded_session
from touchline.sources import files
from touchline.sources.csv import read_csv
from touchline.sources.tables import repartition_for_parsing


def read_pages(spark: SparkSession, source: str) -> DataFrame:
    """Read one row per fetch from ``<source>/saved_page.parquet``, falling back to the fetcher's raw output.

    The raw output is a ``fetches.csv`` log with every column except ``html``, plus ``pages/<page_id>.html`` for each
    successful fetch. Use Parquet for large corpora; partitioning it by kind lets jobs prune the other kinds.
    The result is bound to a session that scans pages in small batches, regardless of the caller's configuration.
    """
    spark = create_memory_bounded_session(spark, PAGE_SCAN_SETTINGS)
    table_path = f"{source}/saved_page.parquet"
    if files.exists(spark, table_path):
        return repartition_for_parsing(
            spark.read.schema(SAVED_PAGE_SCHEMA).parquet(table_path), "page_id"
        )
    html_df = spark.read.text(
        f"{source}/pages",
        wholetext=True,
        pathGlobFilter="*.html",
        recursiveFileLookup=True,
    )
    page_id = substring_index("_metadata.file_name", ".", 1).try_cast("bigint")
    fetch_log_df = read_csv(spark, f"{source}/fetches.csv", SAVED_PAGE_SCHEMA[:-1])
    return fetch_log_df.join(
        html_df.select(page_id.alias("page_id"), col("value").alias("html")),
        "page_id",
        "left",
    )
