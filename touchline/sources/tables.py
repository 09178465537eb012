"""Read and write league folders, which store the ten tables under one path. Schemas are declared, never inferred.

A folder's base data is either plain Parquet at ``<folder>/<name>.parquet`` or its published deliveries. Jobs write
their changes to a versioned table tied to that base. A new publication therefore replaces all ten tables for every
reader, superseding any earlier changes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from touchline.schemas import COLUMN_DEFAULTS, TABLES
from touchline.sources import files, published
from touchline.sources.versioned import VersionedTable, cast_to_schema


def get_versioned_table(spark: SparkSession, folder: str, name: str) -> VersionedTable:
    """Return the writable versioned table, scoped to the folder's latest publication if there is one."""
    return _get_table_since_publication(
        spark, folder, name, published.get_delivery_registry(spark, folder).version()
    )


def find_table(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Read a table from a league folder, or return None if it does not exist."""
    publication_version = published.get_delivery_registry(spark, folder).version()
    table = _get_table_since_publication(spark, folder, name, publication_version)
    parquet_path = f"{folder}/{name}.parquet"
    if table.version():
        return table.read()
    if publication_version:
        return published.read_published(spark, folder, name).drop("league", "delivery")
    if files.exists(spark, parquet_path):
        return spark.read.schema(TABLES[name]).parquet(parquet_path)
    return None


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from a league folder, raising ``FileNotFoundError`` if it does not exist."""
    df = find_table(spark, folder, name)
    if df is None:
        raise FileNotFoundError(f"There is no table {name} in {folder}.")
    return df


def read_tables(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    """Read the given tables (default: all ten) from a league folder, keyed by name."""
    return {name: read_table(spark, folder, name) for name in names or TABLES}


def working_copy(
    spark: SparkSession, source: str, target: str, name: str
) -> VersionedTable:
    """Return the versioned table in ``target``, initialized on first use from the one in ``source`` if that exists."""
    table = get_versioned_table(spark, target, name)
    if (
        not table.version()
        and (source_df := find_table(spark, source, name)) is not None
    ):
        table.replace(source_df)
    return table


def conform_to_schema(rows: DataFrame, name: str) -> DataFrame:
    """Reorder and cast columns to match a table's schema, filling missing columns with their default or null."""
    missing_columns = {
        column: lit(COLUMN_DEFAULTS.get(column))
        for column in TABLES[name].names
        if column not in rows.columns
    }
    return cast_to_schema(rows.withColumns(missing_columns), TABLES[name])


def write_output(rows: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Overwrite a plain Parquet folder and return the rows as stored. Only use this for recomputable results."""
    rows.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "static"
    ).parquet(folder, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def repartition_for_parsing(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan across all cores when its rows are expensive to parse.

    Pages and CSV text compress so well that Spark may plan a single task for minutes of parsing.
    A scan that already has enough partitions is returned unchanged, so large inputs are never shuffled.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() >= parallelism
        else rows.repartition(parallelism, *keys)
    )


def _get_table_since_publication(
    spark: SparkSession, folder: str, name: str, publication_version: int
) -> VersionedTable:
    base_path = (
        f"{folder}/changed_since/{publication_version}"
        if publication_version
        else folder
    )
    return VersionedTable(spark, f"{base_path}/{name}", TABLES[name])
