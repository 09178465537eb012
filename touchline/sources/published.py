"""Atomic publication of all ten tables of a league, for any number of leagues per folder.

A load writes its tables to a new subfolder that is not yet visible to readers. It then replaces a small registry
that maps each league to its live delivery and load. Readers go through the registry, so they see all of a
delivery or none of it, and are unaffected by rejected or interrupted loads.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline.schemas import INT, TABLES, TEXT, build_schema
from touchline.sources.versioned import VersionedTable


def get_delivery_registry(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the registry that maps each league to its live delivery and the load containing its tables."""
    return VersionedTable(
        spark, f"{folder}/published", build_schema(league=TEXT, delivery=INT, load=TEXT)
    )


def get_load_folder(folder: str, load_id: str) -> str:
    """Return the folder containing a load's ten tables. Each table starts with the three registry columns."""
    return f"{folder}/loads/{load_id}"


def list_live_load_folders(spark: SparkSession, folder: str) -> list[str]:
    """Return the folders of the loads that are still live for at least one league."""
    loads = (
        get_delivery_registry(spark, folder).read().select("load").distinct().collect()
    )
    return sorted(get_load_folder(folder, row.load) for row in loads)


def schema(table_name: str) -> StructType:
    """Return the schema of a published table."""
    return StructType([*build_schema(league=TEXT, delivery=INT), *TABLES[table_name]])


def read_published(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table across every league's live delivery, with leading ``league`` and ``delivery`` columns."""
    registry_df = get_delivery_registry(spark, folder).read()
    storage_schema = StructType([*registry_df.schema, *TABLES[table_name]])
    paths = [
        f"{load_folder}/{table_name}"
        for load_folder in list_live_load_folders(spark, folder)
    ]
    df = (
        spark.read.schema(storage_schema).parquet(*paths)
        if paths
        else spark.createDataFrame([], storage_schema)
    )
    return df.join(registry_df, registry_df.columns, "left_semi").drop("load")
