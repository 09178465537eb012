"""Register the ten tables as a database in the Spark catalog so they can be queried by name in SQL.

The data is stored externally and is independent of any session. If the catalog is not persistent, for example without a
metastore, call :func:`open_database` in each new session with the same database name and folder.
"""

from pyspark.sql import DataFrame, SparkSession

from touchline.schemas import TABLES
from touchline.sources import files, published
from touchline.sources.tables import conform_to_schema


def open_database(spark: SparkSession, database: str, folder: str) -> None:
    """Register ``<database>.<table>`` for a folder's published deliveries, or else for the database's own tables."""
    if published.get_delivery_registry(spark, folder).version() and not files.exists(
        spark, f"{folder}/{database}"
    ):
        create_published_views(spark, database, folder)
    else:
        create_database(spark, database, folder)


def create_database(spark: SparkSession, database: str, folder: str) -> None:
    """Create the database and its external tables at ``<folder>/<database>``, preserving any existing data."""
    _register_database(spark, database, folder)
    existing_tables = {
        row.tableName
        for row in spark.sql(f"SHOW TABLES IN {_quote_identifier(database)}").collect()
    }
    for table_name, schema in TABLES.items():
        qualified_name = get_qualified_name(database, table_name)
        location = _sql_path_literal(spark, f"{folder}/{database}/{table_name}")
        if table_name in existing_tables:
            spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION {location}")
        else:
            spark.sql(
                f"CREATE TABLE {qualified_name} ({schema.toDDL()}) USING parquet LOCATION {location}"
            )


def create_published_views(spark: SparkSession, database: str, folder: str) -> None:
    """Create a view per table over the currently live deliveries, with leading ``league`` and ``delivery`` columns."""
    _register_database(spark, database, folder)
    folder = files.get_absolute_path(spark, folder)
    [registry_path], load_folders = published.get_delivery_registry(
        spark, folder
    ).folders() or [None], published.list_live_load_folders(spark, folder)
    for table_name in TABLES:
        schema = published.schema(table_name)
        if load_folders:
            columns = ", ".join(map(_quote_identifier, schema.names))
            union_query = " UNION ALL ".join(
                f"SELECT load, {columns} FROM parquet.{_quote_identifier(f'{load_folder}/{table_name}')}"
                for load_folder in load_folders
            )
            query = f"SELECT {columns} FROM ({union_query}) SEMI JOIN parquet.{_quote_identifier(registry_path)} USING (league, delivery, load)"
        else:
            columns = ", ".join(
                f"CAST(NULL AS {f.dataType.simpleString()}) AS {_quote_identifier(f.name)}"
                for f in schema
            )
            query = f"SELECT {columns} WHERE false"
        spark.sql(
            f"CREATE OR REPLACE VIEW {get_qualified_name(database, table_name)} AS {query}"
        )


def insert_rows(
    df: DataFrame, database: str, table_name: str, overwrite: bool = False
) -> None:
    """Insert rows into a table, matching columns by name rather than by position."""
    conform_to_schema(df, table_name).write.insertInto(
        get_qualified_name(database, table_name), overwrite
    )


def get_qualified_name(database: str, table_name: str) -> str:
    """Return the fully qualified table name, quoted for SQL."""
    return f"{_quote_identifier(database)}.{_quote_identifier(table_name)}"


def _register_database(spark: SparkSession, database: str, folder: str) -> None:
    """Create the database at an empty location separate from the data, since dropping it deletes that location."""
    location = _sql_path_literal(spark, f"{folder}/_catalog/{database}")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {location}"
    )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _sql_path_literal(spark: SparkSession, path: str) -> str:
    return (
        "'"
        + files.get_absolute_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        + "'"
    )
