"""Publish each league's latest valid delivery, replacing all ten of its tables atomically."""

from collections.abc import Callable, Mapping
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when, zeroifnull

from touchline.deliveries import checks
from touchline.deliveries.checks import TABLE_KEYS
from touchline.deliveries.records import DELIVERY_KEYS, cast_validated_records
from touchline.operators.combine import create_small_dataframe
from touchline.operators.latest import latest_per_key
from touchline.schemas import TABLES
from touchline.session import run_concurrently
from touchline.sources import published
from touchline.sources.csv import DEFAULT_DELIVERY, DEFAULT_LEAGUE
from touchline.sources.tables import write_output
from touchline.workspace import materialize


def build_typed_tables(
    records: DataFrame, *leading_columns: str
) -> dict[str, DataFrame]:
    """Split well-formed records that have a ``faults`` column into the ten typed tables, ``leading_columns`` first."""
    return {
        name: cast_validated_records(
            records.filter(col("table_name") == name), name, *leading_columns
        )
        for name in TABLES
    }


def write_typed_tables(records: DataFrame, folder: str, *leading_columns: str) -> None:
    """Write the output of :func:`build_typed_tables` as Parquet, largest table first."""
    tables = reversed(build_typed_tables(records, *leading_columns).items())
    writes = [
        partial(rows.write.parquet, f"{folder}/{name}", mode="overwrite")
        for name, rows in tables
    ]
    run_concurrently(records.sparkSession, writes)


def publish_league(
    tables: Mapping[str, DataFrame], target: str, *extra_actions: Callable[[], object]
) -> dict[str, DataFrame]:
    """Publish the ten tables as one delivery that replaces all live data in ``target``, and return them as stored.

    Readers see the previous tables until all writes and the concurrent ``extra_actions`` have finished.
    """
    spark = tables["club"].sparkSession
    load_id = uuid4().hex
    registry = published.get_delivery_registry(spark, target)
    folder = published.get_load_folder(target, load_id)
    entry = dict(
        zip(registry.schema.names, (DEFAULT_LEAGUE, DEFAULT_DELIVERY, load_id))
    )
    leading_columns = [lit(value).alias(name) for name, value in entry.items()]
    table_names = list(reversed(TABLES))
    writes = [
        partial(
            write_output, tables[name].select(*leading_columns, "*"), f"{folder}/{name}"
        )
        for name in table_names
    ]
    stored_tables = dict(
        zip(table_names, run_concurrently(spark, [*writes, *extra_actions]))
    )
    registry.replace(
        create_small_dataframe(spark, [tuple(entry.values())], registry.schema.toDDL())
    )
    return {name: stored_tables[name].drop(*entry) for name in TABLES}


def publish_deliveries(
    files: DataFrame, validated: DataFrame, violations: DataFrame, target: str
) -> DataFrame:
    """Publish each league's latest delivery without violations, unless a later one is already live.

    Returns ten rows per delivery with its status ('published', 'superseded' or 'refused') and its row counts.
    """
    registry = published.get_delivery_registry(files.sparkSession, target)
    previous_live = registry.read()
    rejected = violations.select(*DELIVERY_KEYS, lit(True).alias("refused")).distinct()
    delivery_tables = materialize(
        checks.check_expected_tables(files).join(rejected, DELIVERY_KEYS, "left")
    )
    load_id = uuid4().hex
    accepted = (
        delivery_tables.filter(isnull("refused"))
        .groupBy("league")
        .agg(F.max("delivery").alias("delivery"), lit(load_id).alias("load"))
    )
    candidates = previous_live.withColumn("fresh", lit(False)).unionByName(
        accepted.withColumn("fresh", lit(True))
    )
    live = materialize(latest_per_key(candidates, ["league"], ["delivery", "fresh"]))
    if not live.filter("fresh").isEmpty():
        records_to_publish = validated.join(
            live.filter("fresh"), DELIVERY_KEYS, "left_semi"
        ).withColumn("load", lit(load_id))
        write_typed_tables(
            records_to_publish,
            published.get_load_folder(target, load_id),
            *DELIVERY_KEYS,
            "load",
        )
        registry.replace(live)

    status = (
        when(col("refused"), "refused")
        .when(col("fresh"), "published")
        .otherwise("superseded")
    )
    record_count = zeroifnull("count")
    return (
        delivery_tables.join(validated.groupBy(*TABLE_KEYS).count(), TABLE_KEYS, "left")
        .join(live, DELIVERY_KEYS, "left")
        .select(
            *TABLE_KEYS,
            status.alias("status"),
            record_count.alias("records"),
            when(col("fresh"), record_count).otherwise(0).alias("live_rows"),
        )
    )
