"""Incrementally load delivered CSV files, which may arrive out of order, into a typed player statistics table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline.deliveries import records
from touchline.schemas import COUNT, ID, INT, TABLES, TEXT, build_schema
from touchline.session import run_concurrently
from touchline.sources.tables import repartition_for_parsing
from touchline.sources.versioned import VersionedTable
from touchline.streaming.tables import RetentionManager, UpsertTable
from touchline.workspace import materialize


def get_delivered_player_stats_table(spark: SparkSession, target: str) -> UpsertTable:
    """Return the typed table holding the latest valid record, by delivery, for each league and ``stat_id``."""
    lineage_schema = build_schema(
        league=TEXT, delivery=INT, file_id=ID, record_no=COUNT
    )
    changelog = VersionedTable(
        spark,
        f"{target}/delivered_player_stat",
        StructType([*lineage_schema, *TABLES["player_stat"]]),
    )
    return UpsertTable(changelog, ["league", "stat_id"], records.RECENCY_COLUMNS)


def get_rejected_records_table(spark: SparkSession, target: str) -> VersionedTable:
    """Return the quarantine table of raw rejected records and their reject reasons."""
    return VersionedTable(
        spark, f"{target}/rejected_records", records.REJECTED_RECORD_SCHEMA
    )


def load_batch(
    target: str, retention: RetentionManager, files: DataFrame, batch_id: int
) -> None:
    """Upsert the valid records from a micro-batch of files and quarantine the rest."""
    spark = files.sparkSession
    parsed_df = records.parse_table_records(
        repartition_for_parsing(files, "file_id", "records_before"), "player_stat"
    )
    validated_df = materialize(records.with_reject_reason(parsed_df))
    table = replace(
        get_delivered_player_stats_table(spark, target), retention=retention
    )
    run_concurrently(
        spark,
        [
            lambda: table.upsert(
                records.get_accepted_records(validated_df, "player_stat"), batch_id
            ),
            lambda: get_rejected_records_table(spark, target).append(
                records.get_rejected_records(validated_df), batch_id + 1
            ),
        ],
    )
