"""Job entry points for delivered CSV files.

``source`` contains either the ``csv_file`` table or the CSV files themselves, plus any stored table that the
job modifies. That table is copied to ``target`` on first use and modified there.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from touchline.deliveries import changes, checks, goals, records, refresh
from touchline.deliveries.records import RECENCY_COLUMNS, RECORD_KEYS
from touchline.operators.combine import union_all
from touchline.operators.latest import latest_per_key
from touchline.operators.merge import upsert
from touchline.operators.salting import build_skew_join_lookup
from touchline.schemas import TABLES
from touchline.session import create_memory_bounded_session, run_concurrently
from touchline.sources.csv import (
    WIDE_RECORD_SETTINGS,
    read_delivered_files,
    read_folder,
    write_named_files,
)
from touchline.sources.tables import working_copy, write_output
from touchline.workspace import materialize, resolve_output_folder

__all__ = [
    "csv_read_members",
    "csv_missing_values",
    "check_cell_types",
    "check_primary_keys",
    "csv_full_refresh",
    "large_csv_load",
    "goal_clock_backfill",
    "csv_append_goals",
    "contract_upsert",
    "delivery_changes",
]


def csv_read_members(spark: SparkSession, source: str) -> DataFrame:
    """Read manually maintained member files into typed rows, regardless of column order, quoting and line endings.

    Ragged records are dropped. Missing or unparseable cells become null, and their rows are kept.
    """
    members = records.parse_table_records(
        read_delivered_files(spark, source, "club_member")
    ).filter("NOT ragged")
    return (
        members.select("file_id", "record_no", "cells")
        .withColumns(records.cast_cells("club_member"))
        .drop("cells")
    )


def csv_missing_values(spark: SparkSession, source: str) -> DataFrame:
    """Count, per league and column, the delivered cells that become null on loading."""
    return checks.count_missing_values(
        records.split_records(read_delivered_files(spark, source))
    )


def check_cell_types(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Find ragged records, and cells that fail their column's type or length check.

    Valid records are cast and written to ``<target>/typed/<table>``. Invalid records are written in raw form to
    ``<target>/quarantine/faulty_records``.
    """
    target = resolve_output_folder(spark, target)
    validated = _stage_validated_records(
        records.parse_table_records(
            read_delivered_files(create_memory_bounded_session(spark), source)
        )
    )
    is_valid = size("faults") == 0
    invalid_records = validated.filter(~is_valid).select(
        *RECORD_KEYS, "faults", "header", "fields"
    )
    run_concurrently(
        spark,
        [
            lambda: refresh.write_typed_tables(
                validated.filter(is_valid),
                f"{target}/typed",
                "league",
                *RECENCY_COLUMNS,
            ),
            lambda: write_output(
                invalid_records, f"{target}/quarantine/faulty_records"
            ),
        ],
    )
    return checks.explode_cell_faults(validated)


def check_primary_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate or null primary keys within each delivery."""
    keyed = checks.with_primary_key(
        records.parse_table_records(read_delivered_files(spark, source))
    )
    return checks.find_key_violations(checks.count_records_per_key(keyed))


def csv_full_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Atomically replace each league's ten tables with its latest delivery that passes every check.

    Returns each delivery's status and row counts per table. Rejection reasons are written to
    ``<target>/violations``. Afterwards ``target`` can be used as the league folder for any other job.
    """
    target = resolve_output_folder(spark, target)
    files = read_delivered_files(create_memory_bounded_session(spark), source)
    validated = _stage_validated_records(
        checks.with_primary_key(records.parse_table_records(files))
    )
    violations = write_output(
        checks.find_violations(files, validated), f"{target}/violations"
    )
    return refresh.publish_deliveries(files, validated, violations, target)


def large_csv_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replace the ten tables from a folder with one CSV file of any size per table, preserving record lineage.

    Unlike ``csv_full_refresh``, this never rejects the load: unparseable cells become null, and only ragged records
    are dropped. ``<target>/quarantine/faulty_records`` lists both by file and record number, which the stored rows
    also carry. The tables are replaced atomically, and ``target`` can then be used as a league folder. Returns control
    totals for each stored record.
    """
    target = resolve_output_folder(spark, target)
    files = read_folder(
        create_memory_bounded_session(spark, WIDE_RECORD_SETTINGS), source, *TABLES
    )
    validated = _stage_validated_records(records.parse_table_records(files))
    data_loss_faults = F.filter(
        "faults", lambda fault: fault["rule"] != records.TOO_LONG
    )
    invalid_records = validated.withColumn("faults", data_loss_faults).filter(
        size("faults") > 0
    )
    invalid_records = invalid_records.join(
        build_skew_join_lookup(files, ["file_id", "path"]), "file_id"
    )
    quarantine_columns = (
        "path",
        "file_id",
        "table_name",
        "record_no",
        "faults",
        "header",
        "fields",
    )
    typed_tables = refresh.build_typed_tables(
        validated.filter("NOT ragged"), "file_id", "record_no"
    )
    write_quarantine = partial(
        write_output,
        invalid_records.select(*quarantine_columns),
        f"{target}/quarantine/faulty_records",
    )
    stored_tables = refresh.publish_league(typed_tables, target, write_quarantine)
    return union_all(
        checks.compute_record_totals(name, rows) for name, rows in stored_tables.items()
    )


def goal_clock_backfill(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Convert the match clocks in delivered goal files, such as 45+2, into ``minute`` and ``half`` values.

    Each file is rewritten, keeping its original columns, as ``goal-<file_id>.csv`` under
    ``<target>/goal.csv/league=<name>/delivery=<number>``; large files are split into chunks ordered by name. That
    folder is fully overwritten. Ragged records go to ``<target>/quarantine/ragged_goals``. The source files are not
    modified. Returns each record's id, minute and half.
    """
    target = resolve_output_folder(spark, target)
    if target.rstrip("/") == source.rstrip("/"):
        raise ValueError(
            "The backfill writes goal.csv, so its target must not be the folder that it reads."
        )
    files = read_delivered_files(spark, source, "goal")

    def rewrite_files() -> None:
        write_named_files(
            goals.backfill_goal_files(files),
            f"{target}/goal.csv",
            *records.DELIVERY_KEYS,
        )

    def parse_and_quarantine() -> DataFrame:
        clocks = materialize(
            goals.parse_goal_clocks(records.parse_table_records(files, "goal"))
        )
        write_output(
            clocks.filter("ragged").select(*RECORD_KEYS, "header", "fields"),
            f"{target}/quarantine/ragged_goals",
        )
        return clocks.filter("NOT ragged").select(
            "file_id", "record_no", "goal_id", "minute", "half"
        )

    return run_concurrently(spark, [rewrite_files, parse_and_quarantine])[-1]


def csv_append_goals(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append the goals of new matches from each league's latest goal files, and return them with their new ids."""
    table = working_copy(spark, source, resolve_output_folder(spark, target), "goal")
    latest_records = records.parse_table_records(
        goals.get_latest_goal_files(read_delivered_files(spark, source, "goal"))
    )
    return table.append(
        goals.get_new_goals(latest_records, table.read(), table.next_id())
    )


def contract_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert each member's latest delivered record into ``contract``.

    Returns the whole table, with the ``action`` that this run took on each row. Rejected records are
    written to ``<target>/quarantine/contract_records`` with the reason.
    """
    target = resolve_output_folder(spark, target)
    table = working_copy(spark, source, target, "contract")
    validated = materialize(
        records.with_reject_reason(
            records.parse_table_records(read_delivered_files(spark, source, "contract"))
        )
    )
    write_output(
        records.get_rejected_records(validated), f"{target}/quarantine/contract_records"
    )
    key, *value_columns = TABLES["contract"].names
    latest_records = latest_per_key(
        records.get_accepted_records(validated, "contract"), [key], RECENCY_COLUMNS
    ).select(key, *value_columns)
    existing, inserted = upsert(table.read(), latest_records, [key], value_columns)
    merged = materialize(existing.unionByName(inserted))
    table.replace(merged)
    return merged


def delivery_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build a change log of inserts, updates and deletes from each league's consecutive full snapshots.

    The log, with each row's before and after values, is written to ``<target>/change_log``. It is rebuilt from all
    files on every run, since a late-arriving file also changes the diff for the following delivery.
    """
    change_log = changes.diff_snapshots(read_delivered_files(spark, source))
    return write_output(
        change_log, f"{resolve_output_folder(spark, target)}/change_log"
    ).drop("before", "after")


def _stage_validated_records(parsed_records: DataFrame) -> DataFrame:
    """Add ``faults`` and materialize the records, partitioned by table. Only invalid records keep their raw form."""
    validated = records.with_faults(parsed_records)
    raw_columns = {
        name: when(size("faults") > 0, col(name)) for name in ("header", "fields")
    }
    return materialize(validated.withColumns(raw_columns), "table_name")
