"""Change data capture between a league's consecutive full snapshots. All ten tables share one query plan."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    explode,
    isnull,
    lag,
    lead,
    map_from_arrays,
    when,
)

from touchline.deliveries.checks import TABLE_KEYS
from touchline.deliveries.goals import clock_columns
from touchline.deliveries.records import (
    lookup_by_table,
    parse_table_records,
    cast_cells,
)
from touchline.operators.latest import latest_per_key
from touchline.schemas import TABLES
from touchline.workspace import materialize


def diff_snapshots(files: DataFrame) -> DataFrame:
    """Return one row per snapshot and 'inserted', 'updated' or 'deleted' key, with ``before`` and ``after`` values.

    A snapshot is a delivery's well-formed records for one table, deduplicated to the last record per key. It is
    compared with the closest preceding delivery that has a file for that table. Values are normalized before
    comparison, so 7 and 7.0 are the same id.
    """
    delivery_window = Window.partitionBy("league", "table_name").orderBy("delivery")
    adjacent_deliveries = {
        "previous_delivery": lag("delivery").over(delivery_window),
        "next": lead("delivery").over(delivery_window),
    }
    delivered_tables = (
        files.filter(col("table_name").isin(*TABLES)).select(*TABLE_KEYS).distinct()
    )
    snapshots = materialize(delivered_tables.withColumns(adjacent_deliveries))

    after_values = explode(array(_normalized_values())).alias("after")
    normalized = (
        parse_table_records(files)
        .filter("NOT ragged")
        .select(*TABLE_KEYS, "file_id", "record_no", after_values)
    )
    keyed = normalized.withColumn("row_key", col("after")[0]).filter(
        "row_key IS NOT NULL"
    )
    rows = materialize(
        latest_per_key(keyed, [*TABLE_KEYS, "row_key"], ["file_id", "record_no"]).drop(
            "file_id", "record_no"
        )
    )

    rows_with_next = rows.join(snapshots.filter("next IS NOT NULL"), TABLE_KEYS)
    previous_rows = rows_with_next.selectExpr(
        "league", "next AS delivery", "table_name", "row_key", "after AS before"
    )
    changed = (
        rows.join(previous_rows, [*TABLE_KEYS, "row_key"], "full")
        .filter("NOT before <=> after")
        .join(snapshots, TABLE_KEYS)
    )
    column_names = lookup_by_table(
        {name: schema.names for name, schema in TABLES.items()}, "array<string>"
    )
    changed_columns = F.filter(
        column_names, lambda _, i: ~col("before")[i].eqNullSafe(col("after")[i])
    )
    action = (
        when(isnull("before"), "inserted")
        .when(isnull("after"), "deleted")
        .otherwise("updated")
    )
    return changed.select(
        *TABLE_KEYS,
        "row_key",
        "previous_delivery",
        action.alias("action"),
        when(action == "updated", array_join(changed_columns, ",")).alias(
            "changed_columns"
        ),
        *(
            map_from_arrays(column_names, side).alias(side)
            for side in ("before", "after")
        ),
    )


def _normalized_values() -> Column:
    """Return a record's typed values as an array of strings, in schema order."""
    cells_by_table = {name: cast_cells(name) for name in TABLES}
    cells_by_table["goal"] |= clock_columns()
    arrays = {
        name: array(*(value.cast("string") for value in cells.values()))
        for name, cells in cells_by_table.items()
    }
    return coalesce(
        *(when(col("table_name") == name, values) for name, values in arrays.items())
    )
