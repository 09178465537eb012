"""Transformations for delivered goal records. Legacy files have no ``half`` and use clock notation, such as 45+2."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    format_string,
    get,
    lit,
    size,
    struct,
    transform,
    when,
)

from touchline.deliveries.records import (
    DELIVERY_KEYS,
    RECORD_KEYS,
    cell_sql,
    cast_cells,
)
from touchline.functions.delimited import csv_fields, format_csv_line, split_csv_records
from touchline.functions.football import clock_half, clock_minute, half_from_minute
from touchline.functions.values import parse_int, parse_value
from touchline.ingestion.loading import exclude_loaded_matches
from touchline.operators.ordering import number_rows
from touchline.schemas import ID, INT, TABLES

GOAL_COLUMNS = TABLES["goal"].names
_CLOCK_COLUMNS = ("minute", "half")


def parse_goal_clocks(records: DataFrame) -> DataFrame:
    """Return each goal record's id, minute and half, or its raw ``header`` and ``fields`` if it is ``ragged``."""
    parsed_columns = {
        "goal_id": parse_value(cell_sql("goal", "goal_id"), ID),
        **clock_columns(),
    }
    raw_columns = {
        name: when(col("ragged"), col(name)) for name in ("header", "fields")
    }
    return records.withColumns(parsed_columns | raw_columns).select(
        *RECORD_KEYS, "ragged", *parsed_columns, *raw_columns
    )


def backfill_goal_files(files: DataFrame) -> DataFrame:
    """Backfill minute and half in well-formed records, returning each goal file or chunk's ``name`` and ``content``.

    All other cells keep their value and position. If a file lacks either column, it is appended. Each row is
    rewritten independently, so there is no shuffle and header widths do not matter.
    """
    header = col("header")
    output_header = col("names")
    lines = col("lines")

    def parse_record(fields: Column) -> Column:
        minute, half = (get(fields, col(f"{name}_at")) for name in _CLOCK_COLUMNS)
        clock = _parse_clock(minute, parse_int(half))
        return struct(
            fields.alias("fields"),
            *(value.cast("string").alias(name) for name, value in clock.items()),
        )

    def format_record(record: Column) -> Column:
        def get_field(_: Column, index: Column) -> Column:
            is_minute, is_half = (index == col(f"{name}_at") for name in _CLOCK_COLUMNS)
            return (
                when(is_minute, record["minute"])
                .when(is_half, record["half"])
                .otherwise(get(record["fields"], index))
            )

        return format_csv_line(transform(output_header, get_field))

    with_lines = files.filter("table_name = 'goal'").withColumn(
        "lines", explode(array(split_csv_records(col("content"))))
    )
    with_header = with_lines.filter(size(lines) > 0).withColumn(
        "header", csv_fields(lines[0])
    )
    with_output_header = with_header.withColumn(
        "names", concat(header, array_except(lit(list(_CLOCK_COLUMNS)), header))
    )
    with_indexes = with_output_header.withColumns(
        {
            f"{name}_at": array_position(output_header, name).cast("int") - 1
            for name in _CLOCK_COLUMNS
        }
    )
    records = transform(F.slice(lines, 2, size(lines)), csv_fields)
    body = transform(
        transform(
            F.filter(records, lambda fields: size(fields) == size(header)), parse_record
        ),
        format_record,
    )
    chunk_suffix = when(
        col("records_before") > 0, format_string("_%012d", "records_before")
    ).otherwise("")
    file_name = format_string("goal-%d%s.csv", "file_id", chunk_suffix).alias("name")
    return with_indexes.select(
        *DELIVERY_KEYS,
        file_name,
        concat_ws("\n", format_csv_line(output_header), body).alias("content"),
    )


def get_latest_goal_files(files: DataFrame) -> DataFrame:
    """Return each league's goal files from the latest delivery that contains any."""
    goal_files = files.filter(col("table_name") == "goal")
    latest_deliveries = goal_files.groupBy("league").agg(
        F.max("delivery").alias("delivery")
    )
    return goal_files.join(latest_deliveries, ["league", "delivery"], "left_semi")


def get_new_goals(
    records: DataFrame, existing_goals: DataFrame, first_id: int
) -> DataFrame:
    """Return typed goal records for matches not yet loaded, with ids reassigned starting at ``first_id``."""
    typed = records.withColumns(cast_cells("goal") | clock_columns()).select(
        "file_id", "record_no", *GOAL_COLUMNS
    )
    new_goals = exclude_loaded_matches(
        typed.dropna(subset=["match_id"]), existing_goals
    )
    return number_rows(new_goals, ["file_id", "record_no"], "goal_id", first_id)


def clock_columns() -> dict[str, Column]:
    """Return idempotent expressions for a goal record's ``minute`` and ``half``.

    An explicit half takes precedence; otherwise reparsing would move minute 47 of the first half into the second.
    A minute without added time may also have more digits than clock notation allows, as 999+1 does once parsed.
    """
    return _parse_clock(
        expr(cell_sql("goal", "minute")), parse_value(cell_sql("goal", "half"), INT)
    )


def _parse_clock(clock: Column, explicit_half: Column) -> dict[str, Column]:
    plain_minute = when(clock.rlike(r"\A *\d+ *\z"), clock.try_cast(INT))
    half = coalesce(explicit_half, clock_half(clock), half_from_minute(plain_minute))
    return {"minute": coalesce(clock_minute(clock), plain_minute), "half": half}
