"""Parse delivered files into records and validate every cell against the table schema.

All ten tables share one query plan. Their column names and types are looked up per
file, so a delivery is read once rather than once per table.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    concat_ws,
    create_map,
    expr,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_instr,
    size,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructField

from touchline.functions.delimited import csv_fields, split_csv_records
from touchline.functions.values import (
    MISSING_TOKENS,
    is_missing,
    is_missing_sql,
    parse_value,
    parse_validated,
    parse_value_sql,
    canonical_pattern,
)
from touchline.schemas import (
    COUNT,
    CSV_FILE_SCHEMA,
    COLUMN_DEFAULTS,
    TABLES,
    TEXT,
    build_schema,
    get_max_text_length,
)

DELIVERY_KEYS = ["league", "delivery"]
FILE_KEYS = ["file_id", *DELIVERY_KEYS, "table_name"]
RECORD_KEYS = [*FILE_KEYS, "record_no"]

# Later deliveries take precedence over earlier ones, regardless of when their files arrived.
RECENCY_COLUMNS = ["delivery", "file_id", "record_no"]

UNREADABLE = "unreadable"
TOO_LONG = "too_long"
RAGGED = "ragged"

REJECTED_RECORD_SCHEMA = build_schema(
    **{name: CSV_FILE_SCHEMA[name].dataType for name in FILE_KEYS},
    record_no=COUNT,
    reason=TEXT,
    faults=ArrayType(build_schema(column_name=TEXT, rule=TEXT, cell_text=TEXT)),
    header=ArrayType(TEXT),
    fields=ArrayType(TEXT),
)


def lookup_by_table(values: dict[str, object], data_type: str) -> Column:
    """Look up a row's ``table_name`` in ``values``. The mapping is a single literal in the query plan."""
    return from_json(lit(json.dumps(values)), f"map<string, {data_type}>")[
        col("table_name")
    ]


def split_records(files: DataFrame, **file_columns: Column) -> DataFrame:
    """Split files into one row per record, with the file's ``header``, the record's ``fields`` and a ``ragged`` flag.

    ``file_columns`` adds columns that may reference the header and are computed once per file.
    """
    lines = col("lines")
    with_header = files.withColumn(
        "lines", split_csv_records(col("content"))
    ).withColumn("header", csv_fields(get(lines, 0)))
    body = posexplode(F.slice(lines, 2, size(lines))).alias("index", "line")
    records = with_header.withColumns(file_columns).select(
        *FILE_KEYS, "records_before", "header", *file_columns, body
    )
    record_no = (zeroifnull("records_before") + col("index") + 1).alias("record_no")
    with_fields = records.select(
        *FILE_KEYS,
        record_no,
        "header",
        *file_columns,
        csv_fields(col("line")).alias("fields"),
    )
    return with_fields.withColumn("ragged", size("fields") != size("header"))


def parse_table_records(files: DataFrame, *tables: str) -> DataFrame:
    """Parse the files of the given tables (all ten by default) into records with ``cells`` in schema order.

    Cells are matched by header name and kept as raw text. A column missing from the file gets its default, or an
    empty string if it has none. ``cells`` is null for ragged records.
    """
    column_names = lookup_by_table(
        {name: schema.names for name, schema in TABLES.items()}, "array<string>"
    )
    defaults = create_map(
        *(lit(part) for default in COLUMN_DEFAULTS.items() for part in default)
    )

    def resolve_column(name: Column) -> Column:
        index = array_position("header", name).cast("int") - 1
        return struct(
            index.alias("index"), coalesce(defaults[name], lit("")).alias("default")
        )

    # Most files are already in schema order and need no column mapping.
    column_mapping = when(
        col("header") != column_names, transform(column_names, resolve_column)
    )
    records = split_records(
        files.filter(col("table_name").isin(*(tables or TABLES))), layout=column_mapping
    )
    reordered = transform(
        "layout",
        lambda entry: coalesce(get("fields", entry["index"]), entry["default"]),
    )
    return records.withColumn(
        "cells", when(~col("ragged"), coalesce(reordered, "fields"))
    ).drop("layout")


def cell_sql(table: str, column: str) -> str:
    """Return the SQL expression for the raw text of ``column`` in a record of ``table``."""
    return f"cells[{TABLES[table].names.index(column)}]"


def cast_cells(table: str) -> dict[str, Column]:
    """Return expressions that cast a record's cells to the schema of ``table``; null if missing or unparseable."""
    return {
        field.name: parse_value(cell_sql(table, field.name), field.dataType)
        for field in TABLES[table]
    }


def cast_validated_records(
    validated: DataFrame, table: str, *leading_columns: str
) -> DataFrame:
    """Select ``leading_columns``, then cast as :func:`cast_cells` does, using ``faults`` to null unparseable cells."""
    unreadable_columns = expr(
        f"filter(faults, fault -> fault.rule = '{UNREADABLE}').column_name"
    )
    column_names = lit(TABLES[table].names)
    cleaned_cells = zip_with(
        "cells",
        column_names,
        lambda text, name: when(~array_contains(unreadable_columns, name), text),
    )
    rows = validated.select(
        *leading_columns,
        when(size("faults") > 0, cleaned_cells).otherwise(col("cells")).alias("cells"),
    )
    typed_columns = {
        field.name: parse_validated(cell_sql(table, field.name), field.dataType)
        for field in TABLES[table]
    }
    return rows.withColumns(typed_columns).drop("cells")


def with_faults(records: DataFrame) -> DataFrame:
    """Add ``faults``: the record's cells that are 'unreadable' or 'too_long', or a single 'ragged' entry.

    As a fast path, a single regex accepts records that are clearly valid. Only the rest are checked cell by cell.
    """
    patterns = {
        name: rf"\A{','.join(map(_valid_cell_pattern, schema))}\z"
        for name, schema in TABLES.items()
    }
    matches_pattern = (
        regexp_instr(concat_ws(",", "cells"), lookup_by_table(patterns, "string")) > 0
    )
    column_specs = lookup_by_table(
        {
            name: [
                {
                    "name": f.name,
                    "type": f.dataType.simpleString(),
                    "limit": get_max_text_length(f.name),
                }
                for f in schema
            ]
            for name, schema in TABLES.items()
        },
        "array<struct<name string, type string, limit int>>",
    )
    ragged_fault = expr(
        f"array(struct(NULL AS column_name, '{RAGGED}' AS rule, NULL AS cell_text))"
    )
    faults = (
        when(col("ragged"), ragged_fault)
        .when(matches_pattern, array())
        .otherwise(_cell_faults())
    )
    return (
        records.withColumn("declared", column_specs)
        .withColumn("faults", faults)
        .drop("declared")
    )


def with_reject_reason(records: DataFrame) -> DataFrame:
    """Add ``reason``: 'ragged', 'unreadable' or 'null_key' if the record cannot be upserted, otherwise null."""
    reason = (
        when(col("ragged"), RAGGED)
        .when(array_contains("faults.rule", UNREADABLE), UNREADABLE)
        .when(is_missing("cells[0]"), "null_key")
    )
    return with_faults(records).withColumn("reason", reason)


def get_accepted_records(validated: DataFrame, table: str) -> DataFrame:
    """Return the records accepted by :func:`with_reject_reason`, typed, with league and recency columns first."""
    accepted = validated.filter(isnull("reason")).select(
        "league", *RECENCY_COLUMNS, "cells"
    )
    return accepted.withColumns(cast_cells(table)).drop("cells")


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return the records rejected by :func:`with_reject_reason`, in raw form, with the reason."""
    return validated.filter(isnotnull("reason")).select(*REJECTED_RECORD_SCHEMA.names)


def _valid_cell_pattern(column: StructField) -> str:
    if column.dataType == TEXT:
        return f"[^,]{{0,{get_max_text_length(column.name)}}}+"
    return f"(?:{'|'.join([canonical_pattern(column.dataType), *MISSING_TOKENS])})"


def _cell_faults() -> Column:
    """Validate each of ``cells`` against its column spec in ``declared`` and return the faults."""
    data_types = dict.fromkeys(
        field.dataType for schema in TABLES.values() for field in schema
    )
    parse_failure_cases = " ".join(
        f"WHEN '{data_type.simpleString()}' THEN {parse_value_sql('text', data_type)} IS NULL"
        for data_type in data_types
    )
    return expr(f"""
        filter(
            zip_with(cells, declared, (text, declaration) -> struct(
                declaration.name AS column_name,
                CASE
                    WHEN {is_missing_sql("text")} THEN NULL
                    WHEN CASE declaration.type {parse_failure_cases} END THEN '{UNREADABLE}'
                    WHEN declaration.type = 'string' AND length(text) > declaration.limit THEN '{TOO_LONG}'
                END AS rule,
                text AS cell_text
            )),
            fault -> fault.rule IS NOT NULL
        )
    """)
