"""Data quality checks for deliveries. Each delivery is validated independently, using only its own files."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import DecimalType

from touchline.deliveries.records import DELIVERY_KEYS, cell_sql
from touchline.functions.values import is_missing, parse_value_sql
from touchline.operators.combine import union_all
from touchline.schemas import (
    ALLOWED_VALUES,
    FOREIGN_KEYS,
    ID,
    INT,
    TABLES,
    TEXT,
    primary_key,
)
from touchline.workspace import materialize

TABLE_KEYS = [*DELIVERY_KEYS, "table_name"]


def count_missing_values(records: DataFrame) -> DataFrame:
    """Count the cells of well-formed records that load as null, per league, table and header name."""
    cells = records.select(
        "league",
        "table_name",
        inline(when(~col("ragged"), arrays_zip("header", "fields"))),
    )
    return cells.groupBy(
        "league", "table_name", col("header").alias("column_name")
    ).agg(
        count("*").alias("cells"),
        count_if(is_missing("fields")).alias("missing_cells"),
        count_if(col("fields") == "").alias("empty_cells"),
    )


def explode_cell_faults(validated: DataFrame) -> DataFrame:
    """Return one row per ragged record and per cell that fails its column's type or length check."""
    faults = validated.select("file_id", "record_no", "table_name", inline("faults"))
    return faults.select(
        "file_id", "record_no", "column_name", "table_name", "rule", "cell_text"
    )


def compute_record_totals(table_name: str, rows: DataFrame) -> DataFrame:
    """Return each typed record's key and control totals: null count, numeric sum and total text length."""

    def sum_sql(terms: Iterable[str]) -> str:
        return " + ".join(terms) or "0"

    schema = TABLES[table_name]
    id_sum = sum_sql(
        f"CAST(zeroifnull({f.name}) AS decimal(19))" for f in schema if f.dataType == ID
    )
    int_sum = sum_sql(
        f"bigint(zeroifnull({f.name}))" for f in schema if f.dataType == INT
    )
    decimal_sum = sum_sql(
        f"coalesce({f.name}, 0.0)"
        for f in schema
        if isinstance(f.dataType, DecimalType)
    )
    length_sum = sum_sql(
        f"bigint(zeroifnull(length({f.name})))" for f in schema if f.dataType == TEXT
    )
    return rows.selectExpr(
        f"'{table_name}' AS table_name",
        "record_no",
        f"string({primary_key(table_name)}) AS row_key",
        f"{sum_sql(f'int({column} IS NULL)' for column in schema.names)} AS null_cells",
        f"CAST({id_sum} + ({int_sum}) + ({decimal_sum}) AS decimal(38, 2)) AS number_total",
        f"bigint({length_sum}) AS text_length",
    )


def with_primary_key(records: DataFrame) -> DataFrame:
    """Add ``key_value``, the record's primary key normalized for comparison."""
    return records.withColumn(
        "key_value",
        _case_by_table(
            {name: _normalized_key_sql(name, primary_key(name)) for name in TABLES}
        ),
    )


def count_records_per_key(keyed: DataFrame) -> DataFrame:
    """Count well-formed ``records`` per delivery, table and primary key. Unparseable keys are grouped under null."""
    return _count_findings(keyed.filter("NOT ragged").select(*TABLE_KEYS, "key_value"))


def find_key_violations(key_counts: DataFrame) -> DataFrame:
    """Return the 'null_key' and 'duplicate_key' violations in the output of :func:`count_records_per_key`."""
    rule = when(isnull("key_value"), "null_key").otherwise("duplicate_key")
    return key_counts.filter("key_value IS NULL OR records > 1").select(
        *TABLE_KEYS, "key_value", rule.alias("rule"), "records"
    )


def check_expected_tables(files: DataFrame) -> DataFrame:
    """Return one row per delivery for each of the ten tables, with a ``delivered`` flag."""
    table_files = files.filter(col("table_name").isin(*TABLES))
    delivered_tables = table_files.groupBy(*DELIVERY_KEYS).agg(
        collect_set("table_name").alias("have")
    )
    expected = delivered_tables.withColumn("table_name", explode(lit(list(TABLES))))
    return expected.select(
        *TABLE_KEYS, array_contains("have", col("table_name")).alias("delivered")
    )


def find_violations(files: DataFrame, validated: DataFrame) -> DataFrame:
    """Return all violations in each delivery, with the rule, column, value and record count.

    ``validated`` holds the files' records with their keys and faults. It is scanned only once: each record emits its
    candidate violations, and the rules are then evaluated on a single aggregate of those candidates.
    """
    candidate_counts = materialize(
        _count_findings(validated.select(*TABLE_KEYS, inline(_violation_candidates())))
    )
    primary_keys = candidate_counts.filter("rule = 'duplicate_key'")
    missing_tables = (
        check_expected_tables(files)
        .filter("NOT delivered")
        .selectExpr(*TABLE_KEYS, "'missing_table' AS rule", "0L AS records")
    )
    record_violations = candidate_counts.filter(
        "rule <> 'orphan' AND (records > 1 OR rule NOT IN ('duplicate_key', 'not_unique'))"
    )
    parents = primary_keys.filter(
        col("table_name").isin(sorted({key.parent for key in FOREIGN_KEYS}))
    )
    parent_keys = parents.selectExpr(*DELIVERY_KEYS, "table_name AS parent", "value")
    orphans = candidate_counts.filter("rule = 'orphan'").join(
        parent_keys, [*DELIVERY_KEYS, "parent", "value"], "left_anti"
    )
    return union_all([missing_tables, record_violations, orphans]).select(
        *TABLE_KEYS, "rule", "column_name", "value", "records"
    )


def _violation_candidates() -> Column:
    """Return a record's faults, keys and constrained values, each tagged with the rule it might violate."""

    def candidate_sql(
        rule: str, column: str, value: str, parent: str = "string(NULL)"
    ) -> str:
        return f"struct({rule} AS rule, {column} AS column_name, {value} AS value, {parent} AS parent)"

    key_rule = "if(key_value IS NULL, 'null_key', 'duplicate_key')"
    sql_by_table = {
        name: [candidate_sql(key_rule, f"'{primary_key(name)}'", "key_value")]
        for name in TABLES
    }
    for key in FOREIGN_KEYS:
        sql_by_table[key.table].append(
            candidate_sql(
                "'orphan'",
                f"'{key.column}'",
                _normalized_key_sql(key.table, key.column),
                f"'{key.parent}'",
            )
        )
    sql_by_table["club"].append(
        candidate_sql(
            "'not_unique'", "'stadium'", _normalized_key_sql("club", "stadium")
        )
    )
    for column, allowed in ALLOWED_VALUES.items():
        disallowed_value = f"if({cell_sql('goal', column)} IN {allowed}, NULL, {_normalized_key_sql('goal', column)})"
        sql_by_table["goal"].append(
            candidate_sql("'not_allowed'", f"'{column}'", disallowed_value)
        )
    candidates = _case_by_table(
        {name: f"array({', '.join(structs)})" for name, structs in sql_by_table.items()}
    )
    applicable = F.filter(
        candidates,
        lambda candidate: candidate["value"].isNotNull()
        | (candidate["rule"] == "null_key"),
    )
    faults = expr(
        f"transform(faults, fault -> {candidate_sql('fault.rule', 'fault.column_name', 'fault.cell_text')})"
    )
    return when(col("ragged"), faults).otherwise(concat(faults, applicable))


def _count_findings(findings: DataFrame) -> DataFrame:
    return findings.groupBy(*findings.columns).agg(count("*").alias("records"))


def _normalized_key_sql(table: str, column: str) -> str:
    """Return SQL that normalizes a key to a string: names are unchanged and ids become plain digits."""
    return f"string({parse_value_sql(cell_sql(table, column), TABLES[table][column].dataType)})"


def _case_by_table(expressions: dict[str, str]) -> Column:
    cases = " ".join(
        f"WHEN '{name}' THEN {expression}" for name, expression in expressions.items()
    )
    return expr(f"CASE table_name {cases} END")
