"""Parse typed values from page text and CSV fields.

Spark's casts are too permissive for ingestion (they accept "1e3", "yes" and "2023-1"), so the format is
validated before casting. Functions that are applied to dozens of columns at once take their input as a
SQL expression, which builds a plan many times faster than chained Column calls.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_replace, substring_index, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
)

from touchline.schemas import PERCENT, TEXT

# Strings that represent a missing value in a CSV cell.
MISSING_TOKENS = ("", "NULL", "NA", "N/A", "NaN")

# Accepted format per type. Spreadsheets export integers as 12.0 in columns with missing values.
_TYPE_PATTERNS = {
    IntegerType: r"-?\d+(?:\.0)?",
    LongType: r"-?\d+(?:\.0)?",
    DecimalType: r"-?\d+(?:\.\d+)?",
    DateType: r"(?!0000)\d{4}-\d\d-\d\d",
    BooleanType: "(?i:true|false)",
}


def parse_value(text_expr: str, data_type: DataType) -> Column:
    """Parse ``text_expr`` as ``data_type``, returning null if it is malformed or out of range.

    Surrounding spaces are ignored and decimals are rounded half up. String values pass through unchanged,
    except that missing tokens become null.
    """
    return expr(parse_value_sql(text_expr, data_type))


def parse_value_sql(text_expr: str, data_type: DataType) -> str:
    """Return the SQL expression for :func:`parse_value`."""
    if data_type == TEXT:
        return f"if({is_missing_sql(text_expr)}, NULL, {text_expr})"
    value_expr = (
        f"substring_index({text_expr}, '.', 1)"
        if isinstance(data_type, IntegralType)
        else text_expr
    )
    format_check = rf"{text_expr} RLIKE r'\A *{_TYPE_PATTERNS[type(data_type)]} *\z'"
    return f"try_cast(if({format_check}, {value_expr}, NULL) AS {data_type.simpleString()})"


def parse_validated(text_expr: str, data_type: DataType) -> Column:
    """Like :func:`parse_value`, but skip the format check for input known to be valid, missing or null."""
    value_expr = (
        f"substring_index({text_expr}, '.', 1)"
        if isinstance(data_type, IntegralType)
        else text_expr
    )
    return expr(
        f"try_cast(if({is_missing_sql(text_expr)}, NULL, {value_expr}) AS {data_type.simpleString()})"
    )


def parse_int(text: Column) -> Column:
    """Parse an int like :func:`parse_value`, from a Column that SQL cannot reference, such as a lambda argument."""
    return when(
        text.rlike(rf"\A *{_TYPE_PATTERNS[IntegerType]} *\z"),
        substring_index(text, ".", 1).try_cast("int"),
    )


def is_missing(text_expr: str) -> Column:
    """Check whether a value exactly matches a missing token. The comparison is case- and whitespace-sensitive."""
    return expr(is_missing_sql(text_expr))


def is_missing_sql(text_expr: str) -> str:
    """Return the SQL expression for :func:`is_missing`."""
    return f"{text_expr} IN {MISSING_TOKENS}"


def canonical_pattern(data_type: DataType) -> str:
    """Return a regex for a type's common formats. Every match is guaranteed to parse and be in range."""
    if isinstance(data_type, DecimalType):
        return rf"\d{{1,{data_type.precision - data_type.scale}}}(?:\.\d{{1,{data_type.scale}}})?"
    return {
        IntegerType: r"\d{1,9}(?:\.0)?",
        LongType: r"\d{1,18}(?:\.0)?",
        DateType: r"[12]\d{3}-(?!02-29|02-3|0[469]-31|11-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])",
        BooleanType: _TYPE_PATTERNS[BooleanType],
    }[type(data_type)]


def parse_percent(text_expr: str) -> Column:
    """Parse the number from a percentage such as "57%"."""
    return parse_value(f"btrim({text_expr}, '%')", PERCENT)


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return when(text != "", text)


def trim_whitespace(text: Column) -> Column:
    """Strip surrounding Unicode whitespace. ``trim`` would leave line breaks and non-breaking spaces."""
    return regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s+\z", "")
