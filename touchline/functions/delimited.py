"""Parse and format CSV text stored in a column.

``from_csv`` parses one record at a time and requires a fixed schema, whereas each input file has its
own header, and records with too few or too many fields must be detected.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

# Quotes escape commas and line breaks only if they start a field and have a matching closing quote.
_QUOTED_PATTERN = r'"(?:[^"]+|"")*+"'
_RECORD_PATTERN = rf'(?:[^"\r\n]+|(?<![^,\r\n]){_QUOTED_PATTERN}|")++'
_FIELD_PATTERN = rf"((?:{_QUOTED_PATTERN})?+[^,]*+),"
_BALANCED_QUOTES_PATTERN = (
    rf'\A(?:[^"]+|(?<![^,\r\n]){_QUOTED_PATTERN}|(?<=[^,\r\n])")*+\z'
)
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def split_csv_records(content: Column) -> Column:
    """Split file content into raw records, including the header. Blank lines and a byte order mark are dropped."""
    text = when(
        content.startswith(_BYTE_ORDER_MARK), substr(content, lit(2))
    ).otherwise(content)
    return split_chunk_records(text)


def split_chunk_records(chunk: Column) -> Column:
    """Split a chunk that starts at a record boundary into raw records."""
    return regexp_extract_all(chunk, lit(_RECORD_PATTERN), 0)


def count_records(chunk: Column) -> Column:
    """Count the records that :func:`split_chunk_records` would return."""
    return regexp_count(chunk, lit(_RECORD_PATTERN))


def has_unclosed_quote(chunk: Column) -> Column:
    """Check whether a chunk that starts at a record boundary ends inside a quoted field."""
    return chunk.contains('"') & ~chunk.rlike(_BALANCED_QUOTES_PATTERN)


def has_closing_quote(chunk: Column) -> Column:
    """Check whether a chunk that starts inside a quoted field contains that field's closing quote."""
    return chunk.contains('"') & concat(lit('"'), chunk).rlike(rf"\A{_QUOTED_PATTERN}")


def csv_fields(record: Column) -> Column:
    """Split a record into unquoted fields. Most records contain no quotes and take the fast path."""
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def format_csv_line(fields: Column) -> Column:
    """Join fields into a CSV record, quoting only where needed. Nulls are written as ``NULL``."""
    return array_join(transform(fields, _quote), ",", "NULL")


def _quote(field: Column) -> Column:
    quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
    return when(field.rlike('[",\r\n]'), quoted).otherwise(field)


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, r'\A"((?:[^"]+|"")*+)"', "$1")
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)
