"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_extract_all,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from touchline.workspace import materialize

CHUNK_CHARS = 1 << 18
CHUNK_ROWS = 256
BROADCAST_BYTES = 32 << 20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def split_on_whitespace() -> Column:
    """Split ``text`` into tokens on ASCII whitespace."""
    return regexp_extract_all(text_or_empty(), lit(r"[^\x20\x09-\x0D]+"), 0)


def document_key() -> Column:
    """Build a join key that distinguishes documents with null or duplicate ids. Using a struct makes it null-safe."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def unpack_row(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, which replace any fields with the same names."""
    cols = [
        col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return rows.select(*cols, *result_cols)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``lookup`` to ``rows``, salting the join key to handle skew.

    Each key's rows are spread across all partitions by hashing ``salt_by``, and its lookup rows are replicated only
    for the salts in use. ``rows`` is scanned twice, so it should be materialized.
    """
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn("_salt", pmod(xxhash64(salt_by), lit(num_salts)))
    replicated = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: Column | str,
    lookup_bytes: int,
    how: str = "inner",
) -> DataFrame:
    """Broadcast ``lookup`` if its measured size is within ``BROADCAST_BYTES``, otherwise use :func:`salted_join`."""
    if lookup_bytes <= BROADCAST_BYTES:
        return rows.join(broadcast(lookup), key, how)
    return salted_join(rows, lookup, key, salt_by, how)


def sample_per_group(rows: DataFrame, group_col: str, size: int) -> DataFrame:
    """Sample at most ``size`` distinct rows per group, selected by their 64-bit ``hash`` column.

    Rows are prefiltered with a hash threshold based on the group's count, so only slightly more than ``size`` rows
    per group need to be ranked.
    """
    rows = materialize(rows.distinct())
    counts = rows.groupBy(group_col).count()
    count_bytes = counts.agg(F.sum(octet_length(group_col) + 32)).first()[0] or 0
    hash_fraction = shiftrightunsigned("hash", 11) / 2.0**53
    candidates = broadcast_or_salted_join(
        rows, counts, group_col, "hash", count_bytes
    ).where(hash_fraction * col("count") <= 1.2 * size + 10)
    rank = row_number().over(
        Window.partitionBy(group_col).orderBy(hash_fraction, *rows.columns)
    )
    return (
        candidates.withColumn("place", rank)
        .where(col("place") <= size)
        .select(*rows.columns)
    )


def iter_text_chunks(texts: pa.Array) -> Iterator[list[str]]:
    """Yield lists of whole texts totalling about ``CHUNK_CHARS`` characters. Nulls become empty strings."""
    chunk, num_chars = [], 0
    for raw in texts.cast(pa.large_binary()):
        chunk.append((raw.as_py() or b"").decode(errors="replace"))
        num_chars += len(chunk[-1])
        if num_chars >= CHUNK_CHARS:
            yield chunk
            chunk, num_chars = [], 0
    if chunk:
        yield chunk


def annotate_documents(
    docs: DataFrame, annotate: Callable[[list[str]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Add the columns in ``schema``. ``annotate`` takes a chunk of texts and returns one tuple of values per text."""
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    @arrow_udf(struct_type)
    def annotate_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(list(annotate(chunk)), arrow_type)
                for chunk in iter_text_chunks(texts)
            ]
        )

    # The inline generator blocks predicate pushdown, so a later filter on a result cannot evaluate the UDF twice.
    return unpack_row(
        docs.select(pack_row(), inline(array(annotate_udf("text")))), *struct_type.names
    )


def flat_map_rows(
    rows: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's columns as keyword arguments and flatten the resulting tuples into rows.

    Rows are converted to Python objects in small batches. Invalid UTF-8 in string columns is replaced with U+FFFD.
    """
    rows = rows.withColumns(
        {
            name: make_valid_utf8(name)
            for name, dtype in rows.dtypes
            if dtype == "string"
        }
    )
    return rows.mapInArrow(make_batch_flat_mapper(func, schema), schema)


def make_batch_flat_mapper(
    func: Callable[..., Iterable[tuple]], schema: str
) -> Callable[[Iterator], Iterator[pa.RecordBatch]]:
    """Build the batch mapper behind :func:`flat_map_rows`, for use on rows produced in the same Python worker."""
    arrow_type = to_arrow_type(StructType.fromDDL(schema))

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch.slice(i, CHUNK_ROWS)
            for batch in batches
            for i in range(0, len(batch), CHUNK_ROWS)
        )
        results = (
            result
            for block in blocks
            for row in block.to_pylist()
            for result in func(**row)
        )
        for chunk in batched(results, CHUNK_ROWS):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, arrow_type))

    return flat_map_batches
