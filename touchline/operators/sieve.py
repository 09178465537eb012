"""Filter a wide table by key with a Bloom filter, so that only candidate rows are shuffled.

The keys are hashed into a fixed-size bitmap, which is broadcast. A row whose bit is not set cannot match any key.
Only the remaining rows go through an exact join, so more keys increase the shuffle but never cause false negatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr, zeroifnull

# Size of the bitmap in 64-bit words.
WORDS = 1 << 19


def prefilter_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is in ``keys``, plus false positives. The column must have the same type in both."""
    return _flag_candidate_rows(rows, keys, key).filter("_maybe").drop("_maybe")


def exclude_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows whose ``key`` is not in ``keys``. The column must have the same type in both."""
    flagged = _flag_candidate_rows(rows, keys, key)
    false_positives = flagged.filter("_maybe").join(keys.select(key), key, "left_anti")
    return flagged.filter("NOT _maybe").unionByName(false_positives).drop("_maybe")


def _flag_candidate_rows(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    word_index, bit_mask = _place(key)
    bitmap = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    with_bits = rows.withColumn("_word", word_index).join(
        broadcast(bitmap), "_word", "left"
    )
    return with_bits.select(
        *rows.columns, (zeroifnull("_bits").bitwiseAND(bit_mask) != 0).alias("_maybe")
    )


def _place(key: str) -> tuple[Column, Column]:
    return expr(f"pmod(xxhash64({key}) >> 6, {WORDS})"), expr(
        f"shiftleft(1L, int(xxhash64({key}) & 63))"
    )
