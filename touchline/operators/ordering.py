"""Skew-resistant row numbers, running totals and lookback windows.

A window function processes all rows of a partition in a single task. These operators instead range-sort
and number the rows, then process blocks of consecutive row numbers. The blocks have a fixed size
regardless of the key distribution.
"""

import json
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    from_json,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    struct,
    zeroifnull,
)

from touchline.workspace import materialize

BLOCK_ROWS = 8192

# monotonically_increasing_id stores the row offset in this many low bits and the partition id in the bits above.
_ROW_OFFSET_BITS = 33


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], name: str, first: int = 1
) -> DataFrame:
    """Add the column ``name`` with consecutive row numbers, sorted by ``order`` and starting at ``first``.

    The sorted rows are materialized before they are counted, so task retries cannot change the numbering. Only one
    count per partition is collected to the driver.
    """
    with_ids = materialize(
        rows.orderBy(*order).withColumn(name, monotonically_increasing_id())
    )
    partition_id = shiftright(name, _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=first,
    )
    partition_offset = from_json(lit(json.dumps(list(offsets))), "array<bigint>")[
        partition_id
    ]
    return with_ids.withColumn(
        name, partition_offset + col(name).bitwiseAND(2**_ROW_OFFSET_BITS - 1)
    )


def running_total(
    numbered_df: DataFrame,
    row_number_col: str,
    keys: Sequence[str],
    value: Column,
    name: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add the column ``name`` with the cumulative sum of the non-null ``value`` per key, ordered by ``row_number_col``.

    Each block is summed independently, then offset by the total of the preceding blocks in its group.
    """
    with_blocks = numbered_df.withColumns(
        {"_group": struct(*keys), "_block": expr(f"{row_number_col} div {block_rows}")}
    )
    preceding_blocks = (
        Window.partitionBy("_group")
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        with_blocks.groupBy("_group", "_block")
        .agg(F.sum(value).alias("_total"))
        .select(
            "_group",
            "_block",
            zeroifnull(F.sum("_total").over(preceding_blocks)).alias("_carried"),
        )
    )
    cumulative_window = (
        Window.partitionBy("_group", "_block")
        .orderBy(row_number_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = with_blocks.join(block_offsets, ["_group", "_block"])
    return with_offsets.select(
        *numbered_df.columns,
        (col("_carried") + F.sum(value).over(cumulative_window)).alias(name),
    )


def with_lookback_columns(
    numbered_df: DataFrame,
    row_number_col: str,
    keys: Sequence[str],
    max_lookback: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add window columns that read at most ``max_lookback`` preceding rows with the same keys.

    The rows must be numbered in a sort order that starts with the keys. ``build_columns`` receives the ordered window.
    Each block's trailing rows are replicated into the next block, so windows are complete at block boundaries.
    """
    own_block = expr(f"{row_number_col} div {block_rows}")
    target_blocks = sequence(
        own_block, expr(f"({row_number_col} + {max_lookback}) div {block_rows}")
    )
    window = Window.partitionBy("_block", *keys).orderBy(row_number_col)
    replicated = numbered_df.withColumn("_block", explode(target_blocks))
    return (
        replicated.withColumns(build_columns(window))
        .filter(col("_block") == own_block)
        .drop("_block")
    )
