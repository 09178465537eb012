"""Deduplicate to one row per key using aggregation.

Unlike a window function, an aggregate is partially computed map-side before the shuffle, so a hot key with
millions of duplicates shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``. Null is treated as a regular key value.

    Rows that tie on ``order_by`` must be exact duplicates.
    """
    return _pick_row_per_key(df, keys, order_by, max_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Like :func:`latest_per_key`, but return the first row for each key."""
    return _pick_row_per_key(df, keys, order_by, min_by)


def _pick_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[..., Column],
) -> DataFrame:
    value_cols = [column for column in df.columns if column not in keys]
    grouped = df.groupBy(*keys)
    if len(order_by) == 1:
        # Aggregate each column separately so that unused columns are pruned and numeric ones stay in a hash aggregate.
        return grouped.agg(
            *(agg_fn(column, order_by[0]).alias(column) for column in value_cols)
        )
    return grouped.agg(
        agg_fn(struct(*value_cols), struct(*order_by)).alias("row")
    ).select(*keys, "row.*")
