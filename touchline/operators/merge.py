"""Upsert rows into an existing table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Return the target rows with ``value_cols`` updated from the source, and the unmatched source rows to insert.

    ``source_df`` must have one row per key, and its nulls overwrite target values too. Both results have an
    ``action`` column: 'updated' if a value changed, 'unchanged' or 'inserted'. A left join and an anti
    join are used because adaptive query execution can split their skewed partitions, unlike those of a full join.
    """
    updates_df = source_df.select(*keys, struct(*value_cols).alias("_new"))
    is_changed = col("_new") != struct(*value_cols)
    merged_df = target_df.join(updates_df, list(keys), "left").withColumns(
        {
            "action": when(is_changed, "updated").otherwise("unchanged"),
            **{
                column: when(is_changed, col("_new")[column]).otherwise(col(column))
                for column in value_cols
            },
        }
    )
    inserts_df = source_df.join(
        target_df.select(*keys).distinct(), list(keys), "left_anti"
    )
    return merged_df.select(*target_df.columns, "action"), inserts_df.withColumn(
        "action", lit("inserted")
    )
