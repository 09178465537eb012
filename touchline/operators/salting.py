"""Join rows to their group's aggregates without shuffling a hot key into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, struct, xxhash64

NUM_SALT_BUCKETS = 4096


def build_skew_join_lookup(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per key with the given aggregates, for joining to a DataFrame that may be skewed.

    Adaptive query execution splits a skewed partition only if both join sides come directly from a shuffle. After a
    plain ``groupBy`` this side would need no shuffle. Grouping by a struct hides its partitioning from the planner.
    """
    keyed = df.withColumn("_key", struct(*keys))
    groups = (
        keyed.groupBy("_key").agg(*aggregates)
        if aggregates
        else keyed.select("_key").distinct()
    )
    return groups.select("_key.*", *groups.columns[1:])


def add_group_stats(
    df: DataFrame, keys: Sequence[Column | str], id_col: str, name: str
) -> DataFrame:
    """Add the struct column ``name`` with the ``size`` of the row's group and its ``lowest`` and ``highest`` id.

    Null keys compare equal. Groups are salted by ``id_col``: rows are joined per salt bucket, and only a group's
    partial aggregates, at most ``NUM_SALT_BUCKETS`` of them, are combined in one task.
    """
    salted = df.withColumns(
        {
            "_group": struct(*keys),
            "_salt": pmod(xxhash64(id_col), lit(NUM_SALT_BUCKETS)),
        }
    )
    partial_stats = salted.groupBy("_group", "_salt").agg(
        count("*").alias("size"),
        F.min(id_col).alias("lowest"),
        F.max(id_col).alias("highest"),
    )
    group_window = Window.partitionBy("_group")
    stats_struct = struct(
        F.sum("size").over(group_window).alias("size"),
        F.min("lowest").over(group_window).alias("lowest"),
        F.max("highest").over(group_window).alias("highest"),
    )
    group_stats = partial_stats.select("_group", "_salt", stats_struct.alias(name))
    return salted.join(group_stats, ["_group", "_salt"]).drop("_group", "_salt")
