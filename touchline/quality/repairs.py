"""Identify exact duplicates and orphaned rows to remove from the stored tables."""

from collections.abc import Iterator, Mapping
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from touchline.operators.combine import union_all
from touchline.operators.salting import build_skew_join_lookup, add_group_stats
from touchline.operators.sieve import prefilter_by_keys
from touchline.schemas import TABLES, get_foreign_keys, primary_key
from touchline.session import run_concurrently
from touchline.workspace import materialize

ORPHAN, DEPENDENT = "orphan", "dependent"


def find_duplicate_rows(df: DataFrame, id_column: str) -> DataFrame:
    """Find rows that match a lower-ID row in every other column, reported as ``removed_id`` and ``kept_id``.

    Grouping on a 64-bit hash finds candidates while shuffling little data. Only candidates are compared in full.
    """
    value_columns = [column for column in df.columns if column != id_column]
    hashed = df.withColumn("fingerprint", xxhash64(*value_columns))
    duplicate_hashes = materialize(
        hashed.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    candidates = prefilter_by_keys(hashed, duplicate_hashes, "fingerprint").join(
        duplicate_hashes, "fingerprint", "left_semi"
    )
    candidates = materialize(candidates.drop("fingerprint"))
    duplicates = add_group_stats(candidates, value_columns, id_column, "copies").filter(
        f"{id_column} > copies.lowest"
    )
    return duplicates.selectExpr(
        f"{id_column} AS removed_id", "copies.lowest AS kept_id", "match_id"
    )


def trace_orphans(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the primary keys to remove per table, with the reason (``fate``) and violated foreign keys (``failed``).

    A row is an 'orphan' if a parent is missing, and a 'dependent' if a parent exists but is itself being removed.
    Only key columns are read and joined, and parent tables are processed before their children.
    """
    removals = {}

    def materialize_removals(name: str) -> DataFrame:
        return materialize(_find_rows_to_remove(name, tables, removals))

    for names in _group_tables_by_dependency():
        spark = tables[names[0]].sparkSession
        removals.update(
            zip(
                names,
                run_concurrently(
                    spark, [partial(materialize_removals, name) for name in names]
                ),
            )
        )
    return removals


def _group_tables_by_dependency() -> Iterator[tuple[str, ...]]:
    """Yield groups of table names in topological order, so each table's parents are in earlier groups."""
    sorter = TopologicalSorter(
        {name: [key.parent for key in get_foreign_keys(name)] for name in TABLES}
    )
    sorter.prepare()
    while names := sorter.get_ready():
        yield names
        sorter.done(*names)


def _find_rows_to_remove(
    name: str, tables: Mapping[str, DataFrame], removals: Mapping[str, DataFrame]
) -> DataFrame:
    df = tables[name]
    is_orphan = lit(False)
    fk_checks = []
    for key in get_foreign_keys(name):
        parent_key = primary_key(key.parent)
        kept_column = f"{key.column}_kept"
        parents = union_all(
            [
                tables[key.parent].select(parent_key),
                removals[key.parent].select(parent_key, "fate"),
            ]
        )
        parent_lookup = build_skew_join_lookup(
            parents, [parent_key], (count("fate") == 0).alias(kept_column)
        ).toDF(key.column, kept_column)
        df = df.join(parent_lookup, key.column, "left")
        parent_missing = isnotnull(key.column) & isnull(kept_column)
        is_orphan |= parent_missing
        fk_checks.append(when(parent_missing | ~col(kept_column), key.column))
    removal_reason = when(is_orphan, ORPHAN).otherwise(DEPENDENT)
    failed_keys = array_compact(array(*fk_checks).cast("array<string>"))
    return df.select(
        primary_key(name), removal_reason.alias("fate"), failed_keys.alias("failed")
    ).filter("size(failed) > 0")
