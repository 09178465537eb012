"""Tables with exactly-once micro-batch updates, whose cost scales with batch size rather than table history.

Batch ``n`` writes version ``n + 1`` of a table and reads only earlier versions. If Spark retries a batch
after a restart, completed writes are skipped and the remaining writes produce the same results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from touchline.operators.combine import union_all
from touchline.operators.latest import latest_per_key
from touchline.operators.salting import build_skew_join_lookup
from touchline.sources import files
from touchline.sources.versioned import VersionedTable
from touchline.workspace import materialize

COMPACTION_INTERVAL = 64
RETAINED_VERSIONS = 3


class RetentionManager:
    """Writes table versions and deletes this run's folders once the last ``kept`` versions no longer need them.

    A retried batch reads the previous version, so at least two are retained. Data from earlier runs is never deleted.
    """

    def __init__(self, kept: int = RETAINED_VERSIONS):
        self.kept, self.written = max(kept, 2), {}

    def append(self, table: VersionedTable, df: DataFrame, version: int) -> DataFrame:
        """Call :meth:`VersionedTable.append` and apply the retention policy."""
        return self._write(table, table.append, df, version)

    def replace(self, table: VersionedTable, df: DataFrame, version: int) -> DataFrame:
        """Call :meth:`VersionedTable.replace` and apply the retention policy."""
        return self._write(table, table.replace, df, version)

    def _write(
        self, table: VersionedTable, write_fn: Callable, df: DataFrame, version: int
    ) -> DataFrame:
        written_folders = self.written.setdefault(table.path, [])
        is_new_version = table.version() < version
        written_df = write_fn(df, version)
        if is_new_version:
            written_folders.append(table.folders(version)[-1])
        required_folders = table.folders(version - self.kept + 1)
        while (
            written_folders
            and required_folders
            and written_folders[0] < required_folders[0]
        ):
            files.delete_folder(table.spark, written_folders.pop(0))
        return written_df


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that keeps the latest row per key by ``order``, regardless of arrival order.

    Batches are appended to a log and deduplicated on read. Every ``compact_every`` batches, compaction
    rewrites the table without the superseded rows.
    """

    log: VersionedTable
    keys: Sequence[str]
    order: Sequence[str]
    compact_every: int = COMPACTION_INTERVAL
    retention: RetentionManager = field(default_factory=RetentionManager)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.winners(self.log.read())

    def winners(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df``, keeping the latest row per key by ``order``."""
        return latest_per_key(df, self.keys, self.order).selectExpr(
            *self.log.schema.names
        )

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch, compacting the log when due."""
        version = batch_id + 1
        if version % self.compact_every:
            self.retention.append(self.log, batch_df, version)
        else:
            combined_df = self.log.read(batch_id).unionByName(
                batch_df.selectExpr(*self.log.schema.names)
            )
            self.retention.replace(
                self.log, self.winners(combined_df).orderBy(*self.keys), version
            )


@dataclass(frozen=True)
class IncrementalTotals:
    """Incrementally maintained sums over the current rows of an upsert table of match facts.

    ``contribution`` maps input rows to the schema of ``totals``: the grouping ``keys`` and the measures to sum.
    A row's contribution may depend on other rows with the same ``scope`` values. For each scope affected by a
    batch, the old contribution is retracted and the new one added, so a correction costs no more than an insert.
    """

    rows: UpsertTable
    scope: Sequence[str]
    contribution: Callable[[DataFrame], DataFrame]
    totals: VersionedTable
    keys: Sequence[str]

    def update(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Apply a micro-batch and return the updated totals. Rows with a null key are ignored."""
        incoming_df = batch_df.select(*self.rows.log.schema.names).dropna(
            subset=list(self.rows.keys)
        )
        history_df = self.rows.log.read(batch_id).filter(
            build_match_range_filter(incoming_df)
        )
        affected_df = history_df.join(
            build_skew_join_lookup(incoming_df, self.scope),
            list(self.scope),
            "left_semi",
        )
        before_df = materialize(self.rows.winners(affected_df))
        after_df = self.rows.winners(before_df.unionByName(incoming_df))

        measure_fields = [f for f in self.totals.schema if f.name not in self.keys]
        retractions_df = self.contribution(before_df).withColumns(
            {f.name: -col(f.name) for f in measure_fields}
        )
        combined_df = union_all(
            [self.totals.read(batch_id), retractions_df, self.contribution(after_df)]
        )
        totals_df = combined_df.groupBy(*self.keys).agg(
            *(F.sum(f.name).cast(f.dataType).alias(f.name) for f in measure_fields)
        )
        self.rows.upsert(incoming_df, batch_id)
        return self.rows.retention.replace(self.totals, totals_df, batch_id + 1)


def build_match_range_filter(batch_df: DataFrame) -> Column:
    """Build a predicate on the batch's ``match_id`` range so that scans can skip files outside it."""
    return col("match_id").between(
        *batch_df.agg(F.min("match_id"), F.max("match_id")).first()
    )
