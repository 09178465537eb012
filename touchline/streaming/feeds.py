"""Run a streaming job on a directory of incoming Parquet files, or backfill it by replaying historical data."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from touchline.operators.combine import rebind_to_session
from touchline.session import PAGE_SCAN_SETTINGS, create_memory_bounded_session
from touchline.sources import files
from touchline.workspace import materialize, short_lived_stages

REPLAY_BATCHES = 3
MAX_BATCH_BYTES = 64 << 30
# Row counts roughly equivalent to MAX_BATCH_BYTES: the first for pages or delivered files, the second for fact rows.
MAX_ROWS_PER_FILE = 500_000
FACT_ROWS_PER_BATCH = 1_000_000_000

Sink = Callable[[DataFrame], DataStreamWriter]


@dataclass(frozen=True)
class StreamingJob:
    """A streaming job that reads Parquet files with ``schema``, writes to ``sink`` and checkpoints under ``folder``.

    A micro-batch reads up to ``batch_bytes`` from the inbox, or about ``batch_rows`` rows during a backfill. File
    timestamps do not reflect ID order, so a sink that needs ordered rows must read all pending files (``batch_bytes``
    set to None) and split them by ID itself, as :func:`foreach_id_range_sink` does. The query runs in a separate
    session configured with ``settings``.
    """

    spark: SparkSession
    schema: StructType
    sink: Sink
    folder: str
    batch_rows: int = FACT_ROWS_PER_BATCH
    batch_bytes: int | None = MAX_BATCH_BYTES
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, inbox: str, interval: str | None = None) -> StreamingQuery:
        """Start the query from its last checkpoint. Without a trigger ``interval``, it stops once it has caught up."""
        read_options = (
            {"maxBytesPerTrigger": self.batch_bytes} if self.batch_bytes else {}
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        stream_session = create_memory_bounded_session(
            self.spark, {**PAGE_SCAN_SETTINGS, **self.settings}
        )
        stream_df = (
            stream_session.readStream.schema(self.schema)
            .options(**read_options)
            .parquet(inbox)
        )
        return (
            self.sink(stream_df)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def run(
        self,
        inbox: str | None,
        interval: str | None,
        read_history: Callable[[], DataFrame],
        min_batches: int,
    ) -> None:
        """Stream from ``inbox`` if given, otherwise backfill from ``read_history``."""
        if inbox:
            self.start(inbox, interval).awaitTermination()
        else:
            self.replay(read_history(), min_batches)

    def replay(self, history_df: DataFrame, min_batches: int = REPLAY_BATCHES) -> None:
        """Backfill historical rows in at least ``min_batches`` ascending ranges of the first (ID) column.

        Each range is staged in full and then moved into the inbox. A later replay first processes any pending files
        in the inbox, then adds the IDs missing from it, whether they are higher or lower than the existing ones.
        """
        id_column = self.schema.names[0]
        inbox = f"{self.folder}/through_*"
        run_id = uuid4().hex
        pending_df = rebind_to_session(
            create_memory_bounded_session(self.spark),
            history_df.select(*self.schema.names),
        )
        with short_lived_stages(self.spark):
            if files.matching(self.spark, inbox):
                self.start(inbox).awaitTermination()
                pending_df = _filter_undelivered(
                    pending_df,
                    pending_df.sparkSession.read.schema(self.schema).parquet(inbox),
                    id_column,
                )
            if not (
                upper_bounds := compute_range_bounds(
                    pending_df, self.batch_rows, min_batches
                )
            ):
                return
            staging_path = f"{self.folder}/staged-{run_id}"
            pending_df.withColumn(
                "through", _find_range_upper_bound(col(id_column), upper_bounds)
            ).write.partitionBy("through").parquet(staging_path)
        for upper_bound in upper_bounds:
            if files.exists(self.spark, f"{staging_path}/through={upper_bound}"):
                files.rename(
                    self.spark,
                    f"{staging_path}/through={upper_bound}",
                    f"{self.folder}/through_{upper_bound}_{run_id}",
                )
                self.start(inbox).awaitTermination()


def compute_range_bounds(
    df: DataFrame, rows_per_range: int, min_ranges: int = 1
) -> list[int]:
    """Return inclusive upper bounds that split the first column evenly, up to about ``rows_per_range`` rows each."""
    row_count, max_id = df.agg(count(df.columns[0]), F.max(df.columns[0])).first()
    if not row_count:
        return []
    num_ranges = max(math.ceil(row_count / rows_per_range), min_ranges)
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    quantiles = (
        df.approxQuantile(df.columns[0], probabilities, 0.05 / num_ranges)
        if probabilities
        else []
    )
    return sorted({max_id, *(min(int(quantile), max_id) for quantile in quantiles)})


def foreach_batch_sink(process_batch: Callable[[DataFrame, int], None]) -> Sink:
    """Return a sink that passes each micro-batch and its ID to ``process_batch``, then deletes its temporary tables."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_stages(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    return lambda stream_df: stream_df.writeStream.foreachBatch(process_with_cleanup)


def foreach_id_range_sink(
    transform: Callable[[DataFrame], DataFrame],
    process_range: Callable[[DataFrame], None],
    rows_per_range: int,
) -> Sink:
    """Return a sink that transforms each micro-batch and processes the result in ascending ranges of its first column.

    Every action on a micro-batch rescans its files in full, so the result is materialized before it is split.
    A non-empty batch that yields no rows is processed as one empty range. After a restart, all ranges of the
    interrupted batch are reprocessed, so ``process_range`` must be idempotent.
    """

    def process_ranges_in_order(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_stages(batch_df.sparkSession):
            transformed_df = materialize(transform(batch_df))
            id_column, remaining_df = col(transformed_df.columns[0]), transformed_df
            if (
                not (
                    upper_bounds := compute_range_bounds(transformed_df, rows_per_range)
                )
                and not batch_df.isEmpty()
            ):
                process_range(transformed_df.limit(0))
            for upper_bound in upper_bounds:
                with short_lived_stages(batch_df.sparkSession):
                    process_range(remaining_df.filter(id_column <= upper_bound))
                remaining_df = transformed_df.filter(id_column > upper_bound)

    return lambda stream_df: stream_df.writeStream.foreachBatch(process_ranges_in_order)


def _filter_undelivered(
    df: DataFrame, delivered_df: DataFrame, id_column: str
) -> DataFrame:
    """Return rows whose ID is not in ``delivered_df``. Only IDs are compared; a range filter enables file skipping."""
    pending_ids_df = materialize(
        df.select(id_column).subtract(delivered_df.select(id_column))
    )
    return df.filter(
        col(id_column).between(
            *pending_ids_df.agg(F.min(id_column), F.max(id_column)).first()
        )
    ).join(pending_ids_df, id_column, "left_semi")


def _find_range_upper_bound(value: Column, upper_bounds: Sequence[int]) -> Column:
    """Build a binary search expression for the first of the ascending ``upper_bounds`` that is >= ``value``."""
    if mid := len(upper_bounds) // 2:
        return when(
            value <= upper_bounds[mid - 1],
            _find_range_upper_bound(value, upper_bounds[:mid]),
        ).otherwise(_find_range_upper_bound(value, upper_bounds[mid:]))
    return lit(upper_bounds[0])
