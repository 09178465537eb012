"""Mix sources to target weights by upsampling or downsampling their documents. No Python runs on the executors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from touchline.llm.frames import (
    pack_row,
    broadcast_or_salted_join,
    split_on_whitespace,
    unpack_row,
)
from touchline.operators.ordering import number_rows
from touchline.workspace import materialize

_SOURCE_ROW_BYTES = 64


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with nulls last."""
    sources = number_rows(
        docs.select("source").distinct(), [isnull("source"), "source"], "place"
    )
    weights = array(*(lit(float(weight)) for weight in weight_cycle))
    return sources.select(
        "source",
        weights[((col("place") - 1) % len(weight_cycle)).cast("int")].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_rate: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size`` in words, its source's ``source_size``, ``target`` and ``rate``, and its ``copies``.

    A total of ``budget`` times the corpus word count is allocated to sources in proportion to their ``weight`` in
    ``weights``. Each target is capped at ``max_rate`` times the source's size, and the excess is redistributed to the
    other sources. A document gets ``floor(rate)`` copies, plus one if a hash of ``seed``, its id and its text falls
    below the fractional part of the rate, so sampling is deterministic.

    Null text has size 0, and a null source is treated as a regular source. A source with no words or no weight has
    rate 0. Texts are never truncated. Duplicate rows are each counted and get the same number of copies. Empty input
    returns no rows. The five output columns overwrite existing columns of the same names.
    """
    uniform_hash = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 11) / 2.0**53
    )
    source_key = struct("source").alias("group")
    sized_docs = docs.select(
        pack_row(),
        source_key,
        size(split_on_whitespace()).cast("long").alias("size"),
        uniform_hash.alias("draw"),
    )
    source_sizes = sized_docs.groupBy("group").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        source_sizes.join(
            weights.groupBy(source_key).agg(F.sum("weight").alias("weight")),
            "group",
            "left",
        )
    )
    sources = sources.withColumns(
        {"weight": greatest("weight", lit(0.0)), "cap": col("source_size") * max_rate}
    )
    row_bytes = coalesce(octet_length("group.source"), lit(0)) + _SOURCE_ROW_BYTES
    total_words, table_bytes = sources.agg(
        F.sum("source_size"), F.sum(row_bytes)
    ).first()

    target = least(
        "cap",
        col("weight") * _solve_words_per_weight(sources, budget * (total_words or 0)),
    )
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    rates = sources.select(
        "group", "source_size", target.alias("target"), rate.alias("rate")
    )
    docs_with_rates = broadcast_or_salted_join(
        sized_docs, rates, "group", "draw", table_bytes or 0
    )
    copies = floor("rate") + (col("draw") < col("rate") % 1).cast("long")
    return unpack_row(
        docs_with_rates.withColumn("copies", copies),
        "size",
        "source_size",
        "target",
        "rate",
        "copies",
    )


def emit_copies(plan: DataFrame) -> DataFrame:
    """Explode each row of :func:`plan_mix` into ``copies`` rows, numbered from 1 in ``copy``."""
    copy_number = explode(sequence(lit(1), "copies")).alias("copy")
    return unpack_row(plan.filter("copies > 0").select(pack_row(), copy_number), "copy")


def _solve_words_per_weight(sources: DataFrame, word_budget: float) -> float:
    """Find the level at which the targets ``min(cap, level * weight)`` sum to ``word_budget`` or are all capped.

    Uses water-filling: each iteration redistributes the budget left over by the capped sources. The level only
    increases, so a capped source stays capped.
    """
    level = 0.0
    while True:
        is_capped = col("weight") * level >= col("cap")
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, col("cap"))), F.sum(when(~is_capped, col("weight")))
        ).first()
        if (
            not uncapped_weight
            or (next_level := (word_budget - (capped_words or 0)) / uncapped_weight)
            <= level
        ):
            return level
        level = next_level
