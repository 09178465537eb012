"""Measure how corpus filters overlap and how their order affects which filter a removal is attributed to.

Each filter is evaluated once per document, producing a bitmask of failures. Documents are counted per mask, and every
filter order is then evaluated from this small table of counts without rescanning the documents.
"""

import json
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import permutations
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    from_json,
    inline,
    length,
    lit,
    regexp_count,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from touchline.llm.frames import split_on_whitespace, text_or_empty
from touchline.llm.tries import MAX_TRIE_BYTES, find_exact_duplicates
from touchline.operators.salting import build_skew_join_lookup

DUPLICATE_FILTER = "E"


def standard_filters() -> dict[str, Column]:
    """Return failure conditions on ``text`` and ``words``: too short, repetitive, too much uppercase, or markup."""
    text = col("text")
    word_count = size("words").cast("long")
    uppercase_count = regexp_count(text, lit("[A-Z]")).cast("long")
    return {
        "A": word_count < 100,
        "B": 100 * size(array_distinct("words")).cast("long") < 80 * word_count,
        "C": 100 * uppercase_count > 10 * length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
    }


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    part: Column,
    filters: Mapping[str, Column] | None = None,
    trie_bytes: int = MAX_TRIE_BYTES,
) -> DataFrame:
    """Compute filter metrics per ``part``, ``filter_order`` and ``step``; see :func:`compute_order_effects`.

    ``filters`` maps single letters to failure conditions on ``text`` and its ``words``, and defaults to
    :func:`standard_filters`. An additional filter, ``DUPLICATE_FILTER``, fails a document if one with a smaller id in
    any part has the same text, whether or not that one is removed. ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``; a document has a label if any of its rows sets it to 1.

    Null text is treated as empty, and text is never truncated. Repeated rows are each counted and are not flagged as
    duplicates of each other. A row with a null id has no label and is never a duplicate. Empty input returns no rows.
    Other columns are ignored.
    """
    filters = standard_filters() if filters is None else filters
    texts = docs.select(
        col("doc_id").cast("long"), part.alias("part"), text_or_empty().alias("text")
    )
    # Wrap the split in a generator so it is evaluated once, regardless of how many filters use the words.
    tokenized = texts.withColumn("words", explode(array(split_on_whitespace())))
    failure_bits = (
        when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(filters.values())
    )
    failure_mask = reduce(add, failure_bits, lit(0))
    evaluated = tokenized.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        "part",
        failure_mask.alias("failures"),
    )

    duplicates = build_skew_join_lookup(
        find_exact_duplicates(texts, trie_bytes),
        ["doc_id", "text_hash"],
        lit(1 << len(filters)).alias("copy"),
    )
    label_aggregates = (
        bool_or(col(name).cast("int") == 1).alias(name) for name in ("quality", "toxic")
    )
    flagged = evaluated.join(duplicates, ["doc_id", "text_hash"], "left")
    labeled = flagged.join(
        build_skew_join_lookup(labels, ["doc_id"], *label_aggregates), "doc_id", "left"
    )
    mask_counts = labeled.groupBy(
        "part", (col("failures") + zeroifnull("copy")).alias("mask")
    ).agg(
        count("*").alias("docs"),
        count_if("quality").alias("good"),
        count_if("toxic").alias("toxic"),
    )
    return compute_order_effects(mask_counts, [*filters, DUPLICATE_FILTER])


def compute_order_effects(
    mask_counts: DataFrame, filter_names: Sequence[str]
) -> DataFrame:
    """Return a row per ``part``, filter order and step, from the ``docs``, ``good`` and ``toxic`` counts per ``mask``.

    Bit i of a mask is set if the i-th filter fails. ``kept`` counts the documents remaining after the step and
    ``removed`` those dropped by it, of which ``good_lost`` and ``toxic_lost`` count the labeled ones. ``redundant``
    counts documents that fail the step's filter but were removed earlier, and ``unique_fails`` those that fail only
    this filter. ``shapley`` sums the filter's removals over all orders, so it equals the filter's Shapley value times
    the number of orders.
    """
    if len(set(filter_names)) < len(filter_names) or any(
        len(name) != 1 for name in filter_names
    ):
        raise ValueError("Filters are named by different single letters.")
    bits = {name: 1 << bit for bit, name in enumerate(filter_names)}
    steps = [
        {
            "filter_order": "".join(order),
            "step": index + 1,
            "own": bits[name],
            "earlier": sum(map(bits.get, order[:index])),
        }
        for order in permutations(filter_names)
        for index, name in enumerate(order)
    ]
    steps_array = from_json(
        lit(json.dumps(steps)),
        "array<struct<filter_order string, step int, own int, earlier int>>",
    )
    fails_step = "mask & own <> 0"
    reaches_step = "mask & earlier = 0"
    metrics = {
        "kept": (f"{reaches_step} AND NOT {fails_step}", "docs"),
        "removed": (f"{reaches_step} AND {fails_step}", "docs"),
        "redundant": (f"NOT {reaches_step} AND {fails_step}", "docs"),
        "unique_fails": ("mask = own", "docs"),
        "good_lost": (f"{reaches_step} AND {fails_step}", "good"),
        "toxic_lost": (f"{reaches_step} AND {fails_step}", "toxic"),
    }
    sums = (
        expr(f"sum(if({condition}, {count_column}, 0)) AS {name}")
        for name, (condition, count_column) in metrics.items()
    )
    effects = (
        mask_counts.select("*", inline(steps_array))
        .groupBy("part", "filter_order", "step", "own")
        .agg(*sums)
    )
    return effects.withColumn(
        "shapley", F.sum("removed").over(Window.partitionBy("part", "own"))
    ).drop("own")
