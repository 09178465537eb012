"""Near-duplicate detection with SimHash fingerprints and covering locality-sensitive hashing (Pagh, SODA 2016).

The bit masks are built so that two fingerprints within the Hamming radius agree on all bits of at least one mask.
Unlike bit-sampling LSH, this produces no false negatives.
"""

import json
from collections.abc import Iterator
from itertools import cycle, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    from_json,
    isnull,
    lit,
    lower,
    lpad,
    min_by,
    struct,
    to_json,
)

from touchline.llm.frames import (
    annotate_documents,
    document_key,
    flat_map_rows,
    pack_row,
    salted_join,
    broadcast_or_salted_join,
    unpack_row,
)
from touchline.operators.combine import union_all
from touchline.operators.components import connected_components
from touchline.operators.salting import build_skew_join_lookup
from touchline.workspace import materialize

HASH_SEED = 42

_KEY_BYTES = 48
# One single-bit mask for each bit of a signed 64-bit integer.
_BIT_MASKS = [*(1 << position for position in range(63)), -1 << 63]


def compute_simhash(text: str, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: a majority vote over the XXH64 hashes of the ASCII-lowercased shingles."""
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def build_covering_masks(fixed_mask: int, radius: int) -> list[int]:
    """Build ``2^(radius + 1) - 1`` masks that contain ``fixed_mask``, such that one excludes any ``radius`` free bits.

    Each free bit gets a non-zero label of ``radius + 1`` bits, and mask ``v`` includes the bits whose label has an odd
    dot product with ``v``. Any ``radius`` labels are too few to span the space, so some ``v`` is orthogonal to all of
    them. The first labels form a basis, so every mask gains a new bit as long as more than ``radius`` bits are free.
    """
    labels = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = list(
        zip((bit for bit in _BIT_MASKS if not bit & fixed_mask), cycle(labels))
    )
    return sorted(
        {
            fixed_mask
            | sum(bit for bit, label in free_bits if (label & v).bit_count() % 2)
            for v in labels
        }
    )


def link_fingerprints(
    fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Return edges between distinct ``bits`` values with the same connected components as all pairs within ``radius``.

    A bucket of up to ``bucket_size`` values is compared in one task and yields a spanning forest. A larger bucket is
    split recursively with covering masks over its remaining free bits, which halves them each round, until every
    sub-bucket is small enough. A bucket with only ``radius`` free bits cannot be split, but holds at most
    ``2^radius`` values.
    """
    bucket_cols = ["fixed", "mask", "shown"]
    max_bucket_size = max(bucket_size, 2**radius)

    def link_bucket(members: list[int]) -> Iterator[tuple[int, int]]:
        return _build_spanning_links(np.sort(np.array(members, np.int64)), radius)

    pending, pending_masks, small_dfs = (
        fingerprints.select("bits", lit(0).cast("long").alias("fixed")),
        [0],
        [],
    )
    while pending_masks:
        masks_json = lit(
            json.dumps(
                {fixed: build_covering_masks(fixed, radius) for fixed in pending_masks}
            )
        )
        masks = explode(
            from_json(masks_json, "map<string, array<long>>")[
                col("fixed").cast("string")
            ]
        )
        entries = pending.withColumn("mask", masks).withColumn(
            "shown", col("bits").bitwiseAND(col("mask"))
        )
        bucket_sizes = build_skew_join_lookup(
            entries, bucket_cols, count("*").alias("size")
        ).filter("size > 1")
        collisions = materialize(entries.join(bucket_sizes, bucket_cols))
        small_dfs.append(collisions.filter(col("size") <= max_bucket_size))
        pending = (
            collisions.filter(col("size") > max_bucket_size)
            .selectExpr("bits", "mask AS fixed")
            .distinct()
        )
        # Safe to collect: the result is bounded by the number of masks built above, regardless of row count.
        pending_masks = [
            row.fixed for row in pending.select("fixed").distinct().collect()
        ]
    buckets = (
        union_all(small_dfs)
        .groupBy(*bucket_cols)
        .agg(collect_set("bits").alias("members"))
    )
    return flat_map_rows(
        buckets.select("members"), link_bucket, "bits long, other long"
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, bucket_size: int = 512
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint``, ``component_id``, ``kept`` flag and document ``key``.

    Documents are linked if their fingerprints differ in at most ``radius`` bits, and each connected component is a
    group. ``component_id`` is the group's smallest non-null id, or null if it has none. ``kept`` is true for the rows
    of the group's first document, ordered by id and then text hash.

    Words are split on ASCII whitespace, and texts are never truncated. A text shorter than a shingle counts as one
    shingle. A null or blank text has fingerprint zero and is linked like any other. Empty input gives empty output.
    Other columns are ignored.
    """

    def compute_fingerprints(texts: list[str]) -> Iterator[tuple[int]]:
        return ((compute_simhash(text, shingle_words),) for text in texts)

    hashed_docs = annotate_documents(
        docs.select("doc_id", "text"), compute_fingerprints, "bits long"
    )
    hashed_docs = materialize(hashed_docs.select(document_key(), "bits"))
    sort_key = struct(isnull("key.doc_id").alias("unnamed"), "key")
    fingerprints = materialize(
        hashed_docs.groupBy("bits").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        link_fingerprints(fingerprints, radius, bucket_size)
    )
    components = components.select(
        col("node").alias("bits"), col("component").alias("group")
    )
    grouped = materialize(
        fingerprints.join(components, "bits", "left").withColumn(
            "group", coalesce("group", "bits")
        )
    )
    representatives = grouped.groupBy("group").agg(
        F.min("first")["key"].alias("leader")
    )
    representative_lookup = salted_join(
        grouped, representatives, "group", "bits"
    ).select("bits", "leader")
    return salted_join(hashed_docs, representative_lookup, "bits", "key").select(
        "key.doc_id",
        lower(lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
        (col("key") == col("leader")).alias("kept"),
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row, with all columns, per :func:`group_near_duplicates` group, even if that row is repeated."""
    key_counts = (
        group_near_duplicates(docs, shingle_words, radius)
        .groupBy("key", "kept")
        .count()
    )
    duplicate_keys = materialize(key_counts.filter("NOT kept OR count > 1"))
    num_keys, num_repeated = duplicate_keys.agg(count("*"), count_if("kept")).first()
    rows = docs.select(document_key(), pack_row())
    result = broadcast_or_salted_join(
        rows, duplicate_keys, "key", "key", num_keys * _KEY_BYTES, "left_anti"
    )
    if num_repeated:
        first_row = min_by("row", to_json(col("row").dropFields("text"))).alias("row")
        result = result.unionByName(
            rows.join(duplicate_keys.filter("kept"), "key", "left_semi")
            .groupBy("key")
            .agg(first_row)
        )
    return unpack_row(result)


def _build_spanning_links(
    members: np.ndarray, radius: int
) -> Iterator[tuple[int, int]]:
    """Link each member to the first member of its connected component, where edges span at most ``radius`` bits."""
    adjacency = np.bitwise_count((members[:, None] ^ members).view(np.uint64)) <= radius
    roots, min_labels = None, adjacency.argmax(axis=1)
    while not np.array_equal(roots, min_labels):
        roots = min_labels[min_labels]
        min_labels = np.where(adjacency, roots, len(members)).min(axis=1)
    return (
        (member, root)
        for member, root in zip(members.tolist(), members[roots].tolist())
        if member != root
    )
