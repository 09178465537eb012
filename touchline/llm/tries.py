"""Exact duplicate detection using compressed radix tries, range-partitioned by text prefix.

Texts are compared in full, byte by byte. A trie stores each common prefix once, and a text's terminal node holds its
smallest id. Each scan task first deduplicates its own texts with a local trie (a map-side combine), so a text with a
billion duplicates is shuffled once per task. Equal texts then land in the same partition and are matched in its trie.

Range bounds are prefixes fitted to a sample of the texts: as short as possible where texts diverge early, and longer
where many share a prefix.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from touchline.llm.frames import CHUNK_ROWS, text_or_empty

MAX_TRIE_BYTES = 48 << 20
MAX_RANGES = 4096
SAMPLES_PER_RANGE = 48
MAX_PREFIX_BYTES = 120

_SPARK_HASH_SEED = 42
# Per-row memory overhead in a trie, excluding the text itself.
_ROW_BYTES = 400
_ROUTED_ROW_TYPE = pa.struct(
    {
        "partition": pa.int32(),
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "text": pa.binary(),
    }
)


class _TrieNode:
    __slots__ = ("edge", "children", "first_id", "later_ids")

    def __init__(self, edge: bytes):
        self.edge = edge
        self.children = {}
        self.first_id = None
        self.later_ids = []


class RadixTrie:
    """A trie mapping byte strings to ids. A run of bytes with no branch or terminal is compressed into one edge."""

    def __init__(self):
        self.root, self.bytes_held = _TrieNode(b""), 0

    def insert(self, text: bytes, doc_id: int) -> None:
        """Insert a text. Its terminal node keeps the smallest id in ``first_id`` and the others in ``later_ids``."""
        node, pos = self.root, 0
        while pos < len(text):
            child = node.children.get(text[pos])
            if child is None:
                child = _TrieNode(text[pos:])
                self.bytes_held += len(child.edge)
            elif not text.startswith(child.edge, pos):
                suffix_node = child
                prefix_len = _common_prefix_length(
                    child.edge, text[pos : pos + len(child.edge)]
                )
                child, suffix_node.edge = (
                    _TrieNode(suffix_node.edge[:prefix_len]),
                    suffix_node.edge[prefix_len:],
                )
                child.children[suffix_node.edge[0]] = suffix_node
            node.children[text[pos]] = child
            node, pos = child, pos + len(child.edge)
        self.bytes_held += _ROW_BYTES
        if node.first_id is None:
            node.first_id = doc_id
        elif node.first_id != doc_id:
            node.later_ids.append(max(node.first_id, doc_id))
            node.first_id = min(node.first_id, doc_id)

    def terminals(self) -> Iterator[tuple[bytes, int, list[int]]]:
        """Yield each distinct text in byte order, with its smallest id and its remaining ids."""
        path, stack = bytearray(), [(0, self.root)]
        while stack:
            depth, node = stack.pop()
            path[depth:] = node.edge
            if node.first_id is not None:
                yield bytes(path), node.first_id, node.later_ids
            stack += (
                (len(path), node.children[byte])
                for byte in sorted(node.children, reverse=True)
            )


@dataclass(frozen=True)
class PrefixRangePartitioner:
    """Assigns texts to partitions by prefix range. ``bounds`` holds the lower bound of every range except the first.

    The sort key is a text's first ``MAX_PREFIX_BYTES`` bytes followed by its hash, which spreads out texts with a long
    common prefix and keeps the bounds small. If a corpus needs more than ``MAX_RANGES`` tries, each range is further
    hash-partitioned into ``shares`` partitions.
    """

    bounds: list[bytes]
    shares: int

    @property
    def partitions(self) -> int:
        """The total number of partitions."""
        return (len(self.bounds) + 1) * self.shares

    def partition(self, text: bytes, text_hash: int) -> int:
        """Return the partition id for a text."""
        return (
            bisect_right(self.bounds, _sort_key(text, text_hash)) * self.shares
            + text_hash % self.shares
        )


def fit_range_partitioner(
    texts: DataFrame, trie_bytes: int = MAX_TRIE_BYTES
) -> PrefixRangePartitioner:
    """Fit a partitioner that splits the binary ``text`` column into roughly equal partitions of up to ``trie_bytes``.

    The bounds come from a sample of at most ``2 * SAMPLES_PER_RANGE * MAX_RANGES`` text prefixes. Sampling is weighted
    by size and determined by the text's hash, so duplicates count once. The sample only affects task balance.
    """
    row_bytes = length("text").cast("long") + _ROW_BYTES
    total_bytes = texts.agg(F.sum(row_bytes)).first()[0] or 1
    num_partitions = max(
        math.ceil(total_bytes / trie_bytes),
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    num_ranges = min(num_partitions, MAX_RANGES)
    uniform_hash = shiftrightunsigned(xxhash64(lit("sample"), "text"), 11) / 2.0**53
    sampled_texts = texts.filter(
        uniform_hash < row_bytes * (num_ranges * SAMPLES_PER_RANGE / total_bytes)
    )
    prefixes = sampled_texts.select(
        substring("text", 1, MAX_PREFIX_BYTES), xxhash64("text")
    ).distinct()
    sample = prefixes.limit(2 * SAMPLES_PER_RANGE * num_ranges).collect()
    keys = sorted(_sort_key(bytes(prefix), text_hash) for prefix, text_hash in sample)
    split_indices = sorted(
        {len(keys) * i // num_ranges for i in range(num_ranges)} - {0}
    )
    bounds = [
        keys[i][: _common_prefix_length(keys[i - 1], keys[i]) + 1]
        for i in split_indices
    ]
    return PrefixRangePartitioner(bounds, math.ceil(num_partitions / num_ranges))


def find_exact_duplicates(
    docs: DataFrame, trie_bytes: int = MAX_TRIE_BYTES
) -> DataFrame:
    """Return the ``doc_id`` and ``text_hash`` of each document whose text equals that of a document with a smaller id.

    A null text is treated as empty, and ``text_hash`` is the text's ``xxhash64``. Repeated rows are returned at most
    once and do not count as duplicates of each other. Rows with a null id are ignored. Each trie holds about
    ``trie_bytes``, or a single longer text. Empty input gives empty output. Other columns are ignored.
    """
    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    ).dropna()
    partitioner = fit_range_partitioner(texts, trie_bytes)
    schema = "partition int, doc_id long, text_hash long, text binary"
    combined = texts.mapInArrow(
        partial(_deduplicate_and_route, partitioner, trie_bytes), schema
    )
    duplicates = combined.repartitionById(
        partitioner.partitions, col("partition")
    ).mapInArrow(_find_partition_duplicates, schema)
    return duplicates.select("doc_id", "text_hash").distinct()


def _deduplicate_and_route(
    ranges: PrefixRangePartitioner, trie_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate a scan task's texts and assign each one its target partition.

    Duplicates found here need no further comparison, so they go to an arbitrary partition with a null text.
    """

    def route_rows(trie: RadixTrie) -> Iterator[tuple]:
        for text, first_id, later_ids in trie.terminals():
            text_hash = _spark_hash(text)
            yield ranges.partition(text, text_hash), first_id, text_hash, text
            yield from (
                (hash((doc_id,)) % ranges.partitions, doc_id, text_hash, None)
                for doc_id in set(later_ids)
            )

    trie = RadixTrie()
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            trie.insert(text.as_py(), doc_id)
            if trie.bytes_held >= trie_bytes:
                yield from _to_record_batches(route_rows(trie))
                trie = RadixTrie()
    yield from _to_record_batches(route_rows(trie))


def _find_partition_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicates found before the shuffle, plus those found by this partition's trie."""
    trie = RadixTrie()
    for batch in batches:
        yield batch.filter(batch["text"].is_null())
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            if text.is_valid:
                trie.insert(text.as_py(), doc_id)
    duplicates = (
        (_spark_hash(text), later_ids)
        for text, _, later_ids in trie.terminals()
        if later_ids
    )
    yield from _to_record_batches(
        (None, doc_id, text_hash, None)
        for text_hash, later_ids in duplicates
        for doc_id in later_ids
    )


def _to_record_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_struct_array(pa.array(chunk, _ROUTED_ROW_TYPE))
        for chunk in batched(rows, CHUNK_ROWS)
    )


def _sort_key(text: bytes, text_hash: int) -> bytes:
    return text[:MAX_PREFIX_BYTES] + text_hash.to_bytes(8, signed=True)


def _spark_hash(text: bytes) -> int:
    return int.from_bytes(xxhash.xxh64_digest(text, _SPARK_HASH_SEED), signed=True)


def _common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    mismatches = np.frombuffer(left, np.uint8, size) != np.frombuffer(
        right, np.uint8, size
    )
    return int(mismatches.argmax()) if mismatches.any() else size
