"""Detect benchmark contamination in training documents.

Each document window with the same word count as a benchmark item is fingerprinted with a SimHash of its weighted word
shingles. Multi-index hashing (Norouzi, Punjani and Fleet, 2012) retrieves all items of that length within the Hamming
radius, and the candidates are verified by exact weighted Jaccard similarity. Shingles shared by many items are
down-weighted so that a benchmark's boilerplate instructions do not cause false positives.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    sort_array,
)

from touchline.llm.frames import (
    annotate_documents,
    document_key,
    pack_row,
    iter_text_chunks,
    unpack_row,
)
from touchline.llm.text import Words, hash_ngrams, split_words, rolling_sum
from touchline.operators.combine import union_all
from touchline.operators.ordering import number_rows, running_total
from touchline.workspace import materialize

WEIGHT_TABLE_SIZE = 1 << 20
MAX_SHINGLE_WEIGHT = 16
FILTER_SIZE = 1 << 23
WINDOW_BATCH_SIZE = 512


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and the number of benchmark characters to search for in each pass over the documents.

    The default radius is chosen for similarity 0.8, where fingerprints differ by 10 bits on average with a standard
    deviation of 3.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 17
    blocks: int = 6
    pass_chars: int = 16 << 20


class HammingIndex:
    """Index for finding all 64-bit values within a Hamming radius of a query.

    Values are split into blocks. Any match differs by at most ``radius // blocks`` bits in at least one block, so it is
    enough to probe each query block with every combination of up to that many bit flips.
    """

    def __init__(self, values: np.ndarray, radius: int, num_blocks: int):
        self.values = values
        self.radius = radius
        self.tables = []
        for low, high in pairwise(
            64 * block // num_blocks for block in range(num_blocks + 1)
        ):
            bit_flips = {0}
            for _ in range(radius // num_blocks):
                bit_flips |= {
                    flip | 1 << bit for flip in bit_flips for bit in range(low, high)
                }
            mask = np.uint64((1 << high) - (1 << low))
            order = np.argsort(values & mask)
            self.tables.append(
                (
                    mask,
                    np.array(sorted(bit_flips), np.uint64),
                    values[order] & mask,
                    order,
                )
            )

    def search(self, queries: np.ndarray) -> list[tuple[int, int, int]]:
        """Return ``(query index, value index, distance)`` for every pair within the radius."""
        matches = set()
        for mask, bit_flips, keys, order in self.tables:
            probe_idx, key_idx = _find_equal_pairs(
                ((queries & mask)[:, None] ^ bit_flips).ravel(), keys
            )
            query_idx = probe_idx // len(bit_flips)
            value_idx = order[key_idx]
            distance = np.bitwise_count(queries[query_idx] ^ self.values[value_idx])
            is_near = distance <= self.radius
            matches.update(
                zip(
                    query_idx[is_near].tolist(),
                    value_idx[is_near].tolist(),
                    distance[is_near].tolist(),
                )
            )
        return sorted(matches)


class ItemIndex:
    """Shingles and fingerprints of benchmark items, with one Hamming index per item length.

    Every item must be at least one shingle long.
    """

    def __init__(
        self,
        items: list[tuple[object, Words]],
        weights: np.ndarray,
        config: MatchConfig,
    ):
        self.weights = weights
        self.matching = config
        self.items = {}
        for item_id, words in items:
            shingles = hash_ngrams(words.hashes, config.shingle_words)
            self.items.setdefault(len(shingles), []).append((item_id, shingles))
        self.indexes = {}
        for size, items in self.items.items():
            simhashes = np.concatenate(
                [
                    self._fingerprints(shingles, np.zeros(1, int), size)
                    for _, shingles in items
                ]
            )
            self.indexes[size] = HammingIndex(simhashes, config.radius, config.blocks)
        per_size = [
            np.unique(np.concatenate([shingles for _, shingles in items]))
            for items in self.items.values()
        ]
        known = np.concatenate([np.zeros(0, np.uint64), *per_size])
        order = np.argsort(known)
        self.known, self.known_sizes = (
            known[order],
            np.repeat(list(self.items), list(map(len, per_size)))[order],
        )
        self.maybe_known = np.zeros(FILTER_SIZE, bool)
        self.maybe_known[known & (FILTER_SIZE - 1)] = True

    def leaks(self, words: Words) -> Iterator[tuple]:
        """Yield the matches in one text.

        Among overlapping windows for the same item, keep the most similar, breaking ties by earliest start.
        """
        shingles = hash_ngrams(words.hashes, self.matching.shingle_words)
        covered = {}
        for neg_similarity, start, size, item_idx, distance in sorted(
            self._verified(shingles)
        ):
            if (size, item_idx) not in covered:
                covered[size, item_idx] = np.zeros(len(shingles), bool)
            if not (window := covered[size, item_idx][start : start + size]).any():
                window[:] = True
                span = int(words.starts[start]), int(
                    words.ends[start + len(window) + self.matching.shingle_words - 2]
                )
                yield *span, self.items[size][item_idx][0], -neg_similarity, distance

    def _verified(self, shingles: np.ndarray) -> Iterator[tuple]:
        for size, starts in self._possible_windows(shingles):
            simhashes = self._fingerprints(shingles, starts, min(size, len(shingles)))
            for window_idx, item_idx, distance in self.indexes[size].search(simhashes):
                start = int(starts[window_idx])
                similarity = self._similarity(
                    shingles[start : start + size], self.items[size][item_idx][1]
                )
                if similarity >= self.matching.min_similarity:
                    yield -similarity, start, size, item_idx, distance

    def _possible_windows(
        self, shingles: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(window length, batch of nearby start offsets)`` for windows that could pass verification.

        A window's similarity is bounded above by the fraction of its weight shared with items of the same length.
        Pruning on that bound does not change the result and avoids computing a fingerprint for every word and length.
        """
        candidates = np.flatnonzero(self.maybe_known[shingles & (FILTER_SIZE - 1)])
        candidate_idx, known_idx = _find_equal_pairs(shingles[candidates], self.known)
        positions = candidates[candidate_idx]
        sizes = self.known_sizes[known_idx]
        for size in set(sizes.tolist()):
            weights = self._weigh(shingles)
            shared_weights = np.zeros(len(shingles), np.int64)
            shared_weights[positions[sizes == size]] = weights[positions[sizes == size]]
            width = min(size, len(shingles))
            upper_bound = rolling_sum(shared_weights, width) / rolling_sum(
                weights, width
            )
            if len(
                starts := np.flatnonzero(upper_bound >= self.matching.min_similarity)
            ):
                for batch in np.split(
                    starts, np.flatnonzero(np.diff(starts // WINDOW_BATCH_SIZE)) + 1
                ):
                    yield size, batch

    def _weigh(self, shingles: np.ndarray) -> np.ndarray:
        return self.weights[shingles & (WEIGHT_TABLE_SIZE - 1)]

    def _fingerprints(
        self, shingles: np.ndarray, starts: np.ndarray, size: int
    ) -> np.ndarray:
        """Compute the SimHash of ``size`` shingles at each of the sorted ``starts``, using prefix sums of bit votes."""
        segment = shingles[starts[0] : starts[-1] + size]
        starts = starts - starts[0]
        signs = (
            np.unpackbits(segment.view(np.uint8)).reshape(-1, 64).astype(np.int32) * 2
            - 1
        )
        votes = np.zeros((len(segment) + 1, 64), np.int32)
        np.cumsum(signs * self._weigh(segment)[:, None], axis=0, out=votes[1:])
        return np.packbits(votes[starts + size] > votes[starts]).view(np.uint64)

    def _similarity(self, window: np.ndarray, item: np.ndarray) -> float:
        common = np.fromiter(
            (Counter(window.tolist()) & Counter(item.tolist())).elements(), np.uint64
        )
        overlap, window_weight, item_weight = (
            int(self._weigh(shingles).sum()) for shingles in (common, window, item)
        )
        return overlap / (window_weight + item_weight - overlap)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``key`` and ``leaks`` for each document containing an item from ``benchmark`` (``item_id``, ``text``).

    Each leak has ``start`` and ``end`` offsets in code points, an ``item_id``, a ``similarity`` and a Hamming
    ``distance``. Words are case-insensitive runs of letters and digits. An item shorter than a shingle is treated as a
    single shingle of its own length, and null items or items without words never match. Items are deduplicated by
    text, keeping the smallest id. A document shorter than an item is compared as a single window, and long documents
    are never truncated. If either input is empty, so is the result.

    Documents are not shuffled. Instead, the items are sent to the executors in passes of bounded size, which does not
    affect the result.
    """
    items = materialize(
        benchmark.filter("text IS NOT NULL")
        .groupBy("text")
        .agg(F.min("item_id").alias("item_id"))
    )
    weights = _compute_shingle_weights(items, config.shingle_words)
    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"leaks array<struct<start: long, end: long, item_id: {id_type}, similarity: double, distance: int>>"

    def run_pass(pass_items: DataFrame) -> DataFrame:
        table = pass_items.select("item_id", "text").toArrow()
        by_width = {}
        for item_id, text in zip(
            table["item_id"].to_pylist(),
            chain.from_iterable(iter_text_chunks(table["text"])),
        ):
            if width := min(
                len((words := next(split_words([text]))).hashes), config.shingle_words
            ):
                by_width.setdefault(width, []).append((item_id, words))
        indexes = [
            ItemIndex(group, weights, replace(config, shingle_words=width))
            for width, group in by_width.items()
        ]

        def match_texts(texts: list[str]) -> Iterator[tuple[list]]:
            return (
                ([leak for index in indexes for leak in index.leaks(words)],)
                for words in split_words(texts)
            )

        annotated = annotate_documents(
            docs.select(document_key(), "text"), match_texts, schema
        )
        return materialize(annotated.select("key", explode("leaks").alias("leak")))

    leaks = union_all(map(run_pass, _split_into_passes(items, config.pass_chars)))
    return materialize(
        leaks.groupBy("key").agg(sort_array(collect_set("leak")).alias("leaks"))
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and ``leaks`` (see :func:`find_leaks`) for each input row.

    Null and empty texts are never flagged. Rows with a null or duplicate id are each evaluated on their own text.
    """
    joined = docs.select(document_key()).join(
        find_leaks(docs, benchmark, config), "key", "left"
    )
    leaks = coalesce("leaks", array()).alias("leaks")
    return joined.select("key.doc_id", isnotnull("leaks").alias("contaminated"), leaks)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all input columns."""
    leaks = find_leaks(docs, benchmark, config)
    return unpack_row(
        docs.select(document_key(), pack_row()).join(leaks, "key", "left_anti")
    )


def _find_equal_pairs(
    probes: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``probes`` and ``sorted_keys`` of every pair of equal values."""
    first = np.searchsorted(sorted_keys, probes)
    counts = np.searchsorted(sorted_keys, probes, "right") - first
    probe_idx = np.repeat(np.arange(len(probes)), counts)
    return (
        probe_idx,
        np.arange(len(probe_idx)) + (first + counts - np.cumsum(counts))[probe_idx],
    )


def _compute_shingle_weights(items: DataFrame, shingle_words: int) -> np.ndarray:
    """Build a fixed-size weight table indexed by the low bits of the shingle hash.

    A shingle that occurs in ``n`` items has weight ``ceil(MAX_SHINGLE_WEIGHT / (1 + log2(n)))``.
    """

    def to_shingles(texts: list[str]) -> Iterator[tuple[np.ndarray]]:
        return (
            (np.unique(hash_ngrams(words.hashes, shingle_words)).view(np.int64),)
            for words in split_words(texts)
        )

    shingles = annotate_documents(items, to_shingles, "shingles array<long>").select(
        explode("shingles").alias("shingle")
    )
    shared_shingles = shingles.groupBy("shingle").count().filter("count > 1")
    bucket = col("shingle").bitwiseAND(WEIGHT_TABLE_SIZE - 1).alias("cell")
    buckets = (
        shared_shingles.groupBy(bucket).agg(F.max("count").alias("items")).toArrow()
    )
    weights = np.full(WEIGHT_TABLE_SIZE, MAX_SHINGLE_WEIGHT, np.uint8)
    weights[buckets["cell"].to_numpy()] = np.ceil(
        MAX_SHINGLE_WEIGHT / (1 + np.log2(buckets["items"].to_numpy()))
    )
    return weights


def _split_into_passes(items: DataFrame, pass_chars: int) -> list[DataFrame]:
    """Split the items into batches of at most ``pass_chars`` characters plus one item."""
    total_chars = items.agg(F.sum(length("text"))).first()[0] or 0
    if total_chars <= pass_chars:
        return [items]
    numbered = number_rows(items, ["text"], "place").withColumn("benchmark", lit(0))
    with_offsets = running_total(
        numbered, "place", ["benchmark"], length("text"), "reach"
    )
    partitioned = materialize(
        with_offsets.withColumn("part", expr(f"reach div {pass_chars}")), "part"
    )
    return [
        partitioned.filter(col("part") == part)
        for part in range(total_chars // pass_chars + 1)
    ]
