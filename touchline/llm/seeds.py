"""Self-join of a corpus on seed hashes, with several seeds per word at a few bytes and nanoseconds each.

With one row per seed, Spark's overhead would be a hundred times the cost of the comparison. Documents are therefore
stored in chunks, and each shuffle row packs all of a chunk's seeds for one hash bucket, or all of the responses to them.
Chunk and bucket sizes are bounded, and a chunk emits only the first few occurrences of any seed.
"""

import math
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from touchline.llm.frames import iter_text_chunks
from touchline.llm.text import split_words
from touchline.operators.combine import union_all
from touchline.workspace import materialize, release_materialized

CHUNK_WORDS = 1 << 18
SEEDS_PER_BUCKET = 1 << 19
ROWS_PER_STEP = 1 << 19

_CHUNK_SCHEMA = """doc_id array<long>, text_hash array<long>, n_words array<long>, sizes array<long>, codes array<binary>,
    seeds long"""
_REQUEST_DTYPES = {
    "key": np.uint64,
    "item": np.int32,
    "doc_id": np.int64,
    "at": np.int32,
}
_RESPONSE_DTYPES = {
    "item": np.int32,
    "source_id": np.int64,
    "source_at": np.int32,
    "crowded": np.bool_,
}
_FILTER_SIZE = 1 << 20


class Chunk:
    """Documents sorted by ID, with their words concatenated into 32-bit ``codes``. Positions index into that array."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.row = row
        self.doc_ids, self.sizes = (
            row[name][0].values.fill_null(0).to_numpy() for name in ("doc_id", "sizes")
        )
        self.starts = np.cumsum(self.sizes) - self.sizes

    @cached_property
    def codes(self) -> np.ndarray:
        """The word hash at each position."""
        return self.joined("codes", np.uint32)

    @cached_property
    def owners(self) -> np.ndarray:
        """The document index at each position."""
        return np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)

    def fits(self, size: int) -> np.ndarray:
        """Return whether each ``size``-word window lies within one document. The last ``size - 1`` positions have none."""
        return (
            self.owners[: max(len(self.codes) - size + 1, 0)] == self.owners[size - 1 :]
        )

    def joined(self, name: str, dtype: type) -> np.ndarray:
        """Return a column's per-document binary values as one concatenated array."""
        return _view_binary_values(self.row[name][0].values, dtype)

    def note(self, name: str, dtype: type) -> np.ndarray:
        """Read an array that an earlier stage stored in a binary column."""
        return np.frombuffer(self.row[name][0].as_py(), dtype)


class Seeds(NamedTuple):
    """Uniformly distributed 64-bit join keys, with the position and length of the words two occurrences share.

    Equal keys are in ascending order of position.
    """

    keys: np.ndarray
    places: np.ndarray
    sizes: np.ndarray


class Matches(NamedTuple):
    """Runs of ``size`` words at chunk position ``place`` that match document ``source_id`` at word ``source_at``."""

    place: np.ndarray
    size: np.ndarray
    source_id: np.ndarray
    source_at: np.ndarray

    def take(self, indexer: np.ndarray) -> "Matches":
        """Select matches by index array or boolean mask."""
        return Matches(*(column[indexer] for column in self))


class MembershipFilter:
    """A single-hash Bloom filter for uniformly distributed 64-bit keys.

    It has no false negatives, and its false positive rate is below ``1 / cells_per_key``.
    """

    def __init__(self, n_keys: int, cells_per_key: int):
        self.bits = (cells_per_key * int(n_keys) + 1).bit_length()
        self.cells = np.zeros(1 << self.bits, bool)

    def add(self, keys: np.ndarray) -> None:
        """Add a batch of keys. The filter is sized for ``n_keys`` in total."""
        self.cells[(keys >> 64 - self.bits).view(np.int64)] = True

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        return self.cells.take((keys >> 64 - self.bits).view(np.int64))


SeedExtractor = Callable[[Chunk], Seeds]


def build_chunks(texts: DataFrame, min_words: int) -> DataFrame:
    """Pack ``doc_id``, ``text_hash`` and ``text`` rows into chunks. Materialize the result to keep chunk IDs stable.

    Documents with a null ID or fewer than ``min_words`` words keep their ``n_words`` but have no codes.
    """

    def to_record_batch(docs: list[tuple]) -> pa.RecordBatch:
        ids, hashes, word_counts, codes = zip(
            *sorted(docs, key=lambda doc: doc[0] or 0)
        )
        sizes = [len(doc_codes) // 4 for doc_codes in codes]
        list_columns = [
            pa.array([values], pa.list_(pa.int64()))
            for values in (ids, hashes, word_counts, sizes)
        ]
        return pa.record_batch(
            [*list_columns, [codes], [sum(sizes)]], _CHUNK_SCHEMA.split()[::2]
        )

    def pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, size = [], 0
        for batch in batches:
            hashes = (
                words.hashes
                for text_chunk in iter_text_chunks(batch["text"])
                for words in split_words(text_chunk)
            )
            for doc_id, text_hash, word_hashes in zip(
                batch["doc_id"].to_pylist(), batch["text_hash"].to_pylist(), hashes
            ):
                is_eligible = doc_id is not None and len(word_hashes) >= min_words
                docs.append(
                    (
                        doc_id,
                        text_hash,
                        len(word_hashes),
                        word_hashes.astype(np.uint32).tobytes() if is_eligible else b"",
                    )
                )
                if (size := size + len(word_hashes) + 8) >= chunk_words:
                    yield to_record_batch(docs)
                    docs, size = [], 0
        if docs:
            yield to_record_batch(docs)

    chunk_words = CHUNK_WORDS
    return texts.mapInArrow(pack_chunks, _CHUNK_SCHEMA).withColumn(
        "chunk", monotonically_increasing_id()
    )


def join_seeds(
    seed_chunks: DataFrame,
    chunks: DataFrame,
    seeds_of: SeedExtractor,
    process_matches: Callable[[Chunk, Matches, np.ndarray], pa.Table],
    schema: str,
    crowd: int,
    passes: int,
) -> list[DataFrame]:
    """Self-join chunks on their seeds and return the materialized ``process_matches`` output, one DataFrame per pass.

    ``process_matches`` receives each chunk, its matches, and the positions of its hot seeds (those with more than
    ``crowd`` occurrences). Occurrences are ordered by document ID and word offset. Each of a seed's first ``crowd``
    occurrences is paired with all earlier ones, the first is paired with itself, and later ones are paired only with
    the first. The pairing does not depend on how documents are chunked. The join is split into ``passes`` so that
    their shuffle files need not exist at the same time. ``seed_chunks`` holds the chunks with the columns required by
    ``seeds_of`` and their seed counts in ``seeds``.
    """
    total_seeds = seed_chunks.agg(F.sum("seeds")).first()[0] or 0
    shuffle_partitions = int(
        chunks.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    buckets = passes * max(
        math.ceil(total_seeds / passes / SEEDS_PER_BUCKET), shuffle_partitions
    )
    chunk_pass = pmod(xxhash64("chunk"), lit(passes))

    def match_bucket(bucket: pa.Table) -> pa.Table:
        return _match_bucket_seeds(crowd, bucket)

    def process_chunk(row: pa.Table, chunk_responses: pa.Table) -> pa.Table:
        chunk = Chunk(row)
        return process_matches(
            chunk, *_decode_matches(seeds_of, chunk, chunk_responses)
        )

    responses, results = [], []
    for pass_index in range(passes):
        emit_seeds = partial(_emit_seeds, seeds_of, crowd, pass_index, passes, buckets)
        requests = seed_chunks.mapInArrow(
            emit_seeds, _build_ddl("bucket", _REQUEST_DTYPES) + ", chunk long"
        )
        pass_responses = requests.groupBy("bucket").applyInArrow(
            match_bucket, _build_ddl("chunk", _RESPONSE_DTYPES)
        )
        responses.append(
            materialize(pass_responses.withColumn("turn", chunk_pass), "turn")
        )
    for pass_index in range(passes):
        grouped_responses = (
            union_all(responses).filter(col("turn") == pass_index).groupBy("chunk")
        )
        grouped_chunks = chunks.filter(chunk_pass == pass_index).groupBy("chunk")
        results.append(
            materialize(
                grouped_chunks.cogroup(grouped_responses).applyInArrow(
                    process_chunk, schema
                )
            )
        )
    release_materialized(*responses)
    return results


def is_group_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def mixed(*columns: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each row of the given integer columns."""
    hashes = np.full(len(columns[0]), len(columns), np.uint64)
    for column in columns:
        np.add(hashes, column, out=hashes, dtype=np.uint64, casting="unsafe")
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


def build_membership_filter(
    known_keys: np.ndarray, cells_per_key: int = 32
) -> MembershipFilter:
    """Build a membership filter containing ``known_keys``."""
    key_filter = MembershipFilter(len(known_keys), cells_per_key)
    key_filter.add(known_keys)
    return key_filter


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges, returning the range index and the value of every element."""
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts + sizes - np.cumsum(sizes))[range_indices],
    )


def steps(rows: np.ndarray) -> Iterator[slice]:
    """Split items into batches, given the number of ``rows`` each item produces.

    Each slice produces fewer than ``ROWS_PER_STEP`` rows, not counting its last item.
    """
    batch_starts = np.flatnonzero(
        is_group_start((np.cumsum(rows) - rows) // ROWS_PER_STEP)
    )
    return starmap(slice, pairwise([*batch_starts, len(rows)]))


def cluster_matches(
    places: np.ndarray, sizes: np.ndarray, keys: tuple[np.ndarray, ...], max_gap: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cluster matches that have equal keys and are at most ``max_gap`` words apart.

    Returns a sort order that makes clusters contiguous, each cluster's start in that order, and its covered word count.
    """
    bits = int((places + sizes).max(initial=0) + max_gap).bit_length()
    order = np.argsort(mixed(*keys).view(np.int64) << bits | places)
    starts = (
        np.cumsum(is_group_start(*(key[order] for key in keys))) << bits | places[order]
    )
    max_ends = np.maximum.accumulate(starts + sizes[order])
    prev_ends = np.r_[0, max_ends][:-1]
    cluster_starts = np.flatnonzero(starts > prev_ends + max_gap)
    return (
        order,
        cluster_starts,
        np.add.reduceat(max_ends - np.maximum(starts, prev_ends), cluster_starts),
    )


def _emit_seeds(
    seeds_of: SeedExtractor,
    crowd: int,
    number: int,
    passes: int,
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit the seeds for pass ``number``, capped at ``crowd + 1`` per key and chunk, which is enough to detect hot keys."""
    for chunk in (
        Chunk(batch.slice(i, 1)) for batch in batches for i in range(len(batch))
    ):
        keys, positions, _ = seeds_of(chunk)
        seed_indices = np.flatnonzero(_partition_ids(keys, passes) == number)
        seed_indices = seed_indices[_stable_argsort(keys[seed_indices])]
        seed_indices = seed_indices[_rank_within_groups(keys[seed_indices]) <= crowd]
        keys = keys[seed_indices]
        positions = positions[seed_indices]
        doc_indices = chunk.owners[positions]
        columns = (
            keys,
            seed_indices,
            chunk.doc_ids[doc_indices],
            positions - chunk.starts[doc_indices],
        )
        requests = _pack_record_batch(
            "bucket", _partition_ids(keys, buckets), _REQUEST_DTYPES, columns
        )
        yield requests.append_column(
            "chunk", pa.repeat(chunk.row["chunk"][0], len(requests))
        )


def _match_bucket_seeds(crowd: int, bucket: pa.Table) -> pa.Table:
    """Pair up the occurrences of each duplicate seed in a bucket, and return the pairs keyed by requesting chunk."""
    keys, seed_indices, doc_ids, offsets = (
        _view_binary_values(bucket[name], dtype)
        for name, dtype in _REQUEST_DTYPES.items()
    )
    order = _stable_argsort(keys)
    is_boundary = np.append(is_group_start(keys[order]), True)
    duplicates = order[~(is_boundary[:-1] & is_boundary[1:])]
    duplicates = duplicates[
        np.argsort(
            np.unique(doc_ids[duplicates], return_inverse=True)[1] << 32
            | offsets[duplicates]
        )
    ]
    duplicates = duplicates[_stable_argsort(keys[duplicates])]

    ranks = _rank_within_groups(keys[duplicates])
    group_starts = np.arange(len(duplicates)) - ranks
    is_hot = np.zeros(len(duplicates), bool)
    is_hot[group_starts[ranks >= crowd]] = True
    chunk_order = np.argsort(duplicates)
    left = np.repeat(
        chunk_order, np.where(ranks < crowd, ranks, 1).clip(1)[chunk_order]
    )
    right = group_starts[left] + _rank_within_groups(left)
    left_rows = duplicates[left]
    right_rows = duplicates[right]
    chunk_ids = np.repeat(
        bucket["chunk"].to_numpy(), pc.binary_length(bucket["key"]).to_numpy() // 8
    )
    columns = (
        seed_indices[left_rows],
        doc_ids[right_rows],
        offsets[right_rows],
        is_hot[right],
    )
    return pa.table(
        _pack_record_batch("chunk", chunk_ids[left_rows], _RESPONSE_DTYPES, columns)
    )


def _decode_matches(
    seeds_of: SeedExtractor, chunk: Chunk, responses: pa.Table
) -> tuple[Matches, np.ndarray]:
    """Decode responses into matches and hot seed positions. Unsent occurrences reuse a response for the same key."""
    keys, positions, sizes = seeds_of(chunk)
    seed_indices, source_ids, source_offsets, is_hot = (
        _view_binary_values(responses[name], dtype)
        for name, dtype in _RESPONSE_DTYPES.items()
    )
    hot_rows = np.flatnonzero(is_hot)
    hot_rows = hot_rows[np.argsort(keys[seed_indices[hot_rows]])]
    hot_keys = keys[seed_indices[hot_rows]]
    hot_filter = np.zeros(_FILTER_SIZE, bool)
    hot_filter[hot_keys.view(np.int64) & (_FILTER_SIZE - 1)] = True
    unsent = hot_filter[keys.view(np.int64) & (_FILTER_SIZE - 1)]
    unsent[seed_indices] = False
    unsent = np.flatnonzero(unsent)
    nearest = np.searchsorted(hot_keys, keys[unsent]).clip(max=len(hot_keys) - 1)
    found = hot_keys[nearest] == keys[unsent]
    response_rows = np.r_[np.arange(len(seed_indices)), hot_rows[nearest[found]]]
    seed_indices = np.r_[seed_indices, unsent[found]]
    matches = Matches(
        positions[seed_indices],
        sizes[seed_indices],
        source_ids[response_rows],
        source_offsets[response_rows],
    )
    return matches, matches.place[is_hot[response_rows]]


def _partition_ids(keys: np.ndarray, n_partitions: int) -> np.ndarray:
    return ((keys >> 32) * np.uint64(n_partitions) >> 32).view(np.int64)


def _rank_within_groups(grouped: np.ndarray) -> np.ndarray:
    """Return each value's zero-based index within its run of equal values."""
    indices = np.arange(len(grouped))
    return indices - np.maximum.accumulate(indices * is_group_start(grouped))


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort``. Most of the work is a plain sort, which NumPy vectorises, with indices in the low bits."""
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (
        np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)) & index_mask
    ).view(np.int64)
    return order[np.argsort(keys[order], kind="stable")]


def _build_ddl(key_column: str, fields: dict[str, type]) -> str:
    return ", ".join([f"{key_column} long", *(f"{name} binary" for name in fields)])


def _pack_record_batch(
    name: str, group_ids: np.ndarray, fields: dict[str, type], columns: tuple
) -> pa.RecordBatch:
    """Build one row per run of equal group IDs, packing its slice of each column into a single binary value."""
    starts = np.flatnonzero(is_group_start(group_ids))
    arrays = {name: group_ids[starts]}
    for (field, dtype), column in zip(fields.items(), columns):
        offsets = (np.append(starts, len(column)) * np.dtype(dtype).itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(column.astype(dtype))]
        arrays[field] = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.record_batch(arrays)


def _view_binary_values(values: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Return a NumPy view of binary values, which Arrow stores contiguously."""
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    if not len(values):
        return np.empty(0, dtype)
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer,
        np.int32 if values.type == pa.binary() else np.int64,
        values.offset + len(values) + 1,
    )
    return np.frombuffer(data[offsets[values.offset] : offsets[-1]], dtype)
