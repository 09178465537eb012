"""Uncapped search for sources of not-yet-removed text that may have been missed because of high-frequency seeds.

This is a prefix filter. An edit changes at most two word bigrams, so for any 2e + h bigrams of a passage with e edits,
its source contains at least h. Wherever a passage could depend on high-frequency seeds, the text queries that many of
its rarest bigrams and is matched with every earlier text that contains them. Bigram frequency is only estimated, which
affects performance but not the results.

Even rare bigrams recur by chance, so the number of matches grows quadratically with the amount of text involved.
Matches are therefore never shuffled or materialized. Instead, the text is materialized once in size-bounded blocks, and
each task joins one query block to one block of earlier sources. Disk usage is linear in the text, task memory is
bounded, and only the runtime is quadratic.

Spark copies a row many times when passing it to Python, so each block is split into small rows. Apart from the two
blocks, a task holds an index of the queried bigrams and computes everything else in batches.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from touchline.llm.frames import make_batch_flat_mapper
from touchline.llm.loops import may_share_passage
from touchline.llm.seeds import (
    Chunk,
    MembershipFilter,
    is_group_start,
    build_membership_filter,
    mixed,
    expand_ranges,
    steps,
)
from touchline.llm.text import forward_rolling_min
from touchline.operators.combine import rebind_to_session
from touchline.operators.latest import earliest_per_key
from touchline.session import clone_session
from touchline.workspace import materialize, release_materialized

MIN_HITS = 4
BLOCK_WORDS = 1 << 22
_BLOCK_ROWS = 64
_PAIR_BATCH_SIZE = 1 << 16
_SIFTED = 256
_PACKED = 16

# A posting is an n-gram hash with its segment index packed into the low bits.
_OWNER_ID_BITS = 23
_OWNER_ID_MASK = (1 << _OWNER_ID_BITS) - 1
_BYTE_MAX = 0xFF

_BLOCK_SCAN_CONF = {
    # Write one block per file, so each task reads one file from each side of the join.
    "spark.sql.files.maxRecordsPerFile": str(_BLOCK_ROWS),
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.files.openCostInBytes": "1g",
    "spark.sql.parquet.columnarReaderBatchSize": "1",
}

_SEGMENT_SCHEMA = "asks boolean, doc_id long, text_hash long, first int, sizes long, codes binary, demands binary"
_BLOCK_HEADER_SCHEMA = "number long, n_rows long, first_id long, last_id long"
_CANDIDATE_COLUMNS = [
    "doc_id",
    "text_hash",
    "first",
    "words",
    "source_id",
    "source_first",
    "source",
]


@dataclass(frozen=True)
class PrefixFilter:
    """Prefix filter for passages with ``k``-word seeds. Those with ``evidence`` anchored words are aligned anyway."""

    min_words: int
    min_identity: float
    k: int
    evidence: int

    @cached_property
    def shapes(self) -> dict[int, int]:
        """Minimum passage length per edit count. A passage twice as long always has a half that also qualifies."""
        sizes = reversed(range(self.min_words, 2 * self.min_words))
        return dict(
            sorted(
                {
                    math.floor(round(size * (1 - self.min_identity), 9)): size
                    for size in sizes
                }.items()
            )
        )

    @cached_property
    def gram(self) -> int:
        """N-gram size to compare: 2, or 1 if the allowed edits could change every bigram."""
        return (
            2 if all(size - 1 > 2 * edits for edits, size in self.shapes.items()) else 1
        )

    @cached_property
    def hits(self) -> int:
        """Minimum number of queried n-grams that a source must contain."""
        return min(
            MIN_HITS,
            *(
                size + 1 - self.gram * (edits + 1)
                for edits, size in self.shapes.items()
            ),
        )

    def may_repeat(self, texts: list[bytes], sources: list[bytes]) -> np.ndarray:
        """Return a mask that is false only for texts where no window shares enough n-grams with the paired source."""

        def build_ngram_keys(segments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            segment_ids = np.repeat(
                np.arange(len(segments)), [len(segment) // 4 for segment in segments]
            )
            codes = np.pad(
                np.frombuffer(b"".join(segments), np.uint32), (0, self.gram - 1)
            )
            return segment_ids, mixed(_hash_ngrams(codes, self.gram), segment_ids)

        (segment_ids, keys), (_, source_keys) = build_ngram_keys(
            texts
        ), build_ngram_keys(sources)
        cum_hits = np.r_[0, np.cumsum(build_membership_filter(source_keys)(keys))]
        is_candidate = np.zeros(len(texts), bool)
        for edits, size in self.shapes.items():
            width = size - self.gram + 1
            is_candidate[
                segment_ids[
                    np.flatnonzero(
                        cum_hits[width:] - cum_hits[:-width]
                        >= width - self.gram * edits
                    )
                ]
            ] = True
        return is_candidate

    def has_the_words(self, words: np.ndarray, source: np.ndarray) -> bool:
        """Return False only if no window of ``words`` has a large enough multiset intersection with the source."""
        order = np.argsort(words, kind="stable")
        words, source = words[order], np.sort(source)
        source_counts = source.searchsorted(words, "right") - source.searchsorted(words)
        shared_idx = np.flatnonzero(source_counts)
        # A word that occurs n times in the source only counts in windows that start after its nth previous occurrence.
        prev_idx = shared_idx - source_counts[shared_idx]
        positions = order[shared_idx] + 1
        exceeds_count = (prev_idx >= 0) & (
            words.take(prev_idx, mode="clip") == words[shared_idx]
        )
        min_starts = (order.take(prev_idx, mode="clip") + 1) * exceeds_count
        ends = np.bincount(positions, minlength=len(words) + 1)
        return any(
            np.cumsum(
                np.bincount(
                    np.maximum(min_starts, positions - size), minlength=len(ends)
                )
                - ends
            ).max()
            >= size - edits
            for edits, size in self.shapes.items()
        )

    def stretches(self, chunk: Chunk) -> Iterator[pa.RecordBatch]:
        """Yield query segments that may contain a missed passage, and source segments that may contain its source."""
        n_words = len(chunk.codes)
        bitmaps = (chunk.note(name, np.uint8) for name in ("crowded", "borrowed"))
        is_frequent, is_borrowed = (
            np.unpackbits(bits, count=n_words).view(bool) for bits in bitmaps
        )
        if not is_frequent.any():
            return
        is_removed, (source_ends, query_ends) = np.zeros(n_words, bool), np.zeros(
            (2, n_words), np.int64
        )
        for passage in chunk.row["cut"][0].as_py() or ():
            is_removed[chunk.starts[passage["owner"]] + passage["start"] :][
                : passage["n_words"]
            ] = True
        seeds, query_seeds, window_starts = (
            np.flatnonzero(is_frequent),
            np.flatnonzero(is_borrowed & ~is_removed),
            {},
        )
        doc_starts, doc_ends = _find_enclosing_bounds(
            seeds, np.append(chunk.starts, n_words)
        )
        retained_starts, retained_ends = _find_enclosing_bounds(
            query_seeds,
            np.append(
                np.flatnonzero(is_group_start(is_removed, chunk.owners)), n_words
            ),
        )
        for edits, size in self.shapes.items():
            min_seeds = max(1, size + 1 - self.k * edits - self.evidence)
            seed_idx, first, last = _find_seed_windows(
                seeds, min_seeds, size + edits, doc_starts, doc_ends
            )
            np.maximum.at(
                source_ends, first, np.minimum(last + size + edits, doc_ends[seed_idx])
            )
            _, first, last = _find_seed_windows(
                query_seeds,
                min_seeds,
                size - self.k + 1,
                retained_starts,
                retained_ends - size,
            )
            np.maximum.at(query_ends, first, last + size)
            first[1:] = np.maximum(first[1:], last[:-1] + 1)
            window_starts[edits] = expand_ranges(first, last + 1 - first)[1]

        positions = np.arange(n_words)
        query_positions, source_positions = (
            np.flatnonzero(np.maximum.accumulate(ends) > positions)
            for ends in (query_ends, source_ends)
        )
        if len(query_positions):
            ngrams = _hash_ngrams(np.pad(chunk.codes, (0, self.gram - 1)), self.gram)
            levels = _compute_frequency_levels(
                chunk,
                query_positions,
                ngrams,
                is_borrowed,
                max(self.k - self.gram + 1, 1),
            )
            positions[query_positions] = np.arange(len(query_positions))
            window_starts = {
                edits: positions[starts] for edits, starts in window_starts.items()
            }
            yield _build_segment_batch(
                chunk,
                query_positions,
                self._demands(self._rarest(levels, window_starts), window_starts),
            )
        if len(source_positions):
            yield _build_segment_batch(chunk, source_positions, None)

    def paired(self, queries: Chunk, sources: Chunk) -> Iterator[pa.RecordBatch]:
        """Yield candidate pairs of a query segment and an earlier source segment that it may duplicate."""
        query_columns = [
            queries.row[name][0].values
            for name in ("doc_id", "text_hash", "first", "codes")
        ]
        source_columns = [
            sources.row[name][0].values for name in ("doc_id", "first", "codes")
        ]
        for query_idx, source_idx in _batch_pairs(self._meetings(queries, sources)):
            remaining = np.flatnonzero(
                may_share_passage(
                    queries,
                    sources,
                    query_idx,
                    source_idx,
                    self.min_words,
                    self.min_identity,
                )
            )
            for batch_idx in (
                remaining[offset : offset + _SIFTED]
                for offset in range(0, len(remaining), _SIFTED)
            ):
                columns = [
                    column.take(query_idx[batch_idx]) for column in query_columns
                ]
                columns += [
                    column.take(source_idx[batch_idx]) for column in source_columns
                ]
                batch = pa.record_batch(columns, _CANDIDATE_COLUMNS)
                if (
                    is_candidate := self.may_repeat(
                        batch["words"].to_pylist(), batch["source"].to_pylist()
                    )
                ).any():
                    yield batch.filter(is_candidate)

    def _meetings(
        self, queries: Chunk, sources: Chunk
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, earlier source) index pairs where the source has enough of the queried n-grams."""
        min_hits = queries.joined("demands", np.uint8)
        index, source_counts, is_indexed = self._index(queries, min_hits, sources)
        n_earlier = np.searchsorted(sources.doc_ids, queries.doc_ids)
        for positions, ngrams, segment_ids in _iter_segment_slices(queries, self.gram):
            probe_idx = np.flatnonzero(min_hits[positions] > 0)
            probe_idx = probe_idx[is_indexed(ngrams[probe_idx])]
            query_postings = _deduplicate_postings(
                _encode_postings(
                    ngrams[probe_idx],
                    segment_ids[probe_idx],
                    min_hits[positions][probe_idx],
                )
            )
            yield from _find_pairs_with_enough_hits(
                *query_postings, index, source_counts, n_earlier
            )

    def _index(
        self, queries: Chunk, demands: np.ndarray, sources: Chunk
    ) -> tuple[np.ndarray, np.ndarray, MembershipFilter]:
        """Index source n-grams that may be queried. Return distinct postings, their counts and a membership filter."""
        is_queried = MembershipFilter(np.count_nonzero(demands), 4)
        postings = []
        for positions, ngrams, _ in _iter_segment_slices(queries, self.gram):
            is_queried.add(ngrams.compress(demands[positions] > 0))
        for _, ngrams, segment_ids in _iter_segment_slices(sources, self.gram):
            queried_idx = np.flatnonzero(is_queried(ngrams))
            postings.append(
                _encode_postings(ngrams[queried_idx], segment_ids[queried_idx], 0)
            )
        del is_queried
        postings = np.concatenate(postings)
        index, counts, _ = _deduplicate_postings(postings)
        return index, counts, build_membership_filter(postings.view(np.uint64), 4)

    def _rarest(
        self, levels: np.ndarray, window_starts: dict[int, np.ndarray]
    ) -> np.ndarray:
        """Select positions, rarest first, until each window has enough. ``window_starts`` is keyed by edit count."""
        positions, is_selected, pending_starts = (
            np.arange(len(levels)),
            np.zeros(len(levels), bool),
            dict(window_starts),
        )
        for level in np.unique(levels):
            cum_selected = np.r_[0, np.cumsum(is_selected[positions])]
            window_ends = np.zeros_like(positions)
            for edits, starts in pending_starts.items():
                width = self.shapes[edits] - self.gram + 1
                pending_starts[edits] = starts[
                    (
                        cum_selected[width:] - cum_selected[:-width]
                        < self.gram * edits + self.hits
                    )[starts]
                ]
                window_ends[pending_starts[edits]] = pending_starts[edits] + width
            if not window_ends.any():
                break
            is_pending = np.maximum.accumulate(window_ends) > np.arange(len(positions))
            positions, new_indices = positions[is_pending], np.cumsum(is_pending) - 1
            pending_starts = {
                edits: new_indices[starts]
                for edits, starts in pending_starts.items()
                if len(starts)
            }
            is_selected[positions[levels[positions] == level]] = True
        return is_selected

    def _demands(
        self, is_selected: np.ndarray, window_starts: dict[int, np.ndarray]
    ) -> np.ndarray:
        """Return the hit threshold for each selected position, and 0 for all other positions.

        The threshold is the minimum number of selected n-grams that the source of any enclosing window must contain.
        It exceeds ``hits`` where more n-grams were selected than necessary, e.g. in repetitive text, where all are.
        """
        cum_selected = np.r_[0, np.cumsum(is_selected)]
        min_hits = np.full(len(is_selected), _BYTE_MAX, np.uint8)
        for edits, starts in window_starts.items():
            width = self.shapes[edits] - self.gram + 1
            n_intact = np.full_like(min_hits, _BYTE_MAX)
            n_intact[starts] = np.minimum(
                (cum_selected[width:] - cum_selected[:-width])[starts]
                - self.gram * edits,
                _BYTE_MAX,
            )
            min_hits = np.minimum(min_hits, forward_rolling_min(n_intact[::-1], width))
        return min_hits[::-1] * is_selected


def check_candidates(
    chunks_df: DataFrame,
    prefix_filter: PrefixFilter,
    check_fn: Callable[..., Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``check_fn`` to the columns of each candidate pair and return the resulting tuples as a DataFrame.

    A candidate pairs not-yet-removed ``words``, starting at word offset ``first`` of a document, with an earlier
    ``source`` that they may duplicate. ``chunks_df`` must also have the passages removed so far (``cut``) and two flags
    per position: whether its seed is high-frequency (``crowded``), and whether it is a high-frequency seed that also
    occurs in an earlier document (``borrowed``).
    """

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            yield from prefix_filter.stretches(Chunk(row))

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for query_block, source_block in _pair_blocks(batches):
            yield from prefix_filter.paired(query_block, source_block)

    segments_df = materialize(chunks_df.mapInArrow(extract_segments, _SEGMENT_SCHEMA))
    word_counts = dict(segments_df.groupBy("asks").sum("sizes").collect())
    sources_df = segments_df.filter("NOT asks").select(
        "codes", "sizes", "doc_id", "first"
    )
    sources_df = _build_blocks(
        earliest_per_key(sources_df, ["codes"], ["doc_id", "first"]),
        word_counts.get(False, 0),
        1,
    ).alias("source")
    parallelism = chunks_df.sparkSession.sparkContext.defaultParallelism
    queries_df = _build_blocks(
        segments_df.filter("asks").drop("asks"), word_counts.get(True, 0), parallelism
    ).alias("own")
    release_materialized(segments_df)
    # Join each row of a block only to the first row of the other block, so it is sent to the task once.
    join_condition = expr(
        "source.first_id < own.last_id AND (own.number = 0 OR source.number = 0)"
    )
    side_exprs = (
        "IF(source.number = 0, struct(own.*), NULL) AS own",
        "IF(own.number = 0, struct(source.*), NULL) AS source",
    )
    joined_df = queries_df.join(sources_df.hint("shuffle_replicate_nl"), join_condition)
    check_batches = make_batch_flat_mapper(check_fn, schema)
    return joined_df.selectExpr(*side_exprs).mapInArrow(
        lambda batches: check_batches(generate_candidates(batches)), schema
    )


def _build_blocks(
    segments_df: DataFrame, n_words: int, min_partitions: int
) -> DataFrame:
    """Materialize segments as blocks of up to about ``BLOCK_WORDS`` words, each covering a sorted ``doc_id`` range.

    A block consists of ``n_rows`` numbered rows. Every block except a task's last has ``_BLOCK_ROWS`` rows, and so
    fills exactly one file.
    """

    def build_block_rows(buffer: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(buffer).sort_by("doc_id")
        ends = np.cumsum(table["sizes"].to_numpy())
        doc_ids = table["doc_id"].to_numpy()
        n_rows = min(math.ceil(_BLOCK_ROWS * ends[-1] / block_words), _BLOCK_ROWS)
        boundaries = np.searchsorted(
            ends, np.arange(n_rows + 1) * ends[-1] // n_rows, "right"
        ).tolist()
        columns = [column.combine_chunks() for column in table.columns]
        for row_number, (start, end) in enumerate(pairwise(boundaries)):
            list_arrays = [
                pa.ListArray.from_arrays([0, end - start], column[start:end])
                for column in columns
            ]
            segments = pa.StructArray.from_arrays(list_arrays, table.column_names)
            yield pa.record_batch(
                [[row_number], [n_rows], doc_ids[:1], doc_ids[-1:], segments],
                [*_BLOCK_HEADER_SCHEMA.split()[::2], "stretches"],
            )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_words = [], 0
        for batch_slice in (
            batch.slice(offset, _PACKED)
            for batch in batches
            for offset in range(0, len(batch), _PACKED)
        ):
            buffer.append(batch_slice)
            if (
                buffered_words := buffered_words + batch_slice["sizes"].to_numpy().sum()
            ) >= block_words:
                yield from build_block_rows(buffer)
                buffer, buffered_words = [], 0
        if buffer:
            yield from build_block_rows(buffer)

    block_words = BLOCK_WORDS
    array_fields = ", ".join(
        f"{name}: array<{dtype}>" for name, dtype in segments_df.dtypes
    )
    # Range boundaries are estimated from a sample, so leave headroom for uneven partitions.
    partitioned_df = segments_df.repartitionByRange(
        max(math.ceil(1.15 * n_words / block_words), min_partitions), "doc_id"
    )
    blocks_df = partitioned_df.mapInArrow(
        pack_blocks, f"{_BLOCK_HEADER_SCHEMA}, stretches struct<{array_fields}>"
    )
    blocks_df = blocks_df.withColumn(
        "block", monotonically_increasing_id() - col("number")
    )
    return materialize(
        rebind_to_session(
            clone_session(segments_df.sparkSession, _BLOCK_SCAN_CONF), blocks_df
        )
    )


def _pair_blocks(batches: Iterator[pa.RecordBatch]) -> list[tuple[Chunk, Chunk]]:
    """Reassemble a task's blocks and pair each query block with the source blocks that contain an earlier document."""

    def assemble_block(rows: dict[int, pa.StructArray]) -> Chunk:
        n_rows = next(iter(rows.values())).field("n_rows")[0].as_py()
        if len(rows) < n_rows:
            raise RuntimeError("The file of a block was split between tasks.")
        block = pa.RecordBatch.from_struct_array(
            pa.concat_arrays([rows[n].field("stretches") for n in range(n_rows)])
        )
        list_arrays = [
            pa.ListArray.from_arrays([0, len(column.values)], column.values)
            for column in block.columns
        ]
        return Chunk(pa.record_batch(list_arrays, block.column_names))

    blocks_by_side = {}, {}
    for batch in batches:
        for blocks, column in zip(blocks_by_side, batch.columns):
            for i in np.flatnonzero(column.is_valid()):
                block_id, row_number = (
                    column.field(name)[i].as_py() for name in ("block", "number")
                )
                blocks.setdefault(block_id, {})[row_number] = column.take([i])
    query_blocks, source_blocks = (
        [assemble_block(blocks.pop(block_id)) for block_id in list(blocks)]
        for blocks in blocks_by_side
    )
    return [
        (query, source)
        for query in query_blocks
        for source in source_blocks
        if source.doc_ids[0] < query.doc_ids[-1]
    ]


def _find_enclosing_bounds(
    places: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the last boundary at or before each position, and the first boundary after it."""
    next_idx = np.searchsorted(boundaries, places, "right")
    return boundaries[next_idx - 1], boundaries[next_idx]


def _find_seed_windows(
    seeds: np.ndarray,
    min_seeds: int,
    width: int,
    min_starts: np.ndarray,
    max_starts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find windows of ``width`` positions that contain ``min_seeds`` consecutive seeds.

    Returns the index of each group's last seed, and the first and last valid window start. ``min_starts`` and
    ``max_starts`` give the inclusive per-seed bounds on where a window containing that seed may start.
    """
    first = np.maximum(seeds - width + 1, min_starts)[min_seeds - 1 :]
    last = np.minimum(seeds[: len(first)], max_starts[min_seeds - 1 :])
    valid_idx = np.flatnonzero(first <= last)
    return valid_idx + min_seeds - 1, first[valid_idx], last[valid_idx]


def _build_segment_batch(
    chunk: Chunk, places: np.ndarray, demands: np.ndarray | None
) -> pa.RecordBatch:
    """Build one row per contiguous segment of ``places``. Query segments have per-word thresholds in ``demands``."""

    def to_binary_array(values: np.ndarray) -> pa.Array:
        offsets = (np.append(starts, len(places)) * values.itemsize).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            len(starts),
            [None, pa.py_buffer(offsets), pa.py_buffer(values)],
        )

    starts = np.flatnonzero(
        is_group_start(places - np.arange(len(places)), chunk.owners[places])
    )
    doc_idx = chunk.owners[places[starts]]
    text_hashes = chunk.row["text_hash"][0].values.to_numpy()
    location_columns = (
        chunk.doc_ids[doc_idx],
        text_hashes[doc_idx],
        np.int32(places[starts] - chunk.starts[doc_idx]),
    )
    word_columns = np.diff(starts, append=len(places)), to_binary_array(
        chunk.codes[places]
    )
    min_hits_column = (
        pa.nulls(len(starts), pa.binary())
        if demands is None
        else to_binary_array(demands)
    )
    return pa.record_batch(
        [
            np.full(len(starts), demands is not None),
            *location_columns,
            *word_columns,
            min_hits_column,
        ],
        _SEGMENT_SCHEMA.split()[::2],
    )


def _iter_segment_slices(
    block: Chunk, ngram_size: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield batches of whole segments as a position slice, plus each position's n-gram hash and segment index."""
    for batch in steps(block.sizes):
        start = block.starts[batch.start]
        batch_segment_ids = np.arange(batch.start, batch.stop, dtype=np.int32)
        segment_ids = np.repeat(batch_segment_ids, block.sizes[batch])
        ngrams = _hash_ngrams(
            block.codes[start : start + len(segment_ids) + ngram_size - 1], ngram_size
        )
        yield slice(start, start + len(ngrams)), ngrams, segment_ids


def _encode_postings(
    ngrams: np.ndarray, segment_ids: np.ndarray, demands: np.ndarray | int
) -> np.ndarray:
    """Pack each n-gram's posting with its hit threshold in the low byte. The high bits of the hash are preserved."""
    return (ngrams.view(np.int64) >> 8 & ~_OWNER_ID_MASK | segment_ids) << 8 | demands


def _deduplicate_postings(
    postings: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort postings in place. Return the distinct postings, their counts (capped at 255) and minimum hit thresholds."""
    postings.sort()
    group_starts = np.flatnonzero(is_group_start(postings >> 8))
    counts = (
        np.diff(group_starts, append=len(postings)).clip(max=_BYTE_MAX).astype(np.uint8)
    )
    postings = postings[group_starts]
    return postings >> 8, counts, postings.astype(np.uint8)


def _find_pairs_with_enough_hits(
    query_postings: np.ndarray,
    query_counts: np.ndarray,
    demands: np.ndarray,
    index: np.ndarray,
    source_counts: np.ndarray,
    n_earlier: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each query with those of its ``n_earlier`` sources whose postings in ``index`` meet its hit threshold."""
    if not len(index):
        return
    query_idx = query_postings & _OWNER_ID_MASK
    keys = query_postings & ~_OWNER_ID_MASK
    ends = np.searchsorted(index, keys | n_earlier[query_idx])
    matched_idx = np.flatnonzero((ends > 0) & (index[ends - 1] >= keys))
    order = (
        np.sort(query_idx[matched_idx] << 32 | np.arange(len(matched_idx))) & 0xFFFFFFFF
    )
    matched_idx, starts = (
        matched_idx[order],
        np.searchsorted(index, keys[matched_idx])[order],
    )
    query_idx = query_idx[matched_idx]
    query_counts = query_counts[matched_idx]
    n_matches = ends[matched_idx] - starts
    # Each match is packed as (query, source, threshold byte, hits byte), so a pair's lowest threshold sorts first.
    query_bits = (
        query_idx << _OWNER_ID_BITS + 16 | demands[matched_idx].astype(np.int64) << 8
    )
    boundaries = np.append(np.flatnonzero(is_group_start(query_idx)), len(query_idx))
    for step in steps(np.add.reduceat(n_matches, boundaries[:-1])):
        batch = slice(boundaries[step.start], boundaries[step.stop])
        query_rows, index_rows = expand_ranges(starts[batch], n_matches[batch])
        hits = np.minimum(query_counts[batch][query_rows], source_counts[index_rows])
        matches = np.sort(
            query_bits[batch][query_rows]
            | (index[index_rows] & _OWNER_ID_MASK) << 16
            | hits
        )
        pair_starts = np.flatnonzero(is_group_start(matches >> 16))
        meets_threshold = (
            np.add.reduceat(matches & _BYTE_MAX, pair_starts)
            >= matches[pair_starts] >> 8 & _BYTE_MAX
        )
        pairs = matches[pair_starts[meets_threshold]] >> 16
        yield pairs >> _OWNER_ID_BITS, pairs & _OWNER_ID_MASK


def _batch_pairs(
    pairs: Iterator[tuple[np.ndarray, np.ndarray]],
) -> Iterator[np.ndarray]:
    """Rebatch pairs to ``_PAIR_BATCH_SIZE`` or more, so that pairs sharing a source are mostly checked together."""
    buffer, n_buffered = [], 0
    for batch in pairs:
        buffer.append(batch)
        if (n_buffered := n_buffered + len(batch[0])) >= _PAIR_BATCH_SIZE:
            yield np.concatenate(buffer, axis=1)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer, axis=1)


def _hash_ngrams(codes: np.ndarray, size: int) -> np.ndarray:
    return mixed(
        *(codes[offset : len(codes) - size + 1 + offset] for offset in range(size))
    )


def _compute_frequency_levels(
    chunk: Chunk, at: np.ndarray, ngrams: np.ndarray, borrowed: np.ndarray, span: int
) -> np.ndarray:
    """Estimate a frequency level for the n-gram at each position in ``at``.

    The level combines the n-gram's document frequency in the chunk with its expected count by chance, both counted on
    truncated hashes. The n-grams of a boilerplate phrase all match the same texts, so they are ranked late and spread
    over several levels to be selected a few at a time.
    """
    word_buckets = (chunk.codes >> 14).astype(np.int64)
    ngram_buckets = (ngrams >> 42).astype(np.uint32)
    word_counts = np.bincount(word_buckets)
    doc_freqs = np.zeros(1 << 22, np.uint16)
    occurrences = np.sort(ngram_buckets << 10 | chunk.owners.view(np.uint32) & 0x3FF)
    np.add.at(doc_freqs, occurrences[is_group_start(occurrences)] >> 10, np.uint16(1))
    expected = (
        doc_freqs[ngram_buckets[at]]
        - 1
        + word_counts[word_buckets[at]]
        * word_counts[word_buckets.take(at + 1, mode="wrap")]
        / len(word_buckets)
    )
    in_boilerplate = np.logical_or.reduce(
        [borrowed[at - offset] for offset in range(span)]
    )
    levels = np.log2(np.maximum(expected, in_boilerplate)).clip(-6)
    return (2 * levels).astype(np.int64) + in_boilerplate * (ngrams[at] >> 61).view(
        np.int64
    )
