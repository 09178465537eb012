"""Find and remove exact and near-duplicate passages across documents.

1. Seeds: each document emits all its word k-mers, with k small enough that at least one survives the allowed edits.
2. Anchors: each occurrence of a seed is joined to all earlier ones. Once a seed is frequent ("crowded"), later
   occurrences are joined only to the first, so a passage in a million documents costs a million comparisons rather
   than all pairs.
3. The first occurrence of a frequent seed may continue differently, as in templated text. A second join therefore
   matches on the contexts of frequent seeds: every minimum-length passage that contains one, and every bigram near a
   boilerplate phrase.
4. The anchors between two documents are chained. Each chain is aligned with the words it spans in the source, unless
   a better chain's anchors already guarantee that its words will be removed.
5. Both joins cap the matches per seed. Remaining text around frequent seeds is therefore matched against all candidate
   sources in a third, uncapped join, then chained and aligned with each.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    inline,
    pmod,
    posexplode,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from touchline.llm.chaining import (
    Anchor,
    align_chain,
    find_collinear_chains,
    passes_qgram_filter,
    find_guaranteed_alignments,
    prune_tandem_repeats,
)
from touchline.llm.frames import flat_map_rows, broadcast_or_salted_join
from touchline.llm.leftovers import PrefixFilter, check_candidates
from touchline.llm.loops import find_runs_to_align
from touchline.llm.seeds import (
    Chunk,
    Matches,
    Seeds,
    build_chunks,
    cluster_matches,
    join_seeds,
    mixed,
)
from touchline.llm.text import forward_rolling_min, split_words, rolling_sum
from touchline.operators.combine import create_small_dataframe, union_all
from touchline.session import clone_session
from touchline.workspace import materialize, release_materialized

MAX_SEED_WORDS = 8
FLANK_WORDS = 96
MAX_SEED_OCCURRENCES = 8
CHAINS_PER_COPY = 64
# A join of more than PASS_SEEDS seeds is split into at most PASSES passes to bound disk usage.
PASS_SEEDS, PASSES = 1 << 24, 4

_CODE_BYTES = 4
_REPEATED, _CROWDED = 1, 2
_NO_LANDMARK = 0x7FFFFFFF

_SPARK_CONF = {
    # Each step's result is materialized, so Spark can clean up its shuffle files as soon as it finishes.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.enable.dictionary": "false",
    # Keep batches small, since a single row can hold a 1 MB chunk.
    "spark.sql.parquet.columnarReaderBatchSize": "32",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # By default a Parquet page, which is written and read as a unit, would hold at least 100 such rows.
    "parquet.page.size.row.check.min": "1",
}

_CHUNK_METADATA_SCHEMA = """chunk long, doc_id array<long>, sizes array<long>, seeds long,
    runs binary, keys binary, places binary, words binary, crowded binary, borrowed binary"""
_CHAIN_SCHEMA = """doc_id long, text_hash long, first int, words binary, anchors binary,
    source_id long, source_first int, source_words int"""
_ALIGNMENT_SCHEMA = (
    "start int, n_words int, source_id long, source_word long, identity double"
)
_PASSAGES_SCHEMA = "array<struct<start: long, end: long, n_words: long, source_id: long, source_word: long, identity: double>>"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    min_identity: float = 0.8,
    max_occurrences: int = MAX_SEED_OCCURRENCES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, duplicate ``passages``, ``n_cut_words`` and remaining ``text``.

    A passage is a span of at least ``min_words`` words that aligns with a document with a smaller id, with at most
    ``1 - min_identity`` edits per word. Its ``start`` and ``end`` are code point offsets, and its match begins at
    ``source_word`` of ``source_id``. Words are case-insensitive runs of letters and digits. When passages cover the
    same words, the longest is reported, with ties broken by highest identity and then by smallest source id.

    Exact duplicates are always found. A near-duplicate is compared with its source however frequent its seeds are,
    unless some of its words are already removed by another passage. ``max_occurrences`` only caps the matches per seed
    before the uncapped search takes over.

    Repeats within one id are ignored, so duplicate rows produce identical output. Rows with a null id cannot be
    ordered and are returned unchanged, as are null and empty texts. Texts are never truncated, and invalid UTF-8 bytes
    are replaced with U+FFFD. Empty input returns no rows. Other columns are ignored.
    """
    if min_words < MAX_SEED_WORDS:
        raise ValueError(f"min_words must be at least {MAX_SEED_WORDS}.")
    matcher = _PassageMatcher(min_words, min_identity)
    texts = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )
    # A union uses the session of its first DataFrame, so this moves the texts into the cloned session.
    session_texts = create_small_dataframe(
        clone_session(docs.sparkSession, _SPARK_CONF), [], texts.schema.toDDL()
    ).union(texts)
    chunks = materialize(
        build_chunks(session_texts, math.ceil(round(min_words * min_identity, 9)))
    )
    n_passes = min(
        math.ceil((chunks.agg(F.sum("seeds")).first()[0] or 1) / PASS_SEEDS), PASSES
    )

    metadata_dfs = join_seeds(
        chunks,
        chunks,
        matcher.k_mers,
        matcher.note,
        _CHUNK_METADATA_SCHEMA,
        max_occurrences,
        n_passes,
    )
    chain_type = to_arrow_type(StructType.fromDDL(_CHAIN_SCHEMA))

    def build_chain_table(chunk: Chunk, matches: Matches, _: np.ndarray) -> pa.Table:
        return pa.Table.from_struct_array(
            pa.array(list(matcher.chains(chunk, matches)), chain_type)
        )

    chunks_with_metadata = chunks.join(
        union_all(metadata_dfs).drop("doc_id", "sizes", "seeds"), "chunk"
    )
    chain_dfs = join_seeds(
        union_all(metadata_dfs).drop("runs"),
        chunks_with_metadata,
        _read_context_seeds,
        build_chain_table,
        _CHAIN_SCHEMA,
        max_occurrences,
        n_passes,
    )
    seed_masks = materialize(
        union_all(metadata_dfs).select("chunk", "crowded", "borrowed")
    )
    release_materialized(*metadata_dfs)
    seeded_passages = materialize(_align_chains(union_all(chain_dfs), chunks, matcher))
    release_materialized(*chain_dfs)
    missed_passages = materialize(
        _find_missed_passages(chunks, seed_masks, seeded_passages, matcher)
    )
    release_materialized(chunks, seed_masks)
    merged_passages = concat("found", coalesce("hidden", array()))
    all_passages = seeded_passages.join(missed_passages, "key", "left").withColumn(
        "found", merged_passages
    )

    texts_with_passages = texts.withColumn("key", struct("doc_id", "text_hash")).join(
        all_passages, "key"
    )
    schema = f"doc_id long, n_words long, passages {_PASSAGES_SCHEMA}, n_cut_words long, text string"
    return flat_map_rows(
        texts_with_passages.select("doc_id", "n_words", "found", "text"),
        _remove_passages,
        schema,
    )


@dataclass(frozen=True)
class _PassageMatcher:
    """Passage match thresholds, and the executor-side seeding, chaining and alignment steps that use them."""

    min_words: int
    min_identity: float

    @property
    def k(self) -> int:
        """A seed length that survives in any passage: e edits in n words leave at least n - e intact, in e + 1 runs."""
        intact_run_length = (
            self.min_words
            * self.min_identity
            / (self.min_words * (1 - self.min_identity) + 1)
        )
        return max(1, min(math.ceil(round(intact_run_length, 9)), MAX_SEED_WORDS))

    @property
    def evidence(self) -> int:
        """The minimum anchored word count worth aligning. An edit breaks up to k seeds, so any passage reaches it."""
        min_seeded_words = math.floor(
            round(self.min_words * (1 - self.k * (1 - self.min_identity)), 9)
        )
        return max(self.k, min(2 * self.k - 1, min_seeded_words))

    def k_mers(self, chunk: Chunk) -> Seeds:
        """Return a seed for every window of k consecutive words."""
        is_valid_start = chunk.fits(self.k)
        keys = mixed(
            *(
                chunk.codes[offset : offset + len(is_valid_start)]
                for offset in range(self.k)
            )
        )[is_valid_start]
        return Seeds(
            keys, np.flatnonzero(is_valid_start), np.broadcast_to(self.k, len(keys))
        )

    def note(self, chunk: Chunk, matches: Matches, crowded: np.ndarray) -> pa.Table:
        """Build a chunk's metadata: the ``runs`` that its k-mers match, and context seeds for its frequent k-mers.

        A context contained in a single run needs no seed, since the run's source contains it and is already anchored.
        """
        seed_flags = np.zeros(len(chunk.codes), np.uint8)
        run_ends = np.zeros(len(chunk.codes), np.int32)
        seed_flags[matches.place], seed_flags[crowded] = _REPEATED, _CROWDED
        runs = self._runs(chunk, matches)
        np.maximum.at(run_ends, runs.place, runs.place + runs.size)
        run_ends = np.maximum.accumulate(run_ends)
        context_seeds = [
            *self._phrase_contexts(chunk, seed_flags, run_ends),
            self._whole_contexts(chunk, seed_flags, run_ends),
        ]
        keys, positions, sizes = map(np.concatenate, zip(*context_seeds))
        arrays = {
            "runs": np.array(runs, np.int64),
            "keys": keys,
            "places": np.int32(positions),
            "words": np.int32(sizes),
        }
        has_earlier_match = np.zeros(len(seed_flags), bool)
        has_earlier_match[
            matches.place[
                matches.source_id < chunk.doc_ids[chunk.owners[matches.place]]
            ]
        ] = True
        arrays |= {
            "crowded": np.packbits(seed_flags == _CROWDED),
            "borrowed": np.packbits(has_earlier_match & (seed_flags == _CROWDED)),
        }
        chunk_columns = {name: chunk.row[name] for name in ("chunk", "doc_id", "sizes")}
        return pa.table(
            chunk_columns
            | {"seeds": [len(keys)]}
            | {name: [values.tobytes()] for name, values in arrays.items()}
        )

    def chains(self, chunk: Chunk, matches: Matches) -> Iterator[tuple]:
        """Yield the chains to align, each with the words it spans plus flanking words on both sides."""
        k_mer_runs = chunk.note("runs", np.int64).reshape(len(matches), -1)
        runs = self._runs(
            chunk, Matches(*map(np.concatenate, zip(k_mer_runs, matches)))
        )
        runs = runs.take(np.lexsort([runs.source_id, chunk.owners[runs.place]]))
        doc_indices = chunk.owners[runs.place]
        flank = max(FLANK_WORDS, self.min_words)
        columns = (
            doc_indices,
            runs.source_id,
            runs.place - chunk.starts[doc_indices],
            runs.source_at,
            runs.size,
        )
        text_hashes = chunk.row["text_hash"][0].values.to_numpy()
        for doc_idx, doc_runs in groupby(
            zip(*(column.tolist() for column in columns)), itemgetter(0)
        ):
            words = chunk.codes[chunk.starts[doc_idx] :][: chunk.sizes[doc_idx]]
            for source_id, chain in self._needed_chains(doc_runs, len(words)):
                anchors = np.array(chain, np.int32)
                start, source_start = (anchors[0, :2] - flank).clip(0).tolist()
                end, source_end = (
                    (anchors[:, :2] + anchors[:, 2:]).max(axis=0) + flank
                ).tolist()
                anchors[:, :2] -= start, source_start
                doc_span = start, words[start:end].tobytes(), anchors.tobytes()
                source_span = source_id, source_start, source_end - source_start
                yield chunk.doc_ids[doc_idx], text_hashes[
                    doc_idx
                ], *doc_span, *source_span

    def align(self, words: bytes, source: bytes, anchors: bytes) -> set:
        """Align ``words`` with ``source`` along a chain of anchors and return the matching passages."""
        words, source = (
            np.frombuffer(codes, np.uint32).tolist() for codes in (words, source)
        )
        chain = list(
            map(Anchor._make, np.frombuffer(anchors, np.int32).reshape(-1, 3).tolist())
        )
        # Verify each anchor: an id can have several texts, and anchors do not record which one they came from.
        is_valid = (
            words[pos : pos + size] == source[source_pos : source_pos + size]
            for pos, source_pos, size in chain
        )
        chain = list(compress(chain, is_valid))
        if not chain or not passes_qgram_filter(
            words, source, chain, self.min_words, self.min_identity
        ):
            return set()
        alignments = align_chain(
            words,
            source,
            chain,
            self.min_identity,
            bytearray(len(words)),
            self.min_words,
        )
        alignments += find_guaranteed_alignments(chain, self.min_identity)
        return {
            alignment
            for alignment in alignments
            if alignment.end - alignment.start >= self.min_words
        }

    def _phrase_contexts(
        self, chunk: Chunk, seed_flags: np.ndarray, run_ends: np.ndarray
    ) -> Iterator[Seeds]:
        """Yield bigram seeds keyed by the following and by the preceding boilerplate phrase, ignoring words in between.

        A boilerplate phrase is k consecutive frequent k-mers. The landmark is the minimizer: the phrase k-mer with the
        smallest hash in the window.
        """
        k, window = self.k, min(self.min_words, 0xFFFF)
        in_phrase = (
            rolling_sum(rolling_sum(np.pad(seed_flags == _CROWDED, k - 1), k) == k, k)
            > 0
        )
        positions = np.flatnonzero(
            (rolling_sum(np.pad(in_phrase, window), 2 * window + 1) > 0)[:-1]
            & chunk.fits(2)
        )
        k_mers = mixed(
            *(chunk.codes.take(positions + offset, mode="clip") for offset in range(k))
        )
        landmarks = (
            np.where(in_phrase[positions], (k_mers >> 34).view(np.int64), _NO_LANDMARK)
            << 16
            | positions & 0xFFFF
        )
        for direction in 1, -1:
            # Pack the document index above the hash so that the minimum never comes from a neighbouring document.
            window_min = forward_rolling_min(
                (
                    direction * chunk.owners[positions].astype(np.int64) << 47
                    | landmarks
                )[::direction],
                window,
            )[::direction]
            landmark = window_min >> 16 & _NO_LANDMARK
            landmark_pos = positions + direction * (
                direction * (window_min - positions) & 0xFFFF
            )
            needs_seed = (landmark != _NO_LANDMARK) & (
                run_ends[np.minimum(positions, landmark_pos)]
                < np.maximum(positions + 2, landmark_pos + k)
            )
            starts = positions[needs_seed]
            yield Seeds(
                mixed(
                    direction * landmark[needs_seed],
                    chunk.codes[starts],
                    chunk.codes[starts + 1],
                ),
                starts,
                np.full(len(starts), 2),
            )

    def _whole_contexts(
        self, chunk: Chunk, seed_flags: np.ndarray, run_ends: np.ndarray
    ) -> Seeds:
        """Return a seed for each ``min_words`` window whose k-mers all repeat and include a frequent one."""
        size = self.min_words
        is_valid_start = chunk.fits(self.min_words)
        n_repeated, n_frequent = (
            rolling_sum(seed_flags >= flag, size - self.k + 1)
            for flag in (_REPEATED, _CROWDED)
        )
        starts = np.flatnonzero(
            ((n_repeated > size - self.k) & (n_frequent > 0))[: len(is_valid_start)]
            & is_valid_start
        )
        starts = starts[run_ends[starts] < starts + size]
        return Seeds(
            mixed(*(chunk.codes[starts + offset] for offset in range(size))),
            starts,
            np.full(len(starts), size),
        )

    def _runs(self, chunk: Chunk, matches: Matches) -> Matches:
        """Merge matches with earlier documents into diagonal runs, dropping clusters of under ``evidence`` words."""
        matches = matches.take(
            matches.source_id < chunk.doc_ids[chunk.owners[matches.place]]
        )
        diagonal_keys = (
            chunk.owners[matches.place],
            matches.source_id,
            matches.source_at - matches.place,
        )
        order, cluster_starts, coverage = cluster_matches(
            matches.place, matches.size, diagonal_keys, 0
        )
        runs = matches.take(order[cluster_starts])._replace(size=coverage)
        doc_pair_keys = chunk.owners[runs.place], runs.source_id
        order, cluster_starts, coverage = cluster_matches(
            runs.place, runs.size, doc_pair_keys, 2 * self.min_words
        )
        return runs.take(
            order[
                np.repeat(
                    coverage >= self.evidence,
                    np.diff(cluster_starts, append=len(order)),
                )
            ]
        )

    def _needed_chains(
        self, runs: Iterator[tuple], n_words: int
    ) -> Iterator[tuple[int, list[Anchor]]]:
        """Yield a document's ``(source_id, chain)`` pairs by descending coverage, skipping already covered chains."""
        chains = []
        covered = bytearray(n_words)
        min_coverage = self.evidence
        for source_id, source_runs in groupby(runs, itemgetter(1)):
            for chain in find_collinear_chains(
                prune_tandem_repeats(Anchor(*run[2:]) for run in source_runs)
            ):
                if (coverage := sum(anchor.size for anchor in chain)) >= min_coverage:
                    chains.append((-coverage, source_id, chain))
        for _, source_id, chain in sorted(chains):
            if any(covered.find(0, pos, pos + size) >= 0 for pos, _, size in chain):
                yield source_id, chain
                for start, end, *_ in (
                    find_guaranteed_alignments(chain, self.min_identity)
                    if len(chains) > 1
                    else ()
                ):
                    if end - start >= self.min_words:
                        covered[start:end] = b"\1" * (end - start)


def _read_context_seeds(chunk: Chunk) -> Seeds:
    return Seeds(
        chunk.note("keys", np.uint64),
        chunk.note("places", np.int32),
        chunk.note("words", np.int32),
    )


def _align_chains(
    chains: DataFrame, chunks: DataFrame, rule: _PassageMatcher
) -> DataFrame:
    """Align each chain independently and return ``n_words`` and the passages ``found`` per document ``key``."""

    def align_row(
        doc_id: int,
        text_hash: int,
        first: int,
        source_id: int,
        source_first: int,
        **buffers: bytes,
    ) -> Iterator:
        for alignment in rule.align(**buffers):
            span = first + alignment.start, alignment.end - alignment.start
            yield doc_id, text_hash, (
                *span,
                source_id,
                source_first + alignment.source_start,
                alignment.identity,
            )

    # Salt the join to avoid skew: a source with many chains is replicated across several tasks.
    copy_counts = chains.groupBy("source_id").agg(
        ceil(count("*") / CHAINS_PER_COPY).alias("copies")
    )
    skewed_sources = materialize(copy_counts.where("copies > 1"))
    sources = chunks.select(inline(arrays_zip("doc_id", "text_hash", "codes"))).where(
        "length(codes) > 0"
    )
    sources, chains = (
        broadcast_or_salted_join(
            df,
            skewed_sources,
            "source_id",
            "text_hash",
            16 * skewed_sources.count(),
            "left",
        ).fillna({"copies": 1})
        for df in (sources.withColumnRenamed("doc_id", "source_id"), chains)
    )
    sources = sources.selectExpr(
        "source_id", "codes", "explode(sequence(0, copies - 1)) AS copy"
    )
    chains = chains.withColumn("copy", pmod(xxhash64("doc_id", "first"), "copies"))
    source_slice = substring(
        "codes",
        col("source_first") * _CODE_BYTES + 1,
        col("source_words") * _CODE_BYTES,
    )
    pairs = sources.join(chains, ["source_id", "copy"]).withColumn(
        "source", source_slice
    )
    pairs = pairs.drop("codes", "source_words", "copy", "copies")
    alignments = flat_map_rows(
        pairs,
        align_row,
        f"doc_id long, text_hash long, found struct<{_ALIGNMENT_SCHEMA}>",
    )
    word_counts = chunks.select(inline(arrays_zip("doc_id", "text_hash", "n_words")))
    keyed = union_all([word_counts, alignments]).withColumn(
        "key", struct("doc_id", "text_hash")
    )
    return keyed.groupBy("key").agg(
        F.max("n_words").alias("n_words"), collect_set("found").alias("found")
    )


def _find_missed_passages(
    chunks: DataFrame, seed_masks: DataFrame, found: DataFrame, rule: _PassageMatcher
) -> DataFrame:
    """Search text outside ``found`` for passages missed due to frequent seeds, as ``hidden`` per document ``key``."""
    prefix_filter = PrefixFilter(
        rule.min_words, rule.min_identity, rule.k, rule.evidence
    )

    def align_row(
        doc_id: int,
        text_hash: int,
        first: int,
        source_id: int,
        source_first: int,
        **buffers: bytes,
    ) -> Iterator:
        words, source = (
            np.frombuffer(buffers[name], np.uint32) for name in ("words", "source")
        )
        if not prefix_filter.has_the_words(words, source):
            return
        for chain in find_collinear_chains(
            find_runs_to_align(
                words.tolist(), source.tolist(), rule.k, prefix_filter.shapes
            )
        ):
            if sum(anchor.size for anchor in chain) >= rule.evidence:
                for alignment in rule.align(
                    **buffers, anchors=np.array(chain, np.int32).tobytes()
                ):
                    span = first + alignment.start, alignment.end - alignment.start
                    yield doc_id, text_hash, (
                        *span,
                        source_id,
                        source_first + alignment.source_start,
                        alignment.identity,
                    )

    chunk_docs = chunks.select(
        "chunk", posexplode(arrays_zip("doc_id", "text_hash")).alias("owner", "key")
    )
    spans_by_chunk = chunk_docs.join(
        found.select("key", inline("found")), "key"
    ).groupBy("chunk")
    removed_spans = spans_by_chunk.agg(
        collect_set(struct("owner", "start", "n_words")).alias("cut")
    )
    annotated_chunks = chunks.join(seed_masks, "chunk").join(
        removed_spans, "chunk", "left"
    )
    alignments = check_candidates(
        annotated_chunks,
        prefix_filter,
        align_row,
        f"doc_id long, text_hash long, found struct<{_ALIGNMENT_SCHEMA}>",
    )
    return alignments.groupBy(struct("doc_id", "text_hash").alias("key")).agg(
        collect_set("found").alias("hidden")
    )


def _remove_passages(
    doc_id: int | None, n_words: int, found: list[dict], text: str | None
) -> Iterator[tuple]:
    """Greedily select passages that cover new words, longest first, and remove them from the text."""
    words = found and next(split_words([text]))
    covered = bytearray(n_words)
    passages = []
    for alignment in sorted(
        found,
        key=lambda x: (-x["n_words"], -x["identity"], x["source_id"], *x.values()),
    ):
        start, size, *source_fields = alignment.values()
        if covered.find(0, start, start + size) >= 0:
            covered[start : start + size] = b"\1" * size
            passages.append(
                (
                    int(words.starts[start]),
                    int(words.ends[start + size - 1]),
                    size,
                    *source_fields,
                )
            )
    retained_parts, offset = [], 0
    for start, end, *_ in sorted(passages):
        retained_parts.append(text[offset:start])
        offset = max(offset, end)
    yield doc_id, n_words, sorted(passages), covered.count(1), text and "".join(
        retained_parts
    ) + text[offset:]
