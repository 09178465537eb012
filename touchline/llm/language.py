"""Nearest-centroid language identification with multiple TF-IDF centroids per language.

Each text is represented as an L2-normalized vector of hashed character 1- to 3-grams, weighted by sublinear term
frequency times inverse document frequency. Spherical k-means fits several centroids per language, so different scripts
or registers are not averaged together. The centroid with the highest cosine similarity determines the language, and a
text that is too far from its nearest centroid is rejected.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    lit,
    log2,
    octet_length,
    sort_array,
    struct,
    when,
    xxhash64,
)

from touchline.llm.frames import (
    BROADCAST_BYTES,
    annotate_documents,
    pack_row,
    sample_per_group,
    iter_text_chunks,
    unpack_row,
)
from touchline.llm.text import encode, is_combining_mark
from touchline.operators.ordering import number_rows
from touchline.workspace import materialize, release_materialized

UNDETERMINED = "und"
BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
MAX_NGRAM_SIZE = 3
CLUSTERING_PASSES = 10
# Maximum centroids (128 KB each) held in memory by the driver and each task. Larger models need extra passes.
CENTROIDS_PER_PASS = 256

_CURVE_SCHEMA = "array<struct<length: double, cosine: double>>"

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class CentroidBlock:
    """Normalized ``centroids`` (one per column), their languages, and each language's expected cosine by length."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    usual_cosines: dict[str, tuple[list[float], list[float]]]

    def nearest(self, texts: list[str]) -> Iterator[tuple[str, float, int]]:
        """Yield each text's predicted language, cosine similarity to the nearest centroid and letter count."""
        for buckets, counts, n_letters in _count_ngrams(texts):
            if n_letters and self.languages:
                cosines = _normalized_tfidf(
                    buckets, counts, self.idf
                ) @ self.centroids.take(buckets, axis=0)
                best_idx = cosines.round(5).argmax()
                yield self.languages[best_idx], min(
                    round(float(cosines[best_idx]), 5), 1.0
                ), n_letters
            else:
                yield UNDETERMINED, 0.0, n_letters


@dataclass(frozen=True)
class LanguageModel:
    """Per-bucket ``idf`` weights and a materialized table of ``size`` sparse ``centroids``.

    Each centroid row has a zero-based ``number`` (ordered by language name), its ``lang``, and that language's
    ``curve`` of expected cosine similarities.
    """

    idf: np.ndarray
    centroids: DataFrame
    size: int

    def blocks(self) -> Iterator[CentroidBlock]:
        """Yield the centroids in order, in blocks of ``CENTROIDS_PER_PASS``. An empty model yields one empty block."""
        for offset in range(0, max(self.size, 1), CENTROIDS_PER_PASS):
            block_df = self.centroids.filter(
                col("number").between(offset, offset + CENTROIDS_PER_PASS - 1)
            )
            rows = sorted(block_df.collect(), key=lambda row: row.number)
            matrix = np.zeros((BUCKETS, len(rows)), np.float32)
            for i, row in enumerate(rows):
                matrix[np.frombuffer(row.buckets, np.uint32), i] = np.frombuffer(
                    row.weights, np.float32
                )
            curves = {
                row.lang: tuple(map(list, zip((0.0, 0.0), *row.curve)))
                for row in rows
                if row.curve
            }
            yield CentroidBlock(self.idf, matrix, [row.lang for row in rows], curves)


def fit_language_model(
    docs: DataFrame, n_clusters: int = 4, sample_size: int = 1000
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring rows with a null language or no letters.

    Document frequencies and expected cosines are computed from all remaining rows. Each language's ``n_clusters``
    centroids are fitted on a hash-based sample of at most ``sample_size`` distinct texts. Any number of languages is
    supported, and empty input produces an empty model.
    """
    labelled_df = docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select("lang", "text")
    idf = _compute_idf(labelled_df)
    fitted_df = materialize(_fit_centroids(labelled_df, idf, n_clusters, sample_size))
    centroids_df = number_rows(fitted_df, ["lang", "cluster"], "number", 0)
    model = LanguageModel(
        idf,
        centroids_df.withColumn("curve", lit(None).cast(_CURVE_SCHEMA)),
        centroids_df.count(),
    )
    return replace(
        model,
        centroids=materialize(
            centroids_df.join(_fit_expected_cosines(labelled_df, model), "lang", "left")
        ),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, tolerance: float = 0.5
) -> DataFrame:
    """Add the ``lang_pred``, ``score`` (cosine similarity), ``max_distance`` and ``rejected`` columns.

    Predictions use only the ``text`` column, without truncation. A text is rejected if its distance, ``1 - score``,
    exceeds ``max_distance``: one minus ``tolerance`` times the expected cosine for that language and text length. Null
    texts and texts without letters are labelled ``und`` with score 0 and rejected. An empty model labels all other
    texts ``und`` too, but does not reject them. Ties are broken by language name. All rows are preserved, including
    duplicates, and existing columns with these four names are overwritten.
    """

    def classify(block: CentroidBlock, texts: list[str]) -> Iterator[tuple]:
        for language, cosine, n_letters in block.nearest(texts):
            lengths, cosines = block.usual_cosines.get(language, ([0.0], [0.0]))
            max_distance = 1 - tolerance * float(
                np.interp(np.log2(n_letters + 1), lengths, cosines)
            )
            yield language, cosine, max_distance, not n_letters or 1 - cosine > max_distance

    return _annotate_with_best_block(
        docs,
        model,
        classify,
        "lang_pred string, score double, max_distance double, rejected boolean",
    )


def _annotate_with_best_block(
    docs: DataFrame,
    model: LanguageModel,
    score_fn: Callable[[CentroidBlock, list[str]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Add the ``score_fn`` output columns from the block with the highest ``score``. Ties go to the earliest block.

    Each pass reads the materialized result of the previous one, so no query plan holds more than one block.
    """
    blocks, checkpoints = model.blocks(), []
    best_df = annotate_documents(docs, partial(score_fn, next(blocks)), schema)
    for block in blocks:
        stale_checkpoints = checkpoints
        checkpoints = [materialize(best_df.select(pack_row()))]
        release_materialized(*stale_checkpoints)
        scored_df = annotate_documents(
            checkpoints[0].select("row.text", "row"), partial(score_fn, block), schema
        )
        is_better, result_cols = col("score") > col("row.score"), scored_df.columns[2:]
        best_values = {
            name: when(is_better, col(name)).otherwise(col("row")[name])
            for name in result_cols
        }
        best_df = unpack_row(scored_df.withColumns(best_values), *result_cols)
    return best_df


def _count_ngrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield each text's n-gram buckets, their counts and its letter count. Non-letter runs become one separator."""
    codes, starts = encode(
        texts, lambda c: ord(c.lower()[0]) if c.isalpha() or is_combining_mark(c) else 0
    )
    for text, (start, end) in zip(texts, pairwise(starts)):
        text_codes = codes[start - 1 : end]
        n_letters = (
            int(np.count_nonzero(text_codes)) if any(map(str.isalpha, text)) else 0
        )
        text_codes = text_codes[
            np.concatenate([[True], (text_codes[1:] | text_codes[:-1]) != 0])
        ]
        hashes = np.ones(len(text_codes) + 1, np.uint32)
        ngrams = []
        for offset in range(MAX_NGRAM_SIZE):
            hashes = (
                (hashes[:-1] ^ (hashes[:-1] >> 15)) + text_codes[offset:]
            ) * np.uint32(0x9E3779B1)
            ngrams.append(hashes if offset else hashes[text_codes != 0])
        yield *np.unique(
            np.concatenate(ngrams) >> (32 - BUCKET_BITS), return_counts=True
        ), n_letters


def _normalized_tfidf(
    buckets: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(buckets)
    return weights / np.sqrt(weights @ weights)


def _compute_idf(labelled_df: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF per bucket. Counts are pre-aggregated per task; an extra bucket counts the documents."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS + 1, np.int64)
        for chunk in (
            chunk for batch in batches for chunk in iter_text_chunks(batch["text"])
        ):
            totals[BUCKETS] += len(chunk)
            for buckets, _, _ in _count_ngrams(chunk):
                totals[buckets] += 1
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "texts": totals[totals > 0]}
        )

    partial_counts_df = labelled_df.select("text").mapInArrow(
        count_doc_frequencies, "bucket long, texts long"
    )
    bucket_counts = (
        partial_counts_df.groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()
    )
    totals = np.zeros(BUCKETS + 1)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["texts"].to_numpy()
    return (1 + np.log((1 + totals[BUCKETS]) / (1 + totals[:BUCKETS]))).astype(
        np.float32
    )


def _fit_centroids(
    labelled_df: DataFrame, idf: np.ndarray, n_clusters: int, sample_size: int
) -> DataFrame:
    """Sample each language's texts and cluster each sample within a single task."""

    def vectorize(texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        for buckets, counts, _ in _count_ngrams(texts):
            yield buckets.tobytes(), _normalized_tfidf(buckets, counts, idf).tobytes()

    def cluster_sample(sample: pa.Table) -> pa.Table:
        rows = sorted(
            set(zip(sample["buckets"].to_pylist(), sample["weights"].to_pylist()))
        )
        vectors = [
            (np.frombuffer(buckets, np.uint32), np.frombuffer(weights, np.float32))
            for buckets, weights in rows
        ]
        centroids = _spherical_kmeans(vectors, n_clusters)
        sparse_columns = {
            "buckets": [
                np.flatnonzero(centroid).astype(np.uint32).tobytes()
                for centroid in centroids
            ],
            "weights": [centroid[centroid != 0].tobytes() for centroid in centroids],
        }
        return pa.table(
            {
                "lang": sample["lang"][: len(centroids)],
                "cluster": range(len(centroids)),
                **sparse_columns,
            }
        )

    hashed_df = labelled_df.withColumn("hash", xxhash64("text"))
    join_keys = ["lang", "hash"]
    sampled_keys_df = materialize(
        sample_per_group(hashed_df.drop("text"), "lang", sample_size)
    )
    if (
        sampled_keys_df.agg(F.sum(octet_length("lang") + 32)).first()[0] or 0
    ) <= BROADCAST_BYTES:
        sample_df = hashed_df.join(
            broadcast(sampled_keys_df), join_keys, "left_semi"
        ).distinct()
    else:
        # Deduplicate texts before the shuffle to avoid hot keys in the join.
        sample_df = hashed_df.distinct().join(sampled_keys_df, join_keys)
    vectors_df = annotate_documents(
        sample_df, vectorize, "buckets binary, weights binary"
    ).select("lang", "buckets", "weights")
    return vectors_df.groupBy("lang").applyInArrow(
        cluster_sample, "lang string, cluster long, buckets binary, weights binary"
    )


def _spherical_kmeans(vectors: list[SparseVector], n_clusters: int) -> np.ndarray:
    """Return normalized centroids as rows. Drops clusters under 10% of the texts so mislabelled texts form none."""
    assignments = np.random.default_rng(0).permutation(len(vectors)) % n_clusters
    for _ in range(CLUSTERING_PASSES):
        sizes = np.bincount(assignments)
        sums = np.zeros((len(sizes), BUCKETS), np.float32)
        for (buckets, weights), cluster in zip(vectors, assignments):
            sums[cluster, buckets] += weights
        sums = sums[sizes >= min(len(vectors) / 10, sizes.max())]
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        assignments = np.array(
            [
                (centroids.take(buckets, axis=1) @ weights).argmax()
                for buckets, weights in vectors
            ]
        )
    return centroids


def _fit_expected_cosines(labelled_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute each language's ``curve``: the mean cosine of its correctly classified texts per log2 length bin."""
    scored_df = _annotate_with_best_block(
        labelled_df,
        model,
        CentroidBlock.nearest,
        "nearest string, score double, letters long",
    )
    length_bins = scored_df.filter("nearest = lang").groupBy(
        "lang", F.round(log2(col("letters") + 1)).alias("length")
    )
    means_df = length_bins.agg(
        avg(col("score").cast("decimal(6, 5)")).cast("double").alias("cosine")
    )
    return means_df.groupBy("lang").agg(
        sort_array(collect_list(struct("length", "cosine"))).alias("curve")
    )
