"""Jobs that run the corpus operators on a folder of Parquet tables.

The tables are ``documents``, ``pages``, ``benchmark``, ``labels`` and ``embeddings``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    explode,
    length,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    when,
    zip_with,
)

from touchline.llm import (
    decontamination,
    language,
    mixing,
    passages,
    pii,
    quality,
    secret_scan,
    simhash,
    style_tree,
)
from touchline.llm.audit import audit_filters
from touchline.llm.captures import assemble_captures, resolve_revisits
from touchline.llm.embedding_dedup import find_near_duplicate_vectors
from touchline.llm.pii_patterns import PII_KINDS
from touchline.llm.vectors import is_finite
from touchline.llm.warc import payload_digest, read_records, write_archives
from touchline.llm.whitening import fit_whitening, identity_error, whiten

__all__ = [
    "archive_captures",
    "main_texts",
    "document_languages",
    "quality_verdicts",
    "near_duplicates",
    "repeated_passages",
    "benchmark_leaks",
    "personal_data",
    "leaked_secrets",
    "source_mix",
    "filter_audit",
    "duplicate_embeddings",
    "whitened_embeddings",
]

SOURCE_WEIGHTS = (5, 2, 1)
BASE_SECRET_KINDS = ("assign", "access", "hex")


def read_corpus(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    """Read one Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def archive_captures(spark: SparkSession, source: str) -> DataFrame:
    """Read a folder of WARC files into one nested row per capture, resolving each revisit to its original."""
    return resolve_revisits(assemble_captures(read_records(spark, source)))


def archive_and_verify(fetches: DataFrame, folder: str) -> DataFrame:
    """Archive fetches in a new folder and read them back as captures, with the size and digest of each payload.

    Size and digest are computed from the bytes read back, using the original capture for revisits. Metadata records
    keep their ``fields``.
    """
    write_archives(fetches, folder, min_revisit_bytes=0)
    payload_cols = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": when(
            col("record_type") == "response", payload_digest("payload")
        ),
        "fields": when(col("record_type") == "metadata", col("payload").cast("string")),
    }
    records = (
        read_records(fetches.sparkSession, folder)
        .withColumns(payload_cols)
        .drop("payload", "path", "headers")
    )
    resolved_response = coalesce("original.response", "response")
    captures = resolve_revisits(assemble_captures(records))
    return captures.withColumns(
        {name: resolved_response[name] for name in ("payload_bytes", "payload_digest")}
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Identify the language of each document, holding out a quarter of them from training to evaluate the model."""
    fold = crc32(col("doc_id").cast("string")) % 4
    docs = read_corpus(spark, source).select(
        "doc_id", "text", "lang", fold.eqNullSafe(2).alias("held_out")
    )
    model = language.fit_language_model(docs.filter("NOT held_out"))
    return language.identify_languages(docs, model).drop("text", "lang")


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are within a Hamming distance of three."""
    return simhash.group_near_duplicates(read_corpus(spark, source)).drop("key")


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the matching spans."""
    return decontamination.flag_contamination(
        read_corpus(spark, source), read_corpus(spark, source, "benchmark")
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Check each document against the base quality rules and flag outliers within its language and source."""
    return quality.evaluate_quality(read_corpus(spark, source))


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Compute the number of words sampled from each document for a mix with cyclic source weights 5, 2, 1."""
    docs = read_corpus(spark, source).select("doc_id", "text", "source")
    plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Detect PII in each document using patterns and a tagger trained on their matches."""
    docs = read_corpus(spark, source).select("doc_id", "text")
    detections = pii.detect_pii(docs, pii.fit_span_model(docs))
    return _build_span_report(detections, col("base_spans"), PII_KINDS)


def leaked_secrets(spark: SparkSession, source: str) -> DataFrame:
    """Detect credentials in each document."""
    detections = secret_scan.find_secrets(read_corpus(spark, source))
    return _build_span_report(
        detections,
        F.filter("spans", lambda span: span["kind"].isin(*BASE_SECRET_KINDS)),
        BASE_SECRET_KINDS,
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    deduplicated = passages.remove_repeated_passages(read_corpus(spark, source))
    source_ids = sort_array(array_distinct("passages.source_id"))
    return deduplicated.withColumns(
        {"has_repeat": col("n_cut_words") > 0, "source_ids": source_ids}
    )


def main_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main article text from each page."""
    texts = style_tree.extract_main_text(read_corpus(spark, source, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def filter_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report what five cleaning filters remove per language, for each of their 120 orderings."""
    labels = read_corpus(spark, source, "labels")
    return audit_filters(
        read_corpus(spark, source), labels, part=coalesce("lang", lit(""))
    )


def duplicate_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Group same-label embeddings with cosine similarity of at least 0.93, marking each group's smallest id as kept."""
    return find_near_duplicate_vectors(read_corpus(spark, source, "embeddings"))


def whitened_embeddings(
    spark: SparkSession, source: str, components: int = 32
) -> DataFrame:
    """Whiten fixed-point embeddings (``floor(64 * entry) + 1000000``), returning one row per vector and component.

    ``deviation`` is the vector's exact squared distance from the mean times ``n`` squared, or null on bigint overflow.
    ``explained`` is the component's explained variance ratio, and ``identity_error`` measures how far the output
    covariance is from the identity matrix. Vectors with an element outside the bigint range are dropped, as are those
    that ``fit_whitening`` ignores.
    """
    scaled = "double(entry) * 64"
    fixed_point = f"transform(embedding, entry -> if(abs({scaled}) < 9e18, floor({scaled}) + 1000000, NULL)) AS x"
    vectors = (
        read_corpus(spark, source, "embeddings")
        .filter(is_finite("embedding"))
        .selectExpr("vec_id", fixed_point)
    )
    # The explode generator blocks predicate pushdown, so the conversion runs once rather than once per filter.
    vectors = vectors.withColumn("x", explode(array("x")))
    model = fit_whitening(vectors, "x")
    vectors = vectors.filter(model.covers("x"))
    sums = vectors.select(posexplode("x")).groupBy("pos").agg(try_sum("col")).collect()
    totals = lit([total for _, total in sorted(sums)]).cast("array<long>")
    n = lit(model.count).cast("long")
    offsets = zip_with(
        "x", totals, lambda x, total: try_subtract(try_multiply(n, x), total)
    )
    zero = lit(0).cast("long")
    deviation = aggregate(
        offsets, zero, lambda acc, x: try_add(acc, try_multiply(x, x))
    )
    whitened = whiten(
        vectors.withColumn("deviation", deviation), model, components, "x"
    )
    return whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        lit(model.explained.tolist())
        .cast("array<double>")[col("place")]
        .alias("explained"),
        lit(identity_error(vectors, model, components, "x")).alias("identity_error"),
    )


def _build_span_report(
    detections: DataFrame, base_spans: Column, kinds: tuple[str, ...]
) -> DataFrame:
    """Report counts and a digest of the base spans, plus all spans as a string. The matched text is never exposed."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(format_spans(base_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_spans, kinds),
        digest,
        format_spans(col("spans")).alias("spans"),
    )
