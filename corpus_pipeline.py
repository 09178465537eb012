"""Build a training mix from raw documents: language ID, deduplication, decontamination, PII masking and source mixing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and fits any model it needs on its
input documents. All stages but the last preserve the input columns, regardless of their names. Every stage processes
texts of any length without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from touchline.llm import decontamination, language, mixing, pii, secret_scan, simhash
from touchline.llm.frames import pack_row, unpack_row
from touchline.llm.jobs import SOURCE_WEIGHTS, read_corpus
from touchline.workspace import materialize, release_materialized


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no labelled language closely enough, or whose text is null or contains no letters.

    Rows with a null ``lang`` are excluded from training. Ties are broken by language name in ascending order.
    Duplicate rows get the same result.
    """
    classified_df = language.identify_languages(
        docs.select("text", pack_row()), language.fit_language_model(docs)
    )
    return unpack_row(classified_df.filter("NOT rejected"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of near or exact duplicates, including fully identical rows.

    Null IDs sort last, and ties on ID are broken by a hash of the text. Null texts and texts with no words form a
    single cluster.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts are kept.

    Ties between equally similar items do not affect the result. Rows with a null or duplicate ID are evaluated
    independently on their own text.
    """
    return decontamination.drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials and PII with placeholders such as ``[EMAIL]``, and update ``n_chars``.

    Rows with nothing to mask, including null and empty texts, are unchanged. Duplicate rows get the same result.
    Overlapping spans are merged and use the placeholder of the earliest span, with ties going to the longest.
    """
    secrets_masked_df = secret_scan.mask_secrets(
        docs.select("doc_id", "text", pack_row())
    )
    pii_df = pii.detect_pii(secrets_masked_df, pii.fit_span_model(docs.select("text")))
    masked_text = coalesce("masked", "text")
    masked_row = (
        col("row")
        .withField("text", masked_text)
        .withField("n_chars", length(masked_text).cast("long"))
    )
    return unpack_row(
        pii_df.select(
            when(masked_text != col("row.text"), masked_row)
            .otherwise(col("row"))
            .alias("row")
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, numbering each document's output rows in ``copy``.

    Any existing ``copy`` column is overwritten. A null source is treated as its own source and sorts last. A null text
    counts as zero words. Duplicate rows are counted separately and get the same sampling result.
    """
    packed_df = docs.select("doc_id", "text", "source", pack_row())
    mix_plan = mixing.plan_mix(
        packed_df, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )
    return unpack_row(mixing.emit_copies(mix_plan), "copy")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii_masking", mask_personal_data),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the documents in ``sf_dir``.

    Each stage's output is materialized to shared storage and released once the next stage has consumed it, so at most
    two outputs exist at a time.
    """
    docs = read_corpus(spark, sf_dir)
    materialized_dfs = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release_materialized(*materialized_dfs)
        materialized_dfs = [docs]
    return docs
