"""Quality filtering with fixed rules, followed by robust outlier detection per language and source.

Text statistics vary by language and source, so each group's distribution is fitted separately, using an estimator
that is robust to the low-quality documents in the group. No Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from touchline.llm.covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_mahalanobis_distance,
    estimate_table_bytes,
)
from touchline.llm.frames import (
    broadcast_or_salted_join,
    split_on_whitespace,
    text_or_empty,
)
from touchline.workspace import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Feature expressions, transformed to be roughly normal, and their minimum standard deviations. Most clean texts have
# no symbols or repeats at all; the minimum prevents a single occurrence from making a text an outlier.
FEATURES = {
    "ln(n_words)": 0.7,
    "ln(word_chars / n_words)": 0.06,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_dup_lines / n_lines)": 0.17,
    "sqrt(n_repeat_words / n_words)": 0.17,
    "sqrt(n_capitals / word_chars)": 0.06,
    "sqrt(n_non_letters / word_chars)": 0.08,
}


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and full-text counts for each row. Null text is treated as empty.

    ``word_chars`` counts code points in words, ``n_symbols`` counts the characters ``#*$%&|<>``, ``n_dup_lines`` counts
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words in repeated word trigrams.
    """
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    # Use generators to evaluate each array once; the optimizer could inline a plain projection into every reference.
    token_cols = inline(
        array(struct(split_on_whitespace().alias("words"), lines.alias("lines")))
    )
    special_chars = regexp_replace(text, r"[\p{Ll}\p{Lo}\p{Lm}\p{M}\x20\x09-\x0D]+", "")
    derived_cols = inline(
        array(
            struct(
                _sorted_trigram_hashes(col("words")).alias("windows"),
                special_chars.alias("odd"),
            )
        )
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": length(regexp_replace("odd", "[^#*$%&|<>]+", "")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("windows")),
        "n_capitals": length(regexp_replace("odd", r"\P{L}+", "")),
        "n_non_letters": length(regexp_replace("odd", r"\p{L}+", "")),
    }
    tokenized = docs.select("doc_id", "lang", "source", "text", token_cols).select(
        "*", derived_cols
    )
    return tokenized.select(
        "doc_id",
        "lang",
        "source",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def evaluate_quality(
    docs: DataFrame,
    support: float = 0.75,
    confidence: float = 0.999,
    shrinkage: int = 14,
) -> DataFrame:
    """Return ``doc_id``, the main counts, ``base_failed``, ``kept`` and the Mahalanobis ``distance`` for each row.

    A text fails the base rules, and gets a null distance, if it has fewer than 50 words (including null and empty
    texts) or more than half of its words are repeated. Other texts are scored against the minimum covariance
    determinant estimate for their language and source, and rejected beyond the ``confidence`` chi-square quantile.
    Small groups give poor estimates, so the distance within a group of n texts is blended with the language-level
    distance, giving the group a weight of n^2 / (n^2 + shrinkage^2). The language-level distance is blended with the
    corpus-level distance in the same way.

    A null language or source forms its own group. Duplicate rows are each counted and returned. Texts with tied
    distances are weighted equally, and ties between determinants go to the estimate from the classical initialisation.
    Empty input gives empty output. Other columns are ignored.
    """
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    vector = when(~base_failed, array(*map(expr, FEATURES)))
    stats = materialize(
        compute_text_statistics(docs).withColumns(
            {"base_failed": base_failed, "vector": vector}
        )
    )

    # Grouping levels: whole corpus, language, and (language, source).
    levels = [
        struct(F.slice(array("lang", "source"), 1, depth).alias("names"))
        for depth in range(3)
    ]
    groups = explode(array(*levels)).alias("group")
    points = stats.filter("NOT base_failed").select(
        col("doc_id").alias("id"), "vector", groups
    )
    estimates = fit_robust_covariance(points, list(FEATURES.values()), support)

    scored = stats.withColumn("distance", lit(None).cast("double"))
    size_bytes = estimate_table_bytes(estimates)
    weight_expr = f"pow(vectors, 2) / (pow(vectors, 2) + {shrinkage**2})"
    for group in levels:
        joined = broadcast_or_salted_join(
            scored.withColumn("group", group),
            estimates,
            "group",
            "doc_id",
            size_bytes,
            "left",
        )
        joined = joined.withColumn(
            "own", sqrt(squared_mahalanobis_distance(len(FEATURES)))
        )
        distance_expr = (
            f"coalesce(distance + {weight_expr} * (own - distance), own) AS distance"
        )
        scored = joined.selectExpr(*stats.columns, distance_expr)
    is_inlier = col("distance") ** 2 <= chi_square_quantile(confidence, len(FEATURES))
    return scored.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        (~col("base_failed") & is_inlier).alias("kept"),
        "distance",
    )


def _sorted_trigram_hashes(words: Column) -> Column:
    """Return the 64-bit ``hash`` and position ``at`` of each word trigram, sorted so that duplicates are adjacent."""

    def hash_trigram(word: Column, position: Column) -> Column:
        return struct(
            xxhash64(word, words[position + 1], words[position + 2]).alias("hash"),
            position.alias("at"),
        )

    return sort_array(
        transform(F.slice(words, 1, greatest(size(words) - 2, lit(0))), hash_trigram)
    )


def _count_repeated_words(trigrams: Column) -> Column:
    def is_duplicate(trigram: Column, index: Column) -> Column:
        return trigram["hash"].isin(
            get(trigrams, index - 1)["hash"], get(trigrams, index + 1)["hash"]
        )

    positions = transform(
        F.filter(trigrams, is_duplicate),
        lambda trigram: sequence(trigram["at"], trigram["at"] + 2),
    )
    return size(array_distinct(flatten(positions)))
