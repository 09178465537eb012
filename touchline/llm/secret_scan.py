"""Secret scanning. A trigram index selects candidate documents for each rule, and the rule's regex verifies them.

No Python runs on the executors.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from touchline.llm.frames import (
    document_key,
    pack_row,
    broadcast_or_salted_join,
    unpack_row,
    text_or_empty,
)
from touchline.llm.trigrams import (
    MATCH_ALL,
    build_index,
    search_index,
    build_trigram_query,
)
from touchline.workspace import materialize

_SPAN_BYTES = 96


class SecretRule(NamedTuple):
    """A detection rule. ``pattern`` is a Java regex that must not match the empty string.

    A match is reported only if capture group ``group`` has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


# Assignments to credential-like names, cloud access key IDs, long hex strings, and published token formats.
SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{1,31}-----)?",
    ),
    SecretRule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule(
        "web_token",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}",
    ),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = SECRET_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``), sorted by start, then rule order.

    Offsets are zero-based code points with an exclusive end. Each rule yields its leftmost non-overlapping matches;
    matches from different rules may overlap. A rule with no required trigram scans every text. Pass ``index`` to reuse
    a stored :func:`build_index` result for these documents. Null and empty texts have no spans. Rows with a null or
    duplicate ID each get the spans of their own text. Texts are scanned in full regardless of length. Empty input
    gives empty output. Other columns are ignored.
    """
    queries = {
        rule.kind: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    candidates = materialize(
        search_index(build_index(docs) if index is None else index, queries)
    )
    texts = docs.select(document_key(), text_or_empty().alias("text")).join(
        candidates, "key", "left"
    )
    prefilters = (
        (
            array_contains("candidate_for", rule.kind)
            if rule.kind in queries
            else lit(True)
        )
        for rule in rules
    )
    match_arrays = array(
        *(
            when(cond & col("text").rlike(r.pattern), _extract_matches(r))
            for cond, r in zip(prefilters, rules)
        )
    )
    per_rule = texts.select("key", posexplode(match_arrays).alias("rule", "matches"))
    matches = per_rule.select(
        "key", "rule", posexplode("matches").alias("number", "match")
    ).distinct()

    end = F.sum(expr("match.gap + match.length")).over(
        Window.partitionBy("key", "rule").orderBy("number")
    )
    with_offsets = (
        matches.withColumn("end", end)
        .filter("match.counts")
        .withColumn("start", expr("`end` - match.length"))
    )
    spans = with_offsets.groupBy("key").agg(
        sort_array(collect_list(struct("start", "rule", "end"))).alias("spans")
    )
    kinds = lit([rule.kind for rule in rules])
    labelled_spans = transform(
        "spans",
        lambda s: struct(
            kinds[s["rule"]].alias("kind"),
            s["start"].alias("start"),
            s["end"].alias("end"),
        ),
    )
    joined = docs.select(document_key()).join(materialize(spans), "key", "left")
    return joined.select("key.doc_id", coalesce(labelled_spans, array()).alias("spans"))


def mask_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = SECRET_RULES
) -> DataFrame:
    """Replace each :func:`find_secrets` span in ``text`` with ``[SECRET]``, preserving all rows and columns.

    Overlapping spans share one placeholder. Texts without secrets, including nulls, are unchanged.
    """
    key = document_key().alias("doc_id")
    findings = materialize(
        find_secrets(docs.select(key, "text"), rules)
        .filter("size(spans) > 0")
        .distinct()
    )
    size_bytes = findings.agg(F.sum(_SPAN_BYTES * size("spans"))).first()[0] or 0
    joined = broadcast_or_salted_join(
        docs.select(key, pack_row()), findings, "doc_id", "doc_id", size_bytes, "left"
    )
    masked = expr("""
        aggregate(
            spans,
            struct('' AS kept, 0L AS done),
            (so_far, span) -> struct(
                if(
                    span.start < so_far.done,
                    so_far.kept,
                    concat(so_far.kept, substr(row.text, so_far.done + 1, span.start - so_far.done), '[SECRET]')
                ) AS kept,
                greatest(so_far.done, span.end) AS done
            ),
            so_far -> concat(so_far.kept, substr(row.text, so_far.done + 1))
        )""")
    return unpack_row(
        joined.select(
            col("row").withField("text", coalesce(masked, "row.text")).alias("row")
        )
    )


def _extract_matches(rule: SecretRule) -> Column:
    """Return each match's preceding gap, its length, and whether it meets the rule's ``min_length``.

    Spark does not return match offsets, but a running sum of the gaps and lengths recovers them.
    """

    def get_lengths(parts: Column) -> Column:
        return transform(parts, lambda part: F.length(part))

    match_lengths, group_lengths = (
        get_lengths(regexp_extract_all("text", lit(rule.pattern), idx))
        for idx in (0, rule.group)
    )
    meets_min_length = transform(
        group_lengths, lambda length: length >= rule.min_length
    )
    gaps = get_lengths(split("text", rule.pattern))
    matches = arrays_zip(gaps, match_lengths, meets_min_length).cast(
        "array<struct<gap: int, length: int, counts: boolean>>"
    )
    return F.filter(matches, lambda match: match["length"].isNotNull())
