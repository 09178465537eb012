import hashlib
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, records, rows, read_input_rows
from touchline.llm import jobs
from touchline.llm.secret_scan import SECRET_RULES, SecretRule, find_secrets
from touchline.llm.trigrams import (
    MATCH_ALL,
    PIECE_BYTES,
    Query,
    build_index,
    search_index,
    build_trigram_query,
)

# All credentials in this module are fake test data.
FRAGMENTS = [
    *(
        "Token",
        "API_KEY",
        "apikey",
        "passwd",
        "ſecret",
        " = ",
        ":",
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "İ",
        "AKIA",
        "short",
    ),
    *("0123456789", "abcdef", "MADEUPMADEUP", "xoxb-", "ghp_" + "x" * 36),
]
REFERENCE_RULES = (
    SECRET_RULES[0],
    SecretRule("access", "AKIA[A-Z0-9]+", 18),
    SecretRule("hex", "[0-9a-f]+", 16),
    *SECRET_RULES[3:],
)


def find_reference_spans(text, rules=REFERENCE_RULES):
    matches = (
        (match, i, rule)
        for i, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text, re.ASCII)
    )
    spans = (
        (m.start(), i, rule.kind, m.end())
        for m, i, rule in matches
        if len(m[rule.group]) >= rule.min_length
    )
    return tuple((kind, start, end) for start, _, kind, end in sorted(spans))


def collect_spans(df):
    return [
        (doc["doc_id"], tuple(tuple(span.values()) for span in doc["spans"]))
        for doc in records(df)
    ]


def matches_query(text, query):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.every else any)(
        matches_query(text, subquery) for subquery in query.parts
    )


def test_query_contains_required_trigrams():
    assert build_trigram_query("AKIA[A-Z0-9]+") == Query(True, ("aki", "kia"))
    assert build_trigram_query("ab[cd]e").trigrams() == {"abc", "bce", "abd", "bde"}
    assert not matches_query(
        "keys: apiary", build_trigram_query(SECRET_RULES[0].pattern)
    )


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]+", "abc|d", "(abc)?", "a.c", r"\p{L}abc", "[a-z&&[^b]]abc"]
)
def test_pattern_without_required_trigram_falls_back_to_match_all(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


# Each case is (pattern, text it matches in Java, whether a required trigram can be extracted from the pattern).
JAVA_REGEX_CASES = [
    (r"(?<name>key)-\d++\z", "KEY key-12", True),
    (r"(?>ab|x)c\.d", "xc.d", True),
    (r"ab(?!xyz)(?<=b)c\b", "abc", True),
    (r"(?i:to)k[-_]n\v", "TOk_n\n", True),
    (r"[a\]|(]bcd", "]bcd", True),
    (r"abc{0}d*?e", "abe", False),
    (r"(?iu)secret", "ſecret", False),
    (r"(?x)a b c", "abc", False),
    (r"\Qab\E?cd", "acd", False),
    (r"(a)\1\x41bc", "aaAbc", False),
    (r"[x[abc]def]", "x", False),
    (r"[^]abc]", "x", False),
]


def test_java_regex_matches_satisfy_trigram_query(spark):
    matches_df = spark.range(1).select(
        *(lit(text).rlike(pattern) for pattern, text, _ in JAVA_REGEX_CASES)
    )
    assert all(matches_df.first())
    for pattern, text, is_selective in JAVA_REGEX_CASES:
        query = build_trigram_query(pattern)
        assert (
            matches_query(text, query) and (query != MATCH_ALL) == is_selective
        ), pattern


REGEX_TEMPLATES = st.sampled_from(
    [
        "{}{}",
        "({}|{})",
        "({})?",
        "({})+",
        "({}){{2,4}}",
        "{}|{}",
        "(?:{})*?",
        "(?:{}){{3}}",
    ]
)
REGEX_STRATEGY = st.recursive(
    st.sampled_from(
        [
            "a",
            "B",
            "abc",
            "cab",
            "[ab]",
            "[^a]",
            ".",
            "é",
            "[a-c]",
            "[b-]",
            r"\.",
            r"\d",
            "abc?",
            "ab+c",
        ]
    ),
    lambda inner: st.builds(str.format, REGEX_TEMPLATES, inner, inner),
    max_leaves=8,
)


@given(st.data(), REGEX_STRATEGY)
def test_trigram_query_has_no_false_negatives(data, pattern):
    assert matches_query(
        data.draw(st.from_regex(pattern, fullmatch=True)), build_trigram_query(pattern)
    )


def test_spans_match_full_scan(spark):
    rng = random.Random(2)
    doc_rows = [
        (i % 290 or None, "".join(rng.choices(FRAGMENTS, k=60))) for i in range(300)
    ]
    doc_rows += [
        doc_rows[5],
        (400, f"{generate_text(50_000, 1)} secret={'s' * 12}"),
        (401, "0123456789abcdef " * 5000),
        *make_edge_case_rows(),
    ]
    result_df = find_secrets(
        with_conflicting_columns(make_documents_df(spark, doc_rows))
    )
    expected = [(row[0], find_reference_spans(row[1] or "")) for row in doc_rows]
    assert len(
        {span[0] for _, spans in expected for span in spans}
    ) == 5 and not uses_python_udf(result_df)
    assert_same_rows(collect_spans(result_df), expected)


def test_persisted_index_returns_only_candidates_across_chunk_boundaries(
    spark, tmp_path
):
    docs_df = make_documents_df(
        spark,
        [
            (0, "need lee dle"),
            *((i, "é" * (PIECE_BYTES // 2 - i) + "Needle") for i in range(1, 5)),
        ],
    )
    build_index(docs_df).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    rule = SecretRule("needle", "(?i)needle")
    candidates_df = search_index(
        index_df, {"needle": build_trigram_query(rule.pattern)}
    )
    assert_same_rows(candidates_df.select("key.doc_id"), [(1,), (2,), (3,), (4,)])
    expected = [
        (doc_id, find_reference_spans(text, [rule]))
        for doc_id, text in rows(docs_df.select("doc_id", "text"))
    ]
    assert_same_rows(collect_spans(find_secrets(docs_df, [rule], index_df)), expected)


def test_handles_full_scan_only_rules_and_empty_input(spark):
    assert collect_spans(
        find_secrets(
            make_documents_df(spark, [(1, "7")]), [SecretRule("digit", "[0-9]")]
        )
    ) == [(1, (("digit", 0, 1),))]
    assert rows(find_secrets(make_documents_df(spark, []))) == []


def test_leaked_secrets_job_matches_reference_on_sample_data(spark, tiny):
    expected = []
    for doc in read_input_rows(tiny, "documents"):
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in find_reference_spans(doc["text"])
        )
        counts = (serialized_spans.count(kind) for kind in jobs.BASE_SECRET_KINDS)
        expected.append(
            (
                doc["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_same_rows(jobs.leaked_secrets(spark, tiny), expected)
