import re
from collections import Counter
from itertools import permutations

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows, read_input_rows
from touchline.llm import jobs, tries
from touchline.llm.audit import audit_filters
from touchline.llm.tries import RadixTrie, fit_range_partitioner, find_exact_duplicates
from touchline.operators.combine import create_small_dataframe

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def reference_audit(docs, labels):
    """Yield the expected audit rows by applying every permutation of the filters to (doc_id, text, lang) rows."""
    docs, docs_by_lang = [
        (doc_id, text or "", lang or "") for doc_id, text, lang in docs
    ], {}
    quality_ids, toxic_ids = (
        {row[0] for row in labels if row[index] == 1} - {None} for index in (1, 2)
    )
    min_id_by_text = {
        text: doc_id
        for doc_id, text, _ in sorted(
            (doc for doc in docs if doc[0] is not None), reverse=True
        )
    }
    for doc_id, text, lang in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": any(symbol in text for symbol in "#$%&*|"),
            "E": doc_id is not None and min_id_by_text[text] < doc_id,
        }
        docs_by_lang.setdefault(lang, []).append(
            (doc_id, {filter_id for filter_id in failed if failed[filter_id]})
        )
    for group_key, group_docs in docs_by_lang.items():
        steps, shapley = [], Counter()
        for order in map("".join, permutations("ABCDE")):
            remaining = group_docs
            for step, filter_id in enumerate(order, 1):
                dropped_ids = [
                    doc_id for doc_id, failed in remaining if filter_id in failed
                ]
                remaining = [doc for doc in remaining if filter_id not in doc[1]]
                failure_sets = [
                    failed for _, failed in group_docs if filter_id in failed
                ]
                dropped_per_label = (
                    sum(doc_id in labelled_ids for doc_id in dropped_ids)
                    for labelled_ids in (quality_ids, toxic_ids)
                )
                num_redundant = len(failure_sets) - len(dropped_ids)
                steps.append(
                    (
                        order,
                        step,
                        len(remaining),
                        len(dropped_ids),
                        num_redundant,
                        failure_sets.count({filter_id}),
                        *dropped_per_label,
                    )
                )
                shapley[filter_id] += len(dropped_ids)
        yield from (
            (group_key, order, step, *counts, shapley[order[step - 1]])
            for order, step, *counts in steps
        )


@given(
    st.lists(st.tuples(st.text("ab\0", max_size=6).map(str.encode), st.integers(-3, 9)))
)
def test_trie_returns_distinct_texts_with_min_id(entries):
    trie, ids_by_text = RadixTrie(), {}
    for text, doc_id in entries:
        trie.insert(text, doc_id)
        ids_by_text.setdefault(text, set()).add(doc_id)
    actual = [
        (text, first_id, set(duplicate_ids))
        for text, first_id, duplicate_ids in trie.terminals()
    ]
    assert actual == [
        (text, min(ids), ids - {min(ids)}) for text, ids in sorted(ids_by_text.items())
    ]


def test_trie_depth_can_exceed_recursion_limit():
    trie = RadixTrie()
    for size in range(1500, 0, -1):
        trie.insert(b"a" * size, size)
    assert [first_id for _, first_id, _ in trie.terminals()] == list(range(1, 1501))


def test_range_bounds_grow_for_shared_prefixes_and_duplicates_are_found_across_tries(
    spark, monkeypatch
):
    licence = generate_text(60, "licence")
    texts = [
        [
            generate_text(9, n),
            f"{licence[:40]} {generate_text(3, n)}",
            f"{licence} {n}",
            "one text",
        ][n % 4]
        for n in range(2400)
    ]
    texts += texts[:600]
    docs_df = make_documents_df(spark, enumerate(texts)).repartition(3)
    partitioner = fit_range_partitioner(docs_df.select(col("text").cast("binary")))
    assert (
        min(map(len, partitioner.bounds)) < 10
        and max(map(len, partitioner.bounds)) > tries.MAX_PREFIX_BYTES
    )
    hashed_rows = rows(
        docs_df.select(col("text").cast("binary"), xxhash64("text")).distinct()
    )
    assert (
        max(Counter(partitioner.partition(*row) for row in hashed_rows).values())
        < 2 * len(hashed_rows) / partitioner.partitions
    )

    monkeypatch.setattr(tries, "MAX_RANGES", 3)
    expected = [(n,) for n, text in enumerate(texts) if texts.index(text) < n]
    assert_same_rows(
        find_exact_duplicates(docs_df, trie_bytes=150_000).select("doc_id"), expected
    )


def test_filter_audit_matches_reference(spark, sample):
    docs, labels = (
        [tuple(row.values())[:3] for row in read_input_rows(sample, name)]
        for name in ("documents", "labels")
    )
    assert_same_rows(jobs.filter_audit(spark, sample), reference_audit(docs, labels))


def test_threshold_boundaries_and_edge_case_rows(spark):
    words = [f"w{n}" for n in range(100)]
    texts = [
        " ".join(tokens)
        for tokens in (
            words,
            words[:99],
            words[:80] + words[:20],
            words[:79] + words[:21],
            words,
        )
    ]
    texts += [
        "A" + "😀" * 9,
        "AB" + "😀" * 17,
        "a|b",
        generate_text(60_000, "long"),
        generate_text(70, "no id"),
        generate_text(70, "twice"),
    ]
    docs = [
        *(
            (n + 9002 * (n > 7), text, "aa" if n % 3 else "")
            for n, text in enumerate(texts)
        ),
        *make_edge_case_rows(),
    ]
    labels = [
        (1, 1, 0),
        (1, 1, 1),
        (3, None, 1),
        (9004, 1, None),
        (None, 1, 1),
        (77, 1, 1),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, docs))
    labels_df = with_conflicting_columns(
        create_small_dataframe(spark, labels, LABEL_SCHEMA)
    )
    actual_df = audit_filters(docs_df, labels_df, coalesce("lang", lit("")))
    assert_same_rows(actual_df, reference_audit([doc[:3] for doc in docs], labels))


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(
            audit_filters(
                make_documents_df(spark, []),
                create_small_dataframe(spark, [], LABEL_SCHEMA),
                col("lang"),
            )
        )
        == []
    )
