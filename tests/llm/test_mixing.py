import re
from collections import Counter
from itertools import cycle

import pytest

from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, records, rows, read_input_rows
from touchline.llm import frames, jobs
from touchline.llm.mixing import assign_cyclic_weights, emit_copies, plan_mix
from touchline.operators.combine import create_small_dataframe


def make_corpus_df(spark, **documents_per_source):
    sources = [
        source for source, count in documents_per_source.items() for _ in range(count)
    ]
    return make_documents_df(
        spark, [(n, "word " * 10, "aa", source) for n, source in enumerate(sources)]
    )


def weights(spark, **weight_by_source):
    return create_small_dataframe(
        spark, weight_by_source.items(), "source string, weight double"
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs_df = make_documents_df(
        spark,
        [(1, "", "aa", source) for source in ("😀", None, "b", "Ａ", "B", "", "b")],
    )
    expected = [("", 5), ("B", 2), ("b", 1), ("Ａ", 5), ("😀", 2), (None, 1)]
    assert_same_rows(assign_cyclic_weights(docs_df, (5, 2, 1)), expected)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    plan_df = plan_mix(
        make_corpus_df(spark, a=10, b=30, c=60, d=20), weights(spark, a=5, b=2, c=1)
    )
    assert not uses_python_udf(plan_df)
    expected = [
        ("a", 100, 200.0),
        ("b", 300, 600.0),
        ("c", 600, 1000.0),
        ("d", 200, 0.0),
    ]
    assert_same_rows(
        plan_df.select("source", "source_size", "target").distinct(), expected
    )


def test_caps_all_sources_when_budget_exceeds_total_capacity(spark):
    assert set(
        rows(
            plan_mix(
                make_corpus_df(spark, a=3, b=2), weights(spark, a=1, b=9), budget=5
            ).select("copies")
        )
    ) == {(2,)}


def test_copies_meet_targets_regardless_of_partitioning_or_join_strategy(
    spark, monkeypatch
):
    docs_df = make_corpus_df(spark, a=3000, b=3000)
    weights_df = weights(spark, a=5, b=1)
    emitted = rows(
        emit_copies(plan_mix(docs_df, weights_df, budget=1)).select(
            "source", "copy", "doc_id"
        )
    )
    expected = {
        ("a", 1): 3000,
        ("a", 2): pytest.approx(2000, abs=90),
        ("b", 1): pytest.approx(1000, abs=90),
    }
    assert Counter(row[:2] for row in emitted) == expected
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    rerun_df = emit_copies(plan_mix(docs_df.repartition(5), weights_df, budget=1))
    assert_same_rows(rerun_df.select("source", "copy", "doc_id"), emitted)


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    plan_df = plan_mix(docs_df, assign_cyclic_weights(docs_df, (1,)))
    assert sorted(row[0] for row in rows(plan_df.select("size"))) == [
        0,
        0,
        0,
        0,
        3,
        70,
        70,
        70,
        70,
        60_000,
    ]
    assert set(rows(plan_df.select("source", "rate", "weight"))) == {
        ("web", 1.5, "theirs"),
        (None, 0, "theirs"),
    }


def test_empty_input_returns_empty_mix(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        rows(emit_copies(plan_mix(docs_df, assign_cyclic_weights(docs_df, (1,))))) == []
    )


def test_sample_mix_is_one_and_a_half_times_input_size(spark, large):
    mix = records(jobs.source_mix(spark, large))
    targets = {doc["source"]: doc["target"] for doc in mix}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(doc["size"] for doc in mix))
    assert all(doc["taken"] in (0, doc["size"], 2 * doc["size"]) for doc in mix)
    sampled_sizes = {
        source: sum(doc["taken"] for doc in mix if doc["source"] == source)
        for source in targets
    }
    assert sampled_sizes == pytest.approx(targets, rel=0.15)


def test_sizes_and_targets_match_iterative_redistribution(spark, sample):
    docs = read_input_rows(sample, "documents")
    source_sizes = Counter()
    sizes = [len(re.findall(r"[^\x20\x09-\x0D]+", doc["text"] or "")) for doc in docs]
    for doc, size in zip(docs, sizes):
        source_sizes[doc["source"]] += size
    uncapped_weights, targets = (
        dict(
            zip(
                sorted(source_sizes, key=lambda source: (source is None, source)),
                cycle([5, 2, 1]),
            )
        ),
        {},
    )
    while True:
        words_per_weight = (1.5 * sum(sizes) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        if not (
            capped_sources := [
                source
                for source in uncapped_weights
                if words_per_weight * uncapped_weights[source]
                > 2 * source_sizes[source]
            ]
        ):
            break
        targets |= {
            source: 2.0 * source_sizes[source]
            for source in capped_sources
            if uncapped_weights.pop(source)
        }
    assert targets
    targets |= {
        source: words_per_weight * weight for source, weight in uncapped_weights.items()
    }
    mix_df = jobs.source_mix(spark, sample)
    expected = [
        (doc["doc_id"], size, source_sizes[doc["source"]], targets[doc["source"]])
        for doc, size in zip(docs, sizes)
    ]
    assert_same_rows(mix_df.select("doc_id", "size", "source_size", "target"), expected)
    assert mix_df.filter("abs(copies - try_divide(target, source_size)) >= 1").isEmpty()
