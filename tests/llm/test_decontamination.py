import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    make_edge_case_rows,
    generate_text,
    with_invalid_utf8,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, records, rows, read_input_rows
from touchline.llm import jobs
from touchline.llm.decontamination import (
    HammingIndex,
    MatchConfig,
    drop_contaminated,
    flag_contamination,
)
from touchline.operators.combine import create_small_dataframe

BENCHMARK_ITEMS = [generate_text(size, f"item {size}") for size in (5, 14, 30, 60, 61)]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_small_dataframe(spark, enumerate(items), "item_id long, text string")


def max_window_similarity(text, item):
    def count_shingles(words):
        return Counter(zip(*(words[offset:] for offset in range(5))))

    words = text.split()
    size = len(item.split())
    item_shingles = count_shingles(item.split())
    windows = (
        count_shingles(words[start : start + size])
        for start in range(max(len(words) - size, 0) + 1)
    )
    return max(
        (
            (window & item_shingles).total() / (window | item_shingles).total()
            for window in windows
        ),
        default=0,
    )


@pytest.mark.parametrize(("radius", "blocks"), [(0, 1), (3, 4), (7, 4), (17, 6)])
def test_hamming_index_finds_all_fingerprints_within_radius(radius, blocks):
    rng = np.random.default_rng(radius)
    values = rng.integers(0, 2**64, 300, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: radius + n % 2])
        for n in range(300)
    ]
    queries = values ^ np.array(flip_masks, np.uint64)
    distances = np.bitwise_count(queries[:, None] ^ values)
    expected = [
        (query, value, distances[query, value])
        for query, value in np.argwhere(distances <= radius)
    ]
    assert (
        len(expected) >= 150
        and HammingIndex(values, radius, blocks).search(queries) == expected
    )


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(pass_chars=500)])
def test_leaks_match_brute_force_window_comparison(spark, matching):
    edit_positions = [(), (0,), (1, 2), (12,), (10, 25), (59,)]
    quotes = (
        (n, replace_words(item, *positions))
        for item in BENCHMARK_ITEMS
        for n, positions in enumerate(edit_positions)
    )
    texts = [
        f"{generate_text(n, n)} {quote} {generate_text(n, -n)}" for n, quote in quotes
    ]
    scores = [
        (n, m, max_window_similarity(text, item))
        for n, text in enumerate(texts)
        for m, item in enumerate(BENCHMARK_ITEMS)
    ]
    result_df = flag_contamination(
        make_documents_df(spark, enumerate(texts)), make_benchmark_df(spark), matching
    )
    leaks_df = result_df.selectExpr("doc_id", "inline(leaks)").select(
        "doc_id", "item_id", "similarity"
    )
    assert_same_rows(leaks_df, [score for score in scores if score[2] >= 0.8])


def test_leaks_use_code_point_offsets_and_ignore_case_and_punctuation(spark):
    uppercase_item = "!!\n".join(BENCHMARK_ITEMS[2].upper().split())
    text = f"😀 {uppercase_item} {generate_text(100_000, 1)} {BENCHMARK_ITEMS[2]}"
    [result] = records(
        flag_contamination(
            make_documents_df(spark, [(1, text)]), make_benchmark_df(spark)
        )
    )
    assert [text[leak["start"] : leak["end"]] for leak in result["leaks"]] == [
        uppercase_item,
        BENCHMARK_ITEMS[2],
    ]


def test_flags_document_that_covers_most_of_an_item(spark):
    words = BENCHMARK_ITEMS[3].split()
    most_of_item = " ".join(words[2:-1])
    half_of_item = " ".join(words[:30])
    result_df = flag_contamination(
        make_documents_df(spark, [(1, most_of_item), (2, half_of_item)]),
        make_benchmark_df(spark),
    )
    leaks_df = result_df.selectExpr("doc_id", "inline(leaks)").drop("distance")
    assert_same_rows(
        leaks_df,
        [
            (
                1,
                0,
                len(most_of_item),
                3,
                max_window_similarity(most_of_item, BENCHMARK_ITEMS[3]),
            )
        ],
    )


def test_ignores_instructions_shared_by_all_items(spark):
    instructions = generate_text(60, "instructions")
    items = [f"{instructions} {generate_text(6, n)}" for n in range(20)]
    docs_df = make_documents_df(
        spark, [(1, f"{instructions} {generate_text(30, 'other')}"), (2, items[3])]
    )
    assert rows(
        drop_contaminated(docs_df, make_benchmark_df(spark, items)).select("doc_id")
    ) == [(1,)]


def test_weighted_similarities_match_brute_force(spark):
    items = [
        f"{generate_text(12, 'all')} {generate_text(10, n % 2)} {generate_text(25, f'own {n}')}"
        for n in range(6)
    ]
    edit_positions = [(), (3,), (6, 11), (16,), (30,), (46,), (20, 40)]
    texts = [
        replace_words(items[n % 6], *positions)
        for n, positions in enumerate(edit_positions)
    ]

    def get_shingles(text):
        return set(zip(*(text.split()[offset:] for offset in range(5))))

    def sum_weights(shingles):
        return sum(
            math.ceil(
                16
                / (
                    1
                    + math.log2(
                        sum(shingle in get_shingles(item) for item in items) or 1
                    )
                )
            )
            for shingle in shingles
        )

    pairs = (
        (n, m, get_shingles(text), get_shingles(item))
        for n, text in enumerate(texts)
        for m, item in enumerate(items)
    )
    scores = [
        (
            n,
            m,
            sum_weights(doc_shingles & item_shingles)
            / sum_weights(doc_shingles | item_shingles),
        )
        for n, m, doc_shingles, item_shingles in pairs
    ]
    result_df = flag_contamination(
        make_documents_df(spark, enumerate(texts)), make_benchmark_df(spark, items)
    )
    expected = [score for score in scores if score[2] >= 0.8]
    assert_same_rows(
        result_df.selectExpr("doc_id", "inline(leaks)").select(
            "doc_id", "item_id", "similarity"
        ),
        expected,
    )
    assert any(max_window_similarity(texts[n], items[m]) < 0.8 for n, m, _ in expected)


def test_detects_items_shorter_than_a_shingle(spark):
    items = ["Who wrote this play?", "这部戏是谁写的？", BENCHMARK_ITEMS[1]]
    uppercase_quote = f"{generate_text(9, 2)} {items[0].upper()} ka"
    texts = [
        items[0],
        f"{generate_text(30, 1)} {items[1]} {items[2]}",
        "who wrote this",
        uppercase_quote,
    ]
    result_df = flag_contamination(
        make_documents_df(spark, enumerate(texts)),
        with_invalid_utf8(make_benchmark_df(spark, items)),
    )
    assert_same_rows(
        result_df.selectExpr("doc_id", "explode(leaks.item_id)"),
        [(0, 0), (1, 1), (1, 2), (3, 0)],
    )


def test_handles_edge_case_rows_and_items(spark):
    benchmark_df = make_benchmark_df(
        spark, [None, "", "ka ri", BENCHMARK_ITEMS[2], BENCHMARK_ITEMS[2]]
    )
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark,
            [
                (9005, BENCHMARK_ITEMS[2]),
                (None, BENCHMARK_ITEMS[2]),
                (None, BENCHMARK_ITEMS[2]),
                *make_edge_case_rows(),
            ],
        )
    )
    flagged_df = (
        flag_contamination(docs_df, benchmark_df)
        .filter("contaminated")
        .selectExpr("doc_id", "explode(leaks.item_id)")
    )
    assert_same_rows(flagged_df, [(9005, 3), (None, 3), (None, 3)])
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df),
        with_conflicting_columns(make_documents_df(spark, make_edge_case_rows())),
    )


def test_handles_empty_inputs(spark):
    assert (
        rows(flag_contamination(make_documents_df(spark, []), make_benchmark_df(spark)))
        == []
    )
    assert rows(
        flag_contamination(
            make_documents_df(spark, [(1, BENCHMARK_ITEMS[2])]),
            make_benchmark_df(spark, []),
        )
    ) == [(1, False, [])]


def test_flags_all_sample_documents_that_quote_an_item(spark, medium):
    items = [item["text"] for item in read_input_rows(medium, "benchmark")]
    expected_ids = {
        doc["doc_id"]
        for doc in read_input_rows(medium, "documents")
        if any(item in doc["text"] for item in items)
    }
    flagged_ids = {
        doc["doc_id"]
        for doc in records(jobs.benchmark_leaks(spark, medium))
        if doc["contaminated"]
    }
    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(expected_ids)
    )
