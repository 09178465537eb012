import random
import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    make_edge_case_rows,
    generate_text,
    with_invalid_utf8,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, planned_writes, records, rows
from touchline.llm import leftovers, passages, seeds
from touchline.llm.chaining import (
    ANCHOR_REWARD,
    Anchor,
    align_chain,
    find_collinear_chains,
    find_guaranteed_alignments,
)
from touchline.llm.passages import remove_repeated_passages

PASSAGE = generate_text(120, "passage")


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@given(
    st.sets(
        st.builds(Anchor, st.integers(0, 600), st.integers(0, 600), st.just(8)),
        min_size=1,
        max_size=30,
    )
)
def test_first_chain_score_matches_quadratic_search(anchors):
    best_scores = {}
    for anchor in sorted(anchors):
        predecessors = (
            other
            for other in best_scores
            if other.at < anchor.at and other.source_at < anchor.source_at
        )
        best_scores[anchor] = ANCHOR_REWARD + max(
            [
                0,
                *(
                    best_scores[other] - sum(anchor) + sum(other)
                    for other in predecessors
                ),
            ]
        )
    first_chain, *other_chains = find_collinear_chains(list(anchors))
    assert ANCHOR_REWARD * len(first_chain) - sum(first_chain[-1]) + sum(
        first_chain[0]
    ) == max(best_scores.values())
    assert sorted(sum(other_chains, first_chain)) == sorted(anchors)


def find_repeats_brute_force(texts, size):
    """Return the indices of texts with a ``size``-word window that approximately matches part of an earlier text.

    A match requires identity of at least 0.8. Edit distances are computed with Myers's bit-vector algorithm.
    """
    vocab = {
        word: n for n, word in enumerate({word for text in texts for word in text})
    }
    encoded_texts = [np.array([vocab[word] for word in text]) for text in texts]
    windows = [
        np.lib.stride_tricks.sliding_window_view(text, size) for text in encoded_texts
    ]
    window_doc_ids = np.repeat(np.arange(len(texts)), list(map(len, windows)))
    windows = np.concatenate(windows)
    masks = np.zeros((len(vocab), len(windows)), int)
    repeat_ids = set()
    np.bitwise_or.at(
        masks, (windows, np.arange(len(windows))[:, None]), 1 << np.arange(size)
    )
    for source_id, source in enumerate(encoded_texts):
        pv, mv, edits = (
            np.full(len(windows), -1),
            np.zeros(len(windows), int),
            np.full(len(windows), size),
        )
        for eq in masks[source]:
            xh = (((eq & pv) + pv) ^ pv) | eq
            ph, mh = mv | ~(xh | pv), pv & xh
            edits += (ph >> size - 1 & 1) - (mh >> size - 1 & 1)
            pv = mh << 1 | ~(eq | mv | ph << 1)
            mv = ph << 1 & (eq | mv)
            repeat_ids.update(
                doc_id
                for doc_id in window_doc_ids[edits <= size // 5].tolist()
                if doc_id > source_id
            )
    return repeat_ids


@pytest.mark.parametrize("seed", range(10))
def test_guaranteed_alignment_edits_are_an_upper_bound(seed):
    rng = random.Random(seed)
    source = rng.choices(range(3), k=90)
    words = [
        new
        for old in source
        for new in (rng.choice([[], [0], [1, old]]) if rng.random() < 0.06 else [old])
    ]
    anchors = [
        Anchor(a, b, 8)
        for a in range(0, 80, 3)
        for b in range(83)
        if words[a : a + 8] == source[b : b + 8]
    ]
    for alignment in (
        alignment
        for chain in find_collinear_chains(anchors)
        for alignment in find_guaranteed_alignments(chain, 0.8)
    ):
        assert (
            edit_distance(
                words[alignment.start : alignment.end],
                source[alignment.source_start : alignment.source_end],
            )
            <= alignment.edits
        )
        assert alignment.identity >= 0.8


@pytest.mark.parametrize("seed", range(10))
def test_alignment_reports_minimum_edit_distance(seed):
    rng = random.Random(seed)
    source = list(range(215))
    words = [
        new
        for old in source
        for new in (rng.choice([[], [-1], [-1, old]]) if old % 23 == 11 else [old])
    ]
    [alignment] = align_chain(
        words, source, [Anchor(words.index(92), 92, 8)], 0.8, bytearray(len(words))
    )
    assert alignment == (0, len(words), 0, 215, edit_distance(words, source))


def test_removes_exact_and_fuzzy_duplicates_and_keeps_first_occurrence(spark):
    words = PASSAGE.split()
    duplicates = {
        2: PASSAGE,
        3: ",\n".join(words).upper(),
        4: replace_words(PASSAGE, 15, 45, 75, 105),
        5: " ".join([*words[:40], generate_text(15, "inserted"), *words[40:80]]),
        6: " ".join(words[30:80]),
    }
    retained = {
        1: PASSAGE,
        7: " ".join(words[30:79]),
        8: f"{generate_text(60, 'own')} {generate_text(60, 'own')}",
    }
    texts = {
        n: f"😀 {generate_text(20, n)} <{body}> {generate_text(20, -n)}"
        for n, body in (duplicates | retained).items()
    }
    for doc in records(
        remove_repeated_passages(make_documents_df(spark, texts.items()))
    ):
        text, duplicate = texts[doc["doc_id"]], duplicates.get(doc["doc_id"])
        assert [
            (text[p["start"] : p["end"]], p["source_id"]) for p in doc["passages"]
        ] == ([(duplicate, 1)] if duplicate else [])
        assert (doc["text"], doc["n_cut_words"]) == (
            (text.replace(duplicate, ""), len(duplicate.split()))
            if duplicate
            else (text, 0)
        )


def test_removes_all_duplicates_within_edit_distance_threshold(spark):
    # Synthetic edits: words are substituted, deleted and inserted at random, or substituted at regular intervals.
    rng, pairs = random.Random(2), []
    for size, edit_percent, _ in product((50, 60, 80, 100), (10, 15, 20), range(20)):
        source = generate_text(size, f"source {len(pairs)}").split()
        duplicate = list(source)
        for pos in sorted(
            rng.sample(range(2, size - 2), size * edit_percent // 100), reverse=True
        ):
            duplicate[pos : pos + 1] = rng.choice(
                [["changed"], ["changed"], [], ["added", source[pos]]]
            )
        pairs.append((source, duplicate))
    for step in range(5, 11):
        source = generate_text(60, f"step {step}")
        pairs.append(
            (source.split(), replace_words(source, *range(2, 58, step)).split())
        )
    bodies = [" ".join(words) for pair in pairs for words in pair]
    texts = [
        f"{generate_text(30, n)} {body} {generate_text(30, -n)}"
        for n, body in enumerate(bodies, 1)
    ]
    results = records(
        remove_repeated_passages(make_documents_df(spark, enumerate(texts))).orderBy(
            "doc_id"
        )
    )
    expected_pairs = {
        n
        for n, (old, new) in enumerate(pairs)
        if len(new) >= max(50, 5 * edit_distance(old, new))
    }
    assert (
        len(expected_pairs) > 180
        and expected_pairs
        - {n for n, doc in enumerate(results[1::2]) if doc["passages"]}
        == set()
    )
    assert not any(doc["passages"] for doc in results[::2])
    for doc in results:
        for passage in doc["passages"]:
            removed_words = texts[doc["doc_id"]][
                passage["start"] : passage["end"]
            ].split()
            source, max_edits = (
                texts[passage["source_id"]].split()[passage["source_word"] :],
                len(removed_words) // 5,
            )
            ends = range(
                len(removed_words) - max_edits, len(removed_words) + max_edits + 1
            )
            assert len(removed_words) >= 50 and any(
                edit_distance(removed_words, source[:end]) <= max_edits for end in ends
            )


def test_removes_exact_duplicates_whose_fragments_first_occur_in_other_documents(spark):
    rng = random.Random(1)
    words = generate_text(300, "shared").split()
    fragments = [words[start : start + 30] for start in range(0, 300, 4)]
    quotes = [
        words[(start := rng.randrange(240)) : start + rng.randint(45, 60)]
        for _ in range(40)
    ]
    texts = [
        [*generate_text(30, n).split(), *body, *generate_text(30, -n).split()]
        for n, body in enumerate(fragments + quotes, 1)
    ]
    texts += [["la"] * 400, ["ka", "ri"] * 90, ["la"] * 70 + ["ka", "ri"] * 300]
    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    results = records(
        remove_repeated_passages(docs_df, min_identity=1).orderBy("doc_id")
    )
    seen, expected = set(), []
    for text in texts:
        windows = [tuple(text[start : start + 50]) for start in range(len(text) - 49)]
        expected.append(
            len(
                {
                    start + offset
                    for start, window in enumerate(windows)
                    if window in seen
                    for offset in range(50)
                }
            )
        )
        seen.update(windows)
    assert (
        sum(map(bool, expected)) > 5
        and [doc["n_cut_words"] for doc in results] == expected
    )


def test_removes_fuzzy_duplicate_whose_unedited_fragments_first_occur_in_other_documents(
    spark,
):
    # Synthetic edits: the middle word is substituted, deleted or replaced by two words.
    bodies, expected = [], []
    for (size, fragment_size), edit in product(
        [(70, 45), (52, 49)], [["changed"], [], ["changed", "added"]]
    ):
        words = generate_text(size, f"whole {len(bodies)}").split()
        duplicate = [*words[: size // 2], *edit, *words[size // 2 + 1 :]]
        bodies += [words[:fragment_size], words[-fragment_size:], words, duplicate]
        expected += [[], [], [], [(len(duplicate), len(bodies) - 2)]]
    texts = (f"before{n} {' '.join(body)} after{n}" for n, body in enumerate(bodies))
    results = records(
        remove_repeated_passages(make_documents_df(spark, enumerate(texts))).orderBy(
            "doc_id"
        )
    )
    assert [
        [(p["n_words"], p["source_id"]) for p in doc["passages"]] for doc in results
    ] == expected


def test_duplicates_in_templated_documents_match_brute_force(spark, monkeypatch):
    # Synthetic edits: every second duplicate has no run of four unedited words in its body.
    rng, texts = random.Random(3), []
    for template, (boilerplate_size, num_docs) in enumerate(
        [(10, 2), (10, 24), (12, 12)]
    ):
        header, footer = (
            generate_text(boilerplate_size, (template, section)).split()
            for section in ("header", "footer")
        )
        bodies = [generate_text(40, (template, n)) for n in range(num_docs)]
        for n, body in enumerate(bodies[1:]):
            positions = (
                rng.sample(range(40), rng.randint(6, 22))
                if n % 2
                else [*range(0, 40, 4), 39]
            )
            bodies.append(replace_words(body, *positions))
        texts += [[*header, *body.split(), *footer] for body in bodies]
    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    results = sorted(rows(remove_repeated_passages(docs_df)))
    expected_ids = set().union(
        *(find_repeats_brute_force(texts, size) for size in (50, 55, 60))
    )
    assert (
        2 in expected_ids
        and len(expected_ids) > 20
        and {doc_id for doc_id, _, removed, *_ in results if removed} == expected_ids
    )

    monkeypatch.setattr(seeds, "CHUNK_WORDS", 900)
    monkeypatch.setattr(passages, "PASS_SEEDS", 4000)
    assert sorted(rows(remove_repeated_passages(docs_df.repartition(2)))) == results


def test_removes_fuzzy_duplicate_that_shares_only_high_frequency_seeds(spark):
    # Synthetic edits: every tenth word is substituted, and all runs between the edits are high-frequency phrases.
    source = generate_text(60, "crowded")
    words = source.split()
    edit_positions = range(9, 50, 10)
    phrases = [
        words[prev_edit + 1 : next_edit]
        for prev_edit, next_edit in zip([-1, *edit_positions], [*edit_positions, 60])
    ]
    bodies = [
        *map(" ".join, phrases * (passages.MAX_SEED_OCCURRENCES + 2)),
        source,
        replace_words(source, *edit_positions),
    ]
    texts = [
        f"{generate_text(30, n)} {body} {generate_text(30, -n)}"
        for n, body in enumerate(bodies, 1)
    ]
    result_df = remove_repeated_passages(
        make_documents_df(spark, enumerate(texts))
    ).selectExpr("doc_id", "inline(passages)")
    assert rows(result_df.select("doc_id", "n_words", "source_id", "source_word")) == [
        (61, 60, 60, 30)
    ]


def test_finds_sources_with_high_frequency_seeds_across_blocks_without_shuffling_text_pairs(
    spark, monkeypatch
):
    # Synthetic edits: every tenth word is substituted, and all runs between the edits are high-frequency phrases.
    sources = [generate_text(60, f"hidden {n}") for n in range(3)]
    edit_positions = range(9, 50, 10)
    spans = list(zip([-1, *edit_positions], [*edit_positions, 60]))
    phrases = [
        " ".join(source.split()[prev_edit + 1 : next_edit])
        for source in sources
        for prev_edit, next_edit in spans
    ]
    bodies = [
        *phrases * (passages.MAX_SEED_OCCURRENCES + 2),
        *sources,
        *(replace_words(source, *edit_positions) for source in sources),
    ]
    texts = [
        f"{generate_text(30, n)} {body} {generate_text(30, -n)}"
        for n, body in enumerate(bodies, 1)
    ]
    monkeypatch.setattr(leftovers, "BLOCK_WORDS", 5000)
    with planned_writes() as plans:
        result_df = remove_repeated_passages(
            make_documents_df(spark, enumerate(texts))
        ).selectExpr("doc_id", "inline(passages)")
    assert_same_rows(
        result_df.select("doc_id", "n_words", "source_id"),
        [(183 + n, 60, 180 + n) for n in range(3)],
    )
    _, _, search_plan = plans[-1].partition("MapInArrow")
    assert "FileScan" in search_plan and "Exchange" not in search_plan


def test_each_block_is_written_to_its_own_file_as_small_rows(spark, monkeypatch):
    monkeypatch.setattr(leftovers, "BLOCK_WORDS", 64_000)
    columns = (
        "7L AS doc_id",
        "100L AS sizes",
        "CAST(lpad(id, 400, '0') AS binary) AS codes",
    )
    blocks_df = leftovers._build_blocks(
        spark.range(2000).selectExpr(*columns), 200_000, 1
    )
    table = blocks_df.selectExpr("*", "input_file_name() AS file").toArrow()
    assert max(table.slice(i, 1).nbytes for i in range(len(table))) < 8000
    block_rows = table.to_pylist()
    assert sorted(
        int(codes) for row in block_rows for codes in row["stretches"]["codes"]
    ) == list(range(2000))
    assert (
        len({row["file"] for row in block_rows})
        == len({(row["file"], row["block"]) for row in block_rows})
        == 4
    )


def test_pairing_full_blocks_keeps_peak_memory_below_twice_input_size():
    def make_block(codes, first_id):
        indices = np.arange(len(codes))
        demands = bytes([leftovers.MIN_HITS, 0] * 64)
        columns = {
            "doc_id": first_id + indices,
            "text_hash": indices,
            "first": 0 * indices,
            "sizes": map(len, codes),
        }
        columns |= {
            "codes": (doc_codes.tobytes() for doc_codes in codes),
            "demands": [demands] * len(codes),
        }
        return seeds.Chunk(
            pa.record_batch({name: [list(values)] for name, values in columns.items()})
        )

    query_codes, source_codes = np.random.default_rng(1).integers(
        0, 1 << 32, (2, 1 << 15, 128), np.uint32
    )
    duplicate_indices = [0, 4095, 4096, 20_000, len(query_codes) - 1]
    query_codes[duplicate_indices] = source_codes[duplicate_indices[::-1]]
    query_block = make_block(query_codes, 100_000)
    source_block = make_block(source_codes, 0)
    tracemalloc.start()
    try:
        pairs = pa.Table.from_batches(
            leftovers.PrefixFilter(50, 0.8, 4, 7).paired(query_block, source_block)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert pairs["doc_id"].to_pylist() == [100_000 + n for n in duplicate_indices]
    assert pairs["source_id"].to_pylist() == duplicate_indices[::-1]
    assert peak_bytes < 2 * (query_codes.nbytes + source_codes.nbytes)


def test_fully_removes_duplicate_made_of_one_repeated_line(spark):
    lines = [
        (repeats, generate_text(30, f"line {repeats}"))
        for repeats in range(3, 10)
        for _ in range(2)
    ]
    texts = [
        line + "".join(f" mark{n}x{m} {line}" for m in range(repeats))
        for n, (repeats, line) in enumerate(lines)
    ]
    results = records(
        remove_repeated_passages(make_documents_df(spark, enumerate(texts))).orderBy(
            "doc_id"
        )
    )
    assert [doc["text"] for doc in results] == [
        "" if n % 2 else text for n, text in enumerate(texts)
    ]


def test_smallest_id_is_the_source_across_full_int64_range(spark):
    id_pairs = [(-(2**63), 0), (-1, 1), (2**63 - 2, 2**63 - 1)]
    texts = [
        (doc_id, f"{generate_text(7, doc_id)} {generate_text(60, pair)}")
        for pair in id_pairs
        for doc_id in pair
    ]
    result_df = remove_repeated_passages(make_documents_df(spark, texts)).selectExpr(
        "doc_id", "inline(passages)"
    )
    assert_same_rows(
        result_df.select("source_id", "doc_id", "source_word"),
        [(*pair, 7) for pair in id_pairs],
    )


def test_handles_edge_case_rows(spark):
    suffix = " ".join(generate_text(60_000, "long").split()[-60:])
    docs_df = make_documents_df(
        spark,
        [
            *make_edge_case_rows(),
            (None, suffix),
            (9999, suffix),
            (9999, suffix),
            (9999, PASSAGE),
        ],
    )
    expected = [
        *(row[:2] for row in make_edge_case_rows()),
        (None, suffix),
        (9999, ""),
        (9999, ""),
        (9999, PASSAGE),
    ]
    assert_same_rows(
        remove_repeated_passages(with_conflicting_columns(docs_df)).select(
            "doc_id", "text"
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeated_passages(make_documents_df(spark, []))) == []


def test_replaces_invalid_utf8(spark):
    result_df = remove_repeated_passages(
        with_invalid_utf8(make_documents_df(spark, [(1, PASSAGE), (2, PASSAGE)]))
    )
    assert_same_rows(
        result_df.select("doc_id", "text"), [(1, f"\ufffd {PASSAGE}"), (2, "\ufffd ")]
    )
