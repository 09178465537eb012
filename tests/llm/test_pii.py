import hashlib
import random
import re
from collections import Counter
from itertools import combinations, pairwise, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_invalid_utf8,
    with_conflicting_columns,
)
from tests.support import records, rows, read_input_rows
from touchline.llm import jobs, pii, tagger
from touchline.llm.pii_patterns import find_pattern_spans
from touchline.operators.combine import create_small_dataframe

# All addresses, numbers and names in this module are synthetic test data.
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_@.-+ (1é",
    "@b.c",
    "1.2.3.",
    "256",
    "0255",
    "4111 1111 1111 1111",
    "+49 30 ",
    "5550123",
]


def find_reference_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.findall("[0-9]", match[0])
            luhn_sum = sum(
                int(c)
                for pos, digit in enumerate(digits[::-1])
                for c in str(int(digit) * (1 + pos % 2))
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 16 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def annotated(seed, lead=None):
    """Return a text containing one synthetic PII value, and its span. No regex pattern covers the 'member' kind."""
    rng = random.Random(seed)
    kind, value = [
        (
            "email",
            f"{generate_text(1, seed)}.{rng.randint(1, 99)}@{generate_text(1, -seed)}.example",
        ),
        ("phone", f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"),
        ("member", f"#{rng.choice('ABCDE')}/{rng.randint(10**5, 10**7)}"),
    ][seed % 3]
    prefix = generate_text(200, seed)[: lead or rng.randint(0, 600)] + " "
    return f"{prefix}{value} {generate_text(rng.randint(0, 60), -seed)}", [
        (kind, len(prefix), len(prefix) + len(value))
    ]


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        *map(annotated, range(400)),
        (None, None),
        ("", []),
        ("no spans", [None, (None, 1, 2)]),
    ]
    return pii.fit_span_model(
        create_small_dataframe(
            spark, training_rows, f"text string, marked {pii.SPANS_SCHEMA}"
        ),
        labels="marked",
    )


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_patterns_match_reference_regexes(text):
    assert list(find_pattern_spans(text)) == list(find_reference_spans(text))


def test_patterns_run_in_linear_time_on_long_digit_runs():
    assert list(find_pattern_spans(f"@ {'7' * 300_000} {'0' * 9000}.1.1.1")) == [
        ("ip", 300_003, 309_009)
    ]


def path_scores(weights, codes):
    emissions = tagger.compute_emissions(weights, codes)
    transitions = weights["transitions"]
    paths = np.array(list(product(range(len(transitions)), repeat=len(codes))))
    scores = (
        emissions[np.arange(len(codes)), paths].sum(axis=1)
        + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)[:, None]
    )
    return paths, scores


def make_small_network(seed, num_sequences):
    rng = np.random.default_rng(seed)
    initial_weights = tagger.init_weights(4, 3, rng, width=2, hidden=3)
    weights = {
        name: rng.normal(0, 1, values.shape) for name, values in initial_weights.items()
    }
    return (
        weights,
        rng.integers(0, 4, (5, num_sequences)),
        rng.integers(0, 3, (5, num_sequences)),
    )


def test_gradients_match_finite_differences_of_brute_force_likelihood():
    weights, codes, tags = make_small_network(0, 2)

    def loss(name, step):
        paths, scores = path_scores({**weights, name: weights[name] + step}, codes)
        return (
            np.log(np.exp(scores).sum(axis=0)).sum()
            - scores[(paths[:, :, None] == tags).all(axis=1)].sum()
        )

    for name, gradient in tagger.compute_gradients(weights, codes, tags).items():
        steps = np.eye(gradient.size).reshape(-1, *gradient.shape) * 1e-5
        assert gradient.ravel() == pytest.approx(
            [(loss(name, s) - loss(name, -s)) / 2e-5 for s in steps], abs=1e-5
        )


@pytest.mark.parametrize("seed", range(8))
def test_viterbi_decoding_finds_highest_scoring_path(seed):
    weights, codes, _ = make_small_network(seed, 50)
    weights["bias"][0] += seed
    paths, scores = path_scores(weights, codes)
    emissions = tagger.compute_emissions(weights, codes)
    best_paths = paths[scores.argmax(axis=0)].T
    assert (
        tagger.viterbi_decode(emissions, weights["transitions"]) == best_paths
    ).all()
    assert (
        tagger.is_all_outside(emissions, weights["transitions"])
        == ~best_paths.any(axis=0)
    ).all()


def test_predicts_exact_spans_on_held_out_data(model):
    texts, expected = zip(*map(annotated, range(1000, 1300)))
    assert (
        sum(
            predicted == spans
            for predicted, spans in zip(model.spans(list(texts), 0.9), expected)
        )
        >= 285
    )


def test_spans_crossing_window_boundary_are_not_split(model):
    texts, expected = zip(*(annotated(1000, lead) for lead in range(200, 270)))
    assert model.spans(list(texts), 0.9) == list(expected)


def test_merges_window_spans_and_resolves_overlapping_kinds_by_score():
    window_spans = [
        ("ip", 0, 8, 8),
        ("ip", 5, 12, 7),
        ("card", 10, 26, 16),
        ("ip", 20, 30, 10),
    ]
    window_spans += [("ip", 40, 50, 5), ("ip", 60, 62, 2)]
    assert pii.merge_window_spans(window_spans, 0.9) == [
        ("ip", 0, 12),
        ("ip", 20, 30),
        ("ip", 60, 62),
    ]
    assert pii.merge_window_spans(
        [("ip", 1, 5, 4), ("phone", 0, 4, 4), ("card", 0, 4, 4)], 0.9
    ) == [("card", 0, 4)]


@given(
    st.lists(
        st.tuples(
            st.integers(0, 20), st.integers(1, 9), st.sampled_from([0.5, 0.9375, 1])
        ),
        max_size=7,
    )
)
def test_merged_spans_score_matches_best_non_overlapping_subset(candidates):
    scores = {
        (f"kind{n}", start, start + size): size * probability
        for n, (start, size, probability) in enumerate(candidates)
    }
    confident_spans = sorted(
        (span for span in scores if scores[span] >= 0.9 * (span[2] - span[1])),
        key=lambda span: span[1],
    )
    subsets = (
        subset
        for size in range(len(confident_spans) + 1)
        for subset in combinations(confident_spans, size)
    )
    non_overlapping_scores = {
        subset: sum(map(scores.get, subset))
        for subset in subsets
        if all(a[2] <= b[1] for a, b in pairwise(subset))
    }
    selected = pii.merge_window_spans(
        [(*span, score) for span, score in scores.items()], 0.9
    )
    assert non_overlapping_scores[tuple(selected)] == max(
        non_overlapping_scores.values()
    )


def test_detects_short_values_and_names_distinguished_only_by_capitalization(spark):
    def make_example(seed):
        kind, value = (
            ("name", generate_text(2, seed).title())
            if seed % 3
            else ("pin", f"#{100 + seed % 900}")
        )
        prefix = generate_text(5 + seed % 20, (seed, "before")) + " "
        return f"{prefix}{value} {generate_text(12, (seed, 'after'))}", [
            (kind, len(prefix), len(prefix) + len(value))
        ]

    model = pii.fit_span_model(
        create_small_dataframe(
            spark, map(make_example, range(900)), f"text string, own {pii.SPANS_SCHEMA}"
        ),
        "own",
    )
    texts, expected = zip(*map(make_example, range(1000, 1300)))
    correct_by_kind = Counter(
        spans[0][0]
        for predicted, spans in zip(model.spans(list(texts), 0.9), expected)
        if predicted == spans
    )
    assert correct_by_kind["name"] >= 180 and correct_by_kind["pin"] >= 90


def test_tagger_supplements_patterns_and_ignores_non_pii_numbers(spark, model):
    def make_text(first, second):
        return f"😀 {generate_text(50_000, 1)} {first} kari 2024-03-01 tomu 1250 sen {second} lapo"

    docs_df = make_documents_df(spark, [(1, make_text("10.0.0.7", "(202) 555-0143"))])
    [result] = records(pii.detect_pii(docs_df, model))
    assert [span["kind"] for span in result["base_spans"]] == ["ip"]
    assert result["masked"] == make_text("[IP]", "[PHONE]")


@pytest.mark.parametrize(
    ("kind", "value", "stands"),
    [
        ("card", "378282246310005", True),
        ("card", "4111111111111112", False),
        ("ip", "10.0.0.999", False),
        ("phone", "202-555-0143", True),
        ("member", "12345678", True),
    ],
)
def test_partially_tagged_number_is_expanded_and_validated(kind, value, stands):
    spans = pii.filter_tagged_spans(f"ka {value} ri", [(kind, 4, 2 + len(value))], [])
    assert list(spans) == ([(kind, 3, 3 + len(value))] if stands else [])


def test_multiple_tags_in_one_long_number_yield_single_span():
    tagged_spans = [("member", start, start + 10) for start in range(5, 299_000, 20)]
    assert list(pii.filter_tagged_spans("7" * 300_000, tagged_spans, [])) == [
        ("member", 0, 300_000)
    ]


def test_edge_case_rows_have_no_spans(spark, model):
    result_df = pii.detect_pii(
        with_conflicting_columns(make_documents_df(spark, make_edge_case_rows())), model
    )
    expected = [(row[0], [], None, "theirs") for row in make_edge_case_rows()]
    assert rows(result_df.select("doc_id", "spans", "masked", "row")) == expected


def test_fit_handles_edge_case_rows_and_does_not_use_other_columns_as_labels(spark):
    assert (
        pii.fit_span_model(
            with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
        ).kinds
        == []
    )


def test_fit_and_masking_handle_invalid_utf8(spark):
    docs_df = with_invalid_utf8(make_documents_df(spark, [(1, "ka@ri.example")]))
    result_df = pii.detect_pii(docs_df, pii.fit_span_model(docs_df, steps=1))
    assert rows(result_df.select("masked")) == [("\ufffd [EMAIL]",)]


def test_falls_back_to_patterns_without_training_labels(spark):
    model = pii.fit_span_model(make_documents_df(spark, []))
    assert rows(pii.detect_pii(make_documents_df(spark, []), model)) == []
    result_df = pii.detect_pii(make_documents_df(spark, [(1, "a@1.2.3.4!")]), model)
    assert rows(result_df.select("masked")) == [("[EMAIL]!",)]


def test_sample_report_includes_base_spans_and_has_no_spans_for_clean_documents(
    spark, medium
):
    texts = {doc["doc_id"]: doc["text"] for doc in read_input_rows(medium, "documents")}
    for doc in records(jobs.personal_data(spark, medium)):
        base_spans = [
            ":".join(map(str, span))
            for span in find_reference_spans(texts[doc["doc_id"]])
        ]
        assert (
            doc["base_sha256"]
            == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert sum(doc[f"n_{kind}"] for kind in REFERENCE_PATTERNS) == len(base_spans)
        assert set(base_spans) <= set(doc["spans"].split(","))
        assert base_spans or not doc["spans"]
