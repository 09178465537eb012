"""PII detection and masking with a character-level BiLSTM-CRF.

The tagger is trained on labelled spans from annotators or from the regex patterns. Each text is split into
overlapping windows, each window is decoded, and the per-window spans are then merged across the whole text.
"""

import re
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, xxhash64

from touchline.llm import tagger
from touchline.llm.frames import annotate_documents, flat_map_rows, sample_per_group
from touchline.llm.pii_patterns import (
    PII_KINDS,
    Span,
    fails_validation,
    find_pattern_spans,
)
from touchline.llm.text import encode

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
VOCAB_SIZE = 132
WINDOW, OVERLAP, WINDOWS_AT_ONCE = 256, 24, 768
EXAMPLE_CHARS = 64
EXAMPLE_CONTEXT = 48
EXAMPLES_PER_STEP = 48

_PAD_TOKEN = ord("\n")
_DIGIT_OR_SYMBOL_RE = re.compile(r"[0-9!-+/:-@\[-`{-~-]")

# Alternative formats for each kind, as (pattern, replacement) pairs. Training on them improves the tagger's recall.
_AUGMENTATION_RULES = {
    "email": (
        (r"@", "[at]"),
        (r"@", " (at) "),
        (r"\.?[0-9]+", ""),
        (r"(?<=@)[^.]+\.(?=.*\.)", ""),
    ),
    "card": ((r"([0-9]{4})(?=[0-9])", r"\1 "), (r"([0-9]{4})(?=[0-9])", r"\1-")),
    "phone": (
        (r"^\+[0-9]+ (?=\()", ""),
        (r"^\+[0-9]+ \(([0-9]+)\) ", r"\1-"),
        (r"[()]", ""),
    ),
}
# Negative examples: formats of counts, years, dates, times, versions and amounts that the tagger should not flag.
_NON_PII_TEMPLATES = """0 00 000 0000 00000 0000000 (0000) 0000-0000 0000-00-00 00.00.0000 00/00/0000 00:00
    0.0 0.00.0 0,000.00""".split()


@dataclass(frozen=True)
class SpanModel:
    """A trained BIO tagger. Tags ``2k + 1`` and ``2k + 2`` are the begin and inside tags for ``kinds[k]``.

    If a kind's training examples contain digits or symbols, a predicted span must contain one of them (``signs``).
    Otherwise, over billions of ordinary words, a small network would always mistake a few for the end of an address.
    """

    kinds: list[str]
    signs: dict[str, set[int]]
    weights: tagger.Weights

    def spans(self, texts: list[str], min_confidence: float) -> list[list[Span]]:
        """Predict non-overlapping spans for each text."""
        codes, offsets = encode(texts, _encode_character)
        starts = [
            np.arange(0, max(len(text) - OVERLAP, 1), WINDOW - OVERLAP)
            for text in texts
        ]
        text_indices = np.repeat(np.arange(len(texts)), list(map(len, starts)))
        starts = np.concatenate(starts)
        window_spans = [[] for _ in texts]
        for batch in np.array_split(
            np.arange(len(starts)), -(-len(starts) // WINDOWS_AT_ONCE)
        ):
            text_idx = text_indices[batch]
            window_start = starts[batch]
            # Windows that run past the end of a text are padded with the newline that follows it.
            positions = np.minimum(
                offsets[text_idx] + window_start + np.arange(WINDOW)[:, None],
                offsets[text_idx + 1] - 1,
            )
            for window, kind, start, probs in self._decode(codes.take(positions)):
                start += int(window_start[window])
                if len(probs := probs[: max(len(texts[text_idx[window]]) - start, 0)]):
                    window_spans[text_idx[window]].append(
                        (kind, start, start + len(probs), float(probs.sum()))
                    )
        merged = (
            merge_window_spans(text_spans, min_confidence)
            for text_spans in window_spans
        )
        return [
            [span for span in spans if self._has_sign(text, *span)]
            for text, spans in zip(texts, merged)
        ]

    def _has_sign(self, text: str, kind: str, start: int, end: int) -> bool:
        return kind not in self.signs or not self.signs[kind].isdisjoint(
            map(_encode_character, text[start:end])
        )

    def _decode(self, codes: np.ndarray) -> Iterator[tuple[int, str, int, np.ndarray]]:
        """Yield each Viterbi span as (window, kind, start, per-character posterior probabilities of that kind)."""
        scores = tagger.compute_emissions(self.weights, codes)
        transitions = self.weights["transitions"]
        if not len(
            windows := np.flatnonzero(~tagger.is_all_outside(scores, transitions))
        ):
            return
        scores = scores.take(windows, axis=2)
        paths, (posteriors, _) = tagger.viterbi_decode(
            scores, transitions
        ), tagger.compute_posteriors(scores, transitions)
        for window, tags, probs in zip(windows, paths.T, posteriors.T):
            kind_ids = (tags + 1) // 2
            boundaries = np.flatnonzero(
                (np.diff(kind_ids, prepend=-1) != 0) | (tags % 2 == 1)
            ).tolist()
            for start, end in zip(boundaries, [*boundaries[1:], len(tags)]):
                if kind_id := kind_ids[start]:
                    begin_probs, inside_probs = probs[
                        2 * kind_id - 1 : 2 * kind_id + 1, start:end
                    ]
                    yield window, self.kinds[
                        kind_id - 1
                    ], start, begin_probs + inside_probs


def merge_window_spans(
    window_spans: Iterable[tuple[str, int, int, float]], min_confidence: float
) -> list[Span]:
    """Merge per-window (kind, start, end, summed probability) tuples into non-overlapping spans.

    Overlapping spans of the same kind are merged, which also rejoins spans split at a window boundary. Spans below
    ``min_confidence`` are dropped. Overlaps between kinds are resolved by weighted interval scheduling, maximising the
    expected number of characters. Ties are broken by earliest end, then earliest start, then kind name.
    """
    merged = []
    for kind, start, end, prob in sorted(window_spans):
        if merged and merged[-1][2] == kind and start < merged[-1][0]:
            prev_end, prev_start, _, prob_sum, n_chars = merged.pop()
            merged.append(
                (
                    max(end, prev_end),
                    prev_start,
                    kind,
                    prob_sum + prob,
                    n_chars + end - start,
                )
            )
        else:
            merged.append((end, start, kind, prob, end - start))
    candidates = sorted(s for s in merged if s[3] / s[4] >= min_confidence)
    ends = [span[0] for span in candidates]
    best = [0.0]
    for end, start, _, prob_sum, n_chars in candidates:
        best.append(
            max(
                best[-1],
                best[bisect_right(ends, start)] + (end - start) * prob_sum / n_chars,
            )
        )
    selected, i = [], len(candidates)
    while i:
        end, start, kind, *_ = candidates[i - 1]
        if best[i] > best[i - 1]:
            selected.append((kind, start, end))
            i = bisect_right(ends, start)
        else:
            i -= 1
    return selected[::-1]


def fit_span_model(
    docs: DataFrame,
    labels: str | None = None,
    max_examples: int = 500,
    steps: int = 300,
    seed: int = 0,
) -> SpanModel:
    """Train a tagger on ``text`` and the (``kind``, ``start``, ``end``) spans in the column named by ``labels``.

    Without ``labels``, regex matches are used as labels. Training uses a hash-based stratified sample of the whole
    input, with at most ``max_examples`` excerpts per stratum: each span kind, unlabelled digits, unlabelled symbols,
    and arbitrary text. If there are no labelled spans, the model predicts none. Null and empty texts, null spans and
    other columns are ignored, and duplicate excerpts count once.
    """

    def to_excerpts(text: str, spans: list[dict] | None = None) -> Iterator[tuple]:
        labelled_spans = (
            (s["kind"], s["start"], s["end"])
            for s in spans or ()
            if s and None not in s.values()
        )
        return _extract_excerpts(
            text, labelled_spans if labels else find_pattern_spans(text)
        )

    labelled = docs.filter("text <> ''").select(
        ["text", col(labels).alias("spans")] if labels else "text"
    )
    excerpts = flat_map_rows(
        labelled, to_excerpts, f"stratum string, text string, spans {SPANS_SCHEMA}"
    )
    sample = sorted(
        sample_per_group(
            excerpts.withColumn("hash", xxhash64("text")), "stratum", max_examples
        ).collect()
    )
    kinds = sorted({span.kind for row in sample for span in row.spans})
    rng = np.random.default_rng(seed)
    weights = tagger.init_weights(VOCAB_SIZE, 2 * len(kinds) + 1, rng)
    tagger.train(
        weights, _generate_training_batches(sample, kinds, rng), steps if kinds else 0
    )
    return SpanModel(
        kinds,
        {
            kind: symbols
            for kind in kinds
            if (symbols := _collect_required_symbols(sample, kind))
        },
        weights,
    )


def detect_pii(
    docs: DataFrame, model: SpanModel, min_confidence: float = 0.9
) -> DataFrame:
    """Add ``base_spans`` (regex matches), ``spans`` (all detections) and ``masked`` (null if nothing is detected).

    The tagger scans the full text, and its spans are filtered by :func:`filter_tagged_spans`. Offsets are zero-based
    code points with an exclusive end, and spans are sorted by kind, then start. Null and empty texts have no spans.
    All rows are preserved, including duplicates, and existing columns with these three names are overwritten. Invalid
    UTF-8 bytes are decoded as U+FFFD.
    """
    kind_order = [*PII_KINDS, *model.kinds]

    def detect_batch(texts: list[str]) -> Iterator[tuple]:
        for text, tagged_spans in zip(texts, model.spans(texts, min_confidence)):
            base_spans = list(find_pattern_spans(text))
            spans = sorted(
                [*base_spans, *filter_tagged_spans(text, tagged_spans, base_spans)],
                key=lambda span: (kind_order.index(span[0]), span[1]),
            )
            yield base_spans, spans, _mask_spans(text, spans) if spans else None

    return annotate_documents(
        docs,
        detect_batch,
        f"base_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}, masked string",
    )


def filter_tagged_spans(
    text: str, tagged_spans: list[Span], base_spans: list[Span]
) -> Iterator[Span]:
    """Yield the tagged spans that neither overlap a base span nor fail validation for their kind.

    A span that starts or ends inside a number is first extended to cover it, so that no number is partially masked.
    """
    covered = np.zeros(len(text), bool)
    for _, start, end in base_spans:
        covered[start:end] = True
    for kind, start, end in tagged_spans:
        if covered[start:end].any():
            continue
        while (
            start and not covered[start - 1] and text[start - 1 : start + 1].isdigit()
        ):
            start -= 1
        while (
            end < len(text) and not covered[end] and text[end - 1 : end + 1].isdigit()
        ):
            end += 1
        covered[start:end] = True
        if not fails_validation(kind, text[start:end]):
            yield kind, start, end


def _mask_spans(text: str, spans: list[Span]) -> str:
    """Replace each span with a ``[KIND]`` placeholder. Overlapping spans share the first span's placeholder."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _encode_character(character: str) -> int:
    """Map a character to its token ID.

    All digits share one ID. Other non-ASCII characters map to a class: uppercase, other letter, whitespace or symbol.
    """
    if character.isdigit():
        return ord("0")
    if character.isascii():
        return ord(character)
    return (
        131
        if character.isupper()
        else 128 if character.isalpha() else 129 if character.isspace() else 130
    )


def _extract_excerpts(
    text: str, labels: Iterable[Span]
) -> Iterator[tuple[str, str, list[Span]]]:
    """Yield excerpts around each span, a hash-selected position, and the next digit or symbol if it is unlabelled."""
    spans = sorted((end, start, kind) for kind, start, end in labels)
    ends = [end for end, _, _ in spans]
    position = zlib.crc32(text.encode()) % len(text)
    anchors = [(f"kind {kind}", start, end) for end, start, kind in spans] + [
        ("any", position, position)
    ]
    if (match := _DIGIT_OR_SYMBOL_RE.search(text, position)) and not any(
        start <= match.start() < end for end, start, _ in spans
    ):
        anchors.append(("digit" if match[0].isdigit() else "symbol", *match.span()))
    for stratum, anchor_start, anchor_end in anchors:
        low, high = max(anchor_start - EXAMPLE_CONTEXT, 0), min(
            min(anchor_end, anchor_start + WINDOW) + EXAMPLE_CONTEXT, len(text)
        )
        candidates = spans[
            (first_idx := bisect_right(ends, low)) : first_idx + high - low
        ]
        excerpt_spans = [
            (kind, max(start, low) - low, min(end, high) - low)
            for end, start, kind in candidates
            if start < high
        ]
        yield stratum, text[low:high], excerpt_spans


def _collect_required_symbols(sample: list[Row], kind: str) -> set[int]:
    """Return the token IDs of the digits and symbols in a kind's spans, including their augmented variants.

    The set is empty if more than 10% of the spans contain no digit or symbol.
    """
    span_texts = [
        row.text[span.start : span.end]
        for row in sample
        for span in row.spans
        if span.kind == kind
    ]
    if (
        sum(not _DIGIT_OR_SYMBOL_RE.search(span_text) for span_text in span_texts)
        > len(span_texts) / 10
    ):
        return set()
    span_texts += [
        re.sub(*rule, span_text)
        for rule in _AUGMENTATION_RULES.get(kind, ())
        for span_text in span_texts
    ]
    return set(map(_encode_character, _DIGIT_OR_SYMBOL_RE.findall("".join(span_texts))))


def _generate_training_batches(
    sample: list[Row], kinds: list[str], rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield batches of token IDs and tags indefinitely, sampling strata round-robin so rare kinds are learned too."""
    strata = {}
    for row in sample:
        strata.setdefault(row.stratum, []).append(row)
    strata = list(strata.values())
    for offset in count(0, EXAMPLES_PER_STEP):
        batch_strata = (
            strata[i % len(strata)] for i in range(offset, offset + EXAMPLES_PER_STEP)
        )
        yield np.stack(
            [
                _build_training_example(rows[rng.integers(len(rows))], kinds, rng)
                for rows in batch_strata
            ],
            axis=2,
        )


def _build_training_example(
    row: Row, kinds: list[str], rng: np.random.Generator
) -> np.ndarray:
    """Return token IDs and tags for a random crop of an excerpt, randomly reformatting spans or adding non-PII numbers."""
    text, tags, cursor = "", [], 0
    for kind, start, end in sorted(row.spans, key=lambda span: span.start):
        if cursor <= start < end:
            span_text = row.text[start:end]
            rules = _AUGMENTATION_RULES.get(kind, ())
            if rules and rng.random() < 0.5:
                span_text = (
                    re.sub(*rules[rng.integers(len(rules))], span_text) or span_text
                )
            begin_tag = 2 * kinds.index(kind) + 1
            text += row.text[cursor:start] + span_text
            tags += (
                [0] * (start - cursor)
                + [begin_tag]
                + [begin_tag + 1] * (len(span_text) - 1)
            )
            cursor = end
    text += row.text[cursor:]
    if not tags and rng.random() < 0.5:
        insert_at = text.find(" ", rng.integers(len(text) + 1)) + 1
        text = f"{text[:insert_at]}{_NON_PII_TEMPLATES[rng.integers(len(_NON_PII_TEMPLATES))]} {text[insert_at:]}"
    crop_start = rng.integers(max(len(text) + 8 - EXAMPLE_CHARS, 0) + 1)
    text, tags = (
        text[crop_start : crop_start + EXAMPLE_CHARS],
        tags[crop_start : crop_start + EXAMPLE_CHARS],
    )
    example = np.array([[_PAD_TOKEN], [0]]).repeat(EXAMPLE_CHARS, axis=1)
    example[0, : len(text)], example[1, : len(tags)] = [
        _encode_character(character) for character in text
    ], tags
    return example
