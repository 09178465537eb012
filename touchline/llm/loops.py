"""Candidate pruning for repetitive texts, which repeat single words or whole lines many times.

Two texts that repeat the same word share many words and bigrams, so overlap counts prune few candidates. Instead, each
text is run-length encoded into a small number of single-word runs, and a match pairs a run in the text with a run of
the same word in the source. A passage starts and ends with a shared word, so it either spans from one match to another
or lies within a single match.

A text that repeats a line has many runs but few distinct windows, so its windows are compared with the source directly.
"""

import math
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np

from touchline.llm.chaining import Anchor, k_mers, find_anchors
from touchline.llm.seeds import (
    ROWS_PER_STEP,
    Chunk,
    MembershipFilter,
    cluster_matches,
    is_group_start,
    build_membership_filter,
    mixed,
    expand_ranges,
    steps,
)

# For clusters with more matches than this, alignment is cheaper than testing every pair of endpoints.
_MAX_MATCHES_TRIED = 48
# Aligning along one shared run costs about as much as comparing a window with this many source words.
_RUN_COST = 2000
_MAX_RUNS_CHECKED = 16
_EPSILON = 1e-6
# Row indices of the text and source positions in a match array. Each is followed by a row of run lengths.
_TEXT, _SOURCE = 1, 3


class _Runs(NamedTuple):
    """Run-length encoding of selected texts in a chunk, ordered by position."""

    owners: np.ndarray
    keys: np.ndarray
    places: np.ndarray
    sizes: np.ndarray


def may_share_passage(
    texts: Chunk,
    sources: Chunk,
    text_idx: np.ndarray,
    source_idx: np.ndarray,
    min_words: int,
    min_identity: float,
) -> np.ndarray:
    """Return a mask over the (``text_idx``, ``source_idx``) candidates that is false only if they share no passage.

    Candidates whose text has little repetition, or that have too many runs, are not checked and remain true.
    """
    is_candidate = np.ones(len(text_idx), bool)
    if min_identity <= 0:
        return is_candidate
    repeat_positions = np.flatnonzero(texts.codes[1:] == texts.codes[:-1])
    starts = texts.starts[text_idx]
    sizes = texts.sizes[text_idx]
    n_runs = (
        sizes
        - np.searchsorted(repeat_positions, starts + sizes - 1)
        + np.searchsorted(repeat_positions, starts)
    )
    repetitive_idx = np.flatnonzero(2 * n_runs <= sizes)
    # An edit changes up to two bigrams. Bigrams match by chance far less often than words, so filter on them first.
    min_intact_bigrams = min_words * (2 * min_identity - 1) - 1 - _EPSILON
    for batch_idx, matches in (
        _iter_match_batches(
            texts, sources, text_idx[repetitive_idx], source_idx[repetitive_idx], 2
        )
        if min_intact_bigrams > 0
        else ()
    ):
        is_candidate[repetitive_idx[batch_idx]] = False
        is_candidate[
            repetitive_idx[
                _find_dense_candidates(
                    matches,
                    min_intact_bigrams,
                    math.ceil(2 * min_words * (2 - min_identity)),
                )
            ]
        ] = True
    repetitive_idx = repetitive_idx[is_candidate[repetitive_idx]]
    for batch_idx, matches in _iter_match_batches(
        texts, sources, text_idx[repetitive_idx], source_idx[repetitive_idx], 1
    ):
        is_candidate[repetitive_idx[batch_idx]] = False
        is_candidate[
            repetitive_idx[_find_feasible_candidates(matches, min_words, min_identity)]
        ] = True
    return is_candidate


def find_runs_to_align(
    words: list[int], source: list[int], k: int, size_by_edits: dict[int, int]
) -> list[Anchor]:
    """Return the shared runs, or an empty list if they provably contain no passage.

    ``size_by_edits`` maps each edit count to its passage length. When both texts repeat a line, every occurrence
    matches every other, so repetitive texts are checked before their runs are enumerated.
    """
    if 2 * len(set(words)) <= len(words):
        text_counts, source_counts = (
            Counter(k_mer for k_mer, _ in groupby(k_mers(text, k)))
            for text in (words, source)
        )
        n_runs = sum(
            (text_counts[k_mer] - 1) * (source_counts[k_mer] - 1)
            for k_mer in text_counts.keys() & source_counts.keys()
        )
        if not _may_have_matching_window(words, source, size_by_edits, n_runs):
            return []
    runs = find_anchors(words, source, k)
    return (
        runs
        if _may_have_matching_window(words, source, size_by_edits, len(runs))
        else []
    )


def _may_have_matching_window(
    words: list[int], source: list[int], size_by_edits: dict[int, int], n_runs: int
) -> bool:
    """Return False only if no window of ``words`` fuzzy-matches the source. Skips the check if alignment is cheaper."""
    min_size = min(size_by_edits.values())
    max_size = max(size_by_edits.values())
    if n_runs < _MAX_RUNS_CHECKED or len(words) < min_size:
        return True
    windows = np.lib.stride_tricks.sliding_window_view(
        np.array(words + [-1] * (max_size - min_size)), max_size
    )
    start_by_window = {}
    for start, window in enumerate(windows):
        start_by_window[window.tobytes()] = start
        if len(start_by_window) * len(source) > n_runs * _RUN_COST:
            return True
    starts = np.array(list(start_by_window.values()))
    batches = steps(np.full(len(starts), len(source)))
    return any(
        _has_matching_window(np.array(source), windows[starts[batch]], size_by_edits)
        for batch in batches
    )


def _has_matching_window(
    source: np.ndarray, windows: np.ndarray, size_by_edits: dict[int, int]
) -> bool:
    """Check whether any window prefix is within its allowed edit distance of a substring of the source."""
    positions = np.arange(len(source) + 1, dtype=np.int32)
    edits_by_size = {size: edits for edits, size in size_by_edits.items()}
    distances = np.zeros((len(windows), len(positions)), np.int32)
    for i in range(windows.shape[1]):
        next_distances = distances + 1
        np.minimum(
            next_distances[:, 1:],
            distances[:, :-1] + (windows[:, i, None] != source),
            out=next_distances[:, 1:],
        )
        distances = (
            np.minimum.accumulate(next_distances - positions, axis=1) + positions
        )
        min_distances = distances.min(axis=1)
        is_active = (min_distances <= max(size_by_edits)) & (windows[:, i] >= 0)
        if (min_distances[is_active] <= edits_by_size.get(i + 1, -1)).any():
            return True
        windows = windows[is_active]
        distances = distances[is_active]
    return False


def _runs(
    chunk: Chunk,
    text_idx: np.ndarray,
    ngram_size: int,
    key_filter: MembershipFilter | None = None,
) -> _Runs:
    """Run-length encode the n-grams of the selected texts. A text's last n-gram may extend past its end."""
    text_idx, parts = np.flatnonzero(np.bincount(text_idx)), []
    for batch_idx in (text_idx[step] for step in steps(chunk.sizes[text_idx])):
        local_idx, positions = expand_ranges(
            chunk.starts[batch_idx], chunk.sizes[batch_idx]
        )
        keys = mixed(
            *(
                chunk.codes.take(positions + offset, mode="clip")
                for offset in range(ngram_size)
            )
        )
        run_starts = np.flatnonzero(is_group_start(local_idx, keys))
        selection = key_filter(keys[run_starts]) if key_filter else slice(None)
        run_starts, sizes = (
            run_starts[selection],
            np.diff(run_starts, append=len(positions))[selection],
        )
        parts.append(
            (
                batch_idx[local_idx[run_starts]],
                keys[run_starts],
                positions[run_starts],
                sizes,
            )
        )
    return _Runs(*map(np.concatenate, zip(*parts)))


def _iter_match_batches(
    texts: Chunk,
    sources: Chunk,
    text_idx: np.ndarray,
    source_idx: np.ndarray,
    ngram_size: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of candidate indices with all their matches.

    Each match is a column holding the candidate index, then the position and length of the text and source runs.
    """
    if not len(text_idx):
        return
    text_runs = _runs(texts, text_idx, ngram_size)
    source_runs = _runs(
        sources, source_idx, ngram_size, build_membership_filter(text_runs.keys)
    )
    source_keys = mixed(source_runs.keys, source_runs.owners)
    order = np.argsort(source_keys)
    source_keys, is_in_source = source_keys[order], build_membership_filter(source_keys)
    run_counts = np.bincount(text_runs.owners)
    run_offsets, run_counts = (np.cumsum(run_counts) - run_counts)[
        text_idx
    ], run_counts[text_idx]
    max_matches = (
        run_counts
        * np.bincount(source_runs.owners, minlength=len(sources.sizes))[source_idx]
    )
    eligible_idx = np.flatnonzero(max_matches <= ROWS_PER_STEP)
    for batch_idx in (
        eligible_idx[step] for step in steps((max_matches + run_counts)[eligible_idx])
    ):
        local_idx, text_run_idx = expand_ranges(
            run_offsets[batch_idx], run_counts[batch_idx]
        )
        keys = mixed(text_runs.keys[text_run_idx], source_idx[batch_idx][local_idx])
        probe_idx = np.flatnonzero(is_in_source(keys))
        low, high = (
            np.searchsorted(source_keys, keys[probe_idx], side)
            for side in ("left", "right")
        )
        matched_idx, sorted_idx = expand_ranges(low, high - low)
        text_run_idx = text_run_idx[probe_idx[matched_idx]]
        source_run_idx = order[sorted_idx]
        run_fields = (
            text_runs.places[text_run_idx],
            text_runs.sizes[text_run_idx],
            source_runs.places[source_run_idx],
            source_runs.sizes[source_run_idx],
        )
        yield batch_idx, np.array(
            [batch_idx[local_idx[probe_idx[matched_idx]]], *run_fields]
        )


def _find_dense_candidates(
    matches: np.ndarray, min_matched: float, lookahead: int
) -> np.ndarray:
    """Return candidates with ``min_matched`` matching positions in a source run and the next ``lookahead`` words."""
    keys = matches[0] << 32 | matches[_SOURCE]
    order = np.argsort(keys)
    keys = keys[order]
    text_sizes = matches[_TEXT + 1, order]
    source_sizes = matches[_SOURCE + 1, order]
    cum_matched = np.r_[0, np.cumsum(np.minimum(text_sizes, source_sizes))]
    return (
        keys[
            cum_matched[np.searchsorted(keys, keys + source_sizes + lookahead)]
            - cum_matched[:-1]
            >= min_matched
        ]
        >> 32
    )


def _find_feasible_candidates(
    matches: np.ndarray, min_words: int, min_identity: float
) -> np.ndarray:
    """Return the candidates whose word matches could contain a passage.

    Two parts shorter than ``min_words`` cannot offset more than ``max_gap`` unmatched words between them. Any passage
    with wider gaps therefore contains a valid passage without them, so matches only count within their cluster.
    """
    max_gap = math.ceil(2 * min_words * (1 - min_identity) / min_identity)
    cluster_ids = matches[0]
    for side in _SOURCE, _TEXT, _SOURCE:
        order, cluster_starts, coverage = cluster_matches(
            matches[side], matches[side + 1], (cluster_ids,), max_gap
        )
        has_coverage = coverage + _EPSILON >= min_words * min_identity
        cluster_sizes = np.diff(cluster_starts, append=len(order))[has_coverage]
        cluster_ids, retained_idx = expand_ranges(
            cluster_starts[has_coverage], cluster_sizes
        )
        matches = matches[:, order[retained_idx]]
    matches = matches[:, np.lexsort([matches[_SOURCE], matches[_TEXT], cluster_ids])]

    is_feasible = cluster_sizes[cluster_ids] > _MAX_MATCHES_TRIED
    starts = np.flatnonzero(~is_feasible)
    n_remaining = np.cumsum(cluster_sizes)[cluster_ids[starts]] - starts
    for step in steps(n_remaining * n_remaining):
        local_idx, last_idx = expand_ranges(starts[step], n_remaining[step])
        first_idx = starts[step][local_idx]
        is_feasible[
            first_idx[
                _may_span_passage(
                    matches[1:], first_idx, last_idx, min_words, min_identity
                )
            ]
        ] = True
    return matches[0, is_feasible]


def _may_span_passage(
    matches: np.ndarray,
    first_idx: np.ndarray,
    last_idx: np.ndarray,
    min_words: int,
    min_identity: float,
) -> np.ndarray:
    """Check whether a passage could span each (first, last) pair of matches, if all matches between counted in full.

    Matches within a cluster must be sorted by text position, then by source position.
    """
    text_positions, text_sizes, source_positions, source_sizes = matches
    span_idx, match_idx = expand_ranges(first_idx, last_idx - first_idx + 1)
    in_span = (source_positions[first_idx][span_idx] <= source_positions[match_idx]) & (
        source_positions[match_idx] <= source_positions[last_idx][span_idx]
    )
    span_idx = span_idx[in_span]
    match_idx = match_idx[in_span]
    overlaps = np.minimum(text_sizes[match_idx], source_sizes[match_idx])
    max_matched = np.bincount(span_idx, overlaps, len(first_idx))
    min_edits = 0
    for starts, ends in (source_positions, source_positions + source_sizes), (
        text_positions,
        text_positions + text_sizes,
    ):
        is_interior = (starts[first_idx][span_idx] < starts[match_idx]) & (
            starts[match_idx] < starts[last_idx][span_idx]
        )
        n_unmatched = (
            starts[last_idx]
            - ends[first_idx]
            - np.bincount(span_idx, overlaps * is_interior, len(first_idx))
        ).clip(0)
        max_matched = np.minimum(
            max_matched, ends[last_idx] - starts[first_idx] - n_unmatched
        )
        min_edits = np.maximum(min_edits, n_unmatched)
    max_length = np.minimum(
        text_positions[last_idx] + text_sizes[last_idx] - text_positions[first_idx],
        max_matched / min_identity + _EPSILON,
    )
    in_order = source_positions[first_idx] <= source_positions[last_idx]
    return (
        in_order
        & (max_length >= min_words)
        & (min_edits <= max_length * (1 - min_identity) + _EPSILON)
    )
