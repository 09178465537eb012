"""Chain exact matches between two word sequences and align the sequences along a chain.

Chaining uses sparse dynamic programming (Abouelhoda and Ohlebusch, 2005). Alignment uses greedy X-drop extension
(Zhang, Schwartz, Wagner and Miller, 2000).
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise, product, repeat
from typing import NamedTuple

import numpy as np

ANCHOR_REWARD = 192
X_DROP = 30
MAX_GAP = 24

# Long exact matches are compared in chunks of this many words.
_STRIDE = 16


class Anchor(NamedTuple):
    """An exact match of ``size`` words, starting at ``at`` in the text and ``source_at`` in the source."""

    at: int
    source_at: int
    size: int


class Alignment(NamedTuple):
    """A text range aligned to a source range with ``edits`` word-level edits. End offsets are exclusive."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def identity(self) -> float:
        """One minus the number of edits per word of the text range."""
        return 1 - self.edits / (self.end - self.start)

    def holds(self, other: "Alignment") -> bool:
        """Return whether this alignment's text range contains that of ``other``."""
        return self.start <= other.start and other.end <= self.end


def k_mers(words: list[int], k: int) -> Iterator[tuple]:
    """Return an iterator over all windows of ``k`` consecutive words."""
    return zip(*(words[offset:] for offset in range(k)))


def find_anchors(words: list[int], source: list[int], k: int) -> list[Anchor]:
    """Find the maximal exact matches of at least ``k`` words between the two sequences.

    A tandem repeat in both sequences produces matches that are shifted copies of each other. Of the longest such
    matches, only the outermost two are kept.
    """
    starts = sorted(
        (source_pos - pos, pos)
        for pos, source_pos in _find_match_starts(words, source, k)
    )
    if len(starts) < 2:
        return [
            Anchor(
                pos,
                pos + diagonal,
                _exact_match_length(words, source, pos, pos + diagonal, 1),
            )
            for diagonal, pos in starts
        ]
    # Match starts in the reversed sequences are match ends. Starts and ends alternate along a diagonal, so they pair up.
    reversed_starts = _find_match_starts(words[::-1], source[::-1], k)
    ends = sorted(
        (len(source) - source_pos - len(words) + pos, len(words) - pos)
        for pos, source_pos in reversed_starts
    )
    matches = np.array(
        sorted(
            (pos, pos + diagonal, end - pos)
            for (diagonal, pos), (_, end) in zip(starts, ends)
        )
    ).T.copy()
    sizes, anchors = matches[2].copy(), []
    while size := sizes.max():
        longest = list(map(Anchor._make, matches[:, sizes == size].T.tolist()))
        sizes[sizes == size] = 0
        interior = {
            match
            for *neighbors, match in zip(longest, longest[2:], longest[1:])
            if all(_is_shifted_match(match, neighbor) for neighbor in neighbors)
        }
        for match in (match for match in longest if match not in interior):
            anchors.append(match)
            window = slice(*matches[0].searchsorted([match.at - size, match.at + size]))
            sizes[window][_is_shifted_match(matches[:, window], match)] = 0
    return anchors


def prune_tandem_repeats(anchors: Iterable[Anchor]) -> list[Anchor]:
    """Drop redundant overlapping anchors with the same source range, as tandem repeats produce, preserving coverage."""
    pruned = []
    for anchor in sorted(anchors, key=lambda anchor: (anchor[1:], anchor.at)):
        if (
            len(pruned) > 1
            and pruned[-2][1:] == anchor[1:]
            and anchor.at <= pruned[-2].at + anchor.size
        ):
            pruned.pop()
        pruned.append(anchor)
    return pruned


def find_collinear_chains(anchors: Sequence[Anchor]) -> Iterator[list[Anchor]]:
    """Split the anchors into chains that advance in both sequences, yielding the highest-scoring chain first.

    A chain scores ``ANCHOR_REWARD`` per anchor, minus 1 for each word from one anchor to the next in either sequence.
    The penalty separates into one term per anchor, so the best predecessor is a prefix maximum in a Fenwick tree.
    """
    if len(anchors) == 1:
        yield list(anchors)
        return
    anchors = sorted(anchors, key=lambda anchor: (anchor.at, -anchor.source_at))
    source_positions = sorted({anchor.source_at for anchor in anchors})
    tree = [(0, -1)] * (len(source_positions) + 1)
    scores = []
    parents = []
    for index, (pos, source_pos, _) in enumerate(anchors):
        best, node = (pos + source_pos, -1), (
            rank := bisect_left(source_positions, source_pos)
        )
        while node:
            best = max(best, tree[node])
            node = node & (node - 1)
        scores.append(best[0] + ANCHOR_REWARD - pos - source_pos)
        parents.append(best[1])
        candidate = (best[0] + ANCHOR_REWARD, index)
        node = rank + 1
        while node < len(tree):
            tree[node] = max(tree[node], candidate)
            node += node & -node
    visited = {-1}
    for current in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain = []
        while current not in visited:
            visited.add(current)
            chain.append(anchors[current])
            current = parents[current]
        if chain:
            yield chain[::-1]


def find_guaranteed_alignments(
    chain: Sequence[Anchor], min_identity: float
) -> list[Alignment]:
    """Return the alignments along a chain that meet ``min_identity`` even if nothing between the anchors matches.

    A gap is bridged only if each side has enough matching words to offset the gap's edits.
    """
    alignments = []
    for pos, source_pos, size in chain:
        alignments.append(Alignment(pos, pos + size, source_pos, source_pos + size, 0))
        while len(alignments) > 1:
            first, second = alignments[-2:]
            gaps = second.start - first.end, second.source_start - first.source_end
            edits = first.edits + max(gaps) - min(*gaps, 0) + second.edits
            merged = Alignment(
                first.start, second.end, first.source_start, second.source_end, edits
            )
            merged_score, *part_scores = (
                (alignment.identity - min_identity) * (alignment.end - alignment.start)
                for alignment in (merged, first, second)
            )
            if (
                merged_score <= max(part_scores)
                or max(gaps) > MAX_GAP
                or second.source_end < first.source_end
            ):
                break
            alignments[-2:] = [merged]
    return alignments


def passes_qgram_filter(
    words: list[int],
    source: list[int],
    chain: Sequence[Anchor],
    size: int,
    min_identity: float,
) -> bool:
    """Return False only if no alignment of ``size`` words along the chain can reach ``min_identity``.

    By the q-gram lemma, each edit destroys at most two of an alignment's bigrams, and the rest occur in both sequences.
    This prefilter avoids aligning the many short chains produced by common lines.
    """
    if chain[-1].at + chain[-1].size - chain[0].at >= size or min_identity <= 0.5:
        return True
    max_span = int(len(source) / min_identity)
    window = words[max(chain[0].at - max_span, 0) : chain[-1].at + max_span]
    min_shared_bigrams = int(size * (2 * min_identity - 1)) - 1
    if any(anchor.size > min_shared_bigrams for anchor in chain):
        return True
    return (
        _count_shared_bigrams(source, window) >= min_shared_bigrams
        and _count_shared_bigrams(window, source) >= min_shared_bigrams
    )


def align_chain(
    words: list[int],
    source: list[int],
    chain: Sequence[Anchor],
    min_identity: float,
    covered: bytearray,
    min_words: int = 0,
) -> list[Alignment]:
    """Return the alignments along a chain that have at least ``min_identity``.

    Each anchor is expanded to its maximal exact match (the seed), then extended with edits in both directions. Seeds
    that are already ``covered`` or aligned are skipped. Alignments up to ``MAX_GAP`` words apart are merged if the
    result meets ``min_identity``. Extension stops at the best score, which may be short of ``min_words`` even though
    the identity allows a longer alignment. Such seeds, and skipped seeds that could reach uncovered words, are then
    extended to the best alignment that is long enough.
    """
    alignments, edit_cost, seed_ends, seeds = (
        [],
        1 / max(1 - min_identity, 1 / X_DROP / 2),
        {},
        [],
    )
    for pos, source_pos, _ in chain:
        diagonal = source_pos - pos
        if pos < seed_ends.get(diagonal, 0) or not (
            forward_len := _exact_match_length(words, source, pos, source_pos, 1)
        ):
            continue
        start = pos - _exact_match_length(words, source, pos - 1, source_pos - 1, -1)
        end = pos + forward_len
        seed_ends[diagonal] = end
        seeds.append(Alignment(start, end, start + diagonal, end + diagonal, 0))
        if (
            covered.find(0, start, end) < 0
            or alignments
            and alignments[-1].start <= start
            and end <= alignments[-1].end
        ):
            continue
        left_len, source_left_len, left_edits = _extend_alignment(
            words, source, start - 1, start + diagonal - 1, -1, edit_cost
        )
        right_len, source_right_len, right_edits = _extend_alignment(
            words, source, end, end + diagonal, 1, edit_cost
        )
        source_range = (
            start + diagonal - source_left_len,
            end + diagonal + source_right_len,
        )
        alignments.append(
            Alignment(
                start - left_len,
                end + right_len,
                *source_range,
                left_edits + right_edits,
            )
        )
        if len(alignments) > 1:
            first, second = alignments[-2:]
            gaps = second.start - first.end, second.source_start - first.source_end
            merged = first._replace(end=second.end, source_end=second.source_end)
            merged = merged._replace(edits=first.edits + max(gaps) + second.edits)
            if (
                min(gaps) >= 0
                and max(gaps) <= MAX_GAP
                and merged.identity >= min_identity
            ):
                alignments[-2:] = [merged]
    long_alignments = [
        alignment
        for alignment in alignments
        if alignment.end - alignment.start >= min_words
    ]
    for seed in seeds:
        search_range = max(seed.start - len(source), 0), seed.end + len(source)
        if (
            any(alignment.holds(seed) for alignment in long_alignments)
            or covered.find(0, *search_range) < 0
        ):
            continue
        if candidates := list(
            _find_min_length_alignments(words, source, seed, min_words, min_identity)
        ):
            long_alignments.append(
                best := max(
                    candidates,
                    key=lambda alignment: alignment.end
                    - alignment.start
                    - edit_cost * alignment.edits,
                )
            )
            alignments = [
                *(alignment for alignment in alignments if not best.holds(alignment)),
                best,
            ]
    return alignments


def _find_match_starts(
    words: list[int], source: list[int], k: int
) -> Iterator[tuple[int, int]]:
    """Yield the text and source positions of each ``k``-word exact match that cannot be extended to the left."""
    source_index = {}
    text_k_mers = set(k_mers(words, k))
    for source_pos, k_mer in enumerate(k_mers(source, k)):
        if k_mer in text_k_mers:
            source_index.setdefault(k_mer, {}).setdefault(
                source[source_pos - 1] if source_pos else None, []
            ).append(source_pos)
    for pos, k_mer in enumerate(k_mers(words, k)):
        for previous_word, source_positions in (
            source_index[k_mer].items() if k_mer in source_index else ()
        ):
            if not pos or previous_word != words[pos - 1]:
                yield from zip(repeat(pos), source_positions)


def _is_shifted_match(match: Anchor | np.ndarray, other: Anchor) -> bool | np.ndarray:
    """Return whether a match (or each array column) overlaps ``other`` in both sequences and is inside it in either."""
    pos, source_pos, size = match
    offset = pos - other.at
    source_offset = source_pos - other.source_at
    max_offset = other.size - size
    is_contained = (offset >= 0) & (offset <= max_offset) | (source_offset >= 0) & (
        source_offset <= max_offset
    )
    return (
        is_contained
        & (-size < offset)
        & (offset < other.size)
        & (-size < source_offset)
        & (source_offset < other.size)
    )


def _find_min_length_alignments(
    words: list[int],
    source: list[int],
    seed: Alignment,
    min_words: int,
    min_identity: float,
) -> Iterator[Alignment]:
    """Yield the alignments around an exact match that satisfy both ``min_words`` and ``min_identity``.

    Each side gets the edit budget of twice ``min_words``, since one half of any longer alignment also meets the identity.
    """
    max_edits = round(2 * min_words * (1 - min_identity))
    left_extensions = _find_extension_ends(
        words, source, seed.start - 1, seed.source_start - 1, -1, max_edits
    )
    right_extensions = _find_extension_ends(
        words, source, seed.end, seed.source_end, 1, max_edits
    )
    for (left_len, source_left_len, left_edits), (
        right_len,
        source_right_len,
        right_edits,
    ) in product(left_extensions, right_extensions):
        source_range = (
            seed.source_start - source_left_len,
            seed.source_end + source_right_len,
        )
        alignment = Alignment(
            seed.start - left_len,
            seed.end + right_len,
            *source_range,
            left_edits + right_edits,
        )
        if (
            alignment.end - alignment.start >= min_words
            and alignment.identity >= min_identity
        ):
            yield alignment


def _find_extension_ends(
    words: list[int],
    source: list[int],
    pos: int,
    source_pos: int,
    step: int,
    max_edits: int,
) -> Iterator[tuple]:
    """Yield (text length, source length, edits) for each extension within ``max_edits`` that ends in a match.

    The last word and one of the two before it must match, since a single common word often matches by chance.
    """
    remaining, source_remaining = (
        (len(words) - pos, len(source) - source_pos)
        if step > 0
        else (pos + 1, source_pos + 1)
    )
    wavefront = {0: 0}
    yield 0, 0, 0
    # Until the first valid endpoint, each edit and the match following it advance by at most two words.
    if _candidate_end_pairs(words, pos, step, 2 * max_edits + 1).isdisjoint(
        _candidate_end_pairs(source, source_pos, step, 2 * max_edits + 1)
    ):
        return
    for edits in range(1, max_edits + 1):
        wavefront = _advance_wavefront(wavefront, remaining, source_remaining)
        for diagonal, offset in wavefront.items():
            text_idx = pos + step * offset
            source_idx = source_pos + step * (offset + diagonal)
            if (
                offset < remaining
                and offset + diagonal < source_remaining
                and words[text_idx] == source[source_idx]
            ):
                wavefront[diagonal] += (
                    match_len := _exact_match_length(
                        words, source, text_idx, source_idx, step
                    )
                )
                if match_len > 1 or _exact_match_length(
                    words, source, text_idx - 2 * step, source_idx - 2 * step, -step
                ):
                    yield offset + match_len, offset + match_len + diagonal, edits


def _slice_words(words: list[int], pos: int, step: int, max_words: int) -> list[int]:
    """Return up to ``max_words`` words starting at ``pos``, in the direction of ``step``."""
    return (
        words[pos : pos + max_words]
        if step > 0
        else words[max(pos + 1 - max_words, 0) : pos + 1][::-1]
    )


def _candidate_end_pairs(
    words: list[int], pos: int, step: int, max_words: int
) -> set[tuple]:
    """Return the bigrams and one-word skip-grams that an extension of up to ``max_words`` words could end in."""
    following = _slice_words(words, pos, step, max_words)
    preceding = [
        words[index] if 0 <= index < len(words) else None
        for index in (pos - 2 * step, pos - step)
    ]
    return {*pairwise(following), *zip(preceding + following, repeat(None), following)}


def _advance_wavefront(
    wavefront: dict[int, int], remaining: int, source_remaining: int
) -> dict[int, int]:
    """Return the furthest text offset on each diagonal after one more edit."""
    advanced = {}
    for diagonal, offset in wavefront.items():
        source_has_more = offset + diagonal < source_remaining
        if offset < remaining:
            if source_has_more and (
                diagonal not in advanced or advanced[diagonal] <= offset
            ):
                advanced[diagonal] = offset + 1
            if diagonal - 1 not in advanced or advanced[diagonal - 1] <= offset:
                advanced[diagonal - 1] = offset + 1
        if source_has_more and (
            diagonal + 1 not in advanced or advanced[diagonal + 1] < offset
        ):
            advanced[diagonal + 1] = offset
    return advanced


def _count_shared_bigrams(words: list[int], other: list[int]) -> int:
    return sum(map(set(pairwise(other)).__contains__, pairwise(words)))


def _exact_match_length(
    words: list[int], source: list[int], pos: int, source_pos: int, step: int
) -> int:
    """Count the consecutive matching words from the given positions, in the direction of ``step``."""
    max_length = (
        min(len(words) - pos, len(source) - source_pos)
        if step > 0
        else min(pos, source_pos) + 1
    )
    length = 0
    while (
        length < max_length
        and words[pos + step * length] == source[source_pos + step * length]
    ):
        length += 1
        if length == _STRIDE and step > 0:
            while length + _STRIDE <= max_length and (
                words[pos + length : pos + length + _STRIDE]
                == source[source_pos + length : source_pos + length + _STRIDE]
            ):
                length += _STRIDE
    return length


def _extend_alignment(
    words: list[int],
    source: list[int],
    pos: int,
    source_pos: int,
    step: int,
    edit_cost: float,
) -> tuple[int, ...]:
    """Return (text length, source length, edits) of the best extension, scoring 1 per word minus ``edit_cost`` per edit.

    For each edit count, ``wavefront`` holds the furthest text offset on each diagonal. A diagonal is pruned once it
    falls more than ``X_DROP`` below the best score.
    """
    remaining, source_remaining = (
        (len(words) - pos, len(source) - source_pos)
        if step > 0
        else (pos + 1, source_pos + 1)
    )
    wavefront = {0: 0}
    edits = 0
    best = (0, 0, 0)
    best_score = 0.0
    # Without a shared bigram each edit gains at most two words, so every diagonal is pruned within the lookahead.
    if edit_cost > 2:
        lookahead = 2 * int(X_DROP / (edit_cost - 2)) + 1
        if set(pairwise(_slice_words(words, pos, step, lookahead))).isdisjoint(
            pairwise(_slice_words(source, source_pos, step, lookahead))
        ):
            return best
    while wavefront:
        edits = edits + 1
        advanced = _advance_wavefront(wavefront, remaining, source_remaining)
        wavefront = {}
        min_offset = best_score - X_DROP + edit_cost * edits
        for diagonal, offset in advanced.items():
            if offset >= min_offset:
                text_idx = pos + step * offset
                source_idx = source_pos + step * (offset + diagonal)
                if (
                    offset < remaining
                    and offset + diagonal < source_remaining
                    and words[text_idx] == source[source_idx]
                ):
                    offset += _exact_match_length(
                        words, source, text_idx, source_idx, step
                    )
                wavefront[diagonal] = offset
                if (
                    score := (offset + diagonal if diagonal < 0 else offset)
                    - edit_cost * edits
                ) > best_score:
                    best = (offset, offset + diagonal, edits)
                    best_score = score
    return best
