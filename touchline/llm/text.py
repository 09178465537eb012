"""Texts as NumPy arrays, for the steps that run inside tasks."""

import unicodedata
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """A text's words: their 64-bit hashes, and where they start and end in code points."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def encode(
    texts: list[str], code_of: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """The code of every character, with a line break before and after each text, and where each text starts.

    A last start is added, so text ``i`` is ``codes[starts[i]:starts[i + 1] - 1]``.
    """
    points = np.frombuffer(
        "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    present = np.flatnonzero(np.bincount(points))
    table = np.zeros(present[-1] + 1, np.uint32)
    table[present] = [code_of(chr(point)) for point in present]
    return table.take(points), np.cumsum([1, *(len(text) + 1 for text in texts)])


def is_combining_mark(character: str) -> bool:
    """Whether the character is an accent or vowel sign that belongs to the letter before it."""
    return unicodedata.category(character).startswith("M")


def split_words(texts: list[str]) -> Iterator[Words]:
    """Each text's runs of letters and digits. Case, punctuation and spacing do not affect the hashes."""
    codes, offsets = encode(
        texts,
        lambda c: (
            ord(c.upper()[0].lower()[0]) if c.isalnum() or is_combining_mark(c) else 0
        ),
    )
    inside = codes != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    hashes = _hash_spans(codes, starts, ends)
    for offset, (first, last) in zip(
        offsets, pairwise(np.searchsorted(starts, offsets))
    ):
        yield Words(
            hashes[first:last], starts[first:last] - offset, ends[first:last] - offset
        )


def hash_ngrams(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive values."""
    starts = np.arange(len(values) - width + 1)
    return _hash_spans(values, starts, starts + width)


def rolling_sum(values: np.ndarray, width: int) -> np.ndarray:
    """The sum of every ``width`` consecutive values."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[width:] - sums[:-width]


def forward_rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of the ``width`` values from each place on, by doubling."""
    values, seen = values.copy(), 1
    while step := min(seen, width - seen):
        values[:-step] = np.minimum(values[:-step], values[step:])
        seen += step
    return values


def _hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes from one prefix sum, shifted to a common power and scrambled as in SplitMix64."""
    size = len(values)
    powers = np.cumprod(np.full(size + 1, _HASH_BASE, np.uint64))
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(values * powers[:size], out=sums[1:])
    hashes = (
        (sums[ends] - sums[starts])
        * powers[size - starts]
        * np.uint64(pow(_INVERSE_HASH_BASE, size, 1 << 64))
    )
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)
