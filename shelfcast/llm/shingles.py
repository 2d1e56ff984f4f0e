"""Overlapping runs of words (shingles) of many texts at once, and how much two texts share of them."""

from __future__ import annotations

import numpy as np

from shelfcast.llm.words import LOWER, Texts, mix, span_hashes, split_words

WORDS = 5
_STEP = np.uint64(0xD6E8FEB86659FD93)


def shingles(texts: Texts, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of each run of ``words`` words, letter case of A-Z aside, and their bounds by text.

    A text with fewer words has one shingle of all its words; a text without words has none.
    """
    found = split_words(texts)
    one = mix(span_hashes(LOWER[texts.data], found.starts, found.ends))
    first, last = found.bounds[:-1], found.bounds[1:]
    ends = np.repeat(last, last - first)
    at = np.arange(len(one))
    keep = (at + words <= ends) | (at == np.repeat(first, last - first)) & (ends - at < words)
    at, ends = at[keep], ends[keep]
    total = np.zeros(len(at), np.uint64)
    padded = np.concatenate([one, np.zeros(words, np.uint64)])
    for k in range(words):
        total = total * _STEP + np.where(at + k < ends, padded[at + k], 0)
    return mix(total), np.concatenate([[0], np.cumsum(keep)])[found.bounds]


def sums_by_run(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each values[bounds[i]:bounds[i + 1]]."""
    total = np.zeros(len(bounds) - 1, values.dtype)
    filled = bounds[1:] > bounds[:-1]
    if filled.any():
        total[filled] = np.add.reduceat(values, bounds[:-1][filled])
    return total


def _counted(values: np.ndarray, bounds: np.ndarray, weighted: bool) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (run, value) keys in order, and how often each occurs; the values of a run are sorted."""
    keys = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds)) << np.uint64(32) | values
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(new, len(keys)))
    return keys[new], counts if weighted else np.ones_like(counts)


def overlap(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], weighted: bool) -> np.ndarray:
    """Jaccard similarity of the i-th run of ``a`` and of ``b``, as multisets or as sets.

    Each side is (32-bit values sorted within each run, bounds). Two empty runs have similarity 0.
    """
    runs = len(a[1]) - 1
    (left, n_left), (right, n_right) = _counted(*a, weighted), _counted(*b, weighted)
    at = np.searchsorted(left, right)
    inside = at < len(left)
    inside[inside] = left[at[inside]] == right[inside]
    both = np.bincount((right[inside] >> np.uint64(32)).astype(np.int64), np.minimum(n_left[at[inside]], n_right[inside]), runs)
    total = sum(np.bincount((k >> np.uint64(32)).astype(np.int64), n, runs) for k, n in ((left, n_left), (right, n_right)))
    return both / np.maximum(total - both, 1)
