"""Words of many texts at once, as numpy arrays.

A word is a run of bytes other than the ASCII white space characters. Words are hashed with a
polynomial over random byte values: the sums of a whole chunk of texts come from one running sum,
so no step works on one word or one text at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x + np.uint64((_BASE * (seed + 1)) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i < n."""
    up = np.full(n, _BASE, np.uint64)
    down = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each data[start:end]; equal bytes have equal hashes wherever they stand."""
    size = CHUNK_BYTES
    while size < len(data) + 1:
        size *= 2
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return (sums[ends] - sums[starts]) * down[starts]


@dataclass
class Texts:
    """Consecutive texts of one batch: their bytes, and where each begins (one more entry than texts)."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def chunks(texts: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Cut a column of texts into runs of whole texts of about chunk_bytes; null counts as empty.

    A single text longer than chunk_bytes is a chunk of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    where = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    every = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(where, where[first] + chunk_bytes, "right")) - 1)
        yield Texts(first, every[where[first] : where[last]], where[first : last + 1] - where[first])
        first = last


@dataclass
class Words:
    """Words of a chunk in text order; of[i] is the text of word i, bounds cuts the words by text."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(texts: Texts) -> Words:
    """Every word of the chunk; a text's end also ends its last word."""
    space = IS_SPACE[texts.data]
    n = len(space)
    cut = np.zeros(n + 1, bool)
    cut[texts.offsets] = True
    before = np.ones(n + 1, bool)
    before[1:] = space
    after = np.ones(n + 1, bool)
    after[:n] = space
    starts = np.flatnonzero(~after & (before | cut))
    ends = np.flatnonzero(~before & (after | cut))
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def take_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """data[start : start + length] of every span, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return data[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


class HashIndex:
    """Numbers distinct 64-bit keys 0, 1, 2, ... in the order they are added, by open addressing."""

    def __init__(self, capacity: int):
        self.bits = max(10, (2 * capacity - 1).bit_length())
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.numbers = np.full(1 << self.bits, -1, np.int32)
        self.size = 0

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(_BASE)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Number of each key, or -1 for a key that was never added."""
        place = self._place(keys)
        found = self.numbers[place]
        open_ = np.flatnonzero((self.keys[place] != keys) & (found >= 0))
        while len(open_):
            place[open_] = (place[open_] + 1) & ((1 << self.bits) - 1)
            at = place[open_]
            found[open_] = self.numbers[at]
            open_ = open_[(self.keys[at] != keys[open_]) & (found[open_] >= 0)]
        return found

    def add(self, keys: np.ndarray) -> None:
        """Add distinct keys that the index does not hold yet."""
        place = self._place(keys)
        left = np.arange(len(keys))
        while len(left):
            free = self.numbers[place[left]] < 0
            ask = left[free]
            self.numbers[place[ask]] = self.size + ask  # of keys that meet in one place, one wins
            won = self.numbers[place[ask]] == self.size + ask
            self.keys[place[ask[won]]] = keys[ask[won]]
            left = np.concatenate([left[~free], ask[~won]])
            place[left] = (place[left] + 1) & ((1 << self.bits) - 1)
        self.size += len(keys)
