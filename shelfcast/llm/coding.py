"""Token ids of many texts at once, encoding each distinct word once per Python worker."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from shelfcast.llm.words import HashIndex, Texts, span_hashes, split_words, take_spans

# Words whose ids a worker remembers. The memory starts anew when it is full; results do not change.
REMEMBERED_WORDS = 1 << 20


class TextCoder:
    """Turns chunks of texts into ids with a function that encodes a list of words.

    White space never joins two words into one token, so a text's ids are those of its words in order.
    ``encode_words`` returns all ids and the number of ids of each word.
    """

    def __init__(self, encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode_words = encode_words
        self._forget()

    def _forget(self) -> None:
        self.index = HashIndex(REMEMBERED_WORDS)
        self.ids = np.zeros(1 << 20, np.uint32)
        self.used = 0
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    def _learn(self, words: list[str], hashes: np.ndarray) -> None:
        ids, lengths = self.encode_words(words)
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used : self.used + len(ids)] = ids
        self.starts = np.concatenate([self.starts, self.used + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.used += len(ids)
        self.index.add(hashes)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and where each text's ids begin (one more entry than texts)."""
        words = split_words(texts)
        hashes = span_hashes(texts.data, words.starts, words.ends)
        number = self.index.find(hashes)
        if (number < 0).any():
            new, at = np.unique(hashes[number < 0], return_index=True)
            if self.index.size + len(new) > REMEMBERED_WORDS:
                self._forget()
                new, at = np.unique(hashes, return_index=True)
                where = at
            else:
                where = np.flatnonzero(number < 0)[at]
            if len(new) > REMEMBERED_WORDS:
                self.index = HashIndex(len(new))
            raw = texts.data.tobytes()
            spans = zip(words.starts[where].tolist(), words.ends[where].tolist(), strict=True)
            self._learn([raw[a:b].decode("utf-8", "replace") for a, b in spans], new)
            number = self.index.find(hashes)
        lengths = self.lengths[number]
        total = np.concatenate([[0], np.cumsum(lengths)])
        return take_spans(self.ids, self.starts[number], lengths), total[words.bounds]
