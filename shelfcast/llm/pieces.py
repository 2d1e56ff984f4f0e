"""Lower-cased pieces of text, as word-end BPE vocabularies expect them.

Text is brought to composed form and lower case and cut into contractions, runs of letters, single
digits and runs of other signs; white space only separates. Special tokens are found in the raw text.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import regex

# Split pattern of the public vocabulary file, for ASCII text and for any text.
ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^ \t-\ra-z0-9]+")
ANY_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def _byte_signs() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    moved = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(moved)) for b in range(256)]


BYTE_SIGNS = _byte_signs()


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> dict:
    """A tokenizer file in JSON form; kept for the life of the Python worker."""
    with open(path, encoding="utf-8") as file:
        return json.load(file)


def special_tokens(path: str) -> dict[str, int]:
    return {t["content"]: t["id"] for t in load_vocabulary(path)["added_tokens"]}


def _plain_pieces(text: str) -> list[str]:
    if text.isascii():
        return ASCII_PIECES.findall(text.lower())
    # A capital sigma becomes the same small letter everywhere, also at a word's end.
    return ANY_PIECES.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())


class Pieces:
    """Cuts texts; special tokens come out as pieces of their own, spelled in upper case.

    No other piece holds an upper-case ASCII letter, so the two cannot be confused.
    """

    def __init__(self, path: str):
        self.special = {text.upper(): number for text, number in special_tokens(path).items()}
        self._find = re.compile("(" + "|".join(map(re.escape, special_tokens(path))) + ")") if self.special else None

    def __call__(self, text: str) -> list[str]:
        if self._find is None or "<|" not in text:
            return _plain_pieces(text)
        out: list[str] = []
        for i, part in enumerate(self._find.split(text)):
            out += [part.upper()] if i % 2 else _plain_pieces(part)
        return out
