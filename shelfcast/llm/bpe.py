"""Byte-pair encoding and decoding with a word-end vocabulary.

Each distinct piece of text is encoded once per Python worker by scanning a contiguous array: the
piece's parts, and beside them the rank of each adjacent pair. The lowest rank is merged by deleting
the boundary between its parts and refreshing the two neighbouring ranks, until no pair has a rank.
Pieces are short, so a scan is quicker than a queue; many pieces are scanned side by side, a row each.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField

from shelfcast.llm.coding import TextCoder
from shelfcast.llm.frames import add_columns, documents
from shelfcast.llm.pieces import BYTE_SIGNS, Pieces, load_vocabulary
from shelfcast.llm.words import chunks, take_spans

WORD_END = "</w>"
NO_RANK = np.int32(2**31 - 1)
# Longer pieces are merged one by one with a heap of ranks, as scans would take quadratic time.
SCANNED_BYTES = 48
CHUNK_BYTES = 1 << 19


def default_vocabulary() -> str:
    """The word-end vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Merges:
    """The merge ranks and token ids of a vocabulary file."""

    def __init__(self, path: str):
        model = load_vocabulary(path)["model"]
        ids: dict[str, int] = model["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        self.inner = np.array([ids[s] for s in BYTE_SIGNS], np.int64)
        self.last = np.array([ids[s + WORD_END] for s in BYTE_SIGNS], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of ids; NO_RANK where the pair never merges or an id is -1."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], NO_RANK)

    def scan(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of non-empty pieces of like length, one after another, and the number of each piece's ids."""
        lengths = np.array([len(p) for p in pieces])
        width = int(lengths.max())
        column = np.arange(width)
        raw = np.frombuffer(b"".join(p.ljust(width) for p in pieces), np.uint8).reshape(-1, width)
        parts = np.where(column == lengths[:, None] - 1, self.last[raw], self.inner[raw])
        parts[column >= lengths[:, None]] = -1
        ranks = np.full(parts.shape, NO_RANK)
        ranks[:, :-1] = self.rank(parts[:, :-1], parts[:, 1:])
        done = parts.copy()
        rows = np.arange(len(parts))
        while len(rows):
            i = ranks.argmin(axis=1)
            each = np.arange(len(rows))
            least = ranks[each, i]
            ended = least == NO_RANK
            if ended.any():
                done[rows[ended], : parts.shape[1]] = parts[ended]
                done[rows[ended], parts.shape[1] :] = -1
                rows, parts, ranks, i, least = (x[~ended] for x in (rows, parts, ranks, i, least))
                each = each[: len(rows)]
                if not len(rows):
                    break
            parts[each, i] = self.merged[least]
            after = column[: parts.shape[1] - 1] > i[:, None]  # delete part i + 1 and rank i, closing up
            parts[:, :-1] = np.where(after, parts[:, 1:], parts[:, :-1])
            ranks[:, :-1] = np.where(after | (column[: parts.shape[1] - 1] == i[:, None]), ranks[:, 1:], ranks[:, :-1])
            parts, ranks = parts[:, :-1], ranks[:, :-1]
            if parts.shape[1] > 1:
                before = np.maximum(i - 1, 0)
                ranks[each, before] = np.where(i > 0, self.rank(parts[each, before], parts[each, before + 1]), ranks[each, before])
                follow = np.minimum(i + 1, parts.shape[1] - 1)
                fresh = np.where(i + 1 < parts.shape[1], self.rank(parts[each, np.minimum(i, parts.shape[1] - 1)], parts[each, follow]), NO_RANK)
                inside = i < parts.shape[1]
                ranks[each[inside], i[inside]] = fresh[inside]
                ranks[:, -1] = NO_RANK
            else:
                ranks[:] = NO_RANK
        return done[done >= 0], (done >= 0).sum(axis=1)

    def queue(self, piece: bytes) -> np.ndarray:
        """Ids of one long piece, merged in the same order with a heap."""
        raw = np.frombuffer(piece, np.uint8)
        parts = np.append(self.inner[raw[:-1]], self.last[raw[-1]])
        first = self.rank(parts[:-1], parts[1:])
        open_ = [(int(first[i]), int(i), int(parts[i]), int(parts[i + 1])) for i in np.flatnonzero(first != NO_RANK)]
        parts = parts.tolist()
        heapify(open_)
        after, before = [*range(1, len(parts)), -1], [-1, *range(len(parts) - 1)]
        while open_:
            least, i, left, right = heappop(open_)
            j = after[i]
            if j < 0 or parts[i] != left or parts[j] != right:
                continue
            parts[i], parts[j] = int(self.merged[least]), -1
            after[i], after[j] = after[j], -1
            if after[i] >= 0:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0:
                    rank = int(self.rank(np.array([parts[a]]), np.array([parts[b]]))[0])
                    if rank != NO_RANK:
                        heappush(open_, (rank, a, parts[a], parts[b]))
        return np.array([p for p in parts if p >= 0], np.int64)


class WordEncoder:
    """Encodes lists of words with the merges of a vocabulary file."""

    def __init__(self, path: str):
        self.merges = Merges(path)
        self.pieces = Pieces(path)

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        cut = [self.pieces(w) for w in words]
        known = {piece: i for i, piece in enumerate(dict.fromkeys(p for c in cut for p in c))}
        ids: list[np.ndarray] = [np.zeros(0, np.int64)] * len(known)
        by_length: dict[int, list[tuple[int, bytes]]] = {}
        for piece, i in known.items():
            if piece in self.pieces.special:
                ids[i] = np.array([self.pieces.special[piece]])
            elif len(raw := piece.encode("utf-8", "replace")) > SCANNED_BYTES:
                ids[i] = self.merges.queue(raw)
            else:
                by_length.setdefault((len(raw) + 3) // 4, []).append((i, raw))
        for group in by_length.values():
            flat, sizes = self.merges.scan([raw for _, raw in group])
            ends = np.cumsum(sizes)
            for (i, _), a, b in zip(group, (ends - sizes).tolist(), ends.tolist(), strict=True):
                ids[i] = flat[a:b]
        order = [known[p] for c in cut for p in c]
        sizes = np.array([len(x) for x in ids], np.int64)
        pieces = np.concatenate([[0], np.cumsum([len(c) for c in cut])]).astype(np.int64)
        total = np.concatenate([[0], np.cumsum(sizes[order] if order else np.zeros(0, np.int64))])
        flat = np.concatenate([ids[i] for i in order]) if order else np.zeros(0, np.int64)
        return flat.astype(np.uint32), np.diff(total[pieces])


@lru_cache(maxsize=2)
def text_coder(path: str) -> TextCoder:
    """One coder per vocabulary in each Python worker."""
    return TextCoder(WordEncoder(path))


class Spellings:
    """Writes ids as text: a spelling per id, joined by single spaces."""

    def __init__(self, spellings: list[str]):
        raw = [b" " + s.encode("utf-8") for s in spellings]
        self.data = np.frombuffer(b"".join(raw), np.uint8)
        self.lengths = np.array([len(r) for r in raw], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def write(self, ids: np.ndarray, bounds: np.ndarray) -> list[memoryview]:
        """UTF-8 text of each run ids[bounds[i]:bounds[i + 1]]."""
        lengths = self.lengths[ids]
        text = memoryview(take_spans(self.data, self.starts[ids], lengths))
        ends = np.concatenate([[0], np.cumsum(lengths)])[bounds].tolist()
        return [text[a + 1 : b] if b > a else text[:0] for a, b in pairwise(ends)]


@lru_cache(maxsize=2)
def spellings(path: str) -> tuple[Spellings, Spellings]:
    """Ids written as decimal numbers, and as the tokens they stand for."""
    names = {number: token for token, number in load_vocabulary(path)["model"]["vocab"].items()}
    names.update({t["id"]: t["content"] for t in load_vocabulary(path)["added_tokens"]})
    every = range(max(names) + 1)
    return Spellings([str(i) for i in every]), Spellings([names.get(i, "") for i in every])


def encode(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (array of int) of each whole text, and ``decoded``, the text those ids stand for.

    The decoded text joins the tokens' own spelling by single spaces. A null or empty text has no ids
    and decodes to an empty text. Columns of these names are replaced; every row stays.
    """
    where = docs.columns.index(text)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        ids, decoded = [], []
        for chunk in chunks(batch.column(where), CHUNK_BYTES):
            flat, bounds = text_coder(vocabulary).encode(chunk)
            ids.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat.astype(np.int32))))
            decoded += [str(t, "utf-8") for t in spellings(vocabulary)[1].write(flat, bounds)]
        return [pa.concat_arrays(ids), pa.array(decoded, pa.string())]

    fields = [StructField("token_ids", ArrayType(IntegerType())), StructField("decoded", StringType())]
    return add_columns(docs, fields, compute)


def encode_digests(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Encode and decode each whole text and add the number of ids and digests of both results.

    ``ids_sha256`` is taken over the decimal ids joined by one space, ``decoded_sha256`` over the
    decoded text in UTF-8. A null text counts as empty. Columns of these names are replaced.
    """
    where = docs.columns.index(text)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        counts, digests = [], ([], [])
        for chunk in chunks(batch.column(where), CHUNK_BYTES):
            ids, bounds = text_coder(vocabulary).encode(chunk)
            counts.append(np.diff(bounds))
            for out, spelling in zip(digests, spellings(vocabulary), strict=True):
                out += [hashlib.sha256(t).hexdigest() for t in spelling.write(ids, bounds)]
        return [pa.array(np.concatenate(counts), pa.int64()), *(pa.array(d, pa.string()) for d in digests)]

    fields = [
        StructField("n_tokens", LongType()),
        StructField("ids_sha256", StringType()),
        StructField("decoded_sha256", StringType()),
    ]
    return add_columns(docs, fields, compute)


def document_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Ids and decoded text of every document, as digests: one row per document."""
    return encode_digests(documents(spark, folder, "doc_id", "text"), default_vocabulary()).drop("text")
