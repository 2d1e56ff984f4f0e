"""Which tokens of two tokenizers stand for the same bytes, and how many documents link each pair of ids.

Places where tokens of both sides end cut a text into groups; every token of one side in a group is linked
with every token of the other side. Both sides always end a token before a space that follows a visible
character, so each distinct stretch of text up to such a space is aligned once per Python worker.

Pairs are counted outside memory. A task sorts the (pair, document) records of a block of texts, parts them by
the first side's id and writes each part as a compressed run. Runs of one part are merged with a heap that
yields one id of the first side after another, so its highest count is known as soon as its pairs are summed.
The counts then go back to the runs, whose records turn them into sums per document.
"""

from __future__ import annotations

import hashlib
import math
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import heapify, heappop, heapreplace
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfcast.llm.frames import ROWS, checkpointed, documents
from shelfcast.llm.packing import pack, unpack
from shelfcast.llm.pieces import BYTE_SIGNS
from shelfcast.llm.words import HashIndex, Texts, chunks, span_hashes, take_spans

PARTS = 64
# Runs merged at a time; more are merged in several levels.
FAN_IN = 64
# A block of texts ends when it has this many bytes or texts.
BLOCK_BYTES = 1 << 24
BLOCK_TEXTS = 1 << 16
# Stretches of text that a worker remembers; then it starts anew. Results do not change.
REMEMBERED = 1 << 18

RUNS = """block long, part int, pairs binary, holders binary, places binary, times binary,
texts array<struct<doc_id: long, n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string>>"""


class Strings:
    """Byte strings by number, laid end to end."""

    def __init__(self, strings: list[bytes]):
        self.data = np.frombuffer(b"".join(strings), np.uint8)
        self.lengths = np.array([len(s) for s in strings], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def take(self, numbers: np.ndarray) -> np.ndarray:
        """The strings of these numbers, one after another."""
        return take_spans(self.data, self.starts[numbers], self.lengths[numbers])


class Side:
    """Ids of one tokenizer for many texts: all ids in order, and how many each text has."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], tokens: list[bytes]):
        self.encode = encode
        self.tokens = Strings(tokens)

    def ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self.encode(texts)
        counts = np.array([len(ids) for ids in found], np.int64)
        return np.fromiter(chain.from_iterable(found), np.int64, counts.sum()), counts

    def spells(self, ids: np.ndarray, counts: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Which of the texts data[offsets[i]:offsets[i + 1]] their tokens spell byte for byte."""
        ends = np.concatenate([[0], np.cumsum(self.tokens.lengths[ids])])
        starts = ends[np.cumsum(counts) - counts]
        size = ends[np.cumsum(counts)] - starts
        same = size == np.diff(offsets)
        spelled = take_spans(self.tokens.take(ids), starts[same], size[same])
        wrong = np.flatnonzero(spelled != take_spans(data, offsets[:-1][same], size[same]))
        same[np.flatnonzero(same)[np.searchsorted(np.cumsum(size[same]), wrong, "right")]] = False
        return same


def byte_level_side(path: str) -> Side:
    """A vocabulary of byte pairs. Strings of special tokens are plain text."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    byte = {sign: i for i, sign in enumerate(BYTE_SIGNS)}
    names = {i: t for t, i in tokenizer.get_vocab(with_added_tokens=False).items()}
    tokens = [bytes(byte[s] for s in names.get(i, "")) for i in range(max(names) + 1)]
    return Side(lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], tokens)


def sentence_piece_side(path: str) -> Side:
    """A vocabulary of sentence pieces. Texts begin with a space, which the library would add by itself."""
    model = SentencePieceProcessor(model_file=path)

    def piece(number: int) -> bytes:
        name = model.id_to_piece(number)
        return bytes([int(name[1:-1], 16)]) if model.is_byte(number) else name.replace("▁", " ").encode()

    def encode(texts: list[str]) -> list[list[int]]:
        found = model.encode([t[1:] for t in texts], num_threads=1)
        return [ids if len(text) > 1 else space for text, ids in zip(texts, found, strict=True)]

    space = [model.piece_to_id("▁")]
    return Side(encode, [piece(i) for i in range(model.get_piece_size())])


@dataclass
class Groups:
    """Tokens of two sides over the same bytes, cut wherever both end a token; of_a and of_b number the groups."""

    of_a: np.ndarray
    of_b: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray

    @classmethod
    def of(cls, a_lengths: np.ndarray, b_lengths: np.ndarray) -> Groups:
        a_ends, b_ends = np.cumsum(a_lengths), np.cumsum(b_lengths)
        both = np.intersect1d(a_ends, b_ends, assume_unique=True)
        of_a, of_b = np.searchsorted(both, a_ends), np.searchsorted(both, b_ends)
        return cls(of_a, of_b, np.bincount(of_a, minlength=len(both)), np.bincount(of_b, minlength=len(both)))

    def write(self, a: np.ndarray, b: np.ndarray, numbers: Strings) -> tuple[np.ndarray, np.ndarray]:
        """``;a1,a2|b1;a3|b2``: the text, and where each group begins in it (one more entry than groups)."""
        a_starts, b_starts = np.cumsum(self.a_sizes) - self.a_sizes, np.cumsum(self.b_sizes) - self.b_sizes
        ids, signs = np.zeros(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
        ids[np.arange(len(a)) + b_starts[self.of_a]] = a
        ids[np.arange(len(b)) + (a_starts + self.a_sizes)[self.of_b]] = b
        signs[a_starts + b_starts], signs[a_starts + self.a_sizes + b_starts] = ord(";"), ord("|")
        text = numbers.take(ids)
        starts = np.concatenate([[0], np.cumsum(numbers.lengths[ids])])
        text[starts[:-1]] = signs
        return text, starts[np.append(a_starts + b_starts, len(ids))]

    def links(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(group, a, b, times) of the distinct pairs in each group."""
        left, n = np.unique(self.of_a << 32 | a, return_counts=True)
        right, m = np.unique(self.of_b << 32 | b, return_counts=True)
        size = np.bincount(right >> 32, minlength=len(self.b_sizes))
        starts = np.cumsum(size) - size
        group = left >> 32
        at = take_spans(np.arange(len(right)), starts[group], size[group])
        left, n = np.repeat(left, size[group]), np.repeat(n, size[group])
        return left >> 32, left & 0xFFFFFFFF, right[at] & 0xFFFFFFFF, n * m[at]


class Aligner:
    """Alignments of the stretches met so far: numbers of tokens, groups and links, and their linked pairs."""

    def __init__(self, a_path: str, b_path: str):
        self.a, self.b = byte_level_side(a_path), sentence_piece_side(b_path)
        self.b_size = len(self.b.tokens.lengths)
        self.a_rows = -(-len(self.a.tokens.lengths) // PARTS)
        self.numbers = Strings([b" %d" % i for i in range(max(len(self.a.tokens.lengths), self.b_size))])
        self._forget()

    def _forget(self) -> None:
        self.index = HashIndex(REMEMBERED)
        self.sizes = np.zeros((0, 5), np.int64)  # a, b, groups, links, and 1 where the tokens don't spell the text
        self.written, self.written_at = np.zeros(0, np.uint8), np.zeros(1, np.int64)
        self.pairs, self.times = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.starts = np.zeros(1, np.int64)

    def pair(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """One number for a pair; those of one part follow each other, and in a part those of one id of side a."""
        return (a % PARTS * self.a_rows + a // PARTS) * self.b_size + b

    def _learn(self, data: np.ndarray, offsets: np.ndarray) -> None:
        raw = data.tobytes()
        texts = [raw[i:j].decode("utf-8", "replace") for i, j in pairwise(offsets.tolist())]
        (a, a_counts), (b, b_counts) = self.a.ids(texts), self.b.ids(texts)
        good = self.a.spells(a, a_counts, data, offsets) & self.b.spells(b, b_counts, data, offsets)
        a, b = a[np.repeat(good, a_counts)], b[np.repeat(good, b_counts)]
        a_counts, b_counts = a_counts * good, b_counts * good
        groups = Groups.of(self.a.tokens.lengths[a], self.b.tokens.lengths[b])
        # Stretches end where both sides end a token, so no group belongs to two of them.
        bounds = np.append(groups.of_a, len(groups.a_sizes))[np.concatenate([[0], np.cumsum(a_counts)])]
        links = np.concatenate([[0], np.cumsum(groups.a_sizes * groups.b_sizes)])[bounds]
        self.sizes = np.concatenate([self.sizes, np.stack([a_counts, b_counts, np.diff(bounds), np.diff(links), ~good], axis=1)])
        text, starts = groups.write(a, b, self.numbers)
        self.written, self.written_at = np.concatenate([self.written, text]), np.append(self.written_at, self.written_at[-1] + starts[bounds[1:]])
        group, a, b, times = groups.links(a, b)
        self.pairs, self.times = np.append(self.pairs, self.pair(a, b)), np.append(self.times, times)
        self.starts = np.append(self.starts, self.starts[-1] + np.searchsorted(group, bounds[1:]))

    def number(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each stretch data[start:end], aligning those not met before."""
        hashes = span_hashes(data, starts, ends)
        found = self.index.find(hashes)
        if (found < 0).any():
            unknown = np.flatnonzero(found < 0)
            new, at = np.unique(hashes[unknown], return_index=True)
            at = unknown[at]
            if self.index.size + len(new) > REMEMBERED:
                self._forget()
                new, at = np.unique(hashes, return_index=True)
                self.index = HashIndex(max(REMEMBERED, len(new)))
            lengths = ends[at] - starts[at]
            self._learn(take_spans(data, starts[at], lengths), np.concatenate([[0], np.cumsum(lengths)]))
            self.index.add(new)
            found = self.index.find(hashes)
        return found

    def write(self, stretches: np.ndarray, bounds: np.ndarray) -> Iterator[memoryview]:
        """The written groups of each run stretches[bounds[i]:bounds[i + 1]]."""
        lengths = self.written_at[stretches + 1] - self.written_at[stretches]
        text = memoryview(take_spans(self.written, self.written_at[stretches], lengths))
        for start, end in pairwise(np.concatenate([[0], np.cumsum(lengths)])[bounds].tolist()):
            yield text[start + 1 : end]


@lru_cache(maxsize=1)
def aligner(a_path: str, b_path: str) -> Aligner:
    """One aligner in each Python worker."""
    return Aligner(a_path, b_path)


def cut_stretches(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where stretches begin: at every text, and at each space after a visible character of one or two bytes."""
    start = np.zeros(len(data), bool)
    visible = (data > 32) & (data < 127)
    visible[1:] |= (data[1:] >= 128) & (data[1:] < 192) & (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    start[1:] = (data[1:] == 32) & visible[:-1]
    start[offsets[:-1]] = True
    return np.flatnonzero(start)


class Block:
    """Texts of one block: a row of sizes for each, and (pair, text, times) records of their links."""

    def __init__(self) -> None:
        self.bytes = 0
        self.texts: list[tuple] = []
        self.records: list[np.ndarray] = []

    def add(self, known: Aligner, ids: list, chunk: Texts) -> None:
        lengths = np.diff(chunk.offsets)
        some = np.flatnonzero(lengths)
        offsets = np.concatenate([[0], np.cumsum(lengths[some] + 1)])
        data = np.insert(chunk.data, chunk.offsets[some], 32)  # each text after a space
        starts = cut_stretches(data, offsets) if len(some) else np.zeros(0, np.int64)
        stretches = known.number(data, starts, np.append(starts[1:], len(data))) if len(starts) else starts
        bounds = np.zeros(len(ids) + 1, np.int64)
        bounds[some + 1] = np.diff(np.searchsorted(starts, offsets))
        bounds = np.cumsum(bounds)
        sums = np.concatenate([np.zeros((1, 5), np.int64), np.cumsum(known.sizes[stretches], axis=0)])
        sums = np.diff(sums[bounds], axis=0)
        good = (sums[:, 4] == 0) & (lengths > 0)
        sums[~good] = 0
        for number, size, fine, groups in zip(ids, sums[:, :4].tolist(), good.tolist(), known.write(stretches, bounds), strict=True):
            self.texts.append((number, *size, hashlib.sha256(groups).hexdigest() if fine else ""))
        place = np.repeat(np.arange(len(ids)), np.diff(bounds))
        keep = good[place]
        held, times = np.unique(place[keep] << 32 | stretches[keep], return_counts=True)
        place, stretch = held >> 32, held & 0xFFFFFFFF
        size = known.starts[stretch + 1] - known.starts[stretch]
        pairs = take_spans(known.pairs, known.starts[stretch], size)
        times = take_spans(known.times, known.starts[stretch], size) * np.repeat(times, size)
        first = len(self.texts) - len(ids)
        self.records.append(np.stack([pairs << 16 | np.repeat(place + first, size), times]))
        self.bytes += len(data)

    def runs(self, number: int, part_size: int) -> pa.RecordBatch:
        """One row for each part that has records, after one row with the texts' own results."""
        keys, times = np.concatenate(self.records, axis=1)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        times = np.add.reduceat(times[order], first) if len(first) else times
        pairs, places = keys[first] >> 16, keys[first] & 0xFFFF
        new = np.flatnonzero(np.diff(pairs, prepend=-1))
        holders = np.diff(new, append=len(pairs))
        pairs = pairs[new]
        parts = np.unique(pairs // part_size)
        cuts = np.searchsorted(pairs, np.append(parts, parts[-1:] + 1) * part_size)
        rows = [(None, None, None, None)]
        for a, b in pairwise(cuts.tolist()):
            span = slice(new[a], new[b] if b < len(new) else len(places))
            rows.append((pack(np.diff(pairs[a:b], prepend=0)), pack(holders[a:b]), pack(places[span]), pack(times[span])))
        kind = pa.struct([("doc_id", pa.int64()), *((n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")), ("groups_sha256", pa.string())])
        texts = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*self.texts, strict=True), kind, strict=True)], fields=list(kind))
        lists = pa.ListArray.from_arrays(pa.array([0] + [len(texts)] * len(rows), pa.int32()), texts)
        columns = [pa.array([number] * len(rows)), pa.array([None, *parts.tolist()], pa.int32())]
        columns += [pa.array(c, pa.binary()) for c in zip(*rows, strict=True)]
        return pa.RecordBatch.from_arrays([*columns, lists], ["block", "part", "pairs", "holders", "places", "times", "texts"])


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge runs of sorted pairs (a, b) and their counts: all pairs of one a after another, with summed counts.

    Each run is (a * 2**32 + b, count).
    """
    cuts = [np.append(np.flatnonzero(np.diff(pairs >> 32, prepend=-1)), len(pairs)).tolist() for pairs, _ in runs]
    heap = [(int(pairs[0]) >> 32, run, 0) for run, (pairs, _) in enumerate(runs) if len(pairs)]
    heapify(heap)
    while heap:
        least, pieces = heap[0][0], []
        while heap and heap[0][0] == least:
            _, run, i = heap[0]
            pairs, counts = runs[run]
            pieces.append((pairs[cuts[run][i] : cuts[run][i + 1]], counts[cuts[run][i] : cuts[run][i + 1]]))
            if cuts[run][i + 1] < len(pairs):
                heapreplace(heap, (int(pairs[cuts[run][i + 1]]) >> 32, run, i + 1))
            else:
                heappop(heap)
        if len(pieces) == 1:
            yield pieces[0]
            continue
        pairs, where = np.unique(np.concatenate([p for p, _ in pieces]), return_inverse=True)
        total = np.zeros(len(pairs), np.int64)
        np.add.at(total, where, np.concatenate([c for _, c in pieces]))
        yield pairs, total


def _merge(b_size: int):
    """Sum the counts of one part's runs; ``best`` marks the pairs with the highest count of their first id."""

    def merge(group: pa.Table) -> pa.Table:
        runs = []
        for pairs, holders in zip(group["pairs"].to_pylist(), group["holders"].to_pylist(), strict=True):
            a, b = np.divmod(np.cumsum(unpack(pairs)), b_size)
            runs.append((a << 32 | b, unpack(holders)))
        merged = list(merge_runs(runs))
        pairs = np.concatenate([p for p, _ in merged])
        pairs = (pairs >> 32) * b_size + (pairs & 0xFFFFFFFF)
        best = np.concatenate([c == c.max() for _, c in merged])
        row = [group["part"][0].as_py(), group["batch"][0].as_py(), pack(np.diff(pairs, prepend=0)), pack(np.concatenate([c for _, c in merged])), pack(best)]
        return pa.table([[x] for x in row], schema=pa.schema([("part", pa.int32()), ("block", pa.int64()), *((n, pa.binary()) for n in ("pairs", "holders", "best"))]))

    return merge


def count_pairs(runs: DataFrame, blocks: int, b_size: int) -> DataFrame:
    """(part, block, pairs, holders, best): one row per part, from the runs of all blocks, FAN_IN at a time."""
    while True:
        blocks = math.ceil(blocks / FAN_IN)
        batch = F.pmod(F.xxhash64("block"), F.lit(blocks)).alias("batch")
        runs = runs.select("part", "pairs", "holders", batch).groupBy("part", "batch")
        runs = runs.applyInArrow(_merge(b_size), "part int, block long, pairs binary, holders binary, best binary")
        if blocks <= 1:
            return runs


def _give_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each run, what its pairs' counts add to every text of its block."""
    for batch in batches:
        out = []
        for r in range(batch.num_rows):
            row = {n: batch.column(n)[r].as_py() for n in batch.schema.names}
            every = np.cumsum(unpack(row["all_pairs"]))
            at = np.searchsorted(every, np.cumsum(unpack(row["pairs"])))
            of = np.repeat(at, unpack(row["holders"]))
            places, times = unpack(row["places"]), unpack(row["times"])
            sums = np.zeros((2, places.max() + 1), np.int64)
            np.add.at(sums[0], places, times * unpack(row["counts"])[of])
            np.add.at(sums[1], places, times * unpack(row["best"])[of])
            out.append((row["block"], pack(sums.ravel())))
        yield pa.RecordBatch.from_arrays([pa.array([b for b, _ in out], pa.int64()), pa.array([s for _, s in out], pa.binary())], ["block", "sums"])


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text, with the sums of all parts."""
    for batch in batches:
        for r in range(batch.num_rows):
            texts = batch.column("texts").slice(r, 1).flatten()
            total = np.zeros((2, len(texts)), np.int64)
            for packed in batch.column("sums")[r].as_py() or []:
                sums = unpack(packed).reshape(2, -1)
                total[:, : sums.shape[1]] += sums
            names = [f.name for f in texts.type]
            yield pa.RecordBatch.from_arrays([*texts.flatten(), pa.array(total[1]), pa.array(total[0])], [*names, "n_best", "count_sum"])


def align_tokens(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Align two tokenizers on every whole text of (doc_id, text) and count linked id pairs over all texts.

    Returns doc_id, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (token pairs that share a group),
    ``groups_sha256`` (digest of ``a1,a2|b1;a3|b2,b3``), ``n_best`` (links whose pair no other pair of the same first
    id exceeds in documents) and ``count_sum`` (documents of each link's pair, summed). A text that is null, empty or
    not reproduced by both tokenizers has zeros and an empty digest. Each row counts as a document, repeated ones too.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(a_path, b_path)
        number, block = TaskContext.get().partitionId() << 32, Block()
        for rows in (batch.slice(first, ROWS) for batch in batches for first in range(0, batch.num_rows, ROWS)):
            ids = rows.column(0).to_pylist()
            for chunk in chunks(rows.column(1)):
                if block.texts and (block.bytes + len(chunk.data) > BLOCK_BYTES or len(block.texts) + len(chunk) > BLOCK_TEXTS):
                    yield block.runs(number, known.a_rows * known.b_size)
                    number, block = number + 1, Block()
                block.add(known, ids[chunk.first : chunk.first + len(chunk)], chunk)
        if block.texts:
            yield block.runs(number, known.a_rows * known.b_size)

    runs = checkpointed(docs.select("doc_id", "text").mapInArrow(blocks, RUNS))
    texts = runs.where("part is null").select("block", "texts")
    runs = runs.where("part is not null").drop("texts")
    b_size = SentencePieceProcessor(model_file=b_path).get_piece_size()
    counts = count_pairs(runs, texts.count(), b_size).select("part", F.col("pairs").alias("all_pairs"), F.col("holders").alias("counts"), "best")
    given = runs.join(counts, "part").mapInArrow(_give_back, "block long, sums binary")
    sums = given.groupBy("block").agg(F.collect_list("sums").alias("sums"))
    columns = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    return texts.join(sums, "block", "left").mapInArrow(_finish, columns)


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Alignments of all documents between the byte-level and the sentence-piece vocabulary in TOKENIZER_DIR."""
    where = os.environ["TOKENIZER_DIR"]
    return align_tokens(documents(spark, folder, "doc_id", "text"), os.path.join(where, "byte_bpe_50k.json"), os.path.join(where, "piece_bpe_32k.model"))
