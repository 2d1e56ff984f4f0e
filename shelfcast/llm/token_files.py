"""Token-id files: the ids of all documents in a compact byte-aligned form.

Documents follow each other in blocks. A block replaces ids by their frequency rank within the block, so
that common tokens take one byte, and holds control bytes (the byte lengths of four values each, two bits a
value) apart from the values' bytes; a 256-row table turns control bytes into lengths when reading. Files
are Parquet with a block per row, in ascending order of document ids, so each block is read on its own.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from shelfcast.llm.bpe import CHUNK_BYTES, default_vocabulary
from shelfcast.llm.coding import TextCoder
from shelfcast.llm.frames import add_columns, documents
from shelfcast.llm.pieces import Pieces, load_vocabulary, special_tokens
from shelfcast.llm.ranges import range_starts, with_range
from shelfcast.llm.words import chunks
from shelfcast.session import work_dir

END_ID = 1
# Pieces of letters up to here are encoded many at a time, rarer ones one by one.
LAST_COMMON_LETTER = "ɏ"
PACKED_PIECES = 256
REMEMBERED_PIECES = 300_000
# A block ends with the document that brings it to so many ids.
BLOCK_IDS = 1 << 20
# Lengths of the four values that a control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


class LibraryWords:
    """Encodes lists of words with the tokenizers library, each distinct piece once."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.pieces = Pieces(path)
        vocabulary = load_vocabulary(path)["model"]["vocab"]
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, list[int]] = {}

    def _learn(self, pieces: list[str]) -> None:
        """Plain ASCII pieces need the library's merges only, others its whole way from text to ids."""
        merge = self.tokenizer.model.tokenize
        packed, single = [], []
        for piece in pieces:
            if piece in self.pieces.special:
                self.known[piece] = [self.pieces.special[piece]]
            elif piece.isascii() and piece.isprintable():
                self.known[piece] = [token.id for token in merge(piece)]
            else:
                (packed if piece.isalpha() and max(piece) <= LAST_COMMON_LETTER else single).append(piece)
        for first in range(0, len(packed), PACKED_PIECES):
            some = packed[first : first + PACKED_PIECES]
            ids = np.array(self.tokenizer.encode(" ".join(some), add_special_tokens=False).ids)
            ends = np.flatnonzero(self.ends[ids]) + 1
            self.known.update(zip(some, (part.tolist() for part in np.split(ids, ends[:-1])), strict=True))
        found = self.tokenizer.encode_batch_fast(single, add_special_tokens=False)
        self.known.update(zip(single, (e.ids for e in found), strict=True))

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        cut = [self.pieces(w) for w in words]
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        self._learn(list({p for c in cut for p in c if p not in self.known}))
        ids = [[i for p in c for i in self.known[p]] for c in cut]
        return np.array([i for word in ids for i in word], np.uint32), np.array([len(i) for i in ids], np.int64)


@lru_cache(maxsize=2)
def library_coder(path: str) -> TextCoder:
    return TextCoder(LibraryWords(path))


def pack(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes and data bytes of values."""
    lengths = 1 + (ranks >= 1 << 8).astype(np.uint8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    data = np.ascontiguousarray(ranks, "<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) < lengths[:, None]]
    slots = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    slots[: len(ranks)] = lengths - 1
    return (slots.reshape(-1, 4) * np.array([1, 4, 16, 64], np.uint8)).sum(axis=1, dtype=np.uint8), data


def unpack(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` values of control and data bytes."""
    lengths = LENGTHS[control].ravel()[:count]
    at = np.cumsum(lengths) - lengths
    padded = np.concatenate([data, np.zeros(4, np.uint8)])
    ranks = np.zeros(count, np.uint32)
    for byte in range(4):
        more = np.flatnonzero(lengths > byte)
        ranks[more] |= padded[at[more] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return ranks


def pack_block(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """The ids of a block by rank (32-bit little-endian), control bytes and data bytes."""
    uses = np.bincount(ids)
    by_rank = np.argsort(-uses, kind="stable")[: np.count_nonzero(uses)]
    rank_of = np.zeros(len(uses), np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))
    control, data = pack(rank_of[ids])
    return by_rank.astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def unpack_block(by_rank: bytes, control: bytes, data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(by_rank, "<u4")[unpack(np.frombuffer(control, np.uint8), np.frombuffer(data, np.uint8), count)]


def _binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column of values[bounds[i]:bounds[i + 1]]."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def write_token_files(docs: DataFrame, vocabulary: str, path: str, id_column: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text and write its ids, in ascending order of ``id_column``, to a new folder.

    Each document's ids end with ``END_ID``; a null or empty text has only that one. Rows that repeat an
    id are all written, side by side. Other columns are not written. The folder must not exist yet.
    """
    narrow = max(t for t in (*load_vocabulary(vocabulary)["model"]["vocab"].values(), *special_tokens(vocabulary).values(), END_ID)) < 1 << 16
    kind = np.dtype("<u2" if narrow else "<u4")

    def encode(batch: pa.RecordBatch) -> list[pa.Array]:
        out = []
        for chunk in chunks(batch.column(1), CHUNK_BYTES):
            ids, bounds = library_coder(vocabulary).encode(chunk)
            out.append(_binary(np.insert(ids, bounds[1:], END_ID).astype(kind), bounds + np.arange(len(bounds))))
        return [pa.concat_arrays(out)]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written, part, held, names, size = 0, None, [], [], 0
        for batch in batches:
            for number, ids, place in zip(*(batch.column(i).to_pylist() for i in (0, 2, 1)), strict=True):
                if held and (place != part or size >= BLOCK_IDS):
                    yield block(part, written, names, held)
                    written, held, names, size = written + size, [], [], 0
                if place != part:
                    part, written = place, 0
                held.append(np.frombuffer(ids, kind))
                names.append(number)
                size += len(held[-1])
        if held:
            yield block(part, written, names, held)

    def block(part: int, offset: int, names: list, held: list[np.ndarray]) -> pa.RecordBatch:
        counts = [len(h) for h in held]
        values = [part, offset, sum(counts), names, counts, *pack_block(np.concatenate(held))]
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, columns, strict=True)], schema=columns)

    id_type = docs.schema[id_column].dataType.simpleString()
    schema = f"part int, offset long, n_ids long, ids array<{id_type}>, counts array<long>, by_rank binary, control binary, data binary"
    columns = to_arrow_schema(StructType.fromDDL(schema))
    starts = range_starts(docs, id_column)
    ranged = with_range(docs.select(id_column, text), starts, id_column).select(id_column, text, "range")
    encoded = add_columns(ranged, [StructField("encoded", BinaryType())], encode).select(id_column, "range", "encoded")
    ordered = encoded.repartitionById(max(1, len(starts)), F.col("range")).sortWithinPartitions("range", id_column, "encoded")
    ordered.mapInArrow(write, schema).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder back: id, start (ids of all documents before it), n_tokens, token_ids (binary).

    ``token_ids`` holds the ids as little-endian unsigned 32-bit values.
    """
    blocks = spark.read.parquet(path)
    # One row per range of ids: where its first document starts.
    ends = blocks.groupBy("part").agg(F.max(F.col("offset") + F.col("n_ids")).alias("n_ids"))
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    first = ends.select("part", F.coalesce(before, F.lit(0)).alias("first"))
    placed = blocks.join(first, "part").withColumn("start", F.col("first") + F.col("offset"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                start, n_ids, counts, by_rank, control, data = (batch.column(c)[i].as_py() for c in range(1, 7))
                ids = unpack_block(by_rank, control, data, n_ids)
                bounds = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
                columns = [batch.column(0)[i].values, pa.array(start + bounds[:-1]), pa.array(np.diff(bounds)), _binary(ids, bounds)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "start", "n_tokens", "token_ids"])

    id_type = blocks.schema["ids"].dataType.elementType.simpleString()
    rows = placed.select("ids", "start", "n_ids", "counts", "by_rank", "control", "data")
    return rows.mapInArrow(read, f"id {id_type}, start long, n_tokens long, token_ids binary")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and describe each document's ids."""
    path = f"{work_dir(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(documents(spark, folder), default_vocabulary(), path)
    digests = read_token_files(spark, path).withColumn("ids_crc32", F.crc32("token_ids"))
    return digests.select(F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32")
