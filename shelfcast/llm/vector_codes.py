"""Compress vectors into short codes: one codebook index for each of their parts.

Components become whole numbers, so every machine finds the same codebooks. The nearest entry of a
codebook is looked up in a geometric near-neighbour access tree: each node keeps a few entries as split
points, hands every other entry to its nearest split point, and remembers how near and how far the entries
of each child lie from every split point. A query's distance to a split point then rules out whole
children. Distances are rounded so that no entry as near as the best one is ever ruled out, and the best
is settled on whole squared distances.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from shelfcast.llm.frames import add_columns, checkpointed

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
SPLITS = 4
# Relative error allowed for square roots of whole numbers and their sums; far above what doubles make.
SLACK = 1e-12
# Totals per label are sent to every task up to this many labels, and joined by shuffle beyond.
SENT_LABELS = 1_000_000


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Whole squared distance of every point to every entry."""
    return np.stack([((points - entry) ** 2).sum(axis=1) for entry in entries], axis=1)


@dataclass
class SplitTree:
    """A node over some entries of a codebook; ``numbers`` are the indexes of its split points."""

    points: np.ndarray
    numbers: np.ndarray
    children: list[SplitTree | None] = field(default_factory=list)
    near: np.ndarray | None = None
    far: np.ndarray | None = None

    @classmethod
    def build(cls, entries: np.ndarray, splits: int = SPLITS) -> SplitTree:
        """A tree over distinct entries; of equal ones only the first can ever be the answer."""
        first = np.sort(np.unique(entries, axis=0, return_index=True)[1])
        return cls._node(entries[first], first, splits)

    @classmethod
    def _node(cls, entries: np.ndarray, numbers: np.ndarray, splits: int) -> SplitTree:
        chosen = [0]
        distances = squared_distances(entries, entries[:1])
        while len(chosen) < min(splits, len(entries)):  # split points lie far apart
            chosen.append(int(distances.min(axis=1).argmax()))
            distances = np.hstack([distances, squared_distances(entries, entries[chosen[-1:]])])
        node = cls(entries[chosen], numbers[chosen])
        if len(chosen) < len(entries):
            side = distances.argmin(axis=1)
            inner = np.setdiff1d(np.arange(len(entries)), chosen)
            roots = np.sqrt(distances.astype(np.float64))
            node.near = np.full((len(chosen), len(chosen)), np.inf)
            node.far = np.full((len(chosen), len(chosen)), -np.inf)
            for i in range(len(chosen)):
                members = inner[side[inner] == i]
                node.children.append(cls._node(entries[members], numbers[members], splits) if len(members) else None)
                if len(members):
                    node.near[i], node.far[i] = roots[members].min(axis=0), roots[members].max(axis=0)
        return node

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry for each point, the lowest of equally near ones, and its squared distance."""
        which = np.full(len(points), np.iinfo(np.int64).max)
        best = np.full(len(points), np.iinfo(np.int64).max)
        self._search(points, np.arange(len(points)), which, best)
        return which, best

    def _search(self, points: np.ndarray, rows: np.ndarray, which: np.ndarray, best: np.ndarray) -> None:
        found = squared_distances(points[rows], self.points)
        for number, distance in zip(self.numbers, found.T, strict=True):
            better = (distance < best[rows]) | ((distance == best[rows]) & (number < which[rows]))
            best[rows[better]], which[rows[better]] = distance[better], number
        roots = np.sqrt(found.astype(np.float64))
        for i, child in enumerate(self.children):
            if child is None:
                continue
            reach = np.sqrt(best[rows].astype(np.float64))[:, None]
            slack = SLACK * (roots + reach + self.far[i])
            possible = (roots - reach <= self.far[i] + slack) & (roots + reach >= self.near[i] - slack)
            inside = possible.all(axis=1)
            if inside.any():
                child._search(points, rows[inside], which, best)


def whole_numbers(vectors: pa.Array, width: int) -> np.ndarray:
    """floor(4096 * x) of every component; shorter vectors are filled up with zeros to ``width``.

    Numbers too large for exact distances in 64 bits count as the largest that is not.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    limit = 2 ** ((62 - max(1, width).bit_length()) // 2 - 1)
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = np.clip(np.floor(flat * SCALE), -limit, limit).astype(np.int64)
    return out


@dataclass
class Codebooks:
    """Whole-number entries, by part, entry and position within the part."""

    entries: np.ndarray

    @property
    def width(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def assign(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The vectors' parts as whole numbers, and the nearest entry and squared distance of each part."""
        parts = whole_numbers(vectors, self.width).reshape(len(vectors), len(self.entries), self.entries.shape[2])
        found = [SplitTree.build(entries).nearest(parts[:, p]) for p, entries in enumerate(self.entries)]
        return parts, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)

    def sha256(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def usable(vector: str) -> F.Column:
    """True for a vector without null or non-finite components; false for null."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def learn_codebooks(rows: DataFrame, id_column: str, vector: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks that start from the vectors with the smallest ids and move to the mean of their parts.

    Every round reads all vectors; only sums per entry leave a task. All vectors must be usable.
    """
    longest = rows.agg(F.max(F.size(vector))).first()[0] or 0
    width = max(1, -(-longest // parts)) * parts
    first = [r[0] for r in rows.orderBy(F.col(id_column).asc_nulls_last(), vector).select(vector).limit(entries).collect()]
    start = whole_numbers(pa.array(first, pa.list_(pa.float64())), width).reshape(len(first), parts, width // parts)
    books = Codebooks(start.transpose(1, 0, 2))
    for _ in range(rounds if first else 0):
        books = _moved(rows.select(vector), books)
    return books


def _moved(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry replaced by the mean of the parts nearest to it, rounded down; unused ones stay."""
    parts, entries, width = books.entries.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            pieces, codes, _ = books.assign(batch.column(0))
            slots = (codes + np.arange(parts) * entries).ravel()
            np.add.at(total, slots, np.insert(pieces, width, 1, axis=2).reshape(len(slots), -1))
        cells = np.flatnonzero(total.any(axis=1).repeat(width + 1))
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], ["cell", "total"])

    total = np.zeros(parts * entries * (width + 1), np.int64)
    for cell, value in vectors.mapInArrow(sums, "cell long, total long").groupBy("cell").agg(F.sum("total")).collect():
        total[cell] = value
    total = total.reshape(parts, entries, width + 1)
    count = total[:, :, width:]
    return Codebooks(np.where(count > 0, total[:, :, :width] // np.maximum(count, 1), books.entries))


def encode_vectors(rows: DataFrame, vector: str, books: Codebooks) -> DataFrame:
    """Add ``code``, two hex digits or more for each part, and ``error``, the squared distance to what it stands for.

    Columns of these names are replaced.
    """
    where = rows.columns.index(vector)
    digits = max(2, len(f"{max(0, books.entries.shape[1] - 1):x}"))
    written = np.array([f"{i:0{digits}x}" for i in range(books.entries.shape[1])] or ["00"])

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        _, codes, distances = books.assign(batch.column(where))
        return [pa.array(["".join(c) for c in written[codes].tolist()], pa.string()), pa.array(distances.sum(axis=1))]

    return add_columns(rows, [StructField("code", StringType()), StructField("error", LongType())], compute)


def compress_vectors(rows: DataFrame) -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) for rows of (vec_id, embedding, label).

    Rows whose vector is null or holds a null or non-finite component are left out. Vectors shorter than the
    longest count as filled up with zeros. Repeated rows stay and weigh as often as they occur. ``label_error``
    is the error of all vectors with the same label, those without a label together; null if it exceeds a long.
    """
    kept = rows.select("vec_id", "label", "embedding").where(usable("embedding"))
    books = learn_codebooks(kept, "vec_id", "embedding")
    coded = checkpointed(encode_vectors(kept, "embedding", books).drop("embedding"))
    totals = checkpointed(coded.groupBy(F.col("label").alias("_label")).agg(F.try_sum("error").alias("label_error")))
    if totals.count() <= SENT_LABELS:
        totals = F.broadcast(totals)
    joined = coded.join(totals, F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings."""
    return compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
