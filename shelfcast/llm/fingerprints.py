"""MinHash fingerprints of texts.

Each of ``SLOTS`` universal hash permutations keeps its least value over a text's word shingles; two
fingerprints agree in a slot with a probability equal to the Jaccard similarity of the shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.frames import documents
from shelfcast.llm.linking import near_copy_classes
from shelfcast.llm.ranges import range_starts, with_range
from shelfcast.llm.shingles import shingles
from shelfcast.llm.words import chunks, mix

SLOTS = 128
_FACTORS = mix(np.arange(SLOTS, dtype=np.uint64), 21) | np.uint64(1)
_SHIFTS = mix(np.arange(SLOTS, dtype=np.uint64), 22)


def min_signatures(found: np.ndarray, bounds: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """Least value of each permutation over each text's shingles; all ones for a text without any."""
    out = np.full((slots, len(bounds) - 1), np.uint64(0xFFFFFFFFFFFFFFFF))
    filled = np.flatnonzero(np.diff(bounds))
    starts = bounds[filled]
    if len(filled):
        for slot in range(slots):
            out[slot, filled] = np.minimum.reduceat(found * _FACTORS[slot] + _SHIFTS[slot], starts)
    return out.T


def fingerprints(texts: pa.Array) -> np.ndarray:
    """16 bits per slot for each text.

    The least of many values begins with zeros, so its bits are scrambled before they are cut.
    """
    parts = [(mix(min_signatures(*shingles(chunk))) >> np.uint64(48)).astype(">u2") for chunk in chunks(texts)]
    return np.concatenate(parts) if parts else np.zeros((0, SLOTS), ">u2")


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, class_id, size): documents whose sets of shingles overlap by 0.8 or more share a class."""
    sign = lambda found, bounds: min_signatures(found, bounds, 64)
    return near_copy_classes(docs, sign, weighted=False, id_column=id_column, text=text)


def _with_next(docs: DataFrame) -> DataFrame:
    """Deal (doc_id, text) out in ranges of ids, each followed by a copy of the row that comes next.

    Adds ``range`` and ``guest``, which is true for the copy. The last range ends with the first row.
    """
    ranged = with_range(docs, range_starts(docs, "doc_id"), "doc_id").withColumn("_order", F.coalesce("doc_id", F.lit(-(2**63))))
    least = dict(ranged.groupBy("range").agg(F.min("_order")).collect())  # one row per range
    filled = sorted(least)
    before = dict(zip(filled, [*filled[-1:], *filled[:-1]], strict=True))
    table = [F.struct(F.lit(r).alias("range"), F.lit(least[r]).alias("least"), F.lit(before[r]).alias("before")) for r in filled]
    own = F.element_at(F.filter(F.array(*table), lambda t: t["range"] == F.col("range")), 1) if table else F.struct(F.lit(0).alias("before"), F.lit(0).alias("least"))
    here = F.struct(F.col("range"), F.lit(False).alias("guest"))
    guest = F.struct(F.col("own.before").alias("range"), F.lit(True).alias("guest"))
    places = F.when(F.col("_order") == F.col("own.least"), F.array(here, guest)).otherwise(F.array(here))
    dealt = ranged.withColumn("own", own).withColumn("place", F.explode(places)).select("doc_id", "text", "place.range", "place.guest")
    return dealt.repartitionById(max([1, *(r + 1 for r in filled)]), F.col("range")).sortWithinPartitions("range", "guest", "doc_id", "text")


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint each whole text and an edited form of it, and tell how alike the fingerprints are.

    The edit replaces the last quarter of a text (by code points) by as much of the beginning of the next
    text in ascending doc_id; the first follows the last. A null text counts as empty. ``near_edited``
    and ``near_next`` are shares of equal slots, with the edited text's and the next text's fingerprint.
    Rows that repeat a doc_id follow each other in the order of their texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, list, list] = ([], [], [])
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                rows = batch.slice(first, 1000)
                ids, texts, guests = (h + rows.column(i).to_pylist() for h, i in zip(held, (0, 1, 3), strict=True))
                held = (ids[-1:], texts[-1:], guests[-1:])
                if len(ids) > 1:
                    yield describe(ids, [t or "" for t in texts], guests)

    def describe(ids: list, texts: list[str], guests: list[bool]) -> pa.RecordBatch:
        """One row for each text but the last and copies."""
        edited = [t[: len(t) - len(t) // 4] + after[: len(t) // 4] for t, after in zip(texts, texts[1:], strict=False)]
        own, other = fingerprints(pa.array(texts, pa.large_string())), fingerprints(pa.array(edited, pa.large_string()))
        keep = [i for i, guest in enumerate(guests[:-1]) if not guest]
        columns = [
            pa.array([ids[i] for i in keep], pa.int64()),
            pa.array([len(texts[i]) for i in keep], pa.int64()),
            pa.array([hashlib.sha256(edited[i].encode()).hexdigest() for i in keep], pa.string()),
            pa.array([own[i].tobytes().hex() for i in keep], pa.string()),
            pa.array([other[i].tobytes().hex() for i in keep], pa.string()),
            pa.array((own[:-1] == other).mean(axis=1)[keep], pa.float64()),
            pa.array((own[:-1] == own[1:]).mean(axis=1)[keep], pa.float64()),
        ]
        return pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    names = [c.split()[0] for c in schema.split(", ")]
    return _with_next(docs.select("doc_id", "text")).mapInArrow(run, schema)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited form."""
    return compare_edited(documents(spark, folder, "doc_id", "text"))
