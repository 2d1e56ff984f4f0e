"""Near-copy removal with BagMinHash signatures of word shingles and their counts.

A shingle that occurs w times covers the weight levels 0 to w - 1. Over all levels run Poisson processes
whose points each fall into one slot of the signature; a slot keeps its earliest point. Two texts agree in
a slot with a probability equal to the weighted Jaccard similarity of their shingle counts. Levels are
grouped in intervals of 1, 2, 4, ... levels that share one process each, and only points early enough to
matter are drawn, so a signature takes little more than one step per shingle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.frames import checkpointed, documents
from shelfcast.llm.linking import near_copy_classes
from shelfcast.llm.words import mix

SLOTS = 64
_UNSET = np.uint64(0xFFFFFFFFFFFFFFFF)


def _counts(found: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, shingle) with their number of occurrences."""
    of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((found, of))
    found, of = found[order], of[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (of[1:] != of[:-1])
    new = np.flatnonzero(new)
    return of[new], found[new], np.diff(np.append(new, len(found)))


def bag_signatures(found: np.ndarray, bounds: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """BagMinHash signature of each text's shingles: ``slots`` 64-bit values per text."""
    total = np.diff(bounds)
    out = np.full((len(total), slots), _UNSET)
    of, shingle, weight = _counts(found, bounds)
    # Interval k covers the levels 2**k - 1 to 2**(k + 1) - 2 of a shingle.
    depth = np.frexp(weight.astype(float))[1]
    item = np.repeat(np.arange(len(of)), depth)
    interval = np.arange(len(item)) - np.repeat(np.cumsum(depth) - depth, depth)
    of, weight, width = of[item], weight[item], 1 << interval
    seed = mix(shingle[item] + interval.astype(np.uint64), 11)
    limit = slots * (np.log(slots) + 3) / np.maximum(total, 1)
    wanted = total > 0
    while wanted.any():
        live = np.flatnonzero(wanted[of])
        state, time = seed[live], np.zeros(len(live))
        while len(live):
            state = mix(state, 13)
            time = time - np.log(((state >> np.uint64(11)) + 1.0) / 2**53) / width[live]
            early = time < limit[of[live]]
            live, state, time = live[early], state[early], time[early]
            point = mix(state, 17)
            level = width[live] - 1 + (point % width[live].astype(np.uint64)).astype(np.int64)
            hit = level < weight[live]
            # Positive floats sort like their bits; the lowest bits tell points of one time apart.
            value = time[hit].view(np.uint64) & np.uint64(0xFFFFFFFFFFFFF000) | point[hit] >> np.uint64(52)
            slot = ((point[hit] >> np.uint64(20)) % np.uint64(slots)).astype(np.int64)
            np.minimum.at(out.reshape(-1), of[live[hit]] * slots + slot, value)
        wanted &= (out == _UNSET).any(axis=1)
        limit *= 2
    return out


def near_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, class_id, size): documents whose shingle counts overlap by 0.8 or more share a class.

    Classes are named by their least id; see ``near_copy_classes`` for empty texts and repeated ids.
    """
    return near_copy_classes(docs, bag_signatures, weighted=True, id_column=id_column, text=text)


def _row_key(id_column: str, text: str) -> Column:
    """Id and content of a row; also equal to itself where the id is null. Rows without an id come last."""
    return F.struct(F.col(id_column).isNull().alias("missing"), F.col(id_column).alias("id"), F.xxhash64(text).alias("content"))


# Without an id and without words, nothing tells that two rows are the same document.
_NAMELESS = "id.missing and size = 0"


def without_near_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Only the first document of each class, by id, and only once; columns and texts stay as they are."""
    keyed = docs.withColumn("_key", _row_key(id_column, text))
    rows = near_copies(keyed, "_key", text).where(~F.expr(_NAMELESS)).groupBy(F.col("id").alias("_key"), "class_id").agg(F.count("*").alias("rows"))
    copies = checkpointed(rows.where("_key != class_id or rows > 1").select("_key", (F.col("_key") == F.col("class_id")).alias("first")))
    kept = keyed.join(copies, "_key", "left_anti").select(docs.columns)
    repeated = copies.where("first").select("_key")
    if repeated.isEmpty():
        return kept
    return kept.union(keyed.join(repeated, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns))


def classes_of_rows(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id, kept) of every row; of rows that repeat a document, one is kept."""
    classes = near_copies(docs.select(_row_key("doc_id", "text").alias("doc_id"), "text"))
    number = F.row_number().over(Window.partitionBy("id").orderBy("size"))
    kept = (F.col("id") == F.col("class_id")) & ((number == 1) | F.expr(_NAMELESS))
    return classes.select(F.col("id.id").alias("doc_id"), F.col("class_id.id").alias("class_id"), kept.alias("kept"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy class of every document, and whether the document is the one to keep."""
    return classes_of_rows(documents(spark, folder, "doc_id", "text"))
