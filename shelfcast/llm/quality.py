"""Quality scores from a logistic regression over hashed word n-grams.

Tokens are words and runs of other signs. Single tokens and pairs of neighbours are hashed into a fixed
number of weights, which follow-the-regularised-leader updates fit on a bounded sample of labelled
documents. A score is a sparse dot product over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from shelfcast.llm.frames import add_columns, documents
from shelfcast.llm.sampling import fold, sample_per_label
from shelfcast.llm.shingles import sums_by_run
from shelfcast.llm.words import IS_SPACE, LOWER, Texts, chunks, mix, span_hashes

BITS = 18
# The regression learns from so many documents of each label.
SAMPLE = 2000
_STEP = np.uint64(0xD6E8FEB86659FD93)
_AGAIN = np.uint64(0x5851F42D4C957F2D)

# White space 0, letters and digits 1, other signs 2.
KIND = np.full(256, 2, np.uint8)
KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
KIND[IS_SPACE] = 0


def hashed_grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Weight numbers of all tokens and token pairs of each text, and their bounds by text.

    A token equal to the one before counts as "the same again", whatever it is.
    """
    kind = np.concatenate([KIND[texts.data], [0]])
    change = np.ones(len(kind), bool)
    change[1:] = kind[1:] != kind[:-1]
    change[texts.offsets] = True
    edges = np.flatnonzero(change)
    inside = kind[edges[:-1]] > 0
    starts, ends = edges[:-1][inside], edges[1:][inside]
    token = mix(span_hashes(LOWER[texts.data], starts, ends))
    bounds = np.searchsorted(starts, texts.offsets)
    first = np.zeros(len(token) + 1, bool)
    first[bounds[:-1]] = True
    again = np.zeros(len(token), bool)
    again[1:] = (token[1:] == token[:-1]) & ~first[1:-1]
    token[again] = _AGAIN
    before = np.concatenate([[np.uint64(0)], token[:-1]]) if len(token) else token
    before[first[:-1]] = 0
    pair = mix(before * _STEP + token, 1)
    both = np.stack([token, pair], axis=1).ravel() >> np.uint64(64 - BITS)
    return both.astype(np.int64), 2 * bounds


def fit(rows: list[tuple[int, np.ndarray, np.ndarray]], passes: int = 4, rate: float = 0.3, flat: float = 0.05, ridge: float = 0.5) -> np.ndarray:
    """Follow the regularised leader over (label, weight numbers, values); the last weight is the bias."""
    sums, squares = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        total = sums[at]
        return np.where(np.abs(total) > flat, (np.sign(total) * flat - total) / ((1 + np.sqrt(squares[at])) / rate + ridge), 0)

    random = np.random.default_rng(0)
    for _ in range(passes):
        for i in random.permutation(len(rows)):
            label, at, values = rows[i]
            now = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(now @ values, -30, 30))) - label) * values
            sums[at] += slope - (np.sqrt(squares[at] + slope**2) - np.sqrt(squares[at])) / rate * now
            squares[at] += slope**2
    return weights(slice(None)).astype(np.float32)


def learn_quality(docs: DataFrame, labels: DataFrame, size: int = SAMPLE) -> np.ndarray:
    """Weights learned from texts of ``docs`` (id, text) and ``labels`` (id, label 0 or 1).

    At most ``size`` documents per label are used. Without any, all weights are 0 and all scores 0.5.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                grams, bounds = hashed_grams(chunk)
                out = [np.unique(grams[a:b], return_counts=True) for a, b in pairwise(bounds)]
                columns = [batch.column(i).slice(chunk.first, len(chunk)) for i in (0, 2)]
                at = pa.array([o[0].astype(np.int32) for o in out], pa.list_(pa.int32()))
                values = pa.array([(o[1] / np.sqrt(max(1, o[1].sum()))).astype(np.float32) for o in out], pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([*columns, at, values], ["id", "label", "at", "values"])

    chosen = sample_per_label(labels.where("label in (0, 1)").dropDuplicates(["id"]), size)
    rows = docs.join(F.broadcast(chosen), "id").select("id", "text", F.col("label").cast("int"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(features, f"id {kind}, label int, at array<int>, values array<float>").toPandas().sort_values("id")
    bias = 1 << BITS
    triples = zip(found["label"], found["at"], found["values"], strict=True)
    return fit([(y, np.append(at, bias).astype(np.int64), np.append(x, 1.0)) for y, at, x in triples])


def score_quality(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``score``, the probability of label 1 for each whole text; a null text counts as empty.

    A column of this name is replaced.
    """
    where = docs.columns.index(text)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        out = []
        for chunk in chunks(batch.column(where)):
            grams, bounds = hashed_grams(chunk)
            total = sums_by_run(weights[grams].astype(np.float64), bounds) / np.sqrt(np.maximum(1, np.diff(bounds)))
            out.append(1 / (1 + np.exp(-np.clip(total + weights[-1], -30, 30))))
        return [pa.array(np.concatenate(out))]

    return add_columns(docs, [StructField("score", DoubleType())], compute)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels."""
    docs = documents(spark, folder, "doc_id", "text").withColumn("held_out", fold("doc_id", 3) == 1)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold("doc_id", 3) != 1)
    weights = learn_quality(docs.select(F.col("doc_id").alias("id"), "text"), labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label")))
    return score_quality(docs, weights).drop("text").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
