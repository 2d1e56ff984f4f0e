"""Language identification with a small convolutional network over bytes.

Texts are cut into windows of a fixed number of bytes. Filters of several widths slide over the embedded
bytes of a window, each keeps its highest answer, and a softmax turns those into languages. The network is
trained in numpy on a bounded sample of labelled text; a document's languages are the mean over all of its
windows, weighted by letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from shelfcast.llm.frames import add_columns, documents
from shelfcast.llm.sampling import fold, sample_per_label
from shelfcast.llm.words import LOWER, chunks

WINDOW = 128
# Filters of each width in bytes.
FILTERS = {2: 8, 3: 12, 4: 12}
WIDEST = max(FILTERS)
EMBEDDING = 8
# The network learns from so many documents of each language, and from so many windows of each.
SAMPLE = 600
SAMPLE_WINDOWS = 4
UNKNOWN = "und"

IS_LETTER = np.zeros(256, bool)
IS_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
# Letters in lower case; every other byte reads as a space.
READ_AS = np.where(IS_LETTER, LOWER, 32).astype(np.uint8)


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that cover every text, each overlapping the next by a filter's width, and their text numbers."""
    step = WINDOW - WIDEST + 1
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-(sizes - WIDEST + 1) // step))
    of = np.repeat(np.arange(len(sizes)), counts)
    first = (np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)) * step
    at = (offsets[of] + first)[:, None] + np.arange(WINDOW)
    padded = np.append(READ_AS[data], np.uint8(32))
    return padded[np.where(at < offsets[of + 1][:, None], at, len(data))], of


@dataclass
class Network:
    """Parameters; filters are stored as wide as the widest, with zeros where a narrow one ends."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def _columns(self, windows: np.ndarray) -> np.ndarray:
        seen = sliding_window_view(self.embedding[windows], WIDEST, axis=1)
        return seen.transpose(0, 1, 3, 2).reshape(len(windows), -1, WIDEST * EMBEDDING)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Softmax over languages for each window."""
        answers = (self._columns(windows) @ self.filters).max(axis=1) + self.bias
        return self._softmax(np.maximum(answers, 0) @ self.output + self.output_bias)

    @staticmethod
    def _softmax(scores: np.ndarray) -> np.ndarray:
        raised = np.exp(scores - scores.max(axis=1, keepdims=True))
        return raised / raised.sum(axis=1, keepdims=True)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], least_steps: int = 1800, batch: int = 64) -> Network:
    """Fit the network with Adam on windows and the numbers of their languages."""
    random = np.random.default_rng(0)
    total = sum(FILTERS.values())
    used = np.zeros((WIDEST, EMBEDDING, total), np.float32)
    for i, width in enumerate(np.repeat(list(FILTERS), list(FILTERS.values()))):
        used[:width, :, i] = 1
    used = used.reshape(-1, total)
    net = Network(
        languages,
        random.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
        random.normal(0, 0.3, used.shape).astype(np.float32) * used,
        np.zeros(total, np.float32),
        random.normal(0, 0.3, (total, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    weights = [net.embedding, net.filters, net.bias, net.output, net.output_bias]
    means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    while step < least_steps:
        order = random.permutation(len(windows))
        for some in np.array_split(order, max(1, len(order) // batch)):
            x, n = windows[some], np.arange(len(some))
            columns = net._columns(x)
            every = columns @ net.filters
            best = every.argmax(axis=1)
            raw = np.take_along_axis(every, best[:, None], axis=1)[:, 0] + net.bias
            hidden = np.maximum(raw, 0)
            error = net._softmax(hidden @ net.output + net.output_bias)
            error[n, labels[some]] -= 1
            error /= len(some)
            back = error @ net.output.T * (raw > 0)
            seen = columns[n[:, None], best]  # what each filter saw where it answered most
            to_bytes = (back[:, :, None] * net.filters.T).reshape(len(some), total, WIDEST, EMBEDDING)
            embedding = np.zeros_like(net.embedding)
            np.add.at(embedding, x[n[:, None, None], best[:, :, None] + np.arange(WIDEST)], to_bytes)
            slopes = [embedding, np.einsum("nf,nfk->kf", back, seen) * used, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            step += 1
            for weight, mean, square, slope in zip(weights, means, squares, slopes, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                weight -= 0.004 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return net


def learn_languages(labelled: DataFrame, size: int = SAMPLE) -> Network | None:
    """Train on rows of (id, text, label): at most ``size`` documents per label. None without any text."""
    known = labelled.where("label is not null and text is not null")
    chosen = sample_per_label(known.select("id", "label"), size)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                found, of = cut_windows(chunk.data, chunk.offsets)
                found, of = found[(found != 32).any(axis=1)], of[(found != 32).any(axis=1)]
                random = np.random.default_rng(len(found))
                order = np.lexsort((random.random(len(of)), of))
                place = np.arange(len(of)) - np.searchsorted(of[order], of[order])
                keep = order[place < SAMPLE_WINDOWS]
                labels = batch.column(1).take(pa.array(of[keep] + chunk.first))
                yield pa.RecordBatch.from_arrays([pa.array([w.tobytes() for w in found[keep]], pa.binary()), labels], ["window", "label"])

    rows = labelled.select("id", "text").join(F.broadcast(chosen), "id").select("text", "label")
    found = rows.mapInArrow(windows, "window binary, label string").toPandas().sort_values(["label", "window"])
    if not len(found):
        return None
    languages = sorted(set(found["label"]))
    numbers = found["label"].map({name: i for i, name in enumerate(languages)}).to_numpy()
    return train(np.frombuffer(b"".join(found["window"]), np.uint8).reshape(-1, WINDOW), numbers, languages)


def identify_languages(docs: DataFrame, network: Network | None, text: str = "text", names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """Add the language and a score (0 to 1, the mean share of that language over the whole text).

    A text that is null or has no letter gets ``und`` and 0. Columns of these names are replaced.
    """
    lettered = docs.withColumn("_lettered", F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    where, last = docs.columns.index(text), len(docs.columns)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        found, scores = [], []
        for chunk in chunks(batch.column(where)):
            if network is None:
                found += [UNKNOWN] * len(chunk)
                scores.append(np.zeros(len(chunk)))
                continue
            windows, of = cut_windows(chunk.data, chunk.offsets)
            letters = (windows != 32).sum(axis=1)
            shares = np.zeros((len(chunk), len(network.languages)))
            some = np.flatnonzero(letters)
            for first in range(0, len(some), 128):
                at = some[first : first + 128]
                np.add.at(shares, of[at], network.probabilities(windows[at]) * letters[at, None])
            shares /= np.maximum(np.bincount(of, letters, len(chunk)), 1)[:, None]
            found += [network.languages[i] for i in shares.argmax(axis=1)]
            scores.append(np.minimum(shares.max(axis=1), 1.0))
        known = batch.column(last)
        return [pa.compute.if_else(known, pa.array(found), UNKNOWN), pa.compute.if_else(known, pa.array(np.concatenate(scores)), 0.0)]

    fields = [StructField(names[0], StringType()), StructField(names[1], DoubleType())]
    return add_columns(lettered, fields, compute).drop("_lettered")


def in_known_language(docs: DataFrame, least: float = 0.4) -> DataFrame:
    """Only documents whose language is recognised: no ``und``, and a score of ``least`` or more.

    Learns from the documents' own ``lang`` column; columns and texts stay as they are.
    """
    network = learn_languages(docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("label")))
    found = identify_languages(docs, network, names=("_found", "_share"))
    return found.where((F.col("_found") != UNKNOWN) & (F.col("_share") >= least)).select(*docs.columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of those that have one."""
    docs = documents(spark, folder, "doc_id", "text", "lang").withColumn("held_out", fold("doc_id", 3) == 1)
    network = learn_languages(docs.where("not held_out").select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("label")))
    return identify_languages(docs.drop("lang"), network).drop("text")
