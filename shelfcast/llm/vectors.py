"""Links between near-equal vectors of one label, found with binary codes.

Iterative quantisation learns rotations whose sign patterns are balanced and close to the data. Codes are
cut into 16-bit keys, one Hamming table each; vectors that agree on a key are compared by the cosine of
the original vectors. Equal vectors are one node, and no list of pairs leaves a task: for each vector only
the number of its links and one link towards its group go on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField

from shelfcast.llm.components import connected_components
from shelfcast.llm.frames import add_columns, checkpointed

COSINE = 0.98
# Vectors that the rotations are learned from. All vectors are coded and searched.
SAMPLE = 4096
KEY_BITS = 16
TABLES = 12
# A larger bucket is compared in square tiles of this many rows a side.
TILE = 1000
NEIGHBOURS = 32


def learn_rotations(sample: np.ndarray, count: int, steps: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """The mean of the sample and ``count`` rotations, each from another random start."""
    mean = sample.mean(axis=0)
    centred = sample - mean
    axes = np.linalg.svd(centred.T @ centred)[0]
    projected = centred @ axes
    found = []
    for start in range(count):
        turn = np.linalg.qr(np.random.default_rng(start).normal(size=axes.shape))[0]
        for _ in range(steps):
            left, _, right = np.linalg.svd(np.sign(projected @ turn).T @ projected)
            turn = (left @ right).T
        found.append(axes @ turn)
    return mean, np.stack(found)


def table_keys(vectors: np.ndarray, mean: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """One key per table for each vector."""
    width = min(KEY_BITS, vectors.shape[1])
    per_turn = vectors.shape[1] // width
    bits = np.stack([(vectors - mean) @ turn > 0 for turn in rotations], axis=1)[:, :, : per_turn * width]
    return (bits.reshape(len(vectors), -1, width) @ (1 << np.arange(width))).astype(np.int32)[:, :TABLES]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column as unit vectors, filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _close_pairs(group: np.ndarray, part: np.ndarray, apart: np.ndarray, vectors: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs in one group with at least this cosine. Groups are runs of rows.

    Where ``apart`` is set, only rows of different parts are compared.
    """
    starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    sizes = np.diff(np.append(starts, len(group)))
    small = np.repeat(sizes <= NEIGHBOURS, sizes)
    left, right = [], []
    for step in range(1, min(NEIGHBOURS, len(group))):
        i = np.flatnonzero((group[step:] == group[:-step]) & small[step:])
        i = i[~apart[i] | (part[i] != part[i + step])]
        if len(i):
            i = i[np.einsum("ij,ij->i", vectors[i], vectors[i + step]) >= cosine]
            left.append(i)
            right.append(i + step)
    for start, size in zip(starts[sizes > NEIGHBOURS], sizes[sizes > NEIGHBOURS], strict=True):
        rows = slice(start, start + size)
        close = np.triu(vectors[rows] @ vectors[rows].T >= cosine, 1)
        if apart[start]:
            close &= part[rows, None] != part[rows]
        i, j = np.nonzero(close)
        left.append(i + start)
        right.append(j + start)
    return (np.concatenate(left), np.concatenate(right)) if left else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def _compare(width: int, cosine: float):
    """Count links inside each tile: rows (node, links, root), where root is a linked node or itself."""

    def tile(rows: pa.Table) -> pa.RecordBatch:
        col = {n: rows.column(n).combine_chunks() for n in rows.column_names}
        num = {n: col[n].to_numpy() for n in ("bucket", "low", "high", "part", "number", "node", "copies")}
        vectors = _matrix(col["vector"], width)
        keys = col["keys"].flatten().to_numpy().reshape(len(vectors), -1)
        changed = np.any([num[n][1:] != num[n][:-1] for n in ("bucket", "low", "high")], axis=0)
        group = np.concatenate([[0], np.cumsum(changed)])
        i, j = _close_pairs(group, num["part"], num["low"] != num["high"], vectors, cosine)
        # A pair counts in the first table where its keys agree.
        first = (keys[i] == keys[j]).argmax(axis=1) == num["number"][i]
        i, j = i[first], j[first]
        links = np.bincount(i, num["copies"][j], len(vectors)) + np.bincount(j, num["copies"][i], len(vectors))
        root = np.arange(len(vectors))
        while True:
            old = root.copy()
            np.minimum.at(root, i, old[j])
            np.minimum.at(root, j, old[i])
            root = root[root]
            if (root == old).all():
                break
        some = links > 0
        columns = [num["node"][some], links[some].astype(np.int64), num["node"][root[some]]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "links", "root"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            place = [held.column(n).to_numpy() for n in ("bucket", "low", "high")]
            new = np.flatnonzero(np.any([p[1:] != p[:-1] for p in place], axis=0))
            if len(new):  # the last tile may go on in the next batch
                yield tile(held.slice(0, new[-1] + 1))
                held = held.slice(new[-1] + 1)
        if held is not None and held.num_rows:
            yield tile(held)

    return run


def link_vectors(rows: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for rows of (vec_id, embedding, label).

    Vectors are compared with those of the same label and length. A vector links with nothing if its label
    is null, or if it is null, empty, zero, or holds a null or a non-finite component. ``n_links`` counts the other
    rows linked directly, ``component_id`` is the least vec_id reachable by links, and ``kept`` marks it.
    """
    number = F.col("embedding")
    finite = F.forall(number, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    usable = F.col("label").isNotNull() & finite & F.exists(number, lambda x: x != 0)
    keyed = rows.select("vec_id", "label", F.when(usable, number).alias("vector"))
    keyed = keyed.withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("label", "vector")))
    keyed = checkpointed(keyed)
    nodes = keyed.where("node is not null").groupBy("node").agg(F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("copies"))
    nodes = checkpointed(nodes)
    sample = [r[0] for r in nodes.orderBy(F.xxhash64("node")).select("vector").limit(SAMPLE).collect()]
    width = nodes.agg(F.max(F.size("vector"))).first()[0] or 1
    learned = np.zeros((max(2, len(sample)), width))
    for i, vector in enumerate(sample):
        learned[i, : len(vector)] = vector
        learned[i] /= np.linalg.norm(learned[i])
    mean, rotations = learn_rotations(learned, -(-TABLES // max(1, width // KEY_BITS)))

    def keys(batch: pa.RecordBatch) -> list[pa.Array]:
        found = table_keys(_matrix(batch.column(2), width), mean, rotations)
        return [pa.ListArray.from_arrays(np.arange(0, found.size + 1, found.shape[1], dtype=np.int32), found.ravel())]

    coded = checkpointed(add_columns(nodes, [StructField("keys", ArrayType(IntegerType()))], keys))
    spread = coded.select("node", F.xxhash64("label", F.size("vector")).alias("kind"), F.posexplode("keys").alias("number", "key"))
    spread = spread.select("node", "number", F.xxhash64("kind", "number", "key").alias("bucket"))
    shared = spread.groupBy("bucket").count().where("count > 1")
    parts = F.ceil(F.col("count") / TILE).cast("int")
    members = spread.join(shared, "bucket").withColumn("part", F.pmod(F.xxhash64("node"), parts).cast("int"))
    tiles = F.transform(F.sequence(F.lit(0), parts - 1), lambda q: F.struct(F.least("part", q).alias("low"), F.greatest("part", q).alias("high")))
    tiled = members.withColumn("tile", F.explode(tiles)).select("node", "number", "bucket", "part", "tile.low", "tile.high")
    full = tiled.join(coded.drop("label"), "node").repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
    found = checkpointed(full.mapInArrow(_compare(width, cosine), "node long, links long, root long"))

    groups = connected_components(found.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = keyed.select("vec_id", "node").join(nodes.select("node", "copies"), "node", "left").join(links, "node", "left").join(groups, "node", "left")
    joined = joined.withColumn("component", F.coalesce("component", "node"))
    least = joined.where("node is not null").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return joined.join(least, "component", "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component_id", "vec_id")).alias("kept"),
    )


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
