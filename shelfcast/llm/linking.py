"""Groups of near copies among documents, from similarity-preserving signatures.

Texts with the same shingles are one node. Nodes that agree on a band of their signatures meet in a
bucket, and the true overlap of their shingles decides about a link. No bucket is expanded into all its
pairs: each node is first compared with one node per bucket. Most buckets then hold a single connected
group and are done. The nodes of the others are laid beside what most of their neighbours have in common:
two nodes can only be close if both hold nearly all of it, or if they share a shingle beyond it. Only such
pairs are compared, so that no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from shelfcast.llm.components import connected_components, joined_components
from shelfcast.llm.frames import add_columns, checkpointed
from shelfcast.llm.shingles import overlap, shingles, sums_by_run
from shelfcast.llm.words import chunks, mix

SIMILARITY = 0.8
BANDS = 16
# So many texts at most show what a neighbourhood has in common. The choice affects speed, not results.
SAMPLE = 64
# Makes signatures: (shingle hashes, bounds by text) to one row of 64-bit values per text.
Sign = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _distinct(found: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Drop repeated shingles of each text."""
    of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((found, of))
    found, of = found[order], of[order]
    keep = np.ones(len(found), bool)
    keep[1:] = (found[1:] != found[:-1]) | (of[1:] != of[:-1])
    return found[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]


def _nodes(texts: pa.Array, weighted: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Shingles of each chunk, their bounds, and the node number of each text."""
    for chunk in chunks(texts):
        found, bounds = shingles(chunk)
        if not weighted:
            found, bounds = _distinct(found, bounds)
        yield found, bounds, mix(sums_by_run(mix(found, 7), bounds)).astype(np.int64)


def _signed(docs: DataFrame, sign: Sign, weighted: bool) -> DataFrame:
    """(id, node, size, bands): node and bands are null for a text without words."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        nodes, sizes, bands = [], [], []
        for found, bounds, node in _nodes(batch.column(1), weighted):
            size = np.diff(bounds)
            signature = sign(found, bounds)
            rows = signature.reshape(len(size), BANDS, -1)
            value = np.zeros(rows.shape[:2], np.uint64)
            for k in range(rows.shape[2]):
                value = mix(value + rows[:, :, k], 3)
            value = mix(value + np.arange(BANDS, dtype=np.uint64), 5).astype(np.int64)
            empty = size == 0
            nodes.append(pa.array(node, mask=empty))
            sizes.append(pa.array(size))
            lists = pa.ListArray.from_arrays(np.arange(0, value.size + 1, BANDS, dtype=np.int32), value.ravel())
            bands.append(pa.compute.if_else(pa.array(empty), pa.scalar(None, lists.type), lists))
        return [pa.concat_arrays(nodes), pa.concat_arrays(sizes), pa.concat_arrays(bands)]

    fields = [StructField("node", LongType()), StructField("size", LongType()), StructField("bands", ArrayType(LongType()))]
    return add_columns(docs, fields, compute).drop("text")


def _contents(docs: DataFrame, nodes: DataFrame, weighted: bool) -> DataFrame:
    """(node, content): the sorted shingles of each node, cut to 32 bits."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        found_nodes, contents = [], []
        for found, bounds, node in _nodes(batch.column(names.index("text")), weighted):
            of = np.repeat(np.arange(len(node), dtype=np.uint64), np.diff(bounds)) << np.uint64(32)
            flat = (np.sort(of | found >> np.uint64(32)) & np.uint64(0xFFFFFFFF)).astype("<u4")
            found_nodes.append(pa.array(node))
            offsets = pa.py_buffer((4 * bounds).astype(np.int32))
            contents.append(pa.Array.from_buffers(pa.binary(), len(node), [None, offsets, pa.py_buffer(flat)]))
        return [pa.concat_arrays(found_nodes), pa.concat_arrays(contents)]

    rows = docs.join(nodes, "id")
    names = rows.columns
    made = add_columns(rows, [StructField("made", LongType()), StructField("content", BinaryType())], compute)
    # Rows that repeat an id may hold another text.
    return made.where("made = node").select("node", "content").dropDuplicates(["node"])


def _linked(pairs: DataFrame, contents: DataFrame, weighted: bool, similarity: float) -> DataFrame:
    """Those (a, b) pairs whose shingles overlap enough."""

    def side(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        values = [np.frombuffer(v.as_buffer(), "<u4") for v in column]
        return np.concatenate(values).astype(np.uint64), np.concatenate([[0], np.cumsum([len(v) for v in values])])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = batch.slice(first, 256)
                close = overlap(side(rows.column(2)), side(rows.column(3)), weighted) >= similarity
                yield rows.select([0, 1]).filter(pa.array(close))

    left = contents.select(F.col("node").alias("a"), F.col("content").alias("content_a"))
    right = contents.select(F.col("node").alias("b"), F.col("content").alias("content_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "content_a", "content_b").mapInArrow(compare, "a long, b long")


def _pair(x: str, y: str) -> list:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def _elements(content: pa.Scalar) -> np.ndarray:
    """The shingles of a content, each with the number of equal ones before it: a set that stands for a multiset."""
    values = np.frombuffer(content.as_buffer(), "<u4").astype(np.int64)
    return values << 32 | np.arange(len(values)) - np.searchsorted(values, values)


def _neighbourhoods(members: DataFrame, groups: DataFrame) -> DataFrame:
    """(main, node, size, component): nodes of the buckets that hold several groups, by the largest of these."""
    extents = groups.groupBy("component").agg(F.count("*").alias("extent"))
    known = groups.join(extents, "component")
    grouped = members.join(known, "node", "left").withColumn("component", F.coalesce("component", "node"))
    largest = F.max(F.struct(F.coalesce("extent", F.lit(1)), "component"))["component"]
    mixed = grouped.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), largest.alias("main"))
    rows = grouped.join(mixed.where("low != high"), "bucket")
    return rows.select("main", "node", "size", "component").distinct()


def _common(near: DataFrame, contents: DataFrame) -> DataFrame:
    """(main, common): the elements that most texts of a sample of each neighbourhood hold."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found = _elements(batch.column(1)[row])
                yield pa.RecordBatch.from_arrays([pa.repeat(batch.column(0)[row], len(found)), pa.array(found)], ["main", "element"])

    sample = near.groupBy("main", F.pmod(F.xxhash64("node"), F.lit(SAMPLE)).alias("place")).agg(F.min("node").alias("node"))
    texts = sample.groupBy("main").agg(F.count("*").alias("texts"))
    held = sample.join(contents, "node").select("main", "content").mapInArrow(split, "main long, element long")
    counts = held.groupBy("main", "element").agg(F.count("*").alias("holders")).join(texts, "main")
    return counts.where("2 * holders > texts").groupBy("main").agg(F.collect_list("element").alias("common"))


def _beside_common(near: DataFrame, contents: DataFrame) -> DataFrame:
    """``near`` with the number of common elements there are (n_common), those a node has (held), and its own ones beyond."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        n_common, held, beyond = [], [], []
        for content, common in zip(batch.column(names.index("content")), batch.column(names.index("common")), strict=True):
            found = _elements(content)
            shared = common.values.to_numpy() if common.is_valid else found[:0]
            extra = found[~np.isin(found, shared)]
            n_common.append(len(shared))
            held.append(len(found) - len(extra))
            beyond.append(extra)
        return [pa.array(n_common, pa.int64()), pa.array(held, pa.int64()), pa.array(beyond, pa.list_(pa.int64()))]

    rows = near.join(contents, "node").join(_common(near, contents), "main", "left")
    names = rows.columns
    fields = [StructField("n_common", LongType()), StructField("held", LongType()), StructField("beyond", ArrayType(LongType()))]
    return add_columns(rows, fields, compute).drop("content", "common")


def _links_between(near: DataFrame, contents: DataFrame, weighted: bool, similarity: float) -> DataFrame:
    """Links between nodes of one neighbourhood that belong to different groups."""
    beside = checkpointed(_beside_common(near, contents))
    closeness = F.col("held") / (F.col("size") + F.col("n_common") - F.col("held"))
    centres = beside.groupBy("main").agg(F.max(F.struct(closeness, "node", "component")).alias("centre"))
    centres = centres.select("main", F.col("centre.node").alias("centre"), F.col("centre.component").alias("inner"))
    rows = beside.join(centres, "main")
    outer = rows.where("component != inner").select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct()
    central = checkpointed(_linked(outer, contents, weighted, similarity))
    settled = central.select(F.col("a").alias("node"), F.col("b").alias("centre"), F.lit(True).alias("settled"))
    rows = rows.join(settled, ["node", "centre"], "left").withColumn("component", F.when(F.col("settled"), F.col("inner")).otherwise(F.col("component")))
    rows = checkpointed(rows.select("main", "node", "size", "component", "inner", "held", "beyond"))

    # Two sizes s and t need an overlap of at least part * (s + t).
    part = similarity / (1 + similarity)
    other = [F.col(c).alias(f"{c}2") for c in ("node", "size", "component", "held")]
    apart = (F.col("component") != F.col("component2")) & ((F.col("component2") == F.col("inner")) | (F.col("node") < F.col("node2")))
    alike = F.least("size", "size2") >= similarity * F.greatest("size", "size2")

    elements = rows.withColumn("element", F.explode("beyond")).drop("beyond")
    several = elements.groupBy("main", "element").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    elements = elements.join(several.select("main", "element"), ["main", "element"])
    # From the first element that two nodes share on, both hold as many as their overlap still needs.
    onwards = Window.partitionBy("main", "node").orderBy(F.desc("element"))
    elements = elements.withColumn("rest", F.row_number().over(onwards))
    missing = part * (F.col("size") + F.col("size2")) - F.least("held", "held2") - 1e-6
    others = elements.select("main", "element", F.col("rest").alias("rest2"), *other)
    sharing = elements.where("component != inner").join(others, ["main", "element"]).where(apart & alike & (F.least("rest", "rest2") >= missing))

    # Without such an element, the overlap is at most what either holds of the common ones.
    step = lambda size: F.floor(F.log(size) * 20)
    most = F.col("held") / part - F.col("size")
    whole = rows.where((F.col("component") != F.col("inner")) & (most >= similarity * F.col("size") - 1e-6))
    whole = whole.withColumn("step", F.explode(F.sequence(step(similarity * F.col("size")) - 1, step(most) + 1)))
    enough = F.least("held", "held2") >= part * (F.col("size") + F.col("size2")) - 1e-6
    holding = whole.join(rows.select("main", step(F.col("size")).alias("step"), *other), ["main", "step"]).where((F.col("component") != F.col("component2")) & alike & enough)

    pairs = sharing.select(*_pair("node", "node2")).union(holding.select(*_pair("node", "node2"))).distinct()
    return central.union(_linked(pairs, contents, weighted, similarity))


def near_copy_classes(docs: DataFrame, sign: Sign, weighted: bool, similarity: float = SIMILARITY, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, class_id, size) of every row: documents linked by near copies share the least id among them.

    Texts without words (null, empty or white space) are never copies of one another.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    signed = checkpointed(_signed(docs, sign, weighted))
    nodes = signed.where("node is not null").groupBy("node").agg(F.min_by(F.struct("id", "size", "bands"), "id").alias("first"))
    spread = nodes.select("node", "first.id", "first.size", F.explode("first.bands").alias("bucket"))
    order = F.struct(F.xxhash64("node", "bucket"), "node")
    hubs = spread.groupBy("bucket").agg(F.min(order)["node"].alias("hub"), F.count("*").alias("members")).where("members > 1")
    members = checkpointed(spread.join(hubs.drop("members"), "bucket"))
    contents = checkpointed(_contents(docs, members.select("id", "node").distinct(), weighted))

    first = members.where("node != hub").select(*_pair("node", "hub")).distinct()
    links = checkpointed(_linked(first, contents, weighted, similarity))
    groups = connected_components(links)

    near = checkpointed(_neighbourhoods(members, groups))
    more = checkpointed(_links_between(near, contents, weighted, similarity))
    if not more.isEmpty():
        groups = joined_components(groups, more)

    found = signed.drop("bands").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = found.where("node is not null").groupBy("component").agg(F.min("id").alias("class_id"))
    return found.join(least, "component", "left").select("id", F.coalesce("class_id", "id").alias("class_id"), "size")
