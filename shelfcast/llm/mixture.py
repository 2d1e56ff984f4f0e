"""Mix document sources to target weights by weighted fair queueing.

Every document, in an order shuffled by a hash, gets the virtual time at which its source's queue would
finish it: the source's words so far divided by the source's target. Reading all queues in the order of
that time serves each source in proportion to its target, and the mix ends where the words read reach the
total budget. A source may be read more than once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.frames import checkpointed, documents

# Queues are cut into so many parts by hash, and virtual time into so many slots per unit, so that no
# running sum has to pass a whole source, or the whole queue, through one task.
PARTS = 4096


@dataclass(frozen=True)
class Plan:
    """How much of each source a mix takes.

    Sources in code point order, null last, weigh ``weights``, repeating. The mix holds ``share`` times the
    words of all documents. Each source is read ``least`` times in any case and ``most`` times at most;
    what a source cannot take goes to the others by weight.
    """

    weights: tuple[int, ...] = (5, 2, 1)
    share: float = 1.5
    least: float = 0.0
    most: int = 2


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, plan: Plan) -> DataFrame:
    """Per source: queue number, source_size and target in words. ``sizes``: source, source_size."""
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    room = (plan.most - plan.least) * F.col("source_size")
    ranked = (
        sizes.withColumn("queue", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, plan.weights)), ((F.col("queue") - 1) % len(plan.weights) + 1).cast("int")))
        .withColumn("room", room.cast("double"))
        .withColumn("budget", (plan.share - plan.least) * F.sum("source_size").over(everything))
    )
    # Sources fill up in the order of room per weight. The common level is that of the first one left.
    order = Window.orderBy(F.col("room") / F.col("weight"), "queue")
    filled = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = ranked.withColumn("level", (F.col("budget") - filled) / weights).withColumn("free", F.col("level") * F.col("weight") < F.col("room"))
    level = F.min_by("level", F.when(F.col("free"), F.col("room") / F.col("weight"))).over(everything)
    taken = F.when(F.col("free"), level * F.col("weight")).otherwise(F.col("room"))
    return levels.select("source", "queue", "source_size", (plan.least * F.col("source_size") + taken).alias("target"))


def _virtual_times(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Add queue, source_size, target and ``time``: when half of the document's first copy is served."""
    rows = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop("source")
    parts = rows.groupBy("queue", "part").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("queue", "part", F.coalesce(before, F.lit(0)).alias("before"))
    within = Window.partitionBy("queue", "part").orderBy("shuffled", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("served", F.sum("size").over(within)).join(parts, ["queue", "part"])
    return rows.withColumn("served", F.col("before") + F.col("served") - F.col("size") / 2).drop("before", "part")


def _copies(most: int) -> Column:
    """Virtual times of all copies of a document; none where its source has no words to take."""
    times = F.transform(F.sequence(F.lit(0), F.lit(most - 1)), lambda k: (k * F.col("source_size") + F.col("served")) / F.nullif("target", F.lit(0.0)))
    return F.filter(times, lambda t: t.isNotNull())


def _last_time(timed: DataFrame, budget: float) -> float:
    """The virtual time at which the words read from all queues reach the budget."""
    copies = timed.where("size > 0 and target > 0").select("queue", "id", "size", F.explode("times").alias("time"))
    copies = copies.withColumn("slot", F.floor(F.col("time") * PARTS))
    slots = copies.groupBy("slot").agg(F.sum("size").alias("words"))
    total = F.sum("words").over(Window.orderBy("slot"))
    reached = slots.withColumn("total", total).where(F.col("total") >= budget).orderBy("slot").first()
    if reached is None:
        return float("inf")
    order = Window.orderBy("time", "queue", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = copies.where(F.col("slot") == reached["slot"]).withColumn("total", F.sum("size").over(order) + (reached["total"] - reached["words"]))
    return inside.where(F.col("total") - F.col("size") / 2 <= budget).agg(F.max("time")).first()[0] or reached["slot"] / PARTS


def mix_sizes(docs: DataFrame, plan: Plan, id_column: str = "doc_id", text: str = "text", source: str = "source", keep: tuple[str, ...] = ()) -> DataFrame:
    """What the mix takes of each document: one row per input row.

    Returns id, size (words), source_size, target (words wanted of its source), taken (words taken,
    repeats counted) and ``times``, the virtual times of the copies taken. A null or empty text has size
    0 and is never taken; a source without words has target 0. Whole documents are taken, so a source ends within half a
    document of its share, but never before it was read as often as the plan's ``least`` says.
    Equal ids in one source are told apart by nothing, and all rows stay. The order depends only on ids.
    ``keep`` names further columns to return.
    """
    shuffled = F.xxhash64(id_column)
    sized = checkpointed(
        docs.select(
            F.col(id_column).alias("id"),
            F.col(source).alias("source"),
            word_count(F.col(text)).alias("size"),
            shuffled.alias("shuffled"),
            F.pmod(shuffled, F.lit(PARTS)).cast("int").alias("part"),
            *keep,
        )
    )
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), plan)
    timed = checkpointed(_virtual_times(sized, targets).withColumn("times", _copies(plan.most)).drop("shuffled", "served"))
    words = timed.agg(F.sum("size")).first()[0] or 0
    last = _last_time(timed, plan.share * words)
    taken = F.when(F.col("size") > 0, F.filter("times", lambda t, copy: (t <= last) | (copy < int(plan.least)))).otherwise(F.array().cast("array<double>"))
    rows = timed.withColumn("times", F.coalesce(taken, F.array().cast("array<double>")))
    return rows.select("id", "size", "source_size", "target", (F.size("times") * F.col("size")).alias("taken"), "times", *keep)


def mix_documents(docs: DataFrame, plan: Plan, id_column: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mixed corpus: whole documents, once for each time they are taken.

    Documents are dealt out by a row number, and each partition is in the order of virtual time, so every file of the
    result is a mix of its own. Ids may repeat or be null. Columns are those of ``docs``.
    """
    # Stored, so that rows have the same numbers on both sides of the join.
    numbered = checkpointed(docs.withColumn("_mixed_row", F.monotonically_increasing_id()))
    taken = mix_sizes(numbered, plan, id_column, text, source, ("_mixed_row",)).select("_mixed_row", F.explode("times").alias("_mixed_time"))
    return numbered.join(taken, "_mixed_row").sortWithinPartitions("_mixed_time").select(docs.columns)


def mixed_document_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of half as much again as all documents takes of each document."""
    rows = mix_sizes(documents(spark, folder, "doc_id", "text", "source"), Plan())
    return rows.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")
