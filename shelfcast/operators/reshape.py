"""Reshaping: wide days to long rows, densifying series, seeded samples.

The wide table is turned long by packing its day cells into one array column
and exploding it.  Packing keeps the row compact through the one shuffle that
removes repeated wide rows, and exploding an array is far cheaper than a
per-column ``unpivot`` when there are a thousand day columns.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from shelfcast.functions.exprs import SERIES, seeded_order_key
from shelfcast.sources.tables import WIDE_ID_COLUMNS, day_columns

# Rows of a series-level table that one task sorts and windows without spilling,
# and the fewest that are worth a task of their own.
ROWS_PER_TASK = 300_000
LEAST_ROWS_PER_TASK = 100_000
# A shuffle into at most this many parts writes its rows as it reads them; one into more parts collects them in memory first.
DIRECT_PARTS = 200


def pack_days(wide: DataFrame, id_cols: list[str] | None = None) -> tuple[DataFrame, list[str]]:
    """Select the id columns plus one array column ``cells`` of the day cells.

    The array is written as one SQL expression, so a table with a thousand day
    columns costs one call into the JVM, not one per column.
    """
    id_cols = id_cols or WIDE_ID_COLUMNS
    days = day_columns(wide.columns)
    cells = "array(" + ", ".join(f"`{c}`" for c in days) + ") AS cells"
    return wide.selectExpr(*[f"`{c}`" for c in id_cols], cells), days


def day_names(days: list[str]) -> Column:
    """The day column names as one literal array, position i naming cell i."""
    return F.expr("array(" + ", ".join(f"'{c}'" for c in days) + ")")


def explode_days(packed: DataFrame, days: list[str], id_cols: list[str] | None = None) -> DataFrame:
    """(ids, cells) -> (ids, day_id, sales) for the non-null cells, in day order."""
    id_cols = id_cols or WIDE_ID_COLUMNS
    names = day_names(days)
    return (
        packed.select(*id_cols, F.posexplode("cells").alias("_pos", "sales"))
        .where(F.col("sales").isNotNull())
        .select(
            *id_cols,
            F.element_at(names, F.col("_pos") + 1).alias("day_id"),
            F.col("sales").cast("bigint").alias("sales"),
        )
    )


def unpivot_days(wide: DataFrame, id_cols: list[str] | None = None) -> DataFrame:
    """Wide day columns to rows of (ids, day_id, sales), null cells dropped, copies kept."""
    packed, days = pack_days(wide, id_cols)
    return explode_days(packed, days, id_cols)


def tasks_for(spark: SparkSession, rows: int) -> int:
    """How many tasks share ``rows`` rows, so that each can sort its part in memory."""
    parallel = min(spark.sparkContext.defaultParallelism, rows // LEAST_ROWS_PER_TASK)
    return max(1, parallel, -(-rows // ROWS_PER_TASK))


def share_distinct(rows: DataFrame, tasks: int, keys: list[str]) -> DataFrame:
    """Rows with equal ``keys`` once, shared by series among ``tasks`` tasks.

    A well compressed table is read by few tasks, whatever its number of rows. If the rows go to many tasks,
    they are therefore dealt out in two steps: the first needs no memory, the second starts from small parts.
    """
    shared = rows.repartition(min(tasks, DIRECT_PARTS), *SERIES).dropDuplicates(keys)
    return shared.repartition(tasks, *SERIES) if tasks > DIRECT_PARTS else shared


def dedupe_wide_by_series(packed: DataFrame, days: int) -> DataFrame:
    """Drop repeated wide rows, partitioning the rows by series on the way.

    Rows with equal ``id`` are copies, so sharing the rows by (item_id, store_id)
    both removes them and leaves the data clustered for every per-series window
    and join that follows: the long rows are never shuffled.  A
    packed row later becomes up to ``days`` rows, so the number of tasks follows
    the long rows, not the size of the packed ones.
    """
    tasks = tasks_for(packed.sparkSession, packed.count() * days)
    known = packed.where(F.col("item_id").isNotNull() & F.col("store_id").isNotNull() & F.col("id").isNotNull())
    return share_distinct(known, tasks, ["item_id", "store_id", "id"])


def last_recorded_day(wide: DataFrame, columns: list[str]) -> str | None:
    """The last of the day columns (in date order) that any row has a value in.

    Counts a month of columns at a time, starting with the latest.
    """
    for end in range(len(columns), 0, -28):
        latest = columns[max(0, end - 28) : end]
        counts = wide.agg(*[F.count(c) for c in latest]).first()
        filled = [c for c, n in zip(latest, counts) if n]
        if filled:
            return filled[-1]
    return None


def densify(wide: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per series and day from its first recorded day to the last recorded day of any series.

    Days without a count get sales 0 and ``was_filled`` true. The gaps are filled
    in the packed array of a wide row before it is exploded, so one scan and the
    one shuffle that removes repeated wide rows are all it takes.
    """
    known = calendar.where(F.col("d").isin(day_columns(wide.columns))).select("date", "d")
    by_date = {r.date: r.d for r in known.collect()}  # one row per calendar day
    last = last_recorded_day(wide, [by_date[d] for d in sorted(by_date)])
    by_date = {date: d for date, d in by_date.items() if last}
    start = min(by_date, default=datetime.date(1970, 1, 1))
    end = max((date for date, d in by_date.items() if d == last), default=start)
    days = [by_date.get(start + datetime.timedelta(n)) for n in range((end - start).days + 1)]
    cells = ", ".join(f"`{d}`" if d else "CAST(NULL AS INT)" for d in days)
    packed = dedupe_wide_by_series(wide.selectExpr("id", *SERIES, f"array({cells}) AS cells"), len(days))
    first = F.array_position(F.transform("cells", lambda c: c.isNotNull()), True).cast("int")
    known_from = packed.select(*SERIES, "cells", first.alias("_first")).where("_first > 0")
    rows = known_from.select(*SERIES, "_first", F.posexplode(F.slice("cells", F.col("_first"), len(days))).alias("_day", "_sales"))
    return rows.select(
        *SERIES,
        F.date_add(F.lit(start), F.col("_first") - 1 + F.col("_day")).alias("date"),
        F.coalesce("_sales", F.lit(0)).cast("bigint").alias("sales"),
        F.col("_sales").isNull().alias("was_filled"),
    )


def seeded_sample_ids(df: DataFrame, id_col: str, n: int, seed: int) -> DataFrame:
    """The first ``n`` distinct ids ordered by md5(seed || id), then id.

    A bounded top-n: each partition keeps its n best and the final merge sees at
    most n rows per partition.
    """
    ids = df.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    return ids.orderBy(seeded_order_key(seed, id_col), id_col).limit(n)


def seeded_fraction_ids(df: DataFrame, id_col: str, fraction: float, seed: int, buckets: int = 4096) -> DataFrame:
    """The first round(fraction * n) distinct ids (at least 1) in md5(seed || id), id order.

    The cut-off rank grows with the data, so it is found without a global
    sort: ids are bucketed by the first three hex digits of their key, bucket
    sizes are counted (at most ``buckets`` small rows), every bucket before the
    cut is kept whole and only the one bucket holding the cut is ranked.
    """
    ids = (
        df.select(id_col)
        .where(F.col(id_col).isNotNull())
        .distinct()
        .withColumn("_key", seeded_order_key(seed, id_col))
        .withColumn("_bucket", F.conv(F.substring("_key", 1, 3), 16, 10).cast("int"))
    )
    counts = ids.groupBy("_bucket").count().collect()
    total = sum(r["count"] for r in counts)
    if total == 0:
        return ids.select(id_col).limit(0)
    keep = max(1, int(round_half_up(fraction * total)))
    before = 0
    cut_bucket = None
    for r in sorted(counts, key=lambda r: r["_bucket"]):
        if before + r["count"] >= keep:
            cut_bucket = r["_bucket"]
            break
        before += r["count"]
    whole = ids.where(F.col("_bucket") < cut_bucket)
    ranked = ids.where(F.col("_bucket") == cut_bucket).withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy("_key", id_col))
    )
    part = ranked.where(F.col("_rank") <= keep - before)
    return whole.select(id_col).unionByName(part.select(id_col))


def round_half_up(x: float) -> float:
    """Round half away from zero, as SQL ``round`` does (Python rounds half to even)."""
    import math

    return math.floor(x + 0.5) if x >= 0 else -math.floor(-x + 0.5)


def first_k_per_group(df: DataFrame, group: str, value: str, k: int) -> DataFrame:
    """The k smallest distinct ``value`` of every ``group`` (all if fewer)."""
    distinct = df.select(group, value).where(F.col(value).isNotNull()).distinct()
    w = Window.partitionBy(group).orderBy(value)
    return distinct.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).select(group, value)
