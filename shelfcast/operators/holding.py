"""Follow each delivery through the stock, oldest units first.

Units enter and leave a series' stock in one order, so each unit has a place in
a queue: a delivery holds the places after all earlier ones, and by the end of a
day the first ``gone`` places have left. How long a delivery stayed then follows
from running sums over days and deliveries sorted by place; nothing is joined by range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from shelfcast.functions.exprs import SERIES
from shelfcast.operators.inventory import spread, stock_rollforward


def counted_units(rows: DataFrame, column: str) -> DataFrame:
    """Missing and negative units count as 0."""
    return rows.withColumn(column, F.greatest(F.coalesce(F.col(column), F.lit(0)), F.lit(0)).cast("long"))


def receipt_holding(snapshots: DataFrame, ledger: DataFrame, long: DataFrame, end_date, tasks: int = 0) -> DataFrame:
    """How long each receipt's units stayed in stock up to ``end_date``, and what that cost.

    A series starts with the stock of its first snapshot. Receipts dated after it, up to the end, are followed;
    sales that find no stock are lost. ``snapshots`` holds one daily holding cost per series.
    ``tasks`` shares the daily rows among that many tasks; 0 leaves it to Spark.
    """
    receipts, sales = counted_units(ledger, "units"), counted_units(long, "sales")
    first = snapshots.groupBy(*SERIES).agg(
        F.min("date").alias("_first"),
        F.min_by("stock_on_hand", "date").cast("long").alias("_opening"),
        F.max("daily_holding_cost").alias("_cost"),
    )
    by_date = Window.partitionBy(*SERIES).orderBy("date")
    later = F.lag("date").over(by_date).isNotNull()
    book = stock_rollforward(snapshots, receipts, sales, end_date, tasks)
    came = F.sum(F.when(F.col("_later"), F.col("received")).otherwise(0)).over(by_date)
    opening = F.first("book_stock").over(by_date)
    days = (
        book.withColumn("_later", later)
        .withColumn("_place", opening + came - F.col("book_stock"))
        .where("_later")
        .select(*SERIES, "date", "_place", F.lit(1).alias("_day"))
    )
    followed = receipts.join(first, SERIES).where((F.col("date") > F.col("_first")) & (F.col("date") <= F.lit(end_date)))
    in_turn = Window.partitionBy(*SERIES).orderBy("date", "receipt_id")
    ends = followed.withColumn("_place", F.col("_opening") + F.sum("units").over(in_turn.rowsBetween(Window.unboundedPreceding, 0)))
    # Both edges of a delivery's places: of the units before each, how many days did they stay in all?
    edges = ends.select(
        *SERIES, "date", "receipt_id", "units", "_first", "_cost", F.inline(F.array(*[
            F.struct((F.col("_place") - F.col("units")).alias("_place"), F.lit(-1).alias("_edge")),
            F.struct(F.col("_place"), F.lit(1).alias("_edge")),
        ]))
    )
    # Days on which all units before an edge had left come after it, also where the places are equal.
    rows = spread(edges.withColumn("_day", F.lit(0)).unionByName(days, allowMissingColumns=True), tasks, SERIES)
    before = Window.partitionBy(*SERIES).orderBy("_place", "_day").rowsBetween(Window.unboundedPreceding, 0)
    gone = F.max(F.when(F.col("_day") == 1, F.col("_place"))).over(Window.partitionBy(*SERIES))
    placed = (
        rows.withColumn("_days", F.sum("_day").over(before))
        .withColumn("_stayed", F.col("_place") * F.col("_days") - F.sum(F.col("_place") * F.col("_day")).over(before))
        .withColumn("_gone", gone)
        .where("_day = 0")
    )
    # Before its own date a delivery was not there, though its places had not left yet.
    absent = F.col("units") * (F.datediff("date", "_first") - 1)
    found = placed.groupBy(*SERIES, "receipt_id", "date", "units", "_first", "_cost").agg(
        (F.sum(F.col("_edge") * F.col("_stayed")) - F.max(absent)).alias("unit_days"),
        F.max("_days").alias("_days"),
        F.least(F.col("units"), F.greatest(F.max("_place") - F.max("_gone"), F.lit(0))).cast("long").alias("units_left"),
    )
    sold_out = F.when((F.col("units_left") == 0) & (F.col("units") > 0), F.date_add("_first", (F.col("_days") + 1).cast("int")))
    return found.select(
        "receipt_id", "store_id", "item_id", "date", "units", "units_left", "unit_days",
        sold_out.alias("sold_out_date"), (F.col("unit_days") * F.col("_cost")).alias("holding_cost"),
    )
