"""Sort series by demand pattern and by their share of the store's revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from shelfcast.functions.exprs import SERIES
from shelfcast.session import work_dir

# Limits of the mean days between sales and of the squared variation of sold units.
MOST_INTERVAL = 1.32
MOST_VARIATION = 0.49
# Revenue classes and the percentage of the store's revenue at which each ends.
REVENUE_CLASSES = {"A": 80, "B": 95}


def demand_statistics(dense: DataFrame, calendar: DataFrame, prices: DataFrame) -> DataFrame:
    """Per series: days since the first sale, days sold, interval, squared variation, pattern and revenue.

    ``dense`` has one row per series and day, ``prices`` one per series and week. Units are summed by
    week before the prices are joined. A week without a price earns nothing.
    """
    weeks = F.broadcast(calendar.select("date", "wm_yr_wk"))  # one row per day
    sold = F.col("sales") > 0
    weekly = dense.join(weeks, "date", "left").groupBy(*SERIES, "wm_yr_wk").agg(
        F.max("date").alias("last"),
        F.min(F.when(sold, F.col("date"))).alias("first"),
        F.count_if(sold).alias("sold_days"),
        F.sum("sales").alias("units"),
        F.sum(F.col("sales").cast("double") * F.col("sales")).alias("squares"),
    )
    earned = F.col("units") * F.coalesce(F.col("sell_price").cast("decimal(12,4)"), F.lit(0))
    series = weekly.join(prices, [*SERIES, "wm_yr_wk"], "left").groupBy(*SERIES).agg(
        F.coalesce(F.datediff(F.max("last"), F.min("first")) + 1, F.lit(0)).cast("long").alias("days"),
        F.sum("sold_days").alias("sold_days"),
        F.sum("units").cast("double").alias("_units"),
        F.sum("squares").alias("_squares"),
        F.round(F.sum(earned), 2).cast("decimal(28,2)").alias("revenue"),
    )
    often = F.col("interval") < MOST_INTERVAL
    even = F.col("size_cv2") < MOST_VARIATION
    squared = F.col("_units") * F.col("_units")
    return (
        series.withColumn("interval", F.when(F.col("sold_days") > 0, F.col("days") / F.col("sold_days")))
        .withColumn("size_cv2", F.when(F.col("sold_days") > 0, (F.col("sold_days") * F.col("_squares") - squared) / squared))
        .withColumn(
            "pattern",
            F.when(F.col("sold_days") == 0, "unsold")
            .when(often & even, "smooth")
            .when(often, "erratic")
            .when(even, "intermittent")
            .otherwise("lumpy"),
        )
        .select(*SERIES, "days", "sold_days", "interval", "size_cv2", "pattern", "revenue")
    )


def with_revenue_class(series: DataFrame) -> DataFrame:
    """Add ``revenue_class`` by the revenue that the better series of the store have together.

    Series are dealt out in ranges of (store, revenue), summed up within each range and shifted by the sums of
    the store's earlier ranges, so that no task needs all series of a store. The ranges are stored, as drawing
    them again could move them.
    """
    work_dir(series.sparkSession)
    best_first = [F.col("revenue").desc(), F.col("item_id")]
    ranges = series.repartitionByRange("store_id", *best_first).withColumn("_range", F.spark_partition_id()).checkpoint()
    sums = ranges.groupBy("store_id", "_range").agg(F.sum("revenue").alias("_sum"))
    by_range = Window.partitionBy("store_id").orderBy("_range")  # a store has few ranges
    earlier = F.sum("_sum").over(by_range) - F.col("_sum")
    sums = sums.select("store_id", "_range", earlier.alias("_earlier"), F.sum("_sum").over(Window.partitionBy("store_id")).alias("_store"))
    within = F.sum("revenue").over(Window.partitionBy("store_id", "_range").orderBy(*best_first)) - F.col("revenue")
    better = ranges.join(sums, ["store_id", "_range"]).withColumn("_better", F.col("_earlier") + within)
    grade = F.lit("C")
    for name, percent in reversed(REVENUE_CLASSES.items()):
        grade = F.when(F.col("_better") * 100 < F.col("_store") * percent, name).otherwise(grade)
    return better.select(*series.columns, grade.alias("revenue_class")).withColumn("revenue", F.col("revenue").cast("double"))
