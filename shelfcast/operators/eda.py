"""Exploratory summaries: daily totals, weekday spread, intermittency, hierarchy.

These are the tables behind the usual demand charts; plotting is left to the
reader of the tables.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.reshape import day_names

HIST_BINS = 50
KDE_POINTS = 200
# Relative rank error of the approximate percentiles: 1 / accuracy.
PERCENTILE_ACCURACY = 10_000


def daily_totals(packed: DataFrame, days: list[str], calendar: DataFrame) -> DataFrame:
    """Per day column: its name, calendar date (NULL if none) and total sales.

    ``packed`` holds the day cells as the array ``cells`` (see ``pack_days``).
    Cells are exploded with their position, null cells included, and summed
    per position with map-side combining, so a day whose cells are all null
    still gets its row with total 0.
    """
    cells = packed.select(F.posexplode("cells").alias("_pos", "_v"))
    sums = cells.groupBy("_pos").agg(F.coalesce(F.sum("_v"), F.lit(0)).cast("bigint").alias("sales"))
    named = sums.select(F.element_at(day_names(days), F.col("_pos") + 1).alias("d"), "sales")
    return named.join(F.broadcast(calendar.select("d", "date")), "d", "left").select("d", "date", "sales")


def weekday_boxplot(totals: DataFrame, calendar: DataFrame) -> DataFrame:
    """Quartiles (linear interpolation), whiskers and outliers of daily totals per weekday."""
    rows = totals.where(F.col("date").isNotNull()).join(F.broadcast(calendar.select("date", "weekday")), "date")
    q = rows.groupBy("weekday").agg(
        F.count("*").alias("n"),
        F.percentile(F.col("sales").cast("double"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
    )
    q = q.select(
        "weekday",
        "n",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    ).withColumn("_iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - 1.5 * F.col("_iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("_iqr")
    x = F.col("sales").cast("double")
    stats = rows.join(q, "weekday").groupBy("weekday", "n", "q1", "median", "q3").agg(
        F.min(F.when(x >= lo_fence, x)).alias("whisker_low"),
        F.max(F.when(x <= hi_fence, x)).alias("whisker_high"),
        F.count(F.when((x < lo_fence) | (x > hi_fence), 1)).alias("outliers"),
    )
    return stats.select("weekday", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def zero_share(packed: DataFrame) -> DataFrame:
    """Per series id: recorded days, zero days and their share (row-local, no shuffle)."""
    recorded = F.filter("cells", lambda v: v.isNotNull())
    zeros = F.filter("cells", lambda v: v == 0)
    out = packed.select("id", F.size(recorded).cast("bigint").alias("days"), F.size(zeros).cast("bigint").alias("zero_days"))
    return out.withColumn("zero_share", F.when(F.col("days") > 0, F.col("zero_days") / F.col("days")))


def zero_share_mean(shares: DataFrame) -> DataFrame:
    return shares.agg(F.count("zero_share").alias("series"), F.avg("zero_share").alias("mean_zero_share"))


def histogram(values: DataFrame, column: str, bins: int = HIST_BINS) -> DataFrame:
    """Equal-width histogram between the minimum and maximum, empty bins kept.

    Bin b covers [lo + b*w, lo + (b+1)*w); the maximum falls in the last bin;
    when all values are equal they all fall in bin 0.  The range is one small
    aggregate; the counts are a grouped aggregate with map-side combining.
    """
    x = F.col(column)
    data = values.where(x.isNotNull())
    lo, hi = data.agg(F.min(x), F.max(x)).first()
    spark = values.sparkSession
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return grid.select("bin", F.lit(None).cast("double").alias("bin_low"), F.lit(None).cast("double").alias("bin_high"), F.lit(0).cast("bigint").alias("count"))
    w = (hi - lo) / bins
    if hi == lo:
        b = F.lit(0)
    else:
        b = F.least(F.floor((x - F.lit(lo)) / F.lit(w)).cast("int"), F.lit(bins - 1))
    counts = data.select(b.alias("bin")).groupBy("bin").count()
    return (
        grid.join(counts, "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + F.col("bin") * F.lit(w)).alias("bin_low"),
            (F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("bin_high"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
        .orderBy("bin")
    )


def gaussian_kde(values: DataFrame, column: str, points: int = KDE_POINTS) -> DataFrame:
    """Gaussian kernel density on an even grid, Scott's bandwidth s * n^(-1/5).

    Each value contributes to every grid point: every value row generates the
    fixed grid next to itself and the kernel terms are summed per point with
    map-side combining, so the shuffle carries at most ``points`` rows per task.
    """
    x = F.col(column)
    data = values.where(x.isNotNull()).select(x.cast("double").alias("_x"))
    n, s, lo, hi = data.agg(F.count("*"), F.stddev_samp("_x"), F.min("_x"), F.max("_x")).first()
    spark = values.sparkSession
    if not n or n < 2 or s is None or s == 0:
        h = None
    else:
        h = s * n ** (-0.2)
    if h is None:
        return spark.range(points).select(
            F.col("id").cast("int").alias("point"), F.lit(None).cast("double").alias("x"), F.lit(None).cast("double").alias("density")
        )
    start = lo - 3 * h
    step = ((hi + 3 * h) - start) / (points - 1)
    point = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    g = F.lit(start) + F.col("point") * F.lit(step)
    z = (g - F.col("_x")) / F.lit(h)
    sums = data.select("_x", point).groupBy("point").agg(F.sum(F.exp(F.lit(-0.5) * z * z)).alias("_k"))
    norm = n * h * math.sqrt(2 * math.pi)
    grid = spark.range(points).select(F.col("id").cast("int").alias("point"))
    return (
        grid.join(sums, "point", "left")
        .select(
            "point",
            (F.lit(start) + F.col("point") * F.lit(step)).alias("x"),
            (F.coalesce(F.col("_k"), F.lit(0.0)) / F.lit(norm)).alias("density"),
        )
        .orderBy("point")
    )


HIERARCHY_LEVELS = [
    ("state", "state_id"),
    ("store", "store_id"),
    ("category", "cat_id"),
    ("department", "dept_id"),
]


def sales_by_hierarchy(long: DataFrame) -> DataFrame:
    """Daily sales and active series per state, store, category, department and total.

    One pass: each row is expanded into its five (level, member) groups and
    aggregated with map-side combining, so a large store is pre-summed in every
    task before the shuffle.
    """
    members = F.array(
        *[F.struct(F.lit(level).alias("level"), F.col(c).alias("member")) for level, c in HIERARCHY_LEVELS],
        F.struct(F.lit("total").alias("level"), F.lit("all").alias("member")),
    )
    expanded = long.select("date", "sales", F.inline(members))
    return expanded.groupBy("date", "level", "member").agg(
        F.sum("sales").cast("bigint").alias("sales"), F.count("*").alias("series")
    )


def approx_quantiles(
    long: DataFrame, by: list[str], probs: list[float], names: list[str], extra: dict | None = None
) -> DataFrame:
    """Approximate percentiles of sales per group (relative rank error 1e-4).

    The percentile sketches merge across tasks, so a large group is summarised
    in pieces before the shuffle.  ``extra`` aggregates ride along in the same
    pass, under their names.
    """
    extra = extra or {}
    q = F.percentile_approx("sales", probs, PERCENTILE_ACCURACY)
    out = long.groupBy(*by).agg(F.count("*").alias("n"), q.alias("_q"), *[c.alias(n) for n, c in extra.items()])
    quantiles = [F.col("_q")[i].cast("bigint").alias(name) for i, name in enumerate(names)]
    return out.select(*by, "n", *quantiles, *extra)
