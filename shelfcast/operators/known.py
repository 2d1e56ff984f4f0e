"""Sales features as they were known on the morning of each day, before late and corrected rows landed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from shelfcast.functions.exprs import SERIES
from shelfcast.operators.features import LAGS, ROLLING
from shelfcast.operators.feed import FEED_KEY

DAYS_BACK = max(LAGS + ROLLING)
MORNING_HOUR = 6


def feed_versions(valid: DataFrame) -> DataFrame:
    """Per series and day, the value that each later morning saw: ``versions`` of (seen_on, sales), oldest first.

    A row counts from the first morning after its load. Only the mornings of the next ``DAYS_BACK`` days are
    told apart, so that a day has at most one version more than that, however often it was loaded.
    """
    morning = F.date_add(F.to_date(F.col("loaded_at") - F.expr(f"INTERVAL {MORNING_HOUR} HOURS")), 1)
    seen = F.least(F.greatest(morning, F.date_add("date", 1)), F.date_add("date", DAYS_BACK + 1))
    latest = F.max(F.struct("loaded_at", F.col("sales").cast("long").alias("sales")))
    by_morning = valid.groupBy(*FEED_KEY, seen.alias("seen_on")).agg(latest["sales"].alias("sales"))
    return by_morning.groupBy(*FEED_KEY).agg(F.array_sort(F.collect_list(F.struct("seen_on", "sales"))).alias("versions"))


def _mean_and_deviation(values: Column) -> tuple[Column, Column]:
    """Mean and sample deviation of an array of whole numbers, from exact sums."""
    count = F.size(values)
    total = F.aggregate(values, F.lit(0.0), lambda s, v: s + v)
    squares = F.aggregate(values, F.lit(0.0), lambda s, v: s + v.cast("double") * v)
    spread = (count * squares - total * total) / (count * (count - 1))
    return F.when(count > 0, total / count), F.when(count > 1, F.sqrt(spread))


def features_as_known(history: DataFrame, valid: DataFrame) -> DataFrame:
    """One row per series and day of the valid feed rows, with features of the values known at 06:00 that day.

    ``history`` (item_id, store_id, date, sales) was known from the start. ``changed_days`` counts the days among
    the last ``DAYS_BACK`` whose known value is not the final one. A day without a row has no value.
    """
    days = history.select(*FEED_KEY, F.col("sales").cast("long").alias("_history")).join(feed_versions(valid), FEED_KEY, "full")
    final = F.coalesce(F.element_at("versions", -1)["sales"], F.col("_history"))
    days = days.withColumn("_final", final).withColumn("_number", F.unix_date("date"))
    window = Window.partitionBy(*SERIES).orderBy("_number").rangeBetween(-DAYS_BACK, -1)
    past = F.collect_list(F.struct(F.col("_number").alias("day"), "_history", "_final", "versions")).over(window)
    rows = days.withColumn("_past", past).where(F.col("versions").isNotNull())

    def known(day: Column) -> Column:
        seen = F.filter(day["versions"], lambda v: v["seen_on"] <= F.col("date"))
        value = F.when(F.size(seen) > 0, F.element_at(seen, -1)["sales"]).otherwise(day["_history"])
        return F.struct((F.col("_number") - day["day"]).alias("ago"), value.alias("known"), day["_final"].alias("final"))

    # Stored as a column of its own, so that the features below don't work it out again.
    rows = rows.select(*FEED_KEY, F.col("_final").alias("sales"), F.transform("_past", known).alias("_past"))

    def value_ago(days: int) -> Column:
        return F.get(F.filter("_past", lambda d: d["ago"] == days), F.lit(0))["known"]

    def values_within(days: int) -> Column:
        return F.transform(F.filter("_past", lambda d: (d["ago"] <= days) & d["known"].isNotNull()), lambda d: d["known"])

    columns = [value_ago(k).alias(f"sales_lag_{k}") for k in LAGS]
    rolling = {k: _mean_and_deviation(values_within(k)) for k in ROLLING}
    means = [mean.alias(f"rolling_avg_{k}") for k, (mean, _) in rolling.items()]
    deviations = [deviation.alias(f"rolling_std_{k}") for k, (_, deviation) in rolling.items()]
    changed = F.size(F.filter("_past", lambda d: ~d["known"].eqNullSafe(d["final"]))).cast("long")
    return rows.select(*FEED_KEY, "sales", *columns, *means, *deviations, changed.alias("changed_days"))
