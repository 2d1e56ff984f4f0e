"""Demand features, model inputs and time splits.

All per-series features share one window by (item_id, store_id) in date order,
so the feature build moves the packed wide rows and the prices, never the long
rows, and sorts the long rows once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from shelfcast.functions.exprs import SERIES
from shelfcast.session import work_dir

LAGS = (1, 7, 14, 28)
ROLLING = (7, 28)
HISTORY_ROWS = max(LAGS + ROLLING)

FEATURE_COLUMNS = [
    "item_id",
    "store_id",
    "sales",
    "date",
    "wm_yr_wk",
    "wday",
    "month",
    "year",
    "event_name_1",
    "sell_price",
    "sales_lag_1",
    "sales_lag_7",
    "sales_lag_14",
    "sales_lag_28",
    "rolling_avg_7",
    "rolling_avg_28",
    "rolling_std_7",
    "rolling_std_28",
    "month_to_date_sales",
    "month_to_date_sales_prior",
]


def add_features(rows: DataFrame) -> DataFrame:
    """Lag, rolling and month-to-date columns over (series, date) rows.

    Lags and rolling frames count rows, not days.  Rolling frames end one row
    before the current one; ``rolling_std_*`` is the sample deviation (NULL
    with fewer than two rows).  ``month_to_date_sales`` includes the current
    day, ``month_to_date_sales_prior`` stops the row before it.

    Rolling and month-to-date values are differences of exact running totals, so
    a row costs the same whatever the length of the frame, and one ordering of
    the series' rows by date serves all columns.
    """
    series = Window.partitionBy(*SERIES).orderBy("date")
    so_far = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    units = F.col("sales").cast("bigint")
    square = units * units
    # The sum of squares may exceed a bigint, so its upper and lower bits are added up apart.
    totals = {"_n": F.count("sales"), "_sum": F.sum(units), "_high": F.sum(F.shiftright(square, 20)), "_low": F.sum(square.bitwiseAND(F.lit(2**20 - 1)))}
    same_month = [F.lag(c).over(series).eqNullSafe(F.col(c)) for c in ("year", "month")]
    summed = rows.select("*", *[F.coalesce(total.over(so_far), F.lit(0)).alias(name) for name, total in totals.items()], (~(same_month[0] & same_month[1])).alias("_new_month"))

    def rolling(name: str, k: int) -> Column:
        """The total of the ``k`` rows before the current one."""
        until, before = (F.coalesce(F.lag(name, rows_back).over(series), F.lit(0)) for rows_back in (1, k + 1))
        return (until - before).cast("double").alias(f"{name}_{k}")

    today = {"_n": F.col("sales").isNotNull().cast("bigint"), "_sum": F.coalesce(units, F.lit(0))}
    cols = [F.lag("sales", k).over(series).alias(f"sales_lag_{k}") for k in LAGS]
    cols += [rolling(name, k) for name in totals for k in ROLLING]
    cols += [
        F.last(F.when(F.col("_new_month"), F.col(name) - today[name]), ignorenulls=True).over(so_far).alias(f"{name}_until_month")
        for name in today
    ]

    def month_to_date(n: Column, total: Column) -> Column:
        return F.when(n > F.col("_n_until_month"), total - F.col("_sum_until_month"))

    months = [
        month_to_date(F.col("_n"), F.col("_sum")).alias("month_to_date_sales"),
        month_to_date(F.col("_n") - today["_n"], F.col("_sum") - today["_sum"]).alias("month_to_date_sales_prior"),
    ]
    squares = {k: F.col(f"_high_{k}") * 2.0**20 + F.col(f"_low_{k}") for k in ROLLING}
    spread = {k: F.col(f"_n_{k}") * squares[k] - F.col(f"_sum_{k}") * F.col(f"_sum_{k}") for k in ROLLING}
    averages = [F.try_divide(f"_sum_{k}", f"_n_{k}").alias(f"rolling_avg_{k}") for k in ROLLING]
    deviations = [
        F.when(F.col(f"_n_{k}") > 1, F.sqrt(F.greatest(spread[k], F.lit(0.0)) / (F.col(f"_n_{k}") * (F.col(f"_n_{k}") - 1)))).alias(f"rolling_std_{k}")
        for k in ROLLING
    ]
    helpers = [*totals, "_new_month", *[f"{name}_{k}" for name in totals for k in ROLLING], *[f"{name}_until_month" for name in today]]
    return summed.select("*", *cols).select("*", *months, *averages, *deviations).drop(*helpers)


def build_features(priced: DataFrame) -> DataFrame:
    """The modeling table from long sales with calendar columns and prices.

    ``priced`` is clustered by series (see ``sales_long_with_prices``), so the
    windows run without moving the long rows.  Rows without a full 28-row
    history are dropped.
    """
    return add_features(priced).where(F.col("sales_lag_28").isNotNull()).select(*FEATURE_COLUMNS)


def _store_codes(df: DataFrame, value_col: str) -> DataFrame:
    """0-based code of each distinct value within its store, ascending.

    The values are dealt out in ranges, numbered within each range and shifted by
    the number of the store's values in earlier ranges, so that no task needs all
    values of a store. The ranges are stored, as drawing them again could move them.
    """
    distinct = df.select("store_id", value_col).distinct()
    work_dir(df.sparkSession)
    ranges = distinct.repartitionByRange("store_id", value_col).withColumn("_range", F.spark_partition_id()).checkpoint()
    counts = ranges.groupBy("store_id", "_range").agg(F.count("*").alias("_count"))
    by_store = counts.groupBy("store_id").agg(F.collect_list(F.struct("_range", "_count")).alias("_counts"))
    placed = ranges.join(F.broadcast(by_store), "store_id")  # one row per store, one entry per range that it reaches into
    earlier = F.filter("_counts", lambda c: c["_range"] < F.col("_range"))
    before = F.aggregate(earlier, F.lit(0).cast("long"), lambda total, c: total + c["_count"])
    within = F.row_number().over(Window.partitionBy("store_id", "_range").orderBy(value_col))
    return placed.select("store_id", value_col, (before + within - 1).cast("int").alias("code"))


def category_codes(rows: DataFrame) -> DataFrame:
    """(store_id, column, value, code) for item_id and event_name_1 ('None' for null)."""
    events = rows.select("store_id", F.coalesce(F.col("event_name_1"), F.lit("None")).alias("value"))
    items = rows.select("store_id", F.col("item_id").alias("value"))
    return (
        _store_codes(items, "value")
        .select("store_id", F.lit("item_id").alias("column"), "value", "code")
        .unionByName(_store_codes(events, "value").select("store_id", F.lit("event_name_1").alias("column"), "value", "code"))
    )


MATRIX_COLUMNS = [
    "item_id",
    "store_id",
    "date",
    "sales",
    "item_code",
    "event_code",
    "price",
    "price_missing",
    "month_to_date",
    "wday",
    "month",
    "year",
    "sales_lag_1",
    "sales_lag_7",
    "sales_lag_14",
    "sales_lag_28",
    "rolling_avg_7",
    "rolling_avg_28",
    "rolling_std_7",
    "rolling_std_28",
]

# Numeric model inputs of the matrix, in a fixed order.
MODEL_INPUTS = [
    "item_code",
    "event_code",
    "price",
    "price_missing",
    "month_to_date",
    "wday",
    "month",
    "year",
    "sales_lag_1",
    "sales_lag_7",
    "sales_lag_14",
    "sales_lag_28",
    "rolling_avg_7",
    "rolling_avg_28",
    "rolling_std_7",
    "rolling_std_28",
]


def model_matrix(features: DataFrame) -> DataFrame:
    """Numeric model inputs per feature row.

    Item and event get store-level 0-based codes (null event read as 'None');
    a missing price is imputed with the series' mean price (0 if it has none)
    and flagged; the leak-free month-to-date (0 where null) replaces the one
    that includes the current day.  The code tables hold one row per distinct
    (store, value): the item codes meet the series-clustered rows with a small
    shuffle; the event codes, at most one per store and calendar event, go to every task.
    """
    rows = features.withColumn("_event", F.coalesce(F.col("event_name_1"), F.lit("None")))
    items = _store_codes(rows.select("store_id", "item_id"), "item_id").withColumnRenamed("code", "item_code")
    events = _store_codes(rows.select("store_id", "_event"), "_event").withColumnRenamed("code", "event_code")
    series_price = F.avg("sell_price").over(Window.partitionBy(*SERIES))
    out = (
        rows.withColumn("_mean_price", series_price)
        .join(items, ["store_id", "item_id"])
        .join(F.broadcast(events), ["store_id", "_event"])
        .select(
            "*",
            F.coalesce(F.col("sell_price"), F.col("_mean_price"), F.lit(0.0)).alias("price"),
            F.col("sell_price").isNull().cast("int").alias("price_missing"),
            F.coalesce(F.col("month_to_date_sales_prior"), F.lit(0)).cast("bigint").alias("month_to_date"),
        )
    )
    return out.select(*MATRIX_COLUMNS)


def time_split(df: DataFrame, test_days: int = 28) -> DataFrame:
    """Add ``split``: 'test' for the last ``test_days`` days before the latest date."""
    last = df.agg(F.max("date")).first()[0]
    cut = F.date_sub(F.lit(last).cast("date"), test_days)
    return df.withColumn("split", F.when(F.col("date") > cut, "test").otherwise("train"))


def validation_split(df: DataFrame, test_days: int = 28, valid_days: int = 28) -> DataFrame:
    """Add ``split`` per store: test window, the validation window before it, train.

    The store's latest date comes from a grouped aggregate (one small row per
    store) sent to every task, so no task ever holds a whole store and the rows
    stay where they are.
    """
    last = df.groupBy("store_id").agg(F.max("date").alias("_last"))
    s = F.date_sub(F.col("_last"), test_days)
    split = (
        F.when(F.col("date") > s, "test")
        .when(F.col("date") > F.date_sub(s, valid_days), "valid")
        .otherwise("train")
    )
    return df.join(F.broadcast(last), "store_id").withColumn("split", split).drop("_last")


NUMERIC_FEATURES = [
    ("sales", "bigint"),
    ("wm_yr_wk", "int"),
    ("wday", "int"),
    ("month", "int"),
    ("year", "int"),
    ("sell_price", "double"),
    ("sales_lag_1", "bigint"),
    ("sales_lag_7", "bigint"),
    ("sales_lag_14", "bigint"),
    ("sales_lag_28", "bigint"),
    ("rolling_avg_7", "double"),
    ("rolling_avg_28", "double"),
    ("rolling_std_7", "double"),
    ("rolling_std_28", "double"),
    ("month_to_date_sales", "bigint"),
    ("month_to_date_sales_prior", "bigint"),
]

# Integer types by width with their ranges, narrowest first; a column fits a
# type when its range lies strictly inside the type's bounds.
INTEGER_TYPES = [
    ("tinyint", -128, 127),
    ("smallint", -32768, 32767),
    ("int", -2147483648, 2147483647),
    ("bigint", -9223372036854775808, 9223372036854775807),
]
FLOAT_MAX = 3.4028235e38


def narrow_type_plan(df: DataFrame, columns: list[tuple[str, str]] | None = None) -> DataFrame:
    """(column, lo, hi, target_type): the narrowest type holding each numeric column.

    One aggregate pass computes every minimum and maximum; the plan is then
    built from that single row with ``stack``.
    """
    columns = columns or NUMERIC_FEATURES
    aggs = []
    for name, _ in columns:
        aggs += [F.min(name).cast("double").alias(f"lo_{name}"), F.max(name).cast("double").alias(f"hi_{name}")]
    bounds = df.agg(*aggs)
    stack = "stack({n}, {args}) as (column, kind, lo, hi)".format(
        n=len(columns),
        args=", ".join(f"'{name}', '{kind}', lo_{name}, hi_{name}" for name, kind in columns),
    )
    rows = bounds.selectExpr(stack)
    lo, hi, kind = F.col("lo"), F.col("hi"), F.col("kind")
    integer_target = F.lit(None).cast("string")
    for tname, tmin, tmax in reversed(INTEGER_TYPES):
        integer_target = F.when((lo > F.lit(tmin)) & (hi < F.lit(tmax)), F.lit(tname)).otherwise(integer_target)
    float_target = F.when((lo > F.lit(-FLOAT_MAX)) & (hi < F.lit(FLOAT_MAX)), F.lit("float")).otherwise(F.lit("double"))
    target = (
        F.when(lo.isNull(), kind)
        .when(kind.isin("double", "float"), float_target)
        .otherwise(F.coalesce(integer_target, kind))
    )
    return rows.select("column", "lo", "hi", target.alias("target_type"))


def missing_price_weeks(long_cal: DataFrame, prices: DataFrame) -> DataFrame:
    """Weeks with recorded sales but no non-null price for that store and item."""
    weekly = long_cal.groupBy("store_id", "item_id", "wm_yr_wk").agg(
        F.sum("sales").cast("bigint").alias("sales"), F.count("*").alias("days")
    )
    priced = prices.where(F.col("sell_price").isNotNull()).select("store_id", "item_id", "wm_yr_wk")
    return weekly.join(priced, ["store_id", "item_id", "wm_yr_wk"], "left_anti")
