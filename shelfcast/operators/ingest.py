"""Validation and cleaning of the input tables.

Each function takes raw DataFrames and returns the cleaned table; writing is
left to the caller (see ``shelfcast.plans``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql import types as T

from shelfcast.functions.exprs import SERIES, clip_zero
from shelfcast.operators.reshape import DIRECT_PARTS, day_names, dedupe_wide_by_series, explode_days, pack_days, share_distinct, tasks_for
from shelfcast.sources.tables import WIDE_ID_COLUMNS

LONG_COLUMNS = [*WIDE_ID_COLUMNS, "day_id", "date", "sales"]
LONG_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in [*WIDE_ID_COLUMNS, "day_id"]]
    + [T.StructField("date", T.DateType()), T.StructField("sales", T.LongType())]
)


def sales_long(wide: DataFrame, calendar: DataFrame) -> DataFrame:
    """Wide sales to one row per (series, day) with a recorded count.

    Repeated wide rows count once; rows with a null key are rejected; day
    columns without a calendar day are dropped by the inner join.  The output
    is clustered by series (one shuffle of the packed wide rows).  The calendar
    has one row per day, so it is broadcast: its size is bounded by the span of
    days, not by the number of series.
    """
    packed, days = pack_days(wide)
    long = explode_days(dedupe_wide_by_series(packed, len(days)), days)
    cal = F.broadcast(calendar.select(F.col("d").alias("day_id"), "date"))
    return long.join(cal, "day_id").select(*LONG_COLUMNS)


def sales_long_with_calendar(wide: DataFrame, calendar: DataFrame) -> DataFrame:
    """Long sales with the calendar columns the features need."""
    packed, days = pack_days(wide)
    long = explode_days(dedupe_wide_by_series(packed, len(days)), days)
    cal = F.broadcast(
        calendar.select(
            F.col("d").alias("day_id"), "date", "wm_yr_wk", "wday", "month", "year", "weekday", "event_name_1"
        )
    )
    return long.join(cal, "day_id")


def sales_long_with_prices(wide: DataFrame, calendar: DataFrame, prices: DataFrame, by_store: bool = False) -> DataFrame:
    """Long sales with the calendar columns and the week's price, null where it has none.

    A series' prices meet its packed wide row as one map, before the row becomes
    long rows: only packed rows are ever moved.  With ``by_store`` they are also
    sorted into ranges of (store_id, item_id), for tables that are stored by store.
    """
    packed, days = pack_days(wide, ["id", *SERIES])
    series = dedupe_wide_by_series(packed, len(days))
    tasks = tasks_for(wide.sparkSession, wide.count() * len(days))
    weekly = prices_by_key(prices.where(F.col("wm_yr_wk").isNotNull()).repartition(min(tasks, DIRECT_PARTS), *SERIES))
    by_week = F.map_from_entries(F.collect_list(F.struct("wm_yr_wk", "sell_price"))).alias("_prices")
    weekly = weekly.groupBy(*SERIES).agg(by_week)
    series = series.join(weekly.repartition(tasks, *SERIES) if tasks > DIRECT_PARTS else weekly, SERIES, "left")
    if by_store:
        series = series.repartitionByRange(tasks, "store_id", "item_id")
    day = (F.array_position(day_names(days), F.col("d")) - 1).cast("int").alias("_day")
    cal = F.broadcast(calendar.select(day, "date", "wm_yr_wk", "wday", "month", "year", "event_name_1"))
    long = series.select(*SERIES, "_prices", F.posexplode("cells").alias("_day", "_sales")).where(F.col("_sales").isNotNull())
    return long.join(cal, "_day").select(
        *SERIES, F.col("_sales").cast("bigint").alias("sales"), "date", "wm_yr_wk", "wday", "month", "year", "event_name_1",
        F.element_at("_prices", F.col("wm_yr_wk")).alias("sell_price"),
    )


def clean_prices(prices: DataFrame) -> DataFrame:
    """One price per (store_id, item_id, wm_yr_wk) with a positive price.

    Repeated rows count once; when a key has several prices the largest wins.
    """
    return (
        prices.where(
            F.col("store_id").isNotNull()
            & F.col("item_id").isNotNull()
            & F.col("wm_yr_wk").isNotNull()
            & (F.col("sell_price") > 0)
        )
        .groupBy("store_id", "item_id", "wm_yr_wk")
        .agg(F.max("sell_price").alias("sell_price"))
    )


def price_drop_count(prices: DataFrame) -> DataFrame:
    """Rows left out of the price table for a null or non-positive price."""
    return prices.agg(
        F.count(F.when(F.col("sell_price").isNull(), 1)).alias("null_price_rows"),
        F.count(F.when(F.col("sell_price") <= 0, 1)).alias("non_positive_price_rows"),
    )


def prices_by_key(prices: DataFrame) -> DataFrame:
    """Prices with repeated keys collapsed (a key's rows are copies); null prices kept."""
    return prices.groupBy("store_id", "item_id", "wm_yr_wk").agg(F.max("sell_price").alias("sell_price"))


def clean_snapshots(inventory: DataFrame) -> DataFrame:
    """One stock snapshot per (date, store_id, item_id), series terms filled.

    ``lead_time_days`` and ``daily_holding_cost`` become the series' most
    frequent non-null value (ties to the smaller); missing days stay missing.
    The rows are moved once, into ranges of (store_id, item_id) that hold whole
    series, and stay there: the result can be stored by store as it is. There
    are few enough ranges that the rows are written to them as they are read.
    """
    known = F.col("date").isNotNull() & F.col("store_id").isNotNull() & F.col("item_id").isNotNull()
    tasks = min(DIRECT_PARTS, tasks_for(inventory.sparkSession, inventory.count()))
    ranges = inventory.where(known).repartitionByRange(tasks, "store_id", "item_id")
    series = Window.partitionBy(*SERIES)
    return ranges.dropDuplicates(["date", "store_id", "item_id"]).select(
        "date",
        "store_id",
        "item_id",
        "stock_on_hand",
        F.mode("lead_time_days", True).over(series).alias("lead_time_days"),
        F.mode("daily_holding_cost", True).over(series).alias("daily_holding_cost"),
    )


def receipt_ledger(receipts: DataFrame) -> DataFrame:
    """One row per receipt_id with the booking delay in days."""
    delay = F.datediff(F.to_date("posted_at"), F.col("date"))
    return (
        receipts.where(F.col("receipt_id").isNotNull())
        .dropDuplicates(["receipt_id"])
        .select(
            "receipt_id",
            "store_id",
            "item_id",
            "date",
            "units",
            "po_number",
            "posted_at",
            delay.cast("int").alias("posting_delay_days"),
            (delay > 0).alias("is_late"),
        )
    )


FORECAST_KEY = ["model", "item_id", "store_id", "date"]
FORECAST_COLUMNS = ["model", "date", "item_id", "store_id", "actual_sales", "predicted_sales"]


def distinct_forecasts(forecasts: DataFrame) -> DataFrame:
    """Stored forecasts with repeated rows once, clustered by series.

    Rows equal in (model, item_id, store_id, date) are copies.  Shuffling by
    series here lets every later per-series window and join reuse the layout.
    """
    return share_distinct(forecasts, tasks_for(forecasts.sparkSession, forecasts.count()), FORECAST_KEY)


def forecast_table(forecasts: DataFrame) -> DataFrame:
    """One validated row per (model, series, day), predictions clipped at zero."""
    return distinct_forecasts(forecasts).select(
        "model",
        "date",
        "item_id",
        "store_id",
        "actual_sales",
        clip_zero("predicted_sales").alias("predicted_sales"),
    )
