"""Loaders shared by the jobs: the cleaned forms of the input tables.

Each job reads the raw tables of a data folder and derives what it needs, so a
job's work grows with the tables it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import ingest
from shelfcast.operators.reshape import densify, last_recorded_day, pack_days, share_distinct, tasks_for
from shelfcast.sources import tables

# DuckDB SQL fragments reused by the reference queries of the jobs: the wide
# table with repeated rows once, and its recorded cells as long rows with the
# calendar date.
WIDE_DISTINCT_SQL = "SELECT DISTINCT * FROM sales_wide"
LONG_SALES_SQL = f"""
SELECT l.id, l.item_id, l.dept_id, l.cat_id, l.store_id, l.state_id, l.day_id, c.date,
       CAST(l.sales AS BIGINT) AS sales
FROM (UNPIVOT ({WIDE_DISTINCT_SQL}) ON COLUMNS('^d_[0-9]+$') INTO NAME day_id VALUE sales) l
JOIN calendar_days c ON c.d = l.day_id
WHERE l.item_id IS NOT NULL AND l.store_id IS NOT NULL
"""
# Long sales completed to one row per day from each series' first recorded
# day through the last recorded day of any series.
DENSE_SALES_SQL = f"""
WITH long AS ({LONG_SALES_SQL}),
starts AS (SELECT item_id, store_id, min(date) AS d0 FROM long GROUP BY ALL),
grid AS (
  SELECT s.item_id, s.store_id, CAST(g.d AS DATE) AS date
  FROM starts s, LATERAL (SELECT unnest(generate_series(s.d0, (SELECT max(date) FROM long), INTERVAL 1 DAY)) AS d) g
)
SELECT g.item_id, g.store_id, g.date, coalesce(l.sales, 0)::BIGINT AS sales, l.sales IS NULL AS was_filled
FROM grid g LEFT JOIN long l USING (item_id, store_id, date)
"""


def long_sales(spark: SparkSession, base: str) -> DataFrame:
    return ingest.sales_long(tables.read_sales_wide(spark, base), tables.read_calendar(spark, base))


def long_sales_with_calendar(spark: SparkSession, base: str) -> DataFrame:
    return ingest.sales_long_with_calendar(tables.read_sales_wide(spark, base), tables.read_calendar(spark, base))


def dense_sales(spark: SparkSession, base: str) -> DataFrame:
    return densify(tables.read_sales_wide(spark, base), tables.read_calendar(spark, base))


def wide_packed_distinct(spark: SparkSession, base: str) -> tuple[DataFrame, list[str]]:
    """The wide table with repeated rows once, day cells packed in ``cells``.

    Rows with equal id are copies; the packed rows go through the one
    deduplicating shuffle as a single array column.
    """
    packed, days = pack_days(tables.read_sales_wide(spark, base))
    return packed.where(F.col("id").isNotNull()).dropDuplicates(["id"]), days


def forecasts(spark: SparkSession, base: str) -> DataFrame:
    return ingest.distinct_forecasts(tables.read_forecast_rows(spark, base))


def first_forecast_date(spark: SparkSession, base: str):
    """The earliest day that any stored forecast covers."""
    return tables.read_forecast_rows(spark, base).agg(F.min("date")).first()[0]


def snapshots_distinct(spark: SparkSession, base: str) -> DataFrame:
    inv = tables.read_inventory(spark, base)
    return share_distinct(inv, snapshot_tasks(spark, base), ["date", "store_id", "item_id"])


def snapshot_tasks(spark: SparkSession, base: str) -> int:
    """How many tasks share the daily rows of the stock window."""
    return tasks_for(spark, tables.read_inventory(spark, base).count())


def sales_since_first_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Daily sales from the first stock snapshot on; earlier day columns are not read."""
    wide, calendar = tables.read_sales_wide(spark, base), tables.read_calendar(spark, base)
    first = tables.read_inventory(spark, base).agg(F.min("date")).first()[0]
    early = [r.d for r in calendar.where(F.col("date") < F.lit(first)).select("d").collect()]  # one row per calendar day
    return ingest.sales_long(wide.drop(*early), calendar).select("item_id", "store_id", "date", "sales")


def forecast_day_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """The distinct snapshots of the days that the stored forecasts cover, all that a forecast row can meet.

    They are shared by series among as many tasks as the forecasts, so that both meet where they are.
    """
    stored = tables.read_forecast_rows(spark, base)
    days = F.broadcast(stored.select("date").distinct())  # one row per day
    covered = tables.read_inventory(spark, base).join(days, "date", "left_semi")
    return share_distinct(covered, tasks_for(spark, stored.count()), ["date", "store_id", "item_id"])


def known_stores(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_sales_wide(spark, base).select("store_id").where(F.col("store_id").isNotNull()).distinct()


def last_history_date(spark: SparkSession, base: str):
    """Calendar date of the last day column of the wide table."""
    wide_days = tables.day_columns(tables.read_sales_wide(spark, base).columns)
    cal = tables.read_calendar(spark, base)
    return cal.where(F.col("d").isin(wide_days)).agg(F.max("date")).first()[0]


def last_recorded_date(spark: SparkSession, base: str):
    """Calendar date of the last day on which any series has a recorded count."""
    wide = tables.read_sales_wide(spark, base)
    known = tables.read_calendar(spark, base).where(F.col("d").isin(tables.day_columns(wide.columns)))
    dates = {r.d: r.date for r in known.orderBy("date").collect()}  # one row per calendar day
    return dates.get(last_recorded_day(wide, list(dates)))
