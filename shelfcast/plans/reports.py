"""Exploratory report jobs over the sales history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import eda, ingest, segments
from shelfcast.plans import common
from shelfcast.plans.common import DENSE_SALES_SQL, LONG_SALES_SQL, WIDE_DISTINCT_SQL
from shelfcast.sources import tables

DAILY_TOTALS_SQL = f"""
WITH w AS ({WIDE_DISTINCT_SQL}),
cells AS (
  SELECT day_id AS d, sales
  FROM (FROM w UNPIVOT INCLUDE NULLS (sales FOR day_id IN (COLUMNS('^d_[0-9]+$'))))
)
SELECT cells.d, c.date, CAST(coalesce(sum(cells.sales), 0) AS BIGINT) AS sales
FROM cells LEFT JOIN calendar_days c ON c.d = cells.d
GROUP BY cells.d, c.date
"""


def daily_total_rows(spark: SparkSession, base: str) -> DataFrame:
    packed, days = common.wide_packed_distinct(spark, base)
    return eda.daily_totals(packed, days, tables.read_calendar(spark, base))


def daily_totals(spark: SparkSession, base: str) -> DataFrame:
    """Total units sold per day over all series."""
    return daily_total_rows(spark, base)


WEEKDAY_BOXPLOT_SQL = f"""
WITH t AS ({DAILY_TOTALS_SQL}),
r AS (SELECT c.weekday, CAST(t.sales AS DOUBLE) AS x FROM t JOIN calendar_days c ON c.date = t.date),
q AS (SELECT weekday, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM r GROUP BY weekday)
SELECT q.weekday, q.n, q.q1, q.median, q.q3,
  min(CASE WHEN r.x >= q.q1 - 1.5 * (q.q3 - q.q1) THEN r.x END) AS whisker_low,
  max(CASE WHEN r.x <= q.q3 + 1.5 * (q.q3 - q.q1) THEN r.x END) AS whisker_high,
  count(CASE WHEN r.x < q.q1 - 1.5 * (q.q3 - q.q1) OR r.x > q.q3 + 1.5 * (q.q3 - q.q1) THEN 1 END) AS outliers
FROM r JOIN q USING (weekday) GROUP BY q.weekday, q.n, q.q1, q.median, q.q3
"""


def weekday_boxplot(spark: SparkSession, base: str) -> DataFrame:
    """Distribution of daily total sales by weekday."""
    return eda.weekday_boxplot(daily_total_rows(spark, base), tables.read_calendar(spark, base))


ZERO_SHARE_SQL = f"""
WITH cells AS (
  SELECT id, sales FROM (UNPIVOT ({WIDE_DISTINCT_SQL}) ON COLUMNS('^d_[0-9]+$') INTO NAME day_id VALUE sales)
),
ids AS (SELECT DISTINCT id FROM sales_wide WHERE id IS NOT NULL)
SELECT ids.id, count(cells.sales) AS days, count(CASE WHEN cells.sales = 0 THEN 1 END) AS zero_days,
       CASE WHEN count(cells.sales) > 0 THEN count(CASE WHEN cells.sales = 0 THEN 1 END) / count(cells.sales) END AS zero_share
FROM ids LEFT JOIN cells USING (id) GROUP BY ids.id
"""


def zero_share_rows(spark: SparkSession, base: str) -> DataFrame:
    packed, _ = common.wide_packed_distinct(spark, base)
    return eda.zero_share(packed)


def zero_share(spark: SparkSession, base: str) -> DataFrame:
    """Share of zero-sales days per series."""
    return zero_share_rows(spark, base)


ZERO_SHARE_MEAN_SQL = f"SELECT count(zero_share) AS series, avg(zero_share) AS mean_zero_share FROM ({ZERO_SHARE_SQL})"


def zero_share_mean(spark: SparkSession, base: str) -> DataFrame:
    """Mean zero share over all series."""
    return eda.zero_share_mean(zero_share_rows(spark, base))


ZERO_SHARE_HIST_SQL = f"""
WITH z AS (SELECT zero_share AS x FROM ({ZERO_SHARE_SQL}) WHERE zero_share IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 50 AS w FROM z),
b AS (SELECT CASE WHEN r.hi = r.lo THEN 0 ELSE least(CAST(floor((z.x - r.lo) / r.w) AS INTEGER), 49) END AS bin
      FROM z, r),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin, r.lo + g.bin * r.w AS bin_low, r.lo + (g.bin + 1) * r.w AS bin_high,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM (SELECT unnest(range(50)) AS bin) g CROSS JOIN r LEFT JOIN c ON c.bin = g.bin
ORDER BY bin
"""


def zero_share_hist(spark: SparkSession, base: str) -> DataFrame:
    """50-bin histogram of series zero shares."""
    return eda.histogram(zero_share_rows(spark, base), "zero_share")


ZERO_SHARE_KDE_SQL = f"""
WITH z AS (SELECT zero_share AS x FROM ({ZERO_SHARE_SQL}) WHERE zero_share IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi FROM z),
g AS (SELECT CAST(p AS INTEGER) AS point, s.lo - 3 * s.h + p * ((s.hi + 3 * s.h) - (s.lo - 3 * s.h)) / 199 AS x
      FROM (SELECT unnest(range(200)) AS p), s)
SELECT g.point, g.x, sum(exp(-0.5 * ((g.x - z.x) / s.h) * ((g.x - z.x) / s.h))) / (s.n * s.h * sqrt(2 * pi())) AS density
FROM g, z, s GROUP BY g.point, g.x, s.n, s.h ORDER BY g.point
"""


def zero_share_kde(spark: SparkSession, base: str) -> DataFrame:
    """Gaussian kernel density of series zero shares on a 200-point grid."""
    return eda.gaussian_kde(zero_share_rows(spark, base), "zero_share")


SALES_BY_HIERARCHY_SQL = f"""
WITH l AS ({LONG_SALES_SQL})
SELECT date, 'state' AS level, state_id AS member, CAST(sum(sales) AS BIGINT) AS sales, count(*) AS series FROM l GROUP BY ALL
UNION ALL SELECT date, 'store', store_id, CAST(sum(sales) AS BIGINT), count(*) FROM l GROUP BY ALL
UNION ALL SELECT date, 'category', cat_id, CAST(sum(sales) AS BIGINT), count(*) FROM l GROUP BY ALL
UNION ALL SELECT date, 'department', dept_id, CAST(sum(sales) AS BIGINT), count(*) FROM l GROUP BY ALL
UNION ALL SELECT date, 'total', 'all', CAST(sum(sales) AS BIGINT), count(*) FROM l GROUP BY ALL
"""


def sales_by_hierarchy(spark: SparkSession, base: str) -> DataFrame:
    """Daily units per state, store, category, department and in total."""
    return eda.sales_by_hierarchy(common.long_sales(spark, base))


def approx_sales_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, p90 and p99 of series-day sales per store and department."""
    long = common.long_sales(spark, base)
    return eda.approx_quantiles(long, ["store_id", "dept_id"], [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def approx_distinct_items(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct items sold per store and week (HyperLogLog++, 1 % error)."""
    long = common.long_sales_with_calendar(spark, base).where(F.col("sales") > 0)
    return long.groupBy("store_id", "wm_yr_wk").agg(
        F.approx_count_distinct("item_id", rsd=0.01).cast("bigint").alias("items")
    )


def approx_weekday_quartiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quartiles and exact mean of series-day sales by weekday."""
    long = common.long_sales_with_calendar(spark, base)
    mean = F.avg(F.col("sales").cast("double"))
    return eda.approx_quantiles(long, ["weekday"], [0.25, 0.5, 0.75], ["q1", "median", "q3"], extra={"mean": mean})


DEMAND_SEGMENTS_SQL = f"""
WITH dense AS ({DENSE_SALES_SQL}),
price AS (SELECT item_id, store_id, wm_yr_wk, max(sell_price) AS sell_price FROM sell_prices WHERE sell_price > 0 GROUP BY ALL),
s AS (
  SELECT d.item_id, d.store_id, coalesce(date_diff('day', min(d.date) FILTER (WHERE sales > 0), max(d.date)) + 1, 0) AS days,
    count(*) FILTER (WHERE sales > 0) AS sold_days,
    var_pop(sales) FILTER (WHERE sales > 0) / pow(avg(sales) FILTER (WHERE sales > 0), 2) AS size_cv2,
    sum(sales * coalesce(CAST(sell_price AS DECIMAL(12, 2)), 0)) AS revenue
  FROM dense d JOIN calendar_days c USING (date)
  LEFT JOIN price p ON p.item_id = d.item_id AND p.store_id = d.store_id AND p.wm_yr_wk = c.wm_yr_wk
  GROUP BY ALL
),
r AS (
  SELECT *, days / nullif(sold_days, 0) AS interval, sum(revenue) OVER (PARTITION BY store_id) AS total,
    sum(revenue) OVER (PARTITION BY store_id ORDER BY revenue DESC, item_id ROWS UNBOUNDED PRECEDING) - revenue AS better
  FROM s
)
SELECT item_id, store_id, days, sold_days, interval, size_cv2,
  CASE WHEN sold_days = 0 THEN 'unsold' WHEN interval < 1.32 AND size_cv2 < 0.49 THEN 'smooth' WHEN interval < 1.32 THEN 'erratic'
       WHEN size_cv2 < 0.49 THEN 'intermittent' ELSE 'lumpy' END AS pattern,
  CAST(revenue AS DOUBLE) AS revenue,
  CASE WHEN better * 100 < total * 80 THEN 'A' WHEN better * 100 < total * 95 THEN 'B' ELSE 'C' END AS revenue_class
FROM r
"""


def demand_segments(spark: SparkSession, base: str) -> DataFrame:
    """Demand pattern and revenue class of every series, to choose its forecaster and service level."""
    prices = ingest.clean_prices(tables.read_sell_prices(spark, base))
    series = segments.demand_statistics(common.dense_sales(spark, base), tables.read_calendar(spark, base), prices)
    return segments.with_revenue_class(series)
