"""Jobs that prepare sequence-model inputs from the densified sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import sequences
from shelfcast.plans import common
from shelfcast.plans.common import DENSE_SALES_SQL

SEQUENCE_WINDOWS_SQL = f"""
WITH d AS ({DENSE_SALES_SQL}),
w AS (
  SELECT item_id, store_id, date, CAST(sales AS DOUBLE) AS target,
         list(CAST(sales AS DOUBLE)) OVER (PARTITION BY item_id, store_id ORDER BY date
                                           ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS "window"
  FROM d
)
SELECT * FROM w WHERE len("window") = 14
"""


def sequence_windows(spark: SparkSession, base: str) -> DataFrame:
    """14-day input windows with the next day's sales as target."""
    return sequences.sequence_windows(common.dense_sales(spark, base))


SERIES_TAIL_SQL = f"""
WITH d AS ({DENSE_SALES_SQL}),
t AS (
  SELECT item_id, store_id, date, sales,
         row_number() OVER (PARTITION BY item_id, store_id ORDER BY date DESC) AS r
  FROM (SELECT *, max(date) OVER (PARTITION BY item_id, store_id) AS last FROM d)
  WHERE date <= last - INTERVAL 28 DAY
)
SELECT item_id, store_id, max(date) AS last_date, list(sales ORDER BY date) AS tail
FROM t WHERE r <= 14 GROUP BY item_id, store_id HAVING count(*) = 14
"""


def series_tail(spark: SparkSession, base: str) -> DataFrame:
    """The last 14 training values of every series."""
    return sequences.series_tail(common.dense_sales(spark, base))


SCALE_SALES_SQL = f"""
WITH d AS (SELECT *, date <= max(date) OVER (PARTITION BY item_id, store_id) - INTERVAL 28 DAY AS is_train
           FROM ({DENSE_SALES_SQL})),
s AS (SELECT store_id, avg(sales) AS mu,
             CASE WHEN stddev_pop(sales) = 0 THEN 1.0 ELSE stddev_pop(sales) END AS sigma
      FROM d WHERE is_train GROUP BY store_id)
SELECT d.item_id, d.store_id, d.date, d.sales, s.mu, s.sigma, (d.sales - s.mu) / s.sigma AS scaled
FROM d LEFT JOIN s USING (store_id)
"""


def scale_sales(spark: SparkSession, base: str) -> DataFrame:
    """Sales standardized per store with the train mean and population deviation."""
    return sequences.scale_by_store(common.dense_sales(spark, base))


RECURSIVE_FORECAST_SQL = f"""
WITH RECURSIVE d AS ({DENSE_SALES_SQL}),
seed AS (
  SELECT item_id, store_id, max(date) AS last_date, list(CAST(sales AS DOUBLE) ORDER BY date) AS x
  FROM (SELECT *, row_number() OVER (PARTITION BY item_id, store_id ORDER BY date DESC) AS r FROM d)
  WHERE r <= 14 GROUP BY item_id, store_id HAVING count(*) = 14
),
roll(item_id, store_id, last_date, h, x, y) AS (
  SELECT item_id, store_id, last_date, 0, x, CAST(NULL AS DOUBLE) FROM seed
  UNION ALL
  SELECT item_id, store_id, last_date, h + 1,
         list_concat(x[2:], [greatest(0.0, list_reduce(list_transform(x, lambda v: v * (1.0 / 14)), lambda a, b: a + b, 0.0))]),
         greatest(0.0, list_reduce(list_transform(x, lambda v: v * (1.0 / 14)), lambda a, b: a + b, 0.0))
  FROM roll WHERE h < 28
)
SELECT item_id, store_id, CAST(h AS INTEGER) AS h, CAST(last_date + h * INTERVAL 1 DAY AS DATE) AS date, y AS predicted_sales
FROM roll WHERE h >= 1
"""


def recursive_forecast(spark: SparkSession, base: str) -> DataFrame:
    """A fixed 14-lag linear recursion (equal weights) rolled 28 days ahead."""
    return sequences.recursive_forecast(common.dense_sales(spark, base))
