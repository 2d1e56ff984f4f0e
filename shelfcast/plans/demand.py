"""Jobs that turn the raw sales, calendar and price tables into modeling data.

Every job takes a SparkSession and the folder holding the input tables and
returns a DataFrame.  Jobs that produce a stored table publish it under the
shared work folder (see ``shelfcast.sources.store``) and return the published
rows.  The ``*_SQL`` constants state the same results in DuckDB SQL over the
raw tables; the tests compare both.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import features, ingest, reshape
from shelfcast.plans import common
from shelfcast.plans.common import DENSE_SALES_SQL, LONG_SALES_SQL
from shelfcast.sources import store, tables

log = logging.getLogger(__name__)


def clustered_by_store(df: DataFrame) -> DataFrame:
    """Range-partition by (store_id, item_id) before a store-partitioned write.

    A large store is split over several tasks by item, and each task writes
    files for few stores, so the file count stays near the task count.
    """
    return df.repartitionByRange("store_id", "item_id")


UNPIVOT_SALES_SQL = """
SELECT id, item_id, dept_id, cat_id, store_id, state_id, day_id, CAST(sales AS BIGINT) AS sales
FROM (UNPIVOT sales_wide ON COLUMNS('^d_[0-9]+$') INTO NAME day_id VALUE sales)
"""


def unpivot_sales(spark: SparkSession, base: str) -> DataFrame:
    """Every non-null day cell of the wide table as a row, repeated rows kept."""
    return reshape.unpivot_days(tables.read_sales_wide(spark, base))


INGEST_SALES_WIDE_SQL = LONG_SALES_SQL


def ingest_sales_wide(spark: SparkSession, base: str) -> DataFrame:
    """Validate the wide table and store it long, partitioned by store."""
    long = common.long_sales(spark, base)
    return store.publish_and_read(clustered_by_store(long), spark, "sales_long", partition_by=["store_id"], columns=long.columns)


STORE_SLICE_SQL = f"SELECT * FROM ({LONG_SALES_SQL}) WHERE store_id = 'OR_2'"


def store_slice(spark: SparkSession, base: str, store_id: str = "OR_2") -> DataFrame:
    """One store's long rows, read from the store-partitioned long table.

    The equality filter on the partition column prunes every other store's
    folder at planning time.
    """
    ingest_sales_wide(spark, base)
    root = store.table_root(spark, "sales_long")
    path = store.latest_version(spark, root)
    df = spark.read.schema(ingest.LONG_SCHEMA).parquet(path).where(F.col("store_id") == F.lit(store_id))
    return df.select(*[F.col(c) for c in ingest.LONG_COLUMNS])


DENSIFY_SALES_SQL = DENSE_SALES_SQL


def densify_sales(spark: SparkSession, base: str) -> DataFrame:
    """Every series on every day from its first record to the last history day."""
    return common.dense_sales(spark, base)


def features_sql(long_sql: str) -> str:
    """DuckDB statement of the feature table over long rows (item_id, store_id, date, sales)."""
    return f"""
WITH long AS ({long_sql}),
prices AS (SELECT store_id, item_id, wm_yr_wk, max(sell_price) AS sell_price FROM sell_prices GROUP BY ALL),
base AS (
  SELECT l.item_id, l.store_id, l.sales, l.date, c.wm_yr_wk, c.wday, c.month, c.year, c.event_name_1, p.sell_price
  FROM long l JOIN calendar_days c ON c.date = l.date
  LEFT JOIN prices p ON p.item_id = l.item_id AND p.store_id = l.store_id AND p.wm_yr_wk = c.wm_yr_wk
),
f AS (
  SELECT *,
    lag(sales, 1) OVER s AS sales_lag_1,
    lag(sales, 7) OVER s AS sales_lag_7,
    lag(sales, 14) OVER s AS sales_lag_14,
    lag(sales, 28) OVER s AS sales_lag_28,
    avg(sales) OVER (s ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_avg_7,
    avg(sales) OVER (s ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS rolling_avg_28,
    stddev_samp(sales) OVER (s ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_std_7,
    stddev_samp(sales) OVER (s ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS rolling_std_28,
    CAST(sum(sales) OVER (m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS month_to_date_sales,
    CAST(sum(sales) OVER (m ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS BIGINT) AS month_to_date_sales_prior
  FROM base
  WINDOW s AS (PARTITION BY item_id, store_id ORDER BY date),
         m AS (PARTITION BY item_id, store_id, year, month ORDER BY date)
)
SELECT item_id, store_id, sales, date, wm_yr_wk, wday, month, year, event_name_1, sell_price,
       sales_lag_1, sales_lag_7, sales_lag_14, sales_lag_28, rolling_avg_7, rolling_avg_28,
       rolling_std_7, rolling_std_28, month_to_date_sales, month_to_date_sales_prior
FROM f WHERE sales_lag_28 IS NOT NULL
"""


DEMAND_FEATURES_SQL = features_sql(LONG_SALES_SQL)


def demand_features(spark: SparkSession, base: str, by_store: bool = False) -> DataFrame:
    """The feature table, computed (not stored); with ``by_store``, in ranges of stores and items."""
    wide, calendar, prices = tables.read_sales_wide(spark, base), tables.read_calendar(spark, base), tables.read_sell_prices(spark, base)
    return features.build_features(ingest.sales_long_with_prices(wide, calendar, prices, by_store))


def build_demand_features(spark: SparkSession, base: str) -> DataFrame:
    """Build the feature table, store it partitioned by store and log its size."""
    feats = demand_features(spark, base, by_store=True)
    out = store.publish_and_read(feats, spark, "demand_features", ["store_id"], feats.columns)
    log.info("demand_features rows: %d", out.count())
    return out


MODEL_MATRIX_SQL = f"""
WITH f AS ({DEMAND_FEATURES_SQL}),
g AS (SELECT *, coalesce(event_name_1, 'None') AS ev,
             avg(sell_price) OVER (PARTITION BY item_id, store_id) AS mean_price FROM f)
SELECT item_id, store_id, date, sales,
  CAST(dense_rank() OVER (PARTITION BY store_id ORDER BY item_id) - 1 AS INTEGER) AS item_code,
  CAST(dense_rank() OVER (PARTITION BY store_id ORDER BY ev) - 1 AS INTEGER) AS event_code,
  coalesce(sell_price, mean_price, 0.0) AS price,
  CAST(sell_price IS NULL AS INTEGER) AS price_missing,
  CAST(coalesce(month_to_date_sales_prior, 0) AS BIGINT) AS month_to_date,
  wday, month, year, sales_lag_1, sales_lag_7, sales_lag_14, sales_lag_28,
  rolling_avg_7, rolling_avg_28, rolling_std_7, rolling_std_28
FROM g
"""


def model_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Numeric model inputs for every feature row."""
    return features.model_matrix(demand_features(spark, base))


TIME_SPLIT_SQL = f"""
WITH f AS ({DEMAND_FEATURES_SQL})
SELECT item_id, store_id, date,
       CASE WHEN date > (SELECT max(date) FROM f) - INTERVAL 28 DAY THEN 'test' ELSE 'train' END AS split
FROM f
"""


def time_split(spark: SparkSession, base: str) -> DataFrame:
    """Train / test label of every feature row (test = last 28 days)."""
    return features.time_split(demand_features(spark, base)).select("item_id", "store_id", "date", "split")


VALIDATION_SPLIT_SQL = f"""
WITH f AS ({DEMAND_FEATURES_SQL}),
s AS (SELECT store_id, max(date) - INTERVAL 28 DAY AS s FROM f GROUP BY store_id)
SELECT f.item_id, f.store_id, f.date,
       CASE WHEN f.date > s.s THEN 'test'
            WHEN f.date > s.s - INTERVAL 28 DAY THEN 'valid'
            ELSE 'train' END AS split
FROM f JOIN s USING (store_id)
"""


def validation_split(spark: SparkSession, base: str) -> DataFrame:
    """Train / valid / test label per store of every feature row."""
    return features.validation_split(demand_features(spark, base)).select("item_id", "store_id", "date", "split")


CATEGORY_CODES_SQL = f"""
WITH l AS (
  SELECT l.store_id, l.item_id, coalesce(c.event_name_1, 'None') AS ev
  FROM ({LONG_SALES_SQL}) l JOIN calendar_days c ON c.date = l.date
),
v AS (
  SELECT DISTINCT store_id, 'item_id' AS "column", item_id AS value FROM l
  UNION ALL
  SELECT DISTINCT store_id, 'event_name_1' AS "column", ev AS value FROM l
)
SELECT store_id, "column", value,
       CAST(row_number() OVER (PARTITION BY store_id, "column" ORDER BY value) - 1 AS INTEGER) AS code
FROM v
"""


def category_codes(spark: SparkSession, base: str) -> DataFrame:
    """Store-level codes of items and events, over all calendar-joined long rows."""
    return features.category_codes(common.long_sales_with_calendar(spark, base))


def _narrow_type_plan_sql() -> str:
    """One UNION ALL branch per numeric feature column, with the same type rules."""
    branches = []
    for name, kind in features.NUMERIC_FEATURES:
        lo, hi = f"CAST(min({name}) AS DOUBLE)", f"CAST(max({name}) AS DOUBLE)"
        if kind in ("double", "float"):
            target = f"CASE WHEN {lo} IS NULL THEN '{kind}' WHEN {lo} > -3.4028235e38 AND {hi} < 3.4028235e38 THEN 'float' ELSE 'double' END"
        else:
            cases = " ".join(
                f"WHEN {lo} > {tmin} AND {hi} < {tmax} THEN '{tname}'" for tname, tmin, tmax in features.INTEGER_TYPES
            )
            target = f"CASE WHEN {lo} IS NULL THEN '{kind}' {cases} ELSE '{kind}' END"
        branches.append(f"SELECT '{name}' AS \"column\", {lo} AS lo, {hi} AS hi, {target} AS target_type FROM f")
    return f"WITH f AS ({DEMAND_FEATURES_SQL})\n" + "\nUNION ALL\n".join(branches)


NARROW_TYPE_PLAN_SQL = _narrow_type_plan_sql()


def narrow_type_plan(spark: SparkSession, base: str) -> DataFrame:
    """Smallest type that holds each numeric column of the feature table."""
    return features.narrow_type_plan(demand_features(spark, base))


MISSING_PRICE_WEEKS_SQL = f"""
WITH l AS (
  SELECT l.store_id, l.item_id, c.wm_yr_wk, l.sales
  FROM ({LONG_SALES_SQL}) l JOIN calendar_days c ON c.date = l.date
),
w AS (SELECT store_id, item_id, wm_yr_wk, CAST(sum(sales) AS BIGINT) AS sales, count(*) AS days FROM l GROUP BY ALL)
SELECT * FROM w
WHERE NOT EXISTS (
  SELECT 1 FROM sell_prices p
  WHERE p.store_id = w.store_id AND p.item_id = w.item_id AND p.wm_yr_wk = w.wm_yr_wk AND p.sell_price IS NOT NULL
)
"""


def missing_price_weeks(spark: SparkSession, base: str) -> DataFrame:
    """Weeks with recorded sales but no shelf price."""
    return features.missing_price_weeks(
        common.long_sales_with_calendar(spark, base), tables.read_sell_prices(spark, base)
    )


STAGE_ROW_COUNTS_SQL = f"""
SELECT 'wide_rows' AS stage, (SELECT count(*) FROM sales_wide) AS rows
UNION ALL SELECT 'long_rows', (SELECT count(*) FROM ({LONG_SALES_SQL}))
UNION ALL SELECT 'joined_rows', (SELECT count(*) FROM ({LONG_SALES_SQL}))
UNION ALL SELECT 'feature_rows', (SELECT count(*) FROM ({DEMAND_FEATURES_SQL}))
"""


def stage_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row counts after each stage of the feature job.

    The long rows and those among them with a calendar date are counted in one
    pass; the one-row results are stacked into the report.
    """
    wide = tables.read_sales_wide(spark, base)
    long = common.long_sales(spark, base)
    feats = demand_features(spark, base)
    counts = [
        wide.agg(F.count("*").alias("rows")).select(F.lit("wide_rows").alias("stage"), "rows"),
        long.agg(F.count("*").alias("long_rows"), F.count("date").alias("joined_rows")).selectExpr(
            "stack(2, 'long_rows', long_rows, 'joined_rows', joined_rows) AS (stage, rows)"
        ),
        feats.agg(F.count("*").alias("rows")).select(F.lit("feature_rows").alias("stage"), "rows"),
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


CALENDAR_DIM_SQL = """
WITH c AS (SELECT *, CAST(date - (SELECT min(date) FROM calendar_days) AS BIGINT) AS i FROM calendar_days),
d AS (
  SELECT date,
    CAST(11401 + floor(i / 7) AS INTEGER) AS wm_yr_wk2,
    dayname(date) AS weekday2,
    CAST((dayofweek(date) + 1) % 7 + 1 AS INTEGER) AS wday2,
    CAST(month(date) AS INTEGER) AS month2,
    CAST(year(date) AS INTEGER) AS year2,
    'd_' || CAST(i + 1 AS VARCHAR) AS d2,
    wm_yr_wk, weekday, wday, month, year, d
  FROM c
)
SELECT date, wm_yr_wk2 AS wm_yr_wk, weekday2 AS weekday, wday2 AS wday, month2 AS month, year2 AS year, d2 AS d,
  coalesce(wm_yr_wk = wm_yr_wk2 AND weekday = weekday2 AND wday = wday2 AND month = month2
           AND year = year2 AND d = d2, false) AS matches
FROM d
"""


def calendar_dim(spark: SparkSession, base: str) -> DataFrame:
    """Derive calendar parts from each date and check the stored calendar against them."""
    cal = tables.read_calendar(spark, base)
    d0 = cal.agg(F.min("date")).first()[0]
    i = F.datediff(F.col("date"), F.lit(d0))
    derived = cal.select(
        "date",
        (F.lit(11401) + F.floor(i / 7)).cast("int").alias("_wk"),
        F.date_format("date", "EEEE").alias("_weekday"),
        (F.dayofweek("date") % 7 + 1).cast("int").alias("_wday"),
        F.month("date").cast("int").alias("_month"),
        F.year("date").cast("int").alias("_year"),
        F.concat(F.lit("d_"), (i + 1).cast("string")).alias("_d"),
        "wm_yr_wk",
        "weekday",
        "wday",
        "month",
        "year",
        "d",
    )
    pairs = [("wm_yr_wk", "_wk"), ("weekday", "_weekday"), ("wday", "_wday"), ("month", "_month"), ("year", "_year"), ("d", "_d")]
    same = F.lit(True)
    for stored, new in pairs:
        same = same & F.coalesce(F.col(stored) == F.col(new), F.lit(False))
    return derived.select(
        "date",
        F.col("_wk").alias("wm_yr_wk"),
        F.col("_weekday").alias("weekday"),
        F.col("_wday").alias("wday"),
        F.col("_month").alias("month"),
        F.col("_year").alias("year"),
        F.col("_d").alias("d"),
        same.alias("matches"),
    )


INGEST_SELL_PRICES_SQL = """
SELECT store_id, item_id, wm_yr_wk, max(sell_price) AS sell_price
FROM sell_prices
WHERE sell_price > 0 AND store_id IS NOT NULL AND item_id IS NOT NULL AND wm_yr_wk IS NOT NULL
GROUP BY ALL
"""


def ingest_sell_prices(spark: SparkSession, base: str) -> DataFrame:
    """Validate weekly prices, log how many rows were dropped, store one price per key."""
    raw = tables.read_sell_prices(spark, base)
    dropped = ingest.price_drop_count(raw).first()
    log.info("sell_prices dropped: %d null, %d non-positive", dropped[0], dropped[1])
    prices = ingest.clean_prices(raw)
    return store.publish_and_read(prices, spark, "sell_prices")


CSV_ROUNDTRIP_SQL = "SELECT store_id, item_id, wm_yr_wk, sell_price FROM sell_prices"


def csv_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Write the price table as headered CSV and read it back with its schema."""
    prices = tables.read_sell_prices(spark, base)
    root = store.table_root(spark, "sell_prices_csv")
    path = store.publish(prices, root, fmt="csv", options=store.EXACT_CSV)
    return spark.read.schema(tables.SELL_PRICES_SCHEMA).options(**store.EXACT_CSV).option("mode", "FAILFAST").csv(path)


SAMPLE_ITEMS_SQL = """
WITH items AS (SELECT DISTINCT item_id FROM sales_wide WHERE item_id IS NOT NULL),
ranked AS (SELECT item_id, row_number() OVER (ORDER BY md5('42' || item_id), item_id) AS r FROM items),
k AS (SELECT greatest(1, CAST(round(0.1 * count(*)) AS BIGINT)) AS k FROM items)
SELECT DISTINCT w.item_id, w.store_id
FROM sales_wide w JOIN ranked r USING (item_id)
WHERE r.r <= (SELECT k FROM k)
"""


def sample_items(spark: SparkSession, base: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A seeded, repeatable fraction of items with all their series."""
    wide = tables.read_sales_wide(spark, base).select("item_id", "store_id")
    keep = reshape.seeded_fraction_ids(wide, "item_id", fraction, seed)
    return wide.join(keep, "item_id", "left_semi").distinct()


SAMPLE_SERIES_SQL = """
SELECT id FROM (SELECT DISTINCT id FROM sales_wide WHERE id IS NOT NULL)
ORDER BY md5('42' || id), id LIMIT 1000
"""


def sample_series(spark: SparkSession, base: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """A seeded, repeatable sample of series ids."""
    return reshape.seeded_sample_ids(tables.read_sales_wide(spark, base), "id", n, seed)


FIRST_K_ITEMS_SQL = """
SELECT store_id, item_id FROM (
  SELECT store_id, item_id, row_number() OVER (PARTITION BY store_id ORDER BY item_id) AS r
  FROM (SELECT DISTINCT store_id, item_id FROM sales_wide WHERE item_id IS NOT NULL)
) WHERE r <= 100
"""


def first_k_items(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The k smallest item ids of every store."""
    return reshape.first_k_per_group(tables.read_sales_wide(spark, base), "store_id", "item_id", k)
