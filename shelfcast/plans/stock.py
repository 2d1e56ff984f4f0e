"""Jobs over stock: snapshots, receipts, the reorder policy and the book stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import holding, ingest, inventory, replenishment
from shelfcast.plans import common
from shelfcast.plans.common import LONG_SALES_SQL
from shelfcast.plans.forecasts import FORECASTS_SQL
from shelfcast.sources import store, tables

INGEST_INVENTORY_SNAPSHOTS_SQL = """
WITH s AS (SELECT DISTINCT ON (date, store_id, item_id) * FROM warehouse_inventory),
lead AS (
  SELECT store_id, item_id, lead_time_days FROM (
    SELECT store_id, item_id, lead_time_days,
           row_number() OVER (PARTITION BY store_id, item_id ORDER BY n DESC, lead_time_days) AS r
    FROM (SELECT store_id, item_id, lead_time_days, count(*) AS n FROM s WHERE lead_time_days IS NOT NULL
          GROUP BY store_id, item_id, lead_time_days)
  ) WHERE r = 1
),
cost AS (
  SELECT store_id, item_id, daily_holding_cost FROM (
    SELECT store_id, item_id, daily_holding_cost,
           row_number() OVER (PARTITION BY store_id, item_id ORDER BY n DESC, daily_holding_cost) AS r
    FROM (SELECT store_id, item_id, daily_holding_cost, count(*) AS n FROM s WHERE daily_holding_cost IS NOT NULL
          GROUP BY store_id, item_id, daily_holding_cost)
  ) WHERE r = 1
)
SELECT s.date, s.store_id, s.item_id, s.stock_on_hand, lead.lead_time_days, cost.daily_holding_cost
FROM s LEFT JOIN lead USING (store_id, item_id) LEFT JOIN cost USING (store_id, item_id)
"""


def ingest_inventory_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Clean daily snapshots, store them partitioned by store."""
    snaps = ingest.clean_snapshots(tables.read_inventory(spark, base))
    return store.publish_and_read(snaps, spark, "snapshots", ["store_id"], snaps.columns)


INGEST_STOCK_RECEIPTS_SQL = """
SELECT receipt_id, store_id, item_id, date, units, po_number, posted_at,
       CAST(CAST(posted_at AS DATE) - date AS INTEGER) AS posting_delay_days,
       CAST(posted_at AS DATE) - date > 0 AS is_late
FROM (SELECT DISTINCT * FROM stock_receipts)
"""


def ingest_stock_receipts(spark: SparkSession, base: str) -> DataFrame:
    """One ledger row per receipt with its booking delay, stored."""
    ledger = ingest.receipt_ledger(tables.read_receipts(spark, base))
    return store.publish_and_read(ledger, spark, "receipts")


DAILY_RECEIPTS_SQL = """
SELECT store_id, item_id, date, CAST(sum(units) AS BIGINT) AS units, count(*) AS receipts,
       count(*) FILTER (WHERE units IS NULL) AS null_units,
       count(*) FILTER (WHERE CAST(posted_at AS DATE) > date) AS booked_later
FROM (SELECT DISTINCT * FROM stock_receipts) GROUP BY ALL
"""


def daily_receipts(spark: SparkSession, base: str) -> DataFrame:
    """Units received per series and arrival day."""
    return inventory.daily_receipts(ingest.receipt_ledger(tables.read_receipts(spark, base)))


_POLICY_BASE = f"""
f AS ({FORECASTS_SQL}),
inv AS (SELECT DISTINCT ON (date, store_id, item_id) date, store_id, item_id, lead_time_days, daily_holding_cost
        FROM warehouse_inventory),
j AS (
  SELECT f.*, inv.lead_time_days, inv.daily_holding_cost,
    sqrt(avg(CASE WHEN actual_sales IS NOT NULL AND predicted_sales IS NOT NULL
                  THEN (actual_sales - predicted_sales) * (actual_sales - predicted_sales) END)
         OVER (PARTITION BY model, f.store_id, f.item_id)) AS rmse,
    coalesce(lag(actual_sales) OVER (PARTITION BY model, f.store_id, f.item_id ORDER BY f.date),
             avg(actual_sales) OVER (PARTITION BY model)) AS naive
  FROM f LEFT JOIN inv USING (date, store_id, item_id)
),
p AS (
  SELECT *, 1.645 * rmse * sqrt(lead_time_days) AS safety_stock,
         actual_sales * lead_time_days AS actual_lead_time_demand,
         naive * lead_time_days AS naive_reorder_point
  FROM j
),
q AS (SELECT *, predicted_sales * lead_time_days + safety_stock AS reorder_point, safety_stock * daily_holding_cost AS holding_cost FROM p),
policy AS (
  SELECT model, date, item_id, store_id, actual_sales, predicted_sales, lead_time_days, daily_holding_cost,
    rmse, safety_stock, reorder_point, holding_cost, actual_lead_time_demand,
    CASE WHEN actual_lead_time_demand - reorder_point IS NULL THEN NULL
         ELSE greatest(0.0, actual_lead_time_demand - reorder_point) END AS stockout_units_ml,
    naive_reorder_point,
    CASE WHEN actual_lead_time_demand - naive_reorder_point IS NULL THEN NULL
         ELSE greatest(0.0, actual_lead_time_demand - naive_reorder_point) END AS stockout_units_naive
  FROM q
)"""

INVENTORY_POLICY_SQL = f"WITH {_POLICY_BASE} SELECT * FROM policy"


def policy_table(spark: SparkSession, base: str, noise: float = 0.0) -> DataFrame:
    forecasts = common.forecasts(spark, base)
    snaps = common.forecast_day_snapshots(spark, base)
    return inventory.inventory_policy(forecasts, snaps, noise=noise)


def inventory_policy(spark: SparkSession, base: str) -> DataFrame:
    """Safety stock, reorder point and stockouts per forecast row, stored."""
    return store.publish_and_read(policy_table(spark, base), spark, "inventory_policy")


POLICY_TOTALS_SQL = f"""
WITH {_POLICY_BASE}
SELECT model, coalesce(sum(stockout_units_ml), 0.0) AS stockout_ml,
       coalesce(sum(stockout_units_naive), 0.0) AS stockout_naive,
       coalesce(sum(holding_cost), 0.0) AS holding_cost,
       CASE WHEN coalesce(sum(stockout_units_naive), 0.0) > 0
            THEN (coalesce(sum(stockout_units_naive), 0.0) - coalesce(sum(stockout_units_ml), 0.0))
                 / coalesce(sum(stockout_units_naive), 0.0) * 100 ELSE 0.0 END AS reduction_pct
FROM policy GROUP BY model
"""


def policy_totals(spark: SparkSession, base: str) -> DataFrame:
    """Business summary per model."""
    return inventory.policy_totals(policy_table(spark, base))


# One recursion step per forecast day; due holds the arrival day of every open order of 200 units.
_SIMULATION = f"""{_POLICY_BASE},
opening AS (
  SELECT item_id, store_id, CAST(arg_max(stock_on_hand, date) AS DOUBLE) AS stock FROM warehouse_inventory
  WHERE date < (SELECT min(date) FROM forecast_rows) GROUP BY ALL
),
days AS (
  SELECT model, policy, item_id, store_id, date, coalesce(actual_sales, 0) AS sales, lead_time_days, daily_holding_cost,
    CASE policy WHEN 'forecast' THEN reorder_point ELSE naive_reorder_point END AS point,
    row_number() OVER (PARTITION BY model, policy, item_id, store_id ORDER BY date) AS day
  FROM policy, (VALUES ('forecast'), ('naive')) p(policy)
),
played AS (
  SELECT DISTINCT model, policy, item_id, store_id, 0::BIGINT AS day, NULL::DATE AS date, 0.0::DOUBLE AS received,
    0.0::DOUBLE AS lost_sales, stock AS closing_stock, 0.0::DOUBLE AS ordered, NULL::DOUBLE AS holding_cost, []::DATE[] AS due
  FROM days JOIN opening USING (item_id, store_id)
  UNION ALL
  SELECT model, policy, item_id, store_id, day, date, received, greatest(sales - stock, 0), closing,
    CASE WHEN closing < point THEN 200 ELSE 0 END, closing * daily_holding_cost,
    CASE WHEN closing < point THEN list_append(still_due, date + lead_time_days) ELSE still_due END
  FROM (
    SELECT *, greatest(stock - sales, 0) AS closing FROM (
      SELECT d.*, 200.0 * len(list_filter(p.due, lambda x: x <= d.date)) AS received,
        p.closing_stock + 200.0 * len(list_filter(p.due, lambda x: x <= d.date)) AS stock,
        list_filter(p.due, lambda x: x > d.date) AS still_due
      FROM played p JOIN days d ON d.model = p.model AND d.policy = p.policy AND d.item_id = p.item_id
        AND d.store_id = p.store_id AND d.day = p.day + 1
    )
  )
)"""

REPLENISHMENT_SIMULATION_SQL = f"""
WITH RECURSIVE {_SIMULATION}
SELECT model, policy, item_id, store_id, date, received, lost_sales, closing_stock, ordered, holding_cost FROM played WHERE day > 0
"""


def replenishment_simulation(spark: SparkSession, base: str) -> DataFrame:
    """Both reorder policies played through the forecast window; the days and their totals are stored."""
    opening = replenishment.opening_stock(tables.read_inventory(spark, base), common.first_forecast_date(spark, base))
    played = store.publish_and_read(replenishment.simulate(policy_table(spark, base), opening), spark, "replenishment")
    store.publish(replenishment.totals(played), store.table_root(spark, "replenishment_totals"))
    return played


REPLENISHMENT_TOTALS_SQL = f"""
WITH RECURSIVE {_SIMULATION}
SELECT model, policy, sum(lost_sales) AS lost_sales, coalesce(sum(holding_cost), 0) AS holding_cost
FROM played WHERE day > 0 GROUP BY model, policy
"""


def replenishment_totals(spark: SparkSession, base: str) -> DataFrame:
    """Lost sales and holding cost of both reorder policies, per model."""
    return replenishment.totals(replenishment_simulation(spark, base))


NAIVE_DEMAND_SQL = f"""
WITH f AS ({FORECASTS_SQL})
SELECT model, item_id, store_id, date,
  coalesce(lag(actual_sales) OVER (PARTITION BY model, store_id, item_id ORDER BY date),
           avg(actual_sales) OVER (PARTITION BY model)) AS naive
FROM f
"""


def naive_demand(spark: SparkSession, base: str) -> DataFrame:
    """Previous-day actual per model and series, the naive policy's forecast."""
    out = inventory.naive_demand(common.forecasts(spark, base))
    return out.select("model", "item_id", "store_id", "date", "naive")


def lead_time_demand_noisy(spark: SparkSession, base: str) -> DataFrame:
    """Lead-time demand with a key-hashed normal error of spread = series RMSE."""
    return inventory.lead_time_demand(common.forecasts(spark, base), common.forecast_day_snapshots(spark, base))


_ROLLFORWARD_SQL = f"""
snaps AS (SELECT DISTINCT ON (date, store_id, item_id) * FROM warehouse_inventory),
first AS (SELECT store_id, item_id, min(date) AS d0, arg_min(stock_on_hand, date) AS s0 FROM snaps GROUP BY ALL),
last_day AS (SELECT max(date) AS d FROM ({LONG_SALES_SQL})),
grid AS (
  SELECT f.store_id, f.item_id, f.d0, f.s0, CAST(g.t AS DATE) AS date
  FROM first f, LATERAL (SELECT unnest(generate_series(f.d0, (SELECT d FROM last_day), INTERVAL 1 DAY)) AS t) g
),
rec AS (SELECT store_id, item_id, date, sum(coalesce(units, 0)) AS r
        FROM (SELECT DISTINCT ON (receipt_id) * FROM stock_receipts) GROUP BY ALL),
sold AS (SELECT store_id, item_id, date, sales FROM ({LONG_SALES_SQL})),
rows AS (
  SELECT g.*, CAST(coalesce(rec.r, 0) AS BIGINT) AS received, CAST(coalesce(sold.sales, 0) AS BIGINT) AS sold
  FROM grid g LEFT JOIN rec USING (store_id, item_id, date) LEFT JOIN sold USING (store_id, item_id, date)
),
c AS (
  SELECT *, s0 + sum(CASE WHEN date > d0 THEN received - sold ELSE 0 END)
                   OVER (PARTITION BY store_id, item_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS c
  FROM rows
),
book AS (
  SELECT store_id, item_id, date, received, sold,
    CAST(c - least(0, min(c) OVER (PARTITION BY store_id, item_id ORDER BY date ROWS UNBOUNDED PRECEDING)) AS BIGINT) AS book_stock
  FROM c
)"""

STOCK_ROLLFORWARD_SQL = f"WITH {_ROLLFORWARD_SQL} SELECT * FROM book"


def book_stock(spark: SparkSession, base: str) -> DataFrame:
    snaps = common.snapshots_distinct(spark, base)
    ledger = ingest.receipt_ledger(tables.read_receipts(spark, base))
    long = common.sales_since_first_snapshot(spark, base)
    end = common.last_history_date(spark, base)
    return inventory.stock_rollforward(snaps, ledger, long, end, common.snapshot_tasks(spark, base))


def stock_rollforward(spark: SparkSession, base: str) -> DataFrame:
    """Book stock per series and day from its first snapshot, never below zero."""
    return book_stock(spark, base)


STOCK_RECONCILIATION_SQL = f"""
WITH {_ROLLFORWARD_SQL}
SELECT s.store_id, s.item_id, s.date, s.stock_on_hand AS counted, b.book_stock AS book,
       CAST(s.stock_on_hand AS BIGINT) - b.book_stock AS difference,
       CAST(s.stock_on_hand AS BIGINT) - b.book_stock <> 0 AS mismatch
FROM snaps s JOIN first f USING (store_id, item_id) JOIN book b USING (store_id, item_id, date)
WHERE s.date > f.d0
"""


def stock_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Counted vs book stock on every snapshot day after the first."""
    snaps = common.snapshots_distinct(spark, base)
    return inventory.stock_reconciliation(snaps, book_stock(spark, base), common.snapshot_tasks(spark, base))


STOCKOUT_DAYS_SQL = """
WITH s AS (SELECT DISTINCT ON (date, store_id, item_id) * FROM warehouse_inventory),
z AS (SELECT store_id, item_id, date,
             date - CAST(row_number() OVER (PARTITION BY store_id, item_id ORDER BY date) AS INTEGER) AS island
      FROM s WHERE stock_on_hand = 0),
runs AS (SELECT store_id, item_id, max(n) AS longest_run FROM (SELECT store_id, item_id, island, count(*) AS n FROM z GROUP BY ALL) GROUP BY ALL),
d AS (SELECT store_id, item_id, count(DISTINCT date) AS snapshot_days,
             count(DISTINCT date) FILTER (WHERE stock_on_hand = 0) AS zero_days,
             min(date) FILTER (WHERE stock_on_hand = 0) AS first_zero
      FROM s GROUP BY ALL)
SELECT d.store_id, d.item_id, d.snapshot_days, d.zero_days, d.zero_days / d.snapshot_days AS zero_share,
       CAST(coalesce(runs.longest_run, 0) AS BIGINT) AS longest_run, d.first_zero
FROM d LEFT JOIN runs USING (store_id, item_id)
"""


def stockout_days(spark: SparkSession, base: str) -> DataFrame:
    """Zero-stock days and the longest zero run per series."""
    return inventory.stockout_days(common.snapshots_distinct(spark, base))


# Every delivery beside every later day of its series.
RECEIPT_HOLDING_COST_SQL = f"""
WITH snaps AS ({INGEST_INVENTORY_SNAPSHOTS_SQL}),
opening AS (SELECT store_id, item_id, min(date) AS d0, arg_min(stock_on_hand, date) AS s0, max(daily_holding_cost) AS cost FROM snaps GROUP BY ALL),
sold AS (SELECT store_id, item_id, date, greatest(sales, 0) AS sales FROM ({LONG_SALES_SQL})),
came AS (
  SELECT r.receipt_id, r.store_id, r.item_id, r.date, CAST(greatest(coalesce(r.units, 0), 0) AS BIGINT) AS units, d0, s0, cost
  FROM (SELECT DISTINCT ON (receipt_id) * FROM stock_receipts) r JOIN opening USING (store_id, item_id)
  WHERE r.date > d0 AND r.date <= (SELECT max(date) FROM sold)
),
queued AS (SELECT *, s0 + sum(units) OVER (PARTITION BY store_id, item_id ORDER BY date, receipt_id ROWS UNBOUNDED PRECEDING) AS place FROM came),
days AS (
  SELECT o.store_id, o.item_id, o.s0, CAST(g.t AS DATE) AS date
  FROM opening o, LATERAL (SELECT unnest(generate_series(o.d0 + 1, (SELECT max(date) FROM sold), INTERVAL 1 DAY)) AS t) g
),
flow AS (
  SELECT d.*, coalesce(c.units, 0) AS received, coalesce(s.sales, 0) AS sales
  FROM days d LEFT JOIN (SELECT store_id, item_id, date, sum(units) AS units FROM came GROUP BY ALL) c USING (store_id, item_id, date)
  LEFT JOIN sold s USING (store_id, item_id, date)
),
net AS (
  SELECT *, sum(received) OVER w AS received_so_far, s0 + sum(received - sales) OVER w AS net
  FROM flow WINDOW w AS (PARTITION BY store_id, item_id ORDER BY date ROWS UNBOUNDED PRECEDING)
),
gone AS (
  SELECT *, s0 + received_so_far - (net - least(0, min(net) OVER (PARTITION BY store_id, item_id ORDER BY date ROWS UNBOUNDED PRECEDING))) AS gone
  FROM net
),
held AS (
  SELECT q.*, g.date AS day, greatest(0, least(q.units, q.place - g.gone)) AS held
  FROM queued q JOIN gone g ON g.store_id = q.store_id AND g.item_id = q.item_id AND g.date >= q.date
)
SELECT receipt_id, store_id, item_id, date, units, CAST(arg_max(held, day) AS BIGINT) AS units_left, CAST(sum(held) AS BIGINT) AS unit_days,
  CASE WHEN units > 0 AND arg_max(held, day) = 0 THEN min(day) FILTER (WHERE held = 0) END AS sold_out_date, sum(held) * cost AS holding_cost
FROM held GROUP BY receipt_id, store_id, item_id, date, units, cost
"""


def receipt_holding_cost(spark: SparkSession, base: str) -> DataFrame:
    """How long each delivery was held until its last unit was sold, oldest stock first, and what that cost."""
    snaps = ingest.clean_snapshots(tables.read_inventory(spark, base))
    ledger = ingest.receipt_ledger(tables.read_receipts(spark, base))
    long = common.sales_since_first_snapshot(spark, base)
    return holding.receipt_holding(snaps, ledger, long, common.last_recorded_date(spark, base), common.snapshot_tasks(spark, base))
