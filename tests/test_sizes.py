"""Tables much longer than their stored size: tasks follow the long rows, and long rows are not moved."""

from __future__ import annotations

import datetime as dt
import re
import statistics

import numpy as np
from pyspark.sql import functions as F
from shelfcast.operators import features, ingest, inventory, reshape
from shelfcast.plans import demand
from shelfcast.sources import tables

DAYS = [dt.date(2020, 1, 1) + dt.timedelta(days=n) for n in range(60)]


def calendar_of(spark, days):
    rows = [(d, 1 + n // 7, "", 1, d.month, d.year, f"d_{n + 1}", None, None) for n, d in enumerate(days)]
    return spark.createDataFrame(rows, tables.CALENDAR_SCHEMA)


def wide_of(spark, series, days):
    names = [f"d_{n + 1}" for n in range(len(days))]
    ids = [(f"{i}_S", str(i), "D", "C", "S", "T") for i in range(series)]
    return spark.createDataFrame([(*row, *[(int(row[1]) + n) % 9 for n in range(len(days))]) for row in ids], tables.wide_schema(names))


def test_packed_rows_are_shared_by_what_they_unpack_to(spark, monkeypatch):
    monkeypatch.setattr(reshape, "ROWS_PER_TASK", 600)
    packed, days = reshape.pack_days(wide_of(spark, 200, DAYS))
    series = reshape.dedupe_wide_by_series(packed, len(days))
    most = series.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).agg(F.max("n")).first()[0]
    assert series.count() == 200
    assert most * len(days) < 4 * 600


def test_features_move_packed_rows_only(spark):
    """Prices come as two copies of each week; the last week has none."""
    prices = spark.createDataFrame([("S", str(i), w, i + w / 10) for i in range(3) for w in range(1, 9) for _ in "ab"], tables.SELL_PRICES_SCHEMA)
    long = ingest.sales_long_with_prices(wide_of(spark, 3, DAYS), calendar_of(spark, DAYS), prices)
    built = features.build_features(long)
    plan = built._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan.split("Generate")[0]
    rows = built.where("item_id = '1'").orderBy("date").collect()
    assert [r.date for r in rows] == DAYS[28:]
    assert [r.sell_price for r in rows] == [1 + w / 10 if w < 9 else None for w in (1 + n // 7 for n in range(28, 60))]
    sales = [(1 + n) % 9 for n in range(60)]
    for n, r in enumerate(rows, 28):
        assert abs(r.rolling_avg_28 - statistics.mean(sales[n - 28 : n])) < 1e-9
        assert abs(r.rolling_std_7 - statistics.stdev(sales[n - 7 : n])) < 1e-9


def test_rolling_values_after_a_huge_day(spark):
    """One made-up count near the largest integer leaves the later frames exact."""
    sales = [2**31 - 1, 2**31 - 2, *[3, 5] * 20]
    rows = spark.createDataFrame([("i", "s", s, DAYS[n], 1, 2020) for n, s in enumerate(sales)], "item_id string, store_id string, sales long, date date, month int, year int")
    last = features.add_features(rows).orderBy(F.col("date").desc()).first()
    assert abs(last.rolling_std_7 - statistics.stdev(sales[-8:-1])) < 1e-12
    assert last.rolling_avg_28 == 4.0


def test_snapshot_terms_are_the_series_most_frequent(spark):
    terms = [(5, 0.1), (5, 0.2), (3, 0.2), (3, None), (None, 0.1)]
    rows = [(DAYS[n], "s", "i", n, lead, cost) for n, (lead, cost) in enumerate(terms)]
    clean = ingest.clean_snapshots(spark.createDataFrame([*rows, rows[0]], tables.INVENTORY_SCHEMA)).collect()
    assert len(clean) == 5
    assert {(r.lead_time_days, r.daily_holding_cost) for r in clean} == {(3, 0.1)}


def test_book_stock_is_the_same_for_any_number_of_tasks(spark):
    snaps = spark.createDataFrame([(DAYS[0], "s", str(i), 5 + i, 1, 0.1) for i in range(4)], tables.INVENTORY_SCHEMA)
    ledger = spark.createDataFrame([("s", "1", DAYS[3], 7)], "store_id string, item_id string, date date, units int")
    long = spark.createDataFrame([(str(i), "s", d, 1) for i in range(4) for d in DAYS[:10]], "item_id string, store_id string, date date, sales long")
    both = [sorted(inventory.stock_rollforward(snaps, ledger, long, DAYS[9], tasks).collect()) for tasks in (0, 3)]
    assert both[0] == both[1]
    assert len(both[0]) == 40


def test_long_rows_are_sorted_once_for_all_features(spark):
    prices = spark.createDataFrame([("S", "1", 1, 1.0)], tables.SELL_PRICES_SCHEMA)
    built = features.build_features(ingest.sales_long_with_prices(wide_of(spark, 3, DAYS), calendar_of(spark, DAYS), prices))
    plan = built._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Generate")[0].count("Sort [") == 1


def test_month_to_date_starts_anew_and_skips_missing_counts(spark):
    sales = {dt.date(2020, 1, 30): 4, dt.date(2020, 1, 31): 5, dt.date(2020, 2, 1): None, dt.date(2020, 2, 2): 3, dt.date(2020, 2, 3): 2, dt.date(2021, 2, 1): 7}
    rows = [("i", "s", n, d, d.month, d.year) for d, n in sales.items()]
    found = features.add_features(spark.createDataFrame(rows, "item_id string, store_id string, sales long, date date, month int, year int")).orderBy("date").collect()
    assert [r.month_to_date_sales for r in found] == [4, 9, None, 3, 5, 7]
    assert [r.month_to_date_sales_prior for r in found] == [None, 4, None, None, 3, None]


def test_tasks_hold_few_enough_rows_to_sort_in_memory(spark):
    assert 33_000_000 / reshape.tasks_for(spark, 33_000_000) <= 300_000


def test_stockout_days_are_counted_where_the_snapshots_lie(spark):
    rows = [(DAYS[n], "s", "i", stock, 1, 0.1) for n, stock in enumerate([0, 2, 0, 0])]
    found = inventory.stockout_days(spark.createDataFrame(rows, tables.INVENTORY_SCHEMA).repartition(2, "item_id", "store_id"))
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
    assert [(r.snapshot_days, r.zero_days, r.longest_run, r.first_zero) for r in found.collect()] == [(4, 3, 2, DAYS[0])]


def test_forecasts_stay_where_they_are_when_they_meet_stock_terms(spark):
    """Forecasts of two models; one day has no snapshot. Shared by series, they are not moved again."""
    fc = [(DAYS[n], i, "s", 1.0 + n, 2.0, m) for i in "ab" for m in ("x", "y") for n in range(3)]
    stock = [(DAYS[n], "s", i, 5, 4 + n, 0.5) for i in "ab" for n in range(2)]
    forecasts = spark.createDataFrame(fc, tables.FORECAST_ROWS_SCHEMA).repartition(300, "item_id", "store_id")
    snapshots = spark.createDataFrame(stock, tables.INVENTORY_SCHEMA).repartition(300, "item_id", "store_id")
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "true")
    try:
        for found in (inventory.lead_time_demand(forecasts, snapshots), inventory.with_terms(forecasts, snapshots, ["daily_holding_cost"])):
            plan = found._jdf.queryExecution().executedPlan().toString()
            assert plan.count("Exchange hashpartitioning") == 2
    finally:
        spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    rows = inventory.inventory_policy(forecasts, snapshots).where("model = 'x' and item_id = 'a'").orderBy("date").collect()
    assert [(r.lead_time_days, r.daily_holding_cost) for r in rows] == [(4, 0.5), (5, 0.5), (None, None)]


def test_book_stock_moves_the_daily_rows_once(spark):
    """Sales, receipts and days meet by series; a receipt before the first snapshot does not count."""
    snaps = spark.createDataFrame([(DAYS[1], "s", "1", 5, 1, 0.1), (DAYS[3], "s", "1", 9, 1, 0.1)], tables.INVENTORY_SCHEMA)
    ledger = spark.createDataFrame([("s", "1", DAYS[0], 50), ("s", "1", DAYS[2], 7), ("s", "1", DAYS[2], None)], "store_id string, item_id string, date date, units int")
    long = spark.createDataFrame([("1", "s", d, 1) for d in DAYS[:4]], "item_id string, store_id string, date date, sales long")
    book = inventory.stock_rollforward(snaps, ledger, long, DAYS[3], 3)
    plan = book._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 2
    assert [(r.date, r.received, r.sold, r.book_stock) for r in book.orderBy("date").collect()] == [(DAYS[1], 0, 1, 5), (DAYS[2], 7, 1, 11), (DAYS[3], 0, 1, 10)]
    found = inventory.stock_reconciliation(snaps, book, 3).collect()
    assert [(r.date, r.counted, r.book, r.difference, r.mismatch) for r in found] == [(DAYS[3], 9, 10, -1, True)]


def shuffles(df):
    """Numbers of parts that the rows are shuffled into, in the order of the plan."""
    return [int(n) for n in re.findall(r"Exchange (?:hash|range)partitioning\(.*?, (\d+)\)", df._jdf.queryExecution().executedPlan().toString())]


def test_rows_for_many_tasks_are_dealt_out_in_two_steps(spark, monkeypatch):
    """The first shuffle, from the few tasks that read a table, has few parts."""
    monkeypatch.setattr(reshape, "DIRECT_PARTS", 3)
    monkeypatch.setattr(reshape, "ROWS_PER_TASK", 600)
    wide = wide_of(spark, 100, DAYS)
    packed, days = reshape.pack_days(wide.unionByName(wide))
    series = reshape.dedupe_wide_by_series(packed, len(days))
    assert shuffles(series) == [20, 3]
    assert sorted(r.item_id for r in series.collect()) == sorted(map(str, range(100)))


def test_prices_for_many_tasks_are_dealt_out_in_few_parts(spark, monkeypatch):
    for module in (reshape, ingest):
        monkeypatch.setattr(module, "DIRECT_PARTS", 3)
    monkeypatch.setattr(reshape, "ROWS_PER_TASK", 60)
    prices = spark.createDataFrame([("S", str(i), w, i + w / 10) for i in range(9) for w in range(1, 9)], tables.SELL_PRICES_SCHEMA)
    long = ingest.sales_long_with_prices(wide_of(spark, 9, DAYS), calendar_of(spark, DAYS), prices)
    assert sorted(shuffles(long)) == [3, 3, 9, 9]
    assert long.where("sell_price = item_id + wm_yr_wk / 10").count() == 9 * 56


def test_long_rows_are_counted_in_one_pass(spark, sf0001):
    plan = demand.stage_row_counts(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[0].count("Generate posexplode") == 2


def test_snapshots_are_written_to_few_ranges(spark, monkeypatch):
    rows = [(DAYS[n], "s", str(i), n, 3, 0.1) for i in range(9) for n in range(20)]
    snapshots = spark.createDataFrame([*rows, *rows], tables.INVENTORY_SCHEMA)
    monkeypatch.setattr(ingest, "DIRECT_PARTS", 3)
    monkeypatch.setattr(reshape, "ROWS_PER_TASK", 60)
    clean = ingest.clean_snapshots(snapshots)
    assert shuffles(clean) == [3]
    assert sorted(tuple(r) for r in clean.collect()) == sorted(rows)


def test_forecasts_for_many_tasks_are_dealt_out_in_two_steps(spark, monkeypatch):
    monkeypatch.setattr(reshape, "DIRECT_PARTS", 3)
    monkeypatch.setattr(reshape, "ROWS_PER_TASK", 60)
    rows = [(d, str(i), "s", 1.0, 2.0, "m") for i in range(9) for d in DAYS[:20]]
    found = ingest.distinct_forecasts(spark.createDataFrame([*rows, *rows], tables.FORECAST_ROWS_SCHEMA))
    assert shuffles(found) == [6, 3]
    assert found.count() == len(rows)
