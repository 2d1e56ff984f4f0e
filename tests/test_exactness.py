"""Cases that a job must not lose: odd texts, conflicting forecasts, series that were silent for long."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from shelfcast.plans import common, demand, forecasts, reports
from shelfcast.sources import tables


def test_csv_keeps_odd_texts(spark, tmp_path):
    """Ids are made up to hold what CSV readers tend to change."""
    rows = [(" S1", 'a "b"', 1, 1.5), ("S1 ", "line\nbreak", 2, None), ("S,1", "back\\slash", None, 0.1), (None, "x", 3, 2.0), ("", "", 4, 2.0)]
    spark.createDataFrame(rows, tables.SELL_PRICES_SCHEMA).write.parquet(f"{tmp_path}/sell_prices.parquet")
    assert sorted(map(repr, demand.csv_roundtrip(spark, str(tmp_path)).collect())) == sorted(map(repr, tables.read_sell_prices(spark, str(tmp_path)).collect()))


def test_approximate_reports_are_close(spark, sf0001):
    """Approximate quantiles and counts of a small table are exact, or one unit off."""
    long = common.long_sales_with_calendar(spark, sf0001)
    for found, keys, shares in (
        (reports.approx_sales_quantiles(spark, sf0001), ["store_id", "dept_id"], {"p50": 0.5, "p90": 0.9, "p99": 0.99}),
        (reports.approx_weekday_quartiles(spark, sf0001), ["weekday"], {"q1": 0.25, "median": 0.5, "q3": 0.75}),
    ):
        rows = long if keys == ["weekday"] else common.long_sales(spark, sf0001)
        exact = rows.groupBy(*keys).agg(*[F.percentile("sales", p).alias(f"_{n}") for n, p in shares.items()])
        both = found.join(exact, keys).collect()
        assert len(both) == exact.count()
        assert all(abs(r[n] - r[f"_{n}"]) <= 1 for r in both for n in shares)
    items = long.where("sales > 0").groupBy("store_id", "wm_yr_wk").agg(F.countDistinct("item_id").alias("exact"))
    both = reports.approx_distinct_items(spark, sf0001).join(items, ["store_id", "wm_yr_wk"]).collect()
    assert len(both) == items.count()
    assert all(abs(r["items"] - r.exact) <= max(1, 0.05 * r.exact) for r in both)
