"""Tables that change by whole days. All rows are made up for the tests."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import types as T
from shelfcast.sources import store
from shelfcast.sources.daily import DailyTable

SCHEMA = T.StructType([T.StructField("item_id", T.StringType()), T.StructField("date", T.DateType()), T.StructField("sales", T.LongType())])
DAYS = [datetime.date(2020, 1, d) for d in range(1, 5)]


def rows(*each):
    return [(item, DAYS[day], sales) for item, day, sales in each]


def content(spark, table, days=None):
    return sorted(tuple(r) for r in table.read(spark, days).collect())


def test_days_are_added_and_replaced_while_others_stay(spark, tmp_path):
    table = DailyTable(str(tmp_path), SCHEMA)
    assert content(spark, table) == []
    table.load(spark.createDataFrame(rows(("a", 0, 1), ("b", 0, 2), ("a", 1, 3)), SCHEMA))
    assert table.replace_days(spark.createDataFrame(rows(("a", 1, 30), ("c", 2, 5)), SCHEMA)) and content(spark, table) == sorted(
        rows(("a", 0, 1), ("b", 0, 2), ("a", 1, 30), ("c", 2, 5))
    )
    table.replace_days(spark.createDataFrame(rows(("c", 2, 6)), SCHEMA))
    assert content(spark, table) == sorted(rows(("a", 0, 1), ("b", 0, 2), ("a", 1, 30), ("c", 2, 6)))
    assert content(spark, table, [DAYS[0], DAYS[2], DAYS[3]]) == sorted(rows(("a", 0, 1), ("b", 0, 2), ("c", 2, 6)))


@pytest.mark.parametrize("stop_after", [0, 1])
def test_a_stop_between_writing_and_publishing_loses_nothing(spark, tmp_path, monkeypatch, stop_after):
    """The job stops before the new list is written, or before the list's version is complete."""
    table = DailyTable(str(tmp_path), SCHEMA)
    table.load(spark.createDataFrame(rows(("a", 0, 1)), SCHEMA))
    table.replace_days(spark.createDataFrame(rows(("a", 1, 2)), SCHEMA))
    before = content(spark, table)
    publish = store.publish

    def stopped(df, root, *args, **kwargs):
        if stop_after:
            os.remove(f"{publish(df, root, *args, **kwargs)}/_SUCCESS")
        raise RuntimeError("stopped on purpose for the test")

    monkeypatch.setattr(store, "publish", stopped)
    with pytest.raises(RuntimeError, match="on purpose"):
        table.replace_days(spark.createDataFrame(rows(("a", 0, 9), ("a", 2, 9)), SCHEMA))
    monkeypatch.undo()
    assert content(spark, table) == before
    table.replace_days(spark.createDataFrame(rows(("a", 0, 9), ("a", 2, 9)), SCHEMA))
    assert content(spark, table) == sorted(rows(("a", 0, 9), ("a", 1, 2), ("a", 2, 9)))
