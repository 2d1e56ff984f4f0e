"""Sales features as known each morning. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from shelfcast.operators.known import features_as_known

DAY = dt.date(2020, 3, 1)
HISTORY = "item_id string, store_id string, date date, sales long"
FEED = "item_id string, store_id string, date date, sales int, loaded_at timestamp_ntz"


def feed_row(day: int, sales: int, loaded_day: int, hour: int, minute: int = 0) -> tuple:
    at = dt.datetime.combine(DAY + dt.timedelta(loaded_day), dt.time(hour, minute))
    return ("i", "s", DAY + dt.timedelta(day), sales, at)


def known(spark, history: list[tuple], feed: list[tuple]) -> dict[int, object]:
    rows = features_as_known(spark.createDataFrame(history, HISTORY), spark.createDataFrame(feed, FEED)).collect()
    return {(r.date - DAY).days: r for r in rows}


def test_rows_count_from_the_morning_after_their_load(spark):
    history = [("i", "s", DAY - dt.timedelta(1), 9), ("other", "s", DAY, 5)]
    early, late = feed_row(0, 4, 1, 5, 59), feed_row(1, 6, 2, 6)
    found = known(spark, history, [early, late, feed_row(2, 8, 3, 1), feed_row(3, 1, 4, 1)])
    assert set(found) == {0, 1, 2, 3}
    assert (found[0].sales_lag_1, found[0].rolling_avg_7, found[0].rolling_std_7, found[0].changed_days) == (9, 9.0, None, 0)
    assert (found[1].sales_lag_1, found[1].rolling_avg_7) == (4, 6.5)
    assert (found[2].sales_lag_1, found[2].rolling_avg_7, found[2].changed_days) == (None, 6.5, 1)
    assert (found[3].sales_lag_1, found[3].rolling_avg_7, found[3].changed_days) == (8, 27 / 4, 0)


def test_later_rows_change_only_sales_and_changed_days(spark):
    history = [("i", "s", DAY - dt.timedelta(n), n) for n in range(1, 30)]
    feed = [feed_row(n, n, n + 1, 3) for n in range(6)]
    before = known(spark, history, feed)[5]
    corrections = [feed_row(n, 50 + n, 5, 6) for n in range(-3, 5)] + [feed_row(2, 99, 60, 3), feed_row(5, 55, 9, 3)]
    after = known(spark, history, feed + corrections)[5]
    same = [c for c in before.asDict() if c not in ("sales", "changed_days")]
    assert [before[c] for c in same] == [after[c] for c in same]
    assert (before.sales, before.changed_days, after.sales, after.changed_days) == (5, 0, 55, 8)


def test_no_feed_rows(spark):
    assert known(spark, [("i", "s", DAY, 1)], []) == {}
