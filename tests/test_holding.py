"""Deliveries followed through the stock, against a queue of single units. All series are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from shelfcast.operators.holding import receipt_holding

START, DAYS = dt.date(2020, 1, 1), 40


def day(n: int) -> dt.date:
    return START + dt.timedelta(n)


def plain(opening: int, receipts: list[tuple], sales: dict[int, int | None]) -> dict[int, tuple]:
    """receipt_id to (units, left, unit days, day sold out), moving every unit by itself."""
    queue, found = [None] * opening, {}
    for n in range(1, DAYS + 1):
        for number, came, units in sorted(receipts, key=lambda r: (r[1], r[0])):
            if came == n:
                queue += [number] * max(units or 0, 0)
                found[number] = [max(units or 0, 0), 0, 0, None]
        sold = max(sales.get(n) or 0, 0)
        for number in queue[:sold]:
            if number is not None:
                found[number][3] = day(n)
        queue = queue[sold:]
        for number in queue:
            if number is not None:
                found[number][2] += 1
    for number, row in found.items():
        row[1] = queue.count(number)
        row[3] = None if row[1] else row[3]
    return {number: tuple(row) for number, row in found.items()}


def test_holding_equals_a_queue_of_units(spark):
    chosen = random.Random(5)
    snapshots, ledger, long, want = [], [], [], {}
    for item in range(15):
        opening = chosen.choice([0, 3, 40])
        cost = None if item == 3 else 0.25
        snapshots += [(f"i{item}", "s", day(n), opening if n == 0 else 7, cost) for n in (0, 5)]
        dates = [chosen.randint(-2, DAYS + 2) for _ in range(12)]
        receipts = [(item * 100 + n, date, chosen.choice([None, -4, 0, 1, 10, 30])) for n, date in enumerate(dates)]
        sales = {n: chosen.choice([None, -1, 0, 2, 5, 12]) for n in range(-3, DAYS + 1) if chosen.random() < 0.8}
        ledger += [(number, f"i{item}", "s", day(date), units) for number, date, units in receipts]
        long += [(f"i{item}", "s", day(n), units) for n, units in sales.items()]
        want |= {number: (*row, None if cost is None else row[2] * cost) for number, row in plain(opening, receipts, sales).items()}
    ledger.append((9999, "unknown", "s", day(3), 5))
    found = receipt_holding(
        spark.createDataFrame(snapshots, "item_id string, store_id string, date date, stock_on_hand int, daily_holding_cost double"),
        spark.createDataFrame(ledger, "receipt_id long, item_id string, store_id string, date date, units int"),
        spark.createDataFrame(long, "item_id string, store_id string, date date, sales long"),
        day(DAYS),
    ).collect()
    assert {r.receipt_id: (r.units, r.units_left, r.unit_days, r.sold_out_date, r.holding_cost) for r in found} == want
    assert len(found) == len(want)
