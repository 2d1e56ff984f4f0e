"""The reorder simulation against a plain loop. All series are made up for the tests."""

from __future__ import annotations

import datetime
import random

from shelfcast.operators.replenishment import simulate, totals

POLICY = "model string, item_id string, store_id string, date date, actual_sales double, lead_time_days int, daily_holding_cost double, reorder_point double, naive_reorder_point double"


def made_up_policy() -> list[tuple]:
    """Series with missing days, missing sales, missing lead times and an order that arrives on the next row."""
    chosen, rows = random.Random(3), []
    for item in range(12):
        lead = None if item == 4 else item
        for day in range(40):
            if chosen.random() < 0.15:
                continue
            date = datetime.date(2020, 1, 1) + datetime.timedelta(day)
            sales = None if chosen.random() < 0.1 else float(chosen.randrange(0, 90))
            points = [None, None] if lead is None else [float(chosen.randrange(0, 400)), float(chosen.randrange(0, 400))]
            rows.append(("m", f"i{item}", "s", date, sales, lead, None if item == 5 else 0.5, *points))
    return rows


def plain(rows: list[tuple], stock: dict[str, float]) -> set[tuple]:
    out = set()
    for number, policy in enumerate(("forecast", "naive")):
        for item, left in stock.items():
            orders = []
            for _, _, _, date, sales, lead, cost, *points in sorted(r for r in rows if r[1] == item):
                received = 200.0 * sum(due <= date for due in orders)
                orders = [due for due in orders if due > date]
                left += received
                lost = max((sales or 0.0) - left, 0.0)
                left = max(left - (sales or 0.0), 0.0)
                short = points[number] is not None and left < points[number]
                if short:
                    orders.append(date + datetime.timedelta(lead))
                out.add(("m", policy, item, "s", date, received, lost, left, 200.0 if short else 0.0, None if cost is None else left * cost))
    return out


def test_simulation_equals_a_plain_loop(spark):
    rows = made_up_policy()
    stock = {f"i{i}": float(50 * i) for i in range(11)}  # the last series has no opening stock
    opening = spark.createDataFrame([(i, "s", s) for i, s in stock.items()], "item_id string, store_id string, stock double")
    played = simulate(spark.createDataFrame(rows, POLICY), opening)
    got, want = [tuple(r) for r in played.collect()], plain(rows, stock)
    assert len(got) == len(want) and set(got) == want
    sums = {(r.model, r.policy): r.lost_sales for r in totals(played).collect()}
    assert sums == {("m", p): sum(r[6] for r in want if r[1] == p) for p in ("forecast", "naive")}
