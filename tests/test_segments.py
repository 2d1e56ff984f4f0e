"""Demand patterns and revenue classes. All series are made up for the tests."""

from __future__ import annotations

import random
from decimal import Decimal

from shelfcast.operators.segments import with_revenue_class


def test_classes_equal_a_plain_ranking(spark):
    """One store holds most series; another has no revenue at all."""
    chosen = random.Random(2)
    rows = [(f"i{n:04}", "large", Decimal(chosen.choice([0, 5, 5, 70, 1000]))) for n in range(3000)]
    rows += [("a", "small", Decimal(80)), ("b", "small", Decimal(15)), ("c", "small", Decimal(5)), ("a", "none", Decimal(0))]
    want = {}
    for store in ("large", "small", "none"):
        ranked = sorted((r for r in rows if r[1] == store), key=lambda r: (-r[2], r[0]))
        total, better = sum(r[2] for r in ranked), 0
        for item, _, revenue in ranked:
            want[store, item] = "A" if better * 100 < total * 80 else "B" if better * 100 < total * 95 else "C"
            better += revenue
    series = spark.createDataFrame(rows, "item_id string, store_id string, revenue decimal(28,2)").repartition(8)
    assert {(r.store_id, r.item_id): r.revenue_class for r in with_revenue_class(series).collect()} == want
    assert [want["small", i] for i in "abc"] == ["A", "B", "C"]
