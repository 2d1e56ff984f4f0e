"""Play a reorder policy day by day: orders, deliveries, lost sales and holding cost.

Each day depends on the stock and the open orders that the day before left, so
the days of a series are folded one after another with Spark's ``aggregate``
function. A series is bounded by the number of forecast days; all series run
side by side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.exprs import SERIES

ORDER_UNITS = 200.0
# Policies and the column that holds each one's reorder point.
POLICIES = {"forecast": "reorder_point", "naive": "naive_reorder_point"}

_PLAYED = "array<struct<date:date,received:double,lost_sales:double,closing_stock:double,ordered:double,holding_cost:double>>"


def opening_stock(snapshots: DataFrame, first_day) -> DataFrame:
    """Stock of each series in its latest snapshot before ``first_day``; repeated snapshots make no difference."""
    before = snapshots.where(F.col("date") < F.lit(first_day))
    return before.groupBy(*SERIES).agg(F.max_by("stock_on_hand", "date").cast("double").alias("stock"))


def _next_day(order_units: float):
    def play(state: Column, day: Column) -> Column:
        """Receive what is due, sell, then reorder if little is left."""
        units = F.lit(order_units)
        received = units * F.size(F.filter(state["due"], lambda due: due <= day["date"]))
        sales = F.coalesce(day["actual_sales"], F.lit(0.0))
        stock = state["stock"] + received
        closing = F.greatest(stock - sales, F.lit(0.0))
        low = F.coalesce(closing < day["point"], F.lit(False))
        still_due = F.filter(state["due"], lambda due: due > day["date"])
        arrival = F.date_add(day["date"], F.coalesce(day["lead_time_days"], F.lit(0)))
        today = F.struct(
            day["date"].alias("date"),
            received.alias("received"),
            F.greatest(sales - stock, F.lit(0.0)).alias("lost_sales"),
            closing.alias("closing_stock"),
            F.when(low, units).otherwise(F.lit(0.0)).alias("ordered"),
            (closing * day["daily_holding_cost"]).alias("holding_cost"),
        )
        return F.struct(
            closing.alias("stock"),
            F.when(low, F.concat(still_due, F.array(arrival))).otherwise(still_due).alias("due"),
            F.concat(state["played"], F.array(today)).alias("played"),
        )

    return play


def simulate(policy: DataFrame, opening: DataFrame, order_units: float = ORDER_UNITS) -> DataFrame:
    """One row per (model, policy, series, day) of ``policy``, the rows of the inventory policy.

    A delivery arrives on the first later day with a row that is at least the
    lead time after its order. Missing sales count as 0; a day without a reorder
    point places no order. Series without opening stock are left out.
    """
    terms = ["date", "actual_sales", "lead_time_days", "daily_holding_cost", *POLICIES.values()]
    days = policy.groupBy("model", *SERIES).agg(F.array_sort(F.collect_list(F.struct(*terms))).alias("days"))

    def with_point(point: str) -> Column:
        return F.transform("days", lambda d: F.struct(*[d[t].alias(t) for t in terms[:4]], d[point].alias("point")))

    policies = F.array(*[F.struct(F.lit(name).alias("policy"), with_point(point).alias("days")) for name, point in POLICIES.items()])
    series = days.join(opening, SERIES).select("model", *SERIES, "stock", F.inline(policies))
    start = F.struct("stock", F.array().cast("array<date>").alias("due"), F.array().cast(_PLAYED).alias("played"))
    played = F.aggregate("days", start, _next_day(order_units), lambda state: state["played"])
    return series.select("model", "policy", *SERIES, F.inline(played))


def totals(played: DataFrame) -> DataFrame:
    """Lost sales and holding cost per model and policy."""
    return played.groupBy("model", "policy").agg(
        F.sum("lost_sales").alias("lost_sales"),
        F.coalesce(F.sum("holding_cost"), F.lit(0.0)).alias("holding_cost"),
    )
