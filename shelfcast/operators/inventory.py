"""Inventory policy, stock roll-forward and stock reports.

Everything per series runs on windows partitioned by (item_id, store_id), so a
store that holds a large share of the rows never lands in a single task: a
series is bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from shelfcast.functions.exprs import SERIES, hashed_standard_normal

# One-sided 95 % service level of the policy.
SERVICE_Z = 1.645
NOISE_SEED = 42


def _nonneg(c: Column) -> Column:
    """max(0, x) that stays NULL when x is NULL."""
    return F.when(c.isNotNull(), F.greatest(F.lit(0.0), c))


def naive_demand(forecasts: DataFrame) -> DataFrame:
    """Previous row's actual per (model, series); missing values get the model mean.

    The model means are one row per model and go to every task, so the forecasts stay where they are.
    """
    by_series = Window.partitionBy("model", *SERIES).orderBy("date")
    means = forecasts.groupBy("model").agg(F.avg("actual_sales").alias("_model_mean"))
    return (
        forecasts.withColumn("_prev", F.lag("actual_sales").over(by_series))
        .join(F.broadcast(means), "model", "left")
        .withColumn("naive", F.coalesce(F.col("_prev"), F.col("_model_mean")))
        .drop("_prev", "_model_mean")
    )


def with_terms(forecasts: DataFrame, snapshots: DataFrame, terms: list[str]) -> DataFrame:
    """Add the ``terms`` of each forecast's series and day; null where there is no snapshot.

    A series' terms meet its forecasts as one map by day. So both tables are joined by series, the layout
    that the windows over a series need too, and the forecasts are not moved for the days.
    """
    by_day = F.map_from_entries(F.collect_list(F.struct("date", F.struct(*terms)))).alias("_terms")
    series = snapshots.where(F.col("date").isNotNull()).groupBy(*SERIES).agg(by_day)
    rows = forecasts.join(series, SERIES, "left").withColumn("_terms", F.element_at("_terms", F.col("date")))
    return rows.select("*", *[F.col(f"_terms.{t}").alias(t) for t in terms]).drop("_terms")


POLICY_COLUMNS = [
    "model",
    "date",
    "item_id",
    "store_id",
    "actual_sales",
    "predicted_sales",
    "lead_time_days",
    "daily_holding_cost",
    "rmse",
    "safety_stock",
    "reorder_point",
    "holding_cost",
    "actual_lead_time_demand",
    "stockout_units_ml",
    "naive_reorder_point",
    "stockout_units_naive",
]


def inventory_policy(forecasts: DataFrame, snapshots: DataFrame, z: float = SERVICE_Z, noise: float = 0.0) -> DataFrame:
    """Safety stock, reorder point, holding cost and stockouts per forecast row.

    ``forecasts`` and ``snapshots`` have repeated rows removed.  The series
    RMSE is a window aggregate (no join back).  With ``noise`` > 0 the
    lead-time demand gets a key-hashed normal error of spread noise * rmse.
    Any NULL input leaves the derived values NULL.
    """
    rows = with_terms(forecasts, snapshots, ["lead_time_days", "daily_holding_cost"])
    by_series = Window.partitionBy("model", *SERIES)
    pair = F.col("actual_sales").isNotNull() & F.col("predicted_sales").isNotNull()
    err = F.when(pair, F.col("actual_sales") - F.col("predicted_sales"))
    rows = naive_demand(rows.withColumn("rmse", F.sqrt(F.avg(err * err).over(by_series))))
    lead = F.col("lead_time_days").cast("double")
    safety = F.lit(z) * F.col("rmse") * F.sqrt(lead)
    demand = F.col("actual_sales") * lead
    if noise:
        demand = demand + F.lit(noise) * F.col("rmse") * hashed_standard_normal(
            NOISE_SEED, "store_id", "item_id", "date"
        )
    out = (
        rows.withColumn("safety_stock", safety)
        .withColumn("reorder_point", F.col("predicted_sales") * lead + F.col("safety_stock"))
        .withColumn("holding_cost", F.col("safety_stock") * F.col("daily_holding_cost"))
        .withColumn("actual_lead_time_demand", demand)
        .withColumn("stockout_units_ml", _nonneg(F.col("actual_lead_time_demand") - F.col("reorder_point")))
        .withColumn("naive_reorder_point", F.col("naive") * lead)
        .withColumn("stockout_units_naive", _nonneg(F.col("actual_lead_time_demand") - F.col("naive_reorder_point")))
    )
    return out.select(*POLICY_COLUMNS)


def lead_time_demand(forecasts: DataFrame, snapshots: DataFrame, seed: int = NOISE_SEED) -> DataFrame:
    """Lead-time demand with a random error of spread equal to the series RMSE.

    The error is a standard normal draw hashed from (seed, store, item, date)
    times the series' forecast RMSE, so a rerun or a different partitioning
    gives the same value for every row.
    """
    rows = with_terms(forecasts, snapshots, ["lead_time_days"])
    pair = F.col("actual_sales").isNotNull() & F.col("predicted_sales").isNotNull()
    err = F.when(pair, F.col("actual_sales") - F.col("predicted_sales"))
    rows = rows.withColumn("rmse", F.sqrt(F.avg(err * err).over(Window.partitionBy("model", *SERIES))))
    draw = hashed_standard_normal(seed, "store_id", "item_id", "date")
    return rows.select(
        "model",
        "date",
        "item_id",
        "store_id",
        "actual_sales",
        "lead_time_days",
        "rmse",
        (F.col("rmse") * draw).alias("noise"),
        (F.col("actual_sales") * F.col("lead_time_days") + F.col("rmse") * draw).alias("lead_time_demand"),
    )


def policy_totals(policy: DataFrame) -> DataFrame:
    """Per model: total stockouts of both policies, holding cost, reduction in %."""
    sums = policy.groupBy("model").agg(
        F.coalesce(F.sum("stockout_units_ml"), F.lit(0.0)).alias("stockout_ml"),
        F.coalesce(F.sum("stockout_units_naive"), F.lit(0.0)).alias("stockout_naive"),
        F.coalesce(F.sum("holding_cost"), F.lit(0.0)).alias("holding_cost"),
    )
    reduction = F.when(
        F.col("stockout_naive") > 0,
        (F.col("stockout_naive") - F.col("stockout_ml")) / F.col("stockout_naive") * 100.0,
    ).otherwise(F.lit(0.0))
    return sums.withColumn("reduction_pct", reduction)


def daily_receipts(ledger: DataFrame) -> DataFrame:
    """Per (store, item, arrival date): units, receipts, receipts without units, booked later."""
    return ledger.groupBy("store_id", "item_id", "date").agg(
        F.sum("units").cast("bigint").alias("units"),
        F.count("*").alias("receipts"),
        F.count(F.when(F.col("units").isNull(), 1)).alias("null_units"),
        F.count(F.when(F.to_date("posted_at") > F.col("date"), 1)).alias("booked_later"),
    )


def spread(rows: DataFrame, tasks: int, keys: list[str]) -> DataFrame:
    """Share rows by key among ``tasks`` tasks, if given."""
    return rows.repartition(tasks, *keys) if tasks else rows


def stock_rollforward(snapshots: DataFrame, ledger: DataFrame, long: DataFrame, end_date, tasks: int = 0) -> DataFrame:
    """Book stock per series and day from its first snapshot to ``end_date``.

    S_t = max(0, S_{t-1} + received_t - sold_t) has the closed form
    S_t = C_t - min(0, min_{s<=t} C_s) with C the start stock plus the running
    net flow, so two running window aggregates replace the day-by-day loop.
    ``tasks`` shares the daily rows among that many tasks; 0 leaves it to Spark.
    """
    first = snapshots.groupBy(*SERIES).agg(
        F.min("date").alias("_d0"), F.min_by("stock_on_hand", "date").cast("bigint").alias("_s0")
    )
    grid = first.select(
        *SERIES, F.explode(F.sequence(F.col("_d0"), F.lit(end_date).cast("date"))).alias("date"), "_d0", "_s0"
    )
    received = ledger.select(*SERIES, "date", F.coalesce("units", F.lit(0)).cast("bigint").alias("received"))
    sold = long.select(*SERIES, "date", F.col("sales").cast("bigint").alias("sold"))
    flows = grid.unionByName(received, allowMissingColumns=True).unionByName(sold, allowMissingColumns=True)
    # Shared by series once, the rows of a day are added up where the running totals need them.
    rows = (
        spread(flows, tasks, SERIES)
        .groupBy(*SERIES, "date")
        .agg(F.max("_d0").alias("_d0"), F.max("_s0").alias("_s0"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("received", "sold")])
        .where(F.col("_d0").isNotNull())
    )
    w = Window.partitionBy(*SERIES).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    net = F.when(F.col("date") > F.col("_d0"), F.col("received") - F.col("sold")).otherwise(F.lit(0))
    rows = rows.withColumn("_c", F.col("_s0") + F.sum(net).over(w))
    rows = rows.withColumn("book_stock", (F.col("_c") - F.least(F.lit(0), F.min("_c").over(w))).cast("bigint"))
    return rows.select("store_id", "item_id", "date", "received", "sold", "book_stock")


def stock_reconciliation(snapshots: DataFrame, book: DataFrame, tasks: int = 0) -> DataFrame:
    """Counted vs book stock for every snapshot after the series' first one."""
    counted = snapshots.select(*SERIES, "date", "stock_on_hand", F.lit(True).alias("_counted"))
    both = counted.unionByName(book.select(*SERIES, "date", "book_stock", F.lit(True).alias("_booked")), allowMissingColumns=True)
    days = spread(both, tasks, SERIES).groupBy(*SERIES, "date").agg(*[F.max(c).alias(c) for c in ("stock_on_hand", "book_stock", "_counted", "_booked")])
    first = F.min(F.when(F.col("_counted"), F.col("date"))).over(Window.partitionBy(*SERIES))
    joined = days.withColumn("_d0", first).where(F.col("_counted") & F.col("_booked") & (F.col("date") > F.col("_d0")))
    diff = F.col("stock_on_hand").cast("bigint") - F.col("book_stock")
    return joined.select(
        "store_id",
        "item_id",
        "date",
        F.col("stock_on_hand").alias("counted"),
        F.col("book_stock").alias("book"),
        diff.alias("difference"),
        (diff != 0).alias("mismatch"),
    )


def stockout_days(snapshots: DataFrame) -> DataFrame:
    """Per series: snapshot days, zero-stock days, their share, longest zero run, first zero.

    ``snapshots`` has one row per series and day, so days are counted as rows and stay in their tasks.
    Runs are found with the gaps-and-islands trick: on zero days, date minus
    the zero-day rank is constant within a run of consecutive days.
    """
    zero = snapshots.where(F.col("stock_on_hand") == 0)
    rank = F.row_number().over(Window.partitionBy(*SERIES).orderBy("date"))
    runs = (
        zero.withColumn("_island", F.date_sub(F.col("date"), rank))
        .groupBy(*SERIES, "_island")
        .agg(F.count("*").alias("_len"))
        .groupBy(*SERIES)
        .agg(F.max("_len").alias("longest_run"))
    )
    days = snapshots.groupBy(*SERIES).agg(
        F.count("date").alias("snapshot_days"),
        F.count(F.when(F.col("stock_on_hand") == 0, F.col("date"))).alias("zero_days"),
        F.min(F.when(F.col("stock_on_hand") == 0, F.col("date"))).alias("first_zero"),
    )
    return days.join(runs, SERIES, "left").select(
        "store_id",
        "item_id",
        "snapshot_days",
        "zero_days",
        (F.col("zero_days") / F.col("snapshot_days")).alias("zero_share"),
        F.coalesce(F.col("longest_run"), F.lit(0)).cast("bigint").alias("longest_run"),
        "first_zero",
    )
