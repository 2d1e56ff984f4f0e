"""The late sales feed as a stream: upsert into the sales table, keep store-day totals.

Each micro-batch is validated against the calendar and the known stores.
Invalid rows go to the quarantine table under their batch id.  Valid rows are
reduced to the latest value per (series, day) — the maximum of the struct
(loaded_at, sales), so a later load wins even when smaller and a tie on
loaded_at keeps the larger count — and merged into the sales table.  Only the
days the batch touches are read and written anew, and all of them change in one
step, so a stop at any point loses nothing.

The merge is idempotent: a batch replayed after a restart meets rows it may
already have written and yields the same maxima.  The store-day totals of the
touched dates are recomputed from the merged rows rather than adjusted by
deltas, so a correction replaces its series' old value and a replay cannot
count anything twice.  Together with the stream's checkpointed offsets this
gives the same tables whatever the batch boundaries and restarts.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelfcast.operators.feed import FEED_COLUMNS, FEED_KEY, with_reason
from shelfcast.sources.daily import DailyTable
from shelfcast.sources.streams import parquet_stream
from shelfcast.sources.tables import FEED_SCHEMA

SALES_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("sales", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("date", T.DateType()),
    ]
)
TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.StringType()),
        T.StructField("sales", T.LongType()),
        T.StructField("series", T.LongType()),
        T.StructField("date", T.DateType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    list(FEED_SCHEMA.fields) + [T.StructField("reason", T.StringType()), T.StructField("batch", T.LongType())]
)


@dataclass(frozen=True)
class FeedTables:
    """Folders of one feed stream: its checkpoint and the tables it maintains."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def sales(self) -> DailyTable:
        """Long sales; rows that no feed row has touched have no ``loaded_at``."""
        return DailyTable(f"{self.root}/sales", SALES_SCHEMA)

    @property
    def totals(self) -> DailyTable:
        return DailyTable(f"{self.root}/store_day_totals", TOTALS_SCHEMA)

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


def load_history(history: DataFrame, tables: FeedTables) -> None:
    """Start the sales table from rows of (item_id, store_id, date, sales)."""
    tables.sales.load(history.withColumn("loaded_at", F.lit(None).cast("timestamp_ntz")))


def latest_per_key(rows: DataFrame) -> DataFrame:
    """One row per (series, day): sales and loaded_at of the greatest (loaded_at, sales)."""
    best = F.max(F.struct(F.col("loaded_at"), F.col("sales").cast("bigint").alias("sales")))
    return rows.groupBy(*FEED_KEY).agg(best.alias("_best")).select(
        "item_id", "store_id", F.col("_best.sales").alias("sales"), F.col("_best.loaded_at").alias("loaded_at"), "date"
    )


def merge_batch(batch: DataFrame, batch_id: int, tables: FeedTables, calendar: DataFrame, stores: DataFrame) -> None:
    """Validate one micro-batch and merge it into the sales, totals and quarantine tables."""
    spark = batch.sparkSession
    checked = with_reason(batch, calendar, stores).persist()
    try:
        (
            checked.where(F.col("reason").isNotNull())
            .select(*FEED_COLUMNS, "reason")
            .write.mode("overwrite")
            .parquet(f"{tables.quarantine}/batch={batch_id}")
        )
        changes = latest_per_key(checked.where(F.col("reason").isNull())).persist()
        # The touched sales days: at most one per calendar day, a short list.
        dates = [r[0] for r in changes.select("date").distinct().collect()]
        if not dates:
            changes.unpersist()
            return
        tables.sales.replace_days(latest_per_key(tables.sales.read(spark, dates).unionByName(changes)))
        merged = tables.sales.read(spark, dates).where(F.col("loaded_at").isNotNull())
        tables.totals.replace_days(
            merged.groupBy("store_id", "date").agg(F.sum("sales").cast("bigint").alias("sales"), F.count("*").cast("bigint").alias("series"))
        )
        changes.unpersist()
    finally:
        checked.unpersist()


def start_feed_stream(
    spark: SparkSession,
    feed_path: str,
    calendar: DataFrame,
    stores: DataFrame,
    tables: FeedTables,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the feed stream; it resumes from ``tables.checkpoint`` when one exists.

    ``available_now`` processes every file present and stops (a scheduled
    catch-up run); otherwise the stream keeps running on ``processing_time``.
    """
    days = calendar.select("date").distinct().persist()
    known = stores.select("store_id").distinct().persist()
    source = parquet_stream(spark, feed_path, FEED_SCHEMA, max_files_per_trigger)
    writer = (
        source.writeStream.queryName(f"feed_upsert_{uuid.uuid4().hex[:6]}")
        .option("checkpointLocation", tables.checkpoint)
        .foreachBatch(lambda df, batch_id: merge_batch(df, batch_id, tables, days, known))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_feed_values(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """The merged feed values: one row per (series, day) with a valid row."""
    return tables.sales.read(spark).where(F.col("loaded_at").isNotNull()).select(*FEED_KEY, "sales", "loaded_at")


def read_totals(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Units and series per (store, sales day) over the merged feed values."""
    return tables.totals.read(spark).select("store_id", "date", "sales", "series")


def read_quarantine(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Invalid feed rows with their reason and the batch that saw them."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(tables.quarantine)
