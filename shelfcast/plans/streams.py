"""Streaming jobs: the sales feed and the goods receipts read as streams.

Each job runs its stream as a catch-up run (every file present, then stop)
under a folder of the shared work area and returns the table the stream
maintains.  Given an existing ``root``, a job resumes from that folder's
checkpoint and processes only files it has not seen.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans import common
from shelfcast.session import work_dir
from shelfcast.sources import tables
from shelfcast.streaming import feed as feed_stream
from shelfcast.streaming import receipts as receipts_stream


def _run_root(spark: SparkSession, name: str, root: str | None) -> str:
    return root or f"{work_dir(spark)}/streams/{name}-{uuid.uuid4().hex[:12]}"


def run_feed(spark: SparkSession, base: str, root: str | None = None, history: bool = False) -> feed_stream.FeedTables:
    """Run the feed stream over ``base``'s feed and return its tables.

    With ``history`` a new sales table starts from the recorded history.
    """
    out = feed_stream.FeedTables(_run_root(spark, "feed", root))
    if history and not out.sales.folders(spark):
        feed_stream.load_history(common.long_sales(spark, base), out)
    query = feed_stream.start_feed_stream(
        spark,
        tables.table_path(base, "sales_feed"),
        tables.read_calendar(spark, base),
        common.known_stores(spark, base),
        out,
    )
    query.awaitTermination()
    return out


# Batch statement over the whole feed that the stream's final state equals.
FEED_UPSERT_STREAM_SQL = """
SELECT item_id, store_id, date, CAST(arg_max(sales, (loaded_at, sales)) AS BIGINT) AS sales, max(loaded_at) AS loaded_at
FROM sales_feed
WHERE sales IS NOT NULL AND sales >= 0
  AND store_id IN (SELECT store_id FROM sales_wide)
  AND date IN (SELECT date FROM calendar_days)
GROUP BY item_id, store_id, date
"""


def feed_upsert_stream(spark: SparkSession, base: str) -> DataFrame:
    """Latest valid feed value per series and day, as the feed stream merged them into the long sales table."""
    return feed_stream.read_feed_values(spark, run_feed(spark, base, history=True))


FEED_STORE_DAY_TOTALS_STREAM_SQL = f"""
SELECT store_id, date, CAST(sum(sales) AS BIGINT) AS sales, count(*) AS series
FROM ({FEED_UPSERT_STREAM_SQL}) GROUP BY store_id, date
"""


def feed_store_day_totals_stream(spark: SparkSession, base: str) -> DataFrame:
    """Units and series per store and sales day, kept current by the feed stream."""
    return feed_stream.read_totals(spark, run_feed(spark, base))


def run_receipts(spark: SparkSession, base: str, root: str | None = None) -> receipts_stream.ReceiptTables:
    out = receipts_stream.ReceiptTables(_run_root(spark, "receipts", root))
    query = receipts_stream.start_receipts_stream(spark, tables.table_path(base, "stock_receipts"), out)
    query.awaitTermination()
    return out


RECEIPTS_STREAM_STOCK_SQL = """
SELECT store_id, item_id, CAST(sum(units) AS BIGINT) AS units_received, count(*) AS receipts,
       max(posted_at) AS last_posted_at
FROM (SELECT DISTINCT * FROM stock_receipts) GROUP BY store_id, item_id
"""


def receipts_stream_stock(spark: SparkSession, base: str) -> DataFrame:
    """Running units received per series over distinct receipts, kept by the receipts stream."""
    return receipts_stream.read_units_received(spark, run_receipts(spark, base))
