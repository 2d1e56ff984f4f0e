"""Streams give the batch result whatever the batch boundaries and restarts.

The feed and the receipts are cut into several files by load time; the
stream reads one file per batch, is stopped after part of the files and
resumed from its checkpoint after the rest arrive, with one file replayed.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from oracle import assert_same
from shelfcast.plans import streams
from shelfcast.sources import tables
from shelfcast.streaming import receipts as receipts_stream


def _split_by_time(df, column, folder, parts=4):
    """Write ``df`` as ``parts`` Parquet files ordered by ``column``; return their paths."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(column)))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part-{p:03d}")
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _sorted(df, keys):
    return sorted(tuple(r) for r in df.select(*keys).collect())


def test_receipts_stream_counts_each_receipt_once(spark):
    from folders import data_root

    base = os.path.join(data_root(), "odd")
    receipts = tables.read_receipts(spark, base)
    work = tempfile.mkdtemp(prefix="receipts-stream-")
    parts = _split_by_time(receipts, "posted_at", os.path.join(work, "staged"), parts=3)
    incoming = os.path.join(work, "incoming")
    os.makedirs(incoming)
    out = receipts_stream.ReceiptTables(os.path.join(work, "out"))
    for i, p in enumerate(parts[:2]):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(incoming, f"{i}-{f}"))
    receipts_stream.start_receipts_stream(spark, incoming, out, max_files_per_trigger=1).awaitTermination()
    for i, p in [(2, parts[2]), (3, parts[0])]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(incoming, f"{i}-{f}"))
    receipts_stream.start_receipts_stream(spark, incoming, out, max_files_per_trigger=1).awaitTermination()
    got = receipts_stream.read_units_received(spark, out)
    assert_same(got, base, streams.RECEIPTS_STREAM_STOCK_SQL)
