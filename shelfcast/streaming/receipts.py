"""Goods receipts as a stream: running units received per series.

Receipts are deduplicated by ``receipt_id`` in Spark's state store, so a
receipt repeated in any later batch is dropped there; the per-series totals
are a streaming aggregation over the first copy of every receipt.  Both
states live in the query's checkpoint (RocksDB-backed when the session asks
for it), so a restarted query resumes without loss or double counting.

The sink runs in update mode: each batch writes only the series it changed,
as their new running values, under its batch id.  A replayed batch rewrites
the same folder with the same rows.  The table's current value of a series is
the row from the highest batch that holds it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelfcast.sources.streams import parquet_stream
from shelfcast.sources.tables import RECEIPTS_SCHEMA

RECEIVED_COLUMNS = ["store_id", "item_id", "units_received", "receipts", "last_posted_at"]
CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("units_received", T.LongType()),
        T.StructField("receipts", T.LongType()),
        T.StructField("last_posted_at", T.TimestampNTZType()),
        T.StructField("batch", T.LongType()),
    ]
)


@dataclass(frozen=True)
class ReceiptTables:
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def changes(self) -> str:
        return f"{self.root}/units_received"


def units_received(receipts: DataFrame) -> DataFrame:
    """Running totals per series over distinct receipts; works on a stream or a table."""
    distinct = receipts.where(F.col("receipt_id").isNotNull()).dropDuplicates(["receipt_id"])
    return distinct.groupBy("store_id", "item_id").agg(
        F.sum("units").cast("bigint").alias("units_received"),
        F.count("*").cast("bigint").alias("receipts"),
        F.max("posted_at").alias("last_posted_at"),
    )


def _write_changes(batch: DataFrame, batch_id: int, tables: ReceiptTables) -> None:
    batch.select(*RECEIVED_COLUMNS).write.mode("overwrite").parquet(f"{tables.changes}/batch={batch_id}")


def start_receipts_stream(
    spark: SparkSession,
    receipts_path: str,
    tables: ReceiptTables,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the receipts stream; it resumes from ``tables.checkpoint`` when one exists."""
    source = parquet_stream(spark, receipts_path, RECEIPTS_SCHEMA, max_files_per_trigger)
    writer = (
        units_received(source)
        .writeStream.queryName(f"receipts_{uuid.uuid4().hex[:6]}")
        .outputMode("update")
        .option("checkpointLocation", tables.checkpoint)
        .foreachBatch(lambda df, batch_id: _write_changes(df, batch_id, tables))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_units_received(spark: SparkSession, tables: ReceiptTables) -> DataFrame:
    """Current running totals: per series, the row of the latest batch that changed it."""
    rows = spark.read.schema(CHANGES_SCHEMA).parquet(tables.changes)
    latest = F.max_by(F.struct(*RECEIVED_COLUMNS[2:]), F.col("batch"))
    return rows.groupBy("store_id", "item_id").agg(latest.alias("_v")).select(
        "store_id", "item_id", *[F.col(f"_v.{c}").alias(c) for c in RECEIVED_COLUMNS[2:]]
    )
