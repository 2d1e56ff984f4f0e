"""A stored table whose days can be added or replaced in one step.

The table is a whole load plus the days written since. A small published list
says which load counts and where each later day's rows lie. A change first
writes its days into a folder of their own and then publishes a new list: a
reader, and a job that was stopped in between, sees either all of the change or
nothing of it. Rows of the load whose day was replaced are skipped when reading.
One job at a time may change a table; old folders stay where they are.
"""

from __future__ import annotations

import datetime
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.sources import store

LIST_SCHEMA = "date date, folder string"


@dataclass(frozen=True)
class DailyTable:
    """Rows with a ``date`` column below ``root``; ``schema`` names all columns."""

    root: str
    schema: T.StructType

    def folders(self, spark: SparkSession) -> dict[datetime.date | None, str]:
        """Where each replaced day lies, and under None the whole load. One entry per day at most."""
        lists = f"{self.root}/lists"
        if store.latest_version(spark, lists) is None:
            return {}
        return {r.date: r.folder for r in store.read_published(spark, lists, LIST_SCHEMA).collect()}

    def _publish(self, spark: SparkSession, folders: dict[datetime.date | None, str]) -> None:
        store.publish(spark.createDataFrame(list(folders.items()), LIST_SCHEMA).coalesce(1), f"{self.root}/lists")

    def load(self, rows: DataFrame, partition_by: list[str] | None = None) -> None:
        """Replace the whole table."""
        path = store.publish(rows.select(self.schema.names), f"{self.root}/loads", partition_by)
        self._publish(rows.sparkSession, {None: path})

    def replace_days(self, rows: DataFrame) -> list[datetime.date]:
        """Add or replace every day that ``rows`` holds; other days stay untouched. Returns the days."""
        spark = rows.sparkSession
        folder = f"{self.root}/days/change={uuid.uuid4().hex}"
        # Rows of a day go to few tasks, and a large day to several.
        rows.select(self.schema.names).hint("rebalance", "date").write.partitionBy("date").parquet(folder)
        written = spark.read.schema(self.schema).parquet(folder).select("date").distinct()
        days = [r[0] for r in written.collect()]  # at most one entry per calendar day
        if None in days:
            raise ValueError("every row needs a date")
        self._publish(spark, self.folders(spark) | dict.fromkeys(days, folder))
        return days

    def read(self, spark: SparkSession, days: list[datetime.date] | None = None) -> DataFrame:
        """All rows, or those of some days; an empty table before the first change."""
        folders = self.folders(spark)
        load = folders.pop(None, None)
        found = spark.createDataFrame([], self.schema)
        if load:
            rows = spark.read.schema(self.schema).parquet(load).select(self.schema.names)
            wanted = F.lit(True) if days is None else F.col("date").isin([d for d in days if d not in folders])
            found = rows.where(wanted & ~F.col("date").isin(list(folders)))
        later = {d: f for d, f in folders.items() if days is None or d in days}
        if later:
            paths = [f"{folder}/date={day}" for day, folder in later.items()]
            found = found.unionByName(spark.read.schema(self.schema).option("basePath", f"{self.root}/days").parquet(*paths).select(self.schema.names))
        return found
