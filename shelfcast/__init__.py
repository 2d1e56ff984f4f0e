"""Demand analytics on Spark.

Retail demand work on panels of daily (item, store) sales series, written as
Spark DataFrame jobs: ingest and validate wide sales, prices, stock snapshots,
receipts and a late sales feed; build lag / rolling / month-to-date features
with SQL windows; split by time; forecast with distributed learners; score
forecasts; derive an inventory policy; and write submission and report tables.

Layout:

- ``sources``   table schemas, readers and the versioned table writer
- ``functions`` column expressions shared by the operators
- ``operators`` DataFrame -> DataFrame building blocks
- ``models``    forecasters trained and applied as Spark jobs
- ``streaming`` Structured Streaming jobs over the sales feed and receipts
- ``plans``     end-to-end jobs that read the tables of a data folder
"""

from shelfcast.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
