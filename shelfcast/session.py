"""Spark session defaults and the shared work folder.

Jobs that cut lineage or publish tables write under the folder the cluster
names in ``spark.checkpoint.dir``.  Only a local session with no such setting
gets a private folder of its own, so tests and laptops still work.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Session settings the jobs are tuned for.  Shuffle partitions are sized by the
# caller; AQE coalesces small shuffles and splits skewed join partitions at run
# time, and joins keyed by a superset of an existing series partitioning reuse
# it instead of shuffling again.  Streaming state (deduplicated receipt ids,
# running totals) lives in RocksDB, so it may outgrow executor memory.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Iterative jobs (boosting rounds, daily recursion steps) run thousands of
    # small queries; keep only the latest execution records on the driver.
    "spark.sql.ui.retainedExecutions": "50",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "shelfcast",
    shuffle_partitions: int | None = None,
    driver_memory: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if driver_memory:
        conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and published tables.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    folder).  A local session without one gets a fresh private folder; a cluster
    session without one is an error, since a machine-local folder would not be
    visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        current = tempfile.mkdtemp(prefix="shelfcast-")
        sc.setCheckpointDir(current)
    return current.rstrip("/")
