"""Published tables: versioned Parquet folders with an atomic switch.

A table is a folder holding one sub-folder per written version.  A version
becomes visible only once Spark has finished writing it (its ``_SUCCESS``
marker exists), and readers take the newest finished version.  Overwriting a
table therefore never exposes a half-written state, and a rerun simply adds a
newer version with the same content.  Nothing is deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import work_dir


# Writes and reads every text as it is: white space, quotes and line breaks included.
EXACT_CSV = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "lineSep": "\n",
    "escape": '"',
    "nullValue": "\\N",  # apart from an empty text, which is written as ""
}


def table_root(spark: SparkSession, name: str) -> str:
    """Folder of a published table under the shared work folder."""
    return f"{work_dir(spark)}/tables/{name}"


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run, under the shared work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store the path names."""
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def _new_version() -> str:
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest finished version of a table, or None."""
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return None
    jvm = spark.sparkContext._jvm
    finished = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v"):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                finished.append(name)
    return f"{root}/{max(finished)}" if finished else None


def publish(
    df: DataFrame,
    root: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> str:
    """Write ``df`` as a new version of the table at ``root``; return its path."""
    path = f"{root}/{_new_version()}"
    writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_published(spark: SparkSession, root: str, schema=None, fmt: str = "parquet", **options) -> DataFrame:
    path = latest_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no finished version of {root}")
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def publish_and_read(
    df: DataFrame,
    spark: SparkSession,
    name: str,
    partition_by: list[str] | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Publish ``df`` under ``name`` and return the published rows.

    Partition columns move to the end when read back from a partitioned folder;
    ``columns`` (default: the input order) restores the original order.
    """
    order = columns or df.columns
    path = publish(df, table_root(spark, name), partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*order)
