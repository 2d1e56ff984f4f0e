"""Streaming readers: input tables read as streams of arriving files.

A table given as a folder is watched for new files; a table given as one
Parquet file is read through a glob that matches just that file, since a
file stream source must list a folder.  Every stream has a fixed schema, so a
new file with drifting types fails at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs_is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isFile()


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream source can list: the folder, or a glob naming the one file."""
    if not _fs_is_file(spark, path):
        return path
    folder, _, name = path.rstrip("/").rpartition("/")
    stem, dot, ext = name.rpartition(".")
    return f"{folder}/{stem}[.]{ext}" if dot else f"{folder}/{name}"


def parquet_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files under ``path`` as a stream, oldest file first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))
