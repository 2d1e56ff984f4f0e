"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from shelfcast.session import work_dir

# Rows worked on at a time, whatever the size of Spark's batches.
ROWS = 500


def documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The documents table of a data folder, only the named columns (all when none is named)."""
    rows = spark.read.parquet(f"{folder}/documents.parquet")
    return rows.select(*columns) if columns else rows


def checkpointed(df: DataFrame) -> DataFrame:
    """Store the rows in the cluster's shared checkpoint folder and cut their lineage.

    Spark removes the files once the returned frame is no longer referenced.
    """
    work_dir(df.sparkSession)
    return df.checkpoint()


def add_columns(
    df: DataFrame, fields: list[StructField], compute: Callable[[pa.RecordBatch], Iterable[pa.Array]], at_once: int = ROWS
) -> DataFrame:
    """Append columns that ``compute`` derives from each Arrow batch of ``at_once`` rows or fewer.

    A column of ``df`` with the name of a new one (letter case aside) is available to ``compute``
    and replaced in the result; all other columns pass through unchanged.
    """
    new = {f.name.lower() for f in fields}
    kept = [i for i, f in enumerate(df.schema.fields) if f.name.lower() not in new]
    schema = StructType([df.schema.fields[i] for i in kept] + fields)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, at_once):
                rows = batch.slice(first, at_once)
                yield pa.RecordBatch.from_arrays([rows.column(i) for i in kept] + list(compute(rows)), names)

    return df.mapInArrow(run, schema)
