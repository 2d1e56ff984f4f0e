"""Deal rows out in ranges of their ids, without sampling or computing the rows first."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def range_starts(rows: DataFrame, id_column: str) -> list[int]:
    """The first id of each of as many ranges of about equal size as there are shuffle partitions.

    Empty for an empty table. Only the id column is read.
    """
    count = max(2, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    shares = F.percentile_approx(id_column, [i / count for i in range(count)], 100 * count)
    found = rows.agg(shares.alias("shares"), F.min(id_column).alias("low")).first()
    return sorted({found["low"], *(found["shares"] or [])} - {None})


def with_range(rows: DataFrame, starts: list[int], id_column: str) -> DataFrame:
    """Add ``range``, the number of the range that holds the id; null goes to the first.

    Starts and ids are compared as doubles, so a range may begin with another id than its start, or be empty.
    """
    if len(starts) < 2:
        return rows.withColumn("range", F.lit(0))
    splits = [-float("inf"), *sorted({float(s) for s in starts[1:]}), float("inf")]
    number = F.coalesce(F.col(id_column).cast("double"), F.lit(-float("inf")))
    found = Bucketizer(splits=splits, inputCol="_number", outputCol="range").transform(rows.withColumn("_number", number))
    return found.withColumn("range", F.col("range").cast("int")).drop("_number")
