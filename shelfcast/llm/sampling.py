"""Bounded training samples for classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(id_column: str, folds: int) -> Column:
    """Which of ``folds`` equal parts a row belongs to, by the checksum of its id as text."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def sample_per_label(labelled: DataFrame, size: int) -> DataFrame:
    """At most ``size`` rows of (id, label) for each label, the same ones in every run."""
    order = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    return labelled.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= size).drop("_place")
