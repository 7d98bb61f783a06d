"""One row per key: the first in a given order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def first_per_key(rows: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row of each key.

    For a filter on ``row_number() = 1`` Spark keeps one row per key in every
    task before it shuffles, and columns that nobody reads later are never scanned.
    """
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_place", place).where(F.col("_place") == 1).drop("_place")
