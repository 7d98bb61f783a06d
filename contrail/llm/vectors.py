"""Checks shared by the operators on embedding vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def complete(vector: Column) -> Column:
    """Whether a vector is there and has only finite components; false, never null, otherwise."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


def usual_length(rows: DataFrame, vector_col: str) -> int:
    """The length that most vectors have, ties to the shorter; 0 for an empty table."""
    found = (rows.groupBy(F.size(vector_col).alias("length")).count()
             .orderBy(F.desc("count"), "length").first())
    return found["length"] if found else 0
