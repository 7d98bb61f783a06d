"""Running totals over groups of any size, and row numbers over whole tables.

A window over a whole group sends the group to one task.  Here the caller cuts
each group into slices of bounded size that follow the wanted order.  Slice
totals are small and get a running total of their own; rows then only need a
window inside their slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from contrail.llm.text import saved


def running_total(df: DataFrame, group: list[str], slice_col: str, order: list[str],
                  amount: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over earlier rows of the same group.

    ``group`` and ``slice_col`` must not be null.  Rows equal in all ``order``
    columns stand in any order, so those columns should tell unlike rows apart.
    """
    keys = [*group, slice_col]
    before = Window.partitionBy(*group).orderBy(slice_col).rowsBetween(
        Window.unboundedPreceding, -1)
    slices = (df.groupBy(*keys).agg(F.sum(amount).alias("_slice_total"))
              .select(*keys, F.coalesce(F.sum("_slice_total").over(before), F.lit(0))
                      .alias("_slice_start")))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn("_inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
            .join(slices, keys)
            .withColumn(name, F.col("_slice_start") + F.col("_inside"))
            .drop("_slice_start", "_inside"))


def numbered(df: DataFrame, name: str) -> DataFrame:
    """Save ``df`` and add ``name``: its rows' numbers from 0 in their present order, without gaps.

    Only the row counts of the partitions are added up, so no row moves.
    """
    rows = saved(df).withColumn("_at", F.monotonically_increasing_id())
    part, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(part.alias("_part")).count().select(
        "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    return (rows.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn(name, F.col("_start") + place).drop("_at", "_part", "_start"))
