"""Running totals over very large groups, without a window over a whole group."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, group: str, key: str, value: str, into: str,
                  n_rows: int, extra: DataFrame | None = None, tie: str | None = None) -> DataFrame:
    """Add ``into``: the sum of ``value`` over the rows before this one in its group.

    Rows of a group are dealt to about ``sqrt(n_rows)`` blocks by a hash of
    ``key``.  A window over the block sums (few rows) gives each block's start,
    and a window inside each block the rest, so one group may hold any share of
    the rows.  The order depends on ``key`` alone: reruns agree.  Group must
    not be null; rows that share a key follow each other in the order of ``tie``.
    ``extra`` holds further columns per group (one row each), added on the way.
    """
    blocks = max(1, math.isqrt(n_rows))
    dealt = rows.withColumn("_block", F.pmod(F.xxhash64(F.lit(into), key), F.lit(blocks)))
    sums = dealt.groupBy(group, "_block").agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(group, "_block", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    if extra is not None:
        starts = starts.join(extra, group)
    inside = Window.partitionBy(group, "_block").orderBy(F.xxhash64(key), key, *([tie] if tie else [])).rowsBetween(
        Window.unboundedPreceding, -1)
    return (dealt.join(starts, [group, "_block"])
            .withColumn(into, F.col("_start") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("_block", "_start"))
