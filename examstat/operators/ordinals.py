"""Dense 1-based line ordinals without moving the lines.

A line's ordinal is its rank by a unique order column (the line number).  Line
numbers are mostly unbroken, and then the ordinal is the number less a
constant.  Where numbers are missing, only the numbers themselves are
shuffled: blocks of the number range are sorted to find where each unbroken
stretch begins and how many lines come before it.  That small table is joined
to the lines, which stay where they are as long as it can be broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Numbers in a block; it bounds the stretches that a line is compared with.
BLOCK_WIDTH = 1 << 13


def _stretches(numbers: DataFrame) -> DataFrame:
    """Per ``_block`` the unbroken stretches of ``_x``: first number and what to add for the ordinal."""
    order = Window.partitionBy("_block").orderBy("_x")
    ranked = numbers.select("*", F.row_number().over(order).alias("_rank"), F.lag("_x").over(order).alias("_last"))
    begins = ranked.where(F.col("_last").isNull() | (F.col("_last") + 1 < F.col("_x")))
    sizes = numbers.groupBy("_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    stretch = F.struct("_x", (F.col("_offset") + F.col("_rank") - F.col("_x")).alias("_add"))
    return begins.join(offsets, "_block").groupBy("_block").agg(F.sort_array(F.collect_list(stretch)).alias("_stretches"))


def with_ordinal(df: DataFrame, order_col: str, name: str, blocks: int | None = None) -> DataFrame:
    """Add ``name`` = rank of ``order_col`` (unique, non-null whole numbers), from 1.

    ``blocks`` sets the number of blocks of the number range, instead of their width.
    """
    x = F.col(order_col)
    low, high, n = df.agg(F.min(x), F.max(x), F.count(x)).first()
    if not n or high - low + 1 == n:
        return df.withColumn(name, (x - F.lit(low or 0) + 1).cast("bigint"))
    width = -(-(high - low + 1) // blocks) if blocks else BLOCK_WIDTH
    block = F.floor((x - F.lit(low)) / F.lit(width)).alias("_block")
    stretches = _stretches(df.select(x.alias("_x"), block))
    reached = F.filter("_stretches", lambda s: s["_x"] <= x)
    return (df.select("*", block).join(stretches, "_block")
            .withColumn(name, (x + F.element_at(reached, -1)["_add"]).cast("bigint")).drop("_block", "_stretches"))
