"""Places of rows in an order, for groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examstat.session import materialize


def with_places(rows: DataFrame, group: str, order: list[Column], into: str = "place") -> DataFrame:
    """Add ``into``: the place (from 1) of every row in its group by ``order``.

    The rows are dealt by ranges of group and order and sorted there, so one
    group may spread over many tasks.  Each task's part of a group then starts
    where the earlier parts end, which takes one row for each part.  Rows that
    are equal in ``order`` follow each other in some order; a null group is a
    group like any other.  The numbered rows are written, which fixes them.
    """
    keys = [F.col(group).asc_nulls_first(), *order]
    dealt = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(
        "_row", F.monotonically_increasing_id())
    table = materialize(dealt, "places").withColumn("_part", F.shiftright("_row", 33))
    parts = table.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_of")).agg(
        F.min("_row").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.select("_group", "_of", (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1
                                            - F.col("_first")).alias("_shift"))
    return (table.join(shifts, table[group].eqNullSafe(shifts["_group"]) & (table["_part"] == shifts["_of"]))
            .withColumn(into, F.col("_row") + F.col("_shift")).drop("_row", "_part", "_group", "_of", "_shift"))


def turns_in_order(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` of all turns with their ``place`` in the conversation.

    Turns follow their number, those without one first; turns that share a
    number are put in a fixed order by role and text.  Only the beginning of a
    text and its hash are compared, as the bounds between tasks are samples.
    """
    return with_places(turns.select("conv_id", "turn", "role", "text"), "conv_id", [
        F.col("turn").asc_nulls_first(), F.col("role").asc_nulls_first(), F.left("text", F.lit(64)).asc_nulls_first(),
        F.xxhash64("text").asc()])
