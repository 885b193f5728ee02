"""Distribution operators over pre-aggregated value counts.

Exact quantiles need every value of a group, and a group (a region, a
booklet) may hold a third of all rows.  These operators therefore work on
``(group, value, n)`` count tables: the fact is first reduced with map-side
partial aggregation to one row per distinct value, whose number is bounded by
the value's resolution (a score with one decimal between 0 and 100 has at most
1,001), and Spark's exact ``percentile`` takes ``n`` as the frequency.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_counts(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """``(groups..., value, n)`` over the non-NULL ``value`` of ``df``."""
    return (df.where(F.col(value).isNotNull())
            .groupBy(*groups, value).agg(F.count(F.lit(1)).alias("n")))


def exact_quantiles(counts: DataFrame, groups: Sequence[str], value: str,
                    probs: Sequence[float]) -> DataFrame:
    """Linear-interpolation quantiles per group: position (n-1)p from 0.

    Returns ``groups...`` and one array column ``q`` in the order of ``probs``.
    """
    arr = F.array(*[F.lit(float(p)) for p in probs])
    return counts.groupBy(*groups).agg(
        F.percentile(F.col(value), arr, F.col("n")).alias("q"))


def box_plot(counts: DataFrame, groups: Sequence[str], value: str, whis: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outlier counts per group.

    Whiskers are the most extreme values within ``whis`` interquartile ranges
    of the box, never inside the box.
    """
    quart = exact_quantiles(counts, groups, value, [0.25, 0.5, 0.75]).select(
        *groups, F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    fences = quart.select(*groups, "q1", "median", "q3",
                          (F.col("q1") - F.lit(whis) * (F.col("q3") - F.col("q1"))).alias("_lo"),
                          (F.col("q3") + F.lit(whis) * (F.col("q3") - F.col("q1"))).alias("_hi"))
    x = F.col(value)
    whiskers = (counts.join(fences, list(groups))
                .groupBy(*groups, "q1", "median", "q3")
                .agg(F.least(F.min(F.when(x >= F.col("_lo"), x)), F.first("q1")).alias("whisker_lo"),
                     F.greatest(F.max(F.when(x <= F.col("_hi"), x)), F.first("q3")).alias("whisker_hi")))
    outliers = (counts.join(whiskers.select(*groups, "whisker_lo", "whisker_hi"), list(groups))
                .groupBy(*groups)
                .agg(F.sum(F.when((x < F.col("whisker_lo")) | (x > F.col("whisker_hi")), F.col("n"))
                           .otherwise(F.lit(0))).cast("bigint").alias("n_outliers")))
    return whiskers.join(outliers, list(groups))


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation, NULL when fewer than two pairs or a variance is 0."""
    both = x.isNotNull() & y.isNotNull()
    x, y = F.when(both, x), F.when(both, y)
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(varies, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)))


def right_closed_bins(x: Column, lo: float, width: float) -> Column:
    """1-based index of the right-closed bin ``(lo + (i-1)w, lo + iw]`` holding ``x``."""
    return F.ceil((x - F.lit(lo)) / F.lit(width)).cast("bigint")


def value_at_rank(df: DataFrame, value: str, rank: int, cuts: int = 200) -> float:
    """The ``rank``-th smallest ``value`` (from 1, equal values each counting), exactly and without a sort.

    Approximate quantiles cut the values into ranges; one pass counts the rows
    at and below each cut, which either names the value or leaves one range to
    look into.  So few rounds are needed, and only counts reach the driver.
    """
    x, below = F.col(value), 0
    while True:
        points = sorted(set(df.approxQuantile(value, [i / cuts for i in range(cuts + 1)], 1 / (2 * cuts))))
        if not points:
            raise ValueError(f"there is no value of rank {rank}")
        counts = df.agg(*[F.count(F.when(x < p, 1)).alias(f"l{i}") for i, p in enumerate(points)],
                        *[F.count(F.when(x == p, 1)).alias(f"e{i}") for i, p in enumerate(points)]).first()
        low = high = None
        for i, point in enumerate(points):
            before = below + counts[f"l{i}"]
            if before < rank <= before + counts[f"e{i}"]:
                return point
            if before + counts[f"e{i}"] < rank:
                low = i
            elif high is None:
                high = i
        if low is not None:
            below += counts[f"l{low}"] + counts[f"e{low}"]
            df = df.where(x > points[low])
        if high is not None:
            df = df.where(x < points[high])
