"""First-wins and last-wins deduplication by key.

``dropDuplicates`` and ``first`` keep an arbitrary row.  Here the winner is the
row with the lowest (or highest) value of a unique order column, and each
attribute is taken with ``min_by``/``max_by`` on that column.  Because the
order column is unique, every attribute comes from the same winning row, NULLs
included.  For fixed-width attributes these aggregate in a hash aggregate with
a partial (map-side) step, so a key that holds a large share of the rows is
reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keyed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    if not keys:
        return df
    return df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))


def first_per_key(df: DataFrame, keys: Sequence[str], cols: Sequence[str], order: str) -> DataFrame:
    """One row per non-NULL key with ``cols`` from its lowest-``order`` row."""
    return _keyed(df, keys).groupBy(*keys).agg(*[F.min_by(c, order).alias(c) for c in cols])


def last_per_key(df: DataFrame, keys: Sequence[str], cols: Sequence[str], order: str) -> DataFrame:
    """One row per non-NULL key with ``cols`` from its highest-``order`` row."""
    return _keyed(df, keys).groupBy(*keys).agg(*[F.max_by(c, order).alias(c) for c in cols])
