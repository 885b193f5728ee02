"""Line ordinals, first and last rows per key, and distribution operators."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from examstat.operators.dedup import first_per_key, last_per_key
from examstat.operators.ordinals import with_ordinal
from examstat.operators.stats import box_plot, exact_quantiles, value_counts


@pytest.mark.parametrize("blocks,partitions", [(1, 1), (5, 3), (32, 12)])
def test_ordinals_are_dense_ranks_for_any_split(spark, blocks, partitions):
    rng = random.Random(7)
    keys = rng.sample(range(1, 10_000_000), 5000)
    # Clustered keys: most rows crowd into a narrow range.
    keys += [20_000_000 + i for i in range(3000)]
    df = spark.createDataFrame([(k,) for k in keys], "nu_linha bigint").repartition(partitions)
    got = {r["nu_linha"]: r["o"] for r in with_ordinal(df, "nu_linha", "o", blocks=blocks).collect()}
    expected = {k: i for i, k in enumerate(sorted(keys), 1)}
    assert got == expected


def test_first_row_wins_whole_with_nulls(spark):
    df = spark.createDataFrame(
        [(3, 10, 4), (1, 10, None), (2, 10, 7), (5, None, 1), (4, 11, 2)],
        "line bigint, k bigint, v bigint")
    rows = {r["k"]: r["v"] for r in first_per_key(df, ["k"], ["v"], "line").collect()}
    assert rows == {10: None, 11: 2}
    last = {r["k"]: r["v"] for r in last_per_key(df, ["k"], ["v"], "line").collect()}
    assert last == {10: 4, 11: 2}


def test_box_plot_figures(spark):
    df = spark.createDataFrame([("a", x) for x in (1.0, 2.0, 3.0, 10.0, None)], "g string, x double")
    row = box_plot(value_counts(df, ["g"], "x"), ["g"], "x").collect()[0]
    assert (row["q1"], row["median"], row["q3"]) == (1.75, 2.5, 4.75)
    assert (row["whisker_lo"], row["whisker_hi"], row["n_outliers"]) == (1.0, 4.75, 1)


def test_quantiles_from_counts_equal_quantiles_of_rows(spark):
    rng = random.Random(3)
    xs = [round(rng.uniform(0, 100), 1) for _ in range(2000)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    probs = [0.1, 0.25, 0.5, 0.9]
    got = exact_quantiles(value_counts(df, [], "x"), [], "x", probs).collect()[0]["q"]
    direct = df.agg(F.percentile("x", F.array(*[F.lit(p) for p in probs]))).collect()[0][0]
    assert got == pytest.approx(direct)
