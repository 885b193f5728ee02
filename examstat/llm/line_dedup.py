"""Removing lines that earlier documents already hold.

The lines seen so far are kept as sorted runs of line hashes, in levels: each
new batch merge-joins the runs, keeps what no run knows, and adds it as a run
of its own.  When a level is full its runs are merged into one of the next
level, so a line is rewritten a logarithmic number of times.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examstat.llm.text import fold
from examstat.session import materialize

# Runs of one level before they are merged into the next.
FANOUT = 4
MIN_LENGTH = 10
BATCHES = 6


def line_key(line: Column) -> Column:
    """A line without white space at its ends, A to Z in lower case."""
    return fold(F.btrim(line, F.lit(" \t\n\x0b\x0c\r")))


def long_lines(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``doc_id``, ``at`` (from 0) and the hash ``h1, h2`` of every line with a long enough key.

    The two hashes together have 128 bits, so equal hashes mean equal lines.
    Documents without an id are left out: they neither lose nor claim a line.
    """
    lines = (docs.where(F.col("doc_id").isNotNull())
             .select("doc_id", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("at", "line"))
             .select("doc_id", "at", line_key(F.col("line")).alias("key")))
    return lines.where(F.length("key") >= min_length).select(
        "doc_id", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit("second"), "key").alias("h2"))


class LineRuns:
    """The levelled runs: ``h1, h2, owner``, the document that holds a line first."""

    def __init__(self, spark: SparkSession, fanout: int = FANOUT):
        self.spark = spark
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def __iter__(self) -> Iterator[DataFrame]:
        return (run for level in self.levels for run in level)

    def _write(self, rows: DataFrame) -> DataFrame:
        return materialize(rows.repartition("h1", "h2").sortWithinPartitions("h1", "h2"), "line_runs")

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        merged = runs[0]
        for run in runs[1:]:
            merged = merged.unionByName(run)
        return merged

    def add(self, lines: DataFrame) -> None:
        """Add the lines of a batch (see :func:`long_lines`) that no run holds.

        Batches come in the order in which documents claim lines; inside a
        batch the smallest ``doc_id`` claims a line.
        """
        fresh = lines.groupBy("h1", "h2").agg(F.min("doc_id").alias("owner"))
        known = list(self)
        if known:
            fresh = fresh.join(self._merged(known), ["h1", "h2"], "left_anti")
        run, level = self._write(fresh), 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < self.fanout:
                return
            run, self.levels[level] = self._write(self._merged(self.levels[level])), []
            level += 1

    def owners(self) -> DataFrame:
        """All lines seen, one row each."""
        return self._merged(list(self))


def repeated_lines(docs: DataFrame, batches: int = BATCHES, min_length: int = MIN_LENGTH) -> DataFrame:
    """``doc_id`` and ``dropped``: the ascending places of lines that an earlier document holds.

    The documents pass through the runs in batches of ascending ids.
    """
    lines = materialize(long_lines(docs, min_length), "lines")
    bounds = lines.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0] or []
    runs = LineRuns(docs.sparkSession)
    cuts = [None, *sorted(set(bounds)), None]
    for low, high in zip(cuts, cuts[1:]):
        batch = lines if low is None else lines.where(F.col("doc_id") > low)
        runs.add(batch if high is None else batch.where(F.col("doc_id") <= high))
    owned = runs.owners()
    return (lines.join(owned, ["h1", "h2"]).where("owner < doc_id")
            .groupBy("doc_id").agg(F.sort_array(F.collect_list("at")).alias("dropped")))


def drop_repeated_lines(docs: DataFrame, batches: int = BATCHES, min_length: int = MIN_LENGTH) -> DataFrame:
    """``docs`` with ``text`` less its repeated lines, ``n_lines`` (before) and ``n_dropped``.

    A null or empty text is one empty line and becomes an empty text.  Short
    lines and lines repeated only inside one document stay.
    """
    dropped = repeated_lines(docs, batches, min_length).withColumnRenamed("doc_id", "_id")
    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    split = (docs.join(dropped, docs["doc_id"] == dropped["_id"], "left")
             .select(*others, F.split(F.coalesce("text", F.lit("")), "\n").alias("_lines"),
                     F.coalesce("dropped", F.array().cast("array<int>")).alias("_dropped")))
    n = F.size("_lines")
    # Both columns are read several times, so Spark computes them once per row.
    stay = F.array_except(F.sequence(F.lit(0), n - 1), "_dropped")
    text = F.when(F.size("_dropped") == 0, F.array_join("_lines", "\n")).otherwise(
        F.array_join(F.transform(stay, lambda i: F.get("_lines", i)), "\n"))
    return split.select(*others, text.alias("text"), n.cast("long").alias("n_lines"),
                        F.size("_dropped").cast("long").alias("n_dropped"))


def line_digests(docs: DataFrame) -> DataFrame:
    """Line counts and the SHA-256 of the kept text of every document."""
    kept = drop_repeated_lines(docs.select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
