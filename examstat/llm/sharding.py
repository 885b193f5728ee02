"""Sharding by weighted rendezvous hashing of record keys.

Each record scores every shard with a hash of its key and the shard's number
and goes to the best score.  A shard's score for a key never depends on the
other shards, so one more shard only takes records into itself, and the
expected share of a shard is its weight over all weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examstat.llm.totals import running_total
from examstat.session import materialize


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard (0 to ``len(weights) - 1``) that holds ``key``.

    Keys are compared as text, so an integer key and its text agree.  A null
    key is a key of its own.  Equal scores go to the higher shard number.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    name = F.coalesce(F.concat(F.lit("="), key.cast("string")), F.lit(""))
    scores = []
    for shard, weight in enumerate(weights):
        # 52 hash bits as a number strictly between 0 and 1.
        unit = (F.shiftrightunsigned(F.xxhash64(F.lit(shard), name), 12).cast("double") + 0.5) / float(2 ** 52)
        scores.append(F.struct((F.lit(float(weight)) / -F.log(unit)).alias("score"), F.lit(shard).alias("shard")))
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def assign_shards(rows: DataFrame, key: str, weights: Sequence[float], into: str = "shard") -> DataFrame:
    """``rows`` with the column ``into``: the shard of each row's ``key``.

    No shuffle: the shard is a column expression.  Repeated keys share a shard.
    """
    return rows.withColumn(into, shard_of(F.col(key), weights))


def document_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Shard, place in the shard, size and checksum of every document.

    ``size`` is the text's UTF-8 bytes plus one for a separator (a null text
    has no bytes); ``slot`` counts the documents of a shard from 0 without
    gaps; ``grown_shard`` is the shard the document would have with one shard
    more.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), [1.0] * shards).alias("shard"),
        shard_of(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"), F.lit(1).alias("_one"))
    keyed = materialize(keyed, "document_shards")
    placed = running_total(keyed, "shard", "doc_id", "_one", "slot", keyed.count())
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
