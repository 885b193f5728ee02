"""Finding benchmark items inside documents by MinHash containment.

A short item inside a long document has a tiny Jaccard similarity to it, so
the search is for containment: the share of the item's shingles that the
document holds.  Items are partitioned by their number of shingles.  Each
partition has its own sketch length: the item's smallest hashes, just so many
that a document with the wanted containment must hold at least one of them.
Candidates from the sketches are verified by exact shingle containment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examstat.llm.text import fold, words
from examstat.session import materialize

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
# Fewest words of an item for which a document is dropped.
LEAST_WORDS = 4
# Largest table of item shingles that is broadcast; beyond it the joins shuffle.
MAX_BROADCAST_ROWS = 1_000_000


def shingles(rows: DataFrame, key: str, n: int = SHINGLE_WORDS, shorter: tuple[int, ...] = ()) -> DataFrame:
    """``key`` and ``h``: a 64-bit hash of every ``n``-word window of ``text``, and of those of the ``shorter`` lengths.

    Case counts only outside A to Z.  Texts of fewer words have no window.
    """
    split = rows.select(key, words(fold(F.col("text"))).alias("w")).where(F.size("w") >= min((n, *shorter)))

    def windows(length: int) -> Column:
        hashed = F.transform(F.sequence(F.lit(0), F.size("w") - length),
                             lambda i: F.xxhash64(*[F.get("w", i + k) for k in range(length)]))
        return F.when(F.size("w") >= length, hashed).otherwise(F.array().cast("array<bigint>"))

    hashes = F.concat(*[windows(length) for length in shorter], windows(n)) if shorter else windows(n)
    return split.select(key, F.explode(hashes).alias("h"))


def item_shingles(items: DataFrame) -> DataFrame:
    """``item_id`` and ``h`` of every item; one with fewer words than a shingle is a single shorter one."""
    short = items.select("item_id", words(fold(F.col("text"))).alias("w")).where(F.size("w").between(1, SHINGLE_WORDS - 1))
    # One hash expression for each length, since it takes the words as arguments.
    whole = F.coalesce(*[F.when(F.size("w") == length, F.xxhash64(*[F.get("w", F.lit(k)) for k in range(length)]))
                         for length in range(1, SHINGLE_WORDS)])
    return shingles(items, "item_id").unionByName(short.select("item_id", whole.alias("h")))


def item_sketches(items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``item_id``, ``size``, ``hashes`` (all) and ``sketch`` of every item with a shingle.

    At most ``size - ceil(containment * size)`` shingles may be missing, so one
    more than that many smallest hashes always meet a match.
    """
    sets = item_shingles(items).groupBy("item_id").agg(F.sort_array(F.collect_set("h")).alias("hashes"))
    size = F.size("hashes")
    needed = F.ceil(size * F.lit(containment) - 1e-9)
    return sets.select("item_id", size.alias("size"), "hashes",
                       F.slice("hashes", 1, (size - needed + 1).cast("int")).alias("sketch"))


def find_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Pairs of a document and an item it contains: ``doc_id``, ``item_id``, ``containment``.

    ``items`` has ``item_id`` and ``text``.  An item of fewer than five words
    is found where a document holds exactly these words in a row.  Texts
    without words contain nothing and are contained in nothing.  Rows that
    share an id count as one text.
    """
    lengths = items.select(F.size(words(F.col("text"))).alias("n")).where(F.col("n").between(1, SHINGLE_WORDS - 1))
    shorter = tuple(sorted(r["n"] for r in lengths.distinct().collect()))
    sketches = materialize(item_sketches(items, containment), "items")
    n_hashes = sketches.agg(F.sum("size")).first()[0] or 0
    small = F.broadcast if n_hashes <= MAX_BROADCAST_ROWS else (lambda df: df)
    probes = sketches.select("item_id", F.explode("sketch").alias("h"))
    candidates = materialize(shingles(docs, "doc_id", shorter=shorter).join(small(probes), "h")
                             .select("doc_id", "item_id").distinct(), "candidates")
    suspects = docs.select("doc_id", "text").join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    members = sketches.select("item_id", "size", F.explode("hashes").alias("h"))
    found = (shingles(suspects, "doc_id", shorter=shorter).join(small(members), "h")
             .groupBy("doc_id", "item_id", "size").agg(F.count_distinct("h").alias("n")))
    return (found.join(candidates, ["doc_id", "item_id"], "left_semi")
            .where(F.col("n") >= F.col("size") * F.lit(containment) - 1e-9)
            .select("doc_id", "item_id", (F.col("n") / F.col("size")).alias("containment")))


def decontaminated(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT,
                   least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without those that contain a benchmark item of at least ``least_words`` words.

    Shorter items, such as a bare name or number, occur in clean texts too;
    :func:`find_items` reports them.
    """
    telling = items.where(F.size(words(F.col("text"))) >= least_words)
    found = find_items(docs, telling, containment).select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(found, docs["doc_id"] == found["_id"], "left_anti")
