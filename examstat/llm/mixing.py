"""Mixing token sources to target weights by fixed-length blocks.

The documents of a source, one after another, are a stream of words cut into
blocks of a fixed length.  The mix is a sequence of slots, each holding one
block.  Every slot of a source is drawn to an output shard at random, so the
counts of a source over the shards are multinomial while its total stays
exact.  A slot's place in the source goes through a pseudorandom permutation
of the block numbers, one per pass over the source: no block comes a third
time before every block came twice.  Slots and blocks meet in a join on the
block number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examstat.llm.text import words
from examstat.llm.totals import running_total
from examstat.session import materialize

BLOCK_WORDS = 256
OUTPUT_SHARDS = 64
# Rounds of the swap-or-not shuffle that permutes block numbers.
ROUNDS = 12


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """Target words per source: ``source``, ``source_size``, ``target``.

    ``sizes`` has ``source`` and ``source_size``, one row per source.  Sources
    in code-point order (null last) take ``weights`` in turn and share
    ``share`` times all words in proportion.  A target stops at ``most`` times
    its source's size; what it leaves is shared by the others by weight.  With
    the sources in order of size over weight, those that stop come first, and
    the share per unit of weight left after them is the largest such value.
    """
    everything = Window.partitionBy(F.lit(0))
    order = everything.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * float(most)
    filling = everything.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    onward = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (sizes.withColumn("weight", weight).withColumn("_unit", left / onward)
            .withColumn("target", F.least(cap, F.col("weight") * F.max("_unit").over(everything)))
            .select("source", "source_size", "target"))


def permuted(place: Column, size: Column, *seed: Column) -> Column:
    """A pseudorandom permutation of 0 to ``size - 1``, applied to ``place``.

    The swap-or-not shuffle: each round pairs ``x`` with ``k - x`` and swaps
    the two or not by one hash bit of the pair, which keeps it one-to-one.
    """
    def swap(x: Column, r: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(r, *seed), size) - x, size)
        return F.when(F.pmod(F.xxhash64(F.greatest(x, other), r, *seed), F.lit(2)) == 0, other).otherwise(x)

    return F.aggregate(F.array(*[F.lit(i) for i in range(ROUNDS)]), place.cast("long"), swap)


def draw_slots(targets: DataFrame, block_words: int, shards: int, seed: int) -> DataFrame:
    """The slots of the mix: ``group``, ``block``, ``take`` (its words) and ``shard``.

    ``targets`` has ``group``, ``source_size`` and ``target``.  A source gives
    whole passes over its blocks, then part of one more; the short last block
    stands at the end of each pass, so the words taken are exactly the rounded
    target.
    """
    size, length = F.col("source_size"), F.lit(block_words).cast("long")
    plan = (targets.where(size > 0)
            .withColumn("_wanted", F.round("target").cast("long"))
            .withColumn("_full", F.floor(size / length))
            .withColumn("_blocks", F.ceil(size / length))
            .withColumn("_passes", F.floor(F.col("_wanted") / size))
            .withColumn("_rest", F.col("_wanted") - F.col("_passes") * size)
            .withColumn("_slots", F.col("_passes") * F.col("_blocks") + F.ceil(F.col("_rest") / length)))
    # Two steps, so that no array grows with the number of slots itself.
    step = 4096
    slots = (plan.where("_slots > 0")
             .withColumn("_high", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_slots") - 1) / step)))))
    # A fixed number of tasks: these few rows grow to all slots of the mix.
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = slots.repartition(tasks, F.col("group"), F.col("_high"))
    slots = (slots.withColumn("_slot", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(step - 1).cast("long"))))
             .withColumn("_slot", F.col("_high") * step + F.col("_slot")).where("_slot < _slots")
             .withColumn("_pass", F.floor(F.col("_slot") / F.col("_blocks")))
             .withColumn("_place", F.col("_slot") % F.col("_blocks")))
    rest = F.least(length, F.col("_rest") - F.col("_place") * length)
    return slots.select(
        "group",
        F.when(F.col("_place") >= F.col("_full"), F.col("_full"))
        .otherwise(permuted(F.col("_place"), F.col("_full"), F.lit(seed), F.col("group"), F.col("_pass"))).alias("block"),
        F.when(F.col("_pass") < F.col("_passes"), length).otherwise(rest).alias("take"),
        F.pmod(F.xxhash64(F.lit(seed), F.lit("shard"), "group", "_slot"), F.lit(shards)).cast("int").alias("shard"))


def mix_blocks(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
               block_words: int = BLOCK_WORDS, shards: int = OUTPUT_SHARDS, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Mix the sources of ``docs`` (``doc_id``, ``source``, ``text``).

    Returns the documents with their source's figures (``doc_id``, ``size``,
    ``source_size``, ``target``) and the pieces of the mix: ``shard``,
    ``doc_id``, ``first`` (the first word taken, from 0) and ``n_words``.
    Texts without words take no part; rows with a null source are a source of
    their own.  Both results have the row's key ``row``: that column of
    ``docs`` or else a number given here, so rows without an id or with the
    same one stay apart.  The mix depends on the ids alone where these are
    unique.
    """
    if "row" not in docs.columns:
        docs = docs.withColumn("row", F.monotonically_increasing_id())
    group = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    sized = materialize(docs.select("row", "doc_id", "source", group.alias("group"), F.coalesce("doc_id", -F.col("row") - 1).alias("key"),
                                    F.size(words(F.col("text"))).cast("long").alias("size")), "mixing/sizes")
    sources = sized.groupBy("source", "group").agg(F.sum("size").alias("source_size"))
    keys = sources.select("source", "group")
    targets = source_targets(sources.select("source", "source_size"), weights, share, most)
    targets = materialize(targets.join(keys, targets["source"].eqNullSafe(keys["source"]))
                          .select("group", "source_size", "target"), "mixing/targets")
    placed = materialize(running_total(sized, "group", "key", "size", "start", sized.count(), targets, tie="row")
                         .select("row", "doc_id", "group", "size", "source_size", "target", "start"), "mixing/documents")
    length = F.lit(block_words).cast("long")
    end = F.col("start") + F.col("size")
    spans = (placed.where("size > 0")
             .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / length), F.floor((end - 1) / length)))))
    low = F.greatest(F.col("start"), F.col("block") * length)
    spans = spans.select("row", "doc_id", "group", "block", (low - F.col("start")).alias("first"),
                         (low - F.col("block") * length).alias("_from"),
                         (F.least(end, (F.col("block") + 1) * length) - F.col("block") * length).alias("_to"))
    # Written first, so that the join knows how large the table of slots is.
    slots = materialize(draw_slots(targets, block_words, shards, seed), "mixing/slots")
    pieces = (spans.join(slots, ["group", "block"])
              .withColumn("n_words", F.least("_to", "take") - F.col("_from")).where("n_words > 0")
              .select("shard", "row", "doc_id", "first", "n_words"))
    return placed.select("row", "doc_id", "size", "source_size", "target"), pieces


def _taken(docs: DataFrame, **options) -> DataFrame:
    """The figures of every row of ``docs`` and the words ``taken`` of it."""
    figures, pieces = mix_blocks(docs, **options)
    taken = pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return figures.join(taken, "row", "left").withColumn("taken", F.coalesce("taken", F.lit(0).cast("long")))


def words_taken(docs: DataFrame, **options) -> DataFrame:
    """How many words the mix takes of every document, repeats counted.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` (of its source)
    and ``taken`` for every row; ``options`` are those of :func:`mix_blocks`.
    """
    return _taken(docs.select("doc_id", "source", "text"), **options).select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, seed: int = 0, **options) -> DataFrame:
    """The mix as whole documents, with the columns of ``docs``.

    A document comes as often as the mix takes its words: the whole passes,
    and once more with the chance of the part left over, by a hash of its id.
    A document without words comes once.  Every row is a document of its own,
    whether its id is null or repeated.
    """
    stored = materialize(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "mixing/rows")
    taken = _taken(stored.select("row", "doc.doc_id", "doc.source", "doc.text"), seed=seed, **options)
    chance = F.xxhash64(F.lit(seed), F.lit("copies"), F.coalesce("doc_id", -F.col("row") - 1))
    part = F.pmod(chance, F.lit(1 << 20)) / float(1 << 20)
    copies = F.when(F.col("size") == 0, 1).otherwise(F.floor(F.col("taken") / F.col("size") + part)).cast("int")
    kept = taken.select("row", copies.alias("copies")).where("copies > 0")
    return (stored.join(kept, "row").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*"))
