"""A trie of conversations: which of them begin with the same turns, and what that saves.

A node is a distinct sequence of first turns.  Its name combines a hash of each
turn and its depth, so equal beginnings have equal names wherever they occur.
Deep conversations are named by halves: cut at half their depth, name what lies
above the cut, and go on with the upper and all lower halves at once, until
pieces of ``PIECE`` turns remain.  Totals of whole subtrees return the same way,
from the lower halves to the upper ones.  No task ever holds a conversation or a
subtree, and the number of steps grows with the logarithm of the depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examstat.llm.places import turns_in_order
from examstat.session import discard, materialize

# Turns that are named in one go, without a cut.
PIECE = 32
NAME = ["n1", "n2"]


def _over_halves(pieces: DataFrame, columns: dict[str, str], total: Callable[[str], Column],
                 add: Callable[[Column, Column], Column], forward: bool) -> DataFrame:
    """Combine each piece of a conversation with all pieces on one side of it.

    ``pieces`` has one row per ``conv_id`` and ``piece``; ``columns`` maps its
    values to the names of the results.  ``forward`` hands the total of every
    upper half to its lower half, from the whole depth down to single pieces;
    otherwise lower halves hand theirs up, from single pieces to the whole.
    Conversations of one piece get nothing and have no row in the result.
    """
    deep = pieces.where("piece > 0").select("conv_id").distinct()
    rows = materialize(pieces.join(deep, "conv_id", "left_semi").select(
        "*", *(F.lit(0).cast("long").alias(new) for new in columns.values())), "trie_halves")
    last = rows.agg(F.max("piece")).first()[0] or 0
    heights = [1 << k for k in range(1, last.bit_length() + 1)]
    for height in reversed(heights) if forward else heights:
        stretch = F.expr(f"piece div {height}").alias("stretch")
        upper = F.col("piece") % height < height // 2
        giving = rows.where(upper if forward else ~upper).groupBy("conv_id", stretch).agg(
            *(total(old).alias(f"_{new}") for old, new in columns.items()))
        taking = ~upper if forward else upper
        joined = rows.select("*", stretch).join(giving, ["conv_id", "stretch"], "left")
        now = materialize(joined.select(*pieces.columns, *(
            F.when(taking & F.col(f"_{new}").isNotNull(), add(F.col(new), F.col(f"_{new}")))
            .otherwise(F.col(new)).alias(new) for new in columns.values())), "trie_halves")
        discard(rows)
        rows = now
    return rows.select("conv_id", "piece", *columns.values())


def _named(turns: DataFrame, piece: int) -> DataFrame:
    """Every turn with the name of the node it leads to, and its parent's name."""
    placed = turns_in_order(turns).select(
        "conv_id", "place", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    hashed = placed.select(
        "conv_id", "place", F.expr(f"(place - 1) div {piece}").alias("piece"), F.length("text").alias("size"),
        F.xxhash64("place", "role", "text").alias("h1"),
        F.xxhash64(F.lit("second"), "place", "role", "text").alias("h2"))
    inside = Window.partitionBy("conv_id", "piece").orderBy("place")
    rows = materialize(hashed.select("*", F.bit_xor("h1").over(inside).alias("p1"),
                                     F.bit_xor("h2").over(inside).alias("p2")), "trie_turns")
    pieces = rows.groupBy("conv_id", "piece").agg(F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"))
    above = _over_halves(pieces, {"h1": "a1", "h2": "a2"}, F.bit_xor, lambda a, b: a.bitwiseXOR(b), forward=True)
    none = F.lit(0).cast("long")
    names = [F.col(f"p{k}").bitwiseXOR(F.coalesce(f"a{k}", none)).alias(f"n{k}") for k in (1, 2)]
    return (rows.join(above, ["conv_id", "piece"], "left")
            .select("conv_id", "piece", "place", "size", "h1", "h2", *names)
            .select("*", *(F.col(f"n{k}").bitwiseXOR(F.col(f"h{k}")).alias(f"up{k}") for k in (1, 2))).drop("h1", "h2"))


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node; the rows come sorted by node and id."""
    node, digest = None, None
    for batch in batches:
        done: list[tuple] = []
        for n1, n2, conv in zip(*(column.to_pylist() for column in batch.columns)):
            if (n1, n2) == node:
                digest.update(b",%d" % conv)
                continue
            if node is not None:
                done.append((*node, digest.hexdigest()))
            node, digest = (n1, n2), hashlib.sha256(b"%d" % conv)
        yield _digest_batch(done)
    if node is not None:
        yield _digest_batch([(*node, digest.hexdigest())])


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                                       pa.array([r[2] for r in rows], pa.string())], ["n1", "n2", "ends_sha256"])


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, piece: int = PIECE) -> DataFrame:
    """One row for each node of the trie of ``turns`` (``conv_id, turn, role, text``).

    ``conv_id``: the smallest conversation through the node; ``depth``;
    ``parent_conv_id``; ``n_convs``: conversations through it; ``n_children``;
    ``n_leaves``: childless nodes in its subtree; ``saved_tokens``: characters
    that storing each shared turn of the subtree once saves; ``ends_sha256``:
    digest of the ids of the conversations that end here, in order.

    ``members`` (``conv_id``) names further conversations, so that those
    without turns count at the root.  Null roles and texts count as empty, rows
    without a ``conv_id`` are left out, repeated rows are turns of their own.
    No conversation, no node.
    """
    turns = turns.where(F.col("conv_id").isNotNull())
    everyone = turns.select("conv_id")
    if members is not None:
        everyone = everyone.unionByName(members.where(F.col("conv_id").isNotNull()).select("conv_id"))
    everyone = everyone.distinct()
    zero = F.lit(0).cast("long")
    paths = materialize(_named(turns, piece), "trie_paths")
    inner = paths.groupBy(*NAME).agg(
        F.min("conv_id").alias("conv_id"), F.min("place").alias("depth"), F.count("*").alias("n_convs"),
        F.min("size").alias("size"), F.min("up1").alias("up1"), F.min("up2").alias("up2"))
    top = everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        zero.alias("n1"), zero.alias("n2"), "conv_id", zero.alias("depth"), "n_convs", F.lit(0).alias("size"),
        F.lit(None).cast("long").alias("up1"), F.lit(None).cast("long").alias("up2"))
    children = inner.groupBy(F.col("up1").alias("n1"), F.col("up2").alias("n2")).agg(F.count("*").alias("n_children"))
    nodes = materialize(inner.unionByName(top).join(children, NAME, "left").fillna(0, ["n_children"]), "trie_nodes")

    # Every node belongs to its smallest conversation.  What a conversation holds from
    # some depth on, summed over the conversations through a node, is the node's subtree.
    held = nodes.where("depth > 0").select(
        "conv_id", F.col("depth").alias("place"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
        F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("leaf"))
    valued = paths.select("conv_id", "piece", "place", *NAME).join(held, ["conv_id", "place"], "left").fillna(
        0, ["saved", "leaf"])
    onward = Window.partitionBy("conv_id", "piece").orderBy(F.desc("place"))
    valued = materialize(valued.select("*", F.sum("saved").over(onward).alias("saved_on"),
                                       F.sum("leaf").over(onward).alias("leaves_on")), "trie_values")
    pieces = valued.groupBy("conv_id", "piece").agg(F.sum("saved").alias("saved"), F.sum("leaf").alias("leaf"))
    below = _over_halves(pieces, {"saved": "saved_below", "leaf": "leaves_below"}, F.sum, lambda a, b: a + b,
                         forward=False)
    saved = F.col("saved_on") + F.coalesce("saved_below", zero)
    leaves = F.col("leaves_on") + F.coalesce("leaves_below", zero)
    totals = valued.join(below, ["conv_id", "piece"], "left").groupBy(*NAME).agg(
        F.sum(saved).alias("saved_tokens"), F.sum(leaves).alias("n_leaves"))
    whole = held.agg(F.coalesce(F.sum("saved"), zero).alias("saved_tokens"),
                     F.greatest(F.coalesce(F.sum("leaf"), zero), F.lit(1)).alias("n_leaves"))
    totals = totals.unionByName(whole.select(zero.alias("n1"), zero.alias("n2"), "saved_tokens", "n_leaves"))

    lengths = paths.groupBy("conv_id").agg(F.max("place").alias("place"))
    ends = paths.join(lengths, ["conv_id", "place"]).select(*NAME, "conv_id").unionByName(
        everyone.join(lengths, "conv_id", "left_anti").select(zero.alias("n1"), zero.alias("n2"), "conv_id"))
    digests = ends.withColumn("conv_id", F.col("conv_id").cast("long")).repartition(*NAME).sortWithinPartitions(
        *NAME, "conv_id").mapInArrow(_id_digests, "n1 long, n2 long, ends_sha256 string")
    parents = nodes.select(F.col("n1").alias("up1"), F.col("n2").alias("up2"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(totals, NAME).join(digests, NAME, "left").join(parents, ["up1", "up2"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
