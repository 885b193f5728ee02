"""Exact similarity join of documents by the Jaccard similarity of word shingles.

Most documents resemble no other.  They are told apart first: of the smallest
shingles of a set by hash, a similar set must hold a certain number too, so a
document goes on only if that many of them occur elsewhere.

Documents are compared only inside tiles.  A tile is a band of set sizes and
one part of the hash space: each document's set is cut into so many parts by
hash that two similar sets must agree in one part exactly, and documents meet
where they do.  There are more parts than that takes, so each document can
leave its most crowded tiles.  Inside a tile every document has a signature of hashed bits;
the bits in which two signatures differ bound their overlap from above.  What
the bound lets through is verified on the sorted arrays of the sets.

Equal sets are one class, and only its first document is compared.  A walk
through each tile proposes just the links that join its documents, not all
pairs; only where a proposal fails the exact check are the tile's remaining
pairs compared one by one.  So no link between different components is lost,
and groups of thousands of near copies give a few links each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examstat.llm.components import components
from examstat.llm.shingle_sets import mixed, shingle_sets
from examstat.session import discard, materialize

# Bits of the smallest signature; it grows with the set, or large sets would fill it.
SIGNATURE_BITS = 1024
# Parts beyond those needed, for each shingle in which similar sets may differ.
SPARE = 0.25
# Largest table of keys that is broadcast; beyond it the join shuffles.
MAX_BROADCAST_ROWS = 1_000_000


def size_bands(percent: int, top: int) -> list[int]:
    """Lower bounds of the size bands up to ``top``.

    A band is wider than the sizes that can be similar, so similar sets lie in
    the same band or in neighbours.  Smaller sets than the first bound are
    similar only if they are equal.
    """
    lows = [max(1, -(-percent // (100 - percent)))]
    while lows[-1] <= top:
        lows.append(lows[-1] * 100 * 100 * 100 // percent ** 3 + 2)
    return lows


def tiles_of(hashes: np.ndarray, percent: int, lows: list[int]) -> tuple[np.ndarray, list[int]]:
    """The tiles of a set, and how many of them it may leave.

    A tile is one number for each band and part that the set may share with a
    similar set; even bands have even numbers.  The set may leave its most
    crowded tiles, so many in even bands and so many in odd ones: similar sets
    agree in one part more.  Empty parts count as the most crowded and are
    left out first.
    """
    size, leave = len(hashes), [0, 0]
    if size < lows[0]:
        return np.empty(0, np.int64), leave
    band = int(np.searchsorted(lows, size, side="right")) - 1
    out = []
    for b in (band, band + 1):
        if b > band and 100 * size < percent * lows[b]:
            break
        largest = lows[b + 1] - 1
        # Similar sets of these sizes differ in so many shingles at most.
        differing = 2 * largest * (100 - percent) // (100 + percent)
        spare = 2 + int(SPARE * differing)
        parts = differing + 1 + spare
        spread = mixed(hashes, 7 + b)
        part = (spread % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        n = np.bincount(part, minlength=parts)
        filled = np.flatnonzero(n)
        sums = np.zeros(parts, np.uint64)
        sums[filled] = np.add.reduceat(mixed(spread, 3)[order], (np.cumsum(n) - n)[filled])
        keys = mixed(sums + mixed(np.arange(parts, dtype=np.uint64), 1000 + b))
        empty = np.flatnonzero(n == 0)[:spare]
        out.append(np.delete(keys >> np.uint64(1) << np.uint64(1) | np.uint64(b & 1), empty))
        leave[b & 1] = spare - len(empty)
    return np.concatenate(out).view(np.int64), leave


def signature(hashes: np.ndarray) -> bytes:
    """One bit per hash value: whether an odd number of the shingles fall on it.

    The number of bits is a power of two, at least twice the set's size.
    """
    bits = max(SIGNATURE_BITS, 2 << max(0, len(hashes) - 1).bit_length())
    odd = np.bincount((hashes % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def spare_of(size: int) -> int:
    """By how many shingles a prefix is longer than it takes to share one."""
    return max(1, size // 10)


def prefix_of(hashes: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The smallest hashes of a set, and how many of them occur in the prefix of every similar set.

    Similar sets share at least ``percent`` hundredths of either.  So the
    first k shared shingles lie among the first size - shared + k of both.
    """
    size = len(hashes)
    shared = -(-percent * size // 100)
    return hashes[:size - shared + spare_of(size)], spare_of(shared)


def _summed_sets(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document: set size, two set checksums, its prefix and how much of it must occur elsewhere."""
    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), n))
            prefixes = [prefix_of(s, percent) for s in sets]
            sums = [pa.array([int(mixed(s, seed).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()) for seed in (11, 12)]
            offsets = np.cumsum([0, *(len(p) for p, _ in prefixes)]).astype(np.int32)
            prefix = np.concatenate([np.empty(0, np.uint64), *(p for p, _ in prefixes)]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), *sums,
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(prefix)), pa.array([need for _, need in prefixes], pa.int32())],
                names=["doc_id", "size", "sum1", "sum2", "prefix", "needed"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        summed, "doc_id long, size long, sum1 long, sum2 long, prefix array<long>, needed int")


def _met_in_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``h, doc_id, met``: the hashes in the prefixes of documents (``doc_id, prefix``).

    Hashes that documents of one batch share are counted at once, in one row
    for each document (``met`` of them, under a hash of its id).  They go on as
    a single row without a document, so a very frequent hash makes few rows.
    """
    for batch in batches:
        ids, prefixes = batch.column(0).to_numpy(), batch.column(1)
        hashes = prefixes.flatten().to_numpy()
        owner = np.repeat(np.arange(len(ids)), prefixes.value_lengths().to_numpy())
        values, which, n = np.unique(hashes, return_inverse=True, return_counts=True)
        alone, shared = n[which] == 1, values[n > 1]
        met = np.bincount(owner[~alone], minlength=len(ids))
        known = np.flatnonzero(met)
        h = np.concatenate([hashes[alone], mixed(ids[known].view(np.uint64)).view(np.int64), shared])
        docs = np.concatenate([ids[owner[alone]], ids[known], np.zeros(len(shared), np.int64)])
        counts = np.zeros(len(h), np.int64)
        counts[alone.sum():len(h) - len(shared)] = met[known]
        yield pa.RecordBatch.from_arrays(
            [pa.array(h), pa.array(docs, mask=np.arange(len(h)) >= len(h) - len(shared)), pa.array(counts)],
            names=["h", "doc_id", "met"])


def _with_company(summed: DataFrame) -> DataFrame:
    """``doc_id`` of the documents of which enough occurs in others to be similar to one.

    Equal hashes meet in one shuffle, where they are counted beside their documents.
    """
    hashes = summed.select("doc_id", "prefix").mapInArrow(_met_in_batch, "h long, doc_id long, met long")
    holders = F.when(F.col("doc_id").isNull(), 2).when(F.col("met") > 0, 0).otherwise(1)
    found = (hashes.withColumn("n", F.sum(holders).over(Window.partitionBy("h")))
             .where("doc_id IS NOT NULL AND (met > 0 OR n > 1)")
             .groupBy("doc_id").agg(F.sum(F.greatest("met", F.lit(1))).alias("n")))
    return found.join(summed.select("doc_id", "needed"), "doc_id").where("n >= needed").select("doc_id").distinct()


def _signed_sets(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document: set size, signature, tiles and how many of them it may leave."""
    lows = size_bands(percent, 1 << 40)

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            ids = batch.column(0)
            for i, s in enumerate(shingle_sets(batch.column(1), n)):
                rows.append((ids[i].as_py(), len(s), signature(s), *tiles_of(s, percent, lows)))
                if len(rows) == 2000 or i == len(batch.column(0)) - 1:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32())))],
                        names=["doc_id", "size", "signature", "tiles", "leave"])
                    rows = []

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sign, "doc_id long, size long, signature binary, tiles array<long>, leave array<int>")


def _uncrowded(signed: DataFrame) -> DataFrame:
    """``doc_id, tile``: the shared tiles of every document, less the most crowded ones that it may leave.

    All documents rank tiles alike, so of the parts in which two similar sets
    agree the least crowded is left by neither.
    """
    places = signed.select("doc_id", F.explode(F.array_distinct("tiles")).alias("tile"))
    shared = places.groupBy("tile").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    ranked = (places.join(shared, "tile").groupBy("doc_id")
              .agg(F.sort_array(F.collect_list(F.struct("n", "tile")), asc=False).alias("ranked")))

    def kept(odd: int) -> Column:
        bands = F.filter("ranked", lambda t: t["tile"].bitwiseAND(F.lit(1)) == odd)
        return F.slice(bands, F.get("leave", F.lit(odd)) + 1, F.size("ranked"))

    return (ranked.join(signed.select("doc_id", "leave").dropDuplicates(["doc_id"]), "doc_id")
            .select("doc_id", F.explode(F.concat(kept(0), kept(1))).alias("t")).select("doc_id", "t.tile"))


def folded(signatures: list[bytes]) -> np.ndarray:
    """Signatures at the width of the shortest: the halves of a longer one add up to a shorter one."""
    width = min(map(len, signatures)) // 8
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, width), axis=0) for s in signatures])


def may_link(signatures: np.ndarray, sizes: np.ndarray, one: int, others: np.ndarray, percent: int) -> np.ndarray:
    """Which of ``others`` can be similar to ``one`` by the bits that differ."""
    differ = np.bitwise_count(signatures[others] ^ signatures[one]).sum(axis=1, dtype=np.int64)
    total = sizes[others] + sizes[one]
    # overlap <= (total - differ) / 2, and similar sets overlap by percent * total / (100 + percent).
    return (total - differ) // 2 * (100 + percent) >= percent * total


def spanning_links(signatures: np.ndarray, sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all documents of a tile that the bound may link, by a walk from each to what it reaches."""
    left, links = np.arange(1, len(sizes)), []
    waiting = [0]
    while waiting or len(left):
        if not waiting:
            waiting, left = [int(left[0])], left[1:]
        one = waiting.pop()
        if len(left):
            near = may_link(signatures, sizes, one, left, percent)
            found = left[near].tolist()
            links += [(one, other) for other in found]
            waiting += found
            left = left[~near]
    return links


def cross_links(signatures: np.ndarray, sizes: np.ndarray, percent: int, roots: np.ndarray) -> list[tuple[int, int]]:
    """All pairs of a tile in different components that the bound may link."""
    links = []
    for one in range(len(sizes) - 1):
        others = np.arange(one + 1, len(sizes))
        others = others[roots[others] != roots[one]]
        links += [(one, int(other)) for other in others[may_link(signatures, sizes, one, others, percent)]]
    return links


def _links_in_tiles(members: DataFrame, percent: int) -> DataFrame:
    """``tile, a, b``: links proposed in each tile of ``members``.

    ``members`` has ``tile, doc_id, size, signature`` and, for tiles whose
    remaining pairs are wanted, ``root``.
    """
    whole = "root" in members.columns

    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(tables: list[pa.RecordBatch]) -> pa.RecordBatch:
            t = pa.Table.from_batches(tables)
            tile, ids, sizes = (t[c].to_numpy() for c in ("tile", "doc_id", "size"))
            signatures = t["signature"].to_pylist()
            roots = t["root"].to_numpy() if whole else None
            cuts = np.flatnonzero(np.diff(tile)) + 1
            rows: list[tuple[int, int, int]] = []
            for low, high in zip([0, *cuts], [*cuts, len(tile)]):
                part = slice(low, high)
                bits = folded(signatures[part])
                pairs = (cross_links(bits, sizes[part], percent, roots[part]) if whole
                         else spanning_links(bits, sizes[part], percent))
                rows += [(int(tile[low]), int(ids[low + a]), int(ids[low + b])) for a, b in pairs]
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(3)], names=["tile", "a", "b"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            # The last tile of a batch may go on in the next one.
            tile = batch.column(0).to_numpy()
            start = int(np.searchsorted(tile, tile[-1]))
            if held and (start or tile[0] != held[-1].column(0)[-1].as_py()):
                yield links([*held, batch.slice(0, start)])
                held = []
            elif start:
                yield links([batch.slice(0, start)])
            held.append(batch.slice(start))
        if held:
            yield links(held)

    columns = ["tile", "doc_id", "size", "signature", *(["root"] if whole else [])]
    return (members.select(*columns).repartition("tile").sortWithinPartitions("tile", "doc_id")
            .mapInArrow(walk, "tile long, a long, b long"))


def _small(keys: DataFrame) -> DataFrame:
    """A stored table of keys, to be broadcast if its size allows."""
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_ROWS else keys


def _verified(docs: DataFrame, pairs: DataFrame, n: int, percent: int) -> DataFrame:
    """``a, b, linked``: the exact verdict on each of ``pairs``."""
    pairs = materialize(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "pairs")
    ids = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "pair_ids")

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = [s.tobytes() for s in shingle_sets(batch.column(1), n)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(arrays, pa.binary())], names=["doc_id", "hashes"])

    hashed = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(_small(ids), "doc_id", "left_semi")
              .mapInArrow(sets, "doc_id long, hashes binary"))
    hashed = materialize(hashed.dropDuplicates(["doc_id"]), "pair_sets")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(linked, pa.bool_())], names=["a", "b", "linked"])

    first = hashed.select(F.col("doc_id").alias("a"), F.col("hashes").alias("x"))
    second = hashed.select(F.col("doc_id").alias("b"), F.col("hashes").alias("y"))
    joined = _small(pairs).join(first, "a").join(second, "b").select("a", "b", "x", "y")
    verdicts = materialize(joined.mapInArrow(compare, "a long, b long, linked boolean"), "verified")
    discard(pairs, ids, hashed)
    return verdicts


def similar_documents(docs: DataFrame, n: int = 3, percent: int = 90) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document of ``docs``.

    Two documents link when their shingle sets overlap in at least ``percent``
    hundredths of their union; a component takes its smallest id.  A document
    without words has no shingle and links with nothing.  Rows without an id
    are left out; rows that share an id should be equal.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    summed = materialize(_summed_sets(docs, n, percent), "summed_sets")
    equal = ["size", "sum1", "sum2"]
    classes = materialize(summed.where("size > 0").groupBy(*equal).agg(F.min("doc_id").alias("first")), "equal_sets")
    copies = materialize(summed.select("doc_id", *equal).join(classes, equal).where("doc_id <> first").select("doc_id"), "copies")
    likely = materialize(_with_company(summed.join(_small(copies), "doc_id", "left_anti")), "likely_documents")
    compared = materialize(_signed_sets(docs.join(_small(likely), "doc_id", "left_semi"), n, percent), "signed_sets")
    places = materialize(_uncrowded(compared), "places")
    # Tiles with the same members propose the same links: one of them is enough.
    shared = (places.groupBy("tile").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
                                         F.bit_xor(F.xxhash64("doc_id")).alias("all"))
              .where("n > 1").groupBy("n", "low", "high", "all").agg(F.min("tile").alias("tile")).select("tile"))
    shared = materialize(shared, "shared_tiles")
    members = materialize(places.join(_small(shared), "tile"), "tile_members")
    signatures = compared.select("doc_id", "size", "signature").dropDuplicates(["doc_id"])
    proposed = materialize(_links_in_tiles(members.join(signatures, "doc_id"), percent), "proposed_links")
    checked = _verified(docs, proposed, n, percent)
    links = checked.where("linked").select("a", "b")
    refuted = checked.where("NOT linked").select("a", "b")
    roots = components(links)
    if not refuted.isEmpty():
        ordered = proposed.select("tile", F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        again = ordered.join(refuted, ["a", "b"], "left_semi").select("tile").distinct()
        rest = (members.join(again, "tile", "left_semi").join(signatures, "doc_id")
                .join(roots.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id")))
        more = _verified(docs, _links_in_tiles(rest, percent), n, percent).where("linked").select("a", "b")
        if not more.isEmpty():
            roots = components(links.unionByName(more))
    roots = roots.select(F.col("id").alias("first"), "root")
    classed = classes.join(roots, "first", "left").select(*equal, F.coalesce("root", "first").alias("root"))
    found = materialize(summed.select("doc_id", *equal).join(classed, equal, "left")
                        .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("root", "doc_id").alias("component_id")),
                        "similar_documents")
    discard(summed, classes, copies, likely, compared, places, shared, members, proposed, checked)
    return found


def without_near_copies(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document, the smallest id, of each component of similar texts."""
    found = similar_documents(docs.select("doc_id", "text"), n, percent)
    # Texts are moved only if the ids to leave out are too many to send round.
    gone = _small(found.where("component_id <> doc_id").select(F.col("doc_id").alias("_id")))
    return docs.join(gone, docs["doc_id"] == gone["_id"], "left_anti")
