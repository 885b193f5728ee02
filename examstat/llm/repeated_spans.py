"""Removing long word sequences that occur earlier in the corpus.

Every window of ``WINDOW`` words is an edge of a De Bruijn graph, from its
words less the last to its words less the first.  The windows of a text are
cut into paths: neighbours that share their anchor, the least of their short
word runs by hash.  Equal windows have equal anchors, so only paths under a
repeated anchor matter.  A path without a branch repeats as a whole and is
settled at once; only where texts part or meet, under an anchor with several
paths, are the texts joined again and single windows compared, once for each
path.  Each repeated piece knows the place of an earlier occurrence;
neighbouring pieces whose sources are neighbours too are one long span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examstat.llm.shingle_sets import EXACT, mixed, word_hashes
from examstat.session import materialize

WINDOW = 20
# Words of the runs among which a window's anchor is chosen.
RUN = 6
# Bytes of text worked on at a time; longer texts are read in overlapping parts.
PART_BYTES = 1 << 21
# Paths or windows that a task settles together before it sends them on.
HELD_ROWS = 1_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64((1 << 28) - 1)
# Stands for a missing id in comparisons; documents without an id come first.
_NO_ID = -(1 << 63)


def runs(names: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` names, put together from runs of doubling length."""
    size, out, done = 1, None, 0
    while True:
        if n & size:
            out, done = (names, size) if out is None else (_joined(out, names, done), done + size)
        if size * 2 > n:
            return out
        names, size = _joined(names, names, size), size * 2


def _joined(first: np.ndarray, second: np.ndarray, width: int) -> np.ndarray:
    n = max(0, min(len(first), len(second) - width))
    return mixed(first[:n] * _ODD + second[width:width + n])


def least_of_runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """For every ``n`` neighbours the place of the least hash, the leftmost of equals.

    Only the upper bits are compared; the lower ones hold the place.
    """
    least, width = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64), 1
    while 2 * width <= n:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = n - width
    return ((np.minimum(least[:-rest], least[rest:]) if rest else least) & _PLACE).astype(np.int64)


def parts_of(texts: pa.Array, window: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Word hashes, the text of each word and the place of the first word in its text.

    Short texts come together; a long text comes in parts that overlap by all
    but one word of a window, so every window lies in one part.
    """
    column = pa.array(texts).cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.empty(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + PART_BYTES, side="right")) - 1)
        if high > low + 1 or offsets[high] - offsets[low] <= PART_BYTES:
            hashes, text = word_hashes(data[offsets[low]:offsets[high]], offsets[low:high] - offsets[low], EXACT)
            yield hashes, text + low, 0
        else:
            at, end, place, tail = int(offsets[low]), int(offsets[high]), 0, np.empty(0, np.uint64)
            while at < end:
                cut = min(end, at + PART_BYTES)
                while cut < end and not _SPACE[data[cut]]:  # never inside a word
                    space = np.flatnonzero(_SPACE[data[cut:min(end, cut + PART_BYTES)]])
                    cut = cut + int(space[0]) if len(space) else min(end, cut + PART_BYTES)
                hashes = np.concatenate([tail, word_hashes(data[at:cut], np.zeros(1, np.int64), EXACT)[0]])
                yield hashes, np.full(len(hashes), low), place
                tail = hashes[max(0, len(hashes) - window + 1):]
                place, at = place + len(hashes) - len(tail), cut
        low = high


class _Windows:
    """Windows of one part: their hashes, texts, places and anchors."""

    def __init__(self, hashes: np.ndarray, text: np.ndarray, place: int, window: int, run: int):
        self.names = runs(hashes, window) if len(hashes) >= window else np.empty(0, np.uint64)
        n = len(self.names)
        self.at = np.flatnonzero(text[:n] == text[window - 1:window - 1 + n]) if n else np.empty(0, np.int64)
        self.text = text[self.at]
        starts = np.searchsorted(text, self.text)
        self.place = self.at - starts + place
        if n:
            short = runs(hashes, run)
            anchor = least_of_runs(short, window - run + 1)[self.at]
            self.anchor, self.anchor_at = short[anchor].view(np.int64), anchor
        else:
            self.anchor = self.anchor_at = np.empty(0, np.int64)


# A path or window on its way: where it is, what it is, and where it occurs before if that is known.
_COLUMNS = ["id", "at", "n", "anchor", "path", "source_id", "source_at", "deal"]
_TYPES = "id long, at long, n int, anchor long, path long, source_id long, source_at long, deal int"


def _rows(columns: list[np.ndarray], source: np.ndarray, known: np.ndarray) -> pa.RecordBatch:
    """A batch of ``_COLUMNS``; ``source`` names the rows with the earlier places where ``known``."""
    id, at, n, anchor, path, deal = columns
    return pa.RecordBatch.from_arrays(
        [pa.array(id), pa.array(at), pa.array(n), pa.array(anchor), pa.array(path),
         pa.array(id[source], mask=~known), pa.array(at[source], mask=~known), pa.array(deal)], _COLUMNS)


def _later(columns: list[np.ndarray], source: np.ndarray) -> np.ndarray:
    """Whether each row lies at another place than its source; equal documents share their places."""
    return (columns[0] != columns[0][source]) | (columns[1] != columns[1][source])


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    return np.concatenate([[True], np.logical_or.reduce([c[1:] != c[:-1] for c in columns])])


def _dealt(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Settle what a task can see itself: only the first occurrence of each path goes on by its anchor.

    So a passage that most documents share sends one row per batch to the task
    of its anchor.  The other occurrences are dealt by their own place.
    """
    id, at, n, anchor, path = (np.concatenate(column) for column in zip(*parts))
    order = np.lexsort((at, id, path, anchor))
    id, at, n, anchor, path = (column[order] for column in (id, at, n, anchor, path))
    first = _changes(anchor, path)
    source = np.flatnonzero(first)[np.cumsum(first) - 1]
    deal = (mixed(np.where(first, anchor, at).view(np.uint64)) >> np.uint64(33)).astype(np.int32)
    columns = [id, at, n, anchor, path, deal]
    later = _later(columns, source)
    return _rows(columns, source, later).filter(pa.array(first | later))


def _in_bulk(parts: Iterator[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size > HELD_ROWS:
            yield _dealt(held)
            held, size = [], 0
    if size:
        yield _dealt(held)


def _paths(window: int, run: int):
    """Function from batches of ``id, tag, text`` to the paths of their windows."""
    def paths(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        ids, tags = (batch.column(k).to_numpy() for k in (0, 1))
        for part in parts_of(batch.column(2), window):
            w = _Windows(*part, window, run)
            if len(w.at):
                new = np.flatnonzero(_changes(w.anchor_at, w.text))
                last = np.append(new[1:], len(w.at)) - 1
                n = last - new + 1
                path = mixed(w.names[w.at[new]] * _ODD + w.names[w.at[last]] + n.astype(np.uint64))
                text = w.text[new]
                yield ids[text], tags[text] << 32 | w.place[new], n.astype(np.int32), w.anchor[new], path.view(np.int64)

    return lambda batches: (rows for batch in batches for rows in _in_bulk(paths(batch)))


def _single_windows(window: int, run: int):
    """Function from batches of ``id, tag, text, paths`` to the single windows of those paths."""
    def windows(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        ids, tags = (batch.column(k).to_numpy() for k in (0, 1))
        paths = batch.column(3).flatten()
        places, counts = paths.field("at").to_numpy() & 0xFFFFFFFF, paths.field("n").to_numpy()
        owner = np.repeat(np.arange(batch.num_rows), batch.column(3).value_lengths().to_numpy())
        for part in parts_of(batch.column(2), window):
            w = _Windows(*part, window, run)
            if not len(w.at):
                continue
            # Windows of a text lie together by their place; each path covers some of them.
            mine = slice(*np.searchsorted(owner, [w.text[0], w.text[-1] + 1]))
            low, high = (np.searchsorted(w.text, owner[mine], side=side) for side in ("left", "right"))
            shift = low - w.place[np.minimum(low, len(w.at) - 1)]
            covered = np.zeros(len(w.at) + 1, np.int64)
            for edge, step in ((places[mine], 1), (places[mine] + counts[mine], -1)):
                np.add.at(covered, np.clip(edge + shift, low, high), step)
            take = np.flatnonzero(np.cumsum(covered[:-1]))
            text = w.text[take]
            yield (ids[text], tags[text] << 32 | w.place[take], np.ones(len(take), np.int32), w.anchor[take],
                   w.names[w.at[take]].view(np.int64))

    return lambda batches: (rows for batch in batches for rows in _in_bulk(windows(batch)))


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What occurs earlier, with the place where; and first occurrences that share their anchor with others.

    The rows come sorted by anchor, path and place.  The last path's first row
    is kept for the next batch, so a group may span any number of batches.
    """
    kept, shared = None, False
    for batch in batches:
        settled = pc.is_valid(batch.column("source_id"))
        yield batch.filter(settled)
        batch = batch.filter(pc.invert(settled))
        if not batch.num_rows:
            continue
        columns = [batch.column(c).to_numpy() for c in _COLUMNS if not c.startswith("source")]
        if kept is not None:
            columns = [np.concatenate(pair) for pair in zip(kept, columns)]
        anchor, path = columns[3:5]
        first = _changes(anchor, path)
        firsts = np.flatnonzero(first)
        same = ~_changes(anchor[firsts])
        same[0] = shared
        branching = same | np.append(same[1:], False)
        source = firsts[np.cumsum(first) - 1]
        later = _later(columns, source)
        out = later.copy()
        out[firsts[:-1][branching[:-1]]] = True
        yield _rows(columns, source, later).filter(pa.array(out))
        kept, shared = [c[firsts[-1]:firsts[-1] + 1] for c in columns], bool(branching[-1])
    if kept is not None and shared:
        yield _rows(kept, np.zeros(1, np.int64), np.zeros(1, bool))


def _settled(rows: DataFrame) -> DataFrame:
    return (rows.repartition("deal").sortWithinPartitions("anchor", "path", "id", "at").mapInArrow(_settle, _TYPES)
            .select("id", "at", "n", "source_id", "source_at"))


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with the key that tells documents apart: the id and 31 bits of a text checksum."""
    return docs.select("*", F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("_id"),
                       F.shiftright(F.crc32(F.coalesce("text", F.lit("")).cast("binary")), 1).alias("_tag"))


def _spans(texts: DataFrame, dealt: DataFrame, window: int, run: int) -> DataFrame:
    """``id, tag, start, n_words, source_id, source_start``: pieces that follow one earlier occurrence.

    ``dealt`` has the rows of ``texts``, dealt by their key.
    """
    paths = materialize(_settled(texts.select("_id", "_tag", "text").mapInArrow(_paths(window, run), _TYPES)), "paths")
    tag = F.shiftright("at", 32)
    parted = paths.where("source_id IS NULL").groupBy(F.col("id").alias("_id"), tag.alias("_tag")).agg(
        F.collect_list(F.struct("at", "n")).alias("paths"))
    single = _settled(dealt.join(parted, ["_id", "_tag"]).select("_id", "_tag", "text", "paths")
                      .mapInArrow(_single_windows(window, run), _TYPES))
    place = F.lit(0xFFFFFFFF)
    pieces = paths.unionByName(single).where("source_id IS NOT NULL").select(
        "id", tag.alias("tag"), F.col("at").bitwiseAND(place).alias("start"), "n", "source_id",
        F.shiftright("source_at", 32).alias("source_tag"), F.col("source_at").bitwiseAND(place).alias("source_start"))
    # Neighbours whose sources are neighbours too are one span.
    source = F.struct("source_id", "source_tag", F.col("source_start") - F.col("start"))
    order = Window.partitionBy("id", "tag").orderBy("start")
    follows = (F.lag(source).over(order) == source) & (F.lag(F.col("start") + F.col("n")).over(order) >= F.col("start"))
    return (pieces.select("*", F.when(follows, 0).otherwise(1).alias("new"))
            .select("*", F.sum("new").over(order).alias("span"))
            .groupBy("id", "tag", "span")
            .agg(F.min("start").alias("start"),
                 (F.max(F.col("start") + F.col("n")) - F.min("start") + window - 1).alias("n_words"),
                 F.min("source_id").alias("source_id"), F.min("source_start").alias("source_start")))


def repeated_spans(docs: DataFrame, window: int = WINDOW, run: int = RUN) -> DataFrame:
    """Where documents repeat at least ``window`` words that occur earlier.

    ``doc_id, start`` (first word, from 0), ``n_words``, and the document and
    word where the words occur first: ``source_doc_id, source_start``.  Spans
    of different sources may overlap.  See :func:`without_repeated_spans`.
    """
    def real(column: str) -> Column:
        return F.when(F.col(column) != _NO_ID, F.col(column))

    texts = _keyed(docs.select("doc_id", "text"))
    return _spans(texts, texts, window, run).select(
        real("id").alias("doc_id"), "start", "n_words", real("source_id").alias("source_doc_id"), "source_start")


def _less_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text less the words in its spans, words joined by one space."""
    kept, counts, removed = [], [], []
    for text, gone in zip(texts.cast(pa.large_binary()), spans):
        data = np.frombuffer(text.as_buffer() or b"", np.uint8) if text.is_valid else np.empty(0, np.uint8)
        space = _SPACE[data]
        # A word, and the one white-space byte after it.
        stay = ~space
        begins = np.flatnonzero(stay & np.concatenate([[True], space[:-1]])) if len(data) else np.empty(0, np.int64)
        stay[1:] |= ~space[:-1]
        n, lost = len(begins), 0
        if gone.is_valid:
            begins, out = np.append(begins, len(data)), np.zeros(n + 1, np.int64)
            for span in gone.as_py():
                out[span["start"]] += 1
                out[span["start"] + span["n_words"]] -= 1
            out = np.cumsum(out[:-1]) > 0
            lost = int(out.sum())
            edges = np.flatnonzero(np.diff(np.concatenate([[0], out.astype(np.int8), [0]])))
            for low, high in edges.reshape(-1, 2):
                stay[begins[low]:begins[high]] = False
        data = np.where(space, np.uint8(32), data)[stay].tobytes()
        kept.append(data[:-1] if data.endswith(b" ") else data)
        counts.append(n)
        removed.append(lost)
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()),
                                       pa.array(removed, pa.int64())], ["text", "n_words", "n_removed"])


def without_repeated_spans(docs: DataFrame, window: int = WINDOW, run: int = RUN) -> DataFrame:
    """``docs`` with ``text`` less every word in a window of words that also starts earlier.

    Earlier means in a smaller ``doc_id``, or in the same document before it;
    windows are judged on the texts given, not on what is left.  Words that
    stay are joined by one space.  ``n_words`` (before) and ``n_removed`` are
    added and replace columns of that name.

    A null text has no words and becomes empty.  Documents without an id come
    before all others.  Documents that share an id come in a fixed order, and
    equal rows count as one document, so they do not repeat each other.
    """
    texts = _keyed(docs)
    # The texts are dealt once, for both the comparison of windows and the removal.
    dealt = texts.repartition("_id", "_tag")
    spans = _spans(texts, dealt, window, run).groupBy(F.col("id").alias("_id"), F.col("tag").alias("_tag")).agg(
        F.collect_list(F.struct("start", "n_words")).alias("_spans"))
    others = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    less_spans = F.arrow_udf(_less_spans, "struct<text: string, n_words: bigint, n_removed: bigint>")
    done = dealt.join(spans, ["_id", "_tag"], "left").select(*others, less_spans("text", "_spans").alias("_done"))
    return done.select(*others, "_done.text", "_done.n_words", "_done.n_removed")


def span_digests(docs: DataFrame) -> DataFrame:
    """Word counts and the SHA-256 of the kept words of every document."""
    kept = without_repeated_spans(docs.select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
