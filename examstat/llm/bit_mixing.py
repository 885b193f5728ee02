"""Scoring texts with a context-mixing language model.

A text is its words in lower case with single spaces between and a line end
behind, read bit by bit.  A prefix code learned from the training texts spells
each byte in digits of four bits, frequent bytes in a single one.  Several
predictors, each with counts under a hash of what stands before (the last bytes,
the word so far, the word before it), give their odds for the next bit; a gated
set of weights combines them in the logistic domain, and a table of outcomes
refines the result.  The counts come from all training texts; one more predictor
knows only the text itself so far.

Weights and table learn online: each bit is predicted first and then taught.
Every text starts from the same shared state, the mean of what was learned on
rows of training texts, so its score does not depend on the texts around it.  Many
texts advance side by side, one digit at a time.  Each bit of a digit has weights
of its own, so the four bits of a digit can be predicted and taught at once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from examstat.session import materialize

ORDERS = (1, 2, 3, 5)
# The orders, the word so far, and the word so far after the word before it.
CONTEXTS = len(ORDERS) + 2
INPUTS = CONTEXTS + 1
# Classes of the last byte for which a text keeps odds of its own, and how fast these move.
OWN_CLASSES, OWN_RATE = 32, 0.5
# Weights are chosen by how sure the last two contexts are: never seen, mixed, seen once with one outcome, or surer.
SURE = (0.0, 2.0, 3.2)
GATES = (len(SURE) + 1) ** 2
# Bits with weights of their own: the four of a byte's first digit and the four of any later one.
PLACES = 8
# Nodes of the code that spells 256 bytes in digits with 16 values.
CODE_NODES = 17
STEPS = 42
# Slots of a context's table for each distinct word, and the bits of the smallest and largest table.
SLOTS_A_WORD = 10
TABLE_BITS = (16, 22)
CHUNK = 1 << 16
# How fast the shared start is learned, and how fast a text moves away from it.
START_RATE, RATE = 0.02, 0.004
# At most so many words can each hold one part in FREQUENT of all tokens.
FREQUENT = 50_000
# Bytes of text and number of texts that advance side by side, digits of each looked up at once,
# and bytes whose contexts are found at once.
PIECE_BYTES = 1 << 22
PIECE_TEXTS = 1 << 10
SPAN = 8
RUN_BYTES = 1 << 15
# The shared start is learned in rounds until so many bytes were read; only small corpora need more than one.
LEARN_BYTES, ROUNDS = 1 << 20, 8
# Bytes of training text that one learner reads, so that short texts teach as well as long ones.
ROW_BYTES = 1 << 14
# Odds are stored as whole numbers up to 127, which stand for this many nats.
MOST_ODDS = 12.0
_ODD = np.uint64(0x9E3779B97F4A7C15)
_NEXT = np.uint64(0xD6E8FEB86659FD93)
# For each digit its bits, and for each bit the node of the digit's tree that it leaves from.
BITS = np.array([[v >> (3 - i) & 1 for i in range(4)] for v in range(16)])
NODES = np.array([[1 << i | v >> (4 - i) for i in range(4)] for v in range(16)])


def pieces(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes, sizes and rows of the texts, in pieces of similar texts by size, longest first."""
    column = pa.array(column).cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    sizes = np.diff(offsets)
    order = np.argsort(-sizes, kind="stable")[:np.count_nonzero(sizes)]
    if not len(order):
        return
    data = np.frombuffer(column.buffers()[2], np.uint8)
    ends = np.cumsum(sizes[order])
    low = 0
    while low < len(order):
        high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + PIECE_BYTES, side="right")))
        high = min(high, low + PIECE_TEXTS)
        rows = order[low:high]
        yield np.concatenate([data[offsets[r]:offsets[r + 1]] for r in rows]), sizes[rows], rows
        low = high


def rows_of_texts(column: pa.Array) -> pa.Array:
    """The texts of ``column``, one after another, in rows of about ``ROW_BYTES``."""
    column = pa.array(column).cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    cuts = np.unique(offsets[np.searchsorted(offsets, np.arange(offsets[0], offsets[-1], ROW_BYTES))])
    cuts = np.append(cuts, offsets[-1]) if len(cuts) and cuts[-1] < offsets[-1] else cuts
    return pa.Array.from_buffers(pa.large_binary(), max(0, len(cuts) - 1), [None, pa.py_buffer(cuts), column.buffers()[2]])


def contexts(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each kind of context a hash of what stands before each byte in its text.

    A text ends with its row or with a line end.
    """
    begins = np.zeros(len(data), bool)
    begins[np.cumsum(sizes) - sizes] = True
    begins[1:] |= data[:-1] == 10
    place = np.arange(len(data)) - np.flatnonzero(begins)[np.cumsum(begins) - 1]
    out, seen = [], np.zeros(len(data), np.uint64)
    for back in range(1, max(ORDERS) + 1):
        before = np.zeros(len(data), np.uint64)
        before[back:] = data[:-back]
        before[place < back] = 0
        seen = (seen + before + np.uint64(1)) * _ODD
        if back in ORDERS:
            out.append(seen ^ (seen >> np.uint64(29)))
    first = place == 0
    first[1:] |= data[:-1] == 32
    begin, word = np.flatnonzero(first), np.cumsum(first) - 1
    inner = np.arange(len(data)) - begin[word]
    power = np.full(int(inner.max()) + 1, _NEXT)
    power[0] = 1
    np.multiply.accumulate(power, out=power)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * power[inner], out=sums[1:])
    so_far = (sums[:-1] - sums[begin][word] + np.uint64(7)) * _ODD
    so_far ^= so_far >> np.uint64(31)
    last = np.zeros(len(begin), np.uint64)
    last[1:] = (sums[begin[1:]] - sums[begin[:-1]]) * _NEXT
    last[place[begin] == 0] = 0
    both = (so_far + last[word] + np.uint64(11)) * _ODD
    return np.stack([*out, so_far, both ^ (both >> np.uint64(30))])


def digit_code(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A prefix code that spells each byte in digits of four bits, so that frequent bytes take few.

    ``counts`` says how often each byte occurs.  Returns how many digits each
    byte has, and its digits, each plus 16 times the number of the node of the
    code that it leaves from; the first digit leaves from node 0.
    """
    heap = [(int(count) + 1, byte) for byte, count in enumerate(counts)]
    heapq.heapify(heap)
    above = {}
    for node in reversed(range(CODE_NODES)):
        least = [heapq.heappop(heap) for _ in range(16)]
        above |= {child: (256 + node, 16 * node + digit) for digit, (_, child) in enumerate(least)}
        heapq.heappush(heap, (sum(count for count, _ in least), 256 + node))
    spelled = []
    for at in range(256):
        digits = []
        while at in above:
            at, digit = above[at]
            digits.insert(0, digit)
        spelled.append(digits)
    lengths = np.array([len(digits) for digits in spelled])
    return lengths, np.array([digits + [0] * (lengths.max() - len(digits)) for digits in spelled])


EVEN = digit_code(np.zeros(256))


def places(data: np.ndarray, sizes: np.ndarray, code: tuple[np.ndarray, np.ndarray],
           bits: int) -> Iterator[tuple[np.ndarray, np.ndarray, Iterator[np.ndarray]]]:
    """The digits of the texts, the byte before each, and for each kind of context where each digit is in a table.

    A table has ``2 ** bits`` places, 16 for each context.  A few texts come at a
    time, which stay in the processor's cache.
    """
    lengths, digits = code
    shift, ends = np.uint64(68 - bits), np.cumsum(sizes)
    low = first = 0
    while first < len(sizes):
        after = min(int(np.searchsorted(ends, low + RUN_BYTES)) + 1, len(sizes))
        part, run = data[low:ends[after - 1]], sizes[first:after]
        each = lengths[part]
        byte = np.repeat(np.arange(len(part)), each)
        nth = np.arange(len(byte)) - (np.cumsum(each) - each)[byte]
        digit = digits[part[byte], nth]
        before = np.zeros(len(part), np.int64)
        before[1:] = part[:-1]
        before[np.cumsum(run) - run] = 0
        node, value = (digit >> 4).astype(np.uint64) * _NEXT, (digit & 15).astype(np.uint64)

        def found(seen: np.ndarray) -> np.ndarray:
            at = seen.take(byte)
            at += node
            at *= _ODD
            at >>= shift
            at <<= np.uint64(4)
            at |= value
            return at.view(np.int64)

        yield digit, before[byte], map(found, contexts(part, run))
        low, first = low + len(part), after


def count_digits(tables: np.ndarray, column: pa.Array, code: tuple[np.ndarray, np.ndarray]) -> None:
    """Add to ``tables`` (context, place) how often each digit came in ``column``."""
    bits = int(tables.shape[1]).bit_length() - 1
    for data, sizes, _ in pieces(column):
        for _, _, found in places(data, sizes, code, bits):
            for table, at in zip(tables, found):
                np.add.at(table, at, np.uint32(1))


def bit_counts(digits: np.ndarray) -> np.ndarray:
    """How often each bit came (slot, bit), by how often each digit did."""
    digits = digits.reshape(-1, 16)
    counts = np.zeros((*digits.shape, 2), np.int64)
    for i in range(4):
        counts[:, 1 << i:2 << i] = digits.reshape(-1, 1 << i, 2, 8 >> i).sum(axis=3)
    return counts.reshape(-1, 2)


def count_bits(tables: np.ndarray, column: pa.Array, code: tuple[np.ndarray, np.ndarray] = EVEN) -> None:
    """Add to ``tables`` (context, slot, bit) how often each bit came in ``column``."""
    digits = np.zeros(tables.shape[:2], np.uint32)
    count_digits(digits, column, code)
    tables += bit_counts(digits).reshape(tables.shape).astype(tables.dtype)


def stored_odds(counts: np.ndarray) -> np.ndarray:
    """Odds of a 1 by ``counts`` (slot, bit): of all, and without one 0 or one 1 of them."""
    zeros, ones = counts[:, 0].astype(np.float32), counts[:, 1].astype(np.float32)
    each = [(zeros, ones), (np.maximum(zeros - 1, 0), ones), (zeros, np.maximum(ones - 1, 0))]
    odds = np.stack([np.log((b + np.float32(0.05)) / (a + np.float32(0.05))) for a, b in each])
    return np.rint(np.clip(odds * (127 / MOST_ODDS), -127, 127)).astype(np.int8)


def bit_odds(texts: DataFrame, bits: int, code: tuple[np.ndarray, np.ndarray] = EVEN) -> np.ndarray:
    """The stored odds after each context over all of ``texts``: kind (see :func:`stored_odds`), context and slot.

    Tasks count into tables of their own, which are summed piece by piece; the
    result has a fixed size.
    """
    chunk = min(CHUNK, 1 << bits)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = np.zeros((CONTEXTS, 1 << bits), np.uint32)
        for batch in batches:
            count_digits(tables, spelled(batch.column(0)), code)
        for i, piece in enumerate(tables.reshape(-1, chunk)):
            if piece.any():
                # Most counts are small: with their low bytes together they take little room.
                packed = pa.compress(piece.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)
                yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([packed])], names=["piece", "counts"])

    def add(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, total = None, None
        for batch in batches:
            for piece, packed in zip(batch["piece"], batch["counts"]):
                planes = np.frombuffer(pa.decompress(packed, chunk * 4, "zstd", asbytes=True), np.uint8)
                counts = np.ascontiguousarray(planes.reshape(4, -1).T).view(np.uint32).ravel().astype(np.int64)
                if piece == now:
                    total += counts
                else:
                    if now is not None:
                        yield pd.DataFrame({"piece": [now], "odds": [stored_odds(bit_counts(total)).tobytes()]})
                    now, total = piece, counts
        if now is not None:
            yield pd.DataFrame({"piece": [now], "odds": [stored_odds(bit_counts(total)).tobytes()]})

    summed = (texts.select("text").mapInArrow(count, "piece int, counts binary").repartition("piece")
              .sortWithinPartitions("piece").mapInPandas(add, "piece int, odds binary"))
    odds = np.zeros((3, (CONTEXTS << bits) // chunk, chunk), np.int8)
    for row in summed.toLocalIterator():
        odds[:, row["piece"]] = np.frombuffer(row["odds"], np.int8).reshape(3, -1)
    return odds.reshape(3, CONTEXTS, 1 << bits)


class Mixer:
    """Stored odds, and the weights and refining table from which every text starts."""

    def __init__(self, odds: np.ndarray, weights: np.ndarray | None = None, refined: np.ndarray | None = None,
                 code: tuple[np.ndarray, np.ndarray] = EVEN):
        self.odds, self.code = odds, code
        self.bits = int(odds.shape[2]).bit_length() - 1
        self.weights = np.full((PLACES, GATES, INPUTS), 0.15, np.float32) if weights is None else weights
        centre = 1 / (1 + np.exp(-(np.arange(STEPS) - STEPS / 2 + 0.5) * 2 / 3))
        self.refined = np.tile(centre.astype(np.float32), (PLACES, 1)) if refined is None else refined
        self.paths: dict[bool, np.ndarray] = {}

    def digit_odds(self, taught: bool) -> np.ndarray:
        """The odds of the four bits of each digit, side by side (context, place); ``taught``: without the digit itself."""
        if taught not in self.paths:
            paths = np.empty((CONTEXTS, self.odds.shape[2] // 16, 16, 4), np.int8)
            for digit in range(16):
                for i in range(4):
                    kind = 1 + BITS[digit, i] if taught else 0
                    paths[:, :, digit, i] = self.odds[kind, :, NODES[digit, i]::16]
            self.paths[taught] = paths.view(np.uint32).reshape(CONTEXTS, -1)
        return self.paths[taught]

    def read(self, column: pa.Array, rate: float = RATE, taught: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """log10 of the probability of each text, and what the texts have learned.

        The second array has for each bit and gate the sums over the texts of
        the last weights and refining table, by use, and the uses.
        """
        scores = np.zeros(len(column))
        learned = np.zeros((PLACES, GATES, INPUTS + STEPS + 1))
        paths, own_size = self.digit_odds(taught), OWN_CLASSES * CODE_NODES * 16
        # Rows of eight: the inputs, and a last place that counts the uses.
        first = np.zeros((PLACES * GATES, 8), np.float32)
        first[:, :INPUTS] = self.weights.reshape(-1, INPUTS)
        ones, rate, own_rate, refine_rate = np.ones(8, np.float32), np.float32(rate), np.float32(OWN_RATE), np.float32(0.02)
        # The refining table reaches as far as the mixed odds are let.
        most = np.float32(STEPS / 3 - 0.01)
        for data, sizes, rows in pieces(column):
            lengths = np.add.reduceat(self.code[0][data], np.cumsum(sizes) - sizes)
            digits, n, low = np.empty(lengths.sum(), np.int32), len(sizes), 0
            odds = np.empty((CONTEXTS, len(digits)), np.uint32)
            for digit, before, found in places(data, sizes, self.code, self.bits):
                high = low + len(digit)
                digits[low:high] = before % OWN_CLASSES * (CODE_NODES * 16) + digit
                for k, at in enumerate(found):
                    odds[k, low:high] = paths[k].take(at)
                low = high
            order = np.argsort(-lengths, kind="stable")
            starts, lengths, rows = (np.cumsum(lengths) - lengths)[order], lengths[order], rows[order]
            weights, refined = np.tile(first, (n, 1)), np.tile(self.refined.ravel(), n)
            # A row is taken and put back as one value.
            whole, own = weights.view("V32").ravel(), np.zeros(n * own_size, np.float32)
            room = np.empty((n * 4, 8), np.float32)
            for low in range(0, int(lengths[0]), SPAN):
                # The texts that still have a digit at each place stand in front.
                live = np.searchsorted(-lengths, -np.arange(low, min(low + SPAN, lengths[0])), side="left")
                m = int(live[0])
                at = np.minimum(starts[:m] + low + np.arange(len(live))[:, None], starts[:m] + lengths[:m] - 1)
                digit = digits[at]
                stored = np.zeros((*at.shape, 4, 8), np.int8)
                for k in range(CONTEXTS):
                    stored[..., k] = odds[k].take(at).view(np.int8).reshape(*at.shape, 4)
                sure = np.abs(stored[..., CONTEXTS - 2:CONTEXTS])
                sure = sum((sure > np.int8(s * 127 / MOST_ODDS)).view(np.int8) for s in SURE)
                inputs = stored * np.float32(MOST_ODDS / 127)
                value, later = digit & 15, (digit >> 4) % CODE_NODES > 0
                place = (np.arange(m) * PLACES + later * 4)[..., None] + np.arange(4)
                gate = place * GATES + (sure[..., 0] * np.int8(len(SURE) + 1) + sure[..., 1])
                steps = place * STEPS
                owned = (np.arange(m) * own_size + (digit - value))[..., None] + NODES[value]
                bits = BITS[value].astype(np.float32)
                chance = np.ones(bits.shape, np.float32)
                for t, k in enumerate(live.tolist()):
                    x, one, g = inputs[t, :k].reshape(-1, 8), bits[t, :k].reshape(-1), gate[t, :k].reshape(-1)
                    at_own = owned[t, :k].reshape(-1)
                    x[:, INPUTS - 1] = o = own.take(at_own)
                    own[at_own] = o + (one - 1 / (1 + np.exp(-o))) * own_rate
                    w = whole.take(g).view(np.float32).reshape(-1, 8)
                    mixed = np.minimum(np.maximum(np.multiply(w, x, out=room[:len(x)]) @ ones, -most), most)
                    p = 1 / (1 + np.exp(-mixed))
                    x *= ((one - p) * rate)[:, None]
                    w += x
                    if taught:
                        w[:, -1] += 1
                    whole[g] = w.view("V32").reshape(-1)
                    step = (mixed * 1.5 + STEPS / 2).astype(np.int64)
                    step += steps[t, :k].reshape(-1)
                    q = refined.take(step)
                    refined[step] = q + (one - q) * refine_rate
                    chance[t, :k] = (0.75 * p + 0.25 * q).reshape(k, 4)
                chance = np.abs(chance - (1 - bits))
                # Texts that have ended keep a chance of one.
                chance[np.arange(m) >= live[:, None]] = 1
                scores[rows[:m]] += np.log10(chance.prod(axis=2)).sum(axis=0, dtype=np.float64)
            if taught:
                weights = weights.reshape(n, PLACES, GATES, 8)
                uses = weights[..., -1:].astype(np.float64)
                learned[..., :INPUTS] += (weights[..., :INPUTS] * uses).sum(axis=0)
                learned[..., INPUTS:-1] += np.einsum("nbs,nbg->bgs", refined.reshape(n, PLACES, STEPS), uses[..., 0])
                learned[..., -1:] += uses.sum(axis=0)
        return scores, learned

    def started(self, learned: np.ndarray) -> Mixer:
        """A mixer that starts from the mean of what texts have learned."""
        uses = learned[..., -1:]
        weights = np.where(uses > 0, learned[..., :INPUTS] / np.maximum(uses, 1), self.weights)
        over = learned[..., INPUTS:].sum(axis=1)
        refined = np.where(over[:, -1:] > 0, over[:, :-1] / np.maximum(over[:, -1:], 1), self.refined)
        return Mixer(self.odds, weights.astype(np.float32), refined.astype(np.float32), self.code)


def held_out(doc_id: Column) -> Column:
    """The seventh of the documents that teaches nothing, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def split_words(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in lower case (A to Z), one after another, and how many each text has."""
    text = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(column, "")))
    split = pc.ascii_split_whitespace(text)
    sizes = np.where(pc.equal(text, "").to_numpy(zero_copy_only=False), 0, pc.list_value_length(split).to_numpy())
    split = split.flatten()
    return split.filter(pc.not_equal(split, "")), sizes


def spelled(column: pa.Array) -> pa.Array:
    """The texts as the model reads them: lower case, one space between words, and a line end."""
    text = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(column, "")))
    return pc.binary_join_element_wise(pc.binary_join(pc.ascii_split_whitespace(text), " "), "\n", "")


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each ``word`` comes in all of ``texts``; the ends of the texts are the empty word."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pc.value_counts(split_words(batch.column(0))[0])
            yield pa.RecordBatch.from_arrays([pa.concat_arrays([found.field(0), pa.array([""], found.field(0).type)]),
                                              pa.concat_arrays([found.field(1), pa.array([len(batch)], pa.int64())])], names=["word", "n"])

    return texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def byte_counts(counts: DataFrame) -> np.ndarray:
    """How often each byte comes in the texts whose words were counted."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256)
        for batch in batches:
            words, n = batch.column(0).cast(pa.large_binary()), batch.column(1).to_numpy()
            sizes = pc.binary_length(words).to_numpy()
            total += np.bincount(np.frombuffer(b"".join(words.to_pylist()), np.uint8), np.repeat(n, sizes), 256)
            total[32] += n[sizes > 0].sum()
            total[10] += n[sizes == 0].sum()
        yield pa.RecordBatch.from_arrays([pa.array(range(256), pa.int32()), pa.array(total.astype(np.int64))], names=["byte", "n"])

    out = np.zeros(256, np.int64)
    for row in counts.mapInArrow(count, "byte int, n long").groupBy("byte").agg(F.sum("n").alias("n")).collect():
        out[row["byte"]] = row["n"]
    return out


def trained_mixer(texts: DataFrame, distinct: int, code: tuple[np.ndarray, np.ndarray] = EVEN) -> Mixer:
    """The mixer taught by all of ``texts`` (``text``), with tables for ``distinct`` words."""
    bits = min(max((distinct * SLOTS_A_WORD).bit_length(), TABLE_BITS[0]), TABLE_BITS[1])
    mixer = Mixer(bit_odds(texts, bits, code), code=code)
    shared = texts.sparkSession.sparkContext.broadcast(mixer.odds)
    seen = 0
    for _ in range(ROUNDS):
        weights, refined = mixer.weights, mixer.refined

        def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            start, learned = Mixer(shared.value, weights, refined, code), 0
            for batch in batches:
                learned = learned + start.read(rows_of_texts(spelled(batch.column(0))), START_RATE, True)[1].ravel()
            if np.ndim(learned):
                yield pa.RecordBatch.from_arrays([pa.array(range(len(learned)), pa.int32()), pa.array(learned)], names=["at", "learned"])

        learned = np.zeros((PLACES, GATES, INPUTS + STEPS + 1))
        for row in texts.select("text").mapInArrow(learn, "at int, learned double").groupBy("at").agg(F.sum("learned").alias("sum")).collect():
            learned.flat[row["at"]] = row["sum"]
        mixer = mixer.started(learned)
        seen += learned[..., -1].sum() / 4
        if not seen or seen >= LEARN_BYTES:
            break
    return mixer


def score_documents(docs: DataFrame) -> DataFrame:
    """Score every text under the model and under add-one word counts.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (seen in training), ``train_tokens``, ``base_score`` and
    ``score`` (log10 probabilities; see :func:`bits_per_byte`).  A null text is empty: only its end is scored.  Rows that share an id count as one
    document.
    """
    texts = docs.select("doc_id", "text")
    taught = texts.where(~held_out(F.col("doc_id")))
    counts = materialize(word_counts(taught), "word_counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    unseen = float(-np.log10(total + distinct + 1))

    # Frequent words (few by proof) are priced while the texts are read, the rest in a join.
    frequent = counts.where((F.col("n") * FREQUENT >= max(total, 1)) | (F.col("word") == "")).toArrow()
    mixer = trained_mixer(taught, distinct, digit_code(byte_counts(counts)))
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((mixer.odds[:1], mixer.weights, mixer.refined, mixer.code))
    often = context.broadcast((frequent["word"].to_pylist(), np.log10(frequent["n"].to_numpy() + 1.0) + unseen))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned, (listed, prices) = Mixer(*shared.value), often.value
        listed, prices = pa.array([*listed, ""], pa.string()), np.append(prices, unseen)
        end = listed.index("").as_py()
        for batch in batches:
            split, sizes = split_words(batch.column(1))
            at = pc.fill_null(pc.index_in(split, listed), -1).to_numpy()
            known, text = at >= 0, np.repeat(np.arange(len(sizes)), sizes)[at >= 0]
            n = np.bincount(text, minlength=len(sizes)) + 1
            base = np.bincount(text, prices[at[known]], len(sizes)) + prices[end]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), pa.array(n - (total == 0)), pa.array(base),
                                              pa.array(learned.read(spelled(batch.column(1)))[0])], names=["doc_id", *columns])

    def rare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = pa.array(often.value[0], pa.string())
        for batch in batches:
            split, sizes = split_words(batch.column(1))
            left = pc.invert(pc.is_in(split, listed))
            text = np.repeat(np.arange(len(sizes)), sizes)[left.to_numpy(zero_copy_only=False)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text)), split.filter(left)], names=["doc_id", "word"])

    columns = ["n_tokens", "n_known", "base_score", "score"]
    doc_id = docs.schema["doc_id"]
    scored = texts.mapInArrow(score, StructType([doc_id, *[StructField(c, LongType()) for c in columns[:2]],
                                                 *[StructField(c, DoubleType()) for c in columns[2:]]]))
    seldom = (texts.mapInArrow(rare, StructType([doc_id, StructField("word", StringType())])).join(counts, "word", "left")
              .groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_tokens"), F.count("n").alias("n_known"),
                                     F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1) + F.lit(unseen)).alias("base_score"),
                                     F.lit(0.0).alias("score")))
    summed = scored.unionByName(seldom).groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in columns])
    return summed.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
                         F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def bits_per_byte(score: Column, text: Column) -> Column:
    """Total bits of a scored text per UTF-8 byte; null for an empty text."""
    return F.nullif(-score * float(np.log2(10)), F.lit(0.0)) / F.nullif(F.octet_length(text), F.lit(0))
