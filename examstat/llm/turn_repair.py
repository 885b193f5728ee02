"""Repairing the turns of conversations at the least cost.

A sound conversation is an optional system message followed by pairs of a user
and an assistant message.  Each conversation is read from its last turn to its
first by one task, which keeps what the rest would cost from each of four
states.  That state crosses Arrow batches, so a conversation may be of any
length; the choices made, two bytes a turn, are spilled once they outgrow
memory and then read from the first turn on.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examstat.llm.places import turns_in_order
from examstat.session import materialize

BLANKS = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = 0, 2, 3, 2  # cost of each edit
CUT_SHORT = 1  # cost of a cut-off text that stays
# Bytes of choices held in memory for one conversation.
SPILL_BYTES = 1 << 22

# States by what was last written: nothing, a system, a user or an assistant message.
# Each row has the state after a user, an assistant and a system message, if it may follow.
_NEXT = ({"u": 2, "s": 1}, {"u": 2}, {"a": 3}, {"u": 2})
_INITIALS = "sua?"
_ROLES = {"u": "user", "a": "assistant"}
_EDITS = "DIKR"  # in ASCII order: of equally cheap edits the first is taken
_AT_END = (0, 2 * INSERT, INSERT, 0)
_LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}


def _written(state: int) -> str:
    """The role that an insertion or a new role has in a state."""
    return "a" if state == 2 else "u"


def _step(initial: str, must_go: bool, cut_short: bool, after: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """Cost from each state with one more turn in front, and the first edit of each, two bits a state."""
    options = []
    for state, follow in enumerate(_NEXT):
        edits = {"D": DELETE + after[state]}
        if not must_go:
            stays = CUT_SHORT * cut_short
            edits["R"] = REROLE + stays + after[follow[_written(state)]]
            if initial in follow:
                edits["K"] = KEEP + stays + after[follow[initial]]
        options.append(edits)
    least = [min(edits.values()) for edits in options]
    for state, edits in enumerate(options):  # two insertions in a row never help once a turn was written
        edits["I"] = INSERT + least[_NEXT[state][_written(state)]]
    costs = tuple(min(edits.values()) for edits in options)
    for state in (0, 1):  # before the first pair they may
        edits = options[state]
        edits["I"] = INSERT + costs[2]
    costs = tuple(min(edits.values()) for edits in options)
    chosen = 0
    for state, edits in enumerate(options):
        first = min(e for e, cost in edits.items() if cost == costs[state])
        chosen |= _EDITS.index(first) << 2 * state
    return costs, chosen


class _Choices:
    """Choices of one conversation, written from its last turn and read from its first."""

    def __init__(self) -> None:
        self.file = tempfile.SpooledTemporaryFile(SPILL_BYTES)
        self.recent = bytearray()

    def add(self, chosen: int, turn: int) -> None:
        self.recent += bytes((chosen, turn))
        if len(self.recent) >= 1 << 16:
            self.file.write(self.recent)
            self.recent = bytearray()

    def __iter__(self) -> Iterator[tuple[int, int]]:
        self.file.write(self.recent)
        at = self.file.tell()
        while at:
            size = min(at, 1 << 16)
            at -= size
            self.file.seek(at)
            block = self.file.read(size)
            for k in range(size - 2, -1, -2):
                yield block[k], block[k + 1]
        self.file.close()


def _edits_of(conv: int, choices: _Choices) -> Iterator[tuple]:
    """``conv_id, n, place, edit, role, cost, illegal`` for each edit of a conversation in order."""
    state, n, place, before = 0, 0, 0, ""
    for chosen, turn in choices:
        place += 1
        initial, cut_short = _INITIALS[turn & 3], turn >> 2 & 1
        illegal = int(bool(before) and (before, initial) not in _LEGAL)
        before = initial
        while True:
            edit = _EDITS[chosen >> 2 * state & 3]
            n += 1
            if edit == "D":
                yield conv, n, place, edit, None, DELETE, illegal
                break
            role = initial if edit == "K" else _written(state)
            state = _NEXT[state][role]
            if edit == "I":
                yield conv, n, None, edit, _ROLES[role], INSERT, 0
                continue
            yield (conv, n, place, edit, _ROLES[role] if edit == "R" else None,
                   (REROLE if edit == "R" else KEEP) + CUT_SHORT * cut_short, illegal)
            break
    while state in (1, 2):
        role = _written(state)
        state, n = _NEXT[state][role], n + 1
        yield conv, n, None, "I", _ROLES[role], INSERT, 0


_EDIT_SCHEMA = pa.schema([("conv_id", pa.int64()), ("n", pa.int64()), ("place", pa.int64()), ("edit", pa.string()),
                          ("role", pa.string()), ("cost", pa.int64()), ("illegal", pa.int64())])


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)
            held = []
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)


def _cheapest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of all conversations; the turns (``conv_id, turn``) come from the last to the first."""
    known: dict = {}

    def edits() -> Iterator[tuple]:
        conv, costs, choices = None, _AT_END, None
        for batch in batches:
            for now, turn in zip(*(column.to_pylist() for column in batch.columns)):
                if now != conv:
                    if choices is not None:
                        yield from _edits_of(conv, choices)
                    conv, costs, choices = now, _AT_END, _Choices()
                # Costs count from their least one, so few different steps occur.
                if (turn, costs) not in known:
                    after, chosen = _step(_INITIALS[turn & 3], bool(turn >> 3), bool(turn >> 2 & 1), costs)
                    known[turn, costs] = tuple(c - min(after) for c in after), chosen
                costs, chosen = known[turn, costs]
                choices.add(chosen, turn)
        if choices is not None:
            yield from _edits_of(conv, choices)

    return _batches(edits(), _EDIT_SCHEMA)


def judged_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, place, role, text`` of all turns in order, with the ``fault`` of each.

    ``blank``: nothing but white space; ``duplicate``: role and text occur
    earlier in the conversation; ``truncated``: the last character that is no
    white space is none of ``. ! ?``.  Only a turn's first fault counts.
    """
    rows = materialize(turns_in_order(turns.where(F.col("conv_id").isNotNull())).select(
        F.col("conv_id").cast("long").alias("conv_id"), "place", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), "turn"), "repair_turns")
    keyed = rows.select("*", F.xxhash64("role", "text").alias("k1"),
                        F.xxhash64(F.lit("second"), "role", "text").alias("k2"))
    firsts = keyed.groupBy("conv_id", "k1", "k2").agg(F.min("place").alias("first"))
    trimmed = F.btrim("text", F.lit(BLANKS))
    fault = (F.when(trimmed == "", "blank").when(F.col("first") < F.col("place"), "duplicate")
             .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return keyed.join(firsts, ["conv_id", "k1", "k2"]).select(
        "conv_id", "place", "turn", "role", "text", fault.alias("fault"))


def repair_edits(judged: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation sound, in order.

    One row per edit: ``conv_id, n`` (from 1), ``place`` of the turn (null if
    inserted), ``edit`` (Keep, Rerole, Delete, Insert), the ``role`` given,
    ``cost`` and ``illegal`` (1 if the turn's role may not follow the one
    before it).  Blank and duplicate turns have to go.  Of equally cheap
    repairs the first in the order D, I, K, R is taken.
    """
    initial = F.left("role", F.lit(1))
    turn = (F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
            + F.when(F.col("fault") == "truncated", 4).when(F.col("fault").isNotNull(), 8).otherwise(0))
    return (judged.select("conv_id", "place", turn.cast("int").alias("turn"))
            .repartition("conv_id").sortWithinPartitions("conv_id", F.desc("place")).select("conv_id", "turn")
            .mapInArrow(_cheapest, "conv_id long, n long, place long, edit string, role string, cost long, illegal long"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every edit of the repair (see :func:`repair_edits`) with the ``role`` and ``text`` it leaves.

    Without the rows whose ``edit`` is ``D`` and in the order of ``n`` these
    are the repaired conversations.  ``turns`` has ``conv_id, turn, role,
    text``; null roles and texts count as empty, rows without a ``conv_id`` are
    left out, further columns are ignored.  ``fault`` is that of the turn.
    """
    judged = materialize(judged_turns(turns), "judged_turns")
    edits = repair_edits(judged).withColumnRenamed("role", "given")
    gone = F.col("edit") == "D"
    return edits.join(judged, ["conv_id", "place"], "left").select(
        "conv_id", "n", "edit", F.when(~gone, F.coalesce("given", "role")).alias("role"),
        F.when(~gone, F.coalesce("text", F.lit(""))).alias("text"), "turn", "fault", "cost", "illegal")


_REPORT_SCHEMA = pa.schema([
    ("conv_id", pa.int64()), *((name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")),
    ("audit", pa.string()), ("repaired_sha256", pa.string())])


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation; the edits come sorted by conversation and order."""
    faults = {"blank": 1, "duplicate": 2, "truncated": 3}

    def reports() -> Iterator[tuple]:
        sums, audit, digest, started = None, bytearray(), None, False
        for batch in batches:
            for conv, edit, role, text, fault, cost, illegal in zip(*(c.to_pylist() for c in batch.columns)):
                if sums is None or sums[0] != conv:
                    if sums is not None:
                        yield (*sums, audit.decode(), digest.hexdigest())
                    sums, audit, digest, started = [conv, 0, 0, 0, 0, 0], bytearray(), hashlib.sha256(), False
                if fault:
                    sums[faults[fault]] += 1
                sums[4] += illegal
                sums[5] += cost
                audit += edit.encode()
                if edit != "D":
                    digest.update(f"{chr(10) * started}{role}:{text}".encode())
                    started = True
        if sums is not None:
            yield (*sums, audit.decode(), digest.hexdigest())

    return _batches(reports(), _REPORT_SCHEMA, 1_000)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text for each of ``conversations`` (``conv_id``).

    ``gaps`` counts the turn numbers missing between a conversation's first and
    last one.  A conversation without turns has zeros, an empty ``audit`` and
    the digest of an empty text.
    """
    edits = repair_conversations(turns)
    reports = (edits.repartition("conv_id").sortWithinPartitions("conv_id", "n")
               .select("conv_id", "edit", "role", "text", "fault", "cost", "illegal")
               .mapInArrow(_reports, "conv_id long, blank long, duplicate long, truncated long, illegal long, "
                                     "cost long, audit string, repaired_sha256 string"))
    gaps = (turns.where(F.col("turn").isNotNull()).select("conv_id", "turn").distinct().groupBy("conv_id")
            .agg((F.max("turn") - F.min("turn") + 1 - F.count("*")).cast("long").alias("gaps")))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (conversations.select("conv_id").where(F.col("conv_id").isNotNull()).distinct()
            .join(reports, "conv_id", "left").join(gaps, "conv_id", "left").fillna(0, counts)
            .select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")))
