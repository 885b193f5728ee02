"""Conversation operators on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import random
from collections import defaultdict

from examstat.llm import turn_repair
from examstat.llm.prefix_trie import prefix_trie
from examstat.llm.turn_repair import repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string"


def test_trie_of_deep_conversations(spark):
    """Pieces of two turns, so that depths of up to 21 turns need several cuts."""
    rnd = random.Random(5)
    convs = {c: [("u", rnd.choice(["a", "bcd"])) if d > 9 else ("u", "same" * (c % 2)) for d in range(rnd.choice([3, 12, 21]))]
             for c in range(40)}
    rows = [(c, d, *turn) for c, turns in convs.items() for d, turn in enumerate(turns)]
    members = defaultdict(set)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
    saved, leaves = defaultdict(int), defaultdict(int)
    parents = {node[:-1] for node in members if node}
    for node, inside in members.items():
        for d in range(len(node) + 1):
            saved[node[:d]] += (len(inside) - 1) * len(node[-1][1]) if node else 0
            leaves[node[:d]] += node not in parents
    expected = {(min(inside), len(node)): (len(inside), leaves[node], saved[node]) for node, inside in members.items()}
    for piece in (2, 32):
        found = prefix_trie(spark.createDataFrame(rows, SCHEMA), piece=piece).collect()
        assert len(found) == len(members)
        assert {(r.conv_id, r.depth): (r.n_convs, r.n_leaves, r.saved_tokens) for r in found} == expected


def test_trie_of_odd_rows(spark):
    rows = [(1, None, None, None), (1, None, None, None), (2, 5, "", ""), (None, 1, "u", "x"), (3, 1, "u", "x")]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "7 AS n1", "8 AS place")
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.ends_sha256) for r in
             prefix_trie(turns, spark.createDataFrame([(0,), (4,), (4,), (None,)], "conv_id long")).collect()}
    end = {ids: hashlib.sha256(ids.encode()).hexdigest() for ids in ("", "0,4", "1", "2", "3")}
    # Null and empty turns are equal; the repeated row is a second turn.
    assert found == {(0, 0): (None, 5, 2, end["0,4"]), (1, 1): (0, 2, 1, end["2"]), (1, 2): (1, 1, 0, end["1"]),
                     (3, 1): (0, 1, 0, end["3"])}
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def repairs(initials: str) -> str:
    """The cheapest edits of sound turns with these role initials, over all edits of limited length."""
    best = None
    for extra in range(len(initials) + 3):
        for edits in itertools.product("DIKR", repeat=len(initials) + extra):
            if edits.count("I") != extra:
                continue
            state, cost, left = "", 0, iter(initials)
            for edit in edits:
                role = None if edit == "I" else next(left)
                cost += {"D": 3, "I": 2, "K": 0, "R": 2}[edit]
                if edit != "D":
                    state += role if edit == "K" else "a" if state[-1:] == "u" else "u"
            pairs = state[1:] if state[:1] == "s" else state
            if (state == "" or pairs and pairs == "ua" * (len(pairs) // 2)) and (best is None or (cost, edits) < best):
                best = cost, edits
    return "".join(best[1])


def test_repair_is_the_cheapest(spark):
    roles = {"u": "user", "a": "assistant", "s": "system", "x": "xtra"}
    convs = ["".join(p) for n in range(1, 4) for p in itertools.product("suax", repeat=n)]
    rows = [(c, turn, roles[r], f"Turn {turn}.") for c, initials in enumerate(convs) for turn, r in enumerate(initials)]
    turns = spark.createDataFrame(rows, SCHEMA)
    found = {r.conv_id: r.audit for r in repair_report(turns, turns).collect()}
    assert found == {c: repairs(initials) for c, initials in enumerate(convs)}


def test_repair_of_odd_rows(spark):
    rows = [(1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 3, "assistant", " \n"), (2, None, None, None),
            (None, 1, "user", "Lost."), (3, 1, "user", "Cut"), (3, 2, "assistant", "Yes. ")]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS cost", "2 AS place")
    ids = spark.createDataFrame([(1,), (2,), (3,), (9,), (9,), (None,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:-1] for r in repair_report(turns, ids).collect()}
    assert found == {1: (2, 1, 1, 0, 1, 8, "KDDI"), 2: (0, 1, 0, 0, 0, 3, "D"),
                     3: (0, 0, 0, 1, 0, 1, "KK"), 9: (0, 0, 0, 0, 0, 0, "")}
    assert repair_report(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], SCHEMA)).collect() == []


def test_repair_of_a_giant_conversation(spark):
    """More turns than an Arrow batch holds, the last without an answer."""
    n = 150_001
    rows = spark.range(n).selectExpr("1L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role",
                                     "concat('Turn ', id, '.') AS text")
    kept = repair_conversations(rows).where("edit <> 'D'").orderBy("n")
    roles = [r.role for r in kept.select("role").collect()]
    assert roles == ["user", "assistant"] * (len(roles) // 2) and len(roles) == n + 1


def test_choices_are_read_back_from_the_first_turn(monkeypatch):
    monkeypatch.setattr(turn_repair, "SPILL_BYTES", 100)
    choices = turn_repair._Choices()
    for k in range(100_000, 0, -1):
        choices.add(k % 251, k % 7)
    assert list(choices) == [(k % 251, k % 7) for k in range(1, 100_001)]
