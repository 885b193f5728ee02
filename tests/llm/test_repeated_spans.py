"""Removal of repeated word sequences against a direct search through all windows.

All texts are made up for these tests.
"""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from examstat.llm import repeated_spans
from examstat.llm.repeated_spans import without_repeated_spans

SPACE = " \t\n\x0b\x0c\r"


def words(text: str | None) -> list[str]:
    for c in SPACE:
        text = (text or "").replace(c, " ")
    return [w for w in text.split(" ") if w]


def expected(texts: dict, window: int) -> dict:
    seen, out = set(), {}
    for doc in sorted(texts, key=lambda d: (d is not None, d)):
        own = words(texts[doc])
        gone = set()
        for i in range(len(own) - window + 1):
            key = tuple(own[i:i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        out[doc] = (" ".join(w for i, w in enumerate(own) if i not in gone), len(own), len(gone))
    return out


def corpus(rnd: random.Random) -> dict:
    """Passages shared by many texts, copies with changed words, repetition inside a text, odd white space."""
    vocabulary = ["a", "A", "b", "Zürich", "word", " ", "x,", "y."]
    passages = [[rnd.choice(vocabulary) for _ in range(rnd.randrange(3, 40))] for _ in range(6)]
    texts = {}
    for doc in range(60):
        own = []
        for _ in range(rnd.randrange(6)):
            own += rnd.choice(passages) if rnd.random() < 0.6 else [rnd.choice(vocabulary) for _ in range(rnd.randrange(12))]
        texts[doc * 7 % 61] = "".join(w + rnd.choice(SPACE) * rnd.randrange(1, 3) for w in own)
    return texts | {None: "a A b a A b " * 5, 100: None, 101: "", 102: " \n", 103: "a " * 50}


@pytest.mark.parametrize(("window", "run"), [(5, 2), (8, 3), (20, 6)])
def test_all_repeated_windows_go(spark, window, run):
    texts = corpus(random.Random(window))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    found = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in without_repeated_spans(docs, window, run).collect()}
    assert found == expected(texts, window)


def test_long_texts_come_in_parts(monkeypatch):
    """A text cut into small parts has the same windows as the whole."""
    rnd = random.Random(1)
    text = " ".join("".join(rnd.choices("abc", k=rnd.randrange(1, 90))) for _ in range(300))
    whole = [tuple(h[i:i + 4].tolist()) for h, _, _ in repeated_spans.parts_of(pa.array([text]), 4) for i in range(len(h) - 3)]
    monkeypatch.setattr(repeated_spans, "PART_BYTES", 64)
    parts = {place + i: tuple(h[i:i + 4].tolist()) for h, _, place in repeated_spans.parts_of(pa.array([text]), 4)
             for i in range(len(h) - 3)}
    assert [parts[i] for i in range(len(whole))] == whole


def test_sources_and_odd_rows(spark):
    line = "one two three four five six seven eight"
    rows = [(1, f"start {line} end", 5), (2, f"{line} more", 6), (2, f"{line} more", 6), (3, "one two three", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    spans = {tuple(r) for r in repeated_spans.repeated_spans(docs, 4, 2).collect()}
    assert spans == {(2, 0, 8, 1, 1)}
    kept = without_repeated_spans(docs, 4, 2)
    # Equal rows are one document; a column of the same name is replaced.
    assert sorted(map(tuple, kept.collect())) == [(1, f"start {line} end", 10, 0), (2, "more", 9, 8), (2, "more", 9, 8),
                                                  (3, "one two three", 3, 0)]
    assert without_repeated_spans(docs.where("false")).collect() == []
