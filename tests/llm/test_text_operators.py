"""Operators on documents against plain Python versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from examstat.llm import contamination, language, line_dedup, mixing, quality, sharding, similar_texts
from examstat.llm.components import components
from examstat.llm.shingle_sets import shingle_sets

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts() -> list[str | None]:
    """Invented texts: random words, near copies, repeated lines, odd white space, nulls."""
    rng = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts: list[str | None] = [None, "", " \t ", "one", "One", "two words", "two\twords", "\n\n", "É é É é É é", "a b c d", "x" * 5000]
    for size in (12, 40, 41, 60, 90, 200, 900):
        words = rng.choice(vocabulary, size).tolist()
        texts.append(" ".join(words))
        for edits in (1, 1, 2, 4, 9):
            other = list(words)
            for place in rng.integers(0, size, edits):
                other[place] = str(rng.choice(vocabulary))
            texts.append(" ".join(other))
        texts.append(" ".join(words).upper())
        texts.append("\n".join(" ".join(words[i:i + 10]) for i in range(0, size, 10)))
    texts += ["Shared line of text\nown 1", "  shared LINE of text \nown 2", "short\nshort", "short\n\nShared line of text\nShared line of text"]
    texts += ["la la la la " * 30, "word! " * 60, "$$$ ### " * 60]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    texts = made_up_texts()
    rows = [(i * 3, t, ("en", "fr", None)[i % 3], ("b", "a", None, "c")[i % 4], None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def texts_of(docs):
    return {r["doc_id"]: r["text"] for r in docs.collect()}


def shingles(text, n):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_match_all_pairs(docs, n, percent):
    texts = texts_of(docs)
    sets = {i: shingles(t, n) for i, t in texts.items()}
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            x, y = sorted((top(a), top(b)))
            root[y] = x
    found = by_id(similar_texts.similar_documents(docs, n, percent))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {i: (len(sets[i]), top(i)) for i in sets}
    kept = texts_of(similar_texts.without_near_copies(docs, n, percent))
    assert set(kept) == {i for i in sets if top(i) == i}


def test_company_is_found_in_one_shuffle(spark):
    """Made-up hashes that documents share within a batch or across batches; one is in every document."""
    rng = np.random.default_rng(3)
    rows = [(i, [0, *rng.choice(np.arange(1, 90), i % 7, replace=False).tolist()], int(rng.integers(1, 7))) for i in range(60)]
    rows.append((60, [], 1))
    held = Counter(h for _, prefix, _ in rows for h in prefix)
    expected = {i for i, prefix, needed in rows if sum(held[h] > 1 for h in prefix) >= needed}
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(name)
    spark.conf.set(name, "4")
    try:
        found = similar_texts._with_company(spark.createDataFrame(rows, "doc_id long, prefix array<long>, needed int"))
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.doc_id for r in found.collect()) == sorted(expected) and len(expected) < len(rows) - 1
    finally:
        spark.conf.set(name, usual)
    assert plan.count("hashpartitioning(h#") == 1


def test_near_copies_are_left_out_without_moving_texts(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        kept = similar_texts.without_near_copies(spark.createDataFrame([(1, "a b c d e f"), (2, "A b c d e f"), (3, None)], "doc_id long, text string"))
        assert set(texts_of(kept)) == {1, 3}
        assert "hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(name, usual)


def test_similar_sets_share_more_tiles_than_they_may_leave():
    rng = np.random.default_rng(1)
    for percent in (80, 90):
        lows = similar_texts.size_bands(percent, 1 << 40)
        for _ in range(400):
            size = int(rng.integers(lows[0], 700))
            a = np.unique(rng.integers(0, 2 ** 64, size, dtype=np.uint64))
            gone = int(rng.integers(0, size * (100 - percent) // 100 + 1))
            b = a[gone:]
            extra = max(0, (100 * len(b) - percent * len(a)) // percent)
            b = np.unique(np.concatenate([b, rng.integers(0, 2 ** 64, extra, dtype=np.uint64)]))
            both = len(np.intersect1d(a, b))
            if len(b) and 100 * both >= percent * (len(a) + len(b) - both) and not np.array_equal(a, b):
                (x, leave_x), (y, leave_y) = (similar_texts.tiles_of(s, percent, lows) for s in (a, b))
                shared = np.intersect1d(x, y)
                assert any((shared & 1 == odd).sum() > max(leave_x[odd], leave_y[odd]) for odd in (0, 1))


def test_pairs_left_by_a_refuted_link_are_compared():
    """A walk may reach a document by a link that fails; all pairs across components are then proposed."""
    bits = np.zeros((4, 16), np.uint64)
    sizes = np.full(4, 100)
    assert len(similar_texts.spanning_links(bits, sizes, 90)) == 3
    assert similar_texts.cross_links(bits, sizes, 90, np.array([1, 1, 2, 2])) == [(0, 2), (0, 3), (1, 2), (1, 3)]


def test_shingle_sets_equal_sets_of_word_tuples():
    texts = made_up_texts()
    found = [frozenset(s.tolist()) for s in shingle_sets(pa.array(texts), 3)]
    plain = [frozenset(shingles(t, 3)) for t in texts]
    assert [len(s) for s in found] == [len(s) for s in plain]
    for a, b in itertools.combinations(range(len(texts)), 2):
        assert len(found[a] & found[b]) == len(plain[a] & plain[b])


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (105, 101), (7, 7)]
    roots = {r["id"]: r["root"] for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert roots == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 105: 100}
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_repeated_lines_match_plain_version(docs):
    texts = texts_of(docs)
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    first, held = {}, Counter()
    for i in sorted(texts):
        for k in {key(x) for x in (texts[i] or "").split("\n")}:
            first.setdefault(k, i)
            held[k] += 1
    found = by_id(line_dedup.line_digests(docs))
    assert len(found) == len(texts)
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or held[key(x)] < 2 or first[key(x)] == i]
        digest = hashlib.sha256("\n".join(kept).encode()).hexdigest()
        assert tuple(found[i])[1:] == (len(lines), len(lines) - len(kept), digest)


def test_line_runs_are_merged_by_level(spark):
    runs = line_dedup.LineRuns(spark, fanout=2)
    for i in range(5):
        rows = [(i, 0, 7, 7), (i, 1, i, i)]
        runs.add(spark.createDataFrame(rows, "doc_id long, at int, h1 long, h2 long"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert sorted(map(tuple, runs.owners().collect())) == [(0, 0, 0), (1, 1, 1), (2, 2, 2), (3, 3, 3), (4, 4, 4), (7, 7, 0)]


def test_quality_measures_match_plain_version(docs):
    found = by_id(quality.judge_documents(docs))
    for i, text in texts_of(docs).items():
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        n = Counter(windows)
        covered = {k + d for k, w in enumerate(windows) if n[w] > 1 for d in range(3)}
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        assert tuple(found[i])[1:7] == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed)
        assert not (failed and found[i]["kept"])


def test_ablations_count_single_failures(docs):
    rows = quality.ledger(docs).cache()
    bits = [r["failed"] for r in rows.collect()]
    found = {r["rule"]: (r["failing"], r["only_this"]) for r in quality.ablations(rows, "web-1").collect()}
    for i, rule in enumerate(quality.RULES):
        assert found[rule] == (sum(b >> i & 1 for b in bits), sum(b == 1 << i for b in bits))


def filled(sizes, weights):
    """Targets by sharing the excess again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, target = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * unit > 2 * sizes[s]}
        if not full:
            return target | {s: weight[s] * unit for s in open_}
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


def test_mix_takes_the_targets(docs):
    rows = mixing.words_taken(docs, block_words=16).collect()
    sources = {r["doc_id"]: r["source"] for r in docs.collect()}
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        assert r["taken"] <= 2 * r["size"]
        sizes[sources[r["doc_id"]]] += r["size"]
        taken[sources[r["doc_id"]]] += r["taken"]
        targets[sources[r["doc_id"]]] = r["target"]
    assert len(rows) == len(sources)
    assert targets == pytest.approx(filled(sizes, (3, 1, 2)))
    assert all(abs(taken[s] - t) <= 1 for s, t in targets.items())
    assert sorted(rows) == sorted(mixing.words_taken(docs.repartition(7), block_words=16).collect())


def test_mix_keeps_rows_without_an_id_apart(spark):
    rows = [(None, "a", "one two"), (None, "a", "three"), (7, "a", "four five six"), (7, "b", "seven"), (8, None, None), (8, None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "1 AS row", "2 AS size")
    taken = mixing.words_taken(docs, weights=(1,), share=1.0, most=1.0).collect()
    assert sorted((r["doc_id"] or 0, r["size"], r["taken"]) for r in taken) == [(0, 1, 1), (0, 2, 2), (7, 1, 1), (7, 3, 3), (8, 0, 0), (8, 0, 0)]
    mixed = mixing.mixed_documents(docs, weights=(1,), share=1.0, most=1.0)
    assert mixed.columns == docs.columns
    assert sorted(mixed.collect(), key=str) == sorted(docs.collect(), key=str)


def test_permutation_is_one_to_one(spark):
    for size in (1, 2, 97):
        from pyspark.sql import functions as F
        out = spark.range(size).select(mixing.permuted(F.col("id"), F.lit(size).cast("long"), F.lit(3)).alias("p")).collect()
        assert sorted(r["p"] for r in out) == list(range(size))


def test_shards_grow_into_the_new_one_only(docs, spark):
    many = spark.range(5000).selectExpr("id AS doc_id", "concat('text ', id) AS text").unionByName(
        docs.select((docs.doc_id + 10_000).alias("doc_id"), "text"))
    rows = sharding.document_shards(many).collect()
    assert {r["shard"] for r in rows} == set(range(8))
    assert all(r["grown_shard"] in (r["shard"], 8) for r in rows)
    texts = texts_of(many)
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
    for shard in range(8):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots))) and 450 < len(slots) < 850
    heavy = Counter(r["shard"] for r in sharding.assign_shards(many, "doc_id", [3.0, 1.0]).collect())
    assert 2.5 < heavy[0] / heavy[1] < 3.6


def test_items_are_found_by_containment(spark):
    rng = np.random.default_rng(3)
    word = lambda n: [f"t{i}" for i in rng.integers(0, 3000, n)]
    items = [(i, " ".join(word(int(rng.integers(8, 60))))) for i in range(30)] + [(90, None), (91, "too short"), (92, "")]
    rows = [(0, None), (1, "")]
    for i in range(60):
        part = items[i % 30][1].upper().split()
        for place in rng.integers(0, len(part), i % 3):
            part[place] = "changed"
        rows.append((i + 2, " ".join([*word(int(rng.integers(0, 3000))), *part, *word(50)])))
    found = {(r["doc_id"], r["item_id"]): r["containment"] for r in contamination.find_items(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()}
    grams = lambda t: {tuple(w[i:i + 5]) for w in [(t or "").lower().split()] for i in range(len(w) - 4)}
    expected = {}
    for (d, text), (i, item) in itertools.product(rows, items):
        if grams(item) and len(grams(item) & grams(text)) >= 0.8 * len(grams(item)):
            expected[d, i] = len(grams(item) & grams(text)) / len(grams(item))
    assert len(expected) > 20 and found == pytest.approx(expected)


def test_short_items_are_found_word_for_word(spark):
    items = spark.createDataFrame([(1, "To be or not"), (2, "Paris"), (3, "to be"), (4, " ")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "Whether to BE or not to be is asked"), (2, "to be or maybe not"), (3, "paris"), (4, None), (5, "not Paris, France")],
                                 "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in contamination.find_items(docs, items).collect()}
    assert found == {(1, 1), (1, 3), (2, 3), (3, 2)}
    assert sorted(r["doc_id"] for r in contamination.decontaminated(docs, items).collect()) == [2, 3, 4, 5]


def test_similar_sets_share_enough_of_their_prefixes():
    rng = np.random.default_rng(9)
    for percent in (80, 90):
        for _ in range(3000):
            size = int(rng.integers(1, 300))
            pool = np.sort(rng.choice(10 ** 6, size + 60, replace=False)).astype(np.uint64)
            a, b = (np.delete(pool, rng.choice(len(pool), int(rng.integers(0, 60)), replace=False)) for _ in range(2))
            both = len(np.intersect1d(a, b))
            if 100 * both >= percent * (len(a) + len(b) - both):
                (x, need_x), (y, need_y) = (similar_texts.prefix_of(s, percent) for s in (a, b))
                assert len(np.intersect1d(x, y)) >= max(need_x, need_y)


def test_languages_of_unseen_sentences(spark):
    # Invented training lines in two languages.
    english = ["the house on the hill is old and the wind blows through it", "they went with their mother to the other town"]
    german = ["das Haus auf dem Hügel ist alt und der Wind weht hindurch", "sie gingen mit ihrer Mutter in die andere Stadt"]
    taught = spark.createDataFrame([(t, "en") for t in english] + [(t, "de") for t in german] + [(None, "en"), ("x", None)], "text string, lang string")
    profiles = language.language_profiles(taught)
    assert set(profiles) == {"de", "en"}
    asked = spark.createDataFrame([(0, "The wind on the other hill"), (1, "Der Wind in der Stadt und das Haus"), (2, None), (3, ""), (4, "123 !?")], "doc_id long, text string")
    found = by_id(language.identify(asked, profiles))
    assert [found[i]["lang_pred"] for i in range(5)] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert by_id(language.identify(asked, {}))[0]["lang_pred"] == "und"


@pytest.mark.parametrize("run", [
    similar_texts.similar_documents, similar_texts.without_near_copies, line_dedup.line_digests, quality.judge_documents,
    mixing.words_taken, mixing.mixed_documents, sharding.document_shards, language.document_languages, language.in_known_language])
def test_empty_table(spark, run):
    assert run(spark.createDataFrame([], SCHEMA)).collect() == []


def test_pipeline_steps_keep_the_columns(docs):
    clashing = docs.selectExpr("*", "1 AS _id", "2 AS size", "3 AS block", "4 AS score")
    for step in (language.in_known_language, similar_texts.without_near_copies, mixing.mixed_documents):
        assert step(clashing).columns == clashing.columns
    items = docs.selectExpr("doc_id AS item_id", "text")
    assert contamination.decontaminated(clashing, items).columns == clashing.columns


def test_signatures_bound_the_difference():
    rng = np.random.default_rng(8)
    for sizes in ((400, 400), (400, 700), (3000, 2500)):
        both = rng.integers(0, 2 ** 64, 300, dtype=np.uint64)
        sets = [np.unique(np.concatenate([both, rng.integers(0, 2 ** 64, n - 300, dtype=np.uint64)])) for n in sizes]
        a, b = similar_texts.folded([similar_texts.signature(s) for s in sets])
        differing = int(np.bitwise_count(a ^ b).sum())
        real = len(np.setxor1d(*sets))
        assert 0.3 * real < differing <= real
