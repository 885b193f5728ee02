"""Main text, archives and language-model scores on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from examstat.llm import bit_mixing, main_text, warc

PAGE = ('<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body><nav><ul><li><a href="/">Home</a></ul></nav>'
        '<div class="site-banner">{banner}</div>{body}<footer>&copy; me</footer>')


def test_article_of_a_page():
    page = PAGE.format(banner="x", body='<article><h1>Head &amp; more</h1><p>One<br>t<i>w</i>o <b>three<p>Four\n  five<!-- no -->'
                                        '<form>Name</form><aside>See also</aside></p><section id="comments"><p>First!</p></section></article>')
    assert main_text.main_text(page) == "Head & more\n\nOne two three\n\nFour five"
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<nav>x</nav>") == ""
    assert main_text.main_text("plain &lt;b&gt;") == "plain <b>"
    assert main_text.main_text("<ul><li>a<li>b</ul><table><tr><td>1<td>2</table>") == "a\n\nb\n\n1 2"
    assert main_text.main_text('<p class="ad">buy<p>text') == "text"
    # Compound names say nothing inside an article.
    assert main_text.main_text('<article><section class="social-history">Past</section><p id="search-for-gold">Gold<p class="big ad">Buy</article>') == "Past\n\nGold"


def test_frame_of_a_site_is_cut(spark):
    """Pages without an article element: what is the same on all of them goes, unless the site is too small to tell."""
    pages = [(i, "https://Site.example/%d" % i, PAGE.format(banner="", body=f'<div class="top">Welcome to the site</div><div class="t"><p>Text {i}</p><p>More {i * 7}</p></div>')) for i in range(6)]
    pages += [(10, "https://other.example/", pages[0][2]), (11, None, None), (12, "odd", "")]
    rows = {r["page_id"]: r for r in main_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert rows[3]["text"] == "Text 3\n\nMore 21" and rows[3]["n_chars"] == 15
    assert rows[10]["text"] == "Welcome to the site\n\nText 0\n\nMore 0"
    assert rows[11]["text"] == rows[12]["text"] == ""
    assert len(rows) == 9


def test_articles_are_branches_too(spark):
    """Boilerplate inside articles goes, text beside teaser articles stays, and copies of one page keep their text."""
    pages = [(i, f"https://a.example/{i}", f'<body><article><h1>Title {i}</h1><div class="x">Made by us</div><p>Text {i}</p></article>') for i in range(6)]
    pages += [(10 + i, f"https://b.example/{i}", f'<body><main><div class="t"><p>Text {i}</p></div><article class="card"><p>Look here</p></article></main>') for i in range(6)]
    pages += [(20 + i, f"https://c.example/{i}", "<body><article><p>Always this</p></article>") for i in range(6)]
    rows = {r["page_id"]: r["text"] for r in main_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert rows[3] == "Title 3\n\nText 3"
    assert rows[13] == "Text 3"
    assert rows[23] == "Always this"


def test_archives_give_back_every_payload(spark, tmp_path):
    rng = np.random.default_rng(2)
    odd = [None, "", "WARC/1.1\r\nWARC-Type: response\r\n\r\n", "a\r\n\r\nb\r\n", "\n", "é" * 100, "x\n" * 60, "same", "same", "same", ""]
    odd += ["".join(rng.choice(list("ab\r\né€😀"), int(n))) for n in rng.integers(0, 300, 60)]
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://h/{i}\r\nX: y", t) for i, t in enumerate(odd)], "page_id long, url string, html string")
    path = str(tmp_path / "archives")
    warc.write_archives(warc.with_record_types(pages.repartition(3)), path, chunk_chars=64)
    chunks = warc.read_archives(spark, path).collect()
    payloads = [t or "" for t in odd]
    last = {t: i for i, t in enumerate(payloads)}
    whole = {}
    for c in sorted(chunks, key=lambda c: (c["page_id"], c["chunk"])):
        whole[c["page_id"]] = whole.get(c["page_id"], "") + c["data"]
        assert len(c["data"]) <= 64
    for c in chunks:
        if c["payload_digest"] is None:
            continue
        i = c["page_id"]
        data = payloads[i].encode()
        first = last[payloads[i]] == i
        assert (c["payload_bytes"], c["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (c["record_type"], c["refers_to"]) == (("response", None) if first else ("revisit", last[payloads[i]]))
        assert whole[i] == (payloads[i] if first else "")
    assert sorted(c["page_id"] for c in chunks if c["payload_digest"]) == list(range(len(odd)))


def test_damaged_payload_is_noticed():
    record = ("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nWARC-Payload-Digest: sha1:AAAA\r\n"
              "WARC-Payload-Length: 2\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n")
    with pytest.raises(ValueError, match="digest"):
        list(warc.parse_records(record.split("\n")))


def invented(n: int, seed: int) -> list[str]:
    """Texts of made-up words from a few syllables, so that unseen words look like seen ones."""
    rng = np.random.default_rng(seed)
    parts = ["ka", "lo", "mir", "ten", "su", "ra"]
    common = ["".join(rng.choice(parts, 2)) for _ in range(8)]
    word = lambda: str(rng.choice(common)) if rng.random() < 0.5 else "".join(rng.choice(parts, int(rng.integers(2, 5))))
    return [" ".join(word() for _ in range(int(rng.integers(5, 60)))) for _ in range(n)]


def test_scores(spark):
    texts = [*invented(300, 1), None, "", "KALO kalo", "\U0001F600 " + "z" * 3000]
    # Every third text is in another invented language.
    texts = [t.replace("a", "u").replace("o", "e") if t and i % 3 == 0 else t for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, ("x", "y", "y")[i % 3]) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    rows = {r["doc_id"]: r for r in bit_mixing.score_documents(docs).collect()}
    held = {i: __import__("zlib").crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))}
    tokens = {i: [*(t or "").translate({c: c + 32 for c in range(65, 91)}).split(), None] for i, t in enumerate(texts)}
    counts = Counter(w for i, ws in tokens.items() if not held[i] for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    for i, ws in tokens.items():
        r = rows[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held[i], len(ws), sum(w in counts for w in ws), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in ws))
        assert r["score"] < 0 and math.isfinite(r["score"])
    unseen = [i for i in held if held[i]]
    assert sum(rows[i]["score"] for i in unseen) > sum(rows[i]["base_score"] for i in unseen)


def small_mixer(texts: list[str]) -> bit_mixing.Mixer:
    tables = np.zeros((bit_mixing.CONTEXTS, 1 << 12, 2), np.uint32)
    bit_mixing.count_bits(tables, pa.array(texts))
    mixer = bit_mixing.Mixer(np.stack([bit_mixing.stored_odds(t) for t in tables], axis=1))
    return mixer.started(mixer.read(pa.array(texts), taught=True)[1])


def test_frequent_bytes_take_one_digit():
    """The code tells all bytes apart and spells ordinary text in few steps."""
    text = b"the rain that falls on the hills runs to the sea " * 20
    lengths, digits = bit_mixing.digit_code(np.bincount(np.frombuffer(text, np.uint8), minlength=256))
    spelled = [tuple(row[:n]) for row, n in zip(digits.tolist(), lengths)]
    assert len(set(spelled)) == 256 and sum(16.0 ** -n for n in lengths) == 1
    assert not any(a != b and b[:len(a)] == a for a in spelled for b in spelled)
    assert sum(lengths[b] for b in text) < 1.2 * len(text)


def test_words_of_arrow_texts():
    """Only the six ASCII white-space characters part words, and only A to Z change case."""
    texts = [" A  b\n\x0b\x0cC\r\t", "", " \n ", None, "\u00c0B\u00a0x\x1cy\x85z\u2003Q w", "one"]
    found, sizes = bit_mixing.split_words(pa.array(texts))
    assert found.to_pylist() == ["a", "b", "c", "\u00c0b\u00a0x\x1cy\x85z\u2003q", "w", "one"]
    assert sizes.tolist() == [3, 0, 0, 0, 2, 1]
    assert bit_mixing.spelled(pa.array(texts)).to_pylist()[:4] == ["a b c\n", "\n", "\n", "\n"]


def test_spelling_probabilities_add_up():
    """Over all bytes that can follow, the model's probabilities sum to one."""
    mixer = small_mixer(["abc", "abd", "b"] * 50)
    for before in (b"", b"ab", b"b a"):
        scores, _ = mixer.read(pa.array([before, *[before + bytes([b]) for b in range(256)]]))
        assert (10 ** (scores[1:] - scores[0])).sum() == pytest.approx(1, abs=1e-4)


def test_mixer_learns_while_it_reads():
    mixer = small_mixer(["abc", "abd", "b"] * 50)
    text = pa.array(["abd" * 300])
    assert mixer.read(text)[0][0] > mixer.read(text, rate=0)[0][0]
    both, _ = mixer.read(pa.array(["abc b", "", "abd" * 300]))
    assert both[2] == pytest.approx(mixer.read(text)[0][0]) and both[1] == 0


def test_word_order_counts(spark):
    """The same words in an order never seen are less likely."""
    texts = ["kalo mirten sura tenka"] * 40
    held = [i for i in range(40, 80) if zlib.crc32(str(i).encode()) % 7 == 2][:2]
    rows = [*enumerate(texts), (held[0], texts[0]), (held[1], "tenka sura mirten kalo")]
    scores = {r["doc_id"]: r for r in bit_mixing.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    known, turned = (scores[i] for i in held)
    assert known["base_score"] == pytest.approx(turned["base_score"])
    assert known["score"] > turned["score"] + 1
