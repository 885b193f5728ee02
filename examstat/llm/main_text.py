"""Main text of web pages by the style tree of their site.

All pages of a host are merged into one tree of styles.  A branch whose layout
and content are the same on page after page has a low entropy and is part of
the site's frame, not of the article; such branches are cut from every page.
Article and main elements are branches like others, but count as more
important, as do the branches in and around them.  Markup that names its
purpose (navigation, adverts, forms) is cut without asking the tree.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examstat.session import materialize

# Pages of a host that must show a branch before its entropy counts, and the least importance that stays.
MIN_PAGES = 4
MIN_IMPORTANCE = 0.3
# What an article or main element adds to the importance of the branches in and around it.
MAIN_IMPORTANCE = 0.2
# Largest table of branches to cut that is broadcast; beyond it the pages are joined by host.
MAX_BROADCAST_ROWS = 1_000_000

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table
    tbody tfoot thead tr ul""".split())
# Elements that may be a branch of the site's frame.
BRANCHES = BLOCKS - {"html", "body"}
# Elements that never hold main text.
ASIDE = frozenset("""aside audio button canvas dialog fieldset footer form head iframe menu nav noscript object
    script select style svg template textarea title video""".split())
# Words in class, id or role that name a purpose other than the article.
ASIDE_NAMES = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary
    contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices pagination
    popup promo promoted related respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar
    widget""".split())
# Which open elements a start tag ends, and where the search for them stops.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
          "option": ({"option"}, {"select"}), "body": ({"head"}, set())}
SPACES = re.compile(r"[\x20\x09-\x0D]+")


class _Element:
    __slots__ = ("tag", "path", "cut", "main", "holds_main", "layout", "content")

    def __init__(self, tag: str, path: str, cut: bool, main: bool):
        self.tag, self.path, self.cut, self.main = tag, path, cut, main
        self.holds_main = main
        self.layout: list[str] = []
        self.content: list[str] = []


class _Page(HTMLParser):
    """Reads a page into ``blocks`` of text and ``branches``.

    A branch is an element below the body: its path of tags and names, its
    layout (tags of its children, repeats once), its text, and whether it is,
    holds or lies in an article or main element.
    """

    def __init__(self, cut_paths: frozenset[str] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.cut_paths = cut_paths
        self.stack = [_Element("", "", False, False)]
        self.blocks: list[str] = []
        self.branches: list[tuple[str, str, str, bool]] = []
        self.text: list[str] = []

    def _end_block(self) -> None:
        if self.text:
            text = SPACES.sub(" ", "".join(self.text)).strip(" ")
            if text:
                self.blocks.append(text)
                self.stack[-1].content.append(text)
            self.text = []

    def _pop(self) -> None:
        done = self.stack.pop()
        above = self.stack[-1]
        if done.cut:
            return
        above.holds_main |= done.holds_main
        content = " ".join(done.content)
        if done.tag in BRANCHES:
            self.branches.append((done.path, " ".join(dict.fromkeys(done.layout)), content, done.holds_main))
        if content:
            above.content.append(content)

    def _close(self, tags: set[str], within: set[str]) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag in tags:
                if any(element.tag in BLOCKS for element in self.stack[i:]):
                    self._end_block()
                while len(self.stack) > i:
                    self._pop()
                return
            if self.stack[i].tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.text.append(" ")
            return
        if tag in BLOCKS:
            self._end_block()
            self._close({"p"}, {"table", "button"})
        elif tag in ("td", "th"):
            self.text.append(" ")
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        above = self.stack[-1]
        above.layout.append(tag)
        if tag in VOID:
            return
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        words = re.findall(r"[a-z]+", names)
        path = f"{above.path}/{tag}" + "".join(f".{w}" for w in words)
        # Inside an article only a whole name counts: "comments", but not "social-history".
        named = names.split() if above.main else words
        main = above.main or tag in ("article", "main") or "articlebody" in words or "main" in words
        cut = (above.cut or tag in ASIDE or (tag == "header" and not above.main) or path in self.cut_paths
               or (tag not in ("html", "body", "main") and not ASIDE_NAMES.isdisjoint(named)))
        self.stack.append(_Element(tag, path, cut, main))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        self._close({tag}, set())

    def handle_data(self, data: str) -> None:
        if not self.stack[-1].cut:
            self.text.append(data)

    def finish(self) -> None:
        self.close()
        self._end_block()
        while len(self.stack) > 1:
            self._pop()


def read_page(html: str | None, cut_paths: frozenset[str] = frozenset()) -> _Page:
    page = _Page(cut_paths)
    page.feed(html or "")
    page.finish()
    return page


def main_text(html: str | None, cut_paths: frozenset[str] = frozenset()) -> str:
    """The blocks that were not cut, two line ends between them.

    Where ``cut_paths`` would take the whole text, the page is a copy of others
    on its site, which say nothing about its parts: then only markup decides.
    """
    blocks = read_page(html, cut_paths).blocks
    if not blocks and cut_paths:
        blocks = read_page(html).blocks
    return "\n\n".join(blocks)


def host(url: str) -> F.Column:
    """The host of a URL in lower case; empty for a null or odd URL."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))


def frame_branches(pages: DataFrame, min_pages: int = MIN_PAGES, least: float = MIN_IMPORTANCE) -> DataFrame:
    """``host`` and ``path`` of the branches that belong to a site's frame.

    A branch's importance is the mean entropy of its layouts and its contents
    over the pages that show it, each from 0 (always the same) to 1 (never),
    and ``MAIN_IMPORTANCE`` more if most of them have it in or around an
    article or main element.
    Pages without a host have no site and cut nothing.
    """
    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for site, html in zip(batch["host"], batch["html"]):
                shown: dict[str, tuple[list[str], list[str], list[bool]]] = {}
                for path, layout, content, main in read_page(html).branches:
                    for known, new in zip(shown.setdefault(path, ([], [], [])), (layout, content, main)):
                        known.append(new)
                rows += [(site, path, *(hashlib.md5("\n".join(x).encode("utf-8", "surrogatepass")).digest() for x in both), any(main))
                         for path, (*both, main) in shown.items()]
            yield pd.DataFrame(rows, columns=["host", "path", "layout", "content", "main"])

    seen = (pages.select(host("url").alias("host"), "html").where("host <> '' AND html IS NOT NULL")
            .mapInPandas(read, "host string, path string, layout binary, content binary, main boolean"))
    # One count per form of a branch, then the entropy over its forms.
    kinds = seen.select("host", "path", "main", F.explode(F.array(
        F.struct(F.lit(0).alias("kind"), F.col("layout").alias("form")),
        F.struct(F.lit(1).alias("kind"), F.col("content").alias("form")))).alias("k"))
    forms = kinds.groupBy("host", "path", "k.kind", "k.form").agg(F.count(F.lit(1)).alias("n"), F.count_if("main").alias("in_main"))
    entropy = (F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")) / F.log(F.sum("n"))
    kinds = forms.groupBy("host", "path", "kind").agg(F.sum("n").alias("pages"), F.when(F.sum("n") > 1, entropy).alias("h"),
                                                       (F.sum("in_main") * 2 > F.sum("n")).alias("main"))
    return (kinds.where(F.col("pages") >= min_pages).groupBy("host", "path")
            .agg((F.avg("h") + F.when(F.bool_or("main"), MAIN_IMPORTANCE).otherwise(0.0)).alias("importance"))
            .where(F.col("importance") < least).select("host", "path"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    A null or empty page has an empty text.  Rows that share an id stay
    separate rows.
    """
    frame = materialize(frame_branches(pages).groupBy("host").agg(F.sort_array(F.collect_set("path")).alias("paths")), "site_frames")
    n = frame.agg(F.sum(F.size("paths"))).first()[0] or 0
    frame = F.broadcast(frame) if n <= MAX_BROADCAST_ROWS else frame

    @F.pandas_udf("string")
    def text(html: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, frozenset(p) if p is not None else frozenset()) for h, p in zip(html, paths)], dtype="object")

    return (pages.select("page_id", "url", "html", host("url").alias("host")).join(frame, "host", "left")
            .select("page_id", "url", text("html", "paths").alias("text"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
