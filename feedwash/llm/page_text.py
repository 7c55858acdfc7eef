"""Main text of web pages: markup first, then runs that a host repeats.

A page is read into blocks of text. Blocks inside menus, headers, footers, sidebars,
notices, adverts, forms, comments, scripts and styles are dropped, told by element or
by words in ``class``, ``id`` and ``role``. Blocks inside ``<article>`` or ``<main>`` are
main text, also when another page of the host holds a copy of them.

The markup does not tell what other blocks are. For these, the token streams of all
pages of a host form one suffix array: suffixes are grouped by their first
``min_run`` tokens across the cluster, so no task ever holds a host. Where a group has
suffixes of different pages, these tokens are a run that the host repeats. Repeated
runs are removed and the unique runs between them are kept.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwash.llm.url_rules import url_host
from feedwash.session import scratch_path

SILENT = frozenset("script style template noscript title head svg math iframe object canvas select textarea button".split())
CHROME = frozenset("nav header footer aside form dialog menu".split())
CHROME_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split())
CHROME_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu breadcrumb "
    "breadcrumbs footer header masthead sidebar widget related recommended cookie cookies consent gdpr notice alert popup modal "
    "overlay newsletter subscribe signup login share sharing social comment comments reply replies disqus respond pagination pager".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# Elements that hold running text: their class says how it looks, not that it is furniture.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption table thead tbody tr td th dt dd".split())
MAIN = frozenset(("article", "main"))
SELF_CLOSING = {"p": frozenset("p".split()), "li": frozenset("li".split())}
NAME_PART = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")


def _is_chrome(tag: str, attrs: list[tuple[str, str | None]], in_main: bool) -> bool:
    """Whether an element holds page furniture. An article's own ``<header>`` belongs to the article."""
    if tag in CHROME and not (in_main and tag == "header"):
        return True
    for name, value in attrs:
        if name == "role" and (value or "").lower() in CHROME_ROLES:
            return True
        if name in ("hidden",) or (name == "aria-hidden" and value == "true"):
            return True
        if name in ("class", "id") and tag not in ("html", "body", *MAIN, *(PROSE if in_main else ())):
            for word in (value or "").split():
                parts = [p.lower() for p in NAME_PART.findall(word)]
                if parts and (parts[0] in CHROME_WORDS or parts[-1] in CHROME_WORDS) and not (in_main and "header" in parts):
                    return True
    return False


class _Blocks(HTMLParser):
    """Collects (text, is main text) for each block outside page furniture."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, bool]] = []
        self._open: list[tuple[str, bool, bool]] = []  # tag, dropped, main
        self._text: list[str] = []

    def _state(self) -> tuple[bool, bool]:
        return self._open[-1][1:] if self._open else (False, False)

    def _end_block(self) -> None:
        if self._text:
            text = " ".join("".join(self._text).split())
            if text:
                self.blocks.append((text, self._state()[1]))
            self._text = []

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self._text.append(" ")
        if tag not in INLINE:
            self._end_block()
        if tag in VOID:
            return
        if tag in SELF_CLOSING and any(t == tag for t, _, _ in self._open[-3:]):
            self._close(tag)
        dropped, main = self._state()
        hidden = dropped or tag in SILENT or _is_chrome(tag, attrs, main)
        if hidden and not dropped:
            self._end_block()
        self._open.append((tag, hidden, main or tag in MAIN))

    def handle_startendtag(self, tag, attrs):
        if tag == "br":
            self._text.append(" ")
        elif tag not in INLINE:
            self._end_block()

    def _close(self, tag: str) -> None:
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i][0] == tag:
                del self._open[i:]
                return

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self._end_block()
        self._close(tag)

    def handle_data(self, data):
        if not self._state()[0]:
            self._text.append(data)

    def close(self):
        super().close()
        self._end_block()


def page_blocks(html: str | None) -> list[tuple[str, bool]]:
    """The blocks of a page in order, each with whether the markup calls it main text."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    return parser.blocks


def _suffix_prefixes(blocks: list[str], min_run: int) -> list[int]:
    """For every token of the stream of blocks, a digest of the ``min_run`` tokens from there on.

    Streams end with as many end marks as complete the last suffixes.
    """
    tokens = [*(w for b in blocks for w in b.split()), *[""] * (min_run - 1)]
    return [xxhash.xxh3_64_intdigest(" ".join(tokens[i : i + min_run])) for i in range(len(tokens) - min_run + 1)]


def _signed(values: list[int]) -> list[int]:
    return np.array(values, np.uint64).view(np.int64).tolist()


def unique_runs(blocks: list[str], repeated: set[int], min_run: int) -> list[str]:
    """The blocks without the tokens that repeated runs cover; '' where nothing is left."""
    covered: set[int] = set()
    for at, digest in enumerate(_suffix_prefixes(blocks, min_run)):
        if digest in repeated:
            covered.update(range(at, at + min_run))
    out, at = [], 0
    for block in blocks:
        words = block.split()
        out.append(" ".join(w for i, w in enumerate(words, at) if i not in covered))
        at += len(words)
    return out


def _parsed(html: Column, min_run: int) -> Column:
    kind = pa.struct([("texts", pa.list_(pa.string())), ("main", pa.list_(pa.bool_())), ("suffixes", pa.list_(pa.int64()))])

    @F.arrow_udf("struct<texts:array<string>,main:array<boolean>,suffixes:array<long>>")
    def parse(pages: pa.Array) -> pa.Array:
        out = []
        for page in pages:
            blocks = page_blocks(page.as_py())
            suffixes = _suffix_prefixes([t for t, main in blocks if not main], min_run)
            out.append({"texts": [t for t, _ in blocks], "main": [m for _, m in blocks], "suffixes": _signed(suffixes)})
        return pa.array(out, kind)

    return parse(html)


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", min_run: int = 8) -> DataFrame:
    """Per row of ``pages``: its id, url and main ``text``, one line for each block.

    Character references are decoded, white space inside a block is one space.

    Defined results: NULL or empty pages and pages without main text have empty text;
    pages with a NULL url form a host of their own; pages of a host whose open text is equal
    are one page, whatever their ids and urls, so they do not make each other's text repeated; an empty table gives no rows.
    """
    spark = pages.sparkSession
    folder = scratch_path(spark, "page-blocks")
    read = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), _parsed(F.col(html_col), min_run).alias("read"))
    read.select("id", "url", F.xxhash64(url_host(F.col("url")), "read.suffixes").alias("page"), "read.*").write.parquet(folder)
    blocks = spark.read.parquet(folder)

    open_pages = blocks.where(F.size("suffixes") > 0).withColumn("host", url_host(F.col("url")))
    suffixes = open_pages.select("host", "page", F.explode("suffixes").alias("suffix")).distinct()
    repeats = suffixes.groupBy("host", "suffix").agg(F.min("page").alias("a"), F.max("page").alias("b")).where("a <> b")
    on_page = suffixes.join(repeats, ["host", "suffix"]).groupBy("page").agg(F.collect_set("suffix").alias("repeated"))

    @F.arrow_udf("string")
    def kept(texts: pa.Array, main: pa.Array, repeated: pa.Array) -> pa.Array:
        out = []
        for t, m, r in zip(texts.to_pylist(), main.to_pylist(), repeated.to_pylist(), strict=True):
            runs = set(np.array(r or [], np.int64).view(np.uint64).tolist())
            others = iter(unique_runs([x for x, is_main in zip(t, m, strict=True) if not is_main], runs, min_run))
            out.append("\n".join(x for x in (x if is_main else next(others) for x, is_main in zip(t, m, strict=True)) if x))
        return pa.array(out, pa.string())

    marked = blocks.where(F.size("suffixes") == 0).select("id", "url", F.array_join("texts", "\n").alias("text"))
    checked = open_pages.join(on_page, "page", "left").select("id", "url", kept("texts", "main", "repeated").alias("text"))
    return marked.unionAll(checked).select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text")
