"""The main text of web pages, found by deducing each site's template.

A page is read as tokens: its elements (by their path of tags and classes) and
the runs of text between them.  Tokens of a host that occur equally often on
each of its pages form an equivalence class.  A class is valid if enough pages
share it, and text belongs to the template if the element that it stands in is
in its class too: notices and adverts that the pages repeat.  What the template leaves
open are its slots; the element that holds most of their text holds the main
text.  Tags and class names such as ``nav`` or ``sidebar`` also mark text that
varies from page to page and is still not main text.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.url_rules import host_of

# Pages that a valid class needs: this many, and this share of the host's.
LEAST_PAGES, MIN_PAGES = 5, 0.5
# Share of a host's text that the main element holds; an article or main element needs less.
MIN_TEXT, MIN_NAMED_TEXT = 0.9, 0.5
# Templates that are sent to every task (a few kB each); more of them are joined by a shuffle of the pages.
MOST_BROADCAST = 10_000
# Elements whose content is never main text.
DROPPED = frozenset("script style noscript template head nav footer aside form button select textarea iframe object svg dialog".split())
_NAMES = (
    r"(?:ads?|advert\w*|sponsor\w*|banner|cookies?|consent|notice|comments?|sidebar|menu|nav\w*|breadcrumbs?|share|social|related|promo\w*"
    r"|newsletter|popup|modal|footer)"
)
# One of the names in a class of an element, unless the class only says that a page has or lacks such a part.
DROPPED_CLASS = re.compile(rf"(?:^|\s)(?!(?:no|not|has|with|without|hide|show)[-_])(?:[^\s_-]+[-_]+)*{_NAMES}(?:[-_]+[^\s_-]+)*(?=\s|$)")
# Elements around a page's main text often carry such names for the whole page: only a name by itself counts.
WRAPPERS, DROPPED_WRAPPER = frozenset(("article", "section")), re.compile(rf"(?:^|\s){_NAMES}(?=\s|$)")
KEPT = frozenset(("html", "body", "main"))
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)


def _is_named_as_dropped(tag: str, names: str) -> bool:
    if not names or tag in KEPT:
        return False
    return bool((DROPPED_WRAPPER if tag in WRAPPERS else DROPPED_CLASS).search(names))


class _Page(HTMLParser):
    """Paths of block elements with their counts, and text blocks with the path of the element they stand in."""

    def __init__(self, html: str | None) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool]] = []  # tag, path, whether dropped
        self.elements: Counter[str] = Counter()
        self.blocks: list[tuple[str, str]] = []
        self.parts: list[str] = []
        self.block_path = ""
        if html:
            self.feed(html)
            self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self.block_path, text))
        self.parts = []

    def _close_to(self, depth: int) -> None:
        if any(tag in BLOCKS for tag, *_ in self.open[depth:]):
            self._end_block()
        del self.open[depth:]

    def _depth_of(self, tags: tuple[str, ...], stops: tuple[str, ...] = ()) -> int | None:
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] in tags:
                return depth
            if self.open[depth][0] in stops:
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag in BLOCKS:
            self._end_block()
            depth = self._depth_of(("p",), ("td", "th", "li", "div", "article", "section", "main"))
            if tag in ("li", "dt", "dd", "tr", "td", "th"):
                peers = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}[tag]
                depth = self._depth_of(peers, ("ul", "ol", "dl", "table"))
            if depth is not None:
                self._close_to(depth)
        if tag in VOID:
            return
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        dropped = tag in DROPPED or _is_named_as_dropped(tag, names.lower())
        parent, inside = (self.open[-1][1], self.open[-1][2]) if self.open else ("", False)
        path = f"{parent}/{tag}" + (f".{re.sub(r'[0-9/]+', '0', names)}" if names else "")
        self.open.append((tag, path, dropped or inside))
        if not (dropped or inside) and tag in BLOCKS:
            self.elements[path] += 1

    def handle_endtag(self, tag: str) -> None:
        depth = self._depth_of((tag,))
        if depth is not None:
            self._close_to(depth)

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][2]:
            return
        if not self.parts:
            self.block_path = next((path for tag, path, _ in reversed(self.open) if tag in BLOCKS), "")
        self.parts.append(data)


def _text_token(path: str, text: str) -> int:
    """A 64-bit hash of a run of text and where it stands."""
    return int.from_bytes(blake2b(f"{path}\n{text}".encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def _token_rows(html: pd.Series) -> pd.Series:
    """Per page: its distinct tokens with their number; elements also with the characters of text in them."""
    out = []
    for value in html:
        page = _Page(value)
        chars: Counter[str] = Counter()
        for path, text in page.blocks:
            steps = path.split("/")
            for depth in range(2, len(steps) + 1):
                chars["/".join(steps[:depth])] += len(text)
        tokens = [{"path": p, "text": None, "times": n, "chars": chars[p]} for p, n in page.elements.items()]
        texts = Counter((path, _text_token(path, text)) for path, text in page.blocks)
        out.append(tokens + [{"path": p, "text": t, "times": n, "chars": 0} for (p, t), n in texts.items()])
    return pd.Series(out, dtype=object)


def deduce_templates(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """One row per host that has a template.

    ``main`` is the path of the element that holds the main text, ``fixed`` has
    the text tokens that belong to the template.  Both are bounded by the size
    of a page, as each of their tokens is on half of the host's pages.
    """
    read = F.pandas_udf(_token_rows, "array<struct<path:string,text:long,times:int,chars:long>>")
    host = host_of(F.col(url)).alias("host")
    sites = pages.groupBy(host).agg(F.count("*").alias("of")).where(F.col("of") >= LEAST_PAGES)
    tokens = (
        pages.select(host, F.xxhash64(url, html).alias("page"), F.explode(read(html)).alias("t"))
        .groupBy("host", "t.path", "t.text")
        .agg(
            F.count("*").alias("pages"),
            F.sum("t.times").alias("times"),
            F.sum("t.chars").alias("chars"),
            # Equal occurrence vectors have equal checksums of (page, times).
            F.bit_xor(F.xxhash64("page", "t.times")).alias("vector"),
        )
        .where(F.col("pages") >= LEAST_PAGES)
    )
    once = F.col("times") == F.col("pages")
    classes = (
        tokens.join(sites, "host")
        .where(F.col("pages") >= MIN_PAGES * F.col("of"))
        .groupBy("host", "vector", "pages", "times")
        .agg(
            F.collect_list(F.when(F.col("text").isNull(), F.struct("path", "chars"))).alias("elements"),
            F.collect_list(F.when(F.col("text").isNotNull(), F.struct("path", "text"))).alias("texts"),
        )
    )
    nested = F.filter("texts", lambda t: F.exists("elements", lambda e: e["path"] == t["path"]))
    templates = classes.groupBy("host").agg(
        F.flatten(F.collect_list(F.when(once, F.col("elements")))).alias("slots"),
        F.flatten(F.collect_list(F.transform(nested, lambda t: t["text"]))).alias("fixed"),
    )

    def rank(slot: Column) -> Column:
        named = slot["path"].rlike(r"/(?:article|main)(?:\.[^/]*)?$")
        enough = slot["chars"] >= F.when(named, MIN_NAMED_TEXT).otherwise(MIN_TEXT) * F.col("most")
        return F.when(enough, F.struct(named.alias("named"), F.size(F.split(slot["path"], "/")).alias("depth"), slot["path"].alias("path")))

    return templates.withColumn("most", F.array_max(F.transform("slots", lambda s: s["chars"]))).select(
        "host", F.array_max(F.transform("slots", rank))["path"].alias("main"), "fixed"
    )


def _slot(blocks: list[tuple[str, str]], main: str | None) -> list[tuple[str, str]]:
    """The blocks in the main element: the host's, else the page's own article or main element, else all."""
    inside = [b for b in blocks if main and f"{b[0]}/".startswith(f"{main}/")]
    if inside:
        return inside
    size = sum(len(text) for _, text in blocks)
    for tag in ("article", "main"):
        inside = [b for b in blocks if re.search(rf"/{tag}(?:[./]|$)", b[0])]
        if inside and sum(len(text) for _, text in inside) >= MIN_NAMED_TEXT * size:
            return inside
    return blocks


def _main_text(html: pd.Series, main: pd.Series, fixed: pd.Series) -> pd.Series:
    out = []
    for value, path, tokens in zip(html, main, fixed):
        blocks = _slot(_Page(value).blocks, path)
        template = frozenset(tokens) if tokens is not None else frozenset()
        varying = [text for at, text in blocks if not template or _text_token(at, text) not in template]
        # Where all pages of a host are copies of each other, nothing tells its template from its text.
        out.append("\n".join(varying or [text for _, text in blocks]))
    return pd.Series(out, dtype=object)


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html", out: str = "text") -> DataFrame:
    """Add column ``out``: the page's main text, one line per block.

    Character references are decoded and white space within a block becomes one
    space.  Null and empty pages have an empty text.  Pages with a null url or
    one without a host count as one site.  Pages of a site with too few pages to
    show a template are judged by their own elements.  Texts of any length are
    read whole.  A column already named ``out`` is replaced; every input row,
    repeated ones too, gives one row.
    """
    templates = deduce_templates(pages, url, html).select(F.col("host").alias("__host"), F.col("main").alias("__main"), F.col("fixed").alias("__fixed")).checkpoint()
    if templates.count() <= MOST_BROADCAST:
        templates = F.broadcast(templates)
    joined = pages.withColumn("__host", host_of(F.col(url))).join(templates, "__host", "left")
    read = F.pandas_udf(_main_text, "string")
    return joined.withColumn(out, read(F.col(html), F.col("__main"), F.col("__fixed"))).drop("__host", "__main", "__fixed")
