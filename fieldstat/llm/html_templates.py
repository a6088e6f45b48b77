"""Main text of web pages, by the template that the pages of a host share.

The pages of one host are written by one program. What belongs to its template turns up in the
same way on every page: tokens (opening tags with their path, texts in one place) that occur equally
often on the same pages form an equivalence class. A class that covers many of the host's pages
is part of the template, and classes nest as their tags do. What stands between template
tokens are slots. The narrowest slot with all of the varying, unlinked text holds the articles, or an
article or main element with most of it.

A page is then read whole: all text below that slot, less the parts that are marked as something
else than the article (menus, forms, notices, adverts, comments and so on). Pages whose host has
no template, or that lack its slot, are judged by their own text.

Token counts are combined before they are shuffled, and a class is known by a hash over the pages
that its tokens occur on, so a host may hold any share of the pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstat.llm.common import read_table, write_and_read, write_and_read_thin

SUPPORT = 0.3       # share of a host's pages that a class must cover to belong to the template
WRAPPED = 20        # times as much text as outside makes a marked element the wrapper of the page
PRINTED = 0.8       # share of a host's pages that a text must be on to belong to the template,
FEW_PAGES = 5       # if the host has so many pages
MAIN_SHARE = 0.6    # share of the varying text that an article or main element holds at least to be the main slot

_PIECES = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)"
    r"|<(script|style|textarea|title|iframe)(?=[\s/>])[^>]*(?:(?<=/)>|>.*?(?:</\1(?=[\s/>])[^>]*>|\Z))"
    # A quote only counts after an equals sign; elsewhere it is a slip that ends nothing.
    r"|<(/?)([a-zA-Z][\w:-]*)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^<>])*+)>|<[/!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role|itemprop|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_HIDDEN = re.compile(r"\bhidden\b(?!\s*=\s*[\"']?(?:false|until))|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)

# Elements whose content is no text of the page, if they are closed.
EMBEDDED = frozenset("noscript template svg math select button object audio video canvas".split())
_EMBEDDED = re.compile(rf"<(?:{'|'.join(sorted(EMBEDDED))})[\s/>]", re.I)

# Elements that hold others; all else is either a block of text or part of one.
CONTAINERS = frozenset("html body div section article main nav header footer aside form ul ol dl table details dialog "
                       "figure blockquote menu fieldset center".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption figcaption pre address hr br summary "
                                "legend head tbody thead tfoot option".split())
VOID = frozenset("br hr img input meta link area base col embed source track wbr".split())
# Elements, and words in the names that pages give to elements, that mark other things than an article.
NOT_TEXT = frozenset("nav footer aside form head dialog menu fieldset".split())
NOT_ARTICLE = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent gdpr "
    "notice notices alert popup modal overlay newsletter subscribe subscription signup login comment comments disqus reply "
    "replies respond reactions sidebar aside widget widgets menu nav navbar navigation breadcrumb breadcrumbs pagination "
    "pager footer masthead topbar toolbar share sharing social related recommended recommendations search skip toc "
    "copyright legal disclaimer tracking hidden contentinfo complementary".split())


@dataclass
class Node:
    """An element that holds others, by its path of tags and names."""
    path: str
    tag: str
    aside: bool             # marked as something else than article text, or below such an element
    above: Node | None = None
    titled: bool = False    # an article or main element, or one with a first-level heading
    seen: Counter = field(default_factory=Counter)


@dataclass
class Block:
    node: Node
    text: str
    linked: int             # characters inside links


def _is_aside(tag: str, attributes: str, above: Node | None) -> bool:
    if tag in NOT_TEXT or attributes and _HIDDEN.search(attributes):
        return True
    if tag == "header":     # the head of the page, unless it is that of an article
        return not (above and re.search(r"/(article|main)\b", above.path))
    if tag in ("html", "body", "article", "main"):
        return False
    return not NOT_ARTICLE.isdisjoint(_name_words(attributes))


def _name_words(attributes: str) -> list[str]:
    """Words of an element's names, without those that say what it has beside it, as in has-sidebar."""
    names = re.sub(r"(?<=[a-z])(?=[A-Z])", " ", " ".join(map("".join, _NAMES.findall(attributes)))).lower()
    return re.findall(r"[a-z]+", re.sub(r"\b(?:has|have|no|with|without)[^a-z]+[a-z]+", " ", names.replace("_", "-")))


def _may_wrap(tag: str, attributes: str) -> bool:
    """Whether an element that is marked as aside can hold the whole page all the same."""
    return tag not in NOT_TEXT - {"form", "fieldset"} and tag != "header" and (
        tag in NOT_TEXT or not NOT_ARTICLE.issuperset(_name_words(attributes)) or bool(_HIDDEN.search(attributes)))


def _settle(blocks: list[Block], nodes: list[Node], wrappers: set[int]) -> None:
    """Pass the marks of elements down to all below them, but lift that of a wrapper of the article.

    ``wrappers`` has the ids of marked elements that may be one. Such an element is a wrapper if next to nothing
    is left outside it, or if it has most of the text and the only title.
    """
    marked = {id(n) for n in nodes if n.aside}
    while marked:
        outer: dict[int, Node | None] = {}      # the outermost marked element that holds each one
        for n in nodes:
            outer[id(n)] = outer.get(id(n.above)) or (n if id(n) in marked else None)
        held: Counter = Counter()
        for b in blocks if wrappers else ():
            held[id(outer.get(id(b.node)))] += max(0, len(b.text) - b.linked)
        free = held.pop(id(None), 0)
        most = max((n for n in nodes if outer[id(n)] is n and id(n) in wrappers), key=lambda n: held[id(n)], default=None)
        if most and (inside := held[id(most)]) > free:
            above, node = set(), most.above
            while node:
                above.add(id(node))
                node = node.above
            full = {id(b.node) for b in blocks if len(b.text) > b.linked}
            titles = [n for n in nodes if n.titled and (id(n) in full or n.tag in ("article", "main"))
                      and id(n) not in above]
            named = any(outer[id(n)] is None and n.tag in ("article", "main") for n in titles)
            only = any(outer[id(n)] is most for n in titles) and all(outer[id(n)] for n in titles)
            if only or inside > WRAPPED * free and not named:
                marked.discard(id(most))
                wrappers.discard(id(most))
                continue
        for n in nodes:
            n.aside = outer[id(n)] is not None
        return
    for n in nodes:
        n.aside = False


def _embedded(html: str) -> dict[int, int]:
    """Where each closed embedded element starts and ends. A start tag without an end tag hides nothing."""
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = {tag: [] for tag in EMBEDDED}
    for piece in _PIECES.finditer(html) if _EMBEDDED.search(html) else ():
        if (tag := (piece[3] or "").lower()) not in EMBEDDED:
            continue
        if not piece[2]:
            if not piece[4].endswith("/"):
                opened[tag].append(piece.start())
        elif opened[tag]:
            ends[opened[tag].pop()] = piece.end()
    return ends


def parse(html: str | None) -> tuple[list[Block], list[Node]]:
    """Text blocks of a page in order, and its elements. Broken and unclosed tags do no harm."""
    html = html or ""
    root = node = Node("", "", False)
    blocks, nodes, parts = [], [], []
    at = linked = skipped = 0
    link = False
    skip = ""                   # a text element that is no article text, until it ends
    embedded = _embedded(html)
    wrappers: set[int] = set()

    def close() -> None:
        nonlocal linked
        if text := " ".join(unescape("".join(parts)).split()):
            blocks.append(Block(node, text, linked))
        parts.clear()
        linked = 0

    for piece in _PIECES.finditer(html):
        if piece.start() < at:      # inside an embedded element
            continue
        if piece.start() > at and not skip:
            parts.append(html[at:piece.start()])
            linked += link * (piece.start() - at)
        at = embedded.get(piece.start(), piece.end())
        if at > piece.end():
            continue
        tag = (piece[3] or "").lower()
        if skip:
            skipped += (tag == skip) * (-1 if piece[2] else 1)
            if skipped <= 0 or tag in CONTAINERS:
                skip = ""
            else:
                continue
        if tag in BLOCKS:
            close()
        if tag == "a":
            link = not piece[2]
        if tag == "h1":
            node.titled = True
        if tag in CONTAINERS:
            if piece[2]:
                end = node
                while end is not root and end.tag != tag:
                    end = end.above
                node = end.above if end is not root else node
            else:
                names = "".join("." + "".join(n) for n in _NAMES.findall(piece[4]))
                node = Node(f"{node.path}/{tag}{names}", tag, _is_aside(tag, piece[4], node), node,
                            tag in ("article", "main"))
                nodes.append(node)
                if node.aside and _may_wrap(tag, piece[4]):
                    wrappers.add(id(node))
        elif tag and not piece[2] and tag not in VOID and piece[4] and _is_aside(tag, piece[4], None):
            skip, skipped = tag, 1
    if not skip:
        parts.append(html[at:])
    close()
    _settle(blocks, nodes, wrappers)
    return blocks, nodes


def _inside(block: Block, path: str) -> bool:
    return (block.node.path + "/").startswith(path + "/")


def _own_slot(blocks: list[Block]) -> str:
    """The main slot of a page judged alone: an article or main element, else the smallest with all free text."""
    held = Counter()
    for b in blocks:
        node = b.node
        while node and not b.node.aside:
            held[node.path, node.tag] += max(0, len(b.text) - b.linked)
            node = node.above
    named = [(n, p) for (p, tag), n in held.items() if tag in ("article", "main") and n]
    if named:
        # An article inside main is the narrower one; of several side by side all count.
        most = max(named)[0]
        return max((p for n, p in named if n >= MAIN_SHARE * most), key=len)
    total = max(held.values(), default=0)
    return max((p for (p, _), n in held.items() if n == total), key=len, default="")


TAG = 0     # stands for the text of a token that is a tag


def token_of(path: str, text: str) -> int:
    """What a text in one place of a template is known by."""
    return xxhash.xxh64_intdigest(f"{path}\0{text}") - (1 << 63)


def main_text(html: str | None, slot: str | None, printed: Collection[int] = ()) -> str:
    """The article's blocks, one per line.

    ``slot`` is the path that the host's template gives. ``printed`` are the texts that the template itself has there; they are
    left out, unless the page would lose most of its blocks with them: then it is one of many copies of an article.
    """
    blocks, nodes = parse(html)
    if not slot or all(n.path != slot for n in nodes):
        slot = _own_slot(blocks)
    article = [b for b in blocks if not b.node.aside and _inside(b, slot)]
    own = [b for b in article if token_of(b.node.path, b.text) not in printed] if len(printed) else article
    return "\n".join(b.text for b in (own if 2 * len(own) > len(article) else article))


def page_tokens(html: str | None) -> Iterator[tuple[str, str | None, int, int]]:
    """(path, text, count, free characters) of the tokens of a page.

    Tags have no text; their free characters are those below them that are neither linked nor marked as aside.
    """
    blocks, nodes = parse(html)
    free: Counter = Counter()
    for b in blocks:
        node = b.node
        while node and not b.node.aside:
            free[node.path] += max(0, len(b.text) - b.linked)
            node = node.above
    for path, n in Counter(n.path for n in nodes).items():
        yield path, None, n, free[path]
    own: Counter = Counter()
    for b in blocks:
        own[b.node.path, b.text] += 0 if b.node.aside else max(0, len(b.text) - b.linked)
    for (path, text), n in Counter((b.node.path, b.text) for b in blocks).items():
        yield path, text, n, own[path, text]


def host_of(url: str) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^/]*//([^/?#:]*)", 1))


def templates(pages: DataFrame) -> DataFrame:
    """(host, slot, printed) of the hosts of ``pages`` (host, html): the path of the template's main slot, and its own texts.

    Hosts whose pages share nothing, or have no free text, are left out.
    """
    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, html in zip(batch["host"], batch["html"], strict=True):
                page = xxhash.xxh64_hexdigest(html or "")
                rows += [(host, path, TAG if text is None else token_of(path, text), n, free,
                          xxhash.xxh64_intdigest(f"{n}:{page}") - (1 << 63)) for path, text, n, free in page_tokens(html)]
            yield pd.DataFrame(rows, columns=["host", "path", "text", "n", "free", "page"])

    found = pages.select("host", "html").mapInPandas(
        tokens, "host string, path string, text long, n long, free long, page long")
    counted = write_and_read_thin(found.groupBy("host", "path", "text").agg(
        F.count(F.lit(1)).alias("pages"), F.max("n").alias("most"), F.sum("free").alias("free"),
        F.sum(F.col("page").cast("decimal(38,0)")).alias("vector")), "tokens")
    sizes = pages.groupBy("host").agg(F.count(F.lit(1)).alias("all"))
    # Tokens with the same occurrence vector are one class; the frequent classes are the template.
    classes = counted.groupBy("host", "vector", "pages").agg(F.count(F.lit(1)).alias("tokens"), F.collect_set(
        F.when((F.col("text") == TAG) & (F.col("most") == 1), F.struct("path", "free"))).alias("tags"))
    frequent = classes.join(sizes, "host").where(F.col("pages") >= SUPPORT * F.col("all"))
    # Text that the template itself prints does not count as varying.
    repeated = counted.join(sizes, "host").where((F.col("text") != TAG) & (F.col("pages") > 1)
                                                 & (F.col("pages") >= SUPPORT * F.col("all")))
    printed = repeated.groupBy("host", F.col("path").alias("inner")).agg(F.sum("free").alias("printed"))
    tags = frequent.select("host", F.explode("tags").alias("tag")).select("host", "tag.path", "tag.free")
    below = tags.select("host", "path").join(printed, "host").where(
        F.startswith(F.concat("inner", F.lit("/")), F.concat("path", F.lit("/"))))
    fixed = below.groupBy("host", "path").agg(F.sum("printed").alias("printed"))
    slots = tags.join(fixed, ["host", "path"], "left").withColumn(
        "varying", F.col("free") - F.coalesce("printed", F.lit(0))).where("varying > 0")
    named = F.regexp_like("path", F.lit(r"/(article|main)(\.[^/]*)?$")).cast("int")
    widest = slots.groupBy("host").agg(F.max("varying").alias("widest"))
    # Without a name, a slot is the right one only if no varying text stays outside it.
    least = F.when(named == 1, MAIN_SHARE).otherwise(1.0) * F.col("widest")
    best = slots.join(widest, "host").where(F.col("varying") >= least).groupBy("host").agg(
        F.max_by("path", F.struct(named, F.length("path"), "path")).alias("slot"))
    # No more texts than one page can have, as each stands on most pages.
    fixed_texts = repeated.where((F.col("pages") >= PRINTED * F.col("all")) & (F.col("all") >= FEW_PAGES) & (F.col("free") > 0)) \
        .groupBy("host").agg(F.collect_set("text").alias("printed"))
    return best.join(fixed_texts, "host", "left")


def extract(pages: DataFrame) -> DataFrame:
    """Add ``main_text`` to every row of ``pages`` (url, html, and others, which stay), in place of a column of that name.

    A null or empty page has an empty text. Pages without a readable url share one host. Pages of any length are read whole.
    """
    found = write_and_read(templates(pages.select(host_of("url").alias("host"), "html")), "templates")
    name = "template"
    while name in pages.columns:
        name += "_"
    found = found.select(F.struct(*found.columns).alias(name))

    @F.pandas_udf("string")
    def text(html: pd.Series, slot: pd.Series, printed: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, s, () if p is None else set(p))
                          for h, s, p in zip(html, slot, printed, strict=True)], dtype=object)

    return pages.join(found, host_of("url") == F.col(name)["host"], "left").withColumn(
        "main_text", text("html", F.col(name)["slot"], F.col(name)["printed"])).drop(name)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    found = extract(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("main_text").alias("text"),
                        F.length("main_text").cast("long").alias("n_chars"))
