"""Main text of web pages, without the parts that a site repeats on its pages.

Every element's subtree has a hash. Subtrees that recur on many pages of one host
are that site's template: Spark counts them per host, and the extraction leaves
them out, inside articles too. Elements that name their own purpose (navigation,
forms, adverts, comments and the like) go as well, also on hosts with few pages.
Articles that hold most of what is left are the main text, and the rest of the page goes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsmith.llm.tables import free_name
from cellsmith.session import stable

#: A subtree is template from so many pages of its host on, and from this share of them. Pages of one text count once.
TEMPLATE_PAGES = 5
TEMPLATE_SHARE = 0.1
#: A subtree with more of its page's text than this is content, however often it recurs.
CONTENT_SHARE = 0.5
#: Articles with at least this share of the text outside navigation stand for their page.
ARTICLE_SHARE = 0.5

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others start a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby"
                   " s samp small span strike strong sub sup time tt u var wbr".split())
NOT_TEXT = frozenset("head script style noscript template svg math iframe object canvas audio video title".split())
CONTROLS = frozenset("nav aside footer form button select textarea dialog menu".split())
#: Words in a class, id or role that name a part beside the main text.
BESIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert(?:s|isement|ising)?|sponsor(?:ed)?|promo|banner|cookies?|consent|gdpr|notice|popup|modal"
    r"|sidebar|widget|menu|nav(?:bar|igation)?|breadcrumbs?|masthead|site-header|footer|comments?|disqus|replies"
    r"|related|share|social|newsletter|subscribe|pagination|toolbar|complementary|contentinfo|search)(?:$|[\s_-])", re.I)
#: A start tag of the first kind ends an open element of the second.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
HOLDERS = frozenset("ul ol dl table article section div body".split())


class Element:
    """An element with its children in order: elements and pieces of text."""

    __slots__ = ("tag", "beside", "children", "hash", "size")

    def __init__(self, tag: str, beside: bool = False):
        self.tag, self.beside, self.children, self.hash, self.size = tag, beside, [], 0, 0


class TreeBuilder(HTMLParser):
    """Builds the element tree; end tags that are missing or extra do no harm."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]
        self.count = Counter()

    def _close(self, tags: set[str], within: frozenset[str]) -> None:
        # Most tags find nothing to close, and must not walk over all that is open to learn it.
        if not any(self.count[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                self.count.subtract(element.tag for element in self.open[depth:])
                del self.open[depth:]
                return
            if self.open[depth].tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._close({"p"}, HOLDERS)
        self._close(CLOSES.get(tag, set()), HOLDERS)
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        hidden = any(name == "hidden" for name, _ in attrs)
        element = Element(tag, hidden or bool(names and BESIDE.search(names)))
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.open.append(element)
            self.count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, frozenset())

    def handle_data(self, data: str) -> None:
        self.open[-1].children.append(data)


def tree(html: str | None) -> Element:
    """The element tree of a page, with a hash for every subtree and the size of its text outside navigation."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    order = [builder.root]
    for element in order:
        order.extend(child for child in element.children if isinstance(child, Element))
    for element in reversed(order):
        parts = [element.tag]
        for child in element.children:
            if isinstance(child, Element):
                parts.append(f"<{child.hash}>")
                element.size += child.size
            elif words := child.split():
                parts.extend(words)
                element.size += sum(map(len, words))
        key = " ".join(parts).encode("utf-8", "replace")
        element.hash = crc32(key) << 31 | crc32(key, 0x5EED) >> 1
        if _removed(element, True):
            element.size = 0
    return builder.root


def _removed(element: Element, in_article: bool) -> bool:
    return (element.tag in NOT_TEXT or element.tag in CONTROLS or (element.tag == "header" and not in_article)
            or (element.beside and element.tag not in ("html", "body", "article", "main")))


def subtree_hashes(html: str | None) -> tuple[list[int], int]:
    """Hashes of the page's block subtrees that could be template, and one of its main text with them."""
    root = tree(html)
    found, rest = set(), [root]
    while rest:
        element = rest.pop()
        if not element.size:
            continue
        if element.tag not in INLINE and element.size <= CONTENT_SHARE * root.size:
            found.add(element.hash)
        rest.extend(child for child in element.children if isinstance(child, Element))
    text = "\n".join(_main_lines(root, frozenset())).encode("utf-8", "replace")
    return sorted(found), crc32(text) << 31 | crc32(text, 0x5EED) >> 1


def _outermost(root: Element, wanted: str, template: frozenset[int]) -> list[Element]:
    """The outermost elements of a kind that aren't part of something removed."""
    found, rest = [], [root]
    while rest:
        element = rest.pop()
        if element.hash in template:
            continue
        if element.tag == wanted and element.size:
            found.append(element)
        elif not _removed(element, False):
            rest.extend(child for child in reversed(element.children) if isinstance(child, Element))
    return found


def _lines(starts: list[Element], template: frozenset[int]) -> list[str]:
    """The text of some elements without removed parts: one line per block.

    Outside articles, whatever the site repeats goes. Inside, it goes from an article's start and end only:
    what recurs between the article's own lines, such as the headings of a recipe, belongs to it.
    """
    # Each block: its text, the article that it is in (0: none), and whether the site repeats it.
    blocks: list[tuple[list[str], int, bool]] = [([], 0, False)]
    rest: list[tuple[Element | str | None, int, bool]] = [(start, 0, False) for start in reversed(starts)]
    articles = 0
    while rest:
        item, article, repeated = rest.pop()
        if item is None:
            blocks.append(([], article, repeated))
        elif isinstance(item, str):
            blocks[-1][0].append(item)
        elif not (_removed(item, article > 0) or (item.hash in template and not article)):
            if item.tag == "br":
                blocks[-1][0].append(" ")
            inside = article
            if not article and item.tag in ("article", "main"):
                articles += 1
                inside = articles
            own = repeated or item.hash in template
            after = [] if item.tag in INLINE else [(None, article, repeated)]
            before = [] if item.tag in INLINE else [(None, inside, own)]
            rest += [*after, *((child, inside, own) for child in reversed(item.children)), *before]
    lines = [(" ".join("".join(block).split()), article, repeated) for block, article, repeated in blocks]
    lines = [line for line in lines if line[0]]
    own_places: dict[int, list[int]] = {}
    for at, (_, article, repeated) in enumerate(lines):
        if not repeated:
            own_places.setdefault(article, []).append(at)
    return [text for at, (text, article, repeated) in enumerate(lines)
            if not repeated or article in own_places and own_places[article][0] < at < own_places[article][-1]]


def _main_lines(root: Element, template: frozenset[int]) -> list[str]:
    """The lines of the articles, else of the main elements, that hold most of the page's text; else all lines."""
    whole = _lines([root], template)
    for wanted in ("article", "main"):
        lines = _lines(_outermost(root, wanted, template), template)
        if lines and sum(map(len, lines)) >= ARTICLE_SHARE * sum(map(len, whole)):
            return lines
    return whole


def main_text(html: str | None, template: frozenset[int] = frozenset()) -> str:
    """The main text: one line per block, white space within a block as one space."""
    return "\n".join(_main_lines(tree(html), template))


def template_subtrees(pages: DataFrame) -> DataFrame:
    """For each page with template subtrees: page_key, page_check and their hashes.

    pages: page_key, page_check, host, html. A host's pages are counted in parts
    that Spark adds up, so a host of any size is no burden to one task. Pages with
    the same main text count once: what only copies of one page share is its content.
    """
    def hashes(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([subtree_hashes(html) for html in batch], columns=["hashes", "content"])

    # Hosts are compared by their hashes, and the parsed pages are stored, as three counts and joins read them.
    listed = stable(pages.select("page_key", "page_check", F.xxhash64("host").alias("host"), F.pandas_udf(
        hashes, "hashes array<long>, content long", F.PandasUDFType.SCALAR_ITER)("html").alias("found")), "subtrees")
    # Every page also counts once under null, which gives the number of its host's pages.
    each = listed.select("page_key", "page_check", "host", F.col("found.content").alias("content"), F.explode(
        F.concat("found.hashes", F.array(F.lit(None).cast("long")))).alias("hash"))
    counts = each.groupBy("host", "hash").agg(F.count_distinct("content").alias("count"))
    hosts = counts.where("hash is null").select("host", F.col("count").alias("host_pages"))
    template = counts.where(F.col("hash").isNotNull() & (F.col("count") >= TEMPLATE_PAGES)).join(hosts, "host").where(
        F.col("count") >= TEMPLATE_SHARE * F.col("host_pages")).select("host", "hash")
    return each.join(template, ["host", "hash"]).groupBy("page_key", "page_check").agg(
        F.collect_set("hash").alias("template"))


def extract(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html and any other columns) with ``text`` and ``n_chars`` added.

    Existing columns of these names are replaced. A null or empty page has an
    empty text; a null url counts as a host of its own. Repeated pages get the
    same text. An empty table gives no rows.
    """
    keep = [c for c in pages.columns if c.lower() not in ("text", "n_chars")]
    key, check = free_name(pages, "page_key"), free_name(pages, "page_check")
    marked = pages.withColumn(key, F.xxhash64("url", "html")).withColumn(check, F.hash("html", "url"))
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[a-zA-Z]+:)?//([^/?#]+)", 1)), F.lit(""))
    template = template_subtrees(marked.select(
        F.col(key).alias("page_key"), F.col(check).alias("page_check"), host.alias("host"), "html"))

    def text(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for html, hashes in batches:
            yield pd.Series([main_text(page, frozenset(() if found is None else found))
                             for page, found in zip(html, hashes, strict=True)])

    found = template.select(F.col("page_key").alias(key), F.col("page_check").alias(check), "template")
    hashes = free_name(marked, "template_hashes")
    joined = marked.join(found.withColumnRenamed("template", hashes), [key, check], "left")
    extracted = joined.withColumn("text", F.pandas_udf(
        text, "string", F.PandasUDFType.SCALAR_ITER).asNondeterministic()("html", hashes))
    return extracted.select(*keep, "text", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's id, address, main text and its length."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet")
    return extract(pages.select("page_id", "url", "html")).select("page_id", "url", "text", "n_chars")
