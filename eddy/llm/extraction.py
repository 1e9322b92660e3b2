"""Main text of web pages by deducing the template that the pages of a host share.

An element's place in a page (its chain of parents) and every block of text are
tokens. Tokens of a host that occur equally often on the very same pages form a
class. A block of text belongs to a template if its class holds an element too,
or if it fills its parent element on most pages that have it. So each layout of
a host has a template of its own, however few of the host's pages use it. Of the
slots that remain, the main text is what the innermost element found on most
pages and with nearly all of the text holds.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.reputation import url_host
from eddy.session import materialize
from eddy.sources.tables import read_table

# A token belongs to a template if it is on this share of the pages that could hold it, and on at least so many.
MIN_SHARE, MIN_PAGES = 0.6, 4
# The main element holds at least this share of the text that is not set aside by name.
MAIN_SHARE = 0.8
# A page with a smaller share of text of its own is a near copy of other pages.
MIN_OWN_SHARE = 0.1
# An element with a name to set aside is a wrapper of the whole page if the text beside it is at most this share of its own.
MAX_BESIDE_WRAPPER = 0.05

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code del dfn em font i ins kbd mark nobr q s samp small strike strong sub sup time tt u var".split())
CLOSED_BY_SIBLING = set("p li dt dd tr td th option".split())
ASIDE_TAGS = set("nav footer aside form button select option label noscript iframe object svg canvas template dialog menu audio video head".split())
ASIDE_ROLES = set("navigation banner contentinfo complementary search dialog alert menu menubar form".split())
# Words in class or id names of elements that are not the article.
ASIDE_NAMES = set("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice
    notices alert menu nav navbar navigation breadcrumb breadcrumbs sidebar widget widgets footer masthead topbar comment comments reply replies
    respond disqus share sharing social related recommended recommendations newsletter subscribe subscription signup login popup modal overlay
    search pagination pager""".split())

_tag = re.compile(r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^"'>]++|"[^"]*"|'[^']*')*+)>|<(?P<close2>/?)(?P<name2>[a-z][a-z0-9:-]*)[^>]*>|<[!?/][^>]*>""",
                  re.I | re.S | re.X)
_named = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_name_words = re.compile(r"[a-z]+").findall


@dataclass
class Element:
    tag: str
    token: int
    aside: int | None  # where the outermost element begins that sets this one aside by its name
    article: bool
    chars: int = 0


@dataclass
class Block:
    """A run of text between block-level tags, with the tokens of the elements around it."""

    text: str
    token: int
    parents: tuple[int, ...]
    article: bool


def _open(tag: str, attributes: str, parent: Element, at: int, wrappers: set[int]) -> Element:
    names = {kind.lower(): value.strip("\"'").lower() for kind, value in _named.findall(attributes)} if attributes else {}
    words = {w for kind in ("class", "id") for w in _name_words(names.get(kind, ""))}
    article = parent.article or tag in ("article", "main")
    aside = parent.aside
    if aside is None and at not in wrappers and (
            tag in ASIDE_TAGS or tag == "header" and not article
            or names.get("role") in ASIDE_ROLES or tag not in ("html", "body", "article", "main") and not words.isdisjoint(ASIDE_NAMES)):
        aside = at
    label = f"{tag}.{' '.join(_name_words(names.get('class', '')))}"
    return Element(tag, crc32(label.encode(), parent.token), aside, article)


def parse_page(page: str) -> tuple[list[Block], Counter, Counter]:
    """Blocks of text outside elements set aside by name; how often each element occurs; characters inside each.

    Parts of an article have no characters of their own, so that an article is never cut down to its largest part.
    An element around the main text is not set aside, whatever its name.
    """
    wrappers: set[int] = set()
    while True:
        *parsed, wrapper = _parse(page, wrappers)
        if wrapper is None:
            return tuple(parsed)
        wrappers.add(wrapper)


def _main_wrapper(blocks: list[Block], hidden: Counter, holds: dict[str, set[int]]) -> int | None:
    """The element set aside that holds the main text, if one does.

    That is one around ``main``; without any article outside, the largest one
    around an article; without either, one with paragraphs next to which
    hardly any text is left.
    """
    if not hidden:
        return None
    largest = lambda places: max(places, key=lambda at: (hidden[at], -at), default=None)
    if holds["main"] or any(b.article for b in blocks):
        return largest(holds["main"])
    if holds["article"]:
        return largest(holds["article"])
    wrapper = largest(holds["p"])
    return wrapper if wrapper is not None and sum(len(b.text) for b in blocks) <= MAX_BESIDE_WRAPPER * hidden[wrapper] else None


def _parse(page: str, wrappers: set[int]) -> tuple[list[Block], Counter, Counter, int | None]:
    """A page's parts when the elements that begin at ``wrappers`` are not set aside, and one more such element."""
    stack, blocks, seen, chars = [Element("", 0, None, False)], [], Counter({0: 1}), Counter()
    # Characters inside each element set aside, and those that hold a main element, an article or a paragraph.
    hidden, holds = Counter(), {"main": set(), "article": set(), "p": set()}
    never_page: set[int] = set()  # those whose tag tells that paragraphs in them are not the page's
    pieces: list[str] = []
    at = 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split()) if pieces else ""
        pieces.clear()
        if text:
            blocks.append(Block(text, crc32(text.encode("utf-8", "surrogatepass"), stack[-1].token), tuple(e.token for e in stack), stack[-1].article))
            stack[-1].chars += len(text)

    def close_top() -> None:
        element = stack.pop()
        if not stack[-1].article:
            chars[element.token] += element.chars
        stack[-1].chars += element.chars

    for match in _tag.finditer(page):
        if match.start() > at:
            if stack[-1].aside is None:
                pieces.append(page[at:match.start()])
            else:
                hidden[stack[-1].aside] += match.start() - at
        at = match.end()
        tag = (match["name"] or match["name2"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            continue
        if tag != "span":  # a span can be set aside, but does not end a block
            end_block()
        if tag in VOID:
            continue
        if match["close"] or match["close2"]:
            if any(e.tag == tag for e in stack):
                while stack[-1].tag != tag:
                    close_top()
                close_top()
            continue
        if tag in CLOSED_BY_SIBLING and stack[-1].tag == tag or tag not in CLOSED_BY_SIBLING and tag != "span" and stack[-1].tag == "p":
            close_top()
        stack.append(_open(tag, match["attributes"] or "", stack[-1], match.start(), wrappers))
        place = stack[-1].aside
        if place == match.start() and tag in ASIDE_TAGS and tag != "form":
            never_page.add(place)
        if place is not None and tag in holds and (tag != "p" or place not in never_page):
            holds[tag].add(place)
        seen[stack[-1].token] += 1
    if stack[-1].aside is None:
        pieces.append(page[at:])
    else:
        hidden[stack[-1].aside] += len(page) - at
    end_block()
    while len(stack) > 1:
        close_top()
    chars[0] = stack[0].chars
    return blocks, seen, chars, _main_wrapper(blocks, hidden, holds)


def _page_tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every token of every page: elements with the characters inside them, and blocks of text outside articles."""
    for batch in batches:
        rows = []
        for host, page_key, page in zip(batch["host"], batch["page_key"], batch["html"]):
            blocks, seen, chars = parse_page(page)
            depths = {token: depth for b in blocks for depth, token in enumerate(b.parents)}
            rows += [(host, page_key, token, 0, n, chars[token], depths.get(token, 0), False) for token, n in seen.items()]
            rows += [(host, page_key, token, parent, n, 0, 0, True)
                     for (token, parent), n in Counter((b.token, b.parents[-1]) for b in blocks if not b.article).items()]
        yield pd.DataFrame(rows, columns=["host", "page_key", "token", "parent", "n", "chars", "depth", "is_text"])


def page_templates(pages: DataFrame) -> DataFrame:
    """What the templates of its host say about every page of ``pages`` (``host, html``) that has one.

    Returns ``template_host, page_key`` (hash of the html), ``main`` (token of
    the innermost element that holds the main text, null if none does) and
    ``boilerplate`` (tokens of repeated blocks). The occurrence vector of a
    token is kept as a hash, so it is one number however many pages a host has.
    Repeated pages count once.
    """
    keyed = pages.where("html is not null").select("host", F.xxhash64("html").alias("page_key"), "html")
    tokens = materialize(keyed.mapInPandas(_page_tokens, "host string, page_key long, token long, parent long, n long, chars long, depth long, is_text boolean")
                         .distinct(), "page-tokens")
    vectors = tokens.groupBy("host", "token", "is_text").agg(
        F.count("*").alias("pages"), F.sum("n").alias("times"), F.sum("chars").alias("chars"), F.max("parent").alias("parent"),
        F.max("depth").alias("depth"), F.bit_xor(F.xxhash64("page_key", "n")).alias("vector")).where(F.col("pages") >= MIN_PAGES)
    elements, texts = vectors.where("not is_text"), vectors.where("is_text")
    # Token 0 is the page itself.
    hosts = elements.where("token = 0").select("host", F.col("pages").alias("all_pages"), F.col("chars").alias("all_chars"))
    # An element holds what its inner elements hold, so the fewest characters and the greatest depth are the innermost.
    mains = (elements.join(hosts, "host")
             .where((F.col("times") == F.col("pages")) & (F.col("pages") >= MIN_SHARE * F.col("all_pages"))
                    & (F.col("chars") >= MAIN_SHARE * F.col("all_chars")))
             .groupBy("host").agg(F.min(F.struct("chars", -F.col("depth"), "token")).getField("token").alias("token"))
             .select("host", "token", F.lit(False).alias("is_text")))
    around = elements.select("host", F.col("token").alias("parent"), F.col("pages").alias("parent_pages"))
    framed = elements.where("token <> 0").select("host", "vector", F.lit(True).alias("framed")).distinct()
    repeated = (texts.join(around, ["host", "parent"]).join(framed, ["host", "vector"], "left")
                .where(F.col("framed") | (F.col("pages") >= MIN_SHARE * F.col("parent_pages")))
                .select("host", "token", "is_text"))
    return (tokens.select("host", "page_key", "token", "is_text").join(mains.union(repeated), ["host", "token", "is_text"])
            .groupBy(F.col("host").alias("template_host"), "page_key")
            .agg(F.max(F.when(~F.col("is_text"), F.col("token"))).alias("main"),
                 F.collect_list(F.when(F.col("is_text"), F.col("token"))).alias("boilerplate")))


def main_text(page: str | None, main: int | None, boilerplate: frozenset[int]) -> str:
    """The text of a page's slots inside the element ``main``; of the whole page if it lacks that element.

    Repetition never removes a part of an article. Nor does it where hardly
    anything would be left: such a page is a near copy of others.
    """
    blocks = parse_page(page)[0] if page else []
    inside = [b for b in blocks if main in b.parents] or blocks
    own = [b for b in inside if b.article or b.token not in boilerplate]
    size = lambda some: sum(len(b.text) for b in some)
    return " ".join(b.text for b in (own if size(own) > MIN_OWN_SHARE * size(inside) else inside))


def _extract(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for pages, mains, boilerplates in batches:
        yield pd.Series([main_text(page, None if pd.isna(main) else int(main), frozenset(() if texts is None else texts))
                         for page, main, texts in zip(pages, mains, boilerplates)], dtype=object)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (``url, html``) with the main text of each page as ``text`` (a column of that name is replaced).

    Character references are decoded, white space inside a block becomes one
    space and blocks are joined in page order by one space. A page without
    text, or whose html is null, gives an empty text. Hosts with few pages have
    no template; there, only the names of elements tell what to leave out.
    """
    own = [c for c in pages.columns if c not in ("text", "template_host", "page_key", "main", "boilerplate")]
    located = pages.select(*own, url_host(F.col("url")).alias("host__"))
    templates = page_templates(located.select(F.col("host__").alias("host"), "html"))
    text = F.pandas_udf(_extract, "string")("html", "main", "boilerplate")
    same_page = (F.col("host__") == F.col("template_host")) & (F.xxhash64("html") == F.col("page_key"))
    return located.join(templates, same_page, "left").select(*own, text.alias("text"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return (extract_main_text(read_table(spark, sf_dir, "pages"))
            .select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")))
