"""Main text of web pages, found by agreement of all pages of a host.

A page alone can mislead: its article may be shorter than its menus.  Pages of one host share
their layout, so every page nominates the container that best separates its article from the
rest, and the host's pages vote.  A container is named by its generalised path: the tags and
classes from the page's root, without digits.  The text of each page is then taken again from
the host's winning paths: the one with most votes that the page has.  A page with none of them
keeps its own nomination.  Markup is read once; its readable text is saved by container.

A container's score is its share of the page's readable text, times the share of readable text
in it.  Text is not readable inside menus, headers, footers, sidebars, notices, adverts,
forms, scripts, styles and reader comments, and where links fill most of a block.  Elements
that say they hold the article (``article``, ``main``, a class such as ``content``) score more.

Some names of notices are also given to articles.  They hide nothing on a page that has hardly any
text outside of them.

A block's white space becomes one space, and blocks are joined in page order by one space.
Defined results: null and empty pages, and pages without readable text, give an empty text.
Pages without a host form one group.  Everything else is kept; a column named as the result is
replaced.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from html import unescape
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from livegate.llm.common import saved, text_blocks

# A path wins with this share of its host's votes, so a host has ten winners at most.
WINNING_SHARE = 0.1
SAYS_ARTICLE = 1.25
LOOSE_TEXT = 0.25  # how much text counts that stands in a container without a paragraph
PATH_DEPTH = 24  # deeper containers share the path of the one above
BLOCK_BYTES = 4_000_000
# Doubtful names hide nothing on a page that has so many blocks under them, and so many times its other text.
DOUBTED_BLOCKS, DOUBTED_TIMES = 3, 4

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
HIDDEN = frozenset("script style noscript template head title iframe object svg math canvas audio video select datalist textarea button".split())
AROUND = frozenset("nav aside footer form menu dialog".split())
CONTAINERS = frozenset("html body main article section div td center".split())
CLOSES_PARAGRAPH = frozenset("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
BLOCKS = CONTAINERS | CLOSES_PARAGRAPH
# A start tag in the first group ends an open element of it, up to an element of the second.
SIBLINGS = [
    (frozenset(["li"]), frozenset(["ul", "ol", "menu"])),
    (frozenset(["dt", "dd"]), frozenset(["dl"])),
    (frozenset(["td", "th"]), frozenset(["table", "tr"])),
    (frozenset(["tr"]), frozenset(["table"])),
    (frozenset(["option"]), frozenset(["select"])),
]
SIBLINGS = {tag: group for group in SIBLINGS for tag in group[0]}

# Words in class names, ids and roles of what surrounds an article.
NOISE_NAMES = frozenset(
    "ad ads adv advert advertisement advertising adverts alert author-box banner breadcrumb breadcrumbs byline "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright disqus drawer footer "
    "gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice notification overlay "
    "pager pagination paywall popup print privacy promo promoted promotion recommended related reply replies "
    "respond search share sharing shoutbox sidebar signup skip social sponsor sponsored subscribe subscription "
    "tags teaser toolbar tooltip tracking widget".split()
)
# Of these, the ones that some pages also give to what holds their article, as in "print-area" or "legal-notice".
DOUBTFUL_NAMES = frozenset("notice print privacy social".split())
ARTICLE_NAMES = frozenset("article articlebody body content entry main post story text".split())
# These say what a page has or lacks, as in "has-sidebar", not what the element is.
ABOUT_THE_PAGE = frozenset("closed has is no open with without".split())
# Some publishing systems name an article's topics in its classes, as in "tag-privacy".
TOPIC_PREFIXES = ("tag-", "category-")
# The ids that ASP.NET gives to the form around a whole page.
PAGE_FORMS = frozenset(["aspnetform", "form1"])
_NAME = re.compile(r"[A-Za-z]+")

# A comment, a declaration, an end tag, or a start tag and its attributes; each may be cut off by the page's end.
_TAG = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+(?:>|\Z)|/([A-Za-z][^\s/>]*+)?[^>]*+(?:>|\Z)"
    r"|([A-Za-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)(?:>|\Z))",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"([^\s/>=]++)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]*+)))?")
# The content of these is not markup, up to their end tag.
_RAW_END = {tag: re.compile(f"</{tag}(?=[\\s/>])", re.IGNORECASE) for tag in "script style textarea title noscript iframe".split()}


class Element:
    """An open element; ``own_block`` is false for inline elements, whose text runs on.

    ``doubt`` marks noise that only doubtful names make.  ``block``, ``container`` and ``paragraph``
    are the nearest elements, this one included, with a block, a path and an open ``p`` of their own.
    """

    __slots__ = ("tag", "parent", "depth", "path", "noise", "doubt", "article", "says_article", "own_block", "block", "container", "paragraph")

    def __init__(self, tag: str, attributes: list, parent: Element | None, noise_names: frozenset[str] = NOISE_NAMES):
        self.tag, self.parent = tag, parent
        self.depth = parent.depth + 1 if parent else 0
        around_page = tag == "form" and parent is not None and parent.tag == "body"
        around_page = around_page and any(name == "id" and value.lower() in PAGE_FORMS for name, value in attributes)
        noise = tag in HIDDEN or tag in AROUND and not around_page
        inside = parent is not None and parent.article
        self.article, label, doubted = tag in ("article", "main"), tag, False
        for name, value in attributes:
            if name in ("class", "id", "role", "itemprop") and value:
                for word in value.lower().split():
                    if tag == "article" and word.startswith(TOPIC_PREFIXES):
                        continue
                    parts = set(_NAME.findall(word))
                    if tag not in ("html", "body") and (names := parts & noise_names) and not parts & ABOUT_THE_PAGE:
                        if names <= DOUBTFUL_NAMES:
                            doubted = True
                        elif not (inside and names == {"header"}):  # an article's own header holds its title
                            noise = True
                    self.article = self.article or bool(parts & ARTICLE_NAMES)
                    if name == "class":
                        label += "." + re.sub(r"\d+", "", word)
            elif name == "hidden" or name == "aria-hidden" and value == "true":
                noise = True
        noise = noise or tag == "header" and not inside or parent is not None and parent.noise and not parent.doubt
        self.doubt = not noise and (doubted or parent is not None and parent.doubt)
        self.noise = noise or self.doubt
        self.says_article = self.article and not self.noise
        self.article = (self.article or inside) and not self.noise
        self.own_block = parent is None or tag not in INLINE or self.noise != parent.noise
        self.block = self if self.own_block else parent.block
        self.paragraph = self if tag == "p" else parent.paragraph if parent and tag not in ("table", "button") else None
        if parent and (tag not in CONTAINERS or self.depth > PATH_DEPTH):
            self.path, self.container = parent.path, parent.container
        else:
            self.path, self.container = f"{parent.path}>{label}" if parent else label, self


class Page:
    """Reads a page into ``blocks`` of text: the innermost block element, its text, its link text."""

    def __init__(self, html: str, noise_names: frozenset[str] = NOISE_NAMES):
        self.noise_names = noise_names
        self.here = self.block = Element("html", [], None)
        self.open_tags = Counter()
        self.links = 0
        self.blocks: list[tuple[Element, str, int]] = []
        self.parts: list[str] = []
        self.linked = 0
        at = 0
        while tag := _TAG.search(html, at):
            start, end = tag.span()
            if at < start:
                self.add_text(html[at:start])
            at = end
            closed, opened, attributes = tag.groups()
            if closed:
                self.close(closed.lower())
            elif opened:
                name = opened.lower()
                if name in _RAW_END:
                    end = _RAW_END[name].search(html, at)
                    at = end.start() if end else len(html)
                else:
                    found = _ATTRIBUTE.finditer(attributes) if attributes else ()
                    self.open(name, [(m[1].lower(), unescape(m[2] or m[3] or m[4] or "")) for m in found])
        self.add_text(html[at:])
        self.end_block()

    def add_text(self, text: str) -> None:
        if text:
            self.parts.append(unescape(text) if "&" in text else text)
            if self.links:
                self.linked += len(self.parts[-1])

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.blocks.append((self.block, text, self.linked))
        self.parts, self.linked = [], 0

    def leave(self, element: Element) -> None:
        """Close ``element`` and all that is open inside it."""
        node = self.here
        while node is not element.parent:
            self.links -= node.tag == "a"
            self.open_tags[node.tag] -= 1
            if node.own_block:
                self.end_block()
            node = node.parent
        self.here, self.block = node, node.block

    def opened(self, tags: Collection[str], until: Collection[str]) -> Element | None:
        if not any(self.open_tags[tag] for tag in tags):
            return None
        node = self.here
        while node.parent and node.tag not in until:
            if node.tag in tags:
                return node
            node = node.parent
        return None

    def open(self, tag: str, attributes: list) -> None:
        if tag in VOID:
            if tag in ("br", "hr"):
                self.parts.append(" ")
            return
        if tag == "html":
            return
        if tag in CLOSES_PARAGRAPH and self.here.paragraph:
            self.leave(self.here.paragraph)
        if tag in SIBLINGS and (sibling := self.opened(*SIBLINGS[tag])):
            self.leave(sibling)
        if tag == "body" and (head := self.opened(("head",), ())):
            self.leave(head)
        self.here = Element(tag, attributes, self.here, self.noise_names)
        self.open_tags[tag] += 1
        if self.here.own_block:
            self.end_block()
            self.block = self.here
        self.links += tag == "a"

    def close(self, tag: str) -> None:
        # An inline end tag does not reach beyond its block.
        around = BLOCKS if tag in INLINE else ()
        if tag not in ("html", "body") and (element := self.opened((tag,), around)):
            self.leave(element)

    def nomination(self) -> str | None:
        """The path of the container that best separates the article from the rest."""
        readable, whole, bonus = Counter(), Counter(), {}
        for element, text, linked in self.blocks:
            if element.noise:
                continue
            weight = 0.0 if 2 * linked > len(text) else LOOSE_TEXT if element.tag in CONTAINERS else 1.0
            element = element.container
            while element:
                readable[element.path] += weight * len(text)
                whole[element.path] += len(text)
                bonus[element.path] = SAYS_ARTICLE if element.says_article else 1.0
                element = element.parent and element.parent.container
        total = max(readable.values(), default=0)
        if not total:
            return None
        return max(readable, key=lambda p: (readable[p] / total * readable[p] / whole[p] * bonus[p], p.count(">"), p))

    def segments(self) -> list[dict[str, str]]:
        """The readable text in page order, cut where its container changes."""
        runs = groupby((block for block in self.blocks if not block[0].noise), key=lambda block: block[0].path)
        return [{"path": path, "text": " ".join(text for _, text, _ in run)} for path, run in runs]


def read_page(html: str) -> Page:
    """Read a page, again without doubtful names where these hide nearly all of its text."""
    page = Page(html)
    running = [(element, len(text)) for element, text, linked in page.blocks if 2 * linked <= len(text)]
    doubted = [size for element, size in running if element.doubt]
    others = sum(size for element, size in running if not element.noise)
    if len(doubted) >= DOUBTED_BLOCKS and sum(doubted) > DOUBTED_TIMES * others:
        return Page(html, NOISE_NAMES - DOUBTFUL_NAMES)
    return page


def host_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(F.lower(url), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/:?#]*)", 1), F.lit(""))


def read_pages(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """Every page's ``_host``, readable ``_segments`` and ``_nominated`` path, in place of ``html``."""
    kept = [f for f in pages.schema if f.name != html]
    names = [f.name for f in kept]
    segment = pa.list_(pa.struct([("path", pa.string()), ("text", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "_html", BLOCK_BYTES):
            read = [read_page(page.as_py() or "") for page in block.column("_html")]
            found = [pa.array([page.segments() for page in read], segment), pa.array([page.nomination() for page in read], pa.string())]
            yield pa.RecordBatch.from_arrays(
                [*(block.column(n) for n in names), block.column("_host"), *found], [*names, "_host", "_segments", "_nominated"]
            )

    text = T.StringType()
    segments = T.ArrayType(T.StructType([T.StructField("path", text), T.StructField("text", text)]))
    added = [T.StructField("_host", text), T.StructField("_segments", segments), T.StructField("_nominated", text)]
    asked = pages.select(*names, host_of(F.col(url)).alias("_host"), F.col(html).alias("_html"))
    return asked.mapInArrow(run, T.StructType([*kept, *added]))


def winning_paths(read: DataFrame) -> DataFrame:
    """``_host`` and its winning ``_paths``, most votes first."""
    votes = read.where("_nominated IS NOT NULL").groupBy("_host", F.col("_nominated").alias("path")).agg(F.count("*").alias("votes"))
    votes = saved(votes, "page-votes")
    enough = votes.groupBy("_host").agg((F.sum("votes") * WINNING_SHARE).alias("enough"))
    won = votes.join(enough, "_host").where("votes >= enough")
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("votes")).alias("order"), "path")))
    return won.groupBy("_host").agg(ranked.alias("won")).select("_host", F.col("won.path").alias("_paths"))


def main_text(pages: DataFrame, html: str = "html", url: str = "url", text: str = "text") -> DataFrame:
    """Add the main ``text`` of every page; the column ``html`` is left out."""
    read = saved(read_pages(pages.drop(text) if text != html else pages, html, url), "pages-read")
    winners = saved(winning_paths(read), "winning-paths")  # from here on its size is known to the join
    inside = lambda segment, path: (segment["path"] == path) | segment["path"].startswith(F.concat(path, F.lit(">")))
    present = lambda path: F.exists("_segments", lambda segment: inside(segment, path))
    candidates = F.concat(F.coalesce("_paths", F.array().cast("array<string>")), F.array("_nominated"))
    chosen = read.join(winners, "_host", "left").withColumn("_path", F.get(F.filter(candidates, present), F.lit(0)))
    found = F.filter("_segments", lambda segment: inside(segment, F.col("_path")))
    joined = F.array_join(F.transform(found, lambda segment: segment["text"]), " ")
    return chosen.withColumn(text, F.coalesce(joined, F.lit(""))).drop("_host", "_paths", "_segments", "_nominated", "_path")
