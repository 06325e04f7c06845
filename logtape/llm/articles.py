"""The main text of web pages, found by letting paragraphs score the elements around them.

A page becomes a tree of elements. Menus, adverts, comments and the like are told by
their tags, roles and class names. Every other paragraph passes points for its length
and its commas to the elements that contain it, fewer the further up they are, and an
element loses points by the share of its text that stands in links. The element with the
most points holds the article; siblings that score well or look like more of it belong to it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtape.config import ship_package, table

# Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stand within a line of text; all others begin and end a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp
    small span strike strong sub sup time tt u var wbr""".split())
# Elements whose text is never part of an article.
NEVER = frozenset("""applet aside audio button canvas dialog embed footer form frameset head iframe math menu nav noembed noframes
    noscript object script select style svg template textarea title video""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLES = frozenset(("article", "main"))
# A new element of these ends an open one of the same kind, up to the element that holds them.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "option": ({"option"}, {"select"})}
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Words in class names and ids of what surrounds an article.
AROUND = frozenset("""ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs captcha comment comments
    consent cookie cookies disqus footer form gdpr hidden login masthead menu menus modal nav navbar navigation newsletter notice
    notices outbrain overlay pager pagination popup privacy promo promoted promotion recommendations recommended related replies
    reply respond search share sharing sidebar signup skip social sponsor sponsored sponsors subscribe subscription taboola
    toolbar widget widgets""".split())
# Names that begin or end so describe a page's state, such as "has-sidebar".
STATES = frozenset("closed has is no not off on open show with without".split())
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

PARAGRAPHS = HEADINGS | {"p", "pre", "blockquote", "li"}
COMMAS = ",\u3001\uff0c"
OUTSIDE = 0.2  # what points count for outside the elements that a page calls its article
LINKED = 0.5  # share of link text from which a block without a place in the article is taken for a menu


class Element:
    """A node of the page: its own text in pieces between its children, and what was added up over it."""

    __slots__ = ("tag", "parent", "parts", "around", "headline", "names", "points", "length", "linked")

    def __init__(self, tag: str, parent: Element | None, around: bool = False, headline: bool = False, names: str = ""):
        self.tag, self.parent, self.around, self.headline, self.names = tag, parent, around, headline, names
        self.parts: list[str | Element] = []
        self.points, self.length, self.linked = 0.0, 0, 0


def surrounds(tag: str, attributes: dict) -> bool:
    """Whether an element's tag, role, style or names say that it isn't part of an article."""
    if tag in NEVER or attributes.get("role") in ROLES or "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    if HIDDEN.search(attributes.get("style") or ""):
        return True
    if tag in ("html", "body", "main"):
        return False
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
        words = [word.lower() for word in NAME_PART.findall(name)]
        if words and not (words[0] in STATES or words[-1] in STATES) and not AROUND.isdisjoint(words):
            return True
    return False


def is_header(tag: str, names: str) -> bool:
    return tag == "header" or "header" in names.lower()


class Page(HTMLParser):
    """Builds the tree of a page, closing elements that are left open as browsers do."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None)
        self.elements = [self.root]
        self.open = Counter()

    def leave(self, node: Element) -> None:
        """Close an open element and all that is open inside it."""
        while self.at is not node.parent:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def close_up_to(self, tags, limits) -> None:
        """Close the innermost open element among ``tags``, unless one of ``limits`` lies inside it."""
        if not any(self.open[tag] for tag in tags):
            return
        node = self.at
        while node.parent is not None and (node.tag in tags or node.tag not in limits):
            if node.tag in tags:
                return self.leave(node)
            node = node.parent

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.at.parts.append(" ")
        if tag in VOID or tag == "html":
            return
        if tag not in INLINE:
            self.close_up_to({"p"}, {"table", "td", "th", "button", "object"})
        if tag in HEADINGS:
            self.close_up_to(HEADINGS, {"table", "div", "section", "article"})
        if tag in ENDS:
            self.close_up_to(*ENDS[tag])
        attributes = dict(attrs)
        names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".strip()
        node = Element(tag, self.at, surrounds(tag, attributes), is_header(tag, names), names)
        self.at.parts.append(node)
        self.elements.append(node)
        self.open[tag] += 1
        self.at = node

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # browsers ignore the slash

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.at.parts.append(" ")
        elif tag in INLINE:
            node = self.at
            while node.tag in INLINE and node.tag != tag and node.parent is not None:
                node = node.parent
            if node.tag == tag and node.parent is not None:
                self.leave(node)
        else:
            self.close_up_to({tag}, {"table"})

    def handle_data(self, data: str) -> None:
        self.at.parts.append(data)


def holders(node: Element) -> Iterator[Element]:
    """The elements around an element, from the inside out."""
    while (node := node.parent) is not None:
        yield node


def mark_surroundings(page: Page) -> None:
    """Pass marks on to all that an element contains.

    If all articles of a page stand inside marked elements, their names say something
    else, such as "page-with-comments", and don't count.
    """
    articles = [node for node in page.elements if node.tag in ARTICLES and not node.around]
    if articles and all(any(holder.around for holder in holders(node)) for node in articles):
        for holder in (holder for node in articles for holder in holders(node)):
            holder.around = holder.tag in NEVER
    for node in page.elements[1:]:
        parent = node.parent
        if node.headline:  # an article's own header gives its headings, a page's header nothing
            node.around = node.around or not any(holder.tag in ARTICLES for holder in holders(node))
        elif parent.headline and not parent.around:
            node.headline = node.tag not in HEADINGS
        node.around = node.around or parent.around


def blocks(node: Element) -> Iterator[tuple[Element, str, int]]:
    """The runs of text between block borders under an element, in page order: innermost block, text, characters in links."""
    text, linked, owner = [], 0, node
    stack = [(node, iter(node.parts), False)]
    while stack:
        element, parts, link = stack[-1]
        for part in parts:
            if isinstance(part, str):
                if not element.headline:
                    text.append(part)
                    linked += len(part) if link else 0
            elif not part.around:
                if part.tag not in INLINE:
                    yield owner, " ".join("".join(text).split()), linked
                    text, linked, owner = [], 0, part
                stack.append((part, iter(part.parts), part.tag == "a" or link and part.tag in INLINE))
                break
        else:
            stack.pop()
            if element.tag not in INLINE and stack:
                yield owner, " ".join("".join(text).split()), linked
                text, linked = [], 0
                owner = next(e for e, _, _ in reversed(stack) if e.tag not in INLINE or e is node)
    yield owner, " ".join("".join(text).split()), linked


def score(page: Page) -> None:
    """Let every paragraph pass its points to the elements around it: all to the first, half to the next, and so on."""
    for owner, text, linked in blocks(page.root):
        if not text:
            continue
        owner.length += len(text)
        owner.linked += min(linked, len(text))
        points = 1 + sum(text.count(comma) for comma in COMMAS) + min(len(text) / 100, 3)
        node = owner.parent if owner.tag in PARAGRAPHS and owner.parent else owner
        while node is not None and points > 0.01:
            node.points += points
            points /= 2
            node = node.parent
    for node in reversed(page.elements[1:]):
        node.parent.length += node.length
        node.parent.linked += node.linked


def worth(node: Element) -> float:
    """An element's points, less the share of its text that is links."""
    return node.points * (1 - node.linked / node.length) if node.length else 0.0


def article_parts(page: Page) -> list[Element]:
    """The element that holds the article, and those of its siblings that belong to it, in page order."""
    inside = {page.root: False}
    for node in page.elements[1:]:
        inside[node] = inside[node.parent] or node.tag in ARTICLES and not node.around
    marked = any(inside[node] and node.length for node in page.elements)
    best = max((node for node in page.elements if not node.around),
               key=lambda node: worth(node) * (OUTSIDE if marked and not inside[node] else 1))
    named = [node for node in (best, *holders(best)) if node.tag in ARTICLES]
    if named:  # the page itself says where the article begins and ends
        best = next((node for node in reversed(named) if node.tag == "article"), named[-1])
        most = max((node for node in page.elements if node.tag == "article" and not node.around and best in holders(node)),
                   key=lambda node: node.length, default=best)
        if most.length > best.length / 2:
            best = most
    if best.parent is None or best.tag == "main":
        return [best]

    def belongs(other: Element) -> bool:
        if other.around or not other.length or other.linked > LINKED * other.length:
            return other is best
        if other is best or other.tag in HEADINGS:
            return True
        if best.tag == "article":
            return other.tag == "article" and worth(other) >= worth(best) / 5
        alike = best.names != "" and (other.tag, other.names) == (best.tag, best.names)
        return alike or other.tag in PARAGRAPHS or worth(other) >= worth(best) / 5

    return [part for part in best.parent.parts if isinstance(part, Element) and belongs(part)]


def main_text(html: str) -> str:
    """The article of one page: white space inside a block is one space, and so is the border between blocks."""
    page = Page()
    page.feed(html)
    page.close()
    mark_surroundings(page)
    score(page)
    return " ".join(text for part in article_parts(page) for _, text, _ in blocks(part) if text)


def extract_articles(pages: DataFrame) -> DataFrame:
    """The main text of each page: ``page_id, url, text, n_chars``, with one row for each row of ``pages``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and readers'
    comments are left out; an article is given whole, however long. A null or empty page,
    and one without any article, gives an empty text. Pages cut off in the middle give what
    is there. Among equally good elements the first counts. Repeated rows give equal rows,
    and other columns of ``pages`` are left out.
    """
    ship_package(pages.sparkSession)

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array((main_text(page.as_py() or "") for page in html), pa.string())

    found = pages.select("page_id", "url", extract("html").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def extract_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    return extract_articles(table(spark, tables, "pages"))
