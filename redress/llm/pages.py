"""Main text of web pages by composite text density.

Every element of a page gets a density: its characters per tag, lowered by the
share that stands in links. An element whose children have the largest sum of
densities holds the main text; the lowest density on the way from there up to
the body decides what else on the page belongs to it.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Elements without content, elements that break a line of text, elements whose text is not read, and parts of a page around its article.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
UNREAD = frozenset("script style noscript template head title button select textarea input iframe object svg canvas audio video".split())
AROUND = frozenset("nav footer aside dialog menu".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words in class, id or role that name the parts of a page around its article; "with-sidebar" or "comments-open" tell the state of a page instead.
NAMED = re.compile(r"""(?<![a-z])(?<!with-)(?<!without-)(?<!has-)(?<!no-)(ads?|adverts?|advertisements?|adsense|banners?|breadcrumbs?|comment(?:s|list|area|section|thread|box|form|wrapper)?|complementary|contentinfo|cookies?|consent|disqus|
    footers?|headers?|masthead|menus?|modal|nav|navbar|navigation|newsletter|notices?|popup|promos?|related|replies|respond|search|share|sharing|
    sidebars?|social|sponsor(?:ed|s)?|subscribe|toolbar|widgets?)(?![a-z])(?!-(?:open|closed)(?![a-z]))""", re.X)
#: Names of what readers write. It is left out however much longer than its article it is.
THREADS = re.compile("comment|disqus|replies|respond")
#: Share of a page's text outside links above which an element is kept whatever its name; footers can be longer than their article.
MOST, NEARLY_ALL = 0.5, 0.9
#: An article whose heading leads elsewhere and that has less than this share of the main article's text only points to another page.
TEASER = 0.34
#: Open elements that a start tag ends, and elements that shield those around them.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDED = frozenset({"p"}.union(*ENDS.values()))
SHIELDS = frozenset("html body article section main div table ul ol dl blockquote td th aside nav header footer form".split())


class Element:
    """One element: its own pieces (texts and elements in page order) and the counts of its subtree."""

    __slots__ = ("tag", "parent", "pieces", "open", "named", "title", "plain", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Element | None, named: str = "", title: str = "") -> None:
        self.tag, self.parent, self.named, self.title = tag, parent, named, title
        self.pieces: list[str | Element] = []
        #: Elements from here up to the closest shield that a start tag may end.
        self.open: frozenset[str] = frozenset() if parent is None or tag in SHIELDS else parent.open
        if tag in ENDED:
            self.open |= {tag}
        self.plain = self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0

    def children(self) -> list[Element]:
        return [p for p in self.pieces if isinstance(p, Element)]


class _Builder(HTMLParser):
    """Builds the tree; tags left open or closed twice do no harm."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None)
        self.order = [self.root]
        #: How many elements of each tag are open, so that an end tag without a start costs nothing.
        self.depth: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body") and self.at is self.root:
            return
        self._close({"p"} if tag in BLOCKS and tag not in ENDS else ENDS.get(tag, set()))
        if tag in VOID:
            self.at.pieces.append(" ")
            return
        named = title = ""
        for name, value in attrs:
            value = (value or "").lower()
            if name in ("class", "id", "role") and tag not in HEADINGS:
                found = NAMED.search(value)
                if found and name == "id" and found[0] != value:
                    title = value
                elif found:
                    named = named or found[0]
            elif name == "hidden" or (name == "style" and "display:none" in value.replace(" ", "")):
                named = "hidden"
        child = Element(tag, self.at, named, title)
        self.at.pieces.append(child)
        self.order.append(child)
        self.at = child
        self.depth[tag] += 1

    def _close(self, tags: set[str]) -> None:
        if not self.at.open.isdisjoint(tags):
            while self._leave() not in tags:
                pass

    def _leave(self) -> str:
        """Close the innermost element and return its tag."""
        tag, self.at = self.at.tag, self.at.parent
        self.depth[tag] -= 1
        return tag

    def handle_endtag(self, tag: str) -> None:
        if self.depth[tag]:
            while self._leave() != tag:
                pass

    def handle_data(self, data: str) -> None:
        self.at.pieces.append(data)


def _prune(order: list[Element]) -> None:
    """Empty what is no main text by its tag or name, unless most of the page's text or its article stands inside."""
    for node in reversed(order):
        if node.tag not in UNREAD and node.tag != "a":
            node.plain = sum(p.plain if isinstance(p, Element) else len(p.strip()) for p in node.pieces)
        if node.title and not _is_heading(node.title, node):
            node.named = node.named or NAMED.search(node.title)[0]
    holds, core = set(), ""
    for tag in ("article", "main"):
        found = [n for n in order if n.tag == tag and not n.named and n.plain]
        core = core or (tag if found else "")
        longest = max((n.plain for n in found), default=0)
        for node in found:
            while node is not None and 2 * node.plain >= longest and id(node) not in holds:
                holds.add(id(node))
                node = node.parent
    for node in order[1:]:
        held, part = id(node) in holds, node.tag in AROUND
        around = node.named or node.tag == "form" or (node.tag == "header" and not _within(node, "article"))
        if node.tag in UNREAD:
            node.pieces = [" "]
        elif part or (around and not held):
            if THREADS.match(node.named) and not held:
                keep = node.plain == order[0].plain
            else:
                stands_for_it = held or not core or (not part and _within(node, core))
                keep = stands_for_it and node.plain > (NEARLY_ALL if part else MOST) * order[0].plain
            if not keep:
                node.pieces = [" "]


def _is_heading(name: str, node: Element) -> bool:
    """Whether an id repeats the first heading of its element, as in a section on related work, and more than links follows."""
    heading, waiting = None, [node]
    while waiting and heading is None:
        at = waiting.pop()
        heading = at if at.tag in HEADINGS else None
        waiting += reversed(at.children())
    if heading is None or node.plain <= heading.plain:
        return False
    words, pieces = [], [heading]
    while pieces:
        piece = pieces.pop()
        if isinstance(piece, str):
            words.append(piece)
        else:
            pieces += reversed(piece.pieces)
    plain, title = ("-".join(re.findall(r"[^\W_]+", text.lower())) for text in (name, "".join(words)))
    return plain in title


def _within(node: Element, tag: str) -> bool:
    while node is not None and node.tag != tag:
        node = node.parent
    return node is not None


def _measure(root: Element) -> list[Element]:
    """Count characters and tags of every element left, and set densities; returns the elements in page order."""
    order, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        order.append(node)
        waiting += reversed(node.children())
    for node in reversed(order):
        for piece in node.pieces:
            if isinstance(piece, Element):
                node.chars += piece.chars
                node.tags += piece.tags + 1
                node.link_chars += piece.link_chars
                node.link_tags += piece.link_tags
            else:
                node.chars += len(piece.strip())
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
    share = root.link_chars / max(root.chars, 1)
    for node in reversed(order):
        if node.chars:
            plain = max(node.chars - node.link_chars, 1)
            base = log(node.chars / plain * node.link_chars + share * node.chars + e)
            links = node.chars / max(node.link_chars, 1) * max(node.tags, 1) / max(node.link_tags, 1)
            node.density = node.chars / max(node.tags, 1) * log(max(links, 1)) / log(max(base, 1.01))
        node.total = sum(c.density for c in node.children()) or node.density
    return order


def _chosen(root: Element) -> list[Element]:
    """The elements that hold the main text, in page order, none inside another."""
    order = _measure(root)
    best = max(order, key=lambda n: n.total)
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    threshold = min(n.density for n in path)
    out, waiting, above = [], [root], set(map(id, path))
    while waiting:
        node = waiting.pop()
        if node is best or (id(node) not in above and node.density >= threshold):
            out.append(node)
        else:
            waiting += reversed(node.children())
    return _whole_articles(out)


def _whole_articles(found: list[Element]) -> list[Element]:
    """``found``, with the outermost article around an element in its place, so that headings and short paragraphs stay.

    Articles that only point to other pages are left out.
    """
    out: dict[int, Element] = {}
    for node in found:
        whole, up = node, node.parent
        while up is not None:
            whole, up = (up if up.tag == "article" else whole), up.parent
        out.setdefault(id(whole), whole)
    longest = max((n.chars - n.link_chars for n in out.values()), default=0)
    return [n for n in out.values() if n.tag != "article" or n.chars - n.link_chars >= TEASER * longest or not _heading_leads_away(n)]


def _heading_leads_away(article: Element) -> bool:
    """Whether the first heading of an article is a link."""
    waiting = [article]
    while waiting:
        node = waiting.pop()
        if node.tag in HEADINGS:
            return 0 < node.chars == node.link_chars
        waiting += reversed(node.children())
    return False


def main_text(html: str | None) -> str:
    """The main text of a page: blocks in page order, one a line, white space inside them as single spaces."""
    builder = _Builder()
    builder.feed(html or "")
    builder.close()
    _prune(builder.order)
    lines: list[list[str]] = [[]]
    for node in _chosen(builder.root):
        lines.append([])
        waiting: list[str | Element | None] = [node]
        while waiting:
            piece = waiting.pop()
            if piece is None:
                lines.append([])
            elif isinstance(piece, str):
                lines[-1].append(piece)
            else:
                edge = [None] if piece.tag in BLOCKS else []
                waiting += [*edge, *reversed(piece.pieces), *edge]
    blocks = (" ".join("".join(line).split()) for line in lines)
    return "\n".join(b for b in blocks if b)


@F.arrow_udf(StringType())
def extract(html: pa.Array) -> pa.Array:
    """``main_text`` of a column of pages."""
    return pa.array([main_text(page.as_py()) for page in html], pa.string())


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of all ``pages`` (``page_id``, ``url``, ``html``): ``page_id``, ``url``, ``text`` and ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out, unless most of the page's text stands in
    one; character references are decoded. Null
    and empty pages, and pages without main text, have an empty text; broken
    markup is read as far as it goes; repeated rows are read each; other
    columns are not read; an empty table gives no rows.
    """
    found = pages.select("page_id", "url", extract("html").alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def extract_pages_job(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every stored page."""
    return extract_pages(spark.read.parquet(f"{tables}/pages.parquet"))
