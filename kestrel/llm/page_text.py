"""Main text of web pages, with wrappers induced from pages of the same host.

A page is parsed into a small tree of its blocks; neighbours of the same kind are one repeated node. The trees
of some different pages of a host, near copies counted once, are aligned one after another by simple tree matching,
which gives the host's template. Blocks that are the same on them belong to the template, unless they are within an
article; places where pages differ are slots. Slots that hold menus,
adverts and the like are told by their elements' names; the other slots are the content.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.language_id import host_of

#: Fewer different pages say too little about what is constant on a host.
LEAST_PAGES = 8
#: Different pages of a host that its template is learned from.
HOST_PAGES = 32
#: Elements nested deeper hang below the element at this depth.
DEEPEST = 100
#: Pages, of all hosts, whose trees a task holds before it passes them on.
HELD_PAGES = 5_000
#: Tasks over which the pages of one host are spread when they meet its constants.
SPREAD = 64

#: Elements whose text runs on within the block around them.
INLINE = set("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small
span strike strong sub sup time tt u var wbr""".split())
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an end tag may be missing for: a new one of the same group ends the last.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
            "option": {"option"}}
#: Elements that never hold an article's text.
ASIDE = set("head title nav footer aside form button select textarea dialog menu iframe object".split())
#: Names in an element's class, id or role that mark the same; only whole names count.
ASIDE_NAMES = set("""
ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie
cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice notices pagination popup
promo promoted promotion recommended related replies reply respond search share sharing sidebar signup social
sponsor sponsored subscribe toolbar widget
ad-banner ad-container ad-slot ad-unit ad-wrapper comment-form comment-list comment-respond comments-area comments-section
cookie-banner cookie-bar cookie-consent cookie-notice cookie-popup footer-menu footer-widgets login-form main-menu main-nav
main-navigation nav-bar nav-links nav-menu newsletter-form newsletter-signup page-footer post-navigation related-articles
related-links related-posts search-form share-bar share-buttons share-links sidebar-widget site-footer site-nav site-navigation
social-icons social-links social-media social-share top-menu top-nav widget-area
""".split())
#: The same, unless they stand within the article, where they hold its title.
HEADS = {"header", "masthead", "page-header", "site-header"}
MAIN = {"article", "main"}
#: Elements that no name marks.
WHOLE = {"html", "body", *MAIN}

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|svg|math)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?:[^>"']++|"[^"]*"|'[^']*')*+)>|</?[a-z!?][^>]*(?:>|\Z)|(?P<text>[^<]+|<)""", re.S | re.I | re.X)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Node:
    """An element, or a run of alike neighbours; ``aside``: it holds no content, ``main``: it is within the article.

    ``unlike``: its tag says that it holds no content, ``named``: its names say so. ``home`` is the node that it hangs
    below in the tree, its parent unless that lies too deep.
    """

    __slots__ = ("parent", "home", "depth", "path", "label", "children", "blocks", "aside", "unlike", "named", "main")

    def __init__(self, label: str, parent: Node | None, unlike: bool = False, named: bool = False, main: bool = False):
        self.parent, self.label, self.children, self.blocks = parent, label, [], []
        self.home = parent.below() if parent else None
        self.depth = self.home.depth + 1 if parent else 0
        self.path = f"{self.home.path}/{label}" if parent else label
        self.aside, self.unlike, self.named, self.main = False, unlike, named, main

    def below(self) -> Node:
        """The node that elements within this one hang below."""
        return self if self.depth < DEEPEST else self.home


def parse(page: str) -> tuple[Node, list[tuple[Node, str]]]:
    """The tree of a page, and its blocks of text in page order with the node that each belongs to."""
    root = Node("", None)
    stack, blocks, held, nodes, code = [("", root)], [], [], [], False

    def close() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            stack[-1][1].blocks.append(text)
            blocks.append((stack[-1][1], text))

    for token in TOKEN.finditer(page):
        if token["text"]:
            held.append(token["text"])
            continue
        if not token["tag"]:
            continue
        tag, attributes = token["tag"].lower(), token["more"]
        names = set()
        if attributes and not token["end"]:
            names = {n for m in NAMES.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").lower().replace("_", "-").split()}
        named = tag not in WHOLE and bool(names & ASIDE_NAMES)
        if tag in INLINE:
            if tag == "code":
                code = not token["end"]
            named = named and not code and all(name != "pre" for name, _ in stack)  # names in listings tell kinds of code
        else:
            code = False
        if tag in INLINE and not named:
            if tag == "br":
                held.append(" ")
            if not (token["end"] and any(name == tag for name, _ in stack)):
                continue
        close()
        if token["end"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                del stack[depth:]
            continue
        if tag in VOID:
            continue
        if tag not in INLINE and stack[-1][0] == "p":
            stack.pop()
        elif stack[-1][0] in ENDED_BY.get(tag, ()):
            stack.pop()
        parent = stack[-1][1]
        label = ".".join([tag, *sorted({w for n in names for w in re.split(r"[^a-z]+", n) if w})])
        named = named or (tag not in WHOLE and not parent.main and bool(names & HEADS))
        last = next(reversed(parent.below().children), None)
        if last is None or (last.parent, last.label, last.named) != (parent, label, named):
            main = parent.main or tag in MAIN
            last = Node(label, parent, tag in ASIDE or (not main and tag in HEADS), named, main)
            nodes.append(last)
            parent.below().children.append(last)
        stack.append((tag, last))
    close()
    set_aside(nodes)
    if not any(node.main and not node.aside for node, _ in blocks):
        trust_articles(nodes, blocks)
    return root, blocks


def set_aside(nodes: list[Node]) -> None:
    for node in nodes:  # parents come first
        node.aside = node.unlike or node.named or node.parent.aside


def trust_articles(nodes: list[Node], blocks: list[tuple[Node, str]]) -> None:
    """Where all articles are in elements whose names say that they hold no content, believe the larger part of the page.

    Comments and teasers are often articles too, and a few pages wrap the real one in an element of such a name."""
    within = sum(len(text) for node, text in blocks if node.main)
    if within > sum(len(text) for node, text in blocks if not node.aside):
        for node in nodes:
            above = node.parent
            while node.main and above is not None and not above.main:
                above.named, above = False, above.parent
        set_aside(nodes)


def mark(text: str) -> int:
    return zlib.crc32(text.encode("utf-8", "replace"))


def template_of(node: Node) -> list:
    """[label, pages, blocks on all pages, children] for a single page."""
    return [node.label, 1, sorted({mark(b) for b in node.blocks}), [template_of(c) for c in node.children]]


def aligned(left: list, right: list) -> list[tuple[int, int]]:
    """Simple tree matching: pairs of children, in order and of equal labels, that match the most nodes below them."""
    def matched(a: list, b: list) -> int:
        return 1 + table(a[3], b[3])[0][0] if a[0] == b[0] else 0

    def table(a: list, b: list) -> list[list[int]]:
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i in range(len(a) - 1, -1, -1):
            for j in range(len(b) - 1, -1, -1):
                below = matched(a[i], b[j])
                best[i][j] = max(best[i + 1][j], best[i][j + 1], below and below + best[i + 1][j + 1])
        return best

    if [x[0] for x in left] == [x[0] for x in right]:
        return [(i, i) for i in range(len(left))]
    best, pairs, i, j = table(left, right), [], 0, 0
    while i < len(left) and j < len(right):
        if best[i][j] == best[i + 1][j]:
            i += 1
        elif best[i][j] == best[i][j + 1]:
            j += 1
        else:
            pairs.append((i, j))
            i, j = i + 1, j + 1
    return pairs


def merge(template: list, other: list) -> list:
    """Align two templates of a host; the first one takes the second one up."""
    template[1], template[2] = template[1] + other[1], sorted(set(template[2]) & set(other[2]))
    pairs = dict(map(reversed, aligned(template[3], other[3])))
    children, at = [], 0
    for j, child in enumerate(other[3]):
        if j in pairs:
            children += template[3][at:pairs[j]]
            children.append(merge(template[3][pairs[j]], child))
            at = pairs[j] + 1
        else:
            children.append(child)
    template[3] = children + template[3][at:]
    return template


def constants(template: list, above: str | None = None, least: int = 0) -> list[str]:
    """Path and mark of each block that most of a host's different pages share at a place."""
    label, pages, shared, children = template
    path = label if above is None else f"{above}/{label}"
    least = least or max(LEAST_PAGES, pages // 2 + 1)  # the root is on all pages
    own = [f"{path} {m}" for m in shared] if pages >= least else []
    return own + [x for c in children for x in constants(c, path, least)]


def content_of(blocks: list[tuple[Node, str]]) -> list[tuple[Node, str]]:
    """The blocks of the article, or without one all that are not aside."""
    blocks = [(node, text) for node, text in blocks if not node.aside]
    return [x for x in blocks if x[0].main] or blocks


def main_text(page: str, fixed: set[str]) -> str:
    """The content blocks of a page, one a line; ``fixed`` are the ``constants`` of its host.

    An article keeps them, as its paragraphs may well recur on other pages.
    """
    return "\n".join(text for node, text in content_of(parse(page)[1])
                     if node.main or f"{node.path} {mark(text)}" not in fixed)


def near_copies(left: dict[str, int], right: dict[str, int]) -> bool:
    """Whether two pages, as the lengths of their content blocks by mark, share half of the longer one's text."""
    return 2 * sum(n for m, n in left.items() if m in right) >= max(sum(left.values()), sum(right.values()))


def take_up(pages: list[list], page: list) -> None:
    """Add a page [rank, lengths of blocks, template] to the ``HOST_PAGES`` different ones of the lowest ranks."""
    same = [p for p in pages if near_copies(p[1], page[1])]
    if any(p[0] <= page[0] for p in same):
        return
    pages[:] = sorted([*(p for p in pages if p not in same), page], key=lambda p: p[0])[:HOST_PAGES]


def _pages_to_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, list] = {}
    count = 0
    for batch in batches:
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            own, rank = held.setdefault(host, []), mark(page)
            if len(own) == HOST_PAGES and rank >= own[-1][0]:
                continue
            root, blocks = parse(page)
            lengths = {str(mark(text)): len(text) for _, text in content_of(blocks)}
            if not lengths:
                continue
            count -= len(own)
            take_up(own, [rank, lengths, template_of(root)])
            count += len(own)
            if count >= HELD_PAGES:
                yield _packed(held)
                held, count = {}, 0
    yield _packed(held)


def _packed(held: dict[str, list]) -> pa.RecordBatch:
    held = {host: pages for host, pages in held.items() if pages}
    return pa.RecordBatch.from_arrays([pa.array(held, pa.string()), pa.array(map(json.dumps, held.values()), pa.string())], ["host", "pages"])


def _trees_to_constants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align the different pages of each host, whose rows follow each other."""
    def found(host, pages):
        template = reduce(merge, [p[2] for p in pages])
        return pa.RecordBatch.from_arrays([pa.array([host]), pa.array([constants(template)], pa.list_(pa.string()))], ["host", "fixed"])

    host, pages = None, []
    for batch in batches:
        for own, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if own != host:
                if pages:
                    yield found(host, pages)
                host, pages = own, []
            for page in json.loads(part):
                take_up(pages, page)
    if pages:
        yield found(host, pages)


def host_constants(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(host, fixed): what the different pages of each host have in common, for hosts where anything is.

    Tasks choose different pages among those that they hold, host by host; only the trees of these are shuffled. A
    host with very many pages thus sends a few small trees per task.
    """
    rows = pages.select(host_of(F.col(url_col)).alias("host"), F.coalesce(html_col, F.lit("")).alias("page"))
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    trees = rows.mapInArrow(_pages_to_trees, "host string, pages string")
    return trees.repartition(parts, "host").sortWithinPartitions("host", "pages").mapInArrow(
        _trees_to_constants, "host string, fixed array<string>").where(F.size("fixed") > 0)


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with their main text in column ``out`` (replaced if there is one).

    Blocks are in page order, one a line, with single spaces. A null or empty page has an empty text. Pages
    without a url form a host of their own; repeated rows each keep their text. Without an ``article`` or
    ``main`` element, all content slots of the page count.
    """
    @F.arrow_udf("string")
    def text_of(pages: pa.Array, fixed: pa.Array) -> pa.Array:
        return pa.array([main_text(p, set(f or ())) for p, f in zip(pages.to_pylist(), fixed.to_pylist())], pa.string())

    fixed = host_constants(pages, url_col, html_col).select(
        F.col("host").alias("__host"), F.col("fixed").alias("__fixed"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("__part"))
    part = F.pmod(F.xxhash64(url_col, html_col), F.lit(SPREAD))
    joined = pages.join(fixed, (host_of(F.col(url_col)) == F.col("__host")) & (part == F.col("__part")), "left")
    return joined.withColumn(out, text_of(F.coalesce(html_col, F.lit("")), "__fixed")).select(*[c for c in pages.columns if c != out], out)


def extract_page_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of all ``pages``: page_id, url, text, n_chars."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
