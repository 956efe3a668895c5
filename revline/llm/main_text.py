"""Main text of web pages by wrapper induction.

A few pages of each host are parsed into trees of block elements; the largest tree is the host's wrapper. Every page is
aligned with it by simple tree matching, which tells the place of each text block. A place whose texts keep coming back in
different articles of the host is constant and belongs to the site's template. A place where articles have texts of their
own is a slot for content: there a text is left out only if most articles have it, so headings that some articles share
stay. Repeated articles count once. Elements that never hold an article (navigation, forms, adverts,
comments and so on) are left out by their names whatever the wrapper says, so a host with a single page gets a result too.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from revline.llm.storage import stored
from revline.llm.url_filter import host_of

SAMPLE_PAGES = 12
#: A text is template if it stands in so many articles of the host, and in this share of those with text at its place.
LEAST_ARTICLES = 3
TEMPLATE_SHARE = 0.05
#: Where at least this share of articles has a text of its own, only texts of more than this share are template.
SLOT_SHARE = 0.5
#: Texts that make up a smaller share of a page, like a date or a counter, do not tell its article from another.
ARTICLE_SHARE = 0.1
BROADCAST_BYTES = 32 << 20

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
NEVER_CONTENT = set("aside audio button canvas dialog footer form head iframe menu nav noscript object option select "
                    "svg template textarea title video".split())
NEVER_CONTENT_NAMES = re.compile(
    r"(?:^|\s)(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|footer|masthead|menu|nav\w*|newsletter|"
    r"notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|\s)", re.I)
#: Elements that hold the article. Names never leave them out, nor what is around them.
HOLDS_CONTENT = {"html", "body", "main", "article"}
#: An opening tag closes these open elements if they are the innermost block.
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
          "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*>|"
    # Quotes count only where a value begins, as in title="a > b"; those in title=it's do not.
    r"<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>]*+))*+)(?:>|\Z)", re.I | re.S)
_ATTRIBUTE = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACE = re.compile(r"\s+")


class Node:
    """A block element. Neighbouring elements of the same kind without blocks inside share one node."""

    __slots__ = ("tag", "key", "parent", "children", "content", "named", "shape")

    def __init__(self, tag: str, key: str, parent: Node | None, content: bool):
        self.tag, self.key, self.parent, self.content = tag, key, parent, content
        self.children: list[Node] = []
        self.named = False
        self.shape = 0


def parse(page: str) -> tuple[Node, list[tuple[Node, str]]]:
    """The page's tree and its text blocks in page order, without elements that never hold content."""
    root = node = Node("", "", None, True)
    blocks: list[tuple[Node, str]] = []
    parts: list[str] = []

    def flush() -> None:
        if parts:
            text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
            parts.clear()
            if text:
                blocks.append((node, text))

    at = 0
    for tag in _TAG.finditer(page):
        if node.content and tag.start() > at:
            parts.append(page[at:tag.start()])
        at = tag.end()
        if not tag["name"]:
            continue
        name = tag["name"].lower()
        if name in VOID:
            if name == "br" and node.content:
                parts.append(" ")
            elif name == "hr":
                flush()
        elif name not in INLINE:
            flush()
            if tag["end"]:
                up = node
                while up is not None and up.tag != name:
                    up = up.parent
                node = up.parent if up is not None else node
            else:
                while node.tag in CLOSES.get(name, ("p",)):
                    node = node.parent
                node = _opened(node, name, tag["rest"])
    if node.content:
        parts.append(page[at:])
    flush()
    for _, inner in _walk(root):
        inner.named |= inner.parent is not None and inner.parent.named
    return root, [(node, text) for node, text in blocks if not node.named]


def _opened(parent: Node, name: str, rest: str) -> Node:
    marks = " ".join(" ".join(a or b or c for _, a, b, c in _ATTRIBUTE.findall(rest)).split()) if "=" in rest else ""
    key = f"{name} {re.sub(r'[0-9]+', '', marks)}" if marks else name
    last = parent.children[-1] if parent.children else None
    if last is not None and last.key == key and not last.children:
        return last
    content = (parent.content and name not in NEVER_CONTENT
               and not (name == "header" and not _inside(parent, ("article", "main"))))
    node = Node(name, key, parent, content)
    parent.children.append(node)
    if name not in HOLDS_CONTENT:
        node.named = bool(NEVER_CONTENT_NAMES.search(marks))
    elif not _inside(parent, ("article",)):  # an article within an article is a comment or a teaser
        up = parent
        while up is not None:
            up.named = False
            up = up.parent
    return node


def _inside(node: Node | None, tags: tuple[str, ...]) -> bool:
    while node is not None and node.tag not in tags:
        node = node.parent
    return node is not None


def align(a: Node, b: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching: the largest order-preserving match of two trees, as its size and its pairs of nodes.

    Subtrees of the same shape are matched once, and no step calls itself, so pages may be long and deeply nested.
    """
    if a.key != b.key:
        return 0, []
    for root in (a, b):
        _set_shapes(root)
    known: dict[tuple[int, int], tuple[int, list[tuple[int, int]]]] = {}
    todo = [(a, b)]
    while todo:
        x, y = todo[-1]
        if (x.shape, y.shape) not in known:
            left, right = ({c.shape: c for c in node.children}.values() for node in (x, y))
            missing = [] if x.shape == y.shape else [
                (c, d) for c in left for d in right
                if c.key == d.key and c.shape != d.shape and (c.shape, d.shape) not in known]
            if missing:
                todo += missing
                continue
            known[x.shape, y.shape] = _match_children(x, y, known)
        todo.pop()
    pairs = [(a, b)]
    for x, y in pairs:  # grows as it goes
        if x.shape == y.shape:
            pairs += zip(x.children, y.children)
        else:
            pairs += ((x.children[i], y.children[j]) for i, j in known[x.shape, y.shape][1])
    return len(pairs), pairs


def _set_shapes(root: Node) -> None:
    """Give equal subtrees the same number."""
    if not root.shape:
        for _, node in reversed(list(_walk(root))):
            node.shape = xxhash.xxh64_intdigest(f"{node.key}\n{[c.shape for c in node.children]}") or 1


def _match_children(x: Node, y: Node, known: dict) -> tuple[int, list[tuple[int, int]]]:
    """Size of the match of two nodes of one kind, and the places of their matched children."""
    if x.shape == y.shape:
        return sum(1 for _ in _walk(x)), []
    own, other = x.children, y.children
    first, last = 0, min(len(own), len(other))
    while first < last and own[first].shape == other[first].shape:
        first += 1
    after = 0
    while after < last - first and own[-1 - after].shape == other[-1 - after].shape:
        after += 1
    same = [(k, k) for k in range(first)] + [(len(own) - k, len(other) - k) for k in range(after, 0, -1)]
    size = 1 + sum(_size(own[i], own[i], known) for i, _ in same)
    own, other = own[first:len(own) - after], other[first:len(other) - after]
    if not own or not other:
        return size, same

    sizes: dict[int, np.ndarray] = {}
    best, skips = np.zeros(len(other) + 1, np.int64), []
    for child in own:
        if child.shape not in sizes:
            sizes[child.shape] = np.array([_size(child, c, known) for c in other])
        now = best.copy()
        np.maximum(now[1:], best[:-1] + sizes[child.shape], out=now[1:])
        np.maximum.accumulate(now, out=now)
        skips.append((np.packbits(now == best), np.packbits(now[1:] == now[:-1])))
        best = now
    i, j = len(own), len(other)
    while i and j:
        if _bit(skips[i - 1][0], j):
            i -= 1
        elif _bit(skips[i - 1][1], j - 1):
            j -= 1
        else:
            i, j = i - 1, j - 1
            same.append((first + i, first + j))
    return size + int(best[-1]), same


def _size(x: Node, y: Node, known: dict) -> int:
    if x.key != y.key:
        return 0
    if not x.children or not y.children:
        return 1
    if (x.shape, y.shape) not in known:  # only of equal shapes
        known[x.shape, y.shape] = _match_children(x, y, known)
    return known[x.shape, y.shape][0]


def _bit(packed: np.ndarray, k: int) -> int:
    return packed[k >> 3] >> (7 - (k & 7)) & 1


def induce(pages: list[str]) -> str:
    """The wrapper of a host's sample pages: the largest tree, one line per node with depth and key."""
    trees = [list(_walk(parse(page)[0])) for page in pages]
    return "\n".join(f"{depth} {node.key}" for depth, node in max(trees, key=len, default=[]))


def _walk(root: Node) -> Iterator[tuple[int, Node]]:
    """All nodes with their depth, parents before their children."""
    left = [(0, root)]
    while left:
        depth, node = left.pop()
        yield depth, node
        left += [(depth + 1, child) for child in reversed(node.children)]


@lru_cache(4096)
def _wrapper(lines: str) -> tuple[Node, dict[int, int]]:
    """The wrapper's tree and the number of each node in it."""
    path: list[Node] = []
    numbers: dict[int, int] = {}
    root = Node("", "", None, True)
    for line in lines.split("\n"):
        depth, key = line.split(" ", 1)
        del path[int(depth):]
        node = Node("", key, path[-1], True) if path else root
        if path:
            path[-1].children.append(node)
        path.append(node)
        numbers[id(node)] = len(numbers)
    return root, numbers


def _code(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def placed_blocks(page: str, wrapper: str) -> list[tuple[Node, str, int, int]]:
    """The page's text blocks: node, text, place on the host's pages, and a code of place and text.

    A place is the number of the aligned node of the wrapper. Nodes that the wrapper lacks are placed by their path.
    """
    root, blocks = parse(page)
    tree, numbers = _wrapper(wrapper)
    places = {id(own): numbers[id(node)] for node, own in align(tree, root)[1]}
    paths: dict[int, int] = {id(None): 0}
    for _, node in _walk(root):
        paths[id(node)] = _code(f"{paths[id(node.parent)]} {node.key}")
    places = paths | places
    return [(node, text, places[id(node)], _code(f"{places[id(node)]} {text}")) for node, text in blocks]


def article_of(blocks: list[tuple[int, int]], recurring: list[int]) -> int:
    """What tells a page's article from others: its longest text among those that vary most on the host.

    `blocks` are codes and lengths, `recurring` the codes that come back on the host, rarest first. Where the other texts
    make up too little of the page, as on copies of one article, the rarest recurring ones count as well.
    """
    rank = {code: k for k, code in enumerate(recurring)}
    own = [(length, code) for code, length in blocks if code not in rank]
    size, needed = sum(length for length, _ in own), ARTICLE_SHARE * sum(length for _, length in blocks)
    for code, length in sorted((b for b in blocks if b[0] in rank), key=lambda b: rank[b[0]]):
        if size >= needed:
            break
        own.append((length, code))
        size += length
    return max(own)[1] if own else 0


def main_text(page: str | None, wrapper: str | None = None, template: list[int] | None = None) -> str:
    """A page's text blocks without those whose codes are in `template`, one per line. A null or empty page has none.

    Single words, such as a list item `yes`, come back in articles by chance. They stay beside other text of the page.
    """
    if not page:
        return ""
    if not wrapper or not template:
        return "\n".join(text for _, text in parse(page)[1])
    codes, blocks = set(template), placed_blocks(page, wrapper)
    with_own_text = {id(node) for node, _, _, code in blocks if code not in codes}
    return "\n".join(text for node, text, _, code in blocks
                     if code not in codes or (" " not in text and id(node) in with_own_text))


def extract_main_text(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """`pages` with a column `main_text`; a column of that name is replaced.

    The wrapper's tree comes from at most SAMPLE_PAGES pages a host, chosen by a hash; texts are counted over all pages.
    Pages with a null URL share the wrapper of the empty host. Null and empty pages have empty text.
    """
    page = F.col(html_column)
    known = pages.where(page.isNotNull()).select(host_of(F.col(url_column)).alias("host"), page.alias("html"))
    order = Window.partitionBy("host").orderBy(F.xxhash64("html"))
    sample = known.withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE_PAGES)
    wrappers = stored(sample.groupBy("host").agg(F.collect_list("html").alias("pages"))
                      .select("host", _induced("pages").alias("lines")), "wrappers")
    wrappers = stored(wrappers.join(_templates(known, wrappers), "host", "left"), "wrappers")
    size = F.octet_length("lines") + 8 * F.coalesce(F.size("codes"), F.lit(0))
    wrappers = _broadcast_if_small(wrappers, size).select(F.struct("host", "lines", "codes").alias("wrapper"))
    joined = pages.join(wrappers, host_of(F.col(url_column)) == F.col("wrapper.host"), "left")
    return joined.withColumn("main_text", _extracted(page, F.col("wrapper.lines"), F.col("wrapper.codes"))).drop("wrapper")


def _broadcast_if_small(hosts: DataFrame, size: Column) -> DataFrame:
    """A table with a row for each host, marked for a broadcast if its rows take few enough bytes."""
    total = hosts.agg(F.sum(F.octet_length("host") + size + 64)).first()[0] or 0
    return F.broadcast(hosts) if total <= BROADCAST_BYTES else hosts


def _templates(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Each host's template texts as `codes`. Pages with the same texts count once, and so do those of one article."""
    placed = pages.join(_broadcast_if_small(wrappers, F.octet_length("lines")), "host").select(
        "host", _placed("html", "lines").alias("blocks"))
    placed = stored(placed.distinct(), "blocks")
    often = _recurring(placed.select("host", F.explode("blocks").alias("b")))
    told = placed.join(_broadcast_if_small(often, 8 * F.size("codes")), "host").select(
        "host", _article("blocks", "codes").alias("article"),
        F.explode(F.filter("blocks", lambda b: b.code.isNull() | F.array_contains("codes", b.code))).alias("b"))
    return _recurring(told.groupBy("host", "article", "b.place", "b.code").agg(F.max("b.length").alias("length"))
                      .select("host", F.struct("place", "code", "length").alias("b")), template=True)


def _recurring(blocks: DataFrame, template: bool = False) -> DataFrame:
    """Per host the `codes` that come back at their place, rarest first; with `template` those of the template only.

    A null code counts the pages with any text there, and its length is their number of texts.
    """
    counts = stored(blocks.groupBy("host", "b.place", "b.code").agg(F.count("*").alias("n"), F.sum("b.length").alias("length"))
                    .where(F.col("n") >= LEAST_ARTICLES), "counts")
    places = counts.groupBy("host", "place").agg(
        F.max(F.when(F.isnull("code"), F.col("n"))).alias("total"),
        F.sum(F.when(F.isnull("code"), F.col("length")).otherwise(-F.col("n"))).alias("own"))
    is_slot = F.lit(template) & (F.col("own") >= SLOT_SHARE * F.col("total"))
    often = counts.where("code IS NOT NULL").join(places, ["host", "place"]).where(
        F.when(is_slot, F.col("n") > SLOT_SHARE * F.col("total")).otherwise(F.col("n") >= TEMPLATE_SHARE * F.col("total")))
    codes = often.groupBy("host").agg(F.sort_array(F.collect_list(F.struct("n", "code"))).alias("found"))
    return stored(codes.select("host", F.col("found.code").alias("codes")), "recurring")


@F.arrow_udf(StringType())
def _induced(pages: pa.Array) -> pa.Array:
    return pa.array([induce(sorted(p)) for p in pages.to_pylist()], pa.string())


@F.arrow_udf(ArrayType(StructType().add("place", LongType()).add("code", LongType()).add("length", IntegerType())))
def _placed(pages: pa.Array, wrappers: pa.Array) -> pa.Array:
    """Each page's distinct text blocks, and for each place with text an entry without code, with their number as length."""
    ends, rows = [0], []
    for page, wrapper in zip(pages.to_pylist(), wrappers.to_pylist()):
        blocks = placed_blocks(page, wrapper)
        own = {code: (place, code, len(text)) for _, text, place, code in blocks}.values()
        rows += own
        rows += ((place, None, n) for place, n in Counter(place for place, _, _ in own).items())
        ends.append(len(rows))
    places, codes, lengths = zip(*rows) if rows else ((), (), ())
    entries = pa.StructArray.from_arrays(
        [pa.array(places, pa.int64()), pa.array(codes, pa.int64()), pa.array(lengths, pa.int32())], ["place", "code", "length"])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), entries)


@F.arrow_udf(LongType())
def _article(blocks: pa.Array, recurring: pa.Array) -> pa.Array:
    return pa.array([article_of([(b["code"], b["length"]) for b in own if b["code"] is not None], codes)
                     for own, codes in zip(blocks.to_pylist(), recurring.to_pylist())], pa.int64())


@F.arrow_udf(StringType())
def _extracted(pages: pa.Array, wrappers: pa.Array, templates: pa.Array) -> pa.Array:
    return pa.array([main_text(*row) for row in zip(pages.to_pylist(), wrappers.to_pylist(), templates.to_pylist())], pa.string())
