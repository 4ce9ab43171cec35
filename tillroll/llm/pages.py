"""Main text of web pages by wrapper induction.

Pages of one host share a template. Their element trees are aligned by simple
tree matching and merged into one wrapper per host: an element whose text never
changes belongs to the template, one whose text varies is a slot. The article is
the container that holds most of the varying text; menus, adverts and the like
are slots too, and are told apart by their element, role or class name.

Only block elements are nodes, and neighbours of the same kind share one node of
the wrapper, so a wrapper stays small however many pages it has seen. It counts the
texts of such neighbours, which tells those of the template from parts of the article.
Containers that hold nothing but one of the same kind count as one, and a wrapper goes
LEVELS deep. A block at that depth is taken whole, so pages may be nested as deeply as they like.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*+>.*?(?:</\1\s*+>|\Z)
    |<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?>[^>"']++|"[^"]*"|'[^']*')*+)(?:>|\Z)
    |<[!?/a-zA-Z][^>]*+(?:>|\Z)""",
    re.S | re.I | re.X,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
WORDS = re.compile(r"[a-z]+|[A-Z][a-z]*")

#: How deep a wrapper goes.
LEVELS = 100

#: Elements that hold other blocks.
CONTAINERS = frozenset("html body div section article main header footer nav aside form td tr tbody table center".split())
#: Elements that hold text; blocks below them don't matter to the template.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl li dt dd pre blockquote figure figcaption address hr fieldset details".split())
#: Elements without an end.
VOID = frozenset("br hr img input meta link area base col embed source track wbr".split())
#: Elements that are never part of an article.
OUTSIDE = frozenset("nav footer aside form head menu dialog button".split())
#: Words that, as a class, id or role, mark what isn't part of an article.
OUTSIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus footer menu modal nav navbar navigation newsletter notice popup promo related replies search share "
    "sharing sidebar social sponsor sponsored subscribe".split()
)
#: Words about layout that may stand beside them. Any other word gives the name another subject: share-buttons, but share-price.
LAYOUT = frozenset(
    "area articles bar block bottom box button buttons card cards column container content form frame global group icons inner "
    "item items left link links list main outer overlay page panel posts primary region reply respond right row secondary "
    "section signup site slot sticky stories thread title toolbar top unit widget widgets wrap wrapper zone".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: Elements that hold the whole article, whatever their names say.
WHOLE = frozenset("html body main article".split())
#: Elements that are part of an article after all if most of the page's text is in them.
MAY_HOLD = CONTAINERS - OUTSIDE - WHOLE | {"form"}
TITLES = frozenset("h1 article main".split())

#: Texts that a node of a wrapper counts; those on most pages stay.
COUNTED = 64

Node = list  # [label, items]; items are texts and nodes in page order


def _names_outside(name: str) -> bool:
    words = {w.lower() for w in WORDS.findall(name)}
    return not OUTSIDE_NAMES.isdisjoint(words) and words <= OUTSIDE_NAMES | LAYOUT


def _label(tag: str, attributes: str) -> str:
    """The element's name, with a mark if its names say that it isn't part of an article."""
    if tag in OUTSIDE:
        return f"{tag}!"
    # The id of a heading repeats its words, so it says nothing about its place on the page.
    if "=" in attributes and tag not in WHOLE and tag not in HEADINGS:
        for found in NAMES.finditer(attributes):
            if any(map(_names_outside, (found[1] or found[2] or found[3] or "").split())):
                return f"{tag}!"
    return tag


def parse(page: str) -> Node:
    """The page's tree of block elements. Whatever is open at the end is closed there."""
    root: Node = ["page", []]
    open_nodes, at = [root], 0
    count: Counter[str] = Counter()  # open elements by name

    def close() -> str:
        tag = open_nodes.pop()[0].rstrip("!")
        count[tag] -= 1
        return tag

    for token in TOKEN.finditer(page):
        if token.start() > at:
            open_nodes[-1][1].append(page[at : token.start()])
        at = token.end()
        if token[3] is None:
            continue
        tag, ends = token[3].lower(), bool(token[2])
        if tag == "br":
            open_nodes[-1][1].append(" ")
        elif tag in CONTAINERS or tag in TEXT_BLOCKS or tag in OUTSIDE:
            if ends:
                if count[tag]:
                    while close() != tag:
                        pass
                continue
            if open_nodes[-1][0] == "p" or tag in ("li", "td", "tr", "dt", "dd") and tag == open_nodes[-1][0]:
                close()
            node: Node = [_label(tag, token[4]), []]
            open_nodes[-1][1].append(node)
            if tag not in VOID:
                open_nodes.append(node)
                count[tag] += 1
    if at < len(page):
        open_nodes[-1][1].append(page[at:])
    nodes = _nodes(root)
    _admit(root, nodes)
    for node in reversed(nodes):
        filled = [x for x in node[1] if not isinstance(x, str) or x.strip()]
        if len(filled) == 1 and filled[0][0] == node[0] and node[0] in CONTAINERS:
            node[1] = filled[0][1]
    return root


def _nodes(root: Node) -> list[Node]:
    """The node and all below it, each before those that it holds."""
    nodes = [root]
    for node in nodes:
        nodes += [item for item in node[1] if not isinstance(item, str)]
    return nodes


def _extents(nodes: list[Node]) -> dict[int, tuple[int, bool, bool, int, bool]]:
    """By node: text size, whether it holds paragraphs and titles; then size and titles with what may hold an article after all."""
    extents: dict[int, tuple[int, bool, bool, int, bool]] = {}
    for node in reversed(nodes):
        size, paragraphs, titles, all_size, all_titles = 0, False, False, 0, False
        for item in node[1]:
            if isinstance(item, str):
                size += len(item.strip())
                all_size += len(item.strip())
                continue
            below = extents[id(item)]
            outside = item[0].endswith("!")
            if not outside:
                size += below[0]
                paragraphs |= below[1] or item[0] == "p"
                titles |= below[2] or item[0] in TITLES
            if not outside or item[0][:-1] in MAY_HOLD:
                all_size += below[3]
                all_titles |= below[4] or item[0] in TITLES
        extents[id(node)] = size, paragraphs, titles, all_size, all_titles
    return extents


def _admit(page: Node, nodes: list[Node]) -> None:
    """Marks excluded elements that hold more text than the rest of the page with + instead of !.

    Long comments below an article stay out: title and paragraphs stand outside them.
    """
    if not any(n[0].endswith("!") and n[0][:-1] in MAY_HOLD for n in nodes):
        return
    extents = _extents(nodes)
    rest, paragraphs, titles = extents[id(page)][:3]
    waiting = [page]
    while waiting:
        for item in waiting.pop()[1]:
            if isinstance(item, str) or item[0] in TEXT_BLOCKS:
                continue
            if item[0].endswith("!"):
                size, has_paragraphs, has_titles, all_size, all_titles = extents[id(item)]
                if item[0][:-1] not in MAY_HOLD or all_size <= rest or paragraphs and titles and not all_titles:
                    continue
                item[0] = f"{item[0][:-1]}+"
                rest, paragraphs, titles = rest + size, paragraphs or has_paragraphs, titles or has_titles
            waiting.append(item)


def text_of(node: Node, without: frozenset[tuple[str, int]] = frozenset()) -> str:
    """The node's text in page order without what isn't part of an article, white space as single spaces."""
    parts: list[str] = []
    labels = {label for label, _ in without}
    waiting = [(item, 1) for item in reversed(node[1])]
    while waiting:
        item, level = waiting.pop()
        if isinstance(item, str):
            parts.append(item)
        elif not item[0].endswith("!") and not (level <= LEVELS and item[0] in labels and (item[0], _digest(item)) in without):
            parts.append(" ")
            waiting.append((" ", level))
            waiting += [(below, level + 1) for below in reversed(item[1])]
    return " ".join(html.unescape("".join(parts)).split())


def _digest(node: Node) -> int:
    return crc32(text_of(node).encode())


def outline(node: Node, level: int = 0) -> list:
    """A page's own wrapper: [label, pages, text length, varying text length, digest or None, children, pages by digest]."""
    children: list = []
    if level < LEVELS and node[0].rstrip("!") not in TEXT_BLOCKS and not node[0].endswith("!"):
        for item in node[1]:
            if not isinstance(item, str):
                own = outline(item, level + 1)
                if children and children[-1][0] == own[0]:
                    children[-1] = _join(children[-1], own, 0)
                else:
                    children.append(own)
    text = text_of(node)
    digest = crc32(text.encode())
    return [node[0], 1, len(text), 0, digest, children, {str(digest): 1} if node[0].rstrip("+") in CONTAINERS else {}]


def _join(a: list, b: list, pages: int) -> list:
    """Two matched nodes as one. Texts that differ make a slot."""
    same = a[4] is not None and a[4] == b[4]
    varying = 0 if same else (a[3] if a[4] is None else a[2]) + (b[3] if b[4] is None else b[2])
    counts = a[6] | {d: n + a[6].get(d, 0) if pages else 1 for d, n in b[6].items()}
    if pages and len(counts) > COUNTED:
        counts = dict(sorted(counts.items(), key=lambda x: -x[1])[:COUNTED])
    return [a[0], a[1] + pages, a[2] + b[2], varying, a[4] if same else None, merge_children(a[5], b[5], pages), counts]


def matching(a: list, b: list) -> int:
    """Simple tree matching: the most pairs of nodes that two trees have in common, order and ancestry kept."""
    return 1 + _table(a[5], b[5])[-1][-1] if a[0] == b[0] else 0


def _table(a: list, b: list) -> list[list[int]]:
    rows = [[0] * (len(b) + 1)]
    for x in a:
        row = [0]
        for j, y in enumerate(b):
            row.append(max(rows[-1][j + 1], row[j], rows[-1][j] + matching(x, y)))
        rows.append(row)
    return rows


def merge_children(a: list, b: list, pages: int) -> list:
    """The children of two matched nodes: pairs joined, the others kept in order."""
    if not a or not b:
        return a or b
    if [x[0] for x in a] == [y[0] for y in b]:
        return [_join(x, y, y[1] if pages else 0) for x, y in zip(a, b, strict=True)]
    rows, i, j, out = _table(a, b), len(a), len(b), []
    while i and j:
        if rows[i][j] == rows[i - 1][j]:
            i -= 1
            out.append(a[i])
        elif rows[i][j] == rows[i][j - 1]:
            j -= 1
            out.append(b[j])
        else:
            i, j = i - 1, j - 1
            out.append(_join(a[i], b[j], b[j][1] if pages else 0))
    return a[:i] + b[:j] + out[::-1]


def merge(a: list, b: list) -> list:
    """One wrapper for the pages of both."""
    return _join(a, b, b[1])


def article_path(wrapper: list) -> tuple[tuple[str, ...], frozenset[tuple[str, int]]]:
    """Labels from the page down to the article, and the template blocks inside it by label and digest."""
    weight = lambda node: 0 if node[0].endswith("!") else (node[3] if node[4] is None else 0) + node[2] / 1000
    fixed = lambda node: {(node[0], int(d)) for d, n in node[6].items() if node[1] > 1 and n >= 0.9 * node[1]}
    path, node, template = [], wrapper, set()
    while node[0] not in ("article", "main") and not any(c[0] in ("h1", "h2", "p") for c in node[5]):
        inner = [c for c in node[5] if c[0].rstrip("+") in CONTAINERS and weight(c)]
        best = max(inner, key=lambda c: (c[0] in ("article", "main"), weight(c)), default=None)
        own = node[2] - sum(c[2] + node[1] for c in node[5] if not c[0].endswith("!"))
        if best is None or best[0] not in ("article", "main") and (weight(best) < 0.6 * weight(node) or own > 0.1 * node[2]):
            break
        path.append(best[0])
        node = best
        if node[4] is None:
            template |= fixed(node)
    if node[4] is None:
        template = template.union(*map(fixed, node[5]))
    return tuple(path), frozenset(template)


def find(page: Node, path: tuple[str, ...], without: frozenset[tuple[str, int]] = frozenset()) -> Node | None:
    """The page's node at the path. Several that fit become one, without those of the template.

    An element that holds most of the text on the host's other pages may be too short for that on this one.
    """
    for label in path:
        found = [c for c in page[1] if not isinstance(c, str) and c[0] == label]
        if not found and label.endswith("+"):
            found = [c for c in page[1] if not isinstance(c, str) and c[0] == f"{label[:-1]}!"]
            found = [max(found, key=lambda c: len(text_of(c)))] if found else []
        if not found:
            return None
        if len(found) > 1:
            found = [c for c in found if (label, _digest(c)) not in without] or found
        page = found[0] if len(found) == 1 else [label, [x for c in found for x in (*c[1], " ")]]
    return page


_article_path = lru_cache(4096)(lambda wrapper: article_path(json.loads(wrapper)))


def main_text(page: str | None, wrapper: str | None) -> str:
    """The article of a page. A page that doesn't fit its host's wrapper is taken as a host of its own."""
    if not page:
        return ""
    tree = parse(page)
    path, fixed = _article_path(wrapper) if wrapper else ((), frozenset())
    node = find(tree, path, fixed) if path else None
    if node is None:
        path, fixed = article_path(outline(tree))
        node = find(tree, path)
    return text_of(node or tree, fixed)


def host(url: Column) -> Column:
    """The host of a URL in lower case; empty if it has none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) over all pages (url, html): merged within each task first, then for each host."""

    def merged(batches: Iterator[pa.RecordBatch], read: bool) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, list] = {}
        for batch in batches:
            for name, content in zip(batch["host"].to_pylist(), batch["content"].to_pylist(), strict=True):
                own = outline(parse(content)) if read else json.loads(content)
                wrappers[name] = merge(wrappers[name], own) if name in wrappers else own
        yield pa.record_batch(
            [pa.array(list(wrappers), pa.string()), pa.array(map(json.dumps, wrappers.values()), pa.string())], ["host", "content"]
        )

    schema = "host string, content string"
    by_task = pages.where("html is not null").select(host(F.col("url")).alias("host"), F.col("html").alias("content"))
    parts = by_task.mapInArrow(lambda batches: merged(batches, read=True), schema)
    whole = parts.repartition("host").mapInArrow(lambda batches: merged(batches, read=False), schema)
    return whole.select("host", F.col("content").alias("wrapper"))


def extract(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of pages (page_id, url, html).

    NULL and empty pages, and pages without an article, have an empty text.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p.as_py(), w.as_py()) for p, w in zip(batch["html"], batch["wrapper"], strict=True)]
            sizes = pa.array([len(t) for t in texts], pa.int64())
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string()), sizes], ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), "url", "html", host(F.col("url")).alias("host"))
    return rows.join(wrappers, "host", "left").select("page_id", "url", "html", "wrapper").mapInArrow(
        read, "page_id long, url string, text string, n_chars long"
    )
