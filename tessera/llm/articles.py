"""Main text of web pages by wrapper induction.

Pages of one host share a template.  Their block trees are aligned by simple tree
matching and merged into a wrapper: nodes that read the same on all pages are template,
slots whose text varies hold content.  The part of a page that holds most of its varying text is
its main part.  All text there stays, also headings that every page repeats.  Outside it only varying text
stays, and what is marked as menu, advert, comment and the like goes everywhere.
"""

from __future__ import annotations

import html
import pickle
import re
from collections import Counter
from collections.abc import Generator, Iterator
from functools import cache
from math import isqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.url_rules import host_of
from tessera.session import ship_package, stage

# Elements that never hold article text.
SKIPPED = frozenset(
    "aside button canvas datalist dialog footer form head header iframe input menu nav noscript object"
    " script select style svg template textarea title".split()
)
# A class, id or role made up of these words marks an element as something other than the article.
ASIDES = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies disclaimer disqus footer form header menu modal nav navbar navigation newsletter notice"
    " notification pagination popup promo promotion related replies search share sharing sidebar signup social"
    " sponsor sponsored subscribe toolbar widget".split()
)
# Words that may stand beside them in such a name.
BESIDE = frozenset(
    "area bar block bottom box button buttons container footer global inner left links list main posts primary right section site"
    " slot top unit wrap wrapper".split()
)
# The words among them that mark even an article element as a reader's comment.
REMARKS = frozenset("comment comments replies reply".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr"
    " math mfrac mi mn mo mroot mrow ms mspace msqrt mstyle msub msubsup msup mtext".split()
)
# Names that hide an inline element; others, such as a share of prose in a link, say too little.
ADVERTS = frozenset("ad ads advert advertisement advertising promo promotion sponsor sponsored".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that come in lists; of others, more than LONG_RUN alike in a row make a list.
REPEATED = frozenset("p li dt dd tr td th h1 h2 h3 h4 h5 h6 blockquote pre figure option".split())
LONG_RUN = 4
# Elements whose content is text up to their own end tag.
RAW = "script|style|textarea|title|noscript|iframe|template"
# Different texts remembered per node.
VARIANTS = 8
# Siblings a wrapper node remembers beyond twice the usual number on a page; the rarest go first.
SPARE_SIBLINGS = 48
# Share of the varying text that the main part of a page must hold.
MOST = 0.8
# First merges per host, so that no task merges all pages of a large one.
SHARES = 32
# Rows of an alignment that are worked out together, at least.
STRIP = 64
_PRIME, _BASE = (1 << 61) - 1, 0x1F3D5B79A2C4E681

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)|<(?P<close>/?)(?P<tag>[a-zA-Z][\w:-]*)(?P<attrs>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_SPACE = re.compile(r"\s+")


@cache
def tells(name: str, words: frozenset[str]) -> bool:
    """Whether a whole name says one of the words, as nav-bar does and has-sidebar does not."""
    parts = [x for x in re.split(r"[^a-z0-9]+", name) if x]
    return "".join(parts) in words or (not words.isdisjoint(parts) and words.union(BESIDE).issuperset(parts))


class Block:
    """An element of a page that starts a new line, with its own text and its child blocks."""

    __slots__ = ("aside", "children", "groups", "kind", "node", "parent", "pieces", "remark", "tag", "text")

    def __init__(self, tag: str, names: list[tuple[str, str]], parent: Block | None, headline: bool = False) -> None:
        self.tag, self.parent = tag, parent
        told = [(what, name) for what, value in names for name in value.lower().split()]
        # Ids and numbered classes differ from page to page.
        self.kind = " ".join([tag, *(name for what, name in told if what != "id" and not re.search(r"\d", name))])
        self.remark = tag not in ("body", "html", "main") and any(tells(name, REMARKS) for _, name in told)
        plain = tag in ("article", "body", "html", "main")
        self.aside = (tag in SKIPPED and not headline) or self.remark or (not plain and any(tells(name, ASIDES) for _, name in told))
        self.pieces: list[str] = []  # runs of text between child blocks
        self.children: list[Block | str] = []

    def close_text(self) -> None:
        """End the current line of text."""
        if self.pieces:
            line = _SPACE.sub(" ", html.unescape("".join(self.pieces))).strip()
            if line:
                self.children.append(line)
            self.pieces = []


def _names_in(attrs: str) -> list[tuple[str, str]]:
    """The class, id and role of an element."""
    return [(m[0].lower(), m[1] or m[2] or m[3]) for m in _NAMES.findall(attrs)]


def _is_advert(attrs: str) -> bool:
    return any(tells(name, ADVERTS) for _, value in _names_in(attrs) for name in value.lower().split())


def parse(page: str) -> Block:
    """The tree of blocks of a page, however broken its markup."""
    root = now = Block("", [], None)
    opened, at = Counter(), 0
    hidden, inside = "", 0  # an inline advert that is open, and how many elements of its tag
    for token in _TOKEN.finditer(page):
        if token.start() > at and not hidden:
            now.pieces.append(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if hidden:
                inside += (tag == hidden) * (-1 if token["close"] else 1)
                hidden = hidden if inside else ""
            elif tag in ("br", "img"):
                now.pieces.append(" ")
            elif token["attrs"] and tag not in EMPTY and _is_advert(token["attrs"]):
                hidden, inside = tag, 1
            continue
        hidden = ""  # a block ends an inline element that was left open
        now.close_text()
        if token["close"]:
            while opened[tag]:
                opened[now.tag] -= 1
                now, last = now.parent, now
                if last.tag == tag:
                    break
            continue
        while now.tag in ("p", "li", "dt", "dd", "td", "th", "tr", "option") and (now.tag == "p" or now.tag == tag):
            opened[now.tag] -= 1
            now = now.parent
        # The header of an article holds its headline.
        block = Block(tag, _names_in(token["attrs"]), now, headline=tag == "header" and opened["article"] > 0)
        now.children.append(block)
        if tag not in EMPTY:
            opened[tag] += 1
            now = block
    now.pieces.append(page[at:])
    while now is not None:
        now.close_text()
        now = now.parent
    _free_content(root)
    return root


def blocks_of(root: Block, asides: bool = False) -> list[Block]:
    """A block and all blocks in it, parents first."""
    found, left = [], [root]
    while left:
        now = left.pop()
        found.append(now)
        left += [c for c in reversed(now.children) if isinstance(c, Block) and (asides or not c.aside)]
    return found


def _free_content(root: Block) -> None:
    """Unmark asides that hold the main part of the page, such as a form around all of it.

    Lists do not count here, as menus are lists.
    """
    everything = blocks_of(root, asides=True)
    own = {id(b): 0 if b.tag == "li" else sum(len(c) for c in b.children if isinstance(c, str)) for b in everything}
    outside = sum(own[id(b)] for b in blocks_of(root))
    half = sum(own.values()) / 2
    holds = set()
    for b in reversed(everything):
        if b.aside and (b.tag == "form" or b.tag not in SKIPPED):
            article = id(b) in holds and b.tag != "article"
            if own[id(b)] > outside and (article or (own[id(b)] > half and not b.remark)):
                b.aside = False
        if b.parent and not b.aside:
            own[id(b.parent)] += own[id(b)]
            if b.tag in ("article", "main") or id(b) in holds:
                holds.add(id(b.parent))


def lines(block: Block) -> Iterator[str]:
    """The text lines of a block in page order, without asides."""
    left: list[Block | str] = [block]
    while left:
        now = left.pop()
        if isinstance(now, str):
            yield now
        elif not now.aside or now is block:
            left += reversed(now.children)


# A wrapper node is [kind, pages, texts, characters, children]: how many pages have it, hashes
# of up to VARIANTS different texts, and the summed length of its text.


def skeleton(root: Block) -> list:
    """The wrapper node of one page's block; every block in it gets its own and the `groups` its child nodes stand for.

    Lists of siblings of the same kind are one repeated node.
    """
    for block in reversed(blocks_of(root)):
        groups: list[list[Block]] = []
        parts = []
        for child in block.children:
            if isinstance(child, str):
                parts.append((xxhash.xxh3_64_intdigest(child.encode("utf-8", "replace")) % _PRIME, 1, len(child)))
            elif not child.aside:
                parts.append(child.text)
                if groups and groups[-1][0].kind == child.kind:
                    groups[-1].append(child)
                else:
                    groups.append([child])
        block.groups = [
            part for g in groups for part in ([g] if g[0].tag in REPEATED or len(g) > LONG_RUN else [[b] for b in g])
        ]
        block.text = _joined(parts)
        below = [g[0].node if len(g) == 1 else _node(g[0].kind, _joined([b.text for b in g]), []) for g in block.groups]
        block.node = _node(block.kind, block.text, below)
    return root.node


def _joined(parts: list[tuple[int, int, int]]) -> tuple[int, int, int]:
    """Hash, number of lines and length of texts in a row; the hash depends on the lines alone."""
    value = count = size = 0
    for more, n, length in parts:
        value, count, size = (value * pow(_BASE, n, _PRIME) + more) % _PRIME, count + n, size + length
    return value, count, size


def _node(kind: str, text: tuple[int, int, int], children: list) -> list:
    return [kind, 1, {text[0]}, text[2], children]


def run(task: Generator):
    """The result of a recursive function that yields its inner calls; trees can be deeper than Python's stack."""
    stack, value = [task], None
    while stack:
        try:
            stack.append(stack[-1].send(value))
            value = None
        except StopIteration as done:
            stack.pop()
            value = done.value
    return value


class CommonTrees:
    """Sizes of the common trees of two wrappers' nodes; nodes with equal trees of kinds below them share these."""

    __slots__ = ("numbers", "shapes", "sizes")

    def __init__(self) -> None:
        self.shapes: dict[int, int] = {}  # by a node's id
        self.numbers: dict[tuple, int] = {}  # by a node's kind and its children's shapes
        self.sizes: dict[tuple[int, int], int] = {}  # by two shapes

    def shape(self, node: list) -> int:
        """The number of the tree of kinds that starts at a node."""
        found, left = [], [node]
        while left:
            now = left.pop()
            if id(now) not in self.shapes:
                found.append(now)
                left += now[4]
        for now in reversed(found):
            tree = (now[0], *(self.shapes[id(x)] for x in now[4]))
            self.shapes[id(now)] = self.numbers.setdefault(tree, len(self.numbers))
        return self.shapes[id(node)]


def match_children(a: list[list], b: list[list], known: CommonTrees) -> Generator:
    """The best order-preserving pairs of equal kind, by the size of the common tree below them."""
    if [x[0] for x in a] == [x[0] for x in b]:
        return [(i, i) for i in range(len(a))]
    if {x[0] for x in a}.isdisjoint(y[0] for y in b):
        return []
    left, right = [known.shape(x) for x in a], [known.shape(y) for y in b]
    rows, columns = dict(zip(left, a, strict=True)), dict(zip(right, b, strict=True))
    sizes = np.zeros((len(rows), len(columns)), np.int64)
    for i, x in enumerate(rows.values()):
        for j, y in enumerate(columns.values()):
            if x[0] == y[0]:
                sizes[i, j] = yield common_size(x, y, known)
    row, column = ({shape: i for i, shape in enumerate(shapes)} for shapes in (rows, columns))
    return _best_pairs(sizes, [row[s] for s in left], np.array([column[s] for s in right]))


def _best_pairs(sizes: np.ndarray, a: list[int], b: np.ndarray) -> list[tuple[int, int]]:
    """The order-preserving pairs (i, j) with the largest sum of sizes[a[i], b[j]], none of them 0.

    Row i of the table of best sums holds those of a[i:] with every b[j:].  Only the rows between strips are
    kept, and a strip is worked out again when the pairs are read off, so long lists need little memory.
    """

    def strip(first: int) -> list[np.ndarray]:
        found = [ends[first]]
        for i in reversed(range(first, min(first + height, len(a)))):
            best = found[-1].copy()
            np.maximum(best[:-1], found[-1][1:] + sizes[a[i]][b], out=best[:-1])
            found.append(np.maximum.accumulate(best[::-1])[::-1])
        return found[::-1]

    height = max(STRIP, isqrt(len(a)))
    below, ends = np.zeros(len(b) + 1, np.int64), {}
    for first in reversed(range(0, len(a), height)):
        ends[first] = below
        best = strip(first)
        below = best[0]
    pairs, first, i, j = [], 0, 0, 0
    while i < len(a) and j < len(b):
        if i == first + height:
            first, best = i, strip(i)
        now, after, size = best[i - first], best[i - first + 1], sizes[a[i], b[j]]
        if size and now[j] == after[j + 1] + size:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        elif now[j] == after[j]:
            i += 1
        else:
            j += 1
    return pairs


def common_size(a: list, b: list, known: CommonTrees) -> Generator:
    """Simple tree matching: the number of nodes in the largest common top-down tree."""
    key = known.shape(a), known.shape(b)
    if key not in known.sizes:
        total = 1
        for i, j in (yield match_children(a[4], b[4], known)):
            total += yield common_size(a[4][i], b[4][j], known)
        known.sizes[key] = total
    return known.sizes[key]


def merge(a: list, b: list) -> list:
    """Two aligned wrapper nodes as one; unmatched children stay as optional ones."""
    return run(_merge(a, b, CommonTrees()))


def _merge(a: list, b: list, known: CommonTrees) -> Generator:
    merged, i, j = [], 0, 0
    for m, n in [*(yield match_children(a[4], b[4], known)), (len(a[4]), len(b[4]))]:
        merged += a[4][i:m] + b[4][j:n]
        if m < len(a[4]) and n < len(b[4]):
            merged.append((yield _merge(a[4][m], b[4][n], known)))
        i, j = m + 1, n + 1
    pages = a[1] + b[1]
    # At most twice the usual number of siblings are on half of the pages, so those always stay.
    usual = 2 * sum(x[1] for x in merged) // pages + 1
    if len(merged) > usual + SPARE_SIBLINGS:
        rare = sorted((x[1] for x in merged), reverse=True)[usual + SPARE_SIBLINGS // 2]
        merged = [x for x in merged if x[1] > rare]
    return [a[0], pages, set(sorted(a[2] | b[2])[:VARIANTS]), a[3] + b[3], merged]


def pack(wrapper: list) -> bytes:
    """A wrapper as bytes, however deep it is."""
    flat, left = [], [wrapper]
    while left:
        now = left.pop()
        flat.append((*now[:4], len(now[4])))
        left += now[4]
    return pickle.dumps(flat)


def unpack(data: bytes) -> list:
    """The wrapper that `pack` wrote."""
    done: list[list] = []
    for *node, n in reversed(pickle.loads(data)):
        below = done[len(done) - n :]
        del done[len(done) - n :]
        done.append([*node, below])
    return done[0]


def extract(page: str, wrapper: list | None) -> str:
    """The article of a page: its blocks in page order, with an empty line between them.

    Until a host shows two different pages nothing is known to vary.  Then an ``article`` or ``main``
    element that holds most of the text is taken alone, or else the whole page.
    """
    root = parse(page)
    skeleton(root)
    if wrapper is None or len(wrapper[2]) < 2:
        named = _outermost(root, "article") or _outermost(root, "main")
        sizes = text_sizes(root, set())
        chosen = named if 2 * sum(sizes[id(b)] for b in named) > sizes[id(root)] else [root]
        return "\n\n".join(line for b in chosen for line in lines(b))
    template = template_blocks(wrapper, root)
    for block in _outside(root, main_part(root, {id(b) for b in template}), template):
        block.aside = True
    return "\n\n".join(lines(root))


def _outermost(root: Block, tag: str) -> list[Block]:
    """The outermost elements of a tag that are no asides."""
    found, left = [], [root]
    while left:
        now = left.pop()
        if now.tag == tag:
            found.append(now)
        else:
            left += [c for c in reversed(now.children) if isinstance(c, Block) and not c.aside]
    return found


def text_sizes(root: Block, without: set[int]) -> dict[int, int]:
    """Characters in every block, by its id, leaving out asides and the blocks in `without`."""
    sizes: dict[int, int] = {}
    for block in reversed(blocks_of(root)):
        own = sum(len(c) if isinstance(c, str) else sizes.get(id(c), 0) for c in block.children)
        sizes[id(block)] = 0 if id(block) in without else own
    return sizes


def main_part(root: Block, template: set[int]) -> list[Block]:
    """The blocks that hold most of a page's varying text.

    These are its article elements, or else the deepest block that holds MOST of it while no
    sibling of the same kind holds any, as the sections of one text do.  In a page's body the main part
    reaches from the first varying block to the last.
    """
    sizes = text_sizes(root, template)
    articles = _outermost(root, "article")
    if 2 * sum(sizes[id(b)] for b in articles) > sizes[id(root)]:
        return articles
    now = root
    while True:
        below = [c for c in now.children if isinstance(c, Block) and sizes.get(id(c))]
        largest = max(below, key=lambda b: sizes[id(b)], default=None)
        alone = largest and sum(b.kind == largest.kind for b in below) == 1
        if not alone or sizes[id(largest)] < MOST * sizes[id(root)]:
            break
        now = largest
    if now.tag not in ("", "html", "body") or not below:
        return [now]
    blocks = [c for c in now.children if isinstance(c, Block)]
    return blocks[blocks.index(below[0]) : blocks.index(below[-1]) + 1]


def _outside(root: Block, main: list[Block], blocks: list[Block]) -> list[Block]:
    """Those of `blocks` that neither lie in the main part nor hold any of it."""
    inside = {id(b) for part in main for b in blocks_of(part)}
    for part in main:
        while part:
            inside.add(id(part))
            part = part.parent
    return [b for b in blocks if id(b) not in inside]


def template_blocks(wrapper: list, root: Block) -> list[Block]:
    """The blocks of a page that read the same on all pages that have them, while what surrounds them varies.

    A block must be on two pages and on most of those that have its parent.
    """
    found, left, known = [], [(wrapper, root)], CommonTrees()
    while left:
        now, block = left.pop()
        for i, j in run(match_children(now[4], block.node[4], known)):
            slot, group = now[4][i], block.groups[j]
            if len(now[2]) > 1 and len(slot[2]) == 1 and slot[1] >= max(2, 0.9 * now[1]):
                found += group
            elif len(group) == 1:
                left.append((slot, group[0]))
    return found


def extract_articles(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    Returns one row per row of `pages`: page_id, url, text (blocks with an empty line
    between them; empty if there is none) and n_chars.  Null pages count as empty.  Pages without a host share
    one wrapper.
    """
    spark = pages.sparkSession
    ship_package(spark)
    rows = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    parts = rows.where("html is not null").select("host", "html").mapInArrow(_partial_wrappers, "host string, wrapper binary")
    for keys in (["host", F.pmod(F.spark_partition_id(), F.lit(SHARES))], ["host"]):
        parts = parts.repartition(*keys).sortWithinPartitions("host").mapInArrow(_merged_wrappers, "host string, wrapper binary")
    wrappers = stage(parts, "wrappers").select(F.col("host").alias("wrapper_host"), "wrapper")
    text = F.arrow_udf(_extract_batch, "string")("html", "wrapper")
    found = rows.join(wrappers, F.col("host") == F.col("wrapper_host"), "left").select("page_id", "url", text.alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def _partial_wrappers(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper per host from the pages of a task."""
    held: dict[str, list] = {}
    for batch in source:
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            for host, page in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                node = skeleton(parse(page))
                held[host] = merge(held[host], node) if host in held else node
        if len(held) > 10_000:
            yield _wrapper_batch(held)
            held = {}
    yield _wrapper_batch(held)


def _merged_wrappers(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the wrappers of each host; rows arrive sorted by host, so one is held at a time."""
    last, now = None, None
    for batch in source:
        done = {}
        for host, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            node = unpack(data)
            if host == last:
                now = merge(now, node)
            else:
                if now is not None:
                    done[last] = now
                last, now = host, node
        if done:
            yield _wrapper_batch(done)
    if now is not None:
        yield _wrapper_batch({last: now})


def _wrapper_batch(held: dict[str, list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(held.keys(), pa.string()), pa.array([pack(w) for w in held.values()], pa.binary())], ["host", "wrapper"]
    )


def _extract_batch(pages: pa.Array, wrappers: pa.Array) -> pa.Array:
    loaded: dict[bytes, list] = {}
    texts = []
    for page, data in zip(pages, wrappers, strict=True):
        data = data.as_py()
        if data is not None and data not in loaded:
            loaded[data] = unpack(data)
        texts.append(extract(page.as_py() or "", loaded.get(data)))
    return pa.array(texts, pa.string())
