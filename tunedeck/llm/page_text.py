"""Main text of web pages, by aligning the pages of each host."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import heavy_keys
from ..session import checkpointed
from .columns import lower_ascii

#: Elements that start and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose start ends an open one of the same group, up to the element that holds both.
CLOSES = {tag: (group, holders) for group, holders in (
    (("li",), ("ul", "ol", "menu")), (("dt", "dd"), ("dl",)), (("td", "th"), ("tr", "table")),
    (("tr",), ("table", "thead", "tbody", "tfoot"))) for tag in group}
#: Elements that never hold an article's text.
ASIDE = frozenset("""aside button canvas footer head iframe menu nav noscript object script select
    style svg template textarea title""".split())
#: Words in class, id and role that hint at parts around an article.
AROUND = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    comments consent cookie cookies disqus footer login masthead menu modal nav navbar navigation newsletter
    notice notices popup promo promoted recommended related replies reply share sharing sidebar signup social
    sponsor sponsored subscribe widget""".split())

#: A text is template if this share of a host's pages with its slot has it there,
#: of at least so many pages, while the pages' texts as a whole differ.
SAME_TEXT, MIN_PAGES, SAME_PAGE = 0.9, 2, 0.5
#: So many trees of a host are joined at a time.
TREES = 64

#: What a block's elements and their names hint at.
PLAIN, ARTICLE, OUTSIDE = 0, 1, 2
#: Characters of varying text that a hint outweighs, and by how much text
#: hinted to be around the article must exceed the rest to be the article.
HINT_CHARS, OUTSIDE_TIMES = 200, 20


class Page(HTMLParser):
    """A page's blocks of text and the tree of elements that hold them.

    Elements below one parent that have the same tag, id and class, numbers
    aside, share one node, so lists and paragraphs of any length take one slot
    each.  ``nodes`` has (parent, label) per node, ``blocks`` (node, hint, text).
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes: list[tuple[int, str]] = [(-1, "")]
        self.blocks: list[tuple[int, int, str]] = []
        self._node_of: dict[tuple[int, str], int] = {}
        self._open_tags: Counter = Counter()
        self._text: list[str] = []
        # Open elements: tag, node, whether never text, the hint, and that of the block.
        self._open = [("", 0, False, PLAIN, PLAIN)]
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text = []
        _, node, _, _, hint = self._open[-1]
        if text:
            self.blocks.append((node, hint, text))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self._end_block()
            self._close("p")
            group, holders = CLOSES.get(tag, ((), ()))
            if any(self._open_tags[t] for t in group):
                inner = next(t for t, *_ in reversed(self._open) if t in group or t in holders)
                if inner in group:
                    self._close(inner)
        elif tag == "br":
            self._text.append(" ")
        if tag in VOID:
            return
        if tag == "body":
            self._close("head")
        _, node, never, hint, of_block = self._open[-1]
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        if (tag == "form" or (tag == "header" and hint != ARTICLE)
                or not AROUND.isdisjoint(re.split(r"[\s_-]+", names))):
            hint = OUTSIDE
        elif tag in ("article", "main") and hint == PLAIN:
            hint = ARTICLE
        if tag in BLOCKS:
            place = node, f"{tag} {re.sub('[0-9]+', '0', names)}".strip()
            if place not in self._node_of:
                self._node_of[place] = len(self.nodes)
                self.nodes.append(place)
            node, of_block = self._node_of[place], hint
        self._open.append((tag, node, never or tag in ASIDE, hint, of_block))
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        last = None if self._open_tags[tag] else tag
        while last != tag:
            last = self._open.pop()[0]
            self._open_tags[last] -= 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        _, _, never, hint, of_block = self._open[-1]
        # Buttons and the like inside a line of text are left out of it.
        if not never and (hint != OUTSIDE or of_block == OUTSIDE):
            self._text.append(data)


@lru_cache(maxsize=10_000)
def align(tree: tuple[tuple[int, str], ...], other: tuple[tuple[int, str], ...]) -> dict[int, int]:
    """Simple tree matching: the largest order-keeping match between two trees
    in which matched nodes have equal labels and matched parents."""
    below: list[list[int]] = [[] for _ in tree]
    for i, (parent, _) in enumerate(tree[1:], 1):
        below[parent].append(i)
    alike = defaultdict(list)
    for k, place in enumerate(other):
        alike[place].append(k)

    # Nodes can match if their labels do and their parents can; inner pairs come later.
    inner: dict[tuple[int, int], list] = {(0, 0): []}
    found = [(0, 0)]
    for a, b in found:
        inner[a, b] = [(i, k) for i in below[a] for k in reversed(alike.get((b, tree[i][1]), ()))]
        found += inner[a, b]
    size, chosen = {}, {}
    for pair in reversed(found):
        # The best matches of children so far, by the last node they take; both lists rise.
        ends, best = [-1], [(0, None)]
        for i, k in inner[pair]:
            at = bisect_left(ends, k)
            total, after = best[at - 1][0] + size[i, k], at
            while after < len(ends) and best[after][0] <= total:
                after += 1
            if after > at or at == len(ends) or ends[at] != k:
                ends[at:after], best[at:after] = [k], [(total, ((i, k), best[at - 1][1]))]
        size[pair], chosen[pair] = best[-1][0] + 1, best[-1][1]

    matched, left = {}, [(0, 0)]
    while left:
        pair = left.pop()
        matched[pair[0]] = pair[1]
        rest = chosen[pair]
        while rest:
            child, rest = rest
            left.append(child)
    return matched


def joined_tree(trees: Iterable[list[tuple[int, str, int]]]) -> list[tuple[int, str, int]]:
    """One tree with the nodes of all ``trees``, given and returned as (parent,
    label, pages) per node: each is aligned with what the ones before it gave,
    and nodes without a match are added after their left neighbour."""
    tree, pages = [(-1, "")], [0]
    for given in trees:
        shape = tuple((parent, label) for parent, label, _ in given)
        place = dict(align(shape, tuple(tree)))
        below: list[list[int]] = [[] for _ in tree]
        for i, (parent, _) in enumerate(tree[1:], 1):
            below[parent].append(i)
        left: dict[int, int] = {}
        for i, (parent, label) in enumerate(shape):
            if i not in place:
                around = below[place[parent]]
                place[i] = len(tree)
                around.insert(around.index(left[parent]) + 1 if parent in left else 0, place[i])
                tree.append((place[parent], label))
                pages.append(0)
                below.append([])
            left[parent] = place[i]
            pages[place[i]] += given[i][2]
        # Number the nodes in reading order again.
        order, open_ = [], [0]
        while open_:
            order.append(open_.pop())
            open_.extend(reversed(below[order[-1]]))
        number = {old: new for new, old in enumerate(order)} | {-1: -1}
        tree = [(number[tree[i][0]], tree[i][1]) for i in order]
        pages = [pages[i] for i in order]
    return [(*node, n) for node, n in zip(tree, pages, strict=True)]


_TREE = "array<struct<parent:int,label:string>>"
_PARSED = (f"page_id long, url string, host string, nodes {_TREE}, "
           "blocks array<struct<node:int,hint:int,text:string>>")


def _parsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tree = pa.list_(pa.struct([("parent", pa.int32()), ("label", pa.string())]))
    blocks = pa.list_(pa.struct([("node", pa.int32()), ("hint", pa.int32()), ("text", pa.string())]))
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            part = batch.slice(first, 500)
            pages = [Page(html or "") for html in part["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part["page_id"], part["url"], part["host"],
                 pa.array([[{"parent": a, "label": b} for a, b in p.nodes] for p in pages], tree),
                 pa.array([[{"node": a, "hint": b, "text": c} for a, b, c in p.blocks] for p in pages], blocks)],
                ["page_id", "url", "host", "nodes", "blocks"])


def _tree(nodes: list[dict]) -> tuple[tuple[int, str], ...]:
    return tuple((n["parent"], n["label"]) for n in nodes)


def _shapes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The trees of each host's pages that have text, and how many have each."""
    tree = pa.list_(pa.struct([("parent", pa.int32()), ("label", pa.string())]))
    for batch in batches:
        counts: Counter = Counter()
        for host, html in zip(batch["host"].to_pylist(), batch["html"], strict=True):
            page = Page(html.as_py() or "")
            if page.blocks:
                counts[host, tuple(page.nodes)] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array([host for host, _ in counts], pa.string()),
             pa.array([[{"parent": a, "label": b} for a, b in nodes] for _, nodes in counts], tree),
             pa.array(counts.values(), pa.int64())], ["host", "nodes", "n"])


def _joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("parent", pa.int32()), ("label", pa.string()), ("pages", pa.int64())]))
    for batch in batches:
        trees = [joined_tree([tuple(node.values()) for node in t["tree"]] for t in trees)
                 for trees in batch["trees"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["host"], pa.array([[{"parent": a, "label": b, "pages": n} for a, b, n in t]
                                      for t in trees], kind)], ["host", "tree"])


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def _with_host(batch: pa.RecordBatch, *shared: str) -> Iterator[tuple[dict, dict]]:
    """Each page, and the columns that it shares with all pages of its host."""
    known: dict[str, dict] = {}
    for i, page in enumerate(batch.select(["host", "nodes", "blocks"]).to_pylist()):
        if page["host"] not in known:
            known[page["host"]] = {c: batch[c][i].as_py() for c in shared}
            known[page["host"]]["nodes"] = _tree(known[page["host"]]["tree"] or [{"parent": -1, "label": ""}])
        yield page, known[page["host"]]


def _slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts that each page has in each node of its host's tree, and one
    row without text per node that it fills; node 0 stands for the whole page."""
    for batch in batches:
        found = []
        for page, host in _with_host(batch, "tree"):
            if not page["blocks"]:
                continue
            matched = align(_tree(page["nodes"]), host["nodes"])
            whole = "\n".join(b["text"] for b in page["blocks"] if b["hint"] != OUTSIDE)
            held = {(0, None): 0, (0, _digest(whole)): len(whole)}
            for b in page["blocks"]:
                slot = matched.get(b["node"])
                if slot:
                    held[slot, None] = 0
                    held[slot, _digest(b["text"])] = len(b["text"])
            found += [(page["host"], slot, text, chars, host["tree"][slot]["pages"])
                      for (slot, text), chars in held.items()]
        columns = list(zip(*found, strict=True)) or [()] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(
                columns, (pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
            ["host", "slot", "text", "chars", "pages_with"])


def _content(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's article, in order."""
    for batch in batches:
        texts = []
        for page, host in _with_host(batch, "tree", "slots"):
            if "template" not in host:
                host["template"] = _template(host["slots"] or [])
                host["varying"] = _varying(host["slots"] or [], host["template"])
            matched = align(_tree(page["nodes"]), host["nodes"])
            blocks = [(matched.get(b["node"]), b["hint"], b["text"]) for b in page["blocks"]]
            texts.append("\n".join(_article(blocks, host["template"], host["varying"])))
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


def _article(blocks: list[tuple[int | None, int, str]], template: set[tuple[int, int]],
             varying: dict[int, float]) -> list[str]:
    """Of (slot, hint, text), the texts under the hint whose slots hold most
    varying text, the hint itself counting as some more or less; without the
    template texts before the first and after the last that varies."""
    varies = [(slot, _digest(text)) not in template for slot, _, text in blocks]
    own = [block for block, is_own in zip(blocks, varies, strict=True) if is_own]
    weights = {PLAIN: 0.0, ARTICLE: 0.0, OUTSIDE: 0.0}
    for slot, hint in {b[:2] for b in own if b[0] in varying}:
        weights[hint] += varying[slot]
    for slot, hint, text in own:
        if slot not in varying:
            weights[hint] += len(text)
    if any(hint == ARTICLE for _, hint, _ in own):
        weights[ARTICLE] += HINT_CHARS
    weights[OUTSIDE] = (weights[OUTSIDE] - HINT_CHARS) / OUTSIDE_TIMES
    best = max(weights, key=weights.get)
    part = [(text, is_own) for (_, hint, text), is_own in zip(blocks, varies, strict=True) if hint == best]
    ends = [i for i, (_, is_own) in enumerate(part) if is_own]
    return [text for text, _ in part[ends[0]:ends[-1] + 1]] if ends else []


def _varying(slots: list[dict], template: set[tuple[int, int]]) -> dict[int, float]:
    """Characters that a page has on average in each slot besides template."""
    return {s["slot"]: (s["chars"] - sum(t["n"] * t["chars"] for t in s["texts"]
                                         if (s["slot"], t["text"]) in template)) / s["pages"]
            for s in slots if s["slot"]}


def _template(slots: list[dict]) -> set[tuple[int, int]]:
    """(slot, text) of what nearly all pages with the slot have in it."""
    if any(s["slot"] == 0 and s["most"] > SAME_PAGE * s["pages"] for s in slots):
        return set()
    return {(s["slot"], t["text"]) for s in slots if s["slot"] and s["pages"] >= MIN_PAGES
            for t in s["texts"] if t["n"] >= SAME_TEXT * s["pages"]}


def _host_trees(pages: DataFrame) -> DataFrame:
    """(host, tree): the shapes of each host's pages joined into one tree,
    ``TREES`` at a time, so that no task holds all shapes of a large host."""
    trees = checkpointed(
        pages.select("host", "html").mapInArrow(_shapes, f"host string, nodes {_TREE}, n long")
        .groupBy("host", "nodes").agg(F.sum("n").alias("n"))
        .select("host", F.transform("nodes", lambda x: F.struct(
            x["parent"].alias("parent"), x["label"].alias("label"), F.col("n").alias("pages"))).alias("tree")))
    while True:
        most = trees.groupBy("host").count().agg(F.max("count")).first()[0] or 0
        parts = max(1, -(-most // TREES))
        commonest_first = F.sort_array(F.collect_list(F.struct(F.col("tree")[0]["pages"], "tree")), asc=False)
        trees = checkpointed(
            trees.groupBy("host", F.pmod(F.xxhash64("tree"), F.lit(parts)).alias("part"))
            .agg(commonest_first.alias("trees")).select("host", "trees")
            .mapInArrow(_joined, "host string, tree array<struct<parent:int,label:string,pages:long>>"))
        if parts == 1:
            return trees


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html") -> DataFrame:
    """(page_id, url, text): the article of each page, one line per block.

    The shapes of a host's pages, empty pages aside, are joined into one tree,
    and every page is aligned with it by simple tree matching.  A text that
    nearly all pages of the host have in the same slot is template.  What stands
    between varying texts of the article stays all the same: articles may share
    a subheading or quote the same words.

    What varies is split by hints: inside ``article`` or ``main``; inside forms,
    page headers and what classes and ids call adverts, comments and the like;
    and neither.  The part whose slots hold most varying text on the host's
    pages is the article.  Hints only shift that balance: an ``article`` counts
    as 200 characters more, and adverts and comments as a twentieth.  Menus,
    footers, asides, buttons and scripts are never text.

    Pages are parsed once for their shapes and once for their text, which is
    shuffled once, by host.  Pages of a host with a large share of all pages
    stay where they are read: there they are parsed once to count what their
    slots hold, and again to leave out the template.

    Character references are decoded, white space inside a block becomes one
    space, and blocks keep their order.  Null, empty and broken html gives
    what text it has; null urls form a host of their own.  Repeated rows are
    extracted each.  An empty table gives an empty result; other columns are
    ignored.
    """
    host = lower_ascii(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")),
                                        r"(?s)^.*?://([^/?#]*)", 1))
    given = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), host.alias("host"),
                         F.col(html_col).alias("html"))
    heavy = heavy_keys(given, "host")
    parsed = given.mapInArrow(_parsed, _PARSED)
    trees = _host_trees(given)

    def extracted(rows: DataFrame, looked_up: Callable[[DataFrame], DataFrame]) -> DataFrame:
        # Both uses take all columns, so that they share one shuffle of the pages.
        found = (rows.join(looked_up(trees), "host", "left")
                 .select("page_id", "url", "host", "nodes", "blocks", "tree"))
        has_text, n = F.col("text").isNotNull(), F.col("n")
        # Texts that less than half of the pages with the slot have are no template and not listed.
        common = has_text & (F.col("slot") > 0) & (n >= F.greatest(F.lit(MIN_PAGES), F.col("pages_with") / 2))
        slots = (found.mapInArrow(_slots, "host string, slot int, text long, chars long, pages_with long")
                 .groupBy("host", "slot", "text").agg(F.count(F.lit(1)).alias("n"), F.max("chars").alias("chars"),
                                                     F.max("pages_with").alias("pages_with"))
                 .groupBy("host", "slot").agg(
                     F.max(F.when(~has_text, n)).alias("pages"), F.max(F.when(has_text, n)).alias("most"),
                     F.sum(n * F.col("chars")).alias("chars"),
                     F.collect_list(F.when(common, F.struct("text", "n", "chars")))
                     .alias("texts"))
                 .groupBy("host").agg(F.collect_list(F.struct("slot", "pages", "most", "chars", "texts"))
                                      .alias("slots")))
        return (found.join(looked_up(slots), "host", "left")
                .select("page_id", "url", "host", "nodes", "blocks", "tree", "slots")
                .mapInArrow(_content, "page_id long, url string, text string"))

    if not heavy:
        return extracted(parsed, lambda table: table)
    is_heavy = F.col("host").isin(heavy)
    return extracted(parsed.where(~is_heavy), lambda table: table).unionByName(
        extracted(parsed.where(is_heavy), lambda table: F.broadcast(table.where(is_heavy))))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all pages, with its length."""
    texts = extract_text(spark.read.parquet(f"{root}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
