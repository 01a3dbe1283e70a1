"""Main text of web pages, with per-site templates found by wrapper induction.

A page is parsed into a tree of the blocks that could be text of its article:
everything that its markup names as menu, header, footer, sidebar, notice, advert,
form, script or comment is left out at once. What markup doesn't name, the site
gives away. Trees of pages from one host are aligned by simple tree matching and merged
into one tree, whose nodes count the pages that have them. Nodes that stay the same
on most pages are template, and slots that vary are content.

Alignment needs the trees' shape and text hashes only, so pages' text is never
shuffled for it. A node can't be on more pages than its text, so only texts that most
pages have are aligned. Hosts with very many pages are merged in groups first, and
then the groups' trees.
"""

from __future__ import annotations

import html as entities
import json
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelens.llm.tables import stored
from lakelens.llm.words import slices
from lakelens.session import ship_package
from lakelens.tables import read_table

GROUP_PAGES = 1000  # pages of a host merged by one task at first, about
LEAST_PAGES = 3  # a node is template if so many different pages have it,
LEAST_SHARE = 0.5  # and this share of the host's different pages

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|object|title)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*>"
    r"|([^<]+|<)",
    re.S | re.I,
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
LEFT_OUT = frozenset("nav footer aside form button dialog menu head".split())
LEFT_OUT_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar toolbar status".split())
# Words of a class or id that name something other than the article.
LEFT_OUT_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation menu menus breadcrumb breadcrumbs"
    " header masthead footer sidebar aside widget widgets comment comments disqus respond replies cookie cookies consent gdpr notice notices notification"
    " alert popup modal overlay newsletter subscribe subscription signup login search share sharing social related recommended pagination pager skip hidden".split()
)
# A start tag that ends open elements of these kinds, up to the nearest container.
CLOSES = {x: frozenset(["p"]) for x in BLOCKS} | {
    "li": frozenset(["p", "li"]), "dt": frozenset(["p", "dt", "dd"]), "dd": frozenset(["p", "dt", "dd"]),
    "tr": frozenset(["p", "td", "th", "tr"]), "td": frozenset(["p", "td", "th"]), "th": frozenset(["p", "td", "th"]),
}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
DEEPEST = 200  # elements nested deeper than this lend their text to the one at this depth
CONTAINERS = frozenset("article aside blockquote body div dl fieldset figure footer form header main nav ol section table ul".split())


@dataclass
class Node:
    """An element with its text blocks and elements in page order, or a text block."""

    tag: str
    text: str = ""
    children: list[Node] = field(default_factory=list)


def _names_other_parts(tag: str, attributes: str, inside: bool) -> bool:
    """Whether an element holds something other than the article."""
    if tag in LEFT_OUT or tag == "header" and not inside:
        return True
    if not attributes or attributes.isspace():
        return False
    found = {k.lower(): (a or b or c) for k, a, b, c in re.findall(r"([^\s=\"'/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']+)))?", attributes)}
    if "hidden" in found or found.get("aria-hidden", "").lower() == "true" or re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", found.get("style", ""), re.I):
        return True
    if found.get("role", "").lower() in LEFT_OUT_ROLES:
        return True
    if tag in ("body", "html", "main", "article", "header"):
        return False
    names = re.sub(r"([a-z])([A-Z])", r"\1 \2", f"{found.get('class', '')} {found.get('id', '')}").lower()
    names = re.sub(r"(?<!\S)(?:has|with|no|without)[-_ ]\S+", "", names)  # tells what stands beside or within the element
    return not LEFT_OUT_NAMES.isdisjoint(re.split(r"[^a-z]+", names))


def parse_page(html: str) -> Node:
    """The tree of blocks of a page that may belong to its article."""
    root = Node("#page")
    stack, words, skip = [root], [], 0  # skip: depth of the element that is left out, or 0
    opened: dict[str, int] = defaultdict(int)  # open elements by tag

    def end_block() -> None:
        if words:
            text = " ".join(entities.unescape("".join(words)).split())
            words.clear()
            if text:
                stack[skip - 1].children.append(Node("#text", text))

    def close(depth: int) -> None:
        nonlocal skip
        ends = False
        for x in stack[depth:]:
            opened[x.tag] -= 1
            ends = ends or x.tag in BLOCKS
        if ends and (not skip or depth <= skip):
            end_block()
        del stack[depth:]
        if depth <= skip:
            skip = 0

    for token in TOKEN.finditer(html):
        _, slash, tag, attributes, text = token.groups()
        if text is not None:
            if not skip:
                words.append(text)
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            words.append(" ")
        elif slash:
            for depth in range(len(stack) - 1, 0, -1) if opened[tag] else ():
                if stack[depth].tag == tag:
                    close(depth)
                    break
                if stack[depth].tag in CONTAINERS and tag not in CONTAINERS:
                    break
        else:
            block = tag in BLOCKS
            if block:
                if not skip:
                    end_block()
                for depth in range(len(stack) - 1, 0, -1) if len(stack) < DEEPEST or any(opened[x] for x in CLOSES[tag]) else ():
                    if stack[depth].tag in CLOSES[tag]:
                        close(depth)
                    elif stack[depth].tag in CONTAINERS:
                        break
            if tag in VOID:
                continue
            inside = opened["article"] or opened["main"]
            left_out = not skip and _names_other_parts(tag, attributes, bool(inside))
            if block or left_out or skip:
                node = Node(tag)
                if not skip and not left_out:
                    if len(stack) < DEEPEST or tag in ("article", "main") and not inside:
                        stack[-1].children.append(node)
                    else:
                        node.children = stack[-1].children
                stack.append(node)
                opened[tag] += 1
                if left_out:
                    skip = len(stack) - 1
    end_block()
    return _article(root)


def _article(root: Node) -> Node:
    """The part of a tree that markup names as the article, or all of it."""
    for tag in ("article", "main"):
        found, todo = [], [root]
        while todo:
            node = todo.pop()
            if node.tag == tag:
                found.append(node)
            else:
                todo += reversed(node.children)
        if any(next(blocks(x), None) for x in found):
            return Node("#page", children=found)
    return root


def blocks(node: Node) -> Iterator[str]:
    """Texts of a tree in page order."""
    todo = [node]
    while todo:
        node = todo.pop()
        if node.text:
            yield node.text
        todo += reversed(node.children)


def text_key(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def shape(node: Node) -> list:
    """A tree without its text: [tag, hash of the text, children]."""
    return [node.tag, text_key(node.text) if node.text else 0, [shape(x) for x in node.children]]


def prune(tree: list, keys: set[int]) -> list | None:
    """The part of a shape that leads to texts with these hashes."""
    children = [x for x in (prune(x, keys) for x in tree[2]) if x]
    return [tree[0], tree[1], children] if children or tree[1] in keys else None


def count_pages(tree: list, pages: int) -> list:
    """A shape whose nodes say on how many pages they are: [tag, hash, children, pages]."""
    return [tree[0], tree[1], [count_pages(x, pages) for x in tree[2]], pages]


def merge_trees(a: list, b: list) -> list:
    """Merge two counted trees with equal roots by simple tree matching.

    The matching keeps order and levels and joins as many equal texts as it can.
    Matched nodes add up their pages, and all others stay as they are.
    """
    sizes: dict[tuple[int, int], list[list[int]]] = {}

    def size(x: list, y: list) -> int:
        if x[0] != y[0] or x[1] != y[1]:
            return 0
        if x[1]:
            return 1
        table = [[0] * (len(y[2]) + 1)]
        for one in x[2]:
            above, row = table[-1], [0]
            for j, other in enumerate(y[2]):
                row.append(max(above[j + 1], row[j], above[j] + size(one, other)))
            table.append(row)
        sizes[id(x), id(y)] = table
        return table[-1][-1]

    def merge(x: list, y: list) -> list:
        if x[1]:
            return [*x[:3], x[3] + y[3]]
        table, i, j, children = sizes[id(x), id(y)], len(x[2]), len(y[2]), []
        while i or j:
            if i and table[i][j] == table[i - 1][j]:
                i -= 1
                children.append(x[2][i])
            elif j and table[i][j] == table[i][j - 1]:
                j -= 1
                children.append(y[2][j])
            else:
                i, j = i - 1, j - 1
                children.append(merge(x[2][i], y[2][j]))
        return [x[0], x[1], children[::-1], x[3] + y[3]]

    size(a, b)
    return merge(a, b)


def constant_texts(tree: list, least: float) -> set[int]:
    """Hashes of the texts whose node is on at least so many pages, but for headings, which articles share."""
    own = {tree[1]} if tree[1] and tree[3] >= least else ()
    return set().union(own, *(constant_texts(x, least) for x in tree[2] if tree[0] not in HEADINGS))


def _merge_groups(trees: DataFrame) -> DataFrame:
    """One counted tree for each host and part, merged in a fixed order, the most common first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, total = None, None

        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"host": now[0], "part": 0, "pages": now[2], "n": total[3], "tree": json.dumps(total)}])

        for batch in slices(batches, "tree"):
            for host, part, pages, n, text in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                tree = json.loads(text)
                tree = tree if len(tree) == 4 else count_pages(tree, n)
                if now != (host, part, pages):
                    if now:
                        yield result()
                    now, total = (host, part, pages), tree
                else:
                    total = merge_trees(total, tree)
        if now:
            yield result()

    grouped = trees.select("host", "part", "pages", "n", "tree").repartition("host", "part").sortWithinPartitions("host", "part", F.desc("n"), "tree")
    return grouped.mapInArrow(run, "host string, part long, pages long, n long, tree string")


def induce_templates(pages: DataFrame, url_col: str, html_col: str) -> DataFrame:
    """Texts that belong to the template of a host: ``host`` and ``keys``, hashes of the texts."""
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[^:/?#]+://([^/?#]*)", 1))
    own = pages.select(host.alias("host"), F.col(html_col).alias("html")).where("host != '' and html is not null")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            trees = [json.dumps(shape(parse_page(x)), separators=(",", ":")) for x in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(trees, pa.string())], names=["host", "tree"])

    # Copies of a page say nothing about what its site repeats.
    trees = stored(own.mapInArrow(parse, "host string, tree string").distinct(), "page-trees")
    sizes = trees.groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= LEAST_PAGES)
    texts = F.array_distinct(F.regexp_extract_all("tree", F.lit(",(-?[1-9][0-9]*),"), F.lit(1))).cast("array<long>")
    common = trees.select("host", F.explode(texts).alias("key")).groupBy("host", "key").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_PAGES)
    common = common.join(sizes, "host").where(F.col("n") >= LEAST_SHARE * F.col("pages"))
    common = stored(common.groupBy("host", "pages").agg(F.collect_list("key").alias("keys")), "common-texts")

    def cut_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "tree"):
            rows = zip(batch.column("tree").to_pylist(), batch.column("keys").to_pylist(), strict=True)
            found = [prune(json.loads(tree), set(keys)) for tree, keys in rows]
            found = pa.array([x and json.dumps(x, separators=(",", ":")) for x in found], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("pages"), found], names=["host", "pages", "tree"])

    shapes = trees.join(common, "host").mapInArrow(cut_down, "host string, pages long, tree string").where("tree is not null")
    shapes = shapes.groupBy("host", "pages", "tree").agg(F.count("*").alias("n"))
    merged = _merge_groups(_merge_groups(shapes.withColumn("part", F.pmod(F.xxhash64("tree"), F.ceil(F.col("pages") / GROUP_PAGES)))))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("tree").to_pylist(), batch.column("pages").to_pylist(), strict=True)
            keys = [sorted(constant_texts(json.loads(tree), max(LEAST_PAGES, LEAST_SHARE * n))) for tree, n in rows]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(keys, pa.list_(pa.int64()))], names=["host", "keys"])

    return merged.mapInArrow(choose, "host string, keys array<long>").where("size(keys) > 0")


def extract_text(pages: DataFrame, keep: list[str], url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The columns ``keep`` of each page with ``text``, the main text of its html.

    White space inside a block becomes one space, and two line ends join blocks.
    Null and empty pages have empty text. A page without URL has no site to learn
    from, and its markup alone decides. Repeated rows are extracted once each.
    """
    ship_package(pages.sparkSession)
    # A table of its own: Spark knows its size then, and can split a site with very many pages.
    templates = stored(induce_templates(pages, url_col, html_col), "templates").toDF("__host", "__keys")
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[^:/?#]+://([^/?#]*)", 1))
    own = pages.select(*keep, F.col(html_col).alias("__html"), host.alias("__host")).join(templates, "__host", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "__html"):
            texts = []
            for page, keys in zip(batch.column("__html").to_pylist(), batch.column("__keys").to_pylist(), strict=True):
                found = blocks(parse_page(page or ""))
                texts.append("\n\n".join(x for x in found if text_key(x) not in keys) if keys else "\n\n".join(found))
            yield pa.RecordBatch.from_arrays([*[batch.column(x) for x in keep], pa.array(texts, pa.string())], names=[*keep, "text"])

    fields = ", ".join(f"`{x}` {pages.schema[x].dataType.simpleString()}" for x in keep)
    return own.mapInArrow(run, f"{fields}, text string")


def page_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page, and its length in characters."""
    found = extract_text(read_table(spark, folder, "pages"), ["page_id", "url"])
    return found.withColumn("n_chars", F.length("text").cast("long"))
