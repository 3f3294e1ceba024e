"""Main text of web pages by wrapper induction.

Pages of one host share a template.  Every page's element tree is aligned by simple
tree matching with a few reference pages of its host.  Nodes of a reference that hold
the same text on most pages of the host are constant and form its template; what does
not align with the template is content.  Elements that the markup names as menus,
adverts, forms and the like are never content, and where it names the article, only
that is.
"""

from __future__ import annotations

import re
from collections.abc import Generator, Iterator
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.session import materialize, ship_package

REFERENCES = 3  # reference pages per host
LEAST_PAGES = 3  # different pages of a host that must hold a text before it can be template

BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head title script style noscript template iframe object svg math canvas audio video map".split())
BOILERPLATE = frozenset("nav header footer aside form button select textarea dialog menu".split())
BOILERPLATE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert".split())
BOILERPLATE_NAMES = re.compile(
    r"""(?ix)(?:^|[\s_-])(?:ads?|advert\w*|adverti[sz]ement\w*|banner|breadcrumbs?|comments?|comment-?list|cookies?|
    consent|disqus|footer|header|menu|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|related|
    replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])""")
# An opening tag ends these open elements by itself.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}


class Node:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        self.tag, self.attrs, self.children = tag, attrs, []


class TreeBuilder(HTMLParser):
    """Builds the element tree; text is a string among an element's children."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("", {})
        self.open = [self.root]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS and self.open[-1].tag != "":
            self._end_paragraph()
        ends = ENDS.get(tag)
        if ends:
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].tag in ends:
                    del self.open[i:]
                    break
                if self.open[i].tag in ("ul", "ol", "dl", "table", "select"):
                    break
        node = Node(tag, dict(attrs))
        self.open[-1].children.append(node)
        if tag not in EMPTY:
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def _end_paragraph(self) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == "p":
                del self.open[i:]
                return
            if self.open[i].tag in BLOCKS:
                return

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            if tag not in BLOCKS and self.open[i].tag in BLOCKS:
                return  # a stray inline end tag closes no block

    def handle_data(self, data: str) -> None:
        self.open[-1].children.append(data)


def parse_page(html: str) -> Node:
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def is_article(node: Node) -> bool:
    return node.tag in ("article", "main") or (node.attrs.get("role") or "").lower() in ("article", "main") or (
        node.attrs.get("itemprop") or "").lower() == "articlebody"


def is_boilerplate(node: Node) -> bool:
    if node.tag in HIDDEN or node.tag in BOILERPLATE:
        return True
    attrs = node.attrs
    if "hidden" in attrs or (attrs.get("aria-hidden") or "") == "true":
        return True
    if (attrs.get("role") or "").lower() in BOILERPLATE_ROLES:
        return True
    if node.tag in ("html", "body") or is_article(node):
        return False
    return any(BOILERPLATE_NAMES.search(attrs.get(a) or "") for a in ("class", "id"))


def own_text(node: Node) -> str:
    return " ".join(" ".join(c for c in node.children if isinstance(c, str)).split())


def skeleton(root: Node) -> tuple[list[tuple[int, str, str]], list[Node]]:
    """(parent's number, tag, own text) of all nodes that can be template, parents first, and the nodes."""
    rows, nodes, todo = [], [], [(-1, root)]
    while todo:
        parent, node = todo.pop()
        todo += [(len(rows), c) for c in reversed(node.children) if isinstance(c, Node) and not is_boilerplate(c)]
        rows.append((parent, node.tag, own_text(node)))
        nodes.append(node)
    return rows, nodes


def branches(rows: list[tuple[int, str, str]], chosen: list[bool]) -> list[list[int]]:
    """Children of every node, without the branches that hold no chosen node."""
    wanted = list(chosen)
    for i in range(len(rows) - 1, 0, -1):
        wanted[rows[i][0]] |= wanted[i]
    children: list[list[int]] = [[] for _ in rows]
    for i in range(1, len(rows)):
        if wanted[i]:
            children[rows[i][0]].append(i)
    return children


def match_trees(a: list[tuple[int, str, str]], b: list[tuple[int, str, str]]) -> list[tuple[int, int]]:
    """Simple tree matching: the pairs of nodes with equal text in an alignment that keeps parents and order.

    A level is aligned so that most nodes below it match.  Branches without a text that
    both trees hold can't add a pair and are left out first.  Levels are walked without
    recursion, so trees can be of any depth.
    """
    common = {row[1:] for row in a if row[2]} & {row[1:] for row in b if row[2]}
    if not common:
        return []
    below_a, below_b = (branches(rows, [row[1:] in common for row in rows]) for rows in (a, b))

    def match(i: int, j: int) -> Generator[tuple[int, int], tuple[int, tuple], tuple[int, tuple]]:
        """Matching nodes of two branches: their number, and the pairs as nested tuples."""
        if a[i][1] != b[j][1]:
            return 0, ()
        x, y = below_a[i], below_b[j]
        above: list[tuple[int, tuple]] = [(0, ())] * (len(y) + 1)
        for p in x:
            row = [(0, ())]
            for k, q in enumerate(y):
                n, pairs = yield p, q
                best = max(above[k + 1], row[k], key=lambda found: found[0])
                if n and above[k][0] + n > best[0]:
                    best = above[k][0] + n, (above[k][1], pairs)
                row.append(best)
            above = row
        n, pairs = above[-1]
        same = bool(a[i][2]) and a[i][2] == b[j][2]
        return n + 1 + same, (pairs, (i, j)) if same else pairs

    calls, answer = [match(0, 0)], None
    while calls:
        try:
            call = calls[-1].send(answer)
            calls.append(match(*call))
            answer = None
        except StopIteration as done:
            calls.pop()
            answer = done.value
    found, todo = [], [answer[1]]
    while todo:
        pairs = todo.pop()
        if pairs and isinstance(pairs[0], int):
            found.append(pairs)
        else:
            todo += pairs
    return found


def find_articles(node: Node) -> list[Node]:
    """The outermost elements that the markup names as the article, outside boilerplate."""
    found, todo = [], [node]
    while todo:
        n = todo.pop()
        if is_article(n) and own_or_inner_text(n):
            found.append(n)
        elif not is_boilerplate(n):
            todo += [c for c in reversed(n.children) if isinstance(c, Node)]
    return found


def own_or_inner_text(node: Node) -> bool:
    todo = [node]
    while todo:
        for c in todo.pop().children:
            if isinstance(c, str):
                if c.strip():
                    return True
            elif not is_boilerplate(c):
                todo.append(c)
    return False


def blocks_of(roots: list[Node], template: set[int]) -> list[str]:
    """Text of each block in page order, white space collapsed; template nodes and boilerplate left out."""
    blocks, line = [], []

    def end() -> None:
        text = " ".join("".join(line).split())
        if text:
            blocks.append(text)
        line.clear()

    chosen = {id(r) for r in roots}
    todo: list = [(r, False) for r in reversed(roots)]
    while todo:
        node, closing = todo.pop()
        if closing:
            end()
        elif isinstance(node, str):
            line.append(node)
        elif node.tag == "br":
            line.append(" ")
        elif id(node) in chosen or not is_boilerplate(node):
            if node.tag in BLOCKS:
                end()
                todo.append((node, True))
            constant = id(node) in template
            todo += [(c, False) for c in reversed(node.children) if not (constant and isinstance(c, str))]
    end()
    return blocks


def extract_text(html: str | None, templates: list[list[tuple[int, str, str]]]) -> tuple[str, int]:
    """Main text of a page and its number of template nodes, given the templates of its host."""
    root = parse_page(html or "")
    rows, nodes = skeleton(root) if templates else ([], [])
    constant = {id(nodes[i]) for template in templates for i, _ in match_trees(rows, template)}
    return "\n".join(blocks_of(find_articles(root) or [root], constant)), len(constant)


TREE = "array<struct<parent: int, tag: string, text: string>>"


def read_tree(tree: list[dict]) -> list[tuple[int, str, str]]:
    return [(node["parent"], node["tag"], node["text"]) for node in tree]


def induce_templates(rows: DataFrame, references: int, least_pages: int) -> DataFrame:
    """Templates per host as trees, from rows of host, html and its hash.

    The references of a host are its pages with the smallest hashes, found by one
    pre-aggregated minimum per slot.  All pages are aligned with them, exact copies
    count once, and only node numbers are shuffled.
    """
    slots = rows.filter("html is not null").groupBy("host", F.pmod("hash", F.lit(references)).alias("slot")).agg(
        F.min_by("html", "hash").alias("html"))

    def reduce(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            trees = [[dict(zip(("parent", "tag", "text"), row)) for row in skeleton(parse_page(h))[0]] for h in frame["html"]]
            yield frame[["host", "slot"]].assign(tree=trees)

    # Written, so that Spark knows its size: a small table is broadcast, and the join with a large one has plain
    # shuffles on both sides, which adaptive execution can split where one host holds many pages.
    shared = materialize(slots.mapInPandas(reduce, f"host string, slot bigint, tree {TREE}").groupBy("host").agg(
        F.sort_array(F.collect_list(F.struct("slot", "tree"))).alias("trees")), "references")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("slot", pa.int64()), ("node", pa.int32())]))
        for batch in batches:
            nodes = []
            for page, found in zip(batch.column("html").to_pylist(), batch.column("trees")):
                own = skeleton(parse_page(page))[0]
                nodes.append([{"slot": t["slot"], "node": j} for t in found.as_py()
                              for _, j in match_trees(own, read_tree(t["tree"]))])
            yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("hash"), pa.array(nodes, kind)],
                                             names=["host", "hash", "nodes"])

    aligned = rows.filter("html is not null").join(shared, "host").select("host", "hash", "html", "trees").mapInArrow(
        align, "host string, hash bigint, nodes array<struct<slot: bigint, node: int>>")
    held = aligned.select("host", "hash", F.explode("nodes").alias("at")).distinct().groupBy("host", "at").agg(
        F.count("*").alias("n"))
    sizes = rows.filter("html is not null").groupBy("host").agg(F.count_distinct("hash").alias("pages"))
    constant = held.join(sizes, "host").filter((2 * F.col("n") > F.col("pages")) & (F.col("n") >= least_pages)).groupBy(
        "host", F.col("at.slot").alias("slot")).agg(F.collect_set("at.node").alias("nodes"))
    # Varying nodes keep their place but lose their text, so only constant ones can match.
    kept = F.transform("tree", lambda node, i: F.struct(
        node["parent"].alias("parent"), node["tag"].alias("tag"),
        F.when(F.array_contains("nodes", i), node["text"]).otherwise("").alias("text")))
    trees = shared.select("host", F.inline("trees"))
    return trees.join(constant, ["host", "slot"]).groupBy("host").agg(F.collect_list(kept).alias("templates"))


def extract_pages(pages: DataFrame, *, page_id: str = "page_id", url: str = "url", html: str = "html",
                  references: int = REFERENCES, least_pages: int = LEAST_PAGES) -> DataFrame:
    """One row per input row: page_id, url, text and n_template, the page's number of template nodes.

    Text is template if over half of a host's different pages, and at least
    ``least_pages``, hold it at the same place.  Null pages give an empty text; pages
    without a url or host share one template; pages of small hosts are judged by their
    markup alone.  Repeated rows stay; other columns are ignored and an empty table gives
    an empty result.
    """
    ship_package(pages.sparkSession)
    host = F.coalesce(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1), F.lit(""))
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"),
                        host.alias("host"), F.xxhash64(html).alias("hash"))
    templates = materialize(induce_templates(rows, references, least_pages), "templates")
    kinds = dict(rows.dtypes)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [extract_text(page, [read_tree(t) for t in trees.as_py() or ()])
                     for page, trees in zip(batch.column("html").to_pylist(), batch.column("templates"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array([t for t, _ in found], pa.string()),
                 pa.array([n for _, n in found], pa.int64())], names=["page_id", "url", "text", "n_template"])

    return rows.join(templates, "host", "left").select("page_id", "url", "html", "templates").mapInArrow(
        extract, f"page_id {kinds['page_id']}, url string, text string, n_template bigint")


def run_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every stored page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    text = extract_pages(pages)
    return text.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_template")
