"""Main text of web pages by wrapper induction over the pages of a host.

Each page's element tree is aligned with that of one page of its host by simple tree matching: the largest set of pairs of
equal elements that keeps order and nesting. Pages are compared within a host's layouts. An aligned block whose text is the same on
most pages belongs to the template; blocks whose text varies are content slots, whatever element they are in. Names of
advertising, navigation and the like only count for elements that hold a small part of the varying text, and so do lists of links
and comment threads, which are known by their structure. An article element decides where it holds most of the varying text, or where
too few pages can be compared.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ketframe.llm.common import keep, read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
                   "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead "
                   "tr ul".split())
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDS_PARAGRAPH = BLOCKS - {"td", "th", "tr", "tbody", "thead", "tfoot", "caption", "body", "html", "li", "dt", "dd"} | {"li", "dt", "dd"}
NO_TEXT = frozenset("aside audio button canvas datalist dialog footer form head iframe input math menu nav noscript object script search select style "
                    "svg template textarea title video".split())
NO_TEXT_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Parts of class names and ids that mark advertising, navigation, notices and reader comments.
NO_TEXT_NAMES = frozenset("ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
                          "footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup promo promotion related replies "
                          "respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
NAME_PART = re.compile(r"[^a-z0-9]+")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BYLINE = 60
HEADERS = frozenset(("siteheader", "pageheader", "header", "topbar"))
UPPER = re.compile(r"<!--.*?-->|<(script|style)\b.*?</\1\s*>|<(/?)(div|main|article|section|table|form|nav|header|footer|aside)\b([^>]*)>", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def upper_tree(html: str) -> str:
    """The layout of a page: tags and names, without digits, of its outermost sections, below elements that wrap the whole page."""
    levels, depth = [[], [], []], 0
    for m in UPPER.finditer(html):
        if not m[3]:
            continue
        if m[2]:
            depth = max(0, depth - 1)
            continue
        if depth < len(levels):
            tag = m[3].lower()
            names = "" if tag in ("article", "main") else " ".join("".join(x) for x in NAMES.findall(m[4]))
            levels[depth].append(tag + " " + re.sub(r"\d+", "", names))
        depth += 1
    wrappers = next((i for i, level in enumerate(levels[:-1]) if len(level) != 1 or level[0].startswith(("article", "main"))), len(levels) - 1)
    return "|".join(x for level in levels[:wrappers + 1] for x in dict.fromkeys(level))


class Node:
    """A block element: its children, its number in page order, and its shape, equal for equal subtrees."""

    __slots__ = ("tag", "children", "number", "shape")

    def __init__(self, tag: str, number: int):
        self.tag, self.children, self.number, self.shape = tag, [], number, 0


class PageTree(HTMLParser):
    """Block elements of a page, and its text blocks as ``(node, text, in an article, enclosing elements with a name of NO_TEXT_NAMES)``."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Node("", 0)
        self.nodes, self.names, self.blocks, self.text = 1, 0, [], []
        self.in_link, self.linked, self.links = False, 0, []  # links: characters of link text by block
        #: open elements: tag, block node, whether text is skipped, whether inside an article, enclosing named elements
        self.open = [("", self.root, False, False, ())]
        self.feed(html)
        self.close()
        self.flush()
        order = self._shape(self.root)
        if len(self.blocks) > 2:
            self._mark_side_text(order)

    def flush(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                self.blocks.append((self.open[-1][1], text, *self.open[-1][3:]))
                self.links.append(min(self.linked, len(text)))
            self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID:
            if tag == "hr":
                self.flush()
            elif tag == "br":
                self.text.append(" ")
            return
        if tag in BLOCKS:
            self.flush()
        elif tag == "a":
            self.in_link = True
        if tag in CLOSED_BY:
            self._close(CLOSED_BY[tag], {"ul", "ol", "dl", "table", "select"})
        elif tag in ENDS_PARAGRAPH:
            self._close({"p"}, {"td", "th", "li", "div", "article", "section", "main", "blockquote", "body"})
        _, node, skipped, article, named = self.open[-1]
        if tag in BLOCKS:
            child = Node(tag, self.nodes)
            self.nodes += 1
            node.children.append(child)
            node = child
        skipped = skipped or self._no_text(tag, attrs, article)
        if self._named(tag, attrs, article):
            self.names += 1
            named = *named, self.names
        self.open.append((tag, node, skipped, article or tag in ("article", "main") and not skipped, named))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # a slash doesn't close an HTML element

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        if tag in BLOCKS or tag == "a":
            self.in_link = False
        self._close({tag}, set())

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.text.append(data)
            if self.in_link:
                self.linked += len(data.strip())

    def _close(self, tags: set[str], within: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                if self.text and any(x[0] in BLOCKS for x in self.open[i:]):
                    self.flush()
                del self.open[i:]
                return
            if self.open[i][0] in within:
                return

    @staticmethod
    def _no_text(tag: str, attrs: list, article: bool) -> bool:
        if tag in NO_TEXT or tag == "header" and not article:
            return True
        if not attrs or tag in ("html", "body", "main"):
            return False
        for name, value in attrs:
            value = (value or "").lower()
            if name == "role" and value in NO_TEXT_ROLES or name == "hidden" or name == "aria-hidden" and value == "true":
                return True
            if name == "style" and "display:none" in value.replace(" ", ""):
                return True
        return False

    @staticmethod
    def _named(tag: str, attrs: list, article: bool) -> bool:
        words = [] if tag in ("html", "body", "main") else [w for name, value in attrs if name in ("class", "id") for w in (value or "").lower().split()]
        return any(not NO_TEXT_NAMES.isdisjoint(NAME_PART.split(w)) or not article and NAME_PART.sub("", w) in HEADERS for w in words)

    def _mark_side_text(self, order: list[Node]) -> None:
        """Mark lists of links and comment threads as named elements, unless they stand within the element that holds most of the text.

        In a list of links, three or more blocks are links for the most part, and hold nearly all text. A thread is a row of two or more
        equal elements, each with a short line, such as a name, above longer text, and without headings.
        """
        end = [0] * self.nodes  # an element's descendants have the numbers up to its end
        for node in reversed(order):
            end[node.number] = end[node.children[-1].number] if node.children else node.number + 1
        at = sorted(range(len(self.blocks)), key=lambda i: self.blocks[i][0].number)
        numbers = [self.blocks[i][0].number for i in at]
        sums = [(0, 0, 0)]  # characters, those in links, and blocks of links so far
        for i in at:
            size, linked = len(self.blocks[i][1]), self.links[i]
            sums.append((sums[-1][0] + size, sums[-1][1] + linked, sums[-1][2] + (2 * linked > size)))

        def span(node: Node) -> tuple[int, int]:
            return bisect_left(numbers, node.number), bisect_left(numbers, end[node.number])

        def held(node: Node, k: int = 0) -> int:
            first, last = span(node)
            return sums[last][k] - sums[first][k]

        def is_comment(node: Node) -> bool:
            first, last = span(node)
            own = [self.blocks[i] for i in sorted(at[first:last])]
            return len(own) > 1 and len(own[0][1]) <= BYLINE < sum(len(b[1]) for b in own) and not any(b[0].tag in HEADINGS for b in own)

        def is_side(node: Node) -> bool:
            if held(node, 2) > 2 and held(node, 1) > 0.8 * held(node):
                return True
            rows = [c for c in node.children if c.children and c.tag == node.children[-1].tag]
            return len(rows) > 1 and sum(map(held, rows)) > 0.8 * held(node) and all(map(is_comment, rows))

        story = self.root
        while inner := next((c for c in story.children if 2 * held(c) > held(self.root)), None):
            story = inner
        waiting = [self.root]
        while waiting:
            node = waiting.pop()
            first, last = span(node)
            if first == last or node is story and node.tag not in ("", "html", "body"):
                continue
            if is_side(node):
                self.names += 1
                for i in at[first:last]:
                    self.blocks[i] = *self.blocks[i][:3], (*self.blocks[i][3], self.names)
            else:
                waiting += node.children

    @staticmethod
    def _shape(root: Node) -> list[Node]:
        """Set the shapes of all elements below ``root``; returns them, parents first."""
        order = [root]
        for node in order:
            order += node.children
        for node in reversed(order):
            node.shape = hash((node.tag, *(c.shape for c in node.children)))
        return order


class TreeMatcher:
    """Aligns trees by simple tree matching; the score of two shapes is worked out once."""

    def __init__(self, piece: int = 1000):
        self.scores: dict[tuple[int, int], int] = {}
        self.piece = piece

    def align(self, a: Node, b: Node) -> dict[int, int]:
        """Number of the aligned node of ``b`` by number of the node of ``a``, for two trees with equal roots."""
        found, waiting = {}, [(a, b)]
        while waiting:
            a, b = waiting.pop()
            found[a.number] = b.number
            waiting += self._pairs(a.children, b.children)
        return found

    def score(self, a: Node, b: Node, depth: int = 0) -> int:
        """Number of elements that can be paired in two subtrees; 0 if their roots differ."""
        if a.tag != b.tag:
            return 0
        key = a.shape, b.shape
        if key not in self.scores:
            if len(self.scores) > 200_000:
                self.scores.clear()
            # below a depth that only broken pages reach, children count as different
            self.scores[key] = 1 + (sum(self.score(x, y, depth + 1) for x, y in self._pairs(a.children, b.children, depth + 1)) if depth < 60 else 0)
        return self.scores[key]

    def _pairs(self, a: list[Node], b: list[Node], depth: int = 0) -> list[tuple[Node, Node]]:
        """The best order-keeping pairs of two child lists. Equal subtrees at both ends pair up in any best solution."""
        first, end = 0, min(len(a), len(b))
        while first < end and a[first].shape == b[first].shape:
            first += 1
        last = 0
        while last < end - first and a[-1 - last].shape == b[-1 - last].shape:
            last += 1
        pairs = list(zip(a[:first], b[:first])) + (list(zip(a[-last:], b[-last:])) if last else [])
        a, b = a[first:len(a) - last], b[first:len(b) - last]
        while a and b:  # very long lists are aligned piece by piece
            pairs += self._best(a[:self.piece], b[:self.piece], depth)
            a, b = a[self.piece:], b[self.piece:]
        return pairs

    def _best(self, a: list[Node], b: list[Node], depth: int) -> list[tuple[Node, Node]]:
        table = [[0] * (len(b) + 1)]
        for x in a:
            above, row = table[-1], [0]
            for j, y in enumerate(b):
                row.append(max(above[j + 1], row[j], above[j] + self.score(x, y, depth)))
            table.append(row)
        pairs, i, j = [], len(a), len(b)
        while i and j:
            if table[i][j] == table[i - 1][j]:
                i -= 1
            elif table[i][j] == table[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                pairs.append((a[i], b[j]))
        return pairs


def _if_small(table: DataFrame, name: str, size: Column, most: int) -> DataFrame:
    """``table``, written once, and sent to every task if its rows take up to ``most`` bytes together."""
    table = keep(table, name)
    return F.broadcast(table) if (table.agg(F.sum(size)).first()[0] or 0) <= most else table


PARAGRAPH, SENTENCE = 200, 80


def content(texts: list[str], constant: list[bool], articles: list[bool], named: list[list[int]], compared: bool) -> str:
    """The blocks of a page that vary over its host, or those in an article if there were too few pages to compare.

    Where a host repeats an article with small changes, most of it is constant. So if that is more than half of a page's article and
    a paragraph or more, the article's blocks stay, or on pages without article elements all blocks as long as a sentence.
    Named elements go, unless one holds most of what is left. If articles then hold most of it, the rest goes.
    """
    inside = [i for i in range(len(texts)) if articles[i]] or range(len(texts))
    repeated = sum(len(texts[i]) for i in inside if constant[i])
    copied = repeated >= PARAGRAPH and 2 * repeated > sum(len(texts[i]) for i in inside)
    hint = (copied or not compared) and any(articles)
    left = [i for i in range(len(texts)) if (articles[i] if hint else not constant[i] or copied and len(texts[i]) >= SENTENCE)]
    held = Counter()
    for i in left:
        held.update(dict.fromkeys(named[i], len(texts[i])))
    half = sum(len(texts[i]) for i in left) / 2
    left = [i for i in left if all(held[e] > half for e in named[i])]
    in_articles = [i for i in left if articles[i]]
    mostly = 2 * sum(len(texts[i]) for i in in_articles) > sum(len(texts[i]) for i in left)
    return "\n".join(texts[i] for i in (in_articles if mostly else left))


def main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html", most: float = 0.5, fewest: int = 4,
              broadcast_bytes: int = 64 << 20) -> DataFrame:
    """``(page_id, url, text, n_chars)`` of every page: its article, one line per block.

    A block goes if more than ``most`` of the different pages of its host and layout have the same text in the aligned place.
    Layouts with less than ``fewest`` pages are compared together; if these are fewer too, text in article elements is kept and
    other text left out where a page has such elements. Pages without a usable address share one host. NULL and empty pages
    give an empty text; repeated rows come back as often as they came, and count once in comparisons.
    """
    @F.arrow_udf("string")
    def layout(pages: pa.Array) -> pa.Array:
        return pa.array([upper_tree(p.as_py() or "") for p in pages], pa.string())

    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"), host.alias("host"))
    rows = rows.withColumn("layout", F.xxhash64("host", layout("html")))
    first = F.min_by("page_id", F.xxhash64("page_id")).alias("page_id")
    layouts = rows.where("length(html) > 0").groupBy("host", "layout").agg(F.count("*").alias("n"), first)
    layouts = keep(layouts.withColumn("site", F.when(F.col("n") >= fewest, F.col("layout")).otherwise(F.xxhash64("host"))), "page-layouts")
    chosen = _if_small(layouts.groupBy("host", "site").agg(first), "chosen-pages", F.length("host") + 32, broadcast_bytes)
    models = rows.drop("layout").join(chosen, ["host", "page_id"]).groupBy("site").agg(F.min("html").alias("model"))
    sites = _if_small(layouts.select("layout", "site"), "page-sites", F.lit(32), broadcast_bytes)
    paired = rows.join(sites, "layout", "left").join(_if_small(models, "page-models", F.length("model"), broadcast_bytes), "site", "left")
    kind = dict(rows.dtypes)["page_id"]

    def run(batches):
        matcher, trees = TreeMatcher(), {}
        for batch in batches:
            sites, found = batch.column(0), []
            for i, page in enumerate(batch.column(3)):
                tree = PageTree(page.as_py() or "")
                name = sites[i].as_py()
                if name not in trees:
                    if len(trees) > 500:
                        trees.clear()
                    trees[name] = PageTree(batch.column(4)[i].as_py() or "").root
                aligned = matcher.align(tree.root, trees[name]) if tree.blocks else {}
                same = xxhash.xxh3_64_intdigest("\n".join(text for _, text, _, named in tree.blocks if not named)) - (1 << 63)
                found.append(([aligned.get(b[0].number, -1) for b in tree.blocks], *([b[k] for b in tree.blocks] for k in (1, 2, 3)), same))
            types = pa.list_(pa.int32()), pa.list_(pa.string()), pa.list_(pa.bool_()), pa.list_(pa.list_(pa.int32())), pa.int64()
            yield pa.RecordBatch.from_arrays([sites, batch.column(1), batch.column(2), *(pa.array([f[k] for f in found], t) for k, t in enumerate(types))],
                                             ["site", "page_id", "url", "slots", "texts", "articles", "named", "same"])

    blocks = keep(paired.select("site", "page_id", "url", "html", "model").mapInArrow(
        run, f"site long, page_id {kind}, url string, slots array<int>, texts array<string>, articles array<boolean>, named array<array<int>>, same long"), "page-blocks")
    hashed = F.array_distinct(F.arrays_zip("slots", F.transform("texts", lambda t: F.xxhash64(t)).alias("text")))
    different = blocks.where(F.size("texts") > 0).select("site", "same", hashed.alias("blocks")).groupBy("site", "same").agg(F.first("blocks").alias("blocks"))
    different = keep(different, "different-pages")
    seen = different.select("site", F.explode("blocks").alias("b")).groupBy("site", F.col("b.slots").alias("slot"), F.col("b.text").alias("text")).count()
    counts = different.groupBy("site").agg(F.count("*").alias("pages")).where("pages > 1")
    common = (seen.where("count > 1").join(counts, "site").where((F.col("slot") >= 0) & (F.col("count") > most * F.col("pages")))
              .groupBy("site").agg(F.collect_list(F.struct("slot", "text")).alias("template")))  # at most a few per slot of one page
    template = _if_small(counts.join(common, "site", "left"), "page-templates", 32 + 32 * F.greatest(F.size("template"), F.lit(0)), broadcast_bytes)
    constant = F.transform(F.arrays_zip("slots", "texts"), lambda b: F.coalesce(
        F.array_contains("template", F.struct(b["slots"].alias("slot"), F.xxhash64(b["texts"]).alias("text"))), F.lit(False)))

    def choose(batches):
        for b in batches:
            texts = [content(*(c[i].as_py() for c in b.columns[2:])) for i in range(b.num_rows)]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    ready = blocks.join(template, "site", "left").select("page_id", "url", "texts", constant.alias("constant"), "articles", "named",
                                                         F.coalesce(F.col("pages") >= fewest, F.lit(False)).alias("compared"))
    return ready.mapInArrow(choose, f"page_id {kind}, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The article of every page."""
    return main_text(read_table(spark, base, "pages"))
