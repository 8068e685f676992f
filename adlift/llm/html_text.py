"""Main text of web pages by wrapper induction.

Pages of one host come from few templates. Each page is reduced to the tree of its tag
paths. Trees of a host whose upper levels agree form a group, and the most common tree of
a group is its wrapper. Simple tree matching aligns the group's other trees with it. An
aligned place that shows the same text on most pages of a group is part of the template.
Places whose text varies are slots, and the slots of the article hold the content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlift.llm.url_filter import URL_PARTS
from adlift.session import materialize

#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that continue the text around them.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: An element of the key ends open ones of the values.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th", "caption"},
    "td": {"td", "th", "caption"}, "th": {"td", "th", "caption"}, "option": {"option"},
    **dict.fromkeys(("thead", "tbody", "tfoot"), {"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}),
}
#: Elements of a table end open cells and rows whatever these hold, up to the table itself.
TABLE_PARTS = {"tr", "td", "th", "thead", "tbody", "tfoot"}
#: Any other element ends an open head.
HEAD_PARTS = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
#: Elements that are never article text.
FURNITURE = {
    "head", "title", "script", "style", "noscript", "template", "nav", "footer", "aside", "form", "menu", "dialog",
    "button", "select", "textarea", "iframe", "object", "svg", "canvas",
}
#: Words that mark menus, notices, adverts, comments and the like in a class, id or role.
FURNITURE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "login", "menu", "modal",
    "nav", "navbar", "navigation", "newsletter", "notice", "notification", "pagination", "popup", "promo", "sidebar",
    "signup", "sponsor", "sponsored", "subscribe", "toolbar",
}
#: The same for words that content uses too: they count only if no other word stands beside them.
DOUBTFUL_WORDS = {
    "alert", "discussion", "promotion", "recommended", "related", "replies", "search", "share", "sharing", "social", "widget",
}
#: The same outside an article, where they belong to the page.
PAGE_WORDS = {"banner", "header", "masthead", "topbar"}
#: Words that may stand beside those of the lists above in one name, as in ``site-footer`` or ``share-buttons``.
FRAME_WORDS = {
    "area", "articles", "bar", "block", "body", "bottom", "box", "button", "buttons", "center", "column", "container",
    "content", "fixed", "form", "global", "group", "inner", "item", "items", "left", "links", "list", "main", "narrow", "outer",
    "page", "panel", "post", "posts", "primary", "region", "right", "row", "secondary", "section", "site", "slot", "small",
    "sticky", "stories", "text", "thread", "top", "unit", "wide", "wrap", "wrapper",
}
#: Elements that hold the page or its content, whatever their marks say.
FRAMES = {"html", "body", "main", "article"}
#: Parts that the pages of one host are dealt to, so that a large host doesn't fill one task.
HOST_PARTS = 32
#: Trees are cut here, so that alignment stays small on broken pages.
MAX_DEPTH = 40
#: Pages are grouped by their trees down to each of these levels. The first is the whole host,
#: the last has equal trees only.
LEVELS = (0, 2, 3, 4, 6, MAX_DEPTH + 1)


def _marked(marks: str, words: set[str], doubtful: set[str]) -> bool:
    """Whether a name in ``marks`` consists of the given words, and of frame words beside them."""
    # One or two letters are parts of generated names, except in "ad".
    names = [{w for w in re.findall("[a-z]+", name) if len(w) > 2 or w == "ad"} for name in marks.split()]
    if any(name & words and name <= words | doubtful | FRAME_WORDS for name in names):
        return True
    return any(name & doubtful for name in names) and all(name <= doubtful | FRAME_WORDS for name in names)


@lru_cache(maxsize=10_000)
def _label(tag: str, marks: str) -> tuple[str, bool, bool, bool]:
    """How an element reads in a tree, without numbers that differ by page, and what its marks say:
    never article text, not article text outside an article, and holding the main content."""
    marks = marks.lower()
    return (
        re.sub(r"[\d\s]+", " ", f"{tag} {marks}").strip(),
        _marked(marks, FURNITURE_WORDS, DOUBTFUL_WORDS),
        _marked(marks, PAGE_WORDS, set()),
        "main" in re.split("[^a-z]+", marks),
    )


class _Page(HTMLParser):
    """Text blocks of a page in order, each with its place in the tree of tag paths."""

    def __init__(self, html: str, wide: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        #: Elements, by number, that are left out for their marks or as a form but hold the whole page.
        self.wide = wide
        self.elements = 0
        #: Main elements, articles outside others, and characters of text so far.
        self.seen = (0, 0, 0)
        #: What was seen before each open element of that kind, and what each closed one holds.
        self.before: dict[int, tuple[int, int, int]] = {}
        self.held: dict[int, tuple[int, int, int]] = {}
        self.forms: set[int] = set()
        self.places: dict[tuple[int, str], int] = {}
        #: (parent place, label) of each place; a parent comes before its children.
        self.tree: list[tuple[int, str]] = []
        #: (tag, place, left out, inside an article, inside a main element, inside a link, number, never text)
        self.open: list[tuple[str, int, bool, bool, bool, bool, int, bool]] = [("", -1, False, False, False, False, 0, False)]
        #: (place, inside an article, inside a main element, characters of links, text)
        self.blocks: list[tuple[int, bool, bool, int, str]] = []
        self.parts: list[str] = []
        self.linked = 0
        self.feed(html)
        self.close()
        self._pop(1)
        self._end_block()

    def _end_block(self) -> None:
        if not self.parts:
            return
        text = " ".join("".join(self.parts).split())
        if text:
            at = next(x for x in reversed(self.open) if x[0] not in INLINE)
            self.blocks.append((at[1], at[3], at[4], self.linked, text))
        self.parts, self.linked = [], 0

    def _pop(self, index: int) -> None:
        if any(x[0] not in INLINE for x in self.open[index:]):
            self._end_block()
        for x in self.open[index:]:
            if x[6] in self.before:
                self.held[x[6]] = tuple(b - a for a, b in zip(self.before.pop(x[6]), self.seen))
        del self.open[index:]

    def _end_implied(self, tag: str) -> None:
        """Closes the elements whose end tags may be missing before ``tag``."""
        if self.open[-1][0] == "head" and tag not in HEAD_PARTS:
            self._pop(len(self.open) - 1)
        if tag in INLINE or (tag in VOID and tag != "hr"):
            return
        ends, first = ENDS.get(tag, ()), 0
        for i in range(len(self.open) - 1, 0, -1):
            name = self.open[i][0]
            if name in ends or (name == "p" and not first):
                first = i
            elif name == "table" or (name not in INLINE and tag not in TABLE_PARTS):
                break
        if first:
            self._pop(first)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_implied(tag)
        _, place, out, article, main, link, _, never = self.open[-1]
        if tag in VOID:
            if tag == "br" and not out:
                self.parts.append(" ")
            if tag == "hr":
                self._end_block()
            return
        self.elements += 1
        if never:
            self.open.append((tag, place, True, article, main, link, self.elements, True))
            return
        if tag not in INLINE:
            self._end_block()
        marks = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")) if attrs else ""
        label, furniture, of_page, holds_main = _label(tag, marks)
        if not out and tag not in INLINE and len(self.open) <= MAX_DEPTH:
            key = (place, label)
            if key not in self.places:
                self.places[key] = len(self.tree)
                self.tree.append(key)
            place = self.places[key]
        never = (tag in FURNITURE and tag != "form") or (tag == "header" and not article)
        marked = furniture or (of_page and not article)
        # An article inside another one is a comment or a teaser if its marks say so.
        if not never and (tag == "form" or (marked and (tag not in FRAMES or (tag == "article" and article)))):
            self.before[self.elements] = self.seen
            if tag == "form":
                self.forms.add(self.elements)
            out = out or self.elements not in self.wide
        mains, articles, chars = self.seen
        self.seen = (mains + (tag == "main"), articles + (tag == "article" and not article), chars)
        self.open.append(
            (tag, place, out or never, article or tag == "article", main or tag == "main" or holds_main,
             link or tag == "a", self.elements, never)
        )

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                self._pop(i)
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self._end_implied("")
        if not self.open[-1][7]:
            self.seen = (*self.seen[:2], self.seen[2] + len(data.strip()))
        if self.open[-1][2]:
            return
        self.parts.append(data)
        if self.open[-1][5]:
            self.linked += len(data)


def read_page(html: str) -> _Page:
    """The page, with forms and marked elements left out unless they hold the page itself.

    Such an element holds all main elements, or else all articles and most of the text. On a
    page without either, it is a form with nine tenths of the text, or what holds most of the
    text if nothing is left otherwise.
    """
    page = _Page(html)
    mains, articles, chars = page.seen

    def whole(number: int, held: tuple[int, int, int]) -> bool:
        if mains:
            return held[0] == mains
        if articles or not page.blocks:
            return held[1] == articles and 2 * held[2] > chars
        return number in page.forms and 10 * held[2] >= 9 * chars

    wide = {n for n, held in page.held.items() if whole(n, held)}
    return _Page(html, frozenset(wide)) if wide else page


def article_blocks(page: _Page) -> list[tuple[int, bool, bool, int, str]]:
    """The blocks of the article element, or of the main element if most of its text is outside articles.

    Then an article is only a teaser within the text. Without either element the whole body
    counts, but for blocks that are mostly links.
    """
    size = lambda blocks: sum(len(b[4]) - b[3] for b in blocks)
    articles, mains = [b for b in page.blocks if b[1]], [b for b in page.blocks if b[2]]
    if articles and size(mains) <= 2 * size(b for b in articles if b[2]):
        return articles
    return mains or articles or [b for b in page.blocks if 2 * b[3] <= len(b[4])]


def _children(tree: list[tuple[int, str]]) -> list[list[int]]:
    children: list[list[int]] = [[] for _ in range(len(tree) + 1)]  # the last entry holds the roots
    for i, (parent, _) in enumerate(tree):
        children[parent].append(i)
    return children


def align(tree: list[tuple[int, str]], wrapper: list[tuple[int, str]]) -> list[int]:
    """For each place of ``tree`` the place of ``wrapper`` it matches, or -1.

    Simple tree matching: places match if labels and parents do, children match in order,
    and the number of matched places is the largest possible.
    """
    ours, theirs = _children(tree), _children(wrapper)

    def best(a: list[int], b: list[int]) -> tuple[int, list[tuple[int, int]]]:
        row: list[tuple[int, list]] = [(0, [])] * (len(b) + 1)
        for i in a:
            above = row
            row = [(0, [])]
            for k, j in enumerate(b):
                option = max(above[k + 1], row[k], key=lambda x: x[0])
                if tree[i][1] == wrapper[j][1]:
                    count, pairs = best(ours[i], theirs[j])
                    if above[k][0] + count + 1 > option[0]:
                        option = (above[k][0] + count + 1, [*above[k][1], (i, j), *pairs])
                row.append(option)
        return row[-1]

    matched = dict(best(ours[-1], theirs[-1])[1])
    return [matched.get(i, -1) for i in range(len(tree))]


def _written(tree: list[tuple[int, str]]) -> str:
    return "\n".join(f"{parent} {label}" for parent, label in tree)


def _read(written: str) -> list[tuple[int, str]]:
    return [(int(parent), label) for parent, _, label in (line.partition(" ") for line in written.split("\n"))] if written else []


def tree_groups(tree: list[tuple[int, str]]) -> list[int]:
    """A key for each different cut of ``tree`` at ``LEVELS``; the order of children doesn't count."""
    paths: list[tuple[int, int]] = []
    for parent, label in tree:
        depth, above = paths[parent] if parent >= 0 else (0, 0)
        paths.append((depth + 1, xxhash.xxh3_64_intdigest(f"{above} {label}")))
    cuts = (sorted(path for depth, path in paths if depth <= level) for level in LEVELS)
    return list(dict.fromkeys(xxhash.xxh3_64_intdigest(str(cut)) >> 1 for cut in cuts))


def template_texts(pages: DataFrame, min_pages: int = 3, min_share: float = 0.6) -> DataFrame:
    """host, ``fixed`` and ``doubtful``: hashes of texts that one aligned place shows on most pages of a group.

    ``pages`` has host and html. A text is fixed if at least ``min_pages`` different pages and
    ``min_share`` of the different pages of a group show it. So a group has at most a few more
    fixed texts than a page has blocks. Pages with the same article count once, whatever stands
    around it. A text is doubtful if all pages that show it differ in numbers only: these may be
    pages of a template or copies of one text with a counter.
    """

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                page = read_page(html)
                shown = [{"place": b[0], "text": xxhash.xxh3_64_intdigest(b[4]) >> 1} for b in page.blocks]
                text = " ".join(b[4] for b in article_blocks(page))
                page_id, words = (xxhash.xxh3_64_intdigest(x) >> 1 for x in (text, re.sub(r"\d+", "", text)))
                rows.append({"host": host, "page": page_id, "words": words, "tree": _written(page.tree), "groups": tree_groups(page.tree), "shown": shown})
            yield pa.RecordBatch.from_pylist(rows, outlined)

    shown = pa.list_(pa.struct([("place", pa.int32()), ("text", pa.int64())]))
    outlined = pa.schema([("host", pa.string()), ("page", pa.int64()), ("words", pa.int64()), ("tree", pa.string()), ("groups", pa.list_(pa.int64())), ("shown", shown)])
    outlines = materialize(
        pages.select("host", "html").mapInArrow(
            outline, "host string, page long, words long, tree string, groups array<long>, shown array<struct<place:int,text:long>>"
        )
    )
    counted = outlines.groupBy("host", "tree").agg(F.count_distinct("page").alias("pages"), F.min("groups").alias("groups"))
    trees = materialize(counted.select("host", "tree", "pages", F.explode("groups").alias("group")))
    wrappers = trees.groupBy("host", "group").agg(
        F.max(F.struct("pages", "tree"))["tree"].alias("wrapper"), F.sum("pages").alias("group_pages")
    )
    # Groups lie within each other, so those of equal size and wrapper hold the same pages.
    groups = wrappers.where(F.col("group_pages") >= min_pages).groupBy("host", "wrapper", "group_pages").agg(F.min("group").alias("group"))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tree, wrapper = (batch.column(i).to_pylist() for i in (2, 3))
            places = [align(_read(a), _read(b)) for a, b in zip(tree, wrapper)]
            columns = [*(batch.column(i) for i in (0, 1, 2, 4)), pa.array(places, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["host", "group", "tree", "group_pages", "aligned"])

    aligned = trees.join(groups.hint("merge"), ["host", "group"]).select("host", "group", "tree", "wrapper", "group_pages").mapInArrow(
        match, "host string, group long, tree string, group_pages long, aligned array<int>"
    )
    texts = outlines.join(materialize(aligned).hint("merge"), ["host", "tree"]).select(
        "host", "group", "group_pages", "page", "words", "aligned", F.explode("shown").alias("block")
    )
    placed = texts.select("host", "group", "group_pages", "page", "words", F.col("block.text").alias("text"), F.expr("get(aligned, block.place)").alias("place"))
    fixed = (
        placed.where("place >= 0")
        .groupBy("host", "group", "group_pages", "place", "text")
        .agg(F.count_distinct("page").alias("pages"), (F.min("words") < F.max("words")).alias("sure"))
        .where((F.col("pages") >= min_pages) & (F.col("pages") >= min_share * F.col("group_pages")))
    )
    of = lambda sure: F.collect_set(F.when(F.col("sure") == sure, F.col("text")))
    return fixed.groupBy("host").agg(of(True).alias("fixed"), of(False).alias("doubtful"))


def main_text(html: str, fixed: set[int], doubtful: set[int] = frozenset()) -> str:
    """The article's blocks joined by spaces, without the template texts ``fixed``.

    ``doubtful`` texts are left out too, unless they make up most of what remains: then the
    pages are copies of one text.
    """
    hashed = [(xxhash.xxh3_64_intdigest(b[4]) >> 1, b[4]) for b in article_blocks(read_page(html))]
    whole = [text for key, text in hashed if key not in fixed]
    varying = [text for key, text in hashed if key not in fixed and key not in doubtful]
    return " ".join(varying if 2 * sum(map(len, varying)) >= sum(map(len, whole)) else whole)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the ``text`` of the article on each page, one row per input row.

    Null html gives an empty text. Pages with a null URL share the empty host. Repeated rows
    and null page ids stay as they are. Other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), URL_PARTS, 1))
    read = pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    fixed = materialize(template_texts(read))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html, *known = (batch.column(i).to_pylist() for i in (2, 3, 4))
            texts = [main_text(h, set(f or ()), set(d or ())) for h, f, d in zip(html, *known)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    # Template texts are few, so each part of a host gets its own copy of them.
    parts = fixed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    dealt = read.withColumn("part", F.pmod(F.xxhash64("page_id", "html"), F.lit(HOST_PARTS)).cast("int"))
    joined = dealt.join(parts.hint("merge"), ["host", "part"], "left").select(F.col("page_id").cast("long"), "url", "html", "fixed", "doubtful")
    return joined.mapInArrow(extract, "page_id long, url string, text string")
